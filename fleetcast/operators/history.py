"""Operators over the wide history table: one row per robot and sample, one double
column per channel (lower snake case names)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import (
    CHANNEL_OF,
    HISTORY_COLUMNS,
    SPEED_COLUMN,
    TRAINING_COLUMNS,
    history_column,
)
from fleetcast.functions.columns import (
    SAFE_HIGH,
    SAFE_LOW,
    active,
    outside_band,
    quoted,
    row_total,
    utc_day,
    utc_time,
)
from fleetcast.operators.series import sequence_index

KEYS = ["device_id"]


def drop_channels(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove channel columns (history names or full channel names)."""
    missing = [c for c in columns if history_column(c) not in history.columns]
    if missing:
        raise ValueError(f"columns not in the input: {missing}")
    return history.drop(*[history_column(c) for c in columns])


def filter_active(history: DataFrame, gate: str = SPEED_COLUMN) -> DataFrame:
    """Rows whose gate channel is not exactly 0; null and NaN stay."""
    return history.where(active(quoted(history_column(gate))))


def with_totals(history: DataFrame) -> DataFrame:
    """Add ``total_all`` (28 channels) and ``total_training`` (19 channels)."""
    return history.withColumn("total_all", row_total(HISTORY_COLUMNS)).withColumn(
        "total_training", row_total(TRAINING_COLUMNS)
    )


def threshold_alerts(history: DataFrame, low: float = SAFE_LOW, high: float = SAFE_HIGH) -> DataFrame:
    """Observed aggregate metric per row and whether it lies outside [low, high]."""
    total = row_total(HISTORY_COLUMNS)
    return history.select(
        "device_id", "TimeStamp", total.alias("total_all"), outside_band(total, low, high).alias("alert")
    )


def channel_series(history: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Long form (device_id, ts, channel, value) for the listed channels, cells as stored."""
    cols = [history_column(c) for c in channels]
    wide = history.select("device_id", utc_time(F.col("TimeStamp")).alias("ts"), *[F.col(c) for c in cols])
    long = wide.unpivot(["device_id", "ts"], cols, "column", "value")
    names = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(CHANNEL_OF[c]))])
    return long.select("device_id", "ts", names[F.col("column")].alias("channel"), F.col("value").cast("double"))


def parsed(history: DataFrame) -> DataFrame:
    """Rows whose TimeStamp parses, with ``ts``."""
    return history.withColumn("ts", utc_time(F.col("TimeStamp"))).where(F.col("ts").isNotNull())


def model_rows(
    history: DataFrame, channels: Sequence[str], gate: str | None, bucket_seconds: int = 3600
) -> DataFrame:
    """The rows a forecaster reads: parseable ones, minus gated idle rows, the listed
    channels summed (null and NaN as 0), numbered per robot by time then total.
    Columns: device_id, ts, seq, total and the channels."""
    rows = parsed(history)
    if gate:
        rows = rows.where(active(quoted(history_column(gate))))
    columns = [history_column(c) for c in channels]
    totals = rows.select("device_id", "ts", row_total(columns).alias("total"), *columns)
    return sequence_index(totals, KEYS, "ts", ["total"], bucket_seconds=bucket_seconds).select(
        "device_id", "ts", "seq", "total", *columns
    )


def model_series(
    history: DataFrame, channels: Sequence[str], gate: str | None, bucket_seconds: int = 3600
) -> DataFrame:
    """The scalar series of :func:`model_rows`: device_id, ts, seq, total."""
    return model_rows(history, channels, gate, bucket_seconds).select("device_id", "ts", "seq", "total")


def training_series(history: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Active rows, the 19 training channels summed, numbered per robot in time order."""
    return model_series(history, TRAINING_COLUMNS, SPEED_COLUMN, bucket_seconds)


def device_health_daily(history: DataFrame, low: float = SAFE_LOW, high: float = SAFE_HIGH) -> DataFrame:
    """Per robot and UTC day: rows, active rows, mean/min/max total and excursions."""
    total = row_total(HISTORY_COLUMNS)
    rows = parsed(history).select(
        "device_id",
        utc_day(F.col("ts")).alias("day"),
        total.alias("t"),
        active(F.col(SPEED_COLUMN)).alias("a"),
    )
    return rows.groupBy("device_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("a"), 1)).alias("n_active"),
        F.avg("t").alias("mean_total"),
        F.min("t").alias("min_total"),
        F.max("t").alias("max_total"),
        F.count(F.when(outside_band(F.col("t"), low, high), 1)).alias("n_out_of_band"),
    )


def channel_values(rows: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per cell: the keys, the full ``channel`` name and its ``value``, NaN as null."""
    long = rows.select(*keys, *columns).unpivot(list(keys), list(columns), "column", "cell")
    names = F.create_map(*[x for c in columns for x in (F.lit(c), F.lit(CHANNEL_OF[c]))])
    value = F.when(~F.isnan("cell"), F.col("cell"))
    return long.select(*keys, names[F.col("column")].alias("channel"), value.alias("value"))


def channel_profile(history: DataFrame, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    """Per robot and channel: count of values, count of null/NaN and min, max, mean and
    sample standard deviation of the values. Cells are combined map-side, so only one
    row per task, robot and channel is shuffled."""
    return channel_values(history, KEYS, columns).groupBy("device_id", "channel").agg(
        F.count("value").alias("n"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("n_null"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
    )


def channel_drift_daily(
    history: DataFrame, k: float = 3.0, days: int = 7, columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """Per robot, channel and UTC day with a value: the day's count, mean and spread, the
    same over all values of the ``days`` calendar days before, and whether the day's mean
    moved further than ``k`` standard errors from theirs.

    Days are summarised first; the trailing figures merge at most ``days`` summaries. A
    channel that only ever shows one value has exactly that mean and spread 0, so rounding
    cannot make it drift."""
    rows = parsed(history).withColumn("day", utc_day(F.col("ts")))
    cells = channel_values(rows, ["device_id", "day"], columns).where(F.col("value").isNotNull())
    constant = F.col("low") == F.col("high")
    daily = cells.groupBy("device_id", "channel", "day").agg(
        F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("low"), F.max("value").alias("high"),
    ).withColumn("mean", F.when(constant, F.col("low")).otherwise(F.col("mean")))
    before = Window.partitionBy("device_id", "channel").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    past = daily.select(
        "*",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("trailing_n"),
        F.when(F.min("low").over(before) == F.max("high").over(before), F.min("low").over(before))
        .otherwise(F.sum(F.col("n") * F.col("mean")).over(before) / F.sum("n").over(before)).alias("trailing_mean"),
        F.collect_list(F.struct("n", "mean", F.coalesce("stddev", F.lit(0.0)).alias("stddev"))).over(before).alias("_days"),
    )
    squares = F.aggregate(
        F.transform("_days", lambda d: (d["n"] - 1) * d["stddev"] * d["stddev"]
                    + d["n"] * (d["mean"] - F.col("trailing_mean")) * (d["mean"] - F.col("trailing_mean"))),
        F.lit(0.0), lambda total, part: total + part)
    spread = F.when(F.col("trailing_n") > 1, F.sqrt(squares / (F.col("trailing_n") - 1)))
    drift = F.col("mean") - F.col("trailing_mean")
    limit = F.lit(k) * F.col("trailing_stddev") / F.sqrt("n")
    return past.withColumn("trailing_stddev", spread).select(
        "device_id", "channel", "day", "n", "mean", "stddev", "trailing_n", "trailing_mean", "trailing_stddev",
        drift.alias("drift"), F.coalesce(F.abs(drift) > limit, F.lit(False)).alias("drifting"),
    )


def record_counts(history: DataFrame, length: int = 100) -> DataFrame:
    """Per robot: all rows, active parseable rows and the training sequences they give."""
    ok = utc_time(F.col("TimeStamp")).isNotNull() & active(F.col(SPEED_COLUMN))
    counts = history.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count(F.when(ok, 1)).alias("n_active")
    )
    return counts.withColumn(
        "n_sequences",
        F.when(F.col("n_active") > 0, F.floor((F.col("n_active") - 1) / F.lit(length))).otherwise(0).cast("long"),
    )


def latest_snapshot(history: DataFrame) -> DataFrame:
    """Per robot with a parseable time: latest ts, the largest total_all at that time and
    the robot's row count."""
    rows = history.select(
        "device_id", utc_time(F.col("TimeStamp")).alias("ts"), row_total(HISTORY_COLUMNS).alias("total_all")
    )
    out = rows.groupBy("device_id").agg(
        F.max(F.when(F.col("ts").isNotNull(), F.struct("ts", "total_all"))).alias("_last"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return out.where(F.col("_last").isNotNull()).select(
        "device_id", F.col("_last.ts").alias("ts"), F.col("_last.total_all").alias("total_all"), "n_rows"
    )


def total_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of total_all per robot. The sketch
    is mergeable, so partial aggregates are combined map-side."""
    total = row_total(HISTORY_COLUMNS)
    q = F.percentile_approx(total, [0.5, 0.9, 0.99], accuracy)
    return history.groupBy("device_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "device_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )

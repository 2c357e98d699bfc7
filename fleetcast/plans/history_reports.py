"""Jobs over the wide training history: cleaning views, totals, reports and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetcast.functions.channels import DROPPED_FOR_TRAINING, HISTORY_COLUMNS, TREND_CHANNELS
from fleetcast.functions.columns import SAFE_HIGH, SAFE_LOW, row_total
from fleetcast.operators import history as H
from fleetcast.operators.series import first_rows, sequence_index, shift_target as shift
from fleetcast.session import ensure_checkpoint_dir, run_dir
from fleetcast.sources.tables import HISTORY_ARCHIVE, HISTORY_SNAPSHOTS, read_table

# DuckDB expressions shared by the SQL statements below.
_Z = "coalesce(CASE WHEN isnan({c}) THEN 0 ELSE {c} END, 0)"
SQL_TOTAL_ALL = " + ".join(_Z.format(c=c) for c in HISTORY_COLUMNS)
SQL_TOTAL_TRAINING = " + ".join(
    _Z.format(c=c) for c in HISTORY_COLUMNS if c not in {H.history_column(d) for d in DROPPED_FOR_TRAINING}
)
SQL_TS = "try_cast(TimeStamp AS TIMESTAMP)"
SQL_ACTIVE = "coalesce(speed <> 0 OR isnan(speed), true)"


def history(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, HISTORY_SNAPSHOTS)


def drop_training_channels(spark: SparkSession, base: str) -> DataFrame:
    """History with only the 19 training channels."""
    return H.drop_channels(history(spark, base), DROPPED_FOR_TRAINING)


def active_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """History rows where the robot is moving (speed not exactly 0)."""
    return H.filter_active(history(spark, base))


ACTIVE_SNAPSHOTS_SQL = f"SELECT * FROM history_snapshots WHERE {SQL_ACTIVE}"


def snapshot_totals(spark: SparkSession, base: str) -> DataFrame:
    """Sum of all 28 channels and of the 19 training channels per history row."""
    return H.with_totals(history(spark, base)).select("device_id", "TimeStamp", "total_all", "total_training")


SNAPSHOT_TOTALS_SQL = f"""
SELECT device_id, TimeStamp, {SQL_TOTAL_ALL} AS total_all, {SQL_TOTAL_TRAINING} AS total_training
FROM history_snapshots"""


def threshold_alerts(spark: SparkSession, base: str, low: float = SAFE_LOW, high: float = SAFE_HIGH) -> DataFrame:
    """History rows with their observed total and whether it is outside the safe band."""
    return H.threshold_alerts(history(spark, base), low, high)


THRESHOLD_ALERTS_SQL = f"""
SELECT device_id, TimeStamp, t AS total_all, (t < -200 OR t > 450 OR isnan(t)) AS alert
FROM (SELECT device_id, TimeStamp, {SQL_TOTAL_ALL} AS t FROM history_snapshots)"""


def channel_series(spark: SparkSession, base: str, channels=tuple(TREND_CHANNELS)) -> DataFrame:
    """Long-form trend series of selected channels."""
    return H.channel_series(history(spark, base), channels)


def device_health_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily per-robot rows, activity, total statistics and band excursions."""
    return H.device_health_daily(history(spark, base))


DEVICE_HEALTH_DAILY_SQL = f"""
SELECT device_id, CAST(ts AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE {SQL_ACTIVE}) AS n_active,
       avg(t) AS mean_total, min(t) AS min_total, max(t) AS max_total,
       count(*) FILTER (WHERE t < -200 OR t > 450) AS n_out_of_band
FROM (SELECT *, {SQL_TS} AS ts, {SQL_TOTAL_ALL} AS t FROM history_snapshots)
WHERE ts IS NOT NULL GROUP BY ALL"""


def channel_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per robot and channel descriptive statistics."""
    return H.channel_profile(history(spark, base))


def channel_drift_daily(spark: SparkSession, base: str, k: float = 3.0) -> DataFrame:
    """Per robot, channel and day of the archive: has the sensor moved away from the
    robot's own week before?"""
    return H.channel_drift_daily(read_table(spark, base, HISTORY_ARCHIVE), k)


def record_counts(spark: SparkSession, base: str, length: int = 100) -> DataFrame:
    """Per robot: rows, active rows and training sequences."""
    return H.record_counts(history(spark, base), length)


RECORD_COUNTS_SQL = f"""
SELECT device_id, count(*) AS n_rows, count(*) FILTER (WHERE {SQL_TS} IS NOT NULL AND {SQL_ACTIVE}) AS n_active,
       CASE WHEN n_active > 0 THEN floor((n_active - 1) / 100) ELSE 0 END::BIGINT AS n_sequences
FROM history_snapshots GROUP BY device_id"""


def latest_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each robot's newest reading, its total and the robot's row count."""
    return H.latest_snapshot(history(spark, base))


LATEST_SNAPSHOT_SQL = f"""
WITH r AS (SELECT device_id, {SQL_TS} AS ts, {SQL_TOTAL_ALL} AS t FROM history_snapshots)
SELECT device_id, max(ts) AS ts, max_by(t, (ts, t)) FILTER (WHERE ts IS NOT NULL) AS total_all, count(*) AS n_rows
FROM r GROUP BY device_id HAVING max(ts) IS NOT NULL"""


def head_snapshots(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """The first n rows of each robot's history in time order."""
    rows = H.parsed(history(spark, base)).select("device_id", "ts", row_total(HISTORY_COLUMNS).alias("total_all"))
    return first_rows(rows, ["device_id"], "ts", ["total_all"], n=n).select("device_id", "rank", "ts", "total_all")


HEAD_SNAPSHOTS_SQL = f"""
SELECT device_id, rank::INT AS rank, ts, total_all FROM (
  SELECT device_id, ts, t AS total_all, row_number() OVER (PARTITION BY device_id ORDER BY ts, t) AS rank
  FROM (SELECT device_id, {SQL_TS} AS ts, {SQL_TOTAL_ALL} AS t FROM history_snapshots) WHERE ts IS NOT NULL)
WHERE rank <= 5"""


def total_quantiles_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate p50, p90 and p99 of each robot's total."""
    return H.total_quantiles(history(spark, base))


def training_series(spark: SparkSession, base: str) -> DataFrame:
    """The per-robot scalar series the forecaster trains on."""
    return H.training_series(history(spark, base))


TRAINING_SERIES_SQL = f"""
SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts, total) AS seq, total
FROM (SELECT device_id, {SQL_TS} AS ts, {SQL_TOTAL_TRAINING} AS total FROM history_snapshots WHERE {SQL_ACTIVE})
WHERE ts IS NOT NULL"""


def shift_target(spark: SparkSession, base: str, horizon: int = 1) -> DataFrame:
    """Training series with the value one horizon later. The series is numbered once and
    checkpointed, since both sides of the self-join read it."""
    ensure_checkpoint_dir(spark)
    s = H.training_series(history(spark, base)).checkpoint(eager=True)
    return shift(s, ["device_id"], "total", horizon).select("device_id", "seq", "total", "target")


SHIFT_TARGET_SQL = f"""
SELECT device_id, seq, total, lead(total) OVER (PARTITION BY device_id ORDER BY seq) AS target
FROM ({TRAINING_SERIES_SQL})"""


def time_ordered_export(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the history per robot in time order (one folder per robot, each file sorted
    by pos) and return what was written.

    The export is range-partitioned on (robot, pos), so a busy robot is spread over
    several tasks and files that each hold a contiguous, sorted run of positions."""
    rows = H.parsed(history(spark, base)).withColumn("_t", row_total(HISTORY_COLUMNS))
    numbered = sequence_index(rows, ["device_id"], "ts", ["_t"], seq_col="pos")
    out = numbered.select("device_id", "ts", "pos", *HISTORY_COLUMNS)
    path = target or run_dir(spark, "time_ordered_export")
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        out.repartitionByRange(n, "device_id", "pos")
        .sortWithinPartitions("device_id", "pos")
        .write.mode("errorifexists")
        .partitionBy("device_id")
        .parquet(path)
    )
    back = spark.read.schema(out.schema).parquet(path)
    return back.select(*out.columns)


TIME_ORDERED_EXPORT_SQL = f"""
SELECT device_id, ts, row_number() OVER (PARTITION BY device_id ORDER BY ts, t) AS pos, {", ".join(HISTORY_COLUMNS)}
FROM (SELECT *, {SQL_TS} AS ts, {SQL_TOTAL_ALL} AS t FROM history_snapshots) WHERE ts IS NOT NULL"""

DROP_TRAINING_CHANNELS_SQL = (
    "SELECT device_id, TimeStamp, "
    + ", ".join(c for c in HISTORY_COLUMNS if c not in {H.history_column(d) for d in DROPPED_FOR_TRAINING})
    + " FROM history_snapshots"
)

CHANNEL_SERIES_SQL = "SELECT device_id, " + SQL_TS + " AS ts, channel, value FROM (" + " UNION ALL ".join(
    f"SELECT device_id, TimeStamp, '{c}' AS channel, {H.history_column(c)} AS value FROM history_snapshots"
    for c in TREND_CHANNELS
) + ")"

CHANNEL_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT device_id, '{H.CHANNEL_OF[c]}' AS channel, count(v) AS n, count(*) - count(v) AS n_null,
 min(v) AS min, max(v) AS max, avg(v) AS mean, stddev_samp(v) AS stddev
 FROM (SELECT device_id, CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS v FROM history_snapshots) GROUP BY device_id"""
    for c in HISTORY_COLUMNS
)


"""Reports over scored series: rows with (device_id, ts, seq, total, warming_up,
forecast, alert)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.columns import utc_hour, zero_if_missing
from fleetcast.operators.history import channel_values
from fleetcast.operators.series import prior_running_max, shift_target


def device_alert_summary(scored: DataFrame) -> DataFrame:
    """Per robot: rows, scored rows, alerts, alert share, first alert time and the
    largest non-NaN forecast."""
    out = scored.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(~F.col("warming_up"), 1)).alias("n_scored"),
        F.count(F.when(F.col("alert"), 1)).alias("n_alerts"),
        F.min(F.when(F.col("alert"), F.col("ts"))).alias("first_alert_ts"),
        F.max(F.when(~F.isnan(F.col("forecast")), F.col("forecast"))).alias("max_forecast"),
    )
    share = F.when(F.col("n_scored") > 0, F.col("n_alerts") / F.col("n_scored"))
    return out.select(
        "device_id", "n_rows", "n_scored", "n_alerts", share.alias("alert_share"), "first_alert_ts", "max_forecast"
    )


def episode_rows(scored: DataFrame, block: int = 100_000) -> DataFrame:
    """The alerting rows with ``start_seq``, the first of their run of consecutive seq.

    A run starts at an alert whose predecessor is not an alert (an anti-join on
    seq - 1); every alert then takes the latest start at or before it (a blocked running
    max)."""
    alerts = scored.where(F.col("alert")).select("device_id", "seq", "ts", "forecast")
    following = alerts.select("device_id", (F.col("seq") + 1).alias("seq"))
    starts = alerts.join(following, on=["device_id", "seq"], how="left_anti").select(
        "device_id", "seq", F.col("seq").alias("_start")
    )
    marked = alerts.join(starts, on=["device_id", "seq"], how="left")
    ran = prior_running_max(marked, ["device_id"], "seq", "_start", "_prior", block=block)
    return ran.withColumn("start_seq", F.coalesce(F.col("_start"), F.col("_prior"))).drop("_start", "_prior")


def alert_episodes(scored: DataFrame, block: int = 100_000) -> DataFrame:
    """Maximal runs of alerting rows with consecutive seq per robot: start and end seq
    and time, length and the forecast of largest magnitude (NaN if any is NaN)."""
    ran = episode_rows(scored, block)
    peak = F.max(F.struct(F.abs(F.col("forecast")).alias("a"), F.col("forecast").alias("f")))
    out = ran.groupBy("device_id", "start_seq").agg(
        F.max("seq").alias("end_seq"),
        F.min_by("ts", "seq").alias("start_ts"),
        F.max_by("ts", "seq").alias("end_ts"),
        peak.alias("_peak"),
    )
    return out.select(
        "device_id",
        "start_seq",
        "end_seq",
        (F.col("end_seq") - F.col("start_seq") + 1).alias("n"),
        "start_ts",
        "end_ts",
        F.col("_peak.f").alias("peak"),
    )


def alert_rate_hourly(scored: DataFrame) -> DataFrame:
    """Per UTC hour with scored rows: robots, scored rows and alerts."""
    rows = scored.where(~F.col("warming_up")).withColumn("hour", utc_hour(F.col("ts")))
    return rows.groupBy("hour").agg(
        F.countDistinct("device_id").alias("n_devices"),
        F.count(F.lit(1)).alias("n_scored"),
        F.count(F.when(F.col("alert"), 1)).alias("n_alerts"),
    )


def forecast_backtest(scored: DataFrame) -> DataFrame:
    """Each forecast paired with the total that followed it."""
    paired = shift_target(scored.select("device_id", "seq", "total", "forecast"), ["device_id"], "total", 1)
    return paired.where(F.col("forecast").isNotNull() & F.col("target").isNotNull()).select(
        "device_id",
        "seq",
        "forecast",
        F.col("target").alias("actual"),
        (F.col("forecast") - F.col("target")).alias("error"),
    )


def forecast_error_by_device(backtest: DataFrame) -> DataFrame:
    """Per robot: count, mean absolute error, root mean squared error and bias."""
    ok = backtest.where(~F.isnan(F.col("error")))
    return ok.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(F.col("error"))).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg("error").alias("bias"),
    )


def alert_causes(scored: DataFrame, rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per episode and channel: the channel's mean in the episode (``level``), over the
    robot's rows without alert (``normal``), and the difference. ``rows`` holds the channel
    ``columns`` of every scored row; null and NaN cells count 0."""
    starts = episode_rows(scored).select("device_id", "seq", "start_seq")
    # Rows without alert have no start and form one group per robot.
    cells = channel_values(rows.join(starts, ["device_id", "seq"], "left"), ["device_id", "start_seq"], columns)
    means = cells.groupBy("device_id", "start_seq", "channel").agg(F.avg(zero_if_missing(F.col("value"))).alias("level"))
    normal = means.where(F.col("start_seq").isNull()).select("device_id", "channel", F.col("level").alias("normal"))
    return means.where(F.col("start_seq").isNotNull()).join(normal, ["device_id", "channel"], "left").select(
        "device_id", "start_seq", "channel", "level", "normal", (F.col("level") - F.col("normal")).alias("shift"))

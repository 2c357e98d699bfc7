"""Robots that nobody has described yet: from their raw readings to a forecaster of their own."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.columns import decimal_value, float_columns, row_total, utc_time
from fleetcast.operators import forecaster as M
from fleetcast.operators import readings as R
from fleetcast.operators.rnn import initial_forecaster
from fleetcast.operators.series import sequence_batches, sequence_index
from fleetcast.plans.ingest import readings
from fleetcast.session import ensure_checkpoint_dir, run_dir

#: A snapshot has a column per channel, so there cannot be any number of them.
MOST_CHANNELS = 5_000


def numeric_tags(records: DataFrame) -> list[str]:
    """Names of the tags that carry a decimal number anywhere in the readings."""
    tags = records.where(F.col("TagName").isNotNull() & decimal_value(F.col("TagValue")).isNotNull()).select("TagName").distinct()
    names = sorted(r[0] for r in tags.limit(MOST_CHANNELS + 1).collect())
    if len(names) > MOST_CHANNELS:
        raise ValueError(f"more than {MOST_CHANNELS} numeric tags")
    return names


def onboard_undeclared_robots(
    spark: SparkSession, base: str, hidden: int = 100, length: int = 100, epochs: int = 100, seed: int = 0,
    name: str = "undeclared", target: str | None = None,
) -> DataFrame:
    """Find the channels in the readings by their values, train and save one forecaster on the
    robots' totals, and score every snapshot with what was saved.

    Tags that never carry a number are ignored. Files are rejected as in the declared case
    and listed with the reason. Without any full training sequence nothing is trained and
    every forecast is null. A loss that is not finite stops the job before it saves."""
    ensure_checkpoint_dir(spark)
    path = target or run_dir(spark, "onboarding")
    records = readings(spark, base)
    tags = numeric_tags(records)
    # Tags may differ in case alone, which column names cannot.
    columns = spark.createDataFrame([(tag, f"channel_{i}") for i, tag in enumerate(tags)], "TagName string, column string")
    named = records.join(F.broadcast(columns), "TagName").withColumn("TagName", F.col("column")).select(*R.READING_COLUMNS)
    built = R.build_snapshots(named, [f"channel_{i}" for i in range(len(tags))], with_rejected=True).persist()
    try:
        rejected = built.where(F.col("reason").isNotNull()).groupBy("filename")
        rejected.agg(F.max("device_id").alias("device_id"), F.max("reason").alias("reason")).write.parquet(f"{path}/quarantine")
        snapshots = built.where(F.col("reason").isNull()).withColumn("ts", utc_time(F.col("TimeStamp"))).where("ts is not null")
        totals = snapshots.select("device_id", "filename", "ts", row_total(float_columns(snapshots.schema)).alias("total"))
        sequence_index(totals, ["device_id"], "ts", ["filename"]).write.parquet(f"{path}/series")
    finally:
        built.unpersist()
    series = spark.read.parquet(f"{path}/series")

    sequences = sequence_batches(series, ["device_id"], length, 1).select("x", "y").checkpoint()
    if sequences.isEmpty():
        scored = series.withColumns({
            "warming_up": F.col("seq") < length, "forecast": F.lit(None).cast("double"), "alert": F.lit(False)})
    else:
        start = initial_forecaster(hidden, length, seed=seed, channels=tuple(tags), gate=None, model_name=name, model_id=M.new_model_id())
        fitted, _ = M.fit(spark, sequences, start, epochs)
        record = M.forecaster_record(fitted, saved_at=datetime.now(timezone.utc))
        M.save_checkpoints(spark.createDataFrame([record], M.CHECKPOINT_SCHEMA), f"{path}/checkpoints")
        scored = M.score_trailing(spark, series, M.load_saved(spark, f"{path}/checkpoints", name), ["device_id"])
    return scored.select("device_id", "filename", "ts", "seq", "total", "warming_up", "forecast", "alert")

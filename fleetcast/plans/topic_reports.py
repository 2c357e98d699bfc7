"""Batch jobs over the stored topic: quarantine, redeliveries, missing channels,
latency, event-time ordering, the history append and message encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.channels import HISTORY_COLUMNS
from fleetcast.operators import messages as MS
from fleetcast.operators.forecaster import ModelChoice, find_model, score_trailing
from fleetcast.operators.series import sequence_index
from fleetcast.session import run_dir
from fleetcast.sources.tables import HISTORY_SNAPSHOTS, MODEL_CHECKPOINTS, SENSOR_MESSAGES, read_table
from fleetcast.sources.topic import TOPIC_SCHEMA, decode_messages, quarantine, quarantined
from fleetcast.streaming.monitor import totals_stream


def messages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, SENSOR_MESSAGES).select(*TOPIC_SCHEMA.fieldNames())


def malformed_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages the monitor cannot use, with the reason."""
    return quarantine(messages(spark, base))


def duplicate_messages(spark: SparkSession, base: str) -> DataFrame:
    """Redelivered messages: same key and payload more than once."""
    return MS.duplicate_messages(messages(spark, base))


DUPLICATE_MESSAGES_SQL = """
SELECT key, count(*) AS n_copies, arg_min(partition, (partition, "offset")) AS first_partition,
       arg_min("offset", (partition, "offset")) AS first_offset
FROM sensor_messages GROUP BY key, value HAVING count(*) > 1"""


def missing_channels(spark: SparkSession, base: str) -> DataFrame:
    """Usable messages lacking some channel values."""
    return MS.missing_channels(messages(spark, base))


def delivery_latency(spark: SparkSession, base: str) -> DataFrame:
    """Per robot sensor-to-broker latency."""
    return MS.delivery_latency(messages(spark, base))


def series_index(spark: SparkSession, base: str) -> DataFrame:
    """Usable messages numbered per robot by event time, with late flags."""
    return MS.series_index(messages(spark, base), materialize=True)


def append_log_to_history(spark: SparkSession, base: str, history_path: str | None = None) -> DataFrame:
    """Append decoded topic snapshots to the history table.

    The message rows are written in append mode next to the stored history (existing
    files are not rewritten), bad messages go to a quarantine table, and the result is
    the union of both by column name."""
    path = history_path or run_dir(spark, "history_appended")
    decoded = decode_messages(messages(spark, base)).persist()
    try:
        quarantined(decoded).write.mode("append").parquet(path + "/_quarantine")
        MS.history_rows_from_decoded(decoded).write.mode("append").parquet(path + "/appended")
    finally:
        decoded.unpersist()
    appended = spark.read.parquet(path + "/appended")
    history = read_table(spark, base, HISTORY_SNAPSHOTS)
    return history.unionByName(appended, allowMissingColumns=True).select("device_id", "TimeStamp", *HISTORY_COLUMNS)


def encode_messages(spark: SparkSession, base: str) -> DataFrame:
    """Each history row serialised as the flat JSON message the topic carries."""
    return MS.encode_history(read_table(spark, base, HISTORY_SNAPSHOTS))




def monitor_topic_batch(spark: SparkSession, base: str, model: ModelChoice = 102, offset_range: int = 100_000) -> DataFrame:
    """Batch form of the stream monitor over the stored topic, for backfills: each
    robot's usable messages numbered in offset order, totalled over the model's channels
    and scored over trailing windows. Numbering ranks inside (robot, offset range) groups
    and scoring runs over seq blocks, so a busy robot is spread over many tasks."""
    model = find_model(read_table(spark, base, MODEL_CHECKPOINTS), model)
    totals = totals_stream(messages(spark, base), model.channels, model.gate)
    bucket = F.floor(F.col("offset") / F.lit(offset_range)).cast("long")
    numbered = sequence_index(totals, ["device_id"], "offset", bucket=bucket)
    scored = score_trailing(spark, numbered.select("device_id", "offset", "ts", "seq", "total"), model, ["device_id"])
    return scored.select("device_id", "offset", "ts", "seq", "total", "warming_up", "forecast", "alert")

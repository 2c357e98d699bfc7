"""Batch analytics over topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, COLUMN_OF
from fleetcast.functions.columns import quoted, zero_if_missing
from fleetcast.operators.series import prior_running_max, sequence_index
from fleetcast.session import ensure_checkpoint_dir
from fleetcast.sources.topic import decode_messages, good_messages


def duplicate_messages(messages: DataFrame) -> DataFrame:
    """Groups of messages with the same key and payload (null equal to null) delivered
    more than once, with the first copy by partition then offset. Payloads are compared by
    their SHA-256, so only the digests are shuffled."""
    groups = messages.groupBy("key", F.sha2("value", 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("partition", "offset")).alias("_first")
    )
    return groups.where(F.col("n_copies") > 1).select(
        "key",
        "n_copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


def missing_channels(messages: DataFrame) -> DataFrame:
    """Usable messages lacking some channel values (absent or null; NaN is a value)."""
    good = good_messages(messages)
    names = F.array(*[F.when(quoted(c).isNull(), F.lit(c)) for c in CHANNELS])
    missing = F.filter(names, lambda n: n.isNotNull())
    out = good.select("partition", "offset", "device_id", missing.alias("missing"))
    return out.withColumn("n_missing", F.size("missing")).where(F.col("n_missing") > 0)


def delivery_latency(messages: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per robot: usable messages, mean and max seconds from sensor time to the broker,
    and how many took longer than ``late_seconds``."""
    good = good_messages(messages)
    latency = (F.unix_micros("arrival_ts") - F.unix_micros("ts")) / F.lit(1e6)
    rows = good.select("device_id", latency.alias("lat"))
    return rows.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("lat").alias("mean_latency_s"),
        F.max("lat").alias("max_latency_s"),
        F.count(F.when(F.col("lat") > late_seconds, 1)).alias("n_over_60s"),
    )


def series_index(messages: DataFrame, materialize: bool = False) -> DataFrame:
    """Usable messages numbered per robot by event time (ties by partition, offset), and
    flagged late when an earlier-offset message of the robot has a later time.

    The numbering and the running maximum each read the decoded messages twice; with
    ``materialize`` the narrow decoded table is checkpointed once instead of decoding
    the JSON payloads in every branch."""
    good = good_messages(messages).select("partition", "offset", "device_id", "ts")
    if materialize:
        ensure_checkpoint_dir(messages.sparkSession)
        good = good.checkpoint(eager=True)
    numbered = sequence_index(good, ["device_id"], "ts", ["partition", "offset"])
    flagged = prior_running_max(numbered, ["device_id"], "offset", "ts", "_prior")
    late = F.coalesce(F.col("ts") < F.col("_prior"), F.lit(False))
    return flagged.select("partition", "offset", "device_id", "ts", "seq", late.alias("late"))


def as_history_rows(messages: DataFrame) -> DataFrame:
    """Usable messages in the history layout: device_id, TimeStamp text and the 28
    channels under their history names (null when missing, NaN kept)."""
    return history_rows_from_decoded(decode_messages(messages))


def history_rows_from_decoded(decoded: DataFrame) -> DataFrame:
    """The history layout of the usable rows of already decoded messages."""
    good = decoded.where(F.col("reason").isNull())
    return good.select(
        "device_id", F.col("msg.TimeStamp").alias("TimeStamp"), *[F.col("msg")[c].alias(COLUMN_OF[c]) for c in CHANNELS]
    )


def encode_history(history: DataFrame) -> DataFrame:
    """Each history row as the flat JSON message: TimeStamp then the 28 channels under
    their full names, null and NaN written as 0.0 so no field is left out."""
    payload = F.struct(
        F.col("TimeStamp").alias("TimeStamp"),
        *[zero_if_missing(F.col(COLUMN_OF[c])).alias(c) for c in CHANNELS],
    )
    return history.select("device_id", "TimeStamp", F.to_json(payload).alias("value"))



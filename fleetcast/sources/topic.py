"""The ``sensor_record`` topic: messages with a robot key and a flat JSON snapshot.

Batch and stream readers share one decoder. A message is usable when its key is a
decimal integer (the robot), its value a JSON object and its TimeStamp a valid time;
anything else is quarantined with the first reason that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.channels import CHANNELS
from fleetcast.functions.columns import utc_time

TOPIC = "sensor_record"
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)
# A message published from a file: when, and where in its robot's files it belongs.
PLACE = T.StructType(
    [
        T.StructField("published_at", T.TimestampType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("filename", T.StringType()),
        T.StructField("TimeStamp", T.StringType()),
    ]
)
PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("key", T.StringType()), T.StructField("value", T.StringType()), T.StructField("place", PLACE)]
)


def message_schema(channels=tuple(CHANNELS)) -> T.StructType:
    """Declared schema of the JSON payload: file name, timestamp text, one double per
    channel (field names are the full channel names)."""
    fields = [T.StructField("filename", T.StringType()), T.StructField("TimeStamp", T.StringType())]
    return T.StructType(fields + [T.StructField(c, T.DoubleType()) for c in channels])


def decode_messages(messages: DataFrame, channels=tuple(CHANNELS)) -> DataFrame:
    """Add ``device_id``, ``msg`` (the decoded payload struct), ``ts`` and ``reason``
    (null for usable messages, else 'no key', 'bad json' or 'bad time').

    The payload is read as one field of a larger object with another field behind it. That
    one is only found if the payload is a single whole value, so text after it is noticed.
    A channel whose value is no number is null."""
    device = F.when(F.col("key").rlike(r"^[+-]?[0-9]+$"), F.col("key").try_cast("long"))
    whole = T.StructType([T.StructField("payload", message_schema(channels)), T.StructField("end", T.IntegerType())])
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    framed = F.concat(F.lit('{"payload":'), F.col("value"), F.lit(',"end":1}'))
    decoded = messages.withColumn("device_id", device).withColumn("_whole", F.from_json(framed, whole, options))
    json_ok = F.coalesce(F.col("_whole.end") == 1, F.lit(False)) & F.col("_whole.payload").isNotNull()
    ts = utc_time(F.col("msg.TimeStamp"))
    reason = (
        F.when(F.col("device_id").isNull(), F.lit("no key"))
        .when(~F.col("_json_ok"), F.lit("bad json"))
        .when(ts.isNull(), F.lit("bad time"))
    )
    decoded = decoded.withColumn("_json_ok", json_ok).withColumn("msg", F.col("_whole.payload"))
    return decoded.withColumn("ts", F.when(F.col("_json_ok"), ts)).withColumn("reason", reason).drop("_whole", "_json_ok")


def good_messages(messages: DataFrame, channels=tuple(CHANNELS)) -> DataFrame:
    """Usable messages, flattened: partition, offset, device_id, arrival_ts, ts,
    TimeStamp, filename and one column per channel (full channel names)."""
    d = decode_messages(messages, channels).where(F.col("reason").isNull())
    return d.select(
        "partition",
        "offset",
        "device_id",
        "arrival_ts",
        "ts",
        F.col("msg.TimeStamp").alias("TimeStamp"),
        F.col("msg.filename").alias("filename"),
        *[F.col("msg")[c].alias(c) for c in channels],
    )


def quarantine(messages: DataFrame) -> DataFrame:
    """Unusable messages with partition, offset, key, arrival time and reason."""
    return quarantined(decode_messages(messages))


def quarantined(decoded: DataFrame) -> DataFrame:
    """The unusable rows of already decoded messages."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "arrival_ts", "reason")


def read_topic(spark: SparkSession, source: str, fmt: str = "kafka", options: dict | None = None) -> DataFrame:
    """Read the whole topic as a batch. ``fmt='kafka'`` takes bootstrap servers in
    ``options`` and the topic in ``source``; ``fmt='parquet'`` reads stored messages."""
    if fmt == "kafka":
        opts = {"subscribe": source, "startingOffsets": "earliest", **(options or {})}
        raw = spark.read.format("kafka").options(**opts).load()
        return _from_kafka(raw)
    return spark.read.schema(TOPIC_SCHEMA).parquet(source)


def _from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.lit(None).cast("long").alias("message_id"),
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrival_ts"),
    )


def stream_topic(
    spark: SparkSession,
    source: str,
    fmt: str = "kafka",
    options: dict | None = None,
    max_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream from the earliest offset. Progress is kept in
    the query's checkpoint, so a restart resumes where it stopped. With
    ``fmt='parquet'`` the stream reads message files landing in the ``source`` folder
    (``glob`` selects them; ``max_per_trigger`` caps files per micro-batch)."""
    if fmt == "kafka":
        opts = {"subscribe": source, "startingOffsets": "earliest", **(options or {})}
        if max_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
        return _from_kafka(spark.readStream.format("kafka").options(**opts).load())
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    return reader.parquet(source)


def encode_snapshots(
    snapshots: DataFrame, channels=tuple(CHANNELS), key: str = "device_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Snapshots (file name, TimeStamp text, one column per channel) as topic messages:
    the robot id as the message key, so a robot's messages share a partition and keep
    their order, and a flat JSON object as the value. Missing channels are written as
    0.0 so that no field is left out. The columns ``keep`` stay beside the message."""
    from fleetcast.functions.columns import quoted, zero_if_missing

    payload = F.struct(
        F.col("filename").alias("filename"),
        F.col("TimeStamp").alias("TimeStamp"),
        *[zero_if_missing(quoted(c)).alias(c) for c in channels],
    )
    return snapshots.select(F.col(key).cast("string").alias("key"), F.to_json(payload).alias("value"), *keep)


def published_messages(spark: SparkSession, folder: str, stream: bool = False) -> DataFrame:
    """Messages published as files, as a batch or a stream. The list of files that the
    publishing stream keeps beside them is followed, so what a broken-off attempt left
    behind is not read."""
    reader = spark.readStream if stream else spark.read
    found = reader.schema(PUBLISHED_SCHEMA).parquet(folder)
    return found.select(
        F.lit(None).cast("int").alias("partition"), F.lit(None).cast("long").alias("offset"), "key", "value",
        F.col("place.published_at").alias("arrival_ts"), "place")

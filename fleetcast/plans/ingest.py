"""Ingest jobs: XML files and long-form readings to clean snapshots, with quality and
quarantine reports, plus the CSV history round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetcast.functions.channels import CHANNELS, HISTORY_COLUMNS
from fleetcast.functions.columns import active, quoted, row_total, utc_time
from fleetcast.operators import readings as R
from fleetcast.operators.forecaster import ModelChoice, find_model, score_trailing
from fleetcast.operators.series import sequence_index
from fleetcast.session import run_dir, ship_package
from fleetcast.sources import xml as X
from fleetcast.sources.tables import MODEL_CHECKPOINTS, TAG_READINGS, XML_DOCUMENTS, read_table, stream_table
from fleetcast.sources.topic import encode_snapshots, published_messages


def readings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, TAG_READINGS).select(*R.READING_COLUMNS)


def xml_scan(spark: SparkSession, base: str, target: str | None = None, tasks: int | None = None) -> DataFrame:
    """Landed XML documents to long-form reading records; documents that are not
    well-formed are written to a quarantine list with their path. Give ``tasks`` when few
    parts hold many documents."""
    docs = read_table(spark, base, XML_DOCUMENTS)
    path = target or run_dir(spark, "xml_quarantine")
    ship_package(spark)
    malformed = X.spread(docs, tasks).where(~X.well_formed(F.col("content")))
    malformed.select("path", "device_id", F.lit("malformed").alias("reason")).write.parquet(path)
    return X.xml_records(docs, tasks=tasks)


def xml_quarantine_report(spark: SparkSession, base: str, tasks: int | None = None) -> DataFrame:
    """Per landed XML file: whether it can be ingested and, if not, why."""
    return X.quarantine_report(read_table(spark, base, XML_DOCUMENTS), tasks=tasks)


def dedupe_readings(spark: SparkSession, base: str) -> DataFrame:
    """Distinct reading records with their multiplicity."""
    return R.dedupe_readings(readings(spark, base))


DEDUPE_READINGS_SQL = """
SELECT filename, device_id, TimeStamp, TagName, TagValue, count(*) AS n
FROM tag_readings GROUP BY ALL"""


def cast_tag_values(spark: SparkSession, base: str) -> DataFrame:
    """Reading values read as numbers, leniently."""
    return R.cast_values(readings(spark, base))


CAST_TAG_VALUES_SQL = r"""
SELECT filename, device_id, TimeStamp, TagName, TagValue,
       CASE WHEN regexp_full_match(trim(TagValue), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN CAST(trim(TagValue) AS DOUBLE) END AS value
FROM tag_readings"""


def pivot_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Reading cells carrying two or more distinct texts."""
    return R.pivot_conflicts(readings(spark, base))


PIVOT_CONFLICTS_SQL = """
SELECT filename, max(device_id) AS device_id, TimeStamp, TagName, count(*) AS n_texts,
       list_sort(list(TagValue) FILTER (WHERE TagValue IS NOT NULL)) AS texts
FROM (SELECT DISTINCT filename, device_id, TimeStamp, TagName, TagValue FROM tag_readings
      WHERE TimeStamp IS NOT NULL AND TagName IS NOT NULL)
GROUP BY filename, TimeStamp, TagName HAVING count(*) > 1"""


def tag_inventory(spark: SparkSession, base: str) -> DataFrame:
    """Tag names seen in the readings with their spread and whether they are channels."""
    return R.tag_inventory(readings(spark, base))


TAG_INVENTORY_SQL = "SELECT TagName, count(*) AS n_rows, count(DISTINCT filename) AS n_files, " \
    "count(DISTINCT device_id) AS n_devices, TagName IN (" + ", ".join(f"'{c}'" for c in CHANNELS) + \
    ") AS is_channel FROM tag_readings WHERE TagName IS NOT NULL GROUP BY TagName"


def file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per reading file: records, snapshots, time span and tags."""
    return R.file_summary(readings(spark, base))


FILE_SUMMARY_SQL = """
SELECT filename, max(device_id) AS device_id, count(*) AS n_rows, count(DISTINCT TimeStamp) AS n_snapshots,
       min(try_cast(TimeStamp AS TIMESTAMP)) AS first_ts, max(try_cast(TimeStamp AS TIMESTAMP)) AS last_ts,
       count(DISTINCT TagName) AS n_tags
FROM tag_readings GROUP BY filename"""


def parse_timestamps(spark: SparkSession, base: str) -> DataFrame:
    """Distinct timestamp texts with their UTC times."""
    return R.parse_timestamps(readings(spark, base))


PARSE_TIMESTAMPS_SQL = """
SELECT DISTINCT TimeStamp, try_cast(TimeStamp AS TIMESTAMP) AS ts FROM tag_readings WHERE TimeStamp IS NOT NULL"""


def approx_distinct_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Per robot row count and estimated distinct timestamps."""
    return R.approx_distinct_snapshots(readings(spark, base))


def reading_quality_report(spark: SparkSession, base: str) -> DataFrame:
    """Per reading file dirt counts and the rejection decision."""
    return R.quality_report(readings(spark, base))


READING_QUALITY_REPORT_SQL = r"""
WITH d AS (SELECT filename, device_id, TimeStamp, TagName, TagValue, count(*) AS n,
                  TimeStamp IS NOT NULL AND TagName IS NOT NULL AS keyed
           FROM tag_readings GROUP BY ALL),
c AS (SELECT filename, count(*) FILTER (WHERE k > 1) AS n_conflicts FROM
        (SELECT filename, TimeStamp, TagName, count(*) AS k FROM d WHERE keyed GROUP BY ALL) GROUP BY filename),
f AS (SELECT filename, max(device_id) AS device_id, sum(n)::BIGINT AS n_rows, sum(n - 1)::BIGINT AS n_repeats,
        coalesce(sum(n) FILTER (WHERE NOT keyed), 0)::BIGINT AS n_null_keys,
        coalesce(sum(n) FILTER (WHERE keyed AND TagName NOT IN (""" + ", ".join(f"'{c}'" for c in CHANNELS) + r""")), 0)::BIGINT AS n_extra_tags,
        coalesce(sum(n) FILTER (WHERE keyed AND (TagValue IS NULL OR trim(TagValue) = '')), 0)::BIGINT AS n_missing,
        coalesce(sum(n) FILTER (WHERE keyed AND TagValue IS NOT NULL AND trim(TagValue) <> ''
            AND NOT regexp_full_match(trim(TagValue), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')), 0)::BIGINT AS n_unreadable
      FROM d GROUP BY filename)
SELECT f.*, coalesce(c.n_conflicts, 0)::BIGINT AS n_conflicts, (n_unreadable > 0 OR coalesce(c.n_conflicts, 0) > 0) AS rejected
FROM f LEFT JOIN c USING (filename)"""


def pivot_all_tags(spark: SparkSession, base: str) -> DataFrame:
    """Wide snapshots with one column per tag name found in the data."""
    return R.pivot_all_tags(readings(spark, base))


def score_readings_batch(spark: SparkSession, base: str, model: ModelChoice = 102, target: str | None = None) -> DataFrame:
    """Raw tag readings to per-robot forecasts and alerts in one batch job.

    Snapshots are built from the readings with rejected files left out (and written to
    a quarantine table with the reason), totalled over the model's channels, numbered
    per robot by time then file, scored over trailing windows and written as a table."""
    model = find_model(read_table(spark, base, MODEL_CHECKPOINTS), model)
    path = target or run_dir(spark, "score_readings_batch")
    built = R.build_snapshots(readings(spark, base), CHANNELS, with_rejected=True).persist()
    try:
        rejected = built.where(F.col("reason").isNotNull())
        per_file = rejected.groupBy("filename").agg(F.max("device_id").alias("device_id"), F.max("reason").alias("reason"))
        per_file.write.parquet(path + "/quarantine")
        snaps = built.where(F.col("reason").isNull())
        rows = snaps.withColumn("ts", utc_time(F.col("TimeStamp"))).where(F.col("ts").isNotNull())
        if model.gate:
            rows = rows.where(active(quoted(model.gate)))
        totals = rows.select("device_id", "filename", "ts", row_total(model.channels).alias("total"))
        numbered = sequence_index(totals, ["device_id"], "ts", ["filename"])
        scored = score_trailing(spark, numbered, model, ["device_id"])
        cols = ["device_id", "filename", "ts", "seq", "total", "warming_up", "forecast", "alert"]
        scored.select(*cols).write.parquet(path + "/scored")
    finally:
        built.unpersist()
    return spark.read.parquet(path + "/scored").select(*cols)


HISTORY_CSV_SCHEMA = T.StructType(
    [T.StructField("device_id", T.LongType()), T.StructField("TimeStamp", T.TimestampType())]
    + [T.StructField(c, T.DoubleType()) for c in HISTORY_COLUMNS]
)
CSV_OPTIONS = {"header": "true", "nullValue": "", "nanValue": "NaN", "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def write_history_csv(history: DataFrame, path: str) -> None:
    """Export the history as CSV files with a header: nulls as empty cells, NaN as NaN."""
    history.write.options(**CSV_OPTIONS).option("emptyValue", "").csv(path)


def read_history_csv(spark: SparkSession, path: str, schema: T.StructType = HISTORY_CSV_SCHEMA) -> DataFrame:
    """Read CSV history under a declared schema (no inference); times read as UTC."""
    return spark.read.options(**CSV_OPTIONS).option("timeZone", "UTC").option("mode", "FAILFAST").schema(schema).csv(path)


def xml_readings(docs: DataFrame) -> DataFrame:
    """Long-form readings of landed XML documents, with the robot taken from the
    document row (its landing folder)."""
    records = X.xml_records(docs.select("path", "content"))
    robots = docs.select(F.col("path").alias("filename"), "device_id")
    return records.join(robots, on="filename").select(*R.READING_COLUMNS)


def start_publishing(docs: DataFrame, topic: str, fmt: str = "parquet", options: dict | None = None, checkpoint: str | None = None,
                     tasks: int | None = None, listed_again: bool = False, trigger: dict | None = None) -> StreamingQuery:
    """Publish the snapshots of a stream of XML documents (path, device_id, modified_at,
    content), keyed by robot, as flat JSON objects of file name, timestamp text and the 28
    channels. Files that must be rejected publish nothing.

    With ``fmt="parquet"``, ``topic`` is a folder of message files. The stream's checkpoint
    there knows the documents that have been published, and the folder's own log the message
    files that count, so after a stop or a failure each message is there exactly once. A
    message's ``place`` says when it was published and where in its robot's files it belongs.
    With ``fmt="kafka"``, give a ``checkpoint`` folder; a repeated attempt sends its messages
    again, and file name and timestamp in the message tell repeats.

    A document is one file, so its snapshots are built inside its own row and nothing is
    shuffled. If the landing table can list a file again, ``listed_again`` publishes each
    path and modification time once, for which documents are dealt out by path."""
    if listed_again:
        docs = docs.dropDuplicates(["path", "modified_at"])
    snapshots = X.document_snapshots(docs, CHANNELS, tasks=tasks, keep=["modified_at"])
    # The time of the micro-batch, which a repeated attempt keeps.
    place = F.struct(F.current_timestamp().alias("published_at"), "modified_at", "filename", "TimeStamp")
    messages = encode_snapshots(snapshots.withColumn("place", place), keep=["place"])
    if fmt == "kafka":
        writer = messages.select("key", "value").writeStream.format("kafka").option("topic", topic).options(**(options or {}))
    else:
        writer = messages.writeStream.format("parquet").option("path", topic)
    writer = writer.option("checkpointLocation", checkpoint or f"{topic}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_rejecting(docs: DataFrame, target: str, tasks: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append the documents that cannot be ingested to the list under ``target``, with the reason."""
    # Settled before it is filtered: the filter would otherwise repeat the checks for each record.
    report = X.evaluate_once(X.quarantine_report(docs, tasks=tasks)).where("rejected")
    writer = report.writeStream.format("parquet").option("path", target).option("checkpointLocation", f"{target}/_checkpoint")
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest_to_topic(spark: SparkSession, base: str, target: str | None = None, tasks: int | None = None) -> DataFrame:
    """Producer side of the topic: landed XML files to published snapshot messages. Run again
    with the same ``target``, it publishes what has landed since. Returns all messages."""
    path = target or run_dir(spark, "topic")
    start_publishing(stream_table(spark, base, XML_DOCUMENTS), path, tasks=tasks).awaitTermination()
    return published_messages(spark, path).select("key", "value")


def landed_files(spark: SparkSession, landing: str, max_files: int | None = None) -> DataFrame:
    """XML files as they land in a folder, as a stream; the robot is read from a
    ``device_id=<id>`` folder in the path."""
    reader = spark.readStream.option("wholetext", "true").option("pathGlobFilter", "*.xml")
    reader = reader.option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    path = F.col("_metadata.file_path")
    robot = F.regexp_extract(path, r"device_id=(-?[0-9]+)", 1).cast("long")
    return reader.text(landing).select(
        path.alias("path"), robot.alias("device_id"), F.col("_metadata.file_modification_time").alias("modified_at"), F.col("value").alias("content"))


def build_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Readings pivoted to one row per robot, file and timestamp with the 28 channels in
    channel order (missing cells 0.0), files with an unreadable value or a two-text cell
    left out."""
    return R.build_snapshots(readings(spark, base), CHANNELS)


_DECIMAL_SQL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
BUILD_SNAPSHOTS_SQL = (
    f"""
WITH d AS (SELECT DISTINCT filename, device_id, TimeStamp, TagName, TagValue FROM tag_readings
           WHERE TimeStamp IS NOT NULL AND TagName IS NOT NULL),
bad AS (SELECT filename FROM d WHERE TagValue IS NOT NULL AND trim(TagValue) <> ''
          AND NOT regexp_full_match(trim(TagValue), {_DECIMAL_SQL})
        UNION SELECT filename FROM d GROUP BY filename, TimeStamp, TagName HAVING count(*) > 1),
v AS (SELECT *, CASE WHEN regexp_full_match(trim(TagValue), {_DECIMAL_SQL}) THEN CAST(trim(TagValue) AS DOUBLE) END AS value
      FROM d WHERE filename NOT IN (SELECT filename FROM bad))
SELECT device_id, filename, TimeStamp, """
    + ", ".join(f"coalesce(max(value) FILTER (WHERE TagName = '{c}'), 0.0) AS \"{c}\"" for c in CHANNELS)
    + " FROM v GROUP BY device_id, filename, TimeStamp"
)

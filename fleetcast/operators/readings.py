"""Operators over long-form tag readings: (filename, device_id, TimeStamp, TagName,
TagValue), all text as scanned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS
from fleetcast.functions.columns import decimal_value, strict_decimal_value, trimmed, utc_time, zero_if_missing

READING_COLUMNS = ["filename", "device_id", "TimeStamp", "TagName", "TagValue"]

#: Readings dealt to one partition, as long as that takes no more than MOST_PARTITIONS.
PARTITION_ROWS = 100_000
#: Up to this many partitions (spark.shuffle.sort.bypassMergeThreshold) Spark writes each row
#: straight to its partition's file; with more, a task first gathers its rows in memory.
MOST_PARTITIONS = 200


def dealt(readings: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition readings by ``columns``. Readings take ten times and more of their
    stored size in memory, so the number of partitions follows from their count: sizes on
    disk would put millions of them into one task."""
    partitions = min(readings.count() // PARTITION_ROWS + 1, MOST_PARTITIONS)
    return readings.repartition(partitions, *columns)


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Distinct records compared as raw text (null equals null), with their count ``n``.
    The file is part of the identity, so one record in two files stays twice.

    Nearly all records are distinct, so counting them before the shuffle would only keep
    them in memory."""
    return dealt(readings, *READING_COLUMNS).groupBy(*READING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def cast_values(readings: DataFrame, strict: bool = False, out: str = "value") -> DataFrame:
    """Add the numeric value of TagValue: trimmed, empty means missing. Lenient mode makes
    unreadable text missing; strict mode fails the job on it."""
    fn = strict_decimal_value if strict else decimal_value
    return readings.withColumn(out, fn(F.col("TagValue")))


def _keyed(readings: DataFrame) -> DataFrame:
    return readings.where(F.col("TimeStamp").isNotNull() & F.col("TagName").isNotNull())


def pivot_conflicts(readings: DataFrame) -> DataFrame:
    """Cells (file, timestamp, tag) holding two or more distinct texts, null counting as
    a text, with the sorted non-null texts. Few cells do, so these are picked out first, by
    the first and last record of each sorted cell, and only they are collected."""
    record = F.struct("device_id", "TagValue")
    cell = Window.partitionBy("filename", "TimeStamp", "TagName").orderBy("device_id", "TagValue")
    whole = cell.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = by_snapshot(_keyed(readings)).withColumns({"_first": F.first(record).over(whole), "_last": F.last(record).over(whole)})
    records = ends.where(F.col("_first") != F.col("_last")).select(*READING_COLUMNS).distinct()
    cells = records.groupBy("filename", "TimeStamp", "TagName").agg(
        F.max("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("n_texts"),
        F.array_sort(F.collect_list("TagValue")).alias("texts"),
    )
    return cells.where(F.col("n_texts") > 1).select(
        "filename", "device_id", "TimeStamp", "TagName", "n_texts", "texts"
    )


def tag_inventory(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per tag name: rows, files and robots carrying it, and whether it is a known channel."""
    return (
        readings.where(F.col("TagName").isNotNull())
        .groupBy("TagName")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("filename").alias("n_files"),
            F.countDistinct("device_id").alias("n_devices"),
        )
        .withColumn("is_channel", F.col("TagName").isin(list(channels)))
    )


def file_summary(readings: DataFrame) -> DataFrame:
    """Per file: records, distinct timestamps, time span and distinct tags."""
    ts = utc_time(F.col("TimeStamp"))
    return readings.groupBy("filename").agg(
        F.max("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("TimeStamp").alias("n_snapshots"),
        F.min(ts).alias("first_ts"),
        F.max(ts).alias("last_ts"),
        F.countDistinct("TagName").alias("n_tags"),
    )


def parse_timestamps(readings: DataFrame) -> DataFrame:
    """Each distinct timestamp text and its UTC time."""
    texts = readings.select("TimeStamp").where(F.col("TimeStamp").isNotNull()).distinct()
    return texts.withColumn("ts", utc_time(F.col("TimeStamp")))


def approx_distinct_snapshots(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per robot: exact row count and a HyperLogLog++ estimate of distinct timestamp
    texts (relative standard deviation ``rsd``); sketches merge map-side."""
    return readings.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("TimeStamp", rsd).alias("approx_snapshots"),
    )


def by_snapshot(readings: DataFrame) -> DataFrame:
    """Hash-partition readings by (filename, TimeStamp). Every later grouping here (a
    record, a cell, a snapshot) contains both columns, so this one shuffle serves them
    all; a snapshot holds a few dozen readings, so no partition can be skewed by it."""
    return dealt(readings, "filename", "TimeStamp")


def by_file(readings: DataFrame) -> DataFrame:
    """Hash-partition readings by file, for results that depend on the whole file. A file is
    one scanned document of a few minutes, so no partition can be skewed by it."""
    return dealt(readings, "filename")


def _judged(readings: DataFrame) -> DataFrame:
    """Readings, dealt out by file or snapshot, with ``_value``, whether the text is ``_missing`` or ``_unreadable``, which
    distinct text of its cell (file, timestamp, tag) it is (``_text``, null counting as one)
    and which copy of its record (``_copy``), both from 1. One sort of each partition serves
    both numbers."""
    text = trimmed(F.col("TagValue"))
    cell = Window.partitionBy("filename", "TimeStamp", "device_id", "TagName").orderBy("TagValue")
    record = Window.partitionBy("filename", "TimeStamp", "device_id", "TagName", "TagValue").orderBy("TagValue")
    numbered = readings.withColumn("_text", F.dense_rank().over(cell)).withColumn("_copy", F.row_number().over(record))
    judged = numbered.withColumn("_value", decimal_value(F.col("TagValue"))).withColumn("_missing", F.col("TagValue").isNull() | (text == ""))
    return judged.withColumn("_unreadable", ~F.col("_missing") & F.col("_value").isNull())


def quality_report(readings: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Per file: rows, exact repeats, null keys, extra tags, missing values, unreadable
    values and conflicting cells, and whether the file is rejected (any unreadable
    value or conflict).

    Repeats and conflicts are found within the (filename, TimeStamp) partitioning; the
    per-file counts are then combined map-side."""
    keyed = F.col("TimeStamp").isNotNull() & F.col("TagName").isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    per_file = _judged(by_snapshot(readings)).groupBy("filename").agg(
        F.max("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("n_rows"),
        count(F.col("_copy") > 1).alias("n_repeats"),
        count(~keyed).alias("n_null_keys"),
        count(keyed & ~F.col("TagName").isin(list(channels))).alias("n_extra_tags"),
        count(keyed & F.col("_missing")).alias("n_missing"),
        count(keyed & F.col("_unreadable")).alias("n_unreadable"),
        # A cell conflicts once, at the first copy of its second text.
        count(keyed & (F.col("_text") == 2) & (F.col("_copy") == 1)).alias("n_conflicts"),
    )
    return per_file.select(
        "filename",
        "device_id",
        "n_rows",
        "n_repeats",
        "n_null_keys",
        "n_extra_tags",
        "n_missing",
        "n_unreadable",
        "n_conflicts",
        ((F.col("n_unreadable") > 0) | (F.col("n_conflicts") > 0)).alias("rejected"),
    )


def build_snapshots(
    readings: DataFrame,
    channels: Sequence[str] = CHANNELS,
    with_rejected: bool = False,
    on_conflict: str = "reject",
) -> DataFrame:
    """Pivot readings to one row per (robot, file, timestamp) with one double column per
    channel, missing cells as 0.0, leaving out files that must be rejected (a value
    that is not a number, or a cell with two different texts, extra tags included).

    Readings are shuffled once, by file: conflicts, snapshots and the file's verdict are all
    found within that partitioning. Records with a null filename, TimeStamp or TagName are
    ignored. ``with_rejected`` keeps rejected files' snapshots with a ``reason``.

    ``on_conflict`` chooses what a cell with two texts does: ``"reject"`` the file (the
    default), ``"error"`` fail the job, or ``"max"`` keep the largest value (an
    unreadable value still rejects its file).
    """
    if on_conflict not in ("reject", "error", "max"):
        raise ValueError(f"on_conflict must be 'reject', 'error' or 'max', not {on_conflict!r}")
    judged = _judged(by_file(_keyed(readings).where(F.col("filename").isNotNull())))
    if on_conflict == "error":
        judged = judged.withColumn(
            "_text",
            F.when(
                F.col("_text") > 1,
                F.raise_error(F.concat(F.lit("two readings for one cell in "), F.col("filename"))),
            ).otherwise(F.col("_text")).cast("long"),
        )
    aggs = [F.max(F.col("_text") > 1).alias("_conflict"), F.max("_unreadable").alias("_unreadable")]
    aggs += [F.max(F.when(F.col("TagName") == F.lit(c), F.col("_value"))).alias(c) for c in channels]
    snaps = judged.groupBy("device_id", "filename", "TimeStamp").agg(*aggs)
    file = Window.partitionBy("filename")
    conflict = F.max("_conflict").over(file) if on_conflict in ("reject", "error") else F.lit(False)
    reason = F.when(F.max("_unreadable").over(file), F.lit("unreadable")).when(conflict, F.lit("conflict"))
    flagged = snaps.withColumn("reason", reason)
    filled = [F.col("device_id"), F.col("filename"), F.col("TimeStamp")] + [
        zero_if_missing(F.col(f"`{c}`")).alias(c) for c in channels
    ]
    if with_rejected:
        return flagged.select(*filled, "reason")
    return flagged.where(F.col("reason").isNull()).select(*filled)


def rejected_files(readings: DataFrame) -> DataFrame:
    """Files the snapshot build leaves out, with the reason: 'unreadable' or 'conflict'."""
    q = quality_report(readings)
    reason = F.when(F.col("n_unreadable") > 0, F.lit("unreadable")).when(F.col("n_conflicts") > 0, F.lit("conflict"))
    return q.where("rejected").select("filename", "device_id", reason.alias("reason"))


def pivot_all_tags(readings: DataFrame) -> DataFrame:
    """Wide rows with one column per tag name found in the data (the tag set is discovered
    by a first pass), values read leniently; cells with two readings keep the largest."""
    keyed = cast_values(by_snapshot(_keyed(readings)))
    return keyed.groupBy("device_id", "filename", "TimeStamp").pivot("TagName").agg(F.max("value"))

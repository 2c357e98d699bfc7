"""XML reading files: a ``<Readings>`` root holding ``<Reading>`` records with
``<TimeStamp>``, ``<TagName>`` and ``<TagValue>`` children.

Each document is parsed as one value with a declared schema (``from_xml``), so a
document that is not well-formed is caught as a whole and quarantined instead of
yielding the records before the damage. Attributes and other elements are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.columns import DECIMAL_PATTERN, trimmed
from fleetcast.session import ship_package

READING_FIELDS = ["TimeStamp", "TagName", "TagValue"]
READ_OPTIONS = {"mode": "PERMISSIVE", "ignoreSurroundingSpaces": "true"}


def document_schema(row_tag: str = "Reading") -> T.StructType:
    record = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])
    return T.StructType([T.StructField(row_tag, T.ArrayType(record))])


def parses(document: str | None) -> bool:
    """Whether a text is one well-formed XML document. Nothing is kept of it."""
    if document is None:
        return False
    parser = ElementTree.XMLParser(target=object())
    try:
        parser.feed(document)
        parser.close()
    except (ElementTree.ParseError, ValueError):
        return False
    return True


def well_formed(content: Column) -> Column:
    """Whether documents are well-formed XML, from first to last character. The reader that
    extracts the records passes over what follows the root and what it skips, so it can
    not tell."""

    @F.pandas_udf(T.BooleanType())
    def check(documents: pd.Series) -> pd.Series:
        return documents.map(parses).astype(bool)

    return check(content)


def parse_documents(docs: DataFrame, content: str = "content", row_tag: str = "Reading") -> DataFrame:
    """Add ``records`` (array of reading structs, null when malformed) and ``malformed``."""
    ship_package(docs.sparkSession)
    records = F.from_xml(F.col(content), document_schema(row_tag), READ_OPTIONS)[row_tag]
    checked = docs.withColumn("malformed", ~well_formed(F.col(content)))
    return checked.select(*docs.columns, F.when(~F.col("malformed"), F.coalesce(records, F.array())).alias("records"), "malformed")


def read_xml_files(spark: SparkSession, path: str, glob: str = "*.xml") -> DataFrame:
    """Landed XML files as (path, content): one row per file, read whole."""
    return (
        spark.read.option("wholetext", "true")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .text(path)
        .select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))
    )


def xml_records(
    docs: DataFrame, path: str = "path", content: str = "content", row_tag: str = "Reading", tasks: int | None = None
) -> DataFrame:
    """Long-form reading records of the well-formed documents, ``filename`` = path.
    Repeated records appear as often as they occur; malformed documents give none."""
    ship_package(docs.sparkSession)
    parsed = F.from_xml(F.col(content), document_schema(row_tag), READ_OPTIONS)
    whole = spread(docs, tasks).filter(well_formed(F.col(content)))
    return whole.select(F.col(path).alias("filename"), F.explode(parsed[row_tag]).alias("r")).select(
        "filename", *[F.col("r")[f].alias(f) for f in READING_FIELDS]
    )


def _keyed_records(records: Column) -> Column:
    return F.filter(records, lambda r: r["TimeStamp"].isNotNull() & r["TagName"].isNotNull())


def spread(docs: DataFrame, tasks: int | None) -> DataFrame:
    """Deal documents out to ``tasks`` tasks before they are parsed, which pays for a few
    large files in one part. Without a number they are parsed where they are read."""
    return docs.repartition(tasks) if tasks else docs


def quarantine_report(docs: DataFrame, path: str = "path", row_tag: str = "Reading", tasks: int | None = None) -> DataFrame:
    """Per document: records, and whether and why it is rejected. 'malformed' when not
    well-formed; else 'unreadable' when a trimmed, non-empty TagValue is not a decimal
    number; else 'conflict' when one TimeStamp and TagName carries two distinct records.
    Records without TimeStamp or TagName are ignored for the last two tests.

    All checks run inside the document's own row with array functions, no shuffle: the
    keyed records are sorted, so two distinct records of one cell sit side by side."""
    parsed = parse_documents(spread(docs, tasks), "content", row_tag)
    keyed = F.array_sort(_keyed_records(F.col("records")))
    unreadable = F.exists(
        keyed,
        lambda r: F.coalesce(
            (trimmed(r["TagValue"]) != F.lit("")) & ~trimmed(r["TagValue"]).rlike(DECIMAL_PATTERN), F.lit(False)
        ),
    )
    k = F.col("_keyed")

    def clash(i):
        a, b = F.try_element_at(k, i), F.try_element_at(k, i + 1)
        return (a["TimeStamp"] == b["TimeStamp"]) & (a["TagName"] == b["TagName"]) & ~a["TagValue"].eqNullSafe(
            b["TagValue"]
        )

    conflict = F.exists(F.sequence(F.lit(1), F.greatest(F.size(k) - 1, F.lit(1))), lambda i: F.coalesce(clash(i), F.lit(False)))
    reason = (
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("_unreadable"), F.lit("unreadable"))
        .when(F.size(k) > 1, F.when(conflict, F.lit("conflict")))
    )
    return (
        parsed.select(
            F.col(path).alias("path"),
            "device_id",
            F.coalesce(F.size("records"), F.lit(0)).cast("long").alias("n_records"),
            "malformed",
            keyed.alias("_keyed"),
            unreadable.alias("_unreadable"),
        )
        .select("path", "device_id", "n_records", reason.alias("reason"))
        .select("path", "device_id", "n_records", F.col("reason").isNotNull().alias("rejected"), "reason")
    )


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass each row through a one-element explode. Array functions below index the
    arrays computed here many times per row; the generator keeps the optimiser from
    copying the expressions that compute them into those lambdas."""
    cols = df.columns
    return df.select(F.explode(F.array(F.struct(*cols))).alias("_row")).select("_row.*")


def document_snapshots(
    docs: DataFrame, channels, path: str = "path", row_tag: str = "Reading", tasks: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Snapshots of each well-formed, accepted document, built inside the document's own
    row: one row per timestamp with one double column per channel (missing 0.0).

    A document is one file, so its records never need a shuffle: the keyed records are
    sorted, repeats dropped, the file rejected when a value is unreadable or a
    timestamp and tag carry two texts, and the sorted records split at each new
    timestamp into snapshots. Columns: device_id, filename, TimeStamp, channels, and the
    document's columns ``keep``."""
    from fleetcast.functions.columns import decimal_value

    parsed = evaluate_once(parse_documents(spread(docs, tasks).select(path, "device_id", "content", *keep), "content", row_tag))
    parsed = parsed.where(~F.col("malformed"))
    keyed = F.array_sort(_keyed_records(F.col("records")))
    step1 = evaluate_once(parsed.select(F.col(path).alias("filename"), "device_id", *keep, keyed.alias("_sorted")))
    s = F.col("_sorted")
    def repeats(r, prev):
        return (
            r["TimeStamp"].eqNullSafe(prev["TimeStamp"])
            & r["TagName"].eqNullSafe(prev["TagName"])
            & r["TagValue"].eqNullSafe(prev["TagValue"])
        )

    distinct = F.filter(s, lambda r, i: (i == 0) | ~repeats(r, F.try_element_at(s, i)))
    step2 = evaluate_once(step1.select("filename", "device_id", *keep, distinct.alias("_recs")))
    d = F.col("_recs")
    n = F.size(d)
    unreadable = F.exists(
        d,
        lambda r: F.coalesce(
            (trimmed(r["TagValue"]) != F.lit("")) & ~trimmed(r["TagValue"]).rlike(DECIMAL_PATTERN), F.lit(False)
        ),
    )
    same_cell = F.exists(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))),
        lambda i: F.coalesce(
            (F.try_element_at(d, i)["TimeStamp"] == F.try_element_at(d, i - 1)["TimeStamp"])
            & (F.try_element_at(d, i)["TagName"] == F.try_element_at(d, i - 1)["TagName"]),
            F.lit(False),
        ),
    )
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i == 1) | (F.try_element_at(d, i)["TimeStamp"] != F.try_element_at(d, i - 1)["TimeStamp"]),
    )
    accepted = evaluate_once(
        step2.where((n > 0) & ~unreadable & ~same_cell).select("filename", "device_id", *keep, "_recs", starts.alias("_starts"))
    )
    st = F.col("_starts")

    def snapshot(start, j):
        end = F.coalesce(F.try_element_at(st, j + 2), F.size(F.col("_recs")) + 1)
        cells = F.slice(F.col("_recs"), start, end - start)
        values = F.map_from_entries(
            F.transform(cells, lambda r: F.struct(r["TagName"], decimal_value(r["TagValue"])))
        )
        return F.struct(F.try_element_at(F.col("_recs"), start)["TimeStamp"].alias("TimeStamp"), values.alias("v"))

    snaps = accepted.select("filename", "device_id", *keep, F.explode(F.transform(st, snapshot)).alias("s"))
    return snaps.select(
        "device_id",
        "filename",
        F.col("s.TimeStamp").alias("TimeStamp"),
        *[F.coalesce(F.try_element_at(F.col("s.v"), F.lit(c)), F.lit(0.0)).alias(c) for c in channels],
        *keep,
    )

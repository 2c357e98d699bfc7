"""The stored tables, one Parquet dataset per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TAG_READINGS = "tag_readings"
XML_DOCUMENTS = "xml_documents"
SENSOR_MESSAGES = "sensor_messages"
HISTORY_SNAPSHOTS = "history_snapshots"
HISTORY_ARCHIVE = "history_archive"
MODEL_CHECKPOINTS = "model_checkpoints"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table. Parquet scans prune columns and push filters down."""
    return spark.read.parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table as a stream of the files it is made of and of those still to come."""
    reader = spark.readStream.schema(read_table(spark, base, name).schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    # Streams take folders or patterns; this pattern fits a table in one file as well as a folder.
    return reader.parquet(table_path(base, name)[:-1] + "[t]")

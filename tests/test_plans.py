"""Physical-plan and output-layout properties: column pruning and filter pushdown reach
the Parquet scan, and the per-robot export writes each file in position order."""

import glob
import os
import re

import pandas as pd

from fleetcast.plans import history_reports, ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_columns_they_need(spark, data_root):
    base = f"{data_root}/sf0.01"
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(history_reports.record_counts(spark, base)))
    assert schemas and all(set(s.split(",")) <= {"device_id:bigint", "TimeStamp:string", "speed:double"} for s in schemas)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", _plan(ingest.file_summary(spark, base)))
    assert schemas and all("TagValue" not in s for s in schemas)


def test_filters_reach_the_scan(spark, data_root):
    from pyspark.sql import functions as F

    base = f"{data_root}/sf0.01"
    df = history_reports.active_snapshots(spark, base).where(F.col("device_id") == 4100000017)
    assert "PushedFilters: [IsNotNull(device_id), EqualTo(device_id,4100000017)" in _plan(df)


def test_export_files_are_ordered_by_position(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    out = scratch + "/export"
    rows = history_reports.time_ordered_export(spark, base, target=out)
    total = rows.count()
    seen = 0
    for folder in glob.glob(out + "/device_id=*"):
        for f in glob.glob(folder + "/*.parquet"):
            pos = pd.read_parquet(f, columns=["pos"]).pos.tolist()
            assert pos == sorted(pos)
            seen += len(pos)
    assert seen == total and os.path.isdir(out)


def test_xml_snapshots_need_no_shuffle(spark, data_root):
    from fleetcast.functions.channels import CHANNELS
    from fleetcast.sources.xml import document_snapshots

    docs = spark.read.parquet(f"{data_root}/sf0.01/xml_documents.parquet")
    # Enough input partitions for every core, as a large landing folder has.
    wide = docs.repartition(spark.sparkContext.defaultParallelism * 2).checkpoint(eager=True)
    plan = _plan(document_snapshots(wide, CHANNELS))
    assert "Exchange" not in plan


def test_readings_are_shuffled_once_for_snapshots(spark, data_root):
    plan = _plan(ingest.build_snapshots(spark, f"{data_root}/sf0.01"))
    assert plan.count("Exchange") == 1 and "Join" not in plan

"""The producer side: XML files to published snapshot messages, in batch and as files
land; and the options of the snapshot pivot and sequence cutting."""

import json
import os

import pandas as pd
import pytest

from fleetcast.functions.channels import CHANNELS
from fleetcast.functions.columns import float_columns
from fleetcast.operators import readings as R
from fleetcast.operators.series import sequence_batches
from fleetcast.plans import ingest
from fleetcast.sources import xml as X
from tests import brute_force as ref


def _expected_messages(docs: pd.DataFrame):
    """Rebuild the published snapshots from the documents with ElementTree."""
    out = {}
    for path, device, content in zip(docs.path, docs.device_id, docs.content):
        recs = ref.xml_document(content)
        if recs is None:
            continue
        keyed = [r for r in recs if r[0] is not None and r[1] is not None]
        bad = any(r[2] is not None and r[2].strip() != "" and not ref.DECIMAL.fullmatch(r[2].strip()) for r in keyed)
        distinct = set(keyed)
        if bad or len(distinct) > len({(r[0], r[1]) for r in distinct}):
            continue
        snaps = {}
        for ts, tag, val in distinct:
            cells = snaps.setdefault(ts, {})
            if tag in CHANNELS and val is not None and val.strip() != "":
                cells[tag] = float(val.strip())
        for ts, cells in snaps.items():
            out[(str(device), path, ts)] = tuple(cells.get(c, 0.0) for c in CHANNELS)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_ingest_to_topic_matches_rebuild(spark, data_root, tables, scratch):
    base = f"{data_root}/{tables}"
    got = {}
    for r in ingest.ingest_to_topic(spark, base, target=scratch + "/topic").collect():
        obj = json.loads(r.value)
        assert list(obj) == ["filename", "TimeStamp"] + CHANNELS
        got[(r.key, obj["filename"], obj["TimeStamp"])] = tuple(obj[c] for c in CHANNELS)
    assert got == _expected_messages(pd.read_parquet(f"{base}/xml_documents.parquet"))


def test_ingest_files_as_they_land(spark, scratch):
    landing = os.path.join(scratch, "landing", "device_id=7", "2025-03-03")
    os.makedirs(landing)
    # Made-up XML files for the test; the second arrives after the first run.
    doc = "<Readings><Reading><TimeStamp>2025-03-03T06:00:0{s}.000</TimeStamp><TagName>{t}</TagName><TagValue>{v}</TagValue></Reading></Readings>"
    with open(os.path.join(landing, "a.xml"), "w") as f:
        f.write(doc.format(s=1, t=CHANNELS[0], v="1.5"))
    out = os.path.join(scratch, "topic")
    ingest.start_publishing(ingest.landed_files(spark, os.path.join(scratch, "landing")), out).awaitTermination()
    with open(os.path.join(landing, "b.xml"), "w") as f:
        f.write(doc.format(s=2, t=CHANNELS[1], v="2.5"))
    ingest.start_publishing(ingest.landed_files(spark, os.path.join(scratch, "landing")), out).awaitTermination()
    msgs = sorted((r.key, json.loads(r.value)["TimeStamp"], json.loads(r.value)[CHANNELS[0]], json.loads(r.value)[CHANNELS[1]])
                  for r in spark.read.parquet(out).collect())
    assert msgs == [("7", "2025-03-03T06:00:01.000", 1.5, 0.0), ("7", "2025-03-03T06:00:02.000", 0.0, 2.5)]


def test_read_landed_xml_files(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up files for the test: one good, one cut off, one not XML by name.
    with open(os.path.join(folder, "good.xml"), "w") as f:
        f.write("<Readings><Reading><TimeStamp>t</TimeStamp><TagName>a</TagName><TagValue>1</TagValue></Reading></Readings>")
    with open(os.path.join(folder, "cut.xml"), "w") as f:
        f.write("<Readings><Reading><TimeStamp>t</TimeSt")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("<Readings/>")
    docs = X.read_xml_files(spark, folder)
    assert sorted(os.path.basename(r.path) for r in docs.collect()) == ["cut.xml", "good.xml"]
    rows = X.xml_records(docs).collect()
    assert [(os.path.basename(r.filename), r.TagName, r.TagValue) for r in rows] == [("good.xml", "a", "1")]


def _readings(spark, rows):
    return spark.createDataFrame(rows, "filename string, device_id long, TimeStamp string, TagName string, TagValue string")


def test_conflict_modes(spark):
    # Made-up readings for the test: one cell with two texts.
    df = _readings(spark, [("f", 1, "t", "a", "1.0"), ("f", 1, "t", "a", "2.0"), ("f", 1, "t", "b", "3")])
    assert R.build_snapshots(df, ["a", "b"]).count() == 0
    best = R.build_snapshots(df, ["a", "b"], on_conflict="max").collect()
    assert [(r.a, r.b) for r in best] == [(2.0, 3.0)]
    with pytest.raises(Exception):
        R.build_snapshots(df, ["a", "b"], on_conflict="error").collect()


def test_exclusive_holdout_and_float_columns(spark):
    from datetime import datetime, timedelta

    rows = [(1, datetime(2025, 3, 3) + timedelta(seconds=k), k + 1, float(k + 1)) for k in range(9)]
    s = spark.createDataFrame(rows, "device_id long, ts timestamp, seq long, total double")
    got = sequence_batches(s, ["device_id"], 3, exclude_last=3).collect()
    assert [(r.x, r.y) for r in got] == [([1.0, 2.0, 3.0], [2.0, 3.0, 4.0])]
    assert float_columns(s.schema) == ["total"]


def test_document_snapshots_small_cases(spark):
    from pyspark.sql import functions as F

    # Made-up documents for the test: repeats, an absent and an empty value, a tag
    # outside the channel list, a two-text cell, an unreadable value, a cut-off file.
    rec = "<Reading><TimeStamp>{}</TimeStamp><TagName>{}</TagName>{}</Reading>"
    good = "<Readings>" + "".join([
        rec.format("t1", "a", "<TagValue>1.5</TagValue>"), rec.format("t1", "a", "<TagValue>1.5</TagValue>"),
        rec.format("t1", "b", ""), rec.format("t2", "b", "<TagValue/>"), rec.format("t2", "z", "<TagValue>9</TagValue>"),
        rec.format("t2", "b", "<TagValue/>"), "<Heartbeat/>"]) + "</Readings>"
    clash = "<Readings>" + rec.format("t1", "z", "<TagValue>1.0</TagValue>") + rec.format("t1", "z", "<TagValue>1.00</TagValue>") + "</Readings>"
    bad = "<Readings>" + rec.format("t1", "a", "<TagValue>#ERR</TagValue>") + "</Readings>"
    docs = spark.createDataFrame(
        [("g", 1, good), ("c", 1, clash), ("u", 1, bad), ("m", 1, "<Readings><Reading>")],
        "path string, device_id long, content string",
    )
    got = X.document_snapshots(docs, ["a", "b"]).orderBy("TimeStamp").collect()
    assert [(r.filename, r.TimeStamp, r.a, r.b) for r in got] == [("g", "t1", 1.5, 0.0), ("g", "t2", 0.0, 0.0)]
    same = R.build_snapshots(ingest.xml_readings(docs), ["a", "b"]).orderBy("TimeStamp").collect()
    assert [tuple(r) for r in same] == [tuple(r) for r in got]
    # A cell holding an empty and an absent value has two texts: the file is rejected.
    mixed = "<Readings>" + rec.format("t1", "b", "") + rec.format("t1", "b", "<TagValue/>") + "</Readings>"
    other = spark.createDataFrame([("x", 1, mixed)], "path string, device_id long, content string")
    assert X.document_snapshots(other, ["a", "b"]).count() == 0
    assert other.select(F.lit(1)).count() == 1


def test_history_csv_round_trip(spark, scratch):
    from datetime import datetime

    from fleetcast.functions.channels import HISTORY_COLUMNS
    from fleetcast.plans.ingest import HISTORY_CSV_SCHEMA, read_history_csv, write_history_csv

    # Made-up history rows for the test: a null and a NaN cell, microseconds, a repeat.
    values = [float(i) / 7 for i in range(len(HISTORY_COLUMNS))]
    odd = list(values)
    odd[0], odd[-1] = None, float("nan")
    t = datetime(2025, 3, 3, 6, 0, 0, 123456)
    rows = [(1, t, *values), (1, t, *values), (2, t, *odd)]
    df = spark.createDataFrame(rows, HISTORY_CSV_SCHEMA)
    write_history_csv(df, scratch + "/csv")
    back = read_history_csv(spark, scratch + "/csv").collect()
    key = lambda r: (r.device_id, str(r.TimeStamp), tuple("nan" if v != v else v for v in r[2:]))
    assert sorted(map(key, back)) == sorted(map(key, df.collect()))

"""XML files and topic messages against plain-Python versions of the same work."""

import json
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS, COLUMN_OF
from fleetcast.plans import ingest, topic_reports
from fleetcast.sources import xml as X
from fleetcast.sources.topic import decode_messages
from tests import brute_force as ref
from tests.frames import canonical_rows


def _table(base, name):
    return pd.read_parquet(f"{base}/{name}.parquet")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_xml_scan_matches_element_tree(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    expected = Counter()
    for path, content in zip(*[_table(base, "xml_documents")[c] for c in ("path", "content")]):
        recs = ref.xml_document(content)
        for r in recs or []:
            expected[(path,) + r] += 1
    got = Counter(tuple(r) for r in ingest.xml_scan(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_xml_quarantine_matches_element_tree(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    docs = _table(base, "xml_documents")
    expected = {}
    for path, content in zip(docs["path"], docs["content"]):
        recs = ref.xml_document(content)
        if recs is None:
            expected[path] = (0, "malformed")
            continue
        keyed = [r for r in recs if r[0] is not None and r[1] is not None]
        if any(r[2] is not None and r[2] != "" and not ref.DECIMAL.fullmatch(r[2]) for r in keyed):
            reason = "unreadable"
        elif len(set(keyed)) > len({(r[0], r[1]) for r in keyed}):
            reason = "conflict"
        else:
            reason = None
        expected[path] = (len(recs), reason)
    got = {r.path: (r.n_records, r.reason) for r in ingest.xml_quarantine_report(spark, base).collect()}
    assert got == expected


def test_xml_edge_cases(spark):
    # Made-up documents for the test: attributes, an extra element, empty and absent
    # values, padding, a repeated record and a cut-off document.
    docs = spark.createDataFrame(
        [
            ("a", '<?xml version="1.0"?><Readings><Reading q="1"><TimeStamp> t1 </TimeStamp><TagName>x</TagName>'
                  "<TagValue/></Reading><Heartbeat>1</Heartbeat><Reading><TimeStamp>t1</TimeStamp><TagName>y"
                  "</TagName></Reading><Reading><TimeStamp>t1</TimeStamp><TagName>y</TagName></Reading></Readings>"),
            ("b", "<Readings><Reading><TimeStamp>t1</TimeStamp><TagName>x</TagName><TagValue>1.5</TagValue>"
                  "</Reading><Reading><TimeSt"),
        ],
        "path string, content string",
    )
    rows = sorted(X.xml_records(docs).collect(), key=lambda r: (r.TagName, str(r.TagValue)))
    assert [tuple(r) for r in rows] == [("a", "t1", "x", ""), ("a", "t1", "y", None), ("a", "t1", "y", None)]
    report = {r.path: (r.n_records, r.reason) for r in X.quarantine_report(docs.withColumn("device_id", F.lit(1))).collect()}
    assert report == {"a": (3, None), "b": (0, "malformed")}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_malformed_messages(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    msgs = _table(base, "sensor_messages")
    expected = Counter()
    for r in msgs.itertuples(index=False):
        reason = ref.message(r.key, r.value)[3]
        if reason is not None:
            expected[(r.partition, r.offset, r.key, reason)] += 1
    got = Counter((r.partition, r.offset, r.key, r.reason) for r in topic_reports.malformed_messages(spark, base).collect())
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_missing_channels_and_latency(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    msgs = _table(base, "sensor_messages")
    missing, lat = {}, {}
    for r in msgs.itertuples(index=False):
        device, obj, ts, reason = ref.message(r.key, r.value)
        if reason is not None:
            continue
        gone = [c for c in CHANNELS if obj.get(c) is None]
        if gone:
            missing[(r.partition, r.offset)] = (device, tuple(gone), len(gone))
        arrival = r.arrival_ts.tz_convert("UTC").tz_localize(None).to_pydatetime()
        lat.setdefault(device, []).append((arrival - ts).total_seconds())
    got = {(r.partition, r.offset): (r.device_id, tuple(r.missing), r.n_missing)
           for r in topic_reports.missing_channels(spark, base).collect()}
    assert got == missing
    got_lat = {r.device_id: r for r in topic_reports.delivery_latency(spark, base).collect()}
    assert set(got_lat) == set(lat)
    for d, xs in lat.items():
        r = got_lat[d]
        assert r.n == len(xs)
        assert r.mean_latency_s == pytest.approx(sum(xs) / len(xs), abs=1e-6)
        assert r.max_latency_s == pytest.approx(max(xs), abs=1e-6)
        assert r.n_over_60s == sum(x > 60 for x in xs)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_series_index(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    msgs = _table(base, "sensor_messages")
    good = []
    for r in msgs.itertuples(index=False):
        device, obj, ts, reason = ref.message(r.key, r.value)
        if reason is None:
            good.append((r.partition, r.offset, device, ts))
    df = pd.DataFrame(good, columns=["partition", "offset", "device_id", "ts"])
    expected = {}
    for device, g in df.groupby("device_id"):
        by_time = g.sort_values(["ts", "partition", "offset"])
        seq = {(p, o): i + 1 for i, (p, o) in enumerate(zip(by_time.partition, by_time.offset))}
        by_offset = g.sort_values("offset")
        best = None
        for p, o, t in zip(by_offset.partition, by_offset.offset, by_offset.ts):
            expected[(p, o)] = (device, seq[(p, o)], best is not None and t < best)
            best = t if best is None else max(best, t)
    got = {(r.partition, r.offset): (r.device_id, r.seq, r.late) for r in topic_reports.series_index(spark, base).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_encode_messages_round_trip(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    hist = _table(base, "history_snapshots")
    rows = topic_reports.encode_messages(spark, base).collect()
    assert len(rows) == len(hist)
    got = Counter()
    for r in rows:
        obj = json.loads(r.value)
        assert list(obj) == ["TimeStamp"] + CHANNELS
        assert obj["TimeStamp"] == r.TimeStamp
        got[(r.device_id, r.TimeStamp) + tuple(obj[c] for c in CHANNELS)] += 1
    expected = Counter()
    for rec in hist.to_dict("records"):
        vals = tuple(0.0 if rec[COLUMN_OF[c]] is None or math.isnan(rec[COLUMN_OF[c]]) else rec[COLUMN_OF[c]]
                     for c in CHANNELS)
        expected[(rec["device_id"], rec["TimeStamp"]) + vals] += 1
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_append_log_to_history(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    hist = spark.read.parquet(f"{base}/history_snapshots.parquet")
    expected = canonical_rows(hist.collect())
    for r in _table(base, "sensor_messages").itertuples(index=False):
        device, obj, ts, reason = ref.message(r.key, r.value)
        if reason is None:
            expected.update(canonical_rows([(device, obj["TimeStamp"]) + tuple(
                None if obj.get(c) is None else float(obj[c]) for c in CHANNELS)]))
    got = canonical_rows(topic_reports.append_log_to_history(spark, base).collect())
    assert got == expected


def test_decimal_values_and_strict_mode(spark):
    from fleetcast.operators.readings import cast_values

    df = spark.createDataFrame([(t,) for t in ["1.5", " 2 ", "-1e3", "", None, "#ERR", "n/a", "1,25", "NaN", "1d"]],
                               "TagValue string")
    got = [r.value for r in cast_values(df).collect()]
    assert got == [1.5, 2.0, -1000.0, None, None, None, None, None, None, None]
    with pytest.raises(Exception):
        cast_values(df, strict=True).collect()


# Made-up message payloads: what counts as one JSON object, and which first channel it has.
PAYLOADS = [
    ('{"a": 1}', True), ('{"a": 1} {"a": 2}', False), ('{"a": 1}}', False), ('{"a": 1},{"a": 2}', False), ('{"a": 1}],[{"a": 1}', False),
    ('{"a": "text"}', True), ('{"a": true}', True), ('{"a": {"b": 1}}', True), ('{"a": NaN}', True), (' {"a": null}\n', True), ("{}", True),
    ("{'a': 1}", False), ('{"a": 1', False), ("", False), ("[1]", False), ('[{"a": 1}]', False), ('"text"', False), ("5", False),
    ("null", False), ('{"a": 1} x', False), ('{"a": 1}//x', False), (None, False), ("\x00\x01", False),
]


def test_payload_must_be_one_object(spark):
    time = '"TimeStamp": "2025-03-03T06:00:00"'
    rows = [(i, "7", v and v.replace('"a"', f'{time}, "{CHANNELS[0]}"', 1), ok) for i, (v, ok) in enumerate(PAYLOADS)]
    found = decode_messages(spark.createDataFrame(rows, "i int, key string, value string, ok boolean")).orderBy("i").collect()
    assert [(r.value, r.reason != "bad json") for r in found] == [(r.value, r.ok) for r in found]
    values = [r.msg[CHANNELS[0]] for r in found if r.ok]
    assert values[:4] == [1.0, None, None, None] and math.isnan(values[4]) and values[5:] == [None, None]


READING = "<Reading><TimeStamp>t</TimeStamp><TagName>a</TagName><TagValue>1</TagValue></Reading>"
DOCUMENTS = [  # made-up documents
    f"<Readings><!-- </Readings> -->{READING}</Readings>", f"<Readings>{READING}</Readings >junk", f"<Readings>{READING}</Readings >\n",
    f"<Readings><Heartbeat>&unknown;</Heartbeat>{READING}</Readings>", f"<Readings>{READING}</Readings><!-- end --><?done?>",
    f"<Readings>{READING}</Readings><Readings/>", f"<Readings><Heartbeat a=1/>{READING}</Readings>", f"<Readings>{READING}", "", "junk", None,
    f"<Readings><Other><b></Other></b>{READING}</Readings>", f"<?xml version='1.0' encoding='UTF-8'?><Readings>{READING}</Readings>", "<Readings/>",
    f"<Readings>&lt;&#233;{READING}</Readings>", f"<Readings>\x01{READING}</Readings>", f"<Readings><![CDATA[</Readings>]]>{READING}</Readings>",
]


def test_well_formed_as_element_tree_says(spark):
    docs = spark.createDataFrame([(str(i), 1, d) for i, d in enumerate(DOCUMENTS)], "path string, device_id long, content string")
    expected = {str(i): None if d is None else ref.xml_document(d) for i, d in enumerate(DOCUMENTS)}
    report = {r.path: (r.n_records, r.reason == "malformed") for r in X.quarantine_report(docs).collect()}
    assert report == {path: (len(records or []), records is None) for path, records in expected.items()}
    rows = Counter(r.filename for r in X.xml_records(docs).collect())
    assert rows == Counter({path: len(records) for path, records in expected.items() if records})
    published = {r.filename for r in X.document_snapshots(docs, ["a"]).collect()}
    assert published == set(rows)

"""Alert notifications, the minute trend and published files against plain recomputation."""

import json
import os
from collections import defaultdict
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from fleetcast.functions.channels import CHANNELS
from fleetcast.operators.forecaster import load_forecaster
from fleetcast.operators.rnn import Forecaster
from fleetcast.plans import ingest, live_reports, stream_jobs
from fleetcast.sources.tables import stream_table
from fleetcast.sources.topic import TOPIC_SCHEMA, published_messages, stream_topic
from fleetcast.streaming import sinks
from tests import brute_force as ref


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_notifications_mark_every_change(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    models = pd.read_parquet(f"{base}/model_checkpoints.parquet")
    model = models[models.model_id == 102].iloc[0].to_dict()
    expected = {}
    replay = ref.monitor_replay(pd.read_parquet(f"{base}/sensor_messages.parquet"), 100, model)
    for device, rows in replay.sort_values("seq").groupby("device_id"):
        was = False
        for r in rows.itertuples(index=False):
            if r.alert != was:
                expected[device, r.seq] = ("raised" if r.alert else "cleared", r.offset, r.ts)
            was = r.alert
    got = live_reports.alert_notifications(spark, base).collect()
    assert len(got) == len(expected)
    assert {(r.device_id, r.seq): (r.kind, r.offset, r.ts) for r in got} == expected


def _message(offset, device, minute, total):
    # Made up for the test.
    body = {"filename": "f.xml", "TimeStamp": f"2025-03-03T06:{minute:02d}:10.000", CHANNELS[0]: total}
    return (offset, "t", 0, offset, str(device), json.dumps(body), datetime(2025, 3, 3, 7))


def test_changes_and_trend_do_not_depend_on_batches(spark, scratch):
    # The forecast is the last total, so totals above 450 raise an alert.
    echo = Forecaster(w_in=np.array([1.0]), w_rec=np.zeros((1, 1)), b=np.zeros(1), w_out=np.ones(1), b_out=0.0,
                      length=1, channels=(CHANNELS[0],))
    landing = f"{scratch}/landing"
    parts = [[_message(0, 7, 1, 500.0), _message(1, 7, 2, 600.0)], [_message(2, 7, 2, 600.0), _message(3, 7, 3, 1.0)],
             [_message(4, 7, 1, 100.0), _message(5, 8, 1, 2.0), (6, "t", 0, 6, "7", "not json", None)]]
    for k, rows in enumerate(parts):
        spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"p{k}"))
        source = stream_topic(spark, landing + "/*", fmt="parquet", max_per_trigger=1)
        stream_jobs.start_monitor(spark, source, f"{scratch}/out", echo, notify=True).awaitTermination()
        live_reports.start_minute_trend(spark, source, f"{scratch}/out").awaitTermination()
    sent = live_reports.read_notifications(spark, f"{scratch}/out").orderBy("seq").collect()
    assert [(r.device_id, r.seq, r.kind, r.forecast) for r in sent] == [(7, 1, "raised", 500.0), (7, 4, "cleared", 1.0)]
    trend = live_reports.read_minute_trend(spark, f"{scratch}/out").collect()
    # The second 600 is a redelivery; the late 100 belongs to the first minute.
    assert {(r.device_id, r.minute.minute): tuple(r)[2:] for r in trend} == {
        (7, 1): (2, 300.0, 100.0, 500.0), (7, 2): (1, 600.0, 600.0, 600.0), (7, 3): (1, 1.0, 1.0, 1.0), (8, 1): (1, 2.0, 2.0, 2.0)}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_minute_trend(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    messages = pd.read_parquet(f"{base}/sensor_messages.parquet")
    plain = ref.monitor_replay(messages, 100, None).merge(messages[["partition", "offset", "key", "value"]].drop_duplicates(), on=["partition", "offset"])
    plain = plain.drop_duplicates(["key", "value"])
    expected = defaultdict(list)
    for r in plain.itertuples(index=False):
        expected[r.device_id, pd.Timestamp(r.ts).floor("min")].append(r.total)
    got = {(r.device_id, pd.Timestamp(r.minute)): r for r in live_reports.live_minute_trend(spark, base).collect()}
    assert set(got) == set(expected)
    for k, totals in expected.items():
        assert got[k].n == len(totals) and got[k].max_total == pytest.approx(max(totals))
        assert got[k].mean_total == pytest.approx(sum(totals) / len(totals))


def _ordered(rows, modified):
    """Whether every robot's rows follow the files' modification times, names and times."""
    order = defaultdict(list)
    for key in sorted(rows):
        order[key[0]].append((modified[rows[key].filename], rows[key].filename, rows[key].ts))
    return all(found == sorted(found) for found in order.values())


def test_files_are_published_once_and_monitored_in_order(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{base}/xml_documents.parquet")
    modified = {r.path: r.modified_at for r in docs.select("path", "modified_at").collect()}
    keyed = lambda df: {(r.device_id, r.seq): r for r in df.collect()}
    whole = keyed(live_reports.landed_files_to_alerts(spark, base))
    assert whole and _ordered(whole, modified)

    # The same files landing in two parts, with a run after each and one too many.
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{base}/model_checkpoints.parquet").write.parquet(f"{tables}/model_checkpoints.parquet")
    middle = docs.selectExpr("percentile_approx(modified_at, 0.5)").first()[0]
    sizes = []
    for part in (docs.where(docs.modified_at <= middle), docs.where(docs.modified_at > middle), docs.limit(0)):
        part.coalesce(1).write.mode("append").parquet(f"{tables}/xml_documents.parquet")
        halves = keyed(live_reports.landed_files_to_alerts(spark, tables, folder=f"{scratch}/run"))
        sizes.append(len(halves))
    assert halves == whole and 0 < sizes[0] < sizes[1] == sizes[2]


def test_ingested_messages_can_be_monitored(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    counts = [ingest.ingest_to_topic(spark, base, scratch + "/topic").count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
    model = load_forecaster(spark.read.parquet(f"{base}/model_checkpoints.parquet"), 102)
    rows = live_reports.monitor_published(spark, scratch + "/topic", scratch + "/monitor", model)
    assert rows.count() == counts[0]


def test_a_file_listed_again_is_published_once(spark, data_root, scratch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/xml_documents.parquet")
    counts = []
    for _ in range(2):
        docs.write.mode("append").parquet(scratch + "/xml_documents.parquet")
        landed = stream_table(spark, scratch, "xml_documents")
        ingest.start_publishing(landed, scratch + "/topic", listed_again=True).awaitTermination()
        counts.append(published_messages(spark, scratch + "/topic").count())
    assert counts[0] == counts[1] > 0


def test_alert_topic_elsewhere_may_repeat_messages(spark, scratch):
    # Made-up changes; files stand in for a topic that cannot take messages back.
    changes = spark.createDataFrame(
        [(7, 5, "raised", 9, datetime(2025, 3, 3, 7), 1.0, float("nan")), (7, 8, "cleared", 12, datetime(2025, 3, 3, 8), 2.0, 3.0)],
        sinks.NOTICE_SCHEMA)
    topic = sinks.AlertTopic(scratch + "/alerts", format="parquet")
    for _ in range(2):
        topic.send(sinks.notifications(changes))
    sent = spark.read.parquet(scratch + "/alerts")
    assert sent.count() == 4 and {r.key for r in sent.collect()} == {"7"}
    got = sinks.decode_notifications(sent).orderBy("seq").collect()
    assert [(r.seq, r.kind, r.ts) for r in got] == [(5, "raised", datetime(2025, 3, 3, 7)), (8, "cleared", datetime(2025, 3, 3, 8))]
    assert got[0].forecast != got[0].forecast

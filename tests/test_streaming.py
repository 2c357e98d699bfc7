"""The stream monitor against a plain replay of the topic in offset order, and its
behaviour across micro-batches and restarts."""

import json
from datetime import datetime
import math
import os

import numpy as np
import pandas as pd
import pytest

from fleetcast.functions.channels import CHANNELS
from fleetcast.plans import stream_jobs, topic_reports
from fleetcast.sources.topic import TOPIC_SCHEMA, stream_topic
from fleetcast.streaming.sinks import read_appended, read_state
from fleetcast.streaming.robot_table import RobotTable
from tests import brute_force as ref


def _model_row(base, model_id=102):
    m = pd.read_parquet(f"{base}/model_checkpoints.parquet")
    return m[m.model_id == model_id].iloc[0].to_dict()


def _close(a, b):
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)):
        return (a is None and b is None) or (a is not None and b is not None and math.isnan(a) and math.isnan(b))
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_monitor_topic_matches_replay(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    row = _model_row(base)
    expected = ref.monitor_replay(pd.read_parquet(f"{base}/sensor_messages.parquet"), 100, row)
    got = {(r.device_id, r.seq): r for r in stream_jobs.monitor_topic(spark, base).collect()}
    assert len(got) == len(expected)
    for e in expected.itertuples(index=False):
        g = got[(e.device_id, e.seq)]
        assert g.offset == e.offset and g.total == pytest.approx(e.total, rel=1e-12)
        assert g.warming_up == (e.seq < 100)
        assert _close(g.forecast, None if e.seq < 100 else e.forecast) and g.alert == e.alert


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_tables_match_replay(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    msgs = pd.read_parquet(f"{base}/sensor_messages.parquet")
    plain = ref.monitor_replay(msgs, 100, None)
    seqs = {(r.partition, r.offset): (r.device_id, r.seq) for r in stream_jobs.stream_sequence(spark, base).collect()}
    assert seqs == {(e.partition, e.offset): (e.device_id, e.seq) for e in plain.itertuples(index=False)}

    windows = {(r.device_id, r.seq): list(r.window) for r in stream_jobs.stream_count_windows(spark, base).collect()}
    full = plain[plain.seq >= 100]
    assert set(windows) == {(e.device_id, e.seq) for e in full.itertuples(index=False)}
    for e in full.itertuples(index=False):
        assert windows[(e.device_id, e.seq)] == pytest.approx(e.window, rel=1e-12)

    state = {r.device_id: r for r in stream_jobs.stream_device_state(spark, base).collect()}
    for device, g in plain.groupby("device_id"):
        s = state[device]
        assert s.seq == len(g) and s.last_offset == g.offset.max()
        assert list(s.buffer) == pytest.approx(list(g.sort_values("seq").total)[-100:], rel=1e-12)

    late = {(r.device_id, r.offset): r.lateness_s for r in stream_jobs.stream_late_arrivals(spark, base).collect()}
    expected_late = {}
    for device, g in plain.sort_values("offset").groupby("device_id"):
        best = None
        for o, t in zip(g.offset, g.ts):
            if best is not None and t < best:
                expected_late[(device, o)] = (best - t).total_seconds()
            best = t if best is None else max(best, t)
    assert set(late) == set(expected_late)
    for k, v in expected_late.items():
        assert late[k] == pytest.approx(v, abs=1e-6)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_board_counts_feed_and_points(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    expected = ref.monitor_replay(pd.read_parquet(f"{base}/sensor_messages.parquet"), 100, _model_row(base))
    last = expected.sort_values("seq").groupby("device_id").tail(1)
    board = {r.device_id: r for r in stream_jobs.device_status_board(spark, base).collect()}
    assert {d: (r.seq, r.offset) for d, r in board.items()} == {
        e.device_id: (e.seq, e.offset) for e in last.itertuples(index=False)}
    counts = {r.device_id: r for r in stream_jobs.stream_alert_counts(spark, base).collect()}
    for device, g in expected.groupby("device_id"):
        c = counts[device]
        assert (c.n_messages, c.n_scored, c.n_alerts) == (len(g), int((g.seq >= 100).sum()), int(g.alert.sum()))
        assert c.last_alert_ts == (g[g.alert].ts.max() if g.alert.any() else None)
    feed = stream_jobs.alert_feed(spark, base).collect()
    assert sorted((r.device_id, r.seq) for r in feed) == sorted(
        (e.device_id, e.seq) for e in expected[expected.alert].itertuples(index=False))
    points = {(r.device_id, r.seq): (r.x1, r.y1, r.x2, r.y2) for r in stream_jobs.forecast_points(spark, base).collect()}
    for e in expected.itertuples(index=False):
        y2 = 0 if e.seq < 100 else (None if math.isnan(e.forecast) else int(e.forecast))
        assert points[(e.device_id, e.seq)] == (e.seq, int(e.total), e.seq + 1, y2)


def test_stopped_replay_keeps_every_message_once(spark, data_root, scratch):
    table = spark.read.parquet(f"{data_root}/sf0.01/sensor_messages.parquet")
    table.repartition(5).write.parquet(scratch + "/topic")
    source = stream_topic(spark, scratch + "/topic", fmt="parquet", max_per_trigger=1)
    copied = [stream_jobs.replay_topic(spark, source, scratch + "/copy", stop_after).count() for stop_after in (1, 2, None)]
    assert 0 < copied[0] < copied[1] <= copied[2] == table.count()
    got = stream_jobs.replay_topic(spark, source, scratch + "/copy")
    assert got.exceptAll(table.select(*got.columns)).isEmpty()


def _messages(device, start_offset, values, late_ts=None):
    # Made-up messages for the test: one robot, totals chosen per message.
    rows = []
    for k, v in enumerate(values):
        payload = {"filename": "f.xml", "TimeStamp": f"2025-03-03T06:00:{k:02d}.000", CHANNELS[0]: v}
        if late_ts is not None and k == 0:
            payload["TimeStamp"] = late_ts
        rows.append((start_offset + k, "t", 0, start_offset + k, str(device), json.dumps(payload),
                     datetime(2025, 3, 3, 6, 10)))
    return rows


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TOPIC_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_stream_restart_keeps_numbering_and_windows(spark, scratch):
    from fleetcast.operators.rnn import Forecaster

    model = Forecaster(w_in=np.array([0.5, -0.25]), w_rec=np.array([[0.5, 0.0], [0.25, 0.5]]), b=np.array([0.0, 1.0]),
                       w_out=np.array([2.0, -1.0]), b_out=0.5, length=3, channels=(CHANNELS[0],))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    os.makedirs(landing)
    _land(spark, landing, "p1", _messages(7, 0, [4.0, 8.0]))
    _land(spark, landing, "p2", _messages(7, 2, [-4.0]))

    def run():
        src = stream_topic(spark, landing + "/*", fmt="parquet", max_per_trigger=1)
        stream_jobs.start_monitor(spark, src, out, model).awaitTermination()

    run()
    _land(spark, landing, "p3", _messages(7, 3, [2.0], late_ts="2025-03-03T05:00:00.000"))
    run()
    run()
    scored = read_appended(spark, out + "/scored").orderBy("seq").collect()
    assert [r.seq for r in scored] == [1, 2, 3, 4]
    # The state resets for every window: forecasts of [4, 8, -4] and [8, -4, 2].
    assert [r.forecast for r in scored] == [None, None, -0.5, pytest.approx(2.0)]
    state = read_state(spark, out).collect()[0]
    assert state.seq == 4 and list(state.buffer) == [8.0, -4.0, 2.0]
    assert read_appended(spark, out + "/alerts").count() == 0
    # Large totals drive the forecast out of the band; a restart with nothing new must
    # not write those alerts again.
    _land(spark, landing, "p4", _messages(7, 4, [1000.0, 1000.0]))
    run()
    run()
    alerts = sorted((r.seq, r.forecast) for r in read_appended(spark, out + "/alerts").collect())
    assert [a[0] for a in alerts] == [5, 6] and all(a[1] > 450 for a in alerts)
    counts = read_state(spark, out).collect()[0]
    assert (counts.seq, counts.n_alerts) == (6, 2)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_equals_batch_backfill(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    stream = {(r.device_id, r.seq): r for r in stream_jobs.monitor_topic(spark, base).collect()}
    batch = {(r.device_id, r.seq): r for r in topic_reports.monitor_topic_batch(spark, base, offset_range=500).collect()}
    assert set(stream) == set(batch)
    for k, s in stream.items():
        b = batch[k]
        assert (s.offset, s.ts, s.total, s.warming_up, s.alert) == (b.offset, b.ts, b.total, b.warming_up, b.alert)
        assert _close(s.forecast, b.forecast)


def test_progress_reports_message_counts(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    table = pd.read_parquet(f"{base}/sensor_messages.parquet")
    usable = sum(ref.message(k, v)[3] is None for k, v in zip(table.key, table.value))
    src = stream_jobs.stored_topic_stream(spark, base)
    q = stream_jobs.start_snapshot_log(spark, src, scratch + "/log")
    q.awaitTermination()
    by_batch = {p["batchId"]: p["observedMetrics"]["decode_counts"] for p in q.recentProgress if p.get("observedMetrics")}
    metrics = list(by_batch.values())
    assert sum(m["usable"] for m in metrics) == usable
    assert sum(m["quarantined"] for m in metrics) == len(table) - usable


def test_a_batch_rewrites_only_the_parts_it_touches(spark, scratch):
    schema = "device_id long, seq long"
    table = RobotTable(spark, scratch + "/t", parts=8)
    rows = lambda ids, seq: spark.createDataFrame([(i, seq) for i in ids], schema)
    put = lambda new, batch: table.write(new, table.touched(new, batch), batch)
    put(rows(range(100), 0), 0)
    one = rows([5], 1)
    [part] = table.touched(one, 1)
    rest = table.read(schema, [part], before=1).where("device_id <> 5").checkpoint()
    table.write(rest.union(one), [part], 1)
    assert [b for b in table.index().values()].count(1) == 1
    # A repeated batch sees the table as it was before it.
    assert {r.seq for r in table.read(schema, before=1).collect()} == {0}
    now = RobotTable(spark, scratch + "/t").read(schema).collect()  # made with another number of parts
    assert {r.device_id: r.seq for r in now} == {i: int(i == 5) for i in range(100)}
    for batch in range(2, 15):  # the first versions are removed on the way
        table.write(rest.union(rows([5], batch)).checkpoint(), [part], batch)
    assert not os.path.exists(f"{scratch}/t/rows/batch=2/part={part}") and os.path.exists(f"{scratch}/t/rows/batch=0/part={(part + 1) % 8}")
    assert table.read(schema).where("device_id = 5").first().seq == 14

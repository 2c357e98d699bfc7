"""Training jobs: saved models reproduce what the job reports, and training lowers the
loss; plus the monitor's text output."""

import numpy as np
import pytest

from fleetcast.operators import forecaster as M
from fleetcast.operators.rnn import loss_and_gradient
from fleetcast.plans import forecasting, history_reports, stream_jobs
from tests import brute_force as ref


def test_train_forecaster_saves_what_it_reports(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    pairs = forecasting.train_forecaster(spark, base, hidden=4, epochs=12, every=3, target=scratch + "/t").collect()
    model = M.load_checkpoints(spark, scratch + "/t/checkpoints", model_name="trained").collect()
    assert len(model) == 1 and model[0].step == 12 and model[0].hidden == 4
    row = model[0].asDict()
    history = spark.read.parquet(scratch + "/t/loss_history").orderBy("epoch").collect()
    assert [h.epoch for h in history] == [0, 3, 6, 9]
    assert history[-1].sse < history[0].sse
    series = history_reports.training_series(spark, base).toPandas()
    by_device = {}
    for p in pairs:
        by_device.setdefault(p.device_id, {})[p.step] = (p.actual, p.forecast)
    for device, steps in by_device.items():
        totals = series[series.device_id == device].sort_values("seq").total.tolist()
        x, y = totals[-101:-1], totals[-100:]
        out = ref.rnn_outputs(row, x)
        assert [steps[k + 1][0] for k in range(100)] == pytest.approx(y)
        assert [steps[k + 1][1] for k in range(100)] == pytest.approx(out, rel=1e-9)


def test_per_device_forecasters_lower_each_loss(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    summary = forecasting.per_device_forecasters(spark, base, epochs=5, target=scratch + "/p").collect()
    assert summary and all(r.sse_end < r.sse_start for r in summary)
    saved = {r.model_name: r for r in M.load_checkpoints(spark, scratch + "/p").collect()}
    series = history_reports.training_series(spark, base).toPandas()
    for r in summary:
        model = M.forecaster_from_row(saved[r.model_name])
        totals = series[series.device_id == r.device_id].sort_values("seq").total.to_numpy()
        k = (len(totals) - 1) // 100
        x = np.array([totals[b * 100 : b * 100 + 100] for b in range(k)])
        y = np.array([totals[b * 100 + 1 : b * 100 + 101] for b in range(k)])
        assert r.n_sequences == k
        assert loss_and_gradient(model, x, y)[0] == pytest.approx(r.sse_end, rel=1e-9)


def test_status_messages_describe_each_monitored_row(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = stream_jobs.status_messages(spark, base).collect()
    scored = {(r.device_id, r.seq): r for r in stream_jobs.monitor_topic(spark, base).collect()}
    assert len(rows) == len(scored)
    for r in rows:
        s = scored[(r.device_id, r.seq)]
        assert r.metric_text.startswith(f"Reading {r.seq}: ")
        assert (r.prediction_text is None) == s.warming_up
        if not s.warming_up:
            assert ("exceeds" in r.alert_text) == s.alert

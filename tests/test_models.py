"""Forecaster arithmetic and the Spark model jobs against plain NumPy and Python computations."""

import math
from dataclasses import replace
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from fleetcast.operators import forecaster as M
from fleetcast.operators.rnn import AdamState, Forecaster, adam_step, initial_forecaster, loss_and_gradient, predict
from fleetcast.plans import forecasting, ingest, topic_reports
from tests import brute_force as ref
from tests.frames import duckdb_rows


def two_unit(length=3):
    return Forecaster(w_in=np.array([0.5, -0.25]), w_rec=np.array([[0.5, 0.0], [0.25, 0.5]]), b=np.array([0.0, 1.0]),
                      w_out=np.array([2.0, -1.0]), b_out=0.5, length=length)


def test_forward_pass_and_loss():
    assert predict(two_unit(), [4, 8, -4, 2])[0].tolist() == [4.5, 10.5, -0.5, 2.5]
    loss, _ = loss_and_gradient(two_unit(), [[4, 8, -4]], [[8, -4, 2]])
    assert loss == 228.75


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(3)
    m = two_unit()
    x, y = rng.normal(size=(4, 6)) * 3, rng.normal(size=(4, 6)) * 3
    _, grad = loss_and_gradient(m, x, y)
    theta = m.flat()
    for k in range(len(theta)):
        d = np.zeros_like(theta)
        d[k] = 1e-6
        num = (loss_and_gradient(m.with_flat(theta + d), x, y)[0] - loss_and_gradient(m.with_flat(theta - d), x, y)[0]) / 2e-6
        assert num == pytest.approx(grad[k], rel=1e-5, abs=1e-5)


def _model_row(base, model_id=103):
    m = pd.read_parquet(f"{base}/model_checkpoints.parquet")
    return m[m.model_id == model_id].iloc[0].to_dict()


def _sequences(base):
    cols, rows = duckdb_rows(base, forecasting.TRAINING_SEQUENCES_SQL)
    return pd.DataFrame(rows, columns=cols)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def test_predict_and_loss_match_plain_python(spark, tables):
    row = _model_row(tables)
    seqs = _sequences(tables)
    got = {(r.device_id, r.batch_id): r.prediction for r in forecasting.predict_sequence(spark, tables).collect()}
    assert len(got) == len(seqs)
    per_device = {}
    for s in seqs.itertuples(index=False):
        out = ref.rnn_outputs(row, list(s.x))
        assert list(got[(s.device_id, s.batch_id)]) == pytest.approx(out, rel=1e-9)
        sse = sum((p - t) ** 2 for p, t in zip(out, s.y))
        n, total = per_device.get(s.device_id, (0, 0.0))
        per_device[s.device_id] = (n + 1, total + sse)
    loss = {r.device_id: r for r in forecasting.forecast_loss(spark, tables).collect()}
    assert set(loss) == set(per_device)
    for d, (n, sse) in per_device.items():
        assert (loss[d].n_sequences, loss[d].n) == (n, n * 100)
        assert loss[d].sse == pytest.approx(sse, rel=1e-9) and loss[d].mse == pytest.approx(sse / (n * 100), rel=1e-9)


def test_holdout_and_next_forecast_match_plain_python(spark, tables):
    row = _model_row(tables)
    cols, rows = duckdb_rows(tables, forecasting.HOLDOUT_SEQUENCE_SQL)
    test = pd.DataFrame(rows, columns=cols)
    pairs = {(r.device_id, r.step): r for r in forecasting.forecast_vs_actual(spark, tables).collect()}
    assert len(pairs) == 100 * len(test)
    losses = {r.device_id: r for r in forecasting.holdout_loss(spark, tables).collect()}
    for t in test.itertuples(index=False):
        out = ref.rnn_outputs(row, list(t.x))
        for k in range(100):
            p = pairs[(t.device_id, k + 1)]
            assert p.actual == t.y[k] and p.forecast == pytest.approx(out[k], rel=1e-9)
        sse = sum((a - b) ** 2 for a, b in zip(out, t.y))
        assert losses[t.device_id].sse == pytest.approx(sse, rel=1e-9) and losses[t.device_id].n == 100
    # The latest window of each robot is the holdout target sequence.
    nxt = {r.device_id: r for r in forecasting.next_forecast_per_device(spark, tables).collect()}
    for t in test.itertuples(index=False):
        fc = ref.rnn_outputs(row, list(t.y))[-1]
        assert nxt[t.device_id].forecast == pytest.approx(fc, rel=1e-9)
        assert nxt[t.device_id].alert == (math.isnan(fc) or fc < -200 or fc > 450)


def test_gradient_and_fit_match_numpy(spark, tables):
    model = M.forecaster_from_row(_model_row(tables))
    seqs = _sequences(tables)
    x, y = ref.stack(seqs.x), ref.stack(seqs.y)
    loss, grad = loss_and_gradient(model, x, y)
    got = {(r.param, r.i, r.j): r.grad for r in forecasting.loss_gradient(spark, tables).collect()}
    want = dict(zip(model.param_index(), grad))
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9 * np.abs(grad).max())

    theta, state, hist = model.flat(), AdamState(np.zeros_like(model.flat()), np.zeros_like(model.flat())), []
    for e in range(3):
        theta = adam_step(theta, loss_and_gradient(model.with_flat(theta), x, y)[1], state)
        hist.append(loss_and_gradient(model.with_flat(theta), x, y)[0])
    fitted = {(r.param, r.i, r.j): r.value for r in forecasting.fit_from_checkpoint(spark, tables, epochs=3).collect()}
    for k, v in zip(model.param_index(), theta):
        assert fitted[k] == pytest.approx(v, rel=1e-7, abs=1e-9)
    lh = forecasting.loss_history(spark, tables, epochs=3, every=1).orderBy("epoch").collect()
    assert [r.epoch for r in lh] == [0, 1, 2]
    assert [r.sse for r in lh] == pytest.approx(hist, rel=1e-9)
    assert all(r.n == x.size and r.mse == pytest.approx(r.sse / x.size) for r in lh)


def test_gradient_is_the_same_on_one_and_many_partitions(spark, data_root):
    base = f"{data_root}/sf0.1"
    model = M.forecaster_from_row(_model_row(base))
    seqs = spark.createDataFrame(_sequences(base)[["x", "y"]])
    one = M.gradient_pass(spark, seqs.coalesce(1), model)
    many = M.gradient_pass(spark, seqs.repartition(5), model)
    assert one[0] == pytest.approx(many[0], rel=1e-12) and one[1] == many[1]
    assert np.allclose(one[2], many[2], rtol=1e-10, atol=0)


def test_model_round_trip(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    back = forecasting.model_round_trip(spark, base, target=scratch + "/ck")
    src = spark.read.parquet(f"{base}/model_checkpoints.parquet")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.select(*back.columns).collect()))
    latest = M.load_checkpoints(spark, scratch + "/ck", model_name="band-watch").collect()
    assert [r.step for r in latest] == [100]
    older = M.load_checkpoints(spark, scratch + "/ck", model_name="band-watch", step=50).collect()
    assert [r.model_id for r in older] == [101]


def test_per_key_fit_matches_numpy(spark):
    rng = np.random.default_rng(11)
    # Made-up sequences for the test: key 1 has many sequences, key 2 one.
    rows = [(1, rng.normal(size=4).tolist(), rng.normal(size=4).tolist()) for _ in range(9)]
    rows += [(2, rng.normal(size=4).tolist(), rng.normal(size=4).tolist())]
    numbered = [(*r, i) for i, r in enumerate(rows)]
    seqs = spark.createDataFrame(numbered, "device_id long, x array<double>, y array<double>, batch_id long").repartition(4)
    template = initial_forecaster(3, 4, seed=0)
    got = {r.device_id: r for r in M.fit_per_key(spark, seqs, "device_id", template, epochs=3, seed=5, bundle=4).collect()}
    for key in (1, 2):
        x = ref.stack([r[1] for r in rows if r[0] == key])
        y = ref.stack([r[2] for r in rows if r[0] == key])
        start = initial_forecaster(3, 4, seed=5 * 1_000_003 + key % 1_000_003)
        theta = start.flat()
        state = AdamState(np.zeros_like(theta), np.zeros_like(theta))
        first = loss_and_gradient(start, x, y)[0]
        for _ in range(3):
            theta = adam_step(theta, loss_and_gradient(start.with_flat(theta), x, y)[1], state)
        assert got[key].n_sequences == len(x)
        assert got[key].sse_start == pytest.approx(first, rel=1e-9)
        assert list(got[key].theta) == pytest.approx(theta.tolist(), rel=1e-7, abs=1e-12)
        assert got[key].sse_end == pytest.approx(loss_and_gradient(start.with_flat(theta), x, y)[0], rel=1e-9)


def test_keys_fitted_whole_or_spread_get_the_same_weights(spark):
    rng = np.random.default_rng(12)
    # Made-up sequences for the test: key 1 has nine, keys 2 and 3 two each.
    rows = [(k, i, rng.normal(size=4).tolist(), rng.normal(size=4).tolist()) for k, n in ((1, 9), (2, 2), (3, 2)) for i in range(n)]
    seqs = spark.createDataFrame(rows, "device_id long, batch_id long, x array<double>, y array<double>")
    fits = [{r.device_id: r for r in M.fit_per_key(spark, seqs, "device_id", initial_forecaster(3, 4), 3, whole=n).collect()} for n in (0, 4, 9)]
    for fit in fits[1:]:
        assert set(fit) == set(fits[0]) == {1, 2, 3}
        for k, r in fit.items():
            assert r.n_sequences == fits[0][k].n_sequences
            assert list(r.theta) == pytest.approx(list(fits[0][k].theta), rel=1e-7, abs=1e-12)
            assert (r.sse_start, r.sse_end) == pytest.approx((fits[0][k].sse_start, fits[0][k].sse_end), rel=1e-9)


def test_small_fits_write_their_weights_once(spark):
    # Made-up sequences for the test.
    seqs = spark.range(6).selectExpr("id AS device_id", "0L AS batch_id", "array(1D, 2D, id) AS x", "array(2D, id, 1D) AS y")

    def written(epochs):
        store = spark._jvm.org.apache.hadoop.fs.Path(spark.sparkContext.getCheckpointDir())
        size = lambda: store.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(store).getLength()
        before = size()
        M.fit_per_key(spark, seqs, "device_id", initial_forecaster(20, 3), epochs)
        return size() - before

    written(1)
    assert written(6) < 2 * written(1)


def test_chunked_gradient_equals_whole_batch():
    rng = np.random.default_rng(8)
    m = two_unit()
    x, y = rng.normal(size=(37, 5)), rng.normal(size=(37, 5))
    whole = loss_and_gradient(m, x, y)
    chunked = loss_and_gradient(m, x, y, max_cells=25)
    assert chunked[0] == pytest.approx(whole[0], rel=1e-12)
    assert np.allclose(chunked[1], whole[1], rtol=1e-12, atol=1e-12)


def test_continued_fit_is_saved_as_a_new_checkpoint(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    for epochs in (2, 1):
        forecasting.fit_from_checkpoint(spark, base, epochs=epochs, target=scratch + "/ck")
    saved = M.load_checkpoints(spark, scratch + "/ck", model_name="active-19", latest=False)
    ids = {r.step: r.model_id for r in saved.collect()}
    assert set(ids) == {101, 102}
    assert len({*ids.values(), 101, 102, 103, 104, 105}) == 7  # unlike each other and the stored models
    assert M.load_forecaster(saved, ids[102]).step == 102


def test_batch_jobs_take_a_model_from_any_store(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    stored = M.load_forecaster(spark.read.parquet(f"{base}/model_checkpoints.parquet"), 102)
    changed = replace(stored, b_out=stored.b_out + 1.0, model_name="changed", model_id=M.new_model_id())
    for step in (3, 9):
        record = M.forecaster_record(replace(changed, step=step, b_out=changed.b_out + 9 - step), datetime(2025, 3, 3))
        M.save_checkpoints(spark.createDataFrame([record], M.CHECKPOINT_SCHEMA), scratch + "/store")
    choice = M.SavedModel(scratch + "/store", "changed")
    jobs = [forecasting.monitor_history, ingest.score_readings_batch, topic_reports.monitor_topic_batch]
    for job in jobs:
        rows = lambda model: {(r.device_id, r.seq): r.forecast for r in job(spark, base, model).where("not warming_up").collect()}
        before, after, earlier = rows(102), rows(choice), rows(replace(choice, step=3))
        assert before and before.keys() == after.keys()
        assert all(after[k] == pytest.approx(v + 1) and earlier[k] == pytest.approx(v + 7) for k, v in before.items())


def test_own_forecasters_of_robots_with_negative_ids(spark, scratch):
    # A made-up store: the forecaster of robot -5 expects 5, that of robot 5 expects 9.
    one = Forecaster(w_in=np.zeros(1), w_rec=np.zeros((1, 1)), b=np.zeros(1), w_out=np.zeros(1), b_out=5.0, length=2)
    records = [M.forecaster_record(replace(one, b_out=out, model_id=i, model_name=f"device-{i}", step=1), datetime(2025, 3, 3)) for i, out in ((-5, 5.0), (5, 9.0))]
    M.save_checkpoints(spark.createDataFrame(records, M.CHECKPOINT_SCHEMA), scratch + "/own", folders=("step",))
    models = forecasting.device_models(spark, scratch + "/own")
    assert {r.device_id: r.b_out for r in models.collect()} == {-5: 5.0, 5: 9.0}


def test_own_forecasters_are_written_once_and_read_in_place(spark, data_root, scratch):
    def size(path):
        path = spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()

    before = size(spark.sparkContext.getCheckpointDir())
    forecasting.per_device_forecasters(spark, f"{data_root}/sf0.01", epochs=1, target=scratch + "/own")
    assert size(spark.sparkContext.getCheckpointDir()) - before < size(scratch + "/own") / 2
    models = forecasting.device_models(spark, scratch + "/own")
    assert models.count() > 0 and "SortMergeJoin" not in models._jdf.queryExecution().executedPlan().toString()

"""Drift, outlook, causes, leaderboard and per-robot scores against plain pandas and Python."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetcast.functions.channels import CHANNEL_OF, HISTORY_COLUMNS
from fleetcast.operators import forecaster as M
from fleetcast.operators import history as H
from fleetcast.plans import forecasting, history_reports, stream_jobs
from tests import brute_force as ref


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_channel_drift_compares_each_day_with_the_week_before(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    wide = pd.read_parquet(f"{base}/history_archive.parquet")
    wide["day"] = pd.to_datetime([ref.parse_time(t) for t in wide.TimeStamp]).normalize()
    cells = wide[wide.day.notna()].melt(["device_id", "day"], HISTORY_COLUMNS, "column", "value").dropna(subset="value")
    groups = {k: g.groupby("day").value.apply(list) for k, g in cells.groupby(["device_id", "column"])}
    got = history_reports.channel_drift_daily(spark, base).toPandas()
    assert len(got) == sum(len(days) for days in groups.values())
    column_of = {CHANNEL_OF[c]: c for c in HISTORY_COLUMNS}
    close = lambda a, b: (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-6, abs=1e-9)
    for r in got.itertuples():
        days, day = groups[r.device_id, column_of[r.channel]], pd.Timestamp(r.day)
        own = days[day]
        past = [v for d, vs in days.items() if 1 <= (day - d).days <= 7 for v in vs]
        assert (r.n, r.trailing_n) == (len(own), len(past))
        spread = lambda v: np.std(v, ddof=1) if len(v) > 1 else math.nan
        assert close(r.mean, np.mean(own)) and close(r.stddev, spread(own)) and close(r.trailing_stddev, spread(past))
        if past:
            limit = 3 * spread(past) / math.sqrt(len(own))
            gap = abs(np.mean(own) - np.mean(past)) - limit
            assert close(r.trailing_mean, np.mean(past)) and (abs(gap) < 1e-9 or r.drifting == (gap > 0))


def test_a_constant_channel_does_not_drift(spark):
    # Made-up history: every channel always shows 0.1, whose mean is not exact in binary.
    rows = [(1, f"2025-02-{d:02d} 0{h}:00:00.000", *[0.1] * 28) for d in range(1, 12) for h in range(d % 7 + 1)]
    wide = spark.createDataFrame(rows, ["device_id", "TimeStamp", *HISTORY_COLUMNS])
    assert H.channel_drift_daily(wide).where("drifting or drift != 0").count() == 0


def test_outlook_feeds_forecasts_back(spark, data_root):
    base = f"{data_root}/odd"
    row = M.load_forecaster(spark.read.parquet(f"{base}/model_checkpoints.parquet"), 102)
    weights = M.forecaster_record(row)
    tails = {r.device_id: r.window for r in forecasting.trailing_windows(spark, base, 102).orderBy("seq").collect()}
    got = forecasting.excursion_outlook(spark, base, steps=3).collect()
    assert {r.device_id for r in got} == set(tails)
    for r in got:
        values = list(tails[r.device_id])
        for step in range(3):
            values.append(ref.rnn_outputs(weights, values[-100:])[-1])
        assert list(r.path) == pytest.approx(values[-3:], rel=1e-9)
        outside = [k + 1 for k, v in enumerate(r.path) if not -200 <= v <= 450]
        assert r.first_step == (outside[0] if outside else None)


def test_shifts_of_an_episode_add_up(spark, data_root):
    base = f"{data_root}/sf0.01"
    scored = forecasting.monitor_history(spark, base).toPandas()
    normal = scored[~scored.alert].groupby("device_id").total.mean()
    causes = forecasting.alert_causes(spark, base).toPandas()
    episodes = forecasting.alert_episodes(spark, base).toPandas()
    assert len(episodes) and len(causes) == 28 * len(episodes)
    added = causes.groupby(["device_id", "start_seq"])["shift"].sum(min_count=1)
    for e in episodes.itertuples():
        inside = scored[(scored.device_id == e.device_id) & scored.seq.between(e.start_seq, e.end_seq)]
        if e.device_id in normal:
            assert added[e.device_id, e.start_seq] == pytest.approx(inside.total.mean() - normal[e.device_id], abs=1e-6)


def test_leaderboard_agrees_with_the_backtest(spark, data_root):
    base = f"{data_root}/sf0.01"
    board = {r.model_id: r for r in forecasting.model_leaderboard(spark, base).collect()}
    assert set(board) == {101, 102, 103, 104, 105}
    rows = forecasting.forecast_backtest(spark, base, 102).toPandas()
    totals = forecasting.monitor_history(spark, base, 102).toPandas().set_index(["device_id", "seq"]).total
    last = np.array([totals[r.device_id, r.seq] for r in rows.itertuples()])
    outside = lambda v: ~((v >= -200) & (v <= 450))
    got, actual, warned = board[102], rows.actual.to_numpy(), outside(rows.forecast.to_numpy())
    onset = outside(actual) & ~outside(last)
    assert got.n == len(rows) and got.rmse == pytest.approx(np.sqrt(np.mean(rows.error**2)))
    assert got.naive_rmse == pytest.approx(np.sqrt(np.mean((last - actual) ** 2)))
    assert got.skill == pytest.approx(1 - got.rmse / got.naive_rmse)
    assert (got.n_onsets, got.n_foreseen) == (onset.sum(), (onset & warned).sum())
    assert got.n_false_alarms == (warned & ~outside(actual)).sum()


def test_each_robot_is_scored_by_its_saved_model(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    forecasting.per_device_forecasters(spark, base, hidden=3, epochs=2, target=scratch + "/own")
    saved = {r.model_name: r.asDict() for r in M.load_checkpoints(spark, scratch + "/own").collect()}
    got = forecasting.per_device_forecaster_scores(spark, base, store=scratch + "/own").toPandas()
    fleet = forecasting.monitor_history(spark, base, 103).toPandas()
    both = got.merge(fleet, on=["device_id", "seq"], suffixes=("", "_fleet"))
    assert len(both) == len(got) == len(fleet)
    assert np.allclose(both.fleet_forecast, both.forecast_fleet, equal_nan=True)
    assert (both.fleet_alert == both.alert_fleet).all()
    for device, rows in got.sort_values("seq").groupby("device_id"):
        model, totals = saved.get(f"device-{device}"), rows.total.tolist()
        assert rows.forecast.notna().sum() == (max(len(totals) - 99, 0) if model else 0)
        if model:
            assert rows.forecast.iloc[-1] == pytest.approx(ref.rnn_outputs(model, totals[-100:])[-1], rel=1e-9)


def test_monitor_uses_the_retrained_model(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    got = stream_jobs.retrain_and_monitor(spark, base, epochs=2, store=scratch + "/ck").toPandas()
    plain = stream_jobs.monitor_topic(spark, base, 103).toPandas()
    both = got.merge(plain, on=["device_id", "seq", "offset", "total", "warming_up"], suffixes=("", "_plain"))
    assert len(both) == len(got) == len(plain)
    assert (both.forecast != both.forecast_plain)[~both.warming_up].all()
    weights = M.forecaster_record(M.load_saved(spark, scratch + "/ck", "active-19"))
    assert weights["step"] == 102
    device = got.groupby("device_id").seq.max().idxmax()
    totals = got[got.device_id == device].sort_values("seq")
    assert totals.forecast.iloc[-1] == pytest.approx(ref.rnn_outputs(weights, totals.total.tolist()[-100:])[-1], rel=1e-9)

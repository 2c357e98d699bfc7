"""Undeclared robots: channels found in the readings, training, and scoring with what was saved."""

import math
from datetime import datetime, timedelta

import pytest

from fleetcast.operators.forecaster import load_saved
from fleetcast.plans.onboarding import numeric_tags, onboard_undeclared_robots
from tests.brute_force import rnn_outputs

SCHEMA = "filename string, device_id long, TimeStamp string, TagName string, TagValue string"


def made_up_readings():
    """Robot 1 has 12 snapshots with two tags that differ in case, robot 2 has three. One file
    cannot be read, and one tag never carries a number."""
    rows = []
    for robot, n in ((1, 12), (2, 3)):
        for k in range(n):
            at = (datetime(2025, 3, 3) + timedelta(seconds=k)).isoformat()
            rows += [(f"f{robot}", robot, at, tag, value) for tag, value in (("x.[a]", str(k % 5)), ("X.[a]", "0.5"), ("state", "on"))]
    return rows + [("bad", 2, "2025-03-03T09:00:00", "X.[a]", "#ERR"), ("f1", 1, "2025-03-03T00:00:00", "late", None), ("f1", 1, "2025-03-03T00:00:00", None, "4")]


def test_from_readings_to_forecasts(spark, scratch):
    spark.createDataFrame(made_up_readings(), SCHEMA).write.parquet(scratch + "/tag_readings.parquet")
    assert numeric_tags(spark.read.parquet(scratch + "/tag_readings.parquet")) == ["X.[a]", "x.[a]"]
    rows = onboard_undeclared_robots(spark, scratch, hidden=3, length=4, epochs=2, target=scratch + "/out").collect()
    got = {(r.device_id, r.seq): r for r in rows}
    assert set(got) == {(1, k) for k in range(1, 13)} | {(2, k) for k in range(1, 4)}
    model = load_saved(spark, scratch + "/out/checkpoints", "undeclared")
    assert model.step == 2 and model.channels == ("X.[a]", "x.[a]")
    weights = {name: getattr(model, name) for name in ("w_in", "w_rec", "b", "w_out", "b_out")}
    totals = [(k % 5) + 0.5 for k in range(12)]
    for k in range(1, 13):
        row = got[1, k]
        assert row.total == totals[k - 1] and row.warming_up == (k < 4)
        if k >= 4:
            assert row.forecast == pytest.approx(rnn_outputs(weights, totals[k - 4 : k])[-1])
            assert row.alert == (math.isnan(row.forecast) or not -200 <= row.forecast <= 450)
    assert all(got[2, k].forecast is None for k in range(1, 4))
    assert [tuple(r) for r in spark.read.parquet(scratch + "/out/quarantine").select("filename", "device_id").collect()] == [("bad", 2)]


def test_without_a_training_sequence_nothing_is_saved(spark, scratch):
    spark.createDataFrame(made_up_readings(), SCHEMA).write.parquet(scratch + "/tag_readings.parquet")
    rows = onboard_undeclared_robots(spark, scratch, length=50, target=scratch + "/out").collect()
    assert len(rows) == 15 and all(r.forecast is None and r.warming_up and not r.alert for r in rows)
    with pytest.raises(Exception):
        load_saved(spark, scratch + "/out/checkpoints", "undeclared")

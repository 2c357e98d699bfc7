"""Series operators on small series built here, including the boundary cases of
sequence cutting, and the bucketed numbering against a plain sort."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from fleetcast.operators.forecaster import score_trailing
from fleetcast.operators.rnn import Forecaster
from fleetcast.operators.series import (
    first_rows,
    holdout_sequence,
    prior_running_max,
    sequence_batches,
    sequence_index,
    shift_target,
    trailing_windows,
)

T0 = datetime(2025, 3, 3)


def series(spark, values, device=1):
    rows = [(device, T0 + timedelta(seconds=k), k + 1, float(v)) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "device_id long, ts timestamp, seq long, total double")


def test_batches_drop_the_remainder(spark):
    got = sequence_batches(series(spark, range(1, 9)), ["device_id"], 3).orderBy("batch_id").collect()
    assert [(r.x, r.y) for r in got] == [([1.0, 2.0, 3.0], [2.0, 3.0, 4.0]), ([4.0, 5.0, 6.0], [5.0, 6.0, 7.0])]


def test_exact_multiple_gives_one_batch_and_short_series_none(spark):
    got = sequence_batches(series(spark, range(1, 7)), ["device_id"], 3).collect()
    assert [(r.x, r.y) for r in got] == [([1.0, 2.0, 3.0], [2.0, 3.0, 4.0])]
    assert sequence_batches(series(spark, range(1, 4)), ["device_id"], 3).count() == 0
    assert holdout_sequence(series(spark, range(1, 4)), ["device_id"], 3).count() == 0


def test_holdout_overlaps_training(spark):
    got = holdout_sequence(series(spark, range(1, 9)), ["device_id"], 3).collect()
    assert [(r.x, r.y) for r in got] == [([5.0, 6.0, 7.0], [6.0, 7.0, 8.0])]


def test_shift_target(spark):
    got = shift_target(series(spark, [1, 2, 3]), ["device_id"], "total", 2).orderBy("seq").collect()
    assert [r.target for r in got] == [3.0, None, None]


def test_bucketed_numbering_equals_a_plain_sort(spark):
    rng = np.random.default_rng(5)
    # Made-up rows: three robots, one far busier, times spread over many buckets, with
    # ties in time broken by the total and some exact repeats.
    rows = []
    for device, n in [(1, 400), (2, 30), (3, 5)]:
        secs = rng.integers(0, 5000, size=n)
        totals = rng.integers(0, 4, size=n).astype(float)
        rows += [(device, T0 + timedelta(seconds=int(s)), float(t)) for s, t in zip(secs, totals)]
    df = spark.createDataFrame(rows, "device_id long, ts timestamp, total double")
    got = sequence_index(df, ["device_id"], "ts", ["total"], bucket_seconds=60).collect()
    expected = {}
    for device in (1, 2, 3):
        ordered = sorted((r[1], r[2]) for r in rows if r[0] == device)
        expected[device] = ordered
    for device in (1, 2, 3):
        mine = sorted((r.seq, r.ts, r.total) for r in got if r.device_id == device)
        assert [m[0] for m in mine] == list(range(1, len(expected[device]) + 1))
        assert [(m[1], m[2]) for m in mine] == expected[device]


def test_trailing_windows_across_small_blocks(spark):
    values = np.arange(1, 30, dtype=float) ** 1.5
    got = trailing_windows(series(spark, values), ["device_id"], 4, block_rows=5).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(4, 30))
    for r in got:
        assert r.window == pytest.approx(list(values[r.seq - 4 : r.seq]))


def test_scoring_resets_state_per_window_across_blocks(spark):
    model = Forecaster(w_in=np.array([0.5, -0.25]), w_rec=np.array([[0.5, 0.0], [0.25, 0.5]]), b=np.array([0.0, 1.0]),
                       w_out=np.array([2.0, -1.0]), b_out=0.5, length=3)
    got = score_trailing(spark, series(spark, [4, 8, -4, 2]), model, ["device_id"], block_rows=3).orderBy("seq").collect()
    assert [r.forecast for r in got] == [None, None, -0.5, pytest.approx(2.0)]
    assert [r.warming_up for r in got] == [True, True, False, False]
    assert [r.alert for r in got] == [False, False, False, False]


def test_threshold_flags(spark):
    from fleetcast.functions.columns import outside_band, truncated_long
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(v,) for v in [-200.0, 450.0, -200.01, 450.01, float("nan"), None, 2.7, -2.7]], "v double")
    got = df.select(outside_band(F.col("v")).alias("a"), truncated_long(F.col("v")).alias("t")).collect()
    assert [r.a for r in got] == [False, False, True, True, True, False, False, False]
    assert [r.t for r in got][-2:] == [2, -2] and got[4].t is None


def test_first_rows_and_running_max(spark):
    df = series(spark, [5, 3, 9, 1, 7, 2])
    top = first_rows(df, ["device_id"], "ts", ["total"], n=2, bucket_seconds=2).orderBy("rank").collect()
    assert [(r.rank, r.total) for r in top] == [(1, 5.0), (2, 3.0)]
    rm = prior_running_max(df, ["device_id"], "seq", "total", "pm", block=2).orderBy("seq").collect()
    assert [r.pm for r in rm] == [None, 5.0, 5.0, 9.0, 9.0, 9.0]


def test_numbering_never_partitions_by_robot_alone(spark):
    df = series(spark, range(10)).drop("seq")
    plan = sequence_index(df, ["device_id"], "ts", ["total"])._jdf.queryExecution().executedPlan().toString()
    import re

    big = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    # The row-level exchange carries the time bucket; only the small bucket-count
    # table is partitioned by robot alone.
    assert any("device_id" in p and "_bucket" in p for p in big)


def test_block_scoring_reshuffles_robot_partitioned_input(spark):
    model = Forecaster(w_in=np.array([0.5, -0.25]), w_rec=np.array([[0.5, 0.0], [0.25, 0.5]]), b=np.array([0.0, 1.0]),
                       w_out=np.array([2.0, -1.0]), b_out=0.5, length=3)
    # Input already partitioned by robot alone, as a stream's micro-batch is.
    df = series(spark, range(30)).repartition("device_id")
    plan = score_trailing(spark, df, model, ["device_id"], block_rows=5)._jdf.queryExecution().executedPlan().toString()
    import re

    assert any("_block" in p for p in re.findall(r"hashpartitioning\(([^)]*)\)", plan))

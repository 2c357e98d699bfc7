"""A model that has broken down raises alerts and stops training, and unusual input texts
are read as documented."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetcast.functions.columns import decimal_value, utc_time
from fleetcast.operators import forecaster
from fleetcast.operators.rnn import initial_forecaster


@pytest.fixture()
def broken():
    model = initial_forecaster(2, 3, seed=1)
    return model.with_flat(np.full(len(model.flat()), np.nan))


def test_nan_forecasts_alert_and_warm_up_rows_stay_null(spark, broken):
    series = spark.createDataFrame([(1, s, float(s)) for s in range(1, 6)], "device_id long, seq long, total double")
    rows = forecaster.score_trailing(spark, series, broken, ["device_id"]).orderBy("seq").collect()
    assert [r.forecast is None for r in rows] == [True, True, False, False, False]
    assert [r.alert for r in rows] == [False, False, True, True, True]
    assert all(math.isnan(r.forecast) for r in rows[2:])


def test_nan_predictions_stay_nan(spark, broken):
    rows = spark.createDataFrame([([1.0, 2.0],), ([],), (None,)], "x array<double>")
    steps = [r[0] for r in rows.select(forecaster.predict_column(spark, broken, F.col("x"))).collect()]
    assert all(math.isnan(v) for v in steps[0]) and steps[1:] == [[], None]
    last = [r[0] for r in rows.select(forecaster.forecast_column(spark, broken, F.col("x"))).collect()]
    assert math.isnan(last[0]) and last[1:] == [None, None]


def test_training_stops_if_one_partition_is_not_finite(spark):
    rows = [([1.0, 2.0, 3.0], [2.0, 3.0, 4.0]), ([1.0, float("inf"), 3.0], [2.0, float("nan"), 4.0])]
    sequences = spark.createDataFrame(rows, "x array<double>, y array<double>").repartition(2)
    with pytest.raises(FloatingPointError):
        forecaster.fit(spark, sequences, initial_forecaster(2, 3, seed=1), epochs=2)


def test_unusual_texts(spark):
    row = spark.range(1).select(
        decimal_value(F.lit("\t-8.5\r\n")).alias("tabbed"), utc_time(F.lit("12:30:00")).alias("no_date"),
        utc_time(F.lit("2025-03-04 12:30:00")).alias("dated"),
    ).first()
    assert row.tabbed == -8.5 and row.no_date is None and row.dated is not None


def test_training_stops_if_the_last_update_spoils_the_weights(spark):
    sequences = spark.createDataFrame([([1.0, 2.0, 3.0], [2.0, 3.0, 4.0])], "x array<double>, y array<double>")
    with pytest.raises(FloatingPointError):
        forecaster.fit(spark, sequences, initial_forecaster(2, 3, seed=1), epochs=1, rate=1e200)

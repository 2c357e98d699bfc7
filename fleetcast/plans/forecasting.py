"""Forecasting jobs over the history: batch monitoring, alert reports, training data,
scoring with saved forecasters and continued training."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNEL_OF, HISTORY_COLUMNS, SPEED_COLUMN, TRAINING_COLUMNS, history_column
from fleetcast.functions.columns import nan_if_null, outside_band
from fleetcast.operators import alerts as A
from fleetcast.operators import forecaster as M
from fleetcast.operators.history import model_rows, model_series, training_series
from fleetcast.operators.rnn import Forecaster, initial_forecaster
from fleetcast.operators.series import holdout_sequence as holdout
from fleetcast.operators.series import sequence_batches, shift_target, tail_values
from fleetcast.operators.series import trailing_windows as windows
from fleetcast.session import ensure_checkpoint_dir, run_dir
from fleetcast.sources.tables import HISTORY_SNAPSHOTS, MODEL_CHECKPOINTS, read_table

MONITOR_MODEL = 102
TRAINING_MODEL = 103
DEVICE_MODEL = "device-"  # name of a robot's own forecaster, followed by its id


def _model(spark: SparkSession, base: str, choice: M.ModelChoice) -> Forecaster:
    return M.find_model(read_table(spark, base, MODEL_CHECKPOINTS), choice)


def _series(spark: SparkSession, base: str, model: Forecaster, once: bool = False) -> DataFrame:
    """The model's numbered series. With ``once`` the narrow series (robot, time, seq,
    total) is checkpointed, for jobs that read it twice (series length, then its tail)
    and would otherwise run the numbering twice."""
    series = model_series(read_table(spark, base, HISTORY_SNAPSHOTS), model.channels, model.gate)
    if once:
        ensure_checkpoint_dir(spark)
        series = series.checkpoint(eager=True)
    return series


def score_history(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Every kept history row with its trailing-window forecast and alert."""
    model = _model(spark, base, model)
    scored = M.score_trailing(spark, _series(spark, base, model), model, ["device_id"])
    return scored.select("device_id", "ts", "seq", "total", "warming_up", "forecast", "alert")


def materialized_scores(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Scored history written once to the shared checkpoint folder, for reports that read
    it in several branches (self-joins, running maxima): Spark would otherwise run the
    Python scoring once per branch."""
    ensure_checkpoint_dir(spark)
    return score_history(spark, base, model).checkpoint(eager=True)


def monitor_history(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Batch form of the stream monitor over the stored history: per robot total,
    trailing-window forecast and safe-band alert for every row."""
    return score_history(spark, base, model)


def device_alert_summary(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Per robot alert counts, share, first alert and largest forecast."""
    return A.device_alert_summary(score_history(spark, base, model))


def alert_episodes(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Runs of consecutive alerting forecasts per robot."""
    return A.alert_episodes(materialized_scores(spark, base, model))


def alert_rate_hourly(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Fleet-wide scored forecasts and alerts per hour."""
    return A.alert_rate_hourly(score_history(spark, base, model))


def forecast_backtest(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Each one-step forecast with the value that followed."""
    return A.forecast_backtest(materialized_scores(spark, base, model))


def forecast_error_by_device(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Per robot accuracy of the one-step forecasts."""
    return A.forecast_error_by_device(A.forecast_backtest(materialized_scores(spark, base, model)))


def training_sequences(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """Non-overlapping input and next-step target sequences per robot."""
    model = _model(spark, base, model)
    return sequence_batches(_series(spark, base, model), ["device_id"], model.length, model.horizon)


def holdout_sequence(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """Each robot's test sequence (last L targets and the inputs one step earlier)."""
    model = _model(spark, base, model)
    return holdout(_series(spark, base, model, once=True), ["device_id"], model.length, model.horizon)


def trailing_windows(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """The window of the last L values ending at every point of each series."""
    model = _model(spark, base, model)
    return windows(_series(spark, base, model), ["device_id"], model.length)


def predict_sequence(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """The saved forecaster's output at every step of every training sequence."""
    model = _model(spark, base, model)
    seqs = sequence_batches(_series(spark, base, model), ["device_id"], model.length, model.horizon)
    return seqs.select("device_id", "batch_id", M.predict_column(spark, model, F.col("x")).alias("prediction"))


def next_forecast_per_device(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """Forecast of each robot's next value from its latest window, with the alert flag."""
    model = _model(spark, base, model)
    tail = tail_values(_series(spark, base, model, once=True), ["device_id"], model.length, extra=["ts"])
    fc = M.forecast_column(spark, model, F.col("values"))
    return tail.select("device_id", F.col("ts").alias("last_ts"), fc.alias("forecast")).withColumn(
        "alert", outside_band(F.col("forecast"))
    )


def _squared_error(pred, actual):
    return F.aggregate(F.zip_with(pred, actual, lambda p, a: (p - a) * (p - a)), F.lit(0.0), lambda acc, e: acc + e)


def forecast_loss(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """Per robot summed and mean squared error of a saved forecaster over its training
    sequences."""
    model = _model(spark, base, model)
    seqs = sequence_batches(_series(spark, base, model), ["device_id"], model.length, model.horizon)
    pred = seqs.select("device_id", "y", M.predict_column(spark, model, F.col("x")).alias("p"))
    per_seq = pred.select("device_id", _squared_error(F.col("p"), F.col("y")).alias("sse"))
    out = per_seq.groupBy("device_id").agg(F.count(F.lit(1)).alias("n_sequences"), F.sum("sse").alias("sse"))
    return out.select(
        "device_id",
        "n_sequences",
        "sse",
        (F.col("n_sequences") * F.lit(model.length)).alias("n"),
        (F.col("sse") / (F.col("n_sequences") * F.lit(model.length))).alias("mse"),
    )


def forecast_vs_actual(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """Holdout targets and the forecaster's predictions, step by step."""
    model = _model(spark, base, model)
    test = holdout(_series(spark, base, model, once=True), ["device_id"], model.length, model.horizon)
    pred = test.select("device_id", "y", M.predict_column(spark, model, F.col("x")).alias("p"))
    return pred.select("device_id", F.posexplode(F.arrays_zip("y", "p")).alias("k", "z")).select(
        "device_id",
        (F.col("k") + 1).cast("int").alias("step"),
        F.col("z.y").alias("actual"),
        F.col("z.p").alias("forecast"),
    )


def holdout_loss(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """Per robot squared error on its holdout test sequence."""
    pairs = forecast_vs_actual(spark, base, model)
    err = F.col("forecast") - F.col("actual")
    out = pairs.groupBy("device_id").agg(F.sum(err * err).alias("sse"), F.count(F.lit(1)).alias("n"))
    return out.withColumn("mse", F.col("sse") / F.col("n"))


def _cached_sequences(spark: SparkSession, base: str, model: Forecaster) -> DataFrame:
    """Training sequences written to the shared checkpoint folder once, so the epoch
    loop re-reads them instead of recomputing the series, and a lost executor does not
    send any epoch back to the raw history."""
    ensure_checkpoint_dir(spark)
    seqs = sequence_batches(_series(spark, base, model), ["device_id"], model.length, model.horizon)
    return seqs.select("x", "y").checkpoint(eager=True)


def loss_gradient(spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL) -> DataFrame:
    """Gradient of the summed squared error over all training sequences, per weight."""
    model = _model(spark, base, model)
    seqs = sequence_batches(_series(spark, base, model), ["device_id"], model.length, model.horizon)
    _, _, grad = M.gradient_pass(spark, seqs, model)
    return M.weights_frame(spark, model.with_flat(grad), value_col="grad")


def fit_from_checkpoint(
    spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL, epochs: int = 100, target: str | None = None
) -> DataFrame:
    """Continue training a saved forecaster with full-batch Adam and save the result as a
    new checkpoint (same name, a new id, step + epochs); returns the fitted weights."""
    return M.weights_frame(spark, continue_fit(spark, base, model, epochs, target or run_dir(spark, "checkpoints")))


def continue_fit(spark: SparkSession, base: str, model: M.ModelChoice, epochs: int, store: str) -> Forecaster:
    """Train a saved forecaster further on the whole history and save it under ``store``."""
    model = _model(spark, base, model)
    fitted, _ = M.fit(spark, _cached_sequences(spark, base, model), model, epochs)
    fitted = replace(fitted, model_id=M.new_model_id())
    _save(spark, fitted, store)
    return fitted


def loss_history(
    spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL, epochs: int = 100, every: int = 10
) -> DataFrame:
    """Training loss every few epochs while continuing to fit a saved forecaster."""
    model = _model(spark, base, model)
    _, hist = M.fit(spark, _cached_sequences(spark, base, model), model, epochs,
                    record_loss_after=range(0, epochs, every))
    rows = [(int(e), float(s), int(n), float(s) / n if n else None) for e, s, n in hist]
    return spark.createDataFrame(rows, "epoch int, sse double, n bigint, mse double")


def _save(spark: SparkSession, model: Forecaster, path: str) -> None:
    rec = M.forecaster_record(model, saved_at=datetime.now(timezone.utc))
    M.save_checkpoints(spark.createDataFrame([rec], M.CHECKPOINT_SCHEMA), path)


def model_round_trip(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write every checkpoint organised by name and step, then load all of it back."""
    path = target or run_dir(spark, "checkpoints")
    M.save_checkpoints(read_table(spark, base, MODEL_CHECKPOINTS), path)
    return M.load_checkpoints(spark, path)


def train_forecaster(
    spark: SparkSession,
    base: str,
    hidden: int = 100,
    length: int = 100,
    epochs: int = 100,
    rate: float = 0.001,
    seed: int = 0,
    every: int = 10,
    name: str = "trained",
    target: str | None = None,
) -> DataFrame:
    """Train a forecaster from seeded weights on the training series (active rows, 19
    training channels), save it by name and step with its loss history and holdout
    forecast, and return the holdout forecast beside the actual values."""
    history = read_table(spark, base, HISTORY_SNAPSHOTS)
    ensure_checkpoint_dir(spark)
    series = training_series(history).checkpoint(eager=True)  # read for training and for the holdout
    seqs = sequence_batches(series, ["device_id"], length, 1).select("x", "y").checkpoint(eager=True)
    start = initial_forecaster(
        hidden, length, seed=seed, channels=tuple(CHANNEL_OF[c] for c in TRAINING_COLUMNS),
        gate=CHANNEL_OF[SPEED_COLUMN], model_name=name, model_id=M.new_model_id(),
    )
    model, hist = M.fit(spark, seqs, start, epochs, rate, record_loss_after=range(0, epochs, every))
    path = target or run_dir(spark, "train_forecaster")
    _save(spark, model, path + "/checkpoints")
    rows = [(int(e), float(s), int(n), float(s) / n if n else None) for e, s, n in hist]
    spark.createDataFrame(rows, "epoch int, sse double, n bigint, mse double").write.parquet(path + "/loss_history")
    test = holdout(series, ["device_id"], length, 1)
    pred = test.select("device_id", "y", M.predict_column(spark, model, F.col("x")).alias("p"))
    pairs = pred.select("device_id", F.posexplode(F.arrays_zip("y", "p")).alias("k", "z")).select(
        "device_id", (F.col("k") + 1).cast("int").alias("step"), F.col("z.y").alias("actual"),
        F.col("z.p").alias("forecast"),
    )
    pairs.write.parquet(path + "/holdout_forecast")
    return spark.read.parquet(path + "/holdout_forecast")




# SQL for DuckDB stating the same results. The series SQL numbers each robot's kept rows by time then
# total; the scoring SQL folds a two-unit network over each 100-value window with a
# recursive query (it states the result for the default two-unit monitor model).
def _series_sql(total_sql: str, gate_sql: str | None) -> str:
    gate = f" WHERE {gate_sql}" if gate_sql else ""
    return f"""
SELECT device_id, ts, total, row_number() OVER (PARTITION BY device_id ORDER BY ts, total) AS seq
FROM (SELECT device_id, try_cast(TimeStamp AS TIMESTAMP) AS ts, {total_sql} AS total FROM history_snapshots{gate})
WHERE ts IS NOT NULL"""


def _window_fold_sql(model_id: int, series_sql: str, length: int = 100) -> str:
    return f"""
WITH RECURSIVE m AS (SELECT * FROM model_checkpoints WHERE model_id = {model_id}),
series AS ({series_sql}),
win AS (SELECT a.device_id, a.seq, b.seq - a.seq + {length} AS k, b.total AS x
        FROM series a JOIN series b ON a.device_id = b.device_id AND b.seq BETWEEN a.seq - {length - 1} AND a.seq
        WHERE a.seq >= {length}),
rec(device_id, seq, k, s0, s1) AS (
  SELECT w.device_id, w.seq, 1, greatest(0, w.x * m.w_in[1] + m.b[1]), greatest(0, w.x * m.w_in[2] + m.b[2])
  FROM win w, m WHERE w.k = 1
  UNION ALL
  SELECT r.device_id, r.seq, r.k + 1,
         greatest(0, w.x * m.w_in[1] + r.s0 * m.w_rec[1][1] + r.s1 * m.w_rec[2][1] + m.b[1]),
         greatest(0, w.x * m.w_in[2] + r.s0 * m.w_rec[1][2] + r.s1 * m.w_rec[2][2] + m.b[2])
  FROM rec r JOIN win w ON w.device_id = r.device_id AND w.seq = r.seq AND w.k = r.k + 1, m),
fc AS (SELECT r.device_id, r.seq, r.s0 * m.w_out[1] + r.s1 * m.w_out[2] + m.b_out AS forecast
       FROM rec r, m WHERE r.k = {length})
SELECT s.device_id, s.ts, s.seq, s.total, s.seq < {length} AS warming_up, fc.forecast,
       coalesce(fc.forecast < -200 OR fc.forecast > 450 OR isnan(fc.forecast), false) AS alert
FROM series s LEFT JOIN fc USING (device_id, seq)"""


def _total_sql(columns) -> str:
    return " + ".join(f"coalesce(CASE WHEN isnan({c}) THEN 0 ELSE {c} END, 0)" for c in columns)


_ALL = _total_sql(HISTORY_COLUMNS)
_TRAINING = _total_sql(TRAINING_COLUMNS)
_ACTIVE = "coalesce(speed <> 0 OR isnan(speed), true)"

MONITOR_HISTORY_SQL = _window_fold_sql(MONITOR_MODEL, _series_sql(_ALL, None))

DEVICE_ALERT_SUMMARY_SQL = f"""
SELECT device_id, count(*) AS n_rows, count(*) FILTER (WHERE NOT warming_up) AS n_scored,
       count(*) FILTER (WHERE alert) AS n_alerts,
       CASE WHEN n_scored > 0 THEN n_alerts / n_scored END AS alert_share,
       min(ts) FILTER (WHERE alert) AS first_alert_ts, max(forecast) FILTER (WHERE NOT isnan(forecast)) AS max_forecast
FROM ({MONITOR_HISTORY_SQL}) GROUP BY device_id"""

ALERT_RATE_HOURLY_SQL = f"""
SELECT date_trunc('hour', ts) AS hour, count(DISTINCT device_id) AS n_devices, count(*) AS n_scored,
       count(*) FILTER (WHERE alert) AS n_alerts
FROM ({MONITOR_HISTORY_SQL}) WHERE NOT warming_up GROUP BY 1"""

FORECAST_BACKTEST_SQL = f"""
SELECT device_id, seq, forecast, actual, forecast - actual AS error FROM (
  SELECT device_id, seq, forecast, lead(total) OVER (PARTITION BY device_id ORDER BY seq) AS actual
  FROM ({MONITOR_HISTORY_SQL})) WHERE forecast IS NOT NULL AND actual IS NOT NULL"""

FORECAST_ERROR_BY_DEVICE_SQL = f"""
SELECT device_id, count(*) AS n, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse, avg(error) AS bias
FROM ({FORECAST_BACKTEST_SQL}) WHERE NOT isnan(error) GROUP BY device_id"""

ALERT_EPISODES_SQL = f"""
SELECT device_id, min(seq) AS start_seq, max(seq) AS end_seq, max(seq) - min(seq) + 1 AS n,
       arg_min(ts, seq) AS start_ts, arg_max(ts, seq) AS end_ts,
       CASE WHEN bool_or(isnan(forecast)) THEN 'NaN'::DOUBLE ELSE arg_max(forecast, (abs(forecast), forecast)) END AS peak
FROM (SELECT *, seq - row_number() OVER (PARTITION BY device_id ORDER BY seq) AS grp
      FROM ({MONITOR_HISTORY_SQL}) WHERE alert)
GROUP BY device_id, grp"""

_MODEL_SERIES_SQL = _series_sql(_TRAINING, _ACTIVE)

TRAINING_SEQUENCES_SQL = f"""
WITH s AS ({_MODEL_SERIES_SQL}), n AS (SELECT device_id, max(seq) AS n FROM s GROUP BY device_id),
r AS (SELECT device_id, (seq - 1) // 100 AS batch_id, 'x' AS role, seq, total FROM s
      UNION ALL
      SELECT device_id, (seq - 2) // 100 AS batch_id, 'y' AS role, seq, total FROM s WHERE seq >= 2)
SELECT device_id, batch_id,
       list(total ORDER BY seq) FILTER (WHERE role = 'x') AS x,
       list(total ORDER BY seq) FILTER (WHERE role = 'y') AS y
FROM r JOIN n USING (device_id)
WHERE batch_id < (n - 1) // 100
GROUP BY device_id, batch_id"""

HOLDOUT_SEQUENCE_SQL = f"""
WITH s AS ({_MODEL_SERIES_SQL}), n AS (SELECT device_id, max(seq) AS n FROM s GROUP BY device_id)
SELECT device_id, list(total ORDER BY seq) FILTER (WHERE seq < n) AS x, list(total ORDER BY seq) FILTER (WHERE seq > n - 100) AS y
FROM s JOIN n USING (device_id) WHERE n >= 101 AND seq >= n - 100 GROUP BY device_id"""

TRAILING_WINDOWS_SQL = f"""
WITH s AS ({_MODEL_SERIES_SQL})
SELECT a.device_id, a.seq, list(b.total ORDER BY b.seq) AS window
FROM s a JOIN s b ON a.device_id = b.device_id AND b.seq BETWEEN a.seq - 99 AND a.seq
WHERE a.seq >= 100 GROUP BY a.device_id, a.seq"""


def per_device_forecasters(
    spark: SparkSession,
    base: str,
    hidden: int = 100,
    length: int = 100,
    epochs: int = 100,
    seed: int = 0,
    target: str | None = None,
) -> DataFrame:
    """Train one next-step forecaster per robot on its own training series (active rows,
    19 training channels), all robots in parallel, and save each as a checkpoint named
    ``device-<id>``. Returns per robot: model name, step, sequences, and the summed
    squared error before and after training."""
    history = read_table(spark, base, HISTORY_SNAPSHOTS)
    ensure_checkpoint_dir(spark)
    seqs = sequence_batches(training_series(history), ["device_id"], length, 1).checkpoint(eager=True)
    channels = tuple(CHANNEL_OF[c] for c in TRAINING_COLUMNS)
    template = initial_forecaster(hidden, length, seed=seed, channels=channels, gate=CHANNEL_OF[SPEED_COLUMN])
    fitted = M.fit_per_key(spark, seqs, "device_id", template, epochs, seed=seed, keep=False)
    h = hidden
    theta = F.col("theta")
    model_id = F.shiftrightunsigned(F.xxhash64(F.lit(M.new_model_id()), "device_id"), 1)
    models = fitted.select(
        "device_id",
        model_id.alias("model_id"),
        F.concat(F.lit(DEVICE_MODEL), F.col("device_id").cast("string")).alias("model_name"),
        F.lit(epochs).cast("int").alias("step"),
        F.lit(h).cast("int").alias("hidden"),
        F.lit(length).cast("int").alias("length"),
        F.lit(1).cast("int").alias("horizon"),
        F.array(*[F.lit(c) for c in channels]).alias("channels"),
        F.lit(CHANNEL_OF[SPEED_COLUMN]).alias("gate"),
        F.slice(theta, 1, h).alias("w_in"),
        F.transform(F.sequence(F.lit(0), F.lit(h - 1)), lambda i: F.slice(theta, 3 * h + 1 + i * h, h)).alias("w_rec"),
        F.slice(theta, h + 1, h).alias("b"),
        F.slice(theta, 2 * h + 1, h).alias("w_out"),
        F.element_at(theta, 3 * h + h * h + 1).alias("b_out"),
        F.current_timestamp().alias("saved_at"),
        "n_sequences",
        "sse_start",
        "sse_end",
    )
    path = target or run_dir(spark, "per_device_forecasters")
    # Weights are larger than most robots' history, so they are written once, with what is reported.
    M.save_checkpoints(models, path, folders=("step",), notes=["device_id", "n_sequences", "sse_start", "sse_end"])
    saved = spark.read.schema(models.schema).option("basePath", path).parquet(path).where(F.col("model_id") == model_id)
    summary = saved.select("device_id", "model_name", "step", "n_sequences", "sse_start", "sse_end")
    summary.write.parquet(path + "/_summary")
    return spark.read.parquet(path + "/_summary").withColumn(
        "mse_end", F.col("sse_end") / (F.col("n_sequences") * F.lit(length))
    )


def device_models(spark: SparkSession, store: str) -> DataFrame:
    """Each robot's newest forecaster in ``store``."""
    saved = M.load_checkpoints(spark, store).where(F.col("model_name").startswith(DEVICE_MODEL))
    device = F.substr("model_name", F.lit(len(DEVICE_MODEL) + 1)).cast("long")
    # Only the places of the newest rows are gathered, not their weights.
    placed = saved.withColumns({"device_id": device, "_place": F.struct("_metadata.file_path", "_metadata.row_index")})
    newest = placed.groupBy("device_id").agg(F.max_by("_place", F.struct("step", "saved_at")).alias("_place"))
    return placed.join(M.lookup(newest), ["device_id", "_place"]).select("device_id", *saved.columns)


def per_device_forecaster_scores(
    spark: SparkSession, base: str, model: M.ModelChoice = TRAINING_MODEL, hidden: int = 100, epochs: int = 100,
    store: str | None = None,
) -> DataFrame:
    """Every history row scored by the robot's own forecaster beside the fleet model. With
    ``store``, the models saved there by :func:`per_device_forecasters` are used; without,
    they are trained first."""
    if store is None:
        store = run_dir(spark, "per_device_forecasters")
        length = int(_model(spark, base, model).length)
        per_device_forecasters(spark, base, hidden, length, epochs, target=store)
    models = device_models(spark, store)
    fleet = materialized_scores(spark, base, model).select(
        "device_id", "ts", "seq", "total", "warming_up", F.col("forecast").alias("fleet_forecast"))
    scored = M.score_trailing_per_key(spark, fleet, models, "device_id", int(_model(spark, base, model).length))
    # A forecast that is NaN crosses Python as null.
    fleet_forecast = F.when(~F.col("warming_up"), nan_if_null(F.col("fleet_forecast")))
    return scored.select(
        "device_id", "ts", "seq", "total", "warming_up", "forecast", "alert",
        fleet_forecast.alias("fleet_forecast"), outside_band(fleet_forecast).alias("fleet_alert"),
    )


def excursion_outlook(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL, steps: int = 100) -> DataFrame:
    """How soon each robot is expected to leave the safe band: the forecaster runs on its
    own forecasts, ``steps`` ahead of the robot's latest values."""
    model = _model(spark, base, model)
    tail = tail_values(_series(spark, base, model, once=True), ["device_id"], model.length, extra=["ts"])
    ahead = tail.select(
        "device_id", F.col("ts").alias("last_ts"), F.element_at("values", -1).alias("last_total"),
        M.path_ahead(spark, model, F.col("values"), steps).alias("path"),
    )
    first = F.array_position(F.transform("path", lambda forecast: outside_band(forecast)), True)
    return ahead.withColumn("first_step", F.when(first > 0, first).cast("int"))


def model_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Every saved forecaster scored on the whole history, beside the forecast that nothing
    changes: error, skill, and how many departures from the safe band it foresaw. Models
    with the same channels and gate share one numbered series and are scored together."""
    saved = read_table(spark, base, MODEL_CHECKPOINTS)
    ensure_checkpoint_dir(spark)
    scores = spark.createDataFrame([], M.COMPARISON)
    for inputs in saved.select("channels", "gate").distinct().collect():
        same = (F.col("channels") == F.array(*map(F.lit, inputs["channels"]))) & F.col("gate").eqNullSafe(F.lit(inputs["gate"]))
        models = [M.forecaster_from_row(row) for row in saved.where(same).orderBy("model_id").collect()]
        series = shift_target(_series(spark, base, models[0], once=True), ["device_id"]).checkpoint()
        for bundle in M.model_bundles(models):
            scores = scores.unionByName(M.compare_models(spark, series, bundle))
    board = saved.select("model_id", "model_name", "step").join(scores, "model_id", "left")
    root_mean = lambda total: F.when(F.col("n") > 0, F.sqrt(F.col(total) / F.col("n")))
    board = board.withColumns({"rmse": F.when(F.col("n_nan") > 0, F.lit(float("nan"))).otherwise(root_mean("sse")), "naive_rmse": root_mean("naive_sse")})
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    skill = F.when(F.col("naive_rmse") != 0, 1 - F.col("rmse") / F.col("naive_rmse")).alias("skill")
    return board.select("model_id", "model_name", "step", count("n"), "rmse", "naive_rmse", skill,
                        count("n_onsets"), count("n_foreseen"), count("n_false_alarms"))


def alert_causes(spark: SparkSession, base: str, model: M.ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Per alert episode and channel, how far the channel was from the robot's level
    outside alerts: the largest shifts name the sensors behind the alert."""
    model = _model(spark, base, model)
    ensure_checkpoint_dir(spark)
    # Numbered once, so that a row's forecast and its channels stay together.
    rows = model_rows(read_table(spark, base, HISTORY_SNAPSHOTS), model.channels, model.gate).checkpoint(eager=True)
    scored = M.score_trailing(spark, rows.select("device_id", "ts", "seq", "total"), model, ["device_id"])
    return A.alert_causes(scored.checkpoint(eager=True), rows, [history_column(c) for c in model.channels])

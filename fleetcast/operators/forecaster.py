"""Spark operators around the recurrent forecaster: load and save checkpoints, score
sequences and trailing windows, and compute full-batch gradients as Spark jobs.

Only model weights (bounded by the hidden size) and summed gradients ever reach the
driver; sequences stay on the executors and are scored a whole Arrow batch at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcast.functions.columns import SAFE_HIGH, SAFE_LOW, nan_if_null, outside_band
from fleetcast.operators.rnn import AdamState, Forecaster, adam_step, forecast, initial_forecaster, loss_and_gradient, predict
from fleetcast.operators.series import block_assign
from fleetcast.session import ensure_checkpoint_dir, ship_package

_DOUBLES = T.ArrayType(T.DoubleType())
CHECKPOINT_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("hidden", T.IntegerType()),
        T.StructField("length", T.IntegerType()),
        T.StructField("horizon", T.IntegerType()),
        T.StructField("channels", T.ArrayType(T.StringType())),
        T.StructField("gate", T.StringType()),
        T.StructField("w_in", _DOUBLES),
        T.StructField("w_rec", T.ArrayType(_DOUBLES)),
        T.StructField("b", _DOUBLES),
        T.StructField("w_out", _DOUBLES),
        T.StructField("b_out", T.DoubleType()),
        T.StructField("saved_at", T.TimestampType()),
    ]
)


# Largest model shipped to executors as a broadcast, in weights (8 bytes each): 32 MB.
MAX_BROADCAST_WEIGHTS = 4_000_000


def check_shippable(model: Forecaster) -> Forecaster:
    """Fail unless the model is small enough to ship to every executor
    (:data:`MAX_BROADCAST_WEIGHTS`); a larger network must be sharded, not broadcast."""
    n = len(model.flat())
    if n > MAX_BROADCAST_WEIGHTS:
        raise ValueError(f"model has {n} weights, more than {MAX_BROADCAST_WEIGHTS} may be broadcast")
    return model


def broadcast_model(spark: SparkSession, model: Forecaster):
    """Broadcast a model's weights after checking their size."""
    return spark.sparkContext.broadcast(check_shippable(model))


def forecaster_from_row(row) -> Forecaster:
    d = row.asDict() if hasattr(row, "asDict") else dict(row)
    return Forecaster(
        w_in=np.asarray(d["w_in"], dtype=np.float64),
        w_rec=np.asarray([list(r) for r in d["w_rec"]], dtype=np.float64),
        b=np.asarray(d["b"], dtype=np.float64),
        w_out=np.asarray(d["w_out"], dtype=np.float64),
        b_out=float(d["b_out"]),
        length=int(d["length"]),
        horizon=int(d["horizon"]) if d.get("horizon") is not None else 1,
        channels=tuple(d["channels"]) if d.get("channels") is not None else (),
        gate=d.get("gate"),
        model_id=d.get("model_id"),
        model_name=d.get("model_name"),
        step=int(d["step"]) if d.get("step") is not None else 0,
    )


def load_forecaster(checkpoints: DataFrame, model_id: int) -> Forecaster:
    """The one checkpoint row with ``model_id``, as weights on the driver."""
    rows = checkpoints.where(F.col("model_id") == F.lit(model_id)).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one checkpoint with model_id {model_id}, found {len(rows)}")
    return forecaster_from_row(rows[0])


def load_saved(spark: SparkSession, path: str, model_name: str, step: int | None = None) -> Forecaster:
    """A forecaster saved under ``path``: the name's given step, or its latest; of several
    saved with the same step, the newest."""
    row = load_checkpoints(spark, path, model_name, step).orderBy(F.desc("saved_at"), "model_id").first()
    if row is None:
        raise ValueError(f"no checkpoint named {model_name} under {path}")
    return forecaster_from_row(row)


@dataclass(frozen=True)
class SavedModel:
    """Names a forecaster by the store it was saved to, its name and its step (the latest if
    none is given)."""

    store: str
    name: str
    step: int | None = None


#: How jobs are told which forecaster to use: by its id in the table of checkpoints, by store,
#: name and step, or by the forecaster itself.
ModelChoice = int | SavedModel | Forecaster


def find_model(checkpoints: DataFrame, choice: ModelChoice) -> Forecaster:
    """The chosen forecaster's weights, on the driver."""
    if isinstance(choice, Forecaster):
        return choice
    if isinstance(choice, SavedModel):
        return load_saved(checkpoints.sparkSession, choice.store, choice.name, choice.step)
    return load_forecaster(checkpoints, choice)


def forecaster_record(model: Forecaster, saved_at=None) -> dict:
    """A checkpoint row for ``model``."""
    return {
        "model_id": model.model_id,
        "model_name": model.model_name,
        "step": int(model.step),
        "hidden": model.hidden,
        "length": int(model.length),
        "horizon": int(model.horizon),
        "channels": list(model.channels),
        "gate": model.gate,
        "w_in": [float(v) for v in model.w_in],
        "w_rec": [[float(v) for v in r] for r in model.w_rec],
        "b": [float(v) for v in model.b],
        "w_out": [float(v) for v in model.w_out],
        "b_out": float(model.b_out),
        "saved_at": saved_at,
    }


def new_model_id() -> int:
    """An id that no other saved model has, whatever store it goes to."""
    return uuid.uuid4().int >> 65


def save_checkpoints(
    checkpoints: DataFrame, path: str, mode: str = "append", folders: Sequence[str] = ("model_name", "step"), notes: Sequence[str] = ()
) -> None:
    """Write checkpoint rows, by default in one folder per model name and step. A store with
    one model per robot has too many names for that: give ``folders=("step",)``. ``notes``
    names further columns to keep beside the weights."""
    checkpoints.select(*CHECKPOINT_SCHEMA.fieldNames(), *notes).write.mode(mode).partitionBy(*folders).parquet(path)


def load_checkpoints(spark: SparkSession, path: str, model_name: str | None = None, step: int | None = None,
                     latest: bool = True) -> DataFrame:
    """Read checkpoints back. With a name and no step, the name's highest step. Partition
    folders are pruned by the name and step filters."""
    df = spark.read.schema(CHECKPOINT_SCHEMA).option("basePath", path).parquet(path)
    if model_name is not None:
        df = df.where(F.col("model_name") == F.lit(model_name))
        if step is not None:
            df = df.where(F.col("step") == F.lit(step))
        elif latest:
            top = df.agg(F.max("step").alias("_top"))
            df = df.join(top, df["step"] == top["_top"]).drop("_top")
    return df.select(*CHECKPOINT_SCHEMA.fieldNames())


#: Rows of a lookup table that may be sent to every executor.
MAX_LOOKUP_ROWS = 100_000


def lookup(rows: DataFrame) -> DataFrame:
    """A table of keys to join with weights. Up to :data:`MAX_LOOKUP_ROWS` rows it is
    broadcast, so that the far larger weights are not shuffled for the join."""
    return F.broadcast(rows) if rows.count() <= MAX_LOOKUP_ROWS else rows


def _stack(arrays: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(a, dtype=np.float64) for a in arrays]) if len(arrays) else np.zeros((0, 0))


def _by_length(arrays: pd.Series):
    """Group positions of the array column by array length (windows are normally equal)."""
    lengths = arrays.map(lambda a: -1 if a is None else len(a))
    for n, idx in lengths.groupby(lengths).groups.items():
        yield n, np.asarray(idx)


def predict_column(spark: SparkSession, model: Forecaster, column):
    """Array column -> array of the outputs after each step (zero start state)."""
    ship_package(spark)
    bc = broadcast_model(spark, model)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _predict(arrays: pd.Series) -> pd.Series:
        m = bc.value
        out = pd.Series([None] * len(arrays), dtype=object)
        for n, idx in _by_length(arrays.reset_index(drop=True)):
            if n < 0:
                continue
            pred = predict(m, _stack(arrays.iloc[idx])) if n > 0 else np.zeros((len(idx), 0))
            for k, i in enumerate(idx):
                out.iloc[i] = pred[k]
        return out

    return F.transform(_predict(column), nan_if_null)


def forecast_column(spark: SparkSession, model: Forecaster, column):
    """Array column -> the output after its last value (zero start state)."""
    ship_package(spark)
    bc = broadcast_model(spark, model)

    @F.pandas_udf(T.DoubleType())
    def _forecast(arrays: pd.Series) -> pd.Series:
        m = bc.value
        arrays = arrays.reset_index(drop=True)
        out = np.full(len(arrays), np.nan)
        valid = np.zeros(len(arrays), dtype=bool)
        for n, idx in _by_length(arrays):
            if n <= 0:
                continue
            out[idx] = forecast(m, _stack(arrays.iloc[idx]))
            valid[idx] = True
        return pd.Series(out).where(valid, None)

    return F.when(F.size(column) > 0, nan_if_null(_forecast(column)))


def _score_block(pdf: pd.DataFrame, model: Forecaster | None, names: list[str], value: str, seq_col: str) -> pd.DataFrame:
    """A seq block's own rows with ``forecast``, missing where the window is not full."""
    pdf = pdf.sort_values(seq_col, kind="stable").reset_index(drop=True)
    own = (pdf["_own"] == pdf["_block"]).to_numpy()
    fc = np.full(len(pdf), np.nan)
    has = np.zeros(len(pdf), dtype=bool)
    if model is not None:
        length = int(model.length)
        ready = own & (pdf[seq_col].to_numpy() >= length) & (np.arange(len(pdf)) >= length - 1)
        pos = np.nonzero(ready)[0]
        if len(pos):
            totals = pdf[value].to_numpy(dtype=np.float64)
            fc[pos] = forecast(model, np.lib.stride_tricks.sliding_window_view(totals, length)[pos - (length - 1)])
            has[pos] = True
    res = pdf.loc[own, names].copy()
    res["forecast"] = pd.Series(fc[own]).where(has[own], None).to_numpy()
    return res


def score_trailing(
    spark: SparkSession,
    series: DataFrame,
    model: Forecaster,
    keys: Sequence[str],
    value: str = "total",
    seq_col: str = "seq",
    block_rows: int = 8192,
    low: float | None = None,
    high: float | None = None,
) -> DataFrame:
    """Add ``warming_up``, ``forecast`` and ``alert`` to every row of a numbered series.

    The forecast of the row at seq is the model output after reading the values at
    seq-L+1..seq from a zero state; it is null while seq < L. Rows are grouped by seq
    block with an overlap of L - 1 rows, and each group's windows are scored in one
    vectorised pass, so only (seq, value) pairs and not window arrays cross to Python.
    """
    ship_package(spark)
    length = int(model.length)
    keys = list(keys)
    bc = broadcast_model(spark, model)
    base_fields = list(series.schema.fields)
    out_schema = T.StructType(base_fields + [T.StructField("forecast", T.DoubleType())])
    names = [f.name for f in base_fields]

    def _score(pdf: pd.DataFrame) -> pd.DataFrame:
        return _score_block(pdf, bc.value, names, value, seq_col)

    # The (key, block) distribution is requested explicitly: input partitioned by key
    # alone (a stream's micro-batch, for one) would otherwise keep a busy key in one task.
    assigned = block_assign(series, length, max(block_rows, length), seq_col).repartition(*keys, "_block")
    scored = assigned.groupBy(*keys, "_block").applyInPandas(_score, schema=out_schema)
    bounds = {}
    if low is not None:
        bounds["low"] = low
    if high is not None:
        bounds["high"] = high
    warming_up = F.col(seq_col) < F.lit(length)
    forecasts = F.when(~warming_up, nan_if_null(F.col("forecast")))
    return scored.withColumn("warming_up", warming_up).withColumn("forecast", forecasts).withColumn(
        "alert", outside_band(F.col("forecast"), **bounds)
    )


def score_trailing_per_key(
    spark: SparkSession, series: DataFrame, models: DataFrame, key: str, length: int, value: str = "total",
    seq_col: str = "seq", block_rows: int = 8192,
) -> DataFrame:
    """Add ``forecast`` and ``alert`` to every row of a numbered series, each key scored by
    its own model: ``models`` holds ``key`` and the checkpoint columns, one row per key,
    all with window ``length``. Both are null and false for keys without a model.

    A model travels once per seq block, not once per row. ``series`` is read several times
    (its blocks are listed first)."""
    ship_package(spark)
    names = series.columns
    assigned = block_assign(series, length, max(block_rows, length), seq_col)
    blocks = assigned.select(F.col(key).alias("_key"), F.col("_block").alias("_part")).distinct()
    blocks = models.withColumnRenamed(key, "_key").join(lookup(blocks), "_key")
    out_schema = T.StructType(list(series.schema.fields) + [
        T.StructField("forecast", T.DoubleType()), T.StructField("_scored", T.BooleanType())])

    def _score(rows: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
        own = forecaster_from_row(model.iloc[0]) if len(model) else None
        return _score_block(rows, own, names, value, seq_col).assign(_scored=own is not None)

    scored = assigned.groupBy(key, "_block").cogroup(blocks.groupBy("_key", "_part")).applyInPandas(_score, out_schema)
    ready = F.col("_scored") & (F.col(seq_col) >= length)
    scored = scored.withColumn("forecast", F.when(ready, nan_if_null(F.col("forecast")))).drop("_scored")
    return scored.withColumn("alert", outside_band(F.col("forecast")))


COMPARISON = "model_id long, n long, n_nan long, sse double, naive_sse double, n_onsets long, n_foreseen long, n_false_alarms long"


def model_bundles(models: list[Forecaster]) -> Iterator[list[Forecaster]]:
    """Models in bundles that may be shipped to every executor at once."""
    bundle, weights = [], 0
    for model in models:
        size = len(check_shippable(model).flat())
        if bundle and weights + size > MAX_BROADCAST_WEIGHTS:
            yield bundle
            bundle, weights = [], 0
        bundle.append(model)
        weights += size
    if bundle:
        yield bundle


def compare_models(spark: SparkSession, series: DataFrame, models: list[Forecaster], block_rows: int = 8192) -> DataFrame:
    """How well each of ``models`` forecasts a numbered series (device_id, seq, total and
    ``target``, the value that followed): counts and summed squared errors, in one pass
    over the series. A seq block is scored by all models in turn and gives one row for each."""
    ship_package(spark)
    length = max(int(m.length) for m in models)
    shipped = spark.sparkContext.broadcast(models)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        outside = lambda v: np.isnan(v) | (v < SAFE_LOW) | (v > SAFE_HIGH)
        for model in shipped.value:
            scored = _score_block(rows, model, ["seq", "total", "target"], "total", "seq")
            # A forecast that is NaN counts, a window that is not full does not.
            ready = (scored["seq"] >= model.length).to_numpy() & scored["target"].notna().to_numpy()
            forecasts, now, then = (scored[c].to_numpy(dtype=np.float64)[ready] for c in ("forecast", "total", "target"))
            nan = np.isnan(forecasts)
            onset, warned = outside(then) & ~outside(now), outside(forecasts)
            found.append((model.model_id, len(now), nan.sum(), np.square(forecasts - then)[~nan].sum(), np.square(now - then).sum(),
                          onset.sum(), (onset & warned).sum(), (warned & ~outside(then)).sum()))
        return pd.DataFrame(found, columns=[c.split()[0] for c in COMPARISON.split(", ")])

    assigned = block_assign(series, length, max(block_rows, length)).repartition("device_id", "_block")
    parts = assigned.groupBy("device_id", "_block").applyInPandas(compare, COMPARISON)
    return parts.groupBy("model_id").agg(*(F.sum(c).alias(c) for c in parts.columns[1:]))


def path_ahead(spark: SparkSession, model: Forecaster, column, steps: int):
    """Array column of at least L values -> the next ``steps`` forecasts, each made from
    the last L values with the earlier forecasts appended."""
    ship_package(spark)
    bc = broadcast_model(spark, model)
    length = int(model.length)

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _ahead(arrays: pd.Series) -> pd.Series:
        if not len(arrays):
            return pd.Series([], dtype=object)
        values = np.stack([np.asarray(a, dtype=np.float64)[-length:] for a in arrays])
        for _ in range(steps):
            values = np.column_stack([values, forecast(bc.value, values[:, -length:])])
        return pd.Series(list(values[:, length:]))

    return F.transform(_ahead(column), nan_if_null)


def gradient_pass(spark: SparkSession, sequences: DataFrame, model: Forecaster,
                  x_col: str = "x", y_col: str = "y") -> tuple[float, int, np.ndarray]:
    """Full-batch summed squared error, steps counted and gradient over all sequences.

    Each task sums the gradients of its sequences (vectorised over the Arrow batch);
    the partial vectors are then added per weight position with a map-side-combined
    aggregation, so the driver receives one value per weight."""
    ship_package(spark)
    bc = broadcast_model(spark, model)
    size = len(model.flat())

    def _partials(batches):
        m = bc.value
        loss, n, grad = 0.0, 0, np.zeros(size)
        for pdf in batches:
            for length, idx in _by_length(pdf[x_col].reset_index(drop=True)):
                if length <= 0:
                    continue
                x = _stack(pdf[x_col].iloc[idx])
                y = _stack(pdf[y_col].iloc[idx])
                l, g = loss_and_gradient(m, x, y)
                loss += l
                n += x.size
                grad += g
        yield pd.DataFrame({"loss": [loss], "n": [n], "grad": [grad]})

    partial = sequences.select(x_col, y_col).mapInPandas(_partials, "loss double, n bigint, grad array<double>")
    cells = partial.select(
        F.posexplode(F.concat(F.array(F.col("loss"), F.col("n").cast("double")), F.col("grad"))).alias("pos", "v")
    )
    summed = cells.groupBy("pos").agg(F.sum(nan_if_null(F.col("v"))).alias("v")).collect()
    bc.unpersist()
    vec = np.zeros(size + 2)
    for r in summed:
        vec[r["pos"]] = r["v"]
    return float(vec[0]), int(round(vec[1])), vec[2:]


def fit(spark: SparkSession, sequences: DataFrame, model: Forecaster, epochs: int, rate: float = 0.001,
        beta1: float = 0.9, beta2: float = 0.999, eps: float = 1e-8, record_loss_after: Sequence[int] = ()):
    """Full-batch Adam for ``epochs`` updates, one Spark gradient job per update.

    Returns the fitted model and a list of (epoch, sse, n): the loss measured with the
    weights right after epoch e's update, for each e in ``record_loss_after``. Those
    values come from the next pass's gradient job, that of the last epoch from an extra
    pass. Stops with an error if a loss is not finite, the last one included."""
    wanted = set(int(e) for e in record_loss_after)
    theta = model.flat()
    state = AdamState(np.zeros_like(theta), np.zeros_like(theta))
    history = []
    current = model
    for epoch in range(epochs):
        loss, n, grad = gradient_pass(spark, sequences, current)
        if not np.isfinite(loss) or not np.all(np.isfinite(grad)):
            raise FloatingPointError(f"non-finite loss or gradient at epoch {epoch}")
        if epoch - 1 in wanted:
            history.append((epoch - 1, loss, n))
        theta = adam_step(theta, grad, state, rate, beta1, beta2, eps)
        current = current.with_flat(theta, step=model.step + epoch + 1)
    if epochs:
        # A last update can spoil the weights too, so its loss is measured in any case.
        loss, n, _ = gradient_pass(spark, sequences, current)
        if not np.isfinite(loss):
            raise FloatingPointError("non-finite loss after the last epoch")
        if epochs - 1 in wanted:
            history.append((epochs - 1, loss, n))
    return current, history


def weights_frame(spark: SparkSession, model: Forecaster, value_col: str = "value") -> DataFrame:
    """One row per weight: param, i, j and the value (small: bounded by the hidden size)."""
    rows = [(p, i, j, float(v)) for (p, i, j), v in zip(model.param_index(), model.flat())]
    return spark.createDataFrame(rows, f"param string, i int, j int, {value_col} double")


def _sum_by_key(partials: DataFrame, key: str) -> DataFrame:
    """Per key, the sum of its partial losses and gradient vectors, combined map-side."""
    vector = array_to_vector(F.transform(F.concat(F.array("loss"), F.col("grad")), nan_if_null))
    summed = partials.groupBy(key).agg(vector_to_array(Summarizer.sum(vector)).alias("_sum"))
    return summed.select(key, F.col("_sum")[0].alias("loss"), F.slice("_sum", 2, F.size("_sum") - 1).alias("grad"))


#: A key with up to this many training sequences is fitted inside one task.
WHOLE_FIT_SEQUENCES = 4096


def fit_per_key(
    spark: SparkSession,
    sequences: DataFrame,
    key: str,
    template: Forecaster,
    epochs: int,
    seed: int = 0,
    rate: float = 0.001,
    beta1: float = 0.9,
    beta2: float = 0.999,
    eps: float = 1e-8,
    bundle: int = 256,
    whole: int = WHOLE_FIT_SEQUENCES,
    keep: bool = True,
) -> DataFrame:
    """Fit one forecaster per key (shape and settings of ``template``) on that key's
    sequences (as :func:`sequence_batches` gives them), with full-batch Adam, all keys at
    once.

    A key with up to ``whole`` sequences goes through all its epochs in one task, so its
    weights, which are larger than most keys' values, are written once. The sequences of a
    larger key are spread over many tasks, with one Spark job per epoch. ``sequences`` is
    read several times. Returns per key: ``theta`` (flat weights), ``n_sequences``,
    ``sse_start`` and ``sse_end``. The result is checkpointed, so that it can be used several
    times; with ``keep=False`` it is not, and every use repeats the fits: save it first.
    """
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    length = template.length
    sizes = sequences.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_sequences"))
    small, large = sizes.where(F.col("n_sequences") <= whole), sizes.where(F.col("n_sequences") > whole)

    def _fit(rows: pd.DataFrame) -> pd.DataFrame:
        k = rows[key].iloc[0]
        rows = rows.sort_values("batch_id", kind="stable")
        x, y = (np.concatenate(list(rows[c])).reshape(-1, length) for c in ("x", "y"))
        theta = _start_weights(template, seed, k)
        state, first = AdamState(np.zeros_like(theta), np.zeros_like(theta)), None
        for _ in range(epochs):
            loss, grad = loss_and_gradient(template.with_flat(theta), x, y)
            first = loss if first is None else first
            theta = adam_step(theta, grad, state, rate, beta1, beta2, eps)
        last, _ = loss_and_gradient(template.with_flat(theta), x, y)
        return pd.DataFrame({key: [k], "n_sequences": [len(x)], "theta": [theta], "sse_start": [first], "sse_end": [last]})

    schema = T.StructType([
        sequences.schema[key], T.StructField("n_sequences", T.LongType()), T.StructField("theta", _DOUBLES),
        T.StructField("sse_start", T.DoubleType()), T.StructField("sse_end", T.DoubleType())])
    # A fit takes far longer than its few values suggest, so the keys are dealt out by number.
    tasks = min(max(small.count(), 1), 1000)
    fitted = sequences.join(small.select(key), key, "left_semi").repartition(tasks, key).groupBy(key).applyInPandas(_fit, schema)
    fitted = fitted.withColumns({"theta": F.transform("theta", nan_if_null), "sse_end": nan_if_null(F.col("sse_end"))})
    if epochs:
        fitted = fitted.withColumn("sse_start", nan_if_null(F.col("sse_start")))
    if not large.isEmpty():
        rest = sequences.join(large.select(key), key, "left_semi")
        fitted = fitted.unionByName(_fit_spread(rest, key, template, epochs, seed, rate, beta1, beta2, eps, bundle))
    return fitted.checkpoint(eager=True) if keep else fitted


def _start_weights(template: Forecaster, seed: int, key) -> np.ndarray:
    """A key's own starting weights."""
    own = int(seed) * 1_000_003 + int(key) % 1_000_003
    return initial_forecaster(template.hidden, template.length, seed=own).flat()


def _fit_spread(
    sequences: DataFrame, key: str, template: Forecaster, epochs: int, seed: int, rate: float, beta1: float, beta2: float,
    eps: float, bundle: int,
) -> DataFrame:
    """:func:`fit_per_key` for keys with many sequences.

    Each epoch is one Spark job: bundles of up to ``bundle`` sequences join their key's
    current weights, every task sums the gradients of the bundles it holds per key, the
    partial vectors of a key are added with map-side combining, and the Adam update runs as
    array expressions. Only the weight table is rewritten (and checkpointed) each epoch."""
    size, length = len(template.flat()), template.length

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _initial(keys: pd.Series) -> pd.Series:
        return pd.Series([_start_weights(template, seed, k) for k in keys])

    def _partials(batches):
        for pdf in batches:
            rows = []
            for k, g in pdf.groupby(key, sort=False):
                m = template.with_flat(np.asarray(g["theta"].iloc[0], dtype=np.float64))
                x, y = (np.concatenate(list(g[c])).reshape(-1, length) for c in ("x", "y"))
                loss, grad = loss_and_gradient(m, x, y)
                rows.append((k, loss, grad))
            yield pd.DataFrame(rows, columns=[key, "loss", "grad"])

    part_schema = T.StructType(
        [sequences.schema[key], T.StructField("loss", T.DoubleType()), T.StructField("grad", T.ArrayType(T.DoubleType()))]
    )
    items = F.collect_list(F.struct("x", "y")).alias("items")
    bundles = sequences.groupBy(key, F.floor(F.col("batch_id") / bundle).alias("part")).agg(items)
    bundles = bundles.select(
        key, F.size("items").alias("n"), F.flatten("items.x").alias("x"), F.flatten("items.y").alias("y")
    ).checkpoint(eager=True)
    weights = (
        bundles.groupBy(key)
        .agg(F.sum("n").alias("n_sequences"))
        .withColumn("theta", _initial(F.col(key)))
        .withColumn("m", F.array_repeat(F.lit(0.0), size))
        .withColumn("v", F.array_repeat(F.lit(0.0), size))
        .withColumn("sse_start", F.lit(None).cast("double"))
        .checkpoint(eager=True)
    )

    def gradients(w: DataFrame) -> DataFrame:
        joined = bundles.join(w.select(key, "theta"), on=key).select(key, "x", "y", "theta")
        return _sum_by_key(joined.mapInPandas(_partials, part_schema), key)

    for epoch in range(1, epochs + 1):
        g = gradients(weights)
        c1, c2 = 1.0 - beta1**epoch, 1.0 - beta2**epoch
        w = weights.join(g, on=key)
        m = F.zip_with("m", "grad", lambda a, b: a * beta1 + b * (1.0 - beta1))
        v = F.zip_with("v", "grad", lambda a, b: a * beta2 + b * b * (1.0 - beta2))
        w = w.withColumn("m", m).withColumn("v", v)
        step = F.zip_with(
            "m", "v", lambda a, b: F.lit(rate) * (a / F.lit(c1)) / (F.sqrt(b / F.lit(c2)) + F.lit(eps))
        )
        w = w.withColumn("_step", step).withColumn("theta", F.zip_with("theta", "_step", lambda t, s: t - s))
        w = w.withColumn("sse_start", F.coalesce(F.col("sse_start"), F.col("loss")))
        weights = w.select(key, "n_sequences", "theta", "m", "v", "sse_start").checkpoint(eager=True)
    final = gradients(weights).select(key, F.col("loss").alias("sse_end"))
    return weights.join(final, on=key).select(key, "n_sequences", "theta", "sse_start", "sse_end")

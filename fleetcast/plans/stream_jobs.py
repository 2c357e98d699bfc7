"""Streaming jobs over the topic: the live monitor and the tables it maintains.

Each job subscribes to the stored topic as a stream from the earliest offset, runs the
monitor until everything available is processed (``availableNow``) and returns the
table its sink maintains. The same ``start_*`` functions run continuously with a
processing-time trigger against a live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcast.functions.channels import CHANNELS
from fleetcast.functions.columns import row_total, truncated_long
from fleetcast.operators.forecaster import ModelChoice, SavedModel, check_shippable, find_model
from fleetcast.operators.rnn import Forecaster
from fleetcast.plans.forecasting import TRAINING_MODEL, continue_fit
from fleetcast.session import run_dir
from fleetcast.sources.tables import MODEL_CHECKPOINTS, SENSOR_MESSAGES, read_table, stream_table
from fleetcast.sources.topic import TOPIC_SCHEMA, decode_messages
from fleetcast.streaming.monitor import totals_stream
from fleetcast.streaming.sinks import AlertTopic, monitor_sink, read_appended, read_board, read_state, write_batch

MONITOR_MODEL = 102
LOG_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def stored_topic_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The stored topic table read as a stream."""
    return stream_table(spark, base, SENSOR_MESSAGES, max_files).select(*TOPIC_SCHEMA.fieldNames())


def start_monitor(
    spark: SparkSession,
    source: DataFrame,
    out_dir: str,
    model: Forecaster | None,
    length: int | None = None,
    channels=tuple(CHANNELS),
    gate: str | None = None,
    emit_windows: bool = False,
    trigger: dict | None = None,
    board: bool = True,
    notify: bool | AlertTopic = False,
) -> StreamingQuery:
    """Start the monitor over a streaming topic frame. Scored rows, alerts, the status
    board, the per-robot state and the messages of the alert topic go under ``out_dir``;
    progress is checkpointed in ``out_dir/_checkpoint`` so a restart resumes exactly."""
    if model is not None:
        channels, gate = model.channels, model.gate
        check_shippable(model)
        length = int(model.length)
    if length is None:
        raise ValueError("give a model or a window length")
    # Per micro-batch counts, reported in the query progress (observedMetrics).
    totals = totals_stream(source, channels, gate).observe("monitor_counts", F.count(F.lit(1)).alias("messages"))
    return (
        totals.writeStream.foreachBatch(
            monitor_sink(spark, out_dir, model, length, board=board, windows=emit_windows, notify=notify)
        )
        .option("checkpointLocation", f"{out_dir}/_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def start_snapshot_log(
    spark: SparkSession, source: DataFrame, out_dir: str, channels=tuple(CHANNELS), trigger: dict | None = None,
    total_channels=None,
) -> StreamingQuery:
    """Start the decode query: each usable message with its total appended to a CSV log
    (header, channel columns under their full names, the total over ``total_channels`` or
    else all of them), unusable ones to a quarantine
    table with partition, offset and reason."""
    decoded = decode_messages(source).observe(
        "decode_counts",
        F.count(F.when(F.col("reason").isNull(), 1)).alias("usable"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("quarantined"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Two tables come from one decoded batch: keep it for the second write.
        batch = batch.persist()
        try:
            good = batch.where(F.col("reason").isNull()).select(
                "device_id", "partition", "offset", "ts", F.col("msg.filename").alias("filename"),
                F.col("msg.TimeStamp").alias("TimeStamp"), *[F.col("msg")[c].alias(c) for c in channels]
            )
            good = good.withColumn("Total", row_total(total_channels or channels))
            write_batch(good, f"{out_dir}/log", batch_id, fmt="csv", options={"header": "true", "timestampFormat": LOG_TIME})
            bad = batch.where(F.col("reason").isNotNull()).select("partition", "offset", "key", "arrival_ts", "reason")
            write_batch(bad, f"{out_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()

    return (
        decoded.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/_log_checkpoint")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def run_stored_monitor(
    spark: SparkSession,
    base: str,
    model: ModelChoice | None = MONITOR_MODEL,
    length: int | None = None,
    emit_windows: bool = False,
    with_log: bool = False,
    out_dir: str | None = None,
    board: bool = False,
    notify: bool | AlertTopic = False,
) -> tuple[str, int]:
    """Run the monitor over the stored topic until caught up; returns (folder, L). Without a
    model nothing is forecast, and ``length`` is needed."""
    if model is not None:
        model = find_model(read_table(spark, base, MODEL_CHECKPOINTS), model)
    out_dir = out_dir or run_dir(spark, "monitor")
    queries = [
        start_monitor(
            spark, stored_topic_stream(spark, base), out_dir, model, length, emit_windows=emit_windows, board=board,
            notify=notify,
        )
    ]
    if with_log:
        queries.append(start_snapshot_log(
            spark, stored_topic_stream(spark, base), out_dir, total_channels=model.channels if model is not None else None))
    for q in queries:
        q.awaitTermination()
    return out_dir, int(model.length if model is not None else length)


def _scored(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/scored")


def monitor_topic(
    spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL, with_log: bool = True
) -> DataFrame:
    """Consume the topic as a stream; per robot total, next-total forecast and alert."""
    out_dir, _ = run_stored_monitor(spark, base, model, with_log=with_log)
    return _scored(spark, out_dir).select(
        "device_id", "offset", "ts", "seq", "total", "warming_up", "forecast", "alert"
    )


def retrain_and_monitor(
    spark: SparkSession, base: str, model: ModelChoice = TRAINING_MODEL, epochs: int = 100, store: str | None = None
) -> DataFrame:
    """Train a stored forecaster further on the whole history, save it, and monitor the topic
    with what was saved. A loss that is not finite stops the job before anything is saved."""
    store = store or run_dir(spark, "checkpoints")
    fitted = continue_fit(spark, base, model, epochs, store)
    return monitor_topic(spark, base, SavedModel(store, fitted.model_name, fitted.step))


def alert_feed(spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL) -> DataFrame:
    """The append-only alert feed written by the stream monitor."""
    out_dir, _ = run_stored_monitor(spark, base, model)
    return read_appended(spark, f"{out_dir}/alerts").select("device_id", "offset", "ts", "seq", "total", "forecast")


def device_status_board(spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Latest monitored row per robot, upserted every micro-batch."""
    out_dir, _ = run_stored_monitor(spark, base, model, board=True)
    return read_board(spark, out_dir).select(
        "device_id", "seq", "offset", "ts", "total", "warming_up", "forecast", "alert"
    )


def stream_alert_counts(spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Running per-robot message, scored and alert counts kept by the monitor state."""
    out_dir, length = run_stored_monitor(spark, base, model)
    state = read_state(spark, out_dir)
    return state.select(
        "device_id",
        F.col("seq").alias("n_messages"),
        F.greatest(F.col("seq") - F.lit(length - 1), F.lit(0)).cast("long").alias("n_scored"),
        "n_alerts",
        "last_alert_ts",
    )


def stream_device_state(spark: SparkSession, base: str, length: int = 100) -> DataFrame:
    """Per-robot monitor state after the whole stream: count, last offset, last totals."""
    out_dir, _ = run_stored_monitor(spark, base, None, length=length)
    return read_state(spark, out_dir).select("device_id", "seq", "last_offset", "buffer")


def stream_sequence(spark: SparkSession, base: str) -> DataFrame:
    """Usable messages numbered per robot in arrival (offset) order."""
    out_dir, _ = run_stored_monitor(spark, base, None, length=100)
    return _scored(spark, out_dir).select("device_id", "partition", "offset", "ts", "seq")


def stream_count_windows(spark: SparkSession, base: str, length: int = 100) -> DataFrame:
    """Each robot's sliding window of its last L totals, one per new message."""
    out_dir, _ = run_stored_monitor(spark, base, None, length=length, emit_windows=True)
    return _scored(spark, out_dir).where(F.col("seq") >= length).select("device_id", "offset", "seq", "window")


def stream_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Messages older than one already received from the same robot."""
    out_dir, _ = run_stored_monitor(spark, base, None, length=100)
    late = _scored(spark, out_dir).where(F.col("ts") < F.col("prior_max_ts"))
    lateness = (F.unix_micros("prior_max_ts") - F.unix_micros("ts")) / F.lit(1e6)
    return late.select("device_id", "offset", "ts", "prior_max_ts", lateness.alias("lateness_s"))


def forecast_points(spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Chart points per monitored message: (seq, total) and (seq + 1, forecast) as integers."""
    rows = monitor_topic(spark, base, model, with_log=False)
    y2 = F.when(F.col("warming_up"), F.lit(0).cast("long")).otherwise(truncated_long(F.col("forecast")))
    return rows.select(
        "device_id",
        "seq",
        F.col("seq").alias("x1"),
        truncated_long(F.col("total")).alias("y1"),
        (F.col("seq") + 1).alias("x2"),
        y2.alias("y2"),
    )


def status_messages(spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL) -> DataFrame:
    """Human-readable metric, prediction and alert text per monitored message."""
    rows = monitor_topic(spark, base, model, with_log=False)
    metric = F.format_string("Reading %d: channels add up to %s", F.col("seq"), F.col("total").cast("string"))
    prediction = F.when(
        ~F.col("warming_up"), F.format_string("Expected next: %s", F.col("forecast").cast("string"))
    )
    verdict = F.when(F.col("warming_up"), F.lit(None)).when(
        F.col("alert"), F.lit("Alert: the expected value is not inside the safe band")
    ).otherwise(F.lit("Normal: the expected value stays inside the safe band"))
    return rows.select(
        "device_id", "offset", "seq", metric.alias("metric_text"), prediction.alias("prediction_text"),
        verdict.alias("alert_text"), "alert",
    )


def replay_topic(spark: SparkSession, source: DataFrame, out_dir: str, stop_after: int | None = None) -> DataFrame:
    """Copy a stream of messages into a table under ``out_dir``; returns all copied so far.
    With ``stop_after``, the copy is stopped once that many micro-batches are done, whatever
    it is doing then. The next call goes on from there: the checkpoint and the log of the
    table's files keep every message exactly once."""
    columns = ["partition", "offset", "key", "value", "arrival_ts"]
    copy = source.select(*columns).writeStream.format("parquet").option("path", f"{out_dir}/messages")
    copy = copy.option("checkpointLocation", f"{out_dir}/_checkpoint").trigger(availableNow=True).start()
    if stop_after is None:
        copy.awaitTermination()
    else:
        while copy.isActive and len({p["batchId"] for p in copy.recentProgress if p["numInputRows"]}) < stop_after:
            copy.awaitTermination(0.02)
        copy.stop()
    return spark.read.parquet(f"{out_dir}/messages").select(*columns)

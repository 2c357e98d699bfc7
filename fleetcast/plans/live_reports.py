"""Jobs that keep something current while the topic flows: alert notifications, the
per-minute trend, and the whole way from landed files to alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcast.functions.channels import CHANNELS
from fleetcast.functions.columns import row_total
from fleetcast.operators.forecaster import ModelChoice, find_model
from fleetcast.operators.rnn import Forecaster
from fleetcast.plans.ingest import start_publishing, start_rejecting
from fleetcast.plans.stream_jobs import MONITOR_MODEL, run_stored_monitor, start_monitor, stored_topic_stream
from fleetcast.session import run_dir
from fleetcast.sources.tables import MODEL_CHECKPOINTS, XML_DOCUMENTS, read_table, stream_table
from fleetcast.sources.topic import decode_messages, published_messages, quarantined
from fleetcast.streaming.sinks import decode_notifications, read_appended, write_batch

TREND_SCHEMA = "device_id long, minute timestamp, n long, mean_total double, min_total double, max_total double, _batch long"


def read_notifications(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages of the alert topic under ``out_dir``, decoded."""
    return decode_notifications(read_appended(spark, f"{out_dir}/notifications"))


def alert_notifications(spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL) -> DataFrame:
    """One message when a robot's forecast leaves the safe band and one when it returns."""
    out_dir, _ = run_stored_monitor(spark, base, model, notify=True)
    return read_notifications(spark, out_dir)


def monitor_published(spark: SparkSession, topic: str, out_dir: str, model: Forecaster) -> DataFrame:
    """Monitor what has been published to the folder ``topic`` since the last call with
    ``out_dir``; returns all rows so far with the file each came from."""
    start_monitor(spark, published_messages(spark, topic, stream=True), out_dir, model).awaitTermination()
    return read_appended(spark, f"{out_dir}/scored").select(
        "device_id", F.col("place.filename").alias("filename"), "ts", "seq", "total", "warming_up", "forecast", "alert")


def landed_files_to_alerts(
    spark: SparkSession, base: str, model: ModelChoice = MONITOR_MODEL, folder: str | None = None, tasks: int | None = None
) -> DataFrame:
    """Landed XML files published to a topic, and the topic monitored. Run again with the same
    ``folder``, it goes on with the files that have landed since."""
    folder = folder or run_dir(spark, "landed-files")
    docs = stream_table(spark, base, XML_DOCUMENTS)
    running = [start_publishing(docs, f"{folder}/topic", tasks=tasks), start_rejecting(docs, f"{folder}/rejected", tasks=tasks)]
    for query in running:
        query.awaitTermination()
    return monitor_published(spark, f"{folder}/topic", f"{folder}/monitor", find_model(read_table(spark, base, MODEL_CHECKPOINTS), model))


def start_minute_trend(spark: SparkSession, source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep count, mean and range of the totals per robot and minute of event time.

    Equal messages (key and value) count once however far apart they arrive, and a late
    message corrects its own minute, so both the digests seen and the minutes stay in the
    query's state: use the RocksDB state store for long runs. Each micro-batch writes the
    minutes that changed."""
    usable = decode_messages(source).where(F.col("reason").isNull()).select(
        "key", F.sha2("value", 256).alias("digest"), "device_id", F.date_trunc("minute", "ts").alias("minute"),
        *[F.col("msg")[c].alias(c) for c in CHANNELS])
    once = usable.select("key", "digest", "device_id", "minute", row_total(CHANNELS).alias("total")).dropDuplicates(["key", "digest"])
    trend = once.groupBy("device_id", "minute").agg(
        F.count(F.lit(1)).alias("n"), F.avg("total").alias("mean_total"), F.min("total").alias("min_total"),
        F.max("total").alias("max_total"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("_batch", F.lit(batch_id).cast("long")), f"{out_dir}/trend", batch_id)

    return (
        trend.writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", f"{out_dir}/_trend_checkpoint").trigger(**(trigger or {"availableNow": True})).start()
    )


def start_quarantine(source: DataFrame, out_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the messages that cannot be used to a table, with the reason."""
    return (
        quarantined(decode_messages(source)).writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_quarantine_checkpoint").trigger(**(trigger or {"availableNow": True})).start()
    )


def read_minute_trend(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of every minute."""
    written = read_appended(spark, f"{out_dir}/trend", TREND_SCHEMA)
    newest = F.max_by(F.struct("n", "mean_total", "min_total", "max_total"), "_batch").alias("_newest")
    return written.groupBy("device_id", "minute").agg(newest).select("device_id", "minute", "_newest.*")


def live_minute_trend(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute trend of every robot's total over the whole topic, read as a stream."""
    out_dir = run_dir(spark, "minute-trend")
    running = [start_minute_trend(spark, stored_topic_stream(spark, base), out_dir),
               start_quarantine(stored_topic_stream(spark, base), out_dir)]
    for query in running:
        query.awaitTermination()
    return read_minute_trend(spark, out_dir)

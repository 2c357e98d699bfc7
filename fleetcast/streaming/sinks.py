"""Micro-batch sinks of the monitor. Every write is keyed by the micro-batch id, so a
batch that is retried after a failure replaces its own output instead of adding to it.

* ``scored``: every monitored message (append-only table, one folder per batch)
* ``alerts``: the alerting messages (append-only feed)
* ``notifications``: messages for an alert topic, when asked
* ``board``: latest row per robot, upserted
* ``state``: what the next micro-batch must know of each robot, upserted
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetcast.operators.forecaster import score_trailing
from fleetcast.operators.series import trailing_windows
from fleetcast.streaming.robot_table import RobotTable
from fleetcast.streaming.monitor import STATE_SCHEMA, alert_changes, next_state, number_messages, with_carried_totals

BOARD_SCHEMA = (
    "device_id long, seq long, offset long, ts timestamp, total double, warming_up boolean, forecast double, alert boolean"
)
BOARD_COLUMNS = ["device_id", "seq", "offset", "ts", "total", "warming_up", "forecast", "alert"]
MESSAGE_COLUMNS = ["device_id", "partition", "offset", "place", "ts", "seq", "total", "warming_up", "forecast", "alert",
                   "prior_max_ts", "window"]
NOTICE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NOTICE_SCHEMA = "device_id long, seq long, kind string, offset long, ts timestamp, total double, forecast double"


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).options(**(options or {})).save(f"{path}/batch_id={batch_id}")


def latest_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    """Per key, the row with the largest ``order``: a grouped ``max_by`` whose partial
    aggregation runs map-side, so a busy key never gathers in one task."""
    others = [c for c in rows.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return rows.groupBy(key).agg(best.alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in others])


def upsert_latest(table: RobotTable, rows: DataFrame, parts: Iterable[int], batch_id: int, order: str) -> None:
    """Merge ``rows`` into ``table``, keeping each robot's row with the largest ``order``.
    ``parts`` are those that the robots belong to."""
    previous = table.read(BOARD_SCHEMA, parts, before=batch_id)
    table.write(latest_per_key(previous.unionByName(latest_per_key(rows, "device_id", order)), "device_id", order), parts, batch_id)


def score_series(spark: SparkSession, series: DataFrame, model, length: int, windows: bool = False) -> DataFrame:
    """Trailing-window forecasts of a numbered series, computed block-wise
    (:func:`score_trailing`), so a busy robot is spread over seq blocks; without a model,
    forecasts stay null."""
    if model is not None:
        scored = score_trailing(spark, series, model, ["device_id"])
    else:
        scored = (
            series.withColumn("forecast", F.lit(None).cast("double"))
            .withColumn("warming_up", F.col("seq") < F.lit(length))
            .withColumn("alert", F.lit(False))
        )
    if windows:
        w = trailing_windows(series.select("device_id", "seq", "total"), ["device_id"], length)
        return scored.join(w, on=["device_id", "seq"], how="left")
    return scored.withColumn("window", F.lit(None).cast("array<double>"))


def notifications(changes: DataFrame) -> DataFrame:
    """Alert changes as JSON messages keyed by robot. A robot's ``seq`` names a change, so
    consumers recognise a repeated message by key and ``seq``."""
    body = F.to_json(F.struct("device_id", "seq", "kind", "offset", "ts", "total", "forecast"), {"timestampFormat": NOTICE_TIME})
    return changes.select(F.col("device_id").cast("string").alias("key"), body.alias("value"), "seq")


def decode_notifications(messages: DataFrame) -> DataFrame:
    """The alert topic's (key, value) messages, each change once however often it was sent."""
    options = {"timestampFormat": NOTICE_TIME, "allowNonNumericNumbers": "true"}
    decoded = messages.select(F.from_json(F.col("value").cast("string"), NOTICE_SCHEMA, options).alias("m")).select("m.*")
    return decoded.dropDuplicates(["device_id", "seq"])


@dataclass(frozen=True)
class AlertTopic:
    """A topic outside the monitor's own folder that is told of alert changes: by default a
    Kafka topic, with its bootstrap servers in ``options``.

    A micro-batch that is repeated after a failure sends its messages again, since a broker
    cannot take them back; :func:`decode_notifications` drops the repeats."""

    topic: str
    options: dict = field(default_factory=dict)
    format: str = "kafka"

    def send(self, messages: DataFrame) -> None:
        where = {"topic": self.topic} if self.format == "kafka" else {"path": self.topic}
        messages.select("key", "value").write.format(self.format).mode("append").options(**where, **self.options).save()


def monitor_sink(spark: SparkSession, out_dir: str, model=None, length: int | None = None, board: bool = True,
                 windows: bool = False, notify: bool | AlertTopic = False):
    """foreachBatch function: number and score the micro-batch's totals, write the scored
    messages and the alerts, and keep the per-robot state and, when asked, the status board
    and the alert topic, which lies under ``out_dir`` unless another is given."""
    length = int(model.length) if model is not None else int(length)
    states, boards = RobotTable(spark, f"{out_dir}/state"), RobotTable(spark, f"{out_dir}/board")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parts = states.touched(batch, batch_id)
        state = states.read(STATE_SCHEMA, parts, before=batch_id)
        series = with_carried_totals(number_messages(batch, state), state).persist()
        scored = score_series(spark, series, model, length, windows).persist()
        msgs = scored.where("is_message")
        try:
            cols = [c for c in MESSAGE_COLUMNS if windows or c != "window"]
            write_batch(msgs.select(*cols), f"{out_dir}/scored", batch_id)
            alerts = msgs.where(F.col("alert")).select("device_id", "offset", "ts", "seq", "total", "forecast")
            write_batch(alerts, f"{out_dir}/alerts", batch_id)
            if notify:
                due = notifications(alert_changes(msgs, state)).repartition("key").sortWithinPartitions("key", "seq")
                if isinstance(notify, AlertTopic):
                    notify.send(due)
                else:
                    write_batch(due.select("key", "value"), f"{out_dir}/notifications", batch_id)
            if board:
                upsert_latest(boards, msgs.select(*BOARD_COLUMNS), boards.touched(batch, batch_id), batch_id, "seq")
            states.write(next_state(scored, state, length), parts, batch_id)
        finally:
            for kept in (scored, series, batch):
                kept.unpersist()

    return sink


def read_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """What the monitor under ``out_dir`` remembers of each robot."""
    return RobotTable(spark, f"{out_dir}/state").read(STATE_SCHEMA)


def read_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each robot's latest monitored message."""
    return RobotTable(spark, f"{out_dir}/board").read(BOARD_SCHEMA)


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """All micro-batch folders of an append-only sink, without the batch id column."""
    try:
        reader = spark.read
        df = reader.parquet(path)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
    return df.drop("batch_id")

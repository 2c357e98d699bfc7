"""Per-robot stream monitor: the part of a micro-batch's work that depends on what came
before.

Each robot's usable messages are numbered in offset order across micro-batches. What has to
be remembered of a robot is one row: its counter, its last L totals, the largest event time
and its alerts so far. Those rows form a table (:mod:`fleetcast.streaming.robot_table`) of which a
retried or restarted batch sees the same state again.

Messages are numbered inside (robot, offset range) or (robot, file) groups, and only the small
table of those is ordered per robot. A busy robot, or the whole backlog of one on the first run, is therefore
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.functions.channels import CHANNELS
from fleetcast.functions.columns import active, quoted, row_total
from fleetcast.sources.topic import PLACE, decode_messages

STATE_SCHEMA = (
    "device_id long, seq long, last_offset long, buffer array<double>, max_ts timestamp, alert boolean, "
    "n_alerts long, last_alert_ts timestamp"
)
OFFSET_RANGE = 100_000


def totals_stream(
    messages: DataFrame, channels: Sequence[str] = tuple(CHANNELS), gate: str | None = None
) -> DataFrame:
    """Usable messages as (device_id, partition, offset, place, ts, total); with a gate,
    messages whose gate value is exactly 0 are dropped. Works on batch and streaming frames.
    The payload's channel columns are dropped here, before any Python step, because their
    names hold dots."""
    if "place" not in messages.columns:
        messages = messages.withColumn("place", F.lit(None).cast(PLACE))
    d = decode_messages(messages).where(F.col("reason").isNull())
    msg = d.select("device_id", "partition", "offset", "place", "ts", "msg.*")
    if gate:
        msg = msg.where(active(quoted(gate)))
    return msg.select("device_id", "partition", "offset", "place", "ts", row_total(channels).alias("total"))


def number_messages(totals: DataFrame, state: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Add ``seq``, continuing each robot's counter in ``state``, and ``prior_max_ts``, the
    largest event time among the robot's earlier messages (null for its first).

    A broker's messages follow their offsets, those published from files their ``place``:
    by time of publishing, then file by file."""
    place = lambda name, kind, none: F.coalesce(F.col(f"place.{name}").cast(kind), F.lit(none)).alias(name)
    part = F.struct(
        place("published_at", "double", 0.0), place("modified_at", "double", 0.0), place("filename", "string", ""),
        F.coalesce(F.floor(F.col("offset") / F.lit(offset_range)), F.lit(0)).cast("long").alias("offsets"))
    ranged = totals.withColumn("_range", part)
    inside = Window.partitionBy("device_id", "_range").orderBy("place.TimeStamp", "offset")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    # Asked for explicitly, so that input already partitioned by robot is split up too.
    local = ranged.repartition("device_id", "_range").select(
        "*", F.row_number().over(inside).alias("_rank"), F.max("ts").over(before).alias("_prior"))
    earlier = Window.partitionBy("device_id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("device_id", "_range").agg(F.count(F.lit(1)).alias("_n"), F.max("ts").alias("_max"))
    ranges = ranges.join(state.select("device_id", "seq", "max_ts"), "device_id", "left").select(
        "device_id", "_range",
        (F.coalesce("seq", F.lit(0)) + F.coalesce(F.sum("_n").over(earlier), F.lit(0))).alias("_before"),
        F.greatest("max_ts", F.max("_max").over(earlier)).alias("_before_max"),
    )
    return local.join(ranges, ["device_id", "_range"]).select(
        *totals.columns, (F.col("_before") + F.col("_rank")).alias("seq"),
        F.greatest("_prior", "_before_max").alias("prior_max_ts"),
    )


def with_carried_totals(numbered: DataFrame, state: DataFrame) -> DataFrame:
    """The numbered messages and, for their robots, the totals remembered from before, which
    complete the first windows. ``is_message`` tells them apart."""
    carried = state.join(numbered.select("device_id").distinct(), "device_id", "left_semi")
    carried = carried.select("device_id", "seq", F.size("buffer").alias("_n"), F.posexplode("buffer").alias("_at", "total"))
    carried = carried.select("device_id", (F.col("seq") - F.col("_n") + F.col("_at") + 1).alias("seq"), "total")
    series = numbered.withColumn("is_message", F.lit(True)).unionByName(carried, allowMissingColumns=True)
    return series.withColumn("is_message", F.coalesce("is_message", F.lit(False)))


def next_state(scored: DataFrame, state: DataFrame, length: int) -> DataFrame:
    """The state after a micro-batch: ``scored`` holds its messages and carried totals."""
    messages = scored.where("is_message")
    counted = messages.groupBy("device_id").agg(
        F.max("seq").alias("seq"), F.max("offset").alias("last_offset"), F.max("ts").alias("max_ts"),
        F.max_by("alert", "seq").alias("alert"), F.count_if("alert").alias("n_alerts"),
        F.max(F.when(F.col("alert"), F.col("ts"))).alias("last_alert_ts"),
    )
    tail = scored.select("device_id", "total", F.col("seq").alias("_seq")).join(counted.select("device_id", "seq"), "device_id")
    tail = tail.where(F.col("_seq") > F.col("seq") - length).groupBy("device_id").agg(
        F.array_sort(F.collect_list(F.struct("_seq", "total"))).getField("total").alias("buffer"))
    latest = F.max_by(F.struct("seq", "last_offset", "buffer", "alert"), "seq").alias("_latest")
    both = state.unionByName(counted.join(tail, "device_id"))
    return both.groupBy("device_id").agg(
        latest, F.max("max_ts").alias("max_ts"), F.sum("n_alerts").alias("n_alerts"), F.max("last_alert_ts").alias("last_alert_ts"),
    ).select("device_id", "_latest.*", "max_ts", "n_alerts", "last_alert_ts")


def alert_changes(messages: DataFrame, state: DataFrame) -> DataFrame:
    """Messages whose alert differs from that of the robot's message before, as ``kind``
    'raised' or 'cleared'. Before its first message a robot has no alert."""
    last = messages.select("device_id", "seq", "alert").unionByName(state.select("device_id", "seq", "alert"))
    last = last.select("device_id", (F.col("seq") + 1).alias("seq"), F.col("alert").alias("_was"))
    changed = messages.join(last, ["device_id", "seq"], "left").where(F.col("alert") != F.coalesce("_was", F.lit(False)))
    return changed.withColumn("kind", F.when(F.col("alert"), "raised").otherwise("cleared")).drop("_was")

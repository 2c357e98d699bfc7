"""Per-robot scalar series: numbering, next-step targets, training sequences,
holdout sequences and trailing windows.

A robot may carry a large share of all rows, so nothing here partitions a window by
robot alone. Rows are numbered inside (robot, time bucket) groups, and a prefix sum of
the bucket counts turns the local rank into the robot-wide position ``seq``. Operators
that need neighbouring values group by fixed-size ``seq`` ranges, so every group is
bounded by a parameter rather than by a robot's volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_SECONDS = 3600


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def sequence_index(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str] = (),
    seq_col: str = "seq",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    bucket: Column | None = None,
) -> DataFrame:
    """Number each key's rows 1, 2, ... in (time, ties) order as ``seq``.

    Rows must have a non-null time. The rank is taken inside (key, time bucket) groups;
    a per-key running sum of the bucket sizes, computed on the small table of bucket
    counts, gives each bucket's starting offset. Rows equal in time and every tie column
    may take either position. The input is read twice (ranks and counts); materialize
    it first when it is expensive to compute.

    ``time_col`` may be any orderable column; ``bucket`` then gives the grouping of it
    (a long that never decreases along the order, such as ``offset // 100000``).
    """
    keys = list(keys)
    if bucket is None:
        bucket = F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("long")
    bucketed = df.withColumn("_bucket", bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(F.col(time_col), *_cols(ties))
    # Ask for the (key, bucket) distribution explicitly: an input already partitioned by
    # key alone would otherwise satisfy the window and keep a busy key in one task. The
    # counts below aggregate map-side before their own, small shuffle.
    ranked = bucketed.repartition(*keys, "_bucket").withColumn("_rank", F.row_number().over(local))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_before"))
    return (
        ranked.join(offsets, on=[*keys, "_bucket"])
        .withColumn(seq_col, (F.col("_before") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_before")
    )


def series_lengths(series: DataFrame, keys: Sequence[str], seq_col: str = "seq") -> DataFrame:
    """Rows per key, ``n`` = the largest ``seq``; one row per key."""
    return series.groupBy(*keys).agg(F.max(seq_col).alias("n"))


def shift_target(
    series: DataFrame,
    keys: Sequence[str],
    value: str = "total",
    horizon: int = 1,
    seq_col: str = "seq",
    target_col: str = "target",
) -> DataFrame:
    """Add the value ``horizon`` steps later of the same key, null past the end.

    An equi-join on (key, seq + horizon): the key is unique per row, so the hash
    shuffle spreads a busy robot over all tasks."""
    later = series.select(*keys, (F.col(seq_col) - F.lit(horizon)).alias(seq_col), F.col(value).alias(target_col))
    return series.join(later, on=[*keys, seq_col], how="left")


def _ordered_values(seq_value: Column) -> Column:
    """Sorted collected (seq, value) structs -> array of values in seq order."""
    return F.transform(F.array_sort(seq_value), lambda s: s["v"])


def sequence_batches(
    series: DataFrame,
    keys: Sequence[str],
    length: int,
    horizon: int = 1,
    value: str = "total",
    seq_col: str = "seq",
    exclude_last: int = 0,
) -> DataFrame:
    """Cut each key's series into non-overlapping sequences of ``length`` inputs ``x`` and
    the targets ``y`` ``horizon`` steps later; the remainder is dropped. With
    ``exclude_last`` the key's last values (a holdout test target) are left out first,
    so training and test targets do not overlap.

    Sequence b holds x = values at seq bL+1..bL+L and y = values at bL+1+h..bL+L+h.
    Each row is routed to the one sequence it feeds as input and the one it feeds as
    target, so groups hold at most 2L values whatever a key's size.
    """
    if exclude_last:
        lengths = series_lengths(series, keys, seq_col)
        series = series.join(lengths, on=list(keys)).where(F.col(seq_col) <= F.col("n") - F.lit(exclude_last)).drop("n")
    seq = F.col(seq_col)
    x_batch = F.floor((seq - 1) / F.lit(length)).cast("long")
    y_batch = F.floor((seq - 1 - F.lit(horizon)) / F.lit(length)).cast("long")
    item = F.struct(seq.alias("s"), F.col(value).cast("double").alias("v"))
    roles = F.array(
        F.struct(F.lit("x").alias("role"), x_batch.alias("batch_id"), item.alias("item")),
        F.struct(F.lit("y").alias("role"), y_batch.alias("batch_id"), item.alias("item")),
    )
    routed = series.select(*keys, F.explode(roles).alias("r")).select(*keys, "r.role", "r.batch_id", "r.item")
    routed = routed.where(F.col("batch_id") >= 0)
    grouped = routed.groupBy(*keys, "batch_id").agg(
        F.collect_list(F.when(F.col("role") == "x", F.col("item"))).alias("_x"),
        F.collect_list(F.when(F.col("role") == "y", F.col("item"))).alias("_y"),
    )
    return grouped.where((F.size("_x") == length) & (F.size("_y") == length)).select(
        *keys, "batch_id", _ordered_values(F.col("_x")).alias("x"), _ordered_values(F.col("_y")).alias("y")
    )


def tail_values(
    series: DataFrame,
    keys: Sequence[str],
    count: int,
    value: str = "total",
    seq_col: str = "seq",
    extra: Sequence[str] = (),
) -> DataFrame:
    """The last ``count`` values of each key with at least ``count`` rows, as ``values``
    (in seq order) with ``n``, the key's length, and the ``extra`` columns of its last row.
    Only the tail rows are grouped, so each group is bounded by ``count``."""
    lengths = series_lengths(series, keys, seq_col)
    tail = series.join(lengths.where(F.col("n") >= count), on=list(keys)).where(
        F.col(seq_col) > F.col("n") - F.lit(count)
    )
    last = F.max_by(F.struct(*[F.col(c) for c in extra]), F.col(seq_col)) if extra else None
    aggs = [
        F.collect_list(F.struct(F.col(seq_col).alias("s"), F.col(value).cast("double").alias("v"))).alias("_items"),
        F.max("n").alias("n"),
    ]
    if last is not None:
        aggs.append(last.alias("_last"))
    out = tail.groupBy(*keys).agg(*aggs).withColumn("values", _ordered_values(F.col("_items"))).drop("_items")
    if extra:
        out = out.select(*keys, "n", "values", *[F.col("_last")[c].alias(c) for c in extra])
    return out


def holdout_sequence(
    series: DataFrame, keys: Sequence[str], length: int, horizon: int = 1, value: str = "total", seq_col: str = "seq"
) -> DataFrame:
    """Each key's test sequence: targets ``y`` are the last ``length`` values and inputs
    ``x`` the ``length`` values ending ``horizon`` steps earlier. Keys with fewer than
    ``length + horizon`` rows give none."""
    tail = tail_values(series, keys, length + horizon, value, seq_col)
    return tail.select(
        *keys,
        F.slice("values", 1, length).alias("x"),
        F.slice("values", 1 + horizon, length).alias("y"),
    )


def block_assign(
    series: DataFrame, length: int, block_rows: int, seq_col: str = "seq", block_col: str = "_block"
) -> DataFrame:
    """Route rows to fixed-size seq blocks; the last ``length - 1`` rows of a block are
    copied into the next one so that every window of ``length`` values ending in a block
    is complete inside it. Adds ``block_col`` and ``_own`` (the row's home block)."""
    if block_rows < length:
        raise ValueError("block_rows must be at least the window length")
    seq = F.col(seq_col)
    home = F.floor((seq - 1) / F.lit(block_rows)).cast("long")
    in_tail = (seq - 1) % F.lit(block_rows) >= F.lit(block_rows - (length - 1))
    blocks = F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home))
    return series.withColumn("_own", home).withColumn(block_col, F.explode(blocks))


def trailing_windows(
    series: DataFrame,
    keys: Sequence[str],
    length: int,
    value: str = "total",
    seq_col: str = "seq",
    block_rows: int = 8192,
    window_col: str = "window",
) -> DataFrame:
    """For each row with seq >= length, the array of the last ``length`` values ending at
    it. Windows run over seq blocks with an overlap of ``length - 1`` rows, so a window
    partition never exceeds ``block_rows + length - 1`` rows."""
    assigned = block_assign(series.select(*keys, seq_col, value), length, block_rows, seq_col)
    assigned = assigned.repartition(*keys, "_block")
    w = Window.partitionBy(*keys, "_block").orderBy(seq_col).rowsBetween(1 - length, 0)
    return (
        assigned.withColumn(window_col, F.collect_list(F.col(value).cast("double")).over(w))
        .where((F.col("_own") == F.col("_block")) & (F.col(seq_col) >= length))
        .select(*keys, seq_col, window_col)
    )


def first_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[str] = (),
    n: int = 5,
    rank_col: str = "rank",
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """The first ``n`` rows of each key in (time, ties) order, ranked 1..n.

    Rows are counted per time bucket first, and only the earliest buckets that together
    hold ``n`` rows are ranked, so neither a long history nor a busy key costs more than
    the count. ``df`` is read twice."""
    keys, order = list(keys), [F.col(time_col), *_cols(ties)]
    bucketed = df.withColumn("_bucket", F.floor(F.unix_micros(F.col(time_col)) / F.lit(bucket_seconds * 1_000_000)).cast("long"))
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    needed = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where(F.col("_before") < n)
    # A single bucket can still be large: ranked by itself, it keeps n rows.
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    first = bucketed.join(needed.select(*keys, "_bucket"), [*keys, "_bucket"]).repartition(*keys, "_bucket")
    first = first.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= n)
    final = Window.partitionBy(*keys).orderBy(*order)
    ranked = first.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= n)
    return ranked.select(*df.columns, rank_col)


def prior_running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str = "prior_max",
    block: int = 100_000,
) -> DataFrame:
    """Largest ``value_col`` among the same key's rows with a smaller ``order_col``.

    Rows are grouped in ranges of ``block`` order values: a running max inside each
    (key, range) plus the running max of earlier ranges' maxima, taken on the small
    table of per-range maxima."""
    rng = F.floor(F.col(order_col) / F.lit(block)).cast("long")
    withr = df.withColumn("_range", rng)
    inside = Window.partitionBy(*keys, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = withr.repartition(*keys, "_range").withColumn("_local", F.max(value_col).over(inside))
    maxima = withr.groupBy(*keys, "_range").agg(F.max(value_col).alias("_m"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = maxima.select(*keys, "_range", F.max("_m").over(earlier).alias("_before"))
    return (
        local.join(before, on=[*keys, "_range"])
        .withColumn(out_col, F.greatest(F.col("_local"), F.col("_before")))
        .drop("_range", "_local", "_before")
    )

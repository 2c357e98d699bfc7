"""Interleave the documents of many sources so that every stretch of the result follows
the target weights.

A source's documents are cut into blocks. A round has a fixed number of slots, one block
each, and a source with weight w owns a share w of them. Its k-th block in a round is
released at slot floor((k-1)/w) and due by slot ceil(k/w); filling each slot with the
released block that is due first meets every deadline, so after any number of slots a
source is less than one block away from its target (proportionate-fair scheduling). All
rounds share one slot pattern, which makes the place of any document plain arithmetic on
its rank within its source.

Sources that weigh less than one slot share the slots of a pool, which bounds the pattern
and its broadcast by ``slots``. Within the pool, a source with share p has its k-th document
due at (k + phase) / p, with a phase of its own between 0 and 1, and the pool's documents
follow each other as they fall due.

Nothing is dropped. The schedule runs until every source has been used once; scarcer
sources start over as often as their weight asks for. A ``max_passes`` limits that: the
slots of a source that has reached it stay empty, and in the pool the others move up.

Ranks are computed inside (source, hash range) groups, in the pool also inside ranges of
due times, plus running totals of the group sizes, so a source with a third of all rows is
spread over many tasks.

Defined results: a null source counts as ''. Repeated rows are separate documents. An
empty table gives an empty result. Weights must be positive. A column of ``docs`` named
like an added one is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.expressions import let
from fleetcast.session import ensure_checkpoint_dir


def tempered(rows: Column, power: float = 0.85) -> Column:
    """Default weight: source size to a power below 1, which lifts small sources."""
    return F.pow(rows.cast("double"), F.lit(power))


def slot_order(owned: Column, slots: int) -> Column:
    """Which source fills each slot of a round: earliest deadline first. ``owned`` is an
    array with the number of slots per source, adding up to ``slots``."""
    start = F.struct(
        F.transform(owned, lambda _: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("order")
    )

    def fill(state: Column, t: Column) -> Column:
        def due(a: Column, i: Column) -> Column:
            k = F.get(state["done"], i) + 1
            released = ((k - 1) * slots < (t + 1) * a) & (k <= a)
            return F.when(released, F.struct(F.ceil(k * slots / a).alias("deadline"), i.alias("i")))

        return let(F.array_min(F.transform(owned, due))["i"], lambda pick: F.struct(
            F.transform(state["done"], lambda n, i: n + (i == pick).cast("int")).alias("done"),
            F.concat(state["order"], F.array(pick)).alias("order"),
        ))

    return F.aggregate(F.sequence(F.lit(0), F.lit(slots - 1)), start, fill, lambda s: s["order"])


def slot_of(turn: Column, places: Column, slots: int) -> Column:
    """The slot, counted from the start of the mix, of a source's block number ``turn``."""
    owned = F.size(places)
    return F.floor(turn / owned) * slots + F.get(places, (turn % owned).cast("int"))


def round_plan(sources: DataFrame, total: float, slots: int, block_rows: int) -> DataFrame:
    """At most ``slots`` + 1 rows: ``pool`` (a source, or null for the pooled ones), its
    ``sources``, their ``weight``, the ``blocks`` until all of them have been used once and the
    ``places`` it owns in every round. ``sources`` has source, rows, weight and pool."""
    longest = F.max(F.col("rows") / F.col("weight")) * F.sum("weight")
    pools = sources.groupBy("pool").agg(
        F.count(F.lit(1)).alias("sources"), F.sum("weight").alias("weight"),
        F.when(F.col("pool").isNull(), F.ceil(longest)).otherwise(F.sum("rows")).alias("rows"),
    )
    # Whole slots by largest remainder; every pool owns at least one, taken from the largest.
    exact = F.col("weight") * slots / total
    by_rest = Window.partitionBy().orderBy(F.desc("rest"), "pool")
    everything = Window.partitionBy()
    shared = (
        pools.withColumn("whole", F.greatest(F.floor(exact), F.lit(1)).cast("int"))
        .withColumn("rest", exact - F.col("whole"))
        .withColumn("left", F.lit(slots) - F.sum("whole").over(everything))
        .withColumn("owned", F.col("whole") + (F.row_number().over(by_rest) <= F.col("left")).cast("int"))
        .withColumn("over", F.greatest(F.sum("owned").over(everything) - slots, F.lit(0)))
        .withColumn("size_rank", F.row_number().over(Window.partitionBy().orderBy(F.desc("owned"), "pool")))
        .withColumn("owned", (F.col("owned") - F.when(F.col("size_rank") == 1, F.col("over")).otherwise(0)).cast("int"))
    )
    listed = shared.agg(F.sort_array(F.collect_list(F.struct("pool", "rows", "owned", "sources", "weight"))).alias("pools"))
    filled = listed.filter(F.size("pools") > 0).withColumn("order", slot_order(F.col("pools.owned"), slots))
    places = (
        filled.select("pools", F.posexplode("order").alias("slot", "i"))
        .groupBy("i").agg(F.sort_array(F.collect_list("slot")).alias("places"), F.first(F.get("pools", F.col("i"))).alias("p"))
    )
    return places.select("p.pool", "p.sources", "p.weight", F.ceil(F.col("p.rows") / block_rows).alias("blocks"), "places")


def hash_share(*columns: Column) -> Column:
    """A number from 0 to 1 drawn by hash."""
    return F.xxhash64(*columns) / F.lit(2.0**64) + 0.5


def running_totals(sizes: DataFrame, part: str, *group: str) -> DataFrame:
    """``sizes`` with ``_before``, the sum of ``_n`` over the group's earlier parts."""
    before = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")


def mix_sources(
    docs: DataFrame, weight: Column | None = None, slots: int = 1000, block_rows: int = 16, max_passes: int | None = None,
    source: str = "source", key: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``pass`` (0 for the first use of a document) and ``position``, the
    reading order of the mix; positions rise with gaps where a source has run out.
    ``weight`` is an expression over ``source`` and ``rows`` (documents per source)."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    name = F.coalesce(F.col(source), F.lit(""))
    counts = docs.groupBy(name.alias("source")).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    weighed = counts.withColumn("weight", (tempered(F.col("rows")) if weight is None else weight).cast("double")).checkpoint()
    known = weighed.agg(F.sum("weight").alias("weight"), F.sum("rows").alias("rows"),
                        F.count_if(~F.coalesce(F.col("weight") > 0, F.lit(False))).alias("unweighted")).first()
    if known["unweighted"]:
        raise ValueError(f"{known['unweighted']} sources have no positive weight")
    total, all_rows = known["weight"] or 1.0, known["rows"] or 1
    sources = weighed.withColumn("pool", F.when(F.col("weight") * slots >= total, F.col("source")))
    plan = round_plan(sources, total, slots, block_rows)
    plan = plan.withColumn("last_slot", slot_of(F.col("blocks") - 1, F.col("places"), slots)).checkpoint()  # a row per pool
    end = plan.agg(F.max("last_slot")).first()[0] or 0

    # Hash ranges hold few rows each; only sources larger than one range have several.
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = F.ceil(F.col("rows") * ranges / all_rows)
    large = F.broadcast(weighed.select(F.col("source").alias("_large"), parts.alias("_ranges")).filter("_ranges > 1"))
    own = F.broadcast(plan.filter("pool is not null").select(
        F.col("pool").alias("_own"), F.col("blocks").alias("_blocks"), F.col("places").alias("_places")))

    def ranked(rows: DataFrame, details: DataFrame | None = None) -> DataFrame:
        """``rows`` with ``_source`` and ``_rank``, the place of a document within its source,
        and the ``details`` of that source."""
        def placed(rows: DataFrame) -> DataFrame:
            part = F.floor(hash_share(F.col(key)) * F.coalesce("_ranges", F.lit(1)))
            with_ranges = rows.withColumn("_source", name).join(large, F.col("_source") == F.col("_large"), "left")
            return with_ranges.withColumn("_part", part).drop("_large", "_ranges")

        sizes = placed(rows.select(source, key)).groupBy("_source", "_part").agg(F.count(F.lit(1)).alias("_n"))
        totals = running_totals(sizes, "_part", "_source")
        if details is not None:  # joined here, a large source stays spread over its ranges
            totals = totals.join(details, "_source")
        order = Window.partitionBy("_source", "_part").orderBy(F.xxhash64(key), key)
        return (
            placed(rows).withColumn("_rank", F.row_number().over(order) - 1)
            .join(totals, ["_source", "_part"])
            .withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_part", "_before")
        )

    def uses(first: Column, last: Column, step: Column) -> Column:
        """One row for each use: ``first``, and every ``step`` further up to ``last``."""
        limit = last if max_passes is None else F.least(last, step * max_passes - 1)
        return F.explode(F.sequence(first, F.greatest(limit, first), step))

    docs = docs.drop("pass", "position")
    columns = [*(F.col(f"`{c}`") for c in docs.columns), "pass", "position"]
    turn, block = F.col("_turn"), F.floor(F.col("_rank") / block_rows)
    in_all_rounds = F.size("_places") * (end // slots + 1)
    scheduled = (
        ranked(docs.join(own.select("_own"), name == F.col("_own"), "left_semi")).join(own, F.col("_source") == F.col("_own"))
        .withColumn("_turn", uses(block, in_all_rounds - 1, F.col("_blocks")))
        .withColumn("_slot", slot_of(turn, F.col("_places"), slots)).filter(F.col("_slot") <= end)
        .withColumn("pass", F.floor(turn / F.col("_blocks")).cast("int"))
        .withColumn("position", F.col("_slot") * block_rows + F.col("_rank") % block_rows).select(columns)
    )
    pool = plan.filter("pool is null").first()
    if pool is None:
        return scheduled

    # Documents the pool emits until the end. Phases are random, so the number due by a time
    # strays from that time by about the root of the number of sources.
    blocks = len(pool["places"]) * (end // slots) + sum(p <= end % slots for p in pool["places"])
    horizon = blocks * block_rows + 2.0 * pool["sources"] ** 0.5
    shares = sources.filter("pool is null").select(
        F.col("source").alias("_source"), F.col("rows").alias("_rows"), (F.col("weight") / pool["weight"]).alias("_share"),
        hash_share(F.col("source"), F.lit("phase")).alias("_phase"))

    def due(rows: DataFrame) -> DataFrame:
        """Every use of the pooled documents in ``rows``, with its time and range of times."""
        pooled = ranked(rows.join(own.select("_own"), name == F.col("_own"), "left_anti"), shares)
        last = F.floor(horizon * F.col("_share") - F.col("_phase"))
        return (
            pooled.withColumn("_turn", uses(F.col("_rank"), last, F.col("_rows")))
            .withColumn("_due", (turn + F.col("_phase")) / F.col("_share"))
            .withColumn("_stretch", F.floor(F.col("_due") * ranges / horizon))
        )

    sizes = due(docs.select(source, key)).groupBy("_stretch").agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy("_stretch").orderBy("_due", "_source", "_turn")
    place = F.col("_place") - 1 + F.col("_before")
    return scheduled.unionByName(
        due(docs).withColumn("_place", F.row_number().over(order))
        .join(F.broadcast(running_totals(sizes, "_stretch")), "_stretch").withColumn("_place", place)
        .withColumn("pass", F.floor(turn / F.col("_rows")).cast("int"))
        .withColumn("_slot", slot_of(F.floor(F.col("_place") / block_rows), F.array(*map(F.lit, pool["places"])), slots))
        .filter((F.col("_slot") <= end) | (F.col("pass") == 0))
        .withColumn("position", F.col("_slot") * block_rows + F.col("_place") % block_rows).select(columns)
    )

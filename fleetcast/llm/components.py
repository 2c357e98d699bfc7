"""Groups of linked rows, for links that are far too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (columns ``a``, ``b``): one row
    ``id``, ``group`` for every id but the smallest of its group, which names the group.

    Alternates two steps until nothing changes, which takes a number of passes that grows
    with the logarithm of the longest chain: attach every larger neighbour to the smallest
    one, then every smaller neighbour. Each step is a map-side-combined minimum and a join
    that adaptive execution can split, so a group may hold any share of the rows; the
    links are checkpointed after each pass.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    links = links.filter("u > v").distinct().checkpoint()
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or now[0] == 0:
            return links.select(F.col("u").alias("id"), F.col("v").alias("group"))
        state = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = both.filter("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
        links = smaller.filter("u > v").distinct().checkpoint()

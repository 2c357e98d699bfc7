"""A manifest that proves which rows a dataset held, down to a single row.

Every row has a digest, and digests are hashed together, eight neighbours at a time, until
one is left for each group of rows (a language, say) and one for the whole dataset. The
root alone then vouches for everything below it: a row belongs to the dataset if its
digest, hashed with its stored siblings level by level, leads to the root.

One level of the tree is one aggregation. Conditional aggregates spread the children of a
node into eight slot columns; all columns joined are hashed to the node, and all but a
child's own column are that child's siblings. Texts are read once, to hash them; from then
on only digests move, and each level has an eighth of the rows of the level below.

Defined results: a null value counts as a value of its own, and a null key or group comes
before all others. Rows with equal keys are all listed, in the order of their digests. An
empty dataset has no root and no proofs. Columns that are not named do not count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FANOUT = 8
_WHOLE = "whole"  # the tree whose leaves are the groups' roots


def row_digest(fields: Sequence[str]) -> Column:
    """SHA-256 over the fields in order, each as its length in UTF-8 bytes, a colon and its
    text, or ``-`` when null, so that no two different rows are written alike."""
    text = lambda f: F.col(f).cast("string")
    framed = lambda t: F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
    return F.sha2(F.concat(*(framed(text(f)) for f in fields)), 256)


def _placed(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` (tree, key, digest) with ``pos``, the place in their tree counted from 0, and
    ``size``, the tree's number of rows. They are sorted once over all machines; only the
    small table of the parts' sizes is summed up tree by tree."""
    order = ["tree", "key", "digest"]
    in_order = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    in_order.withColumn("at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted")
    # The upper bits of ``at`` number the sorted part, the lower ones the row inside it.
    rows = rows.sparkSession.read.parquet(f"{folder}/sorted").withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(parts, ["tree", "part"]).select("tree", "key", "digest", (F.col("at") + F.col("shift")).alias("pos"), "size")


def _slots(prefix: str) -> list[str]:
    return [f"{prefix}{k}" for k in range(FANOUT)]


def _joins_nodes(level: int) -> Column:
    """Whether a tree still has several nodes below ``level``. A lone node is passed up as it is."""
    return F.col("size") > FANOUT ** (level - 1)


def _grow(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``folder``/leaves and one table for each level above; return (tree, digest) of
    every tree's last node."""
    spark = rows.sparkSession
    _placed(rows, folder).write.parquet(f"{folder}/leaves")
    nodes = leaves = spark.read.parquet(f"{folder}/leaves")
    largest, level = leaves.agg(F.max("size")).first()[0] or 0, 0
    while level == 0 or FANOUT**level < largest:
        level += 1
        slot = F.col("pos") % FANOUT
        children = [F.max(F.when(slot == k, F.col("digest"))).alias(c) for k, c in enumerate(_slots("c"))]
        parents = nodes.groupBy("tree", "size", F.floor(F.col("pos") / FANOUT).alias("pos")).agg(*children)
        parents.write.parquet(f"{folder}/level-{level}")
        together = F.sha2(F.concat_ws("", *_slots("c")), 256)
        digest = F.when(_joins_nodes(level), together).otherwise(F.col("c0"))
        nodes = spark.read.parquet(f"{folder}/level-{level}").withColumn("digest", digest)
    spark.range(1).select(F.lit(level).alias("levels")).write.parquet(f"{folder}/height")
    return nodes.select("tree", "digest")


def write_manifest(rows: DataFrame, folder: str, key: str, fields: Sequence[str], group: str) -> str | None:
    """Write the manifest of ``rows`` under ``folder`` and return its root. Rows count with
    their ``fields``; they are ordered by ``group`` as text, byte by byte, then by ``key``."""
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # null sorts first
    rows.select(tree.alias("tree"), F.col(key).alias("key"), row_digest(fields).alias("digest")).write.parquet(f"{folder}/digests")
    groups = _grow(spark.read.parquet(f"{folder}/digests"), f"{folder}/rows")
    groups.select(F.lit(_WHOLE).alias("tree"), F.col("tree").alias("key"), "digest").write.parquet(f"{folder}/groups")
    top = _grow(spark.read.parquet(f"{folder}/groups"), f"{folder}/whole")
    top.select("digest").write.parquet(f"{folder}/root")
    root = spark.read.parquet(f"{folder}/root").first()
    return root[0] if root else None


def _with_proofs(leaves: DataFrame, folder: str, above: DataFrame) -> DataFrame:
    """``leaves`` with ``path``: for every level, from the bottom, what stands to the left and
    to the right of the row's node. ``above`` holds, per tree, the path from its last node
    on and further columns. Paths are handed down from the top, so they never move with
    the rows, only with their parents."""
    spark = leaves.sparkSession
    height = spark.read.parquet(f"{folder}/height").first()[0]
    parents = spark.read.parquet(f"{folder}/level-{height}").join(above, "tree")
    extra = [c for c in above.columns if c not in ("tree", "path")]
    for level in range(height, 0, -1):
        children = spark.read.parquet(f"{folder}/level-{level - 1}") if level > 1 else leaves
        renamed = parents.select("tree", F.col("pos").alias("parent"), F.col("path").alias("further"), *extra,
                                 *(F.col(c).alias(p) for c, p in zip(_slots("c"), _slots("p"))))
        joined = children.withColumn("parent", F.floor(F.col("pos") / FANOUT)).join(renamed, ["tree", "parent"])
        slot = F.col("pos") % FANOUT
        left = F.concat_ws("", *(F.when(slot > k, F.col(p)) for k, p in enumerate(_slots("p"))))
        right = F.concat_ws("", *(F.when(slot < k, F.col(p)) for k, p in enumerate(_slots("p"))))
        step = F.array(F.struct(left.alias("left"), right.alias("right")))
        path = F.when(_joins_nodes(level), F.concat(step, "further")).otherwise(F.col("further"))
        parents = joined.select(*children.columns, *extra, path.alias("path"))
    return parents


def folded(leaf: Column, path: Column) -> Column:
    """The root that a row's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def check_rows(rows: DataFrame, folder: str, key: str, fields: Sequence[str]) -> DataFrame:
    """Compare ``rows`` with the manifest under ``folder``. One row for each row listed there:
    its key, ``leaf``, its group's ``subroot``, the ``root``, ``path``, ``found`` (the digest
    that the key has now, null if the key is gone), ``folded_root``, to which ``found`` leads,
    and ``verified``: whether that is the root. Of several rows with the key, an unchanged
    one is taken if there is one."""
    spark = rows.sparkSession
    now = rows.select(F.col(key).alias("_key"), row_digest(fields).alias("_found")).groupBy("_key", "_found").count().drop("count")
    any_now = now.groupBy("_key").agg(F.min("_found").alias("_other")).withColumnRenamed("_key", "_any")
    leaves = spark.read.parquet(f"{folder}/rows/leaves")
    leaves = leaves.join(now, F.col("key").eqNullSafe(F.col("_key")) & (F.col("digest") == F.col("_found")), "left")
    leaves = leaves.join(any_now, F.col("key").eqNullSafe(F.col("_any")), "left").withColumn("found", F.coalesce("_found", "_other"))

    root = spark.read.parquet(f"{folder}/root").first()
    last = spark.createDataFrame([(_WHOLE, [])], "tree string, path array<struct<left:string,right:string>>")
    groups = _with_proofs(spark.read.parquet(f"{folder}/whole/leaves"), f"{folder}/whole", last)
    groups = groups.select(F.col("key").alias("tree"), F.col("digest").alias("subroot"), "path")
    proven = _with_proofs(leaves.select("tree", "size", "pos", "key", "digest", "found"), f"{folder}/rows", groups)
    proven = proven.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", F.lit(root[0] if root else None).cast("string").alias("root"),
        "path", "found", folded(F.col("found"), F.col("path")).alias("folded_root"))
    return proven.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the bottom up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""), 256)

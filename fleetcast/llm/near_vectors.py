"""Find near-identical embeddings: cross-polytope hashing with exact verification.

A vector is rotated by sign flips and fast Hadamard transforms; its largest coordinate,
with sign, is its hash. Several rotations together name a bucket, several tables give
several chances, and in each table a vector also enters the buckets in which one hash is
replaced by its runner-up (multiprobe). Vectors of one label that share a bucket are
compared by cosine in double precision.

A bucket may hold any share of the vectors. Vectors within half the linking angle of a
common pivot are all linked to each other, by the triangle inequality, so such a crowd is
counted, not compared; only pairs across crowds are, in blocks of bounded size.

Defined results: a vector that is null, zero, or holds a null or non-finite component
links with nothing, and so does one without a label. Vectors of different lengths do not
link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.components import linked_groups
from fleetcast.session import run_dir, ship_package

BLOCK = 256


def hashing_for(rows: int, size: int) -> tuple[int, int]:
    """Tables, and hashes that name a bucket together, for so many vectors of a length.
    There are more buckets than vectors, so unrelated vectors rarely meet however large the
    table is. More hashes part more links: of pairs with a cosine of 0.98, 8 tables join all of
    1,000 with up to 6 hashes and 98 % with 10, and 16 tables join 99.9 % with 10."""
    values = 2 * padded_length(size)
    hashes = max(3, 1 + math.ceil(math.log(max(rows, 2), values)))
    hashes = min(hashes, int(60 / math.log2(values)))
    return (8 if hashes <= 6 else 16), hashes


def padded_length(size: int) -> int:
    return 1 << max(1, (size - 1).bit_length())


def hadamard(x: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of the rows; their length is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / math.sqrt(width)


def buckets_of(vectors: np.ndarray, tables: int, hashes: int) -> np.ndarray:
    """(n, tables * (1 + hashes)) bucket numbers: per table the vector's own bucket and
    those with one hash replaced by its runner-up."""
    n, size = vectors.shape
    width = padded_length(size)
    padded = np.zeros((n, width))
    padded[:, :size] = vectors
    rng, found = np.random.default_rng(size), []
    for table in range(tables):
        first, second = [], []
        for _ in range(hashes):
            x = padded
            for signs in rng.choice([-1.0, 1.0], (3, width)):
                x = hadamard(x * signs)
            rows, size_of = np.arange(n), np.abs(x)
            for picks in (first, second):
                top = size_of.argmax(axis=1)
                picks.append(2 * top + (x[rows, top] > 0))
                size_of[rows, top] = -1
        for probe in range(-1, hashes):
            code = np.full(n, table, np.int64)
            for k in range(hashes):
                code = code * (2 * width) + (second if k == probe else first)[k]
            found.append(code)
    return np.stack(found, axis=1)


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as unit rows."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def hashed(rows: int):
    """For a table of so many rows: (id, label, vector) rows to the same with ``buckets``."""

    def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                codes = buckets_of(matrix(part.column("vector")), *hashing_for(rows, int(size)))
                offsets = pa.array(np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32))
                lists = pa.ListArray.from_arrays(offsets, pa.array(codes.reshape(-1)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists], names=[*part.schema.names, "buckets"])

    return add_buckets


def cosine(a: Column, b: Column) -> Column:
    """In double precision, of equally long vectors."""
    dot = lambda x, y: F.aggregate(
        F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def compare_block(least: float):
    """For one cell of a bucket: count the links between its ``rest`` rows and all its rows,
    leaving out pairs of one crowd and pairs that an earlier shared bucket has counted."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        bucket = cell.column("bucket")[0].as_py()
        column = lambda name, rows: cell.column(name).to_numpy()[rows]
        is_rest = cell.column("is_rest").to_numpy()
        role = cell.column("role").to_numpy()
        left, right = np.flatnonzero(role == 0), np.flatnonzero(role == 1)
        empty = pa.table({"id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "low": pa.array([], pa.int64())})
        if not len(left) or not len(right):
            return empty
        vectors = matrix(pa.concat_arrays(cell.column("vector").chunks))
        codes = np.stack(column("buckets", slice(None)))
        near = vectors[left] @ vectors[right].T >= least
        near &= column("pivot", left)[:, None] != column("pivot", right)[None, :]
        i, j = np.nonzero(near)
        i, j = left[i], right[j]
        first = np.zeros(len(i), bool)
        for at in range(0, len(i), 4096):
            a, b = codes[i[at : at + 4096]], codes[j[at : at + 4096]]
            shared = (a[:, :, None] == b[:, None, :]).any(axis=2)
            first[at : at + 4096] = np.where(shared, a, np.iinfo(np.int64).max).min(axis=1) == bucket
        i, j = i[first], j[first]
        if not len(i):
            return empty
        ids = cell.column("id").to_numpy()
        # A pair of two rest rows comes twice, once from each side; others come once.
        once = ~is_rest[j]
        linked = np.concatenate([i, j[once]])
        n = np.bincount(linked, minlength=len(ids))
        low, changed = ids.copy(), True
        while changed:  # smallest id reachable inside the cell
            before = low.copy()
            np.minimum.at(low, i, before[j])
            np.minimum.at(low, j, low[i])
            changed = not np.array_equal(before, low)
        seen = np.unique(np.concatenate([i, j]))
        return pa.table({"id": ids[seen], "n": n[seen].astype(np.int64), "low": low[seen]})

    return compare


def near_vectors(
    rows: DataFrame, least: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """One row per vector: key, ``n_links`` (other vectors with a cosine of ``least`` or
    more), ``component_id`` (the smallest key reachable by links) and ``kept``."""
    spark = rows.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "near-vectors")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(label).isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)
    valid = rows.filter(usable).select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    schema = f"id long, label {valid.schema['label'].dataType.simpleString()}, vector {valid.schema['vector'].dataType.simpleString()}, buckets array<long>"
    valid.mapInArrow(hashed(rows.count()), schema).write.parquet(f"{folder}/hashed")
    known = spark.read.parquet(f"{folder}/hashed")

    bucket = ["label", "width", "bucket"]
    entries = known.select("id", "label", F.size("vector").alias("width"), F.explode("buckets").alias("bucket"))
    shared = entries.groupBy(bucket).agg(F.min("id").alias("lead"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    entries.join(shared.drop("n"), bucket).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    # Crowds: vectors within half the linking angle of a pivot.
    half = math.sqrt((1 + least) / 2) + 1e-9
    side = lambda c: known.select(F.col("id").alias(c), F.col("vector").alias(f"vector_{c}"))
    led = entries.filter("id != lead").select("id", "lead").distinct()
    close = led.join(side("id"), "id").join(side("lead"), "lead").filter(cosine(F.col("vector_id"), F.col("vector_lead")) >= half)
    leads = entries.select(F.col("lead").alias("id"), "lead").distinct()
    close.select("id", "lead").union(leads).groupBy("id").agg(F.min("lead").alias("pivot")).write.parquet(f"{folder}/crowds")
    crowds = spark.read.parquet(f"{folder}/crowds")
    crowd_sizes = crowds.groupBy("pivot").agg(F.count(F.lit(1)).alias("size"))
    in_crowd = crowds.join(crowd_sizes, "pivot").select("id", (F.col("size") - 1).alias("n"), F.col("pivot").alias("low"))

    # Pairs across crowds: the rows outside a bucket's largest crowd against all its rows.
    placed = entries.join(crowds, "id", "left").withColumn("pivot", F.coalesce("pivot", "id")).drop("lead")
    largest = (
        placed.groupBy(*bucket, "pivot").agg(F.count(F.lit(1)).alias("size"))
        .groupBy(bucket).agg(F.max(F.struct("size", "pivot")).alias("top"), F.sum("size").alias("n"))
        .filter("n > top.size")
        .select(*bucket, F.col("top.pivot").alias("main"), F.ceil((F.col("n") - F.col("top.size")) / BLOCK).alias("rest_blocks"),
                F.ceil(F.col("n") / BLOCK).alias("blocks"))
    )
    mixed = placed.join(largest, bucket).withColumn("is_rest", F.col("pivot") != F.col("main"))
    own = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    count_to = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    cells = lambda role, x, y: F.struct(F.lit(role).alias("role"), x.alias("x"), y.alias("y"))
    as_rest = F.when(F.col("is_rest"), F.transform(count_to("blocks"), lambda y: cells(0, own("rest_blocks"), y)))
    as_any = F.transform(count_to("rest_blocks"), lambda x: cells(1, x, own("blocks")))
    dealt = mixed.select("id", *bucket, "pivot", "is_rest", F.explode(F.concat(F.coalesce(as_rest, F.array().cast("array<struct<role:int,x:bigint,y:bigint>>")), as_any)).alias("cell"))
    dealt = dealt.select("id", *bucket, "pivot", "is_rest", "cell.*").join(known.select("id", "vector", "buckets"), "id")
    across = dealt.groupBy(*bucket, "x", "y").applyInArrow(compare_block(least), "id long, n long, low long")
    across.write.parquet(f"{folder}/across")
    across = spark.read.parquet(f"{folder}/across")

    links = in_crowd.union(across)
    counted = links.groupBy("id").agg(F.sum("n").alias("_n"))
    groups = linked_groups(links.select(F.col("id").alias("a"), F.col("low").alias("b")))
    found = counted.join(groups, "id", "left").withColumnRenamed("id", "_id")
    return (
        rows.select(key).join(found, F.col(key) == F.col("_id"), "left")
        .select(key, F.coalesce("_n", F.lit(0)).alias("n_links"), F.coalesce("group", key).alias("component_id"))
        .withColumn("kept", F.col("component_id") == F.col(key))
    )

"""Pack documents into training sequences of a fixed length, in nearly as few as possible.

Documents are encoded and packed where they are read: a task gathers a bounded number of
them and places each, longest first, into the open sequence with the least space that
still takes it (best-fit decreasing). No text or token moves for that.

How many sequences are needed at least is then known from the documents' lengths alone: a
dual-feasible function maps lengths to weights such that no full sequence weighs more than
one, so the total weight is a lower bound. The best of a family of such functions is chosen
for the table of lengths, and it certifies each portion of documents: a portion that needs
no more sequences than its weight is left alone. The others exchange the documents of their
sequences with space left and pack them again, as long as that saves sequences. Only the
lengths of those documents move.

Defined results: null text is empty, and an empty document is its end id alone. Only
documents longer than a sequence are cut; their first piece takes the remainder, all
others fill a sequence each. Rows with equal keys are packed each on its own. An empty
table gives no sequences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcast.llm.arrow_text import bounded
from fleetcast.llm.token_store import piece_cache
from fleetcast.session import ensure_checkpoint_dir, ship_package

PORTION_PIECES = 1 << 16
PORTION_TOKENS = 1 << 24
OUTPUT_TOKENS = 1 << 20
#: A sequence's number: the round and portion that packed it, then its place there.
PLACE_BITS, CHUNK_BITS, ROUND_BITS = 24, 14, 34


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: per piece its sequence and offset; per sequence the space left."""
    open_by_space: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    left: list[int] = []
    spaces = 0  # bit s is set while a sequence with space s is open
    order = np.argsort(-lengths, kind="stable")
    for i, n in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = spaces >> n
        if fitting:
            space = n + (fitting & -fitting).bit_length() - 1
            s = open_by_space[space].pop()
            if not open_by_space[space]:
                spaces ^= 1 << space
        else:
            space, s = size, len(left)
            left.append(size)
        sequence[i], offset[i] = s, size - space
        space = left[s] = space - n
        if space:
            open_by_space[space].append(s)
            spaces |= 1 << space
    return sequence, offset, np.array(left, np.int64)


def best_weights(counts: np.ndarray) -> tuple[list[int], int]:
    """Weights of the lengths 0 to ``len(counts) - 1``, the last being a sequence's, and the
    weight of a full sequence: the dual-feasible function with the highest bound."""
    size = len(counts) - 1
    length, best = np.arange(size + 1), (np.arange(size + 1), size)
    # Long pieces count as whole sequences, pieces too short to disturb them as nothing.
    family = [(np.where(length > size - cut, size, np.where(length < cut, 0, length)), size) for cut in range(1, size // 2 + 1)]
    # Lengths rounded to multiples of 1/k of a sequence.
    family += [(np.where(length * (k + 1) % size == 0, length * k, length * (k + 1) // size * size), size * k) for k in range(1, 65)]
    total = lambda w: int(w[0].astype(object) @ counts.astype(object))
    for weights in family:
        if total(weights) * best[1] > total(best) * weights[1]:
            best = weights
    return best[0].tolist(), best[1]


def piece_lengths(tokens: int, size: int) -> list[int]:
    first = tokens if tokens <= size else tokens % size or size
    return [first] + [size] * ((tokens - first) // size)


def _encode_and_pack(tokenizer_file: str, end_id: int, size: int):
    """(key, text) rows to packed pieces with their ids."""

    def packed(keys: list, payloads: list[bytes], dtype: np.dtype, portion: int) -> Iterator[pa.RecordBatch]:
        pieces = [piece_lengths(len(p) // dtype.itemsize, size) for p in payloads]
        of = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        lengths = np.concatenate([np.array(p, np.int64) for p in pieces])
        number = np.arange(len(of)) - np.searchsorted(of, np.arange(len(pieces)))[of]
        before = np.cumsum(lengths) - lengths
        starts = before - before[np.searchsorted(of, np.arange(len(pieces)))][of]
        sequence, offset, left = best_fit(lengths, size)
        at = np.arange(len(of))
        for rows in np.split(at, np.flatnonzero(np.diff(before // OUTPUT_TOKENS)) + 1):
            ids = [np.frombuffer(payloads[of[r]], dtype, lengths[r], starts[r] * dtype.itemsize).astype("<u4").tobytes() for r in rows]
            yield pa.RecordBatch.from_pydict({
                "key": keys[0].take(pa.array(of[rows])), "piece": number[rows].astype(np.int32), "start": starts[rows],
                "length": lengths[rows], "ids": pa.array(ids, pa.binary()), "item": (portion << PLACE_BITS) + rows,
                "sequence_id": (portion << PLACE_BITS) + sequence[rows], "offset": offset[rows], "loose": left[sequence[rows]] > 0})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_cache(tokenizer_file)
        end = np.array([end_id], known.dtype).tobytes()
        portion = TaskContext.get().partitionId() << CHUNK_BITS
        keys, payloads, tokens = [], [], 0
        for batch in bounded(batches, ("text",), 4 << 20):
            new = [known.ids(t) + end for t in batch.column("text").to_pylist()]
            keys.append(batch.column("key"))
            payloads += new
            tokens += sum(map(len, new)) // known.dtype.itemsize
            if tokens >= PORTION_TOKENS or len(payloads) >= PORTION_PIECES:
                yield from packed([pa.concat_arrays(keys)], payloads, known.dtype, portion)
                keys, payloads, tokens, portion = [], [], 0, portion + 1
        if payloads:
            yield from packed([pa.concat_arrays(keys)], payloads, known.dtype, portion)

    return run


def _pack_again(size: int, repacking: int):
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("item")  # the same result whatever order they come in
        sequence, offset, _ = best_fit(rows.column("length").to_numpy(), size)
        portion = (repacking << ROUND_BITS) + rows.column("dealt")[0].as_py()
        return pa.table({"item": rows.column("item"), "length": rows.column("length"),
                         "sequence_id": (portion << PLACE_BITS) + sequence, "offset": offset})

    return run


def _portions(pieces: DataFrame, weight) -> DataFrame:
    """Per portion: its sequences and its weight."""
    sequences = pieces.groupBy("sequence_id").agg(F.sum(weight).alias("weight"))
    portion = F.shiftright("sequence_id", PLACE_BITS).alias("portion")
    return sequences.groupBy(portion).agg(F.count(F.lit(1)).alias("sequences"), F.sum("weight").alias("weight"))


def pack_documents(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, size: int = 1024, repackings: int = 4,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens, each document followed by
    ``end_id``. One row per piece: key, ``piece``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit integers), ``sequence_id`` and
    ``offset``. Work is kept under ``folder``; its table ``certificate`` says how many
    sequences there are after each repacking, and how many are needed at least. The
    tokenizer file must exist under the same path on every machine."""
    spark = docs.sparkSession
    ship_package(spark)
    ensure_checkpoint_dir(spark)
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    packed = rows.mapInArrow(_encode_and_pack(tokenizer_file, end_id, size), (
        f"key {kind}, piece int, start long, length long, ids binary, item long, sequence_id long, offset long, loose boolean"))
    packed.write.partitionBy("loose").option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.schema(packed.schema).parquet(f"{folder}/pieces")

    counts = np.zeros(size + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[r["length"]] = r["count"]
    weights, full = best_weights(counts)
    weight = F.get(F.split(F.lit(",".join(map(str, weights))), ",").cast("array<long>"), F.col("length").cast("int"))
    needed = -(-int(np.array(weights, object) @ counts.astype(object)) // full)

    loose = pieces.filter("loose").select("item", "length", "sequence_id", "offset")
    portions = _portions(pieces.select("length", "sequence_id"), weight).checkpoint()
    sequences = portions.agg(F.sum("sequences")).first()[0] or 0
    history = [(0, sequences, needed)]
    for repacking in range(1, repackings + 1):
        uncertified = portions.filter(F.col("sequences") * full > F.col("weight")).select("portion")
        placed = loose.withColumn("portion", F.shiftright("sequence_id", PLACE_BITS)).join(uncertified, "portion", "left_semi")
        n_open, n_items = placed.agg(F.count_distinct("sequence_id"), F.count(F.lit(1))).first()
        if sequences == needed or n_open < 2:
            break
        dealt = F.pmod(F.xxhash64("item", F.lit(repacking)), F.lit(-(-n_items // PORTION_PIECES)))
        again = placed.select("item", "length", dealt.alias("dealt")).groupBy("dealt").applyInArrow(
            _pack_again(size, repacking), "item long, length long, sequence_id long, offset long")
        again.write.parquet(f"{folder}/again-{repacking}")
        again = spark.read.parquet(f"{folder}/again-{repacking}")
        saved = n_open - again.agg(F.count_distinct("sequence_id")).first()[0]
        if saved <= 0:
            break
        loose.join(again.select("item"), "item", "left_anti").union(again).write.parquet(f"{folder}/loose-{repacking}")
        loose = spark.read.parquet(f"{folder}/loose-{repacking}")
        portions = _portions(loose, weight)
        sequences -= saved
        history.append((repacking, sequences, needed))
    spark.createDataFrame(history, "repacking int, sequences long, needed long").write.parquet(f"{folder}/certificate")

    columns = ["key", "piece", "start", "length", "ids", "sequence_id", "offset"]
    moved = pieces.filter("loose").drop("sequence_id", "offset", "length").join(loose, "item")
    return pieces.filter("not loose").select(columns).union(moved.select(columns)).withColumnRenamed("key", key)


def certificate(spark: SparkSession, folder: str) -> DataFrame:
    """Sequences after each repacking, and the number needed at least."""
    return spark.read.parquet(f"{folder}/certificate")

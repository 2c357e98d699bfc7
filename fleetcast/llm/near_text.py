"""Find near-copies of texts: weighted MinHash signatures, banding, exact verification.

A text is its set of five-word shingles, each weighted by how often it occurs. Every
shingle sends a stream of random arrivals (a Poisson process seeded by the shingle, with
its weight as rate) to the registers of a signature, and a register keeps the earliest.
Equal registers of two texts then estimate the probability Jaccard similarity of their
weighted sets. Arrivals later than the time by which all registers are filled cannot
matter, so generation stops there and a long text costs hardly more than a short one.

A second signature with all weights 1 estimates the similarity of the plain sets, by which
near-copies are defined, so texts that repeat a passage a different number of times are
found too. Texts that agree on a whole band of registers are candidates. A band shared by thousands
of texts is not expanded into pairs: each member is first compared with one leader, and
texts that are not yet in one group are compared further only if they share a rare
shingle. Every comparison counts shared shingles exactly.

Defined results: exact copies always share a group. Null texts and texts without a word
are each alone. A text of fewer than five words is one shingle. Repeated keys count as one
document if their texts agree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.arrow_text import bounded, text_bytes
from fleetcast.llm.components import linked_groups
from fleetcast.session import run_dir, ship_package

WORDS = 5
REGISTERS = 126
BAND = 7
#: Each ordering of the registers yields one set of bands.
ORDERINGS = 2
#: Bytes, words or shingles worked on at a time.
SLICE = 1 << 20
HASH_BITS = 44
#: Texts that share a shingle found in more texts than this are compared by size class.
COMMON = 64
#: Ratio between the sizes of neighbouring classes.
CLASS_STEP = 1.04

_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_PLACE_CODES = _RANDOM.integers(1, 2**63, WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and how many words each row has. The bytes are read in
    slices; a word cut between two is put together again."""
    span = min(len(data), SLICE)
    # Word hash: difference of a running polynomial sum, scaled back to the word's start.
    powers = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(span, _BASE)]))
    inverse = np.uint64(pow(int(_BASE), -1, 2**64))
    back = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(span, inverse)]))
    found, per_row, open_bytes = [np.zeros(0, np.uint64)], np.zeros(len(offsets) - 1, np.int64), 0
    for at in range(0, len(data), SLICE):
        part = data[at : at + SLICE]
        space = (part == 32) | ((part >= 9) & (part <= 13))
        border = np.zeros(len(part) + 1, bool)
        border[offsets[(offsets >= at) & (offsets <= at + len(part))] - at] = True
        word = np.concatenate([~space, [False]])
        before = np.concatenate([[False], word[:-1]])
        starts = np.flatnonzero(word & (~before | border))
        ends = np.flatnonzero(before & (~word | border))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_CODES[part] * powers[: len(part)], dtype=np.uint64)])
        words = (sums[ends] - sums[starts]) * back[starts]
        sizes, reaches_end = ends - starts, len(ends) > 0 and ends[-1] == len(part)
        if open_bytes and len(starts) and starts[0] == 0 and not border[0]:
            found[-1][-1:] += words[:1] * np.uint64(pow(int(_BASE), open_bytes, 2**64))
            sizes[0] += open_bytes
            starts, words = starts[1:], words[1:]
        open_bytes = int(sizes[-1]) if reaches_end else 0
        if len(words):
            found.append(words)
            per_row += np.bincount(np.searchsorted(offsets, starts + at, side="right") - 1, minlength=len(per_row))
    return mixed(np.concatenate(found)), per_row


def shingle_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted keys (row number, shingle hash) of all shingles, repeats included. Beside them
    and the words, memory does not depend on the length of a text."""
    words, n = word_hashes(data, offsets)
    count = np.where(n >= WORDS, n - WORDS + 1, (n > 0).astype(np.int64))
    first_word, first = np.cumsum(n) - n, np.cumsum(count) - count
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    del words
    keys = np.empty(count.sum(), np.uint64)
    for start in range(0, len(keys), SLICE):
        place = np.arange(start, min(start + SLICE, len(keys)))
        owner = np.searchsorted(first, place, side="right") - 1
        at = place - first[owner] + first_word[owner]
        last = (first_word + n)[owner] - 1
        total = np.zeros(len(owner), np.uint64)
        for k in range(WORDS):
            total += np.where(at + k <= last, padded[at + k], np.uint64(0)) * _PLACE_CODES[k]
        keys[place] = (owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (mixed(total) >> np.uint64(64 - HASH_BITS))
    keys.sort()
    return keys


def row_of(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(HASH_BITS)).astype(np.int64)


def distinct_keys(texts: pa.Array) -> np.ndarray:
    keys = shingle_keys(*text_bytes(texts))
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]


def counted_shingles(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of sorted keys: slices of rows, distinct shingles and how often each occurs."""
    start = 0
    while start < len(keys):
        end = min(start + SLICE, len(keys))
        end = int(np.searchsorted(keys, keys[end - 1], side="right"))
        part = keys[start:end]
        at = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        yield row_of(part[at]), part[at] & np.uint64(2**HASH_BITS - 1), np.diff(at, append=len(part))
        start = end


def signatures(weighted: Callable[[], Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]]], n_rows: int) -> np.ndarray:
    """(n_rows, REGISTERS): per register the shingle that arrived first. Rows without
    shingles get zeros. ``weighted`` gives slices of rows, shingles and weights, each time
    that it is called."""
    rate = sum((np.bincount(rows, weights, n_rows) for rows, _, weights in weighted()), np.zeros(n_rows))
    horizon = np.where(rate > 0, REGISTERS * (np.log(REGISTERS) + 3) / np.maximum(rate, 1e-12), 0)
    first, earliest = np.zeros(n_rows * REGISTERS, np.uint64), np.full(n_rows * REGISTERS, np.inf)
    todo = rate > 0
    while todo.any():
        for rows, shingles, weights in weighted():
            live = np.flatnonzero(todo[rows])
            row, code, w = rows[live], mixed(shingles[live] + _BASE), weights[live]
            time, found = np.zeros(len(live)), []
            while len(row):
                code = mixed(code + _BASE)
                time = time - np.log(((code >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / w
                within = time < horizon[row]
                row, code, w, time, live = row[within], code[within], w[within], time[within], live[within]
                register = (mixed(code ^ _BASE) % np.uint64(REGISTERS)).astype(np.int64)
                found.append((row * REGISTERS + register, time, live))
            if not found:
                continue
            cell, time, shingle = (np.concatenate(x) for x in zip(*found, strict=True))
            # Keep the earliest arrival of each register: write in order of falling time.
            order = np.argsort(-time, kind="stable")
            order = order[time[order] < earliest[cell[order]]]
            first[cell[order]], earliest[cell[order]] = shingles[shingle[order]], time[order]
        todo &= np.isinf(earliest).reshape(n_rows, REGISTERS).any(axis=1)
        horizon = np.where(todo, horizon * 2, horizon)
    return first.reshape(n_rows, REGISTERS)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """(rows, bands): one hash for each band of registers."""
    bands = []
    for k in range(ORDERINGS):
        order = np.random.default_rng(k).permutation(REGISTERS)[: REGISTERS // BAND * BAND].reshape(-1, BAND)
        for registers in order:
            total = np.full(len(signature), np.uint64(len(bands) + 1))
            for r in registers:
                total = mixed(total * _BASE + signature[:, r])
            bands.append(total)
    return np.stack(bands, axis=1)


def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, copy, text) rows to (key, copy, number of distinct shingles, band keys)."""
    for batch in bounded(batches, ("text",), SLICE):
        n, keys = batch.num_rows, shingle_keys(*text_bytes(batch.column("text")))
        size, repeated = np.zeros(n, np.int64), np.zeros(n, bool)
        for rows, _, counts in counted_shingles(keys):
            size += np.bincount(rows, minlength=n)
            repeated[rows[counts > 1]] = True
        by_count = lambda: ((rows, shingles, 1 + np.log(counts)) for rows, shingles, counts in counted_shingles(keys))
        # Without repeats both signatures are the same, and a text lists each band once.
        alike = lambda: ((rows[repeated[rows]], shingles[repeated[rows]], np.ones(repeated[rows].sum()))
                         for rows, shingles, _ in counted_shingles(keys))
        weighted, plain = band_keys(signatures(by_count, n)), band_keys(signatures(alike, n))
        listed = np.concatenate([np.ones(weighted.shape, bool), (plain != weighted) & repeated[:, None]], axis=1)
        bands = np.concatenate([weighted, plain], axis=1)[listed].view(np.int64)
        offsets = np.concatenate([[0], np.cumsum(listed.sum(axis=1))]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("copy"), pa.array(size, pa.int64()), lists], names=["id", "copy", "size", "bands"])


def shared_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(a, b, text_a, text_b) rows to (a, b, Jaccard similarity of their shingle sets)."""
    for batch in bounded(batches, ("text_a", "text_b"), SLICE):
        a, b = distinct_keys(batch.column("text_a")), distinct_keys(batch.column("text_b"))
        either, common = np.zeros(batch.num_rows), np.zeros(batch.num_rows)
        for at in range(0, max(len(a), len(b)), SLICE):
            part = a[at : at + SLICE]
            for keys in (part, b[at : at + SLICE]):
                either += np.bincount(row_of(keys), minlength=batch.num_rows)
            if len(b):
                same = b[np.minimum(np.searchsorted(b, part), len(b) - 1)] == part
                common += np.bincount(row_of(part[same]), minlength=batch.num_rows)
        similarity = common / np.maximum(either - common, 1)
        yield pa.RecordBatch.from_arrays(
            [batch.column("a"), batch.column("b"), pa.array(similarity)], names=["a", "b", "similarity"])


def distinct_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, group, text) rows to one row (id, group, size, shingle) per distinct shingle."""
    for batch in bounded(batches, ("text",), SLICE):
        keys = distinct_keys(batch.column("text"))
        size = sum((np.bincount(row_of(keys[at : at + SLICE]), minlength=batch.num_rows) for at in range(0, len(keys), SLICE)),
                   np.zeros(batch.num_rows, np.int64))
        for at in range(0, len(keys), SLICE):
            row = row_of(keys[at : at + SLICE])
            shingle = (keys[at : at + SLICE] & np.uint64(2**HASH_BITS - 1)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), batch.column("group").take(pa.array(row)), pa.array(size[row]), pa.array(shingle)],
                names=["id", "group", "size", "shingle"])


def shared_at_least(similarity: float, sizes: Column) -> Column:
    """Shingles that two similar texts share, given the sum of their sizes."""
    return similarity / (1 + similarity) * sizes - 1e-6


def size_class(size: Column) -> Column:
    return F.floor(F.log(size) / math.log(CLASS_STEP))


def own_class() -> Column:
    """Size class of a text under a common shingle; rare shingles need no classes."""
    return F.when(F.col("texts") > COMMON, size_class(F.col("size"))).otherwise(F.lit(-1))


def partner_classes(similarity: float) -> Column:
    """Size classes of the texts that a text can be similar to if a shingle is the rarest
    that they share. Pages made from one template share most shingles, but each has more of
    its own than a near-copy of its size may have, so none of the common ones is left."""
    size, left = F.col("size"), 1 + F.col("size") - F.col("rank")
    near = F.sequence(size_class(F.greatest(F.lit(1.0), size * similarity - 1e-6)), size_class(size / similarity + 1e-6))
    smallest = lambda c: F.greatest(F.pow(F.lit(CLASS_STEP), c) * (1 - 1e-9), size * similarity)
    possible = F.filter(near, lambda c: left >= shared_at_least(similarity, size + smallest(c)))
    return F.when(F.col("texts") > COMMON, possible).otherwise(F.array(F.lit(-1).cast("long")))


def near_copies(docs: DataFrame, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: key, ``group_id`` (the smallest key of its group) and
    ``kept`` (whether it is that document)."""
    spark = docs.sparkSession
    ship_package(spark)
    body = docs.select(F.col(key).alias("id"), F.md5(text).alias("copy"), F.col(text).alias("text"))
    folder = run_dir(spark, "near-text")
    worded = body.filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    worded.mapInArrow(sign, "id long, copy string, size long, bands array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")

    # One text for each group of exact copies goes on.
    first = signed.groupBy("copy").agg(F.min("id").alias("first"), F.first("size").alias("size"), F.count(F.lit(1)).alias("n"))
    copies = signed.select("id", "copy").join(first.filter("n > 1").select("copy", "first"), "copy")
    copies = copies.filter("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    copies.write.parquet(f"{folder}/copies")
    copies = spark.read.parquet(f"{folder}/copies")
    texts = signed.join(copies.select(F.col("a").alias("id")).distinct(), "id", "left_anti")
    members = texts.select("id", "size", F.explode("bands").alias("band"))
    # Each band draws a leader of its own, so a text in a large group meets many of them.
    drawn = F.struct(F.xxhash64("band", "id").alias("draw"), "id", "size")
    crowded = members.groupBy("band").agg(F.min(drawn).alias("leader"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members.join(crowded.select("band", "leader"), "band").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    def verified(pairs: DataFrame, name: str) -> DataFrame:
        """Of the pairs a, b those that are similar enough."""
        side = lambda c: body.select(F.col("id").alias(c), F.col("text").alias(f"text_{c}"))
        compared = pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
        compared = compared.mapInArrow(shared_shingles, "a long, b long, similarity double")
        compared.filter(F.col("similarity") >= similarity).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}").select("a", "b")

    # Sets whose sizes differ too much cannot be similar.
    near_size = lambda a, b: F.least(a, b) >= similarity * F.greatest(a, b)
    led = members.filter((F.col("id") != F.col("leader.id")) & near_size(F.col("size"), F.col("leader.size")))
    led = led.select(F.greatest("id", "leader.id").alias("a"), F.least("id", "leader.id").alias("b")).distinct()
    to_leader = verified(led, "to_leader")

    # Bands whose members are not yet one group: look for links across the groups. Two sets
    # this similar share one of their rarest shingles (as many as may differ, and one), so
    # only texts that do are compared, however many meet in a band.
    groups = linked_groups(to_leader)
    placed = members.select("band", "id").join(groups, "id", "left").select("band", "id", F.coalesce("group", "id").alias("group"))
    mixed_bands = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low != high")
    rest = placed.join(mixed_bands.select("band"), "band", "left_semi").select("id", "group").distinct()
    listed = body.join(rest, "id").select("id", "group", "text")
    listed.mapInArrow(distinct_shingles, "id long, group long, size long, shingle long").write.parquet(f"{folder}/shingles")
    listed = spark.read.parquet(f"{folder}/shingles")
    # A shingle found in one group only ranks the others, but links nothing.
    found_in = listed.groupBy("shingle").agg(
        F.count(F.lit(1)).alias("texts"), (F.min("group") != F.max("group")).alias("between")).filter("texts > 1")
    own, rarest = Window.partitionBy("id"), Window.partitionBy("id").orderBy("texts", "shingle")
    found_once = F.col("size") - F.count(F.lit(1)).over(own)
    may_differ = F.col("size") - F.ceil(F.col("size") * similarity - 1e-9)
    rare = listed.join(found_in, "shingle").withColumn("rank", F.row_number().over(rarest) + found_once)
    rare = rare.filter(F.col("between") & (F.col("rank") <= may_differ + 1))
    rare = rare.withColumn("meets", F.explode(partner_classes(similarity))).withColumn("class", own_class())
    rare.select("id", "group", "size", "shingle", "rank", "class", "meets").write.parquet(f"{folder}/rare")
    rare = spark.read.parquet(f"{folder}/rare")
    other = rare.select("shingle", F.col("class").alias("meets"), F.col("meets").alias("class"),
                        *(F.col(c).alias(f"other_{c}") for c in ("id", "size", "group", "rank")))
    # From the rarest shingle they share onwards, enough must be left in both.
    left = 1 + F.least(F.col("size") - F.col("rank"), F.col("other_size") - F.col("other_rank"))
    enough = left >= shared_at_least(similarity, F.col("size") + F.col("other_size"))
    across = rare.join(other, ["shingle", "class", "meets"]).filter((F.col("group") < F.col("other_group")) & enough)
    across = across.select(F.greatest("id", "other_id").alias("a"), F.least("id", "other_id").alias("b")).distinct()
    across = across.join(led, ["a", "b"], "left_anti")
    links = to_leader.union(verified(across, "across")).union(copies)
    groups = linked_groups(links).select(F.col("id").alias("_id"), F.col("group").alias("_group"))
    return (
        docs.select(key).join(groups, F.col(key) == F.col("_id"), "left")
        .select(key, F.coalesce("_group", key).alias("group_id"))
        .withColumn("kept", F.col("group_id") == F.col(key))
    )

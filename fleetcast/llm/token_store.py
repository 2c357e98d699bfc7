"""Token ids of documents in binary shard files, with constant-time access by key.

Writing sorts documents by key, encodes them and appends the ids to one file per task: raw
little-endian integers, two bytes each where the vocabulary allows it, else four. A
minimal perfect hash index then leads from a key to its place: keys are dealt into
segments of bounded size, and inside a segment a few levels of bit arrays give every key
its own slot out of exactly as many slots as keys. A slot stores the place and a
fingerprint, so a key that was never written is told apart.

Every attempt of a task writes a file of its own, and only files named by the committed
tables count, so a lost executor or a repeated task does no harm.

Defined results: null text is empty and gets the end id alone. If a key is written twice,
all ids are stored and the index leads to the first. An empty table gives an empty store.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.llm.arrow_text import bounded
from fleetcast.llm.near_text import mixed
from fleetcast.session import ship_package

SEGMENT_KEYS = 512
LEVELS = 48
MOST_CACHED = 600_000

# Latin text up to U+024F, where every character's class is settled; the split into
# pieces is that of the byte-level tokenizer.
_LATIN = [chr(c) for c in range(0x250)]
_LETTERS = "".join(c for c in _LATIN if c.isalpha())
_DIGITS = "0-9²³¹¼½¾"
_SPACE = r"\t-\r \x85\xa0"
_PIECES = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_DIGITS}]+| ?[^{_SPACE}{_LETTERS}{_DIGITS}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
).findall
_BEYOND_LATIN = re.compile(r"[^\x00-ɏ]").search


class PieceCache(dict):
    """Encoded ids, as bytes, of the pieces seen so far. Byte-level merges never cross a
    piece, so a text's ids are those of its pieces."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Marks such as "<|endoftext|>" have ids of their own, also inside a text.
        self.marks = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # How the vocabulary spells each character, byte by byte.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.merges, self.spelling = self.tokenizer.model, {ord(c): spell(c)[0][0] for c in _LATIN}
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([t.id for t in self.merges.tokenize(piece.translate(self.spelling))], self.dtype).tobytes()
        if len(self) >= MOST_CACHED:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        if not text:
            return b""
        if _BEYOND_LATIN(text) or any(mark in text for mark in self.marks):
            return self.encode(text)
        return b"".join(map(self.__getitem__, _PIECES(text)))


_CACHES: dict[str, PieceCache] = {}


def piece_cache(tokenizer_file: str) -> PieceCache:
    """One per Python worker; it outlives a task."""
    if tokenizer_file not in _CACHES:
        _CACHES[tokenizer_file] = PieceCache(tokenizer_file)
    return _CACHES[tokenizer_file]


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> None:
    """Write ``folder``/ids (shard files), /entries, /shards and /index. The tokenizer file
    must exist under the same path on every machine."""
    spark = docs.sparkSession
    ship_package(spark)
    fs.FileSystem.from_uri(folder)[0].create_dir(f"{fs.FileSystem.from_uri(folder)[1]}/ids", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_cache(tokenizer_file)
        end = np.array([end_id], pieces.dtype).tobytes()
        store, base = fs.FileSystem.from_uri(folder)
        part = TaskContext.get().partitionId()
        name, at, out = f"{part:06d}-{uuid.uuid4().hex}.{pieces.dtype.str[1:]}", 0, None
        for batch in bounded(batches, ("text",), 4 << 20):
            out = out or store.open_output_stream(f"{base}/ids/{name}")
            payloads = [pieces.ids(t) + end for t in batch.column("text").to_pylist()]
            out.write(b"".join(payloads))
            sizes = np.array([len(p) for p in payloads], np.int64) // pieces.dtype.itemsize
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(starts), pa.array(sizes)],
                names=["key", "part", "shard", "offset", "n_tokens"])
        if out:
            out.close()

    ordered = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    kind = docs.schema[key].dataType.simpleString()
    entries = ordered.mapInArrow(write, f"key {kind}, part int, shard string, offset long, n_tokens long")
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    # One row per shard file; a shard starts after the ids of all shards before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = entries.groupBy("part", "shard").agg(F.sum("n_tokens").alias("ids"))
    sizes.withColumn("shard_start", F.coalesce(F.sum("ids").over(before), F.lit(0))).write.parquet(f"{folder}/shards")

    segments = max(1, -(-entries.count() // SEGMENT_KEYS))
    hashed = entries.select(F.xxhash64("key").alias("hash"), F.struct("part", "offset", "shard", "n_tokens").alias("place"))
    places = hashed.groupBy("hash").agg(F.min("place").alias("place")).select(
        F.pmod("hash", F.lit(segments)).cast("int").alias("segment"), "hash", "place.shard", "place.offset", "place.n_tokens")
    index = places.groupBy("segment").applyInArrow(
        build_segment, "segment int, sizes array<int>, bits binary, prints binary, shards array<string>, shard_of binary, offsets binary, counts binary")
    index.withColumn("segments", F.lit(segments)).write.parquet(f"{folder}/index")


def level_places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mixed(hashes + np.uint64(level * 2 + 1)) % np.uint64(size)).astype(np.int64)


def build_segment(rows: pa.Table) -> pa.Table:
    """A key sets its bit on the first level where no other key wants it; the rank of that
    bit among all set bits is the key's slot."""
    rows = rows.combine_chunks()
    hashes = rows.column("hash").to_numpy().view(np.uint64)
    left, slots, sizes, bits, used = np.arange(len(hashes)), np.zeros(len(hashes), np.int64), [], [], 0
    while len(left):
        if len(sizes) == LEVELS:
            raise ValueError("keys with equal hashes in one index segment")
        size = max(8, 2 * len(left))
        place = level_places(hashes[left], len(sizes), size)
        alone = np.bincount(place, minlength=size) == 1
        fits = alone[place]
        slots[left[fits]] = used + np.cumsum(alone)[place[fits]] - 1
        used += int(alone.sum())
        left = left[~fits]
        sizes.append(size)
        bits.append(alone)
    by_slot = np.argsort(slots)
    shards, shard_of = np.unique(rows.column("shard").to_pandas().to_numpy(str), return_inverse=True)
    number = lambda name, kind: rows.column(name).to_numpy()[by_slot].astype(kind).tobytes()
    return pa.table({
        "segment": rows.column("segment")[:1],
        "sizes": pa.array([sizes], pa.list_(pa.int32())),
        "bits": pa.array([np.packbits(np.concatenate(bits)).tobytes()], pa.binary()),
        "prints": pa.array([(mixed(hashes[by_slot]) >> np.uint64(32)).astype("<u4").tobytes()], pa.binary()),
        "shards": pa.array([list(shards)], pa.list_(pa.string())),
        "shard_of": pa.array([shard_of[by_slot].astype("<u4").tobytes()], pa.binary()),
        "offsets": pa.array([number("offset", "<i8")], pa.binary()),
        "counts": pa.array([number("n_tokens", "<i8")], pa.binary()),
    })


def find_in_segment(keys: pa.Table, index: pa.Table) -> pa.Table:
    """Place of each key by its slot; keys that the fingerprint rejects are left out."""
    if not keys.num_rows or not index.num_rows:
        return pa.table({"key": keys.column("key")[:0], "shard": pa.array([], pa.string()),
                         "offset": pa.array([], pa.int64()), "n_tokens": pa.array([], pa.int64())})
    row = index.slice(0, 1).to_pylist()[0]
    bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8)).astype(bool)
    ranks, hashes = np.cumsum(bits) - 1, keys.column("hash").to_numpy().view(np.uint64)
    slots, start = np.full(len(hashes), -1), 0
    for level, size in enumerate(row["sizes"]):
        at = start + level_places(hashes, level, size)
        slots = np.where((slots < 0) & bits[at], ranks[at], slots)
        start += size
    prints = np.frombuffer(row["prints"], "<u4")
    known = (slots >= 0) & (prints[slots] == (mixed(hashes) >> np.uint64(32)))
    slots = slots[known]
    shard_of = np.frombuffer(row["shard_of"], "<u4")[slots]
    return pa.table({
        "key": keys.column("key").filter(pa.array(known)), "shard": pa.array([row["shards"][i] for i in shard_of], pa.string()),
        "offset": np.frombuffer(row["offsets"], "<i8")[slots], "n_tokens": np.frombuffer(row["counts"], "<i8")[slots],
    })


def read_tokens(spark: SparkSession, folder: str, keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """For every key in the store: key, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers end to end."""
    ship_package(spark)
    index = spark.read.parquet(f"{folder}/index")
    head = index.select("segments").first()
    kind = keys.schema[key].dataType.simpleString()
    hashed = keys.select(F.col(key).alias("key"), F.xxhash64(key).alias("hash"))
    asked = hashed.withColumn("segment", F.pmod("hash", F.lit(head[0] if head else 1)).cast("int"))
    found = asked.groupBy("segment").cogroup(index.groupBy("segment")).applyInArrow(
        find_in_segment, f"key {kind}, shard string, offset long, n_tokens long")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, file = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, payloads = batch.slice(at, 256), []
                for shard, offset, n in zip(*(part.column(c).to_pylist() for c in ("shard", "offset", "n_tokens")), strict=True):
                    if shard != name:
                        name, file, dtype = shard, store.open_input_file(f"{base}/ids/{shard}"), np.dtype(f"<{shard.rsplit('.')[-1]}")
                    raw = file.read_at(n * dtype.itemsize, offset * dtype.itemsize)
                    payloads.append(np.frombuffer(raw, dtype).astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("start"), part.column("n_tokens"), pa.array(payloads, pa.binary())],
                    names=[key, "start", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{folder}/shards").select("shard", "shard_start")
    placed = found.join(shards, "shard").withColumn("start", F.col("shard_start") + F.col("offset"))
    # Neighbours in a file are read by one task; a range of a large file is one task's share.
    near = placed.repartitionByRange("shard", "offset").sortWithinPartitions("shard", "offset")
    return near.select("key", "shard", "offset", "start", "n_tokens").mapInArrow(
        read, f"{key} {kind}, start long, n_tokens long, ids binary")

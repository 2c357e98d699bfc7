"""Sampled segmentations of text into the pieces of a SentencePiece vocabulary.

A word can be cut into pieces in many ways. Each way has a probability, the product of its
pieces' probabilities raised to a smoothing power, and a segmentation is drawn exactly
from that distribution: a forward pass over the word's lattice sums the probability of
reaching each character, a backward pass from the end draws one piece after another. The
draws depend on the row's key and the word's place alone, so a re-run, or a retried task,
repeats them. Decoding gives the text back exactly.

Texts are handled a few megabytes at a time: the forward pass runs over the words that a
Python worker has not met before, the backward pass over all words, both in NumPy.

Defined results: null text is encoded as empty text. Characters that the vocabulary lacks,
line breaks and the word-start mark itself become byte pieces. Pieces do not cross spaces
or line breaks. A text without spaces is one word, whatever its length. Repeated rows with
equal keys get equal pieces. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from fleetcast.llm.arrow_text import bounded
from fleetcast.llm.expressions import let
from fleetcast.llm.near_text import mixed
from fleetcast.session import ship_package

WORD_START = "▁"
PORTION_BYTES = 1 << 20
#: Byte b of a character without a piece is written as the private character BYTES + b.
BYTES = 0xF0000
LINE_END = chr(BYTES + 10)
_UNITS = re.compile(f" ?[^ {LINE_END}]+|[ {LINE_END}]").findall
#: What a Python worker remembers at most of the words it has met.
MOST_WORDS = 250_000
MOST_EDGES = 10_000_000
#: Chances are counted in whole units of this size, so sums of them do not depend on their order.
CHANCE_UNIT = 2.0**-40
_STEP = np.uint64(0x9E3779B97F4A7C15)


class WordNumbers(dict):
    """Numbers words in the order they are first asked for; ``fresh`` lists the new ones."""

    def __init__(self):
        super().__init__()
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.fresh.append(word)
        return number


class PieceSampler:
    """A vocabulary prepared for drawing segmentations."""

    def __init__(self, model_file: str, smoothing: float):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        usual = {model.id_to_piece(i).replace(WORD_START, " ", 1): i for i in range(size)
                 if not (special(i) or model.is_byte(i)) and model.id_to_piece(i).rfind(WORD_START) < 1}
        self.text_of = [b""] * size
        for piece, i in usual.items():
            self.text_of[i] = piece.encode()
        for b, i in enumerate(byte_ids):
            self.text_of[i] = bytes([b])
        known = "".join(re.escape(p) for p in usual if len(p) == 1)
        self.without_piece = re.compile(f"[^{known}]")

        self.pieces = usual | {chr(BYTES + b): i for b, i in enumerate(byte_ids)}
        # A merge-based vocabulary scores a piece by its rank, and ranks follow Zipf's law.
        # The factor per character keeps products near 1; it is the same for every way to
        # cut a word.
        rank = lambda piece, i: size if ord(piece[0]) >= BYTES else 2 - model.get_score(i)
        self.chances = {p: (1 / (12 * rank(p, i))) ** smoothing for p, i in self.pieces.items()}
        starts = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        table = sorted((self.hash(p), self.pieces.get(p, -1), self.chances.get(p, 0.0) * 1e3 ** (smoothing * len(p))) for p in starts)
        self.hashes = np.array([t[0] for t in table], np.uint64)
        self.piece = np.array([t[1] for t in table], np.int32)
        self.weight = np.array([t[2] for t in table])
        self.longest = max(map(len, starts))
        self.forget()

    def forget(self) -> None:
        self.words = WordNumbers()
        self.net = {"first": np.zeros(1, np.int32), "chance": np.zeros(0, np.float32), "origin": np.zeros(0, np.int32),
                    "piece": np.zeros(0, np.int32), "last": np.zeros(0, np.int32)}

    def learn(self, words: list[str]) -> None:
        """Append the lattices of ``words`` to those known."""
        old, new = self.net, self.lattice(words)
        nodes, edges = len(old["first"]) - 1, len(old["piece"])
        new["origin"] += nodes
        new["last"] += nodes
        new["first"] += edges
        old["first"] = old["first"][:-1]
        self.net = {k: np.concatenate([old[k], new[k]]) for k in old}

    @staticmethod
    def hash(part: str) -> int:
        value = 0
        for c in part:
            value = (value * int(_STEP) + ord(c) + 1) % 2**64
        return value

    def units(self, text: str | None) -> list[str]:
        """The words of a text, each with the space before it; together they are the text
        with one space put in front."""
        if not text:
            return []
        spelt = lambda m: "".join(chr(BYTES + b) for b in m[0].encode("utf-8", "surrogatepass"))
        return _UNITS(" " + self.without_piece.sub(spelt, text))

    def lattice(self, words: list[str]) -> dict[str, np.ndarray]:
        """A node per word and place between characters. ``first`` is a node's first
        edge; an edge is a piece that ends there: ``origin`` node, ``piece``, and the
        cumulative ``chance`` that the piece before this node is it or an earlier edge."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), sizes)
        stop = np.cumsum(sizes)[word]
        at, value, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for n in range(1, self.longest + 1):
            inside = at + n <= stop[at]
            at = at[inside]
            value = value[inside] * _STEP + codes[at + n - 1]
            entry = np.minimum(np.searchsorted(self.hashes, value), len(self.hashes) - 1)
            known = self.hashes[entry] == value
            at, value, entry = at[known], value[known], entry[known]
            whole = self.piece[entry] >= 0
            left = at[whole] + word[at[whole]]
            found.append((left, left + n, entry[whole]))
            if not len(at):
                break
        origin, end, entry = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(end, kind="stable")
        origin, end, entry = origin[order], end[order], entry[order]
        begin = np.cumsum(sizes + 1) - sizes - 1
        place = end - np.repeat(begin, sizes + 1)[end]
        # The probability of reaching a node is a number near 1 times a power of two, which is
        # exact, so long words neither vanish nor overflow.
        reach, power = np.zeros(len(codes) + len(words)), np.full(len(codes) + len(words), -(2**30))
        reach[begin], power[begin] = 1, 0
        p = self.weight[entry]
        by_place = np.argsort(place, kind="stable")
        for edges in np.split(by_place, np.cumsum(np.bincount(place))[:-1])[1:]:
            to, back = end[edges], origin[edges]
            np.maximum.at(power, to, power[back])
            p[edges] *= np.ldexp(reach[back], np.maximum(power[back] - power[to], -2000))
            np.add.at(reach, to, p[edges])
            nodes = to[np.diff(to, prepend=-1) > 0]
            p[edges] /= reach[to]
            reach[nodes], shift = np.frexp(reach[nodes])
            power[nodes] += shift
        first = np.searchsorted(end, np.arange(len(reach) + 1))
        total = np.concatenate([[0], np.cumsum(np.rint(p / CHANCE_UNIT).astype(np.int64))])
        chance = (total[1:] - total[first[end]]) * CHANCE_UNIT
        chance[first[1:][np.diff(first) > 0] - 1] = 2  # the last edge takes what rounding leaves
        return {"first": first.astype(np.int32), "chance": chance.astype(np.float32), "origin": origin.astype(np.int32),
                "piece": self.piece[entry], "last": (begin + sizes).astype(np.int32)}

    def sample(self, texts: list[str | None], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids end to end, and the offsets between texts."""
        if len(self.words) > MOST_WORDS or len(self.net["piece"]) > MOST_EDGES:
            self.forget()
        numbers, sizes = [], np.zeros(len(texts), np.int64)
        for k, text in enumerate(texts):
            units = self.units(text)
            numbers.extend(map(self.words.__getitem__, units))
            sizes[k] = len(units)
        if not numbers:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        if self.words.fresh:
            self.learn(self.words.fresh)
            self.words.fresh = []
        net = self.net
        first, chance = net["first"], net["chance"]
        place = np.arange(len(numbers)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        seed = mixed(np.repeat(mixed(keys.view(np.uint64)), sizes) + place.astype(np.uint64))
        node, live, drawn = net["last"][np.array(numbers)], np.arange(len(numbers)), []
        while len(live):
            seed = mixed(seed + _STEP)
            u = (seed >> np.uint64(40)).astype(np.float32) / np.float32(2**24)
            edge = first[node]
            more = np.flatnonzero(u >= chance[edge])
            while len(more):
                edge[more] += 1
                more = more[u[more] >= chance[edge[more]]]
            drawn.append((live, net["piece"][edge]))
            node = net["origin"][edge]
            on = first[node] < first[node + 1]  # a word's first node has no edges
            live, node, seed = live[on], node[on], seed[on]
        count = np.zeros(len(numbers), np.int64)
        for rows, _ in drawn:
            count[rows] += 1
        after = np.cumsum(count)
        ids = np.zeros(int(after[-1]), np.int32)
        for step, (rows, pieces) in enumerate(drawn):
            ids[after[rows] - 1 - step] = pieces
        return ids, np.concatenate([[0], after])[np.concatenate([[0], np.cumsum(sizes)])]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).decode("utf-8", "surrogatepass")[1:]


_SAMPLERS: dict[tuple[str, float], PieceSampler] = {}


def sampler(model_file: str, smoothing: float) -> PieceSampler:
    """One per Python worker; it outlives a task."""
    if (model_file, smoothing) not in _SAMPLERS:
        _SAMPLERS[model_file, smoothing] = PieceSampler(model_file, smoothing)
    return _SAMPLERS[model_file, smoothing]


def encode_pieces(
    docs: DataFrame, model_file: str, smoothing: float = 0.5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``docs`` with ``piece_ids``, a segmentation of ``text`` drawn with the key as seed.
    A smoothing of 0 makes all segmentations equally likely; large values always give the
    likeliest. The model file must exist under the same path on every machine."""
    ship_package(docs.sparkSession)
    rows = docs.drop("piece_ids").withColumn("_seed", F.xxhash64(key))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sampler(model_file, smoothing)
        for batch in bounded(batches, (text,), PORTION_BYTES):
            ids, offsets = known.sample(batch.column(text).to_pylist(), batch.column("_seed").to_numpy())
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "piece_ids"])

    schema = StructType([*rows.schema, StructField("piece_ids", ArrayType(IntegerType()))])
    return rows.mapInArrow(encode, schema).drop("_seed")


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that a list of piece ids spells, as a built-in expression: each piece is
    looked up as hexadecimal UTF-8, since a byte piece alone is no valid text."""
    table = F.split(F.lit(",".join(text.hex() for text in sampler(model_file, 0.5).text_of)), ",")
    spelt = let(table, lambda t: F.array_join(F.transform(ids, lambda i: F.get(t, i)), ""))
    return F.substr(F.decode(F.unhex(spelt), "UTF-8"), F.lit(2))

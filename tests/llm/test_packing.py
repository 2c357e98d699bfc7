"""Packing into sequences: every token in its place, and close to the fewest sequences."""

from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetcast.llm import packing
from fleetcast.llm.jobs import tokenizer_path

SIZE = 16


def check_packing(rows, found, size, end=2):
    """Every document's ids are there once, in pieces cut by the rule, without gaps or overlaps."""
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        docs[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    wanted = defaultdict(list)
    for key, text in rows:
        wanted[key].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [end])
    assert set(docs) == set(wanted)
    for key, pieces in docs.items():
        if len(wanted[key]) > 1:
            assert sum(r.length for r in pieces) == sum(map(len, wanted[key]))
            continue
        pieces.sort(key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(len(pieces)))
        ids = [np.frombuffer(r.ids, "<u4").tolist() for r in pieces]
        assert sum(ids, []) == wanted[key][0] and [len(i) for i in ids] == [r.length for r in pieces]
        assert [r.start for r in pieces] == [sum(map(len, ids[:k])) for k in range(len(ids))]
        assert all(len(i) == size for i in ids[1:]) and len(pieces) == -(-len(wanted[key][0]) // size)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= size
    return len(sequences)


def test_packing_of_odd_documents(spark, scratch):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(["one"] * int(n))) for i, n in enumerate(rng.integers(0, 40, 600))]
    rows += [(1000, None), (1001, ""), (1002, "a <|endoftext|> b"), (1003, "日本 é " * 30), (1004, "x " * 5000), (5, "again"), (None, "no key")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, item int, loose string").repartition(7)
    found = packing.pack_documents(docs, scratch + "/p", tokenizer_path("byte_bpe_50k.json"), 2, SIZE).collect()
    n = check_packing(rows, found, SIZE)
    steps = packing.certificate(spark, scratch + "/p").orderBy("repacking").collect()
    # Seven portions leave gaps that the exchange closes.
    assert n == steps[-1].sequences < steps[0].sequences and steps[-1].needed <= n <= 1.01 * steps[-1].needed


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, scratch + "/p", tokenizer_path("byte_bpe_50k.json"), 2).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_weights_are_a_lower_bound(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(SIZE + 1, np.int64)
    lengths = rng.integers(1, SIZE + 1, 200) if seed else np.array([9] * 50 + [7] * 20)
    np.add.at(counts, lengths, 1)
    weights, full = packing.best_weights(counts)
    # No set of lengths that fits into a sequence weighs more than a full one.
    for n in range(1, 5):
        for some in combinations_with_replacement(range(1, SIZE + 1), n):
            assert sum(some) > SIZE or sum(weights[k] for k in some) <= full
    sequence, _, left = packing.best_fit(lengths, SIZE)
    assert np.array_equal(SIZE - np.bincount(sequence, lengths).astype(int), left) and (left >= 0).all()
    assert np.dot(weights, counts) / full <= len(left)
    assert np.dot(weights, counts) >= lengths.sum() * full / SIZE

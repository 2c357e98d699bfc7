"""Near-copy groups against a comparison of all pairs, on small made-up texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from fleetcast.llm import near_text
from fleetcast.llm.components import linked_groups


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def groups_by_all_pairs(texts, least=0.8):
    sets = {k: shingles(t) for k, t in texts.items()}
    root = {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in texts:
        for b in texts:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= least:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: find(k) for k in texts}


def made_up_texts():
    rng = random.Random(3)
    words = ["w%d" % i for i in range(400)]
    write = lambda n: [rng.choice(words) for _ in range(n)]
    texts, passage = [], write(60)
    for _ in range(12):  # a chain: each text a few changed words away from the one before
        text = write(150)
        for _ in range(5):
            text = list(text)
            text[rng.randrange(150)] = "changed"
            texts.append(" ".join(text))
    for _ in range(30):  # unrelated texts that share a passage
        texts.append(" ".join(write(100) + passage + write(50)))
    for _ in range(40):  # near-copies, one of which repeats a passage many times
        body, footer = write(100), write(20)
        texts += [" ".join(body + footer), " ".join(body[:92] + write(5) + footer * 50)]
    texts += [texts[0]] * 4 + ["one two three", "one two three", "one two four", "a b c d e", "a b c d e f"]
    texts += [None, None, "", " \n\t ", "été " * 300, "été " * 300, "word " * 50_000]
    return dict(enumerate(texts))


@pytest.mark.parametrize("common", [near_text.COMMON, 1])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, common):
    monkeypatch.setattr(near_text, "COMMON", common)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r for r in near_text.near_copies(docs).collect()}
    assert {k: r.group_id for k, r in found.items()} == groups_by_all_pairs(texts)
    assert all(r.kept == (r.group_id == k) for k, r in found.items())


def test_a_large_group_of_changed_copies_is_one_group(spark):
    rng = random.Random(5)
    base = ["v%d" % rng.randrange(999) for _ in range(200)]
    texts = {}
    for k in range(600):
        text = list(base)
        text[rng.randrange(200)] = f"only{k}"
        texts[k] = " ".join(text)
    found = near_text.near_copies(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {r.group_id for r in found.collect()} == {0}


def test_long_texts_are_read_in_slices(monkeypatch):
    texts = pa.array([t for t in made_up_texts().values() if len(t or "") < 5000])
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts, texts], names=["id", "copy", "text"])
    keys = near_text.shingle_keys(*near_text.text_bytes(texts))
    whole = pa.Table.from_batches(near_text.sign([rows])).to_pylist()
    # Slices shorter than a word, and of a few words.
    for length in (3, 50):
        monkeypatch.setattr(near_text, "SLICE", length)
        assert np.array_equal(near_text.shingle_keys(*near_text.text_bytes(texts)), keys)
    monkeypatch.setattr(near_text, "SLICE", 900)
    assert pa.Table.from_batches(near_text.sign([rows])).to_pylist() == whole


def test_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(7, "a b c d e f", "x", 1), (8, "a b c d e f", "y", 2)], "doc_id long, text string, id string, size int")
    assert {(r.doc_id, r.group_id) for r in near_text.near_copies(docs).collect()} == {(7, 7), (8, 7)}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_text.near_copies(docs).collect() == []


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**44, 400).astype(np.uint64)
    a, b = items[:350], items[50:]
    agree = []
    for salt in range(30):
        shift = np.uint64(salt * 1_000_003)
        one = near_text.signatures(lambda: [(np.zeros(350, np.int64), a + shift, np.ones(350))], 1)
        two = near_text.signatures(lambda: [(np.zeros(350, np.int64), b + shift, np.ones(350))], 1)
        agree.append((one == two).mean())
    assert np.mean(agree) == pytest.approx(300 / 400, abs=0.03)


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],  # a chain
    [(0, i) for i in range(1, 40)] + [(50, 51), (51, 52), (52, 50), (7, 7)],
    [],
])
def test_linked_groups(spark, links):
    root = {}

    def find(k):
        while root.setdefault(k, k) != k:
            k = root[k]
        return k

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    found = {r.id: r.group for r in linked_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: find(k) for k in root if find(k) != k}

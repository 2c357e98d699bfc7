"""Sampled segmentations against all ways to cut a word, and independence of what came before."""

from collections import Counter
from math import prod

import numpy as np
import pytest

from fleetcast.llm.jobs import tokenizer_path
from fleetcast.llm.pieces import PieceSampler


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


def all_cuts(word, pieces):
    if not word:
        return [()]
    return [(word[:n], *rest) for n in range(1, len(word) + 1) if word[:n] in pieces for rest in all_cuts(word[n:], pieces)]


def sampled(known, texts, keys):
    ids, offsets = known.sample(texts, np.array(keys, np.int64))
    return [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]


@pytest.mark.parametrize("word", ["the", "there", "été", "日本"])
def test_shares_follow_the_probabilities(model_file, word):
    known, n = PieceSampler(model_file, 0.5), 20_000
    [unit] = known.units(word)
    weights = {tuple(known.pieces[p] for p in cut): prod(known.chances[p] for p in cut) for cut in all_cuts(unit, known.pieces)}
    # The factor per character that keeps numbers near 1 is the same for all cuts.
    shares = Counter(map(tuple, sampled(known, [word] * n, range(n))))
    assert set(shares) <= set(weights)
    for cut, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(shares[cut] / n - share) < 5 * (share * (1 - share) / n) ** 0.5 + 1e-3


def test_earlier_words_make_no_difference(model_file):
    rng = np.random.default_rng(7)
    letters = list("etaoinshrdlu  é日")
    texts = ["".join(rng.choice(letters, 400)) for _ in range(60)]
    fresh, busy = PieceSampler(model_file, 0.5), PieceSampler(model_file, 0.5)
    for text in texts[::-1]:
        sampled(busy, [text, text[::-1]], [0, 1])
    assert sampled(fresh, texts, range(60)) == sampled(busy, texts, range(60))
    net = lambda known, words: {k: v.tolist() for k, v in known.lattice(words).items()}
    alone, behind = net(fresh, [" there"]), net(fresh, [" other", " word", " there"])
    assert behind["chance"][-len(alone["chance"]) :] == alone["chance"]


def test_long_texts_without_spaces_are_one_word(model_file):
    known = PieceSampler(model_file, 0.5)
    text = "internationalization" * 2000 + "日本語" * 3000
    assert len(known.units(text)) == 1
    [ids] = sampled(known, [text], [3])
    assert known.decode(ids) == text
    # Pieces lie across every multiple of 32 characters somewhere.
    ends = set(np.cumsum([len(known.text_of[i].decode()) for i in ids[:5000]]).tolist())
    assert not {32 * k + 1 for k in range(1, 300)} <= ends

"""Hard negatives against all pairs in plain Python, on vectors that the tests make."""

from math import floor

import numpy as np
import pytest

from fleetcast.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, cell string, anchor int"


def by_all_pairs(rows, step=5):
    good = lambda v: v is not None and all(x is not None and np.isfinite(x) for x in v)
    usable = {}
    for key, v, label, *_ in rows:
        if label is not None and good(v):
            usable[key] = min(usable.get(key, (label, v)), (label, v))
    whole = {k: (label, [floor(256 * x) for x in v]) for k, (label, v) in usable.items()}
    found = set()
    for a, (label, v) in whole.items():
        if a % step:
            continue
        scores = [(-sum(x * y for x, y in zip(v, w)), k, other) for k, (other, w) in whole.items() if k != a and len(w) == len(v)]
        for p, positive, _ in sorted(s for s in scores if s[2] == label)[:5]:
            fits = sorted(s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p)[:3]
            found |= {(a, positive, rank, k, -p, -s) for rank, (s, k, _) in enumerate(fits, 1)}
    return found


def clustered():
    rng, rows = np.random.default_rng(3), []
    for group in range(12):
        centre = rng.normal(size=12) * rng.choice([0.1, 1, 5])
        for _ in range(300 if group == 0 else 25):
            rows.append((len(rows), [float(x) for x in centre + rng.normal(size=12) * rng.choice([0, 0.05, 0.5])], int(rng.integers(4)), "c", 1))
    n = len(rows)
    rows += [(n + k, v, label, "c", 1) for k, (v, label) in enumerate([
        (None, 1), ([None] + [1.0] * 11, 1), ([float("nan")] * 12, 1), ([float("inf")] * 12, 1), ([1.0] * 12, None), ([0.0] * 12, 2),
        ([0.5] * 3, 1), ([0.4] * 3, 1), ([0.3] * 3, 2), ([], 1), ([-1.0] * 12, 3)])]
    return rows + [rows[0], (5, rows[9][1], 0, "c", 1), (10, rows[9][1], 3, "c", 1)]


@pytest.mark.parametrize("cells", [(4096, 8192, 8192), (10, 40, 30)])
def test_equal_to_all_pairs(spark, scratch, monkeypatch, cells):
    for name, value in zip(("WINDOW_ROWS", "CELL_ROWS", "CELL_ANCHORS"), cells):
        monkeypatch.setattr(hn, name, value)
    rows = clustered()
    table = spark.createDataFrame(rows, SCHEMA)
    found = hn.mine_hard_negatives(table, table.vec_id % 5 == 0, scratch + "/h").collect()
    assert {tuple(r) for r in found} == by_all_pairs(rows) and len(found) == len(set(found))


def test_bounds_hold_and_skip_windows():
    rng = np.random.default_rng(5)
    reference = np.array([[1.0, 0, 0, 0]])
    rows = np.floor(rng.normal(size=(200, 4)) * [[20, 3, 3, 3]] + [[150, 0, 0, 0]])
    anchors = np.floor(rng.normal(size=(100, 4)) * 50)
    norm = lambda v: np.sqrt((v * v).sum(axis=1))
    angle = hn.angles_to(rows, norm(rows), reference)[:, 0]
    window = {"low": angle.min(), "high": angle.max(), "shortest": norm(rows).min(), "longest": norm(rows).max()}
    least, most = hn.score_bounds(hn.angles_to(anchors, norm(anchors), reference)[:, 0], norm(anchors), window)
    scores = anchors @ rows.T
    assert (scores.min(axis=1) >= least).all() and (scores.max(axis=1) <= most).all()
    # Anchors that point away from all of the window skip it when positive scores are asked for.
    away = hn.angles_to(anchors, norm(anchors), reference)[:, 0] > np.pi / 2 + window["high"] + 1e-5
    assert away.any() and (most[away] < 1.1).all()


def test_large_components_stay_exact():
    pair = lambda n: (np.array([[n, 1.0]]), np.array([[n + 1, 1.0]]))
    assert hn.exact_scores(*pair(2.0**27))[0, 0] == 2**27 * (2**27 + 1) + 1  # no double holds it
    with pytest.raises(ValueError):
        hn.exact_scores(*pair(2.0**29))


def test_no_rows(spark, scratch):
    table = spark.createDataFrame([], SCHEMA)
    assert hn.mine_hard_negatives(table, table.vec_id % 5 == 0, scratch + "/h").collect() == []

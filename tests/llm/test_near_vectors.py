"""Embedding links against all pairs, on vectors that the tests make."""

import numpy as np

from fleetcast.llm import near_vectors


def by_all_pairs(rows, least=0.98):
    good = lambda v: v is not None and len(v) and all(x is not None and np.isfinite(x) for x in v) and any(v)
    usable = [r for r in rows if r[2] is not None and good(r[1])]
    links = {r[0]: set() for r in rows}
    for i, (a, va, la) in enumerate(usable):
        for b, vb, lb in usable[:i]:
            if la == lb and len(va) == len(vb):
                x, y = np.array(va, float), np.array(vb, float)
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                    links[a].add(b)
                    links[b].add(a)
    low = {k: k for k in links}
    for _ in links:
        new = {k: min([low[k], *(low[n] for n in links[k])]) for k in links}
        if new == low:
            break
        low = new
    return {k: (len(links[k]), low[k]) for k in links}


def rows_with_copies():
    rng, rows = np.random.default_rng(2), []
    add = lambda v, label: rows.append((len(rows), [float(np.float32(x)) for x in v], label))
    for group in range(20):
        centre = rng.normal(size=48)
        # Noise of several sizes puts pairs on both sides of the threshold.
        for _ in range(300 if group == 0 else rng.integers(1, 25)):
            add(centre + rng.normal(size=48) * rng.choice([0.0, 0.01, 0.1, 0.14]), int(group % 2))
    add(rows[0][1], 1)
    rows += [(len(rows), None, 0), (len(rows) + 1, [], 0), (len(rows) + 2, [0.0] * 48, 0)]
    rows += [(len(rows), [float("nan")] * 48, 0), (len(rows) + 1, [float("inf")] + [1.0] * 47, 0)]
    rows += [(len(rows), [None] + [1.0] * 47, 0), (len(rows) + 1, rows[0][1], None), (len(rows) + 2, rows[0][1][:7], 0)]
    return rows


def test_links_equal_those_of_all_pairs(spark):
    rows = rows_with_copies()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(table).collect()}
    assert found == by_all_pairs(rows)


def test_one_vector_and_no_vector(spark):
    schema = "vec_id long, embedding array<float>, label int"
    one = near_vectors.near_vectors(spark.createDataFrame([(5, [1.0, 2.0], 1)], schema)).collect()
    assert [tuple(r) for r in one] == [(5, 0, 5, True)]
    assert near_vectors.near_vectors(spark.createDataFrame([], schema)).collect() == []


def test_hadamard_keeps_lengths_and_mixes():
    x = np.eye(8)
    y = near_vectors.hadamard(x)
    assert np.allclose(np.abs(y), 8**-0.5) and np.allclose(y @ y.T, x)


def test_larger_tables_have_more_buckets_and_still_join_linked_pairs():
    rng = np.random.default_rng(4)
    for size in (8, 64):
        a, b = rng.normal(size=(2, 500, size))
        a /= np.linalg.norm(a, axis=1, keepdims=True)
        b -= (a * b).sum(axis=1, keepdims=True) * a
        b /= np.linalg.norm(b, axis=1, keepdims=True)
        for rows in (0, 10**5, 10**9):
            tables, hashes = near_vectors.hashing_for(rows, size)
            assert (2 * near_vectors.padded_length(size)) ** hashes > rows
            one, two = (near_vectors.buckets_of(x, tables, hashes) for x in (a, 0.98 * a + (1 - 0.98**2) ** 0.5 * b))
            assert (one[:, :, None] == two[:, None, :]).any(axis=(1, 2)).mean() > 0.98

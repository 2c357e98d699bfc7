"""The manifest against a tree that plain Python builds row by row."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetcast.llm import merkle_manifest as mm

FIELDS = ["id", "lang", "text"]
SCHEMA = "id long, lang string, text string, tree string, path int, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


def tree(nodes):
    """The last node, and for each first node the (left, right) siblings up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 8 * 8 : place // 8 * 8 + 8]
            paths[i].append(("".join(run[: place % 8]), "".join(run[place % 8 + 1 :])))
        nodes, at = [digest(*nodes[k : k + 8]) for k in range(0, len(nodes), 8)], [p // 8 for p in at]
    return nodes[0], paths


def by_hand(rows):
    """(key, leaf) to subroot, root and path."""
    low = lambda v: (v is not None, v if v is not None else 0)
    name = lambda v: (v is not None, (v or "").encode())
    langs = sorted({r[1] for r in rows}, key=name)
    groups = [sorted((r for r in rows if r[1] == lang), key=lambda r: (low(r[0]), leaf(r))) for lang in langs]
    trees = [tree([leaf(r) for r in g]) for g in groups]
    root, above = tree([t[0] for t in trees])
    return {(r[0], leaf(r)): (t[0], root, t[1][i] + above[k]) for k, (g, t) in enumerate(zip(groups, trees)) for i, r in enumerate(g)}


def rows_of(sizes):
    rows = [(i * 7 % 1009, lang, f"Text {i} é", "x", 1, "y") for lang, n in sizes.items() for i in range(n)]
    return [(i, *r[1:]) for i, r in enumerate(rows)]


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, "de": 9}, {"en": 600, None: 64, "": 1, "é": 65, "z": 2} | {f"l{i}": 1 for i in range(9)}])
def test_every_row_has_its_place_in_the_tree(spark, scratch, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = by_hand(rows)
    root = mm.write_manifest(docs, scratch + "/m", "id", FIELDS, "lang")
    found = mm.check_rows(docs, scratch + "/m", "id", FIELDS).collect()
    assert {(r.id, r.leaf): (r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == expected
    assert all(r.verified and r.folded_root == root for r in found) and len(found) == len(rows)


def test_changes_show(spark, scratch):
    rows = rows_of({"en": 70, "de": 3})
    # A null key, null text, a repeated row and a key with two texts.
    rows += [(None, None, None, "x", 1, "y"), rows[5], rows[5], (rows[6][0], "en", "other", "x", 1, "y")]
    docs = spark.createDataFrame(rows, SCHEMA)
    mm.write_manifest(docs, scratch + "/m", "id", FIELDS, "lang")
    now = docs.where("id is null or id <> 1").withColumn("text", F.when(F.col("id") == 2, "changed").otherwise(F.col("text")))
    found = mm.check_rows(now, scratch + "/m", "id", FIELDS)
    found = found.withColumn("proof", mm.siblings_digest(F.col("path"))).collect()
    assert len(found) == len(rows)
    assert {r.id for r in found if not r.verified} == {1, 2}
    gone, changed = (next(r for r in found if r.id == k) for k in (1, 2))
    assert gone.found is None and gone.folded_root is None
    node = changed.found
    assert node == leaf((2, "en", "changed"))
    for left, right in changed.path:
        node = digest(left, node, right)
    assert changed.folded_root == node != changed.root
    assert changed.proof == digest(*(part for step in changed.path for part in step))


def test_empty_dataset(spark, scratch):
    docs = spark.createDataFrame([], SCHEMA)
    assert mm.write_manifest(docs, scratch + "/m", "id", FIELDS, "lang") is None
    assert mm.check_rows(docs, scratch + "/m", "id", FIELDS).collect() == []

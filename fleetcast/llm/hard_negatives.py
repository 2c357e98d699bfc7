"""Hard negatives for contrastive training: rows of another label that lie almost, but not
quite, as close to an anchor as its own positives.

Scores are inner products of integer vectors, so ranks and ties are exact. Most pairs need
not be scored. Every row has a stored angle to the reference direction nearest to it, and
rows are kept in windows of neighbouring angles. With the anchor's own angle to that
direction, the triangle inequality bounds the angle between the anchor and all rows of the
window, and with the norms it bounds their scores. Bounds are widened by more than rounding
can amount to, and a window is scored only where its bounds overlap the scores that are asked
for: first those of the anchor's own window, which set a floor for the positives, then
those above that floor, and at last those between the negatives' limits.

Anchors meet a window's rows in cells of bounded size, and each cell returns the few best
rows of each anchor, so neither a common vector nor a large label is one task's burden.

Defined results: a row takes no part without a key, a label or a vector, or if a component
is null or not finite. Of rows that share a key, the one with the smallest label and vector
counts. Vectors of different lengths do not meet. An anchor without positives, or a positive
without negatives inside the limits, gives no rows, and neither does an empty table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.session import ship_package

REFERENCES = 16
BANDS = 64  # into which angles are sorted before neighbouring bands are joined to windows
WINDOW_ROWS = 4096
CELL_ROWS = 8192
CELL_ANCHORS = 8192
ANY_LOW, ANY_HIGH = -(2**63) + 1, 2**63 - 1
#: Rounding moves an angle near 0 or pi by up to 1e-7.
ANGLE_SLACK = 1e-6
CANDIDATES = "anchor_id long, positive_id long, positive_score long, id long, score long"


def integer_rows(column: pa.Array, width: int, scale: float) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(scale * values.reshape(len(column), width))


def angles_to(vectors: np.ndarray, norms: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between rows; a zero vector scores 0 with everything and has any angle."""
    cosines = vectors @ references.T / np.where(norms > 0, norms, 1)[:, None]
    return np.arccos(np.clip(cosines, -1, 1))


def score_bounds(angle: np.ndarray, norm: np.ndarray, window: dict) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest score that anchors at ``angle`` to a window's direction can have
    with its rows."""
    near = np.maximum(0, np.maximum(angle - window["high"], window["low"] - angle) - ANGLE_SLACK)
    far = np.minimum(math.pi, angle + window["high"] + ANGLE_SLACK)
    reach = lambda cosine, above, below: norm * np.where(cosine > 0, above, below) * cosine
    most = reach(np.cos(near), window["longest"], window["shortest"])
    least = reach(np.cos(far), window["shortest"], window["longest"])
    slack = 1 + 1e-9 * norm * window["longest"]
    return least - slack, most + slack


def _measured(scale: float, references: dict[int, np.ndarray]):
    """(id, label, anchor, vector) rows with the integer vector, its norm, the number of and the
    angle to its nearest reference and, for anchors, the angles to all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(sizes):
                part = batch.filter(pa.array(sizes == width))
                vectors = integer_rows(part.column("vector"), int(width), scale)
                norms = np.sqrt((vectors * vectors).sum(axis=1))
                angles = angles_to(vectors, norms, references.get(int(width), np.ones((1, width)) / math.sqrt(max(width, 1))))
                home = angles.argmin(axis=1)
                angle = angles[np.arange(len(angles)), home]
                anchor = part.column("anchor").to_pylist()
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id"), "label": part.column("label"), "anchor": part.column("anchor"),
                    "vector": pa.array(list(vectors), pa.list_(pa.float64())), "norm": norms, "width": np.full(len(home), width, np.int32),
                    "home": home.astype(np.int32), "band": np.minimum(angle / math.pi * BANDS, BANDS - 1).astype(np.int32), "angle": angle,
                    "angles": pa.array([a if is_anchor else None for a, is_anchor in zip(angles, anchor, strict=True)], pa.list_(pa.float64()))})

    return run


def join_bands(bands: list[dict]) -> list[dict]:
    """Windows of neighbouring bands, each with enough rows to be worth a cell, and the cells
    that a window's rows are dealt to."""
    windows: list[dict] = []
    for b in sorted(bands, key=lambda b: (b["width"], b["home"], b["band"])):
        w = windows[-1] if windows else None
        if w is None or (w["width"], w["home"]) != (b["width"], b["home"]) or w["n"] >= WINDOW_ROWS:
            windows.append(w := {**b, "bands": []})
        else:
            w["n"] += b["n"]
            for side, pick in (("low", min), ("high", max), ("shortest", min), ("longest", max)):
                w[side] = pick(w[side], b[side])
        w["bands"].append(b["band"])
    first = 0
    for w in windows:
        w["first"], w["cells"] = first, -(-w["n"] // CELL_ROWS)
        first += w["cells"]
    return windows


def _overlapping(windows: list[dict], own: bool):
    """Anchors with ``cells``: those of their own window, or those of all others whose bounds
    overlap the scores from the lowest ``low`` to the highest ``high``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(name).to_numpy(zero_copy_only=False)
            width, home, band, norm = (column(n) for n in ("width", "home", "band", "norm"))
            seen, low, high = column("own_seen"), column("lowest").astype(float), column("highest").astype(float)
            angles, cells = batch.column("angles").to_pylist(), [[] for _ in range(batch.num_rows)]
            for w in windows:
                rows = np.flatnonzero(width == w["width"])
                at_home = (home[rows] == w["home"]) & np.isin(band[rows], w["bands"])
                if own:
                    rows = rows[at_home]
                else:
                    rows = rows[~(at_home & seen[rows])]
                    least, most = score_bounds(np.array([angles[r][w["home"]] for r in rows]), norm[rows], w)
                    rows = rows[(most >= low[rows]) & (least <= high[rows])]
                for r in rows:
                    cells[r].extend(range(w["first"], w["first"] + w["cells"]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    return run


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors, exact in double precision or else as 64-bit integers."""
    largest = np.sqrt((a * a).sum(axis=1)).max() * np.sqrt((b * b).sum(axis=1)).max()
    if largest < 2**52:
        return a @ b.T
    if largest >= 2**56:  # percentages of a score are taken in 64 bits too
        raise ValueError("vectors are too large for 64-bit scores")
    return a.astype(np.int64) @ b.astype(np.int64).T


def _score_cell(same_label: bool, keep: int):
    """The ``keep`` best rows of a cell for each request of its anchors."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if rows.num_rows and anchors.num_rows:
            rows, anchors = rows.sort_by("id").combine_chunks(), anchors.combine_chunks()  # the first of equals has the smallest id
            labels = pa.chunked_array([*rows.column("label").chunks, *anchors.column("label").chunks]).combine_chunks()
            labels = labels.dictionary_encode().indices.to_numpy()
            own_label, ids = labels[: rows.num_rows], rows.column("id").to_numpy()
            matrix = lambda t: t.column("vector").combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
            vectors, anchor_vectors, anchor_ids = matrix(rows), matrix(anchors), anchors.column("id").to_numpy()
            wishes = [list(zip(*w, strict=True)) for w in zip(*(anchors.column(c).to_pylist() for c in ("lows", "highs", "positives", "scores")), strict=True)]
            step = max(1, (1 << 20) // len(ids))
            for at in range(0, len(anchor_ids), step):
                some = slice(at, at + step)
                scores = exact_scores(anchor_vectors[some], vectors)
                allowed = (labels[rows.num_rows :][some, None] == own_label[None, :]) == same_label
                allowed &= anchor_ids[some, None] != ids[None, :]
                for k in range(max(map(len, wishes[some]))):
                    asking = np.array([i for i, w in enumerate(wishes[some]) if len(w) > k])
                    low, high, positive, score = (np.array(x, np.int64) for x in zip(*(wishes[at + i][k] for i in asking), strict=True))
                    here = scores[asking]
                    fits = allowed[asking] & (here >= low[:, None]) & (here <= high[:, None])
                    ranked, line = np.where(fits, here, ANY_LOW), np.arange(len(asking))
                    for _ in range(keep):
                        best = ranked.argmax(axis=1)
                        good = fits[line, best]
                        if not good.any():
                            break
                        found.append((anchor_ids[some][asking[good]], positive[good], score[good], ids[best[good]], here[line, best][good].astype(np.int64)))
                        fits[line, best], ranked[line, best] = False, ANY_LOW
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 5
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score", "id", "score"), columns, strict=True)))

    return run


def _best(candidates: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return candidates.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, folder: str, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
    scale: float = 256.0, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """For every anchor and each of its ``positives`` best rows of the same label, the
    ``negatives`` best rows of other labels whose score is between ``least`` and ``most``
    percent of the positive's: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Components are multiplied by ``scale`` and rounded
    down. Equal scores are ordered by key. Work is kept under ``folder``.

    The reference directions are a few rows (``REFERENCES``) drawn by the hash of their keys;
    they steer only which pairs can be skipped, never the result."""
    spark = rows.sparkSession
    ship_package(spark)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(key).isNotNull() & F.col(label).isNotNull() & F.forall(vector, finite)
    chosen = rows.filter(usable).select(
        F.col(key).alias("id"), F.struct(F.col(label).alias("label"), F.col(vector).alias("vector")).alias("row"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
    chosen = chosen.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor")
    drawn = chosen.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(REFERENCES).collect()
    references: dict[int, list] = {}
    for r in drawn:
        v = np.floor(scale * np.array(r["vector"], float))
        if v.any():
            references.setdefault(len(v), []).append(v / np.linalg.norm(v))
    kind = chosen.schema["label"].dataType.simpleString()
    chosen.mapInArrow(_measured(scale, {w: np.stack(r) for w, r in references.items()}), (
        f"id long, label {kind}, anchor boolean, vector array<double>, norm double, width int, home int, band int, angle double, angles array<double>"
    )).write.parquet(f"{folder}/measured")
    known = spark.read.parquet(f"{folder}/measured")

    place = ["width", "home", "band"]
    bands = known.groupBy(place).agg(
        F.count(F.lit(1)).alias("n"), F.min("angle").alias("low"), F.max("angle").alias("high"), F.min("norm").alias("shortest"), F.max("norm").alias("longest"))
    windows = join_bands([r.asDict() for r in bands.collect()])  # a row per reference and band
    of_band = [(w["width"], w["home"], band, w["first"], w["cells"]) for w in windows for band in w["bands"]]
    of_band = spark.createDataFrame(of_band, "width int, home int, band int, first long, cells long")
    anchors = known.filter("anchor").drop("anchor", "angle")
    groups = max(1, -(-anchors.count() // CELL_ANCHORS))
    cell = F.col("first") + F.pmod(F.xxhash64("id"), F.col("cells"))
    dealt = known.join(F.broadcast(of_band), place).select(
        "id", "label", "vector", cell.alias("cell"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def search(wishes: DataFrame, own: bool, same_label: bool, keep: int, name: str) -> DataFrame:
        """``wishes``: anchors with lists of score limits and of the positives they belong to."""
        ranged = wishes.withColumns({"lowest": F.array_min("lows"), "highest": F.array_max("highs")})
        schema = ranged.withColumn("cells", F.array(F.lit(0).cast("long"))).schema
        meeting = ranged.mapInArrow(_overlapping(windows, own), schema).select(
            "id", "label", "vector", "lows", "highs", "positives", "scores", F.explode("cells").alias("cell"),
            F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))
        scored = dealt.groupBy("cell", "group").cogroup(meeting.groupBy("cell", "group")).applyInArrow(_score_cell(same_label, keep), CANDIDATES)
        scored.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    one = lambda value: F.array(value.cast("long"))
    anything = {"highs": one(F.lit(ANY_HIGH)), "positives": one(F.lit(0)), "scores": one(F.lit(0))}
    near = search(anchors.withColumns({"lows": one(F.lit(ANY_LOW)), "own_seen": F.lit(False), **anything}), True, True, positives, "near")
    floors = _best(near, positives).groupBy("anchor_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n"))
    floors = floors.filter(F.col("n") == positives).select(F.col("anchor_id").alias("id"), "floor")
    floored = anchors.join(floors, "id", "left").withColumns({"lows": one(F.coalesce("floor", F.lit(ANY_LOW))), "own_seen": F.lit(True), **anything})
    far = search(floored.drop("floor"), False, True, positives, "far")

    best = _best(near.union(far), positives).groupBy("anchor_id").agg(F.collect_list(F.struct("id", "score")).alias("best"))
    limit = lambda percent, rounded: F.transform("best", lambda p: rounded(p["score"] * F.lit(percent), 100))
    down = lambda x, by: F.call_function("div", x - F.pmod(x, F.lit(by)), F.lit(by))
    up = lambda x, by: F.call_function("div", x + F.pmod(-x, F.lit(by)), F.lit(by))
    limited = anchors.join(best.withColumnRenamed("anchor_id", "id"), "id").select(
        *anchors.columns, limit(least, up).alias("lows"), limit(most, down).alias("highs"),
        F.col("best.id").alias("positives"), F.col("best.score").alias("scores"), F.lit(False).alias("own_seen"))
    found = _best(search(limited, False, False, negatives, "negatives"), negatives)
    return found.select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

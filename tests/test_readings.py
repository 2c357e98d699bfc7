"""Reading ingest against pandas rebuilds, approximate reports against their error
bounds, and the small cases of pivoting."""

import math

import numpy as np
import pandas as pd
import pytest

from fleetcast.functions.channels import CHANNELS, HISTORY_COLUMNS
from fleetcast.operators import readings as R
from fleetcast.plans import history_reports, ingest
from tests import brute_force as ref


def _value(text):
    if text is None:
        return None
    t = text.strip()
    return float(t) if ref.DECIMAL.fullmatch(t) else None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_score_readings_batch_matches_rebuild(spark, data_root, tables, scratch):
    base = f"{data_root}/{tables}"
    r = pd.read_parquet(f"{base}/tag_readings.parquet")
    r = r.astype({"filename": str, "TagName": object})
    keyed = r[r.TimeStamp.notna() & r.TagName.notna()].copy()
    keyed["bad"] = keyed.TagValue.map(lambda t: t is not None and t.strip() != "" and _value(t) is None)
    distinct = keyed.drop_duplicates(["filename", "TimeStamp", "TagName", "TagValue"])
    cells = distinct.groupby(["filename", "TimeStamp", "TagName"], dropna=False).size()
    conflict_files = set(cells[cells > 1].reset_index().filename)
    bad_files = set(keyed[keyed.bad].filename)
    ok = distinct[~distinct.filename.isin(conflict_files | bad_files) & distinct.TagName.isin(CHANNELS)]
    snaps = {}
    for row in ok.itertuples(index=False):
        snaps.setdefault((row.device_id, row.filename, row.TimeStamp), {})[row.TagName] = _value(row.TagValue)
    keys = {k for k in keyed[~keyed.filename.isin(conflict_files | bad_files)][["device_id", "filename", "TimeStamp"]]
            .itertuples(index=False, name=None)}
    model = pd.read_parquet(f"{base}/model_checkpoints.parquet").set_index("model_id").loc[102].to_dict()
    rows = []
    for k in keys:
        ts = ref.parse_time(k[2])
        if ts is None:
            continue
        vals = snaps.get(k, {})
        total = 0.0
        for c in CHANNELS:
            v = vals.get(c)
            total += 0.0 if v is None else v
        rows.append((k[0], k[1], ts, total))
    df = pd.DataFrame(rows, columns=["device_id", "filename", "ts", "total"]).sort_values(["device_id", "ts", "filename"])
    expected = {}
    for device, g in df.groupby("device_id"):
        totals = list(g.total)
        for i, (f, t) in enumerate(zip(g.filename, g.ts)):
            seq = i + 1
            fc = ref.rnn_outputs(model, totals[seq - 100 : seq])[-1] if seq >= 100 else None
            expected[(device, seq)] = (f, t, totals[i], fc)
    got = ingest.score_readings_batch(spark, base, target=scratch + "/out").collect()
    assert len(got) == len(expected)
    for g in got:
        f, t, total, fc = expected[(g.device_id, g.seq)]
        assert (g.filename, g.ts) == (f, t)
        assert g.total == pytest.approx(total, rel=1e-9, abs=1e-9)
        if fc is None:
            assert g.forecast is None and g.warming_up and not g.alert
        else:
            assert g.forecast == pytest.approx(fc, rel=1e-6) and g.alert == (fc < -200 or fc > 450)
    quarantined = spark.read.parquet(scratch + "/out/quarantine").collect()
    assert {q.filename for q in quarantined} == conflict_files | bad_files


def test_pivot_rules_on_small_cases(spark):
    # Made-up readings for the test: a repeat, an empty value, a cell with two texts in
    # one file and the same reading in two files.
    rows = [
        ("f1", 1, "2024-01-01T00:00:02", "a", "2"),
        ("f1", 1, "2024-01-01T00:00:01", "a", "1.5"),
        ("f1", 1, "2024-01-01T00:00:01", "a", "1.5"),
        ("f1", 1, "2024-01-01T00:00:01", "b", ""),
        ("f2", 1, "2024-01-01T00:00:01", "a", "1.0"),
        ("f2", 1, "2024-01-01T00:00:01", "a", "1.00"),
        ("f3", 1, "2024-01-01T00:00:05", "a", "3"),
        ("f4", 1, "2024-01-01T00:00:05", "a", "3"),
    ]
    df = spark.createDataFrame(rows, "filename string, device_id long, TimeStamp string, TagName string, TagValue string")
    snaps = R.build_snapshots(df, ["a", "b"]).orderBy("filename", "TimeStamp").collect()
    assert [(s.filename, s.TimeStamp[-2:], s.a, s.b) for s in snaps] == [
        ("f1", "01", 1.5, 0.0), ("f1", "02", 2.0, 0.0), ("f3", "05", 3.0, 0.0), ("f4", "05", 3.0, 0.0)]
    conflicts = R.pivot_conflicts(df).collect()
    assert [(c.filename, c.n_texts, c.texts) for c in conflicts] == [("f2", 2, ["1.0", "1.00"])]
    report = {q.filename: (q.n_repeats, q.n_missing, q.n_conflicts, q.rejected) for q in R.quality_report(df, ["a", "b"]).collect()}
    assert report["f1"] == (1, 1, 0, False) and report["f2"] == (0, 0, 1, True)


def test_a_partition_holds_a_bounded_number_of_readings(spark, monkeypatch):
    monkeypatch.setattr(R, "PARTITION_ROWS", 50)
    # Made-up readings for the test: two files of 250 snapshots with two tags.
    df = spark.range(1000).selectExpr(
        "CAST(id DIV 500 AS string) AS filename", "id DIV 500 AS device_id", "CAST(id DIV 2 AS string) AS TimeStamp",
        "CAST(id % 2 AS string) AS TagName", "CAST(id AS string) AS TagValue")
    for dealt in (R.by_snapshot(df), R.dedupe_readings(df), R.pivot_all_tags(df)):
        sizes = dealt.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
        assert len(sizes) > 10 and max(sizes) < 150


def test_pivot_all_tags_has_every_tag(spark, data_root):
    base = f"{data_root}/sf0.01"
    r = pd.read_parquet(f"{base}/tag_readings.parquet")
    wide = ingest.pivot_all_tags(spark, base)
    tags = set(r.TagName.dropna().astype(str))
    assert set(wide.columns) == {"device_id", "filename", "TimeStamp"} | tags
    keyed = r[r.TimeStamp.notna() & r.TagName.notna()]
    assert wide.count() == len(keyed[["device_id", "filename", "TimeStamp"]].astype(str).drop_duplicates())


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approximate_reports_within_bounds(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    r = pd.read_parquet(f"{base}/tag_readings.parquet")
    exact = r.groupby("device_id").TimeStamp.nunique()
    counts = r.groupby("device_id").size()
    for row in ingest.approx_distinct_snapshots(spark, base).collect():
        assert row.n_rows == counts[row.device_id]
        assert abs(row.approx_snapshots - exact[row.device_id]) <= 0.05 * exact[row.device_id]
    h = pd.read_parquet(f"{base}/history_snapshots.parquet")
    totals = h[HISTORY_COLUMNS].fillna(0.0).sum(axis=1)
    for row in history_reports.total_quantiles_approx(spark, base).collect():
        vals = np.sort(totals[h.device_id == row.device_id].to_numpy())
        n = len(vals)
        assert row.n == n
        for q, v in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            target = math.ceil(q * n)
            ranks = np.nonzero(np.isclose(vals, v, rtol=1e-12, atol=1e-9))[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_idle_gate_and_totals(spark):
    from pyspark.sql import functions as F

    from fleetcast.functions.columns import active, row_total

    df = spark.createDataFrame([(0.0,), (1.0,), (-1.0,), (None,), (float("nan"),)], "speed double")
    assert df.where(active(F.col("speed"))).count() == 4
    t = spark.createDataFrame([(1.5, None, float("nan"), 2.0)], "a double, b double, c double, d double")
    assert t.select(row_total(["a", "b", "c", "d"]).alias("t")).first().t == 3.5


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_rejected_files_agree_with_the_report(spark, data_root, tables):
    base = f"{data_root}/{tables}"
    raw = ingest.readings(spark, base)
    report = {r.filename: r for r in R.quality_report(raw).collect()}
    rejected = {r.filename: r.reason for r in R.rejected_files(raw).collect()}
    assert set(rejected) == {f for f, r in report.items() if r.rejected}
    for f, reason in rejected.items():
        assert reason == ("unreadable" if report[f].n_unreadable > 0 else "conflict")
    flagged = R.build_snapshots(raw, with_rejected=True).where("reason IS NOT NULL").select("filename", "reason").distinct()
    assert {(r.filename, r.reason) for r in flagged.collect()} == set(rejected.items())


def test_pivot_all_tags_values(spark, data_root):
    base = f"{data_root}/odd"
    r = pd.read_parquet(f"{base}/tag_readings.parquet")
    r = r[r.TimeStamp.notna() & r.TagName.notna()].astype({"TagName": str, "filename": str})
    r["value"] = r.TagValue.map(_value)
    expected = r.groupby(["device_id", "filename", "TimeStamp", "TagName"]).value.max()
    wide = ingest.pivot_all_tags(spark, base).toPandas()
    long = wide.melt(id_vars=["device_id", "filename", "TimeStamp"], var_name="TagName", value_name="value")
    got = long.set_index(["device_id", "filename", "TimeStamp", "TagName"]).value
    present = got.reindex(expected.index)
    both = expected.notna() | present.notna()
    assert np.allclose(present[both].astype(float), expected[both].astype(float), equal_nan=True)
    assert got.notna().sum() == expected.notna().sum()

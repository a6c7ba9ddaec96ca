"""Operators checked against brute force on small hand-made tables."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from patrolgrid.functions.special import digamma_value
from patrolgrid.operators import metrics, neighbours, sampling, selection
from patrolgrid.operators.cleaning import drop_duplicate_rows, median_fill_values
from patrolgrid.operators.encoding import CategoryEncoder, StandardScaler
from patrolgrid.operators.nearest import nearest_facility
from patrolgrid.operators.neighbours import nearest_neighbours
from patrolgrid.operators.quantiles import exact_median, kth_smallest
from patrolgrid.operators.versions import latest_per_key
from patrolgrid.session import shared_root
from patrolgrid.sources import storage


def test_nearest_tie_goes_to_lower_id(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0), (2, None, 1.0)], "id long, x double, y double")
    fac = spark.createDataFrame([("b", "B", 3.0, 4.0), ("a", "A", -3.0, 4.0)], "k string, n string, x double, y double")
    out = {r["id"]: r for r in nearest_facility(
        pts, fac, point_x="x", point_y="y", key="id", facility_x="x", facility_y="y", facility_id="k",
        facility_name="n").collect()}
    assert out[1]["distance"] == 5.0 and out[1]["nearest_id"] == "a"
    assert out[2]["distance"] is None and out[2]["nearest_id"] is None


def test_nearest_grid_strategy_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    p = rng.uniform(0, 1000, (400, 2))
    f = rng.uniform(0, 1000, (60, 2))
    pts = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(p)], "id long, x double, y double")
    fac = spark.createDataFrame([(f"{i:03d}", f"n{i}", float(x), float(y)) for i, (x, y) in enumerate(f)],
                                "k string, n string, x double, y double")
    got = {r["id"]: (r["distance"], r["nearest_id"]) for r in nearest_facility(
        pts, fac, point_x="x", point_y="y", key="id", facility_x="x", facility_y="y", facility_id="k",
        facility_name="n", inline_limit=10).collect()}
    for i, (x, y) in enumerate(p):
        d = np.sqrt(((f - [x, y]) ** 2).sum(axis=1))
        j = int(np.argmin(d))
        assert got[i][1] == f"{j:03d}" and abs(got[i][0] - d[j]) < 1e-9


def test_latest_per_key_keeps_newest(spark):
    df = spark.createDataFrame([(1, 1, "old"), (1, 3, "new"), (1, 3, "new"), (2, 5, "x")], "id long, v int, s string")
    got = sorted((r["id"], r["s"]) for r in latest_per_key(df, ["id"], "v").collect())
    assert got == [(1, "new"), (2, "x")]


def test_exact_median_even_and_odd(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "v double")
    assert exact_median(df, "v") == 2.5
    assert exact_median(df.where("v < 4"), "v") == 2.0


def test_kth_smallest_narrowing_path(spark):
    vals = np.random.default_rng(1).normal(size=3000)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    srt = np.sort(vals)
    for k in (0, 1499, 2999):
        assert kth_smallest(df, "v", k, bins=16, fetch_limit=100) == srt[k]


def test_median_fill_values_skip_absent_columns(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (4,)], "a int")
    assert median_fill_values(df, ["a", "missing"]) == {"a": 2.5}


def test_duplicate_rows_keep_smallest_key(spark):
    df = spark.createDataFrame([(5, "a", None), (3, "a", None), (4, "b", 1)], "id long, s string, n int")
    dedup, removed = drop_duplicate_rows(df, "id")
    assert sorted(r["id"] for r in dedup.collect()) == [3, 4]
    assert removed.first()[0] == 1


def test_split_quotas_largest_remainder():
    assert sampling.split_quotas({True: 49, False: 49}, 0.2) == {True: 10, False: 10}
    q = sampling.split_quotas({True: 7, False: 3}, 0.2)
    assert sum(q.values()) == 2 and q == {True: 1, False: 1}


@pytest.mark.parametrize("border_limit", [1_000_000, 50])
def test_exact_split_sizes_any_partitioning(spark, border_limit, monkeypatch):
    monkeypatch.setattr(sampling, "BORDER_LIMIT", border_limit)
    pdf = pd.DataFrame({"id": range(1000), "y": [i % 7 == 0 for i in range(1000)]})
    df = spark.createDataFrame(pdf)
    a = sampling.exact_split(df, "id", "y", 0.2, 42)
    b = sampling.exact_split(df.repartition(13), "id", "y", 0.2, 42)
    ta = {r["id"] for r in a.where("split = 'test'").collect()}
    tb = {r["id"] for r in b.where("split = 'test'").collect()}
    assert ta == tb and len(ta) == 200
    pos = pdf.loc[pdf.id.isin(ta), "y"].sum()
    assert pos == sampling.split_quotas({True: 143, False: 857}, 0.2)[True]
    assert a.count() == 1000


def test_split_and_stored_rows_stay_spread(spark, tmp_path, monkeypatch):
    rows = sampling.exact_split(spark.range(0, 80_000, 1, 8), "id", None, 0.2, 42)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 80_000 and max(sizes) <= 10_000
    monkeypatch.setattr(storage, "ROWS_PER_FILE", 100)
    path = storage.write_snapshot(spark.range(0, 1000, 1, 1), str(tmp_path), "rows", "2026-01-01")
    assert len(list(Path(path).glob("*.parquet"))) == 10 and spark.read.parquet(path).count() == 1000


def test_exact_split_rejects_single_row_class(spark):
    df = spark.createDataFrame([(1, True), (2, False), (3, False)], "id long, y boolean")
    with pytest.raises(ValueError):
        sampling.exact_split(df, "id", "y", 0.2, 42)


def test_select_by_quota_narrows_levels(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    sel = sampling.select_by_quota(df, "k", None, {None: 1234}, 7, {None: 5000}, border_limit=100)
    assert sel.where("_selected").count() == 1234 and sel.count() == 5000


def test_average_precision_and_auc_four_rows(spark):
    df = spark.createDataFrame([(1.0, False), (2.0, True), (3.0, False), (4.0, True)], "s double, y boolean")
    df = df.withColumn("g", F.lit(1))
    assert abs(metrics.average_precision(df, ["g"], "s", "y").first()["ap"] - 0.833333) < 1e-6
    assert abs(metrics.roc_auc(df, ["g"], "s", "y").first()["auc"] - 0.75) < 1e-12


def test_auc_ties_count_half(spark):
    df = spark.createDataFrame([(0.5, True), (0.5, False)], "s double, y boolean").withColumn("g", F.lit(1))
    assert metrics.roc_auc(df, ["g"], "s", "y").first()["auc"] == 0.5


def test_mcc_zero_denominator(spark):
    df = spark.createDataFrame([(True, True), (False, True)], "y boolean, p boolean").withColumn("g", F.lit(1))
    r = metrics.count_metrics(metrics.confusion_counts(df, ["g"], "y", "p")).first()
    assert r["mcc"] == 0.0 and r["accuracy"] == 0.5


def test_standard_scaler_population_sd_and_constant(spark):
    train = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (4.0, 5.0)], "a double, c double")
    sc = StandardScaler.fit(train, ["a", "c"])
    assert abs(sc.stats["a"][1] - 1.118034) < 1e-6 and sc.stats["c"][1] == 1.0
    out = sc.transform(train).collect()
    assert all(r["c_standardized"] == 0.0 for r in out)


def test_encoder_unseen_values(spark):
    train = spark.createDataFrame([("x", "Autumn", 1), ("y", "Winter", 2), ("x", "Winter", None)],
                                  "cat string, season string, day_of_week int")
    enc = CategoryEncoder.fit(train, log_column=None, cyclic_column="day_of_week", onehot_columns=["season"],
                              tag_columns=[], frequency_columns=["cat"])
    test = spark.createDataFrame([("z", "Spring", None)], "cat string, season string, day_of_week int")
    r = enc.transform(test).first()
    assert r["cat_freq"] == 0.0 and r["season_winter"] == 0.0
    assert enc.cyclic_fill == 1.0


def test_knn_exact_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.normal(size=(300, 4)), 1)  # rounding makes ties and repeated rows
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double, d double")
    got = {}
    for r in nearest_neighbours(df, "id", ["a", "b", "c", "d"], 5).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbour_id"], r["distance"]))
    for i in range(len(x)):
        d = np.sqrt(((x - x[i]) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(x)) if j != i)[:5]
        mine = sorted(got[i])
        assert [j for _, j, _ in mine] == [j for _, j in order]


def test_knn_approx_recall(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(400, 5))
    df = spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)], "id long, a double, b double, c double, d double, e double")
    feats = ["a", "b", "c", "d", "e"]
    exact = {(r["id"], r["neighbour_id"]) for r in nearest_neighbours(df, "id", feats, 5).collect()}
    approx = nearest_neighbours(df, "id", feats, 5, probes=8).collect()
    hits = len(exact & {(r["id"], r["neighbour_id"]) for r in approx})
    assert hits / len(exact) >= 0.9
    assert {r["id"] for r in approx} == set(range(400))


def _ksg_numpy(x, y, k=3):
    n = len(x)
    r, kk, ny = np.empty(n), np.empty(n), np.empty(n)
    for lab in np.unique(y):
        idx = np.where(y == lab)[0]
        kl = min(k, len(idx) - 1)
        d = np.sort(np.abs(x[idx][:, None] - x[idx][None, :]), axis=1)
        r[idx], kk[idx], ny[idx] = d[:, kl], kl, len(idx)
    srt = np.sort(x)
    m = np.searchsorted(srt, x + r, "left") - np.searchsorted(srt, x - r, "right")
    from patrolgrid.functions.special import digamma_value as dg
    v = dg(n) + np.mean([dg(a) for a in kk]) - np.mean([dg(a) for a in ny]) - np.mean([dg(a) for a in m])
    return max(0.0, v)


def test_mutual_information_matches_numpy_on_continuous(spark):
    rng = np.random.default_rng(2)
    y = rng.random(1500) < 0.4
    x1 = rng.normal(size=1500) + 1.2 * y
    x2 = rng.normal(size=1500)
    pdf = pd.DataFrame({"x1": x1, "x2": x2, "y": y})
    got = {r["feature"]: r["mi"] for r in selection.mutual_information(spark.createDataFrame(pdf), ["x1", "x2"], "y").collect()}
    assert abs(got["x1"] - _ksg_numpy(x1 / x1.std(), y)) < 0.005
    assert got["x2"] < 0.02


def test_binned_mi_constant_is_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0, True), (1.0, 1.0, False), (1.0, 0.0, True), (1.0, 1.0, False)],
                               "c double, f double, y boolean")
    got = {r["feature"]: r["mi"] for r in selection.binned_mutual_information(df, ["c", "f"], "y").collect()}
    assert got["c"] == 0.0 and abs(got["f"] - math.log(2)) < 1e-9


def test_correlation_constant_gives_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    got = {(r[0], r[1]): r[2] for r in selection.correlation_pairs(df, ["c", "b", "a"]).collect()}
    assert got[("a", "c")] is None and got[("b", "c")] is None and got[("a", "b")] > 0.99
    with_null = df.union(spark.createDataFrame([(None, 1.0, 5.0)], df.schema))
    got2 = {(r[0], r[1]): r[2] for r in selection.correlation_pairs(with_null, ["a", "b"]).collect()}
    assert abs(got2[("a", "b")] - got[("a", "b")]) < 1e-12


def test_mutual_information_stores_little_more_than_the_values(spark):
    folder = Path(shared_root(spark))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    names = ["a", "b", "c", "d"]
    df = spark.range(50_000).select(*[F.rand(i).alias(c) for i, c in enumerate(names)], (F.col("id") % 3 == 0).alias("y"))
    before = stored()
    assert selection.mutual_information(df, names, "y").count() == 4
    assert stored() - before < 30 * 50_000 * len(names)


def test_mutual_information_counts_neighbours_across_ranges(spark):
    """A rare label's neighbours lie many ranges away, with rows of the other label between them."""
    x = np.concatenate([np.random.default_rng(3).random(3000), [0.1, 0.45, 0.52, 0.9]])
    y = np.arange(len(x)) >= 3000
    x[y] += 2 * (x[y] > 0.8)
    df = spark.createDataFrame(pd.DataFrame({"x": x, "y": y}))
    got = selection.mutual_information(df, ["x"], "y", jitter=0.0, buckets=50).first()["mi"]
    total = 0.0
    for i in range(len(x)):
        same = np.sort(np.abs(x[y == y[i]] - x[i]))
        total += digamma_value(max(1, int((np.abs(x - x[i]) < same[3]).sum())))
    sizes = np.where(y, 4, 3000)
    expect = digamma_value(len(x)) + digamma_value(3) - np.mean([digamma_value(n) for n in sizes]) - total / len(x)
    assert abs(got - max(expect, 0)) < 1e-6


def test_mutual_information_independent_of_bucket_count(spark):
    rng = np.random.default_rng(4)
    y = rng.random(2000) < 0.3
    pdf = pd.DataFrame({"x": rng.normal(size=2000) + y, "t": (rng.random(2000) < 0.5).astype(float), "y": y})
    df = spark.createDataFrame(pdf)
    a = {r["feature"]: r["mi"] for r in selection.mutual_information(df, ["x", "t"], "y", buckets=2).collect()}
    b = {r["feature"]: r["mi"] for r in selection.mutual_information(df, ["x", "t"], "y", buckets=97).collect()}
    assert abs(a["x"] - b["x"]) < 1e-12 and abs(a["t"] - b["t"]) < 1e-12


def test_knn_fewer_rows_than_k(spark):
    df = spark.createDataFrame([(1, 0.0, 0.0), (2, 1.0, 0.0), (3, 0.0, 2.0)], "id long, a double, b double")
    got = {}
    for r in nearest_neighbours(df, "id", ["a", "b"], 5).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbour_id"]))
    assert sorted(got[1]) == [(1, 2), (2, 3)] and len(got[2]) == 2 and len(got[3]) == 2
    one = spark.createDataFrame([(1, 0.0, 0.0)], "id long, a double, b double")
    assert nearest_neighbours(one, "id", ["a", "b"], 5).count() == 0


def _neighbour_rows(spark, x):
    return spark.createDataFrame([(i, *map(float, r)) for i, r in enumerate(x)],
                                 "id long, " + ", ".join(f"f{i} double" for i in range(x.shape[1])))


def test_knn_with_outliers_and_a_crowded_group(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "GROUP_ROWS", 50)
    monkeypatch.setattr(neighbours, "VISITING_ROWS", 120)
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(400, 3)), rng.normal(size=(300, 3)) * 1e-3 + 5,  # a third in one dense place
                        np.full((200, 3), 7.0), rng.normal(size=(6, 3)) * 1e5])  # equal rows, and outliers
    got = {}
    for r in nearest_neighbours(_neighbour_rows(spark, x), "id", ["f0", "f1", "f2"], 5).collect():
        got.setdefault(r["id"], []).append((r["rank"], r["neighbour_id"], r["distance"]))
    for i, row in enumerate(x):
        distance = np.sqrt((row[0] - x[:, 0]) ** 2 + (row[1] - x[:, 1]) ** 2 + (row[2] - x[:, 2]) ** 2)
        best = [j for j in np.lexsort((np.arange(len(x)), distance)) if j != i][:5]
        assert sorted(got[i]) == [(n + 1, j, distance[j]) for n, j in enumerate(best)]


def test_knn_compares_a_falling_share_of_pairs(spark):
    shares = []
    for n in (500, 8000):
        x = np.random.default_rng(4).normal(size=(n, 4))
        rows = _neighbour_rows(spark, x).selectExpr("id AS site", "array(id) AS keys", "array(f0, f1, f2, f3) AS point")
        assigned, groups = neighbours.group_around_points(rows, n)
        visits = neighbours.visits_per_group(neighbours._bounded(assigned, groups, 5), groups)
        shares.append((visits * groups.rows).sum() / n ** 2)
    assert shares[1] < shares[0] / 2


def test_groups_to_visit_are_found_without_looking_at_every_group():
    rng = np.random.default_rng(5)
    centres = np.repeat(rng.normal(size=(300, 6)) * 50, 2, axis=0)
    groups = neighbours.Groups(centres)
    own = rng.integers(0, len(centres), 3000)
    points = centres[own] + rng.normal(size=(3000, 6))
    groups.rows = np.bincount(own, minlength=len(centres))
    for g in np.unique(own):
        groups.low[g], groups.high[g] = points[own == g].min(0), points[own == g].max(0)
    bound = rng.exponential(20, 3000)
    bound[:3] = 0, np.inf, 500
    gap = np.maximum(np.maximum(groups.low - points[:, None], points[:, None] - groups.high), 0)
    expected = np.argwhere(((gap ** 2).sum(2) <= bound[:, None] ** 2) & (groups.rows > 0))
    row, group = groups.within(points, bound, own, None)
    assert sorted(zip(row, group)) == [tuple(pair) for pair in expected]


def test_rows_of_a_group_share_the_search_for_groups(monkeypatch):
    """Only groups that some row of the own group can reach are compared with single rows."""
    groups = neighbours.Groups(np.arange(1000.0)[:, None] * [1, 1])
    groups.rows[:], groups.low, groups.high = 5, groups.centres, groups.centres + 0.1
    nonzero, compared = np.nonzero, []
    monkeypatch.setattr(np, "nonzero", lambda cells: compared.append(cells.size * (cells.ndim > 1)) or nonzero(cells))
    own = np.repeat(np.arange(1000), 5)
    row, group = groups.within(groups.centres[own], np.full(5000, 1.5), own, None)
    assert len(row) == 5 * (3 * 998 + 2 * 2) and sum(compared) < 10 * 5000


def test_nearest_groups_are_picked_without_sorting_all(monkeypatch):
    rng = np.random.default_rng(6)
    points, groups = rng.normal(size=(200, 3)), neighbours.Groups(rng.normal(size=(40, 3)))
    expected = np.argsort(((points[:, None] - groups.centres) ** 2).sum(2), axis=1)
    monkeypatch.delattr(np, "argsort")
    for probes in (8, 50):
        row, group = groups.within(points, np.ones(200), np.zeros(200, np.int64), probes)
        assert sorted(zip(row, group)) == sorted((i, g) for i in range(200) for g in expected[i, :probes])

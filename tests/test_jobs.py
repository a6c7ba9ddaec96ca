"""Jobs against their reference SQL (DuckDB over the same tables) and invariants
of the preparation run."""

import pytest
from pyspark.sql import functions as F

from patrolgrid.plans import enrichment, ingestion, monitoring, preparation, reports
from tests.helpers import assert_same

ORACLE_JOBS = [
    (enrichment.arrest_rate_by_station_season_daypart, enrichment.ARREST_RATE_BY_STATION_SEASON_DAYPART_SQL),
    (enrichment.enrich_with_nearest_station, enrichment.ENRICH_WITH_NEAREST_STATION_SQL),
    (enrichment.filter_outliers_self, enrichment.FILTER_OUTLIERS_SELF_SQL),
    (reports.raw_profile, reports.RAW_PROFILE_SQL),
    (reports.value_distribution, reports.VALUE_DISTRIBUTION_SQL),
    (reports.distinct_counts, reports.DISTINCT_COUNTS_SQL),
    (reports.date_coverage, reports.DATE_COVERAGE_SQL),
    (reports.daily_counts, reports.DAILY_COUNTS_SQL),
    (reports.top_categories, reports.TOP_CATEGORIES_SQL),
    (reports.beat_monthly_top, reports.BEAT_MONTHLY_TOP_SQL),
    (reports.monthly_arrest_trend, reports.MONTHLY_ARREST_TREND_SQL),
    (reports.late_arrival_report, reports.LATE_ARRIVAL_REPORT_SQL),
    (reports.revision_flip_report, reports.REVISION_FLIP_REPORT_SQL),
    (reports.duplicate_rows_report, reports.DUPLICATE_ROWS_REPORT_SQL),
    (reports.reports_trailing_year, reports.REPORTS_TRAILING_YEAR_SQL),
    (reports.reports_in_date_range, reports.REPORTS_IN_DATE_RANGE_SQL),
    (monitoring.current_outcomes, monitoring.CURRENT_OUTCOMES_SQL),
    (monitoring.confusion_matrix, monitoring.CONFUSION_MATRIX_SQL),
    (monitoring.classification_report, monitoring.CLASSIFICATION_REPORT_SQL),
    (monitoring.live_model_metrics, monitoring.LIVE_MODEL_METRICS_SQL),
    (monitoring.average_precision, monitoring.AVERAGE_PRECISION_SQL),
    (monitoring.roc_auc, monitoring.ROC_AUC_SQL),
    (monitoring.daily_prediction_volume, monitoring.DAILY_PREDICTION_VOLUME_SQL),
    (monitoring.champion_challenger_agreement, monitoring.CHAMPION_CHALLENGER_AGREEMENT_SQL),
    (monitoring.compare_stored_metrics, monitoring.COMPARE_STORED_METRICS_SQL),
    (monitoring.outcome_lag_report, monitoring.OUTCOME_LAG_REPORT_SQL),
    (monitoring.compare_on_holdout, monitoring.COMPARE_ON_HOLDOUT_SQL),
    (ingestion.land_monthly_batch, ingestion.LAND_MONTHLY_BATCH_SQL),
    (ingestion.rolling_year_merge, ingestion.ROLLING_YEAR_MERGE_SQL),
    (ingestion.upsert_report_revisions, ingestion.UPSERT_REPORT_REVISIONS_SQL),
    (ingestion.csv_export_round_trip, ingestion.CSV_EXPORT_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_JOBS, ids=[j.__name__ for j, _ in ORACLE_JOBS])
def test_job_matches_reference_sql(spark, small, duck, job, sql):
    assert_same(job(spark, small), duck.execute(sql).fetchdf())


def test_binned_auc_close_to_exact(spark, small):
    exact = {(r[0], r[1]): r["auc"] for r in monitoring.roc_auc(spark, small).collect()}
    for r in monitoring.roc_auc_binned(spark, small).collect():
        e = exact[(r[0], r[1])]
        assert (e is None and r["auc"] is None) or abs(r["auc"] - e) <= 0.005


def test_approx_distinct_within_ten_percent(spark, small, duck):
    exact = {r[0]: r[1:] for r in duck.execute(
        "SELECT date_trunc('month', try_cast(date AS TIMESTAMP))::DATE, count(*), count(DISTINCT id), "
        "count(DISTINCT case_number), count(DISTINCT block) FROM incident_reports "
        "WHERE try_cast(date AS TIMESTAMP) IS NOT NULL GROUP BY 1").fetchall()}
    for r in reports.approx_distinct_counts(spark, small).collect():
        e = exact[r["month"]]
        assert r["rows"] == e[0]
        for got, want in zip((r["ids"], r["case_numbers"], r["blocks"]), e[1:]):
            assert abs(got - want) <= 0.1 * want


def test_distance_quantiles_rank_error(spark, small):
    enriched = enrichment.enrich_with_nearest_station(spark, small).toPandas()
    for r in enrichment.approx_distance_quantiles(spark, small).collect():
        d = enriched.loc[enriched.nearest_police_station_district == r[0], "distance_crime_to_police_station"]
        assert r["rows"] == len(d)
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"]), (0.95, r["p95"])):
            assert (d < v).sum() <= (q + 0.01) * len(d) and (d <= v).sum() >= (q - 0.01) * len(d)


def test_utm_and_lonlat_nearest(spark, small):
    utm = {r["id"]: r for r in enrichment.project_to_utm(spark, small).collect()}
    near = enrichment.nearest_station_lonlat(spark, small).collect()
    assert len(near) == len(utm)
    for r in near:
        u = utm[r["id"]]
        assert (u["easting"] is None) == (r["distance_m"] is None)


@pytest.fixture(scope="module")
def run(spark, small):
    return preparation.PrepRun.over_source(spark, small)


def test_split_is_exact_and_stratified(spark, run):
    pair = run.split()
    done = run.completed()
    n = done.count()
    test_n = pair.where("split = 'test'").count()
    assert pair.count() == n and test_n == -(-n // 5)
    counts = {r["arrest"]: r["count"] for r in done.groupBy("arrest").count().collect()}
    quotas = preparation.sampling.split_quotas(counts, 0.2)
    got = {r["arrest"]: r["count"] for r in pair.where("split = 'test'").groupBy("arrest").count().collect()}
    assert got == quotas
    assert pair.select("id").distinct().count() == n


def test_outlier_bounds_come_from_train_only(spark, run):
    pair = run.split()
    st = pair.where("split = 'train'").agg(F.avg("distance_crime_to_police_station").alias("m"),
                                          F.stddev_samp("distance_crime_to_police_station").alias("s")).first()
    kept = run.outliers()
    lo, hi = st["m"] - 3 * st["s"], st["m"] + 3 * st["s"]
    assert kept.where((F.col("distance_crime_to_police_station") < lo) | (F.col("distance_crime_to_police_station") > hi)).count() == 0
    assert kept.count() == pair.where(F.col("distance_crime_to_police_station").between(lo, hi)).count()


def test_scaled_train_has_zero_mean_unit_sd(spark, run):
    train = run.scaled().where("split = 'train'")
    r = train.agg(F.avg("x_coordinate_standardized"), F.stddev_pop("x_coordinate_standardized")).first()
    assert abs(r[0]) < 1e-9 and abs(r[1] - 1) < 1e-9
    assert run.violations().count() == 0


def test_balance_follows_quotas(spark, run):
    train = run.scaled().where("split = 'train'")
    counts = {r["arrest"]: r["count"] for r in train.groupBy("arrest").count().collect()}
    big, small_n = max(counts.values()), min(counts.values())
    target = max(small_n, big // 2)
    bal = run.balanced()
    got = {r["arrest"]: r["count"] for r in bal.groupBy("arrest").count().collect()}
    assert min(got.values()) == target and max(got.values()) == min(big, int(target / 0.8))
    assert bal.where("is_synthetic AND id IS NOT NULL").count() == 0
    assert bal.where("NOT is_synthetic").select("id").distinct().count() == bal.where("NOT is_synthetic").count()


def test_balance_report_counts(spark, small):
    rep = {r["stage"]: r for r in preparation.balance_report(spark, small).collect()}
    assert abs(rep["after"]["ratio"] - 0.8) < 0.01 and rep["before"]["change_pct"] is None


def test_selection_and_ml_ready(spark, run):
    scores = run.mi_scores().collect()
    chosen = sorted((r["rank"], r["feature"]) for r in scores if r["selected"])
    assert all(r["mi"] > 0.05 for r in scores if r["selected"])
    assert all(r["mi"] >= 0 for r in scores)
    tr, te = run.ml_ready()
    assert tr.columns == [f for _, f in chosen] + ["arrest"] == te.columns


def test_rerun_leaves_snapshot_unchanged(spark, small, run):
    before = run.split().orderBy("id").collect()
    again = preparation.PrepRun.over_source(spark, small).split().orderBy("id").collect()
    assert before == again


def test_training_input_violations_name_columns(spark):
    df = spark.createDataFrame([(1, "train", True, None, "t"), (2, "test", None, 1.0, "u")],
                               "id long, split string, arrest boolean, f double, txt string")
    rows = {(r[0], r[1], r[2]) for r in preparation.training_input_violations_of(df, "arrest").collect()}
    assert ("non_numeric", "txt", None) in rows and ("nulls", "f", "train") in rows and ("nulls", "arrest", "test") in rows
    assert not [r for r in rows if r[0] == "missing_label"]


def test_feature_drift_matches_pandas(spark):
    import numpy as np
    import pandas as pd

    rng = np.random.default_rng(9)
    ref = pd.DataFrame({"a": rng.normal(size=500), "b": rng.uniform(size=500)})
    cur = pd.DataFrame({"a": rng.normal(0.5, 1.2, size=300), "b": rng.uniform(size=300), "m": rng.integers(0, 2, 300)})
    got = {(r["m"], r["feature"]): r["psi"] for r in monitoring.feature_drift(
        spark.createDataFrame(ref), spark.createDataFrame(cur), ["a", "b"], "m").collect()}
    for f in ("a", "b"):
        lo, hi = ref[f].min(), ref[f].max()

        def shares(x):
            b = np.clip(np.floor((x - lo) / (hi - lo) * 10), 0, 9).astype(int)
            return np.bincount(b, minlength=10) / len(x)

        pr = np.maximum(shares(ref[f].to_numpy()), 1e-6)
        for m in (0, 1):
            pc = np.maximum(shares(cur.loc[cur.m == m, f].to_numpy()), 1e-6)
            assert abs(got[(m, f)] - float(((pc - pr) * np.log(pc / pr)).sum())) < 1e-9


def test_random_split_exact_size(spark, small):
    out = preparation.random_split(spark, small)
    n = out.count()
    assert out.select("id").distinct().count() == n
    assert out.where("split = 'test'").count() == -(-n // 5)
    again = preparation.random_split(spark, small).where("split = 'test'").select("id").collect()
    assert sorted(again) == sorted(out.where("split = 'test'").select("id").collect())


def test_approx_split_within_bound_per_class(spark, small, run):
    import math

    done = run.completed()
    split = preparation.approx_stratified_split(spark, small)
    joined = split.join(done.select("id", "arrest"), "id")
    assert joined.count() == done.count() == split.count()
    for r in joined.groupBy("arrest").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")).collect():
        assert abs(r["t"] - 0.2 * r["n"]) <= 4 * math.sqrt(0.16 * r["n"])


def test_lonlat_nearest_ties_and_nulls(spark):
    # made-up stations: two at the same distance from the point, one without coordinates
    stations = spark.createDataFrame(
        [("7", "Seven", -87.01, 41.0), ("12", "Twelve", -86.99, 41.0), ("3", "Three", None, None)],
        "district string, district_name string, longitude double, latitude double")
    reports = spark.createDataFrame(
        [(1, "-87.0", "41.0"), (2, None, "41.0"), (3, "abc", "41.0")], "id long, longitude string, latitude string"
    ).withColumn("updated_on", F.lit("2025-01-01 00:00:00").cast("timestamp_ntz"))
    out = {r["id"]: r for r in enrichment.nearest_station_by_lonlat(reports, stations).collect()}
    assert out[1]["nearest_police_station_district"] == "12" and out[1]["distance_m"] > 0
    assert out[2]["distance_m"] is None and out[3]["nearest_police_station_district"] is None


def test_csv_export_replaces_only_its_own_folder(spark, tmp_path):
    from patrolgrid.sources.csvio import read_csv, write_csv
    from patrolgrid.sources.tables import STATIONS

    df = spark.createDataFrame([("1", "A", "x", "1", None, 1.0, 2.0, None, None)], STATIONS)
    target = str(tmp_path / "out")
    write_csv(df, target)
    write_csv(df.union(df), target)
    assert read_csv(spark, target, STATIONS).count() == 2
    foreign = tmp_path / "foreign"
    foreign.mkdir()
    (foreign / "keep.txt").write_text("not ours")
    with pytest.raises(FileExistsError):
        write_csv(df, str(foreign))
    assert (foreign / "keep.txt").exists()
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "missing"), STATIONS).count()

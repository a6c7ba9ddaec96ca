"""Version histories, snapshot merges and repairs, and runs that stop halfway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from patrolgrid.functions import utc_date
from patrolgrid.functions.parsing import utc_instant
from patrolgrid.operators.versions import known_on
from patrolgrid.plans import history, monthly, preparation
from patrolgrid.sources import tables
from patrolgrid.sources.landing import merge_into_latest
from patrolgrid.sources.storage import latest_state, list_children, path_exists
from tests.helpers import assert_same


@pytest.fixture(scope="module")
def reports(spark, small):
    return tables.incident_reports(spark, small)


def test_version_history_matches_sql(spark, small, duck, tmp_path):
    found = history.report_version_history(spark, small, str(tmp_path / "history"))
    assert_same(found, duck.execute(history.REPORT_VERSION_HISTORY_SQL).fetchdf())


def test_history_takes_batches_in_any_order(spark, reports, duck, tmp_path):
    root, early = str(tmp_path / "history"), F.col("pulled_at") < utc_instant("2025-07-02")
    history.merge_history(spark, reports.where(~early), root)
    whole = history.merge_history(spark, reports.where(early), root)
    assert_same(whole, duck.execute(history.REPORT_VERSION_HISTORY_SQL).fetchdf())
    history.merge_history(spark, reports.where(early), root)  # again
    assert len(list_children(spark, root)) == 2


def test_known_state_of_a_past_day(spark, reports, tmp_path):
    past = known_on(history.merge_history(spark, reports, str(tmp_path / "h")), F.lit(dt.date(2025, 6, 1)))
    newest = reports.where(utc_date("pulled_at") <= dt.date(2025, 6, 1)).groupBy("id").agg(F.max("updated_on"))
    assert sorted(past.select("id", "updated_on").collect()) == sorted(newest.collect())


def test_repair_of_the_rolling_snapshot(spark, small, duck, tmp_path):
    found = history.reconcile_rolling_snapshot(spark, small, root=str(tmp_path))
    assert_same(found, duck.execute(history.RECONCILE_ROLLING_SNAPSHOT_SQL).fetchdf())
    repaired = latest_state(spark, f"{tmp_path}/repaired/run_date=2026-01-01")
    assert history.reconcile_rolling_snapshot(spark, small, snapshot=repaired, root=str(tmp_path)).isEmpty()


def test_backtest_knows_only_the_past(spark, small, duck):
    found = history.backtest_monthly_retraining(spark, small, "2025-03-01", "2025-04-01", trees=3, depth=3).toPandas()
    for month, train in zip(found["month"], found["train_rows"]):
        expected = duck.execute(f"""
            SELECT count(*) FROM (SELECT * FROM incident_reports WHERE (pulled_at AT TIME ZONE 'UTC')::DATE <= DATE '{month}'
              QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1)
            WHERE try_cast(date AS TIMESTAMP) >= TIMESTAMP '{month}' - INTERVAL 365 DAY
              AND try_cast(date AS TIMESTAMP) < TIMESTAMP '{month}'
              AND try_cast(x_coordinate AS DOUBLE) IS NOT NULL AND try_cast(y_coordinate AS DOUBLE) IS NOT NULL
            """).fetchone()[0]
        assert train == expected and train > 0


def test_merge_of_changed_columns(spark, tmp_path):
    row = lambda i, day, **more: {"id": i, "date": f"{day}T10:00:00.000", **more}
    old = spark.createDataFrame([row(1, "2025-06-01", ward=3), row(2, "2024-06-01", ward=4)])
    new = spark.createDataFrame([row(3, "2025-12-05", beat=7)]).select("beat", "date", "id")
    root = str(tmp_path)
    spark.range(1).write.parquet(f"{root}/run_date=2025-10-01")  # has no date column: must not be read
    old.write.parquet(f"{root}/run_date=2025-12-01")
    old.write.parquet(f"{root}/run_date=2025-12-32")  # no date
    merged = merge_into_latest(spark, new, root, "2026-01-01").select("id", "ward", "beat", "run_date")
    day = dt.date(2026, 1, 1)
    assert sorted(merged.collect()) == [(1, 3, None, day), (3, None, 7, day)]
    merge_into_latest(spark, old, root, "2026-01-01")
    assert merge_into_latest(spark, old, root, "2026-01-01").count() == 2


def test_monthly_run_resumes_after_a_stop(spark, small, monkeypatch):
    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preparation, "undersample", stop)
        monthly.monthly_run(spark, small, "2025-02-01")
    monkeypatch.setattr(preparation, "enrich", stop)  # a finished stage is not done again
    run = monthly.monthly_run(spark, small, "2025-02-01")
    funnel = {r["stage"]: r for r in monthly.stage_funnel_of(run).collect()}
    landed = spark.read.parquet(f"{run.root}/landed/run_date=2025-02-01")
    assert 0 < landed.count() < funnel["raw"]["rows"] == run.raw.count()
    for stage in ("enriched", "split", "outliers", "encoded", "scaled"):
        assert funnel[stage]["rows"] == getattr(run, stage)().count()
    train, test = run.ml_ready()
    assert funnel["ml_ready"]["rows"] == train.count() + test.count()
    assert path_exists(spark, f"{run.root}/neighbours/run_date=2025-02-01/_SUCCESS")


def test_selection_report_lists_every_feature_once(spark, small):
    report = preparation.selection_report(spark, small).first()
    balanced = preparation.PrepRun.over_source(spark, small).balanced()
    assert sorted(report["selected_list"] + report["dropped_list"]) == sorted(preparation.feature_columns(balanced))
    assert report["selected_features"] + report["dropped_features"] == report["original_features"]
    assert report["dropped_list"] == sorted(report["dropped_list"]) and "beat_freq" in report["dropped_list"]

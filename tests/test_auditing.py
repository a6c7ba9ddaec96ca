"""Audits, calibration, removal of records and nearby activity against reference SQL and small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from patrolgrid.plans import activity, auditing
from patrolgrid.sources import tables
from tests.helpers import assert_same

JOBS = [
    (auditing.fairness_audit_by_district, auditing.FAIRNESS_AUDIT_BY_DISTRICT_SQL),
    (auditing.monthly_feature_importance_drift, auditing.MONTHLY_FEATURE_IMPORTANCE_DRIFT_SQL),
    (auditing.calibrate_served_probabilities, auditing.CALIBRATE_SERVED_PROBABILITIES_SQL),
    (auditing.expunge_withdrawn_records, auditing.EXPUNGE_WITHDRAWN_RECORDS_SQL),
    (activity.recent_nearby_activity, activity.RECENT_NEARBY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, small, duck, job, sql):
    assert_same(job(spark, small), duck.execute(sql).fetchdf())


def test_calibration_joins_steps_and_applies_them(spark):
    seen = [(0.1, False), (0.2, True), (0.3, False), (0.3, False), (0.6, True), (0.7, False), (0.8, True), (0.9, True)]
    scores = spark.createDataFrame([("m", 1, p, a) for p, a in seen], "model_name string, model_version int, probability double, actual boolean")
    steps = auditing.calibration_steps(scores)
    assert [tuple(r)[2:7] for r in steps.orderBy("step").collect()] == [
        (1, 0.1, 0.1, 1, 0), (2, 0.2, 0.3, 3, 1), (3, 0.6, 0.7, 2, 1), (4, 0.8, 0.9, 2, 2)]
    asked = spark.createDataFrame([("m", 1, 0.05), ("m", 1, 0.5), ("m", 1, 0.95), ("m", 1, None), ("m", 2, 0.5)],
                                  "model_name string, model_version int, probability double")
    found = {(r[1], r["probability"]): r["calibrated"] for r in auditing.with_calibration(asked, steps).collect()}
    assert found == {(1, 0.05): 0.0, (1, 0.5): 1 / 3, (1, 0.95): 1.0, (1, None): None, (2, 0.5): None}


def test_removal_goes_on_after_a_stop(spark, small, tmp_path, monkeypatch):
    base, read = str(tmp_path / "clean"), tables.read_table
    root = auditing.unfinished_removal(spark, base)
    listed = tables.incident_reports(spark, small).where("id % 100 = 7")

    def stops(spark, base, name):
        if name == "prediction_log":
            raise RuntimeError("stopped for the test")
        return read(spark, base, name)

    monkeypatch.setattr(tables, "read_table", stops)
    with pytest.raises(RuntimeError):
        auditing.expunge(spark, small, listed, root)
    monkeypatch.setattr(tables, "read_table", read)
    assert auditing.unfinished_removal(spark, base) == root
    removed = auditing.expunge(spark, small, listed.limit(0), root)  # the list of the stopped run counts
    assert sorted(removed.collect()) == sorted(auditing.expunge(spark, small, listed, str(tmp_path / "whole")).collect())
    assert auditing.unfinished_removal(spark, base) != root
    gone = {r["table_name"]: r["n"] for r in removed.groupBy("table_name").agg(F.sum("rows_removed").alias("n")).collect()}
    for name in auditing.ABOUT_INCIDENTS:
        assert read(spark, root, name).count() == read(spark, small, name).count() - gone.get(name, 0)
    assert auditing.expunge(spark, root, listed, str(tmp_path / "again")).count() == 0


def test_activity_limits(spark):
    day = dt.datetime(2025, 3, 20, 12)
    rows = [(1, 5.0, 5.0, day, "A"), (2, 1005.0, 5.0, day - dt.timedelta(days=14), "A"), (3, 5.0, 5.0, day, "B"),
            (4, 5.0, 5.0, day - dt.timedelta(days=14, microseconds=1), "A"), (5, 5.0, 1005.5, day - dt.timedelta(days=1), "A"),
            (6, -5.0, 5.0, day - dt.timedelta(microseconds=1), "B")]
    events = spark.createDataFrame(rows, "id long, x double, y double, at timestamp_ntz, type string")
    found = {r["id"]: tuple(r)[1:] for r in activity.recent_activity(events).collect()}
    assert found[1] == (2, 1, rows[5][3]) and found[3] == (2, 1, rows[5][3])
    assert found[4] == (0, 0, None) and found[2] == (1, 1, rows[3][3]) and len(found) == 6


def test_crowded_surroundings_are_counted_without_pairing_events(spark, capsys):
    rng = np.random.default_rng(7)
    x, y, minute, kind = rng.integers(0, 3000, 800), rng.integers(-1500, 1500, 800), rng.integers(0, 60_000, 800), rng.integers(0, 3, 800)
    events = spark.createDataFrame([(i, float(a), float(b), int(m), str(t)) for i, (a, b, m, t) in enumerate(
        zip(x, y, minute, kind))], "id long, x double, y double, m int, type string").select(
        "id", "x", "y", F.expr("timestamp_ntz'2025-03-01 00:00:00' + make_dt_interval(0, 0, m)").alias("at"), "type")
    counted = activity.recent_activity(events)
    counted.explain()
    assert "Join" not in capsys.readouterr().out
    before = (minute[:, None] > minute) & (minute[:, None] - minute <= 14 * 1440)
    near = before & ((x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= 1000 ** 2)
    same = near & (kind[:, None] == kind)
    got = {r["id"]: (r["nearby_reports"], r["nearby_same_type"], r["last_nearby_at"]) for r in counted.collect()}
    start = dt.datetime(2025, 3, 1)
    assert got == {i: (near[i].sum(), same[i].sum(), start + dt.timedelta(minutes=int(minute[near[i]].max())) if near[i].any()
                       else None) for i in range(800)}

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from patrolgrid.plans import reports
from patrolgrid.plans.preparation import PrepRun
from patrolgrid.session import shared_root
from patrolgrid.sources import csvio, keyed, landing, tables


def test_a_batch_that_arrives_late_is_merged(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = spark.createDataFrame([(1, 1, "a", 5), (2, 3, "c", 5), (1, 2, "b", 7)], "batch int, id int, x string, version int")
    merge = lambda df: keyed.merge_pending(spark, root, df, "batch", ["id"], "version")
    merge(rows.where("batch = 2"))
    merge(rows)
    version = merge(rows)
    assert version == 2
    assert sorted(map(tuple, keyed.read_current(spark, root).collect())) == [(1, "a", 5), (2, "b", 7), (3, "c", 5)]


def test_rows_that_join_a_merged_batch_are_merged(spark, tmp_path):
    root = str(tmp_path / "table")
    rows = [(1, 1, "a", 5), (1, 1, "b", 6), (1, 2, "c", 5), (None, 3, "d", 5), (None, 3, "e", 9)]
    for some in (rows[:1], rows[:4], rows, rows):
        batches = spark.createDataFrame(some, "batch int, id int, x string, version int")
        version = keyed.merge_pending(spark, root, batches, "batch", ["id"], "version")
    assert version == 3
    assert sorted(map(tuple, keyed.read_current(spark, root).collect())) == [(1, "b", 6), (2, "c", 5), (3, "e", 9)]


def test_csv_tells_empty_text_from_null(spark, tmp_path):
    rows = spark.createDataFrame([(1, "", None), (2, None, '""'), (3, " a,\n", "")], "id int, a string, b string")
    csvio.write_csv(rows, str(tmp_path / "out"))
    assert sorted(map(tuple, csvio.read_csv(spark, str(tmp_path / "out"), rows.schema).collect())) == [
        (1, "", None), (2, None, '""'), (3, " a,\n", "")]


def test_profile_of_no_reports(spark):
    row = reports.raw_profile_of(spark.createDataFrame([], tables.INCIDENT_REPORTS)).first()
    assert row["total_records"] == 0 and row["arrest_true_pct"] is None


def test_repeating_the_first_landing_keeps_the_year(spark, small, tmp_path):
    incidents = tables.incident_reports(spark, small).where(F.col("pulled_at").isNotNull())
    first = lambda: landing.land_month(spark, incidents, str(tmp_path / "landing"), dt.date(2025, 1, 1))[1].count()
    assert first() == first() > 0


def test_completed_rows_are_stored_once_as_a_stage(spark, small, tmp_path):
    run = PrepRun(spark, str(tmp_path), tables.incident_reports(spark, small), tables.stations(spark, small))
    run.enriched()
    checkpoints = lambda: set(Path(shared_root(spark)).rglob("rdd-*"))
    before = checkpoints()
    rows = run.completed().count()
    assert rows > 0 and checkpoints() == before
    assert run.completed().count() == rows

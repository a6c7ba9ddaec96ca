"""Ingestion jobs: monthly landing, the rolling-year merge, keyed upserts of
record revisions and CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.functions import utc_date
from patrolgrid.session import job_root
from patrolgrid.sources import tables
from patrolgrid.sources.csvio import read_csv, write_csv
from patrolgrid.sources.keyed import merge_pending, read_current
from patrolgrid.sources.landing import land_month, rolling_merge

REPORT_COLUMNS = [f.name for f in tables.INCIDENT_REPORTS.fields]


def land_monthly_batch(spark: SparkSession, source: str, end="2026-01-01", has_history: bool | None = True,
                       root: str | None = None) -> DataFrame:
    """Land one month before ``end`` (or the trailing 365 days on a first run) as a
    ``landing_month`` partition; an empty selection writes nothing (no_data)."""
    root = root or job_root(spark, "landing", source)
    status, landed = land_month(spark, tables.incident_reports(spark, source), f"{root}/landed", end, has_history)
    if status == "no_data":
        return spark.createDataFrame([], tables.INCIDENT_REPORTS.add("landing_month", "string"))
    return landed.select(*REPORT_COLUMNS, "landing_month")


LAND_MONTHLY_BATCH_SQL = """
SELECT *, '2025-12' AS landing_month FROM incident_reports
WHERE try_cast(date AS TIMESTAMP) >= TIMESTAMP '2025-12-01' AND try_cast(date AS TIMESTAMP) < TIMESTAMP '2026-01-01'
  AND pulled_at < TIMESTAMPTZ '2026-01-02 00:00:00+00'
"""


def rolling_year_merge(spark: SparkSession, source: str, first_run="2025-01-01", as_of="2026-01-01",
                       root: str | None = None) -> DataFrame:
    """The rolling 365-day snapshot after replaying the monthly runs up to ``as_of``."""
    root = root or job_root(spark, "rolling", source)
    snap = rolling_merge(spark, tables.incident_reports(spark, source), f"{root}/snapshots", first_run, as_of)
    return snap.select(*REPORT_COLUMNS, "run_date")


# DuckDB: the first run lands the trailing year pulled before its day ends; each
# later monthly run lands the rows pulled on its day with events in the month before
ROLLING_YEAR_MERGE_SQL = """
WITH t AS (SELECT *, try_cast(date AS TIMESTAMP) AS ev, (pulled_at AT TIME ZONE 'UTC')::DATE AS pd FROM incident_reports)
SELECT * EXCLUDE (ev, pd), DATE '2026-01-01' AS run_date FROM t
WHERE ev >= TIMESTAMP '2026-01-01' - INTERVAL 365 DAY AND (
  (pulled_at < TIMESTAMPTZ '2025-01-02 00:00:00+00' AND ev >= TIMESTAMP '2025-01-01' - INTERVAL 365 DAY
   AND ev < TIMESTAMP '2025-01-01')
  OR (day(pd) = 1 AND pd > DATE '2025-01-01' AND pd <= DATE '2026-01-01'
      AND ev >= pd - INTERVAL 1 MONTH AND ev < pd))
"""


def upsert_report_revisions(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Current table of reports keyed by id, merging the landing batches (one per
    ``pulled_at`` day) so that the newest ``updated_on`` wins."""
    root = root or job_root(spark, "revisions", source)
    reports = tables.incident_reports(spark, source)
    batch_id = F.date_format(utc_date("pulled_at"), "yyyyMMdd").cast("int")
    merge_pending(spark, f"{root}/current", reports.withColumn("_batch", batch_id), "_batch", ["id"], "updated_on")
    return read_current(spark, f"{root}/current").select(*REPORT_COLUMNS)


UPSERT_REPORT_REVISIONS_SQL = """
SELECT * FROM incident_reports QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1
"""


def csv_export_round_trip(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Export the reports as CSV (replacing the folder) and read them back typed."""
    root = root or job_root(spark, "csv", source)
    path = f"{root}/incident_reports_csv"
    write_csv(tables.incident_reports(spark, source), path)
    return read_csv(spark, path, tables.INCIDENT_REPORTS)


CSV_EXPORT_ROUND_TRIP_SQL = "SELECT * FROM incident_reports"

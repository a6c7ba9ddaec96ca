"""Landing of raw incident reports and the rolling 365-day snapshot.

Landed rows stay exactly as the portal gave them (text stays text, versions and
copies stay); only the selection uses parsed event times. A month's landing is a
``landing_month=YYYY-MM`` partition replaced on its own (dynamic partition
overwrite), so re-landing one month never touches the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.functions import parse_event_time
from patrolgrid.functions.parsing import to_day, utc_instant, wall_time
from patrolgrid.sources.storage import list_children, path_exists, write_snapshot


def month_before(day: dt.date) -> dt.date:
    return (day.replace(day=1) - dt.timedelta(days=1)).replace(day=1) if day.day == 1 else day.replace(day=1)


def landing_interval(end, has_history: bool, window_days: int = 365) -> tuple[dt.date, dt.date]:
    """[end - 1 month, end) with history, else [end - window, end)."""
    end = to_day(end)
    start = month_before(end) if has_history else end - dt.timedelta(days=window_days)
    return start, end


def select_landing(reports: DataFrame, start, end, pulled_before) -> DataFrame:
    """Rows with event time in [start, end) pulled before the given UTC instant."""
    event = parse_event_time("date")
    return reports.where(
        (event >= wall_time(start)) & (event < wall_time(end)) & (F.col("pulled_at") < utc_instant(pulled_before))
    )


def land_month(spark: SparkSession, reports: DataFrame, landing_root: str, end,
               has_history: bool | None = None, window_days: int = 365) -> tuple[str, DataFrame | None]:
    """Land the month before ``end`` (or the trailing window on a first run).

    ``has_history=None`` decides from whether an earlier month was landed, so repeating the
    first run lands the same window again.
    Returns ``("ok", landed rows)`` or ``("no_data", None)``, writing nothing then.
    """
    end = to_day(end)
    if has_history is None:
        own = f"landing_month={month_before(end).strftime('%Y-%m')}"
        has_history = any(n.startswith("landing_month=") and n < own for n in list_children(spark, landing_root))
    start, end = landing_interval(end, has_history, window_days)
    month = month_before(end).strftime("%Y-%m")
    rows = select_landing(reports, start, end, end + dt.timedelta(days=1)).withColumn(
        "landing_month", F.lit(month)
    )
    if rows.isEmpty():
        return "no_data", None
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("landing_month")
        .parquet(landing_root)
    )
    landed = spark.read.parquet(landing_root).where(F.col("landing_month") == month)
    return "ok", landed


def month_starts(first, last) -> list[dt.date]:
    out, d = [], to_day(first).replace(day=1)
    last = to_day(last)
    while d <= last:
        out.append(d)
        d = (d + dt.timedelta(days=32)).replace(day=1)
    return out


def pulled_on(day: dt.date) -> Column:
    """Whether a row was pulled on ``day`` (UTC), as bounds that reach the scan."""
    return (F.col("pulled_at") >= utc_instant(day)) & (F.col("pulled_at") < utc_instant(day + dt.timedelta(days=1)))


def complete_runs(spark: SparkSession, snapshot_root: str) -> list[dt.date]:
    """Run dates of the finished snapshots under a folder, oldest first."""
    found = []
    for name in list_children(spark, snapshot_root):
        try:
            day = dt.date.fromisoformat(name.removeprefix("run_date="))
        except ValueError:
            continue
        if name == f"run_date={day}" and path_exists(spark, f"{snapshot_root}/{name}/_SUCCESS"):
            found.append(day)
    return sorted(found)


def merge_into_latest(spark: SparkSession, batch: DataFrame, snapshot_root: str, run_date,
                      window_days: int = 365) -> DataFrame:
    """Append ``batch`` to the newest snapshot before ``run_date`` and keep the trailing window.

    Columns are matched by name. One that either side lacks is NULL in that side's rows, so a portal
    that adds, drops or reorders columns loses nothing. Only the newest snapshot is read, older ones
    are not. The result is the snapshot of ``run_date``; if that exists already, it is left unchanged.
    """
    run_date = to_day(run_date)
    path = f"{snapshot_root}/run_date={run_date}"
    if run_date not in (known := complete_runs(spark, snapshot_root)):
        earlier = [day for day in known if day < run_date]
        if earlier:
            newest = spark.read.parquet(f"{snapshot_root}/run_date={earlier[-1]}")
            batch = newest.unionByName(batch, allowMissingColumns=True)
        since = wall_time(run_date - dt.timedelta(days=window_days))
        batch.where(parse_event_time("date") >= since).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).withColumn("run_date", F.lit(run_date))


def rolling_merge(spark: SparkSession, reports: DataFrame, snapshot_root: str, first_run, as_of,
                  window_days: int = 365, landing_root: str | None = None) -> DataFrame:
    """Replay the monthly runs from ``first_run`` to ``as_of`` into the rolling table.

    The first run lands the trailing window; each later run lands the rows pulled
    on its own day with events in the month since the previous run (so a record
    pulled late for an earlier month is missed, as an incremental load misses it).
    With ``landing_root``, each run's rows are first written there, a folder per run, and merged from it.
    """
    event = parse_event_time("date")
    runs = month_starts(first_run, as_of)
    for before, day in zip([None, *runs], runs):
        if day in complete_runs(spark, snapshot_root):
            continue
        if before is None:
            landed = select_landing(reports, day - dt.timedelta(days=window_days), day, day + dt.timedelta(days=1))
        else:
            landed = reports.where(pulled_on(day) & (event >= wall_time(before)) & (event < wall_time(day)))
        if landing_root:
            landed = spark.read.parquet(write_snapshot(landed, landing_root, "landed", day))
        merge_into_latest(spark, landed, snapshot_root, day, window_days)
    return spark.read.parquet(f"{snapshot_root}/run_date={runs[-1]}").withColumn("run_date", F.lit(runs[-1]))

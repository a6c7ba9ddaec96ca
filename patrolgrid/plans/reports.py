"""Reports over the incident-report table: profiles, calendars, top lists,
revision and landing audits, and time-window selections.

"Current reports" are, per record id, the version with the greatest
``updated_on``. SQL constants beside each job state the same result for DuckDB
over the same tables (registered as views under their table names).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolgrid.functions import month_start, parse_event_time, parse_flag, utc_date
from patrolgrid.functions.parsing import to_day, wall_time
from patrolgrid.operators import profiling
from patrolgrid.operators.versions import current_reports
from patrolgrid.sources import tables

# DuckDB: current reports and event time, shared by the reference SQL below
CURRENT_REPORTS_SQL = (
    "(SELECT * FROM incident_reports "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1)"
)
EVENT_TIME_SQL = "try_cast(date AS TIMESTAMP)"


def _current(spark: SparkSession, source: str) -> DataFrame:
    return current_reports(tables.incident_reports(spark, source))


def _with_event_time(df: DataFrame) -> DataFrame:
    return df.withColumn("_event", parse_event_time("date"))


# --------------------------------------------------------------------------- profiles


def raw_profile_of(reports: DataFrame) -> DataFrame:
    """One-row profile of landed rows: size, label shares, distinct categories,
    date coverage and the number of columns holding a NULL. One pass."""
    cols = reports.columns
    flag = parse_flag("arrest")
    event = parse_event_time("date")
    agg = reports.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(flag).alias("_true"),
        F.count_distinct("district").alias("districts"),
        F.count_distinct("primary_type").alias("primary_types"),
        F.count_distinct("location_description").alias("location_descriptions"),
        F.min(event).alias("first_date"),
        F.max(event).alias("last_date"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)],
    )
    null_columns = sum(
        (F.when(F.col(f"_null_{i}") > 0, 1).otherwise(0) for i in range(len(cols))), F.lit(0)
    )
    true_pct = F.try_divide(F.lit(100.0) * F.col("_true"), F.col("total_records"))
    return agg.select(
        "total_records",
        F.lit(len(cols)).cast("int").alias("total_columns"),
        true_pct.alias("arrest_true_pct"),
        (F.lit(100.0) - true_pct).alias("arrest_false_pct"),
        "districts", "primary_types", "location_descriptions", "first_date", "last_date",
        F.timestamp_diff("DAY", F.col("first_date"), F.col("last_date")).cast("long").alias("coverage_days"),
        null_columns.cast("int").alias("null_columns"),
    )


def raw_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile of every landed row (versions and copies count)."""
    return raw_profile_of(tables.incident_reports(spark, source))


RAW_PROFILE_SQL = f"""
SELECT count(*)::BIGINT AS total_records, 22 AS total_columns,
  100.0 * count(*) FILTER (WHERE lower(arrest) = 'true') / count(*) AS arrest_true_pct,
  100.0 - 100.0 * count(*) FILTER (WHERE lower(arrest) = 'true') / count(*) AS arrest_false_pct,
  count(DISTINCT district)::BIGINT AS districts, count(DISTINCT primary_type)::BIGINT AS primary_types,
  count(DISTINCT location_description)::BIGINT AS location_descriptions,
  min({EVENT_TIME_SQL}) AS first_date, max({EVENT_TIME_SQL}) AS last_date,
  floor(epoch(max({EVENT_TIME_SQL}) - min({EVENT_TIME_SQL})) / 86400)::BIGINT AS coverage_days,
  ((count(*) > count(id))::INT + (count(*) > count(case_number))::INT + (count(*) > count(date))::INT
   + (count(*) > count(block))::INT + (count(*) > count(iucr))::INT + (count(*) > count(primary_type))::INT
   + (count(*) > count(description))::INT + (count(*) > count(location_description))::INT
   + (count(*) > count(arrest))::INT + (count(*) > count(domestic))::INT + (count(*) > count(beat))::INT
   + (count(*) > count(district))::INT + (count(*) > count(ward))::INT + (count(*) > count(community_area))::INT
   + (count(*) > count(fbi_code))::INT + (count(*) > count(x_coordinate))::INT
   + (count(*) > count(y_coordinate))::INT + (count(*) > count(year))::INT
   + (count(*) > count(updated_on))::INT + (count(*) > count(latitude))::INT
   + (count(*) > count(longitude))::INT + (count(*) > count(pulled_at))::INT) AS null_columns
FROM incident_reports
"""


def null_profile(spark: SparkSession, source: str) -> DataFrame:
    """NULL count and percent per column of the landed table, columns with NULLs only."""
    return profiling.null_profile(tables.incident_reports(spark, source))


def value_distribution(spark: SparkSession, source: str, column: str = "location_description") -> DataFrame:
    """Count, share and percent of each value of a category among current reports."""
    return profiling.value_distribution(_current(spark, source), column)


VALUE_DISTRIBUTION_SQL = f"""
SELECT location_description AS value, count(*)::BIGINT AS count,
  count(*) / sum(count(*)) OVER () AS share, 100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM {CURRENT_REPORTS_SQL} WHERE location_description IS NOT NULL GROUP BY 1
"""


def distinct_counts(spark: SparkSession, source: str) -> DataFrame:
    """Exact distinct districts, offense types and place types among current reports."""
    return profiling.distinct_counts(
        _current(spark, source),
        {
            "districts": "district",
            "primary_types": "primary_type",
            "location_descriptions": "location_description",
        },
    )


DISTINCT_COUNTS_SQL = f"""
SELECT count(DISTINCT district)::BIGINT AS districts, count(DISTINCT primary_type)::BIGINT AS primary_types,
  count(DISTINCT location_description)::BIGINT AS location_descriptions FROM {CURRENT_REPORTS_SQL}
"""


def date_coverage(spark: SparkSession, source: str) -> DataFrame:
    """First and last event time of current reports and the whole days between."""
    return profiling.date_coverage(_with_event_time(_current(spark, source)), "_event")


DATE_COVERAGE_SQL = f"""
SELECT min(t) AS first_date, max(t) AS last_date, floor(epoch(max(t) - min(t)) / 86400)::BIGINT AS coverage_days
FROM (SELECT {EVENT_TIME_SQL} AS t FROM {CURRENT_REPORTS_SQL})
"""


def daily_counts(spark: SparkSession, source: str) -> DataFrame:
    """Current reports per calendar day of the event."""
    return profiling.daily_counts(_with_event_time(_current(spark, source)), "_event")


DAILY_COUNTS_SQL = f"""
SELECT CAST(t AS DATE) AS day, count(*)::BIGINT AS reports
FROM (SELECT {EVENT_TIME_SQL} AS t FROM {CURRENT_REPORTS_SQL}) WHERE t IS NOT NULL GROUP BY 1
"""


def top_categories(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k most frequent districts and offense types among current reports."""
    cur = _current(spark, source).select("district", "primary_type")
    d = profiling.top_values(cur, "district", k).withColumn("category", F.lit("district"))
    t = profiling.top_values(cur, "primary_type", k).withColumn("category", F.lit("primary_type"))
    return d.unionByName(t).select("category", "rank", "value", "reports")


TOP_CATEGORIES_SQL = f"""
WITH cur AS {CURRENT_REPORTS_SQL},
d AS (SELECT 'district' AS category, row_number() OVER (ORDER BY count(*) DESC, district)::INT AS rank,
        CAST(district AS VARCHAR) AS value, count(*)::BIGINT AS reports
      FROM cur WHERE district IS NOT NULL GROUP BY district),
t AS (SELECT 'primary_type' AS category, row_number() OVER (ORDER BY count(*) DESC, primary_type)::INT AS rank,
        primary_type AS value, count(*)::BIGINT AS reports
      FROM cur WHERE primary_type IS NOT NULL GROUP BY primary_type)
SELECT * FROM d WHERE rank <= 10 UNION ALL SELECT * FROM t WHERE rank <= 10
"""


def beat_monthly_top(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k busiest beats of each month by current reports, with their share of the month."""
    cur = _with_event_time(_current(spark, source)).where(F.col("_event").isNotNull())
    per = cur.select(month_start("_event").alias("month"), "beat")
    top = profiling.top_values_per_group(per, ["month"], "beat", k)
    return top.select("month", "rank", "beat", "reports", "share")


BEAT_MONTHLY_TOP_SQL = f"""
WITH cur AS (SELECT date_trunc('month', {EVENT_TIME_SQL})::DATE AS month, beat FROM {CURRENT_REPORTS_SQL}
             WHERE {EVENT_TIME_SQL} IS NOT NULL),
g AS (SELECT month, beat, count(*) AS reports FROM cur GROUP BY ALL),
r AS (SELECT month, row_number() OVER (PARTITION BY month ORDER BY reports DESC, beat NULLS LAST)::INT AS rank,
        beat, reports::BIGINT AS reports, reports / sum(reports) OVER (PARTITION BY month) AS share FROM g)
SELECT * FROM r WHERE rank <= 10
"""


def monthly_arrest_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly reports, arrests and rate per offense type, with a trailing
    twelve-month rate over the same type (months without rows add nothing)."""
    cur = _with_event_time(_current(spark, source)).where(F.col("_event").isNotNull())
    g = cur.groupBy(month_start("_event").alias("month"), "primary_type").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(parse_flag("arrest")).alias("arrests"),
    )
    idx = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("primary_type").orderBy(idx).rangeBetween(-11, 0)
    return g.select(
        "month", "primary_type", "reports", "arrests",
        (F.col("arrests") / F.col("reports")).alias("arrest_rate"),
        (F.sum("arrests").over(w) / F.sum("reports").over(w)).alias("rolling_rate"),
    )


MONTHLY_ARREST_TREND_SQL = f"""
WITH g AS (SELECT date_trunc('month', {EVENT_TIME_SQL})::DATE AS month, primary_type, count(*)::BIGINT AS reports,
             count(*) FILTER (WHERE lower(arrest) = 'true')::BIGINT AS arrests
           FROM {CURRENT_REPORTS_SQL} WHERE {EVENT_TIME_SQL} IS NOT NULL GROUP BY ALL)
SELECT month, primary_type, reports, arrests, arrests / reports AS arrest_rate,
  sum(arrests) OVER w / sum(reports) OVER w AS rolling_rate
FROM g WINDOW w AS (PARTITION BY primary_type ORDER BY year(month) * 12 + month(month)
                    RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
"""


def approx_distinct_counts(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Per event month of all landed rows: exact rows and HyperLogLog++ estimates
    of distinct ids, case numbers and blocks (relative standard deviation ``rsd``)."""
    df = _with_event_time(tables.incident_reports(spark, source)).where(F.col("_event").isNotNull())
    return df.groupBy(month_start("_event").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("id", rsd).alias("ids"),
        F.approx_count_distinct("case_number", rsd).alias("case_numbers"),
        F.approx_count_distinct("block", rsd).alias("blocks"),
    )


# --------------------------------------------------------------------------- audits


def late_arrival_report(spark: SparkSession, source: str) -> DataFrame:
    """Per event month, record versions that landed after the month's own run
    (first day of the next month, by UTC date of ``pulled_at``)."""
    df = (
        _with_event_time(tables.incident_reports(spark, source))
        .where(F.col("_event").isNotNull())
        .dropDuplicates(["id", "updated_on"])
    )
    month = month_start("_event")
    run_day = F.add_months(month, 1)
    delay = F.datediff(utc_date("pulled_at"), run_day)
    return (
        df.select(month.alias("event_month"), delay.alias("_delay"))
        .groupBy("event_month")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("_delay") > 0).alias("late_versions"),
            F.max(F.when(F.col("_delay") > 0, F.col("_delay"))).cast("int").alias("max_delay_days"),
        )
        .select(
            "event_month", "versions", "late_versions",
            (F.col("late_versions") / F.col("versions")).alias("late_share"),
            "max_delay_days",
        )
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH v AS (SELECT DISTINCT id, updated_on, date_trunc('month', {EVENT_TIME_SQL})::DATE AS event_month,
             (pulled_at AT TIME ZONE 'UTC')::DATE AS pulled_day
           FROM incident_reports WHERE {EVENT_TIME_SQL} IS NOT NULL),
d AS (SELECT event_month, date_diff('day', (event_month + INTERVAL 1 MONTH)::DATE, pulled_day) AS delay FROM v)
SELECT event_month, count(*)::BIGINT AS versions, count(*) FILTER (WHERE delay > 0)::BIGINT AS late_versions,
  count(*) FILTER (WHERE delay > 0) / count(*) AS late_share,
  max(delay) FILTER (WHERE delay > 0)::INT AS max_delay_days
FROM d GROUP BY event_month
"""


def revision_flip_report(spark: SparkSession, source: str) -> DataFrame:
    """Records whose arrest flag differs between their first and current version.

    One aggregation keyed by id: the single distinct count is planned as a
    two-level aggregate with one shuffle on id.
    """
    df = tables.incident_reports(spark, source).select("id", "updated_on", parse_flag("arrest").alias("_flag"))
    g = df.groupBy("id").agg(
        F.count_distinct("updated_on").alias("versions"),
        F.min("updated_on").alias("first_updated_on"),
        F.max("updated_on").alias("last_updated_on"),
        F.min_by("_flag", "updated_on").alias("arrest_before"),
        F.max_by("_flag", "updated_on").alias("arrest_after"),
    )
    return g.where(
        (F.col("versions") >= 2) & (F.col("arrest_before") != F.col("arrest_after"))
    ).select(
        "id", "first_updated_on", "last_updated_on", "arrest_before", "arrest_after",
        F.col("versions").cast("int"),
    )


REVISION_FLIP_REPORT_SQL = """
WITH v AS (SELECT DISTINCT id, updated_on, coalesce(lower(arrest) = 'true', false) AS flag FROM incident_reports),
g AS (SELECT id, count(*)::INT AS versions, min(updated_on) AS first_updated_on, max(updated_on) AS last_updated_on,
        arg_min(flag, updated_on) AS arrest_before, arg_max(flag, updated_on) AS arrest_after FROM v GROUP BY id)
SELECT id, first_updated_on, last_updated_on, arrest_before, arrest_after, versions FROM g
WHERE versions >= 2 AND arrest_before <> arrest_after
"""


def duplicate_rows_report(spark: SparkSession, source: str) -> DataFrame:
    """Per landing run day: rows, exact-copy rows, record versions and distinct ids.

    Staged aggregations that shrink at each step (whole rows, then versions, then
    ids) instead of several distinct counts that would each replicate the rows.
    """
    df = tables.incident_reports(spark, source)
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "run_day", utc_date("pulled_at")
    )
    whole = whole.select("run_day", "id", "updated_on", "_n")
    by_rows = whole.groupBy("run_day").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    versions = whole.groupBy("run_day", "id", "updated_on").agg(F.lit(1).alias("_v"))
    by_ids = (
        versions.groupBy("run_day", "id")
        .agg(F.count(F.lit(1)).alias("_vn"))
        .groupBy("run_day")
        .agg(F.sum("_vn").alias("versions"), F.count(F.lit(1)).alias("ids"))
    )
    return by_rows.join(by_ids, "run_day").select(
        "run_day",
        F.col("rows").cast("long"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast("long").alias("duplicate_rows"),
        F.col("versions").cast("long"),
        "ids",
    )


DUPLICATE_ROWS_REPORT_SQL = """
WITH r AS (SELECT (pulled_at AT TIME ZONE 'UTC')::DATE AS run_day, * FROM incident_reports),
a AS (SELECT run_day, count(*)::BIGINT AS rows FROM r GROUP BY 1),
b AS (SELECT run_day, count(*)::BIGINT AS distinct_rows FROM (SELECT DISTINCT * FROM r) GROUP BY 1),
c AS (SELECT run_day, count(DISTINCT (id, updated_on))::BIGINT AS versions, count(DISTINCT id)::BIGINT AS ids
      FROM r GROUP BY 1)
SELECT a.run_day, rows, distinct_rows, rows - distinct_rows AS duplicate_rows, versions, ids
FROM a JOIN b USING (run_day) JOIN c USING (run_day)
"""


# --------------------------------------------------------------------------- selections


def select_trailing_year(reports: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Rows with ``as_of - days <= event <= as_of`` at midnight, both ends inclusive."""
    end = to_day(as_of)
    event = parse_event_time("date")
    return reports.where(event.between(wall_time(end - dt.timedelta(days=days)), wall_time(end)))


def select_date_range(reports: DataFrame, start, end) -> DataFrame:
    """Rows with ``start <= event < end``; bounds given with a time are cut to the day."""
    event = parse_event_time("date")
    return reports.where((event >= wall_time(to_day(start))) & (event < wall_time(to_day(end))))


def reports_trailing_year(spark: SparkSession, source: str, as_of="2026-01-01") -> DataFrame:
    """Records of the trailing 365 days up to midnight of ``as_of``, both ends inclusive."""
    return select_trailing_year(tables.incident_reports(spark, source), as_of)


REPORTS_TRAILING_YEAR_SQL = f"""
SELECT * FROM incident_reports
WHERE {EVENT_TIME_SQL} BETWEEN TIMESTAMP '2026-01-01' - INTERVAL 365 DAY AND TIMESTAMP '2026-01-01'
"""


def reports_in_date_range(spark: SparkSession, source: str, start="2025-03-01", end="2025-04-01") -> DataFrame:
    """Records whose event time lies in ``[start, end)`` with bounds cut to the day."""
    return select_date_range(tables.incident_reports(spark, source), start, end)


REPORTS_IN_DATE_RANGE_SQL = f"""
SELECT * FROM incident_reports
WHERE {EVENT_TIME_SQL} >= TIMESTAMP '2025-03-01' AND {EVENT_TIME_SQL} < TIMESTAMP '2025-04-01'
"""

"""Enrichment: current reports with the nearest police station, calendar
features and typed flags, and the reports built directly on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.functions import (
    coerce_double,
    day_part,
    parse_event_time,
    parse_flag,
    season,
    weekday_monday0,
)
from patrolgrid.functions.geo import with_utm
from patrolgrid.operators.nearest import nearest_facility
from patrolgrid.operators.versions import current_reports
from patrolgrid.sources import tables

ENRICHED_COLUMNS = [
    "id", "date", "iucr", "primary_type", "description", "location_description", "arrest",
    "domestic", "beat", "district", "ward", "community_area", "fbi_code", "x_coordinate",
    "y_coordinate", "distance_crime_to_police_station", "nearest_police_station_district",
    "nearest_police_station_district_name", "season", "day_of_week", "day_time",
]


def typed_reports(reports: DataFrame) -> DataFrame:
    """Portal text to types: event time, flags and planar coordinates."""
    return reports.select(
        "id",
        parse_event_time("date").alias("date"),
        "iucr", "primary_type", "description", "location_description",
        parse_flag("arrest").alias("arrest"),
        parse_flag("domestic").alias("domestic"),
        "beat", "district", "ward", "community_area", "fbi_code",
        coerce_double("x_coordinate").alias("x_coordinate"),
        coerce_double("y_coordinate").alias("y_coordinate"),
    )


def add_calendar(df: DataFrame, ts: str = "date") -> DataFrame:
    return df.withColumns(
        {"season": season(ts), "day_of_week": weekday_monday0(ts), "day_time": day_part(ts)}
    )


def enrich(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Located current reports with nearest station, distance and calendar features."""
    return enrich_rows(current_reports(reports), stations)


def enrich_rows(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """The same for reports as they are, with one row per id.

    Rows whose x or y is missing or unparsable are dropped; an empty input gives an
    empty result with the same schema.
    """
    typed = typed_reports(reports).where(
        F.col("x_coordinate").isNotNull() & F.col("y_coordinate").isNotNull()
    )
    joined = nearest_facility(
        typed,
        stations,
        point_x="x_coordinate",
        point_y="y_coordinate",
        key="id",
        facility_x="x_coordinate",
        facility_y="y_coordinate",
        facility_id="district",
        facility_name="district_name",
        distance_col="distance_crime_to_police_station",
        id_col="nearest_police_station_district",
        name_col="nearest_police_station_district_name",
    )
    return add_calendar(joined).select(*ENRICHED_COLUMNS)


def enriched_incidents(spark: SparkSession, source: str) -> DataFrame:
    """The enriched rows of a source folder, computed (not persisted)."""
    return enrich(tables.incident_reports(spark, source), tables.stations(spark, source))


def arrest_rate_by_station(enriched: DataFrame) -> DataFrame:
    """Incidents, arrests, arrest rate and distance by station, season and part of day."""
    return enriched.groupBy(
        "nearest_police_station_district", "season", "day_time"
    ).agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("arrest")).alias("arrests"),
        F.avg("distance_crime_to_police_station").alias("mean_distance"),
        F.max("distance_crime_to_police_station").alias("max_distance"),
    ).select(
        "nearest_police_station_district", "season", "day_time", "incidents", "arrests",
        (F.col("arrests") / F.col("incidents")).alias("arrest_rate"),
        "mean_distance", "max_distance",
    )


def distance_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per station: exact row count and approximate p25/p50/p75/p95 of distance.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy), so a station holding a third of all rows costs no more memory.
    """
    d = F.col("distance_crime_to_police_station")
    q = F.percentile_approx(d, [0.25, 0.5, 0.75, 0.95], accuracy)
    return (
        enriched.where(d.isNotNull())
        .groupBy("nearest_police_station_district")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select(
            "nearest_police_station_district", "rows",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p95"),
        )
    )


def project_reports_to_utm(reports: DataFrame, zone: int = 16) -> DataFrame:
    """Current reports' WGS84 longitude/latitude as UTM easting/northing in metres."""
    cur = current_reports(reports).select(
        "id",
        coerce_double("longitude").alias("_lon"),
        coerce_double("latitude").alias("_lat"),
    )
    return with_utm(cur, "_lon", "_lat", "easting", "northing", zone).select("id", "easting", "northing")


def nearest_station_by_lonlat(reports: DataFrame, stations: DataFrame, zone: int = 16) -> DataFrame:
    """Nearest station in metres after projecting both sides to UTM.

    Used when planar coordinates are unavailable; both sides go through the same
    projection so distances are in metres.
    """
    pts = project_reports_to_utm(reports, zone)
    st = with_utm(
        stations.select(
            "district", "district_name",
            F.nanvl(F.col("longitude"), F.lit(None).cast("double")).alias("_lon"),
            F.nanvl(F.col("latitude"), F.lit(None).cast("double")).alias("_lat"),
        ),
        "_lon", "_lat", "_e", "_n", zone,
    )
    return nearest_facility(
        pts,
        st,
        point_x="easting",
        point_y="northing",
        key="id",
        facility_x="_e",
        facility_y="_n",
        facility_id="district",
        facility_name="district_name",
        distance_col="distance_m",
        id_col="nearest_police_station_district",
        name_col="nearest_police_station_district_name",
    ).select("id", "nearest_police_station_district", "nearest_police_station_district_name", "distance_m")


def outliers_within(df: DataFrame, column: str, n_std: float = 3.0) -> DataFrame:
    """Rows whose ``column`` lies within mean +/- n sample deviations of the
    table's own values, bounds included; NULLs removed. One aggregation pass
    gives the bounds, applied as scalar subqueries (no driver round trip)."""
    stats = df.agg(F.avg(column).alias("m"), F.stddev_samp(column).alias("s"))
    lo = stats.select(F.col("m") - F.lit(n_std) * F.col("s")).scalar()
    hi = stats.select(F.col("m") + F.lit(n_std) * F.col("s")).scalar()
    return df.where(F.col(column).between(lo, hi))


# --------------------------------------------------------------------------- jobs

RUN_DATE = "2026-01-01"


def enrich_with_nearest_station(
    spark: SparkSession, source: str, run_date: str = RUN_DATE, root: str | None = None
) -> DataFrame:
    """Enrich current reports, write the enriched snapshot for the run date and
    record a raw profile of the input; returns the written snapshot."""
    from patrolgrid.plans.reports import raw_profile_of
    from patrolgrid.session import job_root
    from patrolgrid.sources.runlog import log_metrics
    from patrolgrid.sources.storage import read_snapshot, snapshot_done, write_snapshot

    root = root or job_root(spark, "enrich", source)
    if not snapshot_done(spark, root, "enriched", run_date):
        raw = tables.incident_reports(spark, source)
        log_metrics(raw_profile_of(raw), root, f"enrich_{run_date}", "raw")
        write_snapshot(enrich(raw, tables.stations(spark, source)), root, "enriched", run_date)
    return read_snapshot(spark, root, "enriched", run_date).select(*ENRICHED_COLUMNS)


def arrest_rate_by_station_season_daypart(spark: SparkSession, source: str) -> DataFrame:
    """Incidents, mean and max distance to the nearest station, and arrest share
    by station, season and part of day."""
    return arrest_rate_by_station(enriched_incidents(spark, source))


def approx_distance_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quartiles and 95th percentile of distance per nearest station."""
    return distance_quantiles(enriched_incidents(spark, source))


def filter_outliers_self(spark: SparkSession, source: str, n_std: float = 3.0) -> DataFrame:
    """Enriched incidents within three sample deviations of the mean distance."""
    enriched = enriched_incidents(spark, source)
    return outliers_within(enriched, "distance_crime_to_police_station", n_std).select(
        "id", "distance_crime_to_police_station"
    )


def project_to_utm(spark: SparkSession, source: str) -> DataFrame:
    """UTM zone 16N easting/northing of each current report."""
    return project_reports_to_utm(tables.incident_reports(spark, source))


def nearest_station_lonlat(spark: SparkSession, source: str) -> DataFrame:
    """Nearest station from longitude/latitude alone, in metres."""
    return nearest_station_by_lonlat(tables.incident_reports(spark, source), tables.stations(spark, source))


# DuckDB: the enriched rows, stated with a brute-force nearest station per incident
ENRICHED_SQL = """
WITH cur AS (SELECT * FROM incident_reports
             QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
t AS (SELECT id, try_cast(date AS TIMESTAMP) AS date, iucr, primary_type, description, location_description,
        coalesce(lower(arrest) = 'true', false) AS arrest, coalesce(lower(domestic) = 'true', false) AS domestic,
        beat, district, ward, community_area, fbi_code,
        CASE WHEN isnan(try_cast(x_coordinate AS DOUBLE)) THEN NULL ELSE try_cast(x_coordinate AS DOUBLE) END AS x_coordinate,
        CASE WHEN isnan(try_cast(y_coordinate AS DOUBLE)) THEN NULL ELSE try_cast(y_coordinate AS DOUBLE) END AS y_coordinate
      FROM cur),
s AS (SELECT district AS sd, district_name AS sn, x_coordinate AS sx, y_coordinate AS sy FROM stations
      WHERE sx IS NOT NULL AND sy IS NOT NULL AND NOT isnan(sx) AND NOT isnan(sy)),
n AS (SELECT t.id, sqrt((t.x_coordinate - sx) ^ 2 + (t.y_coordinate - sy) ^ 2) AS d, sd, sn
      FROM t JOIN s ON true WHERE t.x_coordinate IS NOT NULL AND t.y_coordinate IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY d, sd) = 1)
SELECT t.*, n.d AS distance_crime_to_police_station, n.sd AS nearest_police_station_district,
  n.sn AS nearest_police_station_district_name,
  CASE WHEN month(date) IN (12, 1, 2) THEN 'Winter' WHEN month(date) IN (3, 4, 5) THEN 'Spring'
       WHEN month(date) IN (6, 7, 8) THEN 'Summer' WHEN date IS NOT NULL THEN 'Autumn' END AS season,
  (isodow(date) - 1)::INT AS day_of_week,
  CASE WHEN hour(date) < 6 THEN 'Early Morning' WHEN hour(date) < 12 THEN 'Morning'
       WHEN hour(date) < 18 THEN 'Afternoon' WHEN date IS NOT NULL THEN 'Night' END AS day_time
FROM t JOIN n USING (id)
"""

ENRICH_WITH_NEAREST_STATION_SQL = ENRICHED_SQL

ARREST_RATE_BY_STATION_SEASON_DAYPART_SQL = f"""
SELECT nearest_police_station_district, season, day_time, count(*)::BIGINT AS incidents,
  count(*) FILTER (WHERE arrest)::BIGINT AS arrests, count(*) FILTER (WHERE arrest) / count(*) AS arrest_rate,
  avg(distance_crime_to_police_station) AS mean_distance, max(distance_crime_to_police_station) AS max_distance
FROM ({ENRICHED_SQL}) GROUP BY ALL
"""

FILTER_OUTLIERS_SELF_SQL = f"""
WITH e AS ({ENRICHED_SQL}),
b AS (SELECT avg(distance_crime_to_police_station) AS m, stddev_samp(distance_crime_to_police_station) AS s FROM e)
SELECT id, distance_crime_to_police_station FROM e, b
WHERE distance_crime_to_police_station BETWEEN m - 3 * s AND m + 3 * s
"""

"""Declared schemas of the input tables and typed readers.

Sources are read with a declared ``StructType`` (never inferred), so a column
that changes type upstream fails at the scan instead of silently mid-job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

INCIDENT_REPORTS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.StringType()),
        T.StructField("domestic", T.StringType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("x_coordinate", T.StringType()),
        T.StructField("y_coordinate", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("updated_on", T.TimestampNTZType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("pulled_at", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("district", T.StringType()),
        T.StructField("district_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("zip", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("incident_id", T.LongType()),
        T.StructField("model_alias", T.StringType()),
        T.StructField("iucr_freq", T.DoubleType()),
        T.StructField("primary_type_freq", T.DoubleType()),
        T.StructField("location_description_freq", T.DoubleType()),
        T.StructField("day_of_week_sin", T.DoubleType()),
        T.StructField("x_coordinate_standardized", T.DoubleType()),
        T.StructField("y_coordinate_standardized", T.DoubleType()),
        T.StructField("distance_crime_to_police_station_standardized", T.DoubleType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("log_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("model_alias", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("prediction", T.BooleanType()),
        T.StructField("probability", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

ARREST_OUTCOMES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("resolved_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

MODEL_VERSIONS = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("aliases", T.ArrayType(T.StringType())),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("description", T.StringType()),
    ]
)

RUN_METRICS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("metric", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

RUN_IMPORTANCES = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("feature", T.StringType()),
        T.StructField("importance", T.DoubleType()),
        T.StructField("step", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "incident_reports": INCIDENT_REPORTS,
    "stations": STATIONS,
    "scoring_requests": SCORING_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "arrest_outcomes": ARREST_OUTCOMES,
    "model_versions": MODEL_VERSIONS,
    "run_metrics": RUN_METRICS,
    "run_importances": RUN_IMPORTANCES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def incident_reports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "incident_reports")


def stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stations")


def scoring_requests(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "scoring_requests")


def prediction_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "prediction_log")


def arrest_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "arrest_outcomes")


def model_versions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_versions")


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_metrics")


def run_importances(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "run_importances")

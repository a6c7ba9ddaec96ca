"""Run metrics as an append-only long table ``(run_name, stage, metric, value, logged_at)``.

Every stage records its numbers here instead of an external tracking service;
the table is plain Parquet under the job folder, so reports are Spark queries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def metrics_long(report: DataFrame, run_name: str, stage: str) -> DataFrame:
    """Unpivot a one-row report of numeric columns into metric rows."""
    numeric = [
        f.name
        for f in report.schema.fields
        if f.dataType.typeName() in ("integer", "long", "double", "float", "short", "decimal", "boolean")
    ]
    if not numeric:
        return report.sparkSession.createDataFrame(
            [], "run_name string, stage string, metric string, value double, logged_at timestamp"
        )
    cast = report.select(*[F.col(c).cast("double").alias(c) for c in numeric])
    return cast.unpivot([], numeric, "metric", "value").select(
        F.lit(run_name).alias("run_name"),
        F.lit(stage).alias("stage"),
        "metric",
        "value",
        F.current_timestamp().alias("logged_at"),
    )


def log_metrics(report: DataFrame, root: str, run_name: str, stage: str) -> None:
    """Append a one-row report's numeric columns to the run-metrics table."""
    metrics_long(report, run_name, stage).write.mode("append").parquet(f"{root}/run_metrics")

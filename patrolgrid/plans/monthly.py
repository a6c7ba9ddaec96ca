"""The whole monthly preparation run and its stage funnel.

land -> rolling merge -> enrich -> split -> outliers -> encode -> scale ->
balance -> select. Every stage is a snapshot for the run date, so rerunning after
a stop resumes at the first unfinished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolgrid.plans.ingestion import REPORT_COLUMNS
from patrolgrid.plans.preparation import PrepRun, feature_columns
from patrolgrid.session import job_root
from patrolgrid.sources import tables
from patrolgrid.sources.landing import rolling_merge
from patrolgrid.sources.runlog import log_metrics

AS_OF = "2026-01-01"
FIRST_RUN = "2025-01-01"


def monthly_run(spark: SparkSession, source: str, as_of: str = AS_OF, first_run: str = FIRST_RUN) -> PrepRun:
    """Land the month, fold it into the rolling year, and prepare the ML-ready pair."""
    root = job_root(spark, "monthly", source)
    reports = tables.incident_reports(spark, source)
    merged = rolling_merge(spark, reports, f"{root}/snapshots", first_run, as_of, landing_root=root)
    merged = merged.select(*REPORT_COLUMNS)
    run = PrepRun(spark, root, merged, tables.stations(spark, source), as_of)
    run.ml_ready()
    return run


def monthly_ml_ready_run(spark: SparkSession, source: str) -> DataFrame:
    """Run (or resume) the monthly preparation; returns the ML-ready pair tagged by side."""
    run = monthly_run(spark, source)
    tr, te = run.ml_ready()
    stage_funnel_of(run).write.mode("overwrite").parquet(f"{run.root}/funnel/run_date={run.run_date}")
    return tr.withColumn("split", F.lit("train")).unionByName(te.withColumn("split", F.lit("test")))


def stage_funnel_of(run: PrepRun) -> DataFrame:
    """Rows and features per stage, with stage-to-stage and overall retention."""
    run.ml_ready()
    raw = run.raw.agg(F.count("*")).first()[0]  # from the footers of the snapshot's files
    counts = {stage: run.counts(stage) for stage in (
        "enriched", "split", "outliers", "encoded", "scaled", "balanced", "ml_ready_train", "ml_ready_test")}
    stages = [("raw", raw, len(feature_columns(run.raw)))]
    stages += [(stage, *counts[stage][::2]) for stage in ("enriched", "split", "outliers", "encoded", "scaled")]
    stages += [("balanced", counts["balanced"][0] + counts["scaled"][1], counts["balanced"][2]),
               ("ml_ready", counts["ml_ready_train"][0] + counts["ml_ready_test"][0], counts["ml_ready_train"][2])]
    counts = run.spark.createDataFrame([(i, *row) for i, row in enumerate(stages, start=1)],
                                       "position int, stage string, rows long, features int")
    w = Window.orderBy("position")
    raw_rows = F.first("rows").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    prev = F.lag("rows").over(w)
    out = counts.select(
        "position", "stage", "rows", "features",
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when(prev == 0, F.lit(0.0)).otherwise(F.col("rows") / prev).alias("retention_prev"),
        F.when(raw_rows == 0, F.lit(0.0)).otherwise(F.col("rows") / raw_rows).alias("retention_overall"),
    )
    log_metrics(
        out.groupBy().pivot("stage").agg(F.first("rows")), run.root, run.run_name, "funnel"
    )
    return out


def stage_funnel(spark: SparkSession, source: str) -> DataFrame:
    """The funnel of the monthly run for the run date (running it if needed)."""
    return stage_funnel_of(monthly_run(spark, source))

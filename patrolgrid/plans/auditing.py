"""Accountability of deployed models: errors by district, what their probabilities mean, how their
reasons change, and the removal of withdrawn records from everything about them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolgrid.functions import month_start
from patrolgrid.plans.monitoring import (EVALUATED_SQL, GROUP, current_outcomes_of, evaluated_predictions,
                                         metric_current_values)
from patrolgrid.session import job_root
from patrolgrid.sources import tables
from patrolgrid.sources.storage import latest_state, list_children, path_exists, write_state

MODEL = ["model_name", "model_version"]


def fairness_audit_by_district(spark: SparkSession, source: str) -> DataFrame:
    """False alarm and miss rates of each deployed model version per police district, and how far they
    lie from the version's own rates over all districts. Predictions without a district don't count."""
    requests = tables.scoring_requests(spark, source).where("incident_id IS NOT NULL").select("request_id", "incident_id").distinct()
    districts = (tables.incident_reports(spark, source).groupBy(F.col("id").alias("incident_id"))
                 .agg(F.max_by("district", "updated_on").alias("district")).where("district IS NOT NULL"))
    judged = evaluated_predictions(tables.prediction_log(spark, source), tables.arrest_outcomes(spark, source))
    rows = judged.select("request_id", *GROUP, "prediction", "actual").join(requests, "request_id").join(districts, "incident_id")
    counts = rows.groupBy(*GROUP, "district").agg(
        F.count("*").alias("rows"), F.count_if("actual").alias("arrests"),
        F.count_if(~F.col("actual") & F.col("prediction")).alias("alarms"),
        F.count_if(F.col("actual") & ~F.col("prediction")).alias("misses"))
    counts = counts.withColumn("others", F.col("rows") - F.col("arrests"))
    every = Window.partitionBy(*GROUP)

    def rate(part: str, whole: str) -> tuple:
        own = F.try_divide(part, whole)
        return own, own - F.try_divide(F.sum(part).over(every), F.sum(whole).over(every))

    (alarm, alarm_gap), (miss, miss_gap) = rate("alarms", "others"), rate("misses", "arrests")
    return counts.select(*GROUP, "district", "rows", alarm.alias("false_positive_rate"), miss.alias("false_negative_rate"),
                         alarm_gap.alias("false_positive_gap"), miss_gap.alias("false_negative_gap"))


FAIRNESS_AUDIT_BY_DISTRICT_SQL = f"""
WITH e AS (
  SELECT l.model_alias, l.model_version, d.district, l.prediction::INT AS p, l.actual::INT AS a
  FROM {EVALUATED_SQL} l
  JOIN (SELECT DISTINCT request_id, incident_id FROM scoring_requests) r USING (request_id)
  JOIN (SELECT DISTINCT ON (id) id, district FROM incident_reports ORDER BY id, updated_on DESC) d ON d.id = r.incident_id
  WHERE d.district IS NOT NULL),
whole AS (SELECT model_alias, model_version, avg(p) FILTER (a = 0) AS fp, avg(1 - p) FILTER (a = 1) AS fn FROM e GROUP BY ALL)
SELECT model_alias, model_version, district, count(*) AS rows,
  avg(p) FILTER (a = 0) AS false_positive_rate, avg(1 - p) FILTER (a = 1) AS false_negative_rate,
  avg(p) FILTER (a = 0) - any_value(fp) AS false_positive_gap, avg(1 - p) FILTER (a = 1) - any_value(fn) AS false_negative_gap
FROM e JOIN whole USING (model_alias, model_version) GROUP BY ALL
"""


def monthly_feature_importance_drift(spark: SparkSession, source: str, model_name: str = "arrest_model") -> DataFrame:
    """Feature importances of each version of a registered model beside those of the version before.

    Versions whose training run logged no importances are passed over. A feature that only one of two
    versions uses has importance 0 in the other. The first version has nothing to be compared with.
    """
    logged = tables.run_importances(spark, source).groupBy("run_id", "feature").agg(F.max_by("importance", "step").alias("importance"))
    versions = (tables.model_versions(spark, source).where(F.col("model_name") == model_name).dropDuplicates(["version"])
                .join(logged.select("run_id").distinct(), "run_id")
                .withColumn("previous_run", F.lag("run_id").over(Window.partitionBy("model_name").orderBy("version"))))
    none = F.lit(None).cast("double")
    now = versions.join(logged, "run_id").select("version", "feature", "importance", none.alias("before"))
    before = (versions.select("version", F.col("previous_run").alias("run_id")).join(logged, "run_id")
              .select("version", "feature", none.alias("importance"), F.col("importance").alias("before")))
    both = now.union(before).groupBy("version", "feature").agg(
        F.coalesce(F.max("importance"), F.lit(0.0)).alias("importance"), F.max("before").alias("before"))
    mcc = metric_current_values(tables.run_metrics(spark, source)).where("metric = 'test_mcc'").select("run_id", F.col("value").alias("test_mcc"))
    previous = F.when(F.col("previous_run").isNotNull(), F.coalesce("before", F.lit(0.0)))
    rank = F.row_number().over(Window.partitionBy("version").orderBy(F.desc("importance"), "feature"))
    return both.join(versions, "version").join(mcc, "run_id", "left").select(
        month_start("created_at").alias("month"), "version", "feature", "importance", previous.alias("previous_importance"),
        (F.col("importance") - previous).alias("change"), rank.alias("rank"), "test_mcc",
        F.coalesce(F.array_contains("aliases", "champion"), F.lit(False)).alias("is_champion"))


MONTHLY_FEATURE_IMPORTANCE_DRIFT_SQL = """
WITH i AS (SELECT run_id, feature, arg_max(importance, step) AS importance FROM run_importances GROUP BY ALL),
v AS (SELECT *, lag(run_id) OVER (ORDER BY version) AS previous_run FROM model_versions
      WHERE model_name = 'arrest_model' AND run_id IN (SELECT run_id FROM i)),
f AS (SELECT version, feature FROM v JOIN i USING (run_id) UNION
      SELECT version, feature FROM v JOIN i ON i.run_id = v.previous_run),
r AS (SELECT v.*, f.feature, coalesce(a.importance, 0) AS importance,
        CASE WHEN previous_run IS NOT NULL THEN coalesce(b.importance, 0) END AS previous_importance
      FROM f JOIN v USING (version) LEFT JOIN i a ON a.run_id = v.run_id AND a.feature = f.feature
      LEFT JOIN i b ON b.run_id = v.previous_run AND b.feature = f.feature)
SELECT date_trunc('month', created_at AT TIME ZONE 'UTC')::DATE AS month, version, feature, importance, previous_importance,
  importance - previous_importance AS change,
  row_number() OVER (PARTITION BY version ORDER BY importance DESC, feature)::INT AS rank,
  (SELECT arg_max(value, step) FROM run_metrics m WHERE m.run_id = r.run_id AND metric = 'test_mcc') AS test_mcc,
  list_contains(aliases, 'champion') AS is_champion
FROM r
"""


def _pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins neighbouring steps, in order of probability, until the share of arrests rises from each to the next.

    Only what is left of the current model is kept: n rows have at most about n ** (2/3) different
    rising shares.
    """
    names = [*MODEL, "min_probability", "max_probability", "rows", "arrests"]
    model, steps, schema = None, [], None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*[(*model, *s) for s in steps]), schema.types)], names=names)

    for batch in batches:
        schema = batch.schema
        for name, version, low, high, rows, arrests in zip(*(c.to_pylist() for c in batch.columns)):
            if (name, version) != model:
                if steps:
                    yield done()
                model, steps = (name, version), []
            while steps and steps[-1][3] * rows >= arrests * steps[-1][2]:
                low, _, more_rows, more_arrests = steps.pop()
                rows, arrests = rows + more_rows, arrests + more_arrests
            steps.append((low, high, rows, arrests))
    if steps:
        yield done()


def calibration_steps(scores: DataFrame) -> DataFrame:
    """Isotonic regression of ``actual`` on ``probability`` for each model version, as rising steps.

    Equal probabilities are counted together. Steps are first joined within ranges of probabilities,
    which are spread over the cluster, then over all that is left of a model. The order in which
    neighbours are joined doesn't matter.
    """
    single = scores.groupBy(*MODEL, F.col("probability").alias("min_probability")).agg(
        F.first("probability").alias("max_probability"), F.count("*").alias("rows"), F.count_if("actual").alias("arrests"))
    order = [*MODEL, "min_probability"]
    ranges = single.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_pool, single.schema)
    steps = ranges.repartition(*MODEL).sortWithinPartitions(*order).mapInArrow(_pool, single.schema)
    number = F.row_number().over(Window.partitionBy(*MODEL).orderBy("min_probability"))
    return steps.select(*MODEL, number.alias("step"), "min_probability", "max_probability", "rows", "arrests",
                        (F.col("arrests") / F.col("rows")).alias("calibrated"))


def with_calibration(scored: DataFrame, steps: DataFrame) -> DataFrame:
    """``scored`` with ``calibrated``: that of the last step which begins at or below its probability, or of
    the first step. NULL for model versions without steps and rows without a probability."""
    ladder = steps.groupBy(*MODEL).agg(F.sort_array(F.collect_list(F.struct("min_probability", "calibrated"))).alias("_ladder"))
    below = F.filter("_ladder", lambda s: s["min_probability"] <= F.col("probability"))
    found = F.coalesce(F.try_element_at(below, F.lit(-1)), F.get("_ladder", F.lit(0)))["calibrated"]
    known = F.col("probability").isNotNull() & ~F.isnan("probability")
    return scored.join(ladder, MODEL, "left").withColumn("calibrated", F.when(known, found)).drop("_ladder")


def saved_calibration(spark: SparkSession, source: str) -> DataFrame | None:
    """The newest saved steps of all model versions, None before the first."""
    return latest_state(spark, job_root(spark, "calibration", source))


def calibrate_served_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """What the probabilities of each served model version have meant so far, saved for scoring jobs."""
    log = tables.prediction_log(spark, source).where("status = 'ok' AND probability IS NOT NULL AND NOT isnan(probability)")
    known = current_outcomes_of(tables.arrest_outcomes(spark, source)).where("arrest IS NOT NULL")
    scores = log.dropDuplicates(["log_id"]).join(known.select("request_id", F.col("arrest").alias("actual")), "request_id")
    return write_state(calibration_steps(scores), job_root(spark, "calibration", source))


CALIBRATE_SERVED_PROBABILITIES_SQL = """
WITH o AS (SELECT request_id, arg_max(arrest, resolved_at) AS arrest
           FROM (SELECT request_id, resolved_at, coalesce(arrest::INT, -1) AS arrest FROM arrest_outcomes) GROUP BY ALL),
s AS (SELECT model_name, model_version, probability AS p, count(*) AS n, sum(arrest) AS a
      FROM (SELECT DISTINCT * FROM prediction_log WHERE status = 'ok' AND NOT isnan(probability)) JOIN o USING (request_id)
      WHERE arrest >= 0 GROUP BY ALL),
c AS (SELECT *, sum(n) OVER w AS total, sum(a) OVER w AS arrests FROM s WINDOW w AS (PARTITION BY model_name, model_version ORDER BY p)),
-- the least share of arrests from x up to y or any later probability
m AS (SELECT x.model_name, x.model_version, y.p, y.n, y.a,
        min((y.arrests - x.arrests + x.a) / (y.total - x.total + x.n))
          OVER (PARTITION BY x.model_name, x.model_version, x.p ORDER BY y.p DESC) AS low
      FROM c x JOIN c y ON x.model_name = y.model_name AND x.model_version = y.model_version AND y.p >= x.p),
v AS (SELECT model_name, model_version, p, n, a, max(low) AS value FROM m GROUP BY ALL)
SELECT model_name, model_version, row_number() OVER (PARTITION BY model_name, model_version ORDER BY value)::INT AS step,
  min(p) AS min_probability, max(p) AS max_probability, sum(n)::BIGINT AS rows, sum(a)::BIGINT AS arrests, sum(a) / sum(n) AS calibrated
FROM v GROUP BY model_name, model_version, value
"""

#: Tables that tell of an incident, the column of the withdrawn key, and the name of a row in the report.
ABOUT_INCIDENTS = {
    "incident_reports": ("id", "id"), "scoring_requests": ("incident_id", "request_id"),
    "prediction_log": ("request_id", "log_id"), "arrest_outcomes": ("request_id", "request_id"),
}


def expunge(spark: SparkSession, source: str, withdrawn: DataFrame, root: str) -> DataFrame:
    """Write the tables of ``ABOUT_INCIDENTS`` without anything about the ids in ``withdrawn``, and list what went.

    The list is kept in ``root``, and a run that was stopped goes on with it, whatever it is given then.
    Tables that are complete stay as they are, and the report is written last. Cleaned tables lie in
    ``root`` under the names that a source folder has.
    """
    def written(name: str, make) -> DataFrame:
        path = f"{root}/{name}.parquet"
        if not path_exists(spark, f"{path}/_SUCCESS"):
            make().write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    ids = written("withdrawn", lambda: withdrawn.select(F.col("id").cast("long").alias("key")).where("key IS NOT NULL").distinct())
    requests = written("withdrawn_requests", lambda: (
        tables.scoring_requests(spark, source).join(ids, F.col("incident_id") == F.col("key"), "left_semi")
        .select(F.col("request_id").alias("key")).distinct()))
    removed = []
    for name, (key, record) in ABOUT_INCIDENTS.items():
        rows, gone = tables.read_table(spark, source, name), requests if key == "request_id" else ids
        written(name, lambda: rows.join(gone, F.col(key) == F.col("key"), "left_anti"))
        removed.append(rows.join(gone, F.col(key) == F.col("key"), "left_semi")
                       .groupBy(F.lit(name).alias("table_name"), F.col(record).cast("long").alias("record_id"))
                       .agg(F.count("*").alias("rows_removed")))
    return written("removed", lambda: removed[0].union(removed[1]).union(removed[2]).union(removed[3]))


def unfinished_removal(spark: SparkSession, base: str) -> str:
    """The folder under ``base`` of the removal that was stopped, or of the next one if the last is complete."""
    last = max((int(n.removeprefix("run=")) for n in list_children(spark, base) if n.startswith("run=")), default=0)
    complete = last == 0 or path_exists(spark, f"{base}/run={last}/removed.parquet/_SUCCESS")
    return f"{base}/run={last + complete}"


def expunge_withdrawn_records(spark: SparkSession, source: str) -> DataFrame:
    """Remove withdrawn incidents from the reports and all scoring traffic about them.

    Until the portal publishes a list, ids that end in 07, 107 and so on stand for the withdrawn ones.
    """
    listed = tables.incident_reports(spark, source).where("id % 100 = 7").select("id")
    return expunge(spark, source, listed, unfinished_removal(spark, job_root(spark, "expunged", source)))


EXPUNGE_WITHDRAWN_RECORDS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM incident_reports WHERE id % 100 = 7),
r AS (SELECT request_id FROM scoring_requests WHERE incident_id IN (SELECT id FROM ids))
SELECT 'incident_reports' AS table_name, id AS record_id, count(*) AS rows_removed
FROM incident_reports WHERE id IN (SELECT id FROM ids) GROUP BY ALL
UNION ALL SELECT 'scoring_requests', request_id, count(*) FROM r GROUP BY ALL
UNION ALL SELECT 'prediction_log', log_id, count(*) FROM prediction_log WHERE request_id IN (SELECT request_id FROM r) GROUP BY ALL
UNION ALL SELECT 'arrest_outcomes', request_id, count(*) FROM arrest_outcomes WHERE request_id IN (SELECT request_id FROM r) GROUP BY ALL
"""

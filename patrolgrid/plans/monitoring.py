"""Monitoring of deployed models: prediction-log volumes, live quality against
observed outcomes, and champion/challenger comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patrolgrid.functions import month_start, utc_date
from patrolgrid.operators import metrics
from patrolgrid.sources import tables

GROUP = ["model_alias", "model_version"]
COMPARED_METRICS = ["test_mcc", "test_accuracy", "test_auc", "test_f1", "test_precision", "test_recall"]


def current_outcomes_of(outcomes: DataFrame) -> DataFrame:
    """Per request, the outcome with the greatest ``resolved_at`` and the number of
    later corrections. Keeping the maximum makes replays and order irrelevant."""
    return outcomes.groupBy("request_id").agg(
        F.max(F.struct("resolved_at", "arrest", "source")).alias("_latest"),
        F.count_distinct("resolved_at").alias("_versions"),
    ).select(
        "request_id",
        F.col("_latest.arrest").alias("arrest"),
        F.col("_latest.resolved_at").alias("resolved_at"),
        F.col("_latest.source").alias("source"),
        (F.col("_versions") - 1).cast("int").alias("revisions"),
    )


def evaluated_predictions(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``ok`` log rows with a prediction, once per log id, joined to the request's
    current outcome and kept when that outcome is known."""
    ok = log.where((F.col("status") == "ok") & F.col("prediction").isNotNull()).dropDuplicates(["log_id"])
    cur = current_outcomes_of(outcomes).where(F.col("arrest").isNotNull()).select(
        "request_id", F.col("arrest").alias("actual")
    )
    return ok.join(cur, "request_id")


def _evaluated(spark: SparkSession, source: str) -> DataFrame:
    return evaluated_predictions(tables.prediction_log(spark, source), tables.arrest_outcomes(spark, source))


# DuckDB: evaluated rows shared by the reference SQL below
EVALUATED_SQL = """
(SELECT l.*, o.arrest AS actual
 FROM (SELECT DISTINCT * FROM prediction_log WHERE status = 'ok' AND prediction IS NOT NULL) l
 JOIN (SELECT request_id, arg_max(arrest, resolved_at) AS arrest FROM arrest_outcomes GROUP BY request_id) o
   USING (request_id)
 WHERE o.arrest IS NOT NULL)
"""


def current_outcomes(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Latest reported outcome per scored request, corrections included; the
    result is written as the current outcome table and returned from it."""
    from patrolgrid.session import job_root

    root = root or job_root(spark, "outcomes", source)
    cur = current_outcomes_of(tables.arrest_outcomes(spark, source))
    cur.write.mode("overwrite").parquet(f"{root}/current_outcomes")
    return spark.read.parquet(f"{root}/current_outcomes")


CURRENT_OUTCOMES_SQL = """
SELECT request_id, arg_max(arrest, resolved_at) AS arrest, max(resolved_at) AS resolved_at,
  arg_max(source, resolved_at) AS source, (count(DISTINCT resolved_at) - 1)::INT AS revisions
FROM arrest_outcomes GROUP BY request_id
"""


def confusion_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Observed against predicted arrest per deployed model version, zero cells included."""
    counts = metrics.confusion_counts(_evaluated(spark, source), GROUP, "actual", "prediction")
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(c).alias("rows"))
            for a, p, c in ((False, False, "tn"), (False, True, "fp"), (True, False, "fn"), (True, True, "tp"))
        ]
    )
    return counts.select(*GROUP, F.inline(cells))


CONFUSION_MATRIX_SQL = f"""
WITH e AS {EVALUATED_SQL},
g AS (SELECT DISTINCT model_alias, model_version FROM e),
c AS (SELECT * FROM g, (VALUES (false, false), (false, true), (true, false), (true, true)) v(actual, predicted))
SELECT c.model_alias, c.model_version, c.actual, c.predicted, count(e.log_id)::BIGINT AS rows
FROM c LEFT JOIN e ON e.model_alias = c.model_alias AND e.model_version = c.model_version
  AND e.actual = c.actual AND e.prediction = c.predicted
GROUP BY ALL
"""


# DuckDB: per-class precision/recall/F1 of the evaluated rows, shared by the SQL below
CLASS_SCORES_SQL = f"""
(SELECT *, CASE WHEN pt + rt > 0 THEN 2 * pt * rt / (pt + rt) ELSE 0 END AS ft,
   CASE WHEN pf + rf > 0 THEN 2 * pf * rf / (pf + rf) ELSE 0 END AS ff
 FROM (SELECT *, tp + tn + fp + fn AS n,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pt, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rt,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS pf, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS rf
       FROM (SELECT model_alias, model_version,
               count(*) FILTER (WHERE actual AND prediction)::DOUBLE AS tp,
               count(*) FILTER (WHERE NOT actual AND NOT prediction)::DOUBLE AS tn,
               count(*) FILTER (WHERE NOT actual AND prediction)::DOUBLE AS fp,
               count(*) FILTER (WHERE actual AND NOT prediction)::DOUBLE AS fn
             FROM {EVALUATED_SQL} GROUP BY ALL)))
"""

LIVE_MODEL_METRICS_SQL = f"""
SELECT model_alias, model_version, n::BIGINT AS rows, (tp + tn) / n AS accuracy,
  (pt * (tp + fn) + pf * (tn + fp)) / n AS precision, (rt * (tp + fn) + rf * (tn + fp)) / n AS recall,
  (ft * (tp + fn) + ff * (tn + fp)) / n AS f1,
  CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
       THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc
FROM {CLASS_SCORES_SQL}
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS {CLASS_SCORES_SQL}
SELECT model_alias, model_version, 'false' AS label, pf AS precision, rf AS recall, ff AS f1, (tn + fp)::BIGINT AS support FROM c
UNION ALL SELECT model_alias, model_version, 'true', pt, rt, ft, (tp + fn)::BIGINT FROM c
UNION ALL SELECT model_alias, model_version, 'accuracy', NULL, NULL, (tp + tn) / n, n::BIGINT FROM c
UNION ALL SELECT model_alias, model_version, 'macro avg', (pf + pt) / 2, (rf + rt) / 2, (ff + ft) / 2, n::BIGINT FROM c
UNION ALL SELECT model_alias, model_version, 'weighted avg', (pf * (tn + fp) + pt * (tp + fn)) / n,
  (rf * (tn + fp) + rt * (tp + fn)) / n, (ff * (tn + fp) + ft * (tp + fn)) / n, n::BIGINT FROM c
"""


def classification_report(spark: SparkSession, source: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy, macro and weighted rows."""
    counts = metrics.confusion_counts(_evaluated(spark, source), GROUP, "actual", "prediction")
    return metrics.classification_report_rows(counts, GROUP)


def live_model_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Accuracy, weighted precision/recall/F1 and MCC per deployed model version."""
    counts = metrics.confusion_counts(_evaluated(spark, source), GROUP, "actual", "prediction")
    return metrics.count_metrics(counts).select(
        *GROUP, "rows", "accuracy", "precision", "recall", "f1", "mcc"
    )


def average_precision(spark: SparkSession, source: str) -> DataFrame:
    """Average precision of each deployed version's probabilities."""
    ev = _evaluated(spark, source).where(F.col("probability").isNotNull())
    return metrics.average_precision(ev, GROUP, "probability", "actual")


AVERAGE_PRECISION_SQL = f"""
WITH e AS (SELECT * FROM {EVALUATED_SQL} WHERE probability IS NOT NULL),
s AS (SELECT model_alias, model_version, probability, count(*) FILTER (WHERE actual) AS pos, count(*) AS cnt
      FROM e GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(cnt) OVER w AS cum_cnt FROM s
      WINDOW w AS (PARTITION BY model_alias, model_version ORDER BY probability DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_alias, model_version, sum(cnt)::BIGINT AS rows, sum(pos)::BIGINT AS positives,
  CASE WHEN sum(pos) > 0 THEN sum(pos * cum_pos / cum_cnt) / sum(pos) END AS ap
FROM c GROUP BY ALL
"""


def roc_auc(spark: SparkSession, source: str) -> DataFrame:
    """Exact ROC AUC (ties half) of each deployed version's probabilities."""
    ev = _evaluated(spark, source).where(F.col("probability").isNotNull())
    return metrics.roc_auc(ev, GROUP, "probability", "actual")


ROC_AUC_SQL = f"""
WITH e AS (SELECT * FROM {EVALUATED_SQL} WHERE probability IS NOT NULL),
p AS (SELECT model_alias, model_version, count(*) FILTER (WHERE actual)::BIGINT AS positives,
        count(*) FILTER (WHERE NOT actual)::BIGINT AS negatives FROM e GROUP BY ALL),
r AS (SELECT model_alias, model_version, actual, rank() OVER w + (count(*) OVER (PARTITION BY model_alias,
        model_version, probability) - 1) / 2.0 AS avg_rank
      FROM e WINDOW w AS (PARTITION BY model_alias, model_version ORDER BY probability)),
s AS (SELECT model_alias, model_version, coalesce(sum(avg_rank) FILTER (WHERE actual), 0) AS rank_sum
      FROM r GROUP BY ALL)
SELECT model_alias, model_version, positives, negatives,
  CASE WHEN positives > 0 AND negatives > 0 THEN
    (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM p JOIN s USING (model_alias, model_version)
"""


def roc_auc_binned(spark: SparkSession, source: str, bins: int = 10000) -> DataFrame:
    """Approximate ROC AUC from binned probabilities, for cheap monitoring."""
    ev = _evaluated(spark, source).where(F.col("probability").isNotNull())
    return metrics.roc_auc_binned(ev, GROUP, "probability", "actual", bins)


def daily_prediction_volume(spark: SparkSession, source: str) -> DataFrame:
    """Per UTC day and alias: entries, ok, errors, positives, positive rate, mean probability."""
    log = tables.prediction_log(spark, source).dropDuplicates(["log_id"])
    ok = F.col("status") == "ok"
    return log.groupBy(utc_date("logged_at").alias("day"), "model_alias").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(ok).alias("ok"),
        F.count_if(F.col("status") == "error").alias("errors"),
        F.count_if(ok & F.col("prediction")).alias("positives"),
        F.count_if(ok & F.col("prediction").isNotNull()).alias("_judged"),
        F.avg(F.when(ok, F.col("probability"))).alias("mean_probability"),
    ).select(
        "day", "model_alias", "entries", "ok", "errors", "positives",
        F.when(F.col("_judged") > 0, F.col("positives") / F.col("_judged")).alias("positive_rate"),
        "mean_probability",
    )


DAILY_PREDICTION_VOLUME_SQL = """
SELECT (logged_at AT TIME ZONE 'UTC')::DATE AS day, model_alias, count(*)::BIGINT AS entries,
  count(*) FILTER (WHERE status = 'ok')::BIGINT AS ok, count(*) FILTER (WHERE status = 'error')::BIGINT AS errors,
  count(*) FILTER (WHERE status = 'ok' AND prediction)::BIGINT AS positives,
  count(*) FILTER (WHERE status = 'ok' AND prediction) /
    nullif(count(*) FILTER (WHERE status = 'ok' AND prediction IS NOT NULL), 0) AS positive_rate,
  avg(probability) FILTER (WHERE status = 'ok') AS mean_probability
FROM (SELECT DISTINCT * FROM prediction_log) GROUP BY ALL
"""


def _latest_by_alias(ok: DataFrame, alias: str, prefix: str) -> dict:
    """Per request: the latest-logged row's fields for one alias, as aggregate columns.

    ``max_by`` over a NULL ordering for other aliases keeps the aggregation
    hash-based and makes exact copies harmless, so no de-duplication shuffle is needed.
    """
    order = F.when(F.col("model_alias") == alias, F.col("logged_at"))
    return {
        f"{prefix}_logged_at": F.max(order),
        f"{prefix}_prediction": F.max_by("prediction", order),
        f"{prefix}_probability": F.max_by("probability", order),
        f"{prefix}_version": F.max_by("model_version", order),
    }


def champion_challenger_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Monthly share of requests where champion and shadow challenger agree."""
    ok = tables.prediction_log(spark, source).where(
        (F.col("status") == "ok") & F.col("prediction").isNotNull()
    )
    aggs = {**_latest_by_alias(ok, "champion", "ch"), **_latest_by_alias(ok, "challenger", "cl")}
    pairs = ok.groupBy("request_id").agg(*[c.alias(n) for n, c in aggs.items()]).where(
        F.col("ch_logged_at").isNotNull() & F.col("cl_logged_at").isNotNull()
    )
    return pairs.groupBy(
        month_start(utc_date("ch_logged_at")).alias("month"),
        F.col("ch_version").alias("champion_version"),
        F.col("cl_version").alias("challenger_version"),
    ).agg(
        F.count(F.lit(1)).alias("paired_requests"),
        F.count_if(F.col("ch_prediction") == F.col("cl_prediction")).alias("agreements"),
    ).withColumn("agreement_share", F.col("agreements") / F.col("paired_requests"))


CHAMPION_CHALLENGER_AGREEMENT_SQL = """
WITH ok AS (SELECT DISTINCT * FROM prediction_log WHERE status = 'ok' AND prediction IS NOT NULL),
ch AS (SELECT request_id, arg_max(prediction, logged_at) AS p, arg_max(model_version, logged_at) AS v,
         max(logged_at) AS t FROM ok WHERE model_alias = 'champion' GROUP BY 1),
cl AS (SELECT request_id, arg_max(prediction, logged_at) AS p, arg_max(model_version, logged_at) AS v
       FROM ok WHERE model_alias = 'challenger' GROUP BY 1)
SELECT date_trunc('month', (ch.t AT TIME ZONE 'UTC'))::DATE AS month, ch.v AS champion_version,
  cl.v AS challenger_version, count(*)::BIGINT AS paired_requests,
  count(*) FILTER (WHERE ch.p = cl.p)::BIGINT AS agreements,
  count(*) FILTER (WHERE ch.p = cl.p) / count(*) AS agreement_share
FROM ch JOIN cl USING (request_id) GROUP BY ALL
"""


def aliased_versions(registry: DataFrame, model_name: str) -> DataFrame:
    """(alias, version, run_id) of one registered model, one row per alias."""
    return registry.where(F.col("model_name") == model_name).select(
        F.explode("aliases").alias("alias"), "version", "run_id"
    )


def _require_aliases(versions: DataFrame, aliases) -> None:
    found = {r["alias"] for r in versions.where(F.col("alias").isin(*aliases)).select("alias").collect()}
    missing = [a for a in aliases if a not in found]
    if missing:
        raise ValueError(f"no version carries alias {missing}")


def compare_on_holdout(spark: SparkSession, source: str, model_name: str = "arrest_model") -> DataFrame:
    """Champion against challenger on the same requests with known outcomes:
    MCC, accuracy, AUC and F1, agreement and a promotion decision."""
    versions = aliased_versions(tables.model_versions(spark, source), model_name).where(
        F.col("alias").isin("champion", "challenger")
    )
    _require_aliases(versions, ["champion", "challenger"])
    ok = tables.prediction_log(spark, source).where(
        (F.col("status") == "ok") & F.col("prediction").isNotNull() & (F.col("model_name") == model_name)
    )
    # at most one version per alias and model, so this side is two rows
    ok = ok.join(
        F.broadcast(versions.select(F.col("alias").alias("model_alias"), F.col("version").alias("model_version"))),
        ["model_alias", "model_version"],
        "left_semi",
    )
    aggs = {**_latest_by_alias(ok, "champion", "ch"), **_latest_by_alias(ok, "challenger", "cl")}
    cur = current_outcomes_of(tables.arrest_outcomes(spark, source)).where(F.col("arrest").isNotNull())
    pairs = (
        ok.groupBy("request_id").agg(*[c.alias(n) for n, c in aggs.items()])
        .where(F.col("ch_logged_at").isNotNull() & F.col("cl_logged_at").isNotNull())
        .join(cur.select("request_id", F.col("arrest").alias("actual")), "request_id")
    )
    long = pairs.select(
        "actual",
        (F.col("ch_prediction") == F.col("cl_prediction")).alias("_agree"),
        (F.col("ch_probability").isNotNull() & F.col("cl_probability").isNotNull()).alias("_both_p"),
        F.inline(F.array(
            F.struct(F.lit("champion").alias("model"), F.col("ch_prediction").alias("prediction"),
                     F.col("ch_probability").alias("probability")),
            F.struct(F.lit("challenger").alias("model"), F.col("cl_prediction").alias("prediction"),
                     F.col("cl_probability").alias("probability")),
        )),
    )
    counts = metrics.count_metrics(metrics.confusion_counts(long, ["model"], "actual", "prediction"))
    auc = metrics.roc_auc(long.where("_both_p"), ["model"], "probability", "actual").select("model", "auc")
    per_model = counts.join(auc, "model", "left").select("model", "mcc", "accuracy", "auc", "f1")
    wide = per_model.unpivot(["model"], ["mcc", "accuracy", "auc", "f1"], "metric", "value").groupBy("metric").pivot(
        "model", ["champion", "challenger"]
    ).agg(F.first("value"))
    summary = long.where(F.col("model") == "champion").agg(
        F.count(F.lit(1)).alias("paired_requests"), F.avg(F.col("_agree").cast("double")).alias("agreement")
    )
    mcc_gain = per_model.where("model = 'challenger'").select("mcc").scalar() - per_model.where(
        "model = 'champion'"
    ).select("mcc").scalar()
    return wide.crossJoin(summary).select(
        "metric",
        F.col("champion").alias("champion_value"),
        F.col("challenger").alias("challenger_value"),
        F.when(F.col("challenger") > F.col("champion"), "Challenger").otherwise("Champion").alias("winner"),
        "paired_requests", "agreement",
        F.coalesce(mcc_gain > 0, F.lit(False)).alias("promote"),
    )


def metric_current_values(run_metrics: DataFrame) -> DataFrame:
    """Current value of each (run, metric): highest step, then latest logged_at."""
    return run_metrics.groupBy("run_id", "metric").agg(
        F.max(F.struct("step", "logged_at", "value")).alias("_v")
    ).select("run_id", "metric", F.col("_v.value").alias("value"))


def compare_stored_metrics(spark: SparkSession, source: str, model_name: str = "arrest_model") -> DataFrame:
    """Champion against challenger on the test metrics stored with their runs."""
    versions = aliased_versions(tables.model_versions(spark, source), model_name)
    _require_aliases(versions, ["champion", "challenger"])
    current = metric_current_values(tables.run_metrics(spark, source))
    names = spark.createDataFrame([(m,) for m in COMPARED_METRICS], "metric string")

    def side(alias: str, prefix: str) -> DataFrame:
        v = versions.where(F.col("alias") == alias).select(F.col("version").alias(f"{prefix}_version"), "run_id")
        vals = names.crossJoin(v).join(current, ["run_id", "metric"], "left")
        return vals.select("metric", f"{prefix}_version",
                           F.coalesce(F.col("value"), F.lit(0.0)).alias(f"{prefix}_value"))

    both = side("champion", "champion").join(side("challenger", "challenger"), "metric")
    diff = F.col("challenger_value") - F.col("champion_value")
    gain = both.where(F.col("metric") == "test_mcc").select(diff).scalar()
    return both.select(
        "metric", "champion_version", "challenger_version", "champion_value", "challenger_value",
        diff.alias("difference"),
        F.when(diff > 0, "Challenger").when(diff < 0, "Champion").otherwise("Tie").alias("winner"),
        F.coalesce(gain > 0, F.lit(False)).alias("promote"),
    )


COMPARE_STORED_METRICS_SQL = """
WITH v AS (SELECT unnest(aliases) AS alias, version, run_id FROM model_versions WHERE model_name = 'arrest_model'),
cur AS (SELECT run_id, metric, arg_max(value, (step, logged_at)) AS value FROM run_metrics GROUP BY ALL),
m AS (SELECT * FROM (VALUES ('test_mcc'), ('test_accuracy'), ('test_auc'), ('test_f1'), ('test_precision'),
        ('test_recall')) t(metric)),
s AS (SELECT m.metric, ch.version AS champion_version, cl.version AS challenger_version,
        coalesce(a.value, 0.0) AS champion_value, coalesce(b.value, 0.0) AS challenger_value
      FROM m CROSS JOIN (SELECT * FROM v WHERE alias = 'champion') ch
      CROSS JOIN (SELECT * FROM v WHERE alias = 'challenger') cl
      LEFT JOIN cur a ON a.run_id = ch.run_id AND a.metric = m.metric
      LEFT JOIN cur b ON b.run_id = cl.run_id AND b.metric = m.metric)
SELECT metric, champion_version, challenger_version, champion_value, challenger_value,
  challenger_value - champion_value AS difference,
  CASE WHEN challenger_value > champion_value THEN 'Challenger'
       WHEN challenger_value < champion_value THEN 'Champion' ELSE 'Tie' END AS winner,
  (SELECT challenger_value - champion_value > 0 FROM s s2 WHERE s2.metric = 'test_mcc') AS promote
FROM s
"""


def outcome_lag_report(spark: SparkSession, source: str) -> DataFrame:
    """Per UTC week of the request: requests, requests with a known current outcome,
    their share, and the mean and greatest hours from request to first outcome report.

    Live metrics only cover requests whose outcome has arrived; this says how much
    of the traffic that is and how stale the newest weeks are.
    """
    req = tables.scoring_requests(spark, source).groupBy("request_id").agg(F.min("received_at").alias("received_at"))
    outc = tables.arrest_outcomes(spark, source)
    first = outc.groupBy("request_id").agg(F.min("resolved_at").alias("_first"))
    known = current_outcomes_of(outc).where(F.col("arrest").isNotNull()).select("request_id", F.lit(True).alias("_known"))
    lag_h = (F.unix_micros(F.col("_first")) - F.unix_micros(F.col("received_at"))) / F.lit(3.6e9)
    joined = req.join(first, "request_id", "left").join(known, "request_id", "left")
    return joined.groupBy(F.date_trunc("week", utc_date("received_at").cast("timestamp")).cast("date").alias("week")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce(F.col("_known"), F.lit(False))).alias("with_outcome"),
        F.avg(lag_h).alias("mean_lag_hours"),
        F.max(lag_h).alias("max_lag_hours"),
    ).select("week", "requests", "with_outcome", (F.col("with_outcome") / F.col("requests")).alias("known_share"),
             "mean_lag_hours", "max_lag_hours")


OUTCOME_LAG_REPORT_SQL = """
WITH r AS (SELECT request_id, min(received_at) AS received_at FROM scoring_requests GROUP BY 1),
f AS (SELECT request_id, min(resolved_at) AS first_at, arg_max(arrest, resolved_at) AS arrest FROM arrest_outcomes GROUP BY 1)
SELECT date_trunc('week', (r.received_at AT TIME ZONE 'UTC')::DATE)::DATE AS week, count(*)::BIGINT AS requests,
  count(*) FILTER (WHERE f.arrest IS NOT NULL)::BIGINT AS with_outcome,
  avg(epoch_us(f.first_at) - epoch_us(r.received_at)) / 3.6e9 AS mean_lag_hours,
  max(epoch_us(f.first_at) - epoch_us(r.received_at)) / 3.6e9 AS max_lag_hours
FROM r LEFT JOIN f USING (request_id) GROUP BY 1
"""
OUTCOME_LAG_REPORT_SQL = f"""
SELECT week, requests, with_outcome, with_outcome / requests AS known_share, mean_lag_hours, max_lag_hours
FROM ({OUTCOME_LAG_REPORT_SQL})
"""


def feature_drift(reference: DataFrame, current: DataFrame, features, period: str, bins: int = 10,
                  floor: float = 1e-6) -> DataFrame:
    """Population stability index per (period, feature) of ``current`` against
    ``reference``: equal-width bins over the reference range (values outside go to
    the end bins), PSI = sum (p_cur - p_ref) ln(p_cur / p_ref) with shares floored
    at ``floor``. Both sides are aggregated to bins x features rows first."""
    def long(df, extra):
        return df.select(*extra, F.explode(F.array(*[
            F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("x")) for f in features
        ])).alias("_kv")).select(*extra, "_kv.feature", "_kv.x").where(
            F.col("x").isNotNull() & ~F.isnan("x"))

    ref = long(reference, [])
    rng = ref.groupBy("feature").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")

    def binned(df):
        b = F.when(width > 0, F.least(F.greatest(F.floor((F.col("x") - F.col("_lo")) / width * bins), F.lit(0)),
                                      F.lit(bins - 1))).otherwise(F.lit(0))
        return df.join(F.broadcast(rng), "feature").withColumn("_b", b.cast("int"))

    ref_share = binned(ref).groupBy("feature", "_b").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_p_ref", F.col("_n") / F.sum("_n").over(Window.partitionBy("feature"))).drop("_n")
    cur = binned(long(current, [period]))
    cur_share = cur.groupBy(period, "feature", "_b").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_p_cur", F.col("_n") / F.sum("_n").over(Window.partitionBy(period, "feature")))
    totals = cur.groupBy(period, "feature").agg(F.count(F.lit(1)).alias("rows"))
    grid = totals.select(period, "feature").join(
        ref_share.select("feature", "_b").unionByName(cur_share.select("feature", "_b")).distinct(), "feature")
    p = grid.join(ref_share, ["feature", "_b"], "left").join(cur_share.drop("_n"), [period, "feature", "_b"], "left")
    pr = F.greatest(F.coalesce(F.col("_p_ref"), F.lit(0.0)), F.lit(floor))
    pc = F.greatest(F.coalesce(F.col("_p_cur"), F.lit(0.0)), F.lit(floor))
    psi = p.groupBy(period, "feature").agg(F.sum((pc - pr) * F.log(pc / pr)).alias("psi"))
    return psi.join(totals, [period, "feature"]).select(period, "feature", "rows", "psi")


def prediction_drift_report(spark: SparkSession, source: str) -> DataFrame:
    """Monthly drift of each served feature in the scoring traffic against the
    scaled train side the model learned from; PSI above about 0.25 is usually
    read as a shift worth retraining for."""
    from patrolgrid.config import PRESET
    from patrolgrid.plans.preparation import PrepRun

    features = list(PRESET.serving_features)
    train = PrepRun.over_source(spark, source).scaled().where(F.col("split") == "train")
    req = tables.scoring_requests(spark, source).dropDuplicates(["request_id"]).withColumn(
        "month", month_start(utc_date("received_at")))
    return feature_drift(train, req, features, "month")


# DuckDB: the holdout comparison stated with rank-based AUC
COMPARE_ON_HOLDOUT_SQL = """
WITH v AS (SELECT unnest(aliases) AS alias, version FROM model_versions WHERE model_name = 'arrest_model'),
ok AS (SELECT DISTINCT l.* FROM prediction_log l JOIN v ON l.model_alias = v.alias AND l.model_version = v.version
       WHERE l.status = 'ok' AND l.prediction IS NOT NULL AND l.model_name = 'arrest_model'
         AND v.alias IN ('champion', 'challenger')),
ch AS (SELECT request_id, arg_max(prediction, logged_at) AS p, arg_max(probability, logged_at) AS pr
       FROM ok WHERE model_alias = 'champion' GROUP BY 1),
cl AS (SELECT request_id, arg_max(prediction, logged_at) AS p, arg_max(probability, logged_at) AS pr
       FROM ok WHERE model_alias = 'challenger' GROUP BY 1),
o AS (SELECT request_id, arg_max(arrest, resolved_at) AS y FROM arrest_outcomes GROUP BY 1),
pairs AS (SELECT ch.request_id, ch.p AS cp, ch.pr AS cpr, cl.p AS lp, cl.pr AS lpr, o.y
          FROM ch JOIN cl USING (request_id) JOIN o USING (request_id) WHERE o.y IS NOT NULL),
long AS (SELECT 'champion' AS model, cp AS pred, cpr AS prob, y, (cpr IS NOT NULL AND lpr IS NOT NULL) AS both_p FROM pairs
         UNION ALL
         SELECT 'challenger', lp, lpr, y, (cpr IS NOT NULL AND lpr IS NOT NULL) FROM pairs),
c AS (SELECT model, count(*) FILTER (WHERE y AND pred)::DOUBLE AS tp, count(*) FILTER (WHERE NOT y AND NOT pred)::DOUBLE AS tn,
        count(*) FILTER (WHERE NOT y AND pred)::DOUBLE AS fp, count(*) FILTER (WHERE y AND NOT pred)::DOUBLE AS fn
      FROM long GROUP BY 1),
s AS (SELECT *, tp + tn + fp + fn AS n,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS pt, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS rt,
        CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS pf, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS rf
      FROM c),
m AS (SELECT model, (tp + tn) / n AS accuracy,
        ((CASE WHEN pt + rt > 0 THEN 2 * pt * rt / (pt + rt) ELSE 0 END) * (tp + fn)
         + (CASE WHEN pf + rf > 0 THEN 2 * pf * rf / (pf + rf) ELSE 0 END) * (tn + fp)) / n AS f1,
        CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) > 0
             THEN (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) ELSE 0 END AS mcc
      FROM s),
r AS (SELECT model, y, rank() OVER (PARTITION BY model ORDER BY prob)
        + (count(*) OVER (PARTITION BY model, prob) - 1) / 2.0 AS avg_rank FROM long WHERE both_p),
a AS (SELECT model, (sum(avg_rank) FILTER (WHERE y) - count(*) FILTER (WHERE y) * (count(*) FILTER (WHERE y) + 1) / 2.0)
        / (count(*) FILTER (WHERE y) * count(*) FILTER (WHERE NOT y)) AS auc FROM r GROUP BY 1),
w AS (SELECT m.*, a.auc FROM m LEFT JOIN a USING (model)),
lm AS (UNPIVOT w ON mcc, accuracy, auc, f1 INTO NAME metric VALUE value),
piv AS (SELECT metric, max(value) FILTER (WHERE model = 'champion') AS champion_value,
          max(value) FILTER (WHERE model = 'challenger') AS challenger_value FROM lm GROUP BY 1),
g AS (SELECT count(*)::BIGINT AS paired_requests, avg((cp = lp)::INT) AS agreement FROM pairs)
SELECT metric, champion_value, challenger_value,
  CASE WHEN challenger_value > champion_value THEN 'Challenger' ELSE 'Champion' END AS winner,
  paired_requests, agreement,
  (SELECT challenger_value - champion_value > 0 FROM piv WHERE metric = 'mcc') AS promote
FROM piv, g
"""

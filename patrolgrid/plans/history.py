"""Jobs over past states of the reports: their version history, the repair of the rolling
snapshot, and a backtest of the monthly retraining."""

from __future__ import annotations

import datetime as dt
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.config import PRESET
from patrolgrid.functions import parse_event_time, utc_date
from patrolgrid.functions.parsing import to_day, utc_instant, wall_time
from patrolgrid.operators import training
from patrolgrid.operators.encoding import CategoryEncoder, StandardScaler
from patrolgrid.operators.versions import known_on, known_versions, latest_per_key
from patrolgrid.plans.enrichment import enrich_rows
from patrolgrid.plans.ingestion import REPORT_COLUMNS, rolling_year_merge
from patrolgrid.session import job_root, materialize
from patrolgrid.sources import tables
from patrolgrid.sources.landing import month_starts
from patrolgrid.sources.storage import latest_state, write_state

# ---------------------------------------------------------------------- version history


def merge_history(spark: SparkSession, batch: DataFrame, root: str) -> DataFrame:
    """Take a landed batch into the stored history of report versions and return the history.

    Batches may come in any order. One that brings nothing new, such as a repeated one, writes nothing.
    """
    batch = batch.select(*REPORT_COLUMNS, utc_date("pulled_at").alias("_arrived"))
    stored = latest_state(spark, root)
    if stored is not None:
        earlier = stored.select("id", "updated_on", F.col("valid_from").alias("_known"))
        news = batch.join(earlier, ["id", "updated_on"], "left").where(
            F.col("_known").isNull() | (F.col("_arrived") < F.col("_known"))).drop("_known")
        batch = stored.select(*REPORT_COLUMNS, F.col("valid_from").alias("_arrived")).unionByName(news)
    history = known_versions(batch, "id", "updated_on", "_arrived").drop("_arrived")
    if stored is not None:
        history = materialize(history)
        mark = F.sum(F.xxhash64("id", "updated_on", "valid_from", "valid_to").cast("decimal(38,0)"))
        if history.agg(F.count("*"), mark).first() == stored.agg(F.count("*"), mark).first():
            return stored
    return write_state(history, root)


def report_version_history(spark: SparkSession, source: str, root: str | None = None) -> DataFrame:
    """Every version of each report with the days on which it was the newest one known."""
    root = root or job_root(spark, "history", source)
    return merge_history(spark, tables.incident_reports(spark, source), root)


REPORT_VERSION_HISTORY_SQL = """
WITH arrivals AS (
  SELECT *, (pulled_at AT TIME ZONE 'UTC')::DATE AS valid_from FROM incident_reports
  QUALIFY row_number() OVER (PARTITION BY id, updated_on ORDER BY pulled_at) = 1),
known AS (
  SELECT * FROM arrivals a
  WHERE NOT EXISTS (SELECT 1 FROM arrivals b
                    WHERE b.id = a.id AND b.updated_on > a.updated_on AND b.valid_from <= a.valid_from))
SELECT *, (SELECT min(b.valid_from) FROM known b WHERE b.id = a.id AND b.valid_from > a.valid_from) AS valid_to
FROM known a
"""

# ---------------------------------------------------------------------- repair of the rolling snapshot

#: Tables are compared by checksums of this many parts, and row by row only in parts that differ.
PARTS = 1024


def differing_parts(left: DataFrame, right: DataFrame, key: str, columns: list[str], parts: int = PARTS) -> list[int]:
    """Parts (by hash of ``key``) in which two tables differ in any of ``columns``, whatever their order."""
    def sums(df: DataFrame, sign: int) -> DataFrame:
        return df.select(F.pmod(F.xxhash64(key), F.lit(parts)).alias("part"), F.lit(sign).alias("sign"),
                         (sign * F.xxhash64(*columns).cast("decimal(38,0)")).alias("sum"))

    both = sums(left, 1).union(sums(right, -1)).groupBy("part").agg(F.sum("sign").alias("n"), F.sum("sum").alias("sum"))
    return sorted(r["part"] for r in both.where("n != 0 OR sum != 0").select("part").collect())


def snapshot_differences(snapshot: DataFrame, truth: DataFrame) -> DataFrame:
    """The ids on which ``snapshot`` and ``truth`` (one row per id) disagree, and how.

    An id may be ``missing`` from the snapshot, ``stale`` (its newest row is older than the true one) or
    ``extra``. Repeated rows and old versions beside the newest one are no difference.
    """
    held = snapshot.groupBy("id").agg(F.max("updated_on").alias("updated_on"), F.count("*").alias("snapshot_rows"))
    differ = differing_parts(held, truth, "id", ["id", "updated_on"])
    within = lambda df: df.where(F.pmod(F.xxhash64("id"), F.lit(PARTS)).isin(differ))
    both = within(held).withColumnRenamed("updated_on", "snapshot_updated_on").join(
        within(truth).select("id", F.col("updated_on").alias("true_updated_on")), "id", "full")
    issue = (F.when(F.col("snapshot_updated_on").isNull(), "missing").when(F.col("true_updated_on").isNull(), "extra")
             .when(F.col("snapshot_updated_on") < F.col("true_updated_on"), "stale"))
    return both.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "id", "issue", "snapshot_updated_on", "true_updated_on", F.coalesce("snapshot_rows", F.lit(0)).alias("snapshot_rows"))


def reconcile_rolling_snapshot(spark: SparkSession, source: str, as_of="2026-01-01", window_days: int = 365,
                               snapshot: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """What the incremental monthly runs missed, left outdated or kept wrongly.

    Writes the repaired snapshot, which holds exactly the true rows, beside the original.
    """
    day, event = to_day(as_of), parse_event_time("date")
    snapshot = rolling_year_merge(spark, source, as_of=as_of) if snapshot is None else snapshot
    pulled = tables.incident_reports(spark, source).where(F.col("pulled_at") < utc_instant(day + dt.timedelta(days=1)))
    truth = latest_per_key(pulled, ["id"], "updated_on").where(
        (event >= wall_time(day - dt.timedelta(days=window_days))) & (event < wall_time(day)))
    repaired = write_state(truth, f"{root or job_root(spark, 'rolling', source)}/repaired/run_date={day}")
    return snapshot_differences(snapshot, repaired)


RECONCILE_ROLLING_SNAPSHOT_SQL = """
WITH t AS (SELECT *, try_cast(date AS TIMESTAMP) AS ev, (pulled_at AT TIME ZONE 'UTC')::DATE AS pd FROM incident_reports),
snapshot AS (
  SELECT id, max(updated_on) AS updated_on, count(*) AS n FROM t
  WHERE ev >= TIMESTAMP '2026-01-01' - INTERVAL 365 DAY AND (
    (pulled_at < TIMESTAMPTZ '2025-01-02 00:00:00+00' AND ev >= TIMESTAMP '2025-01-01' - INTERVAL 365 DAY
     AND ev < TIMESTAMP '2025-01-01')
    OR (day(pd) = 1 AND pd > DATE '2025-01-01' AND pd <= DATE '2026-01-01' AND ev >= pd - INTERVAL 1 MONTH AND ev < pd))
  GROUP BY id),
newest AS (SELECT * FROM t WHERE pulled_at < TIMESTAMPTZ '2026-01-02 00:00:00+00'
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_on DESC) = 1),
truth AS (SELECT id, updated_on FROM newest
          WHERE ev >= TIMESTAMP '2026-01-01' - INTERVAL 365 DAY AND ev < TIMESTAMP '2026-01-01')
SELECT id, CASE WHEN s.id IS NULL THEN 'missing' WHEN t.id IS NULL THEN 'extra' ELSE 'stale' END AS issue,
  s.updated_on AS snapshot_updated_on, t.updated_on AS true_updated_on, coalesce(s.n, 0) AS snapshot_rows
FROM snapshot s FULL JOIN truth t USING (id)
WHERE s.id IS NULL OR t.id IS NULL OR s.updated_on < t.updated_on
"""

# ---------------------------------------------------------------------- backtest

#: Months that are trained at the same time; a single small model leaves most of a cluster idle.
MONTHS_AT_ONCE = 4


def known_features(train: DataFrame, rows: list[DataFrame]) -> list[DataFrame]:
    """``rows`` as the served model's features, by encoders and a scaler fitted on ``train``."""
    features = list(PRESET.serving_features)
    encoder = CategoryEncoder.fit(
        train, log_column=PRESET.log_column, cyclic_column=PRESET.cyclic_column, onehot_columns=[], tag_columns=[],
        frequency_columns=[f.removesuffix("_freq") for f in features if f.endswith("_freq")])
    scaler = StandardScaler.fit(encoder.transform(train), PRESET.scaled_columns)
    return [scaler.transform(encoder.transform(df)).select(*features, PRESET.label) for df in rows]


def backtest_month(train: DataFrame, test: DataFrame, trees: int, depth: int) -> tuple[float | None, float | None]:
    """MCC and AUC on ``test`` of a model that has seen ``train`` only; NULL where they have no meaning."""
    label = PRESET.label
    if test.isEmpty() or train.select(label).distinct().count() < 2:
        return None, None
    learnt, asked = known_features(train, [train, test])
    model = training.gbt_pipeline(list(PRESET.serving_features), trees=trees, depth=depth).fit(
        materialize(training.with_label(learnt, label)))
    found = training.side_metrics(materialize(model.transform(asked)), label)
    return found["mcc"], found["auc"] if test.select(label).distinct().count() > 1 else None


def backtest_monthly_retraining(spark: SparkSession, source: str, first="2025-01-01", last="2025-12-01",
                                window_days: int = 365, trees: int = 20, depth: int = 5) -> DataFrame:
    """For each month, how well a model of what was known at its start predicts its arrests.

    All past states come from one table: the versions of each report with the days on which they were
    the newest known. Stations and features are added to it once, not once a month.
    """
    reports = tables.incident_reports(spark, source)
    arrivals = reports.withColumn("_arrived", utc_date("pulled_at"))
    history = materialize(known_versions(arrivals, "id", "updated_on", "_arrived").withColumn(
        "id", F.monotonically_increasing_id()))  # a record may now have several rows
    enriched = materialize(enrich_rows(history, tables.stations(spark, source)).join(
        history.select("id", "valid_from", "valid_to"), "id"))

    def month(day: dt.date) -> tuple:
        after = (day + dt.timedelta(days=32)).replace(day=1)
        between = lambda df, a, b: df.where((F.col("date") >= wall_time(a)) & (F.col("date") < wall_time(b)))
        train = between(known_on(enriched, F.lit(day)), day - dt.timedelta(days=window_days), day)
        test = between(enriched.where(F.col("valid_to").isNull()), day, after)
        sizes = test.agg(F.count("*"), F.count_if(PRESET.label)).first()
        return (day, train.count(), *sizes, *backtest_month(train, test, trees, depth))

    with ThreadPool(MONTHS_AT_ONCE) as pool:
        rows = pool.map(inheritable_thread_target(spark)(month), month_starts(first, last), chunksize=1)
    return spark.createDataFrame(
        rows, "month date, train_rows long, test_rows long, test_arrests long, mcc double, auc double")

"""The preparation run as rerunnable stages.

enriched -> split -> outliers -> encoded -> scaled -> balanced -> ml_ready

Each stage reads the previous stage's snapshot, writes its own under
``<root>/<stage>/run_date=<date>`` and records its numbers in the run-metrics
table. A finished stage is never recomputed, so a run stopped anywhere resumes
where it stopped, and every stage reads a materialized input instead of
recomputing the whole lineage.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from fractions import Fraction

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patrolgrid.config import PRESET, PrepConfig
from patrolgrid.operators import cleaning, sampling, selection
from patrolgrid.operators.encoding import CategoryEncoder, StandardScaler, null_violations
from patrolgrid.operators.neighbours import nearest_neighbours
from patrolgrid.operators.resampling import smote_rows, undersample
from patrolgrid.plans.enrichment import ENRICHED_COLUMNS, enrich
from patrolgrid.plans.reports import raw_profile_of
from patrolgrid.session import job_root, materialize
from patrolgrid.sources import tables
from patrolgrid.sources.runlog import log_metrics
from patrolgrid.sources.storage import path_exists, read_snapshot, snapshot_done, write_snapshot

RUN_DATE = "2026-01-01"
SPLIT_COLUMNS = [
    "id", "split", "iucr", "primary_type", "location_description", "arrest", "domestic", "beat", "district",
    "ward", "community_area", "fbi_code", "x_coordinate", "y_coordinate", "distance_crime_to_police_station",
    "nearest_police_station_district", "nearest_police_station_district_name", "season", "day_of_week", "day_time",
]


class TrainingInputError(ValueError):
    """Raised with the violations table's rows when a pair cannot be scaled or balanced."""


@dataclass
class PrepRun:
    """One preparation run over a raw report table, writing under ``root``."""

    spark: SparkSession
    root: str
    raw: DataFrame
    stations: DataFrame
    run_date: str = RUN_DATE
    cfg: PrepConfig = field(default_factory=lambda: PRESET)

    @classmethod
    def over_source(cls, spark: SparkSession, source: str, run_date: str = RUN_DATE) -> PrepRun:
        return cls(spark, job_root(spark, "prep", source), tables.incident_reports(spark, source),
                   tables.stations(spark, source), run_date)

    # ------------------------------------------------------------------ helpers
    @property
    def run_name(self) -> str:
        return f"prep_{self.run_date}"

    def _done(self, stage: str) -> bool:
        return snapshot_done(self.spark, self.root, stage, self.run_date)

    def _read(self, stage: str) -> DataFrame:
        return read_snapshot(self.spark, self.root, stage, self.run_date)

    def _write(self, df: DataFrame, stage: str) -> DataFrame:
        """Write a stage, counting its rows on the way, and log the counts."""
        rows = Observation()
        test = F.count_if(F.col("split") == "test") if "split" in df.columns else F.lit(0)
        write_snapshot(df.observe(rows, F.count("*").alias("rows"), test.alias("test_rows")), self.root, stage, self.run_date)
        counts = [(rows.get["rows"], rows.get["test_rows"], len(feature_columns(df)))]
        log_metrics(self.spark.createDataFrame(counts, "rows long, test_rows long, features long"), self.root,
                    self.run_name, stage)
        return self._read(stage)

    def counts(self, stage: str) -> tuple[int, int, int]:
        """Rows, rows of the test side and features of a written stage, as logged by ``_write``."""
        names = ["rows", "test_rows", "features"]
        logged = self.spark.read.parquet(f"{self.root}/run_metrics").where(
            (F.col("run_name") == self.run_name) & (F.col("stage") == stage) & F.col("metric").isin(names))
        found = dict(logged.groupBy("metric").agg(F.max_by("value", "logged_at")).collect())
        if len(found) < len(names):  # stopped between writing and logging
            stored = self._read(stage)
            test = F.count_if(F.col("split") == "test") if "split" in stored.columns else F.lit(0)
            return (*stored.agg(F.count("*"), test).first(), len(feature_columns(stored)))
        return tuple(int(found[name]) for name in names)

    def _state_path(self, name: str) -> str:
        return f"{self.root}/state/{name}/run_date={self.run_date}"

    # ------------------------------------------------------------------ stages
    def enriched(self) -> DataFrame:
        if not self._done("enriched"):
            log_metrics(raw_profile_of(self.raw), self.root, self.run_name, "raw")
            self._write(enrich(self.raw, self.stations), "enriched")
        return self._read("enriched").select(*ENRICHED_COLUMNS)

    def completed(self) -> DataFrame:
        """Steps before the split: de-duplicate, fill, complete, drop text."""
        cfg = self.cfg
        if not self._done("deduplicated"):
            write_snapshot(cleaning.drop_duplicate_rows(self.enriched(), "id")[0], self.root, "deduplicated", self.run_date)
        dedup = self._read("deduplicated")
        filled = cleaning.fill_constant(dedup, cfg.constant_fill, cfg.fill_value)
        medians = cleaning.median_fill_values(dedup, cfg.median_fill)
        filled = cleaning.fill_median(filled, medians)
        return cleaning.drop_incomplete(filled).drop(*cfg.drop_before_split)

    def split(self) -> DataFrame:
        if not self._done("split"):
            cfg = self.cfg
            split = sampling.exact_split(self.completed(), "id", cfg.label, cfg.test_share, cfg.split_seed)
            out = self._write(split.select(*SPLIT_COLUMNS), "split")
            log_metrics(split_report_of(out, cfg.label), self.root, self.run_name, "split_report")
        return self._read("split").select(*SPLIT_COLUMNS)

    def outliers(self) -> DataFrame:
        if not self._done("outliers"):
            cfg = self.cfg
            pair = self.split()
            col = cfg.outlier_column
            st = pair.where((F.col("split") == "train") & F.col(col).isNotNull()).agg(
                F.avg(col).alias("m"), F.stddev_samp(col).alias("s")
            ).first()
            if st["s"] is None:
                kept = pair.where(F.lit(False))
                lo = hi = None
            else:
                lo, hi = st["m"] - cfg.outlier_n_std * st["s"], st["m"] + cfg.outlier_n_std * st["s"]
                kept = pair.where(F.col(col).between(lo, hi))
            out = self._write(kept, "outliers")
            before = pair.groupBy("split").count().withColumnRenamed("count", "before")
            after = out.groupBy("split").count().withColumnRenamed("count", "after")
            rep = before.join(after, "split", "left").select(
                F.sum(F.when(F.col("split") == "train", F.col("before") - F.coalesce("after", F.lit(0)))).alias("train_removed"),
                F.sum(F.when(F.col("split") == "test", F.col("before") - F.coalesce("after", F.lit(0)))).alias("test_removed"),
            ).withColumns({"lower_bound": F.lit(lo).cast("double"), "upper_bound": F.lit(hi).cast("double")})
            log_metrics(rep, self.root, self.run_name, "outlier_report")
        return self._read("outliers").select(*SPLIT_COLUMNS)

    def encoder(self) -> CategoryEncoder:
        path = self._state_path("encoder")
        if path_exists(self.spark, path + "/meta/_SUCCESS"):
            return CategoryEncoder.load(self.spark, path)
        cfg = self.cfg
        train = self.outliers().where(F.col("split") == "train")
        enc = CategoryEncoder.fit(
            train, log_column=cfg.log_column, cyclic_column=cfg.cyclic_column, onehot_columns=cfg.onehot_columns,
            tag_columns=cfg.boolean_tag_columns, frequency_columns=cfg.frequency_columns,
        )
        enc.save(path)
        return CategoryEncoder.load(self.spark, path)

    def encoded(self) -> DataFrame:
        if not self._done("encoded"):
            enc = self.encoder()
            enc_df = enc.transform(self.outliers())
            cols = ["id", "split", self.cfg.label, "x_coordinate", "y_coordinate",
                    "distance_crime_to_police_station", *enc.output_columns()]
            self._write(enc_df.select(*cols), "encoded")
        return self._read("encoded")

    def violations(self) -> DataFrame:
        return training_input_violations_of(self.encoded(), self.cfg.label)

    def scaler(self) -> StandardScaler:
        path = self._state_path("scaler")
        if path_exists(self.spark, path + "/_SUCCESS"):
            return StandardScaler.load(self.spark, path)
        train = self.encoded().where(F.col("split") == "train")
        sc = StandardScaler.fit(train, self.cfg.scaled_columns)
        sc.save(self.spark, path)
        return sc

    def scaled(self) -> DataFrame:
        if not self._done("scaled"):
            enc = self.encoded()
            bad = null_violations(enc, enc.columns).collect()
            if bad:
                raise TrainingInputError(
                    "missing values in columns: " + ", ".join(sorted({r["column_name"] for r in bad}))
                )
            self._write(self.scaler().transform(enc), "scaled")
        return self._read("scaled")

    def features(self) -> list[str]:
        return feature_columns(self.scaled())

    def minority_train(self) -> tuple[DataFrame, object, int, int]:
        """Minority-class train rows (ties: false), the class value and both sizes."""
        label = self.cfg.label
        train = self.scaled().where(F.col("split") == "train")
        counts = sampling.class_counts(train, label)
        n_false, n_true = counts.get(False, 0), counts.get(True, 0)
        minority = True if n_true < n_false else False
        return train.where(F.col(label) == F.lit(minority)), minority, counts.get(minority, 0), counts.get(not minority, 0)

    def neighbours(self) -> DataFrame:
        """The nearest other minority rows of each minority row, found once for all that need them."""
        if not self._done("neighbours"):
            rows, _, size, _ = self.minority_train()
            if size < self.cfg.smote_neighbours + 1:
                raise TrainingInputError(
                    f"need at least {self.cfg.smote_neighbours + 1} minority rows, found {size}")
            write_snapshot(nearest_neighbours(rows, "id", self.features(), self.cfg.smote_neighbours), self.root,
                           "neighbours", self.run_date)
        return self._read("neighbours")

    def balanced(self) -> DataFrame:
        if not self._done("balanced"):
            out = self._write(self._balance(), "balanced")
            before = self.scaled().where(F.col("split") == "train")
            rep = balance_report_of(before, out, self.cfg.label)
            for stage in ("before", "after"):
                log_metrics(rep.where(F.col("stage") == stage).drop("stage"), self.root, self.run_name,
                            f"balance_{stage}")
        return self._read("balanced")

    def _balance(self) -> DataFrame:
        cfg = self.cfg
        label = cfg.label
        train = self.scaled().where(F.col("split") == "train")
        v = training_input_violations_of(train, label)
        bad = v.collect()
        if bad:
            raise TrainingInputError("cannot balance: " + "; ".join(
                f"{r['check']} {r['column_name']}" for r in bad))
        feats = self.features()
        counts = sampling.class_counts(train, label)
        if len(counts) < 2:
            raise TrainingInputError("balancing needs both classes in train")
        (maj, n_maj), (mino, n_min) = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
        real = train.select("id", label, *[F.col(c).cast("double").alias(c) for c in feats]).withColumn(
            "is_synthetic", F.lit(False)
        )
        target = math.floor(Fraction(str(cfg.smote_ratio)) * n_maj)
        parts = real
        m_after = n_min
        if n_min < target:
            minority = real.where(F.col(label) == F.lit(mino))
            synth = smote_rows(minority, "id", feats, self.neighbours(), target - n_min, cfg.balance_seed)
            synth = synth.select(F.lit(None).cast("long").alias("id"), F.lit(mino).alias(label), *feats,
                                 F.lit(True).alias("is_synthetic"))
            parts = parts.unionByName(synth)
            m_after = target
        parts = materialize(parts)
        keep = min(n_maj, math.floor(Fraction(m_after) / Fraction(str(cfg.undersample_ratio))))
        return undersample(parts, "id", label, maj, keep, cfg.balance_seed, n_maj).select(
            "id", label, *feats, "is_synthetic"
        )

    def mi_scores(self) -> DataFrame:
        path = self._state_path("mi_scores")
        if not path_exists(self.spark, path + "/_SUCCESS"):
            cfg = self.cfg
            bal = self.balanced()
            cands = [c for c in feature_columns(bal) if c not in cfg.correlated_drop]
            mi = selection.mutual_information(bal, cands, cfg.label, cfg.mi_neighbours, cfg.mi_seed)
            ranked = rank_selected(mi, cfg.mi_threshold)
            ranked.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def ml_ready(self) -> tuple[DataFrame, DataFrame]:
        cfg = self.cfg
        if not (self._done("ml_ready_train") and self._done("ml_ready_test")):
            chosen = [r["feature"] for r in self.mi_scores().where("selected").orderBy("rank").collect()]
            bal = self.balanced()
            test = self.scaled().where(F.col("split") == "test")
            self._write(bal.select(*chosen, cfg.label), "ml_ready_train")
            self._write(test.select(*chosen, F.col(cfg.label)), "ml_ready_test")
            report = selection_report_of(self.mi_scores(), cfg.correlated_drop)
            log_metrics(report, self.root, self.run_name, "selection_report")
            report.select("selected_list", "dropped_list").write.mode("overwrite").json(
                self._state_path("selected_features"))
        return self._read("ml_ready_train"), self._read("ml_ready_test")


# ---------------------------------------------------------------------- shared pieces


def feature_columns(df: DataFrame, non_features=("id", "split", "arrest", "is_synthetic", "run_date")) -> list[str]:
    return [c for c in df.columns if c not in non_features]


def split_report_of(pair: DataFrame, label: str) -> DataFrame:
    """One row: side sizes, train share and class percents per side."""
    y = F.col(label)
    tr, te = F.col("split") == "train", F.col("split") == "test"
    a = pair.agg(
        F.count_if(tr).alias("train_size"), F.count_if(te).alias("test_size"),
        F.count_if(tr & y).alias("_tp"), F.count_if(te & y).alias("_ep"),
    )

    def pct(num, den):
        return F.when(F.col(den) > 0, F.lit(100.0) * F.col(num) / F.col(den))

    return a.select(
        "train_size", "test_size",
        F.when(F.col("train_size") + F.col("test_size") > 0,
               F.col("train_size") / (F.col("train_size") + F.col("test_size"))).alias("train_share"),
        pct("_tp", "train_size").alias("train_arrest_pct"),
        F.when(F.col("train_size") > 0, F.lit(100.0) - F.lit(100.0) * F.col("_tp") / F.col("train_size")).alias(
            "train_no_arrest_pct"),
        pct("_ep", "test_size").alias("test_arrest_pct"),
        F.when(F.col("test_size") > 0, F.lit(100.0) - F.lit(100.0) * F.col("_ep") / F.col("test_size")).alias(
            "test_no_arrest_pct"),
    )


def training_input_violations_of(pair: DataFrame, label: str) -> DataFrame:
    """(check, column_name, split, rows): a missing label, non-numeric features,
    and NULL counts per column and side."""
    spark = pair.sparkSession
    schema = "check string, column_name string, split string, rows long"
    rows = []
    if label not in pair.columns:
        rows.append(("missing_label", label, None, None))
    numeric = ("integer", "long", "double", "float", "short", "byte", "decimal")
    for f in pair.schema.fields:
        if f.name in ("id", "split", label):
            continue
        if f.dataType.typeName() not in numeric:
            rows.append(("non_numeric", f.name, None, None))
    static = spark.createDataFrame(rows, schema)
    nulls = null_violations(pair, pair.columns).select(
        F.lit("nulls").alias("check"), "column_name", "split", "rows"
    )
    return static.unionByName(nulls)


def rank_selected(mi: DataFrame, threshold: float) -> DataFrame:
    """Mark features scoring strictly above ``threshold`` and rank them (mi
    descending, then name); the list of features is small, so one window."""
    from pyspark.sql import Window

    sel = mi.withColumn("selected", F.col("mi") > F.lit(threshold))
    w = Window.partitionBy("selected").orderBy(F.col("mi").desc(), F.col("feature"))
    return sel.withColumn("rank", F.when(F.col("selected"), F.row_number().over(w)).cast("int")).select(
        "feature", "mi", "selected", "rank"
    )


def selection_report_of(scores: DataFrame, correlated: Sequence[str]) -> DataFrame:
    """One row: how many features were kept and dropped, and which. ``correlated`` ones were dropped unscored."""
    unscored = scores.sparkSession.createDataFrame([(c,) for c in correlated], "feature string")
    every = scores.unionByName(unscored, allowMissingColumns=True).withColumn("selected", F.coalesce("selected", F.lit(False)))
    kept = F.array_sort(F.collect_list(F.when(F.col("selected"), F.struct("rank", "feature"))))
    dropped = F.array_sort(F.collect_list(F.when(~F.col("selected"), F.col("feature"))))
    found = every.agg(kept["feature"].alias("selected_list"), dropped.alias("dropped_list"))
    n_kept, n_dropped = F.size("selected_list"), F.size("dropped_list")
    return found.select(
        (n_kept + n_dropped).alias("original_features"), n_kept.alias("selected_features"),
        n_dropped.alias("dropped_features"),
        F.coalesce(F.try_divide(100.0 * n_dropped, n_kept + n_dropped), F.lit(0.0)).alias("feature_reduction_pct"),
        "selected_list", "dropped_list")


# ---------------------------------------------------------------------- jobs


def selection_report(spark: SparkSession, source: str) -> DataFrame:
    """What feature selection kept, best first, and what it dropped."""
    run = PrepRun.over_source(spark, source)
    run.ml_ready()
    return selection_report_of(run.mi_scores(), run.cfg.correlated_drop)


def preprocess_and_split(spark: SparkSession, source: str) -> DataFrame:
    """De-duplicate, fill and complete the enriched incidents, then split them into
    an exact 80/20 pair stratified by arrest; writes both sides and a split report."""
    return PrepRun.over_source(spark, source).split()


def random_split(spark: SparkSession, source: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded unstratified split of current reports with exactly ceil(share * n) test rows."""
    from patrolgrid.operators.versions import current_reports

    cur = materialize(current_reports(tables.incident_reports(spark, source)).select("id"))
    return sampling.exact_split(cur, "id", None, test_share, seed).select("id", "split")


def approx_stratified_split(spark: SparkSession, source: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Each completed row to test independently with probability 0.2, seeded by id;
    no counting pass, for very large inputs."""
    done = PrepRun.over_source(spark, source).completed()
    return sampling.approx_split(done, "id", test_share, seed).select("id", "split")


def split_report(spark: SparkSession, source: str) -> DataFrame:
    """Sizes, train share and class percentages of each side of the split."""
    return split_report_of(PrepRun.over_source(spark, source).split(), "arrest")


def fitted_outlier_filter(spark: SparkSession, source: str) -> DataFrame:
    """Both sides filtered by distance bounds fitted on train only."""
    return PrepRun.over_source(spark, source).outliers()


def encode_train_test(spark: SparkSession, source: str) -> DataFrame:
    """The filtered pair as numeric features from encoders fitted on train."""
    return PrepRun.over_source(spark, source).encoded()


def standardize_train_test(spark: SparkSession, source: str) -> DataFrame:
    """Coordinates and log distance standardized with train statistics."""
    return PrepRun.over_source(spark, source).scaled()


def training_input_violations(spark: SparkSession, source: str) -> DataFrame:
    """What would stop the encoded pair from being scaled or balanced."""
    return PrepRun.over_source(spark, source).violations()


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Pairwise Pearson correlation of the scaled train side's numeric features."""
    train = PrepRun.over_source(spark, source).scaled().where(F.col("split") == "train")
    numeric = ("integer", "long", "double", "float", "short", "byte", "decimal")
    cols = [f.name for f in train.schema.fields if f.name != "id" and f.dataType.typeName() in numeric]
    return selection.correlation_pairs(train, cols)


def balance_training_set(spark: SparkSession, source: str) -> DataFrame:
    """The train side rebalanced by SMOTE to half the majority, then undersampled to 0.8."""
    return PrepRun.over_source(spark, source).balanced()


def balance_report_of(before: DataFrame, after: DataFrame, label: str) -> DataFrame:
    """Rows per class before and after balancing, with percents, ratio and change."""
    def stage(df, name):
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~F.col(label)).alias("no_arrest_rows"),
            F.count_if(F.col(label)).alias("arrest_rows"),
        ).withColumn("stage", F.lit(name))

    both = stage(before, "before").unionByName(stage(after, "after"))
    before_rows = before.select(F.count(F.lit(1))).scalar()

    def pct(c):
        return F.when(F.col("rows") > 0, F.lit(100.0) * F.col(c) / F.col("rows"))

    return both.select(
        "stage", "rows", "no_arrest_rows", "arrest_rows",
        pct("no_arrest_rows").alias("no_arrest_pct"), pct("arrest_rows").alias("arrest_pct"),
        F.when(F.col("no_arrest_rows") > 0, F.col("arrest_rows") / F.col("no_arrest_rows")).alias("ratio"),
        F.when(F.col("stage") == "after",
               F.when(before_rows > 0, F.lit(100.0) * (F.col("rows") - before_rows) / before_rows)
               .otherwise(F.lit(0.0))).alias("change_pct"),
    )


def balance_report(spark: SparkSession, source: str) -> DataFrame:
    """Train-side size and class mix before and after balancing."""
    run = PrepRun.over_source(spark, source)
    return balance_report_of(run.scaled().where(F.col("split") == "train"), run.balanced(), "arrest")


def minority_nearest_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """Exact five nearest other minority rows of every minority train row."""
    return PrepRun.over_source(spark, source).neighbours()


def approx_minority_neighbours(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """Approximate five nearest minority neighbours (the eight groups nearest to each row only)."""
    run = PrepRun.over_source(spark, source)
    return nearest_neighbours(run.minority_train()[0], "id", run.features(), k, probes=8)


def select_features_by_mi(spark: SparkSession, source: str) -> DataFrame:
    """Mutual-information scores of the candidate features and the selection;
    writes the ML-ready pair (selected features best first, label last)."""
    run = PrepRun.over_source(spark, source)
    run.ml_ready()
    return run.mi_scores()


def binned_mutual_information(spark: SparkSession, source: str, bins: int = 20) -> DataFrame:
    """Cheap MI of each candidate feature with arrest from equal-width train bins."""
    from pyspark.sql import Window

    run = PrepRun.over_source(spark, source)
    bal = run.balanced()
    cands = [c for c in feature_columns(bal) if c not in run.cfg.correlated_drop]
    mi = selection.binned_mutual_information(bal, cands, "arrest", bins)
    w = Window.orderBy(F.col("mi").desc(), F.col("feature"))
    return mi.withColumn("rank", F.row_number().over(w).cast("int"))

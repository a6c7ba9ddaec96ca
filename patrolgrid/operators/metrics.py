"""Classification metrics as aggregations.

Counting metrics (confusion matrix, accuracy, weighted precision/recall/F1,
Matthews correlation) come from four conditional counts per group: one partial
aggregation, no sort. Ranking metrics (average precision, exact ROC AUC) need
running sums in score order; these run on the table of distinct scores, split
into score buckets per group so that no group, however large, becomes a
single sorted task: bucket totals give each bucket's offset, and only the rows of
one bucket are sorted together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 4096


def confusion_counts(df: DataFrame, group: Sequence[str], label: str, prediction: str) -> DataFrame:
    """Per group: tp, tn, fp, fn as longs (rows with NULL label or prediction are ignored)."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*group).agg(
        F.count_if(y & p).alias("tp"),
        F.count_if(~y & ~p).alias("tn"),
        F.count_if(~y & p).alias("fp"),
        F.count_if(y & ~p).alias("fn"),
    )


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def count_metrics(counts: DataFrame) -> DataFrame:
    """Add rows, accuracy, weighted precision/recall/F1 and MCC to confusion counts.

    Precision of a class never predicted is 0; F1 is 0 when precision and recall
    are both 0; MCC is 0 when its denominator is 0. All arithmetic is in double,
    so products of large counts cannot overflow.
    """
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    p_true, r_true = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p_false, r_false = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f_true = _safe_div(2 * p_true * r_true, p_true + r_true)
    f_false = _safe_div(2 * p_false * r_false, p_false + r_false)
    sup_true, sup_false = tp + fn, tn + fp
    denom = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return counts.withColumns(
        {
            "rows": n.cast("long"),
            "accuracy": _safe_div(tp + tn, n),
            "precision": _safe_div(p_true * sup_true + p_false * sup_false, n),
            "recall": _safe_div(r_true * sup_true + r_false * sup_false, n),
            "f1": _safe_div(f_true * sup_true + f_false * sup_false, n),
            "mcc": _safe_div(tp * tn - fp * fn, denom),
        }
    )


def classification_report_rows(counts: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group: rows ``false``, ``true``, ``accuracy``, ``macro avg``, ``weighted avg``."""
    tp, tn, fp, fn = (F.col(c).cast("double") for c in ("tp", "tn", "fp", "fn"))
    n = tp + tn + fp + fn
    p_true, r_true = _safe_div(tp, tp + fp), _safe_div(tp, tp + fn)
    p_false, r_false = _safe_div(tn, tn + fn), _safe_div(tn, tn + fp)
    f_true = _safe_div(2 * p_true * r_true, p_true + r_true)
    f_false = _safe_div(2 * p_false * r_false, p_false + r_false)
    s_true, s_false = tp + fn, tn + fp
    acc = _safe_div(tp + tn, n)
    none = F.lit(None).cast("double")

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row("false", p_false, r_false, f_false, s_false),
        row("true", p_true, r_true, f_true, s_true),
        row("accuracy", none, none, acc, n),
        row("macro avg", (p_false + p_true) / 2, (r_false + r_true) / 2, (f_false + f_true) / 2, n),
        row("weighted avg", _safe_div(p_false * s_false + p_true * s_true, n),
            _safe_div(r_false * s_false + r_true * s_true, n),
            _safe_div(f_false * s_false + f_true * s_true, n), n),
    )
    return counts.select(*group, F.inline(rows))


def score_ladder(df: DataFrame, group: Sequence[str], score: str, label: str,
                 buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Distinct scores per group in descending order with cumulative counts.

    Returns ``group..., score, pos, cnt, cum_pos, cum_cnt, total_pos, total_cnt``
    where the cumulative counts include every row with a score >= this one.
    """
    g = list(group)
    per_score = df.where(F.col(score).isNotNull() & F.col(label).isNotNull()).groupBy(
        *g, F.col(score).alias("score")
    ).agg(F.count_if(F.col(label)).alias("pos"), F.count(F.lit(1)).alias("cnt"))
    rng = per_score.groupBy(*g).agg(F.min("score").alias("_lo"), F.max("score").alias("_hi"))
    width = F.col("_hi") - F.col("_lo")
    # bucket 0 holds the highest scores
    bucket = F.when(width > 0, F.least(
        F.floor((F.col("_hi") - F.col("score")) / width * buckets), F.lit(buckets - 1)
    )).otherwise(F.lit(0)).cast("int")
    tagged = per_score.join(rng, g).withColumn("_b", bucket).drop("_lo", "_hi")
    btot = tagged.groupBy(*g, "_b").agg(F.sum("pos").alias("_bp"), F.sum("cnt").alias("_bc"))
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    wt = Window.partitionBy(*g)
    offsets = btot.select(
        *g, "_b",
        F.coalesce(F.sum("_bp").over(wb), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bc").over(wb), F.lit(0)).alias("_oc"),
        F.sum("_bp").over(wt).alias("total_pos"),
        F.sum("_bc").over(wt).alias("total_cnt"),
    )
    wi = Window.partitionBy(*g, "_b").orderBy(F.col("score").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return tagged.join(offsets, [*g, "_b"]).select(
        *g, "score", "pos", "cnt",
        (F.col("_op") + F.sum("pos").over(wi)).alias("cum_pos"),
        (F.col("_oc") + F.sum("cnt").over(wi)).alias("cum_cnt"),
        "total_pos", "total_cnt",
    )


def average_precision(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Per group: rows, positives and AP = sum over distinct scores (descending) of
    (recall gain) x precision at that score; NULL when there is no positive."""
    lad = score_ladder(df, group, score, label)
    return lad.groupBy(*group).agg(
        F.first("total_cnt").alias("rows"),
        F.first("total_pos").alias("positives"),
        F.sum(F.col("pos") * F.col("cum_pos") / F.col("cum_cnt")).alias("_s"),
    ).select(
        *group, F.col("rows").cast("long"), F.col("positives").cast("long"),
        F.when(F.col("positives") > 0, F.col("_s") / F.col("positives")).alias("ap"),
    )


def roc_auc(df: DataFrame, group: Sequence[str], score: str, label: str) -> DataFrame:
    """Per group: positives, negatives and the exact ROC AUC with ties counted as
    one half; NULL when a class is absent."""
    lad = score_ladder(df, group, score, label)
    neg = F.col("cnt") - F.col("pos")
    above = F.col("cum_pos") - F.col("pos")
    return lad.groupBy(*group).agg(
        F.first("total_pos").alias("positives"),
        (F.first("total_cnt") - F.first("total_pos")).alias("negatives"),
        F.sum(neg * (above + F.col("pos") * 0.5)).alias("_s"),
    ).select(
        *group, F.col("positives").cast("long"), F.col("negatives").cast("long"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_s") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
    )


def roc_auc_binned(df: DataFrame, group: Sequence[str], score: str, label: str,
                   bins: int = 10000) -> DataFrame:
    """Approximate ROC AUC from scores in [0, 1] rounded into ``bins`` equal bins.

    Only pairs falling in the same bin are mis-ordered, so the error is at most
    half the share of (positive, negative) pairs sharing a bin. Cost: one
    aggregation to at most ``bins`` rows per group.
    """
    binned = df.withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col(score) * bins), F.lit(0)), F.lit(bins - 1)).cast("double")
    )
    return roc_auc(binned, group, "_bin", label).select(*group, "auc")

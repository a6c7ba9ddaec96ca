"""Exact order statistics without sorting a whole column in one task.

The k-th smallest value is found by narrowing: each pass counts the candidate
rows per equal-width bin of the current range (a partial aggregation to at most
``bins`` rows), keeps only the bin holding rank k, and repeats. When few
candidates remain they are fetched sorted. Memory is bounded by ``bins`` and
``fetch_limit`` whatever the table size; each pass is one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 4096
FETCH_LIMIT = 50000


def kth_smallest(df: DataFrame, column: str, k: int, bins: int = BINS, fetch_limit: int = FETCH_LIMIT) -> float:
    """The k-th smallest (0-based) non-NULL value of ``column``."""
    v = F.col(column).cast("double")
    cand = df.where(v.isNotNull()).select(v.alias("_v"))
    while True:
        s = cand.agg(F.count("*").alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
        if s["n"] == 0 or k >= s["n"]:
            raise ValueError(f"rank {k} out of range for {s['n']} values")
        if s["lo"] == s["hi"]:
            return float(s["lo"])
        if s["n"] <= fetch_limit:
            vals = [r["_v"] for r in cand.orderBy("_v").collect()]  # bounded by fetch_limit
            return float(vals[k])
        lo, hi = float(s["lo"]), float(s["hi"])
        b = F.least(F.floor((F.col("_v") - F.lit(lo)) / F.lit(hi - lo) * bins), F.lit(bins - 1)).cast("int")
        counts = sorted(
            (r["b"], r["c"]) for r in cand.groupBy(b.alias("b")).agg(F.count("*").alias("c")).collect()
        )  # at most `bins` rows
        below = 0
        for bin_id, c in counts:
            if k < below + c:
                k -= below
                cand = cand.where(b == F.lit(bin_id))
                break
            below += c


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median of the non-NULL values; the mean of the middle two for an even count."""
    n = df.where(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    lo = kth_smallest(df, column, (n - 1) // 2)
    hi = lo if n % 2 == 1 else kth_smallest(df, column, n // 2)
    return (lo + hi) / 2.0

"""Seeded sampling with exact sizes under any partitioning.

Every row gets a uniform 62-bit hash of (seed, key). Taking "the first q rows of
a class in hash order" gives a seeded random sample of exactly q rows whose
membership does not depend on partitioning. The rank is found without sorting a
class in one task: rows are counted per hash prefix (one bounded aggregation per
level), the prefix where the quota falls is narrowed level by level, and only
the rows of the final prefix (at most ``border_limit``) are ranked by a window.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 62
LEVEL_BITS = 16
#: Few enough that the task which ranks them is never longer than the others.
BORDER_LIMIT = 10_000
MAX_CLASSES = 10_000


def row_hash(key, seed: int) -> Column:
    """Uniform non-negative 62-bit hash of (seed, key)."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(seed), k).bitwiseAND(F.lit((1 << HASH_BITS) - 1))


def unit_uniform(key, seed: int) -> Column:
    """Uniform double in [0, 1) from (seed, key)."""
    return F.shiftright(row_hash(key, seed), HASH_BITS - 53).cast("double") / F.lit(float(1 << 53))


def class_counts(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} classes in {label}")
    return {r[label]: r["count"] for r in rows}


def _lit(v) -> Column:
    return F.lit(v)


def select_by_quota(df: DataFrame, key: str, label: str | None, quotas: dict, seed: int,
                    sizes: dict, out: str = "_selected", border_limit: int = BORDER_LIMIT) -> DataFrame:
    """Add boolean ``out``: true for the first ``quotas[c]`` rows of each class c
    in (hash, key) order, given the class ``sizes``. ``label=None`` treats the
    table as one class ``None``."""
    h = row_hash(key, seed)
    cls = F.col(label) if label else F.lit(True)
    qmap = {(True if label is None else c): q for c, q in quotas.items()}
    tagged = df.withColumn("_h", h)
    # per class: rows with h < lo are in, h >= hi are out, [lo, hi) is the border
    state = {c: [0, 1 << HASH_BITS, q] for c, q in qmap.items()}
    counts = {(True if label is None else c): n for c, n in sizes.items() if (True if label is None else c) in qmap}
    shift = HASH_BITS
    while True:
        cond = None
        for c, (lo, hi, q) in state.items():
            term = (cls == _lit(c)) & (F.col("_h") >= F.lit(lo)) & (F.col("_h") < F.lit(hi))
            cond = term if cond is None else cond | term
        if all(n <= border_limit for n in counts.values()) or shift == 0:
            break
        shift = max(shift - LEVEL_BITS, 0)
        bucket = F.shiftright(F.col("_h"), shift)
        rows = (
            tagged.where(cond).groupBy(cls.alias("_c"), bucket.alias("_b")).count().collect()
        )  # at most classes x 2^LEVEL_BITS rows
        new_counts = {}
        for c in state:
            lo, hi, q = state[c]
            per = sorted((r["_b"], r["count"]) for r in rows if r["_c"] == c)
            below = 0
            for b, n in per:
                if q < below + n:
                    state[c] = [b << shift, (b + 1) << shift, q - below]
                    new_counts[c] = n
                    break
                below += n
            else:
                state[c] = [hi, hi, 0]
                new_counts[c] = 0
        counts = new_counts
    sel = None
    border = None
    for c, (lo, hi, q) in state.items():
        in_c = cls == _lit(c)
        s = in_c & (F.col("_h") < F.lit(lo))
        sel = s if sel is None else sel | s
        bt = in_c & (F.col("_h") >= F.lit(lo)) & (F.col("_h") < F.lit(hi))
        border = bt if border is None else border | bt
    qcol = F.lit(0)
    for c, (lo, hi, q) in state.items():
        qcol = F.when(cls == _lit(c), F.lit(q)).otherwise(qcol)
    decided = tagged.where(~border).withColumn(out, F.coalesce(sel, F.lit(False)))
    w = Window.partitionBy(cls).orderBy("_h", key)
    ranked = tagged.where(border).withColumn(out, F.row_number().over(w) <= qcol)
    return decided.unionByName(ranked).drop("_h")


def split_quotas(counts: dict, test_share: float) -> dict:
    """Test rows per class: ceil(share * n) in total, floor(test * n_c / n) each,
    then one more to the classes with the largest remainders."""
    n = sum(counts.values())
    test = math.ceil(Fraction(str(test_share)) * n)
    base = {c: test * k // n for c, k in counts.items()}
    rem = {c: test * k % n for c, k in counts.items()}
    left = test - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], str(c)))[:left]:
        base[c] += 1
    return base


def exact_split(df: DataFrame, key: str, label: str | None, test_share: float, seed: int,
                out: str = "split") -> DataFrame:
    """Seeded split with exactly ceil(share * n) test rows, stratified by ``label``
    by largest remainder (or unstratified when ``label`` is None).

    A class with a single row cannot be stratified and is an error.
    """
    if label is None:
        counts = {None: df.count()}
    else:
        counts = class_counts(df, label)
        if None in counts:
            raise ValueError(f"{label} holds NULL; fill or drop it before a stratified split")
        ones = [c for c, k in counts.items() if k < 2]
        if ones:
            raise ValueError(f"class {ones} of {label} has a single row; cannot stratify")
    if sum(counts.values()) == 0:
        return df.withColumn(out, F.lit("train"))
    quotas = split_quotas(counts, test_share)
    sel = select_by_quota(df, key, label, quotas, seed, counts, out="_test")
    return sel.withColumn(out, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def approx_split(df: DataFrame, key: str, test_share: float, seed: int, out: str = "split") -> DataFrame:
    """Each row independently to test with probability ``test_share`` (seeded
    hash of the key, so the same input gives the same split everywhere)."""
    return df.withColumn(out, F.when(unit_uniform(key, seed) < test_share, "test").otherwise("train"))

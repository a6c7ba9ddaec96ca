"""Cleaning before the split: whole-row de-duplication, constant and median
fills, and removal of incomplete rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolgrid.operators.quantiles import exact_median


def drop_duplicate_rows(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows equal in every column but ``key`` (NULL equal to NULL) collapse to the
    smallest key. Returns (deduplicated rows, one-row count of removed rows)."""
    others = [c for c in df.columns if c != key]
    g = df.groupBy(*others).agg(F.min(key).alias(key), F.count(F.lit(1)).alias("_copies"))
    removed = g.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicates_removed"))
    return g.select(*df.columns), removed


def fill_constant(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.fillna({c: value for c in present})


def median_fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Exact medians of the columns present (columns with no values are skipped)."""
    out = {}
    for c in columns:
        if c in df.columns:
            m = exact_median(df, c)
            if m is not None:
                out[c] = m
    return out


def fill_median(df: DataFrame, medians: dict[str, float]) -> DataFrame:
    """Fill NULLs with the given medians; filled integer columns become double."""
    return df.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.lit(float(m))) for c, m in medians.items()}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    return df.dropna("any")

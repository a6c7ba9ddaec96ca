"""Data profiles returned as tables: each is one aggregation pass (partial
aggregation before the shuffle), never a driver-side loop over rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, NULL count and percent over all rows; only columns with NULLs.

    Empty text and NaN are values, not NULL.
    """
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    long = counts.unpivot(["_rows"], cols, "column_name", "null_count")
    return long.where(F.col("null_count") > 0).select(
        "column_name",
        F.col("null_count").cast("long").alias("null_count"),
        (F.lit(100.0) * F.col("null_count") / F.col("_rows")).alias("null_percent"),
    )


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count, share and percent of each non-NULL value of ``column``."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count(F.lit(1)).alias("count")
    )
    total = counts.select(F.sum("count")).scalar()
    share = F.col("count") / total
    return counts.select(
        F.col("value").cast("string").alias("value"),
        "count",
        share.alias("share"),
        (F.lit(100.0) * share).alias("percent"),
    )


def distinct_counts(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact numbers of distinct non-NULL values, one output column per entry
    ``{output_name: column}``."""
    return df.agg(*[F.count_distinct(F.col(c)).alias(name) for name, c in columns.items()])


def date_coverage(df: DataFrame, ts: str) -> DataFrame:
    """Least and greatest time and the whole 24-hour periods between them."""
    return (
        df.agg(F.min(ts).alias("first_date"), F.max(ts).alias("last_date"))
        .withColumn(
            "coverage_days",
            F.timestamp_diff("DAY", F.col("first_date"), F.col("last_date")).cast("long"),
        )
    )


def daily_counts(df: DataFrame, ts: str, out: str = "reports") -> DataFrame:
    """Rows per calendar day of ``ts``; days without rows are absent."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(F.col(ts)).alias("day"))
        .agg(F.count(F.lit(1)).alias(out))
    )


def top_values(df: DataFrame, column: str, k: int, order_key=None) -> DataFrame:
    """The ``k`` most frequent non-NULL values: (rank, value, count).

    Counting is a partial-then-final aggregation; the ranking runs on the small
    grouped table and stops after ``k`` rows per partition (window group limit).
    """
    key = order_key if order_key is not None else F.col(column)
    grouped = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("reports"))
    w = Window.orderBy(F.col("reports").desc(), key.asc())
    return (
        grouped.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col("rank").cast("int"), F.col(column).cast("string").alias("value"), "reports")
    )


def top_values_per_group(
    df: DataFrame, group: Sequence[str], column: str, k: int, count_col: str = "reports"
) -> DataFrame:
    """Per group, the ``k`` values of ``column`` with most rows (ties by smaller
    value), with their share of the group's rows."""
    grouped = df.groupBy(*group, column).agg(F.count(F.lit(1)).alias(count_col))
    wg = Window.partitionBy(*group)
    wr = Window.partitionBy(*group).orderBy(F.col(count_col).desc(), F.col(column).asc())
    return (
        grouped.withColumn("_group_total", F.sum(count_col).over(wg))
        .withColumn("rank", F.row_number().over(wr))
        .where(F.col("rank") <= k)
        .withColumn("share", F.col(count_col) / F.col("_group_total"))
        .drop("_group_total")
        .withColumn("rank", F.col("rank").cast("int"))
    )

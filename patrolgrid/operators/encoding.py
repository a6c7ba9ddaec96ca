"""Encoders and a scaler fitted on the train side only.

``fit`` computes all statistics of a stage in as few aggregation passes as
possible; ``transform`` applies them to any table (train, test or scoring
traffic) as column expressions and broadcast joins of small vocabularies.
Fitted state is saved as Parquet/JSON so scoring reuses exactly what training saw.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.functions.calendar import cyclic_weekday_sin

ONEHOT_LIMIT = 1000
BROADCAST_VOCAB_LIMIT = 1_000_000


def _onehot_name(column: str, value) -> str:
    return f"{column}_{str(value).lower().replace(' ', '_')}"


def train_mode(train: DataFrame, column: str):
    """Most frequent non-NULL train value, the smallest on ties."""
    r = train.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(
        F.col("count").desc(), F.col(column).asc()
    ).first()
    return None if r is None else r[column]


@dataclass
class CategoryEncoder:
    """Log transform, weekday sine, one-hot, boolean tags and frequency encoding."""

    log_column: str | None
    cyclic_column: str | None
    cyclic_fill: float | None
    onehot: dict = field(default_factory=dict)  # column -> kept sorted values (first dropped)
    onehot_fill: dict = field(default_factory=dict)  # column -> train mode
    tag_columns: Sequence[str] = ()
    frequency_columns: Sequence[str] = ()
    frequencies: DataFrame | None = None  # (column, value, freq)

    @classmethod
    def fit(cls, train: DataFrame, *, log_column, cyclic_column, onehot_columns, tag_columns,
            frequency_columns) -> CategoryEncoder:
        cyc = train_mode(train, cyclic_column) if cyclic_column in train.columns else None
        onehot, fills = {}, {}
        for c in onehot_columns:
            if c not in train.columns:
                continue
            values = sorted(
                r[c] for r in train.where(F.col(c).isNotNull()).select(c).distinct().limit(ONEHOT_LIMIT + 1).collect()
            )
            if len(values) > ONEHOT_LIMIT:
                raise ValueError(f"{c} has more than {ONEHOT_LIMIT} values; one-hot is not meant for it")
            onehot[c] = values[1:]
            fills[c] = train_mode(train, c)
        freq_cols = [c for c in frequency_columns if c in train.columns]
        freqs = None
        if freq_cols:
            long = train.select(
                F.explode(F.array(*[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in freq_cols
                ])).alias("_kv")
            ).select("_kv.column", "_kv.value")
            counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_n"))
            totals = counts.where(F.col("value").isNotNull()).groupBy("column").agg(F.sum("_n").alias("_t"))
            freqs = (
                counts.where(F.col("value").isNotNull()).join(totals, "column")
                .select("column", "value", (F.col("_n") / F.col("_t")).alias("freq"))
            )
            from patrolgrid.session import materialize

            freqs = materialize(freqs)
        return cls(
            log_column=log_column if log_column in train.columns else None,
            cyclic_column=cyclic_column if cyclic_column in train.columns else None,
            cyclic_fill=None if cyc is None else float(cyc),
            onehot=onehot,
            onehot_fill=fills,
            tag_columns=[c for c in tag_columns if c in train.columns],
            frequency_columns=freq_cols,
            frequencies=freqs,
        )

    def transform(self, df: DataFrame) -> DataFrame:
        out = df
        if self.log_column and self.log_column in out.columns:
            out = out.withColumn(self.log_column, F.log1p(F.col(self.log_column).cast("double")))
        if self.cyclic_column and self.cyclic_column in out.columns:
            d = F.col(self.cyclic_column)
            if self.cyclic_fill is not None:
                d = F.coalesce(d, F.lit(int(self.cyclic_fill)))
            out = out.withColumn(f"{self.cyclic_column}_sin", cyclic_weekday_sin(d))
        for c, kept in self.onehot.items():
            if c not in out.columns:
                continue
            v = F.coalesce(F.col(c), F.lit(self.onehot_fill.get(c)))
            out = out.withColumns(
                {_onehot_name(c, k): F.when(v == F.lit(k), 1.0).otherwise(0.0) for k in kept}
            )
        for c in self.tag_columns:
            if c in out.columns:
                out = out.withColumn(f"{c}_tag", F.coalesce(F.col(c).cast("boolean"), F.lit(False)).cast("int"))
        if self.frequencies is not None:
            vocab = self.frequencies
            small = vocab.count() <= BROADCAST_VOCAB_LIMIT
            for c in self.frequency_columns:
                if c not in out.columns:
                    continue
                m = vocab.where(F.col("column") == c).select(
                    F.col("value").alias(f"_v_{c}"), F.col("freq").alias(f"{c}_freq")
                )
                m = F.broadcast(m) if small else m
                out = out.withColumn(f"_v_{c}", F.col(c).cast("string")).join(m, f"_v_{c}", "left").drop(f"_v_{c}")
                out = out.withColumn(f"{c}_freq", F.coalesce(F.col(f"{c}_freq"), F.lit(0.0)))
        drop = [c for c in [self.cyclic_column, *self.onehot, *self.tag_columns, *self.frequency_columns] if c]
        return out.drop(*[c for c in drop if c in out.columns])

    def output_columns(self) -> list[str]:
        cols = []
        if self.cyclic_column:
            cols.append(f"{self.cyclic_column}_sin")
        for c, kept in self.onehot.items():
            cols += [_onehot_name(c, k) for k in kept]
        cols += [f"{c}_tag" for c in self.tag_columns]
        cols += [f"{c}_freq" for c in self.frequency_columns]
        return cols

    def save(self, path: str) -> None:
        spark = self.frequencies.sparkSession if self.frequencies is not None else SparkSession.active()
        meta = {
            "log_column": self.log_column, "cyclic_column": self.cyclic_column,
            "cyclic_fill": self.cyclic_fill, "onehot": self.onehot, "onehot_fill": self.onehot_fill,
            "tag_columns": list(self.tag_columns), "frequency_columns": list(self.frequency_columns),
        }
        if self.frequencies is not None:
            self.frequencies.write.mode("overwrite").parquet(f"{path}/frequencies")
        # Last, as its presence tells that the encoder is complete.
        spark.createDataFrame([(json.dumps(meta),)], "meta string").write.mode("overwrite").json(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CategoryEncoder:
        meta = json.loads(spark.read.json(f"{path}/meta").first()["meta"])
        freqs = spark.read.parquet(f"{path}/frequencies") if meta["frequency_columns"] else None
        return cls(frequencies=freqs, **meta)


@dataclass
class StandardScaler:
    """``(x - mean) / sd`` with the train mean and population deviation (n divisor);
    a zero deviation counts as 1. Output columns are ``<column>_standardized``."""

    stats: dict  # column -> (mean, sd)

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> StandardScaler:
        cols = [c for c in columns if c in train.columns]
        r = train.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                      *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
        stats = {}
        for i, c in enumerate(cols):
            m, s = r[f"m_{i}"], r[f"s_{i}"]
            stats[c] = (float(m) if m is not None else 0.0,
                        1.0 if s is None or s == 0 or math.isnan(s) else float(s))
        return cls(stats)

    def transform(self, df: DataFrame) -> DataFrame:
        present = [c for c in self.stats if c in df.columns]
        out = df.withColumns(
            {f"{c}_standardized": (F.col(c) - F.lit(self.stats[c][0])) / F.lit(self.stats[c][1]) for c in present}
        )
        return out.drop(*present)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(json.dumps(self.stats),)], "stats string").write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StandardScaler:
        return cls({k: tuple(v) for k, v in json.loads(spark.read.json(path).first()["stats"]).items()})


def null_violations(df: DataFrame, columns: Sequence[str], split: str | None = "split") -> DataFrame:
    """(column_name, split, rows) for each column holding NULLs, per side."""
    grp = [split] if split and split in df.columns else []
    cols = [c for c in columns if c in df.columns and c not in grp]
    counts = df.groupBy(*grp).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = counts.unpivot(grp, cols, "column_name", "rows") if cols else None
    if long is None:
        return df.sparkSession.createDataFrame([], "column_name string, split string, rows long")
    sel = long.where(F.col("rows") > 0)
    return sel.select("column_name", (F.col(split) if grp else F.lit(None).cast("string")).alias("split"),
                      F.col("rows").cast("long"))

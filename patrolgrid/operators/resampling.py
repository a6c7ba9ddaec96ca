"""Class rebalancing: SMOTE oversampling of the minority and exact-size
undersampling of the majority (Chawla et al., 2002)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patrolgrid.operators.sampling import row_hash, select_by_quota, unit_uniform


def smote_rows(minority: DataFrame, key: str, features: Sequence[str], neighbours: DataFrame,
               n_new: int, seed: int) -> DataFrame:
    """``n_new`` synthetic rows ``x + u (nb - x)``: x a minority row, nb one of its
    neighbours (from ``neighbours``: key, rank, neighbour_<key>), u in [0, 1).

    Each minority row seeds ``n_new // m`` rows, and a seeded exact sample of
    ``n_new % m`` rows one more, so the work is spread evenly across rows.
    """
    m = minority.count()
    if n_new <= 0 or m == 0:
        return minority.sparkSession.createDataFrame([], minority.select(*features).schema)
    base, extra = divmod(n_new, m)
    sel = select_by_quota(minority.select(key, *features), key, None, {None: extra}, seed, {None: m})
    per_row = sel.withColumn("_copies", F.lit(base) + F.col("_selected").cast("int")).where("_copies > 0")
    avail = neighbours.groupBy(key).agg(F.count(F.lit(1)).alias("_avail"))
    draws = (
        per_row.join(avail, key)
        .withColumn("_j", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_draw", F.concat_ws(":", F.col(key).cast("string"), F.col("_j").cast("string")))
        .withColumn("rank", (F.pmod(row_hash("_draw", seed + 1), F.col("_avail")) + 1).cast("int"))
        .withColumn("_u", unit_uniform("_draw", seed + 2))
    )
    nb_key = "neighbour_" + key
    nb_feats = minority.select(F.col(key).alias(nb_key), *[F.col(c).alias(f"_nb_{c}") for c in features])
    joined = draws.join(neighbours.select(key, "rank", nb_key), [key, "rank"]).join(nb_feats, nb_key)
    return joined.select(
        *[(F.col(c).cast("double") + F.col("_u") * (F.col(f"_nb_{c}").cast("double") - F.col(c).cast("double"))).alias(c)
          for c in features]
    )


def undersample(df: DataFrame, key: str, label: str, majority, keep: int, seed: int, size: int) -> DataFrame:
    """Keep every row outside the ``majority`` class and an exact seeded sample of
    ``keep`` of its ``size`` rows."""
    maj = df.where(F.col(label) == F.lit(majority))
    rest = df.where(F.col(label) != F.lit(majority))
    picked = select_by_quota(maj, key, None, {None: keep}, seed, {None: size}).where("_selected").drop("_selected")
    return rest.unionByName(picked)

"""Nearest-facility join: a left 1-nearest-neighbour theta join on planar x/y.

Each point gets the facility at the least Euclidean distance (ties to the
smallest facility id) with no distance cap. Two physical strategies, chosen by
the measured size of the facility side:

* **Inline** (up to ``inline_limit`` facilities): the facilities become literals
  of one ``least(struct(distance, id, name), ...)`` expression. The fact table is
  scanned once with no shuffle and no join, inside whole-stage code generation.
* **Grid** (beyond it): an exact multi-resolution grid join. Facilities are
  replicated to the 3x3 cells around their own; points join on their cell; a
  match at distance <= cell width is provably the global nearest. Points without
  one retry with a doubled width, so every point is matched exactly, and only
  the unmatched remainder is carried to the next round.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INLINE_LIMIT = 512


def _usable(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c)


def _facility_rows(facilities: DataFrame, fx: str, fy: str, fid: str, fname: str) -> DataFrame:
    return facilities.where(_usable(F.col(fx)) & _usable(F.col(fy))).select(
        F.col(fx).cast("double").alias("_fx"),
        F.col(fy).cast("double").alias("_fy"),
        F.col(fid).cast("string").alias("_fid"),
        F.col(fname).cast("string").alias("_fname"),
    )


def nearest_facility(
    points: DataFrame,
    facilities: DataFrame,
    *,
    point_x: str,
    point_y: str,
    key: str,
    facility_x: str,
    facility_y: str,
    facility_id: str,
    facility_name: str,
    distance_col: str = "distance",
    id_col: str = "nearest_id",
    name_col: str = "nearest_name",
    inline_limit: int = INLINE_LIMIT,
) -> DataFrame:
    """Add ``distance_col``, ``id_col`` and ``name_col`` to every row of ``points``.

    A point with a NULL coordinate gets NULL in all three. ``key`` must identify
    a point row; it is used only by the grid strategy.
    """
    fac = _facility_rows(facilities, facility_x, facility_y, facility_id, facility_name)
    n_fac = fac.count()
    none_d, none_s = F.lit(None).cast("double"), F.lit(None).cast("string")
    if n_fac == 0:
        return points.withColumns({distance_col: none_d, id_col: none_s, name_col: none_s})
    if n_fac <= inline_limit:
        rows = fac.collect()  # bounded by inline_limit
        px, py = F.col(point_x).cast("double"), F.col(point_y).cast("double")
        cands = [
            F.struct(
                F.sqrt((px - F.lit(r["_fx"])) ** 2 + (py - F.lit(r["_fy"])) ** 2).alias("d"),
                F.lit(r["_fid"]).alias("k"),
                F.lit(r["_fname"]).alias("n"),
            )
            for r in rows
        ]
        best = cands[0] if len(cands) == 1 else F.least(*cands)
        located = _usable(px) & _usable(py)
        return (
            points.withColumn("_nearest", F.when(located, best))
            .withColumns(
                {
                    distance_col: F.col("_nearest.d"),
                    id_col: F.col("_nearest.k"),
                    name_col: F.col("_nearest.n"),
                }
            )
            .drop("_nearest")
        )
    return _grid_nearest(
        points, fac, point_x, point_y, key, distance_col, id_col, name_col
    )


def _grid_nearest(points, fac, point_x, point_y, key, distance_col, id_col, name_col):
    from patrolgrid.session import materialize

    b = fac.agg(
        F.min("_fx").alias("x0"), F.max("_fx").alias("x1"),
        F.min("_fy").alias("y0"), F.max("_fy").alias("y1"), F.count("*").alias("n"),
    ).first()
    area = max((b["x1"] - b["x0"]) * (b["y1"] - b["y0"]), 1.0)
    width = max(math.sqrt(area / b["n"]), 1e-9)
    px, py = F.col(point_x).cast("double"), F.col(point_y).cast("double")
    located = points.where(_usable(px) & _usable(py)).select(
        F.col(key).alias("_pk"), px.alias("_px"), py.alias("_py")
    )
    # each facility is replicated to the 3x3 block of cells around its own
    offsets = F.explode(
        F.array(*[F.struct(F.lit(dx).alias("_dx"), F.lit(dy).alias("_dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    )
    remaining = materialize(located)
    found = []
    while True:
        w = float(width)
        fac_cells = fac.withColumn("_off", offsets).select(
            (F.floor(F.col("_fx") / w) + F.col("_off._dx")).alias("_cx"),
            (F.floor(F.col("_fy") / w) + F.col("_off._dy")).alias("_cy"),
            "_fx", "_fy", "_fid", "_fname",
        )
        pts = remaining.withColumns({"_cx": F.floor(F.col("_px") / w), "_cy": F.floor(F.col("_py") / w)})
        best = (
            pts.join(fac_cells, ["_cx", "_cy"])
            .groupBy("_pk")
            .agg(
                F.min(
                    F.struct(
                        F.sqrt((F.col("_px") - F.col("_fx")) ** 2 + (F.col("_py") - F.col("_fy")) ** 2).alias("d"),
                        F.col("_fid").alias("k"),
                        F.col("_fname").alias("n"),
                    )
                ).alias("_best")
            )
            .where(F.col("_best.d") <= F.lit(w))
        )
        best = materialize(best)
        found.append(best)
        remaining = materialize(remaining.join(best.select("_pk"), "_pk", "left_anti"))
        if remaining.isEmpty():
            break
        width *= 2.0
    matches = found[0]
    for extra in found[1:]:
        matches = matches.unionByName(extra)
    return (
        points.join(matches.withColumnRenamed("_pk", key), key, "left")
        .withColumns(
            {distance_col: F.col("_best.d"), id_col: F.col("_best.k"), name_col: F.col("_best.n")}
        )
        .drop("_best")
    )

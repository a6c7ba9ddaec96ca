"""Feature scoring: mutual information with a discrete label, and correlation.

``mutual_information`` is the nearest-neighbour estimator for a continuous
feature and a discrete label (Ross, "Mutual information between discrete and
continuous data sets", PLoS ONE 2014):

    MI = psi(N) + mean psi(k_i) - mean psi(N_y(i)) - mean psi(m_i), floored at 0,

where the radius of row i is the distance to its k-th nearest row of the same
label, and m_i counts rows of any label strictly inside that radius (itself
included). Each feature is one-dimensional, so neighbours are found in value order,
and m_i is the difference of the ranks of the two interval ends. Features are scaled to unit deviation and given a tiny
seeded jitter so that tied values (one-hot columns are all ties) are ordered.
All features are processed together, split into value buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolgrid.functions.special import digamma
from patrolgrid.operators.sampling import unit_uniform


def _long(df: DataFrame, features: Sequence[str], label: str, row_key: str) -> DataFrame:
    return df.select(
        row_key, F.col(label).alias("_y"),
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("x")) for c in features
        ])).alias("_kv"),
    ).select(row_key, "_y", "_kv.feature", "_kv.x")


def _scaled_points(df: DataFrame, features: Sequence[str], label: str, seed: int, jitter: float) -> DataFrame:
    """``_y`` and ``_p``, the array of all features scaled to unit deviation and jittered, per row with a label."""
    keyed = df.withColumn("_rk", F.monotonically_increasing_id()).where(F.col(label).isNotNull())
    values = [F.col(c).cast("double") for c in features]
    spread = df.where(F.col(label).isNotNull()).agg(
        F.array(*[F.stddev_pop(v) for v in values]), F.array(*[F.avg(F.abs(v)) for v in values])).first()
    parts = []
    for name, value, sd, size in zip(features, values, *spread):
        sd = sd if sd else 1.0
        parts.append(F.struct(F.lit(name).alias("feature"), (value / F.lit(sd)).alias("x"),
                              F.lit(jitter * max(1.0, (size or 0.0) / sd)).alias("step")))

    def jittered(part):
        key = F.concat_ws(":", part["feature"], F.col("_rk").cast("string"))
        normal = F.sqrt(F.lit(-2.0) * F.log(F.greatest(unit_uniform(key, seed), F.lit(1e-300)))) * F.cos(
            F.lit(2 * math.pi) * unit_uniform(key, seed + 1))
        return part["x"] + part["step"] * normal

    return keyed.select(F.col(label).alias("_y"), F.transform(F.array(*parts), jittered).alias("_p"))


def _reach(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted values, the open interval that ends at its k-th nearest other value."""
    far = np.full(k, np.inf)
    padded = np.concatenate([-far, x, far])
    n = len(x)
    near = np.stack([padded[k - j:k - j + n] for j in range(1, k + 1)] + [padded[k + j:k + j + n] for j in range(1, k + 1)])
    gap = np.abs(near - x)
    kth = np.argsort(gap, axis=0, kind="stable")[k - 1]  # the lower of two values equally far
    at, each = kth, np.arange(n)
    r, end = gap[at, each], near[at, each]
    return np.where(at < k, end, x - r), np.where(at < k, x + r, end)


def mutual_information(df: DataFrame, features: Sequence[str], label: str, k: int = 3,
                       seed: int = 42, jitter: float = 1e-10, buckets: int | None = None,
                       rows_per_bucket: int = 1_000_000) -> DataFrame:
    """(feature, mi) in nats for each feature against a discrete label.

    Values of each feature are cut into ``buckets`` ranges at approximate quantiles, and each range is
    sorted in a task of its own. Values travel there once, as bare numbers.

    Only the k lowest and k highest values of a label in a range can have neighbours outside it. They are
    few, whatever the number of rows. Their neighbours are found among the 2k outermost values of
    all ranges, and one more scan counts the rows within their intervals.
    """
    from patrolgrid.session import materialize

    spark = df.sparkSession
    points = materialize(_scaled_points(df, features, label, seed, jitter))
    each = range(len(features))
    present = points.groupBy("_y").agg(F.array(*[F.count(F.get("_p", F.lit(i))) for i in each]).alias("n")).collect()
    labels = [r["_y"] for r in present]
    sizes = np.array([r["n"] for r in present], np.int64).reshape(len(labels), len(features))
    sizes[sizes < 2] = 0  # single-row labels are left out
    if buckets is None:
        buckets = int(min(4096, max(16, -(-int(sizes.sum(0).max(initial=0)) // rows_per_bucket))))
    probs = [i / buckets for i in range(1, buckets)]
    sketched = points.select(F.posexplode("_p").alias("f", "x")).where("x IS NOT NULL").groupBy("f").agg(
        F.percentile_approx("x", probs, max(10000, 10 * buckets)).alias("edges")) if probs else None
    edges = {r["f"]: np.array(r["edges"]) for r in sketched.collect()} if probs else {}
    code = F.coalesce(*[F.when(F.col("_y") == F.lit(y), F.lit(i)) for i, y in enumerate(labels)], F.lit(-1))
    coded = points.select(code.cast("int").alias("y"), "_p")

    def columns(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(feature, labels, values) of the rows that count for each feature."""
        y = batch.column("y").to_numpy()
        values = batch.column("_p").flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
        for f in each:
            used = ~np.isnan(values[:, f]) & (sizes[y, f] > 0)
            yield f, y[used], values[used, f]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, found, lists = [], [], []
            for f, y, x in columns(batch):
                unit = np.searchsorted(edges.get(f, np.zeros(0)), x, side="left") * len(labels) + y
                order = np.argsort(unit, kind="stable")
                unit, first = np.unique(unit[order], return_index=True)
                cells.append(unit // len(labels) * len(features) + f)
                found.append(unit % len(labels))
                lists += np.split(x[order], first[1:]) if len(first) else []
            ends = np.cumsum([0, *map(len, lists)])
            x = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0), *lists])))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(cells).astype(np.int64)), pa.array(
                np.concatenate(found).astype(np.int32)), x], names=["cell", "y", "x"])

    def score(table: pa.Table) -> pa.Table:
        """How many rows have each number of rows in their interval, and the outermost values of each label."""
        f = table["cell"][0].as_py() % len(features)
        y, lists = table["y"].to_numpy(), table["x"].combine_chunks()
        x, y = lists.flatten().to_numpy(), np.repeat(y, lists.value_lengths().to_numpy())
        everything = np.sort(x)
        inside, outer = [np.zeros(0, np.int64)], []
        for label_code in np.unique(y):
            own = np.sort(x[y == label_code])
            low, high = _reach(own, int(min(k, sizes[label_code, f] - 1)))
            inner = slice(k, max(k, len(own) - k))
            inside.append(np.searchsorted(everything, high[inner], "left") - np.searchsorted(everything, low[inner], "right"))
            near_end = np.minimum(np.arange(len(own)), np.arange(len(own))[::-1])
            outer += [(int(label_code), float(v), bool(asks)) for v, asks in zip(
                own[near_end < 2 * k], near_end[near_end < 2 * k] < k)]
        m, rows = np.unique(np.maximum(np.concatenate(inside), 1), return_counts=True)
        blank = [None] * len(m)
        return pa.table({
            "f": pa.array([f] * (len(m) + len(outer)), pa.int32()),
            "m": pa.array([*m.tolist(), *[None] * len(outer)], pa.int64()),
            "rows": pa.array([*rows.tolist(), *[None] * len(outer)], pa.int64()),
            "y": pa.array([*blank, *[o[0] for o in outer]], pa.int32()),
            "x": pa.array([*blank, *[o[1] for o in outer]], pa.float64()),
            "asks": pa.array([*blank, *[o[2] for o in outer]], pa.bool_())})

    dealt = coded.mapInArrow(deal, "cell long, y int, x array<double>")
    scored = materialize(dealt.groupBy("cell").applyInArrow(score, "f int, m long, rows long, y int, x double, asks boolean"))

    low, high = [np.zeros(0)] * len(features), [np.zeros(0)] * len(features)
    outer = scored.where("asks IS NOT NULL").select("f", "y", "x", "asks").toPandas()  # 4k values a label and range at most
    for (f, y), part in outer.sort_values("x", kind="stable").groupby(["f", "y"]):
        asks = part["asks"].to_numpy(bool)
        a, b = _reach(part["x"].to_numpy(), int(min(k, sizes[y, f] - 1)))
        low[f], high[f] = np.append(low[f], a[asks]), np.append(high[f], b[asks])
    starts = np.cumsum([0, *map(len, low)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(starts[-1], np.int64)
        for batch in batches:
            for f, _, x in columns(batch):
                x = np.sort(x)
                total[starts[f]:starts[f + 1]] += np.searchsorted(x, high[f], "left") - np.searchsorted(x, low[f], "right")
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["ask", "m"])

    crossing = coded.mapInArrow(count, "ask long, m long").groupBy("ask").agg(F.greatest(F.sum("m"), F.lit(1)).alias("m"))
    feature_of = F.lit(0)
    for start in starts[1:-1]:
        feature_of = feature_of + (F.col("ask") >= F.lit(int(start))).cast("int")
    counted = scored.where("m IS NOT NULL").select("f", "m", "rows").unionByName(
        crossing.select(feature_of.alias("f"), "m", F.lit(1).cast("long").alias("rows")))
    within = counted.groupBy("f").agg((F.sum(F.col("rows") * digamma(F.col("m"))) / F.sum("rows")).alias("pm"))

    kept = [(f, name, int(n), int(min(k, n - 1))) for f, name in enumerate(features) for n in sizes[:, f] if n]
    per_label = spark.createDataFrame(kept, "f int, feature string, n long, k int").groupBy("f", "feature").agg(
        F.sum("n").alias("total"), (F.sum(F.col("n") * (digamma(F.col("k")) - digamma(F.col("n")))) / F.sum("n")).alias("by_label"))
    found = per_label.join(within, "f").select(
        "feature", F.greatest(digamma(F.col("total")) + F.col("by_label") - F.col("pm"), F.lit(0.0)).alias("mi"))
    names = spark.createDataFrame([(c,) for c in features], "feature string")
    return names.join(found, "feature", "left").select("feature", F.coalesce("mi", F.lit(0.0)).alias("mi"))


def binned_mutual_information(df: DataFrame, features: Sequence[str], label: str, bins: int = 20) -> DataFrame:
    """(feature, mi): plug-in MI of equal-width bins of each feature with the label.

    The maximum falls in the last bin; a constant feature scores 0. Two
    aggregations over the long form, whatever the number of rows.
    """
    long = _long(df.withColumn("_rk", F.lit(0)), features, label, "_rk").where(
        F.col("x").isNotNull() & F.col("_y").isNotNull()
    )
    rng = long.groupBy("feature").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"), F.count("*").alias("_n"))
    width = F.col("_hi") - F.col("_lo")
    b = F.when(width > 0, F.least(F.floor((F.col("x") - F.col("_lo")) / width * bins), F.lit(bins - 1))).otherwise(0)
    cells = long.join(F.broadcast(rng), "feature").groupBy("feature", b.alias("_b"), "_y").agg(
        F.count(F.lit(1)).alias("_c"), F.first("_n").alias("_n")
    )
    wb = Window.partitionBy("feature", "_b")
    wy = Window.partitionBy("feature", "_y")
    p = cells.select(
        "feature",
        (F.col("_c") / F.col("_n")).alias("_pby"),
        (F.sum("_c").over(wb) / F.col("_n")).alias("_pb"),
        (F.sum("_c").over(wy) / F.col("_n")).alias("_py"),
    )
    mi = p.groupBy("feature").agg(
        F.sum(F.col("_pby") * F.log(F.col("_pby") / (F.col("_pb") * F.col("_py")))).alias("mi")
    )
    return mi.select("feature", (F.greatest(F.col("mi"), F.lit(0.0)) + F.lit(0.0)).alias("mi"))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature_a, feature_b, correlation) for each unordered pair a < b in byte
    order: sample covariance over the product of sample deviations, over rows
    where both are present; NULL (never an error) for a constant column or
    fewer than two rows.

    Without NULLs the whole matrix comes from MLlib's distributed Gramian (one
    tree aggregation of a k x k matrix); with NULLs each pair is aggregated over
    its own complete rows in one pass.
    """
    cols = sorted(columns, key=lambda c: c.encode("utf-8"))
    spark = df.sparkSession
    schema = "feature_a string, feature_b string, correlation double"
    pairs = list(combinations(cols, 2))
    if not pairs:
        return spark.createDataFrame([], schema)
    check = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"n{i}")
                                                    for i, c in enumerate(cols)]).first()
    if check["_n"] >= 2 and all(check[f"n{i}"] == 0 for i in range(len(cols))):
        from pyspark.ml.feature import VectorAssembler
        from pyspark.ml.stat import Correlation

        vec = VectorAssembler(inputCols=list(cols), outputCol="_v").transform(
            df.select(*[F.col(c).cast("double").alias(c) for c in cols])
        )
        m = Correlation.corr(vec, "_v", "pearson").first()[0].toArray()  # k x k, k = number of features
        rows = []
        for i, j in combinations(range(len(cols)), 2):
            v = float(m[i, j])
            rows.append((cols[i], cols[j], None if math.isnan(v) else v))
        return spark.createDataFrame(rows, schema)
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.covar_samp(xa, xb).alias(f"c{i}"), F.stddev_samp(xa).alias(f"sa{i}"),
                 F.stddev_samp(xb).alias(f"sb{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"),
                 F.try_divide(F.col(f"c{i}"), F.col(f"sa{i}") * F.col(f"sb{i}")).alias("correlation"))
        for i, (a, b) in enumerate(pairs)
    ])
    out = wide.select(F.inline(rows))
    return out.withColumn(
        "correlation", F.when(F.isnan("correlation") | F.col("correlation").isNull(), None).otherwise(F.col("correlation"))
    )

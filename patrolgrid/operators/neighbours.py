"""k nearest neighbours of every row within one table (Euclidean over feature columns), exactly.

Rows are grouped around reference points drawn from the table, each row with the nearest one. A
search within a row's own group gives an upper bound on its k-th distance. The row then visits only
groups whose bounding box lies within that bound, so the share of pairs compared falls as the table
grows. Dense regions get more reference points, so groups stay small.

Rows with equal features are searched for once. Groups that are large, or visited by many rows, are
split over several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patrolgrid.session import materialize

#: Reference points: the square root of the number of rows, up to this many.
MOST_GROUPS = 32_768
#: Rows of a group that are compared in one task, and visiting rows.
GROUP_ROWS, VISITING_ROWS = 4_096, 100_000
#: Rows of a group for which the groups to visit are found together, and the columns looked at for all of these groups.
ROWS_TOGETHER, FIRST_COLUMNS = 256, 4
#: Distances held in memory at a time.
_AT_A_TIME = 2_000_000


def _matrix(points: pa.Array) -> np.ndarray:
    values = points.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(points), -1)


def _chunks(n: int, width: int) -> Iterator[slice]:
    step = max(1, _AT_A_TIME // max(width, 1))
    return (slice(i, i + step) for i in range(0, n, step))


def _squares(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distances of all rows of x to all of y, and what rounding may have added or taken."""
    xx, yy = (x * x).sum(1), (y * y).sum(1)
    return xx[:, None] + yy - 2 * (x @ y.T), 1e-12 * (xx[:, None] + yy.max(initial=0))


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    total = np.zeros(len(x))
    for a, b in zip(x.T, y.T):
        total += (a - b) ** 2
    return np.sqrt(total)


class Groups:
    """Reference points with the number of rows around each and the bounding boxes of these rows."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        self.rows = np.zeros(len(centres), np.int64)
        self.low, self.high = np.full(centres.shape, np.inf), np.full(centres.shape, -np.inf)

    def nearest(self, points: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(
            _squares(points[s], self.centres)[0].argmin(1) for s in _chunks(len(points), len(self.centres)))])

    def within(self, points: np.ndarray, bound: np.ndarray, own: np.ndarray, probes: int | None) -> tuple[np.ndarray, np.ndarray]:
        """(row, group) for each group that can hold a point within ``bound`` of the row; with ``probes``,
        only that many groups with the nearest reference points. ``own`` is the group of each row."""
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        if probes is not None:
            for s in _chunks(len(points), len(self.centres)):
                square, most = _squares(points[s], self.centres)[0], min(probes, len(self.centres))
                near = np.argpartition(square, most - 1, axis=1)[:, :most]
                found.append((np.repeat(np.arange(len(near)), most) + s.start, near.ravel()))
            return tuple(np.concatenate(part) for part in zip(*found))
        order = np.lexsort((bound, own))
        starts = np.flatnonzero(np.diff(own[order], prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(order)]):
            for i in range(start, end, ROWS_TOGETHER):
                row = order[i:min(i + ROWS_TOGETHER, end)]
                at, group = self._near_together(points[row], bound[row])
                found.append((row[at], group))
        return tuple(np.concatenate(part) for part in zip(*found))

    def _near_together(self, points: np.ndarray, bound: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``within`` for rows close to each other: most groups are ruled out for all of them at once, most
        others by the columns in which groups differ most."""
        limit = bound ** 2 * (1 + 1e-9)
        apart = np.maximum(np.maximum(self.low - points.max(0), points.min(0) - self.high), 0)
        group = np.flatnonzero(((apart ** 2).sum(1) <= limit.max()) & (self.rows > 0))
        columns = np.argsort(-self.centres.var(0), kind="stable")

        def gap(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            return np.maximum(np.maximum(low - x, x - high), 0) ** 2

        total = np.zeros((len(points), len(group)))
        for c in columns[:FIRST_COLUMNS]:
            total += gap(points[:, c, None], self.low[group, c], self.high[group, c])
        row, at = np.nonzero(total <= limit[:, None])
        total, group = total[row, at], group[at]
        for c in columns[FIRST_COLUMNS:]:
            total += gap(points[row, c], self.low[group, c], self.high[group, c])
        near = total <= limit[row]
        return row[near], group[near]

    def far_bound(self, points: np.ndarray, k: int) -> np.ndarray:
        """For each row, a distance within which whole groups with k rows lie."""
        bounds = []
        for x in points:
            farthest = np.sqrt((np.maximum(np.abs(x - self.low), np.abs(self.high - x)) ** 2).sum(1))
            order = np.argsort(farthest)
            enough = np.searchsorted(np.cumsum(self.rows[order]), k)
            bounds.append(farthest[order[enough]] if enough < len(order) else np.inf)
        return np.array(bounds)


def group_around_points(sites: DataFrame, n: int) -> tuple[DataFrame, Groups]:
    """``sites`` with the number of their ``group``, and the groups."""
    drawn = sites.orderBy(F.xxhash64("site"), "site").limit(min(MOST_GROUPS, math.isqrt(n) + 1)).select("point")
    groups = Groups(np.array([r["point"] for r in drawn.collect()], float))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group = groups.nearest(_matrix(batch.column("point")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(group)], names=[*batch.schema.names, "group"])

    assigned = materialize(sites.mapInArrow(assign, sites.withColumn("group", F.lit(0).cast("long")).schema))
    each = range(groups.centres.shape[1])
    boxes = assigned.groupBy("group").agg(
        F.count("*"), F.array(*[F.min(F.get("point", F.lit(i))) for i in each]),
        F.array(*[F.max(F.get("point", F.lit(i))) for i in each]))
    for group, rows, low, high in boxes.collect():
        groups.rows[group], groups.low[group], groups.high[group] = rows, low, high
    return assigned, groups


def _split(assigned: DataFrame, groups: Groups, shares: np.ndarray | None = None) -> DataFrame:
    """``assigned`` with the ``block`` of their group that rows belong to, and the number of its ``shares``."""
    sizes = pa.table({"group": np.arange(len(groups.rows)), "blocks": -(-groups.rows // GROUP_ROWS),
                      "shares": np.ones(len(groups.rows), np.int64) if shares is None else shares})
    known = assigned.sparkSession.createDataFrame(sizes)  # one row a group
    return (assigned.join(F.broadcast(known), "group")
            .withColumn("block", F.pmod(F.xxhash64("site"), "blocks")).drop("blocks"))


def _bounded(assigned: DataFrame, groups: Groups, k: int) -> DataFrame:
    """``site``, ``point``, its ``own`` group and ``bound``, a distance within which k other sites are known to lie."""
    def search(table: pa.Table) -> pa.Table:
        points = _matrix(table["point"].combine_chunks())
        bound = np.full(len(points), np.inf)
        if len(points) > k:
            for s in _chunks(len(points), len(points)):
                square, error = _squares(points[s], points)
                bound[s] = np.sqrt(np.maximum(np.partition(square, k, axis=1)[:, k], 0) + 2 * error[:, 0])
        few = np.isinf(bound)
        bound[few] = groups.far_bound(points[few], k + 1)
        return pa.table([table["site"], table["point"], pa.array(bound), table["group"]], names=["site", "point", "bound", "own"])

    schema = assigned.select("site", "point", F.lit(0.0).alias("bound"), F.col("group").alias("own")).schema
    return materialize(_split(assigned, groups).groupBy("group", "block").applyInArrow(search, schema))


def _groups_to_visit(batch: pa.RecordBatch, groups: Groups, probes: int | None) -> tuple[np.ndarray, np.ndarray]:
    return groups.within(_matrix(batch.column("point")), batch.column("bound").to_numpy(), batch.column("own").to_numpy(), probes)


def visits_per_group(bounded: DataFrame, groups: Groups, probes: int | None = None) -> np.ndarray:
    """How many rows have to look into each group."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(groups.rows), np.int64)
        for batch in batches:
            _, group = _groups_to_visit(batch, groups, probes)
            total += np.bincount(group, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["group", "visits"])

    visits = np.zeros(len(groups.rows), np.int64)
    for group, n in bounded.mapInArrow(count, "group long, visits long").groupBy("group").sum("visits").collect():
        visits[group] = n
    return visits


def _near_sites(assigned: DataFrame, bounded: DataFrame, groups: Groups, k: int, probes: int | None) -> DataFrame:
    """``site``, ``keys`` of a site near it, and their ``distance``: at least the k nearest and itself."""
    blocks = -(-groups.rows // GROUP_ROWS)
    shares = np.maximum(-(-visits_per_group(bounded, groups, probes) // VISITING_ROWS), 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, group = _groups_to_visit(batch, groups, probes)
            batch = batch.select(["site", "point", "bound"])
            times = blocks[group]
            block = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, group = np.repeat(row, times), np.repeat(group, times)
            for i in range(0, len(row), 10_000):
                r, g = row[i:i + 10_000], group[i:i + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [*batch.take(pa.array(r)).columns, pa.array(g), pa.array(block[i:i + 10_000]), pa.array(r % shares[g])],
                    names=[*batch.schema.names, "group", "block", "share"])

    long = lambda name: F.lit(0).cast("long").alias(name)
    visitors = bounded.mapInArrow(visit, bounded.drop("own").select("*", long("group"), long("block"), long("share")).schema)
    hosts = _split(assigned, groups, shares).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))

    def compare(visiting: pa.Table, hosting: pa.Table) -> pa.Table:
        x, bound, y = _matrix(visiting["point"].combine_chunks()), visiting["bound"].to_numpy(), hosting["point"]
        y = _matrix(y.combine_chunks()) if len(hosting) else np.zeros((0, x.shape[1] if len(x) else 0))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for s in _chunks(len(x) if len(y) else 0, len(y)):
            square, error = _squares(x[s], y)
            i, j = np.nonzero(square <= bound[s, None] ** 2 + 2 * error)
            distance = _distance(x[s][i], y[j])
            order = np.lexsort((distance, i))
            i, j, distance = i[order], j[order], distance[order]
            # Equal distances at the k-th place all stay, as keys decide between them.
            last = np.minimum(np.searchsorted(i, i) + k, np.searchsorted(i, i, side="right") - 1)
            near = distance <= distance[last]
            found.append((i[near] + s.start, j[near], distance[near]))
        i, j, distance = (np.concatenate(part) for part in zip(*found))
        return pa.table([visiting["site"].take(pa.array(i)), hosting["keys"].take(pa.array(j)), pa.array(distance)],
                        names=["site", "keys", "distance"])

    unit = ["group", "block", "share"]
    schema = assigned.select("site", "keys", F.lit(0.0).alias("distance")).schema
    return visitors.groupBy(*unit).cogroup(hosts.groupBy(*unit)).applyInArrow(compare, schema)


def nearest_neighbours(df: DataFrame, key: str, features: Sequence[str], k: int, *,
                       probes: int | None = None) -> DataFrame:
    """(key, rank, neighbour_key, distance): for each row its k nearest other rows,
    ranked by distance then smaller neighbour key. Rows with equal features are
    at distance 0 and still count. Features must be numbers without NULL or NaN.

    With ``probes``, each row looks only into that many groups around the nearest reference
    points: much cheaper, and most but not all neighbours are right.
    """
    rows = df.select(F.col(key).alias("key"), F.array(*[F.col(c).cast("double") for c in features]).alias("point"))
    rows = materialize(rows)
    # Of rows with equal features, the first k + 1 are enough to answer for all.
    order = F.row_number().over(Window.partitionBy("point").orderBy("key"))
    sites = materialize(rows.withColumn("order", order).where(F.col("order") <= k + 1)
                        .groupBy("point").agg(F.sort_array(F.collect_list("key")).alias("keys"))
                        .withColumn("site", F.get("keys", F.lit(0))))
    kind = df.schema[key].dataType.simpleString()
    if not (n := sites.count()):
        return df.sparkSession.createDataFrame(
            [], f"{key} {kind}, rank int, neighbour_{key} {kind}, distance double")
    assigned, groups = group_around_points(sites, n)
    near = _near_sites(assigned, _bounded(assigned, groups, k), groups, k, probes)
    ranked = near.select("site", "distance", F.explode("keys").alias("key")).withColumn(
        "order", F.row_number().over(Window.partitionBy("site").orderBy("distance", "key")))
    answers = ranked.where(F.col("order") <= k + 1).groupBy("site").agg(
        F.sort_array(F.collect_list(F.struct("distance", "key"))).alias("near"))
    others = F.slice(F.filter("near", lambda x: x["key"] != F.col("key")), 1, k)
    return (rows.join(sites.select("point", "site"), "point").join(answers, "site")
            .select("key", F.posexplode(others).alias("rank", "found"))
            .select(F.col("key").alias(key), (F.col("rank") + 1).alias("rank"),
                    F.col("found.key").alias(f"neighbour_{key}"), F.col("found.distance").alias("distance")))

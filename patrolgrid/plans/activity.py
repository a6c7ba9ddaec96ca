"""What was reported near an incident shortly before it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolgrid.functions import coerce_double, parse_event_time
from patrolgrid.operators.versions import current_reports
from patrolgrid.sources import tables

FEET, DAYS = 1000, 14


def recent_activity(events: DataFrame, feet: float = FEET, days: int = DAYS) -> DataFrame:
    """Per event, how many others happened within ``feet`` in the ``days`` before it, in all and of its own type.

    ``events`` has ``id``, ``x``, ``y``, ``at`` (timestamp_ntz) and ``type``. Each event is sent to the few
    squares and periods whose events it can be near to, and counted there, so what is shuffled grows with
    the events and not with the pairs of them. Events at one place share one search.
    """
    side, span = 2 * feet, 2 * days
    day = F.unix_date(F.to_date("at"))
    own = {"cell_x": F.floor(F.col("x") / side), "cell_y": F.floor(F.col("y") / side), "period": F.floor(day / span)}
    around = lambda c: F.explode(F.sequence(F.floor((F.col(c) - feet) / side), F.floor((F.col(c) + feet) / side)))
    told = (events.select("id", "x", "y", "at", "type").withColumn("cell_x", around("x")).withColumn("cell_y", around("y"))
            .withColumn("period", F.explode(F.sequence(F.floor(day / span), F.floor((day + days) / span)))))
    asks = (F.col("cell_x") == own["cell_x"]) & (F.col("cell_y") == own["cell_y"]) & (F.col("period") == own["period"])
    width = days * 86_400_000_000

    def count(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        x, y, at = table["x"].to_numpy(), table["y"].to_numpy(), table["at"].cast(pa.int64()).to_numpy()
        kind = table["type"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64) + 1
        since = at - at[0]
        typed = kind * (since[-1] + 1) + since  # in order of type, then time
        order = np.argsort(typed, kind="stable")
        x_typed, y_typed, typed_sorted = x[order], y[order], typed[order]
        asking = np.flatnonzero(table["asks"].to_numpy())
        asking = asking[np.lexsort((y[asking], x[asking]))]
        moved = np.flatnonzero((np.diff(x[asking]) != 0) | (np.diff(y[asking]) != 0)) + 1
        total, same, last = (np.zeros(len(asking), np.int64) for _ in range(3))
        starts = [0, *moved.tolist(), len(asking)]
        for start, end in zip(starts, starts[1:]):
            rows = asking[start:end]
            if not len(rows):
                continue
            here_x, here_y = x[rows[0]], y[rows[0]]
            times = since[(x - here_x) ** 2 + (y - here_y) ** 2 <= feet ** 2]
            before = np.searchsorted(times, since[rows])
            total[start:end] = before - np.searchsorted(times, since[rows] - width)
            if len(times):
                last[start:end] = times[before - 1]
            times = typed_sorted[(x_typed - here_x) ** 2 + (y_typed - here_y) ** 2 <= feet ** 2]
            first = typed[rows] - np.minimum(width, since[rows])
            same[start:end] = np.searchsorted(times, typed[rows]) - np.searchsorted(times, first)
        return pa.table([table["id"].take(pa.array(asking)), pa.array(total), pa.array(same), pa.array(
            last + at[0], mask=total == 0).cast(pa.timestamp("us"))], names=found.names)

    found = events.select("id", F.lit(0).cast("long").alias("nearby_reports"), F.lit(0).cast("long").alias(
        "nearby_same_type"), F.col("at").alias("last_nearby_at")).schema
    return told.withColumn("asks", asks).groupBy(*own).applyInArrow(count, found)


def recent_nearby_activity(spark: SparkSession, source: str) -> DataFrame:
    """Reports within 1,000 feet in the two weeks before each current report that has a time and a location."""
    reports = current_reports(tables.incident_reports(spark, source).select(
        "id", "updated_on", "date", "x_coordinate", "y_coordinate", "primary_type"))
    return recent_activity(reports.select(
        "id", coerce_double("x_coordinate").alias("x"), coerce_double("y_coordinate").alias("y"),
        parse_event_time("date").alias("at"), F.col("primary_type").alias("type"),
    ).where("x != 0 AND y != 0 AND at IS NOT NULL"))


RECENT_NEARBY_ACTIVITY_SQL = """
WITH c AS (SELECT DISTINCT ON (id) * FROM incident_reports ORDER BY id, updated_on DESC),
e AS (SELECT id, try_cast(x_coordinate AS DOUBLE) AS x, try_cast(y_coordinate AS DOUBLE) AS y,
        try_cast(date AS TIMESTAMP) AS seen, primary_type FROM c),
k AS (SELECT * FROM e WHERE x != 0 AND y != 0 AND seen IS NOT NULL)
SELECT a.id, count(b.id) AS nearby_reports, count(b.id) FILTER (b.primary_type = a.primary_type) AS nearby_same_type,
  max(b.seen) AS last_nearby_at
FROM k a LEFT JOIN k b ON b.seen < a.seen AND b.seen >= a.seen - INTERVAL 14 DAY AND b.x BETWEEN a.x - 1000 AND a.x + 1000
  AND (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 1000000
GROUP BY a.id
"""

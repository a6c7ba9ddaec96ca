"""Latest version per key: the basis of every "current" table.

The portal re-sends records when they change and landing runs overlap, so a
record id arrives several times. The current table keeps, per key, the row with
the greatest version column; rows equal in key and version are copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per key: the one with the greatest ``version`` (NULL versions last).

    ``row_number() = 1`` lets Catalyst insert a partial window-group limit before
    the shuffle, so copies and superseded versions are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_latest_rn", F.row_number().over(w)).where("_latest_rn = 1").drop("_latest_rn")


def current_reports(reports: DataFrame) -> DataFrame:
    """Current incident reports: per id, the row with the greatest ``updated_on``."""
    return latest_per_key(reports, ["id"], "updated_on")


def known_versions(rows: DataFrame, key: str, version: str, arrived: str) -> DataFrame:
    """Each version of a record with the days on which it was the newest one known.

    ``arrived`` is a date. Copies of a version count as one that arrived with the first. ``valid_from``
    is the day a version arrived and ``valid_to`` the day a newer one did, NULL if none has. Versions
    that arrived with or after a newer one were never known as current and give no row. As these never
    matter later either, the result can be merged with further rows in any order.
    """
    copies = Window.partitionBy(key, version).orderBy(arrived)
    first = rows.withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")
    order = Window.partitionBy(key).orderBy(F.col(arrived), F.col(version).desc())
    newest_before = F.max(version).over(order.rowsBetween(Window.unboundedPreceding, -1))
    known = (first.withColumn("_before", newest_before)
             .where(F.col("_before").isNull() | (F.col(version) > F.col("_before"))).drop("_before"))
    return known.withColumn("valid_from", F.col(arrived)).withColumn("valid_to", F.lead(arrived).over(order))


def known_on(history: DataFrame, day) -> DataFrame:
    """The rows of a version history that were current at the end of ``day``."""
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day)))

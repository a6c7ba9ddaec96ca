"""Keyed upserts where the newest version wins, without a table format.

A merge keeps, per key, the row with the greatest version. That rule is
commutative, associative and idempotent, so batches can be applied in any order
and replayed freely. Each applied batch writes a new numbered version of the
table (``v=<n>``); a version that exists is never rewritten, which makes a
replayed batch a no-op.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from patrolgrid.operators.versions import latest_per_key
from patrolgrid.sources.storage import list_children, mark_done, path_exists


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_children(spark, root):
        if name.startswith("v=") and path_exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    vs = _versions(spark, root)
    return vs[-1] if vs else None


def read_current(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The highest version (below ``before``, if given) of a table whose versions are each the whole of it."""
    vs = [v for v in _versions(spark, root) if before is None or v < before]
    return spark.read.parquet(f"{root}/v={vs[-1]:09d}") if vs else None


#: So many merged batches are joined into one version, so many of these into a larger one, and so on.
FAN_IN = 8


def _first_batch(version: int) -> int:
    """The oldest batch whose rows are in version ``version`` of a table kept by ``merge_batch``."""
    span = 1
    while (version + 1) % (span * FAN_IN) == 0:
        span *= FAN_IN
    return version + 1 - span


def _parts(spark: SparkSession, root: str, before: int | None = None) -> list[int]:
    """The versions, newest first, that together hold all batches (or those before one)."""
    found = []
    for v in reversed(_versions(spark, root)):
        if (before is None or v < before) and (not found or v < _first_batch(found[-1])):
            found.append(v)
    return found


def _read(spark: SparkSession, root: str, versions: Sequence[int]) -> DataFrame:
    return spark.read.parquet(*[f"{root}/v={v:09d}" for v in versions])


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int,
                keys: Sequence[str], version: str) -> int:
    """Merge one batch as version ``batch_id`` of the table; a replay is a no-op.

    A version holds its batch, and every eighth also the seven before it, and so on. So a row is
    rewritten a few times in all, not by each batch. ``merged_rows`` and ``merged_table`` read the whole.
    """
    if path_exists(spark, f"{root}/v={batch_id:09d}/_SUCCESS"):
        return batch_id
    joined = [v for v in _parts(spark, root, batch_id) if v >= _first_batch(batch_id)]
    base = _read(spark, root, joined).unionByName(batch) if joined else batch
    latest_per_key(base, keys, version).write.mode("overwrite").parquet(f"{root}/v={batch_id:09d}")
    return batch_id


def merged_rows(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """All rows merged before batch ``before``; of a key, older rows may stand beside the newest."""
    parts = _parts(spark, root, before)
    return _read(spark, root, parts) if parts else None


def merged_table(spark: SparkSession, root: str, keys: Sequence[str], version: str) -> DataFrame | None:
    """The table kept by ``merge_batch`` with one row per key, stored once for its newest batch."""
    parts = _parts(spark, root)
    if not parts:
        return None
    whole = f"{root}/whole/v={parts[0]:09d}"
    if not path_exists(spark, f"{whole}/_SUCCESS"):
        latest_per_key(_read(spark, root, parts), keys, version).write.mode("overwrite").parquet(whole)
    return spark.read.parquet(whole)


def merge_pending(spark: SparkSession, root: str, batches: DataFrame, batch_col: str,
                  keys: Sequence[str], version: str) -> int | None:
    """Merge every batch, told apart by ``batch_col``, whose rows were not merged yet, in one job.

    Merged batches are marked under ``merged`` with their row count and checksum. So a batch that
    arrives after newer ones is still merged, one that has changed is merged again, and a replay
    is a no-op. Rows without a batch are a batch of their own. A stop before the marks are
    written merges the same rows again, which changes nothing."""
    from pyspark.sql import functions as F

    cur = current_version(spark, root)
    merged = set(list_children(spark, f"{root}/merged"))
    # Hashes skip NULLs, so where these are is hashed too.
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in batches.columns], *[F.col(f"`{c}`").isNull() for c in batches.columns])
    name = F.coalesce(F.col(batch_col).cast("string"), F.lit("none"))
    states = batches.groupBy(name.alias("name")).agg(F.count("*").alias("n"), F.sum(row_hash.cast("decimal(20,0)")).alias("sum"))
    marks = {r["name"]: f"batch={r['name']}_{r['n']}_{r['sum']}" for r in states.collect()}
    pending = [batch for batch, mark in marks.items() if mark not in merged]
    if not pending:
        return cur
    rows = batches.where(name.isin(pending)).drop(batch_col)
    base = rows if cur is None else spark.read.parquet(f"{root}/v={cur:09d}").unionByName(rows)
    new = (cur or 0) + 1
    latest_per_key(base, keys, version).write.mode("overwrite").parquet(f"{root}/v={new:09d}")
    for batch in pending:
        mark_done(spark, f"{root}/merged/{marks[batch]}")
    return new

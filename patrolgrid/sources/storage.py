"""Stage snapshots and path checks on any Hadoop file system."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Most rows in a file of a snapshot. Rows take a few bytes each, so without a limit a later stage could read millions in one task.
ROWS_PER_FILE = 200_000


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def snapshot_path(root: str, stage: str, run_date) -> str:
    return f"{root}/{stage}/run_date={run_date}"


def write_snapshot(df: DataFrame, root: str, stage: str, run_date, replace: bool = False) -> str:
    """Write one stage's output for a run date as a ``run_date=`` partition.

    A completed partition (one with ``_SUCCESS``) is left unchanged unless
    ``replace`` is set, so rerunning a finished stage is a no-op.
    """
    path = snapshot_path(root, stage, run_date)
    spark = df.sparkSession
    if not replace and path_exists(spark, path + "/_SUCCESS"):
        return path
    df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return path


def read_snapshot(spark: SparkSession, root: str, stage: str, run_date) -> DataFrame:
    return spark.read.parquet(snapshot_path(root, stage, run_date))


def snapshot_done(spark: SparkSession, root: str, stage: str, run_date) -> bool:
    return path_exists(spark, snapshot_path(root, stage, run_date) + "/_SUCCESS")


def mark_done(spark: SparkSession, path: str) -> None:
    """Leave an empty file at ``path``."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def latest_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest complete state of a small or slowly changing table, None before the first."""
    complete = [n for n in list_children(spark, root) if n.startswith("state=") and path_exists(spark, f"{root}/{n}/_SUCCESS")]
    return spark.read.parquet(f"{root}/{max(complete)}") if complete else None


def write_state(df: DataFrame, root: str) -> DataFrame:
    """Make ``df`` the newest state. It counts once it is complete, so a stop leaves the one before."""
    spark = df.sparkSession
    numbers = [int(n.removeprefix("state=")) for n in list_children(spark, root) if n.startswith("state=")]
    path = f"{root}/state={max(numbers, default=0) + 1:09d}"
    df.write.parquet(path)
    return spark.read.parquet(path)


OWNER_MARK = "_written_by_patrolgrid"


def guard_replace(spark: SparkSession, path: str) -> None:
    """Refuse to replace an existing folder that this library did not write."""
    if path_exists(spark, path) and not path_exists(spark, f"{path}/{OWNER_MARK}"):
        raise FileExistsError(f"{path} exists and was not written by patrolgrid; not replacing it")


def mark_owned(spark: SparkSession, path: str) -> None:
    mark_done(spark, f"{path}/{OWNER_MARK}")

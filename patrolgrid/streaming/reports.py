"""Report streams: rolling-table ingest, keyed upsert of the newest version, and
daily counts kept up to date as late and revised records arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from patrolgrid.functions import parse_event_time
from patrolgrid.functions.parsing import to_day, wall_time
from patrolgrid.operators.versions import latest_per_key
from patrolgrid.sources.keyed import merge_batch, merged_rows, merged_table, read_current
from patrolgrid.sources.storage import path_exists


def _run(stream: DataFrame, fold, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(fold)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Parquet files under ``path`` as a stream, oldest first, ``files_per_batch`` per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def ingest_rolling_year(spark: SparkSession, path: str, schema: StructType, out_root: str, as_of,
                        window_days: int = 365, files_per_batch: int = 1) -> DataFrame:
    """Fold each new file into the rolling table once: rows with event time at or
    after ``as_of - window_days`` are appended, copies and versions kept."""
    cutoff = wall_time(to_day(as_of) - dt.timedelta(days=window_days))
    table = f"{out_root}/table"

    def fold(batch: DataFrame, epoch: int) -> None:
        batch.where(parse_event_time("date") >= cutoff).write.mode("overwrite").parquet(
            f"{table}/batch={epoch:09d}"
        )

    _run(file_stream(spark, path, schema, files_per_batch), fold, f"{out_root}/checkpoint")
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


def upsert_latest(spark: SparkSession, path: str, schema: StructType, out_root: str, keys=("id",),
                  version: str = "updated_on", files_per_batch: int = 1) -> DataFrame:
    """Merge each micro-batch into a table keyed by ``keys``; newer versions win."""
    target = f"{out_root}/target"

    def fold(batch: DataFrame, epoch: int) -> None:
        merge_batch(spark, target, batch, epoch, list(keys), version)

    _run(file_stream(spark, path, schema, files_per_batch), fold, f"{out_root}/checkpoint")
    cur = merged_table(spark, target, list(keys), version)
    return spark.createDataFrame([], schema) if cur is None else cur.select(*schema.fieldNames())


def daily_counts_stream(spark: SparkSession, path: str, schema: StructType, out_root: str,
                        files_per_batch: int = 1) -> DataFrame:
    """Daily counts of ids on the event day of their current version.

    State is a merged table (id, updated_on, day); each micro-batch computes
    which ids changed version, moves them from their old day to their new one as
    -1/+1 deltas, and writes a new counts version keyed by the batch id. Only the
    changed ids are added to the state.
    """
    state_root, counts_root = f"{out_root}/state", f"{out_root}/counts"

    def done(epoch: int) -> bool:
        return path_exists(spark, f"{counts_root}/v={epoch:09d}/_SUCCESS") and path_exists(
            spark, f"{state_root}/v={epoch:09d}/_SUCCESS"
        )

    def fold(batch: DataFrame, epoch: int) -> None:
        if done(epoch):
            return
        rows = batch.select("id", "updated_on", F.to_date(parse_event_time("date")).alias("day"))
        latest = latest_per_key(rows, ["id"], "updated_on")
        state = merged_rows(spark, state_root, epoch)
        if state is None:
            state = spark.createDataFrame([], rows.schema)
        counts = read_current(spark, counts_root, epoch)
        if counts is None:
            counts = spark.createDataFrame([], "day date, reports long")
        known = state.select("id", F.struct("updated_on", "day").alias("old"))
        # Both sides are dealt by id already, so the newest state of an id is found without another shuffle.
        changed = latest.join(known, "id", "left").groupBy("id", "updated_on", "day").agg(F.max("old").alias("old")).where(
            F.col("old.updated_on").isNull() | (F.col("updated_on") > F.col("old.updated_on")))
        changes = f"{out_root}/changes/v={epoch:09d}"
        changed.write.mode("overwrite").parquet(changes)
        changed = spark.read.parquet(changes)
        deltas = changed.select("day", F.lit(1).alias("d")).unionByName(
            changed.select(F.col("old.day").alias("day"), F.lit(-1).alias("d"))).where(F.col("day").isNotNull())
        new_counts = (
            counts.select("day", F.col("reports").alias("d")).unionByName(deltas)
            .groupBy("day").agg(F.sum("d").cast("long").alias("reports")).where(F.col("reports") > 0)
        )
        new_counts.write.mode("overwrite").parquet(f"{counts_root}/v={epoch:09d}")
        merge_batch(spark, state_root, changed.drop("old"), epoch, ["id"], "updated_on")

    _run(file_stream(spark, path, schema, files_per_batch), fold, f"{out_root}/checkpoint")
    cur = read_current(spark, counts_root)
    return spark.createDataFrame([], "day date, reports long") if cur is None else cur.select("day", "reports")

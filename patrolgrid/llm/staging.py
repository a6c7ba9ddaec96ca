"""Intermediate tables in the shared folder.

A staged table is written once and read by every later step, so that expensive columns are
not computed again and a lost executor costs only the step at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from patrolgrid.session import shared_root

_made: list[str] = []


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to a new folder of the shared folder, and read it back."""
    spark = df.sparkSession
    path = f"{shared_root(spark)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def clear_stages(spark: SparkSession) -> None:
    """Delete the tables this process has staged. Call it once their results are stored."""
    jvm = spark.sparkContext._jvm
    while _made:
        path = jvm.org.apache.hadoop.fs.Path(_made.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

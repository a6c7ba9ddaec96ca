"""From raw documents to training sequences: quality, near duplicates, secrets, packing.

Each stage takes (spark, docs, source_dir) and gives the documents it keeps; the last gives the
places of their tokens in sequences. Stages are written as Parquet in the shared folder, so a
stage reads only what the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from patrolgrid.llm import near_duplicates, packing, quality, secrets
from patrolgrid.llm.staging import stage


def reject_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return quality.keep_good_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return near_duplicates.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("near duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``source_dir``."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, source_dir))
    return docs

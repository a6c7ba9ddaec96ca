"""CSV export and import that round-trip exactly.

UTF-8 with a header; values are quoted where they hold the delimiter, quotes or
line breaks; NULL is an empty field while empty text is a quoted empty string;
leading and trailing spaces are kept; timestamps keep microseconds. Reads use a
declared schema and multi-line records, and a missing path is an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "multiLine": "true",
}
#: What quoted empty fields are read as, to tell them from NULL. No text of ours holds it.
EMPTY_TEXT = "\x00"


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV folder, replacing it if it exists and was written here before
    (a folder not written by this library is never removed)."""
    from patrolgrid.sources.storage import guard_replace, mark_owned

    guard_replace(df.sparkSession, path)
    df.write.mode("overwrite").options(emptyValue='""', **CSV_OPTIONS).csv(path)
    mark_owned(df.sparkSession, path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    rows = spark.read.schema(schema).options(mode="FAILFAST", emptyValue=EMPTY_TEXT, **CSV_OPTIONS).csv(path)
    texts = {f.name for f in schema if isinstance(f.dataType, StringType)}
    return rows.select(*[F.when(F.col(c) == EMPTY_TEXT, "").otherwise(F.col(c)).alias(c) if c in texts else F.col(c)
                         for c in rows.columns])

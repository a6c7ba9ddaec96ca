"""End-to-end jobs. Each public job takes ``(spark, source_dir)`` plus keyword
parameters and returns a DataFrame; jobs that persist stages write under the
shared folder named by ``spark.checkpoint.dir``."""

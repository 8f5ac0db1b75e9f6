"""Micro-batch log tables for restart-safe streaming upserts.

Each micro-batch is written under ``bucket=<b>/batch_id=<n>`` partitions with
dynamic partition overwrite: replaying a batch after a failure rewrites the
same partitions with the same rows, so nothing is lost or doubled.  Readers
resolve the current state from the log with a rule that does not depend on
arrival order (merge on read).  Buckets are a hash of the record key, so
work on a few keys reads only their buckets.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 64


def bucket_of(keys: Sequence[str], buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def append_batch(df: DataFrame, path: str, batch_id: int, keys: Sequence[str], buckets: int = BUCKETS) -> None:
    """Write one micro-batch into the log; rewriting the same batch id replaces only its partitions."""
    staged = df.withColumn("bucket", bucket_of(keys, buckets)).withColumn("batch_id", F.lit(int(batch_id)))
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("bucket", "batch_id").parquet(path)


def parquet_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A Parquet file stream over a folder; a single local file streams from its folder by name."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(source):
        folder, name = posixpath.split(source)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)

"""Operators over ordered records, such as the lines of a file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_forward(df: DataFrame, by: Sequence[str], order: str, value: str, out: str,
                 bucket_size: int = 1 << 16) -> DataFrame:
    """Carry the last non-null ``value`` (in ``order`` within ``by``) onto later rows as ``out``.

    A single window over a whole file would put every line of that file into
    one task.  Instead the order column is cut into buckets of ``bucket_size``:
    the window runs per (file, bucket), and a small per-bucket summary carries
    the last value of earlier buckets forward.  No window partition holds more
    than ``bucket_size`` rows, however large one file is.
    """
    by = list(by)
    bucket = "__ff_bucket"
    local = "__ff_local"
    carry = "__ff_carry"
    staged = df.withColumn(bucket, F.floor(F.col(order) / F.lit(bucket_size)))
    in_bucket = Window.partitionBy(*by, bucket).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = staged.withColumn(local, F.last(value, ignorenulls=True).over(in_bucket))
    # Per bucket: the last non-null value in it (NULL when none).  A partial
    # aggregation over a scan, so this summary never needs a second window over
    # all rows; max_by skips rows whose ordering is NULL.
    summary = staged.groupBy(*by, bucket).agg(
        F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias("__ff_last"))
    earlier = Window.partitionBy(*by).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*by, bucket, F.last("__ff_last", ignorenulls=True).over(earlier).alias(carry))
    joined = filled.join(summary, on=[*by, bucket], how="left")
    return joined.withColumn(out, F.coalesce(F.col(local), F.col(carry))).drop(bucket, local, carry)

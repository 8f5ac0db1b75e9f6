"""Top-k reports.

Per-group top-k uses ``row_number() <= k``, which Spark turns into a
``WindowGroupLimit`` before the shuffle, so each map task forwards at most k
rows per group.  Global top-k uses ``orderBy().limit()``, which becomes
``TakeOrderedAndProject``.  Both keep memory bounded by k, not by group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], partition_by: Sequence[str] | None = None,
          rank_col: str = "posicao") -> DataFrame:
    """The first ``k`` rows by ``order`` (globally or per group) with their 1-based position.

    ``order`` must be a total order (include a key as the last tiebreak) so
    the result does not depend on partitioning.
    """
    order = list(order)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    limited = df.orderBy(*order).limit(k)
    # At most k rows remain, so a single-partition window is cheap here.
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))

"""Running totals and ranks over groups too large for one task.

A window over a whole group sorts it in one task.  Here rows are range-partitioned by group and order, so a
large group spans many partitions.  Each partition is summed on its own; what comes before it is added from
the partitions' totals, of which there is one row each.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agrolens.operators.joins import join_null_safe
from agrolens.session import stored


def running_totals(rows: DataFrame, by: Sequence[str], order: Sequence[Column], totals: Mapping[str, Column]) -> DataFrame:
    """``rows`` with, for each of ``totals``, its sum over the group's earlier rows as ``<name>_antes`` and over all as ``<name>_total``.

    Rows that are equal in ``order`` follow each other in any order, so make it total or count equal rows
    first.  Null values add nothing, and null is a group like any other.
    """
    by = list(by)
    keys = [*[F.col(c).asc_nulls_first() for c in by], *order]
    laid = rows.withColumns({f"__{name}": F.coalesce(c, F.lit(0)) for name, c in totals.items()}) \
        .repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id())
    # The upper bits of the number name the partition.
    laid = stored(laid.withColumn("__part", F.shiftright("__at", 33)))
    within = Window.partitionBy(*by, "__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*by).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*by)
    parts = laid.groupBy(*by, "__part").agg(*[F.sum(f"__{name}").alias(f"__sum_{name}") for name in totals])
    parts = parts.select(*by, "__part", *[c for name in totals for c in (
        F.coalesce(F.sum(f"__sum_{name}").over(earlier), F.lit(0)).alias(f"__before_{name}"),
        F.sum(f"__sum_{name}").over(everything).alias(f"{name}_total"))])
    inside = laid.withColumns({f"__in_{name}": F.coalesce(F.sum(f"__{name}").over(within), F.lit(0)) for name in totals})
    joined = join_null_safe(inside, parts, [*by, "__part"])
    return joined.select(*rows.columns, *[c for name in totals for c in (
        (F.col(f"__before_{name}") + F.col(f"__in_{name}")).alias(f"{name}_antes"), F.col(f"{name}_total"))])


def ranked(rows: DataFrame, by: Sequence[str], value: str, name: str = "posicao") -> DataFrame:
    """``rows`` with their rank in the group by ``value``, largest first; equal values share a rank and the next skips.

    Null values rank behind all others.
    """
    by = list(by)
    counted = rows.groupBy(*by, value).agg(F.count("*").alias("n"))
    places = running_totals(counted, by, [F.col(value).desc_nulls_last()], {"n": F.col("n")})
    return join_null_safe(rows, places.select(*by, value, (F.col("n_antes") + 1).cast("int").alias(name)), [*by, value])

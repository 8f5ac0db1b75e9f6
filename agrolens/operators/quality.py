"""Data-quality profiles: missing values, frequencies, duplicates and rule checks.

Profiles compute every metric of every column in one aggregate pass (partial
aggregation on each task, one small final merge) and then turn the single
result row into one row per column.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.text import strip_ws


def profile_columns(df: DataFrame, columns: Sequence[str],
                    metrics: Mapping[str, Callable[[str], Column]],
                    name_col: str = "coluna") -> DataFrame:
    """One row per column with each metric; ``metrics`` maps a name to an aggregate builder."""
    aggs = []
    for i, c in enumerate(columns):
        for m, fn in metrics.items():
            aggs.append(fn(c).alias(f"__{i}__{m}"))
    row = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias(name_col), *[F.col(f"__{i}__{m}").alias(m) for m in metrics])
        for i, c in enumerate(columns)
    ]
    return row.select(F.inline(F.array(*structs)))


def count_rules(df: DataFrame, rules: Mapping[str, Column], name_col: str = "regra") -> DataFrame:
    """Violations per rule in one pass: ``rules`` maps a rule name to a 'row violates' condition."""
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"__r{i}") for i, cond in enumerate(rules.values())]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(name).alias(name_col), F.col(f"__r{i}").alias("violacoes"))
               for i, name in enumerate(rules)]
    out = row.select(F.inline(F.array(*structs)))
    return out.withColumn("ok", F.col("violacoes") == 0)


def surplus_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row with the number of rows beyond the first per key (NULL keys form groups too)."""
    counted = df.groupBy(*keys).count()
    return counted.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("excedentes"))


def multiplicity_histogram(df: DataFrame, keys: Sequence[str], min_multiplicity: int = 1) -> DataFrame:
    """Groups of exactly n rows per key, and their surplus rows (n - 1 each)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("multiplicidade"))
    hist = counted.where(F.col("multiplicidade") >= min_multiplicity).groupBy("multiplicidade") \
        .agg(F.count(F.lit(1)).alias("grupos"))
    return hist.withColumn("excedentes", F.col("grupos") * (F.col("multiplicidade") - 1))


def value_counts(df: DataFrame, columns: Sequence[str], name_col: str = "coluna",
                 value_col: str = "valor", count_col: str = "linhas") -> DataFrame:
    """Frequency of each exact value per column; NULL counts as its own value."""
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    long = as_text.unpivot([], list(columns), name_col, value_col)
    return long.groupBy(name_col, value_col).agg(F.count(F.lit(1)).alias(count_col))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None, blank_is_null: bool = True,
                 extra: Mapping[str, Callable[[str], Column]] | None = None) -> DataFrame:
    """Missing count per column; blank text counts as missing when ``blank_is_null``.

    ``extra`` adds further metrics (name -> aggregate builder) to the same pass.
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)

    def missing(c: str) -> Column:
        cond = F.col(c).isNull()
        if blank_is_null and types[c] == "string":
            cond = cond | (strip_ws(F.col(c)) == "")
        return F.count_if(cond)

    return profile_columns(df, columns, {"nulos": missing, **(extra or {})})

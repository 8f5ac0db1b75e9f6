"""Reshaping operators: conforming columns, scope filters, year unpivots and constant-column removal."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolens.functions.text import strip_ws


def conform(df: DataFrame, renames: Mapping[str, str] | None = None, schema: T.StructType | None = None) -> DataFrame:
    """Rename columns, trim text, convert to the schema's types with ``try_cast`` and order as the schema.

    Columns of the schema missing from ``df`` become typed NULLs; values that
    do not convert become NULL instead of failing the job.
    """
    renames = dict(renames or {})
    out = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns])
    if schema is None:
        return out.select(*[strip_ws(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in out.dtypes])
    cols = []
    for field in schema.fields:
        if field.name in out.columns:
            c = F.col(field.name)
            if dict(out.dtypes)[field.name] == "string":
                c = strip_ws(c)
            cols.append(c.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return out.select(*cols)


def scope_filter(df: DataFrame, years: tuple[int, int] | None = None, year_col: str = "ano",
                 members: Mapping[str, Sequence] | None = None, equals: Mapping[str, object] | None = None,
                 contains: Mapping[str, str] | None = None) -> DataFrame:
    """Inclusive year range, membership, equality and substring filters, all pushed down where possible."""
    cond = F.lit(True)
    if years is not None:
        cond = cond & F.col(year_col).between(years[0], years[1])
    for c, values in (members or {}).items():
        cond = cond & F.col(c).isin(list(values))
    for c, value in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(value))
    for c, part in (contains or {}).items():
        cond = cond & F.col(c).contains(part)
    return df.where(cond)


def unpivot_years(df: DataFrame, ids: Sequence[str], pattern: str = r"^(?:\D*?)(\d{4})$",
                  value_col: str = "valor", year_col: str = "ano") -> DataFrame:
    """Wide year columns (names matching ``pattern`` with the year as group 1) to long rows.

    Missing values are kept, as the source had them.  The year comes from the
    column name; columns not matching the pattern and not in ``ids`` are dropped.
    """
    rx = re.compile(pattern)
    year_cols = [(c, int(m.group(1))) for c in df.columns if c not in ids and (m := rx.match(c))]
    if not year_cols:
        raise ValueError("no column matches the year pattern")
    cells = F.array(*[F.struct(F.lit(y).alias(year_col), F.col(c).alias(value_col)) for c, y in year_cols])
    return df.select(*ids, F.inline(cells))


def constant_columns(df: DataFrame) -> DataFrame:
    """(coluna, valor) for columns holding one non-null value, or only nulls (valor NULL); one pass."""
    aggs = []
    for i, c in enumerate(df.columns):
        v = F.col(c).cast("string")
        aggs += [F.min(v).alias(f"__mn{i}"), F.max(v).alias(f"__mx{i}"), F.count(v).alias(f"__n{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("coluna"), F.col(f"__mn{i}").alias("mn"), F.col(f"__mx{i}").alias("mx"),
                        F.col(f"__n{i}").alias("nn")) for i, c in enumerate(df.columns)]
    prof = row.select(F.inline(F.array(*structs)))
    return prof.where((F.col("nn") == 0) | (F.col("mn") == F.col("mx"))) \
        .select("coluna", F.when(F.col("nn") > 0, F.col("mn")).alias("valor"))


def drop_constant_columns(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop the columns that hold a single value (or only nulls), except those in ``keep``.

    The column list is decided by one aggregate pass; its result (one row per
    column) is brought to the driver, which is bounded by the schema width.
    """
    constant = [r["coluna"] for r in constant_columns(df).collect() if r["coluna"] not in set(keep)]
    return df.drop(*constant)

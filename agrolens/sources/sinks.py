"""Writers for the published layers and checks that a written layer reads back whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def layer_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def write_layer(df: DataFrame, root: str, layer: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None, sort_by: list[str] | None = None,
                rows_per_file: int = 0) -> str:
    """Overwrite ``<root>/<layer>/<name>`` with ``df``; CSV gets a header row.  Returns the path.

    ``sort_by`` orders rows inside each output file (no global sort, so no
    extra shuffle), which keeps published files in key order for readers.
    ``rows_per_file`` bounds the files that a task writes; 0 is no bound.
    """
    path = layer_path(root, layer, name)
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    writer = df.write.mode("overwrite").format(fmt).option("maxRecordsPerFile", rows_per_file)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_folders(df: DataFrame, root: str, layer: str, name: str, by: list[str], rows_per_file: int = 1_000_000) -> DataFrame:
    """Overwrite ``<root>/<layer>/<name>`` with a folder for each value of ``by``; returns the rows read back.

    The rows of every folder are counted first.  A small one becomes a single file, and a large one as many
    as it needs, which tasks write side by side.
    """
    keys = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in by]
    files = df.groupBy(F.struct(*keys).alias("__folder")).agg(F.ceil(F.count("*") / rows_per_file).alias("__files"))
    # One row per folder: the small side.
    dealt = df.withColumn("__folder", F.struct(*keys)).join(files, "__folder")
    dealt = dealt.repartition("__folder", F.pmod(F.xxhash64(*df.columns), F.col("__files"))).drop("__folder", "__files")
    return df.sparkSession.read.parquet(write_layer(dealt, root, layer, name, partition_by=by, rows_per_file=rows_per_file))


def verify_roundtrip(expected: DataFrame, back: DataFrame, year_col: str | None = None,
                     set_col: str | None = None) -> None:
    """Raise unless the layer read back has the same row count, year range and category set.

    Both sides are reduced to one summary row, so the check costs one
    aggregate pass per side.
    """
    def summary(df: DataFrame):
        aggs = [F.count(F.lit(1)).alias("n")]
        if year_col:
            aggs += [F.min(year_col).alias("y0"), F.max(year_col).alias("y1")]
        if set_col:
            aggs.append(F.array_sort(F.collect_set(set_col)).alias("s"))
        return df.agg(*aggs).first()

    a, b = summary(expected), summary(back)
    if a != b:
        raise ValueError(f"layer read back differs: wrote {a}, read {b}")

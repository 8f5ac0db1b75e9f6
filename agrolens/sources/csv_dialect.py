"""CSV files of unknown dialect, such as star tables exported by different tools.

Per file the dialect is decided from its bytes: the encoding from the whole file, the separator from the
header.  All files are then read in one scan, values as text, and every value goes to the column of its own
file's header; names are normalised (trimmed, lower case, space, hyphen and dot -> '_').
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.sources.csv_files import file_layouts, named_columns


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; space, hyphen and dot become '_' (accents are kept)."""
    return df.toDF(*[re.sub(r"[ \-.]", "_", c.strip().lower()) for c in df.columns])


def _files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").load(path)
    return files.select(F.col("path").alias("caminho"), F.col("content").alias("conteudo"))


def detect_dialects(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """One row per CSV file under ``path``: caminho, separador, codificacao."""
    return file_layouts(_files(spark, path, glob)).select("caminho", "separador", "codificacao")


def table_of_layouts(layouts: DataFrame) -> DataFrame:
    """All records of ``file_layouts`` with every column that any header names, as text, and ``caminho``."""
    names = layouts.select(F.explode("colunas").alias("c")).where("c IS NOT NULL").distinct()
    # Only the distinct column names reach the driver.
    return named_columns(layouts, sorted(r["c"] for r in names.collect())).drop("separador")


def read_csv_auto(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Read every CSV file under ``path`` in its own dialect; values stay text; names normalised."""
    files = _files(spark, path, glob)
    if files.select("caminho").isEmpty():
        raise FileNotFoundError(f"no CSV files under {path}")
    return table_of_layouts(file_layouts(files)).drop("caminho")

"""Delimited text files: fixed-layout reads and folders of files whose headers drift.

``read_delimited`` reads files with a known column list, an optional
preamble to skip, a decimal comma and tokens that mean missing.  Without a
preamble it is a plain ``spark.read.csv``; with one, each file is decoded on
an executor, its lines are numbered with ``posexplode`` (text scans carry no
line numbers) and parsed with ``from_csv``, so parallelism is per file.

``read_csv_folder`` reads many files with headers that may differ in one scan:
each file's first line says where the wanted columns stand in its other lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolens.functions.text import parse_decimal_br, strip_bom, strip_ws
from agrolens.sources.csv_files import csv_fields


def _typed(df: DataFrame, schema: T.StructType, decimal: str | None, na_values: Sequence[str]) -> DataFrame:
    cols = []
    for field in schema.fields:
        c = strip_ws(F.col(field.name))
        if na_values:
            c = F.when(~c.isin(list(na_values)), c)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif decimal == "," and isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            cols.append(parse_decimal_br(c, floor=None).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
                   encoding: str = "UTF-8", skip_rows: int = 0, header: bool = True,
                   decimal: str | None = None, na_values: Sequence[str] = ()) -> DataFrame:
    """Files under ``path`` as rows of ``schema`` (names given, codes kept as text until typed).

    ``skip_rows`` lines are dropped before the header (if any); values equal
    to one of ``na_values`` after trimming become NULL; with ``decimal=','``
    numeric columns use a decimal comma.  Adds ``arquivo`` (source file).
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    if skip_rows == 0:
        raw = spark.read.option("header", str(header).lower()).option("sep", sep).option("encoding", encoding) \
            .schema(text_schema).csv(path).withColumn("arquivo", F.col("_metadata.file_path"))
        return _typed(raw, schema, decimal, na_values)
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    text = F.decode(F.col("content"), encoding)
    lines = files.select(F.col("path").alias("arquivo"),
                         F.posexplode(F.split(strip_bom(text), r"\r?\n", -1)).alias("pos", "linha"))
    first_data = skip_rows + (1 if header else 0)
    lines = lines.where((F.col("pos") >= first_data) & (F.col("linha") != ""))
    ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    parsed = lines.select("arquivo", F.from_csv("linha", ddl, {"sep": sep, "quote": '"'}).alias("r"))
    return _typed(parsed.select("r.*", "arquivo"), schema, decimal, na_values)


def _numbered_lines(spark: SparkSession, path: str, encoding: str, glob: str) -> DataFrame:
    """Lines of all files under ``path``, with a number that ascends within the part of a file that a task reads."""
    lines = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path)
    text = F.col("value") if encoding.upper() == "UTF-8" else F.decode(F.col("value").cast("binary"), encoding)
    return lines.select(F.col("_metadata.file_path").alias("arquivo"), F.col("_metadata.file_block_start").alias("inicio"),
                        F.monotonically_increasing_id().alias("ordem"), text.alias("linha"))


def _first_lines(lines: DataFrame, sep: str) -> DataFrame:
    """Per file the number and the column names (trimmed) of its first line."""
    first = lines.where("inicio = 0").groupBy("arquivo").agg(F.min("ordem").alias("primeira"), F.min_by("linha", "ordem").alias("linha"))
    return first.select("arquivo", "primeira", F.transform(csv_fields(strip_bom(F.col("linha")), sep), strip_ws).alias("colunas"))


def file_headers(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                 glob: str = "*.csv") -> DataFrame:
    """One row per file under ``path``: caminho and its ordered header column names (trimmed)."""
    return _first_lines(_numbered_lines(spark, path, encoding, glob), sep).select(F.col("arquivo").alias("caminho"), "colunas")


def read_csv_folder(spark: SparkSession, path: str, columns: Sequence[str], sep: str = ",",
                    encoding: str = "UTF-8", glob: str = "*.csv") -> DataFrame:
    """Every file under ``path`` as one table of ``columns`` (text), matched by header name.

    Files may be of any size, but no field may hold a line break.  Columns a file lacks and empty fields are
    NULL, empty lines are skipped.  Adds ``arquivo`` (source file).
    """
    lines = _numbered_lines(spark, path, encoding, glob)
    places = F.array(*[F.coalesce(F.array_position("colunas", c), F.lit(0)).cast("int") for c in columns])
    # One row per file: the small side.
    rows = lines.join(_first_lines(lines, sep).select("arquivo", "primeira", places.alias("lugares")), "arquivo") \
        .where("ordem != primeira AND linha != ''").select("arquivo", "lugares", csv_fields(F.col("linha"), sep).alias("campos"))
    return rows.select(*[F.get("campos", F.get("lugares", F.lit(n)) - 1).alias(c) for n, c in enumerate(columns)], "arquivo")

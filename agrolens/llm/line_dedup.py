"""Finds lines that an earlier document already has, and says which lines of each document stay.

Lines are compared by a 128-bit hash.  The hashes are range-partitioned and sorted by document and place,
so that the first occurrence of a line comes first and the others follow it in the same stream.  A line
that very many documents share is dealt over several partitions; what is first in each of them is then
compared once more.  Texts are not moved: the result is a run-length coded bitmap per document.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.session import stored
from agrolens.sources.tables import read_table

_BLANKS = " \t\n\x0b\x0c\r"
# Partitions that one line can be dealt over, and so the number of documents left to compare per line.
_PARTS = 256


def text_lines(text: Column) -> Column:
    """The lines of a text; a null or empty one is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without blanks at both ends, in lower case."""
    key = F.btrim(line, F.lit(_BLANKS))
    return F.when(F.octet_length(key) == F.char_length(key), F.lower(key)).otherwise(F.translate(key, ascii_uppercase, ascii_lowercase))


def _after_first(lines: DataFrame, *keys: str) -> DataFrame:
    """``lines`` with ``late``: whether a smaller document has the same ``keys``."""
    stream = Window.partitionBy(*keys).orderBy("doc", "line")
    return lines.withColumn("late", F.first("doc").over(stream) < F.col("doc"))


def line_bitmaps(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``stay`` for every document (doc_id, text) that loses lines: the runs of lines that stay, as first line and number.

    A line goes when a document with a smaller doc_id has a line with the same key of ``least_chars`` code
    points or more.  Rows that share a doc_id are one document; ``body``, a hash of the text, tells them apart.
    Rows with a null doc_id or text neither lose lines nor take any.
    """
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("doc"), F.xxhash64("text").alias("body"), text_lines(F.col("text")).alias("lines"))
    lines = texts.select("doc", "body", F.size("lines").alias("n"), F.posexplode("lines").alias("line", "value")) \
        .withColumn("value", line_key(F.col("value"))).where(F.char_length("value") >= least_chars)
    part = F.pmod(F.xxhash64("doc"), F.lit(_PARTS)).cast("short")
    # Written once, since range partitioning reads its input twice.
    hashed = stored(lines.select(F.unhex(F.md5("value")).alias("hash"), part.alias("part"), "doc", "line", "body", "n"))
    streamed = _after_first(hashed.repartitionByRange("hash", "part"), "hash", "part")
    heads = _after_first(streamed.where("NOT late"), "hash")
    gone = streamed.where("late").unionByName(heads.where("late")).groupBy("doc", "body", "n").agg(F.array_sort(F.collect_set("line")).alias("gone"))
    edges = F.concat(F.array(F.lit(-1)), "gone", F.array("n"))
    between = F.zip_with(F.slice(edges, 1, F.size(edges) - 1), F.slice(edges, 2, F.size(edges) - 1),
                         lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("size")))
    return gone.select("doc", "body", F.filter(between, lambda run: run["size"] > 0).alias("stay"), F.size("gone").alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept``, the text of the lines that stay, ``n_lines`` and ``n_dropped``."""
    lines = text_lines(F.col("text"))
    keyed = docs.select("doc_id", "text", F.col("doc_id").alias("doc"), F.xxhash64("text").alias("body"))
    found = keyed.join(line_bitmaps(docs, least_chars), ["doc", "body"], "left")
    runs = F.flatten(F.transform("stay", lambda run: F.slice(lines, run["first"] + 1, run["size"])))
    return found.select("doc_id", "text", F.when(F.col("stay").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(runs, "\n")).alias("kept"),
                        F.size(lines).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without lines that an earlier one has, as sizes and a digest."""
    found = without_repeated_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))

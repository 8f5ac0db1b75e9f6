"""Documents that contain items of an evaluation benchmark."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.passage_search import find_passages
from agrolens.session import stored
from agrolens.sources.tables import read_table

# Most bytes of benchmark text that one pass over the documents takes along.
BLOCK_BYTES = 32 << 20


def item_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[list[tuple[str, str]], bool]]:
    """The items of ``benchmark`` (item_id, text) in blocks of about ``block_bytes``, and whether there are several.

    A block is only read when it is asked for.  Items with null text are left out.  A name is the item's id, a
    tab and a number; items with a null or repeated id are so told apart by their text.
    """
    items = benchmark.where("text IS NOT NULL").select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = size // block_bytes + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        yield [(f"{row.id}\t{number}", row.text) for number, row in enumerate(rows)], blocks > 1


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """doc_id, ``item`` (its id as text), ``share`` and ``first_word`` for each benchmark item in each row of ``docs`` (doc_id, text).

    An item is in a text that holds ``share`` of its distinct five-word shingles; a shorter item is one shingle
    of all its words.  Each block of a large benchmark is searched, and its matches written, before the next is read.
    """
    found = []
    for items, several in item_blocks(benchmark, block_bytes):
        matches = docs.select("doc_id", F.inline(find_passages(F.col("text"), items, share=share)))
        found.append(stored(matches) if several else matches)
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select("doc_id", F.substring_index("passage", "\t", 1).alias("item"), "share", "first_word")


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame, share: float = 0.8, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` without the rows whose text holds an item; see ``benchmark_matches``.  Rows with null text stay."""
    for items, several in item_blocks(benchmark, block_bytes):
        docs = docs.where(F.size(find_passages(F.col("text"), items, share=share)) == 0)
        docs = stored(docs) if several else docs
    return docs


def document_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it, with the share of the item's shingles."""
    found = benchmark_matches(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.col("item").cast("long").alias("item_id"), F.col("share").alias("containment"), "first_word")

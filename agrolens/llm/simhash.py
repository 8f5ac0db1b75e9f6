"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in few bits are found through an embedding: a fingerprint's 64 bits form 32
segments of two, and each segment is replaced by its number of set bits.  The Manhattan distance of
two such vectors is never larger than the number of differing bits.  The vectors are laid out on a
grid: eight groups of four counts each, of which a pair within distance r shares at least 8 - r.  Every
choice of 8 - r groups gives a cell, so each near pair meets in a cell; there the Manhattan distance
discards most pairs and the differing bits decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.batches import whole_groups
from agrolens.llm.components import component_ids
from agrolens.session import checkpoint
from agrolens.sources.tables import read_table

GROUPS = 8
_SEED = 42
_BLOCK = 1 << 18
_LOW_BITS = np.uint64(0x5555555555555555)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64 majority bits of the hashes of all shingles, repeats included.

    A text with fewer words than a shingle is one shingle; null and text without words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends]
    digest = xxhash.xxh64_intdigest
    size = min(shingle_words, len(words))
    hashes = np.array([digest(joined[a:b - 1], _SEED) for a, b in zip(starts, ends[size - 1:], strict=False)], dtype="<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[at:at + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int) -> Column:
    """Fingerprints as signed 64-bit numbers."""
    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(compute, "long")(text)


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Set bits per two-bit segment, written in unary (00, 01, 11).

    In this form the Manhattan distance of two vectors is the number of bits in which they differ.
    """
    low, high = prints & _LOW_BITS, (prints >> np.uint64(1)) & _LOW_BITS
    return (low | high) | ((low & high) << np.uint64(1))


def _near(prints: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    close = np.bitwise_count(segment_counts(prints) ^ segment_counts(other)) <= max_bits
    return close & (np.bitwise_count(prints ^ other) <= max_bits)


def cell_links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected within one cell, at most one per fingerprint.

    A fingerprint that has been reached is not compared with others again, so a dense group costs
    little more than one comparison per member.
    """
    left = np.arange(len(prints))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _near(prints[left], prints[at], max_bits)
            if near.any():
                yield at, left[near]
                queue.extend(left[near])
                left = left[~near]


def link_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of nodes that connect all fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint with its ``node``.
    """
    if not 0 <= max_bits < GROUPS:
        raise ValueError(f"max_bits must be from 0 to {GROUPS - 1}")
    choices = list(combinations(range(GROUPS), GROUPS - max_bits))

    def cells(batches):
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            groups = segment_counts(values.view(np.uint64)).view(np.uint8).reshape(-1, GROUPS).astype(np.int64)
            for number, choice in enumerate(choices):
                cell = np.full(len(values), number, np.int64)
                for g in choice:
                    cell = cell * 257 + groups[:, g]
                yield pd.DataFrame({"cell": cell, "fingerprint": values, "node": batch["node"].to_numpy()})

    def links(batches):
        for batch in whole_groups(batches, "cell"):
            cell, node = batch["cell"].to_numpy(), batch["node"].to_numpy()
            values = batch["fingerprint"].to_numpy(np.int64).view(np.uint64)
            bounds = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1], True])
            sizes = np.diff(bounds)
            pairs = bounds[:-1][sizes == 2]
            pairs = pairs[_near(values[pairs], values[pairs + 1], max_bits)]
            found = [(node[pairs], node[pairs + 1])]
            for begin, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2], strict=True):
                own = node[begin:begin + size]
                found += [(np.full(len(near), own[at]), own[near]) for at, near in cell_links(values[begin:begin + size], max_bits)]
            yield pd.DataFrame({"a": np.concatenate([a for a, _ in found]), "b": np.concatenate([b for _, b in found])})

    met = prints.select("fingerprint", "node").mapInPandas(cells, "cell long, fingerprint long, node long")
    return met.repartition("cell").sortWithinPartitions("cell").mapInPandas(links, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, fingerprint (signed) and component_id for each row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``max_bits`` bits; component_id is the
    smallest doc_id that can be reached over links, the document itself included.  Texts without words
    share fingerprint 0 and are linked like any other.  Rows with a null doc_id get a component but do
    not name one; it is null when no other row is in reach.
    """
    marked = checkpoint(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    components = component_ids(link_prints(prints.where("node IS NOT NULL"), max_bits))
    named = prints.join(components, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the document of the smallest doc_id of each near-duplicate group, once.

    Different texts that share a doc_id are documents of their own.  Rows without a doc_id cannot be told
    apart and stay.
    """
    # In a struct, the columns of ``docs`` can have any names.
    rows = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("body"), F.struct("*").alias("row"))
    marked = checkpoint(docs.where("doc_id IS NOT NULL").select(
        F.struct("doc_id", F.xxhash64("text").alias("body")).alias("first"), fingerprints(F.col("text"), shingle_words).alias("fingerprint")))
    prints = marked.groupBy("fingerprint").agg(F.min("first").alias("first")).withColumn("node", F.col("fingerprint"))
    groups = prints.join(component_ids(link_prints(prints, max_bits)), "node", "left")
    first = groups.groupBy(F.coalesce("component", "node").alias("group")).agg(F.min("first").alias("first")).select("first.*")
    kept = rows.join(first, ["doc_id", "body"], "left_semi").groupBy("doc_id", "body").agg(F.first("row").alias("row"))
    return kept.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")

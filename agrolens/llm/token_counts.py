"""Token counts under a unigram model, computed along a trie of the distinct chunks of text.

A chunk's best segmentation is found from left to right, and what is best up to a character only depends
on the characters before it.  In a trie each node is such a prefix, so chunks that begin alike share the
work.  The trie is walked depth first, in the order of the sorted chunks, with the scores along
the current path on a stack; where a chunk ends, its count is stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.pieces import Vocabulary, default_model, load_vocabulary, with_known_chunks
from agrolens.sources.tables import read_table


def unigram_scores(vocabulary: Vocabulary) -> dict[str, float]:
    """Log-probabilities of the pieces.

    A merge vocabulary orders its pieces but has no probabilities, so these follow Zipf's law over the
    order: the n-th piece has a probability in proportion to 1 / n.
    """
    total = math.log(sum(1 / n for n in range(1, len(vocabulary.scores) + 1)))
    ranked = sorted(vocabulary.scores, key=lambda p: (-vocabulary.scores[p], vocabulary.ids[p]))
    return {piece: -math.log(n) - total for n, piece in enumerate(ranked, 1)}


def count_tokens(chunks: Iterable[str], scores: dict[str, float]) -> dict[str, int]:
    """Tokens in the most probable segmentation of each distinct chunk.

    A character that is no piece takes one token per UTF-8 byte, each less probable than any piece.  Of
    equally probable segmentations the one with the longest last piece counts.
    """
    longest = max(map(len, scores), default=1)
    unknown = min(scores.values(), default=0.0) - 1.0
    best, tokens, before, counts = [0.0], [0], "", {}
    for chunk in sorted(set(chunks)):
        shared = 0
        for a, b in zip(before, chunk, strict=False):
            if a != b:
                break
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(chunk) + 1):
            top, n = -math.inf, 0
            for begin in range(max(0, end - longest), end):
                score = scores.get(chunk[begin:end])
                if score is not None and best[begin] + score > top:
                    top, n = best[begin] + score, tokens[begin] + 1
            if chunk[end - 1] not in scores:
                size = len(chunk[end - 1].encode("utf-8", "surrogatepass"))
                if best[end - 1] + unknown * size > top:
                    top, n = best[end - 1] + unknown * size, tokens[end - 1] + size
            best.append(top)
            tokens.append(n)
        counts[chunk], before = tokens[-1], chunk
    return counts


def token_count(text: Column, scores: dict[str, float]) -> Column:
    """Tokens of each text; 0 for null and empty texts."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            found = with_known_chunks(texts, known, lambda new: count_tokens(new, scores))
            yield pd.Series([sum(map(known.__getitem__, chunks)) for chunks in found], dtype="int64")

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "long")(text)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unigram token count of every document."""
    docs: DataFrame = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", token_count(F.col("text"), unigram_scores(load_vocabulary(default_model()))).alias("n_tokens"))

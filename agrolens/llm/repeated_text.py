"""Removes long byte strings that an earlier document already has.

The string at every position gets a 64-bit rank, a hash that is made by doubling: that of twice the length
comes from the pair ``(rank(p), rank(p + length))``.  This happens where the text lies.  Spark then sorts
ranks of all documents, and two things keep these few:

* In each window of the full length the position whose half-length string has the lowest rank stands for the
  window.  Equal windows choose equally, so Spark sorts only these positions, with the run of windows that
  each of them stands for.
* A run whose whole text an earlier document has is settled.  Only where documents share a position but
  not its run, as at the ends of a common passage, are the windows themselves ranked and compared.

Of equal strings that meet before the sort, only those of the first document take part in it.  So a passage
that very many documents share adds a few rows per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.llm.batches import whole_groups
from agrolens.session import stored
from agrolens.sources.tables import read_table

_BLOCK = 1 << 20
_PAIR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(ranks: np.ndarray) -> np.ndarray:
    ranks = (ranks ^ ranks >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    return (ranks ^ ranks >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)


# Ranks start as random numbers of the bytes, so sums of their multiples are as good as random.
_BYTES, _FACTORS = _mixed(np.arange(1, 257, dtype=np.uint64)), _mixed(np.arange(1000, 5096, dtype=np.uint64)) | np.uint64(1)


def _pair_up(ranks: np.ndarray, length: int, wanted: int) -> tuple[np.ndarray, int]:
    """Ranks of strings of twice the length, or of ``wanted`` if that is less; the pair then overlaps."""
    offset = min(length, wanted - length)
    # A factor for each length keeps strings apart that have the same parts in another order.
    return ranks[:len(ranks) - offset] * _FACTORS[length] + ranks[offset:], length + offset


def window_ranks(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``length`` bytes its rank, and the lowest rank of a half-length string in it."""
    ranks, reached, half = _BYTES[np.frombuffer(text, np.uint8)], 1, length // 2
    while reached < half:
        ranks, reached = _pair_up(ranks, reached, half)
    least, width, places = ranks, 1, length - half + 1
    while width < places:
        step = min(width, places - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    while reached < length:
        ranks, reached = _pair_up(ranks, reached, length)
    return ranks, least


def text_runs(text: bytes, length: int) -> Iterator[dict[str, np.ndarray]]:
    """Runs of windows that the same position stands for: its rank, a rank of the run's text, first window and size."""
    for at in range(0, len(text) - length + 1, _BLOCK):
        ranks, least = window_ranks(text[at:at + _BLOCK + length - 1], length)
        places = np.arange(len(least))
        start = np.maximum.accumulate(np.where(np.r_[True, least[1:] != least[:-1]], places, 0))
        # In periodic text runs are cut, so that the first and last window cover the whole text of a run.
        begin = np.flatnonzero((places - start) % length == 0)
        size = np.diff(np.r_[begin, len(least)])
        whole = _mixed(ranks[begin] * _PAIR + ranks[begin + size - 1] + size.astype(np.uint64))
        yield {"rank": least[begin].view(np.int64), "run": whole.view(np.int64), "begin": begin + at, "size": size}


def _gathered(parts: Iterator[tuple[int, int, dict[str, np.ndarray]]]) -> Iterator[pd.DataFrame]:
    """Batches of rows from (doc, body, columns) of single texts."""
    held, rows = [], 0

    def batch():
        sizes = [len(columns["begin"]) for _, _, columns in held]
        named = {name: np.concatenate([columns[name] for _, _, columns in held]) for name in held[0][2]}
        return pd.DataFrame(named | {"doc": np.repeat([d for d, _, _ in held], sizes), "body": np.repeat([b for _, b, _ in held], sizes)})

    for part in parts:
        held.append(part)
        rows += len(part[2]["begin"])
        if rows >= 1 << 18:
            yield batch()
            held, rows = [], 0
    if held:
        yield batch()


def _first_holders(rows: pd.DataFrame, key: str) -> pd.DataFrame:
    """``rows`` without those whose ``key`` and rank a smaller document among them has too.

    In their place come spans of neighbouring windows that are settled so, with a size below 0.  Their rank
    only spreads them.
    """
    order = np.argsort(rows[key].to_numpy(), kind="stable")
    same, rank, doc = (rows[name].to_numpy()[order] for name in (key, "rank", "doc"))
    bounds = np.flatnonzero(np.r_[True, (same[1:] != same[:-1]) | (rank[1:] != rank[:-1])])
    late = np.empty(len(rows), bool)
    late[order] = np.repeat(np.minimum.reduceat(doc, bounds), np.diff(np.r_[bounds, len(rows)])) < doc
    if not late.any():
        return rows
    gone = rows[late]
    begin, size, doc, body = (gone[name].to_numpy() for name in ("begin", "size", "doc", "body"))
    apart = (begin[1:] != begin[:-1] + size[:-1]) | (doc[1:] != doc[:-1]) | (body[1:] != body[:-1])
    bounds = np.flatnonzero(np.r_[True, apart])
    spans = gone.iloc[bounds].assign(size=-np.add.reduceat(size, bounds), rank=_mixed(doc[bounds].view(np.uint64) * _PAIR).view(np.int64))
    return pd.concat([rows[~late], spans], ignore_index=True)


def _packed(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs with begin and size as one number, ``place``, which takes less room on the way to the sort.

    Settled spans have a place below 0 and their size in ``run``.
    """
    begin, size, run = rows["begin"].to_numpy(np.int64), rows["size"].to_numpy(np.int64), rows["run"].to_numpy()
    return pd.DataFrame({"rank": rows["rank"], "run": np.where(size < 0, -size, run), "doc": rows["doc"], "body": rows["body"],
                         "place": np.where(size < 0, -1 - begin, begin * (length + 1) + size)})


def _shared_runs(batches: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Of all runs, sorted by rank, those that are in question.

    ``settled`` runs are in an earlier document as a whole; the others share their rank with a different run.
    """
    for rows in whole_groups(batches, "rank"):
        before = rows[rows["place"] < 0]
        if len(before):
            yield before.assign(begin=-1 - before["place"], size=before["run"], settled=True)[["doc", "body", "begin", "size", "settled"]]
            rows = rows[rows["place"] >= 0]
            if not len(rows):
                continue
        rank, doc = rows["rank"].to_numpy(), rows["doc"].to_numpy()
        bounds = np.flatnonzero(np.r_[True, rank[1:] != rank[:-1]])
        several = np.minimum.reduceat(doc, bounds) < np.maximum.reduceat(doc, bounds)
        shared = rows[np.repeat(several, np.diff(np.r_[bounds, len(rank)]))]
        settled = shared.groupby(["rank", "run"], sort=False)["doc"].transform("min") < shared["doc"]
        runs = shared.groupby("rank", sort=False)["run"]
        shared = shared.assign(settled=settled, begin=shared["place"] // (length + 1), size=shared["place"] % (length + 1))
        shared = shared[settled | (runs.transform("min") != runs.transform("max"))]
        yield shared[["doc", "body", "begin", "size", "settled"]]


def _windows_of(spans) -> np.ndarray:
    return np.concatenate([np.arange(s["begin"], s["begin"] + s["size"]) for s in spans] or [np.empty(0, np.int64)])


def without_spans(text: bytes, spans, length: int) -> tuple[bytes, int]:
    """``text`` without the bytes of the windows in ``spans``, and the number of stretches removed."""
    edges = np.zeros(len(text) + 1, np.int64)
    for span in spans:
        edges[span["begin"]] += 1
        edges[span["begin"] + span["size"] - 1 + length] -= 1
    gone = np.cumsum(edges[:-1]) > 0
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(np.count_nonzero(np.diff(np.r_[False, gone].astype(np.int8)) == 1))


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _body(docs: DataFrame) -> Column:
    """What tells rows with the same doc_id apart: a hash of the text, or 0 where no id repeats.

    It goes with every position to the sort, where zeros take hardly any room.
    """
    repeated = docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    return F.lit(0).cast("long") if repeated.isEmpty() else F.xxhash64("text")


def repeated_spans(docs: DataFrame, body: Column, length: int = 50) -> DataFrame:
    """Per document the windows of ``length`` bytes that also start in a document with a smaller doc_id.

    Gives doc, body (which tells rows with the same doc_id apart) and ``spans`` of first window and number
    of windows.  Rows with a null doc_id neither lose text nor take any.
    """
    if not 4 <= length < len(_FACTORS):
        raise ValueError(f"length must be from 4 to {len(_FACTORS) - 1}")
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").alias("doc"), body.alias("body"), "text")

    def shared_runs(odd: int) -> DataFrame:
        def rank_runs(batches):
            for batch in batches:
                for rows in _gathered((doc, body, runs) for doc, body, text in zip(batch["doc"], batch["body"], batch["text"], strict=True)
                                      for runs in text_runs(_utf8(text), length)):
                    rows = rows[rows["rank"] & 1 == odd]
                    if len(rows):
                        yield _packed(_first_holders(rows, "run"), length)

        runs = texts.mapInPandas(rank_runs, "rank long, run long, place long, doc long, body long")
        runs = runs.repartition("rank").sortWithinPartitions("rank")
        return stored(runs.mapInPandas(lambda batches: _shared_runs(batches, length), "doc long, body long, begin int, size int, settled boolean"))

    def window_parts(doc, body, text, spans):
        raw, at = _utf8(text), _windows_of(spans)
        for block in range(0, len(raw), _BLOCK):
            own = at[(at >= block) & (at < block + _BLOCK)]
            if len(own):
                ranks, _ = window_ranks(raw[block:block + _BLOCK + length - 1], length)
                yield doc, body, {"rank": ranks[own - block].view(np.int64), "begin": own, "size": np.ones(len(own), np.int64)}

    def rank_windows(batches):
        for batch in batches:
            for rows in _gathered(part for row in batch.itertuples(index=False) for part in window_parts(*row)):
                yield _first_holders(rows, "rank")

    spans = F.collect_list(F.struct("begin", "size")).alias("spans")
    # Equal strings have equal ranks, so even and odd ones are sorted after each other, in half the room on disk.
    shared = shared_runs(0).unionByName(shared_runs(1))
    unsettled = shared.where("NOT settled").groupBy("doc", "body").agg(spans)
    windows = texts.join(unsettled, ["doc", "body"]).select("doc", "body", "text", "spans").mapInPandas(
        rank_windows, "rank long, begin int, size int, doc long, body long")
    first = F.min("doc").over(Window.partitionBy("rank"))
    late = windows.withColumn("first", first).where("size < 0 OR first < doc").select("doc", "body", "begin", F.abs("size").alias("size"))
    found = shared.where("settled").select("doc", "body", "begin", "size").unionByName(late)
    # Written before the texts are moved again, so that the room for the windows is free by then.
    return stored(found.groupBy("doc", "body").agg(spans))


def without_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) with ``kept``, the bytes that no earlier document has, and ``n_spans`` removed.

    A byte goes when a string of ``length`` bytes around it also starts in a document with a smaller doc_id;
    all strings are judged on the given texts.  Null text counts as empty, and shorter texts stay whole.
    """
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [without_spans(_utf8(t), () if s is None else s, length) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame(rows, columns=["kept", "n_spans"])

    body = _body(docs)
    spans = repeated_spans(docs, body, length)
    keyed = docs.select("doc_id", "text", F.col("doc_id").alias("doc"), body.alias("body"))
    found = keyed.join(spans, ["doc", "body"], "left")
    return found.select("doc_id", "text", F.pandas_udf(cut, "kept binary, n_spans long")("text", "spans").alias("c")).select(
        "doc_id", "text", "c.*")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without 50-byte strings of earlier documents, as sizes and a digest."""
    found = without_repeats(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))

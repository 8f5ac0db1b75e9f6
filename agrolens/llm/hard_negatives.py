"""Mines hard negatives: rows of another label that score almost as high as an anchor's positives.

A score is an inner product.  The anchors of a block hang on a spanning tree of short edges.  By the
Cauchy-Schwarz inequality a row's score at an anchor differs from that at the anchor's parent by at most
the length of the edge times the row's norm.  So the parent's scores bound the child's, and only rows whose
bounds overlap a window that counts are scored again.  Blocks of anchors meet blocks of rows, so that
neither side has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.operators.ranking import top_k
from agrolens.session import stored

# Rows in a block; the bounds of one pair of blocks take 16 bytes for each pair of rows.
_ANCHORS, _ROWS = 1024, 4096


def usable_vectors(rows: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """Rows (vec_id, label, embedding) that can be scored, with their components in whole steps of 1/``scale``.

    Left out are rows with a null vec_id, label or vector and those with a null or non-finite component.  Of
    rows with the same vec_id the one with the smallest label, then the smallest vector, counts.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    row = F.struct("label", F.transform(x, lambda v: F.floor(v * scale)).alias("units"), is_anchor.alias("is_anchor"))
    return good.groupBy(F.col("vec_id").cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*")


def spanning_tree(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Points in an order in which parents come first, with each one's parent (-1: none) and the distance to it."""
    parent, distance, left = np.full(len(points), -1), np.full(len(points), np.inf), np.ones(len(points), bool)
    order = []
    for _ in points:
        at = int(np.where(left, distance, np.inf).argmin()) if order else 0
        order.append(at)
        left[at] = False
        there = np.linalg.norm(points - points[at], axis=1)
        closer = left & (there < distance)
        parent[closer], distance[closer] = at, there[closer]
    return order, parent, distance


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones go on with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(out, vectors, strict=True):
        row[:len(vector)] = vector
    return out


def _tree_scores(anchors: pd.DataFrame, rows: pd.DataFrame, wanted: Callable) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor the places in ``rows`` that ``wanted(anchor, low, high)`` asks for by their bounds, and their scores."""
    width = max(anchors["units"].map(len).max(), rows["units"].map(len).max())
    ends, vectors = _matrix(anchors["units"], width), _matrix(rows["units"], width)
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    if norms.max() * np.linalg.norm(ends.astype(float), axis=1).max() < 2 ** 53:
        # Every partial sum is a whole number that a float holds exactly.
        ends, vectors = ends.astype(float), vectors.astype(float)
    order, parent, distance = spanning_tree(ends.astype(float))
    low, high = np.full((2, len(anchors), len(rows)), np.inf)
    for at in order:
        if parent[at] < 0:
            low[at] = -np.inf
        else:
            # A little more than the bound makes up for rounding; equal anchors have equal scores.
            reach = distance[at] * norms * (1 + 1e-9) + (distance[at] > 0)
            low[at], high[at] = low[parent[at]] - reach, high[parent[at]] + reach
        found = np.flatnonzero(wanted(at, low[at], high[at]))
        scores = vectors[found] @ ends[at]
        low[at, found] = high[at, found] = scores
        yield at, found, scores.astype(np.int64)


def _best_positives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int) -> Iterator[tuple]:
    ids, labels, own_ids, own_labels = (t[c].to_numpy() for t in (rows, anchors) for c in ("id", "label"))

    def wanted(at, low, high):
        same = (labels == own_labels[at]) & (ids != own_ids[at])
        if np.count_nonzero(same) > k:
            same &= high >= np.partition(low[same], -k)[-k]
        return same

    for at, found, scores in _tree_scores(anchors, rows, wanted):
        for n in np.lexsort((ids[found], -scores))[:k]:
            yield own_ids[at], ids[found[n]], scores[n]


def _best_negatives(anchors: pd.DataFrame, rows: pd.DataFrame, k: int, percent: tuple[int, int]) -> Iterator[tuple]:
    ids, labels, own_ids, own_labels = (t[c].to_numpy() for t in (rows, anchors) for c in ("id", "label"))
    # From and to which score a negative of each positive counts.
    windows = [[(p["id"], p["score"], -(-percent[0] * p["score"] // 100), percent[1] * p["score"] // 100) for p in of] for of in anchors["positives"]]

    def wanted(at, low, high):
        near = np.zeros(len(rows), bool)
        for _, _, least, most in windows[at]:
            near |= (high >= least) & (low <= most)
        return near & (labels != own_labels[at])

    for at, found, scores in _tree_scores(anchors, rows, wanted):
        order = np.lexsort((ids[found], -scores))
        falling = -scores[order]
        for positive, score, least, most in windows[at]:
            first, end = np.searchsorted(falling, -most), np.searchsorted(falling, -least, "right")
            for n in order[first:min(end, first + k)]:
                yield own_ids[at], positive, score, ids[found[n]], scores[n]


def _search(anchors: DataFrame, rows: DataFrame, best: Callable, schema: str) -> DataFrame:
    """What ``best`` finds in every pair of a block of anchors and a block of rows."""
    blocks = [max(1, -(-t.count() // size)) for t, size in ((anchors, _ANCHORS), (rows, _ROWS))]
    own = [F.pmod(F.xxhash64("id"), F.lit(n)) for n in blocks]
    others = [F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))) for n in blocks]
    names = [part.split()[0] for part in schema.split(", ")]

    def find(of: pd.DataFrame, among: pd.DataFrame) -> pd.DataFrame:
        found = list(best(of, among)) if len(of) and len(among) else []
        return pd.DataFrame(found, columns=names)

    left = anchors.select("*", own[0].alias("a"), others[1].alias("r")).groupBy("a", "r")
    return left.cogroup(rows.select("*", others[0].alias("a"), own[1].alias("r")).groupBy("a", "r")).applyInPandas(find, schema)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95)) -> DataFrame:
    """For each anchor and each of its best ``positives`` the best ``negatives`` within ``percent`` of the positive's score.

    Positives are other rows of the anchor's label, negatives rows of another label; both have the highest
    scores, and of equal ones the smallest vec_id.  ``rank`` counts from 1.  An anchor without positives, or a
    positive without negatives in its window, has no row.  See ``usable_vectors`` for rows that take no part.
    Scores must fit into a long.
    """
    vectors = stored(usable_vectors(rows, is_anchor))
    anchors, vectors = vectors.where("is_anchor").drop("is_anchor"), vectors.drop("is_anchor")
    found = _search(anchors, vectors, lambda a, r: _best_positives(a, r, positives), "anchor long, id long, score long")
    found = top_k(found, positives, [F.col("score").desc(), F.col("id").asc()], partition_by=["anchor"])
    found = found.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _search(stored(anchors.join(found, "id")), vectors, lambda a, r: _best_negatives(a, r, negatives, percent), schema)
    hard = top_k(hard, negatives, [F.col("negative_score").desc(), F.col("negative_id").asc()], partition_by=["anchor_id", "positive_id"],
                 rank_col="rank")
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

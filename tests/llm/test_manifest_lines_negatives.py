"""Dataset manifest, repeated lines and hard negatives against plain versions on small made-up rows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolens.llm.hard_negatives import hard_negatives, spanning_tree
from agrolens.llm.line_dedup import line_bitmaps, without_repeated_lines
from agrolens.llm.manifest import build_manifest, check_delivery, row_digest, row_proofs


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def folded(nodes: list[str]) -> str | None:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0] if nodes else None


# Ids with nulls and repeats, null groups, a group of one, a very long text and columns named like the library's own.
DOCS = [(i, None if i % 3 == 0 else "ab"[i % 2], f"text {i}", i) for i in range(20)]
DOCS += [(7, "b", "text 7", 7), (7, "b", "other", None), (None, "a", None, 1), (None, None, "", 2), (99, "ü", "long " * 100_000, 3)]
DOCS += [(2**60 + 1, "a", "exact", 4)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "id long, tree string, digest string, place long")


@pytest.mark.parametrize("every", [1, 2, 8])
def test_manifest_and_proofs(docs, every):
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {}
    for i, group, text, _ in DOCS:
        leaves.setdefault(group, []).append((i is not None, i or 0, digest(part(i) + part(text))))
    named = sorted(leaves, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: folded([leaf for *_, leaf in sorted(leaves[g])]) for g in named}
    root = folded([subroots[g] for g in named])
    manifest = build_manifest(docs, "id", "tree", row_digest("id", "digest"), every)
    rows = row_proofs(manifest).collect()
    assert Counter((r.key, r.group, r.leaf) for r in rows) == Counter((i, g, digest(part(i) + part(t))) for i, g, t, _ in DOCS)
    for r in rows:
        node, path = r.leaf, r.path
        for sibling in r.proof:
            node, path = digest(sibling + node if path % 2 else node + sibling), path >> 1
        assert (r.subroot, r.root, node) == (subroots[r.group], root, root)


def test_changed_and_missing_rows_are_not_verified(docs):
    manifest = build_manifest(docs, "id", "tree", row_digest("id", "digest"))
    delivered = docs.where("id IS NULL OR id != 5").withColumn("digest", F.when(F.col("id") == 4, "changed").otherwise(F.col("digest")))
    checked = check_delivery(manifest, delivered, "id", row_digest("id", "digest")).collect()
    assert len(checked) == len(DOCS)
    assert {r.key for r in checked if not r.verified} == {4, 5}
    assert {r.key for r in checked if r.folded_root is None} == {5}


def test_manifest_of_few_rows(docs):
    one = row_proofs(build_manifest(docs.where("id = 3"), "id", "tree", row_digest("id"))).collect()
    assert [(r.leaf, r.root, r.proof) for r in one] == [(digest("1:3"), digest("1:3"), [])]
    assert row_proofs(build_manifest(docs.where("false"), "id", "tree", row_digest("id"))).count() == 0


TEXTS = [
    (5, "A shared line\n\nshort\nshort\n  a SHARED line\t\nown line five"), (3, "first here\r\n a shared line \nshort"), (8, "A SHARED LINE"),
    (9, "own line twice\nown line twice\nÄpfel und Birnen"), (10, "äpfel und birnen\nÄPFEL und birnen"), (11, None), (12, ""), (13, "\n\n"),
    (None, "a shared line"), (14, "a shared line\n" * 30_000 + "end"), (3, "first here\nonly in the second text of three"), (8, "A SHARED LINE"),
]


def test_repeated_lines(spark):
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))
    holders = {}
    for i, text in TEXTS:
        for line in (text or "").split("\n") if i is not None else []:
            holders.setdefault(key(line), set()).add(i)
    expected = Counter()
    for i, text in TEXTS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(key(x)) < 10 or min(holders[key(x)]) == i]
        expected[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    docs = spark.createDataFrame([(i, t, 1) for i, t in TEXTS], "doc_id long, text string, hash int")
    rows = without_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.kept, r.n_lines, r.n_dropped) for r in rows) == expected
    stay = {r.doc: [tuple(run) for run in r.stay] for r in line_bitmaps(docs).collect()}
    assert stay[5] == [(1, 3), (5, 1)] and stay[8] == [] and 3 not in stay
    assert without_repeated_lines(docs.where("false")).count() == 0


def test_a_line_in_every_document(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("the same line\n"), F.col("id").cast("string")).alias("text"))
    rows = {r.doc_id: r.kept for r in without_repeated_lines(docs).collect()}
    assert rows == {0: "the same line\n0"} | {i: str(i) for i in range(1, 3000)}


def test_tree_edges_are_the_shortest():
    points = np.array([[0.0], [10.0], [1.0], [9.0], [10.0]])
    order, parent, distance = spanning_tree(points)
    assert sorted(order) == list(range(5)) and all(order.index(p) < order.index(i) for i, p in enumerate(parent) if p >= 0)
    assert sorted(distance[parent >= 0]) == [0, 1, 1, 8]


def test_hard_negatives(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(0, 0.2, (4, 6))
    vectors = [(n, n % 4, (centres[n % 4 if n % 5 else 0] + rng.normal(0, 0.05, 6)).tolist()) for n in range(200)]
    vectors += [(n + 200, 1, vectors[1][2]) for n in range(30)] + [(300, 2, [1.0]), (301, 2, []), (302, 3, [1e6] * 6), (303, 3, [9e5] * 6)]
    # Odd rows that take no part, and a repeated one.
    odd = [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [None] * 6), (403, 1, [float("inf")] * 6), (404, 1, [float("nan")] * 6), (None, 1, [1.0] * 6)]
    rows = spark.createDataFrame([(*r, 0) for r in vectors + odd + vectors[:1]], "vec_id long, label int, embedding array<double>, id int")
    anchors = F.col("vec_id") % 10 == 0
    units = [[int(np.floor(256 * x)) for x in v] for _, _, v in vectors]
    expected = set()
    for at, (anchor, label, _) in enumerate(vectors):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(units[at], u)), i, other) for (i, other, _), u in zip(vectors, units, strict=True))
        for score, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [(s, i) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            expected |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(near, 1)}
    assert {tuple(r) for r in hard_negatives(rows, anchors).collect()} == expected and len(expected) > 100
    assert hard_negatives(rows.where("false"), anchors).count() == 0

"""The corpus pipeline over a small made-up table, stage by stage."""

from __future__ import annotations

import os

import corpus_pipeline
import numpy as np

from agrolens.session import stored


def _text(rng, n=120):
    return " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9))) for _ in range(n))


def test_each_stage_drops_or_changes_what_it_is_for(spark, scratch_dir):
    rng = np.random.default_rng(4)
    clean, item = [_text(rng) for _ in range(6)], _text(rng, 12)
    # The password is made up for this test.
    texts = [*clean, clean[0], clean[1] + " end", f"{_text(rng)} {item} {_text(rng)}", f"{_text(rng)} password = abcdefgh1", "too short", None]
    rows = [(i, t, "en", "web", len(t or ""), f"m{i}", "f") for i, t in enumerate(texts)]
    # The last columns have names that the stages use themselves.
    schema = "doc_id long, text string, lang string, source string, n_chars long, measures string, failed_rules string"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    left = [set(range(10)), {0, 1, 2, 3, 4, 5, 8, 9}, {0, 1, 2, 3, 4, 5, 9}, {0, 1, 2, 3, 4, 5, 9}]
    for (_, stage), expected in zip(corpus_pipeline.STAGES[:-1], left, strict=True):
        docs = stored(stage(spark, docs, scratch_dir))
        assert docs.columns == schema.replace(" long", "").replace(" string", "").split(", ")
        found = {r.doc_id: r for r in docs.collect()}
        assert set(found) == expected
        assert all(r.measures == f"m{i}" for i, r in found.items())
    assert found[9].text.endswith(" [SECRET]") and found[9].n_chars == len(found[9].text)
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).collect()
    assert {r.doc_id for r in coded} == left[-1] and all(r.restored for r in coded)

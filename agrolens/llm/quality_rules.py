"""Quality rules as a ledger: measure every text once, keep the failed rules as bits.

A policy is a set of rules with a name and a version; a change makes a new version, and the old ones stay.
Applying another policy, or asking what a rule contributes, reads the
ledger's bits and never the texts again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.sources.tables import read_table

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_MEASURES = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_dup_chars"]

# Bit i of the ledger is set when rule i fails.  Each rule reads the struct of measures.
RULES: dict[str, Callable[[Column], Column]] = {
    "few_words": lambda m: m.n_words < 50,
    "repeated_words": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "many_symbols": lambda m: 10 * m.n_symbols > m.n_words,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "odd_word_length": lambda m: (m.word_chars < 2 * m.n_words) | (m.word_chars > 15 * m.n_words),
    # In a short text a single repeated line is soon a third of all lines, but not of the text.
    "repeated_line_text": lambda m: 100 * m.n_dup_chars > 20 * m.word_chars,
}
POLICIES: dict[tuple[str, int], tuple[str, ...]] = {
    ("base", 1): ("few_words", "repeated_words"),
    ("standard", 1): ("few_words", "repeated_words", "many_symbols", "repeated_lines", "odd_word_length"),
    ("standard", 2): ("few_words", "repeated_words", "many_symbols", "repeated_line_text", "odd_word_length"),
}


def measure_text(text: str | None) -> tuple[int, ...]:
    """The measures of one text; all zero for null and empty text.

    ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` the words inside three-word windows that occur at least twice.  ``n_dup_chars`` has the
    characters of the lines in ``n_dup_lines``, without spaces like ``word_chars``.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(_SPACES)]
    dup_chars = sum((n - 1) * len(line.translate(None, _SPACES).decode("utf-8", "surrogatepass"))
                    for line, n in Counter(lines).items() if n > 1)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(windows) < len(words) - 2:
        hit = np.fromiter((windows[w] > 1 for w in zip(words, words[1:], words[2:], strict=False)), bool, len(words) - 2)
        covered = np.zeros(len(words), bool)
        for shift in range(3):
            covered[shift:shift + len(hit)] |= hit
        repeated = int(covered.sum())
    return (
        len(words),
        len(text) - len(raw) + len(raw.translate(None, _SPACES)),
        len(raw) - len(raw.translate(None, _SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated,
        dup_chars,
    )


def _measures(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([measure_text(t) for t in texts], columns=_MEASURES, dtype="int64")


def quality_ledger(docs: DataFrame, rules: Mapping[str, Callable[[Column], Column]] = RULES) -> DataFrame:
    """``docs`` with a struct ``measures`` and the bit mask ``failed_rules`` added.

    Every input row gives one row, repeated and null ones included; columns of ``docs`` that have one
    of the two names are replaced.  The mask holds at most 63 rules.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = F.lit(0).cast("long")
    for bit, fails in enumerate(rules.values()):
        bits = bits.bitwiseOR(F.when(fails(F.col("measures")), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    measure = F.pandas_udf(_measures, ", ".join(f"{name} long" for name in _MEASURES))
    return docs.withColumn("measures", measure("text")).withColumn("failed_rules", bits)


def latest_version(policy: str) -> int:
    """The newest version of a named policy."""
    return max(version for name, version in POLICIES if name == policy)


def policy_mask(policy: str | Sequence[str], rules: Sequence[str] = tuple(RULES), version: int | None = None) -> int:
    """The bits of a policy, given by name (in its latest version unless told otherwise) or as a list of rules."""
    chosen = POLICIES[policy, version or latest_version(policy)] if isinstance(policy, str) else policy
    return sum(1 << list(rules).index(name) for name in set(chosen))


def breaks_policy(policy: str | Sequence[str], version: int | None = None) -> Column:
    """True for ledger rows that fail a rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy, version=version))) != 0


def policy_ablation(ledger: DataFrame, policy: str | Sequence[str] = "standard") -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by bit mask, so at most one row per combination of failures is
    compared with the rules.  An empty ledger gives no rows.
    """
    mask = policy_mask(policy)
    names = [name for bit, name in enumerate(RULES) if mask >> bit & 1]
    bits = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(policy_mask([n])).cast("long").alias("bit")) for n in names])
    failures = F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long"))
    counted = ledger.groupBy(failures.alias("failures")).agg(F.count("*").alias("n"))
    each = counted.select("failures", "n", F.inline(bits))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n")).otherwise(0)).alias("n_failed_alone"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of the standard policy for every document."""
    ledger = quality_ledger(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id",
        *[F.col(f"measures.{m}") for m in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        breaks_policy("base").alias("base_failed"),
        F.lit(latest_version("base")).alias("base_version"),
        (~breaks_policy("standard")).alias("kept"),
        F.lit(latest_version("standard")).alias("standard_version"),
        "failed_rules",
    )

"""Secrets in texts, found with DataFrame functions only.

Known forms are matched by pattern: assignments to a secret's name, access keys and long
hexadecimal strings.  Other candidates are long runs of letters, digits and ``+/_=-`` that mix letters
with digits.  A window slides along each candidate; the Shannon entropy of its characters is kept up to
date from the counts of the character that enters and the one that leaves.  A candidate whose
best window reaches the threshold of its character class is a secret, unless the allow-list knows it.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.sources.tables import read_table

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = r"""(?:(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"AKIA[A-Z0-9]{12,}"
_HEX = r"[0-9a-f]{32,}"
_CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

WINDOW = 20
# Character class of a candidate and the entropy, in bits per character, that a window must reach.
CLASSES = (("^(?:[0-9a-f]+|[0-9A-F]+)$", 3.0), ("^[A-Za-z0-9]+$", 3.7), ("", 3.9))
ALLOWED = ("(?i)example", "^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", "^sha(?:1|256|512)[-_]")


SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def find_spans(text: Column, pattern: str, kind: str, value_group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of start, rank, end (code points), kind and value.

    The texts between the matches give the positions: each match starts where the pieces and matches
    before it end.
    """
    parts = [F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) for group in (0, value_group)]
    rows = F.arrays_zip(F.split(text, pattern, -1), *parts).cast("array<struct<before:string,found:string,value:string>>")
    empty = F.array().cast(f"array<{SPAN}>")

    def step(state, row):
        start = state.at + F.length(row.before)
        end = start + F.length(row.found)
        span = F.struct(start, F.lit(KINDS.index(kind)), end, F.lit(kind), row.value).cast(SPAN)
        return F.struct(end.alias("at"), F.concat(state.spans, F.array(span)).alias("spans"))

    found = F.filter(rows, lambda row: row.found.isNotNull())
    spans = F.aggregate(found, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state.spans)
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII string.

    With n_c as the count of character c in the window, the entropy is log2(window) - sum(n_c * log2(n_c)) / window.
    One step takes in a character and lets go of the one ``window`` places before it, which changes two
    counts and two terms of the sum.  Strings shorter than the window give 0.
    """
    # What one more of a character adds to the sum, by the number already there.
    gains = F.array(*[F.lit((n + 1) * log2(n + 1) - n * log2(max(n, 1))) for n in range(window)])
    # The window is a short string, so a character is counted by taking it out.
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))

    def step(state, enters):
        full = F.length(state.window) == window
        leaves = F.when(full, F.substring(state.window, 1, 1)).otherwise("")
        stays = F.when(full, F.substring(state.window, 2, window - 1)).otherwise(state.window)
        lost = F.when(full, F.get(gains, count(stays, leaves))).otherwise(F.lit(0.0))
        return F.struct(F.concat(stays, enters).alias("window"),
                        (state.total - lost + F.get(gains, count(stays, enters))).alias("total"),
                        F.when(full, F.least(state.least, state.total)).otherwise(state.least).alias("least"))

    start = F.struct(F.lit("").alias("window"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("least"))
    least = F.aggregate(F.filter(F.split(value, ""), lambda c: c != ""), start, step, lambda s: F.least(s.least, s.total))
    return F.when(F.length(value) >= window, F.log2(F.lit(float(window))) - least / window).otherwise(F.lit(0.0))


def is_random(value: Column, window: int = WINDOW) -> Column:
    """Whether a window of the string reaches the threshold of the string's character class."""
    needed = F.coalesce(*[F.when(value.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES])
    return window_entropy(value, window) >= needed


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All secrets of a text by start, then kind; null and empty texts have none.

    Assignments need a value of at least 8 characters.  High-entropy strings that overlap a known form are
    left out, as are those that match a pattern of ``allowed``; known forms are always reported.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(find_spans(text, _ASSIGN, "assign", 1), lambda s: F.length(s.value) >= 8)
    known = F.concat(assigned, find_spans(text, _ACCESS, "access"), find_spans(text, _HEX, "hex"))
    suppressed = lambda value: value.rlike("|".join(f"(?:{p})" for p in allowed)) if allowed else F.lit(False)
    mixed = lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    random = F.filter(find_spans(text, _CANDIDATE, "entropy"), lambda s: mixed(s.value) & ~suppressed(s.value) & is_random(s.value))
    both = F.struct(known.alias("known"), random.alias("random"))
    free = lambda pair: F.filter(pair.random, lambda s: ~F.exists(pair.known, lambda k: (k.start < s.end) & (s.start < k.end)))
    return F.get(F.transform(F.array(both), lambda pair: F.array_sort(F.concat(pair.known, free(pair)))), 0)


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """``text`` with every stretch of overlapping or touching spans replaced by ``mask``."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def step(state, span):
        between = F.substring(text, state.at + 1, span.start - state.at)
        fresh = (span.start > state.at) | (state.at == 0)
        return F.struct(F.when(fresh, F.concat(state.done, between, F.lit(mask))).otherwise(state.done).alias("done"),
                        F.greatest(state.at, span.end).alias("at"))

    cut = F.aggregate(spans, start, step, lambda s: F.concat(s.done, F.substring(text, s.at + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document; positions are written ``kind:start:end``."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("spans"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s.kind != "entropy")
    return docs.select("doc_id", *[count(kind) for kind in KINDS[:3]], F.sha2(written(known), 256).alias("base_sha256"),
                       written(F.col("spans")).alias("spans"))

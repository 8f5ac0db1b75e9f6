"""Allow and block lists for web addresses, looked up in a trie.

The trie's first levels are host labels from the top-level domain inwards (``com``, ``example``,
``www``), the next levels are whole path segments.  One walk along an address meets every rule that
fits it, so the cost does not depend on the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.sources.tables import read_table

MAX_RULES = 1_000_000
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class UrlRule(NamedTuple):
    """``address`` is a host with an optional path prefix, such as ``example.com/en/``."""

    verdict: str
    address: str


DEFAULT_RULES = (
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
)


class _Node:
    """``prefixes`` maps the unfinished last path segment of a rule to that rule."""

    __slots__ = ("labels", "segments", "prefixes", "host_rule")

    def __init__(self):
        self.labels: dict[str, _Node] = {}
        self.segments: dict[str, _Node] = {}
        self.prefixes: dict[str, tuple[str, str]] = {}
        self.host_rule: tuple[str, str] | None = None


def _insert(table: dict, key: str, rule: UrlRule) -> None:
    """Of two rules for the same address the blocking one stays."""
    if key not in table or rule.verdict == "block":
        table[key] = (rule.address, rule.verdict)


def build_trie(rules: Iterable[UrlRule]) -> _Node:
    """Raises ValueError for an unknown verdict or more than ``MAX_RULES`` rules, as the trie is sent to every task."""
    root = _Node()
    for count, rule in enumerate(rules, 1):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"unknown verdict: {rule.verdict}")
        if count > MAX_RULES:
            raise ValueError(f"more than {MAX_RULES} rules")
        host, slash, path = rule.address.partition("/")
        node = root
        for label in reversed(host.translate(_LOWER).split(".")):
            node = node.labels.setdefault(label, _Node())
        if slash:
            *whole, last = path.split("/")
            for segment in whole:
                node = node.segments.setdefault(segment, _Node())
            _insert(node.prefixes, last, rule)
        elif node.host_rule is None or rule.verdict == "block":
            node.host_rule = (rule.address, rule.verdict)
    return root


def split_url(url: str | None) -> tuple[str, str]:
    """Lower-case host and path; both empty for null or an address without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    address = rest.partition("#")[0].partition("?")[0]
    host, slash, path = address.partition("/")
    return host.translate(_LOWER), slash + path


def longest_rule(root: _Node, host: str, path: str) -> tuple[str, str] | None:
    """The fitting rule with the longest address, as (address, verdict)."""
    best = None

    def offer(rule):
        nonlocal best
        if rule is not None and (best is None or len(rule[0]) > len(best[0])):
            best = rule

    segments = path.split("/")[1:]
    node = root
    for label in reversed(host.split(".")):
        node = node.labels.get(label)
        if node is None:
            break
        offer(node.host_rule)
        inner = node
        for i, segment in enumerate(segments):
            if inner.prefixes:
                for end in range(len(segment) + 1):
                    offer(inner.prefixes.get(segment[:end]))
            inner = inner.segments.get(segment) if i + 1 < len(segments) else None
            if inner is None:
                break
    return best


def judge_urls(url: Column, rules: Iterable[UrlRule], default: str = "allow") -> Column:
    """Struct of host, path, rule (null if none fits) and verdict for each address.

    A rule fits its host, all subdomains of it, and every path that starts with the rule's path; the
    longest fitting rule decides, and ``default`` where none fits, as for null, empty and malformed
    addresses.
    """
    trie = build_trie(rules)

    @F.pandas_udf("host string, path string, rule string, verdict string")
    def judge(urls: pd.Series) -> pd.DataFrame:
        rows = []
        for value in urls:
            host, path = split_url(value)
            rows.append((host, path, *(longest_rule(trie, host, path) or (None, default))))
        return pd.DataFrame(rows, columns=["host", "path", "rule", "verdict"])

    return judge(url)


def page_url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdict of the default rules on the address of every page; one row per input row."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return pages.select("page_id", judge_urls(F.col("url"), DEFAULT_RULES).alias("j")).select("page_id", "j.*")

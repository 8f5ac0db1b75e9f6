"""Finds known short passages inside long texts by MinHash, then proves each hit.

Passages are grouped by size.  For a group of up to U shingles a text is cut into blocks of U shingles,
and each two neighbouring blocks form a window, so every stretch of U shingles lies in some window.  A
passage and the window around it therefore share a known least part of their shingles, and the number
of hash functions follows from that: with one function per band, a contained passage is missed with a
probability below ``MISS``.  Texts and passages that share a band are then compared exactly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MISS = 1e-6
MATCH = "array<struct<passage:string,share:double,first_word:bigint>>"
_STRETCH = 1 << 12
_PUNCTUATION = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
# The first look at a value is by so many of its upper bits.
_MARK_BITS = 15


def split_words(text: str | None, punctuation: bool) -> list[bytes]:
    """Lower-case words; without ``punctuation``, ASCII punctuation separates words like a space."""
    raw = (text or "").encode("utf-8", "surrogatepass").lower()
    return (raw if punctuation else raw.translate(_TO_SPACE)).split()


def functions_needed(block: int, share: float) -> int:
    """Hash functions that find the smallest passage of a size group with probability 1 - ``MISS``."""
    least = block // 2 + 1
    common = math.ceil(share * least)
    similarity = common / (least if block == 1 else 2 * block + least - common)
    return 1 if similarity >= 1 else math.ceil(math.log(MISS) / math.log(1 - similarity))


class PassageIndex:
    """Signatures of (name, text) passages.

    A passage with fewer words than a shingle counts as one shingle of its own length.  With ``notices``, a
    passage is left out when a better match accounts for all that the text holds of it, which tells notices
    apart that differ in a word or two.  Words are hashed with Python's own hash, so an index only serves the
    process that built it.
    """

    def __init__(self, passages: Iterable[tuple[str, str | None]], shingle_words: int, share: float, punctuation: bool,
                 notices: bool = False):
        self.width, self.share, self.punctuation, self.notices = shingle_words, share, punctuation, notices
        self.short: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
        self.shingles: dict[str, set[tuple[bytes, ...]]] = {}
        groups = defaultdict(list)
        for name, text in passages:
            words = split_words(text, punctuation)
            if shingles := set(self._tuples(words, shingle_words)):
                self.shingles[name] = shingles
                groups[1 << (len(shingles) - 1).bit_length()].append((name, self._hashes(words)))
            elif words:
                self.short[tuple(words)].append(name)
        self.short_widths = sorted(set(map(len, self.short)))
        self.groups = []
        for block, members in sorted(groups.items()):
            count = functions_needed(block, share)
            functions = self._functions(count)
            signatures = np.array([(h[:, None] * functions).min(axis=0) for _, h in members])
            marks = np.zeros(count << _MARK_BITS, bool)
            marks[self._places(signatures)] = True
            holders = defaultdict(list)
            for (name, _), signature in zip(members, signatures, strict=True):
                for key in enumerate(signature.tolist()):
                    holders[key].append(name)
            self.groups.append((block, count, marks, dict(holders)))
        self.functions = self._functions(max((count for _, count, _, _ in self.groups), default=0))

    @staticmethod
    def _functions(count: int) -> np.ndarray:
        """Odd factors: multiplication by one permutes the 32-bit numbers."""
        return np.random.default_rng(7).integers(0, 1 << 32, count, np.uint32) | np.uint32(1)

    @staticmethod
    def _places(values: np.ndarray) -> np.ndarray:
        """Where ``marks`` notes each value; every function has a range of its own."""
        ranges = np.arange(values.shape[1], dtype=np.uint32) << np.uint32(_MARK_BITS)
        return (values >> np.uint32(32 - _MARK_BITS)) + ranges

    @staticmethod
    def _tuples(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
        return zip(*(words[i:] for i in range(width)), strict=False)

    def _hashes(self, words: list[bytes]) -> np.ndarray:
        own = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
        total = np.zeros(len(words) - self.width + 1, np.uint64)
        for i in range(self.width):
            total = total * np.uint64(0x9E3779B97F4A7C15) + own[i:i + len(total)]
        return (total >> np.uint64(32)).astype(np.uint32)

    def _candidates(self, hashes: np.ndarray) -> set[str]:
        """Passages that share a band with a window of this stretch."""
        least = hashes[:, None] * self.functions
        size, found = 1, set()
        for block, count, marks, holders in self.groups:
            while size < block:
                if len(least) % 2:
                    least = np.vstack([least, np.full((1, least.shape[1]), np.iinfo(np.uint32).max, np.uint32)])
                least = np.minimum(least[::2], least[1::2])
                size *= 2
            windows = least[:, :count]
            if block > 1 and len(windows) > 1:
                windows = np.minimum(windows[:-1], windows[1:])
            at, function = np.nonzero(marks[self._places(windows)])
            for key in set(zip(function.tolist(), windows[at, function].tolist(), strict=True)):
                found.update(holders.get(key, ()))
        return found

    def find(self, text: str | None) -> list[tuple[str, float, int]]:
        """Name, share of the passage's shingles in the text, and the first such word, by name."""
        words = split_words(text, self.punctuation)
        return sorted(self._find_short(words) + self._find_long(words))

    def _find_short(self, words: list[bytes]) -> list[tuple[str, float, int]]:
        found = []
        for width in self.short_widths:
            held = self.short.keys() & set(self._tuples(words, width))
            if held:
                first = {}
                for at, shingle in enumerate(self._tuples(words, width)):
                    if shingle in held:
                        first.setdefault(shingle, at)
                found += [(name, 1.0, at) for shingle, at in first.items() for name in self.short[shingle]]
        return found

    def _find_long(self, words: list[bytes]) -> list[tuple[str, float, int]]:
        if len(words) < self.width or not self.groups:
            return []
        hashes, names = self._hashes(words), set()
        # Stretches overlap by two blocks of the largest size, so no window is cut.
        overlap = 2 * self.groups[-1][0]
        for begin in range(0, len(hashes), _STRETCH):
            names |= self._candidates(hashes[begin:begin + _STRETCH + overlap])
        if not names:
            return []
        first: dict[tuple[bytes, ...], int] = {}
        for i, shingle in enumerate(self._tuples(words, self.width)):
            first.setdefault(shingle, i)
        held = {}
        for name in names:
            common = self.shingles[name] & first.keys()
            if len(common) >= self.share * len(self.shingles[name]):
                held[name] = (len(common) / len(self.shingles[name]), common)
        return [(name, share, min(map(first.__getitem__, common))) for name, (share, common) in held.items()
                if not (self.notices and any(s > share and common <= self.shingles[n] for n, (s, _) in held.items()))]


def find_passages(text: Column, passages: list[tuple[str, str | None]], shingle_words: int = 5, share: float = 0.8,
                  punctuation: bool = True, notices: bool = False) -> Column:
    """The passages of which ``text`` holds at least ``share`` of the distinct shingles.

    Null and empty texts hold none; see ``PassageIndex`` for ``notices`` and short passages.  The passages
    travel to every task, so their size must be bounded.
    """
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = PassageIndex(passages, shingle_words, share, punctuation, notices)
        for batch in texts:
            yield pd.Series([[{"passage": n, "share": s, "first_word": w} for n, s, w in index.find(t)] for t in batch])

    search.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(search, MATCH)(text)

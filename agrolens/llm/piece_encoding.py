"""SentencePiece encoding with seeded merge dropout, and decoding.

Merges come up best score first, and each is skipped with the same small probability.  The draws belong to
the seed, the document and the word's position in its text, so a word is cut in many ways, yet the same
seed gives the same pieces on every machine and in every retry.  Skipped merges leave smaller pieces of
the same text, so decoding restores it exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import accumulate, chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.llm.pieces import Vocabulary, chunks_of, default_model, load_vocabulary
from agrolens.sources.tables import read_table

# Longer chunks are merged anew each time: they are rare, and more merges can come up than a number has bits.
_SHORT = 20
_NEVER = np.inf
# Rows merged together; so many stay in a processor's cache.
_ROWS = 2048
# Characters of text encoded together.
_GATHERED = 1_000_000
# So many merge paths are kept before the store is emptied.
_PATHS = 800_000
# Results leave a task once they hold so many piece ids, however many texts came in together.
_SENT = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mixed(state: np.ndarray) -> np.ndarray:
    """Random-looking numbers for unsigned 64-bit numbers, by the last steps of SplitMix64."""
    state = (state ^ state >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ state >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return state ^ state >> np.uint64(31)


class MergePaths:
    """Encodes chunks, with every merge that comes up skipped by an independent draw.

    Up to the next skip, a chunk goes through a fixed row of merges, its path.  A draw only says which merge
    of the path is skipped first, if any, and that leads to another path.  Paths are worked out when they
    are first taken and then looked up; they do not depend on the draws.
    """

    def __init__(self, vocabulary: Vocabulary, dropout: float = 0.0):
        self.vocabulary, self.dropout = vocabulary, dropout
        self.keep = math.log1p(-dropout) if dropout < 1 else -math.inf
        symbols = dict(vocabulary.ids)
        for char in {c for piece in vocabulary.ids for c in piece}:
            symbols.setdefault(char, len(vocabulary.raw) + len(symbols))
        self.base = max(symbols.values(), default=0) + 1
        self.lengths = {i: len(piece) for piece, i in symbols.items()}
        self.chars = np.full(0x110000, -1, np.int64)
        merges = {}
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
            for cut in range(1, len(piece)):
                if (left := symbols.get(piece[:cut])) is not None and (right := symbols.get(piece[cut:])) is not None:
                    merges[left * self.base + right] = (i, -vocabulary.scores[piece])
        self.pairs = np.array(sorted(merges) or [-1], np.int64)
        self.merged = np.array([merges.get(p, (-1, 0))[0] for p in self.pairs.tolist()], np.int64)
        self.costs = np.array([merges.get(p, (-1, 0))[1] for p in self.pairs.tolist()], np.float64)
        self._clear()

    def _clear(self) -> None:
        # Path 0 stands for all long chunks.
        self.first: dict[str, int] = {}
        self.chunks, self.skipped, self.ids = [""], [0], [b""]
        self.sizes, self.slots, self.next = np.array([-1]), np.array([0]), np.empty(0, np.int32)

    def _spell(self, pieces: Iterable[str]) -> bytes:
        """Ids of pieces as 32-bit numbers; a character that is no piece is spelt in bytes."""
        ids, spelt = self.vocabulary.ids, self.vocabulary.byte_ids
        own = [i for p in pieces for i in ((ids[p],) if p in ids else [spelt[b] for b in p.encode("utf-8", "surrogatepass")])]
        return np.array(own, np.int32).tobytes()

    def _cost(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cost of merging two symbols, and the symbol they make."""
        pair = np.where((left < 0) | (right < 0), -2, left * self.base + right)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.costs[at], _NEVER), self.merged[at]

    def _follow(self, symbols: np.ndarray, skipped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols that remain in each row, with -2 behind the last, and how many merges came up.

        In each step every row makes its cheapest merge, the leftmost of equals, or skips it if ``skipped`` has
        the step's bit.  ``symbols`` has a spare column of -2.
        """
        result, numbers, row = np.full_like(symbols, -2), np.zeros(len(symbols), np.int64), np.arange(len(symbols))
        costs, made = np.full(symbols.shape, _NEVER), np.full(symbols.shape, -1)
        costs[:, :-1], made[:, :-1] = self._cost(symbols[:, :-1], symbols[:, 1:])
        columns, step = np.arange(symbols.shape[1]), 0
        while len(row):
            at = costs.argmin(axis=1)
            open_ = costs[np.arange(len(row)), at] < _NEVER
            if not open_.all():
                result[row[~open_]], numbers[row[~open_]] = symbols[~open_], step
                row, at, skipped = row[open_], at[open_], skipped[open_]
                symbols, costs, made = symbols[open_], costs[open_], made[open_]
            skips = (skipped >> np.uint64(step) & np.uint64(1)).astype(bool)
            step += 1
            costs[skips, at[skips]] = _NEVER
            each, at = np.flatnonzero(~skips), at[~skips]
            new = made[each, at]
            # The symbol behind the merge goes, and what follows it moves up.
            gone = np.full(len(row), len(columns))
            gone[each] = at
            source = np.minimum(columns + (columns > gone[:, None]), len(columns) - 1)
            symbols, costs, made = (np.take_along_axis(a, source, 1) for a in (symbols, costs, made))
            symbols[each, at] = new
            for left in (at - 1, at):
                some, k = each[left >= 0], left[left >= 0]
                costs[some, k], made[some, k] = self._cost(symbols[some, k], symbols[some, k + 1])
        return result, numbers

    def _add(self, chunks: list[str], skipped: list[int]) -> np.ndarray:
        """Works out new paths, given by chunk and the bits of the merges skipped before, and returns their numbers."""
        begin, known = len(self.ids), len(self.vocabulary.raw)
        self.ids += [b""] * len(chunks)
        sizes = np.zeros(len(chunks), np.int64)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        order = np.argsort(lengths, kind="stable")
        for at in range(0, len(order), _ROWS):
            members = order[at:at + _ROWS]
            width = int(lengths[members[-1]]) + 1
            codes = "".join(chunks[i].ljust(width, "\0") for i in members.tolist()).encode("utf-32-le", "surrogatepass")
            symbols = self.chars[np.frombuffer(codes, np.uint32)].reshape(-1, width)
            symbols[np.arange(width) >= lengths[members, None]] = -2
            left, sizes[members] = self._follow(symbols, np.array([skipped[i] for i in members.tolist()], np.uint64))
            kept, plain = left != -2, ((left != -1) & (left < known)).all(axis=1)
            ids, ends = left[kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()
            for i, first, last in zip(members.tolist(), [0, *ends], ends, strict=False):
                self.ids[begin + i] = ids[first:last]
            for k in np.flatnonzero(~plain).tolist():
                chunk = chunks[members[k]]
                cuts = [0, *accumulate(self.lengths.get(i, 1) for i in left[k][kept[k]].tolist())]
                self.ids[begin + members[k]] = self._spell(chunk[a:b] for a, b in zip(cuts, cuts[1:], strict=False))
        self.chunks += chunks
        self.skipped += skipped
        sizes -= np.fromiter(map(int.bit_length, skipped), np.int64, len(skipped))
        slots = len(self.next) + np.cumsum([0, *sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.slots = np.concatenate([self.slots, slots[:-1]])
        self.next = np.concatenate([self.next, np.full(slots[-1] - slots[0], -1, np.int32)])
        return np.arange(begin, len(self.ids))

    def _until_skip(self, states: np.ndarray) -> np.ndarray:
        """How many merges are made before one is skipped; this has a geometric distribution."""
        return np.floor(np.log(((states >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)) / self.keep)

    def _skip(self, paths: np.ndarray, states: np.ndarray) -> None:
        """Replaces each path by the one that its draws lead to."""
        left = np.flatnonzero(self.sizes[paths] > 0)
        while len(left):
            nth = self._until_skip(states[left])
            some = nth < self.sizes[paths[left]]
            left, nth = left[some], nth[some].astype(np.int64)
            slots = self.slots[paths[left]] + nth
            new, at = np.unique(slots, return_index=True)
            at = at[self.next[new] < 0]
            if len(at):
                before = [self.skipped[i] for i in paths[left[at]].tolist()]
                skips = [b | 1 << b.bit_length() + n for b, n in zip(before, nth[at].tolist(), strict=True)]
                made = self._add([self.chunks[i] for i in paths[left[at]].tolist()], skips)
                self.next[slots[at]] = made
            paths[left] = self.next[slots]
            states[left] = _mixed(states[left] + _STEP)
            left = left[self.sizes[paths[left]] > 0]

    def encode_long(self, chunk: str, state: int) -> bytes:
        """The piece ids of one chunk of any length, by a heap, with the same draws as on a path."""
        scores, size, states = self.vocabulary.scores, len(chunk), np.array([state], np.uint64)
        until = self._until_skip(states)[0] if self.dropout else math.inf
        begins, ends = list(range(size)), list(range(1, size + 1))  # of the piece that ends or begins at a place
        agenda: list[tuple[float, int, int, int]] = []

        def offer(begin, middle, end):
            if (score := scores.get(chunk[begin:end])) is not None:
                heappush(agenda, (-score, begin, middle, end))

        for i in range(size - 1):
            offer(i, i + 1, i + 2)
        while agenda:
            _, begin, middle, end = heappop(agenda)
            if ends[begin] != middle or ends[middle] != end:
                continue
            if not until:
                states = _mixed(states + _STEP)
                until = self._until_skip(states)[0]
                continue
            until -= 1
            ends[begin], ends[middle], begins[end - 1] = end, 0, begin
            if begin:
                offer(begins[begin - 1], begin, end)
            if end < size:
                offer(begin, end, ends[end])
        pieces, at = [], 0
        while at < size:
            pieces.append(chunk[at:ends[at]])
            at = ends[at]
        return self._spell(pieces)

    def encode(self, texts: list[list[str]], keys: np.ndarray) -> Iterator[np.ndarray]:
        """The piece ids of texts given as chunks; ``keys`` has an unsigned 64-bit number per text for its draws."""
        if len(self.ids) > _PATHS:
            self._clear()
        chunks, sizes = list(chain.from_iterable(texts)), np.array([len(t) for t in texts], np.int64)
        new = [c for c in set(chunks).difference(self.first) if len(c) <= _SHORT]
        self.first.update(zip(new, self._add(new, [0] * len(new)).tolist(), strict=True))
        paths = np.fromiter(map(self.first.get, chunks, repeat(0)), np.int64, len(chunks))
        ends = np.cumsum(sizes)
        positions = (np.arange(1, len(chunks) + 1) - np.repeat(ends - sizes, sizes)).astype(np.uint64)
        states = _mixed(np.repeat(_mixed(keys), sizes) + positions * _STEP)
        if self.dropout:
            self._skip(paths, states)
        ids = list(map(self.ids.__getitem__, paths.tolist()))
        for i in np.flatnonzero(paths == 0).tolist():
            ids[i] = self.encode_long(chunks[i], int(states[i]))
        for begin, end in zip((ends - sizes).tolist(), ends.tolist(), strict=True):
            yield np.frombuffer(b"".join(ids[begin:end]), np.int32)


def _gathered(texts: pd.Series, keys: pd.Series) -> Iterator[tuple[list[str], np.ndarray]]:
    """Neighbouring texts and their keys, about ``_GATHERED`` characters at a time; null texts become empty."""
    numbers, held, size, begin = keys.to_numpy(np.int64).view(np.uint64), [], 0, 0
    for end, text in enumerate(texts, 1):
        held.append(text or "")
        size += len(held[-1])
        if size >= _GATHERED or end == len(texts):
            yield held, numbers[begin:end]
            held, size, begin = [], 0, end


def encode(text: Column, vocabulary: Vocabulary, document: Column | None = None, dropout: float = 0.1, seed: int = 0) -> Column:
    """Struct of ``piece_ids`` (none for null and empty texts) and ``restored``, whether decoding gives the text back.

    ``document`` identifies the text: texts that differ in it get their merges skipped in other places.
    """
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        merges = MergePaths(vocabulary, dropout)
        for batch in batches:
            rows, size = [], 0
            for texts, keys in _gathered(*batch):
                for original, ids in zip(texts, merges.encode([chunks_of(t) for t in texts], keys), strict=True):
                    rows.append((ids, decode_ids(ids.tolist(), vocabulary) == original))
                    size += len(ids)
                    if size >= _SENT:
                        yield pd.DataFrame(rows, columns=["piece_ids", "restored"])
                        rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["piece_ids", "restored"])

    run.__annotations__ = {"batches": Iterator[tuple[pd.Series, pd.Series]], "return": Iterator[pd.DataFrame]}
    key = F.xxhash64(F.lit(seed), *([] if document is None else [document]))
    return F.pandas_udf(run, "piece_ids array<int>, restored boolean")(text, key)


def decode_ids(ids: Iterable[int], vocabulary: Vocabulary) -> str:
    """The text behind piece ids, without the space put before it."""
    joined = b"".join(map(vocabulary.raw.__getitem__, ids))
    return joined.decode("utf-8", "replace").removeprefix(" ")


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Texts of piece ids; null and empty arrays give an empty text."""
    def run(arrays: pd.Series) -> pd.Series:
        return pd.Series([decode_ids(() if a is None else a.tolist(), vocabulary) for a in arrays], dtype=object)

    return F.pandas_udf(run, "string")(ids)


def encoded_documents(docs: DataFrame, model_file: str | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text) as piece ids, and whether decoding them gives the text back."""
    coded = encode(F.col("text"), load_vocabulary(model_file or default_model()), F.col("doc_id"), seed=seed)
    return docs.select("doc_id", coded.alias("coded")).select(
        "doc_id", "coded.piece_ids", F.size("coded.piece_ids").cast("long").alias("n_pieces"), "coded.restored")


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded with merge dropout."""
    return encoded_documents(read_table(spark, source_dir, "documents"))

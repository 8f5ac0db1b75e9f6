"""The vocabulary of a SentencePiece model, in a form that tasks can take along."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import sentencepiece

# Text is handled in chunks: spaces with the word behind them, or one line end.  No piece spans two chunks.
CHUNKS = re.compile(" *[^ \n]+| +|\n")
# A chunk seen before is looked up; so many are kept before the store is emptied.
KEPT_CHUNKS = 200_000
# Characters of text whose chunks are looked at together.
_GATHERED = 1_000_000


@dataclass(frozen=True)
class Vocabulary:
    """``ids`` and ``scores`` by piece, with spaces as spaces; ``raw`` has the bytes of every id."""

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    raw: list[bytes]


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_vocabulary(model_file: str) -> Vocabulary:
    """Reads a model with byte pieces; raises ValueError for one without, or whose pieces span chunks."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids, scores, raw, byte_ids = {}, {}, [], [-1] * 256
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            value = int(piece[1:-1], 16)
            byte_ids[value] = i
            raw.append(bytes([value]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            raw.append(b"")
        else:
            text = piece.replace("▁", " ")
            if len(CHUNKS.findall(text)) != 1:
                raise ValueError(f"piece {i} spans words")
            ids[text], scores[text] = i, model.get_score(i)
            raw.append(text.encode())
    if -1 in byte_ids:
        raise ValueError("the model lacks byte pieces")
    return Vocabulary(ids, scores, byte_ids, raw)


def chunks_of(text: str) -> list[str]:
    """The chunks of a text behind the space that SentencePiece puts before it; none for an empty text."""
    return CHUNKS.findall(" " + text) if text else []


def with_known_chunks(texts: Iterable[str | None], known: dict, learn: Callable[[set[str]], dict]) -> Iterator[list[str]]:
    """The chunks of each text, given out once ``known`` has an entry for all of them.

    ``learn`` makes the entries for many new chunks at a time.
    """
    def ready():
        new = set().union(*held).difference(known)
        if len(known) + len(new) > KEPT_CHUNKS:
            known.clear()
            new = set().union(*held)
        known.update(learn(new))
        return held

    held, size = [], 0
    for text in texts:
        held.append(chunks_of(text or ""))
        size += len(text or "")
        if size >= _GATHERED:
            yield from ready()
            held, size = [], 0
    yield from ready()

"""CSV members of ZIP archives as lines of text, with what cannot be read reported beside what can.

ZIP files do not split, so the work is cut by member: the list at the end of an archive gives one row of
still packed bytes per member, and these rows spread over tasks.  A task goes through a member twice in
small chunks, first to compare its checksum, then to give its lines.  No task holds an unpacked member, and
a damaged one gives no line at all.
"""

from __future__ import annotations

import io
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BAD_ARCHIVE = "zip_ilegivel"
BAD_MEMBER = "membro_ilegivel"

_PACKED = "caminho string, membro string, tipo int, soma long, tamanho long, pacote binary"
_LINES = "caminho string, membro string, linha int, texto string, problema string"
_CHUNK = 1 << 16
_ROWS = 20_000
# What damaged bytes, an encrypted member or an unknown way of packing raise.
_DAMAGE = (zipfile.BadZipFile, zlib.error, EOFError, OSError, struct.error, NotImplementedError, RuntimeError, ValueError)

# Ship the functions by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _packed_members(content: bytes) -> list[tuple]:
    """Name, way of packing, checksum, size and packed bytes of each member; the last of a repeated name counts."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        members = {m.filename: m for m in archive.infolist() if not m.is_dir()}
    rows = []
    for name, m in members.items():
        packed = None
        if not m.flag_bits & 1 and content[m.header_offset:m.header_offset + 4] == b"PK\x03\x04":
            start = m.header_offset + 30 + sum(struct.unpack_from("<HH", content, m.header_offset + 26))
            packed = content[start:start + m.compress_size]
        rows.append((name, m.compress_type, m.CRC, m.file_size, packed))
    return rows


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [part.split()[0] for part in _PACKED.split(", ")]
    for batch in batches:
        for path, content in zip(batch["caminho"], batch["conteudo"], strict=True):
            try:
                rows = [(path, *member) for member in _packed_members(content or b"")]
            except _DAMAGE:
                rows = [(path, None, None, None, None, None)]
            yield pd.DataFrame(rows, columns=columns).astype({"tipo": "Int32", "soma": "Int64", "tamanho": "Int64"})


def _opened(kind: int, checksum: int, size: int, packed: bytes) -> zipfile.ZipExtFile:
    info = zipfile.ZipInfo()
    info.compress_type, info.CRC, info.file_size, info.compress_size = int(kind), int(checksum), int(size), len(packed)
    return zipfile.ZipExtFile(io.BytesIO(packed), "r", info)


def _checked(*member) -> bool:
    """Whether the whole member can be unpacked and has its checksum."""
    if member[-1] is None:
        return False
    try:
        with _opened(*member) as stream:
            size = sum(len(chunk) for chunk in iter(lambda: stream.read(_CHUNK), b""))
        return size == member[2]
    except _DAMAGE:
        return False


def _line_rows(path: str, name: str | None, member: tuple, encoding: str) -> Iterator[tuple]:
    if name is None or not _checked(*member):
        yield path, name, 0, None, BAD_ARCHIVE if name is None else BAD_MEMBER
        return
    yield path, name, 0, None, None
    with _opened(*member) as stream:
        for number, line in enumerate(stream, 1):
            yield path, name, number, line.removesuffix(b"\n").removesuffix(b"\r").decode(encoding, "replace"), None


def _unpack(encoding: str):
    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = [part.split()[0] for part in _LINES.split(", ")], []
        for batch in batches:
            for path, name, *member in batch.itertuples(index=False):
                for row in _line_rows(path, name, tuple(member), encoding):
                    rows.append(row)
                    if len(rows) == _ROWS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return unpack


def member_lines(archives: DataFrame, encoding: str = "latin-1", suffix: str = ".csv") -> DataFrame:
    """Lines of all members whose name ends in ``suffix`` in any case: caminho, membro, linha, texto, problema.

    ``archives`` has caminho and conteudo, the bytes of a file.  Lines count from 1 and end with LF or CRLF
    only.  Line 0 stands for the member itself: its ``problema`` is null, or ``membro_ilegivel`` for a member
    that is damaged, encrypted or packed in an unknown way.  An archive whose list of members cannot be read
    has one line 0 without a member, with ``zip_ilegivel``.
    """
    packed = archives.select("caminho", "conteudo").mapInPandas(_list_members, _PACKED)
    wanted = packed.where(F.col("membro").isNull() | F.lower("membro").endswith(suffix))
    return wanted.repartition("caminho", "membro").mapInPandas(_unpack(encoding), _LINES)

"""Yearly ZIP archives of hourly station files, opened on executors.

``read_zip_archives`` turns a folder of ``<year>/<name>.zip`` files into the
two tables the hourly jobs use: a listing (``caminho, pasta_ano,
zip_valido, membro, tamanho_bytes``; one row with a NULL member for a file
that is not a readable ZIP) and the decoded lines of every member
(``caminho, membro, linha, texto``).

ZIP files do not split.  With ``per_member=True`` (archives on storage that
executors can open as files, such as a shared mount) the members are listed
first, spread over tasks, and each task opens its archive and reads only its
own member, so no task holds a whole archive.  Otherwise ``binaryFile`` hands
each archive's bytes to one task, and an archive must fit in executor memory.
"""

from __future__ import annotations

import io
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "caminho string, pasta_ano int, zip_valido boolean, membro string, tamanho_bytes bigint"
LINES_SCHEMA = "caminho string, membro string, linha int, texto string"

# Ship the per-archive functions by value, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _archives(spark: SparkSession, root: str, glob: str) -> DataFrame:
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob) \
        .option("recursiveFileLookup", "true").load(root)
    year = F.regexp_extract(F.col("path"), r"/(\d{4})/[^/]*$", 1)
    return files.select(F.col("path").alias("caminho"), F.when(year != "", year.cast("int")).alias("pasta_ano"),
                        "length", "content")


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for caminho, ano, length, content in zip(batch["caminho"], batch["pasta_ano"], batch["length"],
                                                 batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as z:
                    infos = [i for i in z.infolist() if not i.is_dir()]
                rows += [(caminho, ano, True, i.filename, i.file_size) for i in infos]
            except zipfile.BadZipFile:
                rows.append((caminho, ano, False, None, length))
        yield pd.DataFrame(rows, columns=["caminho", "pasta_ano", "zip_valido", "membro", "tamanho_bytes"])


def _lines(archive: zipfile.ZipFile, member: str, encoding: str) -> list[str | None]:
    """A member's lines; a member that is damaged, encrypted or packed in an unknown way is one null line."""
    try:
        text = archive.read(member).decode(encoding, errors="replace")
    except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
        return [None]
    lines = text.replace("\r\n", "\n").split("\n")
    return lines[:-1] if lines[-1] == "" else lines


def _numbers(lines: list[str | None]) -> range:
    """Line numbers from 1; the null line of a damaged member is line 0."""
    return range(1, len(lines) + 1) if lines[0] is not None else range(1)


def _member_lines(encoding: str):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for caminho, content in zip(batch["caminho"], batch["content"]):
                try:
                    z = zipfile.ZipFile(io.BytesIO(content))
                except zipfile.BadZipFile:
                    continue
                with z:
                    for info in z.infolist():
                        if info.is_dir():
                            continue
                        lines = _lines(z, info.filename, encoding)
                        if lines:
                            yield pd.DataFrame({"caminho": caminho, "membro": info.filename,
                                                "linha": _numbers(lines), "texto": lines})
    return extract


def _local_path(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def _member_lines_from_path(encoding: str):
    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for caminho, membro in zip(batch["caminho"], batch["membro"]):
                with zipfile.ZipFile(_local_path(caminho)) as z:
                    lines = _lines(z, membro, encoding)
                if lines:
                    yield pd.DataFrame({"caminho": caminho, "membro": membro,
                                        "linha": _numbers(lines), "texto": lines})
    return extract


def _list_members_from_path(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for caminho, ano, length in zip(batch["caminho"], batch["pasta_ano"], batch["length"]):
            try:
                with zipfile.ZipFile(_local_path(caminho)) as z:
                    infos = [i for i in z.infolist() if not i.is_dir()]
                rows += [(caminho, ano, True, i.filename, i.file_size) for i in infos]
            except zipfile.BadZipFile:
                rows.append((caminho, ano, False, None, length))
        yield pd.DataFrame(rows, columns=["caminho", "pasta_ano", "zip_valido", "membro", "tamanho_bytes"])


def read_zip_archives(spark: SparkSession, root: str, glob: str = "*.zip", encoding: str = "latin-1",
                      per_member: bool = False) -> tuple[DataFrame, DataFrame]:
    """(listing, lines) of every ZIP archive under ``root``; members are decoded with ``encoding``.

    A damaged member gives one line with number 0 and null text; the others are read.

    ``per_member`` reads each member in its own task straight from the
    archive file (executors must be able to open the paths).
    """
    archives = _archives(spark, root, glob)
    if not per_member:
        listing = archives.mapInPandas(_list_members, LISTING_SCHEMA)
        lines = archives.select("caminho", "content").mapInPandas(_member_lines(encoding), LINES_SCHEMA)
        return listing, lines
    # Only the file listing is read here; archive bytes are opened inside the tasks.
    listing = archives.select("caminho", "pasta_ano", "length").mapInPandas(_list_members_from_path, LISTING_SCHEMA)
    members = listing.where(F.col("zip_valido")).select("caminho", "membro")
    # One member per task at most: members of one archive spread over the cluster.
    spread = members.repartition(F.col("caminho"), F.col("membro"))
    lines = spread.mapInPandas(_member_lines_from_path(encoding), LINES_SCHEMA)
    return listing, lines

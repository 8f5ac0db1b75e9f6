"""CSV files whose layout differs from file to file, read as one table by column name.

Each file's header becomes a list of places, one per wanted column, and the file's records look their values
up there.  So one scan serves all layouts, and neither the order of the files nor the first of them matters.
Files come whole, as a path and bytes, for quoted fields may hold line breaks; folders of plain lines are
read by ``delimited.read_csv_folder`` in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.text import strip_bom, strip_ws

# A record ends at a line feed outside quotes; an open quote lasts to the end of the text.
_RECORD = r'(?s)((?:[^"\n]++|"[^"]*+(?:"|\z))*+)(?:\n|\z)'


def csv_fields(record: Column, sep: str) -> Column:
    """The fields of a record, without their quotes; an empty field is null."""
    # With a separator in front, every field is a separator and what follows it.
    found = F.regexp_extract_all(F.concat(F.lit(sep), record), F.lit(f'(?s){sep}("[^"]*+(?:""[^"]*+)*+"|[^{sep}]*+)'), F.lit(1))
    plain = F.transform(found, lambda x: F.when(x.startswith('"') & x.endswith('"') & (F.length(x) > 1),
                                                F.replace(F.substring(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))).otherwise(x))
    return F.transform(plain, lambda x: F.nullif(x, F.lit("")))


def normalized_name(name: Column) -> Column:
    """A column name trimmed and in lower case, with '_' for space, hyphen and dot; accents stay."""
    return F.regexp_replace(F.lower(strip_ws(name)), r"[ \-.]", "_")


def file_layouts(files: DataFrame, sep: str | None = None) -> DataFrame:
    """``files`` (caminho, conteudo) with separador, codificacao, colunas and the remaining ``registros``.

    Text that isn't UTF-8 throughout is Latin-1.  Without ``sep``, the separator is whichever of comma and
    semicolon the header has more of.  Empty lines are no records; a file without any has null columns.
    """
    utf8 = F.coalesce(F.is_valid_utf8(F.col("conteudo").cast("string")), F.lit(False))
    text = strip_bom(F.when(utf8, F.col("conteudo").cast("string")).otherwise(F.decode("conteudo", "ISO-8859-1")))
    records = F.transform(F.regexp_extract_all(text, F.lit(_RECORD), F.lit(1)), lambda r: F.regexp_replace(r, r"\r$", ""))
    read = files.select("caminho", F.when(utf8, F.lit("UTF-8")).otherwise(F.lit("ISO-8859-1")).alias("codificacao"),
                        F.filter(records, lambda r: r != "").alias("registros"))
    header = F.get("registros", F.lit(0))
    comma = F.lit(sep == ",") if sep else F.regexp_count(header, F.lit(",")) > F.regexp_count(header, F.lit(";"))
    names = F.when(comma, csv_fields(header, ",")).otherwise(csv_fields(header, ";"))
    return read.select("caminho", F.when(comma, F.lit(",")).otherwise(F.lit(";")).alias("separador"), "codificacao",
                       F.transform(names, normalized_name).alias("colunas"), "registros")


def named_columns(layouts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every record of ``layouts`` as text: caminho, separador and ``columns``, null where the file lacks one."""
    places = F.array(*[F.coalesce(F.array_position("colunas", c), F.lit(0)).cast("int") for c in columns])
    rest = F.slice("registros", 2, F.greatest(F.size("registros") - 1, F.lit(0)))
    rows = layouts.where("colunas IS NOT NULL").select("caminho", "separador", places.alias("lugares"), F.explode(rest).alias("registro"))
    fields = F.when(F.col("separador") == ",", csv_fields(F.col("registro"), ",")).otherwise(csv_fields(F.col("registro"), ";"))
    rows = rows.select("caminho", "separador", "lugares", fields.alias("campos"))
    return rows.select("caminho", "separador", *[F.get("campos", F.get("lugares", F.lit(n)) - 1).alias(c) for n, c in enumerate(columns)])


def header_differences(headers: DataFrame) -> DataFrame:
    """Of ``headers`` (caminho, colunas), those that differ from the most common one: number, missing and extra names."""
    most = headers.groupBy("colunas").count().orderBy(F.col("count").desc(), F.col("colunas").asc()).limit(1)
    # Exactly one row.
    both = headers.join(F.broadcast(most.select(F.col("colunas").alias("comum"))), F.lit(True)).where("colunas != comum")
    return both.select("caminho", F.size("colunas").alias("n_colunas"), F.array_except("comum", "colunas").alias("faltantes"),
                       F.array_except("colunas", "comum").alias("extras"))

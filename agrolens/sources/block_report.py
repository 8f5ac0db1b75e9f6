"""Stacked block reports of municipal crop production.

A report is a ``;``-separated text file made of blocks.  A line whose first
field starts with ``Variável - `` opens a block and names the variable of the
data lines below it; a data line holds a 7-digit municipality code,
``Name (UF)`` and one value per (year, crop) column.  Files arrive as an
ordered line table ``(arquivo, linha, texto)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agrolens.functions.text import split_name_uf, split_outside_quotes, strip_bom, unquote
from agrolens.operators.sequence import fill_forward

MARKER_PREFIX = "Variável - "

# Block titles of the crop report and the column each one fills.
VARIABLES = [
    ("Área plantada", "area_plantada_ha"),
    ("Área colhida", "area_colhida_ha"),
    ("Quantidade produzida", "quantidade_produzida_t"),
    ("Rendimento médio", "rendimento_medio_kg_ha"),
    ("Valor da produção", "valor_producao_mil_reais"),
]
VARIABLE_NAMES = [name for _, name in VARIABLES]

# Value columns of a data line: (crop, year) pairs, cane then soy for each year.
FIRST_YEAR = 2018
CROPS = ("cana", "soja")
VALUE_COLUMNS = 14


def _marker_variable(first_field) -> F.Column:
    """The variable a marker line opens; '' for an unknown block title."""
    title = F.substr(first_field, F.lit(len(MARKER_PREFIX) + 1))
    expr = F.lit("")
    for label, name in reversed(VARIABLES):
        expr = F.when(title.startswith(label), F.lit(name)).otherwise(expr)
    return F.when(first_field.startswith(MARKER_PREFIX), expr)


def split_lines(lines: DataFrame) -> DataFrame:
    """Split each line into unquoted fields and mark block openers.

    Adds ``campos`` (fields split outside quotes, still quoted), ``primeiro``
    (first field unquoted, BOM removed) and ``marcador`` (variable opened by
    this line, NULL for other lines).
    """
    fields = split_outside_quotes(strip_bom(F.col("texto")))
    out = lines.select("arquivo", "linha", fields.alias("campos"))
    out = out.withColumn("primeiro", unquote(F.col("campos")[0]))
    return out.withColumn("marcador", _marker_variable(F.col("primeiro")))


def tag_variables(lines: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Each line with the variable of the block it belongs to (``variavel``), in file order."""
    split = split_lines(lines)
    filled = fill_forward(split, ["arquivo"], "linha", "marcador", "variavel", bucket_size)
    return filled.withColumn("variavel", F.when(F.col("variavel") != "", F.col("variavel")))


def data_lines(lines: DataFrame, bucket_size: int = 1 << 16) -> DataFrame:
    """Lines inside a known block with a 7-digit code and at least 16 fields."""
    tagged = tag_variables(lines, bucket_size)
    return tagged.where(
        F.col("variavel").isNotNull()
        & F.col("primeiro").rlike(r"^[0-9]{7}$")
        & (F.size("campos") >= 2 + VALUE_COLUMNS)
    )


def parse_block_report(lines: DataFrame, years: Sequence[int] | None = None,
                       bucket_size: int = 1 << 16) -> DataFrame:
    """Long rows, one per data line and (year, crop) value, with the raw value text.

    Columns: arquivo, linha, codigo_ibge (text), municipio, uf, variavel, ano,
    cultura, valor_texto (unquoted, untrimmed).  Repeated lines all give rows.
    """
    rows = data_lines(lines, bucket_size)
    name = split_name_uf(unquote(F.col("campos")[1]))
    first, count = FIRST_YEAR, VALUE_COLUMNS // 2
    wanted = sorted(set(years)) if years is not None else None
    contiguous = bool(wanted) and wanted == list(range(wanted[0], wanted[-1] + 1)) \
        and wanted[0] >= FIRST_YEAR and wanted[-1] < FIRST_YEAR + count
    if contiguous:
        # Explode only the wanted years' cells instead of exploding all and filtering.
        first, count = wanted[0], len(wanted)
    start = 3 + 2 * (first - FIRST_YEAR)
    rows = rows.select(
        "arquivo", "linha", F.col("primeiro").alias("codigo_ibge"),
        name["municipio"].alias("municipio"), name["uf"].alias("uf"), "variavel",
        F.posexplode(F.slice("campos", start, 2 * count)).alias("pos", "campo"),
    )
    rows = rows.select(
        "arquivo", "linha", "codigo_ibge", "municipio", "uf", "variavel",
        (F.lit(first) + F.floor(F.col("pos") / 2)).cast("int").alias("ano"),
        F.when(F.col("pos") % 2 == 0, F.lit(CROPS[0])).otherwise(F.lit(CROPS[1])).alias("cultura"),
        unquote(F.col("campo")).alias("valor_texto"),
    )
    if wanted is not None and not contiguous:
        rows = rows.where(F.col("ano").isin(wanted))
    return rows


def block_code_lines(lines: DataFrame) -> DataFrame:
    """Every line whose first field is a 7-digit code, whatever block it is in (a naive read)."""
    split = split_lines(lines)
    return split.where(F.col("primeiro").rlike(r"^[0-9]{7}$")).select(
        "arquivo", "linha", F.col("primeiro").alias("codigo_ibge"))

"""Hourly weather-station members of yearly ZIP archives, as decoded line tables.

A station member starts with ``KEY:;value`` preamble lines, then a header
line starting ``Data;`` that names the hourly columns, then ``;``-separated
readings with decimal commas.  ``hourly_lines`` holds every decoded line
``(caminho, membro, linha, texto)``; ``hourly_archives`` lists the archives
and their members.

Only the first 20 lines of a member decide its header and metadata, so the
per-member summary is computed from a small slice and then joined back to
the full line table, where it is the small side of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.functions.text import parse_decimal_br, slugify, strip_ws

HEADER_WINDOW = 20
RAIN_KEY = "precipitacao"
MISSING_FLOOR = -9990.0
MEMBER = ["caminho", "membro"]


def is_header(texto: Column) -> Column:
    """A header line: starts with 'data;' (case-insensitive) and mentions precipitation."""
    return F.lower(strip_ws(texto)).startswith("data;") & slugify(texto).contains(RAIN_KEY)


def header_columns(texto: Column) -> Column:
    """Header fields, trimmed, with trailing empty fields dropped."""
    body = F.regexp_replace(texto, r"(;\s*)+$", "")
    return F.transform(F.split(body, ";", -1), lambda c: strip_ws(c))


def member_info(lines: DataFrame) -> DataFrame:
    """One row per member: header line and text, columns, 1-based rain column (0 when none), metadata map.

    A member's first 20 lines are gathered into one small array (at most 20
    entries, so the group is bounded), and header, columns and metadata are
    computed from it with higher-order functions in a single aggregation.
    """
    head = lines.where(F.col("linha") <= HEADER_WINDOW)
    g = head.groupBy(*MEMBER).agg(F.array_sort(F.collect_list(F.struct("linha", "texto"))).alias("__head"))
    first_header = F.try_element_at(F.filter("__head", lambda x: is_header(x["texto"])), F.lit(1))
    g = g.select(*MEMBER, "__head", first_header["linha"].cast("int").alias("linha_cabecalho"),
                 first_header["texto"].alias("cabecalho"))
    preamble = F.filter("__head", lambda x: (x["linha"] < F.col("linha_cabecalho")) & x["texto"].contains(";"))
    pairs = F.transform(preamble, lambda x: F.struct(
        slugify(F.substring_index(x["texto"], ";", 1)).alias("k"),
        strip_ws(F.substr(x["texto"], F.instr(x["texto"], ";") + 1)).alias("v")))
    empty = F.create_map().cast("map<string,string>")
    # Later lines win: drop an earlier entry of the same key before adding the new one.
    meta = F.aggregate(pairs, empty, lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, v: k != e["k"]),
                                                                 F.create_map(e["k"], e["v"])))
    cols = header_columns(F.col("cabecalho"))
    rain_idx = F.array_position(F.transform(cols, lambda c: slugify(c).contains(RAIN_KEY)), True)
    return g.select(
        *MEMBER, "linha_cabecalho", "cabecalho",
        meta.alias("metadados"),
        F.when(F.col("cabecalho").isNotNull(), cols).alias("colunas"),
        F.coalesce(rain_idx, F.lit(0)).cast("int").alias("coluna_chuva"),
    )


def readings(lines: DataFrame, info: DataFrame) -> DataFrame:
    """Data lines after each member's header with date, UTC hour and rain value.

    ``info`` must carry caminho, membro, linha_cabecalho and coluna_chuva
    (> 0); it is one row per member, the small side of the join.
    """
    j = lines.join(info, MEMBER).where(F.col("linha") > F.col("linha_cabecalho"))
    fields = F.split(F.col("texto"), ";", -1)
    j = j.withColumn("__f", fields).where(strip_ws(F.col("__f")[0]) != "")
    first = strip_ws(F.col("__f")[0])
    date = F.coalesce(
        F.when(first.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.try_to_date(first, "yyyy/MM/dd")),
        F.when(first.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(first, "yyyy-MM-dd")),
    )
    rain = parse_decimal_br(F.try_element_at(F.col("__f"), F.col("coluna_chuva")), MISSING_FLOOR)
    return j.select(
        "*",
        date.alias("data"),
        strip_ws(F.try_element_at(F.col("__f"), F.lit(2))).alias("hora_utc"),
        rain.alias("precipitacao_mm"),
    ).drop("__f")


def diagnostics(read: DataFrame, keys: list[str]) -> DataFrame:
    """Per member (``keys``): readings, valid, missing, zero and positive values, maximum and total."""
    v = F.col("precipitacao_mm")
    return read.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("registros"),
        F.count(v).alias("validos"),
        F.count_if(v.isNull()).alias("ausentes"),
        F.count_if(v == 0).alias("zeros"),
        F.count_if(v > 0).alias("positivos"),
        F.max(v).alias("precipitacao_max_mm"),
        F.sum(v).alias("precipitacao_acumulada_mm"),
    )

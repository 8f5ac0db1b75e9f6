"""Crop production: block report -> curated municipality x year x crop table and its analyses.

The curated table has one row per (codigo_ibge, ano, cultura).  For each of
the five variables the first non-null value in line order wins; dashes,
ellipses, 'X' and blanks are missing, never zero.  The whole curation is one
aggregation: every data line yields all of its (year, crop) cells, so a
single ``groupBy(codigo_ibge, ano, cultura)`` both picks the first non-null
value per variable (``min_by`` over the line position) and the name from the
code's first data line.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.functions.text import NUMBER_PATTERN, region_from_uf, strip_ws, to_number
from agrolens.operators.quality import count_rules, multiplicity_histogram, null_profile, profile_columns
from agrolens.operators.ranking import top_k
from agrolens.operators.running import ranked
from agrolens.operators.stats import approx_quantiles, describe_long
from agrolens.session import work_path
from agrolens.sources.block_report import (
    VARIABLE_NAMES,
    block_code_lines,
    parse_block_report,
)
from agrolens.sources.sinks import verify_roundtrip, write_layer
from agrolens.sources.tables import read_table

log = logging.getLogger(__name__)

CROP_TABLE = "crop_report_lines"
CURATED_YEARS = (2019, 2024)
PROCESSED_YEARS = (2018, 2024)
CROP_NAMES = ("cana", "soja")

MEASURES = [
    "area_plantada_ha",
    "area_colhida_ha",
    "area_nao_colhida_ha",
    "aproveitamento_area_pct",
    "quantidade_produzida_t",
    "rendimento_medio_kg_ha",
    "valor_producao_mil_reais",
]

CURATED_COLUMNS = ["codigo_ibge", "municipio", "uf", "regiao", "ano", "cultura", *MEASURES]


def curate_crop_lines(lines: DataFrame, first_year: int = CURATED_YEARS[0],
                      last_year: int = CURATED_YEARS[1]) -> DataFrame:
    """Block-report lines -> curated crop rows for the inclusive year range."""
    parsed = parse_block_report(lines, years=range(first_year, last_year + 1))
    staged = parsed.select("codigo_ibge", "ano", "cultura", "variavel",
                           F.struct("municipio", "uf").alias("__nome"),
                           F.struct("arquivo", "linha").alias("__pos"),
                           to_number(F.col("valor_texto")).alias("__v"))
    value, position = F.col("__v"), F.col("__pos")
    aggs = [F.min_by("__nome", position).alias("nome")]
    for name in VARIABLE_NAMES:
        aggs.append(F.min_by(value, F.when((F.col("variavel") == name) & value.isNotNull(), position)).alias(name))
    cells = staged.groupBy("codigo_ibge", "ano", "cultura").agg(*aggs)
    any_value = None
    for name in VARIABLE_NAMES:
        cond = F.col(name).isNotNull()
        any_value = cond if any_value is None else any_value | cond
    cells = cells.where(any_value)
    planted, harvested = F.col("area_plantada_ha"), F.col("area_colhida_ha")
    return cells.select(
        F.col("codigo_ibge").cast("int").alias("codigo_ibge"),
        F.col("nome.municipio").alias("municipio"),
        F.col("nome.uf").alias("uf"),
        region_from_uf(F.col("nome.uf")).alias("regiao"),
        F.col("ano").cast("int").alias("ano"),
        "cultura",
        planted.alias("area_plantada_ha"),
        harvested.alias("area_colhida_ha"),
        (planted - harvested).alias("area_nao_colhida_ha"),
        F.when(planted > 0, F.lit(100.0) * harvested / planted).alias("aproveitamento_area_pct"),
        "quantidade_produzida_t",
        "rendimento_medio_kg_ha",
        "valor_producao_mil_reais",
    )


def curated_crops(spark: SparkSession, source_dir: str, first_year: int = CURATED_YEARS[0],
                  last_year: int = CURATED_YEARS[1]) -> DataFrame:
    """The curated crop table built from ``crop_report_lines`` of ``source_dir``."""
    return curate_crop_lines(read_table(spark, source_dir, CROP_TABLE), first_year, last_year)


def crop_rules(df: DataFrame, first_year: int, last_year: int) -> dict:
    """Rule name -> 'row violates' condition, as the curation asserts them."""
    key_null = F.col("codigo_ibge").isNull() | F.col("ano").isNull() | F.col("cultura").isNull()
    w_key = Window.partitionBy("codigo_ibge", "ano", "cultura").orderBy(F.lit(1))
    rules = {
        "chave_nao_nula": key_null,
        "chave_unica": F.row_number().over(w_key) > 1,
        f"anos_{first_year}_{last_year}": ~F.col("ano").between(first_year, last_year),
        "culturas": ~F.col("cultura").isin(*CROP_NAMES),
        "uf_nula": F.col("uf").isNull(),
    }
    for name in VARIABLE_NAMES:
        rules[f"nao_negativo_{name}"] = F.col(name) < 0
    return rules


def check_crop_rules(df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Violations per curation rule (regra, violacoes, ok)."""
    rules = crop_rules(df, first_year, last_year)
    # The duplicate-key rule needs a window; evaluate it into a column first.
    staged = df.withColumn("__dup", rules.pop("chave_unica"))
    ordered = {"chave_nao_nula": rules.pop("chave_nao_nula"), "chave_unica": F.col("__dup")}
    ordered.update(rules)
    return count_rules(staged, ordered)


# ---------------------------------------------------------------- queries


def crop_report_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Block-report lines as long rows: code, name, state, variable, year, crop and raw value text."""
    parsed = parse_block_report(read_table(spark, source_dir, CROP_TABLE))
    return parsed.select("arquivo", F.col("linha").cast("long").alias("linha"), "codigo_ibge", "municipio",
                         "uf", "variavel", "ano", "cultura", "valor_texto")


def crop_report_curate(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Curate the crop report: validate, write processed (2018-2024) and curated (2019-2024) layers, read back.

    Rule violations are written to ``audit/crop_expectations`` and logged;
    with ``strict`` they raise.  Returns the curated layer as read back.
    """
    output_dir = output_dir or work_path(spark, "crops")
    lines = read_table(spark, source_dir, CROP_TABLE)
    processed = curate_crop_lines(lines, *PROCESSED_YEARS).select(*CURATED_COLUMNS)
    processed_path = write_layer(processed, output_dir, "processed", "crops")
    processed_back = spark.read.parquet(processed_path)
    curated = processed_back.where(F.col("ano").between(*CURATED_YEARS))
    rules = check_crop_rules(curated, *CURATED_YEARS)
    write_layer(rules, output_dir, "audit", "crop_expectations")
    failed = [r["regra"] for r in spark.read.parquet(f"{output_dir}/audit/crop_expectations").collect()
              if not r["ok"]]
    if failed:
        log.warning("crop curation rules violated: %s", ", ".join(failed))
        if strict:
            raise ValueError(f"crop curation rules violated: {failed}")
    curated_path = write_layer(curated, output_dir, "curated", "crops")
    back = spark.read.parquet(curated_path)
    verify_roundtrip(curated, back, year_col="ano", set_col="cultura")
    return back


def crop_totals_by_year_crop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tonnes produced per year and crop, and the municipalities with a tonnage."""
    c = curated_crops(spark, source_dir)
    t = F.col("quantidade_produzida_t")
    return c.groupBy("ano", "cultura").agg(
        F.coalesce(F.sum(t), F.lit(0.0)).alias("quantidade_produzida_t"),
        F.count_distinct(F.when(t.isNotNull(), F.col("codigo_ibge"))).alias("municipios"),
    )


def crop_totals_by_region_year_crop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tonnes per region, year and crop, with the region's share of the year-crop total."""
    c = curated_crops(spark, source_dir).where(F.col("regiao").isNotNull())
    g = c.groupBy("regiao", "ano", "cultura").agg(
        F.coalesce(F.sum("quantidade_produzida_t"), F.lit(0.0)).alias("quantidade_produzida_t"))
    # The aggregate is small (regions x years x crops), so this window is cheap.
    total = F.sum("quantidade_produzida_t").over(Window.partitionBy("ano", "cultura"))
    return g.withColumn("participacao_pct",
                        F.when(total != 0, F.lit(100.0) * F.col("quantidade_produzida_t") / total))


def _tonnes_by(c: DataFrame, keys: list[str]) -> DataFrame:
    return c.groupBy(*keys).agg(F.coalesce(F.sum("quantidade_produzida_t"), F.lit(0.0))
                                .alias("quantidade_produzida_t"))


def crop_totals_by_state_crop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tonnes per state and crop over 2019-2024, with the state's share of the crop total."""
    c = curated_crops(spark, source_dir).where(F.col("uf").isNotNull())
    g = _tonnes_by(c, ["uf", "cultura"])
    total = F.sum("quantidade_produzida_t").over(Window.partitionBy("cultura"))
    return g.withColumn("participacao_pct",
                        F.when(total != 0, F.lit(100.0) * F.col("quantidade_produzida_t") / total))


def top_crop_states(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """Top k states per crop by tonnes produced over 2019-2024."""
    c = curated_crops(spark, source_dir).where(F.col("uf").isNotNull())
    g = _tonnes_by(c, ["cultura", "uf"])
    top = top_k(g, k, [F.col("quantidade_produzida_t").desc(), F.col("uf").asc()], partition_by=["cultura"])
    return top.select("cultura", "posicao", "uf", "quantidade_produzida_t")


def top_crop_municipalities(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Top k municipalities per crop by tonnes produced over 2019-2024 (which places grow most soy)."""
    c = curated_crops(spark, source_dir)
    # Name and state are the same on every row of a code (its first data line).
    g = c.groupBy("cultura", "codigo_ibge").agg(
        F.first("municipio").alias("municipio"),
        F.first("uf").alias("uf"),
        F.coalesce(F.sum("quantidade_produzida_t"), F.lit(0.0)).alias("quantidade_produzida_t"),
    )
    top = top_k(g, k, [F.col("quantidade_produzida_t").desc(), F.col("codigo_ibge").asc()],
                partition_by=["cultura"])
    return top.select("cultura", "posicao", "codigo_ibge", "municipio", "uf", "quantidade_produzida_t")


DESCRIBED = [
    "area_plantada_ha",
    "area_colhida_ha",
    "quantidade_produzida_t",
    "rendimento_medio_kg_ha",
    "valor_producao_mil_reais",
    "aproveitamento_area_pct",
]


def _measures_long(c: DataFrame, measures: list[str]) -> DataFrame:
    return c.select("cultura", *measures).unpivot(["cultura"], measures, "medida", "valor")


def crop_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per crop and measure."""
    long = _measures_long(curated_crops(spark, source_dir), DESCRIBED)
    return describe_long(long, ["cultura", "medida"], "valor")


def crop_describe_approx(spark: SparkSession, source_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles per crop and measure from a bounded-memory sketch; n, min, max exact."""
    long = _measures_long(curated_crops(spark, source_dir), DESCRIBED)
    q = approx_quantiles(long, ["cultura", "medida"], "valor", {"p25": 0.25, "p50": 0.5, "p75": 0.75},
                         relative_error)
    mm = long.groupBy("cultura", "medida").agg(F.min("valor").alias("minimo"), F.max("valor").alias("maximo"))
    return q.join(mm, ["cultura", "medida"]).select("cultura", "medida", "n", "minimo", "p25", "p50", "p75",
                                                    "maximo")


def crop_non_numeric_tokens(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """Per variable, the most frequent value tokens that are not numbers, with their counts."""
    parsed = parse_block_report(read_table(spark, source_dir, CROP_TABLE))
    token = strip_ws(F.col("valor_texto"))
    bad = parsed.select("variavel", token.alias("token")).where(~F.coalesce(F.col("token").rlike(NUMBER_PATTERN),
                                                                            F.lit(False)))
    counts = bad.groupBy("variavel", "token").agg(F.count(F.lit(1)).alias("ocorrencias"))
    # Code-point order of the token: compare its UTF-8 bytes.
    top = top_k(counts, k, [F.col("ocorrencias").desc(), F.encode("token", "UTF-8").asc()],
                partition_by=["variavel"], rank_col="__pos")
    return top.select("variavel", "token", "ocorrencias")


def crop_block_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a naive read repeats codes across blocks: codes per multiplicity and their surplus lines."""
    coded = block_code_lines(read_table(spark, source_dir, CROP_TABLE))
    hist = multiplicity_histogram(coded, ["codigo_ibge"])
    return hist.select(F.col("multiplicidade").cast("long").alias("multiplicidade"),
                       F.col("grupos").alias("codigos"), F.col("excedentes").alias("linhas_excedentes"))


def _yield_reconciliation(c: DataFrame) -> DataFrame:
    tonnes, harvested = F.col("quantidade_produzida_t"), F.col("area_colhida_ha")
    reported = F.col("rendimento_medio_kg_ha")
    calc = F.when((harvested > 0) & tonnes.isNotNull(), F.lit(1000.0) * tonnes / harvested)
    out = c.select("codigo_ibge", "ano", "cultura", "rendimento_medio_kg_ha",
                   calc.alias("rendimento_calculado_kg_ha"))
    gap = F.when((reported > 0) & F.col("rendimento_calculado_kg_ha").isNotNull(),
                 F.lit(100.0) * F.abs(F.col("rendimento_calculado_kg_ha") - reported) / reported)
    return out.withColumn("diferenca_pct", gap)


def crop_yield_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yield recomputed from tonnes and harvested area against the reported yield (2018-2024)."""
    return _yield_reconciliation(curated_crops(spark, source_dir, *PROCESSED_YEARS))


def largest_yield_gaps(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k rows whose reported yield differs most from the recomputed yield."""
    r = _yield_reconciliation(curated_crops(spark, source_dir, *PROCESSED_YEARS)) \
        .where(F.col("diferenca_pct").isNotNull())
    top = top_k(r, k, [F.col("diferenca_pct").desc(), F.col("codigo_ibge").asc(), F.col("ano").asc(),
                       F.col("cultura").asc()])
    return top.select("posicao", "codigo_ibge", "ano", "cultura", "diferenca_pct")


def largest_unharvested_areas(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k municipality-year-crop rows with the largest planted-but-unharvested area."""
    c = curated_crops(spark, source_dir).where(F.col("area_nao_colhida_ha").isNotNull())
    top = top_k(c, k, [F.col("area_nao_colhida_ha").desc(), F.col("codigo_ibge").asc(), F.col("ano").asc(),
                       F.col("cultura").asc()])
    return top.select("posicao", "codigo_ibge", "ano", "cultura", "area_nao_colhida_ha")


def crop_range_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Negative, zero, positive, null and above-100 counts per measure, with zero-divisor rows."""
    c = curated_crops(spark, source_dir)
    metrics = {
        "negativos": lambda m: F.count_if(F.col(m) < 0),
        "zeros": lambda m: F.count_if(F.col(m) == 0),
        "positivos": lambda m: F.count_if(F.col(m) > 0),
        "nulos": lambda m: F.count_if(F.col(m).isNull()),
        "acima_de_100": lambda m: F.count_if(F.col(m) > 100),
        # Same on every row; Spark computes the repeated aggregate once.
        "divisores_zero": lambda m: F.count_if(F.col("area_plantada_ha") == 0),
    }
    return profile_columns(c, MEASURES, metrics, name_col="medida")


def crop_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per curation rule over the 2018-2024 crop table."""
    c = curated_crops(spark, source_dir, *PROCESSED_YEARS)
    return check_crop_rules(c, *PROCESSED_YEARS)


def production_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soy production per state and year: total, rank in the year, yield as a ratio of sums, change."""
    c = curated_crops(spark, source_dir).where((F.col("cultura") == "soja") & F.col("uf").isNotNull())
    g = c.groupBy("uf", "ano").agg(
        F.coalesce(F.sum("quantidade_produzida_t"), F.lit(0.0)).alias("producao_t"),
        F.sum("area_colhida_ha").alias("area_colhida_ha"),
    )
    # States x years is a small aggregate; these windows run on it.
    prev = F.lag("producao_t").over(Window.partitionBy("uf").orderBy("ano"))
    prev_year = F.lag("ano").over(Window.partitionBy("uf").orderBy("ano"))
    rank = F.rank().over(Window.partitionBy("ano").orderBy(F.col("producao_t").desc()))
    return g.select(
        "uf", "ano", "producao_t", "area_colhida_ha",
        F.when(F.col("area_colhida_ha") != 0, F.lit(1000.0) * F.col("producao_t") / F.col("area_colhida_ha"))
        .alias("rendimento_kg_ha"),
        rank.cast("int").alias("posicao"),
        F.when((prev_year == F.col("ano") - 1) & (prev != 0), F.lit(100.0) * (F.col("producao_t") - prev) / prev)
        .alias("variacao_pct"),
    )


def crop_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and percent per column of the curated 2019-2024 crop table."""
    c = curated_crops(spark, source_dir)
    prof = null_profile(c, extra={"__n": lambda col: F.count(F.lit(1))})
    return prof.select("coluna", "nulos",
                       F.when(F.col("__n") > 0, F.lit(100.0) * F.col("nulos") / F.col("__n")).alias("pct_nulos"))


def compare_production(soy: DataFrame) -> DataFrame:
    """Curated rows of one crop by region and by municipality: total, yield, share, rank and change from the year before."""
    tonnes, area = F.col("quantidade_produzida_t"), F.col("area_colhida_ha")
    both = tonnes.isNotNull() & area.isNotNull()
    measures = [F.sum(tonnes).alias("producao_t"), F.sum(F.when(both, tonnes)).alias("__t"), F.sum(F.when(both, area)).alias("__ha")]
    regions = soy.where("regiao IS NOT NULL").groupBy(F.lit("regiao").alias("nivel"), F.col("regiao").alias("grupo"), "ano").agg(*measures)
    towns = soy.groupBy(F.lit("municipio").alias("nivel"), F.col("codigo_ibge").cast("string").alias("grupo"), "ano").agg(*measures)
    rows = ranked(regions.unionByName(towns), ["nivel", "ano"], "producao_t")
    # One row per level and year.
    totals = rows.groupBy("nivel", "ano").agg(F.sum("producao_t").alias("__total"))
    # A group has one row per year.
    years = Window.partitionBy("nivel", "grupo").orderBy("ano").rangeBetween(-1, -1)
    before, t = F.first("producao_t").over(years), F.col("producao_t")
    return rows.withColumn("__before", before).join(totals, ["nivel", "ano"]).select(
        "nivel", "grupo", "ano", "producao_t", F.when(F.col("__ha") != 0, 1000 * F.col("__t") / F.col("__ha")).alias("rendimento_kg_ha"),
        F.when(F.col("__total") != 0, 100 * t / F.col("__total")).alias("participacao_pct"), F.when(t.isNotNull(), F.col("posicao")).alias("posicao"),
        F.when(F.col("__before") != 0, 100 * (t - F.col("__before")) / F.col("__before")).alias("variacao_pct"))


def soy_production_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soy production region against region and municipality by municipality, year by year."""
    return compare_production(curated_crops(spark, source_dir).where(F.col("cultura") == "soja"))

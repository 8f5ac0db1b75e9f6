"""Greenhouse-gas emission estimates: wide yearly files -> soy slices, totals, shares and correlations.

``emission_rows`` holds the five source files side by side (``arquivo``): four
restate CO2e under the factors of successive IPCC reports (AR2, AR4, AR5,
AR6), one holds physical tonnes per gas.  A year cell is a number, empty, or
the 'dados_nao_captados' marker.

Scale notes: filters on text columns run before any shuffle and the year
columns a job needs are the only ones read, except where identical rows must
be counted once (all columns then decide identity).  Every total is a
``groupBy`` with partial aggregation, so one municipality holding a large
share of the rows costs one partial row per task, not one hot task.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.functions.text import LOOSE_NUMBER_PATTERN, slugify, strip_ws
from agrolens.operators.quality import value_counts
from agrolens.operators.ranking import top_k
from agrolens.operators.reshape import constant_columns
from agrolens.operators.stats import exact_quantiles, pearson_p_value, pearson_r
from agrolens.session import checkpoint, work_path
from agrolens.sources.sinks import write_layer
from agrolens.sources.tables import read_table

log = logging.getLogger(__name__)

EMISSION_TABLE = "emission_rows"
KEY_COLUMNS = [
    "setor_de_emissao",
    "categoria_emissora",
    "sub_categoria_emissora",
    "produto_ou_sistema",
    "detalhamento",
    "recorte",
    "atividade_geral",
    "bioma",
    "emissao_remocao_bunker",
    "gas",
    "municipio",
    "estado",
]
ALL_YEARS = list(range(1970, 2025))
RECENT_YEARS = list(range(2019, 2025))
MARKER = "dados_nao_captados"
SOY = "Soja"
GAS_AR6 = "CO2e (t) GWP-AR6"
AR_FILES = ["emissoes_ar2.csv", "emissoes_ar4.csv", "emissoes_ar5.csv", "emissoes_ar6.csv"]
AR6_FILE = "emissoes_ar6.csv"
AGRICULTURE = "Agricultura"
FARM_SECTOR = "Agropecuária"

GAS_CO2E_PATTERN = r"^CO2e \(t\) (GWP|GTP)-(AR[0-9]+)$"
GAS_PHYSICAL_PATTERN = r"^([A-Z][A-Za-z0-9]*) \(t\)$"


def year_col(year: int) -> str:
    return f"ano_{year}"


def cell_value(c) -> Column:
    """A year cell as a number; empty, marker and any other text give NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(LOOSE_NUMBER_PATTERN), t.try_cast("double"))


def is_marker(c) -> Column:
    return F.coalesce(strip_ws(c) == MARKER, F.lit(False))


def has_marker(years) -> Column:
    cond = F.lit(False)
    for y in years:
        cond = cond | is_marker(F.col(year_col(y)))
    return cond


def emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, EMISSION_TABLE)


def is_soy() -> Column:
    return F.coalesce(strip_ws(F.col("produto_ou_sistema")) == SOY, F.lit(False))


def year_cells(years) -> Column:
    """Array of struct(ano, cell) over the year columns, one element per year."""
    return F.array(*[F.struct(F.lit(y).alias("ano"), F.col(year_col(y)).alias("__cell")) for y in years])


def to_long(df: DataFrame, keys: list[str], years) -> DataFrame:
    """Year columns -> rows (ano, valor); missing cells are kept as NULL values."""
    long = df.select(*keys, F.inline(year_cells(years)))
    return long.select(*keys, "ano", cell_value(F.col("__cell")).alias("valor"))


def scan_emissions(df: DataFrame, years=None, crops=None, activity: str | None = None,
                   gas: str | None = None, files=None) -> DataFrame:
    """Projected, filtered scan of the wide emission rows.

    ``crops`` matches the trimmed product, ``activity`` the general activity,
    ``gas`` the exact label and ``files`` the source file; only the key columns
    and the chosen year columns are read.
    """
    cond = F.lit(True)
    if crops is not None:
        cond = cond & strip_ws(F.col("produto_ou_sistema")).isin(list(crops))
    if activity is not None:
        cond = cond & (F.col("atividade_geral") == activity)
    if gas is not None:
        cond = cond & (F.col("gas") == gas)
    if files is not None:
        cond = cond & F.col("arquivo").isin(list(files))
    cols = ["arquivo", *KEY_COLUMNS, *[year_col(y) for y in (years if years is not None else ALL_YEARS)]]
    return df.where(cond).select(*cols)


def soy_ar6_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soy GWP-AR6 rows, identical rows once, rows with a marker in 2019-2024 dropped."""
    e = emissions(spark, source_dir).where(is_soy() & (F.col("gas") == GAS_AR6))
    return e.distinct().where(~has_marker(RECENT_YEARS))


def methodology_of_file(c) -> Column:
    """'emissoes_ar6.csv' -> 'AR6'."""
    return F.upper(F.regexp_extract(c, r"emissoes_(.*)\.csv", 1))


# ---------------------------------------------------------------- profiles


def emission_long_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every row x 55 years, with the numeric value and whether the cell held the marker."""
    e = emissions(spark, source_dir)
    keys = ["arquivo", "setor_de_emissao", "produto_ou_sistema", "recorte", "bioma", "gas", "municipio", "estado"]
    long = e.select(*keys, F.inline(year_cells(ALL_YEARS)))
    return long.select(*keys, "ano", cell_value(F.col("__cell")).alias("valor"),
                       is_marker(F.col("__cell")).alias("nao_captado"))


def emission_sentinel_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source file: rows, rows without municipality, marker cells and missing 1970-1973 cells."""
    e = emissions(spark, source_dir)
    markers = sum(is_marker(F.col(year_col(y))).cast("int") for y in ALL_YEARS)
    early_missing = sum(F.coalesce(strip_ws(F.col(year_col(y))) == "", F.lit(True)).cast("int")
                        for y in (1970, 1971, 1972, 1973))
    no_muni = F.coalesce(strip_ws(F.col("municipio")) == "", F.lit(True))
    staged = e.select("arquivo", no_muni.alias("__nm"), markers.alias("__mk"), early_missing.alias("__em"))
    return staged.groupBy("arquivo").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if("__nm").alias("sem_municipio"),
        F.sum("__mk").cast("long").alias("celulas_nao_captadas"),
        F.count_if(F.col("__mk") > 0).alias("linhas_com_marcador"),
        F.sum("__em").cast("long").alias("ausentes_1970_1973"),
    )


def emission_constant_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Columns of the soy GWP-AR6 extract holding a single value (or only nulls), which can be dropped."""
    return constant_columns(emissions(spark, source_dir).where(is_soy() & (F.col("gas") == GAS_AR6)))


def emission_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each exact value of the categorical emission columns; NULL is its own value."""
    e = emissions(spark, source_dir)
    return value_counts(e, ["setor_de_emissao", "bioma", "estado", "atividade_geral", "recorte", "gas"])


def emission_cardinality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per file and key column: rows, exact distinct values, nulls, smallest and largest value."""
    e = emissions(spark, source_dir)
    long = e.select("arquivo", *KEY_COLUMNS).unpivot(["arquivo"], KEY_COLUMNS, "coluna", "valor")
    # Distinct values per (file, column) come from a first aggregation on the value itself.
    per_value = long.groupBy("arquivo", "coluna", "valor").agg(F.count(F.lit(1)).alias("__n"))
    return per_value.groupBy("arquivo", "coluna").agg(
        F.sum("__n").cast("long").alias("linhas"),
        F.count("valor").alias("distintos"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("__n"))), F.lit(0)).cast("long").alias("nulos"),
        F.min("valor").alias("minimo"),
        F.max("valor").alias("maximo"),
    )


def split_gas_label(c) -> Column:
    """Gas label -> struct(metodologia, metrica, unidade)."""
    co2e = c.rlike(GAS_CO2E_PATTERN)
    phys = c.rlike(GAS_PHYSICAL_PATTERN)
    return F.struct(
        F.when(co2e, F.regexp_extract(c, GAS_CO2E_PATTERN, 2)).alias("metodologia"),
        F.when(co2e, F.regexp_extract(c, GAS_CO2E_PATTERN, 1))
        .when(phys, F.regexp_extract(c, GAS_PHYSICAL_PATTERN, 1)).alias("metrica"),
        F.when(co2e, F.lit("tCO2e")).when(phys, F.lit("t")).alias("unidade"),
    )


def gas_label_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct gas label split into methodology, metric and unit, with its row count."""
    g = emissions(spark, source_dir).groupBy("gas").agg(F.count(F.lit(1)).alias("linhas"))
    parts = split_gas_label(F.col("gas"))
    return g.select("gas", parts["metodologia"].alias("metodologia"), parts["metrica"].alias("metrica"),
                    parts["unidade"].alias("unidade"), "linhas")


def emission_distinct_municipalities_approx(spark: SparkSession, source_dir: str,
                                            relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct municipality names per file and state (HyperLogLog++), exact row count."""
    e = emissions(spark, source_dir)
    return e.groupBy("arquivo", "estado").agg(
        F.approx_count_distinct("municipio", relative_sd).alias("municipios_aprox"),
        F.count(F.lit(1)).alias("linhas"),
    )


# ---------------------------------------------------------------- municipality resolution


def municipality_keys(soil_wide: DataFrame) -> DataFrame:
    """Distinct (code, name slug, state) of the soil file, the reference for name matching."""
    return soil_wide.select(strip_ws(F.col("CD_MUN")).alias("__c"), slugify(F.col("NM_MUN")).alias("slug"),
                            strip_ws(F.col("SIGLA_UF")).alias("uf")) \
        .where(F.col("__c").rlike(r"^[0-9]{7}$")) \
        .select(F.col("__c").cast("int").alias("codigo_ibge"), "slug", "uf").distinct()


def resolve_names(names: DataFrame, soil_wide: DataFrame) -> DataFrame:
    """Add codigo_ibge (unique slug+state match, else NULL) and candidatos to distinct (municipio, estado)."""
    keys = municipality_keys(soil_wide).groupBy("slug", "uf").agg(
        F.count_distinct("codigo_ibge").alias("candidatos"), F.min("codigo_ibge").alias("__code"))
    staged = names.withColumn("slug", slugify(F.col("municipio"))).withColumn("uf", strip_ws(F.col("estado")))
    joined = staged.join(keys, ["slug", "uf"], "left")
    return joined.withColumn("candidatos", F.coalesce(F.col("candidatos"), F.lit(0)).cast("long")) \
        .withColumn("codigo_ibge", F.when(F.col("candidatos") == 1, F.col("__code"))) \
        .drop("slug", "uf", "__code")


def emission_municipality_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emission (municipio, estado) names matched to a code by name slug and state, unique matches only."""
    names = emissions(spark, source_dir).where(F.col("municipio").isNotNull()) \
        .groupBy("municipio", "estado").agg(F.count(F.lit(1)).alias("linhas"))
    resolved = resolve_names(names, read_table(spark, source_dir, "soil_carbon_wide"))
    return resolved.select("municipio", "estado", "codigo_ibge", "candidatos", "linhas")


# ---------------------------------------------------------------- soy slices and totals


def soy_emission_extract(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Soy rows of all five files tagged by methodology: written as received and as a numeric 2019-2024 table.

    Returns the numeric extract read back: one row per distinct source row
    without a marker in 2019-2024, and per year.
    """
    output_dir = output_dir or work_path(spark, "emissions")
    soy = emissions(spark, source_dir).where(is_soy())
    tagged = soy.withColumn("fonte_metodologia", methodology_of_file(F.col("arquivo")))
    received = tagged.select("fonte_metodologia", *KEY_COLUMNS, *[year_col(y) for y in ALL_YEARS])
    write_layer(received, output_dir, "segmented", "soja_recebido")
    numeric = to_long(tagged.distinct().where(~has_marker(RECENT_YEARS)),
                      ["fonte_metodologia", *KEY_COLUMNS], RECENT_YEARS).withColumnRenamed("valor", "emissao_t")
    path = write_layer(numeric, output_dir, "segmented", "soja_numerico")
    return spark.read.parquet(path)


def soy_emission_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soy GWP-AR6 emissions 2019-2024 by year, state, biome and direct/indirect x year (one pass)."""
    long = to_long(soy_ar6_slice(spark, source_dir), ["estado", "bioma", "recorte"], RECENT_YEARS)
    sets = long.groupingSets([["ano"], ["estado"], ["bioma"], ["recorte", "ano"]], "ano", "estado", "bioma",
                             "recorte")
    g = sets.agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"),
                 F.grouping("ano").alias("ga"), F.grouping("estado").alias("ge"),
                 F.grouping("bioma").alias("gb"), F.grouping("recorte").alias("gr"))
    nivel = (F.when(F.col("ge") == 0, F.lit("estado")).when(F.col("gb") == 0, F.lit("bioma"))
             .when(F.col("gr") == 0, F.lit("recorte_ano")).otherwise(F.lit("ano")))
    grupo = (F.when(F.col("ge") == 0, F.col("estado")).when(F.col("gb") == 0, F.col("bioma"))
             .when(F.col("gr") == 0, F.col("recorte")))
    out = g.select(nivel.alias("nivel"), grupo.alias("grupo"), F.col("ano"), "emissao_t")
    return out.where((F.col("nivel") == "ano") | F.col("grupo").isNotNull())


def soy_direct_indirect_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct and indirect shares of the 2019-2024 soy GWP-AR6 total."""
    soy = soy_ar6_slice(spark, source_dir).withColumn("recorte", strip_ws(F.col("recorte")))
    long = to_long(soy.where(F.col("recorte").isNotNull()), ["recorte"], RECENT_YEARS)
    g = long.groupBy("recorte").agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"))
    total = F.sum("emissao_t").over(Window.partitionBy())
    return g.withColumn("participacao_pct", F.when(total != 0, F.lit(100.0) * F.col("emissao_t") / total))


def top_emitting_municipalities(spark: SparkSession, source_dir: str, k: int = 15) -> DataFrame:
    """The k municipalities with the largest soy GWP-AR6 emissions over 2019-2024."""
    soy = soy_ar6_slice(spark, source_dir).where(F.col("municipio").isNotNull())
    long = to_long(soy, ["municipio", "estado"], RECENT_YEARS)
    g = long.groupBy("municipio", "estado").agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"))
    top = top_k(g, k, [F.col("emissao_t").desc(), F.encode("municipio", "UTF-8").asc(),
                       F.encode("estado", "UTF-8").asc()])
    return top.select("posicao", "municipio", "estado", "emissao_t")


def gwp_methodology_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soy totals 2019-2024 under GWP of AR2, AR4, AR5 and AR6, and each one's difference from AR6."""
    e = emissions(spark, source_dir).where(
        is_soy() & F.col("arquivo").isin(*AR_FILES) & F.col("gas").contains("GWP"))
    e = e.distinct().where(~has_marker(RECENT_YEARS)).withColumn("metodologia", methodology_of_file(F.col("arquivo")))
    long = to_long(e, ["metodologia"], RECENT_YEARS)
    g = long.groupBy("metodologia").agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"))
    ar6 = F.max(F.when(F.col("metodologia") == "AR6", F.col("emissao_t"))).over(Window.partitionBy())
    return g.withColumn("diferenca_vs_ar6_pct",
                        F.when(ar6 != 0, F.lit(100.0) * (F.col("emissao_t") - ar6) / ar6))


def crop_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly 1970-2024 GWP-AR6 totals per crop of the agriculture activity (0 when no value)."""
    e = emissions(spark, source_dir).where((F.col("atividade_geral") == AGRICULTURE) & (F.col("gas") == GAS_AR6))
    # Rows without a product name belong to no crop series.
    e = e.distinct().withColumn("cultura", strip_ws(F.col("produto_ou_sistema"))).where(F.col("cultura").isNotNull())
    long = to_long(e, ["cultura"], ALL_YEARS)
    return long.groupBy("cultura", "ano").agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"))


def crop_emission_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly GWP-AR6 series per crop and the crop's share of 2019-2024 emissions."""
    s = crop_series(spark, source_dir)
    recent = F.when(F.col("ano").between(RECENT_YEARS[0], RECENT_YEARS[-1]), F.col("emissao_t"))
    crop_recent = F.sum(recent).over(Window.partitionBy("cultura"))
    all_recent = F.sum(recent).over(Window.partitionBy())
    return s.withColumn("participacao_2019_2024_pct",
                        F.when(all_recent != 0, F.lit(100.0) * crop_recent / all_recent))


def sector_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """GWP-AR6 emissions per sector and year, with a 'Total' row per year."""
    e = emissions(spark, source_dir).where((F.col("arquivo") == AR6_FILE) & (F.col("gas") == GAS_AR6)).distinct()
    long = to_long(e, ["setor_de_emissao"], ALL_YEARS)
    g = long.rollup("ano", "setor_de_emissao").agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"),
                                                    F.grouping_id().alias("__gid"))
    g = g.where(F.col("__gid") < 3)
    return g.select(F.when(F.col("__gid") == 1, F.lit("Total")).otherwise(F.col("setor_de_emissao")).alias("setor"),
                    "ano", "emissao_t")


def soy_emission_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year percent change of yearly soy GWP-AR6 totals, and first-to-last change."""
    long = to_long(soy_ar6_slice(spark, source_dir), [], RECENT_YEARS)
    g = long.groupBy("ano").agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"))
    w = Window.orderBy("ano")
    prev = F.lag("emissao_t").over(w)
    prev_year = F.lag("ano").over(w)
    first = F.max(F.when(F.col("ano") == RECENT_YEARS[0], F.col("emissao_t"))).over(Window.partitionBy())
    last = F.max(F.when(F.col("ano") == RECENT_YEARS[-1], F.col("emissao_t"))).over(Window.partitionBy())
    return g.select(
        "ano", "emissao_t",
        F.when((prev_year == F.col("ano") - 1) & (prev != 0), F.lit(100.0) * (F.col("emissao_t") - prev) / prev)
        .alias("variacao_pct"),
        F.when(first != 0, F.lit(100.0) * (last - first) / first).alias("variacao_total_pct"),
    )


def crop_emission_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson r between crop emission series, on levels and on first differences, with peer ranks."""
    s = crop_series(spark, source_dir)
    prev = F.lag("emissao_t").over(Window.partitionBy("cultura").orderBy("ano"))
    diff = s.withColumn("__d", F.col("emissao_t") - prev).where(F.col("__d").isNotNull())
    level = s.select("cultura", "ano", F.lit("nivel").alias("serie"), F.col("emissao_t").alias("v"))
    diffs = diff.select("cultura", "ano", F.lit("diferenca").alias("serie"), F.col("__d").alias("v"))
    series = level.unionByName(diffs)
    a = series.select(F.col("cultura").alias("cultura_a"), "ano", "serie", F.col("v").alias("va"))
    b = series.select(F.col("cultura").alias("cultura_b"), "ano", "serie", F.col("v").alias("vb"))
    # Crops x years is small; the pair join is on (serie, ano), never a cross product of raw rows.
    pairs = a.join(b, ["serie", "ano"]).where(F.col("cultura_a") != F.col("cultura_b"))
    r = pairs.groupBy("serie", "cultura_a", "cultura_b").agg(pearson_r(F.col("va"), F.col("vb")).alias("r"))
    rank = F.row_number().over(Window.partitionBy("serie", "cultura_a")
                               .orderBy(F.col("r").desc_nulls_last(), F.col("cultura_b").asc()))
    return r.withColumn("posicao", rank.cast("int"))


def soy_yearly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly emissions of soy, the farm sector and everything, for years in which none is missing or zero."""
    e = emissions(spark, source_dir).where((F.col("arquivo") == AR6_FILE) & (F.col("gas") == GAS_AR6)).distinct()
    e = e.withColumn("__soy", is_soy()).withColumn("__farm", F.col("setor_de_emissao") == FARM_SECTOR)
    long = to_long(e, ["__soy", "__farm"], ALL_YEARS)
    yearly = long.groupBy("ano").agg(
        F.sum(F.when(F.col("__soy"), F.col("valor"))).alias("soja"),
        F.sum(F.when(F.col("__farm"), F.col("valor"))).alias("setor"),
        F.sum("valor").alias("total"),
    )
    ok = F.lit(True)
    for c in ("soja", "setor", "total"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) != 0)
    return yearly.where(ok)


def soy_emission_fitted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fitted values and residuals of the lines of the farm sector's and all emissions over those of soy."""
    series = soy_yearly_series(spark, source_dir).select("ano", F.col("soja").alias("soja_t"), "setor", "total") \
        .unpivot(["ano", "soja_t"], ["setor", "total"], "y", "y_t")
    x, y = F.col("soja_t"), F.col("y_t")
    # One row per year: a window over all years of a series is cheap.
    years = Window.partitionBy("y")
    fitted = F.regr_intercept(y, x).over(years) + F.regr_slope(y, x).over(years) * x
    return series.withColumn("ajustado_t", fitted).select("y", "ano", "soja_t", "y_t", "ajustado_t", (y - F.col("ajustado_t")).alias("residuo_t"))


def soy_sector_alignment_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation test and least-squares fit of yearly soy emissions against the farm sector and the total."""
    yearly = soy_yearly_series(spark, source_dir)
    pairs = yearly.select(F.explode(F.array(
        F.struct(F.lit("setor").alias("x"), F.lit("soja").alias("y"), F.col("setor").alias("vx"),
                 F.col("soja").alias("vy")),
        F.struct(F.lit("total").alias("x"), F.lit("soja").alias("y"), F.col("total").alias("vx"),
                 F.col("soja").alias("vy")),
    )).alias("p")).select("p.*")
    g = pairs.groupBy("x", "y").agg(
        F.count(F.lit(1)).alias("n"),
        pearson_r(F.col("vx"), F.col("vy")).alias("r"),
        F.regr_slope(F.col("vy"), F.col("vx")).alias("slope"),
        F.regr_intercept(F.col("vy"), F.col("vx")).alias("intercept"),
    )
    return g.select("x", "y", "n", "r", pearson_p_value(F.col("r"), F.col("n")).alias("p"), "slope", "intercept")


# ---------------------------------------------------------------- star facts from emissions


def soy_emission_fact(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """(fact rows, name-resolution rows) of the soy emission fact."""
    e = emissions(spark, source_dir).where(is_soy() & F.col("arquivo").isin(*AR_FILES)).distinct()
    row_id = F.sha2(F.to_json(F.struct(*[F.col(c) for c in ["arquivo", *KEY_COLUMNS,
                                                              *[year_col(y) for y in ALL_YEARS]]])), 256)
    e = e.withColumn("__row", row_id)
    long = to_long(e, ["__row", "gas", "recorte", "bioma", "municipio", "estado"], RECENT_YEARS) \
        .where(F.col("valor").isNotNull())
    names = e.where(F.col("municipio").isNotNull()).groupBy("municipio", "estado") \
        .agg(F.count(F.lit(1)).alias("linhas"))
    resolved = resolve_names(names, read_table(spark, source_dir, "soil_carbon_wide"))
    # One row per distinct name: a small side that AQE broadcasts at run time.
    fact = long.join(resolved.select("municipio", "estado", "codigo_ibge"), ["municipio", "estado"], "left")
    gas = split_gas_label(F.col("gas"))
    fact = fact.select(
        F.concat_ws("-", F.col("__row"), F.col("ano").cast("string")).alias("id_emissao"),
        F.col("codigo_ibge").cast("int").alias("codigo_ibge"),
        F.col("ano").cast("int").alias("ano"),
        gas["metodologia"].alias("metodologia"),
        gas["metrica"].alias("metrica"),
        F.lit("tCO2e").alias("unidade"),
        strip_ws(F.col("recorte")).alias("tipo_emissao"),
        "bioma",
        F.bround("valor", 2).try_cast("decimal(16,2)").alias("emissao_t"),
    )
    return fact, resolved


def emission_fact_build(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and write the soy emission fact (fato_emissao_soja); unresolved names go to an audit layer."""
    output_dir = output_dir or work_path(spark, "star")
    fact, resolved = soy_emission_fact(spark, source_dir)
    write_layer(resolved.where(F.col("codigo_ibge").isNull()), output_dir, "audit", "emissao_municipio_sem_codigo")
    path = write_layer(fact, output_dir, "star", "fato_emissao_soja")
    return spark.read.parquet(path)


def emission_intensity(spark: SparkSession, source_dir: str, band: float = 0.05) -> DataFrame:
    """Soy emissions per tonne produced by municipality and year, and the share close to the median factor."""
    from agrolens.plans.crops import curated_crops

    fact, _ = soy_emission_fact(spark, source_dir)
    em = fact.where((F.col("metodologia") == "AR6") & (F.col("metrica") == "GWP") & F.col("codigo_ibge").isNotNull()) \
        .groupBy("codigo_ibge", "ano").agg(F.sum(F.col("emissao_t").cast("double")).alias("emissao_t"))
    prod = curated_crops(spark, source_dir).where(F.col("cultura") == "soja") \
        .select("codigo_ibge", "ano", "quantidade_produzida_t")
    j = em.join(prod, ["codigo_ibge", "ano"], "inner")
    j = j.withColumn("intensidade_t_t", F.when(F.col("quantidade_produzida_t") != 0,
                                               F.col("emissao_t") / F.col("quantidade_produzida_t")))
    j = checkpoint(j)
    med = exact_quantiles(j.withColumn("__all", F.lit(1)), ["__all"], "intensidade_t_t", {"mediana": 0.5}) \
        .select("mediana")
    # A single-row median is attached to every row.
    out = j.join(F.broadcast(med), how="left", on=F.lit(True))
    near = F.abs(F.col("intensidade_t_t") - F.col("mediana")) <= F.lit(band) * F.abs(F.col("mediana"))
    out = out.withColumn("perto_do_fator", F.when(F.col("intensidade_t_t").isNotNull(), near))
    share = out.agg((F.lit(100.0) * F.count_if(F.col("perto_do_fator"))
                     / F.count("intensidade_t_t")).alias("pct_perto"))
    # One-row share, attached like the median.
    out = out.join(F.broadcast(share), how="left", on=F.lit(True))
    return out.select("codigo_ibge", "ano", "emissao_t", "quantidade_produzida_t", "intensidade_t_t",
                      "perto_do_fator", "pct_perto")


def state_emission_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """State emission rates and bounds beside the municipal soy GWP-AR6 emissions of each state."""
    states = read_table(spark, source_dir, "state_emissions")
    soy = soy_ar6_slice(spark, source_dir).where(F.col("municipio").isNotNull())
    long = to_long(soy, ["estado", "municipio"], RECENT_YEARS)
    g = long.groupBy("estado").agg(F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_municipal_t"),
                                   F.count_distinct("municipio").alias("municipios"))
    # state_emissions has one row per state (fixed size).
    j = states.join(g.withColumnRenamed("estado", "uf"), "uf", "left")
    return j.select("uf", "estado", "regiao", "taxa_emissao", "taxa_ic_inferior", "taxa_ic_superior",
                    "emissao_absoluta",
                    F.coalesce(F.col("emissao_municipal_t"), F.lit(0.0)).alias("emissao_municipal_t"),
                    F.coalesce(F.col("municipios"), F.lit(0)).cast("long").alias("municipios"))


GASES_FILE = "emissoes_gases.csv"


def soy_gas_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soy emissions in physical tonnes per gas and year (2019-2024), from the gases file.

    Identical rows count once; rows with the uncaptured marker in 2019-2024
    are dropped, as for the CO2e slices; the gas is the label's formula.
    """
    e = emissions(spark, source_dir).where(is_soy() & (F.col("arquivo") == GASES_FILE))
    e = e.distinct().where(~has_marker(RECENT_YEARS))
    e = e.withColumn("gas_formula", split_gas_label(F.col("gas"))["metrica"]).where(F.col("gas_formula").isNotNull())
    long = to_long(e, ["gas_formula"], RECENT_YEARS)
    return long.groupBy(F.col("gas_formula").alias("gas"), "ano").agg(
        F.coalesce(F.sum("valor"), F.lit(0.0)).alias("emissao_t"),
        F.count("valor").alias("celulas"))


def emission_balance(rows: DataFrame, soil_wide: DataFrame) -> DataFrame:
    """Emissions, removals, net, soy's part and the leading sector per state, municipality and year.

    Cells are added up by name, sector and year before names are matched, so a municipality with very many
    rows is matched once per sector and year.  What has no unique code stands in one row per state and year.
    """
    v = F.col("valor")
    rows = rows.withColumns({"setor": strip_ws("setor_de_emissao"), "__soy": is_soy()})
    cells = to_long(rows, ["municipio", "estado", "setor", "__soy"], ALL_YEARS).where(v.isNotNull())
    zero = F.lit(0.0)
    named = cells.groupBy("municipio", "estado", "setor", "ano").agg(
        F.sum(F.greatest(v, zero)).alias("up"), F.sum(F.least(v, zero)).alias("down"), F.sum(F.when(F.col("__soy"), v).otherwise(zero)).alias("soy"))
    codes = resolve_names(rows.where("municipio IS NOT NULL").select("municipio", "estado").distinct(), soil_wide)
    sectors = named.join(codes.select("municipio", "estado", "codigo_ibge"), ["municipio", "estado"], "left") \
        .groupBy(strip_ws("estado").alias("uf"), "codigo_ibge", "ano", "setor").agg(*[F.sum(c).alias(c) for c in ("up", "down", "soy")])
    first = F.struct((-F.col("up")).alias("n"), F.encode("setor", "UTF-8").alias("s"))
    leading = F.min_by("setor", F.when(F.col("up") > 0, first))
    return sectors.groupBy("uf", "codigo_ibge", "ano").agg(
        F.sum("up").alias("emissoes_t"), F.sum("down").alias("remocoes_t"), (F.sum("up") + F.sum("down")).alias("liquido_t"),
        F.sum("soy").alias("soja_t"), leading.alias("setor_principal"))


def municipal_emission_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Greenhouse-gas balance of every municipality over all sectors and years."""
    rows = emissions(spark, source_dir).where((F.col("arquivo") == AR6_FILE) & (F.col("gas") == GAS_AR6)).distinct()
    return emission_balance(rows, read_table(spark, source_dir, "soil_carbon_wide"))

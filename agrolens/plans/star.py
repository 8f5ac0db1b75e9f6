"""Star schema: municipality dimension, facts, measures, key audit, loading and segmented export.

Six tables: ``dim_municipio`` and the facts ``fato_soja``, ``fato_clima``,
``fato_cobertura``, ``fato_emissao_soja`` and ``fato_emissao_estado``.  Facts
join at municipality x year grain; the emission fact is first reduced to one
methodology and metric and aggregated to that grain before joining anything.
Decimal columns round half-even to their scale; a value too large for its
type becomes NULL.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.functions.text import SCOPE_UFS, parse_date, region_from_uf, strip_ws
from agrolens.operators.geo import bounding_box, has_area, idw
from agrolens.operators.running import ranked
from agrolens.operators.stats import exact_quantiles
from agrolens.plans import crops, emissions, soil, weather
from agrolens.session import checkpoint, work_path
from agrolens.sources.csv_dialect import table_of_layouts
from agrolens.sources.csv_files import file_layouts
from agrolens.sources.sinks import write_layer
from agrolens.sources.tables import read_table

log = logging.getLogger(__name__)

COVER_CLASSES = {
    "agricultura": ["soja", "cana", "outras lavouras"],
    "soja": ["soja"],
    "cobertura_natural": ["floresta", "savana", "campo natural"],
    "pastagem": ["pastagem"],
}


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Round half-even to ``scale`` and cast; NULL when the value does not fit."""
    return F.bround(c.cast("double"), scale).try_cast(f"decimal({precision},{scale})")


# ---------------------------------------------------------------- boundaries


def boundaries_in_scope(spark: SparkSession, source_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """Municipal polygons of the chosen states with their bounding boxes."""
    b = read_table(spark, source_dir, "municipal_boundaries")
    b = b.where(strip_ws(F.col("SIGLA_UF")).isin(*ufs)).distinct()
    return b.select(strip_ws(F.col("CD_MUN")).try_cast("int").alias("codigo_ibge"),
                    strip_ws(F.col("NM_MUN")).alias("municipio"), strip_ws(F.col("SIGLA_UF")).alias("uf"),
                    strip_ws(F.col("NM_REGIA")).alias("regiao"), F.col("AREA_KM2").alias("area_km2"),
                    *bounding_box("geometry"), "geometry")


def boundary_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per state: rows, distinct and repeated codes, null and empty geometries."""
    b = read_table(spark, source_dir, "municipal_boundaries").select(
        strip_ws(F.col("SIGLA_UF")).alias("uf"), strip_ws(F.col("CD_MUN")).alias("codigo"),
        F.col("geometry").isNull().alias("__null"),
        (F.col("geometry").isNotNull() & ~has_area("geometry")).alias("__empty"))
    per_code = b.groupBy("uf", "codigo").agg(F.count(F.lit(1)).alias("__n"),
                                             F.count_if("__null").alias("__nulls"),
                                             F.count_if("__empty").alias("__empties"))
    return per_code.groupBy("uf").agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("linhas"),
        F.count("codigo").alias("codigos"),
        F.count_if(F.col("__n") > 1).alias("codigos_repetidos"),
        F.sum("__nulls").cast("long").alias("geometria_nula"),
        F.sum("__empties").cast("long").alias("geometria_vazia"),
    )


# ---------------------------------------------------------------- dimension and facts


def municipality_dim(spark: SparkSession, source_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """One row per code found in crops, soil or land cover of the states in scope."""
    wide = read_table(spark, source_dir, soil.SOIL_TABLE)
    s = wide.select(strip_ws(F.col("CD_MUN")).alias("c"), strip_ws(F.col("NM_MUN")).alias("n"),
                    strip_ws(F.col("SIGLA_UF")).alias("u"), F.col("AREA_KM2").alias("a")) \
        .where(F.col("c").rlike(r"^[0-9]{7}$"))
    s = s.groupBy("c").agg(F.min_by(F.struct("n", "u", "a"), F.struct("n", "u", "a")).alias("r")) \
        .select(F.col("c").cast("int").alias("codigo_ibge"), F.col("r.n").alias("s_nome"),
                F.col("r.u").alias("s_uf"), F.col("r.a").alias("s_area"))
    c = crops.curated_crops(spark, source_dir).groupBy("codigo_ibge").agg(
        F.first("municipio").alias("c_nome"), F.first("uf").alias("c_uf"))
    lc = read_table(spark, source_dir, "land_cover").distinct()
    first_year = lc.groupBy("codigo_ibge", "ano").agg(F.sum("area_ha").alias("__ha"), F.min("uf").alias("__uf"))
    lcd = first_year.groupBy("codigo_ibge").agg(
        F.min_by("__ha", "ano").alias("l_ha"), F.min_by("__uf", "ano").alias("l_uf")) \
        .select(F.col("codigo_ibge").cast("int").alias("codigo_ibge"), "l_ha", strip_ws(F.col("l_uf")).alias("l_uf"))
    j = s.join(c, "codigo_ibge", "full_outer").join(lcd, "codigo_ibge", "full_outer")
    uf = F.coalesce(F.col("s_uf"), F.col("c_uf"), F.col("l_uf"))
    area = F.coalesce(F.col("s_area"), F.col("l_ha") / 100.0)
    cent = read_table(spark, source_dir, "municipal_centroids") \
        .select(F.col("codigo_ibge").cast("int").alias("codigo_ibge"), "latitude", "longitude")
    j = j.select("codigo_ibge", F.coalesce(F.col("s_nome"), F.col("c_nome")).alias("municipio"),
                 uf.alias("uf"), area.alias("__area")).where(F.col("uf").isin(*ufs))
    j = j.join(cent, "codigo_ibge", "left")
    return j.select("codigo_ibge", "municipio", "uf", region_from_uf(F.col("uf")).alias("regiao"),
                    to_decimal(F.col("__area"), 10, 3).alias("area_km2"),
                    to_decimal(F.col("latitude"), 9, 6).alias("latitude"),
                    to_decimal(F.col("longitude"), 9, 6).alias("longitude"))


def municipality_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The municipality dimension (dim_municipio)."""
    return municipality_dim(spark, source_dir)


def soy_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    c = crops.curated_crops(spark, source_dir).where(F.col("cultura") == "soja")
    s = soil.curated_soil(spark, source_dir).select("codigo_ibge", "ano", "carbono_solo_t_ha")
    j = c.join(s, ["codigo_ibge", "ano"], "left")
    return j.select(
        "codigo_ibge", F.col("ano").cast("smallint").alias("ano"),
        to_decimal(F.col("area_plantada_ha"), 12, 2).alias("area_plantada_ha"),
        to_decimal(F.col("area_colhida_ha"), 12, 2).alias("area_colhida_ha"),
        to_decimal(F.col("area_nao_colhida_ha"), 12, 2).alias("area_nao_colhida_ha"),
        to_decimal(F.col("aproveitamento_area_pct"), 6, 2).alias("aproveitamento_area_pct"),
        to_decimal(F.col("quantidade_produzida_t"), 14, 2).alias("quantidade_produzida_t"),
        to_decimal(F.col("rendimento_medio_kg_ha"), 10, 2).alias("rendimento_medio_kg_ha"),
        to_decimal(F.col("valor_producao_mil_reais"), 14, 2).alias("valor_producao_mil_reais"),
        to_decimal(F.col("carbono_solo_t_ha"), 8, 2).alias("carbono_solo_t_ha"),
        F.col("quantidade_produzida_t").isNotNull().alias("tem_dado_producao"),
    )


def soy_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soy fact per municipality and year, with soil carbon and a production-present flag."""
    return soy_fact_table(spark, source_dir)


def land_cover_table(spark: SparkSession, source_dir: str) -> DataFrame:
    lc = read_table(spark, source_dir, "land_cover").distinct() \
        .withColumn("classe", F.lower(strip_ws(F.col("classe"))))
    aggs = []
    for name, classes in COVER_CLASSES.items():
        aggs.append(F.coalesce(F.sum(F.when(F.col("classe").isin(*classes), F.col("area_ha"))), F.lit(0.0))
                    .alias(f"area_{name}_ha"))
    aggs.append(F.array_sort(F.collect_set(strip_ws(F.col("bioma")))).alias("__biomas"))
    g = lc.groupBy("codigo_ibge", "ano").agg(*aggs)
    wide = read_table(spark, source_dir, soil.SOIL_TABLE)
    area = wide.select(strip_ws(F.col("CD_MUN")).alias("c"), "AREA_KM2").where(F.col("c").rlike(r"^[0-9]{7}$")) \
        .groupBy("c").agg(F.min("AREA_KM2").alias("__km2")) \
        .select(F.col("c").cast("long").alias("codigo_ibge"), "__km2")
    j = g.join(area, "codigo_ibge", "left")
    ha = F.col("__km2") * 100.0

    def pct(c: str) -> Column:
        return F.when(ha.isNotNull() & (ha != 0), F.lit(100.0) * F.col(c) / ha)

    return j.select(
        "codigo_ibge", F.col("ano").cast("int").alias("ano"),
        "area_agricultura_ha", "area_soja_ha", "area_cobertura_natural_ha", "area_pastagem_ha",
        pct("area_agricultura_ha").alias("pct_agricultura"), pct("area_soja_ha").alias("pct_soja"),
        pct("area_cobertura_natural_ha").alias("pct_cobertura_natural"), pct("area_pastagem_ha").alias("pct_pastagem"),
        F.array_join("__biomas", ", ").alias("biomas_presentes"),
        F.size("__biomas").cast("int").alias("quantidade_biomas"),
    )


def land_cover_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land-cover fact per municipality and year: class areas, their percent of the municipal area, biomes."""
    return land_cover_table(spark, source_dir)


def cover_changes(cover: DataFrame) -> DataFrame:
    """Change of soy, natural cover and pasture from one year to the next per municipality and biome.

    A cover without rows in a year has no area; one with an unknown area makes the change unknown, never a loss.
    """
    rows = cover.distinct().withColumns({"classe": F.lower(strip_ws("classe")), "bioma": strip_ws("bioma")})
    kinds = {"soja": COVER_CLASSES["soja"], "natural": COVER_CLASSES["cobertura_natural"], "pastagem": COVER_CLASSES["pastagem"]}
    area = {name: F.when(F.col("classe").isin(*classes), F.coalesce("area_ha", F.lit(float("nan")))) for name, classes in kinds.items()}
    # An unknown area is NaN on the way, which every sum with it becomes.
    years = rows.groupBy("codigo_ibge", "bioma", "ano").agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in area.items()])
    before = Window.partitionBy("codigo_ibge", "bioma").orderBy("ano").rangeBetween(-1, -1)
    changes = {f"variacao_{name}_ha": F.nanvl(F.col(name) - F.first(name).over(before), F.lit(None).cast("double")) for name in kinds}
    found = years.withColumns({**changes, "__earlier": F.count("*").over(before)}).where("__earlier > 0")
    soy, nature = F.col("variacao_soja_ha"), F.col("variacao_natural_ha")
    over = F.when(soy.isNotNull() & nature.isNotNull(), F.greatest(F.least(soy, -nature), F.lit(0.0)))
    return found.select("codigo_ibge", "bioma", F.col("ano").cast("int").alias("ano"), *changes, over.alias("soja_sobre_natural_ha"))


def soy_expansion_over_nature(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much soy grew from year to year, and how much of that can have replaced natural cover."""
    return cover_changes(read_table(spark, source_dir, "land_cover"))


def environment_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural cover, land-use mix and a soil-carbon tercile class per municipality and year."""
    lc = land_cover_table(spark, source_dir)
    s = soil.curated_soil(spark, source_dir).select(F.col("codigo_ibge").cast("long").alias("codigo_ibge"), "ano",
                                                    "carbono_solo_t_ha")
    # Municipality-year grain, used for the terciles and for the classes: materialise once.
    j = checkpoint(lc.join(s, ["codigo_ibge", "ano"], "left"))
    q = exact_quantiles(j, ["ano"], "carbono_solo_t_ha", {"q1": 1.0 / 3.0, "q2": 2.0 / 3.0}).drop("n")
    # One row per year: a small side.
    j = j.join(F.broadcast(q), "ano", "left")
    c = F.col("carbono_solo_t_ha")
    classe = F.when(c.isNull(), F.lit(None)).when(c < F.col("q1"), F.lit("baixo")) \
        .when(c > F.col("q2"), F.lit("alto")).otherwise(F.lit("medio"))
    return j.select("codigo_ibge", "ano", "pct_cobertura_natural", "pct_agricultura", "pct_pastagem",
                    "carbono_solo_t_ha", classe.alias("classe_carbono"))


def state_emission_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    s = read_table(spark, source_dir, "state_emissions")
    return s.select(
        "uf", "estado", "regiao", "cultura",
        to_decimal(F.col("taxa_emissao"), 8, 2).alias("taxa_emissao"),
        to_decimal(F.col("taxa_ic_inferior"), 8, 2).alias("taxa_ic_inferior"),
        to_decimal(F.col("taxa_ic_superior"), 8, 2).alias("taxa_ic_superior"),
        to_decimal(F.col("emissao_absoluta"), 16, 2).alias("emissao_absoluta"),
        to_decimal(F.col("emissao_ic_inferior"), 16, 2).alias("emissao_ic_inferior"),
        to_decimal(F.col("emissao_ic_superior"), 16, 2).alias("emissao_ic_superior"),
        to_decimal(F.col("area_conversao"), 14, 2).alias("area_conversao"),
    )


# ---------------------------------------------------------------- climate fact


CLIMATE_VARS = {
    "precipitacao_anual_mm": ("precipitacao", 8, 2),
    "temperatura_media_anual_c": ("temperatura", 5, 2),
    "umidade_media_anual_pct": ("umidade", 5, 2),
}


def climate_long(spark: SparkSession, source_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """Per municipality, year and variable: observed mean of located stations, else IDW estimate.

    Returns codigo_ibge, ano, variavel, valor, origem ('observado' or
    'interpolado'), estacoes_observadas, estacoes_idw.
    """
    clean = weather.clean_daily(spark, source_dir)
    positions = weather.yearly_positions(clean)
    values = weather.station_year_values(spark, source_dir, clean, positions)
    located = weather.located_station_years(spark, source_dir, clean, positions) \
        .select("codigo_wmo", "ano", "codigo_ibge")
    obs = values.join(located.where(F.col("codigo_ibge").isNotNull()), ["codigo_wmo", "ano"]) \
        .groupBy("codigo_ibge", "ano", "variavel").agg(F.avg("valor").alias("obs"),
                                                        F.count(F.lit(1)).alias("n_obs"))
    # The dimension is bounded by the number of municipalities and is used twice below:
    # materialise it once in the shared checkpoint folder.
    dim = checkpoint(municipality_dim(spark, source_dir, ufs))
    targets = dim.select("codigo_ibge", F.col("latitude").cast("double").alias("latitude"),
                         F.col("longitude").cast("double").alias("longitude"))
    est = idw(targets, values, ["ano", "variavel"]).withColumnRenamed("valor", "est") \
        .withColumnRenamed("estacoes", "n_idw")
    obs = obs.join(dim.select("codigo_ibge"), "codigo_ibge", "left_semi")
    j = obs.join(est, ["codigo_ibge", "ano", "variavel"], "full_outer")
    observed = F.col("obs").isNotNull()
    return j.select(
        "codigo_ibge", "ano", "variavel",
        F.when(observed, F.col("obs")).otherwise(F.col("est")).alias("valor"),
        F.when(observed, F.lit("observado")).when(F.col("est").isNotNull(), F.lit("interpolado")).alias("origem"),
        F.when(observed, F.col("n_obs")).alias("estacoes_observadas"),
        F.when(~observed, F.col("n_idw")).alias("estacoes_idw"),
    ).where(F.col("valor").isNotNull())


def climate_fact_table(spark: SparkSession, source_dir: str) -> DataFrame:
    long = climate_long(spark, source_dir)
    aggs = []
    for var, (short, p, s) in CLIMATE_VARS.items():
        sel = F.col("variavel") == var
        aggs += [F.max(F.when(sel, F.col("valor"))).alias(var),
                 F.max(F.when(sel, F.col("origem"))).alias(f"origem_{short}"),
                 F.max(F.when(sel, F.col("estacoes_observadas"))).alias(f"obs_{short}"),
                 F.max(F.when(sel, F.col("estacoes_idw"))).alias(f"idw_{short}")]
    aggs.append(F.count_if(F.col("origem") == "observado").alias("__score"))
    aggs.append(F.count(F.lit(1)).alias("__vars"))
    g = long.groupBy("codigo_ibge", "ano").agg(*aggs)
    score = F.col("__score")
    label = F.when(score == 3, F.lit("alta")).when(score == 2, F.lit("media")).when(score == 1, F.lit("baixa")) \
        .otherwise(F.lit("estimada"))
    kind = F.when(score == F.col("__vars"), F.lit("observada")).when(score == 0, F.lit("interpolada")) \
        .otherwise(F.lit("mista"))
    return g.select(
        F.col("codigo_ibge").cast("int").alias("codigo_ibge"), F.col("ano").cast("smallint").alias("ano"),
        to_decimal(F.col("precipitacao_anual_mm"), 8, 2).alias("precipitacao_anual_mm"),
        "origem_precipitacao",
        F.col("obs_precipitacao").cast("smallint").alias("numero_estacoes_observadas_precipitacao"),
        F.col("idw_precipitacao").cast("smallint").alias("numero_estacoes_idw_precipitacao"),
        to_decimal(F.col("temperatura_media_anual_c"), 5, 2).alias("temperatura_media_anual_c"),
        "origem_temperatura",
        to_decimal(F.col("umidade_media_anual_pct"), 5, 2).alias("umidade_media_anual_pct"),
        "origem_umidade",
        score.cast("tinyint").alias("score_qualidade_climatica"),
        label.alias("qualidade_climatica_geral"),
        kind.alias("tipo_representacao_climatica"),
    )


def municipal_climate_fact_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipal climate fact: observed where stations lie in the municipality, else IDW, with quality."""
    return climate_fact_table(spark, source_dir)


def climate_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Climate quality per municipality and year: score (variables observed), label and representation."""
    f = climate_fact_table(spark, source_dir)
    return f.select("codigo_ibge", "ano", "origem_precipitacao", "origem_temperatura", "origem_umidade",
                    "score_qualidade_climatica", "qualidade_climatica_geral", "tipo_representacao_climatica")


# ---------------------------------------------------------------- opportunity index


PILLARS = {
    "produtividade": False,
    "clima": False,
    "emissao": True,
    "carbono_solo": False,
    "cobertura_natural": False,
}


# Where soy grows well, from and to, and how far outside the suitability reaches 0.
SUITABLE_RAIN_MM = (1000.0, 2000.0, 500.0)
SUITABLE_TEMPERATURE_C = (20.0, 30.0, 5.0)


def suitability(value: Column, limits: tuple[float, float, float]) -> Column:
    """100 inside the range, falling in a straight line to 0 one margin outside it; null stays null."""
    low, high, margin = limits
    value = value.cast("double")
    outside = F.greatest(low - value, value - high, F.lit(0.0))
    return F.when(value.isNotNull(), F.greatest(F.lit(0.0), 100.0 * (1.0 - outside / margin)))


def with_favourability(climate: DataFrame) -> DataFrame:
    """Suitability of each row's yearly rain and temperature, and the mean of those that are known."""
    rain, warmth = F.col("nota_chuva"), F.col("nota_temperatura")
    return climate.select(
        "codigo_ibge", F.col("ano").cast("int").alias("ano"),
        suitability(F.col("precipitacao_anual_mm"), SUITABLE_RAIN_MM).alias("nota_chuva"),
        suitability(F.col("temperatura_media_anual_c"), SUITABLE_TEMPERATURE_C).alias("nota_temperatura"),
    ).withColumn("favorabilidade", F.coalesce((rain + warmth) / 2, rain, warmth))


def climate_favourability(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each municipality's yearly rain and temperature suit soy, on a scale to 100."""
    return with_favourability(climate_fact_table(spark, source_dir))


def opportunity_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank municipality-years by a blend of yield, climate, inverted emission, soil carbon and natural cover.

    The climate pillar says how well the year's rain and temperature suit soy.
    Each pillar is min-max scaled within the year (0.5 when constant); the
    emission pillar is inverted; the index is the mean of the pillars
    present, scaled to 0-100, and cut at the year's terciles into
    'alta', 'media' and 'baixa' opportunity.
    """
    base = soy_fact_table(spark, source_dir).select(
        F.col("codigo_ibge").cast("int").alias("codigo_ibge"), F.col("ano").cast("int").alias("ano"),
        F.col("rendimento_medio_kg_ha").cast("double").alias("produtividade"),
        F.col("carbono_solo_t_ha").cast("double").alias("carbono_solo"))
    fact, _ = emissions.soy_emission_fact(spark, source_dir)
    em = fact.where((F.col("metodologia") == "AR6") & (F.col("metrica") == "GWP") & F.col("codigo_ibge").isNotNull()) \
        .groupBy("codigo_ibge", "ano").agg(F.sum(F.col("emissao_t").cast("double")).alias("emissao"))
    clim = climate_favourability(spark, source_dir).select("codigo_ibge", "ano", F.col("favorabilidade").alias("clima"))
    cover = land_cover_table(spark, source_dir).select(
        F.col("codigo_ibge").cast("int").alias("codigo_ibge"), "ano",
        F.col("pct_cobertura_natural").alias("cobertura_natural"))
    j = base.join(em, ["codigo_ibge", "ano"], "left").join(clim, ["codigo_ibge", "ano"], "left") \
        .join(cover, ["codigo_ibge", "ano"], "left")
    # Municipality-year grain, read three times below (bounds, scores, terciles): materialise once.
    j = checkpoint(j)
    bounds = j.groupBy("ano").agg(*[x for p in PILLARS for x in (F.min(p).alias(f"{p}__min"),
                                                                  F.max(p).alias(f"{p}__max"))])
    # One row per year: a small side.
    j = j.join(F.broadcast(bounds), "ano")
    scores = []
    for p, invert in PILLARS.items():
        lo, hi = F.col(f"{p}__min"), F.col(f"{p}__max")
        scaled = F.when(F.col(p).isNull(), F.lit(None)).when(hi == lo, F.lit(0.5)) \
            .otherwise((F.col(p) - lo) / (hi - lo))
        if invert:
            scaled = F.lit(1.0) - scaled
        scores.append(scaled.alias(f"n_{p}"))
    j = j.select("codigo_ibge", "ano", *PILLARS, *scores)
    present = sum(F.col(f"n_{p}").isNotNull().cast("int") for p in PILLARS)
    total = sum(F.coalesce(F.col(f"n_{p}"), F.lit(0.0)) for p in PILLARS)
    j = j.withColumn("indice", F.when(present > 0, F.lit(100.0) * total / present))
    q = exact_quantiles(j, ["ano"], "indice", {"t1": 1.0 / 3.0, "t2": 2.0 / 3.0}).drop("n")
    j = j.join(F.broadcast(q), "ano", "left")
    idx = F.col("indice")
    classe = F.when(idx.isNull(), F.lit(None)).when(idx > F.col("t2"), F.lit("alta")) \
        .when(idx < F.col("t1"), F.lit("baixa")).otherwise(F.lit("media"))
    j = j.select("codigo_ibge", "ano", *[f"n_{p}" for p in PILLARS], "indice", classe.alias("oportunidade"))
    return ranked(j, ["ano"], "indice")


# ---------------------------------------------------------------- key audit and loading


def star_tables(spark: SparkSession, source_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """What builds each of the six star tables, dimension first."""
    return {
        "dim_municipio": lambda: municipality_dim(spark, source_dir),
        "fato_soja": lambda: soy_fact_table(spark, source_dir),
        "fato_clima": lambda: climate_fact_table(spark, source_dir),
        "fato_cobertura": lambda: land_cover_table(spark, source_dir),
        "fato_emissao_soja": lambda: emissions.soy_emission_fact(spark, source_dir)[0],
        "fato_emissao_estado": lambda: state_emission_fact(spark, source_dir),
    }


KEYS = {
    "dim_municipio": ["codigo_ibge"],
    "fato_soja": ["codigo_ibge", "ano"],
    "fato_cobertura": ["codigo_ibge", "ano"],
    "fato_emissao_soja": ["id_emissao"],
}


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, null key parts, surplus rows per key and orphan municipality codes."""
    dim_codes = tables["dim_municipio"].select(F.col("codigo_ibge").cast("long").alias("__code")).distinct()
    out = None
    for name, keys in KEYS.items():
        df = tables[name]
        null_key = F.lit(False)
        for k in keys:
            null_key = null_key | F.col(k).isNull()
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"), F.count_if(null_key).alias("__null"))
        stats = per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("linhas"),
                            F.coalesce(F.sum("__null"), F.lit(0)).cast("long").alias("chave_nula"),
                            F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("long").alias("chave_repetida"))
        if name == "dim_municipio":
            orphans = stats.withColumn("orfaos", F.lit(0).cast("long"))
        else:
            codes = df.where(F.col("codigo_ibge").isNotNull()).select(F.col("codigo_ibge").cast("long").alias("__code"))
            n_orph = codes.join(dim_codes, "__code", "left_anti").agg(F.count(F.lit(1)).alias("orfaos"))
            # Both sides are single-row aggregates.
            orphans = stats.join(n_orph, how="inner", on=F.lit(True))
        row = orphans.select(F.lit(name).alias("tabela"), "linhas", "chave_nula", "chave_repetida", "orfaos")
        out = row if out is None else out.unionByName(row)
    return out


def star_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Duplicate or null primary keys and orphan foreign keys per star table."""
    fact, _ = emissions.soy_emission_fact(spark, source_dir)
    # The dimension is read once per fact for the orphan check: materialise it once.
    dim = checkpoint(municipality_dim(spark, source_dir))
    return key_audit({
        "dim_municipio": dim,
        "fato_soja": soy_fact_table(spark, source_dir),
        "fato_cobertura": land_cover_table(spark, source_dir),
        "fato_emissao_soja": fact,
    })


def load_star(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], target: str) -> DataFrame:
    """Build and write each table (dimension first); a missing input or a failure does not stop the rest.

    Every load writes to a folder of its own, ``<target>/<table>/carga=<id>``, so earlier tables stay as
    they are.  Each table is computed once and counted from the written files.  Returns one status row per table:
    tabela, status ('carregada', 'vazia' or 'erro'), linhas, caminho, erro.
    """
    statuses = []
    load = uuid.uuid4().hex
    for name, build in tables.items():
        path = f"{target.rstrip('/')}/{name}/carga={load}"
        try:
            build().write.parquet(path)
            n = spark.read.parquet(path).count()
            statuses.append((name, "carregada" if n else "vazia", n, path, None))
        except Exception as exc:  # a failing table is reported and the load goes on
            log.exception("loading %s failed", name)
            statuses.append((name, "erro", 0, None, f"{type(exc).__name__}: {exc}"))
    schema = "tabela string, status string, linhas bigint, caminho string, erro string"
    return spark.createDataFrame(statuses, schema)


def star_schema_load(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build and load the six star tables, returning one status row per table."""
    target = output_dir or work_path(spark, "star")
    return load_star(spark, star_tables(spark, source_dir), target)


def read_star_deliveries(files: DataFrame, output_dir: str) -> DataFrame:
    """Delivered CSV files of the star tables, ``<table>.csv`` in any folder, joined into one table each.

    Every file is read in its own dialect and by its own header.  The tables are written as text to
    ``raw/<table>`` with the file that each row is from.  Returns per file: caminho, tabela, separador,
    codificacao, colunas and linhas; a file without a header has null columns and 0 lines.
    """
    layouts = file_layouts(files).withColumn("tabela", F.regexp_extract("caminho", r"([^/]+)\.csv$", 1))
    for row in layouts.select("tabela").distinct().orderBy("tabela").collect():
        write_layer(table_of_layouts(layouts.where(F.col("tabela") == row["tabela"])), output_dir, "raw", row["tabela"])
    return layouts.select("caminho", "tabela", "separador", "codificacao", "colunas",
                          F.greatest(F.size("registros") - 1, F.lit(0)).cast("long").alias("linhas"))


def star_csv_dialect_read(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read star-table CSV files of unknown dialect and report each file's dialect, columns and rows."""
    return read_star_deliveries(read_table(spark, source_dir, "star_files"), output_dir or work_path(spark, "star_files"))


def time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per year from the first to the last fact year, gaps filled, with its decade."""
    years = (crops.curated_crops(spark, source_dir).select("ano")
             .unionByName(soil.curated_soil(spark, source_dir).select("ano"))
             .unionByName(read_table(spark, source_dir, "land_cover").select(F.col("ano").cast("int")))
             .unionByName(weather.daily(spark, source_dir).select(F.year(parse_date("data")).alias("ano"))))
    span = years.agg(F.min("ano").alias("a"), F.max("ano").alias("b"))
    out = span.select(F.explode(F.sequence("a", "b")).alias("ano"))
    return out.select(F.col("ano").cast("int").alias("ano"), (F.col("ano") - F.col("ano") % 10).cast("int")
                      .alias("decada"))


def segmented_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write processed crop, soil and climate data in folders by state and year; report rows per folder."""
    root = output_dir or work_path(spark, "segmented")
    layers = {
        "culturas": crops.curated_crops(spark, source_dir, *crops.PROCESSED_YEARS),
        "solo": soil.curated_soil(spark, source_dir),
        "clima": weather.station_year_climate_job(spark, source_dir, output_dir=f"{root}/_work")
        .select("uf", "ano", "codigo_wmo", "codigo_ibge", "precipitacao_anual_mm", "temperatura_media_anual_c",
                "umidade_media_anual_pct"),
    }
    out = None
    for name, df in layers.items():
        path = write_layer(df, root, "segmented", name, partition_by=["uf", "ano"])
        counts = spark.read.parquet(path).groupBy("uf", "ano").agg(F.count(F.lit(1)).alias("linhas"))
        counts = counts.select(F.lit(name).alias("camada"), "uf", F.col("ano").cast("int").alias("ano"), "linhas",
                               F.concat(F.lit(f"{path}/uf="), F.coalesce(F.col("uf"), F.lit("__HIVE_DEFAULT_PARTITION__")),
                                        F.lit("/ano="), F.col("ano").cast("string")).alias("pasta"))
        out = counts if out is None else out.unionByName(counts)
    return out

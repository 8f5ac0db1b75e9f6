"""Soil organic carbon: wide yearly file -> curated municipality x year table and its analyses.

Curation trims every text field, keeps 7-digit codes, counts identical rows
once and, when a code still has several rows, keeps the one with the most
non-null years (then the smallest name).  Years become rows with missing
values kept: a missing stock is never zero.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.functions.text import classify_change, region_from_code, strip_ws
from agrolens.operators.quality import count_rules, null_profile
from agrolens.operators.ranking import top_k
from agrolens.operators.stats import describe_long
from agrolens.session import work_path
from agrolens.sources.sinks import verify_roundtrip, write_layer
from agrolens.sources.tables import read_table

log = logging.getLogger(__name__)

SOIL_TABLE = "soil_carbon_wide"
YEARS = list(range(2019, 2025))
YEAR_COLUMNS = [f"carbon_{y}" for y in YEARS]
KNOWN_REGIONS = ("Norte", "Nordeste", "Sudeste", "Sul", "Centro-Oeste")
STATUS_AVAILABLE = "disponivel"
STATUS_MISSING = "dados_nao_captados"


def soil_municipalities(wide: DataFrame) -> DataFrame:
    """One trimmed row per 7-digit code: the row with most non-null years, then the smallest name."""
    text = ["CD_MUN", "NM_MUN", "SIGLA_UF", "SIGLA_RG"]
    trimmed = wide.select(*[strip_ws(F.col(c)).alias(c) for c in text], "AREA_KM2", *YEAR_COLUMNS)
    trimmed = trimmed.where(F.col("CD_MUN").rlike(r"^[0-9]{7}$")).distinct()
    filled = sum(F.col(c).isNotNull().cast("int") for c in YEAR_COLUMNS)
    row = F.struct(*[F.col(c) for c in [*text, "AREA_KM2", *YEAR_COLUMNS]])
    # Remaining fields break any tie so the choice never depends on partitioning.
    rank = F.struct((-filled).alias("k0"), F.col("NM_MUN").alias("k1"), F.col("SIGLA_UF").alias("k2"),
                    F.col("SIGLA_RG").alias("k3"), F.col("AREA_KM2").alias("k4"),
                    *[F.col(c).alias(f"y{i}") for i, c in enumerate(YEAR_COLUMNS)])
    chosen = trimmed.groupBy("CD_MUN").agg(F.min_by(row, rank).alias("r")).select("r.*")
    return chosen.select(
        F.col("CD_MUN").cast("int").alias("codigo_ibge"),
        F.col("NM_MUN").alias("municipio"),
        F.col("SIGLA_UF").alias("uf"),
        region_from_code(F.col("SIGLA_RG")).alias("regiao"),
        F.col("AREA_KM2").alias("area_km2"),
        *[F.col(c).alias(f"c{y}") for c, y in zip(YEAR_COLUMNS, YEARS)],
    )


def curate_soil(wide: DataFrame) -> DataFrame:
    """Curated long table: one row per code and year, status flag for missing stocks."""
    muni = soil_municipalities(wide)
    long = muni.unpivot(["codigo_ibge", "municipio", "uf", "regiao", "area_km2"],
                        [f"c{y}" for y in YEARS], "__ano", "carbono_solo_t_ha")
    return long.select(
        "codigo_ibge", "municipio", "uf", "regiao",
        F.substring("__ano", 2, 4).cast("int").alias("ano"),
        "area_km2", "carbono_solo_t_ha",
        F.when(F.col("carbono_solo_t_ha").isNotNull(), F.lit(STATUS_AVAILABLE))
        .otherwise(F.lit(STATUS_MISSING)).alias("status_dado"),
    )


def curated_soil(spark: SparkSession, source_dir: str) -> DataFrame:
    return curate_soil(read_table(spark, source_dir, SOIL_TABLE))


def soil_change(muni: DataFrame, start: int = 2019, end: int = 2024) -> DataFrame:
    """End-point change per code: t/ha, percent (start > 0 only) and change class."""
    a, b = F.col(f"c{start}"), F.col(f"c{end}")
    var = b - a
    pct = F.when(a > 0, F.lit(100.0) * var / a)
    out = muni.select("codigo_ibge", "uf", "regiao", a.alias(f"c{start}"), b.alias(f"c{end}"),
                      var.alias("variacao_t_ha"), pct.alias("variacao_pct"))
    return out.withColumn("classe", classify_change(F.col("variacao_pct")))


def soil_rules(curated: DataFrame) -> DataFrame:
    w_key = Window.partitionBy("codigo_ibge", "ano").orderBy(F.lit(1))
    staged = curated.withColumn("__dup", F.row_number().over(w_key) > 1)
    rows = count_rules(staged, {
        "codigo_nao_nulo": F.col("codigo_ibge").isNull(),
        "chave_unica": F.col("__dup"),
        "anos_2019_2024": ~F.col("ano").between(YEARS[0], YEARS[-1]),
        "carbono_nao_negativo": F.col("carbono_solo_t_ha") < 0,
        "regiao_conhecida": ~F.coalesce(F.col("regiao").isin(*KNOWN_REGIONS), F.lit(False)),
        "status_valido": ~F.coalesce(F.col("status_dado").isin(STATUS_AVAILABLE, STATUS_MISSING), F.lit(False)),
    })
    per_code = curated.groupBy("codigo_ibge").count()
    six = per_code.agg(F.count_if(F.col("count") != len(YEARS)).alias("violacoes")) \
        .select(F.lit("seis_anos").alias("regra"), "violacoes", (F.col("violacoes") == 0).alias("ok"))
    return rows.unionByName(six)


# ---------------------------------------------------------------- queries


def soil_carbon_curate(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                       strict: bool = False) -> DataFrame:
    """Curate the soil file: check, write processed and curated layers, return the curated layer."""
    output_dir = output_dir or work_path(spark, "soil")
    wide = read_table(spark, source_dir, SOIL_TABLE)
    input_files = len(wide.inputFiles())
    if input_files != 1:
        log.warning("soil input has %d files, expected one", input_files)
    processed_path = write_layer(curate_soil(wide), output_dir, "processed", "soil")
    curated = spark.read.parquet(processed_path).where(F.col("ano").between(YEARS[0], YEARS[-1]))
    rules = soil_rules(curated)
    facts = curated.agg(F.count_distinct("uf").alias("ufs"), F.count_distinct("regiao").alias("regioes")).first()
    failed = [r["regra"] for r in rules.collect() if not r["ok"]]
    if failed:
        log.warning("soil curation rules violated: %s (states %s, regions %s)", failed, facts["ufs"],
                    facts["regioes"])
        if strict:
            raise ValueError(f"soil curation rules violated: {failed}")
    curated_path = write_layer(curated, output_dir, "curated", "soil")
    back = spark.read.parquet(curated_path)
    verify_roundtrip(curated, back, year_col="ano", set_col="status_dado")
    return back


def soil_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and percent per column of the wide soil file, and rows with no carbon year."""
    wide = read_table(spark, source_dir, SOIL_TABLE)
    no_carbon = F.coalesce(*[F.col(c) for c in YEAR_COLUMNS]).isNull()
    # Row totals repeat on every column row; Spark evaluates each distinct aggregate once.
    prof = null_profile(wide, extra={"__n": lambda c: F.count(F.lit(1)),
                                     "linhas_sem_carbono": lambda c: F.count_if(no_carbon)})
    return prof.select("coluna", "nulos",
                       F.when(F.col("__n") > 0, F.lit(100.0) * F.col("nulos") / F.col("__n")).alias("pct_nulos"),
                       "linhas_sem_carbono")


def soil_carbon_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unweighted mean carbon stock per region and year, plus a 'Total' row per year."""
    c = curated_soil(spark, source_dir)
    g = c.rollup("ano", "regiao").agg(
        F.avg("carbono_solo_t_ha").alias("carbono_medio_t_ha"),
        F.count("carbono_solo_t_ha").alias("municipios"),
        F.grouping_id().alias("__gid"),
    )
    g = g.where(F.col("__gid") < 3)
    return g.select(F.when(F.col("__gid") == 1, F.lit("Total")).otherwise(F.col("regiao")).alias("regiao"),
                    "ano", "carbono_medio_t_ha", "municipios")


def soil_carbon_means_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean carbon stock per state over 2019-2024, ranked high to low."""
    c = curated_soil(spark, source_dir)
    g = c.groupBy("uf").agg(F.avg("carbono_solo_t_ha").alias("carbono_medio_t_ha"))
    rank = F.row_number().over(Window.orderBy(F.col("carbono_medio_t_ha").desc_nulls_last(), F.col("uf").asc()))
    # One row per state: a single-partition window over it is cheap.
    return g.withColumn("posicao", rank.cast("int"))


def soil_carbon_year_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carbon per municipality with years as columns; codes with no value in any year dropped."""
    muni = soil_municipalities(read_table(spark, source_dir, SOIL_TABLE))
    cols = [f"c{y}" for y in YEARS]
    return muni.select("codigo_ibge", *cols).dropna(how="all", subset=cols)


def soil_carbon_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """2019 -> 2024 change per municipality in t/ha and percent, with its class."""
    return soil_change(soil_municipalities(read_table(spark, source_dir, SOIL_TABLE)))


def soil_change_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Municipalities and percent per 2019 -> 2024 change class."""
    ch = soil_change(soil_municipalities(read_table(spark, source_dir, SOIL_TABLE)))
    g = ch.groupBy("classe").agg(F.count(F.lit(1)).alias("municipios"))
    total = F.sum("municipios").over(Window.partitionBy())
    return g.withColumn("pct", F.lit(100.0) * F.col("municipios") / total)


def soil_regional_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per region: mean 2019 and 2024 stock, mean change and mean municipal percent change."""
    ch = soil_change(soil_municipalities(read_table(spark, source_dir, SOIL_TABLE)))
    return ch.groupBy("regiao").agg(
        F.avg("c2019").alias("media_2019"),
        F.avg("c2024").alias("media_2024"),
        F.avg("variacao_t_ha").alias("media_variacao_t_ha"),
        F.avg("variacao_pct").alias("media_variacao_pct"),
        F.count(F.lit(1)).alias("municipios"),
    )


def soil_carbon_describe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics and exact percentiles of the carbon stock and of its 2019 -> 2024 change; n is 0 without values."""
    change = soil_carbon_change(spark, source_dir).select("variacao_t_ha", "variacao_pct")
    stock = curated_soil(spark, source_dir).select(F.lit("carbono_solo_t_ha").alias("medida"), F.col("carbono_solo_t_ha").alias("valor"))
    # One null per measure keeps the row of a measure without values.
    names = F.array(*map(F.lit, ["carbono_solo_t_ha", *change.columns]))
    empty = spark.range(1).select(F.explode(names).alias("medida"), F.lit(None).cast("double").alias("valor"))
    values = stock.unionByName(change.unpivot([], change.columns, "medida", "valor")).unionByName(empty)
    return describe_long(values, ["medida"], "valor", {f"p{p}": p / 100 for p in (10, 25, 50, 75, 90, 95, 99)})


def largest_carbon_losses(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k largest soil carbon losses and the k largest gains from 2019 to 2024."""
    ch = soil_change(soil_municipalities(read_table(spark, source_dir, SOIL_TABLE))) \
        .where(F.col("variacao_t_ha").isNotNull())
    losses = top_k(ch, k, [F.col("variacao_t_ha").asc(), F.col("codigo_ibge").asc()]) \
        .withColumn("sentido", F.lit("perda"))
    gains = top_k(ch, k, [F.col("variacao_t_ha").desc(), F.col("codigo_ibge").asc()]) \
        .withColumn("sentido", F.lit("ganho"))
    cols = ["sentido", "posicao", "codigo_ibge", "variacao_t_ha", "variacao_pct"]
    return losses.select(*cols).unionByName(gains.select(*cols))


def soil_expectations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations per rule over the curated soil table."""
    return soil_rules(curated_soil(spark, source_dir))


def municipality_biome_attach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predominant biome per municipality, with codes unmatched on either side flagged."""
    wide = read_table(spark, source_dir, SOIL_TABLE)
    codes = wide.select(strip_ws(F.col("CD_MUN")).alias("c")).where(F.col("c").rlike(r"^[0-9]{7}$")) \
        .select(F.col("c").cast("long").alias("codigo_ibge"), F.lit(True).alias("__m")).distinct()
    biome = read_table(spark, source_dir, "predominant_biome").select("codigo_ibge", "bioma",
                                                                      F.lit(True).alias("__b"))
    joined = codes.join(biome, "codigo_ibge", "full_outer")
    situacao = (F.when(F.col("__m") & F.col("__b"), F.lit("ok"))
                .when(F.col("__m"), F.lit("sem_bioma"))
                .otherwise(F.lit("codigo_orfao")))
    return joined.select("codigo_ibge", "bioma", situacao.alias("situacao"))

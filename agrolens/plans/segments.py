"""Processed data cut into folders by theme: biome, crop, land-cover class and emission sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.text import slugify, strip_ws
from agrolens.plans import crops, emissions, star
from agrolens.session import work_path
from agrolens.sources.sinks import write_folders
from agrolens.sources.tables import read_table


def thematic_layers(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The rows of each layer with ``segmento``, the theme that they belong to, and ``ano`` (null where rows have none)."""
    biomes = read_table(spark, source_dir, "predominant_biome").groupBy(F.col("codigo_ibge").cast("int").alias("codigo_ibge")).agg(F.min("bioma").alias("segmento"))
    places = star.municipality_dim(spark, source_dir).join(biomes, "codigo_ibge", "left").withColumn("ano", F.lit(None).cast("int"))
    cover = read_table(spark, source_dir, "land_cover").distinct().withColumn("segmento", F.lower(strip_ws("classe")))
    gas = emissions.emissions(spark, source_dir).where(F.col("gas") == emissions.GAS_AR6).distinct()
    gas = emissions.to_long(gas, ["arquivo", *emissions.KEY_COLUMNS], emissions.RECENT_YEARS).where("valor IS NOT NULL")
    return {
        "bioma": places,
        "agropecuaria": crops.curated_crops(spark, source_dir).withColumn("segmento", F.col("cultura")),
        "cobertura_terra": cover,
        "emissoes": gas.withColumn("segmento", strip_ws("setor_de_emissao")),
    }


def thematic_segments_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write each layer in one folder per theme and year, replacing an earlier export, and report the rows per folder.

    Layers go to ``segmented/<layer>``; ``pasta`` is the folder below ``segmented``.
    """
    root = output_dir or work_path(spark, "thematic")
    report = None
    for name, rows in thematic_layers(spark, source_dir).items():
        folder = F.coalesce(F.nullif(slugify("segmento"), F.lit("")), F.lit("sem_segmento"))
        year = F.coalesce(F.col("ano").cast("string"), F.lit("todos"))
        written = write_folders(rows.withColumns({"tema": folder, "periodo": year}), root, "segmented", name, ["tema", "periodo"])
        counts = written.groupBy("segmento", F.col("ano").cast("int").alias("ano"), "tema", "periodo").agg(F.count("*").alias("linhas"))
        counts = counts.select(F.lit(name).alias("camada"), "segmento", "ano", "linhas",
                               F.concat(F.lit(f"{name}/tema="), "tema", F.lit("/periodo="), F.col("periodo").cast("string")).alias("pasta"))
        report = counts if report is None else report.unionByName(counts)
    return report

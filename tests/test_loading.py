"""Loading semantics: a failing or empty table does not stop the others; strict curation raises."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from agrolens.plans import crops, star


def test_load_star_reports_each_table(spark, scratch_dir):
    good = spark.range(3).withColumnRenamed("id", "codigo_ibge")
    empty = spark.range(3).where("id < 0")
    # A table whose computation fails at run time (made-up failure for the test).
    failing = spark.range(3).select(F.raise_error(F.lit("falha de teste")).alias("x"))
    status = {r["tabela"]: r for r in star.load_star(spark, {"dim_municipio": lambda: good, "fato_soja": lambda: failing,
                                                             "fato_clima": lambda: empty, "fato_cobertura": lambda: good,
                                                             "fato_emissao_soja": lambda: spark.read.parquet(scratch_dir + "/missing")},
                                                     scratch_dir).collect()}
    assert status["dim_municipio"]["status"] == "carregada" and status["dim_municipio"]["linhas"] == 3
    assert status["fato_soja"]["status"] == "erro" and "falha de teste" in status["fato_soja"]["erro"]
    assert status["fato_clima"]["status"] == "vazia"
    assert status["fato_cobertura"]["status"] == "carregada"
    assert status["fato_emissao_soja"]["status"] == "erro"


def test_strict_curation_raises_on_violations(spark, sf001, scratch_dir):
    # The table has a municipality name without its state, which the uf rule reports.
    with pytest.raises(ValueError, match="uf_nula"):
        crops.crop_report_curate(spark, sf001, output_dir=scratch_dir, strict=True)
    back = crops.crop_report_curate(spark, sf001, output_dir=scratch_dir)
    assert back.count() > 0


def test_segmented_export_folders_and_counts(spark, sf001, scratch_dir):
    import os

    from agrolens.plans import soil

    report = star.segmented_export(spark, sf001, output_dir=scratch_dir).collect()
    by_layer = {}
    for r in report:
        folder = r["pasta"].replace("file:", "")
        assert os.path.isdir(folder), folder
        by_layer[r["camada"]] = by_layer.get(r["camada"], 0) + r["linhas"]
    assert by_layer["solo"] == soil.curated_soil(spark, sf001).count()
    assert by_layer["culturas"] == crops.curated_crops(spark, sf001, 2018, 2024).count()
    assert set(by_layer) == {"culturas", "solo", "clima"}

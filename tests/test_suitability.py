"""Climate suitability, soil statistics, fitted lines, quantiles with many ties and long CSV headers."""

from __future__ import annotations

import os

import numpy as np
import pytest
from agrolens.plans import emissions, soil
from agrolens.plans.star import with_favourability
from agrolens.sources.csv_dialect import detect_dialects
from agrolens.sources.delimited import file_headers


def test_climate_favourability(spark):
    rows = [(1, 2020, 1000.0, 30.0), (2, 2020, 750.0, 25.0), (3, 2020, 100.0, 45.0), (4, 2020, None, 32.5), (5, 2020, 2400.0, None),
            (6, 2020, None, None)]
    climate = spark.createDataFrame(rows, "codigo_ibge int, ano int, precipitacao_anual_mm double, temperatura_media_anual_c double")
    got = {r.codigo_ibge: r.favorabilidade for r in with_favourability(climate).collect()}
    assert got == pytest.approx({1: 100.0, 2: 75.0, 3: 0.0, 4: 50.0, 5: 20.0, 6: None})


def test_soil_carbon_statistics(spark, sf001):
    got = {r.medida: r for r in soil.soil_carbon_describe(spark, sf001).collect()}
    stock = [r.carbono_solo_t_ha for r in soil.curated_soil(spark, sf001).collect() if r.carbono_solo_t_ha is not None]
    change = [r.variacao_pct for r in soil.soil_carbon_change(spark, sf001).collect() if r.variacao_pct is not None]
    assert set(got) == {"carbono_solo_t_ha", "variacao_t_ha", "variacao_pct"}
    for name, values in (("carbono_solo_t_ha", stock), ("variacao_pct", change)):
        row = got[name]
        assert row.n == len(values)
        assert [row.media, row.p10, row.p99] == pytest.approx([np.mean(values), *np.quantile(values, [0.1, 0.99])])


def test_fitted_emissions(spark, sf001):
    rows = emissions.soy_emission_fitted_values(spark, sf001).collect()
    assert {r.y for r in rows} == {"setor", "total"}
    for name in ("setor", "total"):
        own = [r for r in rows if r.y == name]
        slope, start = np.polyfit([r.soja_t for r in own], [r.y_t for r in own], 1)
        assert [r.ajustado_t for r in own] == pytest.approx([start + slope * r.soja_t for r in own])
        assert sum(r.residuo_t for r in own) == pytest.approx(0, abs=1e-6 * sum(abs(r.y_t) for r in own))


def test_long_headers_are_read_whole(spark, scratch_dir):
    names = ["first" * 20_000, "second"]
    with open(os.path.join(scratch_dir, "wide.csv"), "w") as file:
        file.write(",".join(names) + "\n1,2\n")
    assert file_headers(spark, scratch_dir).first().colunas == names
    assert detect_dialects(spark, scratch_dir).first().separador == ","

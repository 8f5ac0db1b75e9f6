"""Soil and daily-weather reports against pandas on the given tables."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime

import pandas as pd
import pytest

from agrolens.plans import soil, weather


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_soil_reports(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    ch = soil.soil_carbon_change(spark, src).toPandas()
    cur = soil.curated_soil(spark, src).toPandas()
    means = {(r["regiao"], r["ano"]): r for r in soil.soil_carbon_means(spark, src).collect()}
    for (reg, ano), g in cur.groupby(["regiao", "ano"]):
        assert _close(g["carbono_solo_t_ha"].mean(), means[(reg, ano)]["carbono_medio_t_ha"])
        assert means[(reg, ano)]["municipios"] == g["carbono_solo_t_ha"].notna().sum()
    for ano, g in cur.groupby("ano"):
        assert _close(g["carbono_solo_t_ha"].mean(), means[("Total", ano)]["carbono_medio_t_ha"])
    by_state = sorted(soil.soil_carbon_means_by_state(spark, src).collect(), key=lambda r: r["posicao"])
    want = cur.groupby("uf")["carbono_solo_t_ha"].mean()
    order = sorted(want.index, key=lambda u: (math.isnan(want[u]), -want[u] if not math.isnan(want[u]) else 0, u))
    assert [r["uf"] for r in by_state] == order
    reg = {r["regiao"]: r for r in soil.soil_regional_change(spark, src).collect()}
    for r, g in ch.groupby("regiao"):
        assert _close(g["variacao_pct"].mean(), reg[r]["media_variacao_pct"]) and reg[r]["municipios"] == len(g)
    lg = soil.largest_carbon_losses(spark, src).collect()
    valid = ch[ch["variacao_t_ha"].notna()]
    losses = valid.sort_values(["variacao_t_ha", "codigo_ibge"]).head(20)["codigo_ibge"].tolist()
    gains = valid.assign(neg=-valid["variacao_t_ha"]).sort_values(["neg", "codigo_ibge"]).head(20)["codigo_ibge"].tolist()
    assert [r["codigo_ibge"] for r in sorted((r for r in lg if r["sentido"] == "perda"), key=lambda r: r["posicao"])] == losses
    assert [r["codigo_ibge"] for r in sorted((r for r in lg if r["sentido"] == "ganho"), key=lambda r: r["posicao"])] == gains


def _date(s):
    s = (s or "").strip()
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pat, s):
            try:
                return datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_reports(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    d = pd.read_parquet(os.path.join(src, "station_daily.parquet")).drop_duplicates()
    d["dia"] = d["data"].map(_date)
    d = d[d["dia"].notna()].copy()
    d["ano"] = d["dia"].map(lambda x: x.year)
    rain = d["precipitacao_total_mm"]
    summ = {(r["nivel"], r["grupo"]): r for r in weather.rain_summary(spark, src).collect()}
    for ano, g in d.groupby("ano"):
        r = summ[("ano", str(ano))]
        assert r["linhas"] == len(g) and r["linhas_com_chuva"] == int((g["precipitacao_total_mm"] > 0).sum())
        assert _close(g["precipitacao_total_mm"].max(), r["chuva_max_mm"])
        assert _close(g["precipitacao_total_mm"].mean(), r["chuva_media_mm"])
    for uf, g in d.groupby("uf", dropna=False):
        assert summ[("uf", uf)]["linhas"] == len(g)
    wet = d[rain.notna()].sort_values(["precipitacao_total_mm", "codigo_wmo", "dia", "arquivo"],
                                      ascending=[False, True, True, True]).head(20)
    got = sorted(weather.wettest_station_days(spark, src).collect(), key=lambda r: r["posicao"])
    assert [(r["codigo_wmo"], r["data"]) for r in got] == list(zip(wet["codigo_wmo"], wet["dia"]))
    loc = {(r["codigo_wmo"], r["ano"], r["uf"], r["regiao"]): r for r in weather.station_year_location(spark, src).collect()}
    for key, g in d.groupby(["codigo_wmo", "ano", "uf", "regiao"], dropna=False):
        r = loc[key]
        assert _close(g["latitude"].median(), r["latitude_mediana"]) and r["dias"] == len(g)
        assert r["primeira_data"] == g["dia"].min() and r["ultima_data"] == g["dia"].max()

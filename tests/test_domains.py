"""Weather, emission and land-cover jobs against plain pandas computations on the given tables."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from datetime import datetime

import pandas as pd
import pytest

from agrolens.plans import emissions, star, weather

YEARS = [f"ano_{y}" for y in range(2019, 2025)]


def _date(s):
    s = (s or "").strip()
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pat, s):
            try:
                return datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def _num(v):
    if v is None:
        return None
    t = str(v).strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t) else None


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_station_year_climate_against_pandas(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(src, "station_daily.parquet")).drop_duplicates()
    pdf["dia"] = pdf["data"].map(_date)
    pdf = pdf[pdf["dia"].notna()].copy()
    pdf["corr"] = pdf["arquivo"].str.contains("correcoes")
    any_corr = pdf.groupby(["codigo_wmo", "dia"])["corr"].transform("max")
    pdf = pdf[pdf["corr"] | ~any_corr]
    pdf["ano"] = pdf["dia"].map(lambda d: d.year)
    want = {}
    for (st, ano), g in pdf.groupby(["codigo_wmo", "ano"]):
        want[(st, ano)] = (g["precipitacao_total_mm"].sum(min_count=0), int(g["precipitacao_total_mm"].notna().sum()),
                           int((g["choveu"] == "sim").sum()), int(g["dia"].nunique()))
    got = {(r["codigo_wmo"], r["ano"]): (r["precipitacao_anual_mm"], r["dias_chuva_validos"], r["dias_com_chuva"],
                                         r["dias_observados"])
           for r in weather.station_year_climate(spark, src).collect()}
    assert set(got) == set(want)
    for k, (rain, valid, wet, days) in want.items():
        assert got[k][0] == pytest.approx(rain) and got[k][1:] == (valid, wet, days)


def _slug(s):
    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()
    return re.sub(r"[^a-z0-9]+", "_", s).strip("_")


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_municipality_resolution_against_pandas(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    soil = pd.read_parquet(os.path.join(src, "soil_carbon_wide.parquet"))
    soil["c"] = soil["CD_MUN"].str.strip()
    soil = soil[soil["c"].str.fullmatch(r"[0-9]{7}")]
    keys = {(int(c), _slug(n), u.strip()) for c, n, u in zip(soil["c"], soil["NM_MUN"], soil["SIGLA_UF"])}
    cands = {}
    for code, slug, uf in keys:
        cands.setdefault((slug, uf), set()).add(code)
    e = pd.read_parquet(os.path.join(src, "emission_rows.parquet"), columns=["municipio", "estado"])
    e = e[e["municipio"].notna()]
    want = {}
    for (m, uf), n in e.groupby(["municipio", "estado"]).size().items():
        codes = cands.get((_slug(m), uf.strip()), set())
        want[(m, uf)] = (next(iter(codes)) if len(codes) == 1 else None, len(codes), n)
    got = {(r["municipio"], r["estado"]): (r["codigo_ibge"], r["candidatos"], r["linhas"])
           for r in emissions.emission_municipality_resolution(spark, src).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_soy_totals_against_pandas(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    e = pd.read_parquet(os.path.join(src, "emission_rows.parquet"))
    e = e[(e["produto_ou_sistema"].fillna("").str.strip() == "Soja") & (e["gas"] == "CO2e (t) GWP-AR6")]
    e = e.drop_duplicates()
    marker = e[YEARS].apply(lambda col: col.fillna("").str.strip() == "dados_nao_captados").any(axis=1)
    e = e[~marker]
    want = {}
    for _, row in e.iterrows():
        for y in YEARS:
            v = _num(row[y])
            for key in [("ano", None, int(y[4:])), ("estado", row["estado"], None), ("bioma", row["bioma"], None),
                        ("recorte_ano", row["recorte"], int(y[4:]))]:
                if key[0] != "ano" and key[1] is None:
                    continue
                want[key] = want.get(key, 0.0) + (v or 0.0)
    got = {(r["nivel"], r["grupo"], r["ano"]): r["emissao_t"]
           for r in emissions.soy_emission_totals(spark, src).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_land_cover_fact_against_pandas(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    lc = pd.read_parquet(os.path.join(src, "land_cover.parquet")).drop_duplicates()
    lc["classe"] = lc["classe"].str.strip().str.lower()
    soil = pd.read_parquet(os.path.join(src, "soil_carbon_wide.parquet"))
    soil["c"] = soil["CD_MUN"].str.strip()
    area = soil[soil["c"].str.fullmatch(r"[0-9]{7}")].groupby("c")["AREA_KM2"].min()
    groups = {"agricultura": ["soja", "cana", "outras lavouras"], "soja": ["soja"],
              "cobertura_natural": ["floresta", "savana", "campo natural"], "pastagem": ["pastagem"]}
    got = {(r["codigo_ibge"], r["ano"]): r for r in star.land_cover_fact(spark, src).collect()}
    n = 0
    for (code, ano), g in lc.groupby(["codigo_ibge", "ano"]):
        row = got[(code, ano)]
        km2 = area.get(str(code))
        for name, classes in groups.items():
            a = g.loc[g["classe"].isin(classes), "area_ha"].sum()
            assert row[f"area_{name}_ha"] == pytest.approx(a)
            pct = None if km2 is None or (isinstance(km2, float) and math.isnan(km2)) or km2 == 0 else 100 * a / (km2 * 100)
            assert (row[f"pct_{name}"] is None and pct is None) or row[f"pct_{name}"] == pytest.approx(pct)
        biomes = sorted({b.strip() for b in g["bioma"]})
        assert row["biomas_presentes"] == ", ".join(biomes) and row["quantidade_biomas"] == len(biomes)
        n += 1
    assert n == len(got)

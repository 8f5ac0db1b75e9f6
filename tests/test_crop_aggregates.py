"""Crop aggregates and reports against pandas over the plain-Python curation of sf0.01."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from agrolens.plans import crops
from tests.test_crops import brute_curate

REGIONS = {"DF": "Centro-Oeste", "GO": "Centro-Oeste", "MT": "Centro-Oeste", "MS": "Centro-Oeste",
           "PR": "Sul", "SC": "Sul", "RS": "Sul", "SP": "Sudeste", "MG": "Sudeste", "BA": "Nordeste", "TO": "Norte"}


@pytest.fixture(scope="module")
def curated(data_root):
    pdf = pd.read_parquet(os.path.join(data_root, "sf0.01", "crop_report_lines.parquet"))
    rows = list(pdf[["arquivo", "linha", "texto"]].itertuples(index=False, name=None))
    out = {}
    for first, last in ((2019, 2024), (2018, 2024)):
        cur = brute_curate(rows, first, last)
        df = pd.DataFrame([{"codigo_ibge": k[0], "ano": k[1], "cultura": k[2], **v} for k, v in cur.items()])
        df["regiao"] = df["uf"].map(REGIONS)
        out[first] = df
    return out


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_totals_and_shares(spark, sf001, curated):
    c = curated[2019]
    got = {(r["regiao"], r["ano"], r["cultura"]): r for r in crops.crop_totals_by_region_year_crop(spark, sf001).collect()}
    g = c[c["regiao"].notna()].groupby(["regiao", "ano", "cultura"])["quantidade_produzida_t"].sum(min_count=0)
    assert set(got) == set(g.index)
    for key, total in g.items():
        year_total = g.xs((key[1], key[2]), level=(1, 2)).sum()
        assert _close(total, got[key]["quantidade_produzida_t"])
        assert _close(100 * total / year_total if year_total else None, got[key]["participacao_pct"])
    by_year = {(r["ano"], r["cultura"]): r for r in crops.crop_totals_by_year_crop(spark, sf001).collect()}
    for (ano, cultura), grp in c.groupby(["ano", "cultura"]):
        assert _close(grp["quantidade_produzida_t"].sum(min_count=0), by_year[(ano, cultura)]["quantidade_produzida_t"])
        assert by_year[(ano, cultura)]["municipios"] == grp.loc[grp["quantidade_produzida_t"].notna(), "codigo_ibge"].nunique()


def test_top_states_and_state_shares(spark, sf001, curated):
    c = curated[2019]
    g = c[c["uf"].notna()].groupby(["cultura", "uf"])["quantidade_produzida_t"].sum(min_count=0)
    top = crops.top_crop_states(spark, sf001).collect()
    for cultura in ("cana", "soja"):
        want = sorted(((-v, uf) for (cu, uf), v in g.items() if cu == cultura))[:10]
        mine = sorted((r for r in top if r["cultura"] == cultura), key=lambda r: r["posicao"])
        assert [r["uf"] for r in mine] == [uf for _, uf in want]
    shares = {(r["uf"], r["cultura"]): r["participacao_pct"] for r in crops.crop_totals_by_state_crop(spark, sf001).collect()}
    for (cultura, uf), v in g.items():
        assert _close(100 * v / g.xs(cultura).sum(), shares[(uf, cultura)])


def test_yield_gaps_and_unharvested(spark, sf001, curated):
    c = curated[2018].copy()
    calc = np.where((c["area_colhida_ha"] > 0) & c["quantidade_produzida_t"].notna(),
                    1000 * c["quantidade_produzida_t"] / c["area_colhida_ha"], np.nan)
    gap = np.where((c["rendimento_medio_kg_ha"] > 0) & ~np.isnan(calc),
                   100 * np.abs(calc - c["rendimento_medio_kg_ha"]) / c["rendimento_medio_kg_ha"], np.nan)
    c["gap"] = gap
    want = c[c["gap"].notna()].sort_values(["gap", "codigo_ibge", "ano", "cultura"],
                                          ascending=[False, True, True, True]).head(20)
    got = sorted(crops.largest_yield_gaps(spark, sf001).collect(), key=lambda r: r["posicao"])
    assert [(r["codigo_ibge"], r["ano"], r["cultura"]) for r in got] == \
        list(zip(want["codigo_ibge"], want["ano"], want["cultura"]))
    c19 = curated[2019]
    un = c19[c19["area_nao_colhida_ha"].notna()].sort_values(
        ["area_nao_colhida_ha", "codigo_ibge", "ano", "cultura"], ascending=[False, True, True, True]).head(20)
    got = sorted(crops.largest_unharvested_areas(spark, sf001).collect(), key=lambda r: r["posicao"])
    assert [r["area_nao_colhida_ha"] for r in got] == pytest.approx(list(un["area_nao_colhida_ha"]))


def test_range_profile_and_kpis(spark, sf001, curated):
    c = curated[2019]
    prof = {r["medida"]: r for r in crops.crop_range_profile(spark, sf001).collect()}
    for m in crops.MEASURES:
        s = c[m]
        assert prof[m]["negativos"] == int((s < 0).sum()) and prof[m]["zeros"] == int((s == 0).sum())
        assert prof[m]["positivos"] == int((s > 0).sum()) and prof[m]["nulos"] == int(s.isna().sum())
        assert prof[m]["acima_de_100"] == int((s > 100).sum())
        assert prof[m]["divisores_zero"] == int((c["area_plantada_ha"] == 0).sum())
    soy = c[(c["cultura"] == "soja") & c["uf"].notna()]
    g = soy.groupby(["uf", "ano"]).agg(p=("quantidade_produzida_t", lambda s: s.sum(min_count=0)),
                                       a=("area_colhida_ha", lambda s: s.sum(min_count=1)))
    kpis = {(r["uf"], r["ano"]): r for r in crops.production_kpis(spark, sf001).collect()}
    assert set(kpis) == set(g.index)
    for (uf, ano), row in g.iterrows():
        k = kpis[(uf, ano)]
        assert _close(row["p"], k["producao_t"])
        prev = g["p"].get((uf, ano - 1))
        want = None if prev is None or prev == 0 else 100 * (row["p"] - prev) / prev
        assert _close(want, k["variacao_pct"])
        rank = 1 + int((g.xs(ano, level="ano")["p"] > row["p"]).sum())
        assert k["posicao"] == rank

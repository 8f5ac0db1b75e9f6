"""Emission reports against pandas over the given tables (identical rows once, markers handled)."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pytest

from agrolens.plans import emissions

ALL = [f"ano_{y}" for y in range(1970, 2025)]
RECENT = [f"ano_{y}" for y in range(2019, 2025)]
NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def _v(x):
    if x is None:
        return None
    t = str(x).strip()
    return float(t) if NUM.match(t) else None


def _marker(df, cols):
    return df[cols].apply(lambda c: c.fillna("").str.strip() == "dados_nao_captados").any(axis=1)


def _sum(df, cols):
    return float(sum((_v(x) or 0.0) for col in cols for x in df[col]))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    src = os.path.join(data_root, request.param)
    return src, pd.read_parquet(os.path.join(src, "emission_rows.parquet"))


def _soy_ar6(e):
    s = e[(e["produto_ou_sistema"].fillna("").str.strip() == "Soja") & (e["gas"] == "CO2e (t) GWP-AR6")]
    s = s.drop_duplicates()
    return s[~_marker(s, RECENT)]


def test_share_top_and_state_context(spark, case):
    src, e = case
    s = _soy_ar6(e)
    share = {r["recorte"]: r for r in emissions.soy_direct_indirect_share(spark, src).collect()}
    total = _sum(s[s["recorte"].notna()], RECENT)  # shares over the listed cuts add up to 100
    for rec, grp in s.groupby(s["recorte"].str.strip()):
        assert share[rec]["emissao_t"] == pytest.approx(_sum(grp, RECENT))
        assert share[rec]["participacao_pct"] == pytest.approx(100 * _sum(grp, RECENT) / total)
    m = s[s["municipio"].notna()]
    totals = sorted(((-_sum(g, RECENT), k[0].encode(), k[1].encode()), k) for k, g in m.groupby(["municipio", "estado"]))
    got = sorted(emissions.top_emitting_municipalities(spark, src).collect(), key=lambda r: r["posicao"])
    assert [(r["municipio"], r["estado"]) for r in got] == [k for _, k in totals[:15]]
    ctx = {r["uf"]: r for r in emissions.state_emission_context(spark, src).collect()}
    for uf, row in ctx.items():
        grp = m[m["estado"] == uf]
        assert row["emissao_municipal_t"] == pytest.approx(_sum(grp, RECENT))
        assert row["municipios"] == grp["municipio"].nunique()


def test_methodologies_sectors_and_change(spark, case):
    src, e = case
    ar = e[(e["produto_ou_sistema"].fillna("").str.strip() == "Soja")
           & e["arquivo"].isin(["emissoes_ar2.csv", "emissoes_ar4.csv", "emissoes_ar5.csv", "emissoes_ar6.csv"])
           & e["gas"].str.contains("GWP")].drop_duplicates()
    ar = ar[~_marker(ar, RECENT)]
    comp = {r["metodologia"]: r for r in emissions.gwp_methodology_comparison(spark, src).collect()}
    base = _sum(ar[ar["arquivo"] == "emissoes_ar6.csv"], RECENT)
    for f, grp in ar.groupby("arquivo"):
        key = f[len("emissoes_"):-len(".csv")].upper()
        assert comp[key]["emissao_t"] == pytest.approx(_sum(grp, RECENT))
        assert comp[key]["diferenca_vs_ar6_pct"] == pytest.approx(100 * (_sum(grp, RECENT) - base) / base)
    sec = e[(e["arquivo"] == "emissoes_ar6.csv") & (e["gas"] == "CO2e (t) GWP-AR6")].drop_duplicates()
    got = {(r["setor"], r["ano"]): r["emissao_t"] for r in emissions.sector_year_totals(spark, src).collect()}
    for y in (1970, 1999, 2024):
        col = f"ano_{y}"
        assert got[("Total", y)] == pytest.approx(_sum(sec, [col]))
        for setor, grp in sec.groupby("setor_de_emissao"):
            assert got[(setor, y)] == pytest.approx(_sum(grp, [col]))
    s = _soy_ar6(e)
    yearly = {y: _sum(s, [f"ano_{y}"]) for y in range(2019, 2025)}
    yoy = {r["ano"]: r for r in emissions.soy_emission_year_over_year(spark, src).collect()}
    for y in range(2020, 2025):
        want = 100 * (yearly[y] - yearly[y - 1]) / yearly[y - 1] if yearly[y - 1] else None
        assert (yoy[y]["variacao_pct"] is None and want is None) or yoy[y]["variacao_pct"] == pytest.approx(want)
    assert yoy[2019]["variacao_pct"] is None
    assert yoy[2022]["variacao_total_pct"] == pytest.approx(100 * (yearly[2024] - yearly[2019]) / yearly[2019])


def test_crop_series_shares(spark, case):
    src, e = case
    a = e[(e["atividade_geral"] == "Agricultura") & (e["gas"] == "CO2e (t) GWP-AR6")].drop_duplicates()
    a = a.assign(cultura=a["produto_ou_sistema"].str.strip())
    a = a[a["cultura"].notna()]
    got = {(r["cultura"], r["ano"]): r for r in emissions.crop_emission_series(spark, src).collect()}
    all_recent = _sum(a, RECENT)
    for cultura, grp in a.groupby("cultura"):
        assert got[(cultura, 1985)]["emissao_t"] == pytest.approx(_sum(grp, ["ano_1985"]))
        share = 100 * _sum(grp, RECENT) / all_recent
        assert got[(cultura, 2000)]["participacao_2019_2024_pct"] == pytest.approx(share)
    assert len(got) == a["cultura"].nunique() * 55
    assert not any(math.isnan(r["emissao_t"]) for r in got.values())

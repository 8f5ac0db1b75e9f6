"""Emission long form, facts, correlations and star dimensions against pandas / NumPy."""

from __future__ import annotations

import os
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from agrolens.plans import crops, emissions, star

NUM = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ALL = [f"ano_{y}" for y in range(1970, 2025)]
RECENT = [f"ano_{y}" for y in range(2019, 2025)]


def _v(x):
    return float(str(x).strip()) if x is not None and NUM.match(str(x).strip()) else None


@pytest.fixture(scope="module")
def rows(data_root):
    return pd.read_parquet(os.path.join(data_root, "sf0.01", "emission_rows.parquet"))


def test_long_form_counts_and_values(spark, sf001, rows):
    lf = emissions.emission_long_form(spark, sf001)
    agg = lf.agg(F.count(F.lit(1)).alias("n"), F.count_if("nao_captado").alias("m"), F.sum("valor").alias("s")).first()
    assert agg["n"] == 55 * len(rows)
    cells = rows[ALL].to_numpy().ravel()
    assert agg["m"] == sum(1 for c in cells if c is not None and str(c).strip() == "dados_nao_captados")
    assert agg["s"] == pytest.approx(sum(v for c in cells if (v := _v(c)) is not None))


def test_soy_emission_fact(spark, sf001, rows):
    fact = emissions.soy_emission_fact(spark, sf001)[0].toPandas()
    assert fact["id_emissao"].is_unique
    soy = rows[(rows["produto_ou_sistema"].fillna("").str.strip() == "Soja")
               & rows["arquivo"].isin(emissions.AR_FILES)].drop_duplicates()
    want = sum(1 for c in soy[RECENT].to_numpy().ravel() if _v(c) is not None)
    assert len(fact) == want
    assert set(fact["metodologia"]) <= {"AR2", "AR4", "AR5", "AR6"} and set(fact["metrica"]) <= {"GWP", "GTP"}
    res = {(r["municipio"], r["estado"]): r["codigo_ibge"]
           for r in emissions.emission_municipality_resolution(spark, sf001).collect()}
    resolved = {c for c in res.values() if c is not None}
    assert set(fact["codigo_ibge"].dropna().astype(int)) <= resolved


def test_crop_correlations_match_numpy(spark, sf001):
    s = emissions.crop_emission_series(spark, sf001).toPandas().pivot(index="ano", columns="cultura", values="emissao_t")
    got = {(r["serie"], r["cultura_a"], r["cultura_b"]): r["r"] for r in emissions.crop_emission_correlation(spark, sf001).collect()}
    for serie, frame in (("nivel", s), ("diferenca", s.diff().dropna())):
        for a in frame.columns:
            for b in frame.columns:
                if a == b:
                    continue
                x, y = frame[a].to_numpy(), frame[b].to_numpy()
                want = None if x.std() == 0 or y.std() == 0 else float(np.corrcoef(x, y)[0, 1])
                r = got[(serie, a, b)]
                assert (want is None and r is None) or r == pytest.approx(want, abs=1e-9)


def test_alignment_fit_matches_numpy(spark, sf001, rows):
    e = rows[(rows["arquivo"] == "emissoes_ar6.csv") & (rows["gas"] == "CO2e (t) GWP-AR6")].drop_duplicates()
    soy = e["produto_ou_sistema"].fillna("").str.strip() == "Soja"
    farm = e["setor_de_emissao"] == "Agropecuária"

    def yearly(mask):
        out = {}
        for y in ALL:
            vals = [v for c in e.loc[mask, y] if (v := _v(c)) is not None]
            out[int(y[4:])] = sum(vals) if vals else None
        return out

    s, f, t = yearly(soy), yearly(farm), yearly(pd.Series(True, index=e.index))
    years = [y for y in s if all(v is not None and v != 0 for v in (s[y], f[y], t[y]))]
    got = {(r["x"], r["y"]): r for r in emissions.soy_sector_alignment_test(spark, sf001).collect()}
    for name, xs in (("setor", f), ("total", t)):
        x = np.array([xs[y] for y in years])
        y = np.array([s[y] for y in years])
        slope, intercept = np.polyfit(x, y, 1)
        row = got[(name, "soja")]
        assert row["n"] == len(years)
        assert row["r"] == pytest.approx(float(np.corrcoef(x, y)[0, 1]))
        assert row["slope"] == pytest.approx(slope) and row["intercept"] == pytest.approx(intercept, rel=1e-6)


def test_star_dimensions(spark, sf001):
    dim = star.municipality_dimension(spark, sf001).toPandas()
    assert dim["codigo_ibge"].is_unique and set(dim["uf"]) <= {"DF", "GO", "MT", "MS", "PR", "SC", "RS"}
    assert set(dim["regiao"]) <= {"Centro-Oeste", "Sul"}
    soy = crops.curated_crops(spark, sf001).where(F.col("cultura") == "soja").count()
    fact = star.soy_fact(spark, sf001)
    assert fact.count() == soy
    flags = fact.agg(F.count_if("tem_dado_producao").alias("a"), F.count("quantidade_produzida_t").alias("b")).first()
    assert flags["a"] == flags["b"]
    years = [r["ano"] for r in star.time_dimension(spark, sf001).orderBy("ano").collect()]
    assert years == list(range(years[0], years[-1] + 1))


def test_boundaries_keep_their_geometry(spark, sf001):
    given = {(r.CD_MUN.strip(), repr(r.geometry)) for r in spark.read.parquet(f"{sf001}/municipal_boundaries.parquet").collect()}
    rows = star.boundaries_in_scope(spark, sf001).collect()
    assert rows and {(str(r.codigo_ibge), repr(r.geometry)) for r in rows} <= given

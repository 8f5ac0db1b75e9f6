"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime

import pandas as pd

from agrolens.plans import crops, emissions, weather


def _rank_ok(values, got, p):
    """True when ``got`` is an observed value whose rank is within ±1 % of n (at least 1) of ceil(p*n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(p * n)
    tol = max(1, int(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(vals) if v == got]
    return bool(ranks) and any(abs(r - target) <= tol for r in ranks)


def test_crop_quartiles_within_rank_error(spark, sf001):
    long = crops.curated_crops(spark, sf001).toPandas()
    for r in crops.crop_describe_approx(spark, sf001).collect():
        vals = long.loc[long["cultura"] == r["cultura"], r["medida"]].dropna().tolist()
        assert r["n"] == len(vals)
        if not vals:
            continue
        assert r["minimo"] == min(vals) and r["maximo"] == max(vals)
        for name, p in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert _rank_ok(vals, r[name], p), (r["cultura"], r["medida"], name)


def _date(s):
    s = (s or "").strip()
    for pat, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%d/%m/%Y")):
        if re.fullmatch(pat, s):
            try:
                return datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def test_rain_quantiles_within_rank_error(spark, data_root):
    src = os.path.join(data_root, "sf0.1")
    pdf = pd.read_parquet(os.path.join(src, "station_daily.parquet"))
    pdf["dia"] = pdf["data"].map(_date)
    pdf = pdf[pdf["dia"].notna() & (pdf["precipitacao_total_mm"] > 0)]
    pdf["ano"] = pdf["dia"].map(lambda d: d.year)
    got = weather.rain_quantiles_approx(spark, src).collect()
    assert len(got) == pdf.groupby(["uf", "ano"]).ngroups
    for r in got:
        vals = pdf.loc[(pdf["uf"] == r["uf"]) & (pdf["ano"] == r["ano"]), "precipitacao_total_mm"].tolist()
        assert r["n"] == len(vals)
        for name, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert _rank_ok(vals, r[name], p), (r["uf"], r["ano"], name)


def test_distinct_names_within_five_percent(spark, data_root):
    src = os.path.join(data_root, "sf0.1")
    e = pd.read_parquet(os.path.join(src, "emission_rows.parquet"), columns=["arquivo", "estado", "municipio"])
    exact = e.groupby(["arquivo", "estado"]).agg(n=("municipio", "nunique"), linhas=("municipio", "size"))
    got = {(r["arquivo"], r["estado"]): r for r in emissions.emission_distinct_municipalities_approx(spark, src).collect()}
    assert set(got) == set(exact.index)
    for key, row in exact.iterrows():
        assert got[key]["linhas"] == row["linhas"]
        assert abs(got[key]["municipios_aprox"] - row["n"]) <= max(1, 0.05 * row["n"])

"""Values of reports, compared with plain computations over the same tables or over made-up rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from agrolens.plans import crops, emissions, hourly, star, weather


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return os.path.join(data_root, request.param)


def _table(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _inside(x: float, y: float, geometry) -> bool:
    """Even-odd rule over all rings; a point on an edge is outside."""
    odd = False
    for part in geometry:
        for ring in part:
            for a, b in zip(ring, ring[1:], strict=False):
                (x1, y1), (x2, y2) = (a["x"], a["y"]), (b["x"], b["y"])
                if (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1) and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                    return False
                if (y1 > y) != (y2 > y) and x < (x2 - x1) * (y - y1) / (y2 - y1) + x1:
                    odd = not odd
    return odd


def _codes(folder: str, points, ufs=None) -> dict:
    shapes = _table(folder, "municipal_boundaries")
    shapes = shapes[shapes.geometry.notna() & (shapes.SIGLA_UF.str.strip().isin(ufs) if ufs else True)]
    shapes = [(int(c), g, min(p["x"] for part in g for ring in part for p in ring), max(p["x"] for part in g for ring in part for p in ring))
              for c, g in zip(shapes.CD_MUN, shapes.geometry, strict=True) if len(g)]
    return {(lat, lon): {c for c, g, west, east in shapes if west <= lon <= east and _inside(lon, lat, g)} for lat, lon in points}


def _positions(days: pd.DataFrame) -> pd.DataFrame:
    return days.dropna(subset=["latitude", "longitude"])[["codigo_wmo", "latitude", "longitude"]].drop_duplicates()


def test_days_of_drifting_stations(spark, folder):
    days = _table(folder, "station_daily")
    places = _positions(days).groupby("codigo_wmo").size()
    columns = ["codigo_wmo", "data", "arquivo", "latitude", "longitude", "uf"]
    want = days[days.codigo_wmo.isin(places[places > 1].index)][columns]
    got = weather.drifting_station_days(spark, folder).toPandas()
    key = lambda df: Counter(df.astype(str).itertuples(index=False, name=None))
    assert key(got) == key(want)


def test_coordinate_history(spark, folder):
    days = _table(folder, "station_daily").drop_duplicates()
    text = days["data"].str.strip()
    days["dia"] = pd.to_datetime(text, format="%Y-%m-%d", errors="coerce").fillna(pd.to_datetime(text, format="%d/%m/%Y", errors="coerce"))
    days = days.dropna(subset=["dia", "latitude", "longitude"])
    codes = _codes(folder, set(zip(days.latitude, days.longitude, strict=True)))
    want = {}
    for (station, lat, lon), g in days.groupby(["codigo_wmo", "latitude", "longitude"]):
        want[station, lat, lon] = (g.dia.min().date(), g.dia.max().date(), g.dia.nunique(), min(codes[lat, lon], default=None))
    rows = weather.station_coordinate_history(spark, folder).collect()
    assert {(r.codigo_wmo, r.latitude, r.longitude): (r.primeira_data, r.ultima_data, r.dias, r.codigo_ibge) for r in rows} == want


def test_stations_with_several_places(spark, folder):
    days = _table(folder, "station_daily")
    places = _positions(days)
    codes = _codes(folder, set(zip(places.latitude, places.longitude, strict=True)), weather.SCOPE_UFS)
    want = {}
    for station, g in days.groupby("codigo_wmo"):
        own = places[places.codigo_wmo == station]
        found = set().union(*[codes[p] for p in zip(own.latitude, own.longitude, strict=True)])
        counts = (g.uf.nunique(), g.regiao.nunique(), len(found))
        if max(counts) > 1:
            want[station] = counts
    assert {r.codigo_wmo: (r.ufs, r.regioes, r.municipios) for r in weather.station_dependency_violations(spark, folder).collect()} == want


def test_tokens_that_are_no_numbers(spark, folder):
    cells = crops.crop_report_parse(spark, folder).toPandas()
    texts = cells["valor_texto"].str.strip(" \t\r\n")
    odd = ~texts.str.fullmatch(r"[+-]?\d+(\.\d*)?|[+-]?\.\d+").astype(bool)
    want = set()
    for variable, tokens in texts[odd].groupby(cells["variavel"]):
        best = sorted(Counter(tokens).items(), key=lambda item: (-item[1], item[0]))[:20]
        want |= {(variable, token, n) for token, n in best}
    assert {tuple(r) for r in crops.crop_non_numeric_tokens(spark, folder).select("variavel", "token", "ocorrencias").collect()} == want


def test_soy_extract(spark, folder):
    rows = _table(folder, "emission_rows")
    rows = rows[rows.produto_ou_sistema.str.strip() == "Soja"].drop_duplicates()
    years = [f"ano_{y}" for y in range(2019, 2025)]
    rows = rows[~rows[years].eq("dados_nao_captados").any(axis=1)]
    want = Counter()
    for row in rows.to_dict("records"):
        source = re.search(r"emissoes_(.*)\.csv", row["arquivo"])[1].upper()
        for year in years:
            want[source, row["gas"], row["municipio"], row["estado"], int(year[4:]), None if row[year] in (None, "") else float(row[year])] += 1
    got = emissions.soy_emission_extract(spark, folder).collect()
    assert Counter((r.fonte_metodologia, r.gas, r.municipio, r.estado, r.ano, r.emissao_t) for r in got) == want


def test_emission_intensity(spark, folder):
    fact, _ = emissions.soy_emission_fact(spark, folder)
    fact = fact.toPandas()
    fact = fact[(fact.metodologia == "AR6") & (fact.metrica == "GWP") & fact.codigo_ibge.notna()]
    emitted = fact.assign(emissao_t=fact.emissao_t.astype(float)).groupby(["codigo_ibge", "ano"]).emissao_t.sum(min_count=1)
    soy = crops.curated_crops(spark, folder).where("cultura = 'soja'").toPandas().set_index(["codigo_ibge", "ano"]).quantidade_produzida_t
    both = pd.concat([emitted, soy], axis=1, join="inner")
    ratio = (both.emissao_t / both.quantidade_produzida_t.where(both.quantidade_produzida_t != 0)).astype(float)
    near = (ratio - ratio.median()).abs() <= 0.05 * abs(ratio.median())
    rows = emissions.emission_intensity(spark, folder).collect()
    assert len(rows) == len(both)
    for r in rows:
        at = (r.codigo_ibge, r.ano)
        assert r.intensidade_t_t == pytest.approx(None if np.isnan(ratio[at]) else ratio[at])
        assert r.perto_do_fator is None if np.isnan(ratio[at]) else r.perto_do_fator == near[at]
        assert r.pct_perto == pytest.approx(100 * near.sum() / ratio.notna().sum())


def test_carbon_classes(spark, folder):
    rows = star.environment_kpis(spark, folder).toPandas()
    assert rows.classe_carbono.isna().equals(rows.carbono_solo_t_ha.isna())
    for _, year in rows.dropna(subset=["carbono_solo_t_ha"]).groupby("ano"):
        low, high = np.quantile(year.carbono_solo_t_ha, [1 / 3, 2 / 3])
        far = (abs(year.carbono_solo_t_ha - low) > 1e-9) & (abs(year.carbono_solo_t_ha - high) > 1e-9)
        want = np.where(year.carbono_solo_t_ha < low, "baixo", np.where(year.carbono_solo_t_ha > high, "alto", "medio"))
        assert (year.classe_carbono == want)[far].all()


def test_years_have_no_gap(spark, folder):
    got = sorted((r.ano, r.decada) for r in star.time_dimension(spark, folder).collect())
    assert got == [(y, y // 10 * 10) for y in range(2019, 2025)]


def test_dry_stations_need_5000_readings(spark, scratch_dir):
    # Made-up members that differ in the number of readings and in one with rain.
    head = ["UF:;MT", "CODIGO (WMO):;X1", "Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);"]
    members = {"a.csv": [",0"] * 4999 + ["-9999"], "b.csv": ["0"] * 5000, "c.csv": ["0"] * 5000 + [",2"], "d.csv": ["0"] * 3}
    lines = [("z", m, n, t) for m, rain in members.items() for n, t in enumerate([*head, *(f"2019/01/01;0000 UTC;{r};" for r in rain)], 1)]
    spark.createDataFrame(lines, "caminho string, membro string, linha int, texto string").write.parquet(f"{scratch_dir}/hourly_lines.parquet")
    archives = [("z", 2019, True, m, 1) for m in members]
    schema = "caminho string, pasta_ano int, zip_valido boolean, membro string, tamanho_bytes bigint"
    spark.createDataFrame(archives, schema).write.parquet(f"{scratch_dir}/hourly_archives.parquet")
    assert [tuple(r) for r in hourly.suspect_dry_station_years(spark, scratch_dir).collect()] == [(2019, "b.csv", "MT", "X1", 5000, 5000)]
    audit = {r.nivel: r for r in hourly.precipitation_audit(spark, scratch_dir).collect()}
    for level, uf in (("ano", None), ("ano_uf", "MT")):
        assert tuple(audit[level]) == (level, 2019, uf, 4, 1, 1, 25.0, 1, 0.2, 4999 + 5000 + 5001 + 3)

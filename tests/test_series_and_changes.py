"""Monthly series, spells, sketches, comparisons, balances, cover changes, peers and exports against plain versions on made-up rows."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from agrolens.plans import crops, emissions, segments, star, weather
from agrolens.sources.sinks import write_folders


def made_up_days() -> list[tuple]:
    """Days of three stations with gaps, missing readings, two readings on a day and a year boundary."""
    rng = random.Random(3)
    rows = []
    for n, station in enumerate(("A", "B", "C")):
        for k in range(900):
            if rng.random() < 0.9:
                day = date(2019, 11, 1) + timedelta(days=k)
                rain = None if rng.random() < 0.2 else max(0.0, rng.randrange(-30, 30) / 2)
                rows.append((station, "PR" if n else "MT", "Sul" if n else "Centro-Oeste", day, day.year, rain, rng.randrange(300) / 10, None if n == 2 else 50.0))
    rows += [(*rows[0][:5], 7.5, 20.0, None), ("D", "PR", "Sul", date(2020, 1, 1), 2020, None, None, None)]
    return rows


@pytest.fixture(scope="module")
def days(spark):
    return spark.createDataFrame(made_up_days(), "codigo_wmo string, uf string, regiao string, dia date, ano int, precipitacao_total_mm double, "
                                                 "temperatura_media_c double, umidade_media_pct double")


def test_monthly_series(days):
    months = defaultdict(list)
    for r in made_up_days():
        months[r[0], r[4], r[3].month].append(r)
    rain = {key: [r[5] for r in own if r[5] is not None] for key, own in months.items()}
    got = {(r.codigo_wmo, r.ano, r.mes): r for r in weather.monthly_series(days).collect()}
    assert set(got) == set(months)
    for (station, year, month), r in got.items():
        values = rain[station, year, month]
        usual = [sum(v) for (s, _, m), v in rain.items() if (s, m) == (station, month) and v]
        mean = sum(usual) / len(usual) if usual else None
        total = sum(values) if values else None
        assert (r.precipitacao_mm, r.dias_chuva_validos, r.precipitacao_usual_mm) == pytest.approx((total, len(values), mean))
        assert r.desvio_mm == (None if total is None or mean is None else pytest.approx(total - mean, abs=1e-9))


def test_rain_spells(days):
    readings = defaultdict(lambda: defaultdict(list))
    for r in made_up_days():
        readings[r[0]][r[3]] += [r[5]] if r[5] is not None else []
    expected = []
    for station, own in readings.items():
        day, runs = min(own), []
        while day <= max(own):
            values = own.get(day, [])
            kind = "sem_leitura" if not values else "chuva" if max(values) > 0 else "seca"
            if runs and runs[-1][2] == kind:
                runs[-1][1], runs[-1][3] = day, runs[-1][3] + values
            else:
                runs.append([day, day, kind, list(values)])
            day += timedelta(days=1)
        expected += [(station, a, b, kind, (b - a).days + 1, sum(v) if v else None) for a, b, kind, v in runs]
    assert sorted(map(tuple, weather.rain_spells(days).collect())) == sorted(expected)


def test_merged_sketches_keep_their_bounds(spark):
    rng = random.Random(7)
    rows = [(f"s{n % 40}", ("PR", "MT", "GO")[n % 3], "Sul" if n % 3 == 0 else "Centro-Oeste", date(2019, 1, 1) + timedelta(days=rng.randrange(1800)),
             rng.lognormvariate(1, 2), None, None) for n in range(30_000)]
    rows += [("few", "RS", "Sul", date(2020, 1, n), float(n), -1.0 * n, None) for n in range(1, 6)]
    df = spark.createDataFrame(rows, "codigo_wmo string, uf string, regiao string, dia date, precipitacao_total_mm double, temperatura_media_c double, umidade_media_pct double")
    got = weather.merge_sketches(weather.daily_sketches(df.withColumn("ano", F.year("dia")))).collect()
    groups = defaultdict(list)
    for station, uf, region, day, rain, warmth, _ in rows:
        for place in (("estacao", station), ("uf", uf), ("regiao", region), ("total", "todos")):
            for year in (0, day.year):
                groups[(*place, year, "chuva")].append((rain, day))
                if warmth is not None:
                    groups[(*place, year, "temperatura")].append((warmth, day))
    assert {(r.nivel, r.grupo, r.ano, r.medida) for r in got} == set(groups) and len(got) == len(groups)
    for r in got:
        own = sorted(groups[r.nivel, r.grupo, r.ano, r.medida])
        values, n = [v for v, _ in own], len(own)
        assert (r.n, r.minimo, r.maximo) == (n, values[0], values[-1])
        for name, p in weather.QUANTILES.items():
            assert abs(values.index(r[name]) + 1 - math.ceil(p * n)) <= max(1, n / 100)
        dates = len({d for _, d in own})
        assert abs(r.dias_aprox - dates) <= max(1, dates / 20)


def test_production_comparison(spark):
    # Made-up rows with a gap year, ties, an unknown area and a region without tonnes.
    rows = [(1, "Sul", 2019, 100.0, 50.0), (1, "Sul", 2021, 200.0, None), (1, "Sul", 2022, 0.0, 0.0), (1, "Sul", 2023, 5.0, 1.0), (2, "Sul", 2019, 100.0, 25.0),
            (3, None, 2019, 50.0, 10.0), (4, "Norte", 2019, None, 5.0)]
    df = spark.createDataFrame(rows, "codigo_ibge int, regiao string, ano int, quantidade_produzida_t double, area_colhida_ha double")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in crops.compare_production(df).collect()}
    assert got == {
        ("regiao", "Sul", 2019): (200.0, 200_000 / 75, 100.0, 1, None), ("regiao", "Sul", 2021): (200.0, None, 100.0, 1, None),
        ("regiao", "Sul", 2022): (0.0, None, None, 1, -100.0), ("regiao", "Sul", 2023): (5.0, 5000.0, 100.0, 1, None),
        ("regiao", "Norte", 2019): (None, None, None, None, None),
        ("municipio", "1", 2019): (100.0, 2000.0, 40.0, 1, None), ("municipio", "2", 2019): (100.0, 4000.0, 40.0, 1, None),
        ("municipio", "3", 2019): (50.0, 5000.0, 20.0, 3, None), ("municipio", "4", 2019): (None, None, None, None, None),
        ("municipio", "1", 2021): (200.0, None, 100.0, 1, None), ("municipio", "1", 2022): (0.0, None, None, 1, -100.0),
        ("municipio", "1", 2023): (5.0, 5000.0, 100.0, 1, None)}


def test_emission_balance_adds_up(spark, sf001):
    balance = emissions.municipal_emission_balance(spark, sf001).collect()
    totals = {r.ano: r.emissao_t for r in emissions.sector_year_totals(spark, sf001).where("setor = 'Total'").collect()}
    years = defaultdict(float)
    for r in balance:
        years[r.ano] += r.liquido_t
        assert r.emissoes_t >= 0 >= r.remocoes_t and (r.setor_principal is None) == (r.emissoes_t == 0)
    assert years == pytest.approx(totals) and len({(r.uf, r.codigo_ibge, r.ano) for r in balance}) == len(balance)


def test_emission_balance_of_made_up_rows(spark):
    cells = {f"ano_{y}": None for y in range(1970, 2025)}
    row = lambda sector, product, town, value: {"setor_de_emissao": sector, "produto_ou_sistema": product, "municipio": town, "estado": " MT ", **cells, "ano_2020": value}
    rows = [row("B ", "Soja", "São Ü", "5"), row("A", "x", "SAO U", "5"), row("C", "Soja", "sao u", "-7.5"), row("C", None, "sao u", "dados_nao_captados"),
            row("A", "x", None, "2"), row("A", "x", "Unknown", "-1")]
    schema = ", ".join(f"{c} string" for c in rows[0])
    soil = spark.createDataFrame([("5100001", "São Ü", "MT")], "CD_MUN string, NM_MUN string, SIGLA_UF string")
    got = emissions.emission_balance(spark.createDataFrame([tuple(r.values()) for r in rows], schema), soil).collect()
    assert {tuple(r) for r in got} == {("MT", 5100001, 2020, 10.0, -7.5, 2.5, -2.5, "A"), ("MT", None, 2020, 2.0, -1.0, 1.0, 0.0, "A")}


def test_soy_over_nature(spark):
    # Made-up covers with a repeated row, other spellings, an unknown area and a year without rows.
    rows = [(1, "X", 2019, "soja", 10.0), (1, "X", 2019, "floresta", 50.0), (1, " X", 2020, "SOJA ", 30.0), (1, "X", 2020, "savana", 42.0), (1, "X", 2020, "savana", 42.0),
            (1, "X", 2021, "soja", 35.0), (1, "X", 2021, "floresta", None), (1, "X", 2021, "savana", 1.0), (1, "X", 2023, "soja", 1.0), (1, "X", 2024, "agua", None)]
    df = spark.createDataFrame(rows, "codigo_ibge long, bioma string, ano int, classe string, area_ha double")
    got = {r.ano: tuple(r)[3:] for r in star.cover_changes(df).collect()}
    assert got == {2020: (20.0, -8.0, 0.0, 8.0), 2021: (5.0, None, 0.0, None), 2024: (-1.0, 0.0, 0.0, 0.0)}


def test_folders_hold_their_rows_in_as_many_files_as_needed(spark, scratch_dir):
    rows = spark.range(1000).select("id", F.when(F.col("id") < 900, "big").when(F.col("id") < 999, "small").alias("kind"))
    for df in (rows, rows.where("kind = 'small'"), rows):
        back = write_folders(df, scratch_dir, "cut", "t", ["kind"], rows_per_file=300)
        assert Counter(r.id for r in back.collect()) == Counter(r.id for r in df.collect())
    files = {name: len([f for f in os.listdir(f"{scratch_dir}/cut/t/kind={name}") if f.endswith(".parquet")]) for name in ("big", "small")}
    assert files == {"big": 3, "small": 1}


def test_thematic_export_reports_what_it_wrote(spark, sf001, scratch_dir):
    for _ in range(2):
        report = segments.thematic_segments_export(spark, sf001, scratch_dir).collect()
    for layer, rows in segments.thematic_layers(spark, sf001).items():
        expected = Counter((r.segmento, r.ano) for r in rows.select("segmento", "ano").collect())
        own = [r for r in report if r.camada == layer]
        assert {(r.segmento, r.ano): r.linhas for r in own} == expected
        assert all(spark.read.parquet(f"{scratch_dir}/segmented/{r.pasta}").count() == r.linhas for r in own[:3])

"""Crop block-report parsing and curation against a plain-Python reading of the same lines."""

from __future__ import annotations

import csv
import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from agrolens.plans import crops
from agrolens.sources.block_report import block_code_lines, parse_block_report

TITLES = {
    "Área plantada": "area_plantada_ha",
    "Área colhida": "area_colhida_ha",
    "Quantidade produzida": "quantidade_produzida_t",
    "Rendimento médio": "rendimento_medio_kg_ha",
    "Valor da produção": "valor_producao_mil_reais",
}
NUM = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def brute_curate(rows, first_year, last_year):
    """Plain-Python curation written as a straightforward loop over ordered lines."""
    cells, names = {}, {}
    current = {}
    for arquivo, linha, texto in sorted(rows):
        fields = next(csv.reader([texto.lstrip("﻿")], delimiter=";", quotechar='"'))
        first = fields[0] if fields else ""
        if first.startswith("Variável - "):
            title = first[len("Variável - "):]
            current[arquivo] = next((v for k, v in TITLES.items() if title.startswith(k)), None)
            continue
        var = current.get(arquivo)
        if not var or not re.fullmatch(r"[0-9]{7}", first) or len(fields) < 16:
            continue
        m = re.fullmatch(r"(.*?)\s*\(([A-Z]{2})\)", fields[1].strip())
        names.setdefault(first, (m.group(1).strip(), m.group(2)) if m else (fields[1].strip(), None))
        for k in range(14):
            ano, cultura = 2018 + k // 2, ("cana", "soja")[k % 2]
            if not first_year <= ano <= last_year:
                continue
            cell = cells.setdefault((int(first), ano, cultura), {})
            raw = fields[2 + k].strip()
            if NUM.match(raw) and var not in cell:
                cell[var] = float(raw)
            cell.setdefault("__code", first)
    out = {}
    for key, cell in cells.items():
        if not any(v in cell for v in TITLES.values()):
            continue
        p, h = cell.get("area_plantada_ha"), cell.get("area_colhida_ha")
        out[key] = {
            "municipio": names[cell["__code"]][0], "uf": names[cell["__code"]][1],
            **{v: cell.get(v) for v in TITLES.values()},
            "area_nao_colhida_ha": None if p is None or h is None else p - h,
            "aproveitamento_area_pct": 100.0 * h / p if p is not None and h is not None and p > 0 else None,
        }
    return out


def _same(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, float):
        return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


# Made-up report lines covering the odd cases of real reports.
MADE_UP = [
    ("r.csv", 1, '﻿"Tabela de teste"'),
    ("r.csv", 2, '"5100009";"Antes do Marcador (MT)";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1"'),
    ("r.csv", 3, '"Variável - Área plantada (Hectares)"'),
    ("r.csv", 4, '"Cód.";"Município";"2018";"2018"'),
    ("r.csv", 5, '"5100001";"Vila; Distrito (MT)";"-";"100";"...";"120";"X";"130";"";"0";"5";"150";"6";"160";"7";"170"'),
    ("r.csv", 6, '"510000";"Seis Digitos (MT)";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1";"1"'),
    ("r.csv", 7, '"5100002";"Curta (GO)";"1";"2"'),
    ("r.csv", 8, '"5100003";"Sem Estado";"-";"-";"-";"-";"-";"-";"-";"-";"-";"-";"-";"-";"-";"-"'),
    ("r.csv", 9, '"Variável - Área colhida (Hectares)"'),
    ("r.csv", 10, '"5100001";"Vila; Distrito (MT)";"-";"...";"-";"130";"-";"120";"-";"0";"-";"140";"-";"150";"-";"160"'),
    ("r.csv", 11, '"5100001";"Vila; Distrito (MT)";"-";"90";"-";"99";"-";"98";"-";"97";"-";"96";"-";"95";"-";"94"'),
    ("r.csv", 12, '"Variável - Quantidade produzida (Toneladas)"'),
    ("r.csv", 13, '"5100003";"Sem Estado";"-";"-";"-";"7";"-";"-";"-";"-";"-";"-";"-";"-";"-";"-"'),
    ("r.csv", 14, '"Fonte: rodapé"'),
]


def test_made_up_report_matches_plain_python(spark):
    lines = spark.createDataFrame(MADE_UP, "arquivo string, linha bigint, texto string")
    got = {(r["codigo_ibge"], r["ano"], r["cultura"]): r.asDict()
           for r in crops.curate_crop_lines(lines, 2018, 2024).collect()}
    want = brute_curate(MADE_UP, 2018, 2024)
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert _same(value, got[key][col]), (key, col, value, got[key][col])
    # The repeated line's first copy lacks 2018 soy; the later copy's value wins for it.
    assert got[(5100001, 2018, "soja")]["area_colhida_ha"] == 90.0
    # Harvested above planted and zero planted area.
    assert got[(5100001, 2019, "soja")]["aproveitamento_area_pct"] == pytest.approx(100 * 130 / 120)
    assert got[(5100001, 2020, "soja")]["area_plantada_ha"] == 130.0
    assert got[(5100001, 2021, "soja")]["aproveitamento_area_pct"] is None


def test_parse_rows_per_line(spark):
    lines = spark.createDataFrame(MADE_UP, "arquivo string, linha bigint, texto string")
    parsed = parse_block_report(lines).collect()
    # Lines 5, 8, 10, 11, 13 count; each gives 14 rows.
    assert len(parsed) == 5 * 14
    first = [r for r in parsed if r["linha"] == 5]
    assert first[0]["municipio"] == "Vila; Distrito" and first[0]["uf"] == "MT"
    assert [r["valor_texto"] for r in sorted(first, key=lambda r: (r["ano"], r["cultura"]))][:4] == ["-", "100",
                                                                                                        "...", "120"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_curated_table_matches_plain_python_on_given_tables(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    pdf = pd.read_parquet(os.path.join(src, "crop_report_lines.parquet"))
    rows = list(pdf[["arquivo", "linha", "texto"]].itertuples(index=False, name=None))
    want = brute_curate(rows, 2019, 2024)
    got = {(r["codigo_ibge"], r["ano"], r["cultura"]): r.asDict() for r in crops.curated_crops(spark, src).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert _same(value, got[key][col]), (key, col, value, got[key][col])


def test_top_municipalities_against_plain_python(spark, sf001):
    pdf = pd.read_parquet(os.path.join(sf001, "crop_report_lines.parquet"))
    cur = brute_curate(list(pdf[["arquivo", "linha", "texto"]].itertuples(index=False, name=None)), 2019, 2024)
    totals = {}
    for (code, _, cultura), row in cur.items():
        t = totals.setdefault((cultura, code), 0.0)
        totals[(cultura, code)] = t + (row["quantidade_produzida_t"] or 0.0)
    got = crops.top_crop_municipalities(spark, sf001).collect()
    for cultura in ("cana", "soja"):
        ranked = sorted(((-v, code) for (c, code), v in totals.items() if c == cultura))[:20]
        mine = sorted((r for r in got if r["cultura"] == cultura), key=lambda r: r["posicao"])
        assert [(r["codigo_ibge"]) for r in mine] == [code for _, code in ranked]
        assert [r["quantidade_produzida_t"] for r in mine] == pytest.approx([-v for v, _ in ranked])


def test_block_duplicates_counts_every_coded_line(spark):
    lines = spark.createDataFrame(MADE_UP, "arquivo string, linha bigint, texto string")
    coded = block_code_lines(lines).groupBy("codigo_ibge").count().collect()
    assert {r["codigo_ibge"]: r["count"] for r in coded} == {"5100009": 1, "5100001": 3, "5100002": 1, "5100003": 2}


def test_expectations_flag_null_state(spark, sf001):
    rules = {r["regra"]: r for r in crops.crop_expectations(spark, sf001).collect()}
    assert rules["chave_unica"]["violacoes"] == 0
    assert rules["chave_nao_nula"]["ok"]
    assert rules["uf_nula"]["violacoes"] > 0  # the table has a name without '(UF)'


def test_curate_writes_and_reads_back(spark, sf001, scratch_dir):
    back = crops.crop_report_curate(spark, sf001, output_dir=scratch_dir)
    assert back.count() == crops.curated_crops(spark, sf001).count()
    assert os.path.isdir(os.path.join(scratch_dir, "processed", "crops"))
    assert back.agg(F.min("ano"), F.max("ano")).first() == (2019, 2024)


def test_parse_does_not_depend_on_bucket_size(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "crop_report_lines.parquet"))
    small = parse_block_report(lines, bucket_size=3).collect()
    default = parse_block_report(lines).collect()
    assert sorted(map(tuple, small), key=repr) == sorted(map(tuple, default), key=repr)
    assert len(default) > 0

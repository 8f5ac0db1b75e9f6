"""Column expressions on small hand-made rows, including odd values."""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

from agrolens.functions.text import (
    classify_change,
    encode_flag,
    parse_date,
    parse_decimal_br,
    region_from_code,
    region_from_uf,
    slugify,
    split_name_uf,
    split_outside_quotes,
    strip_ws,
    to_number,
    unquote,
)


def _one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def _python_slug(s):
    import re

    s = "".join(c for c in unicodedata.normalize("NFKD", s) if not unicodedata.combining(c)).lower()
    return re.sub(r"[^a-z0-9]+", "_", s).strip("_")


def test_slugify_matches_nfkd_folding(spark):
    names = ["São Paulo", "SAO PAULO", "São Paulo", " Jarãri da Serra; Distrito", "Purupo d'Oeste",
             "PRECIPITAÇÃO TOTAL, HORÁRIO (mm)", "CODIGO (WMO):", "Ĳssel ǅ", "___x__"]
    assert _one(spark, names, slugify) == [_python_slug(n) for n in names]


def test_to_number_never_turns_markers_into_zero(spark):
    got = _one(spark, ["12", " 3.5 ", "-", "...", "X", "", None, "1d", "NaN", "-7", "1,5"], to_number)
    assert got == [12.0, 3.5, None, None, None, None, None, None, None, -7.0, None]


def test_parse_decimal_br_floor(spark):
    got = _one(spark, [",8", "-9999", "-9990", "-9989", "0", "12,25", "abc", ""], parse_decimal_br)
    assert got == [0.8, None, None, -9989.0, 0.0, 12.25, None, None]


def test_split_name_uf(spark):
    df = spark.createDataFrame([("Vila Exemplo (MT)",), ("Rio Tijóbu da Serra",), (" Nome ; Distrito (GO) ",),
                                ("Sem estado (mt)",)], "v string")
    rows = df.select(split_name_uf(F.col("v")).alias("s")).select("s.*").collect()
    assert [tuple(r) for r in rows] == [("Vila Exemplo", "MT"), ("Rio Tijóbu da Serra", None),
                                        ("Nome ; Distrito", "GO"), ("Sem estado (mt)", None)]


def test_split_outside_quotes_and_unquote(spark):
    line = '"5100001";"Jarãri da Serra; Distrito (MT)";"-";"";"say ""hi"""'
    df = spark.createDataFrame([(line,)], "v string")
    fields = df.select(F.transform(split_outside_quotes(F.col("v")), lambda c: unquote(c)).alias("f")).first()["f"]
    assert fields == ["5100001", "Jarãri da Serra; Distrito (MT)", "-", "", 'say "hi"']


def test_strip_ws_removes_tabs_and_nbsp(spark):
    assert _one(spark, ["\t a  ", "  ", None], strip_ws) == ["a", "", None]


def test_parse_date_rejects_impossible_dates(spark):
    got = _one(spark, ["2020-02-29", "2019-02-29", "31/12/2021", "2021/12/31", "", "2021-1-5"], parse_date)
    assert [str(x) if x else None for x in got] == ["2020-02-29", None, "2021-12-31", None, None, None]


def test_classify_change_band_is_inclusive(spark):
    got = _one(spark, [1.0, -1.0, 1.0000001, -1.5, None, 0.0], classify_change, "double")
    assert got == ["estavel", "estavel", "aumento", "reducao", "nao_calculavel", "estavel"]


def test_flags_and_regions(spark):
    assert _one(spark, ["sim", "nao", "dados_nao_captados", None], encode_flag) == [1, 0, None, None]
    assert _one(spark, ["MT", "RS", "SP", "BA", "TO", "XX", None], region_from_uf) == [
        "Centro-Oeste", "Sul", "Sudeste", "Nordeste", "Norte", None, None]
    assert _one(spark, [" CO", "N", "S", "ZZ"], region_from_code) == ["Centro-Oeste", "Norte", "Sul", "ZZ"]


def test_slug_is_the_same_for_both_encodings_of_a_name(spark):
    import unicodedata

    names = ["Ẽxu", "Ỹpê", "São João", "ﬁm Ⅷ", "Ａraçá"]
    pairs = [(n, unicodedata.normalize("NFD", n)) for n in names]
    rows = spark.createDataFrame(pairs, "a string, b string").select(slugify("a").alias("a"), slugify("b").alias("b")).collect()
    assert [r.a for r in rows] == [r.b for r in rows] == ["exu", "ype", "sao_joao", "fim_viii", "araca"]

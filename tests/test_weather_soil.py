"""Daily weather cleaning, station geography and soil curation on made-up rows with odd cases."""

from __future__ import annotations

from pyspark.sql import types as T

from agrolens.plans import soil, weather

DAILY_COLS = ["arquivo", "codigo_wmo", "uf", "regiao", "data", "horas_observadas", "latitude", "longitude",
              "precipitacao_total_mm", "temperatura_media_c", "umidade_media_pct", "choveu", "completude_pct"]


def _daily(spark, rows, odd):
    """Made-up rows in the full daily schema; columns not listed in DAILY_COLS are NULL."""
    schema = spark.read.parquet(f"{odd}/station_daily.parquet").schema
    full = [tuple(dict(zip(DAILY_COLS, r)).get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


# Made-up station rows: a repeated row, an impossible date, a DD/MM/YYYY date, a late correction.
ROWS = [
    ("CO/MT_X1.csv", "X1", "MT", "Centro-Oeste", "2020-01-01", 24, -15.5, -55.5, 10.0, 25.0, 80.0, "sim", 100.0),
    ("CO/MT_X1.csv", "X1", "MT", "Centro-Oeste", "2020-01-01", 24, -15.5, -55.5, 10.0, 25.0, 80.0, "sim", 100.0),
    ("CO/MT_X1.csv", "X1", "MT", "Centro-Oeste", "2020-02-30", 24, -15.5, -55.5, 99.0, 25.0, 80.0, "sim", 100.0),
    ("CO/MT_X1.csv", "X1", "MT", "Centro-Oeste", "02/01/2020", 24, -15.5, -55.5, None, 24.0, 70.0, "nao", 90.0),
    ("CO/MT_X1.csv", "X1", "MT", "Centro-Oeste", "2020-01-03", 24, -15.5, -55.5, 5.0, 23.0, 60.0, "sim", 100.0),
    ("CE/correcoes_2025.csv", "X1", "MT", "Centro-Oeste", "2020-01-03", 24, -15.5, -55.5, 7.0, 23.0, 60.0, "sim",
     100.0),
    ("S/PR_X2.csv", "X2", "GO", "Sul", "2020-01-01", 24, -25.5, -50.5, 1.0, 20.0, 50.0, "nao", 100.0),
]


def test_cleaning_dates_duplicates_and_corrections(spark, scratch_dir, odd):
    _daily(spark, ROWS, odd).write.parquet(f"{scratch_dir}/station_daily.parquet")
    rows = {(r["codigo_wmo"], r["ano"]): r for r in weather.station_year_climate(spark, scratch_dir).collect()}
    x1 = rows[("X1", 2020)]
    # 10 (duplicate counted once) + NULL + 7 (the correction replaces 5); the impossible date is dropped.
    assert x1["precipitacao_anual_mm"] == 17.0 and x1["dias_chuva_validos"] == 2
    assert x1["dias_observados"] == 3 and x1["dias_com_chuva"] == 2


def test_geo_quality_flags_declared_state(spark, scratch_dir, odd):
    _daily(spark, ROWS, odd).write.parquet(f"{scratch_dir}/station_daily.parquet")

    def square(x0, y0):
        corners = [(x0, y0), (x0 + 1, y0), (x0 + 1, y0 + 1), (x0, y0 + 1), (x0, y0)]
        return [[[{"x": x, "y": y} for x, y in corners]]]

    polys = [("5100001", "Mun MT", "MT", "Centro-Oeste", 1.0, square(-56.0, -16.0)),
             ("4100001", "Mun PR", "PR", "Sul", 1.0, square(-51.0, -26.0))]
    schema = T.StructType([T.StructField("CD_MUN", T.StringType()), T.StructField("NM_MUN", T.StringType()),
                           T.StructField("SIGLA_UF", T.StringType()), T.StructField("NM_REGIA", T.StringType()),
                           T.StructField("AREA_KM2", T.DoubleType()),
                           T.StructField("geometry", T.ArrayType(T.ArrayType(T.ArrayType(T.StructType(
                               [T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])))))])
    spark.createDataFrame(polys, schema).write.parquet(f"{scratch_dir}/municipal_boundaries.parquet")
    q = {r["codigo_wmo"]: r for r in weather.station_geo_quality(spark, scratch_dir).collect()}
    assert q["X1"]["codigo_ibge"] == 5100001 and q["X1"]["qualidade"] == "ok"
    assert q["X2"]["uf_poligono"] == "PR" and q["X2"]["uf_declarada"] == "GO"
    assert q["X2"]["qualidade"] == "uf_divergente"


SOIL_SCHEMA = ("CD_MUN string, NM_MUN string, SIGLA_UF string, SIGLA_RG string, AREA_KM2 double, "
               "carbon_2019 double, carbon_2020 double, carbon_2021 double, carbon_2022 double, carbon_2023 double, "
               "carbon_2024 double")


def test_soil_curation_odd_rows(spark, scratch_dir):
    rows = [
        (" 5100001 ", " Vila ", "MT", "CO", 10.0, 100.0, 1.0, 1.0, 1.0, 1.0, 101.0),      # +1 % exactly
        ("5100001", "Vila", "MT", "CO", 10.0, 100.0, None, None, None, None, None),      # fewer values: loses
        ("5100002", "Zero", "GO", "XX", 5.0, 0.0, 1.0, 1.0, 1.0, 1.0, 2.0),               # zero in 2019
        ("5100003", "Queda", "MS", "CO", 5.0, 100.0, 1.0, 1.0, 1.0, 1.0, 99.0),           # -1 % exactly
        ("5100004", "Vazio", "DF", "CO", 5.0, None, None, None, None, None, None),        # all years missing
        ("510000", "Curto", "MT", "CO", 5.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),               # 6-digit code
        ("5100005", "Cai", "PR", "S", 5.0, 100.0, 1.0, 1.0, 1.0, 1.0, 50.0),
        ("5100005", "Cai", "PR", "S", 5.0, 100.0, 1.0, 1.0, 1.0, 1.0, 50.0),              # identical row
    ]
    spark.createDataFrame(rows, SOIL_SCHEMA).write.parquet(f"{scratch_dir}/soil_carbon_wide.parquet")
    ch = {r["codigo_ibge"]: r for r in soil.soil_carbon_change(spark, scratch_dir).collect()}
    assert set(ch) == {5100001, 5100002, 5100003, 5100004, 5100005}
    assert ch[5100001]["classe"] == "estavel" and ch[5100001]["c2024"] == 101.0
    assert ch[5100003]["classe"] == "estavel"
    assert ch[5100002]["classe"] == "nao_calculavel" and ch[5100002]["variacao_t_ha"] == 2.0
    assert ch[5100004]["classe"] == "nao_calculavel" and ch[5100005]["classe"] == "reducao"
    assert ch[5100002]["regiao"] == "XX" and ch[5100001]["regiao"] == "Centro-Oeste"
    cur = soil.curated_soil(spark, scratch_dir)
    assert cur.count() == 5 * 6
    status = {(r["codigo_ibge"], r["ano"]): r["status_dado"] for r in cur.collect()}
    assert status[(5100004, 2019)] == "dados_nao_captados" and status[(5100001, 2019)] == "disponivel"
    rules = {r["regra"]: r["violacoes"] for r in soil.soil_expectations(spark, scratch_dir).collect()}
    assert rules["regiao_conhecida"] == 6 and rules["chave_unica"] == 0 and rules["seis_anos"] == 0
    matrix = {r["codigo_ibge"] for r in soil.soil_carbon_year_matrix(spark, scratch_dir).collect()}
    assert 5100004 not in matrix and len(matrix) == 4

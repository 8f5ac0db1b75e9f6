"""Hourly archive audit on made-up archives and members."""

from __future__ import annotations

from agrolens.plans import hourly
from agrolens.sources.hourly import member_info

HEADER = "Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);TEMPERATURA DO AR (°C);"
PRE = ["REGIÃO:;CO", "UF:;MT", "ESTAÇÃO:;VILA EXEMPLO", "CODIGO (WMO):;X001", "LATITUDE:;-12,5",
       "LONGITUDE:;-55,25"]


def _member(name, lines):
    return [(name, i + 1, t) for i, t in enumerate(lines)]


# Made-up archive members (station files, a note, an empty file and odd headers).
MEMBERS = {
    "A.CSV": PRE + [HEADER, "2019/01/01;0000 UTC;,8;20;", "2019/01/01;0100 UTC;-9999;21;", "2019/01/01;0200 UTC;0;22;"],
    "b.csv": PRE + ["Data;Hora UTC;TEMPERATURA DO AR (°C);PRECIPITAÇÃO TOTAL, HORÁRIO (mm);EXTRA;",
                    "2019/01/02;0000 UTC;20;-9990;1;", "2019/01/02;0100 UTC;20;-9989;1;"],
    "c.csv": PRE[:1] + ["UF:;SP"] + PRE[2:] + [HEADER, "2019/01/03;0000 UTC;5;20;"],
    "d.csv": PRE + ["sem cabeçalho aqui"] * 25,
    "e.csv": PRE + ["Data;Hora UTC;PRECIPITAÇÃO TOTAL, HORÁRIO (mm);", "2019/01/04;0000 UTC;-9999;",
                    "2019/01/04;0100 UTC;abc;"],
    "nota.txt": ["apenas uma nota"],
}


def _tables(spark):
    lines = []
    for name, text in MEMBERS.items():
        lines += [("h/2019/2019.zip", m, linha, t) for m, linha, t in _member(name, text)]
    lines.append(("h/2020/2020.zip", "F.CSV", 1, "UF:;MT"))
    archives = [("h/2019/2019.zip", 2019, True, m, 10) for m in [*MEMBERS, "vazio.CSV"]]
    archives += [("h/2020/2020.zip", 2020, True, "F.CSV", 10), ("h/2020/2020_b.zip", 2020, True, "G.CSV", 10),
                 ("h/2021/ruim.zip", 2021, False, None, 5)]
    lines_df = spark.createDataFrame(lines, "caminho string, membro string, linha int, texto string")
    arch_df = spark.createDataFrame(archives, "caminho string, pasta_ano int, zip_valido boolean, membro string, "
                                              "tamanho_bytes bigint")
    return lines_df, arch_df


def _write(spark, folder, lines_df, arch_df):
    lines_df.write.mode("overwrite").parquet(f"{folder}/hourly_lines.parquet")
    arch_df.write.mode("overwrite").parquet(f"{folder}/hourly_archives.parquet")


def test_member_info_headers_and_metadata(spark):
    lines_df, _ = _tables(spark)
    info = {r["membro"]: r for r in member_info(lines_df).collect()}
    assert info["A.CSV"]["linha_cabecalho"] == 7
    assert info["A.CSV"]["metadados"] == {"regiao": "CO", "uf": "MT", "estacao": "VILA EXEMPLO",
                                          "codigo_wmo": "X001", "latitude": "-12,5", "longitude": "-55,25"}
    assert info["A.CSV"]["coluna_chuva"] == 3 and info["b.csv"]["coluna_chuva"] == 4
    assert info["d.csv"]["linha_cabecalho"] is None and info["d.csv"]["metadados"] == {}
    assert info["nota.txt"]["linha_cabecalho"] is None


def test_diagnostics_inventory_and_errors(spark, scratch_dir):
    lines_df, arch_df = _tables(spark)
    _write(spark, scratch_dir, lines_df, arch_df)
    inv = {r["pasta_ano"]: r for r in hourly.hourly_archive_inventory(spark, scratch_dir).collect()}
    assert inv[2019]["utilizavel"] and inv[2019]["itens"] == 7 and inv[2019]["arquivos_csv"] == 6
    assert not inv[2020]["utilizavel"] and inv[2020]["zips_validos"] == 2
    assert inv[2021]["zips_validos"] == 0 and inv[2021]["arquivo_zip"] is None

    diag = {r["arquivo"]: r for r in hourly.member_diagnostics(spark, scratch_dir).collect()}
    assert set(diag) == {"A.CSV", "b.csv", "e.csv"}  # c.csv is out of scope, d.csv has no header
    a = diag["A.CSV"]
    assert (a["registros"], a["validos"], a["ausentes"], a["zeros"], a["positivos"]) == (3, 2, 1, 1, 1)
    assert a["precipitacao_max_mm"] == 0.8 and a["precipitacao_acumulada_mm"] == 0.8
    b = diag["b.csv"]
    assert (b["registros"], b["validos"], b["ausentes"]) == (2, 1, 1)  # -9990 missing, -9989 kept
    assert b["precipitacao_acumulada_mm"] == -9989.0
    e = diag["e.csv"]
    assert (e["validos"], e["ausentes"], e["precipitacao_acumulada_mm"]) == (0, 2, None)

    errors = {(r["membro"], r["erro"]) for r in hourly.ingest_errors(spark, scratch_dir).collect()}
    assert errors == {("d.csv", "sem_cabecalho"), ("vazio.CSV", "sem_cabecalho")}


def test_header_drift(spark, scratch_dir):
    lines_df, arch_df = _tables(spark)
    _write(spark, scratch_dir, lines_df, arch_df)
    drift = {r["membro"]: r for r in hourly.hourly_header_drift(spark, scratch_dir).collect()}
    # Expected header: the one shared by A.CSV and c.csv.
    assert set(drift) == {"b.csv", "e.csv"}
    assert drift["b.csv"]["extras"] == ["EXTRA"] and drift["b.csv"]["faltantes"] == []
    assert drift["b.csv"]["colunas"] == 5 and not drift["b.csv"]["so_ordem"]
    assert drift["e.csv"]["faltantes"] == ["TEMPERATURA DO AR (°C)"] and drift["e.csv"]["extras"] == []


def test_readings_parse(spark, scratch_dir):
    lines_df, arch_df = _tables(spark)
    _write(spark, scratch_dir, lines_df, arch_df)
    rows = {(r["membro"], r["linha"]): r for r in hourly.hourly_readings_parse(spark, scratch_dir).collect()}
    r = rows[("A.CSV", 8)]
    assert str(r["data"]) == "2019-01-01" and r["hora_utc"] == "0000 UTC" and r["precipitacao_mm"] == 0.8
    assert rows[("A.CSV", 9)]["precipitacao_mm_status"] == "ausente"
    assert not any(m == "c.csv" for m, _ in rows)

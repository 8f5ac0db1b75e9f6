"""Raw ZIP archives and CSV files of mixed layouts, on made-up files and against Python's own readers."""

from __future__ import annotations

import csv
import io
import os
import struct
import zipfile
from collections import Counter
from datetime import date

from agrolens.plans import hourly, star, weather
from agrolens.sources.csv_files import file_layouts, named_columns
from agrolens.sources.delimited import file_headers, read_csv_folder
from agrolens.sources.zip_members import member_lines

FILE = "caminho string, conteudo binary"
STATION = "REGIAO:;CO\r\nUF:;MT\r\nCODIGO (WMO):;A1\r\nData;Hora UTC;PRECIPITAÇÃO TOTAL (mm);\r\n2019/01/01;0000 UTC;,8;\r\n\r\n2019/01/01;0100 UTC;-9999;\r\n"


def archive(members: dict[str, str], packing=zipfile.ZIP_DEFLATED) -> bytes:
    """A made-up archive of Latin-1 members."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", packing) as z:
        for name, text in members.items():
            z.writestr(name, text.encode("latin-1"))
    return out.getvalue()


def changed(content: bytes, at: int, value: bytes) -> bytes:
    return content[:at] + value + content[at + len(value):]


def made_up_archives() -> list[tuple[str, bytes | None]]:
    good = archive({"A.CSV": STATION, "sub/b.csv": STATION.replace("UF:;MT", "UF:;SP"), "leia.txt": "nota", "vazio.csv": "", "C.Csv": "UF:;MT\r\n"})
    # Deliberately damaged: a flipped byte of the packed text, a wrong checksum, an encryption mark and an unknown way of packing.
    stored = archive({"D.CSV": STATION}, zipfile.ZIP_STORED)
    flipped = changed(stored, 60, b"?")
    listed = stored.index(b"PK\x01\x02")
    encrypted = changed(stored, listed + 8, struct.pack("<H", 1))
    unknown = changed(stored, listed + 10, struct.pack("<H", 77))
    return [("good.zip", good), ("flipped.zip", flipped), ("encrypted.zip", encrypted), ("unknown.zip", unknown), ("cut.zip", good[:-40]),
            ("page.zip", b"<html>not found</html>"), ("empty.zip", b""), ("null.zip", None)]


def test_archives_with_damage(spark, scratch_dir):
    rows = hourly.ingest_archives(spark.createDataFrame(made_up_archives(), FILE), scratch_dir).collect()
    got = {(r.caminho, r.membro): (r.situacao, r.registros, r.validos, r.positivos, r.precipitacao_acumulada_mm) for r in rows}
    nothing = (None,) * 4
    assert got == {("good.zip", "A.CSV"): ("ok", 2, 1, 1, 0.8), ("good.zip", "vazio.csv"): ("sem_cabecalho", *nothing),
                   ("good.zip", "C.Csv"): ("sem_cabecalho", *nothing)} | {
        (f"{name}.zip", "D.CSV"): ("membro_ilegivel", *nothing) for name in ("flipped", "encrypted", "unknown")} | {
        (f"{name}.zip", None): ("zip_ilegivel", *nothing) for name in ("cut", "page", "empty", "null")}
    errors = spark.read.parquet(f"{scratch_dir}/audit/arquivos_com_erro")
    assert errors.count() == len(rows) - 1
    readings = spark.read.parquet(f"{scratch_dir}/processed/leituras_horarias").where("uf = 'SP'").collect()
    assert [(r.codigo_wmo, r.data, r.hora_utc, r.precipitacao_mm) for r in sorted(readings, key=lambda r: r.hora_utc)] == [
        ("A1", date(2019, 1, 1), "0000 UTC", 0.8), ("A1", date(2019, 1, 1), "0100 UTC", None)]


def test_only_line_feeds_end_a_line_and_long_members_come_whole(spark):
    text = "a\x0bb\x85c\rd\x1c\r\n\n" + "x\n" * 50_000 + "end"
    lines = member_lines(spark.createDataFrame([("a.zip", archive({"a.csv": text}))], FILE)).where("linha > 0").orderBy("linha").collect()
    assert [r.texto for r in lines] == ["a\x0bb\x85c\rd\x1c", "", *["x"] * 50_000, "end"]


def read_by_hand(content: bytes, sep: str = ",") -> list[dict]:
    try:
        text = content.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    return list(csv.DictReader(io.StringIO(text, newline=""), delimiter=sep))


def test_daily_files_by_column_name(spark, data_root):
    for folder in ("sf0.01", "odd"):
        source = os.path.join(data_root, folder)
        files = spark.read.parquet(f"{source}/daily_files.parquet").collect()
        expected = Counter()
        for f in files:
            for row in read_by_hand(bytes(f.conteudo)):
                rain, hours = row.get("precipitacao_total_mm"), row.get("horas_observadas")
                expected[f.caminho, row["codigo_wmo"], row.get("choveu") or None, float(rain) if rain else None, int(hours) if hours else None] += 1
        got = weather.daily_folder_ingest(spark, source).collect()
        assert Counter((r.caminho, r.codigo_wmo, r.choveu, r.precipitacao_total_mm, r.horas_observadas) for r in got) == expected


def test_layouts_do_not_depend_on_the_order_of_files(spark, scratch_dir):
    # Made-up files: swapped, missing and extra columns, quotes, an impossible date, no text, no known column, not UTF-8.
    files = [("a", b"codigo_wmo,data,choveu\nA,2025-02-30,sim\n"), ("b", b"\xef\xbb\xbfdata,nota,codigo_wmo\r\n2025-01-02,\"x, \"\"y\"\"\",B\r\n\r\n"),
             ("c", b"codigo_wmo,data,choveu"), ("d", b""), ("e", b"x;y\n1;2\n"), ("f", "codigo_wmo\nAção\n".encode("latin-1")), ("g", None),
             ("h", b'codigo_wmo,data,choveu\n"H\nh",2025-01-03,""\n')]
    results = []
    for order in (files, files[::-1]):
        out = os.path.join(scratch_dir, order[0][0])
        rows = weather.join_daily_files(spark.createDataFrame(order, FILE), out).collect()
        results.append(sorted((r.caminho, r.codigo_wmo, r.data, r.choveu) for r in rows))
        odd = {r.caminho: (r.n_colunas, r.faltantes, r.extras) for r in spark.read.parquet(f"{out}/audit/cabecalhos_diferentes").collect()}
        assert odd == {"b": (3, ["choveu"], ["nota"])}
        assert {r.caminho for r in spark.read.parquet(f"{out}/audit/arquivos_ilegiveis").collect()} == {"d", "e", "f", "g"}
    assert results[0] == results[1] == [("a", "A", None, "sim"), ("b", "B", date(2025, 1, 2), None), ("h", "H\nh", date(2025, 1, 3), None)]


def test_star_deliveries(spark, data_root, scratch_dir):
    files = {f.caminho: bytes(f.conteudo) for f in spark.read.parquet(os.path.join(data_root, "sf0.01", "star_files.parquet")).collect()}
    report = {r.caminho: r for r in star.star_csv_dialect_read(spark, os.path.join(data_root, "sf0.01"), scratch_dir).collect()}
    assert set(report) == set(files)
    expected = Counter()
    for path, content in files.items():
        rows = read_by_hand(content, report[path].separador)
        assert report[path].linhas == len(rows) and (report[path].colunas is None) == (content == b"")
        if path.endswith("/dim_municipio.csv"):
            expected.update((path, r["Codigo IBGE"], r[" Município "]) for r in rows)
    table = spark.read.parquet(f"{scratch_dir}/raw/dim_municipio")
    assert {"codigo_ibge", "município", "uf", "regiao", "area_km2", "caminho"} == set(table.columns)
    assert Counter((r.caminho, r.codigo_ibge, r["município"]) for r in table.collect()) == expected


def test_folder_of_large_files(spark, scratch_dir):
    # Made-up files, read in parts much smaller than the first one.
    with open(os.path.join(scratch_dir, "a.csv"), "w") as f:
        f.write("﻿n,text\n" + "".join(f'{i},"v, {i}"\n' for i in range(30_000)))
    with open(os.path.join(scratch_dir, "b.csv"), "wb") as f:
        f.write("text,other,n\nx,,-1\n".encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        rows = read_csv_folder(spark, scratch_dir, ["n", "text", "other"]).collect()
        assert sorted((int(r.n), r.text, r.other) for r in rows) == [(-1, "x", None), *[(i, f"v, {i}", None) for i in range(30_000)]]
        assert {tuple(r.colunas) for r in file_headers(spark, scratch_dir).collect()} == {("n", "text"), ("text", "other", "n")}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_open_quotes_last_to_the_end(spark):
    files = spark.createDataFrame([("a", b'x,y\n1,"open\n2,3\n')], FILE)
    assert [r.x for r in named_columns(file_layouts(files), ["x"]).collect()] == ["1"]

"""File readers and reshaping operators on made-up files written for the test."""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolens.operators.reshape import conform, constant_columns, drop_constant_columns, scope_filter, unpivot_years
from agrolens.sources.archives import read_zip_archives
from agrolens.sources.delimited import read_csv_folder, read_delimited
from agrolens.sources.hourly import member_info
from agrolens.sources.sinks import write_layer

SCHEMA = T.StructType([T.StructField("codigo", T.StringType()), T.StructField("nome", T.StringType()),
                       T.StructField("valor", T.DoubleType())])


def test_read_delimited_with_preamble_decimal_comma_and_markers(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "in")
    os.makedirs(folder)
    # Made-up report: BOM, two preamble lines, a header, decimal commas and missing-value tokens.
    text = '﻿Relatório de teste\nFonte: exemplo\ncodigo;nome;valor\n"0100001";"São José";1,5\n0100002;Vila;...\n0100003;" Ponte ";-\n'
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    with open(os.path.join(folder, "b.csv"), "wb") as f:
        f.write("x\ny\ncodigo;nome;valor\n0200001;Açaí;2,25\n".encode("latin-1"))
    utf = read_delimited(spark, os.path.join(folder, "a.csv"), SCHEMA, skip_rows=2, decimal=",",
                         na_values=["...", "-"]).orderBy("codigo").collect()
    assert [(r["codigo"], r["nome"], r["valor"]) for r in utf] == [("0100001", "São José", 1.5), ("0100002", "Vila", None),
                                                                   ("0100003", "Ponte", None)]
    lat = read_delimited(spark, os.path.join(folder, "b.csv"), SCHEMA, skip_rows=2, decimal=",",
                         encoding="ISO-8859-1").collect()
    assert [(r["codigo"], r["nome"], r["valor"]) for r in lat] == [("0200001", "Açaí", 2.25)]


def test_read_delimited_without_preamble(spark, scratch_dir):
    path = os.path.join(scratch_dir, "c.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("codigo;nome;valor\n1;a;3.5\n2;b;x\n")
    rows = read_delimited(spark, path, SCHEMA).orderBy("codigo").collect()
    assert [(r["codigo"], r["valor"]) for r in rows] == [("1", 3.5), ("2", None)]


def test_read_csv_folder_groups_by_header(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "estacoes", "CO")
    os.makedirs(folder)
    # Made-up station files with a reordered and a missing column.
    files = {"a.csv": "data,codigo_wmo,chuva\n2020-01-01,A1,1.0\n",
             "b.csv": "codigo_wmo,data,chuva\nB2,2020-01-02,2.0\n",
             "c.csv": "codigo_wmo,data\nC3,2020-01-03\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = {r["codigo_wmo"]: r for r in read_csv_folder(spark, os.path.dirname(folder),
                                                        ["codigo_wmo", "data", "chuva"]).collect()}
    assert rows["A1"]["chuva"] == "1.0" and rows["B2"]["data"] == "2020-01-02" and rows["C3"]["chuva"] is None
    assert rows["C3"]["arquivo"].endswith("c.csv")


def test_read_zip_archives_feeds_the_hourly_jobs(spark, scratch_dir):
    root = os.path.join(scratch_dir, "horario")
    os.makedirs(os.path.join(root, "2019"))
    os.makedirs(os.path.join(root, "2020"))
    # Made-up archive: a Latin-1 station member and a note; plus a file that is not a ZIP.
    member = "UF:;MT\nESTAÇÃO:;VILA\nData;Hora UTC;PRECIPITAÇÃO TOTAL (mm);\n2019/01/01;0000 UTC;,8;\n"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("A_2019.CSV", member.encode("latin-1"))
        z.writestr("LEIAME.TXT", "nota\n")
    with open(os.path.join(root, "2019", "2019.zip"), "wb") as f:
        f.write(buf.getvalue())
    with open(os.path.join(root, "2020", "2020.zip"), "wb") as f:
        f.write(b"not a zip")
    listing, lines = read_zip_archives(spark, root)
    listing2, lines2 = read_zip_archives(spark, root, per_member=True)
    assert sorted(map(tuple, listing.collect()), key=repr) == sorted(map(tuple, listing2.collect()), key=repr)
    assert lines.exceptAll(lines2).count() == 0 and lines2.exceptAll(lines).count() == 0
    lst = {(r["pasta_ano"], r["membro"]): r for r in listing.collect()}
    assert lst[(2019, "A_2019.CSV")]["zip_valido"] and lst[(2020, None)]["zip_valido"] is False
    info = {r["membro"]: r for r in member_info(lines).collect()}
    assert info["A_2019.CSV"]["linha_cabecalho"] == 3
    assert info["A_2019.CSV"]["metadados"] == {"uf": "MT", "estacao": "VILA"}
    assert lines.where(F.col("membro") == "LEIAME.TXT").count() == 1


def test_reshaping_operators(spark, scratch_dir):
    df = spark.createDataFrame([(" 1 ", "a", "2019", "10", "x"), ("2", "a", "2020", None, "x")],
                               "c string, k string, ano string, v2019 string, fixo string")
    schema = T.StructType([T.StructField("codigo", T.IntegerType()), T.StructField("ano", T.IntegerType()),
                           T.StructField("extra", T.DoubleType())])
    conf = conform(df, {"c": "codigo"}, schema).collect()
    assert [tuple(r) for r in conf] == [(1, 2019, None), (2, 2020, None)]
    assert scope_filter(conf_df := conform(df, {"c": "codigo"}, schema), years=(2020, 2024)).count() == 1
    assert conf_df.columns == ["codigo", "ano", "extra"]
    long = unpivot_years(df.select("k", "v2019"), ["k"]).collect()
    assert [(r["k"], r["ano"], r["valor"]) for r in long] == [("a", 2019, "10"), ("a", 2019, None)]
    # v2019's only non-null value is '10', so it counts as constant too.
    assert {r["coluna"]: r["valor"] for r in constant_columns(df).collect()} == {"k": "a", "fixo": "x",
                                                                                 "v2019": "10"}
    assert drop_constant_columns(df, keep=["k"]).columns == ["c", "k", "ano"]
    path = write_layer(df, scratch_dir, "curated", "t", sort_by=["c"])
    assert spark.read.parquet(path).count() == 2


def test_dialect_detection_reads_whole_files(spark, scratch_dir):
    from agrolens.sources.csv_dialect import detect_dialects, read_csv_auto

    folder = os.path.join(scratch_dir, "star")
    os.makedirs(folder)
    # Made-up exports: the Latin-1 byte sits far past the first 64 KB of the file.
    late = "codigo;nome\n" + "".join(f"{i};linha\n" for i in range(20000)) + "x99;Ação\n"
    with open(os.path.join(folder, "late.csv"), "wb") as f:
        f.write(late.encode("latin-1"))
    with open(os.path.join(folder, "comma.csv"), "w", encoding="utf-8") as f:
        f.write("Codigo IBGE,Nome-Mun\n1,São\n")
    d = {os.path.basename(r["caminho"]): (r["separador"], r["codificacao"])
         for r in detect_dialects(spark, folder).collect()}
    assert d == {"late.csv": (";", "ISO-8859-1"), "comma.csv": (",", "UTF-8")}
    df = read_csv_auto(spark, folder)
    assert set(df.columns) == {"codigo", "nome", "codigo_ibge", "nome_mun"}
    assert df.where("codigo = 'x99'").first()["nome"] == "Ação"


def test_geojson_boundaries_feed_point_in_polygon(spark, scratch_dir):
    import json

    from agrolens.operators.geo import point_in_polygon
    from agrolens.sources.boundaries import read_geojson_boundaries

    # Made-up features: a square with a hole, a two-part municipality and an unsupported geometry.
    feats = [
        {"type": "Feature", "properties": {"CD_MUN": "5100001", "NM_MUN": "A", "SIGLA_UF": "MT", "NM_REGIA": "CO",
                                           "AREA_KM2": 1.0},
         "geometry": {"type": "Polygon", "coordinates": [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]],
                                                         [[1, 1], [3, 1], [3, 3], [1, 3], [1, 1]]]}},
        {"type": "Feature", "properties": {"CD_MUN": "4100001", "NM_MUN": "B", "SIGLA_UF": "PR", "NM_REGIA": "S",
                                           "AREA_KM2": 2.0},
         "geometry": {"type": "MultiPolygon", "coordinates": [[[[10, 0], [11, 0], [11, 1], [10, 1], [10, 0]]],
                                                              [[[12, 0], [13, 0], [13, 1], [12, 1], [12, 0]]]]}},
        {"type": "Feature", "properties": {"CD_MUN": "3500001", "NM_MUN": "C", "SIGLA_UF": "SP", "NM_REGIA": "SE",
                                           "AREA_KM2": 3.0},
         "geometry": {"type": "Point", "coordinates": [5, 5]}},
    ]
    path = os.path.join(scratch_dir, "limites.jsonl")
    with open(path, "w") as f:
        f.write("\n".join(json.dumps(x) for x in feats) + "\n")
    b = read_geojson_boundaries(spark, path)
    rows = {r["CD_MUN"]: r for r in b.collect()}
    assert len(rows["5100001"]["geometry"][0]) == 2 and len(rows["4100001"]["geometry"]) == 2
    assert rows["3500001"]["geometry"] is None
    pts = spark.createDataFrame([(0.5, 0.5), (2.0, 2.0), (12.5, 0.5)], "longitude double, latitude double")
    hits = {(r["longitude"], r["latitude"]): r["CD_MUN"]
            for r in point_in_polygon(pts, b.select("CD_MUN", "geometry")).collect()}
    assert hits == {(0.5, 0.5): "5100001", (2.0, 2.0): None, (12.5, 0.5): "4100001"}
    assert read_geojson_boundaries(spark, path, ufs=["PR"]).count() == 1


def test_csv_layer_and_roundtrip_check(spark, scratch_dir):
    import pytest

    from agrolens.sources.sinks import verify_roundtrip

    df = spark.createDataFrame([(2019, "soja", 1.5), (2020, "cana", None)], "ano int, cultura string, v double")
    path = write_layer(df, scratch_dir, "curated", "tabela", fmt="csv", sort_by=["ano"])
    back = spark.read.option("header", "true").csv(path)
    assert back.columns == ["ano", "cultura", "v"] and back.count() == 2
    verify_roundtrip(df, spark.read.schema(df.schema).option("header", "true").csv(path), "ano", "cultura")
    with pytest.raises(ValueError):
        verify_roundtrip(df, df.where("ano = 2019"), "ano", "cultura")

"""Streaming jobs: results after restarts equal the batch result over all input."""

from __future__ import annotations

import math
import os

import pandas as pd
from pyspark.sql import functions as F

from agrolens.sources.hourly import MEMBER
from agrolens.streaming.daily_upsert import OUTPUT_COLUMNS, compact_station_days, current_table, run_daily_upsert
from agrolens.streaming.hourly_diagnostics import (
    compact_diagnostics,
    current_diagnostics,
    member_diagnostics,
    run_hourly_stream,
    valid_csv_members,
)


def _split_to_files(pdf: pd.DataFrame, folder: str, parts: int, start: int = 0) -> list[str]:
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{start + i:03d}.parquet")
        pdf.iloc[i::parts].to_parquet(path, index=False)
        paths.append(path)
    return paths


def _brute_station_days(pdf: pd.DataFrame) -> dict:
    best = {}
    for row in pdf.to_dict("records"):
        data = (row["data"] or "").strip()
        if not data:
            continue
        row = dict(row, data=data)
        rain = row["precipitacao_total_mm"]
        has_rain = rain is not None and not (isinstance(rain, float) and math.isnan(rain))
        rank = ("correcoes" in row["arquivo"], has_rain, rain if has_rain else 0.0, row["arquivo"])
        key = (row["codigo_wmo"], data)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    return {k: v[1] for k, v in best.items()}


def test_daily_upsert_survives_restart(spark, odd, scratch_dir):
    pdf = pd.read_parquet(os.path.join(odd, "station_daily.parquet"))
    src = os.path.join(scratch_dir, "incoming")
    state = os.path.join(scratch_dir, "state")
    half = len(pdf) // 2
    _split_to_files(pdf.iloc[:half], src, 2)
    run_daily_upsert(spark, src, state)
    run_daily_upsert(spark, src, state)  # restart with nothing new: no duplicates
    assert compact_station_days(spark, state) is not None  # fold the first batches into a snapshot
    _split_to_files(pdf.iloc[half:], src, 2, start=2)
    run_daily_upsert(spark, src, state)  # restart picks up the new files only
    got = {(r["codigo_wmo"], r["data"]): r for r in current_table(spark, state).collect()}
    want = _brute_station_days(pdf)
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key]["arquivo"] == row["arquivo"]
        r1, r2 = got[key]["precipitacao_total_mm"], row["precipitacao_total_mm"]
        assert (r1 is None and (r2 is None or math.isnan(r2))) or r1 == r2
    assert current_table(spark, state).columns == OUTPUT_COLUMNS


def test_daily_upsert_does_not_depend_on_arrival_order(spark, odd, scratch_dir):
    pdf = pd.read_parquet(os.path.join(odd, "station_daily.parquet"))
    a, b = os.path.join(scratch_dir, "a"), os.path.join(scratch_dir, "b")
    _split_to_files(pdf, a, 3)
    _split_to_files(pdf.iloc[::-1], b, 5)
    run_daily_upsert(spark, a, os.path.join(scratch_dir, "sa"))
    run_daily_upsert(spark, b, os.path.join(scratch_dir, "sb"), max_files_per_trigger=2)
    ta = current_table(spark, os.path.join(scratch_dir, "sa"))
    tb = current_table(spark, os.path.join(scratch_dir, "sb"))
    assert ta.exceptAll(tb).count() == 0 and tb.exceptAll(ta).count() == 0


def _rounded(diagnostics):
    return {(r.caminho, r.membro): (r.registros, r.validos, r.zeros, r.positivos,
                                    None if r.precipitacao_acumulada_mm is None else round(r.precipitacao_acumulada_mm, 6))
            for r in diagnostics.collect()}


def test_hourly_stream_equals_batch(spark, data_root, scratch_dir):
    src_dir = os.path.join(data_root, "sf0.1")
    pdf = pd.read_parquet(os.path.join(src_dir, "hourly_lines.parquet"))
    archives = spark.read.parquet(os.path.join(src_dir, "hourly_archives.parquet"))
    incoming = os.path.join(scratch_dir, "lines")
    state = os.path.join(scratch_dir, "state")
    third = len(pdf) // 3
    _split_to_files(pdf.iloc[:third], incoming, 2)
    run_hourly_stream(spark, incoming, archives, state, max_files_per_trigger=1)
    assert compact_diagnostics(spark, state) is not None
    _split_to_files(pdf.iloc[third:], incoming, 3, start=2)
    run_hourly_stream(spark, incoming, archives, state, max_files_per_trigger=2)
    lines = spark.read.parquet(os.path.join(src_dir, "hourly_lines.parquet")) \
        .join(valid_csv_members(archives), MEMBER, "left_semi")
    want = _rounded(member_diagnostics(lines))
    assert _rounded(current_diagnostics(spark, state)) == want and want


def test_headers_may_arrive_last(spark, scratch_dir):
    # Made-up members: rain in another column each, none at all, and one that is all header.
    heads = {"a.csv": "Data;Hora;Precipitação;X;", "b.csv": "Data;Hora;X;PRECIPITACAO (mm);", "c.csv": "Data;Hora;X;", "d.csv": "Data;Precipitação;"}
    lines = [("z", m, 3, h) for m, h in heads.items()] + [("z", m, n, "UF:;MT") for m in heads for n in (1, 2)]
    lines += [("z", m, n, f"2019/01/01;{n};{n % 3};{',5' if n % 2 else '-9999'};") for m in ("a.csv", "b.csv", "c.csv") for n in range(4, 60)]
    lines += [("z", "b.csv", 60, "2019/01/02;0"), ("z", "b.csv", 61, ";;;;")]
    archives = spark.createDataFrame([("z", True, m) for m in heads], "caminho string, zip_valido boolean, membro string")
    pdf = pd.DataFrame(lines, columns=["caminho", "membro", "linha", "texto"]).sort_values("linha", ascending=False)
    incoming, state = os.path.join(scratch_dir, "lines"), os.path.join(scratch_dir, "state")
    for start in range(0, len(pdf), 40):
        _split_to_files(pdf.iloc[start:start + 40], incoming, 1, start=start)
        run_hourly_stream(spark, incoming, archives, state)
        if start == 80:
            compact_diagnostics(spark, state)
    late = [("z", "a.csv", n, "2019/01/03;0;9;9;") for n in (70, 71)]
    _split_to_files(pd.DataFrame(late, columns=pdf.columns), incoming, 1, start=900)
    run_hourly_stream(spark, incoming, archives, state)
    # Once the header is complete, only its rain column is counted.
    newest = spark.read.parquet(f"{state}/counts")
    newest = newest.where(F.col("batch_id") == newest.agg(F.max("batch_id")).first()[0])
    assert {r.coluna for r in newest.collect()} == {0, 3}
    got = _rounded(current_diagnostics(spark, state))
    assert got == {("z", "a.csv"): (58, 58, 18, 40, 75.0), ("z", "b.csv"): (57, 28, 0, 28, 14.0), ("z", "d.csv"): (0, 0, 0, 0, None)}

"""Operators against direct Python computations on made-up inputs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from agrolens.operators.geo import haversine_km, idw, point_in_polygon
from agrolens.operators.quality import multiplicity_histogram, null_profile
from agrolens.operators.sequence import fill_forward


def _inside(px, py, geometry):
    on_edge = False
    crossings = 0
    for part in geometry:
        for ring in part:
            for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
                if (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1) == 0 and min(x1, x2) <= px <= max(x1, x2) \
                        and min(y1, y2) <= py <= max(y1, y2):
                    on_edge = True
                if (y1 > py) != (y2 > py) and px < x1 + (x2 - x1) * (py - y1) / (y2 - y1):
                    crossings += 1
    return not on_edge and crossings % 2 == 1


# Made-up polygons: a concave L shape, a square with a hole, and a two-part polygon.
POLYGONS = {
    1: [[[(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4), (0, 0)]]],
    2: [[[(5, 0), (9, 0), (9, 4), (5, 4), (5, 0)], [(6, 1), (8, 1), (8, 3), (6, 3), (6, 1)]]],
    3: [[[(10, 0), (11, 0), (11, 1), (10, 1), (10, 0)]], [[(12, 0), (13, 0), (13, 1), (12, 1), (12, 0)]]],
}


def test_point_in_polygon_matches_brute_force(spark):
    rng = random.Random(3)
    pts = [(i, rng.uniform(-1, 14), rng.uniform(-1, 5)) for i in range(400)]
    pts += [(1000, 2.0, 1.0), (1001, 0.0, 0.0), (1002, 7.0, 2.0), (1003, 0.5, 2.0), (1004, 12.5, 0.5),
            (1005, 11.5, 0.5), (1006, 6.0, 2.0), (1007, None, 1.0)]
    points = spark.createDataFrame(pts, "pid long, longitude double, latitude double")
    geo_rows = [(k, [[[{"x": float(x), "y": float(y)} for x, y in ring] for ring in part] for part in g])
                for k, g in POLYGONS.items()]
    polys = spark.createDataFrame(geo_rows, "codigo int, geometry array<array<array<struct<x:double,y:double>>>>")
    got = {(r["pid"], r["codigo"]) for r in point_in_polygon(points, polys, cell_size=0.7).collect()}
    want = set()
    for pid, x, y in pts:
        hits = [k for k, g in POLYGONS.items() if x is not None and _inside(x, y, g)]
        want |= {(pid, k) for k in hits} or {(pid, None)}
    assert got == want
    assert (1000, None) in got and (1001, None) in got and (1002, None) in got  # edge, vertex, hole
    assert (1003, 1) in got and (1004, 3) in got and (1006, None) in got


def test_idw_matches_brute_force(spark):
    rng = random.Random(11)
    stations = [(f"S{i:02d}", rng.uniform(-34, -30), rng.uniform(-64, -58), 2020, "v", rng.uniform(0, 100))
                for i in range(25)]
    stations.append(("S99", -31.0, -60.0, 2020, "v", 42.0))
    targets = [(t, rng.uniform(-34, -30), rng.uniform(-64, -58)) for t in range(30)] + [(99, -31.0, -60.0),
                                                                                     (100, 10.0, 10.0)]
    sdf = spark.createDataFrame(stations, "codigo_wmo string, latitude double, longitude double, ano int, "
                                          "variavel string, valor double")
    tdf = spark.createDataFrame(targets, "codigo_ibge long, latitude double, longitude double")
    got = {r["codigo_ibge"]: r for r in idw(tdf, sdf, ["ano", "variavel"], k=5, radius_km=300).collect()}

    def hav(a1, o1, a2, o2):
        p1, p2 = math.radians(a1), math.radians(a2)
        a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(o2 - o1) / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))

    for t, lat, lon in targets:
        near = sorted((hav(lat, lon, s[1], s[2]), s[0], s[5]) for s in stations)
        near = [x for x in near if x[0] <= 300][:5]
        if not near:
            assert t not in got
            continue
        if near[0][0] == 0:
            want = near[0][2]
        else:
            want = sum(v / d ** 2 for d, _, v in near) / sum(1 / d ** 2 for d, _, _ in near)
        assert got[t]["valor"] == pytest.approx(want)
        assert got[t]["estacoes"] == len(near)
    assert got[99]["valor"] == 42.0


def test_haversine_known_distance(spark):
    row = spark.range(1).select(haversine_km(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("d")).first()
    assert row["d"] == pytest.approx(111.195, abs=1e-3)


def test_fill_forward_across_buckets(spark):
    rows = [("f", i, "A" if i == 3 else ("B" if i == 25 else None)) for i in range(1, 40)]
    rows += [("g", i, None) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "arquivo string, linha long, m string")
    out = {(r["arquivo"], r["linha"]): r["v"] for r in fill_forward(df, ["arquivo"], "linha", "m", "v", 4).collect()}
    for (f, i), v in out.items():
        want = None if f == "g" or i < 3 else ("A" if i < 25 else "B")
        assert v == want, (f, i, v)


def test_histogram_and_null_profile(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", 2), ("b", 3), (None, 4), ("  ", 5)],
                               "k string, v int")
    hist = {r["multiplicidade"]: (r["grupos"], r["excedentes"]) for r in multiplicity_histogram(df, ["k"]).collect()}
    assert hist == {1: (2, 0), 2: (1, 1), 3: (1, 2)}
    prof = {r["coluna"]: r["nulos"] for r in null_profile(df).collect()}
    assert prof == {"k": 2, "v": 1}

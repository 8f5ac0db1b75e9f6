"""Polygon cells and nearest stations against brute force on made-up places."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from agrolens.operators import geo
from agrolens.operators.geo import contains, idw, nearest, point_in_polygon, polygon_cells

POLYGON = "code int, geometry array<array<array<struct<x:double,y:double>>>>"


def star(rng, x, y, size, corners):
    """A closed ring around (x, y) whose corners lie at random distances."""
    turns = sorted(rng.uniform(0, 2 * math.pi) for _ in range(corners))
    ring = [(x + math.cos(t) * r, y + math.sin(t) * r) for t in turns for r in [rng.uniform(size / 2, size)]]
    return [*ring, ring[0]]


def square(x, y, side):
    x, y, u, v = map(float, (x, y, x + side, y + side))
    return [(x, y), (u, y), (u, v), (x, v), (x, y)]


def test_cells_find_what_whole_polygons_do(spark):
    rng = random.Random(6)
    polygons = [(n, [[star(rng, rng.uniform(-60, -50), rng.uniform(-20, -10), 2.5, 30)]]) for n in range(12)]
    # A square on the lines of the grid with a hole, two parts, an empty and a missing geometry and one smaller than a cell.
    polygons += [(20, [[square(-55, -15, 2), square(-54.5, -14.5, 1)]]), (21, [[square(-52, -12, 1)], [square(-50.75, -12, 0.5)]]), (22, []), (23, None),
                 (24, [[square(-57.01, -17.01, 0.02)]]), (20, [[square(-55, -15, 2), square(-54.5, -14.5, 1)]])]
    points = [(rng.uniform(-61, -49), rng.uniform(-21, -9)) for _ in range(1500)] + [(-55 + i / 8, -15 + j / 8) for i in range(-1, 18) for j in range(-1, 18)]
    points += [(-57.0, -17.0), (None, 1.0), (-52.0, -11.5), (-51.5, -11.5), (-50.5, -11.75), points[0]]
    places = spark.createDataFrame(points, "longitude double, latitude double")
    shapes = spark.createDataFrame(polygons, POLYGON)
    whole = places.distinct().crossJoin(shapes).where(contains("longitude", "latitude")).select("longitude", "latitude", "code")
    expected = places.join(whole, ["longitude", "latitude"], "left")
    got = point_in_polygon(places, shapes)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))
    assert got.where("code = 20").count() > 50 and got.where("code = 24").count() == 1


def test_a_cell_holds_no_whole_geometry(spark):
    ring = [(math.cos(t / 500 * math.pi) * 10, math.sin(t / 500 * math.pi) * 10) for t in range(1000)]
    cells = polygon_cells(spark.createDataFrame([(1, [[[*ring, ring[0]]]])], POLYGON), cell_size=1.0).collect()
    edges = [len(c["__edges"]) for c in cells if c["__edges"] is not None]
    assert len(cells) - len(edges) > 200 and max(edges) < 310


def distance(a, b, c, d):
    p, q = math.radians(a), math.radians(c)
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_stations_with_clusters_and_gaps(spark):
    rng = random.Random(1)
    near = lambda: (rng.gauss(-15, 0.3), rng.gauss(-55, 0.3))
    anywhere = lambda: (rng.uniform(-60, 5), rng.uniform(-75, -35))
    stations = []
    for n in range(900):
        place = near() if n % 3 == 0 else anywhere()
        # The third year has few stations, so its nearest ones lie far away.
        stations += [(f"s{n}", *place, year, rng.random() * 100) for year in (1, 2, 3) if rng.random() < 0.8 and (year < 3 or n % 40 == 0)]
    targets = [(n, *(anywhere() if n % 2 else near())) for n in range(300)] + [(999, *stations[0][1:3])]
    rows = stations + [("x", None, 1.0, 1, 5.0), ("y", *stations[0][1:3], 1, None)]
    df = spark.createDataFrame(rows, "codigo_wmo string, latitude double, longitude double, ano int, valor double")
    wanted = spark.createDataFrame([*targets, (1000, None, None)], "codigo_ibge long, latitude double, longitude double")
    got = {(r.codigo_ibge, r.ano): (r.valor, r.estacoes) for r in idw(wanted, df, ["ano"]).collect()}
    expected = {}
    for code, lat, lon in targets:
        for year in (1, 2, 3):
            found = sorted((distance(lat, lon, s[1], s[2]), s[0], s[4]) for s in stations if s[3] == year)
            found = [f for f in found if f[0] <= 300][:5]
            if found:
                there = [v for km, _, v in found if km == 0]
                mean = there[0] if there else sum(v / km ** 2 for km, _, v in found) / sum(1 / km ** 2 for km, *_ in found)
                expected[code, year] = (mean, len(found))
    assert set(got) == set(expected)
    assert all(got[key] == pytest.approx(value) for key, value in expected.items())
    assert idw(wanted, df.where(F.lit(False)), ["ano"]).count() == 0


def test_values_near_targets_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(geo, "ROWS_PER_TASK", 200, raising=False)
    stations = spark.range(5).select(F.concat(F.lit("s"), "id").alias("codigo_wmo"), (F.col("id") / 10).alias("latitude"), F.lit(0.0).alias("longitude"),
                                     F.explode(F.sequence(F.lit(1), F.lit(10))).alias("ano"), F.lit(1.0).alias("valor"))
    targets = spark.range(100).select(F.col("id").alias("codigo_ibge"), (F.col("id") / 100).alias("latitude"), F.lit(0.1).alias("longitude"))
    sizes = [r["count"] for r in nearest(targets, stations, ["ano"]).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 100 * 5 * 10 and max(sizes) < 1000

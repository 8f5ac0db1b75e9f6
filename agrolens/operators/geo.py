"""Spatial operators on longitude/latitude doubles and polygon arrays.

A polygon (``geometry``) is an array of parts, each an array of closed rings,
each an array of ``struct<x, y>`` points; the first ring of a part is its
outline and later rings are holes.

Point-in-polygon is a grid equi-join.  Polygons are cut into grid cells: a cell
wholly inside matches every point in it, and a cell on the border carries the
edges that a line from it towards larger x can meet, all of them in its own row
of cells.  So no cell holds a whole geometry.  The border test counts edge
crossings over all rings of all parts (even-odd rule, so holes are excluded)
and rejects points lying on an edge or vertex.  It is written with SQL
higher-order functions, so it runs in the JVM without Python.

The search for the nearest stations first finds out, from counts per cell
alone, how far each target has to look: cells halve in size as long as the
ones around the target still hold enough stations.  Only stations within that
reach are paired with the target, once for all years and variables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolens.operators.ranking import top_k
from agrolens.session import stored

EARTH_RADIUS_KM = 6371.0
# Values of stations near their targets that one task sorts by distance.
ROWS_PER_TASK = 500_000


def geometry_points(geom: str = "geometry") -> Column:
    """All points of all rings of all parts."""
    return F.flatten(F.flatten(F.col(geom)))


def bounding_box(geom: str = "geometry") -> list[Column]:
    """min_x, min_y, max_x, max_y over all points; NULL for a NULL or empty geometry."""
    pts = geometry_points(geom)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return [F.array_min(xs).alias("min_x"), F.array_min(ys).alias("min_y"),
            F.array_max(xs).alias("max_x"), F.array_max(ys).alias("max_y")]


def has_area(geom: str = "geometry") -> Column:
    """True when some part has a ring of at least 4 points (a closed triangle or more)."""
    return F.coalesce(F.exists(F.col(geom), lambda part: F.exists(part, lambda ring: F.size(ring) >= 4)),
                      F.lit(False))


def _edges_sql(geom: str) -> str:
    """All edges of all rings as structs from (x, y) to (u, v)."""
    return f"""flatten(transform(filter(flatten({geom}), r -> size(r) >= 2), r -> transform(sequence(0, size(r) - 2), i ->
        named_struct('x', r[i].x, 'y', r[i].y, 'u', r[i + 1].x, 'v', r[i + 1].y))))"""


def _inside_sql(px: str, py: str, edges: str) -> str:
    """Strict even-odd containment by ``edges``, which need only be those that reach the height of the point and its x or more."""
    on_edge = f"""exists({edges}, e -> (e.u - e.x) * ({py} - e.y) - (e.v - e.y) * ({px} - e.x) = 0
        AND {px} BETWEEN least(e.x, e.u) AND greatest(e.x, e.u) AND {py} BETWEEN least(e.y, e.v) AND greatest(e.y, e.v))"""
    crossings = f"""size(filter({edges}, e -> ((e.y > {py}) <> (e.v > {py}))
        AND {px} < e.x + try_divide((e.u - e.x) * ({py} - e.y), e.v - e.y)))"""
    return f"(NOT {on_edge}) AND {crossings} % 2 = 1"


def contains(px: str, py: str, geom: str = "geometry") -> Column:
    """Strict even-odd containment of point (px, py) in the polygon; edge points are outside."""
    return F.coalesce(F.expr(_inside_sql(px, py, _edges_sql(geom))), F.lit(False))


def polygon_cells(polygons: DataFrame, geom: str = "geometry", cell_size: float = 0.25) -> DataFrame:
    """The grid cells that each polygon covers, with its other columns: __cx, __cy and __edges.

    ``__edges`` is null for a cell wholly inside; points of other cells have to be tested against it.
    Polygons without points have no cells.
    """
    others = [c for c in polygons.columns if c != geom]
    cell = lambda value: f"floor(({value}) / {cell_size!r}D)"
    boxed = polygons.select("*", *bounding_box(geom)).where("min_x IS NOT NULL").select(
        *others, F.expr(_edges_sql(geom)).alias("__edges"), *[F.expr(cell(c)).alias(c) for c in ("min_x", "min_y", "max_x", "max_y")])
    rows = boxed.select(*others, "min_x", "max_x", F.expr(f"""inline(transform(sequence(min_y, max_y), r -> named_struct('__cy', r, '__row',
        filter(__edges, e -> {cell("least(e.y, e.v)")} <= r AND {cell("greatest(e.y, e.v)")} >= r))))"""))
    cells = rows.select(*others, "__cy", F.expr(f"""inline(transform(sequence(min_x, max_x), c -> named_struct('__cx', c,
        '__border', exists(__row, e -> {cell("least(e.x, e.u)")} <= c AND {cell("greatest(e.x, e.u)")} >= c),
        '__ahead', filter(__row, e -> {cell("greatest(e.x, e.u)")} >= c))))"""))
    middle = [f"((__c{axis} + 0.5D) * {cell_size!r}D)" for axis in "xy"]
    return cells.where(f"__border OR ({_inside_sql(*middle, '__ahead')})").select(
        *others, "__cx", "__cy", F.when(F.col("__border"), F.col("__ahead")).alias("__edges"))


def point_in_polygon(points: DataFrame, polygons: DataFrame, x: str = "longitude", y: str = "latitude",
                     geom: str = "geometry", cell_size: float = 0.25) -> DataFrame:
    """Left join of points to the polygons strictly containing them.

    ``polygons`` needs ``geom`` plus any attribute columns (names must not
    clash with ``points``).  Unmatched points keep one row with NULL polygon
    columns; a point inside several polygons gets one row per polygon.
    """
    poly_cols = [c for c in polygons.columns if c != geom]
    # Containment depends only on the coordinates: test each distinct position once.
    keyed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(F.col(x).alias("__px"), F.col(y).alias("__py")).distinct()
    keyed = keyed.select("__px", "__py", F.floor(F.col("__px") / cell_size).alias("__cx"), F.floor(F.col("__py") / cell_size).alias("__cy"))
    cand = keyed.join(polygon_cells(polygons, geom, cell_size), ["__cx", "__cy"])
    hits = cand.where(f"__edges IS NULL OR ({_inside_sql('__px', '__py', '__edges')})")
    return points.join(hits.select(F.col("__px").alias(x), F.col("__py").alias(y), *poly_cols), [x, y], "left")


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6,371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def _cells(lat: str, lon: str, sizes: Sequence[float]) -> Column:
    """The grid cell of a position on each level, as structs of level, row and column."""
    return F.explode(F.array(*[F.struct(F.lit(n).alias("__l"), F.floor(F.col(lat) / size).alias("__y"), F.floor(F.col(lon) / size).alias("__x"))
                               for n, size in enumerate(sizes)])).alias("__cell")


def _steps(c: str, reach: int = 1) -> Column:
    return F.explode(F.sequence(F.col(c) - reach, F.col(c) + reach))


def _search_levels(targets: DataFrame, stations: DataFrame, by: Sequence[str], k: int, sizes: Sequence[float], key: str) -> DataFrame:
    """The finest level on which the cells around each target hold ``k`` stations for every combination of ``by``."""
    cell = ["__l", "__y", "__x"]
    counts = stations.select(_cells("latitude", "longitude", sizes), *by).select("__cell.*", *by).groupBy(*cell, *by).agg(F.count("*").alias("__n"))
    own = targets.select(key, _cells("latitude", "longitude", sizes)).select(key, "__cell.*")
    around = own.select(*cell).distinct().select(*cell, _steps("__y").alias("__cy")).select("*", _steps("__x").alias("__cx"))
    met = around.join(counts.withColumnsRenamed({"__y": "__cy", "__x": "__cx"}), ["__l", "__cy", "__cx"])
    enough = met.groupBy(*cell, *by).agg(F.sum("__n").alias("__n")).where(F.col("__n") >= k)
    wanted = stations.select(*by).distinct().count()
    dense = enough.groupBy(*cell).count().where(F.col("count") == wanted).select(*cell, F.col("__l").alias("__level"))
    return own.join(dense, cell, "left").groupBy(key).agg(F.coalesce(F.max("__level"), F.lit(0)).alias("__l"))


def nearest(targets: DataFrame, stations: DataFrame, by: Sequence[str], k: int = 5, radius_km: float = 300.0,
            target_key: str = "codigo_ibge", station_key: str = "codigo_wmo", levels: int = 4) -> DataFrame:
    """The up to ``k`` nearest stations with a value within the radius, for each target and combination of ``by``.

    Returns target_key, ``by``, station_key, valor and ``km``; ties in distance go to the smaller station key.
    Rows without coordinates or value take no part.  Longitudes don't wrap around at 180 degrees.
    """
    by = list(by)
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    # A few rows per station and year, read for counts and for pairs.
    st = stored(stations.where(placed & F.col("valor").isNotNull()).select(station_key, "latitude", "longitude", *by, "valor"))
    tg = targets.where(placed).select(target_key, "latitude", "longitude")
    # No point of the 3 x 3 cells around a target is further away than twice their diagonal, which is the radius on level 0.
    sizes = [math.degrees(radius_km / EARTH_RADIUS_KM) / math.sqrt(8) / 2 ** n for n in range(levels)]
    look = tg.join(_search_levels(tg, st, by, k, sizes, target_key), target_key)
    reach = F.lit(radius_km * (1 + 1e-9)) / F.pow(F.lit(2.0), F.col("__l"))
    size = F.lit(sizes[0]) / F.pow(F.lit(2.0), F.col("__l"))
    angle = reach / EARTH_RADIUS_KM
    # Meridians draw together towards the poles, so the reach spans more degrees of longitude there.
    wide = F.degrees(F.asin(F.least(F.lit(1.0), F.sin(angle) / F.greatest(F.cos(F.radians("latitude")), F.lit(1e-9)))))
    wide = F.when(F.abs("latitude") + F.degrees(angle) >= 90, F.lit(180.0)).otherwise(wide)

    def span(centre: Column, half: Column) -> Column:
        return F.explode(F.sequence(F.floor((centre - half) / size), F.floor((centre + half) / size)))

    look = look.select(F.col(target_key), F.col("latitude").alias("__tlat"), F.col("longitude").alias("__tlon"), "__l", reach.alias("__reach"),
                       size.alias("__size"), wide.alias("__wide"), span(F.col("latitude"), F.degrees(angle)).alias("__y"))
    size = F.col("__size")
    look = look.select("*", span(F.col("__tlon"), F.col("__wide")).alias("__x"))
    sites = st.groupBy(station_key, "latitude", "longitude").agg(F.collect_list(F.struct(*by, "valor")).alias("__values"))
    sites = sites.select(station_key, "latitude", "longitude", "__values", _cells("latitude", "longitude", sizes)).select("*", "__cell.*").drop("__cell")
    km = haversine_km(F.col("__tlat"), F.col("__tlon"), F.col("latitude"), F.col("longitude"))
    pairs = look.join(sites, ["__l", "__y", "__x"]).withColumn("km", km).where((F.col("km") <= F.col("__reach")) & (F.col("km") <= radius_km))
    pairs = stored(pairs.select(target_key, station_key, "km", "__values"))
    # A pair takes little room until its values become rows, so partitions are dealt out by the number of those.
    total = pairs.agg(F.sum(F.size("__values"))).first()[0] or 0
    rows = pairs.repartition(total // ROWS_PER_TASK + 1, target_key).select(target_key, station_key, "km", F.inline("__values"))
    return top_k(rows, k, [F.col("km").asc(), F.col(station_key).asc()], partition_by=[target_key, *by]).drop("posicao")


def idw(targets: DataFrame, stations: DataFrame, by: Sequence[str], k: int = 5, power: float = 2.0,
        radius_km: float = 300.0, target_key: str = "codigo_ibge", station_key: str = "codigo_wmo") -> DataFrame:
    """Inverse-distance weighted estimate at each target from its k nearest stations within the radius.

    ``targets``: target_key, latitude, longitude.  ``stations``: station_key,
    latitude, longitude, ``by`` columns (e.g. ano, variavel) and ``valor``.
    Returns target_key, *by, valor, estacoes.  Ties in distance go to the
    smaller station key; a station at distance 0 gives its own value.
    """
    by = list(by)
    near = nearest(targets, stations, by, k, radius_km, target_key, station_key)
    weight = F.lit(1.0) / F.pow(F.col("km"), F.lit(power))
    agg = near.groupBy(target_key, *by).agg(
        F.min_by("valor", F.when(F.col("km") == 0, F.col(station_key))).alias("__exact"),
        F.sum(F.when(F.col("km") > 0, weight * F.col("valor"))).alias("__wv"),
        F.sum(F.when(F.col("km") > 0, weight)).alias("__w"),
        F.count(F.lit(1)).cast("int").alias("estacoes"),
    )
    value = F.coalesce(F.col("__exact"), F.try_divide(F.col("__wv"), F.col("__w")))
    return agg.select(target_key, *by, value.alias("valor"), "estacoes")

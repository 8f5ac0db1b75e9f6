"""Municipal boundaries from GeoJSON lines into the parts / rings / points layout.

Each line is a GeoJSON Feature with ``properties`` (CD_MUN, NM_MUN,
SIGLA_UF, NM_REGIA, AREA_KM2) and a Polygon or MultiPolygon ``geometry`` in
longitude/latitude.  Coordinates are parsed by ``from_json`` on the
executors and turned into ``array<array<array<struct<x, y>>>>`` (parts, rings,
points), the layout the point-in-polygon join expects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolens.functions.text import strip_ws

PROPERTIES = ["CD_MUN", "NM_MUN", "SIGLA_UF", "NM_REGIA"]

FEATURE_SCHEMA = T.StructType([
    T.StructField("properties", T.StructType(
        [T.StructField(p, T.StringType()) for p in PROPERTIES] + [T.StructField("AREA_KM2", T.DoubleType())])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        # Nesting depth depends on the type, so coordinates are kept as JSON text here.
        T.StructField("coordinates", T.StringType()),
    ])),
])


def _points(ring):
    return F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y")))


def read_geojson_boundaries(spark: SparkSession, path: str, ufs: Sequence[str] | None = None) -> DataFrame:
    """Boundary rows (CD_MUN, NM_MUN, SIGLA_UF, NM_REGIA, AREA_KM2, geometry) from GeoJSON lines.

    Polygons become one part; other geometry types and unreadable
    coordinates give a NULL geometry.  ``ufs`` keeps only those states.
    """
    raw = spark.read.schema(FEATURE_SCHEMA).json(path)
    coords = F.col("geometry.coordinates")
    gtype = F.col("geometry.type")
    poly = F.from_json(coords, "array<array<array<double>>>")
    multi = F.from_json(coords, "array<array<array<array<double>>>>")
    as_parts = (F.when(gtype == "Polygon", F.array(poly))
                .when(gtype == "MultiPolygon", multi))
    geometry = F.transform(as_parts, lambda part: F.transform(part, _points))
    out = raw.select(*[F.col(f"properties.{p}").alias(p) for p in PROPERTIES],
                     F.col("properties.AREA_KM2").alias("AREA_KM2"), geometry.alias("geometry"))
    if ufs is not None:
        out = out.where(strip_ws(F.col("SIGLA_UF")).isin(list(ufs)))
    return out

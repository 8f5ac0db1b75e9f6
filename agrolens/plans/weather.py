"""Daily weather stations: cleaning, station-year climate, positions, spatial matching and audits.

``station_daily`` has one row per station and day from per-station files.
Cleaning keeps rows with a real date (YYYY-MM-DD or DD/MM/YYYY), counts
identical rows once and lets rows of a late-correction file (name contains
'correcoes') replace the other rows of their station and date.

Groups here are station-days and station-years, bounded by the calendar, so
medians over a station-year stay small; everything wider is a partial
aggregation or a join against small, aggregated sides.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agrolens.functions.text import LOOSE_NUMBER_PATTERN, SCOPE_UFS, encode_flag, parse_date, strip_ws, to_number
from agrolens.operators.geo import has_area, idw, point_in_polygon
from agrolens.operators.quality import multiplicity_histogram, profile_columns, value_counts
from agrolens.operators.ranking import top_k
from agrolens.operators.stats import approx_quantiles
from agrolens.session import work_path
from agrolens.sources.csv_files import file_layouts, header_differences, named_columns
from agrolens.sources.sinks import write_layer
from agrolens.sources.tables import read_table

log = logging.getLogger(__name__)

DAILY_TABLE = "station_daily"
BOUNDARY_TABLE = "municipal_boundaries"
CORRECTION_TAG = "correcoes"
UNCAPTURED = "dados_nao_captados"

FLAG_COLUMNS = {
    "choveu": "dias_com_chuva",
    "chuva_forte": "dias_chuva_forte",
    "temperatura_extrema_alta": "dias_calor_extremo",
    "temperatura_extrema_baixa": "dias_frio_extremo",
    "ventania_extrema": "dias_ventania_extrema",
    "vento_forte": "dias_vento_forte",
    "umidade_muito_alta": "dias_umidade_muito_alta",
    "umidade_baixa": "dias_umidade_baixa",
}

EXPECTED_DAILY_COLUMNS = [
    "arquivo", "codigo_wmo", "uf", "regiao", "data", "horas_observadas", "latitude", "longitude", "altitude_m",
    "precipitacao_total_mm", "temperatura_media_c", "temperatura_maxima_c", "temperatura_minima_c",
    "ponto_orvalho_medio_c", "umidade_media_pct", "umidade_max_pct", "umidade_min_pct", "radiacao_total_kj_m2",
    "radiacao_total_mj_m2", "rajada_maxima_ms", "velocidade_vento_media_ms", "completude_pct",
    "amplitude_termica_c", "classe_chuva", "classe_vento", "status_dados", *FLAG_COLUMNS,
]


def daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, DAILY_TABLE)


def dated_rows(df: DataFrame) -> DataFrame:
    """Identical rows once, then only rows with a real date (``dia``) and its year (``ano``)."""
    out = df.distinct().withColumn("dia", parse_date(F.col("data"))).where(F.col("dia").isNotNull())
    return out.withColumn("ano", F.year("dia"))


def apply_corrections(df: DataFrame) -> DataFrame:
    """Rows of a correction file replace the other rows of their station and date."""
    is_corr = F.coalesce(F.col("arquivo").contains(CORRECTION_TAG), F.lit(False))
    w = Window.partitionBy("codigo_wmo", "dia")
    staged = df.withColumn("__corr", is_corr)
    staged = staged.withColumn("__any_corr", F.max("__corr").over(w))
    return staged.where(F.col("__corr") | ~F.col("__any_corr")).drop("__corr", "__any_corr")


def clean_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dated, deduplicated and corrected daily rows.

    One hash partitioning on (station, date) serves both the removal of
    identical rows (all columns, of which these are a subset) and the
    correction window on the same keys, so the rows are shuffled once.
    """
    d = daily(spark, source_dir).withColumn("dia", parse_date(F.col("data"))).where(F.col("dia").isNotNull())
    d = d.repartition("codigo_wmo", "dia").distinct().withColumn("ano", F.year("dia"))
    return apply_corrections(d)


def flag_days(col: str) -> Column:
    return F.count_if(F.coalesce(F.col(col) == "sim", F.lit(False)))


def yearly_climate(clean: DataFrame) -> DataFrame:
    """The station-year measures (sums, means, maximum gust, flag days, observed days)."""
    rain = F.col("precipitacao_total_mm")
    aggs = [
        F.coalesce(F.sum(rain), F.lit(0.0)).alias("precipitacao_anual_mm"),
        F.count(rain).alias("dias_chuva_validos"),
        F.avg("temperatura_media_c").alias("temperatura_media_anual_c"),
        F.avg("temperatura_maxima_c").alias("temperatura_maxima_media_c"),
        F.avg("temperatura_minima_c").alias("temperatura_minima_media_c"),
        F.avg("umidade_media_pct").alias("umidade_media_anual_pct"),
        F.coalesce(F.sum("radiacao_total_mj_m2"), F.lit(0.0)).alias("radiacao_anual_mj_m2"),
        F.max("rajada_maxima_ms").alias("rajada_maxima_anual_ms"),
        F.avg("velocidade_vento_media_ms").alias("velocidade_vento_media_anual_ms"),
    ]
    aggs += [flag_days(c).alias(name) for c, name in FLAG_COLUMNS.items()]
    aggs += [F.avg("completude_pct").alias("completude_media_pct"),
             F.count_distinct("dia").alias("dias_observados")]
    return clean.groupBy("codigo_wmo", "ano").agg(*aggs)


def yearly_positions(clean: DataFrame) -> DataFrame:
    """Median latitude and longitude per station-year (a station-year holds at most a few hundred rows).

    Kept apart from the measures: a median next to a distinct count would make
    Spark expand every row for the distinct aggregation.
    """
    return clean.groupBy("codigo_wmo", "ano").agg(F.median("latitude").alias("latitude"),
                                                  F.median("longitude").alias("longitude"))


def scope_polygons(spark: SparkSession, source_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """Distinct polygon rows of the states in scope with a real geometry: code, name, state, geometry."""
    b = read_table(spark, source_dir, BOUNDARY_TABLE)
    if ufs is not None:
        b = b.where(strip_ws(F.col("SIGLA_UF")).isin(*ufs))
    b = b.where(has_area("geometry")).distinct()
    return b.select(strip_ws(F.col("CD_MUN")).try_cast("int").alias("codigo_ibge"),
                    strip_ws(F.col("NM_MUN")).alias("municipio"),
                    strip_ws(F.col("SIGLA_UF")).alias("uf_poligono"), "geometry")


def smallest_match(points: DataFrame, polygons: DataFrame, keys: list[str]) -> DataFrame:
    """Points with the smallest containing polygon code (and its state), NULL when none."""
    matched = point_in_polygon(points, polygons.select("codigo_ibge", "uf_poligono", "geometry"))
    return matched.groupBy(*keys).agg(
        F.min("codigo_ibge").alias("codigo_ibge"),
        F.min_by("uf_poligono", "codigo_ibge").alias("uf_poligono"))


def distinct_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily(spark, source_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()) \
        .select("codigo_wmo", "latitude", "longitude").distinct()


def most_frequent(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Most frequent non-null ``value`` per key, ties to the smallest value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*keys).agg(
        F.min_by(F.col(value), F.struct((-F.col("__n")).alias("n"), F.col(value).alias("v"))).alias(out))
    return best


# ---------------------------------------------------------------- queries


def station_year_climate(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 18 yearly climate measures per station (plus valid rain days)."""
    return yearly_climate(clean_daily(spark, source_dir))


def station_year_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station, year, state and region: median coordinates, days and date range."""
    d = dated_rows(daily(spark, source_dir))
    # A station-year holds at most a few hundred rows, so exact medians are cheap here.
    return d.groupBy("codigo_wmo", "ano", "uf", "regiao").agg(
        F.median("latitude").alias("latitude_mediana"),
        F.median("longitude").alias("longitude_mediana"),
        F.count(F.lit(1)).alias("dias"),
        F.min("dia").alias("primeira_data"),
        F.max("dia").alias("ultima_data"),
    )


def station_coordinate_drift(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k stations whose reported coordinates vary most."""
    pos = distinct_positions(spark, source_dir)
    g = pos.groupBy("codigo_wmo").agg(
        F.count(F.lit(1)).alias("posicoes"),
        (F.max("latitude") - F.min("latitude")).alias("amplitude_lat"),
        (F.max("longitude") - F.min("longitude")).alias("amplitude_lon"),
    ).where(F.col("posicoes") > 1).withColumn("amplitude_total", F.col("amplitude_lat") + F.col("amplitude_lon"))
    top = top_k(g, k, [F.col("amplitude_total").desc(), F.col("codigo_wmo").asc()])
    return top.select("posicao", "codigo_wmo", "posicoes", "amplitude_lat", "amplitude_lon", "amplitude_total")


def drifting_station_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """All daily rows of stations that report more than one coordinate pair."""
    moving = distinct_positions(spark, source_dir).groupBy("codigo_wmo").count() \
        .where(F.col("count") > 1).select("codigo_wmo")
    rows = daily(spark, source_dir)
    return rows.join(moving, "codigo_wmo", "left_semi") \
        .select("codigo_wmo", "data", "arquivo", "latitude", "longitude", "uf")


def station_coordinate_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and coordinate pair: first and last date, days, completeness, and the municipality."""
    d = dated_rows(daily(spark, source_dir)).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    hist = d.groupBy("codigo_wmo", "latitude", "longitude").agg(
        F.min("dia").alias("primeira_data"), F.max("dia").alias("ultima_data"),
        F.count_distinct("dia").alias("dias"), F.avg("completude_pct").alias("completude_media_pct"))
    polys = scope_polygons(spark, source_dir, ufs=None)
    match = smallest_match(hist.select("codigo_wmo", "latitude", "longitude"), polys,
                           ["codigo_wmo", "latitude", "longitude"])
    return hist.join(match, ["codigo_wmo", "latitude", "longitude"], "left") \
        .select("codigo_wmo", "latitude", "longitude", "primeira_data", "ultima_data", "dias",
                "completude_media_pct", "codigo_ibge")


def station_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct station positions left-joined to every in-scope polygon code containing them."""
    pts = distinct_positions(spark, source_dir)
    polys = scope_polygons(spark, source_dir)
    matched = point_in_polygon(pts, polys)
    return matched.groupBy("codigo_wmo", "latitude", "longitude", "codigo_ibge").agg(
        F.min("municipio").alias("municipio"), F.min("uf_poligono").alias("uf_poligono"))


def station_municipality_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left point-in-polygon join of distinct station positions to in-scope municipal polygons."""
    return station_matches(spark, source_dir).select("codigo_wmo", "latitude", "longitude", "codigo_ibge",
                                                     "municipio", "uf_poligono")


def station_geo_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each station position's declared state agrees with the polygon it falls in."""
    keys = ["codigo_wmo", "latitude", "longitude"]
    rows = daily(spark, source_dir).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    declared = most_frequent(rows, keys, "uf", "uf_declarada")
    match = smallest_match(distinct_positions(spark, source_dir), scope_polygons(spark, source_dir), keys)
    out = match.join(declared, keys, "left")
    ok = F.coalesce(F.col("uf_poligono") == F.col("uf_declarada"), F.lit(False))
    return out.select(*keys, "uf_declarada", "codigo_ibge", "uf_poligono",
                      F.when(ok, F.lit("ok")).otherwise(F.lit("uf_divergente")).alias("qualidade"))


def station_dependency_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations tied to more than one state, region or municipality."""
    rows = daily(spark, source_dir)
    decl = rows.groupBy("codigo_wmo").agg(F.count_distinct("uf").alias("ufs"),
                                          F.count_distinct("regiao").alias("regioes"))
    munis = station_matches(spark, source_dir).groupBy("codigo_wmo") \
        .agg(F.count_distinct("codigo_ibge").alias("municipios"))
    out = decl.join(munis, "codigo_wmo", "left") \
        .withColumn("municipios", F.coalesce(F.col("municipios"), F.lit(0)).cast("long"))
    return out.where((F.col("ufs") > 1) | (F.col("regioes") > 1) | (F.col("municipios") > 1)) \
        .select("codigo_wmo", "ufs", "regioes", "municipios")


def located_station_years(spark: SparkSession, source_dir: str, clean: DataFrame | None = None,
                          positions: DataFrame | None = None) -> DataFrame:
    """Station-years with median position, most frequent state, containing municipality and state check.

    ``positions`` (codigo_wmo, ano, latitude, longitude) may be passed when an
    aggregation of ``clean`` already computed them.
    """
    clean = clean if clean is not None else clean_daily(spark, source_dir)
    pos = positions if positions is not None else yearly_positions(clean)
    uf = most_frequent(clean, ["codigo_wmo", "ano"], "uf", "uf")
    match = smallest_match(pos, scope_polygons(spark, source_dir), ["codigo_wmo", "ano"])
    out = pos.join(uf, ["codigo_wmo", "ano"], "left").join(match, ["codigo_wmo", "ano"], "left")
    ok = F.coalesce(F.col("uf_poligono") == F.col("uf"), F.lit(False))
    return out.withColumn("qualidade_geo", F.when(ok, F.lit("ok")).otherwise(F.lit("uf_divergente")))


def check_daily_columns(df: DataFrame) -> list[str]:
    """Expected daily columns missing from the table (logged); extra columns are ignored."""
    missing = [c for c in EXPECTED_DAILY_COLUMNS if c not in df.columns]
    if missing:
        log.warning("daily weather input lacks columns: %s", missing)
    return missing


def daily_file_columns(df: DataFrame) -> DataFrame:
    """Per source file: expected columns that hold no value at all in that file's rows.

    In the combined table a column absent from one file's header appears as a
    column that is entirely NULL for that file, so one aggregation per file
    (partial on every task) finds the files whose header drifted.
    """
    present = [c for c in EXPECTED_DAILY_COLUMNS if c in df.columns and c != "arquivo"]
    counts = df.groupBy("arquivo").agg(F.count(F.lit(1)).alias("linhas"),
                                       *[F.count(c).alias(f"__n_{i}") for i, c in enumerate(present)])
    absent = F.filter(F.array(*[F.when(F.col(f"__n_{i}") == 0, F.lit(c)) for i, c in enumerate(present)]),
                      lambda c: c.isNotNull())
    return counts.select("arquivo", "linhas", absent.alias("colunas_ausentes"))


def station_year_climate_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Daily files -> located station-year climate, written as the curated station-year layer."""
    output_dir = output_dir or work_path(spark, "weather")
    raw = daily(spark, source_dir)
    check_daily_columns(raw)
    headers = write_layer(daily_file_columns(raw), output_dir, "audit", "colunas_por_arquivo")
    drifted = spark.read.parquet(headers).where(F.size("colunas_ausentes") > 0).count()
    if drifted:
        log.warning("%d daily files lack expected columns; see %s", drifted, headers)
    clean = apply_corrections(dated_rows(raw))
    located = located_station_years(spark, source_dir, clean)
    rain = F.col("precipitacao_total_mm")
    measures = clean.groupBy("codigo_wmo", "ano").agg(
        F.coalesce(F.sum(rain), F.lit(0.0)).alias("precipitacao_anual_mm"),
        F.count(rain).alias("dias_chuva_validos"),
        F.avg("temperatura_media_c").alias("temperatura_media_anual_c"),
        F.avg("umidade_media_pct").alias("umidade_media_anual_pct"),
        flag_days("choveu").alias("dias_com_chuva"),
        F.count(F.lit(1)).alias("dias_observados"),
    )
    out = located.join(measures, ["codigo_wmo", "ano"]).select(
        "codigo_wmo", "ano", "uf", "latitude", "longitude", "codigo_ibge", "qualidade_geo",
        "precipitacao_anual_mm", "dias_chuva_validos", "temperatura_media_anual_c", "umidade_media_anual_pct",
        "dias_com_chuva", "dias_observados")
    path = write_layer(out, output_dir, "curated", "estacao_ano")
    return spark.read.parquet(path)


def rain_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, rainy rows, maximum and mean daily rain by year and by state."""
    d = dated_rows(daily(spark, source_dir))
    rain = F.col("precipitacao_total_mm")
    g = d.groupingSets([["ano"], ["uf"]], "ano", "uf").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_if(F.coalesce(rain > 0, F.lit(False))).alias("linhas_com_chuva"),
        F.max(rain).alias("chuva_max_mm"),
        F.avg(rain).alias("chuva_media_mm"),
        F.grouping("ano").alias("__ga"),
    )
    return g.select(F.when(F.col("__ga") == 0, F.lit("ano")).otherwise(F.lit("uf")).alias("nivel"),
                    F.when(F.col("__ga") == 0, F.col("ano").cast("string")).otherwise(F.col("uf")).alias("grupo"),
                    "linhas", "linhas_com_chuva", "chuva_max_mm", "chuva_media_mm")


def rain_flag_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared rain flag against measured rain > 0, with margins and grand total."""
    d = daily(spark, source_dir).select(
        encode_flag(F.col("choveu")).alias("choveu_flag"),
        F.coalesce(F.col("precipitacao_total_mm") > 0, F.lit(False)).alias("chuva_positiva"))
    g = d.cube("choveu_flag", "chuva_positiva").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.grouping("choveu_flag").alias("__gf"), F.grouping("chuva_positiva").alias("__gc"))
    return g.select("choveu_flag", "chuva_positiva", (F.col("__gf") == 1).alias("margem_flag"),
                    (F.col("__gc") == 1).alias("margem_chuva"), "linhas")


def wettest_station_days(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k station-days with the most rain."""
    d = dated_rows(daily(spark, source_dir)).where(F.col("precipitacao_total_mm").isNotNull())
    top = top_k(d, k, [F.col("precipitacao_total_mm").desc(), F.col("codigo_wmo").asc(), F.col("dia").asc(),
                       F.col("arquivo").asc()])
    return top.select("posicao", "codigo_wmo", F.col("dia").alias("data"), "uf", "precipitacao_total_mm")


def station_daily_sample(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """A repeatable sample of n daily rows, independent of partitioning.

    Rows are ranked by a seeded hash of their content; the n smallest are
    kept (a bounded top-n, not a full sort).
    """
    rows = daily(spark, source_dir)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    order = [h.asc(), *[F.col(c).asc() for c in ("codigo_wmo", "data", "arquivo")]]
    return rows.orderBy(*order).limit(n).select("codigo_wmo", "data", "arquivo", "precipitacao_total_mm")


def rain_quantiles_approx(spark: SparkSession, source_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Approximate yearly quantiles of rain on rainy days per state (bounded-memory sketch)."""
    d = daily(spark, source_dir).withColumn("dia", parse_date(F.col("data"))) \
        .where(F.col("dia").isNotNull() & (F.col("precipitacao_total_mm") > 0)).withColumn("ano", F.year("dia"))
    return approx_quantiles(d, ["uf", "ano"], "precipitacao_total_mm", {"p50": 0.5, "p90": 0.9, "p99": 0.99},
                            relative_error)


def daily_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing count and percent per daily column, with uncaptured-marker counts for text columns."""
    d = daily(spark, source_dir)
    types = dict(d.dtypes)

    def nulls(c: str) -> Column:
        cond = F.col(c).isNull()
        if types[c] == "string":
            cond = cond | (strip_ws(F.col(c)) == "")
        return F.count_if(cond)

    def uncaptured(c: str) -> Column:
        if types[c] != "string":
            return F.lit(0).cast("long")
        return F.count_if(F.coalesce(F.col(c) == UNCAPTURED, F.lit(False)))

    prof = profile_columns(d, d.columns, {"nulos": nulls, "nao_captados": uncaptured,
                                          "__n": lambda c: F.count(F.lit(1))})
    return prof.select("coluna", "nulos", F.when(F.col("__n") > 0, F.lit(100.0) * F.col("nulos") / F.col("__n")).alias("pct_nulos"),
                       "nao_captados")


def daily_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Surplus rows per station and date text, and per whole row, by multiplicity."""
    d = daily(spark, source_dir)
    key = multiplicity_histogram(d, ["codigo_wmo", "data"], 2).withColumn("tipo", F.lit("chave"))
    row = multiplicity_histogram(d, d.columns, 2).withColumn("tipo", F.lit("linha"))
    cols = ["tipo", F.col("multiplicidade").cast("long").alias("multiplicidade"), "grupos", "excedentes"]
    return key.select(*cols).unionByName(row.select(*cols))


IDW_VARIABLES = ["precipitacao_anual_mm", "temperatura_media_anual_c", "umidade_media_anual_pct"]


def station_year_values(spark: SparkSession, source_dir: str, clean: DataFrame | None = None,
                        positions: DataFrame | None = None) -> DataFrame:
    """Long station-year values of the three interpolated variables at the yearly median position.

    Rain counts only for years with valid rain days.  ``clean`` and
    ``positions`` may be passed when the caller already built them.
    """
    clean = clean if clean is not None else clean_daily(spark, source_dir)
    positions = positions if positions is not None else yearly_positions(clean)
    y = yearly_climate(clean).join(positions, ["codigo_wmo", "ano"]).withColumn("precipitacao_anual_mm",
                          F.when(F.col("dias_chuva_validos") > 0, F.col("precipitacao_anual_mm")))
    long = y.select("codigo_wmo", "ano", "latitude", "longitude", *IDW_VARIABLES) \
        .unpivot(["codigo_wmo", "ano", "latitude", "longitude"], IDW_VARIABLES, "variavel", "valor")
    return long.where(F.col("valor").isNotNull())


def idw_climate_estimate(spark: SparkSession, source_dir: str, k: int = 5, power: float = 2.0,
                         radius_km: float = 300.0) -> DataFrame:
    """Inverse-distance estimates of yearly rain, temperature and humidity at municipality centroids."""
    stations = station_year_values(spark, source_dir)
    targets = read_table(spark, source_dir, "municipal_centroids").select("codigo_ibge", "latitude", "longitude")
    return idw(targets, stations, ["ano", "variavel"], k=k, power=power, radius_km=radius_km)


CATEGORY_COLUMNS = ["classe_chuva", "classe_vento", "status_dados", *FLAG_COLUMNS]


def daily_flag_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency of each value of the daily flag and class columns (NULL counted as its own value)."""
    return value_counts(daily(spark, source_dir), CATEGORY_COLUMNS)


# Columns of the daily station files and their types in the joined table.
DAILY_FILE_COLUMNS = {
    "codigo_wmo": "string", "uf": "string", "regiao": "string", "latitude": "double", "longitude": "double", "data": "date",
    "horas_observadas": "int", "precipitacao_total_mm": "double", "temperatura_media_c": "double", "umidade_media_pct": "double",
    "choveu": "string", "status_dados": "string",
}


def typed_value(name: str, kind: str) -> Column:
    """A text column in its type; what isn't a real date or number is null."""
    if kind == "date":
        return parse_date(F.col(name)).alias(name)
    if kind == "string":
        return F.col(name)
    return to_number(F.col(name), LOOSE_NUMBER_PATTERN).try_cast(kind).alias(name)


def join_daily_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Daily station files (caminho, conteudo) of any column order as one typed table, one row per data line.

    Writes the table to ``processed/estacao_dia``, the files whose header differs from the most common one to
    ``audit/cabecalhos_diferentes`` and those that aren't UTF-8 or have no known column to
    ``audit/arquivos_ilegiveis``.
    """
    layouts = file_layouts(files, ",")
    known = F.arrays_overlap("colunas", F.array(*[F.lit(c) for c in DAILY_FILE_COLUMNS]))
    good = (F.col("codificacao") == "UTF-8") & F.coalesce(known, F.lit(False))
    headers = layouts.select("caminho", "colunas", good.alias("legivel"))
    write_layer(header_differences(headers.where("legivel").drop("legivel")), output_dir, "audit", "cabecalhos_diferentes")
    write_layer(headers.where("NOT legivel"), output_dir, "audit", "arquivos_ilegiveis")
    rows = named_columns(layouts.where(good), list(DAILY_FILE_COLUMNS))
    path = write_layer(rows.select("caminho", *[typed_value(*c) for c in DAILY_FILE_COLUMNS.items()]), output_dir, "processed", "estacao_dia")
    return files.sparkSession.read.parquet(path)


def daily_folder_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read daily station CSV files whose headers differ into one typed table, and report the odd headers."""
    return join_daily_files(read_table(spark, source_dir, "daily_files"), output_dir or work_path(spark, "daily_files"))


def monthly_series(clean: DataFrame) -> DataFrame:
    """Monthly rain, temperature and humidity per station, with the rain that is usual there in that month."""
    rain = F.col("precipitacao_total_mm")
    months = clean.groupBy("codigo_wmo", "ano", F.month("dia").alias("mes")).agg(
        F.sum(rain).alias("precipitacao_mm"), F.count(rain).alias("dias_chuva_validos"),
        F.avg("temperatura_media_c").alias("temperatura_media_c"), F.avg("umidade_media_pct").alias("umidade_media_pct"))
    # A station has one row per year for each month.
    usual = F.avg("precipitacao_mm").over(Window.partitionBy("codigo_wmo", "mes"))
    return months.withColumn("precipitacao_usual_mm", usual).withColumn("desvio_mm", F.col("precipitacao_mm") - F.col("precipitacao_usual_mm"))


def monthly_climate_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly climate per station, and how each month's rain differs from the station's usual rain for the month."""
    return monthly_series(clean_daily(spark, source_dir))


# Size of the quantile sketches (a rank error of about 0.2 %) and of those that count dates (about 1 %).
QUANTILE_SKETCH, DISTINCT_SKETCH = 2000, 14
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_sketches(clean: DataFrame) -> DataFrame:
    """Summaries of rain, temperature and humidity per station, state, region and year that can be merged for any grouping."""
    rain = F.when(F.col("precipitacao_total_mm") > 0, F.col("precipitacao_total_mm"))
    values = F.array(*[F.struct(F.lit(name).alias("medida"), c.alias("valor")) for name, c in (
        ("chuva", rain), ("temperatura", F.col("temperatura_media_c")), ("umidade", F.col("umidade_media_pct")))])
    long = clean.select("codigo_wmo", "uf", "regiao", "ano", "dia", F.inline(values)).where("valor IS NOT NULL")
    return long.groupBy("codigo_wmo", "uf", "regiao", "ano", "medida").agg(
        F.count("*").alias("n"), F.min("valor").alias("minimo"), F.max("valor").alias("maximo"),
        F.kll_sketch_agg_double("valor", QUANTILE_SKETCH).alias("valores"), F.hll_sketch_agg(F.unix_date("dia"), DISTINCT_SKETCH).alias("dias"))


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """The distribution per station, state, region and overall, by year and for all years, from ``daily_sketches`` alone."""
    places = {"estacao": "codigo_wmo", "uf": "uf", "regiao": "regiao", "total": None}
    sets = [[*([c] if c else []), *year, "medida"] for c in places.values() for year in (["ano"], [])]
    flags = [F.grouping(c).alias(f"__{c}") for c in ("codigo_wmo", "uf", "regiao", "ano")]
    merged = sketches.groupingSets(sets, "codigo_wmo", "uf", "regiao", "ano", "medida").agg(
        F.sum("n").alias("n"), F.min("minimo").alias("minimo"), F.max("maximo").alias("maximo"),
        F.kll_merge_agg_double("valores", QUANTILE_SKETCH).alias("valores"), F.hll_union_agg("dias").alias("dias"), *flags)
    level, group = F.lit("total"), F.lit("todos")
    for name, c in places.items():
        if c:
            level, group = F.when(F.col(f"__{c}") == 0, name).otherwise(level), F.when(F.col(f"__{c}") == 0, F.col(c)).otherwise(group)
    return merged.select(
        level.alias("nivel"), group.alias("grupo"), F.when(F.col("__ano") == 0, F.col("ano")).otherwise(0).cast("int").alias("ano"), "medida", "n", "minimo",
        *[F.kll_sketch_get_quantile_double("valores", F.lit(p)).alias(name) for name, p in QUANTILES.items()], "maximo",
        F.hll_sketch_estimate("dias").alias("dias_aprox"))


def weather_distribution_rollup(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Approximate distribution of daily weather for every place and year from summaries written to ``processed/resumos_diarios``."""
    path = write_layer(daily_sketches(clean_daily(spark, source_dir)), output_dir or work_path(spark, "weather"), "processed", "resumos_diarios")
    return merge_sketches(spark.read.parquet(path))


def rain_spells(clean: DataFrame) -> DataFrame:
    """Each station's calendar, from its first to its last day, as unbroken runs of rainy, dry and unmeasured days."""
    rain = F.col("precipitacao_total_mm")
    kind = F.when(F.max(rain) > 0, "chuva").when(F.count(rain) > 0, "seca").otherwise("sem_leitura")
    days = clean.groupBy("codigo_wmo", F.col("dia").alias("inicio")).agg(kind.alias("tipo"), F.sum(rain).alias("mm"))
    # A station has a row per day at most, so these windows are as long as its calendar.
    station = Window.partitionBy("codigo_wmo").orderBy("inicio")
    after = F.lead("inicio").over(station)
    own = F.struct("inicio", F.col("inicio").alias("fim"), "tipo", "mm")
    gap = F.struct(F.date_add("inicio", 1).alias("inicio"), F.date_sub("__next", 1).alias("fim"), F.lit("sem_leitura").alias("tipo"), F.lit(None).cast("double").alias("mm"))
    parts = days.withColumn("__next", after).select("codigo_wmo", F.inline(F.when(F.datediff("__next", "inicio") > 1, F.array(own, gap)).otherwise(F.array(own))))
    changed = F.coalesce(F.lag("tipo").over(station) != F.col("tipo"), F.lit(True)).cast("int")
    runs = parts.withColumn("__new", changed).withColumn("__run", F.sum("__new").over(station))
    runs = runs.groupBy("codigo_wmo", "tipo", "__run").agg(F.min("inicio").alias("inicio"), F.max("fim").alias("fim"), F.sum("mm").alias("precipitacao_mm"))
    return runs.select("codigo_wmo", "inicio", "fim", "tipo", (F.datediff("fim", "inicio") + 1).cast("long").alias("dias"), "precipitacao_mm")


def station_rain_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spells of rainy, dry and unmeasured days per station, to find droughts and to judge its totals."""
    return rain_spells(clean_daily(spark, source_dir))

"""Raw hourly rain audit: archive inventory, member metadata, readings, diagnostics and errors.

A year folder is used only when it holds exactly one valid archive; within
it, only ``.csv`` members (any case) are station files.  A member without a
header or without a rain column becomes an error row and the batch goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.text import SCOPE_UFS
from agrolens.session import stored, work_path
from agrolens.sources.hourly import MEMBER, diagnostics, header_columns, member_info, readings
from agrolens.sources.sinks import write_layer
from agrolens.sources.tables import read_table
from agrolens.sources.zip_members import member_lines

ARCHIVES = "hourly_archives"
LINES = "hourly_lines"
MIN_VALID_DRY = 5000

DIAGNOSTIC_COUNTS = ["registros", "validos", "ausentes", "zeros", "positivos"]


def is_csv(c) -> F.Column:
    return F.coalesce(F.lower(c).endswith(".csv"), F.lit(False))


def archive_inventory(archives: DataFrame) -> DataFrame:
    """Per year folder: valid archives, usability, and member counts of the usable archive."""
    per_zip = archives.groupBy("pasta_ano", "caminho").agg(
        F.max("zip_valido").alias("valido"),
        F.count_distinct("membro").alias("itens"),
        F.count_distinct(F.when(is_csv(F.col("membro")), F.col("membro"))).alias("arquivos_csv"),
    )
    g = per_zip.groupBy("pasta_ano").agg(
        F.count_if(F.col("valido")).alias("zips_validos"),
        F.min(F.when(F.col("valido"), F.col("caminho"))).alias("__zip"),
        F.min_by("itens", F.when(F.col("valido"), F.col("caminho"))).alias("__itens"),
        F.min_by("arquivos_csv", F.when(F.col("valido"), F.col("caminho"))).alias("__csv"),
    )
    usable = F.col("zips_validos") == 1
    return g.select(
        F.col("pasta_ano").cast("int").alias("pasta_ano"), "zips_validos", usable.alias("utilizavel"),
        F.when(usable, F.col("__zip")).alias("arquivo_zip"),
        F.when(usable, F.col("__itens")).alias("itens"),
        F.when(usable, F.col("__csv")).alias("arquivos_csv"),
    )


def used_members(archives: DataFrame) -> DataFrame:
    """(ano, caminho, membro) of .csv members in the single valid archive of usable years."""
    inv = archive_inventory(archives).where(F.col("utilizavel")).select("pasta_ano", F.col("arquivo_zip").alias("caminho"))
    members = archives.where(is_csv(F.col("membro"))).select("pasta_ano", "caminho", "membro").distinct()
    return members.join(inv, ["pasta_ano", "caminho"]).select(F.col("pasta_ano").alias("ano"), "caminho", "membro")


def in_scope(ufs=SCOPE_UFS) -> F.Column:
    return F.coalesce(F.col("metadados")["uf"].isin(*ufs), F.lit(False))


def member_diagnostics(spark: SparkSession, source_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """Per used, in-scope member with a header and a rain column: metadata and rain counts."""
    lines = read_table(spark, source_dir, LINES)
    used = used_members(read_table(spark, source_dir, ARCHIVES))
    lines = lines.join(used.select(*MEMBER), MEMBER, "left_semi")
    info = member_info(lines).where(F.col("linha_cabecalho").isNotNull() & (F.col("coluna_chuva") > 0)
                                    & in_scope(ufs))
    info = info.join(used, MEMBER)
    counts = diagnostics(readings(lines, info.select(*MEMBER, "linha_cabecalho", "coluna_chuva")), MEMBER)
    d = info.join(counts, MEMBER, "left")
    m = F.col("metadados")
    return d.select(
        F.col("ano").cast("int").alias("ano"), F.col("membro").alias("arquivo"), "caminho",
        m["uf"].alias("uf"), m["regiao"].alias("regiao"), m["codigo_wmo"].alias("codigo_wmo"),
        m["estacao"].alias("estacao"), m["latitude"].alias("latitude"), m["longitude"].alias("longitude"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in DIAGNOSTIC_COUNTS],
        "precipitacao_max_mm", "precipitacao_acumulada_mm",
    )


def audit_levels(diag: DataFrame) -> DataFrame:
    """Yearly and year x state audit of member diagnostics."""
    g = diag.groupingSets([["ano"], ["ano", "uf"]], "ano", "uf").agg(
        F.count(F.lit(1)).alias("arquivos"),
        F.count_distinct("codigo_wmo").alias("estacoes"),
        F.count_if(F.col("positivos") > 0).alias("arquivos_com_chuva"),
        F.sum("positivos").cast("long").alias("eventos_chuva"),
        F.max("precipitacao_max_mm").alias("chuva_max_mm"),
        F.sum("validos").cast("long").alias("validos"),
        F.grouping("uf").alias("__gu"),
    )
    return g.select(
        F.when(F.col("__gu") == 1, F.lit("ano")).otherwise(F.lit("ano_uf")).alias("nivel"), "ano", "uf",
        "arquivos", "estacoes", "arquivos_com_chuva",
        (F.lit(100.0) * F.col("arquivos_com_chuva") / F.col("arquivos")).alias("pct_com_chuva"),
        "eventos_chuva", "chuva_max_mm", "validos")


def dry_members(diag: DataFrame, min_validos: int = MIN_VALID_DRY) -> DataFrame:
    return diag.where((F.col("validos") >= min_validos) & (F.col("positivos") == 0)) \
        .select("ano", "arquivo", "uf", "codigo_wmo", "validos", "zeros")


def ingest_errors(spark: SparkSession, source_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """(ano, caminho, membro, erro) for used members that cannot be diagnosed."""
    lines = read_table(spark, source_dir, LINES)
    used = used_members(read_table(spark, source_dir, ARCHIVES))
    lines = lines.join(used.select(*MEMBER), MEMBER, "left_semi")
    info = used.join(member_info(lines), MEMBER, "left")
    no_header = F.col("linha_cabecalho").isNull()
    no_rain = F.col("linha_cabecalho").isNotNull() & (F.col("coluna_chuva") == 0) & in_scope(ufs)
    erro = F.when(no_header, F.lit("sem_cabecalho")).when(no_rain, F.lit("sem_coluna_precipitacao"))
    return info.select(F.col("ano").cast("int").alias("ano"), "caminho", "membro", erro.alias("erro")) \
        .where(F.col("erro").isNotNull())


# ---------------------------------------------------------------- queries


def hourly_archive_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year folder: archives found, usability and the chosen archive's member and CSV counts."""
    return archive_inventory(read_table(spark, source_dir, ARCHIVES))


def hourly_station_metadata(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per member: header line number and the preamble metadata above it."""
    info = member_info(read_table(spark, source_dir, LINES))
    return info.select("caminho", "membro", "linha_cabecalho", "metadados")


def hourly_readings_parse(spark: SparkSession, source_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """Hourly readings of in-scope members: station, date, UTC hour and rain with its status."""
    lines = read_table(spark, source_dir, LINES)
    info = member_info(lines).where(F.col("linha_cabecalho").isNotNull() & (F.col("coluna_chuva") > 0)
                                    & in_scope(ufs))
    info = info.select(*MEMBER, "linha_cabecalho", "coluna_chuva",
                       F.col("metadados")["codigo_wmo"].alias("codigo_wmo"), F.col("metadados")["uf"].alias("uf"))
    r = readings(lines, info)
    status = F.when(F.col("precipitacao_mm").isNotNull(), F.lit("valido")).otherwise(F.lit("ausente"))
    return r.select("caminho", "membro", F.col("linha").cast("int").alias("linha"), "codigo_wmo", "uf", "data",
                    "hora_utc", "precipitacao_mm", status.alias("precipitacao_mm_status"))


def hourly_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members whose header differs from the most common one: count, missing and extra names."""
    heads = member_info(read_table(spark, source_dir, LINES)).where(F.col("cabecalho").isNotNull()) \
        .select(*MEMBER, header_columns(F.col("cabecalho")).alias("cols"))
    common = heads.groupBy("cols").count().orderBy(F.col("count").desc(), F.col("cols").asc()).limit(1) \
        .select(F.col("cols").alias("esperado"))
    # ``common`` is exactly one row.
    j = heads.join(F.broadcast(common), how="inner", on=F.lit(True)).where(F.col("cols") != F.col("esperado"))
    falt = F.array_except("esperado", "cols")
    extra = F.array_except("cols", "esperado")
    return j.select(*MEMBER, F.size("cols").cast("int").alias("colunas"), falt.alias("faltantes"),
                    extra.alias("extras"), ((F.size(falt) == 0) & (F.size(extra) == 0)).alias("so_ordem"))


def hourly_ingest_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One error row per used member without a header or without a rain column."""
    return ingest_errors(spark, source_dir)


def hourly_precipitation_audit(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-member rain diagnostics; writes diagnostics, yearly and year x state audits, dry members and errors.

    Errors (members without a header or a rain column) are written beside the
    four audit outputs and never stop the batch.
    """
    output_dir = output_dir or work_path(spark, "hourly")
    diag = member_diagnostics(spark, source_dir)
    path = write_layer(diag, output_dir, "audit", "diagnostico_membros")
    diag_back = spark.read.parquet(path)
    levels = audit_levels(diag_back)
    write_layer(levels.where(F.col("nivel") == "ano"), output_dir, "audit", "auditoria_anual")
    write_layer(levels.where(F.col("nivel") == "ano_uf"), output_dir, "audit", "auditoria_ano_uf")
    write_layer(dry_members(diag_back), output_dir, "audit", "estacoes_secas_suspeitas")
    write_layer(ingest_errors(spark, source_dir), output_dir, "audit", "erros_ingestao")
    return diag_back.drop("caminho")


def precipitation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly and year x state audit of the per-member rain diagnostics."""
    return audit_levels(member_diagnostics(spark, source_dir))


def suspect_dry_station_years(spark: SparkSession, source_dir: str, min_validos: int = MIN_VALID_DRY) -> DataFrame:
    """Station-year members with at least ``min_validos`` valid readings and no rain at all."""
    return dry_members(member_diagnostics(spark, source_dir), min_validos)


def ingest_archives(archives: DataFrame, output_dir: str, ufs=SCOPE_UFS) -> DataFrame:
    """Rain counts per station member of raw ZIP archives (caminho, conteudo), in one pass over their bytes.

    Writes the readings of every readable member to ``processed/leituras_horarias`` and what could not be
    read, with the reason, to ``audit/arquivos_com_erro``.  Readable members of other states give no row.
    """
    lines = stored(member_lines(archives))
    members = lines.where("linha = 0").select(*MEMBER, "problema")
    lines = lines.where("linha > 0").select(*MEMBER, "linha", "texto")
    info = member_info(lines).where(F.col("linha_cabecalho").isNotNull() & (F.col("coluna_chuva") > 0)).select(
        *MEMBER, "linha_cabecalho", "coluna_chuva", F.col("metadados")["uf"].alias("uf"), F.col("metadados")["codigo_wmo"].alias("codigo_wmo"))
    info = stored(info)
    read = readings(lines, info).select(*MEMBER, "uf", "codigo_wmo", "data", "hora_utc", "precipitacao_mm")
    path = write_layer(read, output_dir, "processed", "leituras_horarias")
    counts = diagnostics(archives.sparkSession.read.parquet(path), MEMBER)
    # An unreadable archive has no member, so its null key finds no counts.
    found = members.join(info, MEMBER, "left").join(counts, MEMBER, "left")
    status = F.coalesce("problema", F.when(F.col("linha_cabecalho").isNull(), F.lit("sem_cabecalho")), F.lit("ok"))
    found = found.withColumn("situacao", status)
    write_layer(found.where("situacao != 'ok'").select(*MEMBER, "situacao"), output_dir, "audit", "arquivos_com_erro")
    ok = F.col("situacao") == "ok"
    numbers = [F.when(ok, F.coalesce(c, F.lit(0))).cast("long").alias(c) for c in ("registros", "validos", "ausentes", "positivos")]
    return found.where(~ok | F.coalesce(F.col("uf").isin(*ufs), F.lit(False))).select(
        *MEMBER, "situacao", "uf", "codigo_wmo", *numbers, "precipitacao_acumulada_mm")


def hourly_zip_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read raw hourly ZIP archives into rain counts per member, reporting damaged archives and members."""
    return ingest_archives(read_table(spark, source_dir, "hourly_zips"), output_dir or work_path(spark, "hourly_zips"))

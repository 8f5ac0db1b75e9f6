"""Per-member hourly rain diagnostics kept current as archive lines arrive as a stream.

Each micro-batch adds two things to logs and never reads earlier readings again:

* the lines that can hold a member's header, which are few, as they are;
* counts and sums of all later lines, which add up in any order.

A line can arrive before the header that says which of its columns is rain.  Until all lines up to the
header are there, every column is counted; afterwards only rain is.  Replays rewrite the same log
partitions, so restarts lose or double nothing, and the final result equals the batch computation.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.text import parse_decimal_br, strip_ws
from agrolens.session import work_path
from agrolens.sources.hourly import HEADER_WINDOW, MEMBER, MISSING_FLOOR, diagnostics, member_info, readings
from agrolens.sources.tables import read_table, table_path
from agrolens.streaming.log_table import append_batch, bucket_of, parquet_stream

OUTPUT_COLUMNS = ["caminho", "membro", "registros", "validos", "zeros", "positivos", "precipitacao_acumulada_mm"]


def valid_csv_members(archives: DataFrame) -> DataFrame:
    """Members of valid archives whose names end in .csv (any case)."""
    return archives.where(F.col("zip_valido") & F.lower(F.col("membro")).endswith(".csv")) \
        .select(*MEMBER).distinct()


def member_diagnostics(lines: DataFrame) -> DataFrame:
    """Diagnostics of members with a header and a rain column (members without data lines count zero)."""
    info = member_info(lines).where(F.col("linha_cabecalho").isNotNull() & (F.col("coluna_chuva") > 0))
    counts = diagnostics(readings(lines, info.select(*MEMBER, "linha_cabecalho", "coluna_chuva")), MEMBER)
    out = info.select(*MEMBER).join(counts, MEMBER, "left")
    return out.select(*MEMBER, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                 for c in ("registros", "validos", "zeros", "positivos")],
                      "precipitacao_acumulada_mm")


def final_rain_columns(heads: DataFrame) -> DataFrame:
    """``coluna_chuva`` of the members of which every line up to the header is among ``heads``; 0 when none is rain."""
    info = member_info(heads).where("linha_cabecalho IS NOT NULL").select(*MEMBER, "linha_cabecalho", "coluna_chuva")
    seen = heads.join(info, MEMBER).where("linha <= linha_cabecalho").groupBy(*MEMBER, "linha_cabecalho", "coluna_chuva")
    return seen.agg(F.count_distinct("linha").alias("n")).where("n = linha_cabecalho").select(*MEMBER, "coluna_chuva")


def partial_counts(lines: DataFrame, rain_columns: DataFrame) -> DataFrame:
    """Counts and sums per member and column (from 1) of ``lines``, of the rain column only where it is known.

    Column 0 counts the lines themselves.  Rows of several batches add up.
    """
    fields = F.split("texto", ";", -1)
    known = lines.join(rain_columns, MEMBER, "left").withColumn("campos", fields).where(strip_ws(F.col("campos")[0]) != "")
    entry = lambda column, value: F.struct(column.cast("int").alias("coluna"), value.alias("valor"))
    number = lambda text: parse_decimal_br(text, MISSING_FLOOR)
    every = F.transform("campos", lambda text, at: entry(at + 1, number(text)))
    rain = F.array(entry(F.col("coluna_chuva"), number(F.try_element_at("campos", F.greatest("coluna_chuva", F.lit(1))))))
    counted = F.when(F.col("coluna_chuva").isNull(), every).when(F.col("coluna_chuva") > 0, rain).otherwise(F.slice(every, 1, 0))
    each = known.select(*MEMBER, F.inline(F.concat(F.array(entry(F.lit(0), F.lit(None).cast("double"))), counted)))
    v = F.col("valor")
    return each.groupBy(*MEMBER, "coluna").agg(
        F.count(F.lit(1)).alias("registros"), F.count(v).alias("validos"), F.count_if(v == 0).alias("zeros"),
        F.count_if(v > 0).alias("positivos"), F.sum(v).alias("precipitacao_acumulada_mm"))


def run_hourly_stream(spark: SparkSession, lines_source: str, archives: DataFrame, state_dir: str,
                      max_files_per_trigger: int = 64) -> None:
    stream = parquet_stream(spark, lines_source, max_files_per_trigger)
    members = valid_csv_members(archives)

    def process(batch: DataFrame, batch_id: int) -> None:
        kept = batch.join(members, MEMBER, "left_semi")
        append_batch(kept.where(F.col("linha") <= HEADER_WINDOW), f"{state_dir}/heads", batch_id, MEMBER)
        try:
            heads = spark.read.parquet(f"{state_dir}/heads")
        except AnalysisException:  # no batch had a first line yet
            heads = kept.limit(0)
        later = kept.where(F.col("linha") > HEADER_WINDOW)
        append_batch(partial_counts(later, final_rain_columns(heads)), f"{state_dir}/counts", batch_id, MEMBER)

    q = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[int, str] | None:
    """(last batch folded, path) of the newest complete snapshot of the counts, if any."""
    try:
        listing = spark.read.format("binaryFile").option("pathGlobFilter", "_SUCCESS") \
            .option("recursiveFileLookup", "true").load(f"{state_dir}/snapshots").select("path").collect()
    except AnalysisException:  # no snapshot folder yet
        return None
    done = []
    for row in listing:
        parent = row["path"].rsplit("/", 1)[0]
        tag = parent.rsplit("/", 1)[-1]
        if tag.startswith("upto="):
            done.append((int(tag[len("upto="):]), parent))
    return max(done) if done else None


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in OUTPUT_COLUMNS[len(MEMBER):]])


def _all_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest snapshot and the log batches written after it."""
    log = spark.read.parquet(f"{state_dir}/counts").drop("bucket")
    snap = _latest_snapshot(spark, state_dir)
    return log if snap is None else spark.read.parquet(snap[1]).unionByName(log.where(F.col("batch_id") > snap[0]))


def current_diagnostics(spark: SparkSession, state_dir: str) -> DataFrame:
    """Diagnostics of every member with a header and a rain column over all lines seen so far."""
    heads = spark.read.parquet(f"{state_dir}/heads").select(*MEMBER, "linha", "texto")
    info = member_info(heads).where("linha_cabecalho IS NOT NULL AND coluna_chuva > 0").select(*MEMBER, "linha_cabecalho", "coluna_chuva")
    first = diagnostics(readings(heads, info), MEMBER)
    counts = _all_counts(spark, state_dir).join(info, MEMBER).where("coluna IN (0, coluna_chuva)")
    # Lines come from column 0, since a short line may lack the rain column.
    counts = counts.withColumn("registros", F.when(F.col("coluna") == 0, F.col("registros")).otherwise(0))
    none = info.select(*MEMBER, *[F.lit(0).cast("long").alias(c) for c in OUTPUT_COLUMNS[len(MEMBER):-1]],
                       F.lit(None).cast("double").alias(OUTPUT_COLUMNS[-1]))
    parts = [df.select(*OUTPUT_COLUMNS) for df in (first, counts, none)]
    return _summed(parts[0].unionByName(parts[1]).unionByName(parts[2]), *MEMBER)


def compact_diagnostics(spark: SparkSession, state_dir: str) -> int | None:
    """Add up the counts so far into a snapshot named by its last batch; nothing is deleted."""
    last = spark.read.parquet(f"{state_dir}/counts").agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    summed = _summed(_all_counts(spark, state_dir), *MEMBER, "coluna").withColumn("batch_id", F.lit(int(last)))
    summed.write.mode("overwrite").parquet(f"{state_dir}/snapshots/upto={int(last)}")
    return int(last)


def hourly_diagnostics_stream(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                              max_files_per_trigger: int = 64) -> DataFrame:
    """Stream ``hourly_lines`` (with ``hourly_archives``) into per-member diagnostics; return the current state."""
    state_dir = state_dir or work_path(spark, "hourly_stream")
    archives = read_table(spark, source_dir, "hourly_archives")
    run_hourly_stream(spark, table_path(source_dir, "hourly_lines"), archives, state_dir, max_files_per_trigger)
    return current_diagnostics(spark, state_dir)

"""Keep a station-day weather table current as daily files arrive as a stream.

Late corrections replace earlier rows: for one station and day, a row from a
correction file (name contains 'correcoes') wins; otherwise, or among several
corrections, the largest rain (nulls last) wins, then the largest file name,
then the remaining columns.  The rule picks the same row whatever the arrival
order, batch size or restarts, because it is a maximum over all rows seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agrolens.functions.text import strip_ws
from agrolens.session import work_path
from agrolens.sources.tables import table_path
from agrolens.streaming.log_table import append_batch, parquet_stream

OUTPUT_COLUMNS = ["codigo_wmo", "data", "arquivo", "uf", "latitude", "longitude", "precipitacao_total_mm",
                  "temperatura_media_c", "umidade_media_pct", "choveu"]
KEY = ["codigo_wmo", "data"]


def keyed_rows(df: DataFrame) -> DataFrame:
    """Rows with a non-empty trimmed date, keeping the input columns."""
    return df.withColumn("data", strip_ws(F.col("data"))).where(F.col("data").isNotNull() & (F.col("data") != ""))


def resolve_station_days(rows: DataFrame) -> DataFrame:
    """One row per station and day: the winner of the correction / rain / file ordering."""
    cols = [c for c in rows.columns if c not in ("bucket", "batch_id")]
    is_corr = F.coalesce(F.col("arquivo").contains("correcoes"), F.lit(False))
    rain = F.col("precipitacao_total_mm")
    rank = F.struct(
        is_corr.alias("c"), rain.isNotNull().alias("r0"), F.coalesce(rain, F.lit(0.0)).alias("r1"),
        F.col("arquivo").alias("a"), F.to_json(F.struct(*[F.col(c) for c in cols])).alias("row"))
    best = rows.groupBy(*KEY).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("w"))
    return best.select("w.*")


def run_daily_upsert(spark: SparkSession, source: str, state_dir: str, max_files_per_trigger: int = 1) -> None:
    """Process every file now in ``source`` (a Parquet folder or file) into the log under ``state_dir``."""
    stream = parquet_stream(spark, source, max_files_per_trigger)
    schema = stream.schema
    log_path = f"{state_dir}/log"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_batch(keyed_rows(batch).select(*schema.fieldNames()), log_path, batch_id, ["codigo_wmo"])

    q = (stream.writeStream.foreachBatch(upsert)
         .option("checkpointLocation", f"{state_dir}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _latest_snapshot(spark: SparkSession, state_dir: str) -> tuple[int, str] | None:
    """(last batch folded, path) of the newest complete snapshot, if any."""
    root = f"{state_dir}/snapshots"
    try:
        listing = spark.read.format("binaryFile").option("pathGlobFilter", "_SUCCESS") \
            .option("recursiveFileLookup", "true").load(root).select("path").collect()
    except AnalysisException:  # no snapshot folder yet
        return None
    done = []
    for row in listing:
        parent = row["path"].rsplit("/", 1)[0]
        tag = parent.rsplit("/", 1)[-1]
        if tag.startswith("upto="):
            done.append((int(tag[len("upto="):]), parent))
    return max(done) if done else None


def _rows_since(spark: SparkSession, state_dir: str) -> tuple[DataFrame, int]:
    """Snapshot rows plus log rows of later batches, and the last batch seen."""
    log = spark.read.parquet(f"{state_dir}/log")
    snap = _latest_snapshot(spark, state_dir)
    last = log.agg(F.max("batch_id")).first()[0]
    if snap is None:
        return log.drop("bucket", "batch_id"), last
    upto, path = snap
    recent = log.where(F.col("batch_id") > upto).drop("bucket", "batch_id")
    return spark.read.parquet(path).unionByName(recent), last


def current_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """The station-day table as of the last completed micro-batch.

    Reads the newest snapshot and only the log batches written after it (the
    batch id is a partition column, so older batches are pruned).  Taking the
    winner is associative, so winners of a snapshot plus later rows give the
    same table as all rows.
    """
    rows, _ = _rows_since(spark, state_dir)
    return resolve_station_days(rows).select(*OUTPUT_COLUMNS)


def compact_station_days(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the log up to its last batch into a new snapshot; returns that batch id.

    Snapshots go to fresh folders named by the last batch they contain, so a
    failed compaction leaves the previous snapshot in use; nothing is deleted.
    """
    rows, last = _rows_since(spark, state_dir)
    if last is None:
        return None
    resolved = resolve_station_days(rows)
    resolved.write.mode("overwrite").parquet(f"{state_dir}/snapshots/upto={int(last)}")
    return int(last)


def daily_weather_stream_upsert(spark: SparkSession, source_dir: str, state_dir: str | None = None,
                                max_files_per_trigger: int = 1) -> DataFrame:
    """Stream ``station_daily`` into the upserted station-day table and return its current state."""
    state_dir = state_dir or work_path(spark, "daily_stream")
    run_daily_upsert(spark, table_path(source_dir, "station_daily"), state_dir, max_files_per_trigger)
    return current_table(spark, state_dir)

"""Audit reports kept current by Structured Streaming.

Each job reads a folder of appended Parquet files as a stream, keeps its
running state in the checkpoint, and runs with ``availableNow`` so a call
processes whatever has arrived and stops; calling it again with the same
checkpoint continues where it stopped and counts nothing twice.

Aggregating reports run in ``complete`` mode: the state is one row per
report key (day and target, folder and day, or source file), far smaller
than the stream, and each micro-batch rewrites the result folder with the
whole state, so rows arriving late update the day they belong to.  The
source audit is a stream-static anti-join appended to a Parquet sink, whose
commit log makes the output exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwarden.functions import (
    canonical_path,
    canonical_source,
    exact_double_sum,
    exact_long_sum,
    is_csv_name,
    parent_folder,
    utc_date,
)
from loadwarden.operators.audit import listed_csv_files
from loadwarden.operators.joins import broadcast_if_small
from loadwarden.schema import LABEL


def _source(spark: SparkSession, source_dir: str, schema: StructType, max_files: int) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def _complete_to_folder(agg: DataFrame, checkpoint: str, result_path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_daily_load_totals(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str, result_path: str, max_files: int = 1000
):
    """Running per-UTC-day, per-target totals of ledger rows: loads, rows loaded, checksum total."""
    ledger = _source(spark, source_dir, schema, max_files)
    agg = ledger.groupBy(utc_date("load_start_dt").alias("load_date"), "load_target").agg(
        F.count(F.lit(1)).alias("loads"),
        exact_long_sum("load_count").alias("loaded_rows"),
        exact_double_sum("load_checksum").alias("checksum_total"),
    )
    return _complete_to_folder(agg, checkpoint, result_path)


def stream_file_arrivals(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str, result_path: str, max_files: int = 1000
):
    """Running counts of arriving CSV files and bytes per folder and UTC day of modification."""
    listing = _source(spark, source_dir, schema, max_files).where(is_csv_name("name"))
    agg = listing.groupBy(
        parent_folder(canonical_path("path")).alias("folder"), utc_date("modified_at").alias("arrival_date")
    ).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").cast("bigint").alias("bytes"),
        F.count_if(F.col("size") == 0).alias("empty_files"),
    )
    return _complete_to_folder(agg, checkpoint, result_path)


def stream_source_audit(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    listing: DataFrame,
    checkpoint: str,
    sink_path: str,
    max_files: int = 1000,
):
    """Appends every streamed bronze row whose file is not a listed CSV file to ``sink_path``."""
    expected = broadcast_if_small(
        listed_csv_files(listing).select(F.col("canon_path").alias("_expected")).distinct()
    )
    rows = _source(spark, source_dir, schema, max_files).withColumn("_canon", canonical_source("load_source"))
    unexpected = rows.join(expected, rows._canon == expected._expected, "left_anti").select(
        "load_dt", "load_source", "id", LABEL
    )
    query = (
        unexpected.writeStream.format("parquet")
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def stream_source_totals(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str, result_path: str, max_files: int = 1000
):
    """Running per-source totals of streamed bronze rows: rows, rows with quality, quality sum."""
    rows = _source(spark, source_dir, schema, max_files)
    agg = rows.groupBy("load_source").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(LABEL).alias("quality_count"),
        exact_long_sum(LABEL).alias("quality_sum"),
    )
    return _complete_to_folder(agg, checkpoint, result_path)


def file_load_summary_from_totals(listing: DataFrame, totals: DataFrame) -> DataFrame:
    """The per-file load summary of listed CSV files from running per-source totals."""
    per_file = (
        totals.withColumn("canon_source", canonical_source("load_source"))
        .groupBy("canon_source")
        .agg(F.sum("rows").alias("rows"), F.sum("quality_count").alias("quality_count"), F.sum("quality_sum").alias("quality_sum"))
    )
    listed = listed_csv_files(listing).select("path", "canon_path")
    return listed.join(per_file, listed.canon_path.eqNullSafe(per_file.canon_source), "left").select(
        F.col("path").alias("source_file"),
        F.coalesce("quality_count", F.lit(0)).cast("bigint").alias("quality_count"),
        F.when(F.col("quality_count") > 0, F.col("quality_sum")).cast("bigint").alias("quality_sum"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
    )


def stream_load_totals(
    spark: SparkSession, source_dir: str, schema: StructType, checkpoint: str, result_path: str, max_files: int = 1000
):
    """Running per-load totals of streamed bronze rows: rows and exact quality sum per load time."""
    rows = _source(spark, source_dir, schema, max_files).where(F.col("load_dt").isNotNull())
    agg = rows.groupBy("load_dt").agg(F.count(F.lit(1)).alias("actual_count"), exact_long_sum(LABEL).alias("actual_sum"))
    return _complete_to_folder(agg, checkpoint, result_path)


def stream_recorded_loads(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    checkpoint: str,
    result_path: str,
    target: str = "quality_bronze",
    max_files: int = 1000,
):
    """Running distinct recorded (time, count, checksum) triples of streamed ledger rows for ``target``."""
    ledger = _source(spark, source_dir, schema, max_files).where(F.col("load_target") == target)
    agg = ledger.groupBy("load_start_dt", "load_count", "load_checksum").agg(F.count(F.lit(1)).alias("copies"))
    return _complete_to_folder(agg, checkpoint, result_path)


def verify_from_totals(recorded: DataFrame, actual: DataFrame) -> DataFrame:
    """The load classification of ``verify_load`` from the two streams' running results."""
    from loadwarden.operators.ledger import classify_loads

    per_time = (
        recorded.groupBy(F.col("load_start_dt").alias("load_dt"))
        .agg(
            F.max_by(
                F.struct(F.col("load_count").alias("recorded_count"), F.col("load_checksum").alias("recorded_checksum")),
                F.struct("load_count", "load_checksum"),
            ).alias("r")
        )
        .select("load_dt", "r.recorded_count", "r.recorded_checksum")
    )
    return classify_loads(per_time, actual)

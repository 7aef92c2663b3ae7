"""Linking files and bronze loads to the runs and ledger rows that recorded them.

Bronze is reduced to one row per source and load before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwarden.functions import canonical_path, canonical_source
from loadwarden.operators.audit import listed_csv_files
from loadwarden.schema import BRONZE_TARGET

MATCHES = ("file", "folder", "run", "time")  # how a ledger row can name a file, best first


def files_of_runs(runs: DataFrame) -> DataFrame:
    """Files each run noted, once each: ``run_id``, ``load_start_dt``, ``file`` (canonical)."""
    noted = runs.select("run_id", "load_start_dt", F.explode("load_files").alias("file")).where("file is not null")
    return noted.select("run_id", "load_start_dt", canonical_path("file").alias("file")).distinct()


def ledger_bronze_lineage(bronze: DataFrame, ledger: DataFrame, runs: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """For every stored source and load time in bronze, the ledger row that recorded it.

    Among ledger rows of the same start time, ``match`` says how the best one
    covers the file: by naming it (``file``), by naming a folder above it
    (``folder``), through the run's file list (``run``), or by its time alone
    (``time``); ``none`` when there is no such row.  Ties go to the largest
    count, then the latest end, then the smallest source.
    """
    loads = (
        bronze.groupBy("load_source", "load_dt")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("_file", canonical_source("load_source"))
    )
    listed = files_of_runs(runs).select(
        F.col("load_start_dt").alias("load_dt"), F.col("file").alias("_file"), F.lit(True).alias("_in_run")
    )
    loads = loads.join(listed.distinct(), ["load_dt", "_file"], "left")
    recorded = (
        ledger.where(F.col("load_target") == target)
        .select(F.col("load_start_dt").alias("load_dt"), "load_source", "load_end_dt", "load_count")
        .distinct()
        .select(
            "load_dt",
            F.col("load_source").alias("ledger_source"),
            F.col("load_end_dt").alias("ledger_end_dt"),
            F.col("load_count").alias("ledger_count"),
            canonical_path("load_source").alias("_named"),
        )
    )
    folder = F.concat(F.regexp_replace("_named", "/$", ""), F.lit("/"))
    rank = (
        F.when(F.col("_named") == F.col("_file"), 0)
        .when((F.col("_named") != "") & F.col("_file").startswith(folder), 1)
        .when(F.col("_in_run"), 2)
        .otherwise(3)
    )
    order = F.struct(
        rank.alias("rank"),
        F.col("ledger_count").isNull().alias("uncounted"),
        (-F.col("ledger_count")).alias("fewest"),
        F.col("ledger_end_dt").isNull().alias("unended"),
        (-F.unix_micros("ledger_end_dt")).alias("earliest"),
        F.col("ledger_source").isNull().alias("unnamed"),
        F.col("ledger_source").alias("source"),
    )
    entry = F.struct(rank.alias("rank"), "ledger_source", "ledger_end_dt", "ledger_count")
    best = (
        loads.join(recorded, "load_dt")
        .groupBy("load_source", "load_dt")
        .agg(F.min_by(entry, order).alias("best"))
        .select(F.col("load_source").alias("_source"), F.col("load_dt").alias("_dt"), "best")
    )
    found = loads.join(best, loads.load_source.eqNullSafe(best._source) & (loads.load_dt == best._dt), "left")
    match = F.get(F.array(*[F.lit(m) for m in MATCHES]), F.col("best.rank"))
    return found.select(
        "load_source",
        "load_dt",
        "row_count",
        F.coalesce(match, F.lit("none")).alias("match"),
        "best.ledger_source",
        "best.ledger_end_dt",
        "best.ledger_count",
    )


def run_file_coverage(files: DataFrame, runs: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per listed CSV file: the runs that read it and whether its rows arrived.

    ``status`` is ``never_read`` (no run, no rows), ``unrecorded`` (rows but no
    run), ``no_rows`` (runs but no rows), ``incomplete`` (some run left no rows)
    or ``loaded``.
    """
    per_load = (
        bronze.groupBy("load_source", "load_dt")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(canonical_source("load_source").alias("file"), F.col("load_dt").alias("load_start_dt"))
        .agg(F.sum("n").alias("n"))
    )
    reads = (
        files_of_runs(runs)
        .join(per_load, ["file", "load_start_dt"], "left")
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.max("load_start_dt").alias("last_run_dt"),
            F.count_if(F.col("n").isNull()).alias("runs_without_rows"),
        )
    )
    totals = per_load.groupBy("file").agg(F.sum("n").alias("row_count"))
    listed = listed_csv_files(files).select("path", F.col("canon_path").alias("file"))
    joined = listed.join(reads, "file", "left").join(totals, "file", "left").na.fill(0, ["runs", "runs_without_rows", "row_count"])
    status = (
        F.when((F.col("runs") == 0) & (F.col("row_count") == 0), "never_read")
        .when(F.col("runs") == 0, "unrecorded")
        .when(F.col("row_count") == 0, "no_rows")
        .when(F.col("runs_without_rows") > 0, "incomplete")
        .otherwise("loaded")
    )
    return joined.select("path", "runs", "last_run_dt", "runs_without_rows", "row_count", status.alias("status"))

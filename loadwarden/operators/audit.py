"""Reconciling landing listings with bronze and the ledger.

Bronze is the large side of every audit here, and one source file may hold
a large share of its rows.  So bronze is never shuffled on the file key:
it is either aggregated first (partial aggregation collapses a hot file to
one row per task before the shuffle) or streamed past a broadcast listing.
Aggregating by the stored ``load_source`` before canonicalising also keeps
the regex and URL decoding off the per-row path.  Joins on canonical paths
are null-safe: listing paths are never null, and a plain equality would let
the optimizer infer an ``IS NOT NULL`` filter on the canonical form and push
it below the aggregation, back onto every bronze row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwarden.functions import canonical_path, canonical_source, is_csv_name, parent_folder, utc_label
from loadwarden.functions.times import micros_to_hours
from loadwarden.operators.joins import broadcast_if_small, materialized_small
from loadwarden.schema import BRONZE_TARGET, LABEL


def listed_csv_files(files: DataFrame) -> DataFrame:
    """Listing rows of CSV files (name ends in ``.csv``, any case) with ``canon_path``."""
    return files.where(is_csv_name("name")).withColumn("canon_path", canonical_path("path"))


def source_totals(bronze: DataFrame, *extra_keys: str) -> DataFrame:
    """Per canonical source (and ``extra_keys``): ``rows``, ``quality_count``, ``quality_sum``.

    Bronze is grouped by its stored spelling first; the few resulting keys are
    canonicalised and grouped again, since several spellings can name one file.
    """
    raw = bronze.groupBy("load_source", *extra_keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(LABEL).alias("quality_count"),
        F.sum(F.col(LABEL).cast("bigint")).alias("quality_sum"),
    )
    return (
        raw.withColumn("canon_source", canonical_source("load_source"))
        .groupBy("canon_source", *extra_keys)
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("quality_count").alias("quality_count"),
            F.sum("quality_sum").alias("quality_sum"),
        )
    )


def file_load_summary(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per listed CSV file: rows with a quality value, their exact sum, and all matched rows.

    A file absent from bronze gets 0, null, 0.
    """
    listed = listed_csv_files(files).select("path", "canon_path")
    totals = source_totals(bronze)
    return listed.join(totals, listed.canon_path.eqNullSafe(totals.canon_source), "left").select(
        F.col("path").alias("source_file"),
        F.coalesce("quality_count", F.lit(0)).cast("bigint").alias("quality_count"),
        F.when(F.col("quality_count") > 0, F.col("quality_sum")).cast("bigint").alias("quality_sum"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("row_count"),
    )


def spelling_map(bronze: DataFrame) -> DataFrame:
    """Distinct stored ``load_source`` spellings with their ``canon_source``: one row per spelling."""
    return bronze.select("load_source").distinct().withColumn("canon_source", canonical_source("load_source"))


def files_to_rows(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Listed CSV files left-joined to their bronze rows.

    The few distinct stored spellings are matched to listed files first; bronze
    then meets that small spelling-to-file table on its stored column, so no
    bronze row is canonicalised and bronze is not shuffled by file.  Listed
    files that match no spelling add one null-padded row each.
    """
    listed = listed_csv_files(files).select("path", "canon_path")
    spellings = spelling_map(bronze)
    matched_spellings = spellings.join(listed, spellings.canon_source.eqNullSafe(listed.canon_path)).select(
        F.col("load_source").alias("_spelling"), "path"
    )
    rows = bronze.select("load_source", "load_dt", "id", LABEL)
    matched = rows.join(materialized_small(matched_spellings), rows.load_source == F.col("_spelling")).select(
        F.col("path").alias("source_file"), "load_dt", "id", LABEL
    )
    unmatched = listed.join(spellings, listed.canon_path.eqNullSafe(spellings.canon_source), "left_anti").select(
        F.col("path").alias("source_file"),
        F.lit(None).cast("timestamp").alias("load_dt"),
        F.lit(None).cast("bigint").alias("id"),
        F.lit(None).cast("int").alias(LABEL),
    )
    return matched.unionByName(unmatched)


def files_without_quality(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Listed CSV files that contributed no counted quality value: ``path``, ``name``.

    That covers files never loaded, empty, header-only, or with quality null
    throughout; a quality of 0 still counts.
    """
    listed = listed_csv_files(files).select("path", "name", "canon_path")
    totals = source_totals(bronze).where(F.col("quality_count") > 0).select("canon_source")
    return listed.join(totals, listed.canon_path.eqNullSafe(totals.canon_source), "left_anti").select("path", "name")


class FilesNotLoadedError(AssertionError):
    """Raised by :func:`assert_all_files_loaded` when listed files contributed nothing."""


def assert_all_files_loaded(report: DataFrame, examples: int = 10) -> None:
    """Quality gate over :func:`files_without_quality`: raise when it has any row.

    The message gives the number of such files and up to ``examples`` of
    their paths, smallest first.
    """
    first = [r["path"] for r in report.select("path").orderBy("path").limit(examples).collect()]
    if first:
        total = report.count()
        shown = "\n  ".join(first)
        raise FilesNotLoadedError(f"{total} listed file(s) contributed no rows, for example:\n  {shown}")


def _ledger_for_target(ledger: DataFrame, target: str | None) -> DataFrame:
    return ledger if target is None else ledger.where(F.col("load_target") == target)


def files_not_tracked(files: DataFrame, ledger: DataFrame, bronze: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Listed CSV files without a ledger entry for ``target``: ``path``, ``name``.

    A file is tracked when a ledger row names it, or when a ledger row names
    the folder directly holding it and started at the load time of bronze rows
    read from the file (a folder load).  Null ledger sources match nothing, so
    they cannot hide a file.
    """
    listed = listed_csv_files(files).select("path", "name", "canon_path")
    entries = _ledger_for_target(ledger, target).where(F.col("load_source").isNotNull())
    by_file = entries.select(canonical_path("load_source").alias("tracked")).distinct()
    folder_loads = entries.select(
        canonical_path("load_source").alias("folder"), F.col("load_start_dt").alias("started")
    ).distinct()
    file_loads = (
        bronze.where(F.col("load_dt").isNotNull())
        .select("load_source", "load_dt")
        .distinct()
        .select(canonical_source("load_source").alias("file"), "load_dt")
        .distinct()
    )
    via_folder = (
        file_loads.join(
            folder_loads,
            parent_folder("file").eqNullSafe(folder_loads.folder) & file_loads.load_dt.eqNullSafe(folder_loads.started),
        )
        .select(F.col("file").alias("tracked"))
        .distinct()
    )
    tracked = by_file.unionByName(via_folder).distinct()
    return listed.join(tracked, listed.canon_path.eqNullSafe(tracked.tracked), "left_anti").select("path", "name")


def folder_coverage(files: DataFrame, bronze: DataFrame, ledger: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Per landing folder: listed CSV files, how many have bronze rows, how many
    the ledger names, matched bronze rows and listed bytes."""
    listed = listed_csv_files(files).select("canon_path", "size").withColumn("folder", parent_folder("canon_path"))
    totals = source_totals(bronze).select("canon_source", "rows")
    tracked = (
        _ledger_for_target(ledger, target)
        .where(F.col("load_source").isNotNull())
        .select(canonical_path("load_source").alias("tracked"))
        .distinct()
    )
    joined = listed.join(totals, listed.canon_path.eqNullSafe(totals.canon_source), "left").join(
        tracked, listed.canon_path.eqNullSafe(tracked.tracked), "left"
    )
    return joined.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("canon_source").alias("loaded_files"),
        F.count("tracked").alias("tracked_files"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("bronze_rows"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("listed_bytes"),
    )


def tracked_sources(ledger: DataFrame) -> DataFrame:
    """Distinct canonical ledger sources with their row count and first and last load."""
    return ledger.groupBy(canonical_path("load_source").alias("load_source")).agg(
        F.count(F.lit(1)).alias("ledger_rows"),
        F.min("load_start_dt").alias("first_load"),
        F.max("load_start_dt").alias("last_load"),
    )


def rows_from_unexpected_sources(bronze: DataFrame, expected: DataFrame, path_column: str = "path") -> DataFrame:
    """Bronze rows whose canonical source is not among the ``expected`` paths.

    Rows read from no file (``''``) and null sources are unexpected too.  The
    distinct stored spellings are checked against the expected paths first,
    then bronze rows are kept by their stored spelling.
    """
    keys = expected.select(canonical_path(path_column).alias("expected_path")).distinct()
    spellings = spelling_map(bronze)
    unexpected = spellings.join(keys, spellings.canon_source.eqNullSafe(keys.expected_path), "left_anti").select(
        F.col("load_source").alias("_spelling")
    )
    return bronze.join(
        materialized_small(unexpected), bronze.load_source.eqNullSafe(F.col("_spelling")), "left_semi"
    ).select("load_dt", "load_source", "id", LABEL)


def late_arrivals(files: DataFrame, bronze: DataFrame, max_lag_hours: float = 24.0) -> DataFrame:
    """Listed CSV files whose first load came more than ``max_lag_hours`` after their modification."""
    listed = listed_csv_files(files).select("path", "modified_at", "canon_path")
    loads = (
        bronze.where(F.col("load_dt").isNotNull())
        .select("load_source", "load_dt")
        .distinct()
        .select(canonical_source("load_source").alias("canon_source"), "load_dt")
        .groupBy("canon_source")
        .agg(F.min("load_dt").alias("first_load"), F.count_distinct("load_dt").alias("loads"))
    )
    lag = micros_to_hours(F.unix_micros("first_load") - F.unix_micros("modified_at"))
    return (
        listed.join(loads, listed.canon_path.eqNullSafe(loads.canon_source))
        .select("path", "modified_at", "first_load", lag.alias("lag_hours"), "loads")
        .where(F.col("lag_hours") > max_lag_hours)
    )


def source_path_mapping(bronze: DataFrame, ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Every stored source spelling with its canonical path and whether the listing holds it.

    Bronze spellings are URIs and get their escapes decoded; ledger spellings
    are paths as typed, so a ``%25`` in them stays.
    """
    spellings = (
        bronze.where(F.col("load_source").isNotNull())
        .select(F.lit("bronze").alias("origin"), F.col("load_source").alias("spelling"))
        .distinct()
        .withColumn("canonical_path", canonical_source("spelling"))
        .unionByName(
            ledger.where(F.col("load_source").isNotNull())
            .select(F.lit("ledger").alias("origin"), F.col("load_source").alias("spelling"))
            .distinct()
            .withColumn("canonical_path", canonical_path("spelling"))
        )
    )
    listed = files.select(canonical_path("path").alias("listed_path")).distinct()
    return spellings.join(listed, spellings.canonical_path == listed.listed_path, "left").select(
        "origin", "spelling", "canonical_path", F.col("listed_path").isNotNull().alias("listed")
    )


def distinct_loads(bronze: DataFrame) -> DataFrame:
    """Distinct load labels ``<load_dt UTC> - <load_source> - <load_component>`` with row counts.

    The label is null when any part is null.  Rows are counted per stored
    triple first, so labels are only built for the few distinct loads.
    """
    per_load = bronze.groupBy("load_dt", "load_source", "load_component").agg(F.count(F.lit(1)).alias("n"))
    label = F.concat(utc_label("load_dt"), F.lit(" - "), F.col("load_source"), F.lit(" - "), F.col("load_component"))
    return per_load.groupBy(label.alias("load_label")).agg(F.sum("n").cast("bigint").alias("row_count"))


def row_counts(tables: dict) -> DataFrame:
    """One row per named table: ``table_name``, ``row_count`` (all rows)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def folder_load_files(ledger: DataFrame, bronze: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """The files each folder-level load covered.

    A ledger row for ``target`` covers a file when its source is the folder
    directly holding the file and it started at the load time of bronze rows
    read from that file.  One row per (load, file): ``load_start_dt``,
    ``folder``, ``source_path``, ``row_count``.  Bronze is reduced to one row
    per (stored spelling, load time) before anything is canonicalised.
    """
    entries = (
        _ledger_for_target(ledger, target)
        .where(F.col("load_source").isNotNull())
        .select(canonical_path("load_source").alias("folder"), F.col("load_start_dt").alias("started"))
        .distinct()
    )
    per_file = (
        bronze.where(F.col("load_dt").isNotNull())
        .groupBy("load_source", "load_dt")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("source_path", canonical_source("load_source"))
        .groupBy("source_path", "load_dt")
        .agg(F.sum("n").cast("bigint").alias("row_count"))
    )
    joined = per_file.join(
        entries,
        parent_folder("source_path").eqNullSafe(entries.folder) & per_file.load_dt.eqNullSafe(entries.started),
    )
    return joined.select(F.col("started").alias("load_start_dt"), "folder", "source_path", "row_count")

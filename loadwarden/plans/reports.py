"""Report jobs over a folder of audited tables.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadwarden.operators import audit, bronze, checksum, landing, ledger, parsing, runs, scoring, shift, source_check
from loadwarden.operators.audit import listed_csv_files
from loadwarden.sources import json_docs
from loadwarden.sources.tables import Tables

RED_MODEL = "red_quality_regressor"


def files_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed CSV files left-joined to their bronze rows."""
    t = Tables(spark, tables_dir)
    return audit.files_to_rows(t.landing_files, t.bronze_rows)


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed CSV file: rows with quality, quality sum, all matched rows."""
    t = Tables(spark, tables_dir)
    return audit.file_load_summary(t.landing_files, t.bronze_rows)


def audit_landing_folder(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Listed CSV files that contributed no quality value; with ``fail`` the job raises if any exist."""
    t = Tables(spark, tables_dir)
    report = audit.files_without_quality(t.landing_files, t.bronze_rows)
    if fail:
        audit.assert_all_files_loaded(report)
    return report


def check_sources_tracked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed CSV files without a ledger entry, folder loads included."""
    t = Tables(spark, tables_dir)
    return audit.files_not_tracked(t.landing_files, t.load_ledger, t.bronze_rows)


def folder_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.folder_coverage(t.landing_files, t.bronze_rows, t.load_ledger)


def tracked_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.tracked_sources(Tables(spark, tables_dir).load_ledger)


def rows_from_unexpected_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows whose file is not a listed CSV file."""
    t = Tables(spark, tables_dir)
    return audit.rows_from_unexpected_sources(t.bronze_rows, listed_csv_files(t.landing_files))


def first_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.first_file(Tables(spark, tables_dir).landing_files)


def distinct_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.distinct_loads(Tables(spark, tables_dir).bronze_rows)


def row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each audited table."""
    t = Tables(spark, tables_dir)
    names = ("landing_files", "landing_lines", "bronze_rows", "load_ledger")
    return audit.row_counts({n: getattr(t, n) for n in names})


def empty_and_header_only_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return landing.empty_and_header_only_files(t.landing_files, t.landing_lines)


def non_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.non_data_files(Tables(spark, tables_dir).landing_files)


def duplicate_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return landing.duplicate_file_contents(t.landing_files, t.landing_lines)


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.late_arrivals(t.landing_files, t.bronze_rows)


def source_path_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audit.source_path_mapping(t.bronze_rows, t.load_ledger, t.landing_files)


def header_schema_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return parsing.header_schema_report(t.landing_files, t.landing_lines)


def load_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checksum.load_checksum(Tables(spark, tables_dir).bronze_rows)


def per_load_checksums(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checksum.per_load_checksums(Tables(spark, tables_dir).bronze_rows)


def ledger_metrics_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.ledger_metrics_columns(Tables(spark, tables_dir).load_ledger)


def verify_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.verify_load(t.load_ledger, t.bronze_rows)


def loads_without_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.loads_without_ledger(t.bronze_rows, t.load_ledger)


def ledger_loads_without_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ledger.ledger_loads_without_rows(t.load_ledger, t.bronze_rows)


def daily_load_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.daily_load_volume(Tables(spark, tables_dir).load_ledger)


def load_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger.load_duration_quantiles(Tables(spark, tables_dir).load_ledger)


def duplicate_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.duplicate_file_loads(Tables(spark, tables_dir).bronze_rows)


def reload_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.reload_history(Tables(spark, tables_dir).bronze_rows)


def repeated_measurement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.repeated_measurement_rows(Tables(spark, tables_dir).bronze_rows)


def row_number_in_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.row_number_in_load(Tables(spark, tables_dir).bronze_rows)


def assign_unique_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.assign_unique_ids(Tables(spark, tables_dir).bronze_rows)


def column_profile_per_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.column_profile_per_load(Tables(spark, tables_dir).bronze_rows)


def quality_distribution_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.quality_distribution_by_feed(Tables(spark, tables_dir).bronze_rows)


def monthly_measure_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.monthly_measure_means(Tables(spark, tables_dir).bronze_rows)


def measure_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.measure_quantiles(Tables(spark, tables_dir).bronze_rows)


def approx_distinct_rows_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.approx_distinct_rows_per_source(Tables(spark, tables_dir).bronze_rows)


def approx_heavy_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bronze.heavy_sources(Tables(spark, tables_dir).bronze_rows)


def score_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows scored by every Production model."""
    t = Tables(spark, tables_dir)
    return scoring.score_batch(t.bronze_rows, t.model_registry)


def inspect_residuals(spark: SparkSession, tables_dir: str, model_name: str = RED_MODEL) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.inspect_residuals(t.bronze_rows, scoring.the_production_model(t.model_registry, model_name))


def residual_summary_by_quality(spark: SparkSession, tables_dir: str, model_name: str = RED_MODEL) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.residual_summary_by_quality(t.bronze_rows, scoring.the_production_model(t.model_registry, model_name))


def top_overpredictions(spark: SparkSession, tables_dir: str, model_name: str = RED_MODEL, k: int = 100) -> DataFrame:
    t = Tables(spark, tables_dir)
    return scoring.top_overpredictions(t.bronze_rows, scoring.the_production_model(t.model_registry, model_name), k)


def evaluate_model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered model version evaluated on labelled bronze rows."""
    t = Tables(spark, tables_dir)
    return scoring.evaluate_models(t.bronze_rows, scoring.load_models(t.model_registry))


def scan_json_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_docs.scan_json_documents(Tables(spark, tables_dir).feed_settings)


def feed_settings_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_docs.feed_settings_check(Tables(spark, tables_dir).feed_settings)


def parse_quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV data lines that cannot be read as bronze rows, with the reason."""
    t = Tables(spark, tables_dir)
    lines = t.landing_lines.join(listed_csv_files(t.landing_files).select("path"), "path", "left_semi")
    classified = parsing.classify_data_lines(lines)
    return classified.where("reason IS NOT NULL").select("path", "line_no", "reason", "line")


def split_landing_lines(spark: SparkSession, tables_dir: str, out_path: str) -> tuple[DataFrame, DataFrame]:
    """Writes landing CSV data lines as typed bronze rows and quarantined lines, in one pass.

    Both land in ``out_path`` partitioned by ``outcome`` (``typed`` or
    ``quarantine``), so the lines are classified once.  Returns the two
    tables as read back.
    """
    from pyspark.sql import functions as F

    from loadwarden.schema import SOURCE_COLUMNS

    t = Tables(spark, tables_dir)
    lines = t.landing_lines.join(listed_csv_files(t.landing_files).select("path"), "path", "left_semi")
    classified = parsing.classify_data_lines(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "typed").otherwise("quarantine")
    )
    classified.write.partitionBy("outcome").mode("errorifexists").parquet(out_path)
    stored = spark.read.parquet(out_path)
    typed = stored.where(F.col("outcome") == "typed").select("path", "line_no", *SOURCE_COLUMNS)
    quarantine = stored.where(F.col("outcome") == "quarantine").select("path", "line_no", "reason", "line")
    return typed, quarantine


def load_metrics_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded load and column: recorded metrics sum against the sum recomputed from bronze."""
    t = Tables(spark, tables_dir)
    return ledger.load_metrics_drift(t.load_ledger, t.bronze_rows)


def folder_load_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files covered by each folder-level ledger row, with their row counts."""
    t = Tables(spark, tables_dir)
    return audit.folder_load_files(t.load_ledger, t.bronze_rows)


def refused_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed CSV files a load would refuse, why, and the first offending line."""
    t = Tables(spark, tables_dir)
    return parsing.refused_files(t.landing_files, t.landing_lines)


def verify_against_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded file: rows of its latest load that are missing, extra or altered against the file."""
    t = Tables(spark, tables_dir)
    return source_check.verify_against_source(t.landing_files, t.landing_lines, t.bronze_rows)


def altered_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded values that differ from their line in the source file."""
    t = Tables(spark, tables_dir)
    return source_check.altered_values(t.landing_files, t.landing_lines, t.bronze_rows)


def ledger_bronze_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per bronze source and load: the ledger row that recorded it."""
    t = Tables(spark, tables_dir)
    return runs.ledger_bronze_lineage(t.bronze_rows, t.load_ledger, t.load_runs)


def run_file_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed CSV file: the runs that read it and whether its rows arrived."""
    t = Tables(spark, tables_dir)
    return runs.run_file_coverage(t.landing_files, t.load_runs, t.bronze_rows)


def file_distribution_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source and column: how far its values lie from the rest of its feed."""
    return shift.file_distribution_shift(Tables(spark, tables_dir).bronze_rows)

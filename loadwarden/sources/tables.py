"""Reading the audited tables from a folder of Parquet tables or the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "landing_files",
    "landing_lines",
    "bronze_rows",
    "load_ledger",
    "model_registry",
    "feed_settings",
    "load_runs",
    "export_lines",
)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the audited tables of one folder: ``Tables(spark, d).bronze_rows``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name; names are matched without regard to letter case."""
    return spark.table(name)


def scan_table_with_file(spark: SparkSession, name: str, columns=("load_dt", "load_source", "id")) -> DataFrame:
    """Rows of a stored table with the data file that now holds each row.

    ``storage_file`` is where the row lives in the table's storage, as
    distinct from ``load_source``, the file it was loaded from.
    """
    return spark.table(name).select(*columns, "_metadata.file_path").withColumnRenamed(
        "file_path", "storage_file"
    )

"""One run from new files to predictions.

Every step looks at what is stored and does what is missing, so a run that stopped anywhere is
continued by the next: files with rows in bronze are not loaded again, and features and
snapshot are replaced as a whole.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.functions import canonical_path, canonical_source, is_csv_name
from loadwarden.operators.bronze import current_rows_by_source
from loadwarden.operators.joins import materialized_small
from loadwarden.operators.scoring import LinearModel
from loadwarden.plans.features import featurize_and_score
from loadwarden.plans.load import BronzeStore, load_csv_files

ROW_KEY = "row_key"


@dataclass
class CaughtUp:
    """``predictions`` as read from the snapshot's table, files ``refused`` with a reason, and files still ``without_rows``."""

    predictions: DataFrame
    refused: DataFrame
    without_rows: DataFrame


def files_without_rows(store: BronzeStore, listing: DataFrame) -> DataFrame:
    """Listed CSV files (``path``, ``size``) from which bronze has no row."""
    loaded = store.bronze().select("load_source").distinct().select(canonical_source("load_source").alias("_loaded"))
    csv = listing.where(is_csv_name("name")).select("path", "size")
    return csv.join(loaded, canonical_path("path") == F.col("_loaded"), "left_anti")


def load_missing_files(store: BronzeStore, listing: DataFrame, process: str, uri_prefix: str = "", files_per_run: int = 10_000) -> None:
    """Loads each listed file that bronze has no rows of, whatever the ledger says; files recorded as empty stay so."""
    empty = store.ledger().where("load_count = 0").select(canonical_path("load_source").alias("_empty"))
    pending = files_without_rows(store, listing).where("size > 0").join(empty, canonical_path("path") == F.col("_empty"), "left_anti")
    pending = pending.select("path").checkpoint()
    after = ""
    while True:
        page = [r["path"] for r in pending.where(F.col("path") > after).orderBy("path").limit(files_per_run).collect()]
        if not page:
            return
        load_csv_files(store.spark, store, [uri_prefix + p for p in page], process)
        after = page[-1]


def catch_up_and_score(
    spark: SparkSession,
    store: BronzeStore,
    listing: DataFrame,
    model: LinearModel,
    process: str,
    feature_table: str,
    snapshot_base: str,
    snapshot_day: _dt.date,
    snapshot_table: str,
    uri_prefix: str = "",
) -> CaughtUp:
    """Loads missing files, publishes every source's latest rows as features, scores them and saves the day's snapshot.

    ``new_load`` marks predictions for rows that this run has loaded.
    """
    missing = materialized_small(files_without_rows(store, listing).select(canonical_path("path").alias("_path")))
    load_missing_files(store, listing, process, uri_prefix)
    current = current_rows_by_source(store.bronze()).join(missing, F.col("source_path") == F.col("_path"), "left")
    rows = current.withColumn("new_load", F.col("_path").isNotNull()).withColumn(ROW_KEY, F.monotonically_increasing_id())
    predictions = featurize_and_score(
        spark, rows, model, feature_table, snapshot_base, snapshot_day, snapshot_table, (ROW_KEY,), True, ("source_path", "new_load")
    )
    return CaughtUp(predictions, store.refused().select("path", "reason").distinct(), files_without_rows(store, listing).select("path"))

"""Ingesting landing CSV files as they arrive.

A file stream over the landing folder (``binaryFile`` with only ``path``
selected, so file contents are not read by the stream itself) yields the
new files of each micro-batch; the checkpoint remembers which files were
seen, so a restart continues with new files only.  Each non-empty
micro-batch is one audited load (:func:`loadwarden.plans.load.load_csv_files`):
its rows are written to the bronze partition named after the stream and the
batch id, then one ledger row names its files.  A replayed micro-batch
whose ledger row exists is skipped, and one that stopped before its ledger
row rewrites its own partition, so nothing is ingested twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.functions import is_csv_name
from loadwarden.plans.load import BronzeStore, load_csv_files, pending_files
from loadwarden.schema import BRONZE_TARGET
from loadwarden.sources.listing import list_files


def stream_to_bronze(
    spark: SparkSession,
    source_dir: str,
    store: BronzeStore,
    checkpoint: str,
    process: str,
    target: str = BRONZE_TARGET,
    ledger_source: str | None = None,
    max_files_per_trigger: int = 10_000,
):
    """Runs the ingest stream until no new file is left (``availableNow``) and returns the query.

    ``ledger_source`` is recorded as each load's source (the landing folder
    by default).  A backlog is taken in micro-batches as large as the runs of
    :func:`loadwarden.plans.load.load_folder`, as each has a fixed cost.
    """
    folder = ledger_source or source_dir

    def ingest(batch: DataFrame, batch_id: int) -> None:
        load_batch = f"stream-{stream_id(spark, checkpoint)}-{batch_id:09d}"
        if store.has_batch(load_batch):
            return
        paths = [r["path"] for r in batch.select("path").distinct().orderBy("path").collect()]
        if not paths:
            return
        load_csv_files(
            spark,
            store,
            paths,
            process,
            target,
            one_load_per_file=False,
            load_source=folder,
            batch_id=load_batch,
        )

    files = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length bigint, content binary")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("maxFileAge", "36500d")
        .load(source_dir)
        .select("path")
    )
    query = (
        files.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    load_hidden_files(spark, source_dir, store, process, target, folder)
    return query


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps in its checkpoint; a new checkpoint at the same path has a new one."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0])["id"]


def load_hidden_files(spark: SparkSession, source_dir: str, store: BronzeStore, process: str, target: str, folder: str) -> None:
    """Load CSV files whose names start with ``_`` or ``.``: file streams never report them.

    The ledger tells which are loaded, so each is loaded once; refused ones are not tried again.
    """
    hidden = F.col("name").startswith("_") | F.col("name").startswith(".")
    listed = list_files(spark, source_dir).where(is_csv_name("name") & hidden & (F.col("size") > 0)).select("path")
    paths = pending_files(store, listed, target).join(store.refused().select("path"), "path", "left_anti")
    todo = [r["path"] for r in paths.orderBy("path").collect()]
    if todo:
        load_csv_files(spark, store, todo, process, target, one_load_per_file=False, load_source=folder)


def unexpected_rows_after_run(store: BronzeStore, listing: DataFrame) -> DataFrame:
    """Committed bronze rows whose file is not a listed CSV file, reported after a run."""
    from loadwarden.operators.audit import listed_csv_files, rows_from_unexpected_sources

    return rows_from_unexpected_sources(store.bronze(), listed_csv_files(listing))

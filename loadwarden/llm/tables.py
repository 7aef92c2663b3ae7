"""Small helpers shared by the corpus operators: reading tables and adding result columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


@contextmanager
def settings(spark: SparkSession, **changed: str) -> Iterator[None]:
    """Inside, the session has other ``_SETTINGS``; a job must start and end there to follow them."""
    before = {_SETTINGS[k]: spark.conf.get(_SETTINGS[k], None) for k in changed}
    for key, value in changed.items():
        spark.conf.set(_SETTINGS[key], value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


_SETTINGS = {
    "release_shuffles": "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "rows_per_batch": "spark.sql.execution.arrow.maxRecordsPerBatch",
    "rows_per_read": "spark.sql.parquet.columnarReaderBatchSize",
}


def shuffles_released(spark: SparkSession):
    """Inside, shuffle files are deleted as soon as the job that wrote them has ended.

    Otherwise they stay until the driver happens to collect garbage, so the steps of
    an operator that stores its interim tables would pile up on the executors' disks.
    """
    return settings(spark, release_shuffles="true")


def with_fields(docs: DataFrame, result: Column, fields: list[str]) -> DataFrame:
    """``docs`` with the fields of one struct column as columns.

    An input column whose name clashes with a result gives way to it.
    """
    holder = "_result_fields"
    kept = docs.drop(*fields, holder)
    return kept.select("*", result.alias(holder)).select(
        *[F.col(f"`{c}`") for c in kept.columns], *[F.col(f"{holder}.{f}").alias(f) for f in fields]
    )

"""Publishing bronze rows as a keyed feature table, scoring them and keeping dated snapshots.

The feature table is declared once with its key and description.  Every
write replaces it whole, and only after the new rows are proven to have a
non-null, unique key; a failed check leaves the table as it was.  The rows
are materialised once (checkpoint), checked, then written from that copy,
so the source is computed a single time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.operators.lineage import select_features
from loadwarden.operators.scoring import LinearModel, score
from loadwarden.plans.catalog import _q, sql_text
from loadwarden.schema import SOURCE_COLUMNS
from loadwarden.session import checkpoint_root

FEATURE_COLUMNS = SOURCE_COLUMNS


class KeyViolation(ValueError):
    """New feature rows have a null or repeated key."""


def create_feature_table(spark: SparkSession, table: str, schema, keys: list[str], description: str) -> None:
    """Declares the feature table with its key (table property ``primary_key``) and description."""
    cols = ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet COMMENT {sql_text(description)} "
        f"TBLPROPERTIES ('primary_key' = {sql_text(','.join(keys))})"
    )


def key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that are null or occur more than once, with their count."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | any_null)


def write_feature_table(spark: SparkSession, table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    """Replaces the table's contents with ``df`` if its key is non-null and unique; else raises ``KeyViolation``."""
    checkpoint_root(spark)
    frozen = df.select(*spark.table(table).columns).checkpoint(eager=True)
    bad = key_violations(frozen, keys).limit(5).collect()
    if bad:
        raise KeyViolation(f"feature key {keys} is null or repeated, e.g. {[tuple(r) for r in bad]}")
    frozen.write.insertInto(table, overwrite=True)
    return spark.table(table)


def snapshot_path(base: str, day: _dt.date) -> str:
    return f"{base.rstrip('/')}_{day:%Y_%m_%d}"


def save_snapshot(df: DataFrame, base: str, day: _dt.date, overwrite: bool = False) -> str:
    """Writes ``df`` to ``<base>_yyyy_MM_dd``; an existing snapshot fails unless ``overwrite``."""
    path = snapshot_path(base, day)
    df.write.mode("overwrite" if overwrite else "errorifexists").parquet(path)
    return path


def featurize_and_score(
    spark: SparkSession,
    bronze: DataFrame,
    model: LinearModel,
    feature_table: str,
    snapshot_base: str,
    snapshot_day: _dt.date,
    snapshot_table: str,
    keys: tuple = ("load_dt", "id"),
    overwrite: bool = False,
    carry: tuple = (),
) -> DataFrame:
    """Bronze -> keyed feature table -> predictions -> dated snapshot exposed as a table.

    ``carry`` names further columns to keep beside the keys.  Returns the snapshot as read back from its table.
    """
    features = select_features(bronze, (*keys, *carry), FEATURE_COLUMNS)
    create_feature_table(
        spark, feature_table, features.schema, list(keys), "Lab measurements and quality score per loaded bronze row"
    )
    published = write_feature_table(spark, feature_table, features, list(keys))
    predictions = score(published, model)
    path = save_snapshot(predictions, snapshot_base, snapshot_day, overwrite)
    spark.sql(f"DROP TABLE IF EXISTS {snapshot_table}")
    spark.sql(f"CREATE TABLE {snapshot_table} USING parquet LOCATION {sql_text(path)}")
    return spark.table(snapshot_table)

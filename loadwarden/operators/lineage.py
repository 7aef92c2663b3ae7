"""Lineage, row ids and names: what every loaded row carries.

``add_lineage`` stamps the load time, the file each row was read from and
the loading process; ``add_row_id`` gives ids without a shuffle;
``normalize_columns`` turns header names into column names.  All three are
projections, so they stay inside the scan's code-generated stage.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwarden.schema import LABEL, ROW_ID, SOURCE_COLUMNS


def add_lineage(df: DataFrame, load_dt, component: str, source: Column | None = None) -> DataFrame:
    """Adds ``load_dt``, ``load_source``, ``load_component`` in that order, replacing same-named columns.

    ``load_dt`` is a timestamp or a column.  ``load_source`` is the file each
    row was read from (``input_file_name()``, ``''`` for rows not read from a
    file) unless ``source`` names another column.
    """
    stamp = load_dt if isinstance(load_dt, Column) else F.lit(load_dt).cast("timestamp")
    origin = source if source is not None else F.input_file_name()
    kept = [c for c in df.columns if c not in ("load_dt", "load_source", "load_component")]
    return df.select(
        *kept,
        stamp.alias("load_dt"),
        origin.alias("load_source"),
        F.lit(component).alias("load_component"),
    )


def add_row_id(df: DataFrame, start: int = 0, column: str = ROW_ID) -> DataFrame:
    """Adds a ``bigint`` id unique within ``df`` and at least ``start``, without a shuffle.

    Ids follow ``monotonically_increasing_id`` (partition index in the high
    bits), so they are unique but not consecutive and depend on the file
    splits.  An existing column of that name is an error rather than
    silently replaced.
    """
    if column in df.columns:
        raise ValueError(f"column {column!r} already exists")
    return df.withColumn(column, F.lit(start).cast("bigint") + F.monotonically_increasing_id())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Replaces each space in every column name with ``_``; no trimming or case change.

    Raises when two names become equal (``a b`` next to ``a_b``).
    """
    names = [c.replace(" ", "_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised column names collide: {names}")
    return df.toDF(*names)


def select_features(df: DataFrame, keys=("load_dt", ROW_ID), features=SOURCE_COLUMNS) -> DataFrame:
    """The key columns, then the source columns by name; lineage is dropped."""
    return df.select(*keys, *features)


def prediction_delta(df: DataFrame, prediction: str = "prediction", label: str = LABEL, out: str = "predict_delta") -> DataFrame:
    """Adds the signed residual, prediction minus label."""
    return df.withColumn(out, F.col(prediction) - F.col(label).cast("double"))


def now_utc() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)

"""Joining a large table to a small one without a shuffle of the large side.

A side is broadcast only after its row count is checked against a bound;
beyond the bound the join stays a shuffle join, which adaptive execution can
still turn into a broadcast or split for skew at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Small sides (listings, ledgers, model tables, per-file aggregates) up to this
# many rows are broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The count is one cheap job over the small side; call this only on
    dimension-like inputs, never on the large table of a join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def materialized_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Like :func:`broadcast_if_small` for a side derived from a large input (an aggregate
    of bronze, say): it is computed once into the checkpoint folder, so the size check
    and the join read that copy instead of recomputing it."""
    from loadwarden.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    return broadcast_if_small(df.checkpoint(eager=True), max_rows)

"""Running totals and row numbers without pulling a group into one task.

A window partitioned by a group sorts the whole group in one task; when one
load holds a third of all rows that task holds a third of the data.  Here
the rows are range-partitioned on (group, order) and sorted within each
partition, so a large group spans many partitions.  Each partition numbers
its rows locally, a small table of per-partition totals gives every
partition its offset within the group, and the offsets are joined back.
The range-partitioned rows are checkpointed first (only the columns kept)
so that every use sees the same partition boundaries.

Row numbers need no second shuffle: rows of a group are consecutive inside
a sorted partition, so a row's local number is its position id minus the
first position id of its group in that partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwarden.operators.joins import broadcast_if_small
from loadwarden.session import checkpoint_root


def _offsets(stats: DataFrame, group_by: tuple) -> DataFrame:
    """Per (partition, group): the total of all earlier partitions of the group."""
    before = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return stats.withColumn("_offset", F.coalesce(F.sum("_part_total").over(before), F.lit(0)))


def _join_offsets(rows: DataFrame, offsets: DataFrame, group_by: tuple, extra: list[str]) -> DataFrame:
    renamed = offsets.select(
        F.col("_part").alias("_o_part"),
        *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(group_by)],
        "_offset",
        *extra,
    )
    renamed = broadcast_if_small(renamed)
    cond = F.col("_part") == F.col("_o_part")
    for i, g in enumerate(group_by):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{i}"))
    return rows.join(renamed, cond).drop("_o_part", *[f"_o_{i}" for i in range(len(group_by))])


def running_total(
    df: DataFrame,
    order_by: list,
    value: str | None = None,
    group_by: tuple = (),
    out: str = "running_total",
    num_partitions: int | None = None,
    keep: tuple | None = None,
) -> DataFrame:
    """Adds ``out``: the inclusive running sum of ``value`` (1 per row when None)
    within ``group_by`` in ``order_by`` order.  Ties are broken arbitrarily but
    each row gets its own position, so with ``value=None`` ``out`` is a gap-free
    row number 1..n per group.  Null group keys form their own group.
    ``keep`` limits the returned columns (the group columns are always kept).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group_by] + [c if not isinstance(c, str) else F.col(c) for c in order_by]
    kept = list(dict.fromkeys(list(group_by) + list(keep if keep is not None else df.columns)))
    amount = F.lit(1).cast("bigint") if value is None else F.col(value)
    ranged = (
        df.withColumn("_amount", amount)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .select(*kept, "_amount", "_part", "_seq")
        .checkpoint(eager=True)
    )
    if value is None:
        stats = ranged.groupBy("_part", *group_by).agg(F.count(F.lit(1)).alias("_part_total"), F.min("_seq").alias("_first"))
        joined = _join_offsets(ranged, _offsets(stats, group_by), group_by, ["_first"])
        total = F.col("_offset") + F.col("_seq") - F.col("_first") + 1
        return joined.withColumn(out, total).drop("_amount", "_part", "_seq", "_first", "_offset")
    # Arbitrary amounts need an ordered sum inside each (partition, group); this
    # re-partitions the rows, so it is meant for small inputs such as one row per load.
    local_window = Window.partitionBy("_part", *group_by).orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum("_amount").over(local_window))
    stats = ranged.groupBy("_part", *group_by).agg(F.sum("_amount").alias("_part_total"))
    joined = _join_offsets(local, _offsets(stats, group_by), group_by, [])
    return joined.withColumn(out, F.col("_offset") + F.col("_local")).drop("_amount", "_part", "_seq", "_local", "_offset")

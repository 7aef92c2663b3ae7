"""Reports over bronze rows: repeated loads and rows, current rows, profiles and drift.

Wherever the result is per source file, bronze is first aggregated by its
stored ``load_source`` (partial aggregation makes a hot file cheap) and only
the aggregated keys are canonicalised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwarden.functions import canonical_source, exact_long_sum, names_no_file, parent_folder, utc_month
from loadwarden.operators.joins import broadcast_if_small, materialized_small
from loadwarden.operators.sequence import running_total
from loadwarden.schema import LABEL, ROW_ID, SOURCE_COLUMNS


def _per_source_load(bronze: DataFrame) -> DataFrame:
    """Per canonical source (``''`` excluded) and non-null load time: rows and exact quality sum."""
    raw = (
        bronze.where(F.col("load_dt").isNotNull() & ~names_no_file("load_source"))
        .groupBy("load_source", "load_dt")
        .agg(F.count(F.lit(1)).alias("rows"), exact_long_sum(LABEL).alias("qsum"))
    )
    return (
        raw.withColumn("source_path", canonical_source("load_source"))
        .groupBy("source_path", "load_dt")
        .agg(F.sum("rows").cast("bigint").alias("row_count"), F.sum("qsum").cast("bigint").alias("quality_sum"))
    )


def duplicate_file_loads(bronze: DataFrame) -> DataFrame:
    """Sources loaded at two or more distinct times, one row per (source, load)."""
    loads = _per_source_load(bronze)
    by_source = Window.partitionBy("source_path")
    ranked = loads.withColumn("loads", F.count(F.lit(1)).over(by_source)).withColumn(
        "load_rank", F.row_number().over(by_source.orderBy("load_dt"))
    )
    return ranked.where(F.col("loads") >= 2).select("source_path", "load_dt", "row_count", "load_rank", "loads")


def reload_history(bronze: DataFrame) -> DataFrame:
    """For sources loaded more than once, each load against the previous load of that source."""
    loads = _per_source_load(bronze)
    by_source = Window.partitionBy("source_path")
    ordered = by_source.orderBy("load_dt")
    with_prev = (
        loads.withColumn("loads", F.count(F.lit(1)).over(by_source))
        .withColumn("prev_load_dt", F.lag("load_dt").over(ordered))
        .withColumn("prev_rows", F.lag("row_count").over(ordered))
        .withColumn("prev_sum", F.lag("quality_sum").over(ordered))
    )
    return with_prev.where(F.col("loads") >= 2).select(
        "source_path",
        "load_dt",
        "row_count",
        "quality_sum",
        "prev_load_dt",
        (F.col("row_count") - F.col("prev_rows")).alias("row_delta"),
        (F.col("quality_sum") - F.col("prev_sum")).alias("quality_delta"),
    )


def repeated_measurement_rows(bronze: DataFrame) -> DataFrame:
    """Combinations of the 12 source columns that occur in two or more rows.

    Grouping treats null as equal to null and NaN as equal to NaN.  Rows are
    counted per combination, load and stored source first, so a combination that
    fills much of the table is reduced to a few counts before it meets in one task.
    There the counts are sorted, and a load or source counts where it first appears,
    so no count travels more than once.
    """
    keys = ["_row", *SOURCE_COLUMNS]
    per_load = bronze.groupBy(*SOURCE_COLUMNS, "load_dt", "load_source").agg(F.count(F.lit(1)).alias("n"))
    met = per_load.withColumn("_row", row_fingerprint()).repartition("_row")
    alike = Window.partitionBy(*keys)

    def place(column: str) -> F.Column:
        """1 for the smallest value among equal rows, 2 for the next; the last place is the distinct count."""
        return F.when(F.col(column).isNotNull(), F.dense_rank().over(alike.orderBy(F.col(column).asc_nulls_last())))

    repeated = met.withColumns({"occurrences": F.sum("n").over(alike), "_load": place("load_dt")}).where("occurrences >= 2")
    return (
        repeated.withColumn("_source_path", canonical_source("load_source"))
        .withColumn("_source", place("_source_path"))
        .groupBy(*keys)
        .agg(
            F.max("occurrences").cast("bigint").alias("occurrences"),
            F.coalesce(F.max("_load"), F.lit(0)).cast("bigint").alias("loads"),
            F.coalesce(F.max("_source"), F.lit(0)).cast("bigint").alias("sources"),
        )
        .drop("_row")
    )


def current_rows_by_source(bronze: DataFrame) -> DataFrame:
    """For each canonical source, the rows of its latest load (a null load time is older than any).

    The latest load is found per stored spelling and per source on small
    tables; bronze rows are then picked by (stored spelling, load time), so
    no bronze row is canonicalised.
    """
    per_spelling = bronze.groupBy("load_source").agg(F.max("load_dt").alias("_latest")).withColumn(
        "source_path", canonical_source("load_source")
    )
    per_source = per_spelling.groupBy("source_path").agg(F.max("_latest").alias("_latest"))
    wanted = materialized_small(
        per_spelling.select(F.col("load_source").alias("_spelling"), "source_path").join(per_source, "source_path")
    )
    joined = bronze.join(
        wanted, bronze.load_source.eqNullSafe(F.col("_spelling")) & bronze.load_dt.eqNullSafe(F.col("_latest"))
    )
    return joined.select("source_path", "load_dt", ROW_ID, *SOURCE_COLUMNS)


def with_source_path(bronze: DataFrame) -> DataFrame:
    """Adds ``source_path``, the canonical source, resolving each stored spelling once instead of each row."""
    spellings = bronze.select(F.col("load_source").alias("_spelling")).distinct()
    resolved = materialized_small(spellings.withColumn("source_path", canonical_source("_spelling")))
    return bronze.join(resolved, F.col("load_source").eqNullSafe(F.col("_spelling")), "left").drop("_spelling")


def row_number_in_load(bronze: DataFrame) -> DataFrame:
    """Numbers rows 1..n within each load (null load time is one group).

    Order inside a load: id, load_source, then the 12 source columns, nulls
    first.  Planned with :func:`running_total`, so a large load is numbered
    across many tasks.
    """
    order = [F.col(ROW_ID).asc_nulls_first(), F.col("load_source").asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in SOURCE_COLUMNS
    ]
    numbered = running_total(
        bronze.select("load_dt", "load_source", ROW_ID, *SOURCE_COLUMNS),
        order_by=order,
        group_by=("load_dt",),
        out="row_id",
        keep=("load_dt", "load_source", ROW_ID),
    )
    return numbered.select("load_dt", "load_source", ROW_ID, F.col("row_id").cast("int").alias("row_id"))


def assign_unique_ids(bronze: DataFrame) -> DataFrame:
    """Renumbers ids so each load's ids start above every earlier load's ids.

    Loads are taken by ``load_dt``, null first.  ``new_id = id + offset``: the
    first load keeps its ids and each later load starts one above the largest
    new id so far.  With ``c = max(0, max_id + 1)`` per load, a later load's
    offset is the sum of ``c`` over the loads before it, plus
    ``min(0, first max_id + 1)``.  That sum is a running total over one small
    row per load.
    """
    per_load = bronze.groupBy("load_dt").agg(F.max(ROW_ID).alias("max_id"))
    load_order = F.struct(F.col("load_dt").isNotNull(), F.col("load_dt"))
    first_dt = per_load.select(F.min_by("load_dt", load_order)).scalar()
    first_max = per_load.select(F.min_by("max_id", load_order)).scalar()
    ordered = running_total(
        per_load.withColumn("_step", F.greatest(F.lit(0), F.col("max_id") + 1).cast("bigint")),
        order_by=[F.col("load_dt").asc_nulls_first()],
        value="_step",
        out="_through",
    )
    offset = F.when(F.col("load_dt").eqNullSafe(first_dt), F.lit(0).cast("bigint")).otherwise(
        F.col("_through") - F.col("_step") + F.least(F.lit(0), first_max + 1)
    )
    offsets = broadcast_if_small(ordered.select(F.col("load_dt").alias("_load_dt"), offset.alias("_offset")))
    return bronze.join(offsets, bronze.load_dt.eqNullSafe(offsets._load_dt)).select(
        "load_dt",
        "load_source",
        F.col(ROW_ID).alias("old_id"),
        (F.col(ROW_ID) + F.col("_offset")).alias("new_id"),
    )


def feed_folder(source) -> F.Column:
    """The folder of a canonical source; ``''`` for sources without a ``/``."""
    return parent_folder(source)


def quality_distribution_by_feed(bronze: DataFrame) -> DataFrame:
    """Rows per feed folder and quality value (null included), with the share of the folder."""
    counts = (
        bronze.groupBy("load_source", LABEL)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("feed_folder", feed_folder(canonical_source("load_source")))
        .groupBy("feed_folder", LABEL)
        .agg(F.sum("n").cast("bigint").alias("rows"))
    )
    folder_total = F.sum("rows").over(Window.partitionBy("feed_folder"))
    return counts.select("feed_folder", LABEL, "rows", (F.col("rows") / folder_total).alias("share"))


def _valid(c: str) -> F.Column:
    v = F.col(c).cast("double")
    return F.when(~F.isnan(v), v)


def _unpivot(df: DataFrame, ids: list, columns: list, stats: list) -> DataFrame:
    """One row per id and column from wide ``<stat>_<column>`` aggregates."""
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), *[F.col(f"{s}_{c}").alias(s) for s in stats]) for c in columns]
    )
    return df.select(*ids, F.inline(entries))


def column_profile_per_load(bronze: DataFrame) -> DataFrame:
    """Per load and source column: rows, nulls, NaNs, and min, max, mean of the other values."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in SOURCE_COLUMNS:
        v = _valid(c)
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"nulls_{c}"),
            (F.count_if(F.isnan(F.col(c))) if c != LABEL else F.lit(0).cast("bigint")).alias(f"nans_{c}"),
            F.min(v).alias(f"min_{c}"),
            F.max(v).alias(f"max_{c}"),
            F.avg(v).alias(f"mean_{c}"),
        ]
    wide = bronze.groupBy("load_dt").agg(*aggs)
    long = _unpivot(wide, ["load_dt", "rows"], list(SOURCE_COLUMNS), ["nulls", "nans", "min", "max", "mean"])
    return long.select(
        "load_dt",
        "column_name",
        "rows",
        "nulls",
        F.col("nans").cast("bigint").alias("nans"),
        F.col("min").cast("double").alias("min"),
        F.col("max").cast("double").alias("max"),
        "mean",
    )


def monthly_measure_means(bronze: DataFrame) -> DataFrame:
    """Per UTC load month, feed folder and source column: count and mean of values neither null nor NaN."""
    from loadwarden.functions.sums import MEASURE_SUM_TYPE

    aggs = []
    for c in SOURCE_COLUMNS:
        v = _valid(c)
        aggs += [F.count(v).alias(f"values_{c}"), F.sum(v.cast(MEASURE_SUM_TYPE)).alias(f"sum_{c}")]
    raw = (
        bronze.where(F.col("load_dt").isNotNull())
        .groupBy("load_source", utc_month("load_dt").alias("month"))
        .agg(*aggs)
    )
    folded = (
        raw.withColumn("feed_folder", feed_folder(canonical_source("load_source")))
        .groupBy("month", "feed_folder")
        .agg(*[F.sum(f"{s}_{c}").alias(f"{s}_{c}") for c in SOURCE_COLUMNS for s in ("values", "sum")])
    )
    for c in SOURCE_COLUMNS:
        folded = folded.withColumn(
            f"mean_{c}", F.when(F.col(f"values_{c}") > 0, F.try_divide(F.col(f"sum_{c}"), F.col(f"values_{c}")).cast("double"))
        )
    long = _unpivot(folded, ["month", "feed_folder"], list(SOURCE_COLUMNS), ["values", "mean"])
    return long.select("month", "feed_folder", "column_name", F.col("values").cast("bigint").alias("values"), "mean")


def measure_quantiles(bronze: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per source column: exact count and approximate quartiles of values neither null nor NaN."""
    aggs = []
    for c in SOURCE_COLUMNS:
        v = _valid(c)
        aggs += [F.count(v).alias(f"n_{c}"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q_{c}")]
    wide = bronze.agg(*aggs)
    long = _unpivot(wide, [], list(SOURCE_COLUMNS), ["n", "q"])
    return long.select(
        "column_name",
        F.col("n").cast("bigint").alias("n"),
        F.col("q")[0].alias("q25"),
        F.col("q")[1].alias("q50"),
        F.col("q")[2].alias("q75"),
    )


def row_fingerprint() -> F.Column:
    """64-bit hash of the 12 source columns with null and NaN each equal to themselves.

    Every value is paired with its null flag so that nulls in different
    positions hash differently, and ``-0.0`` is folded into ``0.0``.
    """
    parts = []
    for c in SOURCE_COLUMNS:
        v = F.col(c)
        if c != LABEL:
            v = F.when(v == 0, F.lit(0.0)).otherwise(v)
        parts += [v, F.col(c).isNull()]
    return F.xxhash64(*parts)


def approx_distinct_rows_per_source(bronze: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per canonical source: exact rows and an estimate of distinct source-column rows.

    Each stored spelling gets a mergeable HyperLogLog sketch of the row
    fingerprints (partial aggregation keeps a hot file to one sketch per
    task); sketches of spellings naming the same file are unioned, so the
    canonical form is computed per spelling, not per row.
    """
    per_spelling = bronze.groupBy("load_source").agg(
        F.count(F.lit(1)).alias("rows"), F.hll_sketch_agg(row_fingerprint(), lg_config_k).alias("sketch")
    )
    return (
        per_spelling.withColumn("source_path", canonical_source("load_source"))
        .groupBy(F.col("source_path").alias("load_source"))
        .agg(F.sum("rows").cast("bigint").alias("rows"), F.hll_union_agg("sketch", True).alias("sketch"))
        .select("load_source", "rows", F.hll_sketch_estimate("sketch").alias("distinct_est"))
    )


def heavy_sources(bronze: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sources holding at least ``min_share`` of all bronze rows, with their counts and shares.

    Counts per source come from a partially aggregated group-by, which is
    exact and costs one small row per source per task; the total is a scalar
    subquery.
    """
    total = bronze.select(F.count(F.lit(1))).scalar()
    per_source = (
        bronze.groupBy("load_source")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("source_path", canonical_source("load_source"))
        .groupBy("source_path")
        .agg(F.sum("n").cast("bigint").alias("est_rows"))
    )
    return per_source.where(F.col("est_rows") >= F.lit(min_share) * total).select(
        F.col("source_path").alias("load_source"), "est_rows", (F.col("est_rows") / total).alias("est_share")
    )



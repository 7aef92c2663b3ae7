"""Reports over the load ledger and its agreement with bronze.

A load is identified by its start time: ledger ``load_start_dt`` equals the
``load_dt`` stamped on every bronze row the load wrote.  The ledger has one
row per load and is small next to bronze, so bronze is aggregated per load
before it meets the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwarden.functions import exact_double_sum, exact_long_sum, utc_date
from loadwarden.operators.joins import broadcast_if_small
from loadwarden.schema import BRONZE_TARGET, LABEL, LEDGER_COLUMNS
from loadwarden.sources.json_docs import is_json_object


def ledger_rows(ledger: DataFrame, target: str | None = BRONZE_TARGET, distinct: bool = False) -> DataFrame:
    """The eight ledger columns for ``target`` (all targets when None), repeated rows merged if ``distinct``."""
    rows = ledger.select(*LEDGER_COLUMNS)
    if target is not None:
        rows = rows.where(F.col("load_target") == target)
    return rows.distinct() if distinct else rows


def ledger_metrics_columns(ledger: DataFrame) -> DataFrame:
    """Each ledger row with its metrics JSON parsed into typed columns.

    ``metrics_valid`` is false when ``load_metrics`` is not a JSON object;
    then every metric is null.  An absent key gives null and the string
    ``"NaN"`` gives NaN.
    """
    v = F.try_parse_json("load_metrics")
    is_object = is_json_object("load_metrics")

    def metric(key: str, dtype: str):
        return F.when(is_object, F.try_variant_get(v, f"$.{key}", dtype))

    return ledger.select(
        "load_start_dt",
        "load_source",
        "load_count",
        "load_checksum",
        is_object.alias("metrics_valid"),
        metric("count", "bigint").alias("metric_count"),
        metric("sum_quality", "double").alias("sum_quality"),
        metric("sum_alcohol", "double").alias("sum_alcohol"),
        metric("sum_density", "double").alias("sum_density"),
        metric("sum_pH", "double").alias("sum_pH"),
        metric("sum_id", "double").alias("sum_id"),
    )


def daily_load_volume(ledger: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Per UTC day and process: loads, rows loaded, empty loads and the checksum total."""
    rows = ledger_rows(ledger, target, distinct=True)
    return rows.groupBy(utc_date("load_start_dt").alias("load_date"), "load_process").agg(
        F.count(F.lit(1)).alias("loads"),
        exact_long_sum("load_count").alias("loaded_rows"),
        F.count_if(F.col("load_count") == 0).alias("empty_loads"),
        exact_double_sum("load_checksum").alias("checksum_total"),
    )


def bronze_loads(bronze: DataFrame) -> DataFrame:
    """Per non-null ``load_dt``: ``actual_count`` and the exact ``actual_sum`` of quality."""
    return (
        bronze.where(F.col("load_dt").isNotNull())
        .groupBy("load_dt")
        .agg(F.count(F.lit(1)).alias("actual_count"), exact_long_sum(LABEL).alias("actual_sum"))
    )


def recorded_per_load(ledger: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Per ledger load time: the recorded count and checksum (repeated rows once; of distinct
    rows sharing a time, the one with the largest count)."""
    return (
        ledger_rows(ledger, target, distinct=True)
        .groupBy(F.col("load_start_dt").alias("load_dt"))
        .agg(
            F.max_by(
                F.struct(F.col("load_count").alias("recorded_count"), F.col("load_checksum").alias("recorded_checksum")),
                F.struct("load_count", "load_checksum"),
            ).alias("r")
        )
        .select("load_dt", "r.recorded_count", "r.recorded_checksum")
    )


def classify_loads(recorded: DataFrame, actual: DataFrame) -> DataFrame:
    """Joins recorded (``load_dt, recorded_count, recorded_checksum``) and actual
    (``load_dt, actual_count, actual_sum``) per-load values and classifies each load time."""
    both = recorded.withColumn("_recorded", F.lit(True)).join(actual, "load_dt", "full_outer")
    actual_checksum = F.col("actual_sum").cast("double")
    status = (
        F.when(F.col("_recorded").isNull(), "untracked")
        .when((F.col("recorded_count") > 0) & F.col("actual_count").isNull(), "missing")
        .when(F.col("recorded_count") != F.coalesce("actual_count", F.lit(0)), "count_mismatch")
        .when(~F.col("recorded_checksum").eqNullSafe(actual_checksum), "checksum_mismatch")
        .otherwise("ok")
    )
    return both.select(
        "load_dt",
        "recorded_count",
        F.coalesce("actual_count", F.lit(0)).cast("bigint").alias("actual_count"),
        "recorded_checksum",
        actual_checksum.alias("actual_checksum"),
        status.alias("status"),
    )


def verify_load(ledger: DataFrame, bronze: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Classifies every load time found in the ledger or bronze.

    Status, first match wins: ``untracked`` (bronze rows, no ledger row),
    ``missing`` (a positive recorded count, no bronze rows),
    ``count_mismatch``, ``checksum_mismatch`` (null equals null), ``ok``.
    Repeated ledger rows count once; of distinct rows sharing a time the one
    with the largest count is used.
    """
    return classify_loads(recorded_per_load(ledger, target), bronze_loads(bronze))


def loads_without_ledger(bronze: DataFrame, ledger: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Bronze loads with no ledger row: sources (sorted), row count, smallest component."""
    per_source = (
        bronze.where(F.col("load_dt").isNotNull())
        .groupBy("load_dt", "load_source")
        .agg(F.count(F.lit(1)).alias("n"), F.min("load_component").alias("load_component"))
    )
    recorded = broadcast_if_small(ledger_rows(ledger, target).select(F.col("load_start_dt").alias("load_dt")).distinct())
    unrecorded = per_source.join(recorded, "load_dt", "left_anti")
    return unrecorded.groupBy("load_dt").agg(
        F.array_sort(F.collect_list("load_source")).alias("sources"),
        F.sum("n").cast("bigint").alias("row_count"),
        F.min("load_component").alias("load_component"),
    )


def ledger_loads_without_rows(ledger: DataFrame, bronze: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Recorded loads with a positive count whose load time has no bronze rows."""
    recorded = ledger_rows(ledger, target, distinct=True).where(F.col("load_count") > 0)
    times = bronze.where(F.col("load_dt").isNotNull()).select("load_dt").distinct()
    return recorded.join(times, recorded.load_start_dt == times.load_dt, "left_anti").select(
        "load_start_dt", "load_source", "load_count", "load_checksum"
    )


def load_duration_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per process: exact load count and approximate p50, p90, p99 of load duration in seconds.

    ``percentile_approx`` returns values that occur in the data, with a rank
    error of at most ``n / accuracy``.
    """
    seconds = (F.unix_micros("load_end_dt") - F.unix_micros("load_start_dt")).cast("double") / 1e6
    q = F.percentile_approx(seconds, [0.5, 0.9, 0.99], accuracy)
    return (
        ledger.groupBy("load_process")
        .agg(F.count(F.lit(1)).alias("loads"), q.alias("q"))
        .select("load_process", "loads", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )




def load_metrics_drift(ledger: DataFrame, bronze: DataFrame, target: str = BRONZE_TARGET) -> DataFrame:
    """Per recorded load and source column: the sum in the ledger's metrics JSON next to the
    exact sum recomputed from bronze, and whether they agree.

    A load whose rows were altered after loading shows which column changed;
    loads without bronze rows compare against null.  Bronze is aggregated per
    load time once; only the small per-load result meets the ledger.
    """
    from loadwarden.functions import exact_double_sum as _sum
    from loadwarden.schema import SOURCE_COLUMNS

    recorded = ledger_rows(ledger, target, distinct=True).select(
        F.col("load_start_dt").alias("load_dt"), F.try_parse_json("load_metrics").alias("_m")
    )
    actual = bronze.where(F.col("load_dt").isNotNull()).groupBy("load_dt").agg(
        *[(_sum(c) if c != LABEL else exact_long_sum(c).cast("double")).alias(f"a_{c}") for c in SOURCE_COLUMNS]
    )
    joined = recorded.join(actual, "load_dt", "left")
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.try_variant_get("_m", f"$.sum_{c}", "double").alias("recorded_sum"),
                F.col(f"a_{c}").alias("actual_sum"),
            )
            for c in SOURCE_COLUMNS
        ]
    )
    long = joined.select("load_dt", F.inline(entries))
    same = F.col("recorded_sum").eqNullSafe(F.col("actual_sum")) | (
        F.isnan("recorded_sum") & F.isnan("actual_sum")
    )
    return long.select("load_dt", "column_name", "recorded_sum", "actual_sum", F.coalesce(same, F.lit(False)).alias("matches"))

"""How far a file's values lie from the rest of its feed.

The measure is the largest gap between two cumulative distributions (the
Kolmogorov-Smirnov distance).  Between two values of a file its own share stands
still while the others' share only grows, so the gap is largest at one of the
file's own values or just before it.  Rows are reduced to counts per distinct
value first; a file is then compared with its whole feed, less itself, at its
own values only, never with each other file.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwarden.functions import parent_folder
from loadwarden.operators.bronze import current_rows_by_source
from loadwarden.operators.sequence import running_total
from loadwarden.schema import SOURCE_COLUMNS


def file_distribution_shift(bronze: DataFrame) -> DataFrame:
    """Per source (its latest load) and source column: the distance to the rest of its feed folder.

    ``distance`` lies between 0 (alike) and 1 (no overlap) and is null when the
    source or the rest of the feed has no value.  Null and NaN are no values.
    """
    current = current_rows_by_source(bronze)

    def value_counts(column: str) -> DataFrame:
        value = F.nanvl(F.col(column).cast("double"), F.lit(None)).alias("value")
        counted = current.select("source_path", value).groupBy("source_path", "value").agg(F.count("value").alias("n"))
        return counted.select("source_path", F.lit(column).alias("column_name"), "value", "n")

    # Column by column, so that a task never holds the values of all columns at once.
    counts = reduce(DataFrame.unionByName, map(value_counts, SOURCE_COLUMNS))
    counts = counts.withColumn("feed", parent_folder("source_path")).checkpoint(eager=True)
    own_total = counts.groupBy("feed", "source_path", "column_name").agg(F.sum("n").alias("value_count"))
    feed_total = own_total.groupBy("feed", "column_name").agg(F.sum("value_count").alias("feed_count"))
    totals = own_total.join(feed_total, ["feed", "column_name"]).withColumn(
        "other_count", F.col("feed_count") - F.col("value_count")
    )
    present = counts.where("value is not null")
    own = running_total(present, ["value"], "n", ("source_path", "column_name"), out="own_upto")
    in_feed = present.groupBy("feed", "column_name", "value").agg(F.sum("n").alias("feed_n"))
    feed = running_total(in_feed, ["value"], "feed_n", ("feed", "column_name"), out="feed_upto")
    at_values = own.join(feed, ["feed", "column_name", "value"]).join(
        totals.select("source_path", "column_name", "value_count", "other_count"), ["source_path", "column_name"]
    )
    own_before, feed_before = F.col("own_upto") - F.col("n"), F.col("feed_upto") - F.col("feed_n")

    def gap(own_rows, feed_rows):
        return F.abs(own_rows / F.col("value_count") - (feed_rows - own_rows) / F.col("other_count"))

    distances = (
        at_values.where("other_count > 0")
        .groupBy("source_path", "column_name")
        .agg(F.max(F.greatest(gap(F.col("own_upto"), F.col("feed_upto")), gap(own_before, feed_before))).alias("distance"))
    )
    return totals.join(distances, ["source_path", "column_name"], "left").select(
        "source_path", "column_name", "value_count", "other_count", "distance"
    )

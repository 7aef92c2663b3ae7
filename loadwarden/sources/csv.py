"""CSV scans over numbered lines.

``lines`` is ``path, line_no, line``: files read with
:func:`loadwarden.sources.text.read_numbered_lines`, or a stored table of
lines.  Line 1 is the header; fields are comma separated and unquoted.
Headers are joined to data lines as a small per-file table, so every scan
here is one parallel pass over the lines.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.functions import split_fields
from loadwarden.operators.joins import broadcast_if_small
from loadwarden.operators.parsing import data_lines_with_header, place_fields
from loadwarden.schema import SOURCE_COLUMNS
from loadwarden.sources.text import escape_glob, read_numbered_lines

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def csv_strings(lines: DataFrame) -> DataFrame:
    """One row per data line: ``path``, ``line_no`` and the 12 bronze source columns as text.

    Fields are placed by header name (spaces become ``_``), empty fields are
    null and other fields are kept exactly as written; a short line has nulls
    for its missing fields.
    """
    placed = place_fields(data_lines_with_header(lines))
    return placed.select("path", "line_no", *SOURCE_COLUMNS)


def csv_inferred_schema(lines: DataFrame) -> DataFrame:
    """Per file and header column: ``position`` (from 1), ``column_name`` as written, ``inferred_type``.

    Over the column's non-empty data fields: ``int`` when all are integers in
    32-bit range, ``bigint`` when integers exceed it, ``double`` when all are
    numbers or NaN, else ``string``; a column without values is ``string``.
    """
    heads = lines.where(F.col("line_no") == 1).select("path", split_fields("line").alias("header"))
    columns = heads.select("path", F.posexplode("header").alias("pos", "column_name"))
    widths = broadcast_if_small(heads.select("path", F.size("header").alias("width")))
    data = lines.where(F.col("line_no") >= 2).join(widths, "path")
    fields = (
        data.select("path", "width", F.posexplode(split_fields("line")).alias("pos", "v"))
        .where((F.col("pos") < F.col("width")) & (F.col("v") != ""))
    )
    is_int = F.col("v").rlike(r"^[+-]?[0-9]+$")
    as_long = F.col("v").try_cast("decimal(38,0)")
    stats = fields.groupBy("path", "pos").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_int).alias("ints"),
        F.count_if(is_int & (as_long.isNull() | (as_long < _INT_MIN) | (as_long > _INT_MAX))).alias("wide"),
        F.count_if(F.col("v").rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$|^NaN$")).alias("numbers"),
    )
    kind = (
        F.when(F.col("n").isNull() | (F.col("n") == 0), "string")
        .when((F.col("ints") == F.col("n")) & (F.col("wide") == 0), "int")
        .when(F.col("ints") == F.col("n"), "bigint")
        .when(F.col("numbers") == F.col("n"), "double")
        .otherwise("string")
    )
    return columns.join(stats, ["path", "pos"], "left").select(
        "path", (F.col("pos") + 1).cast("int").alias("position"), "column_name", kind.alias("inferred_type")
    )


def scan_csv_pandas_api(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Reads CSV files with a header through pandas-on-Spark and returns the Spark DataFrame.

    Every column is read as text and header names get ``_`` for spaces.  Files
    with the same header line are read together, and the frames are joined by
    column name; a column that a file lacks is null.  The frames are distributed
    like any Spark DataFrame; only file names pass through the driver.
    """
    import pyspark.pandas as ps

    heads = read_numbered_lines(spark, paths).where(F.col("line_no") == 1)
    layouts = heads.groupBy("line").agg(F.sort_array(F.collect_list("file_uri")).alias("files")).orderBy(F.desc(F.size("files")), "line")
    frames = []
    for layout in layouts.collect():
        files = [escape_glob(unquote(uri)) for uri in layout["files"]]
        frame = ps.read_csv(files, dtype=str).to_spark()
        frames.append(frame.toDF(*[c.replace(" ", "_") for c in frame.columns]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)

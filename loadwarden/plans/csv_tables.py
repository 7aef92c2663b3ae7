"""Loading CSV files of any layout into catalog tables, one table per folder.

Column names come from each file's header and types from all values of a
column, so files of one folder may order their columns differently or add some.
The files are scanned twice, once for the types and once for the write; only
headers, verdicts and column types, never lines, pass through the driver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.functions import exact_double_sum, exact_long_sum, normalize_name
from loadwarden.functions.fields import INTEGER_PATTERN
from loadwarden.operators.checksum import checksum_aggregates, metrics_json
from loadwarden.operators.joins import materialized_small
from loadwarden.operators.lineage import add_lineage, add_row_id
from loadwarden.operators.sequence import running_total
from loadwarden.plans.catalog import _q, append_bronze, create_ledger
from loadwarden.plans.load import new_batch_id, now_utc
from loadwarden.schema import LEDGER_COLUMNS, LINEAGE_COLUMNS, LOAD_BATCH, ROW_ID
from loadwarden.sources.text import read_numbered_lines

ADDED_COLUMNS = (*LINEAGE_COLUMNS, ROW_ID, LOAD_BATCH)
# A field with its leading comma; a quoted field may hold commas and doubled quotes.
_FIELD = r',("(?:[^"]++|"")*+"(?=,|$)|[^,]*+)'
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"


def split_quoted(line) -> Column:
    """The fields of a CSV line, quotes removed; an empty field is null."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    quoted = lambda f: (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
    plain = lambda f: F.when(quoted(f), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f)
    return F.transform(fields, lambda f: F.nullif(plain(f), F.lit("")))


def judge_files(lines: DataFrame) -> DataFrame:
    """Per file: its table (the folder's name), its column ``names`` and the ``reason`` it is refused, if any.

    ``repeated_names`` ignores case, ``reserved_names`` are those that a load
    adds itself, ``surplus_fields`` is a line with more fields than the header.
    """
    names = F.transform(split_quoted(F.col("line")), lambda n: normalize_name(F.coalesce(n, F.lit(""))))
    heads = materialized_small(
        lines.where("line_no = 1").select(
            "path", F.lower(F.regexp_extract("path", r"([^/]*)/[^/]*$", 1)).alias("table_name"), names.alias("names")
        )
    )
    widest = lines.where("line_no > 1").groupBy("path").agg(F.max(F.size(split_quoted(F.col("line")))).alias("_widest"))
    lowered = F.transform("names", F.lower)
    reason = (
        F.when(F.size(F.array_distinct(lowered)) < F.size("names"), "repeated_names")
        .when(F.arrays_overlap(lowered, F.array(*[F.lit(c) for c in ADDED_COLUMNS])), "reserved_names")
        .when(F.col("_widest") > F.size("names"), "surplus_fields")
    )
    return heads.join(widest, "path", "left").select("path", "table_name", lowered.alias("names"), reason.alias("reason"))


def infer_types(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per table and column of the given files: the first of int, bigint, double and string that fits all values."""
    columns = files.select("table_name", F.explode("names").alias("column_name")).distinct()
    values = lines.join(files, "path").select(
        "table_name", F.inline(F.arrays_zip(F.col("names").alias("column_name"), split_quoted(F.col("line")).alias("value")))
    )
    whole = F.col("value").rlike(INTEGER_PATTERN)
    fits = (
        values.where("value is not null")
        .groupBy("table_name", "column_name")
        .agg(
            F.bool_and(whole & F.col("value").try_cast("int").isNotNull()).alias("int"),
            F.bool_and(whole & F.col("value").try_cast("bigint").isNotNull()).alias("bigint"),
            F.bool_and(F.col("value").rlike(_NUMBER)).alias("double"),
        )
    )
    kind = F.when(F.col("int"), "int").when(F.col("bigint"), "bigint").when(F.col("double"), "double").otherwise("string")
    return columns.join(fits, ["table_name", "column_name"], "left").select("table_name", "column_name", kind.alias("column_type"))


def load_csv_tables(
    spark: SparkSession, database: str, paths: list[str], process: str, ledger: str = "load_ledger", started: _dt.datetime | None = None
) -> DataFrame:
    """Loads CSV files into the table of their folder and returns the refused ones (``path``, ``reason``).

    Every accepted file is a load of its own with its own ``load_dt`` and ledger
    row.  Blank lines are skipped; empty and absent fields are null.  Tables are
    partitioned by run, so deleting a load rewrites one run at most.
    """
    started, batch = started or now_utc(), new_batch_id()
    lines = read_numbered_lines(spark, paths)
    data = lines.where((F.col("line_no") > 1) & (F.trim("line") != ""))
    judged = judge_files(lines.where((F.col("line_no") == 1) | (F.trim("line") != ""))).checkpoint(eager=True)
    numbered = running_total(judged.where("reason is null"), ["path"], out="_nth")
    load_dt = F.timestamp_micros(F.unix_micros(F.lit(started)) + F.col("_nth") - 1)
    accepted = materialized_small(numbered.select("path", "table_name", "names", load_dt.alias("load_dt")))
    layouts: dict[str, dict[str, str]] = {}
    for r in infer_types(data.select("path", "line"), accepted).orderBy("table_name", "column_name").collect():
        layouts.setdefault(r["table_name"], {})[r["column_name"]] = r["column_type"]
    create_ledger(spark, database, ledger)
    for table, types in layouts.items():
        target = f"{_q(database)}.{_q(table)}"
        files = accepted.where(F.col("table_name") == table)
        rows = data.join(F.broadcast(files), "path").withColumn("_fields", split_quoted(F.col("line")))
        typed = [
            F.try_element_at("_fields", F.nullif(F.array_position("names", c).cast("int"), F.lit(0))).cast(kind).alias(c)
            for c, kind in types.items()
        ]
        stamped = add_lineage(rows.select(*typed, "load_dt", F.col("file_uri").alias("_uri")), F.col("load_dt"), process, F.col("_uri"))
        append_bronze(add_row_id(stamped.drop("_uri")).withColumn(LOAD_BATCH, F.lit(batch)), target, [LOAD_BATCH])
        _record_loads(spark, target, table, f"{_q(database)}.{_q(ledger)}", files, batch, process, types)
    return judged.where("reason is not null").select("path", "reason")


def _record_loads(spark, target: str, table: str, ledger: str, files: DataFrame, batch: str, process: str, types: dict) -> None:
    """One ledger row per file, measured on the stored rows; a file without rows has count 0."""
    numbers = [c for c, kind in types.items() if kind != "string"]
    written = spark.table(target).where(F.col(LOAD_BATCH) == batch)
    sums = written.groupBy("load_dt").agg(*checksum_aggregates(numbers, None))
    metrics = metrics_json(sums.drop("load_dt"))
    per_load = sums.select("load_dt", F.col("count").alias("load_count"), metrics.alias("load_metrics"))
    files.join(per_load, "load_dt", "left").select(
        F.col("load_dt").alias("load_start_dt"),
        F.lit(now_utc()).alias("load_end_dt"),
        F.lit(process).alias("load_process"),
        F.col("path").alias("load_source"),
        F.lit(table).alias("load_target"),
        F.coalesce("load_count", F.lit(0)).cast("bigint").alias("load_count"),
        F.lit(None).cast("double").alias("load_checksum"),
        F.coalesce("load_metrics", F.lit('{"count":0}')).alias("load_metrics"),
    ).select(*LEDGER_COLUMNS).write.insertInto(ledger)


def profile_tables(spark: SparkSession, database: str, ledger: str = "load_ledger") -> DataFrame:
    """Per loaded table and source column: type, rows, non-null values, distinct values and exact sum."""
    parts = []
    for table in sorted(t.name for t in spark.catalog.listTables(database) if t.name != ledger and not t.isTemporary):
        rows = spark.table(f"{_q(database)}.{_q(table)}")
        kinds = {c: kind for c, kind in rows.dtypes if c not in ADDED_COLUMNS}
        values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(_q(c)).cast("string").alias("value")) for c in kinds])
        distinct = (
            rows.select(F.inline(values)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("column_name")
            .agg(F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("filled"), F.count("value").alias("distinct_values"))
        )
        total = {"double": exact_double_sum, "int": exact_long_sum, "bigint": lambda c: F.sum(c.cast("decimal(38,0)"))}
        sums = rows.agg(*[total[k](F.col(_q(c))).cast("double").alias(c) if k in total else F.lit(None).cast("double").alias(c) for c, k in kinds.items()])
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("column_type"), F.col(_q(c)).alias("column_sum")) for c, k in kinds.items()])
        joined = sums.select(F.inline(entries)).join(distinct, "column_name", "left").na.fill(0, ["row_count", "filled", "distinct_values"])
        parts.append(
            joined.select(F.lit(table).alias("table_name"), "column_name", "column_type", "row_count", "filled", "distinct_values", "column_sum")
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, column_type string, row_count bigint, filled bigint, distinct_values bigint, column_sum double")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

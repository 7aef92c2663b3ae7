"""Database and table lifecycle of the audit store.

Everything goes through Spark SQL DDL on the session catalog, so dropping a
managed table or database is what removes its storage; this library never
deletes paths itself.  Landing folders are never tables and are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.schema import LEDGER_SCHEMA


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, location: str | None = None) -> DataFrame:
    """Creates the database if absent (at ``location`` when given) and describes it."""
    where = f" LOCATION {sql_text(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_q(name)}{where}")
    return spark.sql(f"DESCRIBE DATABASE {_q(name)}")


def ledger_ddl() -> str:
    return ", ".join(f"{_q(f.name)} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA.fields)


def create_ledger(spark: SparkSession, database: str, name: str = "load_ledger", replace: bool = False) -> None:
    """Creates the empty eight-column ledger; with ``replace`` an existing one is dropped first."""
    table = f"{_q(database)}.{_q(name)}"
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({ledger_ddl()}) USING parquet")


def drop_database(spark: SparkSession, name: str) -> None:
    """Drops the database with its tables and their storage; an absent database is fine."""
    spark.sql(f"DROP DATABASE IF EXISTS {_q(name)} CASCADE")


def drop_table(spark: SparkSession, database: str, name: str, if_exists: bool = False) -> None:
    """Drops one table; fails when it does not exist unless ``if_exists``."""
    guard = "IF EXISTS " if if_exists else ""
    spark.sql(f"DROP TABLE {guard}{_q(database)}.{_q(name)}")


def reset_database(spark: SparkSession, name: str, location: str, ledger: str = "load_ledger") -> None:
    """Drops every table of the database with its storage, recreates the database at the
    same location with an empty ledger, and makes it the current database."""
    drop_database(spark, name)
    create_database(spark, name, location)
    create_ledger(spark, name, ledger)
    spark.catalog.setCurrentDatabase(name)


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of the database: ``table_name`` (lower case) and ``row_count``."""
    names = sorted(t.name.lower() for t in spark.catalog.listTables(database) if not t.isTemporary)
    if not names:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    parts = [
        spark.table(f"{_q(database)}.{_q(n)}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def save_as_table(df: DataFrame, database: str, name: str, partition_by: list[str] | None = None) -> None:
    """Stores ``df`` as a new managed Parquet table of the database."""
    writer = df.write.format("parquet").mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(f"{_q(database)}.{_q(name)}")


def register_external_table(spark: SparkSession, name: str, path: str, replace: bool = True) -> DataFrame:
    """Exposes Parquet files at ``path`` as table ``name``, schema and partitions taken from the files."""
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION {sql_text(path)}")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Names a DataFrame for SQL in this session, replacing an earlier view of that name."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


_WIDER = {
    "tinyint": 1,
    "smallint": 2,
    "int": 3,
    "bigint": 4,
    "float": 5,
    "double": 6,
}


def narrowing_columns(table_schema, df_schema) -> list[str]:
    """Columns whose incoming type would be stored in a narrower table type (9.9 into an int)."""
    stored = {f.name.lower(): f.dataType.simpleString() for f in table_schema.fields}
    bad = []
    for f in df_schema.fields:
        target = stored.get(f.name.lower())
        source = f.dataType.simpleString()
        if target is None or target == source:
            continue
        if source in _WIDER and target in _WIDER and _WIDER[source] > _WIDER[target]:
            bad.append(f.name)
        elif (source in _WIDER) != (target in _WIDER):
            bad.append(f.name)
    return bad


def append_bronze(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Appends rows to a table, creating it on first use.

    Columns are matched by name; an incoming column that is missing from the
    table, or whose type would narrow on the way in, is an error rather
    than a silent truncation.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        writer = df.write.format("parquet").mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(table)
        return
    existing = spark.table(table)
    missing = [c for c in df.columns if c.lower() not in {x.lower() for x in existing.columns}]
    narrow = narrowing_columns(existing.schema, df.schema)
    if missing or narrow:
        raise ValueError(f"cannot append to {table}: unknown columns {missing}, narrowing columns {narrow}")
    df.select(*existing.columns).write.insertInto(table)

"""Streaming reports on made-up ledger, listing and bronze rows: late rows update earlier keys, and a restart counts nothing twice."""

import datetime as dt

from pyspark.sql import functions as F

from loadwarden.schema import BRONZE_SCHEMA, LEDGER_SCHEMA, LISTING_SCHEMA
from loadwarden.streaming import reports

D1 = dt.datetime(2026, 5, 1, 23, 30, tzinfo=dt.timezone.utc)
D2 = dt.datetime(2026, 5, 2, 1, 0, tzinfo=dt.timezone.utc)


def ledger_row(start, count, checksum):
    return (start, start + dt.timedelta(seconds=5), "/jobs/t", "/l/a.csv", "quality_bronze", count, checksum, "{}")


def deliver(spark, rows, schema, folder, part):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_daily_totals_late_rows_and_restart(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    deliver(spark, [ledger_row(D1, 10, 5.0), ledger_row(D2, 4, None)], LEDGER_SCHEMA, src, 1)
    reports.stream_daily_load_totals(spark, src, LEDGER_SCHEMA, ck, out)
    # a row for the first day arrives after that day was reported; then the stream restarts
    deliver(spark, [ledger_row(D1 + dt.timedelta(minutes=5), 1, 2.5)], LEDGER_SCHEMA, src, 2)
    reports.stream_daily_load_totals(spark, src, LEDGER_SCHEMA, ck, out)
    reports.stream_daily_load_totals(spark, src, LEDGER_SCHEMA, ck, out)
    got = {(r["load_date"], r["load_target"]): (r["loads"], r["loaded_rows"], r["checksum_total"]) for r in spark.read.parquet(out).collect()}
    assert got == {(dt.date(2026, 5, 1), "quality_bronze"): (2, 11, 7.5), (dt.date(2026, 5, 2), "quality_bronze"): (1, 4, None)}


def test_source_audit_is_exactly_once(spark, tmp_path):
    src, ck, out = str(tmp_path / "src"), str(tmp_path / "ck"), str(tmp_path / "out")
    listing = spark.createDataFrame([("file:/l/a b.csv", "a b.csv", 5, D1)], LISTING_SCHEMA)

    def rows(source, n, start):
        return [tuple([1.0] * 11) + (5, D1, source, "notebook:/jobs/t", start + i) for i in range(n)]

    deliver(spark, rows("file:///l/a%20b.csv", 3, 0) + rows("", 1, 10), BRONZE_SCHEMA, src, 1)
    reports.stream_source_audit(spark, src, BRONZE_SCHEMA, listing, ck, out)
    deliver(spark, rows("file:///l/other.csv", 2, 20), BRONZE_SCHEMA, src, 2)
    reports.stream_source_audit(spark, src, BRONZE_SCHEMA, listing, ck, out)
    reports.stream_source_audit(spark, src, BRONZE_SCHEMA, listing, ck, out)
    got = sorted((r["load_source"], r["id"]) for r in spark.read.parquet(out).collect())
    assert got == [("", 10), ("file:///l/other.csv", 20), ("file:///l/other.csv", 21)]


def test_file_summary_and_arrivals_from_streams(spark, tmp_path):
    listing_rows = [
        ("file:/l/a.csv", "a.csv", 10, D1),
        ("file:/l/b.CSV", "b.CSV", 0, D1),
        ("file:/l/README.md", "README.md", 3, D1),
        ("file:/m/c.csv", "c.csv", 7, D2),
    ]
    src, ck, out = str(tmp_path / "ls"), str(tmp_path / "lck"), str(tmp_path / "lout")
    deliver(spark, listing_rows[:2], LISTING_SCHEMA, src, 1)
    reports.stream_file_arrivals(spark, src, LISTING_SCHEMA, ck, out)
    deliver(spark, listing_rows[2:], LISTING_SCHEMA, src, 2)
    reports.stream_file_arrivals(spark, src, LISTING_SCHEMA, ck, out)
    got = {(r["folder"], r["arrival_date"]): (r["files"], r["bytes"], r["empty_files"]) for r in spark.read.parquet(out).collect()}
    assert got == {("/l", dt.date(2026, 5, 1)): (2, 10, 1), ("/m", dt.date(2026, 5, 2)): (1, 7, 0)}

    bsrc, bck, bout = str(tmp_path / "b"), str(tmp_path / "bck"), str(tmp_path / "bout")
    deliver(spark, [tuple([1.0] * 11) + (q, D1, "file:///l/a.csv", "notebook:/jobs/t", i) for i, q in enumerate([5, None, 6])], BRONZE_SCHEMA, bsrc, 1)
    reports.stream_source_totals(spark, bsrc, BRONZE_SCHEMA, bck, bout)
    reports.stream_source_totals(spark, bsrc, BRONZE_SCHEMA, bck, bout)
    listing = spark.createDataFrame(listing_rows, LISTING_SCHEMA)
    summary = reports.file_load_summary_from_totals(listing, spark.read.parquet(bout))
    got = {r["source_file"]: tuple(r)[1:] for r in summary.collect()}
    assert got == {"file:/l/a.csv": (2, 11, 3), "file:/l/b.CSV": (0, None, 0), "file:/m/c.csv": (0, None, 0)}
    assert summary.where(F.col("source_file").endswith(".md")).count() == 0

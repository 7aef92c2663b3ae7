"""Audit operators on small made-up listings and bronze rows, including odd rows."""

import datetime as dt

import pytest

from loadwarden.operators import audit, landing
from loadwarden.schema import BRONZE_SCHEMA, LISTING_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _bronze(spark, rows):
    full = []
    for source, quality, load_dt in rows:
        full.append(tuple([1.0] * 11) + (quality, load_dt, source, "notebook:/jobs/test", 0))
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def _listing(spark, paths):
    return spark.createDataFrame([(p, p.rsplit("/", 1)[-1] or p.rstrip("/").rsplit("/", 1)[-1] + "/", 10, T0) for p in paths], LISTING_SCHEMA)


@pytest.fixture
def tables(spark):
    files = _listing(
        spark,
        [
            "file:/l/a b.csv",
            "file:/l/c+d%.CSV",
            "file:/l/never.csv",
            "file:/l/nulls.csv",
            "file:/l/zero.csv",
            "file:/l/README.md",
        ],
    )
    bronze = _bronze(
        spark,
        [
            ("file:///l/a%20b.csv", 5, T0),
            ("file:///l/a%20b.csv", 6, T0 + dt.timedelta(days=1)),
            ("file:///l/c%2Bd%25.CSV", 3, T0),
            ("file:///l/nulls.csv", None, T0),
            ("file:///l/zero.csv", 0, T0),
            ("", 4, None),
            ("file:///elsewhere/x.csv", 1, T0),
        ],
    )
    return files, bronze


def test_file_load_summary(tables):
    files, bronze = tables
    got = {r["source_file"]: tuple(r)[1:] for r in audit.file_load_summary(files, bronze).collect()}
    assert got == {
        "file:/l/a b.csv": (2, 11, 2),
        "file:/l/c+d%.CSV": (1, 3, 1),
        "file:/l/never.csv": (0, None, 0),
        "file:/l/nulls.csv": (0, None, 1),
        "file:/l/zero.csv": (1, 0, 1),
    }


def test_files_without_quality_and_gate(tables):
    files, bronze = tables
    report = audit.files_without_quality(files, bronze)
    assert sorted(r["path"] for r in report.collect()) == ["file:/l/never.csv", "file:/l/nulls.csv"]
    with pytest.raises(audit.FilesNotLoadedError) as err:
        audit.assert_all_files_loaded(report, examples=1)
    assert "2 listed file(s)" in str(err.value) and "file:/l/never.csv" in str(err.value)
    assert "nulls.csv" not in str(err.value)


def test_files_to_rows_keeps_unloaded_files(tables):
    files, bronze = tables
    rows = audit.files_to_rows(files, bronze).collect()
    assert len(rows) == 6
    assert [r["id"] for r in rows if r["source_file"] == "file:/l/never.csv"] == [None]


def test_unexpected_sources_include_empty_source(tables):
    files, bronze = tables
    rows = audit.rows_from_unexpected_sources(bronze, audit.listed_csv_files(files)).collect()
    assert sorted(r["load_source"] for r in rows) == ["", "file:///elsewhere/x.csv"]


def test_null_ledger_source_hides_nothing(spark, tables):
    files, bronze = tables
    from loadwarden.schema import LEDGER_SCHEMA

    ledger = spark.createDataFrame(
        [
            (T0, T0, "/jobs/test", None, "quality_bronze", 1, 1.0, "{}"),
            (T0, T0, "/jobs/test", "/l/a b.csv", "quality_bronze", 1, 1.0, "{}"),
            (T0, T0, "/jobs/test", "/l", "quality_bronze", 2, 3.0, "{}"),
        ],
        LEDGER_SCHEMA,
    )
    untracked = sorted(r["path"] for r in audit.files_not_tracked(files, ledger, bronze).collect())
    # /l is a folder load at T0: files with bronze rows at T0 under /l are tracked through it
    assert untracked == ["file:/l/never.csv"]


def test_non_data_files_kinds(spark):
    files = spark.createDataFrame(
        [
            ("file:/l/archive/", "archive/", 0, T0),
            ("file:/l/.upload-1.csv.TMP", ".upload-1.csv.TMP", 5, T0),
            ("file:/l/_SUCCESS", "_SUCCESS", 0, T0),
            ("file:/l/README.md", "README.md", 9, T0),
            ("file:/l/x.csv", "x.csv", 9, T0),
        ],
        LISTING_SCHEMA,
    )
    kinds = {r["name"]: r["kind"] for r in landing.non_data_files(files).collect()}
    assert kinds == {"archive/": "directory", ".upload-1.csv.TMP": "partial_upload", "_SUCCESS": "marker", "README.md": "other"}


def test_duplicate_contents_match_brute_force(spark):
    files = spark.createDataFrame(
        [(f"file:/l/{n}", n, 0, T0) for n in ["a.csv", "b.csv", "c.csv", "e1.csv", "e2.csv", "f.csv"]], LISTING_SCHEMA
    )
    # made-up contents: b repeats a, c has the same lines in another order, e1/e2 are empty,
    # f differs from a only by a trailing blank line
    lines = spark.createDataFrame(
        [("file:/l/a.csv", 1, "h"), ("file:/l/a.csv", 2, "x"), ("file:/l/b.csv", 1, "h"), ("file:/l/b.csv", 2, "x"),
         ("file:/l/c.csv", 1, "x"), ("file:/l/c.csv", 2, "h"), ("file:/l/f.csv", 1, "h"), ("file:/l/f.csv", 2, "x"),
         ("file:/l/f.csv", 3, "")],
        "path string, line_no int, line string",
    )
    got = {r["path"]: (r["group_first"], r["group_files"]) for r in landing.duplicate_file_contents(files, lines).collect()}
    assert got == {
        "file:/l/a.csv": ("file:/l/a.csv", 2),
        "file:/l/b.csv": ("file:/l/a.csv", 2),
        "file:/l/e1.csv": ("file:/l/e1.csv", 2),
        "file:/l/e2.csv": ("file:/l/e1.csv", 2),
    }


def test_duplicate_verification_catches_a_forged_fingerprint(spark):
    files = spark.createDataFrame([(f"file:/l/{n}", n, 0, T0) for n in ["a.csv", "b.csv"]], LISTING_SCHEMA)
    # made-up lines: the two files differ in one line
    lines = spark.createDataFrame(
        [("file:/l/a.csv", 1, "h"), ("file:/l/a.csv", 2, "x"), ("file:/l/b.csv", 1, "h"), ("file:/l/b.csv", 2, "y")],
        "path string, line_no int, line string",
    )
    forged = spark.createDataFrame(
        [("file:/l/a.csv", 0, "file:/l/a.csv", 2), ("file:/l/b.csv", 0, "file:/l/a.csv", 2)],
        "path string, size bigint, group_first string, group_files bigint",
    )
    with pytest.raises(landing.FingerprintCollision):
        landing.verify_duplicate_groups(forged, lines)
    assert landing.duplicate_file_contents(files, lines).count() == 0

"""Loaded rows against their files, and loads against the ledger, on small made-up tables."""

import datetime as dt

import pytest

from loadwarden.operators import ledger, runs, shift
from loadwarden.schema import BRONZE_SCHEMA, BRONZE_TARGET, LEDGER_SCHEMA, LISTING_SCHEMA, SOURCE_COLUMNS

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(days=1)
NAN = float("nan")


def bronze_row(file, alcohol, quality, load_dt=T0, row=0):
    return tuple([1.0] * 10) + (alcohol, quality, load_dt, f"file:///l/{file}" if file else "", "notebook:/jobs/t", row)


@pytest.fixture(scope="module")
def feed(spark):
    header = ",".join(SOURCE_COLUMNS)
    ones = "1," * 10
    contents = {
        "ok.csv": [header, ones + "9.5,5", ones + "9.5,5", ones + "NaN,"],
        "lost.csv": [header, ones + "9.5,5", ones + "9.5,5"],
        "changed.csv": [header, ones + "9.5,5", ones + ",6"],
        "twice.csv": [header, ones + "9.5,5"],
        "refused.csv": [header, ones + "9.5,6.0"],
        "headless.csv": [],
        "unloaded.csv": [header, ones + "9.5,5"],
    }
    files = spark.createDataFrame([(f"file:/l/{n}", n, 9, T0) for n in contents], LISTING_SCHEMA)
    lines = spark.createDataFrame(
        [(f"file:/l/{n}", i, text) for n, all_lines in contents.items() for i, text in enumerate(all_lines, 1)],
        "path string, line_no int, line string",
    )
    bronze = spark.createDataFrame(
        [
            bronze_row("ok.csv", 1.0, 1, T0, 0),  # an older load does not count
            bronze_row("ok.csv", NAN, None, T1, 2),
            bronze_row("ok.csv", 9.5, 5, T1, 1),
            bronze_row("ok.csv", 9.5, 5, T1, 0),
            bronze_row("lost.csv", 9.5, 5),
            bronze_row("changed.csv", 9.5, 7, row=(3 << 33)),
            bronze_row("changed.csv", None, 6, row=(3 << 33) + 1),
            bronze_row("twice.csv", 9.5, 5, None),
            bronze_row("twice.csv", 9.5, 5, None),
            bronze_row("twice.csv", 9.5, 1, None, row=-1),
            bronze_row("refused.csv", 9.5, 6),
            bronze_row("headless.csv", 9.5, 6),
            bronze_row("", 9.5, 6),
        ],
        BRONZE_SCHEMA,
    )
    return files, lines, bronze


def test_distribution_shift_matches_brute_force(spark):
    values = {"f/a.csv": [1.0, 2.0, 2.0, None], "f/b.csv": [2.0, 5.0, NAN], "f/c.csv": [0.0, 9.0], "g/alone.csv": [4.0], "f/none.csv": [None]}
    bronze = spark.createDataFrame([bronze_row(f, v, 5) for f, vs in values.items() for v in vs], BRONZE_SCHEMA)
    got = {r["source_path"][3:]: r for r in shift.file_distribution_shift(bronze).where("column_name = 'alcohol'").collect()}
    present = {f: [v for v in vs if v is not None and v == v] for f, vs in values.items()}
    assert set(got) == set(values)
    for f, own in present.items():
        others = [v for g, vs in present.items() if g != f and g[0] == f[0] for v in vs]
        share = lambda vs, x: sum(v <= x for v in vs) / len(vs)
        expected = max(abs(share(own, x) - share(others, x)) for x in own + others) if own and others else None
        assert (got[f]["value_count"], got[f]["other_count"]) == (len(own), len(others))
        assert got[f]["distance"] == (None if expected is None else pytest.approx(expected))


def test_every_status_of_a_load(spark):
    times = [T0 + dt.timedelta(hours=h) for h in range(5)]
    recorded = [(times[0], 1, 5.0), (times[1], 2, 5.0), (times[2], 1, 6.0), (times[3], 1, 5.0), (times[3], 1, 5.0)]
    book = spark.createDataFrame([(t, t, "/jobs/t", "/l/a.csv", "quality_bronze", n, s, "{}") for t, n, s in recorded], LEDGER_SCHEMA)
    bronze = spark.createDataFrame([bronze_row("a.csv", 9.5, 5, times[i]) for i in (0, 1, 2, 4)], BRONZE_SCHEMA)
    rows = ledger.verify_load(book, bronze).orderBy("load_dt").collect()
    assert [r["status"] for r in rows] == ["ok", "count_mismatch", "checksum_mismatch", "missing", "untracked"]


def test_ledger_rows_without_a_count(spark):
    bronze = spark.createDataFrame([bronze_row("a.csv", 9.5, 5), bronze_row("b.csv", 9.5, 6, T1)], BRONZE_SCHEMA)
    entry = lambda source, count: {"load_start_dt": T0, "load_source": source, "load_target": BRONZE_TARGET, "load_count": count, "load_checksum": 5.0}
    uncounted = spark.createDataFrame([entry("x", None)], LEDGER_SCHEMA)
    status = {r["load_dt"]: r["status"] for r in ledger.verify_load(uncounted, bronze).collect()}
    assert sorted(status.values()) == ["ok", "untracked"]
    both = uncounted.unionByName(spark.createDataFrame([entry("y", 10)], LEDGER_SCHEMA))
    no_runs = spark.createDataFrame([], "run_id string, load_start_dt timestamp, load_files array<string>")
    found = {r["load_source"]: r["ledger_count"] for r in runs.ledger_bronze_lineage(bronze, both, no_runs).collect()}
    assert found == {"file:///l/a.csv": 10, "file:///l/b.csv": None}

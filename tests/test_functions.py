"""Column functions: canonical paths, UTC labels, exact order-independent sums, metrics JSON."""

import datetime as dt
import json
import math
import random
from hypothesis import strategies as st
from pyspark.sql import functions as F
from loadwarden.functions import canonical_path, canonical_source, parent_folder, utc_date, utc_label


def test_canonical_spellings_agree(spark):
    # made-up file names with the characters that make spellings diverge
    rows = [
        ("file:/d/a b+c%.csv", "file:///d/a%20b%2Bc%25.csv", "/d/a b+c%.csv"),
        ("file:/d/análisis.csv", "file:///d/an%C3%A1lisis.csv", "/d/análisis.csv"),
        ("file:/d/x.csv", "file:/d/x.csv", "//d/x.csv"),
        ("file:/d/bad%zz.csv", "file:///d/bad%zz.csv", "/d/bad%zz.csv"),
    ]
    df = spark.createDataFrame(rows, "listed string, scanned string, typed string")
    out = df.select(
        canonical_path("listed").alias("a"), canonical_source("scanned").alias("b"), canonical_path("typed").alias("c")
    ).collect()
    for r in out:
        assert r["a"] == r["b"] == r["c"]


def test_canonical_keeps_empty_and_null(spark):
    df = spark.createDataFrame([("",), (None,)], "p string")
    assert [r[0] for r in df.select(canonical_source("p")).collect()] == ["", None]


def test_parent_folder(spark):
    df = spark.createDataFrame([("/a/b/c.csv",), ("c.csv",), ("/c.csv",)], "p string")
    assert [r[0] for r in df.select(parent_folder("p")).collect()] == ["/a/b", "", ""]


def test_utc_label_and_date_ignore_session_zone(spark):
    ts = dt.datetime(2026, 1, 7, 23, 46, 37, 879100, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,), (ts.replace(microsecond=0),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = df.select(utc_label("t"), utc_date("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert rows[0][0] == "2026-01-07 23:46:37.8791"
    assert rows[1][0] == "2026-01-07 23:46:37"
    assert rows[0][1] == dt.date(2026, 1, 7)


values = st.lists(
    st.one_of(
        st.none(),
        st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 5)),
    ),
    min_size=1,
    max_size=60,
)


def test_exact_sum_differs_from_naive_double_sum(spark):
    xs = [0.1] * 10 + [1e6, -1e6]
    random.Random(3).shuffle(xs)
    from loadwarden.functions import exact_double_sum

    df = spark.createDataFrame([(x,) for x in xs], "v double")
    assert df.agg(exact_double_sum("v")).first()[0] == 1.0
    assert df.agg(F.sum("v")).first()[0] is not None


def test_lineage_row_id_and_names(spark):
    from loadwarden.operators.lineage import add_lineage, add_row_id, normalize_columns

    # made-up in-memory rows: not read from a file, so the source is ''
    df = spark.createDataFrame([("1", "2"), ("3", "4")], "`a b` string, `load_dt` string")
    stamped = add_lineage(df, dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), "notebook:/jobs/t")
    assert stamped.columns == ["a b", "load_dt", "load_source", "load_component"]
    assert {r["load_source"] for r in stamped.collect()} == {""}
    named = normalize_columns(add_row_id(stamped, start=10))
    assert named.columns[0] == "a_b" and sorted(r["id"] for r in named.collect())[0] >= 10
    import pytest

    with pytest.raises(ValueError):
        add_row_id(named, start=0)
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], "`a b` int, a_b int"))

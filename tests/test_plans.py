"""Physical plans: bronze is aggregated before it meets the listing, canonical paths are
never computed per bronze row, and the large side is not shuffled for a join."""

import datetime as dt

import pytest

from loadwarden.operators.bronze import repeated_measurement_rows
from loadwarden.plans import reports
from loadwarden.schema import BRONZE_SCHEMA, SOURCE_COLUMNS


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def static_plans(spark):
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, before)


def _bronze_scans(text: str) -> list[str]:
    return [line for line in text.splitlines() if "FileScan" in line and "bronze_rows" in line]


@pytest.mark.parametrize(
    "name",
    [
        "file_load_summary",
        "audit_landing_folder",
        "folder_coverage",
        "check_sources_tracked",
        "files_to_rows",
        "rows_from_unexpected_sources",
        "duplicate_file_loads",
        "reload_history",
        "late_arrivals",
        "quality_distribution_by_feed",
        "approx_heavy_sources",
        "approx_distinct_rows_per_source",
    ],
)
def test_no_path_decoding_at_the_bronze_scan(spark, small, capsys, static_plans, name):
    text = plan_text(getattr(reports, name)(spark, small), capsys)
    scans = _bronze_scans(text)
    assert scans
    assert not [s for s in scans if "UrlCodec" in s or "regexp_replace" in s]


def test_file_summary_aggregates_below_the_join(spark, small, capsys, static_plans):
    text = plan_text(reports.file_load_summary(spark, small), capsys)
    lines = text.splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    aggregate = next(i for i, line in enumerate(lines) if "HashAggregate" in line and "load_source" in line)
    assert aggregate > join
    assert "SortMergeJoin" not in text


def test_rows_to_files_stream_bronze_past_a_broadcast(spark, small, capsys, static_plans):
    text = plan_text(reports.files_to_rows(spark, small), capsys)
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_scoring_stays_in_the_jvm(spark, small, capsys, static_plans):
    for job in (reports.score_batch, reports.evaluate_model_versions, reports.top_overpredictions):
        text = plan_text(job(spark, small), capsys)
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_repeated_rows_travel_once_to_be_counted_and_once_to_meet(spark, capsys, static_plans):
    nan, day = float("nan"), [None, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)]
    def row(value, quality, load, source):
        values = dict.fromkeys(BRONZE_SCHEMA.names) | dict.fromkeys(SOURCE_COLUMNS, value)
        return tuple((values | {"quality": quality, "load_dt": load, "load_source": source, "load_component": "c", "id": 1}).values())
    rows = [row(nan, None, day[1], "file:/d/a b.csv"), row(nan, None, day[2], "file:///d/a%20b.csv"), row(nan, None, day[2], "/d/c.csv")]
    rows += [row(-0.0, 5, day[0], "/d/a.csv"), row(0.0, 5, day[0], "/d/a.csv"), row(None, 5, day[1], "/d/a.csv"), row(nan, 5, day[1], "/d/a.csv")]
    found = repeated_measurement_rows(spark.createDataFrame(rows, BRONZE_SCHEMA))
    assert sorted((r["occurrences"], r["loads"], r["sources"]) for r in found.collect()) == [(2, 0, 1), (3, 2, 2)]
    text = plan_text(found, capsys)
    assert text.count("Exchange") == 2 and "Expand" not in text

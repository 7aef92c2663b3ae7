"""Files with odd names and shapes are loaded, or refused with a reason; none stops a load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwarden.operators.ledger import ledger_metrics_columns, load_metrics_drift
from loadwarden.operators.scoring import score_batch
from loadwarden.schema import BRONZE_SCHEMA, LEDGER_SCHEMA, SOURCE_COLUMNS
from loadwarden.sources.csv import csv_inferred_schema, scan_csv_pandas_api
from loadwarden.sources.json_docs import read_documents, scan_json_documents

HEADER = ",".join(SOURCE_COLUMNS)
ROW = ",".join(["1"] * 12)


@pytest.fixture
def landing(tmp_path):
    """Made-up files: brackets, a star, hidden names, 3,000 columns, and a long line under a good header."""
    folder = tmp_path / "landing"
    folder.mkdir()
    good = f"{HEADER}\n{ROW}\n"
    for name in ("export [final].csv", "a{b}*.csv", "_late.csv", ".dot.csv", "plain.csv"):
        (folder / name).write_text(good)
    (folder / "wide.csv").write_text(",".join(f"c{i}" for i in range(3000)) + "\n" + ",".join(["1"] * 3000) + "\n")
    (folder / "long.csv").write_text(f"{HEADER}\n{','.join(['1'] * 3000)}\n")
    return str(folder)


LOADED = {".dot.csv", "_late.csv", "a{b}*.csv", "export [final].csv", "long.csv", "plain.csv"}


def _names(df, column):
    return {r[0].rpartition("/")[2] for r in df.select(column).distinct().collect()}


def test_pandas_scan_reads_every_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x y,z\n1,2\n")
    (tmp_path / "b.csv").write_text("z,x y\n3,4\n")
    rows = scan_csv_pandas_api(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).select("x_y", "z")
    assert sorted(map(tuple, rows.collect())) == [("1", "2"), ("4", "3")]


def test_json_with_text_behind_the_object_is_not_valid(spark, tmp_path):
    # Made-up documents.
    texts = {"ok": '{"store_loc": "s"}', "tail": '{"store_loc":"s"} tail', "two": '{"a":1},{"b":2}', "list": "[1]", "cut": '{"a":'}
    for name, text in texts.items():
        (tmp_path / f"{name}.json").write_text(text)
    docs = read_documents(spark, str(tmp_path))
    valid = {r["doc_path"].rpartition("/")[2]: r["valid"] for r in scan_json_documents(docs).collect()}
    assert valid == {"ok.json": True, "tail.json": False, "two.json": False, "list.json": False, "cut.json": False}


def _ledger(spark, metrics, when=dt.datetime(2026, 3, 1)):
    row = (when, when, "p", "/a.csv", "quality_bronze", 1, 5.0, metrics)
    return spark.createDataFrame([row], LEDGER_SCHEMA)


def test_metrics_with_text_behind_the_object_are_not_valid(spark):
    assert ledger_metrics_columns(_ledger(spark, '{"count":1} x')).first()["metrics_valid"] is False
    assert ledger_metrics_columns(_ledger(spark, '{"count":1}')).first()["metrics_valid"] is True


def test_integers_beyond_38_digits_are_not_int(spark):
    lines = [("f", 1, "a,b,c"), ("f", 2, "9" * 45 + ",7,3000000000")]
    found = csv_inferred_schema(spark.createDataFrame(lines, "path string, line_no int, line string"))
    assert {r["column_name"]: r["inferred_type"] for r in found.collect()} == {"a": "bigint", "b": "int", "c": "bigint"}


def _bronze(spark, times, quality=5):
    one = (1.0,) * 11 + (quality,)
    return spark.createDataFrame([one + (t, "file:///a.csv", "notebook:p", i) for i, t in enumerate(times)], BRONZE_SCHEMA)


def test_drift_of_one_in_billions_is_reported(spark):
    when = dt.datetime(2026, 3, 1)
    bronze = _bronze(spark, [when] * 2, quality=2_000_000_000)
    for recorded, matches in ((4_000_000_000, True), (4_000_000_001, False)):
        drift = load_metrics_drift(_ledger(spark, f'{{"sum_quality":{recorded}}}'), bronze)
        assert drift.where("column_name = 'quality'").first()["matches"] is matches


def test_a_thousand_and_one_models_score(spark):
    models = [(f"m{i:04d}", 1, "Production", ["alcohol"], [2.0], float(i)) for i in range(1001)]
    registry = spark.createDataFrame(models, "model_name string, version int, stage string, features array<string>, weights array<double>, intercept double")
    scored = score_batch(_bronze(spark, [dt.datetime(2026, 3, 1)]), registry)
    assert scored.agg(F.count("*"), F.max("prediction")).first()[:] == (1001, 1002.0)

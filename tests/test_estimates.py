"""Estimates and derived numbering, checked against brute force on small tables."""

import math

import pandas as pd
from pyspark.sql import functions as F

from loadwarden.operators.bronze import approx_distinct_rows_per_source, measure_quantiles
from loadwarden.operators.ledger import load_duration_quantiles
from loadwarden.operators.sequence import running_total
from loadwarden.plans.training import train_quality_model
from loadwarden.schema import SOURCE_COLUMNS
from loadwarden.sources.tables import Tables


def _rank_ok(values, got, q, tolerance):
    values = sorted(values)
    n = len(values)
    exact = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return got in values and lo - tolerance * n <= exact <= hi + tolerance * n


def test_measure_quantiles_within_rank_error(spark, odd):
    bronze = Tables(spark, odd).bronze_rows
    pdf = bronze.select(*SOURCE_COLUMNS).toPandas()
    for r in measure_quantiles(bronze).collect():
        col = pdf[r["column_name"]].astype("float64")
        values = [v for v in col.tolist() if not pd.isna(v)]
        assert r["n"] == len(values)
        for q, key in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert _rank_ok(values, r[key], q, 0.005)


def test_duration_quantiles_within_rank_error(spark, odd):
    ledger = Tables(spark, odd).load_ledger
    pdf = ledger.select("load_process", ((F.unix_micros("load_end_dt") - F.unix_micros("load_start_dt")) / 1e6).alias("d")).toPandas()
    for r in load_duration_quantiles(ledger).collect():
        values = pdf[pdf.load_process == r["load_process"]]["d"].tolist()
        assert r["loads"] == len(values)
        for q, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, r[key], q, 0.01)


def test_distinct_estimate_within_error(spark, odd):
    from loadwarden.functions import canonical_source

    bronze = Tables(spark, odd).bronze_rows
    exact = {
        r["s"]: r["n"]
        for r in bronze.withColumn("s", canonical_source("load_source"))
        .select("s", *SOURCE_COLUMNS)
        .distinct()
        .groupBy("s")
        .agg(F.count("*").alias("n"))
        .collect()
    }
    for r in approx_distinct_rows_per_source(bronze).collect():
        true = exact[r["load_source"]]
        assert abs(r["distinct_est"] - true) <= max(2 if true < 40 else 0, 0.05 * true)


def test_running_total_matches_window_with_a_hot_group(spark):
    rows = [("hot", i % 97, 1) for i in range(3000)] + [(f"g{i % 5}", i, 2) for i in range(200)] + [(None, i, 3) for i in range(50)]
    df = spark.createDataFrame(rows, "g string, k int, v int")
    got = running_total(df, order_by=["k"], value="v", group_by=("g",), out="rt", num_partitions=7)
    totals = {(r["g"]): r["m"] for r in got.groupBy("g").agg(F.max("rt").alias("m")).collect()}
    assert totals == {"hot": 3000, **{f"g{i}": 80 for i in range(5)}, None: 150}
    numbered = running_total(df, order_by=["k"], group_by=("g",), out="n", num_partitions=7)
    hot = sorted(r["n"] for r in numbered.where("g = 'hot'").collect())
    assert hot == list(range(1, 3001))
    ordered = numbered.where("g = 'g1'").orderBy("n").collect()
    assert [r["k"] for r in ordered] == sorted(r["k"] for r in ordered)


def test_trained_model_beats_the_mean(spark, small, tmp_path):
    bronze = Tables(spark, small).bronze_rows
    entry, scored = train_quality_model(spark, bronze, str(tmp_path / "registry"), str(tmp_path / "models"), "q")
    pdf = scored.toPandas()
    assert pdf["prediction"].map(math.isfinite).all()
    mae = (pdf["prediction"] - pdf["quality"]).abs().mean()
    baseline = (pdf["quality"] - pdf["quality"].mean()).abs().mean()
    assert mae <= 0.9 * baseline
    again, _ = train_quality_model(spark, bronze, str(tmp_path / "registry"), str(tmp_path / "models"), "q")
    assert (entry["version"], again["version"]) == (1, 2)
    assert spark.read.parquet(str(tmp_path / "registry")).count() == 2


def test_saved_pipeline_and_python_model_score_like_the_registry(spark, small, tmp_path):
    from loadwarden.operators.scoring import LinearModel, score, score_with_pipeline, score_with_python_model
    from loadwarden.plans.training import training_rows

    bronze = Tables(spark, small).bronze_rows
    entry, _ = train_quality_model(spark, bronze, str(tmp_path / "registry"), str(tmp_path / "models"), "q")
    rows = training_rows(bronze).limit(200)
    model = LinearModel("q", entry["version"], "Staging", tuple(entry["features"]), tuple(entry["weights"]), entry["intercept"])
    expected = [r["prediction"] for r in score(rows, model).orderBy("load_dt", "id", "load_source").collect()]
    piped = score_with_pipeline(rows, str(tmp_path / "models" / "q" / "1"))
    got = [r["prediction"] for r in piped.orderBy("load_dt", "id", "load_source").collect()]
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(expected, got))
    weights, intercept = entry["weights"], entry["intercept"]

    def make_predict():
        import numpy as np

        w = np.array(weights)

        def predict(matrix):
            return matrix @ w + intercept

        return predict

    py = score_with_python_model(rows, make_predict)
    got = [r["prediction"] for r in py.orderBy("load_dt", "id", "load_source").collect()]
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(expected, got))

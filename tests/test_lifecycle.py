"""Catalog lifecycle, table rewrites and the feature table's key rule, on made-up small tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadwarden.operators.scoring import LinearModel
from loadwarden.plans import catalog, features
from loadwarden.schema import BRONZE_SCHEMA, LEDGER_SCHEMA

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(days=1)


def instant(t):
    """Spark returns timestamps as naive local times of the session zone."""
    return None if t is None else t.replace(tzinfo=dt.timezone.utc).timestamp() if t.tzinfo is None else t.timestamp()


def bronze_rows(spark):
    rows = []
    for i, (src, t) in enumerate([("file:///l/a.csv", T0), ("file:///l/a.csv", T1), ("file:///l/b.csv", T0), ("", None)]):
        rows.append(tuple(float(i) for _ in range(11)) + (5, t, src, "notebook:/jobs/t", i))
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


@pytest.fixture
def db(spark, tmp_path):
    name = "t_" + os.path.basename(str(tmp_path)).replace("-", "_")
    location = str(tmp_path / "warehouse" / name)
    catalog.create_database(spark, name, location)
    catalog.save_as_table(bronze_rows(spark), name, "bronze_rows")
    ledger = spark.createDataFrame(
        [(T0, T0, "/jobs/t", "/l/a.csv", "quality_bronze", 1, 5.0, "{}")] * 2, LEDGER_SCHEMA
    )
    catalog.save_as_table(ledger, name, "load_ledger")
    yield name, location
    catalog.drop_database(spark, name)


def test_drop_table_fails_unless_if_exists(spark, db):
    name, _ = db
    catalog.drop_table(spark, name, "bronze_rows")
    with pytest.raises(Exception):
        catalog.drop_table(spark, name, "bronze_rows")
    catalog.drop_table(spark, name, "bronze_rows", if_exists=True)
    assert [tuple(r) for r in catalog.table_row_counts(spark, name).collect()] == [("load_ledger", 2)]


def test_reset_is_repeatable_and_keeps_other_files(spark, db, tmp_path):
    name, location = db
    outside = tmp_path / "landing.csv"
    outside.write_text("x\n")
    for _ in range(2):
        catalog.reset_database(spark, name, location)
        assert [tuple(r) for r in catalog.table_row_counts(spark, name).collect()] == [("load_ledger", 0)]
    assert spark.catalog.currentDatabase() == name
    assert outside.exists()
    spark.catalog.setCurrentDatabase("default")


def test_drop_database_removes_its_storage(spark, db):
    name, location = db
    catalog.drop_database(spark, name)
    catalog.drop_database(spark, name)
    assert not spark.catalog.databaseExists(name) and not os.path.exists(location)


def test_feature_table_rejects_bad_keys_and_keeps_contents(spark, db, tmp_path):
    name, location = db
    table = f"{name}.features"
    good = bronze_rows(spark).where(F.col("load_dt").isNotNull()).select("load_dt", "id", "quality")
    features.create_feature_table(spark, table, good.schema, ["load_dt", "id"], "test features")
    features.write_feature_table(spark, table, good, ["load_dt", "id"])
    repeated = good.unionByName(good)
    with pytest.raises(features.KeyViolation):
        features.write_feature_table(spark, table, repeated, ["load_dt", "id"])
    with pytest.raises(features.KeyViolation):
        features.write_feature_table(spark, table, bronze_rows(spark).select("load_dt", "id", "quality"), ["load_dt", "id"])
    assert spark.table(table).count() == 3
    props = spark.sql(f"SHOW TBLPROPERTIES {table}").collect()
    assert ("primary_key", "load_dt,id") in [(r["key"], r["value"]) for r in props]
    model = LinearModel("m", 1, "Production", ("fixed_acidity",), (2.0,), 1.0)
    bronze = bronze_rows(spark).where(F.col("load_dt").isNotNull())
    args = dict(feature_table=f"{name}.f2", snapshot_base=str(tmp_path / "pred"), snapshot_day=dt.date(2026, 1, 2), snapshot_table=f"{name}.snap")
    snap = features.featurize_and_score(spark, bronze, model, **args)
    assert sorted(r["prediction"] for r in snap.collect()) == [1.0, 3.0, 5.0]
    assert os.path.isdir(str(tmp_path / "pred_2026_01_02"))
    with pytest.raises(Exception):
        features.featurize_and_score(spark, bronze, model, **args)
    assert features.featurize_and_score(spark, bronze, model, overwrite=True, **args).count() == 3


def test_storage_file_of_each_row(spark, db):
    from loadwarden.sources.tables import scan_table_with_file

    name, location = db
    rows = scan_table_with_file(spark, f"{name}.bronze_rows").collect()
    assert len(rows) == 4
    for r in rows:
        assert r["storage_file"] and location in r["storage_file"] and r["storage_file"] != r["load_source"]


def test_views_and_external_tables(spark, db, tmp_path):
    name, _ = db
    view = catalog.register_view(bronze_rows(spark).where(F.col("load_dt").isNotNull()), "recent_loads")
    assert spark.sql("SELECT count(*) FROM recent_loads").first()[0] == view.count() == 3
    path = str(tmp_path / "snapshot")
    bronze_rows(spark).write.partitionBy("load_source").parquet(path)
    table = catalog.register_external_table(spark, f"{name}.snapshot_table", path)
    assert table.count() == 4
    assert catalog.register_external_table(spark, f"{name}.snapshot_table", path).count() == 4

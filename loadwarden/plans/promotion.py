"""Retraining a registered model on older loads and promoting it if it does better on newer ones.

The registry is a catalog table.  A promotion writes its new contents to a folder of their own
and then points the table there, so readers see the stages before or after it, never two
Production versions or none.  Parameters of stored versions are copied as they are.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.operators.scoring import load_models
from loadwarden.plans.catalog import sql_text
from loadwarden.plans.load import new_batch_id, now_utc
from loadwarden.plans.training import next_version, training_rows
from loadwarden.schema import LABEL, MEASURES, MODEL_SCHEMA, SOURCE_COLUMNS

PRODUCTION, ARCHIVED = "Production", "Archived"


def split_by_time(bronze: DataFrame, cutoff: _dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Complete rows loaded before ``cutoff``, and later ones whose values no row before it has.

    Rows without a load time are in neither.
    """
    rows = training_rows(bronze).where(F.col("load_dt").isNotNull()).select("load_dt", *SOURCE_COLUMNS)
    before = F.unix_micros("load_dt") < int(cutoff.timestamp()) * 1_000_000 + cutoff.microsecond
    training = rows.where(before).drop("load_dt")
    return training, rows.where(~before).drop("load_dt").join(training.distinct(), list(SOURCE_COLUMNS), "left_anti")


def fit_linear_model(rows: DataFrame, features: tuple = MEASURES, label: str = LABEL) -> tuple[list[float], float]:
    """Weights and intercept of a linear regression, from one distributed pass over ``rows``."""
    assembled = VectorAssembler(inputCols=list(features), outputCol="_features").transform(rows.withColumn("_label", F.col(label).cast("double")))
    fitted = LinearRegression(featuresCol="_features", labelCol="_label", solver="normal").fit(assembled)
    return [float(w) for w in fitted.coefficients.toArray()], float(fitted.intercept)


def retrain_and_promote(spark: SparkSession, bronze: DataFrame, registry_table: str, model_name: str, cutoff: _dt.datetime) -> DataFrame:
    """Stores a new version and returns all versions of the name: ``version``, ``stage``, ``heldout_rows``, ``mae``.

    The new version takes the place of the one in Production if its mean absolute error
    on the held-out rows is lower, or if none is in Production; else its stage is ``None``.
    """
    registry = spark.table(registry_table)
    training, heldout = split_by_time(bronze, cutoff)
    weights, intercept = fit_linear_model(training)
    new = (model_name, next_version(registry, model_name), "None", list(MEASURES), weights, intercept, now_utc())
    stored = registry.select(*MODEL_SCHEMA.names).unionByName(spark.createDataFrame([new], MODEL_SCHEMA))
    models = load_models(stored.where(F.col("model_name") == model_name))
    errors = [F.avg(F.abs(m.prediction() - F.col(LABEL))).alias(f"v{m.version}") for m in models]
    measured = heldout.agg(F.count("*").alias("n"), *errors).first()
    mae = {m.version: measured[f"v{m.version}"] for m in models}

    serving = [m.version for m in models if m.stage == PRODUCTION]
    promoted = not serving or _beats(mae[new[1]], mae[max(serving)])
    own = F.col("model_name") == model_name
    stage = F.when(own & (F.col("version") == new[1]), PRODUCTION).when(own & (F.col("stage") == PRODUCTION), ARCHIVED).otherwise(F.col("stage"))
    _switch_contents(spark, registry_table, stored.withColumn("stage", stage) if promoted else stored)
    rows = spark.table(registry_table).where(own).select("version", "stage").collect()
    return spark.createDataFrame(
        [(r["version"], r["stage"], measured["n"], mae[r["version"]]) for r in rows], "version int, stage string, heldout_rows bigint, mae double"
    )


def _beats(new: float | None, old: float | None) -> bool:
    """A model without an error to show doesn't win; NaN loses to any number."""
    return new is not None and new == new and (old is None or old != old or new < old)


def _switch_contents(spark: SparkSession, table: str, contents: DataFrame) -> None:
    """Gives a small table new contents in one step."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{location.rstrip('/')}/_{new_batch_id()}"
    contents.coalesce(1).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {sql_text(folder)}")
    spark.catalog.refreshTable(table)

"""Training a quality model on bronze and registering it.

MLlib's linear regression with the normal-equation solver needs a single
distributed aggregation of the feature Gram matrix, whatever the row count.
The fitted pipeline is saved under a model folder and registered in a
registry table (name, version, stage, features, weights, intercept), the
same shape the scoring jobs read, so a trained model can be promoted and
scored like any other.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.plans.load import read_or_empty
from loadwarden.schema import LABEL, MEASURES, MODEL_SCHEMA


def training_rows(bronze: DataFrame, features=MEASURES, label: str = LABEL) -> DataFrame:
    """Rows with a label and every feature present and not NaN."""
    cond = F.col(label).isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return bronze.where(cond)


def next_version(registry: DataFrame, model_name: str) -> int:
    top = registry.where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
    return 1 if top is None else int(top) + 1


def train_quality_model(
    spark: SparkSession,
    bronze: DataFrame,
    registry_path: str,
    model_dir: str,
    model_name: str,
    stage: str = "Staging",
    features=MEASURES,
    label: str = LABEL,
    reg_param: float = 0.0,
) -> tuple[dict, DataFrame]:
    """Fits ``label ~ features`` on the training rows, saves and registers the model.

    Returns the registry entry and the training rows with ``prediction``.
    """
    rows = training_rows(bronze, features, label).withColumn("_label", F.col(label).cast("double"))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_features"),
            LinearRegression(featuresCol="_features", labelCol="_label", solver="normal", regParam=reg_param),
        ]
    )
    fitted = pipeline.fit(rows)
    registry = read_or_empty(spark, registry_path, MODEL_SCHEMA)
    version = next_version(registry, model_name)
    fitted.write().save(f"{model_dir.rstrip('/')}/{model_name}/{version}")
    lr = fitted.stages[-1]
    entry = {
        "model_name": model_name,
        "version": version,
        "stage": stage,
        "features": list(features),
        "weights": [float(w) for w in lr.coefficients.toArray()],
        "intercept": float(lr.intercept),
        "registered_at": _dt.datetime.now(_dt.timezone.utc),
    }
    spark.createDataFrame([entry], MODEL_SCHEMA).write.mode("append").parquet(registry_path)
    scored = fitted.transform(rows).select("load_dt", "load_source", "id", label, "prediction")
    return entry, scored

"""Scoring bronze rows with stored linear models.

A registry row holds a model's feature names, weights and intercept; its
prediction is ``intercept + sum(weights[i] * row[features[i]])``.  The
registry is a small fixed table, so the selected models' parameters are
read once (their number is checked against a bound) and turned into plain
column arithmetic: scoring runs inside whole-stage code generation with no
Python in the row path.  Arithmetic gives the required null and NaN rules:
a null feature makes the prediction null, otherwise a NaN makes it NaN, and
columns a model does not list never matter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwarden.schema import LABEL, MEASURES

MODELS_PER_PASS = 250


@dataclass(frozen=True)
class LinearModel:
    model_name: str
    version: int
    stage: str
    features: tuple
    weights: tuple
    intercept: float

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for feature, weight in zip(self.features, self.weights):
            expr = expr + F.lit(float(weight)) * F.col(feature).cast("double")
        return expr


def production_models(registry: DataFrame, model_name: str | None = None, latest_only: bool = False) -> DataFrame:
    """Registry rows in stage ``Production`` (of one name if given).

    With ``latest_only`` each name keeps its highest version.
    """
    rows = registry.where(F.col("stage") == "Production")
    if model_name is not None:
        rows = rows.where(F.col("model_name") == model_name)
    if latest_only:
        newest = Window.partitionBy("model_name").orderBy(F.col("version").desc())
        rows = rows.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")
    return rows


def load_models(models: DataFrame) -> list[LinearModel]:
    """Reads the parameters of the given registry rows."""
    rows = (
        models.select("model_name", "version", "stage", "features", "weights", "intercept")
        .orderBy("model_name", "version")
        .collect()
    )
    out = []
    for r in rows:
        if len(r["features"]) != len(r["weights"]):
            raise ValueError(f"model {r['model_name']} v{r['version']}: features and weights differ in length")
        out.append(
            LinearModel(r["model_name"], r["version"], r["stage"], tuple(r["features"]), tuple(r["weights"]), r["intercept"])
        )
    return out


def the_production_model(registry: DataFrame, model_name: str) -> LinearModel:
    """The ``Production`` model of ``model_name`` with the highest version."""
    models = load_models(production_models(registry, model_name, latest_only=True))
    if not models:
        raise LookupError(f"no Production model named {model_name!r}")
    return models[0]


def score(df: DataFrame, model: LinearModel, out: str = "prediction") -> DataFrame:
    """``df`` with the model's prediction added as ``out``."""
    return df.withColumn(out, model.prediction())


def score_batch(bronze: DataFrame, registry: DataFrame, keep=("load_dt", "load_source", "id")) -> DataFrame:
    """One row per (Production model, bronze row) with ``model_name``, ``version`` and ``prediction``.

    One pass over bronze computes ``MODELS_PER_PASS`` models.
    """
    models = load_models(production_models(registry))
    if not models:
        return bronze.select(
            F.lit(None).cast("string").alias("model_name"),
            F.lit(None).cast("int").alias("version"),
            *keep,
            F.lit(None).cast("double").alias("prediction"),
        ).where(F.lit(False))
    passes = []
    for first in range(0, len(models), MODELS_PER_PASS):
        scored = F.array(
            *[
                F.struct(
                    F.lit(m.model_name).alias("model_name"),
                    F.lit(m.version).cast("int").alias("version"),
                    m.prediction().alias("prediction"),
                )
                for m in models[first : first + MODELS_PER_PASS]
            ]
        )
        passes.append(bronze.select(*keep, F.inline(scored)).select("model_name", "version", *keep, "prediction"))
    return reduce(DataFrame.unionByName, passes)


def with_residual(df: DataFrame, prediction: str = "prediction", label: str = LABEL, out: str = "predict_delta") -> DataFrame:
    """Adds the signed residual, prediction minus label."""
    from loadwarden.operators.lineage import prediction_delta

    return prediction_delta(df, prediction, label, out)


def inspect_residuals(bronze: DataFrame, model: LinearModel) -> DataFrame:
    """Scored rows with their residual, largest over-prediction first.

    NaN sorts above every number and nulls last; ties go by load time, then id.
    """
    scored = with_residual(score(bronze.select("load_dt", "id", LABEL, *MEASURES), model))
    return scored.select("load_dt", "id", LABEL, "prediction", "predict_delta").orderBy(
        F.col("predict_delta").desc_nulls_last(), F.col("load_dt").asc(), F.col("id").asc()
    )


def _finite_delta(bronze: DataFrame, model: LinearModel) -> DataFrame:
    scored = score(bronze, model).withColumn("delta", F.col("prediction") - F.col(LABEL).cast("double"))
    return scored.where(F.col("delta").isNotNull() & ~F.isnan("delta"))


def residual_summary_by_quality(bronze: DataFrame, model: LinearModel) -> DataFrame:
    """Per quality value: rows, mean signed and absolute residual, smallest and largest residual."""
    rows = _finite_delta(bronze.select(LABEL, *MEASURES), model).select(LABEL, "delta")
    return rows.groupBy(LABEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("delta").alias("mean_delta"),
        F.avg(F.abs("delta")).alias("mean_abs_delta"),
        F.min("delta").alias("min_delta"),
        F.max("delta").alias("max_delta"),
    )


def top_overpredictions(bronze: DataFrame, model: LinearModel, k: int = 100) -> DataFrame:
    """The ``k`` rows the model over-predicts most, ranked 1..k.

    Planned as a per-task top-k merged into one, never a full sort.
    """
    rows = _finite_delta(bronze.select("load_dt", "load_source", "id", LABEL, *MEASURES), model)
    order = [
        F.col("delta").desc(),
        F.col(LABEL).desc(),
        F.col("load_dt").asc(),
        F.col("id").asc(),
        F.col("load_source").asc(),
    ]
    top = rows.orderBy(*order).limit(k).select("load_dt", "load_source", "id", LABEL, "prediction", "delta")
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "*")


def evaluate_models(bronze: DataFrame, models: list[LinearModel]) -> DataFrame:
    """Per model: labelled rows scored, mean absolute error, root mean squared error and bias.

    All models are evaluated in one pass over bronze: each model's error is
    computed once per row in a projection, then four aggregates per model.
    """
    if not models:
        raise ValueError("no models to evaluate")
    label = F.col(LABEL).cast("double")
    errors = []
    for i, m in enumerate(models):
        e = m.prediction() - label
        errors.append(F.when(F.col(LABEL).isNotNull() & e.isNotNull() & ~F.isnan(e), e).alias(f"e{i}"))
    per_row = bronze.select(*errors)
    aggs = []
    for i in range(len(models)):
        e = F.col(f"e{i}")
        aggs += [F.count(e).alias(f"n{i}"), F.avg(F.abs(e)).alias(f"mae{i}"), F.avg(e * e).alias(f"mse{i}"), F.avg(e).alias(f"bias{i}")]
    wide = per_row.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(m.model_name).alias("model_name"),
                F.lit(m.version).cast("int").alias("version"),
                F.lit(m.stage).alias("stage"),
                F.col(f"n{i}").alias("rows"),
                F.col(f"mae{i}").alias("mae"),
                F.sqrt(F.col(f"mse{i}")).alias("rmse"),
                F.col(f"bias{i}").alias("mean_error"),
            )
            for i, m in enumerate(models)
        ]
    )
    return wide.select(F.inline(entries))


def score_with_pipeline(df: DataFrame, model_path: str, out: str = "prediction") -> DataFrame:
    """Scores with a saved MLlib pipeline (as written by ``loadwarden.plans.training``)."""
    from pyspark.ml import PipelineModel

    scored = PipelineModel.load(model_path).transform(df)
    return scored.withColumnRenamed("prediction", out) if out != "prediction" else scored


def score_with_python_model(df: DataFrame, make_predict, features=MEASURES, out: str = "prediction", batch_size: int = 4096) -> DataFrame:
    """Scores with a Python model through Arrow batches.

    ``make_predict()`` is called once per Python worker and returns a
    function from a ``(rows, features)`` NumPy matrix to an array of
    predictions, so a model is loaded once per worker, not per row or batch.
    """
    from pyspark.ml.functions import predict_batch_udf
    from pyspark.sql.types import DoubleType

    predict = predict_batch_udf(
        make_predict, return_type=DoubleType(), batch_size=batch_size, input_tensor_shapes=[[len(features)]]
    )
    return df.withColumn(out, predict(F.array(*[F.col(c).cast("double") for c in features])))

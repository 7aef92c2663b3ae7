"""Retraining and promotion on rows made up for the test."""

import datetime as dt
import random

import pytest

from loadwarden.plans import catalog, promotion
from loadwarden.schema import BRONZE_SCHEMA, MEASURES, MODEL_SCHEMA

CUTOFF = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
GOOD = [0.0] * 10 + [0.5]  # quality is half the alcohol


def _bronze(spark, learnable):
    """Quality follows alcohol; unless ``learnable``, only in the newer rows."""
    rng, rows = random.Random(1), []
    for i in range(200):
        values = [rng.uniform(0, 9) for _ in range(10)] + [float(rng.randrange(6, 17, 2))]
        old = i < 150
        quality = int(values[10] / 2) if learnable or not old else rng.randrange(3, 9)
        rows.append((*values, quality, CUTOFF + dt.timedelta(days=-1 if old else 0), "file:///a", "c", i))
    rows += [(*rows[0][:12], CUTOFF, "file:///a", "c", 900), (None, *rows[180][1:]), (*rows[181][:12], None, "file:///a", "c", 901)]
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def _registry(spark, tmp_path, versions):
    database = "promote_" + tmp_path.name.replace("-", "_").replace("[", "_").replace("]", "_")
    catalog.create_database(spark, database, str(tmp_path / "db"))
    rows = [("quality", v, stage, list(MEASURES), weights, 0.0, CUTOFF) for v, stage, weights in versions]
    rows.append(("other", 7, "Production", ["alcohol"], [1.0], 0.0, CUTOFF))
    catalog.save_as_table(spark.createDataFrame(rows, MODEL_SCHEMA), database, "models")
    return f"{database}.models", rows


@pytest.mark.parametrize(
    "learnable, versions, stages",
    [
        (True, [(1, "Production", [0.1] * 11), (2, "Staging", GOOD)], {1: "Archived", 2: "Staging", 3: "Production"}),
        (False, [(1, "Production", GOOD), (4, "None", GOOD)], {1: "Production", 4: "None", 5: "None"}),
        (True, [(1, "Archived", GOOD)], {1: "Archived", 2: "Production"}),
    ],
)
def test_only_a_better_model_is_promoted(spark, tmp_path, learnable, versions, stages):
    table, before = _registry(spark, tmp_path, versions)
    found = promotion.retrain_and_promote(spark, _bronze(spark, learnable), table, "quality", CUTOFF).collect()
    assert {r["version"]: r["stage"] for r in found} == stages
    # The copy of a training row, the row with a null and the one without a load time are not held out.
    assert {r["heldout_rows"] for r in found} == {50}
    stored = spark.table(table).collect()
    assert {(r["model_name"], r["version"]) for r in stored} == {(r[0], r[1]) for r in before} | {("quality", max(stages))}
    parameters = {(r["model_name"], r["version"]): r["weights"] for r in stored}
    assert all(parameters[r[0], r[1]] == r[4] for r in before)
    assert [r["stage"] for r in stored if r["model_name"] == "other"] == ["Production"]

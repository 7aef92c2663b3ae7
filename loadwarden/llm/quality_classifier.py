"""Quality classifier: a support vector machine over Naive Bayes scaled n-gram indicators.

Each document is the set of its hashed token unigrams and bigrams, with one
indicator for how repetitive it is.  Every indicator is scaled by its class
log-count ratio, and a linear hinge-loss model is fitted on the scaled values
by dual coordinate descent.  Margins become probabilities through a logistic
curve fitted on documents that the model has not seen.

The model is fitted on at most ``sample_rows`` labelled documents, those with
the smallest hash of their id; every document is scored on its whole text.
Null and empty texts have no indicators beyond the bias and get a score like
any other.  Without labels every score is 0.5; with labels of one class only,
every score is that class's smoothed share.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from loadwarden.llm.tables import read_table, with_fields
from loadwarden.llm.text import NOT_SPACE, U64, WORD_BYTES, Block, distinct_pairs, mix, ngram_hash, owners, text_blocks

FEATURE_BITS = 18
SAMPLE_ROWS = 8_000
ACCEPTED = 0.7

TOKEN_KINDS = NOT_SPACE.astype(np.uint8) + WORD_BYTES  # 0 space, 1 punctuation, 2 word


@dataclass(frozen=True)
class QualityModel:
    """Weights of the indicators, the bias, and the logistic curve over margins."""

    weights: np.ndarray
    bias: float
    slope: float
    shift: float


def indicators(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, indicator) pairs of a block, in order of text."""
    starts, ends, first = block.runs(TOKEN_KINDS)
    hashes, text = block.span_hash(starts, ends), owners(first)
    pairs, at = ngram_hash(hashes, first, 2)
    windows, window_at = ngram_hash(hashes, first, 3)
    window_text = text[window_at]
    total = np.bincount(window_text, minlength=len(block))
    distinct, _ = distinct_pairs(window_text, windows >> U64(34), 30)
    repeats = 1 - np.bincount(distinct, minlength=len(block)) / np.maximum(1, total)
    tenths = mix((1 + np.floor(10 * repeats)).astype(U64))
    everything = np.concatenate((hashes, pairs, tenths)) >> U64(64 - FEATURE_BITS)
    return distinct_pairs(np.concatenate((text, text[at], np.arange(len(block)))), everything, FEATURE_BITS)


@F.arrow_udf(ArrayType(IntegerType()))
def _indicator_lists(texts: pa.Array) -> pa.Array:
    lists, lengths = [np.zeros(0, dtype=np.int64)], [np.zeros(1, dtype=np.int64)]
    for block in text_blocks(texts):
        text, feature = indicators(block)
        lists.append(feature)
        lengths.append(np.bincount(text, minlength=len(block)))
    offsets = np.cumsum(np.concatenate(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(lists).astype(np.int32)))


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], signs: np.ndarray, size: int, cost: float, passes: int = 20) -> tuple[np.ndarray, float]:
    """Minimise ``|w|**2 / 2 + cost * sum(max(0, 1 - sign * (w.x + b)))`` by dual coordinate descent."""
    weights, bias, duals = np.zeros(size), 0.0, np.zeros(len(rows))
    norms = [float(v @ v) + 1 for v in values]
    order = np.random.default_rng(0)
    for _ in range(passes):
        largest = 0.0
        for i in order.permutation(len(rows)):
            at, value, sign = rows[i], values[i], signs[i]
            gradient = sign * (float(weights[at] @ value) + bias) - 1
            moved = min(cost, max(0.0, duals[i] - gradient / norms[i])) - duals[i]
            if moved:
                duals[i] += moved
                weights[at] += sign * moved * value
                bias += sign * moved
                largest = max(largest, abs(moved))
        if largest < 1e-3 * cost:
            break
    return weights, bias


def _fit_curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps with smoothed targets."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    design = np.column_stack((margins, np.ones(len(margins))))
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (target - p) - 1e-3 * beta)
        beta += step
        if np.abs(step).max() < 1e-6:
            break
    return float(beta[0]), float(beta[1])


def fit_model(lists: list[np.ndarray], good: np.ndarray, cost: float = 1.0) -> QualityModel:
    """Fit on documents given as arrays of indicators; ``good`` says which are of good quality."""
    size = 1 << FEATURE_BITS
    if not len(lists) or good.all() or not good.any():
        share = (good.sum() + 1) / (len(lists) + 2)
        return QualityModel(np.zeros(size), 0.0, 0.0, float(np.log(share / (1 - share))))
    held = np.arange(len(lists)) % 4 == 3
    if good[held].all() or not good[held].any() or good[~held].all() or not good[~held].any():
        held = np.zeros(len(lists), dtype=bool)
    fitted = np.flatnonzero(~held)
    counts = [np.ones(size), np.ones(size)]
    for i in fitted:
        counts[int(good[i])][lists[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    scale = lambda row: ratio[row] / np.sqrt(max(1, len(row)))
    signs = np.where(good, 1.0, -1.0)
    weights, bias = fit_hinge([lists[i] for i in fitted], [scale(lists[i]) for i in fitted], signs[fitted], size, cost)
    curve = np.flatnonzero(held) if held.any() else fitted
    margins = np.array([float(weights[lists[i]] @ scale(lists[i])) + bias for i in curve])
    return QualityModel(weights * ratio, bias, *_fit_curve(margins, good[curve]))


def train_quality_model(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on the ``sample_rows`` labelled documents with the smallest id hashes."""
    key = F.col(id_column).cast("string")
    sample = (
        labels.where(F.col(label).isin(0, 1) & F.col(id_column).isNotNull())
        .select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("_label"), F.xxhash64(key).alias("_order"))
        .distinct()
        .orderBy("_order", "_id", "_label")
        .limit(sample_rows)
    )
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text"))
    found = texts.join(F.broadcast(sample), "_id").select("_order", "_label", _indicator_lists("_text").alias("_lists")).toArrow()
    found = found.sort_by([("_order", "ascending"), ("_label", "ascending")]).combine_chunks()
    lists = [] if not len(found) else found["_lists"].to_numpy()
    return fit_model(list(lists), found["_label"].to_numpy() == 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """The probability that a text is of good quality."""
    weights = model.weights.astype(np.float32)
    bias, slope, shift = model.bias, model.slope, model.shift

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for block in text_blocks(texts):
            owner, feature = indicators(block)
            n = np.bincount(owner, minlength=len(block))
            margin = np.bincount(owner, weights=weights[feature], minlength=len(block)) / np.sqrt(np.maximum(1, n)) + bias
            scores.append(1 / (1 + np.exp(-np.clip(slope * margin + shift, -30, 30))))
        return pa.array(np.concatenate(scores))

    return score(text)


def score_documents(docs: DataFrame, model: QualityModel, text: str = "text", accepted: float = ACCEPTED) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``accepted`` up)."""
    scored = with_fields(docs, F.struct(quality_score(F.col(text), model).alias("score")), ["score"])
    return scored.withColumn("predicted", (F.col("score") >= accepted).cast("int"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model fitted on three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return score_documents(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")

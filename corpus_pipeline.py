"""From raw documents to packed training batches, stage by stage.

Each stage takes all documents that the stage before kept and returns the
documents it keeps, with the same columns; the last returns batches.  Between
stages the documents are written as Parquet, so a stage that fails starts again
from the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.language import UNDETERMINED, identify_languages, train_language_model
from loadwarden.llm.mixing import mix_documents
from loadwarden.llm.near_duplicates import drop_near_duplicates
from loadwarden.llm.packing import pack_documents
from loadwarden.llm.pseudonyms import pseudonymize, release_key
from loadwarden.llm.tables import read_table
from loadwarden.session import scratch_path

LEAST_SHARE = 0.3  # of a text's words in its main language


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and jumbles in which no language has ``LEAST_SHARE`` of the words.

    Where no document is labelled there is no language to tell, and every text with a letter stays.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify_languages(docs, model)
    clear = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SHARE)
    return judged.where(clear).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; ``n_chars`` follows the new text."""
    hidden = pseudonymize(docs, release_key(spark))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some twice, so that each source reaches its target number of words."""
    return mix_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal all documents to padded batches."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("pseudonyms", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

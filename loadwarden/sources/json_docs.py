"""Settings documents: multi-line JSON texts, one per file.

Each document is parsed whole as one JSON value.  Parsing runs in the JVM
(``try_parse_json``), so invalid documents become nulls rather than errors
and escaped and unescaped forms of a character give the same string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Top-level string fields a feed settings document may carry.
SETTINGS_FIELDS = ("store_loc", "db_name", "track_table_name", "source_folder", "target_table")
# Fields every settings document must carry.
REQUIRED_FIELDS = ("store_loc", "db_name", "track_table_name")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of ``folder`` as one row: ``doc_path``, ``doc_text`` (whole file)."""
    return spark.read.text(folder, wholetext=True).select(
        F.col("_metadata.file_path").alias("doc_path"), F.col("value").alias("doc_text")
    )


def is_json_object(text: str) -> Column:
    """True when the text column is one JSON object and nothing else.

    The parser stops after the first value, so text behind it only shows when
    the whole is put inside an array and inside an object.
    """
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
    alone = F.try_parse_json(F.concat(F.lit('{"d":'), text, F.lit("}"))).isNotNull()
    is_object = F.schema_of_variant(F.try_parse_json(text)).startswith("OBJECT")
    return F.coalesce(is_object & whole & alone, F.lit(False))


def _parsed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_v", F.try_parse_json("doc_text")).withColumn("valid", is_json_object("doc_text"))


def scan_json_documents(docs: DataFrame, fields=SETTINGS_FIELDS) -> DataFrame:
    """One row per document: ``doc_path``, ``valid`` (a single JSON object) and each field as text.

    A field is null when absent or when the document is not valid; keys
    match case-sensitively and values are not trimmed.
    """
    parsed = _parsed(docs)
    return parsed.select(
        "doc_path",
        "valid",
        *[F.when(F.col("valid"), F.try_variant_get("_v", f"$.{f}", "string")).alias(f) for f in fields],
    )


def feed_settings_check(docs: DataFrame, required=REQUIRED_FIELDS) -> DataFrame:
    """Problems per document: ``invalid_json``, ``missing:<field>``, ``duplicate_of:<doc_path>``.

    A duplicate names the smallest other path with byte-identical text.
    Documents are grouped by a digest of their text, so no document is
    compared with every other.
    """
    parsed = _parsed(docs).withColumn("_digest", F.sha2(F.encode("doc_text", "UTF-8"), 256))
    keys = F.json_object_keys("doc_text")
    invalid = parsed.where(~F.col("valid")).select("doc_path", F.lit("invalid_json").alias("problem"))
    missing = parsed.where(F.col("valid")).select(
        "doc_path",
        F.explode(
            F.filter(
                F.array(*[F.when(~F.coalesce(F.array_contains(keys, f), F.lit(False)), F.lit(f"missing:{f}")) for f in required]),
                lambda x: x.isNotNull(),
            )
        ).alias("problem"),
    )
    firsts = parsed.groupBy("_digest").agg(F.min("doc_path").alias("_first"))
    with_first = parsed.join(firsts, "_digest")
    seconds = (
        with_first.where(F.col("doc_path") != F.col("_first")).groupBy("_digest").agg(F.min("doc_path").alias("_second"))
    )
    dup = (
        with_first.join(seconds, "_digest")
        .select(
            "doc_path",
            F.concat(
                F.lit("duplicate_of:"),
                F.when(F.col("doc_path") == F.col("_first"), F.col("_second")).otherwise(F.col("_first")),
            ).alias("problem"),
        )
    )
    return invalid.unionByName(missing).unionByName(dup)

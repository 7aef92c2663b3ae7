"""Quality rules: plain text counts, and likeness to trusted text rather than to the raw corpus.

Two multinomials over hashed unigrams and bigrams of tokens (words, and runs of
punctuation) are counted on whole tables: one over trusted documents, one over
the raw corpus.  A document's
score is the mean over its n-grams of ``log p_trusted - log p_raw``, so length
does not matter, and one fixed threshold decides every document alike.
Documents that fail the plain rules are refused whatever their score.

Null and empty texts have no words and fail the plain rules.  With no trusted
documents both multinomials are uniform or the ratio is constant, so only the
plain rules decide when every ratio is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.tables import read_table, with_fields
from loadwarden.llm.text import (
    CONTINUATION,
    NOT_SPACE,
    U64,
    WORD_BYTES,
    Block,
    byte_table,
    mix,
    ngram_hash,
    owners,
    repeated,
    struct_of,
    sums_per_text,
    text_blocks,
)
from loadwarden.operators.joins import broadcast_if_small

BUCKET_BITS = 14
THRESHOLD = -0.5  # nats per n-gram
MIN_WORDS = 50
MAX_REPEATED = 0.5

SYMBOLS = byte_table(*b"#*$%&|<>")
NOT_NEWLINE = ~byte_table(0x0A)
TOKEN_KINDS = NOT_SPACE.astype(np.uint8) + WORD_BYTES  # 0 space, 1 punctuation, 2 word

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULTS = [*COUNTS, "target_ratio", "base_failed", "kept"]


def text_counts(block: Block, hashes: np.ndarray, starts: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """The plain counts of each text; ``hashes`` are those of its words."""
    in_words = NOT_SPACE[block.data]
    line_starts, line_ends, line_first = block.runs(NOT_NEWLINE)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_text = owners(line_first)
    keys = mix(block.span_hash(line_starts, line_ends) + line_text.astype(U64))
    # Lines without a word are all different, so none of them counts as repeated.
    keys[~has_word] = np.flatnonzero(~has_word).astype(U64)
    _, later = repeated(keys)

    windows, at = ngram_hash(hashes, first, 3)
    text = owners(first)
    many, _ = repeated(mix(windows + text[at].astype(U64)))
    covered = np.zeros(len(hashes), dtype=bool)
    for k in range(3):
        covered[at[many] + k] = True
    return {
        "n_words": np.diff(first),
        "word_chars": block.count_per_text(in_words & ~CONTINUATION[block.data]),
        "n_symbols": block.count_per_text(SYMBOLS[block.data]),
        "n_dup_lines": sums_per_text((later & has_word).astype(np.int64), line_first),
        "n_repeat_words": sums_per_text(covered.astype(np.int64), first),
    }


def ngram_buckets(block: Block, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every token unigram and bigram, and the text it stands in."""
    starts, ends, first = block.runs(TOKEN_KINDS)
    hashes = block.span_hash(starts, ends)
    text = owners(first)
    pairs, at = ngram_hash(hashes, first, 2)
    buckets = (np.concatenate((hashes, pairs)) >> U64(64 - bits)).astype(np.int64)
    return buckets, np.concatenate((text, text[at]))


def _count_buckets(bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << bits
        raw, trusted = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in batches:
            flags, at = batch.column(1).to_numpy(zero_copy_only=False).astype(bool), 0
            for block in text_blocks(batch.column(0)):
                buckets, text = ngram_buckets(block, bits)
                raw += np.bincount(buckets, minlength=size)
                trusted += np.bincount(buckets[flags[at : at + len(block)][text]], minlength=size)
                at += len(block)
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(raw[seen]), pa.array(trusted[seen])], names=["bucket", "raw", "trusted"])

    return count


def target_log_ratio(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text: str = "text", bits: int = BUCKET_BITS) -> np.ndarray:
    """``log p_trusted - log p_raw`` of each n-gram bucket, counted over all documents.

    ``trusted`` lists ids of trusted documents.  The result has ``2**bits``
    numbers whatever the size of the corpus.
    """
    marks = trusted.select(F.col(id_column).alias("_id")).where("_id is not null").distinct().withColumn("_trusted", F.lit(True))
    marked = docs.select(F.col(id_column).alias("_id"), F.col(text).alias("_text")).join(broadcast_if_small(marks), "_id", "left")
    counted = (
        marked.select("_text", F.coalesce("_trusted", F.lit(False)).alias("_trusted"))
        .mapInArrow(_count_buckets(bits), "bucket long, raw long, trusted long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toPandas()
    )
    totals = {}
    for name in ("raw", "trusted"):
        filled = np.ones(1 << bits)  # add-one smoothing
        filled[counted["bucket"].to_numpy(dtype=np.int64)] += counted[name].to_numpy(dtype=np.float64)
        totals[name] = np.log(filled / filled.sum())
    return totals["trusted"] - totals["raw"]


def judge_documents(docs: DataFrame, log_ratio: np.ndarray, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Every document with its counts, its mean log ratio and whether it is kept."""
    bits = int(len(log_ratio)).bit_length() - 1
    table = log_ratio.astype(np.float32)

    @F.arrow_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, target_ratio double")
    def measure(texts: pa.Array) -> pa.Array:
        parts: dict[str, list[np.ndarray]] = {c: [np.zeros(0, dtype=np.int64)] for c in COUNTS} | {"target_ratio": [np.zeros(0)]}
        for block in text_blocks(texts):
            starts, ends, first = block.runs(NOT_SPACE)
            hashes = block.span_hash(starts, ends)
            for name, values in text_counts(block, hashes, starts, first).items():
                parts[name].append(values)
            buckets, owner = ngram_buckets(block, bits)
            total = np.bincount(owner, weights=table[buckets], minlength=len(block))
            parts["target_ratio"].append(total / np.maximum(1, np.bincount(owner, minlength=len(block))))
        return struct_of({name: pa.array(np.concatenate(values)) for name, values in parts.items()})

    measured = with_fields(docs, measure(F.col(text)), [*COUNTS, "target_ratio"])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("target_ratio") >= threshold))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against documents labelled as good."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = read_table(spark, tables_dir, "labels").where("quality = 1")
    return judge_documents(docs, target_log_ratio(docs, trusted)).select("doc_id", *RESULTS)

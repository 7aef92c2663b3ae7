"""Removing long repeated byte strings, by refining buckets of positions as in suffix sorting.

Every position starts in the bucket of its first few bytes.  A bucket is then
refined by the bucket that the position some way further on is in, which doubles
the length that positions of one bucket share, and the refined buckets serve the
next refinement in turn.  Bucket identifiers are 64-bit hashes, so all tasks agree
on them without ranking anything.

Comparing every position of a corpus would cost many times its size.  Of all
``GRAM``-byte strings inside a window of ``LENGTH`` bytes the one with the smallest
bucket identifier is the window's anchor; equal windows have equal anchors in equal
places.  A run of neighbouring windows with one anchor is one row, and:

1. runs whose anchor occurs once hold nothing repeated and leave at once;
2. runs that are equal as a whole are repeated as a whole;
3. only where unequal runs share an anchor, at the ends of repeats, does one run
   of each kind compare its windows one by one.

No step gathers the members of a bucket.  Texts shorter than ``LENGTH`` bytes, nulls
and empty texts keep all they have.  Rows may repeat; each copy then repeats the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.tables import read_table
from loadwarden.llm.text import U64, Block, mix, text_blocks
from loadwarden.operators.joins import broadcast_if_small, materialized_small
from loadwarden.session import checkpoint_root

LENGTH = 400
GRAM = 300
FIRST = 25


def refine(buckets: np.ndarray, reach: int) -> np.ndarray:
    """Buckets refined by the buckets ``reach`` positions on."""
    kept = len(buckets) - reach
    return mix(buckets[:kept] * U64(0x9E3779B97F4A7C15) + buckets[reach:]) if kept > 0 else buckets[:0]


def bucket_ids(block: Block, length: int, known: np.ndarray | None = None, known_length: int = 0) -> np.ndarray:
    """The bucket of the ``length`` bytes at every position, refined from shorter ones."""
    if known is None:
        known_length = min(FIRST, length)
        starts = np.arange(max(0, len(block.data) - known_length + 1))
        known = block.span_hash(starts, starts + known_length)
    while known_length < length:
        reach = min(known_length, length - known_length)
        known, known_length = refine(known, reach), known_length + reach
    return known


def anchors(buckets: np.ndarray, width: int) -> np.ndarray:
    """For every position, where the smallest of the ``width`` buckets from there on stands; the first of equals."""
    least = (buckets & U64(0xFFFFFFFF00000000)) | np.arange(len(buckets), dtype=U64)
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        least = np.minimum(least[:-step], least[step:])
        reached += step
    return (least & U64(0xFFFFFFFF)).astype(np.int64)


def _runs(length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, done = batch.column(0).to_numpy(), 0
            for block in text_blocks(batch.column(1)):
                own = keys[done : done + len(block)]
                done += len(block)
                if len(block.data) < length:
                    continue
                buckets = bucket_ids(block, gram)
                anchor = anchors(buckets, length - gram + 1)
                text = np.repeat(np.arange(len(block)), np.diff(block.bounds))[: len(anchor)]
                inside = np.arange(len(anchor)) + length <= block.bounds[1:][text]
                opens = np.ones(len(anchor), dtype=bool)
                opens[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
                start = np.flatnonzero(opens)
                stop = np.append(start[1:], len(anchor))
                start, stop = start[inside[start]], stop[inside[start]]
                at = anchor[start]
                content = mix(block.span_hash(start, stop - 1 + length) + (at - start).astype(U64))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(buckets[at].view(np.int64)),
                        pa.array(content.view(np.int64)),
                        pa.array(own[text[start]]),
                        pa.array((start - block.bounds[text[start]]).astype(np.int32)),
                        pa.array((stop - start).astype(np.int32)),
                    ],
                    names=["anchor", "content", "key", "start", "windows"],
                )

    return runs


def _windows(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, asked, done = batch.column(0).to_numpy(), batch.column(2), 0
            for block in text_blocks(batch.column(1)):
                own, runs = keys[done : done + len(block)], asked.slice(done, len(block))
                done += len(block)
                flat = runs.flatten()
                text = np.repeat(np.arange(len(block)), runs.value_lengths().to_numpy())
                start, count = flat.field("start").to_numpy().astype(np.int64), flat.field("windows").to_numpy().astype(np.int64)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                at = np.repeat(start, count) + within
                text = np.repeat(text, count)
                ids = bucket_ids(block, length)[block.bounds[text] + at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids.view(np.int64)), pa.array(own[text]), pa.array(at.astype(np.int32))], names=["window", "key", "start"]
                )

    return windows


def repeated_spans(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``key`` and ``removed``, the maximal spans (start, stop in bytes) covered by repeated strings.

    ``texts`` has ``key`` (long) and ``text``.  Texts without such spans have no row.
    """
    checkpoint_root(texts.sparkSession)
    runs = texts.mapInArrow(_runs(length, gram), "anchor long, content long, key long, start int, windows int")
    repeated = runs.groupBy("anchor").count().where("count > 1").select("anchor")
    shared = runs.join(materialized_small(repeated), "anchor", "left_semi").checkpoint()
    one = F.struct("key", "start", "windows")
    kinds = shared.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(one).alias("one")).checkpoint()
    whole = shared.join(kinds.where("n > 1"), ["anchor", "content"], "left_semi").select("key", "start", "windows")

    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    asked = broadcast_if_small(kinds.join(mixed, "anchor", "left_semi").select("one.*").checkpoint().groupBy("key").agg(F.collect_list(F.struct("start", "windows")).alias("runs")))
    windows = texts.join(asked, "key").select("key", "text", "runs").mapInArrow(_windows(length), "window long, key long, start int")
    equal = windows.groupBy("window").count().where("count > 1").select("window")
    single = windows.join(equal, "window", "left_semi").select("key", "start", F.lit(1).alias("windows"))

    # Overlapping and touching spans of a text become one.
    spans = whole.unionByName(single).select("key", "start", (F.col("start") + F.col("windows") - 1 + length).alias("stop"))
    so_far = Window.partitionBy("key").orderBy("start", "stop")
    before = F.max("stop").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", (before.isNull() | (F.col("start") > before)).cast("int"))
    merged = opened.withColumn("span", F.sum("opens").over(so_far.rowsBetween(Window.unboundedPreceding, 0))).groupBy("key", "span").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"))


def _cut(data: Column, removed: Column) -> Column:
    """``data`` without the ``removed`` spans."""

    def keep(done: Column, span: Column) -> Column:
        kept = F.concat(done["kept"], F.substring(data, done["at"] + 1, span["start"] - done["at"]))
        return F.struct(kept.alias("kept"), span["stop"].alias("at"))

    end = F.struct(F.octet_length(data).alias("start"), F.octet_length(data).alias("stop"))
    nothing = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    return F.aggregate(F.concat(removed, F.array(end)), nothing, keep)["kept"]


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``docs`` with ``removed`` (spans of bytes, empty if none) and ``kept``, the other bytes.

    ``kept`` is binary, as a span may end inside a character.  Repeated strings
    are judged on the input, not on what is left.
    """
    base = docs.drop("removed", "kept", "_key")
    key = F.xxhash64(F.col(id_column).cast("string"), text)
    spans = repeated_spans(docs.select(key.alias("key"), F.coalesce(text, F.lit("")).alias("text")), length, gram)
    found = base.withColumn("_key", key).join(materialized_small(spans).withColumnRenamed("key", "_key"), "_key", "left").drop("_key")
    data = F.coalesce(F.col(text), F.lit("")).cast("binary")
    kept = F.when(F.col("removed").isNull(), data).otherwise(_cut(data, F.col("removed")))
    none = F.array().cast("array<struct<start: int, stop: int>>")
    return found.select("*", kept.alias("kept")).withColumn("removed", F.coalesce("removed", none))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once long repeated strings are gone.

    ``kept`` is readable text: bytes of a character that a removed span cut in two
    are replaced by U+FFFD.  ``kept_sha256`` is of the bytes as they are left.
    """
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept"),
    )

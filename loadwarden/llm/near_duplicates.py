"""Near-duplicate texts by order min-hash, verified by banded alignment.

A text is its sequence of five-word shingles, words in small letters and
punctuation aside.  Equal shingles are told apart by their occurrence number.
For each of several hash functions a text's key is made of its two smallest
shingles in the order in which they stand, so texts with the same words in
another order rarely meet.

Texts with equal word sequences are one text from the start.  Within a group of
texts that share a key all are compared with the group's ``ROUNDS`` most central
texts, those whose keys are most common; never all with all.  Two texts are
linked when the shingles matched by an alignment within a band of
diagonals are ``SIMILARITY`` or more of all their shingles.  Linked texts,
directly or through others, form a class.

That settles most groups.  Where texts of one group are still in different
classes, texts of different classes are compared if they share one of their
rarest shingles.  Of texts as similar as asked for, at least one of so many rare
shingles is shared, so no link is lost, while texts that have only a form or
boilerplate in common do not meet.  First each text is compared with one or
two texts per shingle alone, which joins the bulk of a large class; then all those
that are still in different classes are.

Comparisons that do not need each other's outcome are made in one pass, as every
pass takes a dozen shuffles however few texts are left.

Texts of fewer than five words have one shingle of all their words.  Null texts
and texts without a word are in a class of their own.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.tables import read_table
from loadwarden.llm.text import U64, WORD_BYTES, Block, mix, ngram_hash, owners, text_blocks
from loadwarden.operators.joins import materialized_small
from loadwarden.session import checkpoint_root

SHINGLE = 5
SIMILARITY = 0.8
KEYS = 8
ROUNDS = 3
HEAD_TURNS = 2
SLOTS_BITS = 18  # shingles are counted in this many bits of their hash
PAIRS = 256  # pairs whose texts are compared side by side
BAND = 0.25  # widest shift between matched shingles, as a share of the longer text


def word_hashes(texts: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in small letters, and the index of each text's first word."""
    block = texts.lowered()
    starts, ends, first = block.runs(WORD_BYTES)
    return block.span_hash(starts, ends), first


def shingles(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and the index of each text's first one; a short text has one of all its words."""
    values, at = ngram_hash(words, first, SHINGLE)
    n_words = np.diff(first)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE))
    if len(short):
        own = np.array([mix(np.add.reduce(mix(words[first[i] : first[i + 1]] + np.arange(n_words[i], dtype=U64)), keepdims=True))[0] for i in short], dtype=U64)
        at, values = np.concatenate((at, first[short])), np.concatenate((values, own))
        order = np.argsort(at, kind="stable")
        at, values = at[order], values[order]
    return values, np.searchsorted(at, first)


def occurrence_labelled(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Shingle hashes that also depend on how often the same shingle stood in the text before."""
    own = mix(values + owners(first).astype(U64))
    order = np.argsort(own, kind="stable")
    ranked = own[order]
    opens = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1]))) if len(ranked) else np.zeros(0, dtype=np.int64)
    count = np.empty(len(values), dtype=U64)
    count[order] = np.arange(len(values)) - np.repeat(opens, np.diff(np.append(opens, len(values))))
    return mix(values + count * U64(0x9E3779B97F4A7C15))


def order_keys(labelled: np.ndarray, first: np.ndarray, keys: int) -> np.ndarray:
    """``[texts, keys]`` order min-hash keys of texts that all have shingles."""
    place = np.arange(len(labelled), dtype=U64)
    out = np.empty((len(first) - 1, keys), dtype=U64)
    for k in range(keys):
        ranked = (mix(labelled + U64(k + 1)) & U64(0xFFFFFFFF00000000)) | place
        smallest = (np.minimum.reduceat(ranked, first[:-1]) & U64(0xFFFFFFFF)).astype(np.int64)
        ranked[smallest] = U64(0xFFFFFFFF00000000) | place[smallest]
        second = (np.minimum.reduceat(ranked, first[:-1]) & U64(0xFFFFFFFF)).astype(np.int64)
        early, late = np.minimum(smallest, second), np.maximum(smallest, second)
        out[:, k] = mix(mix(labelled[early] + U64(k)) + labelled[late])
    return out


def _sketch(keys: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column(0), 0
            for block in text_blocks(batch.column(1)):
                words, first = word_hashes(block)
                full = np.flatnonzero(np.diff(first))
                own = ids.slice(done, len(block)).take(pa.array(full))
                done += len(block)
                values, begin = shingles(words, first)
                begin = np.append(begin[full], len(values))
                found = order_keys(occurrence_labelled(values, begin), begin, keys) if len(full) else np.zeros((0, keys), dtype=U64)
                place = mix(np.arange(len(words), dtype=U64) - np.repeat(first[:-1], np.diff(first)).astype(U64))
                whole = [np.add.reduceat(mix(words + place * U64(odd)), first[full]) if len(full) else words for odd in (1, 3)]
                yield pa.RecordBatch.from_arrays(
                    [own, *[pa.array(w.view(np.int64)) for w in whole], pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * keys), pa.array(found.ravel().view(np.int64)))],
                    names=["id", "words_a", "words_b", "keys"],
                )

    return sketch


def aligned_similarity(left: np.ndarray, right: np.ndarray, band: float = BAND) -> float:
    """Shingles matched in order, within the band, as a share of all shingles of both texts.

    Both are occurrence-labelled, so each shingle has at most one partner, and
    the best alignment is the longest rising run of partners.
    """
    if not len(left) or not len(right):
        return 0.0
    order = np.argsort(right)
    at = np.minimum(np.searchsorted(right, left, sorter=order), len(right) - 1)
    partner = order[at]
    mine = np.flatnonzero(right[partner] == left)
    theirs = partner[mine]
    theirs = theirs[np.abs(theirs - mine) <= max(SHINGLE, band * max(len(left), len(right)))]
    if len(theirs) > 1 and (np.diff(theirs) < 0).any():
        ends: list[int] = []
        for x in theirs.tolist():
            i = bisect_left(ends, x)
            ends[i : i + 1] = [x]
        matched = len(ends)
    else:
        matched = len(theirs)
    return matched / (len(left) + len(right) - matched)


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(1 << SLOTS_BITS, dtype=np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            labelled = occurrence_labelled(*shingles(*word_hashes(block)))
            seen += np.bincount((labelled >> U64(64 - SLOTS_BITS)).astype(np.int64), minlength=len(seen))
    slots = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(seen[slots])], names=["slot", "n"])


def shingle_levels(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each slot are in the one column of ``texts``, on a logarithmic scale."""
    counts = texts.mapInArrow(_count_slots, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    levels = np.zeros(1 << SLOTS_BITS, dtype=np.uint8)
    levels[counts["slot"].to_numpy()] = np.minimum(255, 8 * np.log2(counts["n"].to_numpy()) + 1)
    return levels


def rarest(labelled: np.ndarray, first: np.ndarray, levels: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text, the place by rarity and the hash of the rarest shingles of each text.

    There are so many of each text that any other of this similarity shares one of them.
    """
    text, size = owners(first), np.diff(first)
    order = np.lexsort((labelled, levels[(labelled >> U64(64 - SLOTS_BITS)).astype(np.int64)], text))
    place = np.arange(len(labelled)) - np.repeat(first[:-1], size)
    taken = place <= (size - np.ceil(similarity * size - 1e-6))[text]
    return text[taken], place[taken], labelled[order][taken]


def _rare(levels: np.ndarray, similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for block in text_blocks(batch.column(2)):
                values, first = shingles(*word_hashes(block))
                text, place, shingle = rarest(occurrence_labelled(values, first), first, levels, similarity)
                own = batch.slice(done, len(block)).select([0, 1]).take(pa.array(text))
                done += len(block)
                size = np.diff(first)[text]
                yield pa.RecordBatch.from_arrays(
                    [*own.columns, pa.array(size.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(shingle.view(np.int64))],
                    names=["node", "root", "size", "place", "shingle"],
                )

    return rare


def rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """The rarest shingles of every ``text``, so many that similar texts share one: ``node``, ``root``, ``size``, ``place``, ``shingle``.

    Shingles that stand in texts of one ``root`` only are left out.
    """
    kinds = texts.schema["node"].dataType.simpleString()
    levels = shingle_levels(texts.select("text"))
    rare = texts.select("node", "root", "text").mapInArrow(_rare(levels, similarity), f"node {kinds}, root {kinds}, size int, place int, shingle long").checkpoint()
    return rare.join(_between_classes(rare), "shingle").checkpoint()


def _between_classes(rare: DataFrame) -> DataFrame:
    return rare.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")


def _can_be_similar(a: str, b: str, similarity: float) -> Column:
    """Whether two texts of different classes can have the similarity, if this is the rarest shingle they share.

    Then neither has another of the shared ones before it in order of rarity.
    """
    size = lambda side: F.col(f"{side}.size")
    shared = F.least(size(a) - F.col(f"{a}.place"), size(b) - F.col(f"{b}.place"))
    return (shared * (1 + similarity) >= (size(a) + size(b)) * similarity - 1e-6) & (F.col(f"{a}.root") != F.col(f"{b}.root"))


def central_pairs(grouped: DataFrame, per_group: int) -> DataFrame:
    """Each text ``a`` next to the more central ones ``b`` among the ``per_group`` most central of every ``key`` it has."""
    order = F.struct((-F.col("weight")).alias("weight"), "node")
    ranked = grouped.select("key", order.alias("own"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("own"))
    heads = ranked.withColumn("place", first).where(F.col("place") <= per_group).select("key", F.col("own").alias("head"))
    return ranked.join(heads, "key").where("head < own").select(F.col("own.node").alias("a"), F.col("head.node").alias("b")).distinct()


def pairs_with_heads(rare: DataFrame, similarity: float) -> DataFrame:
    """Each text next to ``HEAD_TURNS`` heads for every shingle and size of text; every turn has other heads.

    Heads come first in one order of all texts, so texts with many shingles in common meet the same few heads.
    """
    row = F.struct("node", "root", "size", "place")
    turns = rare.withColumn("turn", F.explode(F.array(*[F.lit(t) for t in range(HEAD_TURNS)])))
    # Texts whose sizes differ by more than the similarity have no link; the steps shift with each turn.
    step = F.floor(F.log("size") / -math.log(similarity) + F.col("turn") / HEAD_TURNS)
    sized = turns.select("turn", "shingle", step.alias("step"), row.alias("own"))
    # A shingle that is rarer than this within a text can link it to one of its own size.
    early = F.col("own.place") <= F.col("own.size") * (1 - 2 * similarity / (1 + similarity))
    order = F.struct(F.xxhash64("turn", "own.node"), "own.node")
    heads = sized.where(early).groupBy("turn", "shingle", "step").agg(F.min_by("own", order).alias("head"))
    met = sized.join(heads, ["turn", "shingle", "step"]).where(_can_be_similar("own", "head", similarity))
    return met.select(F.col("own.node").alias("a"), F.col("head.node").alias("b")).distinct()


def all_pairs(rare: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a`` < ``b`` of texts of different ``root`` that can have the similarity."""
    a, b = rare.alias("left"), rare.alias("right")
    both = (F.col("left.shingle") == F.col("right.shingle")) & (F.col("left.node") < F.col("right.node"))
    return a.join(b, both & _can_be_similar("left", "right", similarity)).select(F.col("left.node").alias("a"), F.col("right.node").alias("b")).distinct()


def _verify(similarity: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def labelled(texts: pa.Array) -> list[np.ndarray]:
        out = []
        for block in text_blocks(texts):
            values, first = shingles(*word_hashes(block))
            values = occurrence_labelled(values, first)
            out += [values[first[i] : first[i + 1]] for i in range(len(block))]
        return out

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, PAIRS) for whole in batches for at in range(0, whole.num_rows, PAIRS)):
            # A central text stands in many pairs; it is read once.
            central = batch.column(3).dictionary_encode()
            once = labelled(central.dictionary)
            pairs = zip(labelled(batch.column(2)), central.indices.to_pylist())
            near = pa.array([aligned_similarity(mine, once[c]) >= similarity for mine, c in pairs], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), near], names=["a", "b", "near"])

    return verify


def smallest_connected(edges: DataFrame, whole: bool = True) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for undirected edges ``a``, ``b``.

    If not ``whole``, ``root`` is the smallest of the nearest few nodes; it is cheaper, and
    nodes with one root are connected all the same.
    """
    both_ways = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    links = edges.select(F.explode(both_ways).alias("link")).select("link.*").checkpoint()
    roots = links.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("root")).checkpoint()
    while True:
        seen = links.join(roots, links["b"] == roots["node"]).groupBy("a").agg(F.min("root").alias("near"))
        lower = roots.join(seen, roots["node"] == seen["a"]).select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        # A root's own root is also reachable, so long chains shrink by half each time.
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("above"))
        moved = lower.join(above, "root", "left").select("node", "old", F.least("root", "above").alias("root")).checkpoint()
        roots = moved.select("node", "root")
        if not whole or not moved.where("root < old").limit(1).count():
            return roots


def _merged(roots: DataFrame, near: DataFrame, whole: bool) -> DataFrame:
    """``roots`` once the classes of each pair ``a``, ``b`` are one; if not ``whole``, of most pairs."""
    linked = near.join(roots.toDF("a", "root_a"), "a").join(roots.toDF("b", "root_b"), "b").where("root_a != root_b")
    lowest = smallest_connected(linked.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct(), whole).toDF("root", "lowest")
    return roots.join(lowest, "root", "left").select("node", F.coalesce("lowest", "root").alias("root")).checkpoint()


def near_duplicate_classes(
    docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, keys: int = KEYS, rounds: int = ROUNDS
) -> DataFrame:
    """One row per document: its id and ``class_id``, the smallest id in its class.

    A document without near-duplicates is a class of its own.  Ids must be
    comparable; rows that share an id are one document.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = texts.where("id is not null").mapInArrow(_sketch(keys), f"id {id_type}, words_a long, words_b long, keys array<bigint>").checkpoint()
    same = ["words_a", "words_b"]
    distinct = sketches.groupBy(*same).agg(F.min("id").alias("node"), F.first("keys").alias("keys"))
    keyed = distinct.select("node", F.explode("keys").alias("key"))
    common = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    grouped = keyed.join(common, "key").checkpoint()
    central = materialized_small(grouped.groupBy("node").agg(F.sum("n").alias("weight")))
    # Only texts that share a key with another are read again.
    compared = texts.join(central.select(F.col("node").alias("id")), "id").checkpoint()

    def judge(wanted: DataFrame) -> DataFrame:
        mine = compared.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        other = compared.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        read = wanted.join(mine, "a").join(other, "b").select("a", "b", "text_a", "text_b")
        return read.mapInArrow(_verify(similarity), f"a {id_type}, b {id_type}, near boolean").checkpoint()

    links = judge(central_pairs(grouped.join(central, "node"), rounds)).where("near")
    # Where this root is not the smallest of all that are connected, a group has several and is unsettled.
    roots = smallest_connected(links, whole=False)

    settled = grouped.select("key", "node").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root")).checkpoint()
    mixed = settled.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("key")
    unsettled = settled.join(mixed, "key").select("node", "root").distinct().checkpoint()
    if unsettled.limit(1).count():
        rare = rare_shingles(unsettled.join(compared, unsettled["node"] == compared["id"]), similarity)
        roots = settled.select("node", "root").distinct()
        # Heads join the texts of large classes first, at a cost in proportion to
        # their number; all pairs are left only of texts still in different classes.
        links = links.unionByName(judge(pairs_with_heads(rare, similarity)).where("near"))
        roots = _merged(roots, links, whole=False)
        placed = rare.drop("root").join(roots, "node")
        apart = placed.join(_between_classes(placed), "shingle").checkpoint()
        links = links.unionByName(judge(all_pairs(apart, similarity)).where("near"))
        roots = _merged(roots, links, whole=True)
    members = sketches.join(distinct.select(*same, "node"), same).join(roots, "node", "left")
    classes = members.groupBy("id").agg(F.min(F.coalesce("root", "node")).alias("class_id"))
    found = texts.select("id").join(classes, "id", "left")
    return found.select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each class, the one with the smallest id.

    Rows that share an id but not the text are documents of their own; of rows
    that share both one stays.  Rows without an id stay.
    """
    key, named = id_column, docs
    known = docs.where(F.col(id_column).isNotNull())
    repeated = known.groupBy(id_column).count().where("count > 1").limit(1).count()
    if repeated:
        key = "_row"
        named = docs.withColumn(key, F.when(F.col(id_column).isNotNull(), F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("text"))))
    classes = near_duplicate_classes(named, key, text, **options)
    dropped = classes.where(F.col(key) != F.col("class_id")).select(key).distinct()
    kept = named.join(materialized_small(dropped), key, "left_anti")
    if repeated:
        kept = kept.where(F.col(key).isNull()).unionByName(kept.where(F.col(key).isNotNull()).dropDuplicates([key]))
    return kept.select(docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))

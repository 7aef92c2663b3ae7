"""Aligning the tokens of two tokenizers, and counting which of them stand for each other.

Where a token of both tokenizers ends at the same byte, the text is cut; the tokens between
two cuts form a group.  Every pair of tokens in a group is linked.

A byte range of a text yields a fragment: the tokens that end in the range, an open prefix up to
the first cut, closed groups, and an open suffix after the last cut.  Fragments next to each
other compose by joining the suffix of one to the prefix of the other.  This is associative, so
the ranges of a very long document are aligned by different tasks and composed as a tree.
Neither tokenizer joins a space to the visible character before it, so a range is encoded
with the whole words at its borders and without the rest of the text.

Null and empty texts, and texts whose tokens don't give back their bytes, have no tokens.
Rows may repeat; each counts as a document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.tables import read_table, settings
from loadwarden.session import checkpoint_root, scratch_path

RANGE_BYTES = 1 << 16  # longer texts are aligned in ranges of this size
FAN_IN = 8  # fragments composed at once
BROADCAST_PAIRS = 6_000_000  # pair counts handed to every task; with more, links are joined to them

# What a byte-level vocabulary splits a text into before it merges bytes.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = re.compile(r"(?<=\S)(?= )")
_FRAGMENT = "a array<int>, b array<int>, part_a array<int>, part_b array<int>, valid boolean"
_PARTS = ("a", "b", "part_a", "part_b")
_BATCH = 100  # documents whose tokens or links are held at once


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: visible ones for themselves, then from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a sentence piece model (B), from the contents of their files."""

    def __init__(self, byte_level: str, pieces: bytes):
        described = json.loads(byte_level)
        special = {t["content"] for t in described["added_tokens"]}
        letters = _byte_letters()
        vocabulary = described["model"]["vocab"]
        # Ids follow the order in which tokens are merged, so they serve as ranks.
        self.bytes_a = {i: bytes(map(letters.__getitem__, token)) for token, i in vocabulary.items() if token not in special}
        ranks = {said: i for i, said in self.bytes_a.items()}
        self.first = tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        ]
        self.lengths_a = np.zeros(max(self.bytes_a) + 1, dtype=np.int64)
        self.lengths_a[list(self.bytes_a)] = list(map(len, self.bytes_a.values()))
        self.lengths_b = np.array(list(map(len, self.bytes_b)), dtype=np.int64)

    def encode(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """The tokens of texts that begin with a space."""
        first = map(self.first.encode_ordinary, texts)
        # The model itself puts a space before a text, but not before an empty one.
        second = self.second.encode([t[1:] for t in texts], num_threads=1)
        return zip(first, (ids or [self.second.piece_to_id("▁")] for ids in second))

    def fragment(self, text: str, low: int, high: int | None, a: list[int], b: list[int]) -> tuple:
        """The fragment of bytes ``low`` to ``high`` (the end if null) of an encoded text.

        ``part_a`` and ``part_b`` count the tokens before, between and after the cuts.
        """
        valid = b"".join([self.bytes_a[t] for t in a]) == text.encode() == b"".join([self.bytes_b[t] for t in b])
        tokens, ends = [], []
        for ids, lengths in ((np.array(a, dtype=np.int32), self.lengths_a), (np.array(b, dtype=np.int32), self.lengths_b)):
            end = np.cumsum(lengths[ids])
            inside = slice(*np.searchsorted(end, [low, end[-1] if high is None else high], side="right")) if len(end) else slice(0)
            tokens.append(ids[inside])
            ends.append(end[inside])
        cuts = np.intersect1d(*ends, assume_unique=True)
        parts = [np.diff(np.concatenate(([0], np.searchsorted(end, cuts, side="right"), [len(end)]))) for end in ends]
        return *tokens, *parts, valid


@lru_cache(maxsize=2)
def _loaded(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def compose(fragments: list[tuple]) -> tuple:
    """The fragment of a byte range from those of the ranges it is made of, in order."""
    a, b = (np.concatenate([f[k] for f in fragments]) for k in (0, 1))
    parts = []
    for k in (2, 3):
        joined = [np.asarray(fragments[0][k])]
        for f in fragments[1:]:
            last, following = joined[-1], np.asarray(f[k])
            joined[-1] = last[:-1]
            joined.append(np.concatenate(([last[-1] + following[0]], following[1:])))
        parts.append(np.concatenate(joined))
    return a, b, *parts, all(f[4] for f in fragments)


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cuts `` text`` into ranges of about ``size`` bytes, each with its words and its place in them.

    No word lies in more than two ranges, so a text without spaces is one range.
    """
    words = _WORD.split(" " + text)
    starts = np.cumsum([0, *(len(w.encode()) for w in words)])
    borders = np.arange(size, starts[-1], size)
    holder = np.searchsorted(starts, borders, side="right") - 1
    borders = borders[np.concatenate(([True], holder[1:] != holder[:-1]))] if len(borders) else borders
    for low, high in zip([0, *borders.tolist()], [*borders.tolist(), int(starts[-1])]):
        begin = int(np.searchsorted(starts, low, side="right")) - 1
        end = int(np.searchsorted(starts, high, side="left"))
        yield "".join(words[begin:end]), int(low - starts[begin]), int(high - starts[begin])


def _rows(fragments: list[tuple]) -> list[pa.Array]:
    """Fragments as Arrow columns."""
    columns = []
    for k in range(4):
        values = np.concatenate([f[k] for f in fragments]).astype(np.int32) if fragments else np.zeros(0, np.int32)
        offsets = np.cumsum([0, *(len(f[k]) for f in fragments)]).astype(np.int32)
        columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)))
    return [*columns, pa.array([bool(f[4]) for f in fragments], pa.bool_())]


def _align(files: tuple) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fragments of the last three columns, a text and its range; columns before them are kept."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _loaded(*files)
        for whole in batches:
            for batch in (whole.slice(at, _BATCH) for at in range(0, whole.num_rows, _BATCH)):
                texts, *ranges = (batch.column(k).to_pylist() for k in range(batch.num_columns - 3, batch.num_columns))
                found = _rows([known.fragment(*row, *tokens) for *row, tokens in zip(texts, *ranges, known.encode(texts))])
                kept = batch.columns[:-3]
                yield pa.RecordBatch.from_arrays([*kept, *found], names=[*batch.schema.names[: len(kept)], *_PARTS, "valid"])

    return align


def _split(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for node, (words, low, high) in enumerate(byte_ranges(text, size)):
                    columns = [[row], [node], [words], [low], [high]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["row", "node", "text", "low", "high"])

    return split


def _compose_rows(table: pa.Table) -> pa.Table:
    rows = table.sort_by("node").to_pylist()
    whole = compose([(*(np.array(r[c], dtype=np.int32) for c in _PARTS), r["valid"]) for r in rows])
    columns = [pa.array([rows[0]["row"]]), pa.array([rows[0]["node"] // FAN_IN]), *_rows([whole])]
    return pa.Table.from_arrays(columns, names=["row", "node", *_PARTS, "valid"])


def align_tokens(docs: DataFrame, byte_level: str, pieces: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, the tokens ``a`` and ``b``, and how many of each are in every group (``part_a``, ``part_b``).

    ``byte_level`` and ``pieces`` are the paths of the tokenizers' files, read once by the caller's process.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    with open(byte_level, encoding="utf-8") as f, open(pieces, "rb") as g:
        align = _align((f.read(), g.read()))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    is_long = F.octet_length("text") > RANGE_BYTES
    spaced = F.when(F.col("text") == "", "").otherwise(F.concat(F.lit(" "), "text"))
    short = texts.where(~is_long).select("id", spaced.alias("text"), F.lit(0).alias("low"), F.lit(None).cast("int").alias("high"))
    aligned = short.mapInArrow(align, f"id {id_type}, {_FRAGMENT}")

    long_texts = texts.where(is_long).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    ranges = long_texts.select("row", "text").mapInArrow(_split(RANGE_BYTES), "row long, node long, text string, low long, high long")
    schema = f"row long, node long, {_FRAGMENT}"
    fragments = ranges.repartition("row", "node").mapInArrow(align, schema).checkpoint()
    last = fragments.agg(F.max("node")).first()[0] or 0
    while last > 0:
        fragments = fragments.groupBy("row", F.expr(f"node div {FAN_IN}")).applyInArrow(_compose_rows, schema).checkpoint()
        last //= FAN_IN
    aligned = aligned.unionByName(long_texts.select("row", "id").join(fragments, "row").drop("row", "node"))
    # The empty part after the last cut goes; texts without tokens have no part at all.
    usable = F.col("valid") & (F.size("b") > 0) & (F.size("part_a") > 1)
    parts = [F.when(usable, F.slice(c, 1, F.greatest(F.size(c) - 1, F.lit(0)))).otherwise(F.array().cast("array<int>")).alias(c) for c in ("part_a", "part_b")]
    tokens = [F.when(usable, F.col(c)).otherwise(F.array().cast("array<int>")).alias(c) for c in ("a", "b")]
    return aligned.select(F.col("id").alias(id_column), *tokens, *parts)


class Links:
    """All linked token pairs of a batch of aligned documents (columns ``a``, ``b``, ``part_a``, ``part_b``)."""

    def __init__(self, columns: list[pa.Array]):
        self.a, self.b, self.size_a, self.size_b = (c.flatten().to_numpy().astype(np.int64) for c in columns)
        self.groups = columns[2].value_lengths().to_numpy().astype(np.int64)
        self.documents = len(self.groups)
        self.starts_a, self.starts_b = (np.cumsum(s) - s for s in (self.size_a, self.size_b))
        links = self.size_a * self.size_b
        within = np.arange(links.sum()) - np.repeat(np.cumsum(links) - links, links)
        wide = np.repeat(self.size_b, links)
        a = self.a[np.repeat(self.starts_a, links) + within // wide]
        b = self.b[np.repeat(self.starts_b, links) + within % wide]
        self.pair = (a << 32) | b
        self.document = np.repeat(np.repeat(np.arange(self.documents), self.groups), links)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, pair and number of links of each distinct pair in a document."""
        order = np.lexsort((self.pair, self.document))
        pair, document = self.pair[order], self.document[order]
        opens = np.flatnonzero(np.concatenate(([True], (pair[1:] != pair[:-1]) | (document[1:] != document[:-1])))) if len(pair) else np.zeros(0, np.int64)
        return document[opens], pair[opens], np.diff(np.append(opens, len(pair)))

    def written(self) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        out = np.empty(len(self.a) + len(self.b), dtype=object)
        ends_a, ends_b = self.starts_a + self.size_a, self.starts_b + self.size_b
        place_a = np.arange(len(self.a)) + np.repeat(self.starts_b, self.size_a)
        place_b = np.arange(len(self.b)) + np.repeat(ends_a, self.size_b)
        for ids, place, ends, mark in ((self.a, place_a, ends_a, "|"), (self.b, place_b, ends_b, ";")):
            last = np.zeros(len(ids), dtype=np.int64)
            last[ends - 1] = 1
            used, at = np.unique(ids * 2 + last, return_inverse=True)
            names = np.array([f"{u // 2}{mark if u % 2 else ','}" for u in used.tolist()] + [""], dtype=object)[:-1]
            out[place] = names[at]
        bounds = np.concatenate(([0], np.cumsum(self.size_a + self.size_b)))[np.cumsum(np.concatenate(([0], self.groups)))]
        tokens = out.tolist()
        return ["".join(tokens[i:j])[:-1] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (whole.slice(at, _BATCH) for whole in batches for at in range(0, whole.num_rows, _BATCH))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batches(batches):
        pairs, counts = np.unique(Links(batch.columns).distinct()[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], names=["pair", "documents"])


def count_pairs(aligned: DataFrame) -> DataFrame:
    """In how many documents each ``pair`` (A's id times 2**32 plus B's) is linked, and whether it is the ``best`` of its A token."""
    counted = aligned.select(*_PARTS).mapInArrow(_count_pairs, "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents")).checkpoint()
    highest = counted.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("most"))
    return counted.join(highest, F.shiftright("pair", 32) == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _score(pairs: np.ndarray, documents: np.ndarray, best: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batches(batches):
            links = Links(batch.columns[1:])
            at = np.searchsorted(pairs, links.pair)
            sums = [np.bincount(links.document, w[at], links.documents).astype(np.int64) if len(at) else np.zeros(links.documents, np.int64) for w in (best, documents)]
            columns = [pa.array(s) for s in (np.bincount(links.document, minlength=links.documents), *sums)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(links.written(), pa.string())], names=["id", "n_links", "n_best", "count_sum", "groups"])

    return score


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _batches(batches):
        links = Links(batch.columns[1:])
        document, pair, n = links.distinct()
        listed = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(document, np.arange(links.documents + 1)).astype(np.int32)), pa.StructArray.from_arrays([pa.array(pair), pa.array(n)], names=["pair", "n"])
        )
        yield pa.RecordBatch.from_arrays([batch.column(0), listed, pa.array(links.written(), pa.string())], names=["id", "links", "groups"])


def score_links(aligned: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``aligned`` documents with ``n_links``, how many of them are the best of their A token (``n_best``), the
    sum of their pairs' document counts (``count_sum``), and ``groups`` in writing."""
    spark = aligned.sparkSession
    counts = count_pairs(aligned).checkpoint()
    kind = aligned.schema[id_column].dataType.simpleString()
    rows = aligned.select(F.monotonically_increasing_id().alias("row"), *aligned.columns)
    sizes = [F.size(c).cast("long").alias(n) for c, n in (("a", "n_a"), ("b", "n_b"), ("part_a", "n_groups"))]
    entry = F.struct(id_column, *sizes).alias("id")
    described = f"struct<`{id_column}`: {kind}, n_a: long, n_b: long, n_groups: long>"
    if counts.count() <= BROADCAST_PAIRS:
        table = counts.orderBy("pair").toArrow()
        score = _score(*(table[c].to_numpy() for c in ("pair", "documents", "best")))
        scored = aligned.select(entry, *_PARTS).mapInArrow(score, f"id {described}, n_links long, n_best long, count_sum long, groups string")
        return scored.select("id.*", "n_links", "n_best", "count_sum", "groups")
    path = scratch_path(spark, "token-links")
    rows.select(F.struct("row", id_column, *sizes).alias("id"), *_PARTS).mapInArrow(
        _links, f"id {described.replace('struct<', 'struct<row: long, ', 1)}, links array<struct<pair: long, n: long>>, groups string"
    ).write.parquet(path)
    listed = spark.read.parquet(path).select("id.*", "links", "groups")
    linked = listed.select("row", F.inline("links")).join(counts, "pair")
    sums = linked.groupBy("row").agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum"))
    return listed.drop("links").join(sums, "row", "left").drop("row").na.fill(0, ["n_links", "n_best", "count_sum"]).select(
        id_column, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"
    )


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of both vocabularies in ``tokenizers`` (``TOKENIZER_DIR`` by default) correspond in every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, tables_dir, "documents")
    aligned, scored = (scratch_path(spark, purpose) for purpose in ("token-alignment", "token-links"))
    # Rows with all tokens of a document are large, so few of them are read, or go to a task's Python process, at once.
    with settings(spark, release_shuffles="true", rows_per_batch="250", rows_per_read="250"):
        align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).write.parquet(aligned)
        digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
        links = score_links(spark.read.parquet(aligned)).withColumn("groups_sha256", digest)
        links.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").write.parquet(scored)
    return spark.read.parquet(scored)

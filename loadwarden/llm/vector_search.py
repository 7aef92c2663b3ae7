"""Exact nearest vectors by inner product on a bit-sliced index.

Components are quantised to whole numbers.  A block of vectors is stored as bit
slices: bitmap ``b`` of component ``d`` holds bit ``b`` of that component for
all vectors of the block.  The products of a query with all vectors are summed by
adding shifted bitmaps with carry-save adders, for many queries at once, which
leaves the scores as bit slices too.  The best rows are then chosen from the most
significant slice downward, and rows that tie at the boundary are resolved by
their ids.

Every query meets every vector.  Spark deals out groups of vectors and groups of queries
and brings each pair of groups to one task, which works through it block by block, so a task's
memory does not grow with the table.  No result depends on the sizes of groups and blocks.  Vectors that are null, or that hold null or non-finite components, take
no part.  Missing components of shorter vectors count as 0.  Scores must fit 62 bits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.tables import read_table
from loadwarden.llm.text import U64

# Compared at once, within a task.
ROWS = 4_096
QUERIES = 256
# Brought to a task together.  Vectors are copied once for each group of queries and queries
# once for each group of vectors, so large groups keep the copies few.
GROUP = 65_536
GROUPS_PER_CORE = 8
SCALE = 256


def usable(vector: Column) -> Column:
    """No null, NaN or infinite component."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(finite(x), F.lit(False)))


def bit_slices(values: np.ndarray, bits: int) -> np.ndarray:
    """``[components, bits, words]`` bitmaps over the rows of ``values`` (non-negative)."""
    rows, width = values.shape
    padded = np.zeros((width, -(-rows // 64) * 64), dtype=np.int64)
    padded[:, :rows] = values.T
    planes = ((padded[:, None, :] >> np.arange(bits)[None, :, None]) & 1).astype(np.uint8)
    return np.packbits(planes, axis=2, bitorder="little").view(U64)


class SliceSum:
    """A sum of bitmaps at powers of two, kept as at most two open bitmaps for each power."""

    def __init__(self) -> None:
        self.open: list[list[np.ndarray]] = []

    def add(self, bitmap: np.ndarray, power: int) -> None:
        while True:
            while len(self.open) <= power:
                self.open.append([])
            waiting = self.open[power]
            waiting.append(bitmap)
            if len(waiting) < 3:
                return
            a, b, c = waiting
            either = a ^ b
            carry = a & b
            waiting[:] = [either ^ c]
            either &= c
            carry |= either
            bitmap, power = carry, power + 1

    def slices(self) -> list[np.ndarray | None]:
        """The sum with one bitmap for each power, None where no bit can be set."""
        power = 0
        while power < len(self.open):
            if len(self.open[power]) == 2:
                self.add(np.zeros_like(self.open[power][0]), power)
            power += 1
        return [bitmaps[0] if bitmaps else None for bitmaps in self.open]


def sliced_index(vectors: np.ndarray) -> np.ndarray:
    """The bit slices of a block of vectors, each component less its smallest value."""
    shifted = vectors - vectors.min(axis=0)
    return bit_slices(shifted, max(1, int(shifted.max()).bit_length()))


def product_slices(index: np.ndarray, queries: np.ndarray) -> list[np.ndarray | None]:
    """Bit slices ``[queries, words]`` of all inner products, each query's shifted by a constant.

    A negative weight times ``x`` is its size times the complement of ``x``, up
    to a constant of the query, so only sums of non-negative numbers occur.
    """
    size, flip = np.abs(queries), np.where(queries < 0, ~U64(0), U64(0))
    total = SliceSum()
    total.add(np.zeros((len(queries), index.shape[2]), dtype=U64), 0)
    for d in range(queries.shape[1]):
        for k in range(int(size[:, d].max()).bit_length()):
            chosen = (U64(0) - ((size[:, d] >> k) & 1).astype(U64))[:, None]
            if not chosen.any():
                continue
            for b in range(index.shape[1]):
                total.add((index[d, b] ^ flip[:, d, None]) & chosen, k + b)
    return total.slices()


def best_rows(slices: list[np.ndarray | None], allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) numbers of the ``k`` largest sums of each query; ties go to earlier rows."""
    sure, edge = np.zeros_like(allowed), allowed.copy()
    wanted = np.full(len(allowed), k, dtype=np.int64)
    for bitmap in reversed(slices):
        if bitmap is None:
            continue
        upper = edge & bitmap
        n = np.bitwise_count(upper).sum(axis=1, dtype=np.int64)
        enough = (n >= wanted)[:, None]
        sure |= np.where(enough, U64(0), upper)
        edge = np.where(enough, upper, edge & ~bitmap)
        wanted -= np.where(enough[:, 0], 0, n)
    unpacked = lambda x: np.unpackbits(x.view(np.uint8), axis=1, bitorder="little").astype(bool)
    tied = unpacked(edge)
    return np.nonzero(unpacked(sure) | (tied & (np.cumsum(tied, axis=1) <= wanted[:, None])))


def _matrix(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in order and ``floor(scale * x)`` of their vectors' components, padded with 0."""
    rows = rows.combine_chunks().sort_by("id")
    ids, vectors = rows["id"].to_numpy(), rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(ids), max(1, int(lengths.max()))), dtype=np.int64)
    components = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(float(scale) * components)
    return ids, out


def _best_of_each(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> list[np.ndarray]:
    """The ``k`` best (query id, id, score) of every query, from those of several blocks."""
    query, ids, score = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [column[rank < k] for column in (query, ids, score)]


def _compare(k: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Compares a group of vectors with a group of queries."""

    def compare(rows: pa.Table, asked: pa.Table) -> pa.Table:
        best = [np.zeros(0, dtype=np.int64)] * 3
        if rows.num_rows and asked.num_rows:
            ids, vectors = _matrix(rows, scale)
            query_ids, queries = _matrix(asked, scale)
            width = min(vectors.shape[1], queries.shape[1])
            vectors, queries = vectors[:, :width], queries[:, :width]
            for i in range(0, len(ids), ROWS):
                block_ids, block = ids[i : i + ROWS], vectors[i : i + ROWS]
                index = sliced_index(block)
                found = [tuple(best)]
                for j in range(0, len(query_ids), QUERIES):
                    some_ids, some = query_ids[j : j + QUERIES], queries[j : j + QUERIES]
                    others = np.zeros((len(some), index.shape[2] * 64), dtype=np.uint8)
                    others[:, : len(block_ids)] = some_ids[:, None] != block_ids
                    allowed = np.packbits(others, axis=1, bitorder="little").view(U64)
                    query, row = best_rows(product_slices(index, some), allowed, k)
                    found.append((some_ids[query], block_ids[row], np.einsum("ij,ij->i", some[query], block[row])))
                best = _best_of_each(found, k)
        return pa.table(best, names=["query_id", "id", "score"])

    return compare


def _grouped(rows: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
    """Each row with the number of its group, once for each group of the other side."""
    dealt = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)))
    copies = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")))
    return copies.repartition(n * n_other, "part", "query_part")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_column: str = "vec_id", vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id and ``score`` of the ``k`` best vectors for each query.

    A query is never its own result.  Equal scores go to the smaller id.
    """
    take = lambda df: df.where(usable(F.col(vector)) & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector"))
    rows, asked = take(vectors), take(queries)
    n_vectors, n_asked = rows.count(), -(-asked.count() // GROUP) or 1
    # Small tables are cut finer, so that all cores have work.
    wanted = -(-GROUPS_PER_CORE * vectors.sparkSession.sparkContext.defaultParallelism // n_asked)
    n_rows = max(-(-n_vectors // GROUP), min(-(-n_vectors // ROWS), wanted)) or 1
    left = _grouped(rows, "part", n_rows, "query_part", n_asked).groupBy("part", "query_part")
    right = _grouped(asked, "query_part", n_asked, "part", n_rows).groupBy("part", "query_part")
    found = left.cogroup(right).applyInArrow(_compare(k, scale), "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth one, out of all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))

"""Packing documents into padded batches from optimal length buckets.

Batches are padded to one length, so mixing short and long texts wastes room.
Dynamic programming over the histogram of all lengths places the boundaries of
a fixed number of buckets where total padding is least.  Documents are then
dealt to their bucket's batches, each holding as many as the token budget
allows at the bucket's length.

Null and empty texts have length 0 and are packed with the shortest.  A
document longer than the budget gets a batch of its own; none is cut or
dropped, and repeated rows are packed as often as they occur.  A batch mixes
documents in order of a hash of their id.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.mixing import count_words
from loadwarden.llm.tables import read_table
from loadwarden.session import checkpoint_root

BUCKETS = 16
TOKEN_BUDGET = 16_384


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper ends (inclusive) of at most ``buckets`` ranges with the least padding.

    ``lengths`` are distinct and ascending.  Padding is the sum over documents
    of the upper end of their range less their length.  The best last boundary
    never moves down as more lengths are covered, which halves the search range
    with every level: about ``buckets * n * log(n)`` steps for n lengths.
    """
    n = len(lengths)
    if n <= buckets:
        return [int(x) for x in lengths]
    upto = np.concatenate(([0], np.cumsum(counts.astype(np.float64))))
    least = lengths.astype(np.float64) * upto[1:]  # one range over the first i + 1 lengths; sizes fall out as a constant
    choices = []
    for _ in range(buckets - 1):
        best, choice = np.full(n, np.inf), np.zeros(n, dtype=np.int64)
        best[0] = least[0]
        todo = [(1, n - 1, 0, n - 2)]
        while todo:
            low, high, first, last = todo.pop()
            if low > high:
                continue
            i = (low + high) // 2
            cuts = np.arange(first, min(last, i - 1) + 1)
            cost = least[cuts] + lengths[i] * (upto[i + 1] - upto[cuts + 1])
            k = int(cost.argmin())
            best[i], choice[i] = cost[k], cuts[k]
            todo += [(low, i - 1, first, int(cuts[k])), (i + 1, high, int(cuts[k]), last)]
        choices.append(choice)
        least = best
    at, ends = n - 1, [int(lengths[-1])]
    for choice in reversed(choices):
        if at == 0:
            break
        at = int(choice[at])
        ends.append(int(lengths[at]))
    return ends[::-1]


def pack_documents(docs: DataFrame, id_column: str = "doc_id", text: str = "text", buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """``docs`` with ``n_tokens``, ``padded_length`` (the bucket) and ``batch``.

    The rows of a batch have one ``padded_length``, and their number times that
    length stays within ``budget``, single longer documents apart.
    """
    measured = docs.drop("n_tokens", "padded_length", "batch").withColumn("n_tokens", count_words(F.col(text)))
    histogram = measured.groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    bounds = bucket_bounds(histogram["n_tokens"].to_numpy(), histogram["count"].to_numpy(), buckets) or [0]
    ends = F.array(*[F.lit(b).cast("long") for b in bounds])
    bucketed = measured.withColumn("padded_length", F.array_min(F.filter(ends, lambda end: end >= F.col("n_tokens"))))
    # Sorted parts hold few buckets each, so only the batches at their edges stay part-filled.
    order = ["padded_length", "_order", id_column]
    dealt = bucketed.withColumn("_order", F.xxhash64(F.col(id_column).cast("string"), text)).repartitionByRange(*order).sortWithinPartitions(*order)
    room = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.lit(1), F.col("padded_length"))))
    place = F.monotonically_increasing_id()
    part, row = F.shiftright(place, 33), place.bitwiseAND(F.lit((1 << 33) - 1))
    return dealt.withColumn("batch", F.concat_ws("-", "padded_length", part, F.floor(row / room))).drop("_order")


def length_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    checkpoint_root(spark)
    return pack_documents(docs).drop("text")

"""Mixing sources to target weights by balanced sampling with the cube method.

Every source gets a target number of words.  Its documents are taken whole,
each ``target / size`` times on average: the whole part for certain, and the
fractional part with that probability.  The draws are not independent.  The
cube method moves the vector of probabilities along directions that leave the
expected number of words and of documents of a source unchanged, until nearly
all are 0 or 1, so each source lands close to its target.

Sources are split into blocks of documents that are settled side by side.  At
most two documents of a block stay undecided; they are gathered into new
blocks, round by round, until one small landing problem is left per source.

Null texts have size 0.  A null source is a source of its own.  Rows that share
id and source are drawn together, as one document.  Documents of size 0 are
taken, or not, like others and move no words.  Draws depend on ids
alone, so reruns agree.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.tables import free_name, read_table
from loadwarden.operators.joins import broadcast_if_small
from loadwarden.session import checkpoint_root

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 1_024
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES) -> DataFrame:
    """``sources`` with ``target`` words; one row per ``source`` with its ``source_size``.

    Sources in order of name, nulls last, weigh ``weights`` in turn and share
    ``share`` times all words.  None gets over ``most`` times its size; what is
    cut off is shared again by weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    # Sources are capped in order of size per weight.  A source is capped when the
    # share that it would get next to all sources before it, capped, is too much.
    limit = F.col("source_size") * float(most)
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(onward)).withColumn("capped", F.col("level") * F.col("weight") >= limit)
    common = F.min(F.when(~F.col("capped"), F.struct(F.col("source_size") / F.col("weight"), F.col("level").alias("level")))).over(everything)["level"]
    target = F.when(F.col("capped"), limit).otherwise(common * F.col("weight"))
    return level.select(*sources.columns, target.alias("target"))


def settle(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, land: bool) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum weighted by ``size``.

    Three open units at a time move along the one direction that changes
    neither sum, up or down with chances that keep every expectation, until one
    of them is settled.  At most two stay open; ``land`` draws those so that
    the words taken come near what was expected.
    """
    chance = np.clip(chance, 0.0, 1.0).tolist()
    sizes, draws = size.tolist(), rng.random(len(chance) + 4).tolist()
    tiny = 1e-9
    held: list[int] = []
    for i in range(len(chance)):
        if tiny < chance[i] < 1 - tiny:
            held.append(i)
        while len(held) == 3:
            a, b, c = held
            way = (sizes[b] - sizes[c], sizes[c] - sizes[a], sizes[a] - sizes[b])
            if not any(way):
                way = (1.0, -1.0, 0.0)
            up = min((1 - chance[k]) / w if w > 0 else chance[k] / -w for k, w in zip(held, way) if w)
            down = min(chance[k] / w if w > 0 else (1 - chance[k]) / -w for k, w in zip(held, way) if w)
            step = up if draws[i] * (up + down) < down else -down
            for k, w in zip(held, way):
                chance[k] += step * w
            still = [k for k in held if tiny < chance[k] < 1 - tiny]
            if len(still) == 3:  # rounding left the settled one just inside
                still.remove(min(still, key=lambda k: min(chance[k], 1 - chance[k])))
            held = still
    if land:
        # Choose among the ways to settle what is left: nearest to the words expected.
        expected = sum(chance[k] * sizes[k] for k in held)
        ways = [[(way >> n) & 1 for n in range(len(held))] for way in range(1 << len(held))]
        best = min(ways, key=lambda way: abs(expected - sum(t * sizes[k] for t, k in zip(way, held))))
        for k, taken in zip(held, best):
            chance[k] = float(taken)
    closed = np.array(chance)
    return np.where(closed <= tiny, 0.0, np.where(closed >= 1 - tiny, 1.0, closed))


def _settle_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["order", "id"], kind="stable")
    rng = np.random.default_rng(int(rows["order"].iloc[0]) & (2**63 - 1))
    last = bool(rows["blocks"].iloc[0] <= 1)
    return rows.assign(chance=settle(rows["chance"].to_numpy(), rows["size"].to_numpy(dtype=float), rng, last))


def draw(units: DataFrame, most_blocks: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``units`` with every ``chance`` settled to 0 or 1.

    ``units`` has ``id``, ``source``, ``size``, ``order`` (a hash of the id),
    ``chance`` and ``blocks``, the number of blocks of the source, at most
    ``most_blocks``.
    """
    checkpoint_root(units.sparkSession)
    rest, settled = units, []
    while True:
        dealt = rest.withColumn("block", F.pmod(F.xxhash64("order", "blocks"), "blocks"))
        drawn = dealt.groupBy("source", "block").applyInPandas(_settle_block, dealt.schema).drop("block").checkpoint()
        settled.append(drawn.where("chance in (0, 1)"))
        if most_blocks <= 1:
            return reduce(DataFrame.unionByName, settled)
        rest = drawn.where("chance not in (0, 1)").withColumn("blocks", F.ceil(F.col("blocks") * 2 / block_rows))
        most_blocks = -(-most_blocks * 2 // block_rows)


def plan_mix(
    docs: DataFrame,
    id_column: str = "doc_id",
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    most: int = MOST_COPIES,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How often to take each document: one row for each id and source.

    Columns: the id, the source, ``size``, ``source_size``, ``target`` (of the
    source), ``copies`` and ``taken`` (words, repeats counted).
    """
    checkpoint_root(docs.sparkSession)
    named = docs.select(F.col(id_column).alias("id"), F.col(source).cast("string").alias("source"), count_words(F.col(text)).alias("size"))
    units = named.groupBy("id", "source").agg(F.sum("size").alias("size")).checkpoint()
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.ceil(F.count("*") / block_rows).alias("blocks"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "_source").checkpoint()
    most_blocks = targets.agg(F.max("blocks")).first()[0] or 1
    mean = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    ready = (
        units.join(broadcast_if_small(targets), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumns({"order": F.xxhash64(F.col("id").cast("string"), "source"), "sure": F.floor(mean), "chance": mean - F.floor(mean)})
    )
    copies = F.col("sure") + F.col("chance").cast("long")
    drawn = draw(ready, most_blocks, block_rows).withColumn("copies", copies)
    return drawn.select(F.col("id").alias(id_column), F.col("source").alias(source), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mix_documents(docs: DataFrame, id_column: str = "doc_id", source: str = "source", text: str = "text", **options) -> DataFrame:
    """``docs`` with every row as often as :func:`plan_mix` takes it; the columns stay as they are."""
    plan = plan_mix(docs, id_column, source, text, **options).where("copies > 0")
    of_id, of_source, copies, copy = (free_name(docs, name) for name in ("of_id", "of_source", "copies", "copy"))
    plan = plan.select(F.col(id_column).alias(of_id), F.col(source).alias(of_source), F.col("copies").alias(copies))
    same = F.col(id_column).eqNullSafe(F.col(of_id)) & F.col(source).cast("string").eqNullSafe(F.col(of_source))
    taken = docs.join(broadcast_if_small(plan), same).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
    return taken.select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents: the words that the mix takes of each one."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")

"""Licence notices in texts, found by voting over alignment diagonals.

Words are compared in small letters, punctuation aside.  Every word 3-gram of
a text that also stands in a licence template is joined to its places there.
A hit at word ``a`` of the text and ``b`` of the template votes for the
diagonal ``a - b``; an unaltered notice puts all its votes on one diagonal, and
inserted or dropped words only shift later votes to a neighbouring one, so
neighbours are merged.  A merged span counts when the words it matches cover
enough of the template.

Exact templates must match word for word.  Null and empty texts
have no words and no labels.  Each input row gives one result row, repeated
rows and null ids included.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.tables import read_table
from loadwarden.llm.text import U64, Block, byte_table, ngram_hash, owners, text_blocks

GRAM = 3
SLACK = 6  # words by which neighbouring diagonals may differ
COVERAGE = 0.8
WORDS = byte_table((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))  # after lowering ASCII capitals


@dataclass(frozen=True)
class Template:
    """A notice and the label it gives; an ``exact`` one must match word for word."""

    label: str
    text: str
    exact: bool = False


PHRASES = (
    Template("mit", "under the mit license", exact=True),
    Template("apache-2", "apache license version 2", exact=True),
    Template("cc-by-nc", "cc by nc", exact=True),
)

# Wording of common public licence notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    Template("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    Template("gpl-3", "licensed under the gnu general public license version 3", exact=True),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    Template("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Template("agpl-3", "licensed under the gnu affero general public license version 3", exact=True),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    Template("unlicense", "this is free and unencumbered software released into the public domain"),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    Template("reserved", "all rights reserved no part of this publication may be reproduced"),
)


def _grams(texts: Block) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    block = texts.lowered()
    starts, ends, first = block.runs(WORDS)
    hashes, at = ngram_hash(block.span_hash(starts, ends), first, GRAM)
    return block, starts, ends, first, hashes, at


def _gram_text(block: Block, starts: np.ndarray, ends: np.ndarray, at: int) -> str:
    return b" ".join(block.data[starts[at + k] : ends[at + k]].tobytes() for k in range(GRAM)).decode(errors="replace")


def template_grams(templates: tuple[Template, ...]) -> tuple[list[tuple], np.ndarray]:
    """Rows (gram, template number, label, exact, words in the template, position), and the sorted gram hashes."""
    rows, hashes = [], [np.zeros(0, dtype=U64)]
    for number, template in enumerate(templates):
        block, starts, ends, _, values, at = _grams(next(text_blocks(pa.array([template.text]))))
        if not len(at):
            raise ValueError(f"a template needs at least {GRAM} words: {template.text!r}")
        hashes.append(values)
        rows += [(_gram_text(block, starts, ends, i), number, template.label, template.exact, len(starts), int(i)) for i in at]
    return rows, np.unique(np.concatenate(hashes))


def _scan(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (row, id, n_words, null, null) for each text and (row, null, null, at, gram) for each gram of a template.

    Hashes only spare the join grams that stand in no template; the join compares the words.
    """
    near = np.zeros(1 << 16, dtype=bool)
    near[(known >> U64(48)).astype(np.int64)] = True

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids, done = batch.column(0).to_numpy(), batch.column(1), 0
            for texts in text_blocks(batch.column(2)):
                block, starts, ends, first, hashes, at = _grams(texts)
                own, own_ids = rows[done : done + len(block)], ids.slice(done, len(block))
                done += len(block)
                found = np.flatnonzero(near[(hashes >> U64(48)).astype(np.int64)])
                found = at[found[np.isin(hashes[found], known)]]
                text = owners(first)[found]
                none = pa.nulls(len(block), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate((own, own[text]))),
                        pa.concat_arrays([own_ids, pa.nulls(len(found), ids.type)]),
                        pa.concat_arrays([pa.array(np.diff(first)), pa.nulls(len(found), pa.int64())]),
                        pa.concat_arrays([none, pa.array(found - first[text])]),
                        pa.concat_arrays([pa.nulls(len(block), pa.string()), pa.array([_gram_text(block, starts, ends, i) for i in found], pa.string())]),
                    ],
                    names=["row", "id", "n_words", "at", "gram"],
                )

    return scan


def find_notices(docs: DataFrame, templates: tuple[Template, ...], id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: its ``id``, ``n_words`` and ``notices``.

    ``notices`` is an array of (template, label, first_word, coverage) for every
    verified span; ``template`` is the number in ``templates``.
    """
    spark = docs.sparkSession
    rows, known = template_grams(templates)
    places = spark.createDataFrame(rows, "gram string, template int, label string, exact boolean, size int, position int")
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.col(text).alias("text"))
    id_type = numbered.schema["id"].dataType.simpleString()
    hits = numbered.mapInArrow(_scan(known), f"row long, id {id_type}, n_words long, at long, gram string")
    votes = hits.join(F.broadcast(places), "gram", "left").repartition("row")
    own = [F.first("id", ignorenulls=True).alias("id"), F.max("n_words").alias("n_words")]
    diagonals = votes.groupBy("row", "template", "label", "exact", "size", (F.col("at") - F.col("position")).alias("diagonal")).agg(
        *own, F.collect_set("position").alias("positions")
    )
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(along) > SLACK)
    spans = (
        diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("row", "template", "label", "exact", "size", "span")
        .agg(*own, F.min("diagonal").alias("diagonal"), F.array_distinct(F.flatten(F.collect_list("positions"))).alias("positions"))
    )
    matched = F.array_distinct(F.flatten(F.transform("positions", lambda p: F.sequence(p, p + (GRAM - 1)))))
    coverage = F.size(matched) / F.col("size")
    verified = F.when(coverage >= F.when(F.col("exact"), 1.0).otherwise(COVERAGE), F.struct("template", "label", F.col("diagonal").alias("first_word"), coverage.alias("coverage")))
    return spans.withColumn("notice", verified).groupBy("row").agg(*own, F.sort_array(F.collect_list("notice")).alias("notices")).drop("row")


def scan_licenses(docs: DataFrame, phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The licence labels of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of
    ``phrases``; ``labels`` adds those of longer notices.  ``score`` is the best
    coverage of a template, 0 without any; ``notices`` lists all spans.
    """
    base = F.filter("notices", lambda n: n["template"] < len(phrases))
    joined = lambda spans: F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda n: n["label"]))), ",")
    starts = F.transform("base", lambda n: n["first_word"])
    return (
        find_notices(docs, phrases + notices, id_column, text)
        .withColumn("base", base)
        .select(
            F.col("id").alias(id_column),
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min(starts).alias("first_word"),
            F.array_max(starts).alias("last_word"),
            joined(F.col("base")).alias("base_labels"),
            joined(F.col("notices")).alias("labels"),
            F.coalesce(F.array_max(F.transform("notices", lambda n: n["coverage"])), F.lit(0.0)).alias("score"),
            "notices",
        )
    )


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).drop("notices")

"""Removing passages that an earlier document already has, found by phrase automata.

A window is ``WINDOW`` consecutive words.  Words lose their place when they are in a
window that also starts in a document with a smaller id.

1. *Confirm.*  Of all ``GRAM``-word phrases in a window the one with the smallest hash is
   its anchor, so equal windows have equal anchors in equal places.  Neighbouring windows
   with one anchor are one run of text, a single row.  Runs whose anchor only one document
   has are unique and leave.  If all runs with an anchor are equal, they recur as a whole;
   where they differ, at the edges of passages, their windows are compared one by one.
   Runs that always follow each other are one passage, up to the whole text of a copy.
2. *Compile.*  Documents are dealt to shards of about ``SHARD_RUNS`` runs.  A shard gets those
   passages that its own documents can hold, each once, and compiles them into an Aho-Corasick
   automaton.  So an automaton is as small as its shard, and a passage that a third of all
   documents share is one entry in each.
3. *Stream.*  The documents of a shard then pass through its automaton one after the other.
   It reports every occurrence of every passage.

Null and empty texts have no words.  Rows without an id keep everything and take nothing from
others.  Rows that share an id don't take from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwarden.llm.repeated_spans import anchors
from loadwarden.llm.tables import read_table, shuffles_released
from loadwarden.llm.text import NOT_SPACE, U64, Block, mix, ngram_hash, owners, sequence_hash, text_blocks
from loadwarden.operators.joins import broadcast_if_small
from loadwarden.session import checkpoint_root, scratch_path

WINDOW = 50
GRAM = 20
SHARD_RUNS = 15_000
_DIGITS = 128  # symbols of each kind in an automaton; a node looks through its children one by one

_RUN = "doc long, anchor long, run long, sides long"
_PASSAGE = "run long, first long, last long, phrase string, windows array<struct<a: long, b: long>>"
_FOUND = "id long, n_words long, removed array<struct<start: int, stop: int>>, kept string"


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = block.runs(NOT_SPACE)
    return block.span_hash(starts, ends), first


def runs_of_windows(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring windows with one anchor: the run's text, anchor, first word and the end of its last word."""
    grams, _ = ngram_hash(words, np.array([0, len(words)]), GRAM)
    if len(words) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return none, grams[:0], none, none
    anchor = anchors(grams, WINDOW - GRAM + 1)
    text = owners(first)[: len(anchor)]
    inside = np.arange(len(anchor)) + WINDOW <= first[1:][text]
    opens = np.ones(len(anchor), dtype=bool)
    opens[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(opens)
    stop = np.append(start[1:], len(anchor)) - 1 + WINDOW
    kept = inside[start]
    start, stop = start[kept], stop[kept]
    return text[start], grams[anchor[start]], start, stop


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, done = batch.column(0).to_numpy(), 0
        for block in text_blocks(batch.column(1)):
            own = ids[done : done + len(block)]
            done += len(block)
            words, first = _words(block)
            text, anchor, start, stop = runs_of_windows(words, first)
            run = sequence_hash(words, start, stop)
            before, after = np.zeros_like(run), np.zeros_like(run)
            same = text[1:] == text[:-1]
            before[1:][same], after[:-1][same] = run[:-1][same], run[1:][same]
            columns = [own[text], *[x.view(np.int64) for x in (anchor, run, mix(mix(before) + after))]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc", "anchor", "run", "sides"])


def _passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts the wanted runs out of the documents, joining those that always stand side by side."""
    for batch in batches:
        done = 0
        for block in text_blocks(batch.column(1)):
            asked = batch.slice(done, len(block))
            done += len(block)
            words, first = _words(block)
            text, _, start, stop = runs_of_windows(words, first)
            run = sequence_hash(words, start, stop).view(np.int64).tolist()
            starts = np.arange(max(0, len(words) - WINDOW + 1))
            # Windows meet those of the whole corpus, so they are told apart by 128 bits.
            window_a, window_b = (sequence_hash(w, starts, starts + WINDOW).view(np.int64) for w in (words, mix(words + U64(1))))
            bounds = np.searchsorted(text, np.arange(len(block) + 1))
            rows = []
            for i, (doc, whole, wanted) in enumerate(zip(*(asked.column(k).to_pylist() for k in range(3)))):
                left = {w["run"]: w for w in wanted}
                spoken, open_run = None, None
                for r in range(bounds[i], bounds[i + 1]):
                    known = left.pop(run[r], None)
                    if known is None:
                        open_run = None
                        continue
                    spoken = spoken or whole.encode().split()
                    if open_run and open_run["enclosed"] and known["enclosed"]:
                        rows[-1][2] = stop[r]
                    else:
                        rows.append([(run[r], doc, known["last"]), start[r], stop[r], known["mixed"], spoken, first[i]])
                    open_run = known
            out = []
            for head, begin, end, mixed, spoken, offset in rows:
                hashes = range(begin, end - WINDOW + 1) if mixed else ()
                phrase = b" ".join(spoken[begin - offset : end - offset]).decode()
                out.append((*head, phrase, [{"a": int(window_a[w]), "b": int(window_b[w])} for w in hashes]))
            yield pa.RecordBatch.from_pylist([dict(zip(_PASSAGE_SCHEMA.names, row)) for row in out], schema=_PASSAGE_SCHEMA)


_PASSAGE_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in ("run", "first", "last")],
        ("phrase", pa.string()),
        ("windows", pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))),
    ]
)


def _stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once; smaller than a checkpoint, which isn't compressed."""
    path = scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def window_runs(texts: DataFrame) -> DataFrame:
    """The runs of windows of ``id`` and ``text``."""
    return texts.where("id is not null").mapInArrow(_runs, _RUN)


def recurring_passages(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Passages of several documents: ``run`` is the hash of the run they begin with, ``phrase`` their text.

    ``first`` is the smallest document that has any of the passage, and ``earliest``, where it is
    not null, lists the windows (``at``) that recur, each with its own smallest document.
    """
    kinds = runs.groupBy("anchor", "run").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), (F.min("sides") == F.max("sides")).alias("enclosed")
    )
    shared = runs.groupBy("anchor").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), (F.min("run") < F.max("run")).alias("mixed"))
    wanted = kinds.join(shared.where("low < high").select("anchor", "mixed"), "anchor")
    # Runs are joined to a longer passage if they stand between the same neighbours everywhere,
    # and if their windows occur nowhere else.
    run = F.struct("run", "last", "mixed", (F.col("enclosed") & ~F.col("mixed")).alias("enclosed"))
    asked = wanted.groupBy(F.col("first").alias("id")).agg(F.collect_list(run).alias("wanted")).checkpoint()
    # While their ids are few enough to broadcast, only the documents asked for are shuffled.
    ids = broadcast_if_small(asked.select("id"))
    cut = texts.join(ids, "id", "left_semi").join(asked, "id").select("id", "text", "wanted").mapInArrow(_passages, _PASSAGE)
    passages = _stored(cut.withColumn("passage", F.monotonically_increasing_id()), "phrases")

    windows = passages.where(F.size("windows") > 0).select("passage", "first", "last", F.posexplode("windows").alias("at", "window"))
    windows = windows.select("passage", "first", "last", "at", "window.*")
    recur = windows.groupBy("a", "b").agg(F.min("first").alias("earliest"), F.max("last").alias("latest")).where("earliest < latest")
    inside = windows.join(recur, ["a", "b"]).groupBy("passage").agg(
        F.collect_list(F.struct("at", F.col("earliest").alias("first"))).alias("earliest"), F.min("earliest").alias("low")
    )
    whole = passages.where((F.size("windows") == 0) & (F.col("first") < F.col("last"))).select("run", "phrase", "first")
    partly = passages.where(F.size("windows") > 0).select("passage", "run", "phrase").join(inside, "passage")
    return whole.unionByName(partly.select("run", "phrase", F.col("low").alias("first"), "earliest"), allowMissingColumns=True)


class PhraseFinder:
    """An Aho-Corasick automaton over words.

    Each word is written as a few digits, so that no node has many children; digits of
    different places differ, so a match begins and ends with whole words.
    """

    def __init__(self, phrases: list[tuple[list[bytes], object]]):
        vocabulary = sorted({word for words, _ in phrases for word in words})
        self.width = 1
        while _DIGITS**self.width < len(vocabulary):
            self.width += 1
        self.codes = {word: self._code(i) for i, word in enumerate(vocabulary)}
        self.unknown = "\0" * self.width
        self.automaton = ahocorasick.Automaton()
        for words, value in phrases:
            self.automaton.add_word("".join([self.codes[w] for w in words]), (len(words), value))
        if phrases:
            self.automaton.make_automaton()

    def _code(self, i: int) -> str:
        return "".join(chr(1 + k * _DIGITS + i // _DIGITS**k % _DIGITS) for k in range(self.width))

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, object]]:
        """Start, stop and value of every phrase in ``words``."""
        if self.codes:
            code = self.codes.get
            for end, (length, value) in self.automaton.iter("".join([code(w, self.unknown) for w in words])):
                stop = (end + 1) // self.width
                yield stop - length, stop, value


def _covered(finder: PhraseFinder, words: list[bytes], doc: int) -> list[tuple[int, int]]:
    """The spans of ``words`` in windows that a smaller document has."""
    spans = []
    for start, stop, (first, earliest) in finder.find(words):
        if earliest is None:
            if first < doc:
                spans.append((start, stop))
        else:
            spans += [(start + w["at"], start + w["at"] + WINDOW) for w in earliest if w["first"] < doc]
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, stop))
    return merged


_FOUND_SCHEMA = pa.schema(
    [
        ("id", pa.int64()),
        ("n_words", pa.int64()),
        ("removed", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))),
        ("kept", pa.string()),
    ]
)
_ROWS = 500  # documents handed back at once


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come shard by shard, a shard's passages before its documents."""
    at, phrases, finder, out = None, [], None, []
    for batch in batches:
        for small in (batch.slice(k, _ROWS) for k in range(0, batch.num_rows, _ROWS)):
            for shard, is_text, doc, text, first, earliest in zip(*(c.to_pylist() for c in small.columns)):
                if shard != at:
                    at, phrases, finder = shard, [], None
                words = (text or "").encode().split()
                if not is_text:
                    phrases.append((words, (first, earliest)))
                    continue
                finder = finder or PhraseFinder(phrases)
                phrases = []
                gone = [] if doc is None else _covered(finder, words, doc)
                kept, done = [], 0
                for start, stop in gone:
                    kept += words[done:start]
                    done = stop
                kept += words[done:]
                spans = [{"start": start, "stop": stop} for start, stop in gone]
                out.append({"id": doc, "n_words": len(words), "removed": spans, "kept": b" ".join(kept).decode()})
            yield pa.RecordBatch.from_pylist(out, schema=_FOUND_SCHEMA)
            out = []


def remove_repeated_phrases(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id (an integer), ``n_words``, the ``removed`` spans of words and the text ``kept``.

    ``kept`` has single spaces between its words.  Windows are judged on the input, not on what is left.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text).alias("text"))
    with shuffles_released(docs.sparkSession):
        runs = _stored(window_runs(texts), "phrase-runs")
        shards = runs.count() // SHARD_RUNS + 1
        passages = recurring_passages(texts, runs)
    shard_of = lambda doc: F.pmod(F.xxhash64(doc), F.lit(shards)).alias("shard")
    held = runs.groupBy(shard_of("doc"), "run").agg(F.max("doc").alias("latest"))
    dealt = held.join(passages, "run").where("first < latest")
    rows = dealt.select("shard", F.lit(False).alias("is_text"), F.lit(None).cast("long").alias("id"), F.col("phrase").alias("text"), "first", "earliest")
    whole = texts.select(shard_of("id"), F.lit(True).alias("is_text"), "id", "text")
    together = rows.unionByName(whole, allowMissingColumns=True).repartition("shard").sortWithinPartitions("shard", "is_text")
    return together.mapInArrow(_stream, _FOUND).withColumnRenamed("id", id_column)


def repeated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps once passages of earlier documents are gone."""
    cleaned = remove_repeated_phrases(read_table(spark, tables_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cleaned.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"), "kept")

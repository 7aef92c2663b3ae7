"""Language of texts, word by word, with a linear-chain conditional random field.

Words are runs of letters.  Affixes, byte trigrams and the word itself (the
lexicon) vote for each language with learned weights, and learned transition
weights say how readily one language follows another.  The forward-backward
algorithm turns both into the probability of every language at every word, so
a quotation inside a text of another language is labelled as what it is.  Each
line of a text is a chain of its own.  The language of a text is the one with the largest expected number of words.

The field is fitted on at most ``per_language`` labelled texts of each
language, those with the smallest id hashes.  As labels exist for whole texts
only, spans of other languages are spliced into the training texts, which is
what teaches the transitions.  Prediction reads every text whole.

A text that is null or has no letter gets ``und`` and the score 0.  With no
labelled text at all every text gets ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwarden.llm.tables import read_table, with_fields
from loadwarden.llm.text import U64, Block, byte_table, owners, struct_of, text_blocks

PER_LANGUAGE = 120
UNDETERMINED = "und"
BUCKETS = 1 << 16
LETTERS = byte_table((0x61, 0x7A), (0x80, 0xFF))  # after lowering ASCII capitals
NOT_NEWLINE = ~byte_table(0x0A)
AFFIXES = 5  # prefixes and suffixes of two and three bytes, and the whole word
CHAIN_WORDS = 200  # words of a training chain
BLOCK_BYTES = 1 << 19  # many chains advance together


@dataclass(frozen=True)
class LanguageModel:
    """``weights[language, feature group, bucket]`` and ``transitions[from, to]``."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


@dataclass
class Words:
    """The feature buckets of all words of a block; trigram buckets stand at their first byte."""

    affixes: np.ndarray  # [AFFIXES, words]
    trigrams: np.ndarray  # [bytes]
    starts: np.ndarray
    stops: np.ndarray  # one past the last byte at which a trigram of the word starts
    first: np.ndarray


def word_features(texts: Block) -> Words:
    block = texts.lowered()
    starts, ends, first = block.runs(LETTERS)
    spans = [(starts, np.minimum(starts + n, ends)) for n in (2, 3)]
    spans += [(np.maximum(ends - n, starts), ends) for n in (2, 3)] + [(starts, ends)]
    affixes = np.stack([(block.span_hash(*s) >> U64(48)).astype(np.int32) for s in spans])
    data = np.concatenate((block.data, np.zeros(2, dtype=np.uint8))).astype(np.uint32)
    trigrams = (data[:-2] << np.uint32(16)) | (data[1:-1] << np.uint32(8)) | data[2:]
    trigrams = (trigrams * np.uint32(2654435761)) >> np.uint32(16)
    return Words(affixes, trigrams, starts, np.maximum(ends - 2, starts), first)


def word_votes(words: Words, weights: np.ndarray) -> np.ndarray:
    """Summed weights ``[languages, words]``."""
    votes = np.empty((len(weights), words.affixes.shape[1]))
    total = np.zeros(len(words.trigrams) + 1)
    for language, groups in enumerate(weights):
        np.cumsum(groups[AFFIXES][words.trigrams], dtype=np.float64, out=total[1:])
        votes[language] = total[words.stops] - total[words.starts]
        for group in range(AFFIXES):
            votes[language] += groups[group][words.affixes[group]]
    return votes


def chain_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the words of all chains by place in the chain, longest chains first.

    Returns word numbers and ``steps``: place ``t`` holds those from
    ``steps[t]`` to ``steps[t + 1]``.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    first = np.concatenate(([0], np.cumsum(lengths)))[:-1]
    ordered = lengths[longest_first]
    place = np.arange(ordered.sum()) - np.repeat(np.cumsum(ordered) - ordered, ordered)
    word = np.repeat(first[longest_first], ordered) + place
    steps = np.concatenate(([0], np.cumsum(np.bincount(place)))) if len(place) else np.zeros(1, dtype=np.int64)
    return word[np.argsort(place, kind="stable")], steps


def forward_backward(votes: np.ndarray, steps: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability ``[languages, words]`` of each language at each word, and expected transition counts.

    ``votes`` has the words in chain order.
    """
    emit = np.exp(votes - votes.max(axis=0))
    move = np.exp(transitions)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    n = len(steps) - 1
    for t in range(n):
        now = emit[:, steps[t] : steps[t + 1]]
        if t:
            now = now * (move.T @ ahead[:, steps[t - 1] : steps[t - 1] + now.shape[1]])
        ahead[:, steps[t] : steps[t + 1]] = now / now.sum(axis=0)
    moved = np.zeros_like(move)
    for t in range(n - 1, 0, -1):
        right = emit[:, steps[t] : steps[t + 1]] * back[:, steps[t] : steps[t + 1]]
        right /= right.sum(axis=0)
        here = slice(steps[t - 1], steps[t - 1] + right.shape[1])
        back[:, here] = move @ right
        left = ahead[:, here]
        moved += (left / (left * back[:, here]).sum(axis=0)) @ right.T
    likely = ahead * back
    return likely / likely.sum(axis=0), moved * move


def _spliced(texts: list[bytes], labels: np.ndarray, languages: int) -> tuple[list[bytes], list[list[tuple[int, int]]]]:
    """Each text with a span of a text in another language put in, and (bytes, label) of its parts."""
    rng = np.random.default_rng(0)
    out, parts = [], []
    for text, label in zip(texts, labels):
        words = text.split(b" ")
        pieces = [(text, int(label))]
        other = int(rng.integers(len(texts)))
        if languages > 1 and labels[other] != label:
            guest = texts[other].split(b" ")
            at, begin = int(rng.integers(len(words) + 1)), int(rng.integers(len(guest)))
            span = guest[begin : begin + int(rng.integers(8, 64))]
            pieces = [(b" ".join(words[:at]), int(label)), (b" ".join(span), int(labels[other])), (b" ".join(words[at:]), int(label))]
        out.append(b" ".join(p for p, _ in pieces))
        parts.append([(len(p) + 1, k) for p, k in pieces])
    return out, parts


def fit_language_model(texts: list[str], names: list[str], rounds: int = 12, rate: float = 0.3, decay: float = 1e-3) -> LanguageModel:
    """Fit by adaptive gradient steps on the likelihood of the labels of all words."""
    languages = tuple(sorted(set(names)))
    weights = np.zeros((len(languages), AFFIXES + 1, BUCKETS), dtype=np.float32)
    transitions = np.zeros((len(languages), len(languages)))
    labels = np.array([languages.index(n) for n in names], dtype=np.int64)
    mixed, parts = _spliced([t.encode() for t in texts], labels, len(languages))
    bounds = np.concatenate(([0], np.cumsum([len(t) for t in mixed]))).astype(np.int64)
    words = word_features(Block(np.frombuffer(b"".join(mixed), dtype=np.uint8), bounds))
    if not len(words.starts):
        return LanguageModel(languages, weights, transitions)
    lengths, truth = [], np.empty(len(words.starts), dtype=np.int64)
    for i, pieces in enumerate(parts):
        own = slice(words.first[i], words.first[i + 1])
        ends = bounds[i] + np.cumsum([n for n, _ in pieces])
        truth[own] = np.array([k for _, k in pieces])[np.searchsorted(ends[:-1], words.starts[own], side="right")]
        n = int(own.stop - own.start)
        lengths += [CHAIN_WORDS] * (n // CHAIN_WORDS) + [n % CHAIN_WORDS] * (n % CHAIN_WORDS > 0)
    order, steps = chain_order(np.array(lengths))
    wanted = np.eye(len(languages))[:, truth]
    same_chain = np.ones(len(truth), dtype=bool)
    same_chain[np.cumsum(lengths)[:-1]] = False
    seen = np.zeros_like(transitions)
    np.add.at(seen, (truth[:-1][same_chain[1:]], truth[1:][same_chain[1:]]), 1)
    inside = words.stops - words.starts
    at = np.repeat(words.starts - np.concatenate(([0], np.cumsum(inside)[:-1])), inside) + np.arange(inside.sum())
    trigrams, trigram_word = words.trigrams[at], np.repeat(np.arange(len(inside)), inside)
    squares, moved_squares = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(rounds):
        likely, moved = forward_backward(word_votes(words, weights)[:, order], steps, transitions)
        wrong = wanted.copy()
        wrong[:, order] -= likely
        for language in range(len(languages)):
            gap = wrong[language]
            gradient = [np.bincount(words.affixes[g], weights=gap, minlength=BUCKETS) for g in range(AFFIXES)]
            gradient.append(np.bincount(trigrams, weights=gap[trigram_word], minlength=BUCKETS))
            gradient = np.stack(gradient) - decay * len(truth) / BUCKETS * weights[language]
            squares[language] += gradient**2
            weights[language] += rate * gradient / np.sqrt(squares[language])
        gradient = seen - moved - decay * transitions
        moved_squares += gradient**2
        transitions += rate * gradient / np.sqrt(moved_squares)
    return LanguageModel(languages, weights, transitions)


def train_language_model(docs: DataFrame, id_column: str = "doc_id", text: str = "text", lang: str = "lang", per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on at most ``per_language`` labelled texts of each language."""
    rows = docs.select(F.col(id_column).alias("_id"), F.col(lang).alias("_lang"), F.col(text).alias("_text")).where("_lang is not null and _id is not null and _text is not null")
    ranked = rows.select("_id", "_lang", F.xxhash64(F.col("_id").cast("string")).alias("_order"))
    smallest = Window.partitionBy("_lang").orderBy("_order", "_id")
    chosen = ranked.withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= per_language).select("_id", "_lang", "_order")
    sample = rows.join(F.broadcast(chosen.distinct()), ["_id", "_lang"]).select("_order", "_lang", "_text").toArrow()
    sample = sample.sort_by([("_order", "ascending"), ("_lang", "ascending"), ("_text", "ascending")])
    return fit_language_model(sample["_text"].to_pylist(), sample["_lang"].to_pylist())


def _label_blocks(texts: pa.Array, model: LanguageModel) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: expected words per text and language, the label of each word, and ``first``."""
    for block in text_blocks(texts, BLOCK_BYTES):
        words = word_features(block)
        line_starts, line_ends, _ = block.runs(NOT_NEWLINE)
        order, steps = chain_order(np.searchsorted(words.starts, line_ends) - np.searchsorted(words.starts, line_starts))
        likely, _ = forward_backward(word_votes(words, model.weights)[:, order], steps, model.transitions)
        labels = np.empty(len(order), dtype=np.int64)
        labels[order] = likely.argmax(axis=0)
        owner = owners(words.first)[order]
        mass = np.column_stack([np.bincount(owner, weights=likely[k], minlength=len(block)) for k in range(len(model.languages))])
        yield mass, labels, words.first


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang_pred``, ``score`` and ``spans`` of a text.

    ``score`` is the share of words expected to be in the predicted language;
    ``spans`` lists the runs of words of one language with their first word.
    """
    names = np.array(model.languages, dtype=object)

    @F.arrow_udf("lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>")
    def predict(texts: pa.Array) -> pa.Array:
        best, scores, n_spans = [np.zeros(0, dtype=object)], [np.zeros(0)], [np.zeros(1, dtype=np.int64)]
        langs, firsts, sizes = [np.zeros(0, dtype=object)], [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        for mass, labels, first in _label_blocks(texts, model):
            best.append(names[mass.argmax(axis=1)])
            scores.append(mass.max(axis=1) / np.maximum(1e-9, mass.sum(axis=1)))
            opens = np.ones(len(labels), dtype=bool)
            opens[1:] = labels[1:] != labels[:-1]
            opens[first[:-1][first[:-1] < first[1:]]] = True
            at = np.flatnonzero(opens)
            owner = owners(first)[at]
            langs.append(names[labels[at]])
            firsts.append(at - first[owner])
            sizes.append(np.diff(np.append(at, len(labels))))
            n_spans.append(np.bincount(owner, minlength=len(first) - 1))
        spans = struct_of({"lang": pa.array(np.concatenate(langs), pa.string()), "first_word": pa.array(np.concatenate(firsts).astype(np.int32)), "n_words": pa.array(np.concatenate(sizes).astype(np.int32))})
        offsets = pa.array(np.cumsum(np.concatenate(n_spans)).astype(np.int32))
        return struct_of({"lang_pred": pa.array(np.concatenate(best), pa.string()), "score": pa.array(np.concatenate(scores)), "spans": pa.ListArray.from_arrays(offsets, spans)})

    return predict(text)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``spans``."""
    fields = ["lang_pred", "score", "spans"]
    none = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("array<struct<lang: string, first_word: int, n_words: int>>").alias("spans"))
    if not model.languages:
        return with_fields(docs, none, fields)
    labelled = with_fields(docs, language_of(F.col(text), model), fields)
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return labelled.withColumns({"lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNDETERMINED), "score": F.when(known, F.col("score")).otherwise(0.0), "spans": F.when(known, F.col("spans"))})


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a field fitted on two thirds of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, tables_dir, "documents")
    model = train_language_model(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Repeated phrases against a search through all windows in plain Python."""

import random
import re

import pytest

from loadwarden.llm import repeated_phrases
from loadwarden.llm.repeated_phrases import PhraseFinder, remove_repeated_phrases
from tests.llm.rows import documents, odd_texts, prose

WINDOW = repeated_phrases.WINDOW


def _expected(rows):
    """n_words, removed words and the kept text of every (id, text)."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    smallest = {}
    for i, words in split:
        for k in range(len(words) - WINDOW + 1) if i is not None else ():
            key = tuple(words[k : k + WINDOW])
            smallest[key] = min(i, smallest.get(key, i))
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - WINDOW + 1) if i is not None else ():
            if smallest[tuple(words[k : k + WINDOW])] < i:
                gone |= set(range(k, k + WINDOW))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=repr)


def _found(docs):
    rows = remove_repeated_phrases(docs).collect()
    return sorted(((r["doc_id"], r["n_words"], sum(s["stop"] - s["start"] for s in r["removed"]), r["kept"]) for r in rows), key=repr)


def _shared_passages(seed):
    """Documents made of shared pieces, some cut short, altered or moved, with differing spaces."""
    rng = random.Random(seed)
    pieces = [prose(rng.randrange(10**6), rng.choice([30, 49, 50, 51, 80, 200])).split() for _ in range(8)]
    texts = []
    for _ in range(60):
        words = []
        for piece in rng.sample(pieces, rng.randrange(1, 4)):
            low = rng.choice([0, 0, rng.randrange(len(piece))])
            part = piece[low : rng.choice([len(piece), rng.randrange(low, len(piece)) + 1])]
            if rng.random() < 0.3:
                part = [w if rng.random() > 0.02 else "altered" for w in part]
            words += part + prose(rng.randrange(10**6), rng.randrange(20)).split()
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[:5]


@pytest.mark.parametrize("seed, shard_runs", [(1, 15_000), (2, 40), (3, 7)])
def test_equals_search_through_all_windows(spark, monkeypatch, seed, shard_runs):
    monkeypatch.setattr(repeated_phrases, "SHARD_RUNS", shard_runs)
    texts = _shared_passages(seed)
    ids = random.Random(seed).sample(range(1000), len(texts))
    assert _found(documents(spark, texts, ids)) == _expected(list(zip(ids, texts)))


def test_odd_rows(spark):
    texts = odd_texts() + ["same " * 300, "same " * 120, "word joined here " * 60, "word joined here " * 70]
    assert _found(documents(spark, texts)) == _expected(list(enumerate(texts)))


def test_null_and_repeated_ids(spark):
    texts = [prose(1, 90)] * 5 + [prose(2, 70)] * 2
    ids = [None, 3, 3, None, 8, 5, 5]
    assert _found(documents(spark, texts, ids)) == _expected(list(zip(ids, texts)))


def test_empty_table(spark):
    assert _found(documents(spark, ["a"]).limit(0)) == []


def test_finder_keeps_words_apart():
    words = [str(i).encode() for i in range(20_000)]
    finder = PhraseFinder([(words[i : i + 3], i) for i in range(0, 19_000, 7)])
    text = [b"new", *words[7:12], b"11", *words[14:17]]
    assert list(finder.find(text)) == [(1, 4, 7), (7, 10, 14)]

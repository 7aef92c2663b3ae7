"""Operators that compare or arrange whole corpora, against plain versions on small rows."""

import hashlib
import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from loadwarden.llm.mixing import count_words, mix_documents, plan_mix, settle, source_targets
from loadwarden.llm.near_duplicates import aligned_similarity, drop_near_duplicates, near_duplicate_classes
from loadwarden.llm.packing import bucket_bounds, pack_documents
from loadwarden.llm.repeated_spans import remove_repeats, repeated_text
from loadwarden.llm import vector_search
from loadwarden.llm.vector_search import nearest
from tests.llm.rows import documents, odd_texts, prose


def _kept(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(t, dtype=np.uint8)[~gone]))
    return out


def test_repeated_spans_equal_brute_force(spark):
    shared, other = prose(5, 12), prose(6, 9)
    texts = [f"{prose(i, 5)} {shared} {prose(i + 50, 3)}" for i in range(8)]
    texts += [other + prose(7, 2) + other, "ab" * 60, "é" * 70, shared[:39], shared[:40], None, "", "x", shared, shared]
    rows = {r["doc_id"]: bytes(r["kept"]) for r in remove_repeats(documents(spark, texts), length=40, gram=30).collect()}
    assert [rows[i] for i in range(len(texts))] == _kept(texts, 40)


def test_repeated_spans_of_odd_rows(spark):
    texts = odd_texts()
    rows = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts)).collect()}
    assert [hashlib.sha256(rows[i]["kept"]).digest() for i in range(10)] == [hashlib.sha256(t).digest() for t in _kept(texts, 400)]
    assert rows[8]["removed"] == [(0, len(texts[8]))]


def test_cleaned_texts_are_returned(spark, tmp_path):
    shared = prose(5, 80)
    # In the last two texts, made up for this, the repeat begins inside a character, as é and ũ share their last byte.
    texts = [f"first {shared}", f"{shared} second", "short", None, "é" + "a" * 400, "ũ" + "a" * 400]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r["doc_id"]: r for r in repeated_text(spark, str(tmp_path)).collect()}
    left = _kept(texts, 400)
    assert [rows[i]["kept"] for i in range(len(texts))] == [t.decode(errors="replace") for t in left]
    assert [rows[i]["kept_sha256"] for i in range(len(texts))] == [hashlib.sha256(t).hexdigest() for t in left]
    assert [rows[i]["kept"] for i in range(4)] == ["first ", " second", "short", ""]
    assert rows[4]["kept"] == rows[5]["kept"] == "\ufffd"


def _edited(text, seed, edits):
    words, rng = text.split(), np.random.default_rng(seed)
    for i in rng.choice(len(words), edits, replace=False):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def _similar(texts, pairs=None):
    """The pairs of texts that share 0.8 or more of their five-word shingles in order."""
    words = [t.split() for t in texts]
    grams = [np.array([hash(tuple(w[i : i + 5])) for i in range(len(w) - 4)]) for w in words]
    pairs = itertools.combinations(range(len(texts)), 2) if pairs is None else pairs
    return [(a, b) for a, b in pairs if aligned_similarity(grams[a], grams[b]) >= 0.8]


def test_near_duplicates_form_classes(spark):
    base = prose(3, 300)
    texts = [base] + [_edited(base, i, 4) for i in range(40)] + [base.upper() + "!", _edited(base, 99, 120)] + [prose(i, 200) for i in range(100, 110)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    assert {i for i, c in found.items() if c == 0} == set(range(42))
    assert all(found[i] == i for i in range(42, len(texts)))


def test_copies_of_texts_on_one_form_are_found(spark):
    form, n = prose(1, 240), 150
    own = [f"{form} {prose(1000 + i, 60)}" for i in range(n)]
    texts = own + [_edited(t, i, 5) for i, t in enumerate(own)]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()}
    similar = _similar(texts)
    assert all((i, i + n) in similar for i in range(n))
    assert [(a, b) for a, b in similar if found[a] != found[b]] == []
    assert len(set(found.values())) == n


def test_texts_on_one_form_take_few_jobs(spark):
    form = prose(1, 240)
    own = [f"{form} {prose(1000 + i, 60)}" for i in range(60)]
    docs = documents(spark, own + [_edited(t, i, 5) for i, t in enumerate(own)])
    context = spark.sparkContext
    context.setJobGroup("texts on one form", "counted")
    try:
        assert near_duplicate_classes(docs).select("class_id").distinct().count() == 60
        assert len(context.statusTracker().getJobIdsForGroup("texts on one form")) <= 170
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_successive_versions_stay_linked(spark):
    texts = []
    for chain in range(60):
        texts.append(prose(chain, 300))
        for version in range(1, 10):
            texts.append(_edited(texts[-1], 100 * chain + version, 5))
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents(spark, texts)).collect()}
    neighbours = [(i, i + 1) for i in range(len(texts) - 1) if i % 10 < 9]
    similar = _similar(texts, neighbours)
    assert len(similar) > 500
    assert [(a, b) for a, b in similar if found[a] != found[b]] == []


def test_near_duplicates_of_odd_rows(spark):
    docs = documents(spark, odd_texts() + ["no id", "repeated id", "repeated id"], [*range(10), None, 20, 20])
    rows = [(r["doc_id"], r["class_id"]) for r in near_duplicate_classes(docs).collect()]
    assert sorted(rows, key=str) == sorted([(i, 8 if i == 9 else i) for i in range(10)] + [(None, None), (20, 20), (20, 20)], key=str)
    assert sorted((r["doc_id"] for r in drop_near_duplicates(docs).collect()), key=str) == sorted([*range(9), None, 20], key=str)


def test_a_repeated_id_drops_only_the_copy(spark):
    texts = [prose(1, 80), prose(1, 80), prose(2, 80), prose(3, 80), prose(3, 80)]
    kept = drop_near_duplicates(documents(spark, texts, [1, 7, 7, 7, 7])).collect()
    assert sorted((r["doc_id"], r["text"]) for r in kept) == sorted([(1, texts[0]), (7, texts[2]), (7, texts[3])])


def _best(vectors, query, k=5):
    quantised = {i: [np.floor(256 * np.float64(x)) for x in v] for i, v in vectors.items()}
    scores = [(-int(sum(a * b for a, b in zip(quantised[query], v))), i) for i, v in quantised.items() if i != query]
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k])]


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = {i: [float(np.float32(x)) for x in rng.normal(size=6)] for i in range(150)}
    vectors |= {i: vectors[3] for i in range(150, 170)} | {170: [0.0] * 6, 171: [0.5, -0.5]}
    left_out = [(200, None), (201, [1.0, None]), (202, [float("nan")]), (203, [float("inf")])]
    table = spark.createDataFrame(list(vectors.items()) + left_out, "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 10 = 0 or vec_id > 168")).collect()
    asked = [i for i in vectors if i % 10 == 0 or i > 168]
    assert {r["query_id"] for r in found} == set(asked)
    for query in asked:
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query) == _best(vectors, query)
    assert nearest(table.where("vec_id < 3"), table.where("vec_id = 0")).count() == 2
    assert nearest(table.limit(0), table.limit(0)).count() == 0


def test_vector_search_over_many_groups_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP", 40)
    monkeypatch.setattr(vector_search, "ROWS", 16)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(1)
    vectors = {i: [float(np.float32(x)) for x in rng.integers(-2, 3, size=4) / 2] for i in range(130)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    found = nearest(table, table.where("vec_id % 2 = 0")).collect()
    assert len(found) == 65 * 5
    for query in range(0, 130, 2):
        assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == query) == _best(vectors, query)


def _shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, total, free = {}, share * sum(sizes.values()), set(names)
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > most * sizes[s]}
        target |= {s: most * sizes[s] for s in over} if over else {s: level * weight[s] for s in free}
        free = free - over if over else set()
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 100, "c": 100}, {"a": 5, "b": 900, "c": 40, "d": 300, None: 70}, {"a": 0, "b": 10}])
def test_targets_are_shared_out_like_step_by_step(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(table).collect()}
    assert found == pytest.approx(_shared_out(sizes))


def test_settling_keeps_both_sums():
    rng = np.random.default_rng(4)
    chance, size = rng.random(500), rng.integers(1, 900, 500).astype(float)
    settled = settle(chance, size, rng, land=False)
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert settled.sum() == pytest.approx(chance.sum()) and settled @ size == pytest.approx(chance @ size)


def test_mix_comes_near_its_targets_and_repeats(spark):
    texts = [prose(i, 20 + i % 70) for i in range(900)] + [None, "", None]
    docs = documents(spark, texts, [*range(900), 900, None, None])
    plan = plan_mix(docs, block_rows=64)
    rows = plan.collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, plan_mix(docs, block_rows=64).collect()), key=str)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    for source in ("s", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == pytest.approx(own[0]["target"], rel=0.02)
    mixed = mix_documents(docs, block_rows=64)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(count_words(F.col("text")))).first()[0] == sum(r["taken"] for r in rows)


def test_bucket_bounds_have_the_least_padding():
    rng = np.random.default_rng(1)
    padding = lambda lengths, counts, ends: sum(c * (min(e for e in ends if e >= x) - x) for x, c in zip(lengths, counts))
    for _ in range(40):
        lengths = np.sort(rng.choice(60, rng.integers(1, 10), replace=False))
        counts, buckets = rng.integers(1, 9, len(lengths)), int(rng.integers(1, 5))
        ends = bucket_bounds(lengths, counts, buckets)
        ways = itertools.combinations(lengths[:-1], min(buckets, len(lengths)) - 1)
        assert len(ends) <= buckets
        assert padding(lengths, counts, ends) == min(padding(lengths, counts, [*way, lengths[-1]]) for way in ways)


def test_batches_stay_within_budget(spark):
    docs = documents(spark, [prose(i, i % 90) for i in range(400)] + odd_texts())
    rows = pack_documents(docs, buckets=5, budget=500).collect()
    assert len(rows) == 410
    batches = {}
    for r in rows:
        batches.setdefault(r["batch"], []).append(r)
    for batch in batches.values():
        (length,) = {r["padded_length"] for r in batch}
        assert all(r["n_tokens"] <= length for r in batch) and (len(batch) == 1 or len(batch) * length <= 500)


def test_documents_without_language_labels_stay(spark, tmp_path):
    docs = documents(spark, ["plain words", "слова", "|| ## 12", "", None]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_identified(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1]


def test_pipeline_stages_take_odd_and_empty_tables(spark, tmp_path):
    texts = odd_texts() + [prose(i, 70) for i in range(20)]
    for name, rows in (("odd", texts), ("empty", [])):
        docs = documents(spark, rows)
        for stage, step in corpus_pipeline.STAGES:
            path = str(tmp_path / name / stage)
            step(spark, docs, str(tmp_path)).write.parquet(path)
            kept = spark.read.parquet(path)
            assert stage == "packing" or kept.columns == docs.columns
            docs = kept
        assert (docs.count() > 0) == bool(rows)

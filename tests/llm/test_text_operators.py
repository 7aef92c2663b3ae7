"""Quality, language, licence and privacy operators on small rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwarden.llm.language import fit_language_model, identify_languages, train_language_model
from loadwarden.llm.licenses import scan_licenses
from loadwarden.llm.pseudonyms import KEY_SETTING, feistel, pseudonymize, release_key
from loadwarden.llm.quality_classifier import score_documents, train_quality_model
from loadwarden.llm.quality_rules import judge_documents, target_log_ratio
from tests.llm.rows import documents, odd_texts, prose


def _plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_equal_plain_python(spark):
    texts = odd_texts()
    docs = documents(spark, texts)
    judged = judge_documents(docs, target_log_ratio(docs, docs.where("doc_id = 8"))).collect()
    assert len(judged) == len(texts)
    for row in judged:
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == _plain_counts(texts[row["doc_id"]])
        assert row["base_failed"] == (row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"])
        assert not (row["kept"] and row["base_failed"])


def test_text_unlike_the_trusted_one_is_refused(spark):
    good = [re.sub(r"\d", "", prose(i, 80)) for i in range(30)]
    bad = [" ".join(f"w{i} |" for i in range(60)) for _ in range(3)]
    docs = documents(spark, good + bad)
    judged = judge_documents(docs, target_log_ratio(docs, docs.where("doc_id < 20")))
    assert {r["doc_id"] for r in judged.where("kept").collect()} == set(range(30))


def test_classifier_learns_and_scores_odd_rows(spark):
    texts = [prose(i, 60) if i % 3 else " ".join(["spam !!"] * 30) for i in range(90)]
    docs = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(60)] + [(61, None), (None, 1)], "doc_id long, quality int")
    scored = score_documents(docs, train_quality_model(docs, labels))
    rows = scored.collect()
    assert scored.columns.count("score") == 1 and len(rows) == 100
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in rows if 60 <= r["doc_id"] < 90)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_classifier_without_both_classes(spark, labels, score):
    docs = documents(spark, ["a b", "c d", None])
    model = train_quality_model(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {round(r["score"], 6) for r in score_documents(docs, model).collect()} == {score}


ENGLISH = "the house and the garden with other things of that street where they were".split()
GERMAN = "der garten und das haus mit anderen dingen auf dieser strasse nicht weit von hier".split()


def _said(words, seed, n=60):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(words, n))


def test_language_of_texts_and_of_spans(spark):
    texts = [_said(w, i) for i in range(30) for w in (ENGLISH, GERMAN)]
    model = fit_language_model(texts, ["en", "de"] * 30)
    mixed = _said(ENGLISH, 98, 40) + " " + _said(GERMAN, 99, 20)
    asked = documents(spark, [_said(GERMAN, 70), mixed, None, "", "12 !! |", *odd_texts()])
    found = {r["doc_id"]: r for r in identify_languages(asked, model).collect()}
    assert len(found) == 15
    assert [found[i]["lang_pred"] for i in range(5)] == ["de", "en", "und", "und", "und"]
    assert found[2]["score"] == 0
    parts = found[1]["spans"]
    assert (parts[0]["lang"], parts[-1]["lang"]) == ("en", "de") and abs(parts[-1]["first_word"] - 40) <= 2
    assert sum(p["n_words"] for p in parts) == 60


def test_language_without_labelled_text(spark):
    docs = documents(spark, ["some text", None]).withColumn("lang", F.lit(None).cast("string"))
    assert {r["lang_pred"] for r in identify_languages(docs, train_language_model(docs)).collect()} == {"und"}


def test_license_phrases_and_altered_notices(spark):
    notice = "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software and associated documentation files"
    texts = ["Used under the MIT License. Again UNDER-THE-MIT license", f"x y {notice} z", "under the mit", *odd_texts()]
    rows = {r["doc_id"]: r for r in scan_licenses(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["labels"], rows[0]["score"]) == (2, 1, 6, "mit", 1.0)
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["base_labels"], rows[1]["labels"]) == (0, None, "", "mit")
    assert 0.8 <= rows[1]["score"] <= 1
    assert all(rows[i]["labels"] == "" and rows[i]["score"] == 0 for i in range(2, len(texts)))


def _luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in twice) % 10 == 0


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data.
    text = "card 4111 1111 1111 1111, not 4111111111111112; +1 (672) 555-0196; 10.0.0.7 not 300.1.1.1; born 28.02.1987, not 1987-02-30; a.b@mail.example.org"
    rows = {r["doc_id"]: r for r in pseudonymize(documents(spark, [text, text + "!", *odd_texts()]), "key").collect()}
    new = rows[0]["text"]
    assert rows[1]["text"] == new + "!" and rows[0]["n_replaced"] == 5
    shape = lambda s: re.sub(r"\d", "9", re.sub(r"\d+\.\d+\.\d+\.\d+", "ip", s.rpartition("; ")[0]))
    assert shape(new) == shape(text)
    card = re.search(r"card ([\d ]+),", new)[1]
    assert _luhn(card.replace(" ", "")) and card != "4111 1111 1111 1111"
    assert "4111111111111112" in new and "300.1.1.1" in new and "1987-02-30" in new and "a.b@mail" not in new
    assert [rows[i + 2]["text"] for i in range(10)] == odd_texts()


def test_numbers_side_by_side_are_all_replaced(spark):
    # Made-up personal data; each bracket holds a value that must not stay.
    marked = [
        "[4111 1111 1111 1111] 12/27", "[4111111111111111] 123", "12 [4111 1111 1111 1111]", "[555-123-4567] [555-987-6543]",
        "1234 567 [4111 1111 1111 1111] [4111-1111-1111-1111] 99", "[4111 1111 1111 1111] [2021-03-04]", "[4111 1111 1111 1111] [555.123.4567]",
        "[41111111 11111111] 12/27", "[4111111111111111] [10.0.0.7]", "1 2 3 4 5 6 7 8 9 1 2 3 4",
    ]
    rows = {r["doc_id"]: r for r in pseudonymize(documents(spark, [re.sub(r"[\[\]]", "", t) for t in marked]), "key").collect()}
    for i, t in enumerate(marked):
        values = re.findall(r"\[(.*?)\]", t)
        assert rows[i]["n_replaced"] == len(values), (t, rows[i]["text"])
        assert not [v for v in values if v in rows[i]["text"]]
        assert re.fullmatch(re.sub(r"\\\[.*?\\\]", r"[\\d .-]+", re.escape(t)), rows[i]["text"]), (t, rows[i]["text"])


def test_rows_of_plain_numbers_stay(spark):
    # Made-up numbers.
    rng = random.Random(5)
    texts = [" ".join(str(rng.randrange(1000)) for _ in range(12)) for _ in range(1000)]
    texts.append(" ".join(str(rng.randrange(100)) for _ in range(20_000)))
    rows = {r["doc_id"]: r for r in pseudonymize(documents(spark, texts), "key").collect()}
    assert sum(rows[i]["text"] != t for i, t in enumerate(texts)) <= 1


def test_address_of_many_parts_and_clashing_columns(spark):
    # Made-up personal data.
    docs = documents(spark, ["a@" + "b." * 20_000 + "org", "x a@b.org"]).withColumns({"old_values": F.lit(1), "_new": F.lit(2)})
    rows = {r["doc_id"]: r for r in pseudonymize(docs, "key").collect()}
    assert re.fullmatch(r"u[0-9a-f]{32}@example\.com", rows[0]["text"]) and rows[1]["text"].startswith("x u")
    assert (rows[0]["old_values"], rows[0]["_new"]) == (1, 2)


def test_key_comes_from_the_session(spark):
    given = spark.conf.get(KEY_SETTING, None)
    try:
        spark.conf.unset(KEY_SETTING)
        own = release_key(spark)
        assert len(own) == 64 and release_key(spark) == own
        spark.conf.set(KEY_SETTING, "mine")
        assert release_key(spark) == "mine"
    finally:
        spark.conf.unset(KEY_SETTING) if given is None else spark.conf.set(KEY_SETTING, given)


def test_common_numbers_dates_and_addresses_are_replaced(spark):
    # Made-up personal data; the second list fails the checks and stays.
    values = [
        "03/14/1985", "14/03/1985", "3/4/1985", "123-45-6789", "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "+44 20 7946 0958", "+442079460958", "+49 (0)30 123456",
        "+15551234567", "2001:db8::8a2e:370:7334", "fe80::1", "2001:0db8:0000:0000:0000:8a2e:0370:7334", "josé@example.com", "maría@example.com", "анна@пример.рф",
    ]
    kept = ["13/32/1985", "000-12-3456", "GB83 WEST 1234 5698 7654 32", "std::vector", "12:30:45", "1/2", "+44"]
    rows = {r["doc_id"]: r for r in pseudonymize(documents(spark, [f"see {v} USD" for v in values + kept]), "key").collect()}
    new = [re.fullmatch("see (.*) USD", rows[i]["text"])[1] for i in range(len(values + kept))]
    assert new[len(values) :] == kept
    for i, v in enumerate(values):
        assert new[i] != v and rows[i]["n_replaced"] == 1, (v, new[i])
    assert new[0] == new[1] and new[10] == new[12]
    assert re.fullmatch(r"\d{3}-\d\d-\d{4}", new[3]) and re.fullmatch(r"\+44 \d\d \d{4} \d{4}", new[6]) and new[7] == new[6].replace(" ", "")
    for iban in (new[4], new[5]):
        plain = iban.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert all("@example.com" in e and e.isascii() for e in new[13:16])


def test_feistel_is_a_permutation(spark):
    pairs = spark.range(7 * 12).select((F.col("id") / 12).cast("long").alias("a"), (F.col("id") % 12).alias("b"))
    moved = pairs.select(feistel(F.col("a"), F.col("b"), F.lit(7).cast("long"), F.lit(12).cast("long"), "k", "t").alias("m")).select("m.*").collect()
    assert sorted((r["a"], r["b"]) for r in moved) == [(a, b) for a in range(7) for b in range(12)]


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    results = [
        judge_documents(none, target_log_ratio(none, labels)),
        score_documents(none, train_quality_model(none, labels)),
        identify_languages(none, train_language_model(none)),
        scan_licenses(none),
        pseudonymize(none, "k"),
    ]
    assert [r.count() for r in results] == [0] * 5

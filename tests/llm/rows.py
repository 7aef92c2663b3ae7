"""Small made-up documents, odd ones included."""

import random

WORDS = "river stone market garden winter letter bridge window silver candle harbour meadow forest engine pocket".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, size string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(n))


def odd_texts() -> list:
    """Null, empty, blank, symbols only, one word, repeated lines, a text of 60,000 words, equal texts."""
    same = prose(1, 90)
    return [None, "", " \t\n", "|| ##", "one", "a b c\na b c\n\na b c", "é" * 500, prose(2, 60_000), same, same]


def documents(spark, texts, ids=None):
    """A table with columns whose names clash with results."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en" if n % 2 else None, "s" if n % 3 else None, None, "mine", "big") for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)

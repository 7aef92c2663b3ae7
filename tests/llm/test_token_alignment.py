"""Aligned tokens against whole texts encoded at once and compared in plain Python."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from loadwarden.llm import token_alignment
from loadwarden.llm.token_alignment import Tokenizers, align_tokens, score_links
from tests.llm.rows import documents, odd_texts, prose

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
WHOLE = Tokenizer.from_file(FILES[0])
WHOLE.encode_special_tokens = True
ODD = ["<|endoftext|> <s> </s> <unk>", "  two  spaces \n\n and  lines\t\ttabs  ", "naïve 東京 に 行く 🙂🙂 ok", "a▁b", " x 　 y  z", "don't we'll 123456 ...", "\x00 \x1c a", " ", "\n", "ﬁne ½ Å"]


@pytest.fixture(scope="module")
def known():
    with open(FILES[0], encoding="utf-8") as f, open(FILES[1], "rb") as g:
        return Tokenizers(f.read(), g.read())


def _groups(known, text):
    """Groups of (A ids, B ids) of a whole text."""
    if not text:
        return []
    a, b = WHOLE.encode(" " + text, add_special_tokens=False).ids, known.second.encode(text)
    said = [[known.bytes_a[t] for t in a], [known.bytes_b[t] for t in b]]
    if any(b"".join(s) != (" " + text).encode() for s in said):
        return []
    ends = [[sum(map(len, s[: i + 1])) for i in range(len(s))] for s in said] if len(a) < 2000 else [_ends(s) for s in said]
    both, groups, i, j = set(ends[0]) & set(ends[1]), [], 0, 0
    for end in sorted(both):
        n, m = ends[0].index(end, i) + 1, ends[1].index(end, j) + 1
        groups.append((a[i:n], b[j:m]))
        i, j = n, m
    return groups


def _ends(parts):
    total, out = 0, []
    for p in parts:
        total += len(p)
        out.append(total)
    return out


def _expected(known, texts):
    all_groups = [_groups(known, t) for t in texts]
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in all_groups]
    count = Counter(pair for pairs in links for pair in set(pairs))
    most = {}
    for (x, _), n in count.items():
        most[x] = max(n, most.get(x, 0))
    write = lambda groups: ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
    return [
        (i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(p), sum(count[x] == most[x[0]] for x in p), sum(count[x] for x in p), write(g))
        for i, (g, p) in enumerate(zip(all_groups, links))
    ]


def _texts():
    rng = random.Random(5)
    mixed = ["".join(rng.choice(["word", " ", "  ", "\n", "é", "東", "'s", "1", ".", "\t", "Tokenization", " the", "🙂"]) for _ in range(200)) for _ in range(20)]
    return ODD + mixed + [t[:3000] if t else t for t in odd_texts()] + [prose(3, 700)]


@pytest.mark.parametrize("range_bytes, pairs", [(1 << 16, 10**6), (50, 10**6), (7, 0)])
def test_equals_whole_texts(spark, known, monkeypatch, range_bytes, pairs):
    monkeypatch.setattr(token_alignment, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", pairs)
    texts = _texts()
    scored = score_links(align_tokens(documents(spark, texts), *FILES).checkpoint())
    assert sorted(map(tuple, scored.collect())) == _expected(known, texts)


def test_empty_table(spark):
    assert score_links(align_tokens(documents(spark, ["a"]).limit(0), *FILES)).count() == 0


def test_null_and_repeated_ids(spark):
    rows = score_links(align_tokens(documents(spark, ["a b", "a b", None], [None, None, 4]), *FILES).checkpoint()).collect()
    assert sorted((r["doc_id"] is None, r["n_groups"], r["count_sum"]) for r in rows) == [(False, 0, 0), (True, 2, 4), (True, 2, 4)]

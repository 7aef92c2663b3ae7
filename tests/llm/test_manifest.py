"""The Merkle manifest against a plain tree built in Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from loadwarden.llm.manifest import build_manifest, folded_root, leaf_digest, proof_digest
from tests.llm.rows import documents, odd_texts, prose


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """The root of a list of digests and, for each, its siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 3 * 3
            proofs[i] += [d for k, d in enumerate(nodes[run : run + 3], run) if k != place]
            at[i] = place // 3
        nodes = [_h(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


def _expected(rows):
    value = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r: _h(*[value(r[c]) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    groups = {}
    for r in rows:
        groups.setdefault(r["source"], []).append((r["doc_id"], leaf(r)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        groups[s].sort(key=lambda x: (x[0] is not None, x[0] or 0, x[1]))
        trees[s] = _tree([d for _, d in groups[s]])
    root, above = _tree([trees[s][0] for s in order])
    out = []
    for s, upper in zip(order, above):
        for (i, d), own in zip(groups[s], trees[s][1]):
            out.append((i, d, trees[s][0], root, _h(*own, *upper)))
    return sorted(out, key=repr)


def _found(manifest):
    rows = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest().alias("p"), (folded_root("leaf") == F.col("root")).alias("ok")).collect()
    assert all(r["ok"] for r in rows)
    return sorted((tuple(r)[:5] for r in rows), key=repr)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 10, 40])
def test_equals_a_plain_tree(spark, n):
    texts = (odd_texts() + [prose(i, 5) for i in range(40)])[:n]
    docs = documents(spark, texts)
    assert _found(build_manifest(docs)) == _expected(docs.collect())


def test_null_and_repeated_ids(spark):
    docs = documents(spark, ["a", "b", "b", None, "c", "d", "a"], [None, 1, 1, 1, None, 7, None])
    assert _found(build_manifest(docs)) == _expected(docs.collect())


def test_one_source_and_many(spark):
    docs = documents(spark, [prose(i, 3) for i in range(30)])
    for source in (F.lit("all"), F.lit(None).cast("string"), F.concat(F.lit("é"), F.col("doc_id"))):
        changed = docs.withColumn("source", source)
        assert _found(build_manifest(changed)) == _expected(changed.collect())


def test_names_changed_documents(spark):
    docs = documents(spark, [f"line {i}\nnext" for i in range(20)])
    now = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    manifest = build_manifest(docs, now=leaf_digest(text=now))
    assert {r["doc_id"] for r in manifest.where(folded_root("now") != F.col("root")).collect()} == {0, 4, 8, 12, 16}


def test_empty_table(spark):
    assert build_manifest(documents(spark, ["a"]).limit(0)).count() == 0

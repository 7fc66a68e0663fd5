"""Merkle proofs against a tree that is built whole."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from barlake.llm import manifest

FIELDS = ["doc_id", "lang", "text"]


def _digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(r):
    return _digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[c] for c in FIELDS)))


def _tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([_digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def _path(levels, at):
    found = []
    for level in levels[:-1]:
        beside = at ^ 1
        found.append("<" + level[beside] if beside < at else ">" + (level[beside] if beside < len(level) else ""))
        at //= 2
    return found


def _plain_proofs(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r.lang].append((r.doc_id is not None, r.doc_id or 0, _leaf(r)))
    groups = [(lang, sorted(groups[lang])) for lang in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [_tree([leaf for *_, leaf in rows]) for _, rows in groups]
    top = _tree([t[-1][0] for t in trees])
    return [
        (doc_id if known else None, leaf, tree[-1][0], top[-1][0], _path(tree, i) + _path(top, k))
        for k, ((_, rows), tree) in enumerate(zip(groups, trees))
        for i, (known, doc_id, leaf) in enumerate(rows)
    ]


def _docs(spark, rows):
    return spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id bigint, lang string, text string, pos int, tree string, height int")


def test_proofs_equal_those_of_a_whole_tree(spark):
    # Groups of more than one subtree, of exactly one, of one leaf, and more.
    sizes = {"en": 700, "de": 256, "": 1, None: 257, "é": 3, "z": 2}
    rows = [(i * 7919 % 100_003, lang, f"{lang} {i}") for lang, n in sizes.items() for i in range(n)]
    docs = _docs(spark, rows).repartition(6)
    got = manifest.dataset_proofs(docs, FIELDS, carry={"text": F.col("text")}).cache()
    expected = _plain_proofs(docs.collect())
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(expected)
    root = expected[0][3]
    assert got.where(manifest.fold(F.col("leaf"), F.col("path")) != root).count() == 0
    assert got.where(manifest.fold(F.sha2("text", 256), F.col("path")) == root).count() == 0
    assert got.where(manifest.siblings(F.col("path")) != F.regexp_replace(F.concat_ws("", "path"), "[<>]", "")).count() == 0


def test_odd_rows_have_proofs_of_their_own(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, "en", None), (2, None, ""), (3, None, None), (4, "en", "long " * 100_000)]
    docs = _docs(spark, rows)
    got = manifest.dataset_proofs(docs, FIELDS).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, _plain_proofs(docs.collect())))
    assert manifest.dataset_proofs(docs.limit(0), FIELDS).count() == 0
    single = manifest.dataset_proofs(docs.where("doc_id = 4"), FIELDS).first()
    assert single.path == [] and single.leaf == single.subroot == single.root

"""Embedding operators against all-pairs and plain clustering on small rows."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from barlake.llm import centroids, embeddings

NAN, INF = float("nan"), float("inf")


def _table(spark, vectors, kind="float"):
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, f"vec_id bigint, embedding array<{kind}>")


def _copies(rng, base, number, least):
    """Vectors whose cosine with ``base`` is spread evenly from ``least`` to 1."""
    off = rng.normal(size=(number, len(base)))
    off -= np.outer(off @ base, base) / (base @ base)
    off *= np.linalg.norm(base) / np.linalg.norm(off, axis=1, keepdims=True)
    cosine = rng.uniform(least, 1, (number, 1))
    return cosine * base + np.sqrt(1 - cosine**2) * off


def _plain_links(vectors, cosine=0.9):
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units @ units.T >= cosine
    np.fill_diagonal(near, False)
    label = np.arange(len(vectors))
    for _ in vectors:
        label = np.minimum(label, np.where(near, label, len(label)).min(axis=1))
    return near.sum(axis=1), label


@pytest.mark.parametrize(("per_list", "block"), [(4000, 8000), (100, 8000), (400, 60)])
def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch, per_list, block):
    monkeypatch.setattr(embeddings, "PER_LIST", per_list)
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(1)
    bases = rng.normal(size=(500, 24))
    crowd = _copies(rng, bases[0], 200, 0.97)
    vectors = np.concatenate([bases, *[_copies(rng, b, 2, 0.85) for b in bases[1:200]], crowd, crowd[:50], 3 * bases[:9]])
    vectors = vectors.astype(np.float32).astype(float)
    links, label = _plain_links(vectors)
    got = embeddings.near_duplicate_vectors(_table(spark, vectors)).orderBy("vec_id").toPandas()
    assert (got.n_links <= links).all() and got.n_links.sum() >= 0.97 * links.sum()
    assert (got.component_id == label).mean() >= 0.97 and (got.kept == (got.vec_id == got.component_id)).all()
    if per_list == 4000:
        # One list has no borders that could hide a pair.
        assert (got.n_links == links).all() and (got.component_id == label).all()


def test_vectors_that_cannot_link(spark):
    one = [1.0, 2.0, 3.0]
    rows = [
        (5, one), (6, one), (6, one), (7, [2e200, 4e200, 6e200]), (8, [1.0, 2.0, 3.0, 0.0]), (None, one),
        (10, None), (11, []), (12, [0.0, -0.0, 0.0]), (13, [1.0, None, 3.0]), (14, [1.0, NAN, 3.0]), (15, [1.0, INF, 3.0]), (16, [-1.0, -2.0, -3.0]),
    ]
    table = spark.createDataFrame([(*r, 1, 2, "x") for r in rows], "vec_id bigint, embedding array<double>, id int, copies int, vector string")
    got = sorted(map(tuple, embeddings.near_duplicate_vectors(table).collect()), key=str)
    linked = [(5, 3, 5, True), (6, 3, 5, False), (6, 3, 5, False), (7, 3, 5, False), (None, 0, None, False)]
    assert got == sorted(linked + [(i, 0, i, True) for i in (8, 10, 11, 12, 13, 14, 15, 16)], key=str)
    assert embeddings.near_duplicate_vectors(table.limit(0)).count() == 0
    assert embeddings.near_duplicate_vectors(table.where("vec_id > 9")).count() == 7


def test_the_threshold_walk_finds_the_nearest_centroid():
    rng = np.random.default_rng(2)
    for k, width, spread in ((1, 3, 5), (7, 1, 4), (40, 2, 9), (16, 64, 60), (30, 5, 3)):
        centres, points = rng.integers(-spread, spread, (k, width)), rng.integers(-2 * spread, 2 * spread, (500, width))
        away = ((points[:, None] - centres) ** 2).sum(axis=2)
        cluster, distance = centroids.assign(points, centres)
        assert (cluster == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def _plain_clusters(ids, points, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())
    centres = [list(points[i]) for i in order[:k]]
    for n in range(rounds + 1):
        found = [min((sum((a - b) ** 2 for a, b in zip(p, c)), j) for j, c in enumerate(centres)) for p in points]
        for j in range(len(centres)) if n < rounds else ():
            own = [p for p, (_, i) in zip(points, found) if i == j]
            centres[j] = [sum(x) // len(own) for x in zip(*own)] if own else centres[j]
    return found, centres


def test_clusters_equal_plain_ones(spark):
    rng = np.random.default_rng(3)
    # Few different values, so many distances are equal.
    vectors = rng.integers(-6, 6, (300, 4)) / 8
    found, centres = _plain_clusters(range(300), np.floor(8 * vectors).astype(int).tolist(), 5, 3)
    got = centroids.cluster_vectors(_table(spark, vectors).repartition(5), clusters=5, width=4, scale=8).orderBy("vec_id").collect()
    assert [(r.distance, r.cluster) for r in got] == found
    for r in got:
        assert r.cluster_inertia == sum(d for d, c in found if c == r.cluster) and r.inertia == sum(d for d, _ in found)
        assert r.centroid == centres[r.cluster]


def test_clusters_leave_out_unusable_vectors(spark):
    rows = [
        (1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [0.5, 0.5]), (3, None), (4, [1.0]), (5, [1.0, None]), (6, [NAN, 1.0]), (7, [1.0, -INF]), (8, [1e300, 1.0]), (9, []),
    ]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id bigint, embedding array<double>, cluster string, id int")
    got = centroids.cluster_vectors(table, clusters=9, width=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    empty = centroids.cluster_vectors(table.where("vec_id > 2"), width=2)
    assert empty.columns == got[0].__fields__ and empty.count() == 0

"""Clustering against a plain version that compares all distances.  All vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from costforest.llm.centroid_clusters import Bisectors, cluster_vectors, embedding_clusters, largest_component

SCHEMA = "vec_id long, embedding array<float>, cluster string, key int"


def plain_clusters(vectors: list[tuple[int, list[int]]], k: int, rounds: int) -> list[tuple]:
    """Key, cluster, distance, both inertias and digest of each vector, by comparing every distance."""
    first = sorted(vectors, key=lambda v: (hashlib.sha256(f"2:{v[0]}".encode()).hexdigest(), v[1]))
    centroids = [v for _, v in first[:k]]
    away = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    near = lambda v: min(range(len(centroids)), key=lambda i: (away(v, centroids[i]), i))
    for _ in range(rounds):
        groups: dict[int, list] = {}
        for _, v in vectors:
            groups.setdefault(near(v), []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centroids)]
    found = [(key, near(v), away(v, centroids[near(v)])) for key, v in vectors]
    total = sum(d for _, _, d in found)
    return sorted((key, c, d, sum(e for _, o, e in found if o == c), total, hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest())
                  for key, c, d in found)


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(3)
    middles = [[rng.uniform(-1, 1) for _ in range(4)] for _ in range(5)]
    found = [(i, [float(np.float32(x + rng.gauss(0, 0.3))) for x in rng.choice(middles)]) for i in range(300)]
    # Repeated rows, and equal vectors under other keys.
    return found + found[:20] + [(1000 + i, found[7][1]) for i in range(50)]


def test_clusters_equal_the_plain_version(spark, vectors):
    nan, inf = float("nan"), float("inf")
    odd = [(2000, None), (2001, []), (2002, [1.0] * 3), (2003, [1.0, None, 1.0, 1.0]), (2004, [nan, 0.0, 0.0, 0.0]), (2005, [-inf, 0.0, 0.0, 0.0]),
           (2006, [1e30, 0.0, 0.0, 0.0])]
    rows = spark.createDataFrame([(i, v, "c", 1) for i, v in vectors + odd], SCHEMA).repartition(3)
    got = cluster_vectors(rows, k=9, rounds=4, size=4)
    assert got.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in vectors]
    assert sorted(map(tuple, got.collect())) == plain_clusters(whole, 9, 4)


def test_tournament_finds_the_nearest_and_the_smaller_of_equals():
    rng = np.random.default_rng(0)
    centroids, vectors = rng.integers(-3, 4, (12, 2)), rng.integers(-4, 5, (500, 2))
    winner, distance = Bisectors(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (winner == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_largest_components_do_not_overflow():
    most = largest_component(64)
    centroids = np.array([[most] * 64, [-most] * 64, [most] * 63 + [most - 1]])
    winner, distance = Bisectors(centroids).nearest(-centroids)
    assert winner.tolist() == [1, 0, 1] and distance.tolist() == [0, 0, 1]


def test_few_no_and_unnamed_vectors(spark):
    few = [(None, [1.0, 0.0], "c", 1), (5, [0.0, 1.0], "c", 1)]
    got = {r["vec_id"]: r for r in cluster_vectors(spark.createDataFrame(few, SCHEMA), size=2).collect()}
    assert (got[5]["cluster"], got[None]["cluster"], got[5]["inertia"]) == (0, 1, 0)
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), size=2).collect() == []


def test_embeddings_of_a_folder(spark, tmp_path, vectors):
    rows = [(i, v * 16) for i, v in vectors]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    assert sorted(map(tuple, embedding_clusters(spark, str(tmp_path)).collect())) == plain_clusters(whole, 40, 5)

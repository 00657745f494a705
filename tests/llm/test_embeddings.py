"""Clusters and hard negatives against plain computations over all vectors. All vectors are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradewise.llm import clusters, negatives

SCHEMA = "vec_id long, embedding array<float>, label int, cluster string, place string, vector string"
WIDTH = 8


def table(spark, vectors, labels=None):
    """Embeddings with extra columns named like those that the operators make."""
    rows = [(i, v if v is None else [None if x is None else float(x) for x in v],
             None if labels is None else labels[i], "a", "b", "c") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def sample(n: int, seed: int) -> np.ndarray:
    """Vectors around few centers, on a coarse grid, so that distances and scores tie often."""
    rnd = np.random.default_rng(seed)
    centers = rnd.normal(0, 1, (6, WIDTH))
    return np.round((centers[rnd.integers(0, 6, n)] + rnd.normal(0, 0.4, (n, WIDTH))) * 4) / 4


ODD = [None, [], [1.0] * 3, [float("nan")] * WIDTH, [float("inf")] * WIDTH, [None] * WIDTH]


def all_distances(vectors: np.ndarray, k: int, rounds: int) -> list[tuple]:
    """k-means that measures every distance in every round."""
    points = np.floor(vectors * 256).astype(np.int64)
    order = sorted(range(len(points)), key=lambda i: hashlib.sha256(f"s:{i}".encode()).hexdigest())
    centers = points[order[:k]].copy()
    for turn in range(rounds + 1):
        distance = ((points[:, None] - centers) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if turn < rounds:
            for c in set(nearest.tolist()):
                centers[c] = points[nearest == c].sum(axis=0) // (nearest == c).sum()
    own = distance.min(axis=1)
    return [(i, int(c), int(own[i]), int(own[nearest == c].sum()), int(own.sum()), centers[c].tolist())
            for i, c in enumerate(nearest)]


@pytest.mark.parametrize("k, rounds", [(12, 6), (2, 3), (1, 2), (500, 2)])
def test_clusters_equal_a_search_of_all_centroids(spark, k, rounds):
    vectors = np.concatenate([sample(300, 1), np.zeros((20, WIDTH))])
    rows = table(spark, [*vectors, *ODD])
    found = clusters.clusters(rows, "vec_id", "embedding", k, rounds, WIDTH, "s:").collect()
    assert sorted(map(tuple, found)) == all_distances(vectors, k, rounds)


def test_clusters_without_whole_vectors_are_empty(spark):
    for vectors in ([], ODD):
        assert clusters.clusters(table(spark, vectors), "vec_id", "embedding", 3, 2, WIDTH, "s:").collect() == []


def all_scores(vectors: np.ndarray, labels: list, every: int) -> set[tuple]:
    points, found = np.floor(vectors * 256).astype(np.int64), set()
    for a in range(0, len(points), every):
        score = (points @ points[a]).tolist()
        order = sorted(range(len(points)), key=lambda i: (-score[i], i))
        alike = [i for i in order if labels[i] == labels[a] and i != a][:5]
        for p in alike:
            fits = [i for i in order if labels[i] != labels[a]
                    and 50 * score[p] <= 100 * score[i] <= 95 * score[p]][:3]
            found |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("anchors, candidates, scale", [(512, 2048, 1), (7, 50, 1), (512, 2048, 1000)])
def test_hard_negatives_equal_a_ranking_of_all_rows(spark, monkeypatch, anchors, candidates, scale):
    """Small blocks deal the rows out to many tasks; large components need wider fields."""
    monkeypatch.setattr(negatives, "ANCHORS", anchors)
    monkeypatch.setattr(negatives, "CANDIDATES", candidates)
    vectors = np.concatenate([sample(240, 2), np.zeros((5, WIDTH))]) * scale
    labels = [i * i % 4 for i in range(len(vectors))]
    rows = table(spark, [*vectors, *ODD, vectors[0]], [*labels, *[1] * len(ODD), None])
    found = negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == all_scores(vectors, labels, 10)


def test_hard_negatives_of_few_rows(spark):
    anchor = F.col("vec_id") == 0
    one = [1.0] * WIDTH
    assert negatives.hard_negatives(table(spark, []), anchor).collect() == []
    assert negatives.hard_negatives(table(spark, [one], [1]), anchor).collect() == []
    assert negatives.hard_negatives(table(spark, [one, one], [1, 2]), anchor).collect() == []
    assert negatives.hard_negatives(table(spark, [one, one], [1, 1]), F.lit(False)).collect() == []

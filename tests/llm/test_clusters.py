"""Clustering against plain Lloyd rounds, and the curve against its defining property."""

from __future__ import annotations

import hashlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from fathom.llm import clusters


@pytest.mark.parametrize("axes, bits", [(2, 3), (3, 2), (4, 2)])
def test_curve_visits_every_cell_by_single_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [bytes(k) for k in clusters.hilbert_keys(cells, bits)]
    walk = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()


def plain(vectors, k, rounds):
    """Whole numbers all through, every vector compared with every centroid."""
    first = sorted(vectors, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]
    centroids = [list(vectors[i]) for i in first]

    def assign():
        found = {}
        for i, v in vectors.items():
            distances = [sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids]
            found[i] = (distances.index(min(distances)), min(distances))
        return found

    for _ in range(rounds):
        found = assign()
        for c in range(len(centroids)):
            own = [vectors[i] for i in vectors if found[i][0] == c]
            if own:
                centroids[c] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return assign(), centroids


@pytest.mark.parametrize("scale", [40, 100_000_000])
def test_clusters_equal_plain_rounds(spark, monkeypatch, scale):
    monkeypatch.setattr(clusters, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(5)
    centres = rng.integers(-scale, scale, (5, 6))
    points = [(centres[i % 5] + rng.integers(-scale // 8, scale // 8 + 1, 6)).tolist() for i in range(300)]
    points += [points[0]] * 100 + [[0] * 6] * 3
    vectors = dict(enumerate(points, -50))
    table = spark.createDataFrame([*vectors.items(), (999, None)], "vec_id long, weights array<long>").repartition(7)
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = clusters.cluster_vectors(table, start, 8, 4)
    expected, means = plain(vectors, 8, 4)
    assert {r.vec_id: (r.cluster, r.distance) for r in assigned.collect()} == expected
    assert [r.centroid for r in centroids.orderBy("cluster").collect()] == means


def test_boxes_rule_out_only_centroids_that_no_vector_is_nearest_to():
    rng = np.random.default_rng(6)
    ruled_out = 0
    for _ in range(200):
        rows = rng.integers(-20, 20, 4) + rng.integers(-4, 5, (30, 4))
        centroids = rng.integers(-25, 25, (8, 4))
        possible = clusters.candidates(rows.min(0), rows.max(0), centroids)
        assert set(clusters.nearest(rows, centroids)[0]) <= set(possible)
        ruled_out += 8 - len(possible)
    assert ruled_out > 800


def test_few_vectors_repeats_and_none(spark):
    table = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (None, [1 << 40, 0])], "vec_id long, weights array<long>")
    assigned, centroids = clusters.cluster_vectors(table, F.col("vec_id"), 8, 2)
    assert sorted(map(tuple, assigned.collect()), key=str) == [(1, 0, 0), (1, 0, 0), (None, 2, 0)]
    assert centroids.where("cluster = 2").first().centroid == [clusters.LIMIT, 0]
    assigned, centroids = clusters.cluster_vectors(table.limit(0), F.col("vec_id"), 8, 2)
    assert assigned.count() == centroids.count() == 0

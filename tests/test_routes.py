"""Shortest routes against Dijkstra's algorithm, on graphs in several parts."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from fathom.operators import routes

EDGES = "graph_name string, u long, v long, weight long"


def dijkstra(edges):
    """Origin and distance of every vertex, from the smallest vertex of its component."""
    near = defaultdict(list)
    for graph, u, v, weight in edges:
        near[graph, u].append(((graph, v), weight))
        near[graph, v].append(((graph, u), weight))
    found = {}
    for origin in sorted(near):
        queue = [(0, origin)]
        while queue:
            distance, vertex = heapq.heappop(queue)
            if found.setdefault(vertex, (origin[1], distance)) != (origin[1], distance):
                continue
            for other, weight in near[vertex]:
                if other not in found:
                    heapq.heappush(queue, (distance + weight, other))
    return found


@pytest.mark.parametrize("bucket_edges", [0.3, 8])
def test_distances_equal_dijkstra(spark, bucket_edges):
    rng = random.Random(4)
    edges = {}
    for graph, scale in (("a", 1), ("b", 1000)):
        for part in range(0, 60, 20):
            for _ in range(26):
                u, v = sorted(rng.sample(range(part, part + 20), 2))
                edges[graph, u, v] = rng.choice([0, 0, 1, 2, 3, 9]) * scale
    # A chain whose direct edge is longer than the way around, and edges that cost nothing.
    edges |= {("c", i, i + 1): 1 for i in range(9)} | {("c", 0, 9): 50, ("d", 5, 6): 0}
    edges = [(*key, weight) for key, weight in edges.items()]
    want = dijkstra(edges)
    origins = {(graph, origin) for (graph, _), (origin, _) in want.items()}
    table = spark.createDataFrame(edges, EDGES)
    starts = spark.createDataFrame([*origins], "graph_name string, vertex long")
    found = routes.distances(table, starts, bucket_edges).collect()
    assert {(r.graph_name, r.vertex): r.distance for r in found} == {k: d for k, (_, d) in want.items()}

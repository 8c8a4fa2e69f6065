"""PageRank variants, link-graph checks and the synthetic graph generator."""

from __future__ import annotations

import random

import pytest

from fathom.operators import links

GRAPH = "site_id long, targets array<long>"
RANKS = "site_id long, rank double"


def _graph(spark, rows):
    return spark.createDataFrame(rows, GRAPH)


def _ranks(spark, rows):
    return spark.createDataFrame(rows, RANKS)


def _model(graph, ranks, steps, dense):
    vertices = [s for s, _ in graph]
    adj = {s: [t for t in (ts or []) if t is not None] for s, ts in graph}
    cur = {s: r for s, r in ranks if r is not None}
    if dense:
        cur = {v: cur.get(v, 0.0) for v in vertices}
    for _ in range(steps):
        recv: dict[int, float] = {}
        for s, r in cur.items():
            ts = adj.get(s) or []
            for t in ts:
                recv[t] = recv.get(t, 0.0) + r / len(ts)
        if dense:
            cur = {v: 0.15 + 0.85 * recv.get(v, 0.0) for v in vertices}
        else:
            cur = {t: 0.15 + 0.85 * x for t, x in recv.items()}
    return cur


def test_small_graph_one_and_two_steps(spark):
    g = _graph(spark, [(0, [1]), (1, [2]), (2, [1])])
    r = _ranks(spark, [(0, 1.0), (1, 1.0), (2, 1.0)])
    one = {x["site_id"]: x["rank"] for x in links.pagerank(g, r, 1).collect()}
    assert one == pytest.approx({1: 1.85, 2: 1.0})
    dense = {x["site_id"]: x["rank"] for x in links.pagerank_dense(g, r, 1).collect()}
    assert dense == pytest.approx({0: 0.15, 1: 1.85, 2: 1.0})
    two = {x["site_id"]: x["rank"] for x in links.pagerank(g, r, 2).collect()}
    assert two == pytest.approx({1: 1.0, 2: 1.7225})
    dense2 = {x["site_id"]: x["rank"] for x in links.pagerank_dense(g, r, 2).collect()}
    assert dense2[1] == pytest.approx(1.1275)


@pytest.mark.parametrize("dense", [False, True])
def test_pagerank_matches_python_model(spark, dense):
    rng = random.Random(11)
    graph = []
    for s in range(60):
        kind = rng.random()
        if kind < 0.05:
            graph.append((s, None))
        elif kind < 0.1:
            graph.append((s, []))
        else:
            graph.append((s, [rng.choice([0, 0, s, rng.randint(0, 70), None]) for _ in range(rng.randint(1, 6))]))
    ranks = [(s, rng.random() * 100 if rng.random() > 0.1 else None) for s in range(0, 64, 1) if s % 17]
    want = _model(graph, ranks, 4, dense)
    fn = links.pagerank_dense if dense else links.pagerank
    got = {x["site_id"]: x["rank"] for x in fn(_graph(spark, graph), _ranks(spark, ranks), 4).collect()}
    assert got == pytest.approx(want, rel=1e-12)


def test_validation_counts(spark):
    g = _graph(spark, [(1, [1, 2, 2, None, 9]), (2, None), (3, [])])
    got = {r["site_id"]: tuple(r)[1:] for r in links.validation(g).collect()}
    assert got == {1: (False, 4, 1, 1, 1), 2: (True, 0, 0, 0, 0), 3: (False, 0, 0, 0, 0)}


def test_generator_is_repeatable_and_shaped(spark):
    a = links.generate(spark, 500, 20, 40, 3).collect()
    b = links.generate(spark.range(1).sparkSession, 500, 20, 40, 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    for r in a:
        assert r["out_degree"] == 20 + (20 * r["id"]) // 500
        assert len(r["targets"]) == r["out_degree"]
        assert all(0 <= t < 500 for t in r["targets"])


def test_initial_ranks_in_range_and_repeatable(spark):
    sites = spark.range(2000).withColumnRenamed("id", "site_id")
    one = {r["site_id"]: r["rank"] for r in links.initial_ranks(sites, 5).collect()}
    two = {r["site_id"]: r["rank"] for r in links.initial_ranks(sites.repartition(7), 5).collect()}
    assert one == two
    assert all(0.0 <= v < 100.0 for v in one.values())
    assert min(one.values()) < 5 and max(one.values()) > 95

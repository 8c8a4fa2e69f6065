"""Directed link graphs and PageRank.

A link graph is ``(site_id, targets array<bigint>)``: one list of outgoing links per site, in
order, repeats and self-links allowed. Edge form is ``(src, position, dst)``.

PageRank here is the unnormalised form: each step, every id that receives rank gets
``0.15 + 0.85 * sum(rank(src) / out_degree(src))``. Two variants exist: the sparse one keeps
only ids that received something (others drop out and stop sending), the dense one keeps a
fixed vertex set and gives 0.15 to a vertex that received nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.functions.numeric import unit_hash
from fathom.session import ScratchTables, cut_lineage

DAMPING = 0.85
BASE = 0.15


def present_targets(col: str = "targets") -> Column:
    """The non-null entries of a target list, in order."""
    return F.filter(F.col(col), lambda x: x.isNotNull())


def edges(graph: DataFrame) -> DataFrame:
    """One row per non-null link: ``src``, its 0-based ``position`` in the list, and ``dst``."""
    return (
        graph.select(F.col("site_id").alias("src"), F.posexplode("targets").alias("position", "dst"))
        .where(F.col("dst").isNotNull())
        .select("src", F.col("position").cast("bigint"), "dst")
    )


def adjacency(graph: DataFrame) -> DataFrame:
    """Per site with a list: its non-null targets sorted ascending and their number."""
    t = present_targets()
    return graph.where(F.col("targets").isNotNull()).select(
        "site_id",
        F.array_sort(t).alias("targets"),
        F.size(t).cast("bigint").alias("out_degree"),
    )


def validation(graph: DataFrame) -> DataFrame:
    """Per site: missing list flag and counts of links, self-links, repeats and dangling links."""
    t = present_targets()
    per_site = graph.select(
        "site_id",
        F.col("targets").isNull().alias("null_list"),
        F.coalesce(F.size(t), F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce(F.size(F.filter(t, lambda x: x == F.col("site_id"))), F.lit(0))
        .cast("bigint")
        .alias("n_self"),
        F.coalesce(F.size(t) - F.size(F.array_distinct(t)), F.lit(0)).cast("bigint").alias("n_repeated"),
    )
    sites = graph.select(F.col("site_id").alias("dst"))
    dangling = (
        edges(graph)
        .join(sites, "dst", "left_anti")
        .groupBy(F.col("src").alias("site_id"))
        .agg(F.count("*").alias("n_dangling"))
    )
    return per_site.join(dangling, "site_id", "left").select(
        "site_id",
        "null_list",
        "n_links",
        "n_self",
        "n_repeated",
        F.coalesce("n_dangling", F.lit(0)).cast("bigint").alias("n_dangling"),
    )


def weighted_edges(graph: DataFrame) -> DataFrame:
    """Edges of sites with a non-empty list, each carrying the site's ``out_degree``."""
    t = present_targets()
    return (
        graph.where(F.size(t) > 0)
        .select(
            F.col("site_id").alias("src"),
            F.size(t).cast("bigint").alias("out_degree"),
            F.posexplode("targets").alias("position", "dst"),
        )
        .where(F.col("dst").isNotNull())
        .select("src", F.col("position").cast("bigint"), "dst", "out_degree")
    )


def contributions(wedges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Rank sent along each link: ``rank(src) / out_degree(src)``, for ranked sources."""
    r = ranks.where(F.col("rank").isNotNull()).select(F.col("site_id").alias("src"), "rank")
    return wedges.join(r, "src").select(
        "src", "position", "dst", (F.col("rank") / F.col("out_degree")).alias("contribution")
    )


def step(wedges: DataFrame, ranks: DataFrame) -> DataFrame:
    """One sparse step: every id receiving rank gets ``0.15 + 0.85 * received``."""
    sums = contributions(wedges, ranks).groupBy("dst").agg(F.sum("contribution").alias("received"))
    return sums.select(
        F.col("dst").alias("site_id"),
        (F.lit(BASE) + F.lit(DAMPING) * F.col("received")).alias("rank"),
    )


def dense_step(wedges: DataFrame, ranks: DataFrame, vertices: DataFrame) -> DataFrame:
    """One dense step over ``vertices``: rank sent to ids outside the set is lost."""
    sums = contributions(wedges, ranks).groupBy("dst").agg(F.sum("contribution").alias("received"))
    return vertices.join(sums.withColumnRenamed("dst", "site_id"), "site_id", "left").select(
        "site_id",
        (F.lit(BASE) + F.lit(DAMPING) * F.coalesce("received", F.lit(0.0))).alias("rank"),
    )


def _partitioned_edges(graph: DataFrame, tables: ScratchTables) -> DataFrame:
    """Weighted edges written once, then hash-partitioned by source and cached.

    Every step joins ranks to the edges by source; with the edges already partitioned that
    way, only the rank table (one row per vertex) is shuffled per step, never the edges. A
    lost cached block is rebuilt from the written table.
    """
    written = tables.cut(weighted_edges(graph).select("src", "position", "dst", "out_degree"))
    cached = written.repartition("src").persist()
    cached.count()
    return cached


def pagerank(graph: DataFrame, ranks: DataFrame, steps: int) -> DataFrame:
    """``steps`` sparse steps from ``ranks``.

    The weighted edges are written once; every step is written as a table and read back, so
    each step is one job over the previous step's files and the final ranks are checkpointed.
    """
    current = ranks.where(F.col("rank").isNotNull()).select("site_id", "rank")
    if steps == 0:
        return current
    tables = ScratchTables(graph.sparkSession, "pagerank")
    wedges = _partitioned_edges(graph, tables)
    try:
        for _ in range(steps):
            current = tables.cut(step(wedges, current))
        return cut_lineage(current)
    finally:
        wedges.unpersist()
        tables.close()


def pagerank_dense(graph: DataFrame, ranks: DataFrame, steps: int) -> DataFrame:
    """``steps`` dense steps over every site of ``graph``; a site without rank starts at 0."""
    vertices = graph.select("site_id")
    start = ranks.where(F.col("rank").isNotNull()).select("site_id", "rank")
    current = vertices.join(start, "site_id", "left").select(
        "site_id", F.coalesce("rank", F.lit(0.0)).alias("rank")
    )
    if steps == 0:
        return current
    tables = ScratchTables(graph.sparkSession, "pagerank-dense")
    wedges = _partitioned_edges(graph, tables)
    try:
        vertices = tables.cut(vertices)
        for _ in range(steps):
            current = tables.cut(dense_step(wedges, current, vertices))
        return cut_lineage(current)
    finally:
        wedges.unpersist()
        tables.close()


def generate(spark, n: int, lo: int, hi: int, seed: int, shape: str = "increasing") -> DataFrame:
    """A repeatable synthetic link graph with ids 0 to n-1, built on the executors.

    Out-degree is ``hi`` (``uniform``), ``lo + floor((hi - lo) * id / n)`` (``increasing``) or
    drawn from ``[lo, hi)`` (``random``). Each target is a hash of ``(seed, id, k)`` modulo n,
    so rows do not depend on partitioning.
    """
    ids = spark.range(n)
    if shape == "uniform":
        deg = F.lit(hi).cast("bigint")
    elif shape == "increasing":
        deg = F.lit(lo).cast("bigint") + F.expr(f"({hi - lo} * id) div {n}")
    elif shape == "random":
        deg = (F.lit(lo) + F.floor(unit_hash(seed, F.lit(-1), "id") * F.lit(hi - lo))).cast("bigint")
    else:
        raise ValueError(f"unknown degree shape {shape!r}")
    ids = ids.withColumn("out_degree", deg)
    targets = F.transform(
        F.sequence(F.lit(0).cast("bigint"), F.col("out_degree") - 1),
        lambda k: F.pmod(F.xxhash64(F.lit(seed), F.col("id"), k), F.lit(n)).cast("bigint"),
    )
    return ids.select(
        "id",
        "out_degree",
        F.when(F.col("out_degree") > 0, targets).otherwise(F.array().cast("array<bigint>")).alias("targets"),
    )


def initial_ranks(sites: DataFrame, seed: int, scale: float = 100.0) -> DataFrame:
    """A repeatable rank in ``[0, scale)`` per site, a function of the seed and id only."""
    return sites.select("site_id", (unit_hash(seed, "site_id") * F.lit(scale)).alias("rank"))

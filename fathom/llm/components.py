"""Connected components of large graphs, by repeated contraction into stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fathom.session import ScratchTables


def _largest_to_least(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the least node around it."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    least = least.select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_least(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    others = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.toDF("a", "b").union(others)


def connected_components(links: DataFrame) -> DataFrame:
    """The least node (``root``) that each linked ``node`` is connected with.

    ``links`` has two columns of one orderable type. Each round of linking neighbours to the least
    node around shortens all paths; rounds are written as tables, and the loop ends when one
    changes nothing. Loops and repeated links do no harm; nodes linked only with themselves, or
    with null, have no row. Roots have no row either.
    """
    a, b = (F.col(c) for c in links.columns)
    tables = ScratchTables(links.sparkSession, "components")
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    edges = tables.cut(edges.where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = None
    while True:
        state = Observation()
        step = _smaller_to_least(_largest_to_least(edges)).distinct()
        edges = tables.cut(
            step.observe(
                state,
                F.count(F.lit(1)).alias("n"),
                F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("sum"),
            )
        )
        if state.get == before:
            return edges.toDF("node", "root")
        before = state.get

"""Shortest routes through undirected weighted graphs, from one vertex of every component.

Edges are those of ``fathom.operators.roads``, with weights of 0 or more. All components of all
graphs are searched side by side. Distances are settled in buckets of a few average edges: a round
goes one edge further from the vertices of the current bucket whose distance has just improved, and
when no such vertex is left, every distance in the bucket is final and the next bucket's turn comes.
So a vertex is rarely passed on with a distance that another route still beats, and a round joins
the edges with a small frontier rather than with all vertices.

Every round writes the distances it improved. The least distance written for a vertex counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.operators.roads import G
from fathom.session import ScratchTables, work_dir

#: Width of a bucket in average edge weights of its graph.
BUCKET_EDGES = 8


def _arcs(edges: DataFrame, bucket_edges: float) -> DataFrame:
    """Every edge in both directions, with the width of its graph's buckets."""
    width = F.greatest(F.lit(1), F.ceil(F.avg("weight") * bucket_edges)).cast("long")
    widths = edges.groupBy(G).agg(width.alias("width"))
    ends = F.explode(
        F.array(
            F.struct(F.col("u").alias("vertex"), F.col("v").alias("other")),
            F.struct(F.col("v").alias("vertex"), F.col("u").alias("other")),
        )
    )
    return edges.select(G, "weight", ends.alias("e")).select(G, "e.*", "weight").join(widths, G)


def _best(improved: DataFrame) -> DataFrame:
    """The least distance written for each vertex, and its bucket."""
    least = [F.min(c).alias(c) for c in ("distance", "bucket")]
    return improved.groupBy(G, "vertex").agg(*least)


def distances(edges: DataFrame, origins: DataFrame, bucket_edges: float = BUCKET_EDGES) -> DataFrame:
    """Length of the shortest route to each vertex that ``origins`` reach: ``distance``.

    ``origins`` are vertices (``graph_name``, ``vertex``); a vertex takes the nearest one's distance.
    """
    spark = edges.sparkSession
    steps = ScratchTables(spark, "routes")
    try:
        arcs = steps.cut(_arcs(edges, bucket_edges))
        found = origins.select(G, "vertex", F.lit(0).cast("long").alias("distance"), F.lit(0).cast("long").alias("bucket"))
        frontier = steps.cut(found)
        tables, bucket = [steps.newest], 0
        while True:
            best = _best(spark.read.schema(frontier.schema).parquet(*tables))
            length = F.min(F.col("distance") + F.col("weight"))
            reached = frontier.join(arcs, [G, "vertex"]).groupBy(G, F.col("other").alias("vertex"), "width")
            reached = reached.agg(length.alias("length")).join(best, [G, "vertex"], "left")
            better = reached.where(F.col("distance").isNull() | (F.col("length") < F.col("distance")))
            at = F.floor(F.col("length") / F.col("width"))
            better = better.select(G, "vertex", F.col("length").alias("distance"), at.alias("bucket"))
            frontier, n_near = steps.cut_counted(better, F.col("bucket") <= bucket)
            tables.append(steps.newest)
            frontier = frontier.where(F.col("bucket") <= bucket)
            if n_near:
                continue
            best = _best(spark.read.schema(frontier.schema).parquet(*tables))
            bucket = best.where(F.col("bucket") > bucket).agg(F.min("bucket")).first()[0]
            if bucket is None:
                break
            frontier = best.where(F.col("bucket") == bucket)
        path = work_dir(spark, "distances")
        best.drop("bucket").write.parquet(path)
        return spark.read.parquet(path)
    finally:
        steps.close()

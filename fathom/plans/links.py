"""Link-graph jobs over ``link_graph`` and ``site_ranks``: edges, checks and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import links
from fathom.session import work_dir
from fathom.sources.tables import read_table


def _graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_graph")


def _ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_ranks")


def link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.edges(_graph(spark, data_dir))


def site_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.adjacency(_graph(spark, data_dir))


def link_graph_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.validation(_graph(spark, data_dir))


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.contributions(links.weighted_edges(_graph(spark, data_dir)), _ranks(spark, data_dir))


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    return links.step(links.weighted_edges(_graph(spark, data_dir)), _ranks(spark, data_dir))


def pagerank(
    spark: SparkSession, data_dir: str, steps: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Whole ranking job: ``steps`` sparse steps from the stored ranks, written to a table."""
    out = out_dir or work_dir(spark, "pagerank")
    result = links.pagerank(_graph(spark, data_dir), _ranks(spark, data_dir), steps)
    result.write.mode("overwrite").parquet(f"{out}/ranks")
    return spark.read.parquet(f"{out}/ranks")


def pagerank_dense(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    return links.pagerank_dense(_graph(spark, data_dir), _ranks(spark, data_dir), steps)


def pagerank_unit_start(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    """Sparse PageRank where every site starts at rank 1.0."""
    graph = _graph(spark, data_dir)
    start = graph.select("site_id", F.lit(1.0).alias("rank"))
    return links.pagerank(graph, start, steps)


def generate_link_graph(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """A synthetic graph as large as ``link_graph``, out-degrees rising from 20 to 40."""
    n = _graph(spark, data_dir).count()
    return links.generate(spark, n, 20, 40, seed, "increasing")


def initial_ranks(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    return links.initial_ranks(_graph(spark, data_dir), seed)


_EDGES = """
SELECT src, position, dst FROM (
  SELECT site_id AS src, unnest(targets) AS dst, unnest(generate_series(0, len(targets) - 1)) AS position
  FROM link_graph WHERE targets IS NOT NULL AND len(targets) > 0)
WHERE dst IS NOT NULL
"""

LINK_EDGES_SQL = _EDGES

SITE_ADJACENCY_SQL = """
SELECT site_id, list_sort(list_filter(targets, lambda x: x IS NOT NULL)) AS targets,
       len(list_filter(targets, lambda x: x IS NOT NULL))::BIGINT AS out_degree
FROM link_graph WHERE targets IS NOT NULL
"""

LINK_GRAPH_VALIDATION_SQL = f"""
WITH t AS (SELECT site_id, targets IS NULL AS null_list,
                  coalesce(list_filter(targets, lambda x: x IS NOT NULL), []) AS t FROM link_graph),
d AS (SELECT src AS site_id, count(*) AS n FROM ({_EDGES}) e
      WHERE dst NOT IN (SELECT site_id FROM link_graph) GROUP BY src)
SELECT t.site_id, null_list, len(t)::BIGINT AS n_links,
       len(list_filter(t, lambda x: x = t.site_id))::BIGINT AS n_self,
       (len(t) - len(list_distinct(t)))::BIGINT AS n_repeated,
       coalesce(d.n, 0)::BIGINT AS n_dangling
FROM t LEFT JOIN d USING (site_id)
"""

_WEDGES = f"""
SELECT e.src, e.position, e.dst, len(list_filter(g.targets, lambda x: x IS NOT NULL)) AS out_degree
FROM ({_EDGES}) e JOIN link_graph g ON g.site_id = e.src
"""

RANK_CONTRIBUTIONS_SQL = f"""
SELECT w.src, w.position, w.dst, r.rank / w.out_degree AS contribution
FROM ({_WEDGES}) w JOIN site_ranks r ON r.site_id = w.src WHERE r.rank IS NOT NULL
"""


def _sparse_sql(start: str, steps: int) -> str:
    ctes = [f"w AS ({_WEDGES})", f"r0 AS ({start})"]
    for s in range(1, steps + 1):
        ctes.append(
            f"r{s} AS (SELECT w.dst AS site_id, 0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / w.out_degree) AS rank"
            f" FROM w JOIN r{s - 1} r ON r.site_id = w.src GROUP BY w.dst)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT site_id, rank FROM r{steps}"


PAGERANK_STEP_SQL = _sparse_sql("SELECT site_id, rank FROM site_ranks WHERE rank IS NOT NULL", 1)
PAGERANK_SQL = _sparse_sql("SELECT site_id, rank FROM site_ranks WHERE rank IS NOT NULL", 5)
PAGERANK_UNIT_START_SQL = _sparse_sql("SELECT site_id, 1.0::DOUBLE AS rank FROM link_graph", 5)


def _dense_sql(steps: int) -> str:
    ctes = [
        f"w AS ({_WEDGES})",
        "v AS (SELECT site_id FROM link_graph)",
        "r0 AS (SELECT v.site_id, coalesce(r.rank, 0.0)::DOUBLE AS rank FROM v "
        "LEFT JOIN (SELECT * FROM site_ranks WHERE rank IS NOT NULL) r USING (site_id))",
    ]
    for s in range(1, steps + 1):
        ctes.append(
            f"r{s} AS (SELECT v.site_id, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(x.total, 0.0) AS rank FROM v "
            f"LEFT JOIN (SELECT w.dst, sum(r.rank / w.out_degree) AS total FROM w JOIN r{s - 1} r "
            f"ON r.site_id = w.src GROUP BY w.dst) x ON x.dst = v.site_id)"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT site_id, rank FROM r{steps}"


PAGERANK_DENSE_SQL = _dense_sql(5)

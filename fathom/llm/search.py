"""Exact search for the vectors with the highest inner products.

Vectors are scaled to whole numbers, so scores are exact sums. Scores are accumulated one term
(vector component) at a time: a term's postings list the vectors that hold it with their weights,
and each query that holds the term adds its weight times theirs into a dense array of scores.
Every vector is scored against every query. A partial selection keeps the best of each batch and
one ranking merges them.

Queries travel to the tasks in blocks of bounded size. Vectors that are null, or hold a null or
non-finite component, take no part; of vectors with different lengths, the missing components
count as zero. A query is never compared with rows of its own id. Scores must fit 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.session import ScratchTables
from fathom.sources.tables import read_table

#: Query components sent to the tasks at a time, and scores held at a time in a task.
BLOCK_COMPONENTS = 8_000_000
SCORES_AT_A_TIME = 4_000_000


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down, as an array of long; null for unusable vectors."""
    good = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column as a matrix, short rows filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if len(lengths) and lengths.min() == lengths.max():
        return values.reshape(len(lengths), -1)
    out = np.zeros((len(lengths), max(lengths, default=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _accumulate(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Scores of all queries (rows) and vectors (columns), summed term by term.

    Sums that cannot exceed 32 bits are kept in 32, which halves the memory they pass through.
    """
    largest = [float(np.abs(m.astype(float)).max(initial=0)) for m in (queries, vectors)]
    if largest[0] * largest[1] * queries.shape[1] < 2**31:
        queries, vectors = queries.astype(np.int32), vectors.astype(np.int32)
    scores = np.zeros((len(queries), len(vectors)), vectors.dtype)
    for term in range(min(queries.shape[1], vectors.shape[1])):
        postings = np.flatnonzero(vectors[:, term])
        asking = np.flatnonzero(queries[:, term])
        weights = vectors[postings, term]
        full = len(postings) == len(vectors)
        for query in asking:
            if full:
                scores[query] += queries[query, term] * weights
            else:
                scores[query, postings] += queries[query, term] * weights
    return scores


def _best(scores: np.ndarray, usable: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest usable scores; of equal ones those that come first."""
    places = np.flatnonzero(usable)
    if len(places) <= k:
        return places
    own = scores[places]
    least = np.partition(own, len(own) - k)[len(own) - k]
    above = np.flatnonzero(own > least)
    level = np.flatnonzero(own == least)[: k - len(above)]
    return places[np.concatenate([above, level])]


def top_k(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id"
) -> DataFrame:
    """The ``k`` highest-scoring vectors of each query: query_id, rank, vec_id, score.

    Both inputs have ``id_col`` (long) and ``weights`` (array of long). Equal scores rank by the
    smaller id. Queries with no other vector have no row. Queries that share an id count as one, with
    the least of their vectors, and no vector with that id is its match; other vectors that share an
    id each count for themselves.

    Queries are sent to all tasks in blocks, each released once its results are written.
    """
    spark, tables = vectors.sparkSession, ScratchTables(vectors.sparkSession, "search")
    queries = queries.where(F.col("weights").isNotNull() & F.col(id_col).isNotNull())
    queries = queries.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min("weights").alias("weights"))
    size = queries.agg(F.sum(F.size("weights"))).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_COMPONENTS))
    rows = vectors.where(F.col("weights").isNotNull() & F.col(id_col).isNotNull())
    rows = rows.select(F.col(id_col).cast("long"), "weights")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = []
    for block in range(blocks):
        table = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        ids = table.column(0).to_numpy()
        shared = spark.sparkContext.broadcast((ids, _matrix(table.column(1).combine_chunks())))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            query_ids, asked = shared.value
            for batch in batches:
                order = np.argsort(batch.column(0).to_numpy(), kind="stable")
                own_ids = batch.column(0).to_numpy()[order]
                own = _matrix(batch.column(1))[order]
                step = max(1, SCORES_AT_A_TIME // max(1, len(own)))
                for start in range(0, len(asked), step):
                    scores = _accumulate(asked[start : start + step], own)
                    asking = query_ids[start : start + step]
                    best = [
                        _best(line, own_ids != query, k)
                        for query, line in zip(asking, scores, strict=True)
                    ]
                    row, place = np.repeat(np.arange(len(best)), [*map(len, best)]), np.hstack(best)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "query_id": asking[row],
                            "vec_id": own_ids[place],
                            "score": scores[row, place].astype(np.int64),
                        }
                    )

        ranked = rows.mapInArrow(search, "query_id long, vec_id long, score long")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found.append(tables.cut(ranked.select("query_id", "rank", "vec_id", "score")))
        shared.destroy()
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return reduce(DataFrame.unionByName, found)


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every 20th embedding by id, the ``k`` others with the highest inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding"), 64).alias("weights")
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k)

"""Cluster vectors around centroids, exactly, with whole blocks of vectors ruled out at a time.

Vectors are put in the order of a Hilbert curve, so neighbours in the order lie close together, and
cut into blocks. Each block keeps the least and greatest value of every component: a box around its
vectors. The distances from a centroid to the nearest and farthest corner of the box bound those to
all vectors inside, and a centroid whose nearest corner lies beyond another's farthest cannot be the
closest to any of them. Only a block's remaining candidates are compared with its vectors.

Components are whole numbers and distances exact sums of squares, so results do not depend on the
order, the blocks or the number of tasks. The blocks are written once; each round sends the
centroids to the tasks and gets back one sum per cluster and component.

Components beyond ``LIMIT`` on either side count as that limit, so that distances fit 64 bits.
Equal vectors are spread by id and may fill any number of blocks. Repeated rows count as often as
they occur. With fewer vectors than clusters, every vector starts one; with none, there are none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.llm.search import whole_numbers
from fathom.session import ScratchTables, work_dir
from fathom.sources.tables import read_table

#: Greatest size of a component, for vectors of up to 64.
LIMIT = 1 << 27
BLOCK_VECTORS = 256
#: Cells on each axis of the curve, as a power of two.
CURVE_BITS = 2

BLOCKS = "ids array<long>, vectors array<int>, low array<int>, high array<int>"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``cells``, as rows of bytes that sort alike.

    Cells are whole numbers below ``2 ** bits``, one for each axis. Follows J. Skilling,
    "Programming the Hilbert curve" (2004), for all rows at once.
    """
    axes = cells.T.copy()
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in axes:
            turned = (axis >> bit & 1).astype(bool)
            swapped = np.where(turned, 0, (axes[0] ^ axis) & below)
            axes[0] ^= np.where(turned, below, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    flips = np.zeros_like(axes[-1])
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    axes ^= flips
    digits = [(axes >> bit & 1).T for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.hstack(digits).astype(np.uint8), axis=1)


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _component_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum and sum of squares of every component over a task's vectors."""
    total = 0
    for batch in batches:
        lists = batch.column(0)
        if len(lists):
            rows = _matrix(lists, len(lists[0])).astype(float)
            total = total + np.stack([np.full(rows.shape[1], len(rows)), rows.sum(0), (rows**2).sum(0)])
    if np.ndim(total):
        n, sums, squares = total
        yield pa.RecordBatch.from_pydict(
            {"place": np.arange(len(n), dtype=np.int32), "n": n, "total": sums, "squares": squares}
        )


def curve_position(vectors: DataFrame) -> Column:
    """Where ``weights`` lies on a curve through cells half as many above as below the mean.

    The axes on which the vectors differ most come first, as they tell blocks apart best.
    """
    sums = vectors.select("weights").mapInArrow(
        _component_sums, "place int, n double, total double, squares double"
    )
    sums = sums.groupBy("place").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    axes = sorted(sums.collect(), key=lambda r: r.place)
    n, total, squares = (np.array([r[c] for r in axes]) for c in ("n", "total", "squares"))
    mean = total / n
    spread = np.sqrt(np.maximum(squares / n - mean**2, 0))
    order = np.argsort(-spread, kind="stable")
    half = 1 << (CURVE_BITS - 1)

    @F.arrow_udf("binary")
    def position(weights: pa.Array) -> pa.Array:
        rows = (_matrix(weights, len(mean)) - mean) / np.maximum(spread, 1)
        cells = np.clip(np.floor(rows) + half, 0, 2 * half - 1).astype(np.int64)
        return pa.array(map(bytes, hilbert_keys(cells[:, order], CURVE_BITS)), pa.binary())

    return position("weights")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted (id, weights) rows into blocks with the box around each."""
    for batch in batches:
        rows = {name: [] for name in ("ids", "vectors", "low", "high")}
        for start in range(0, batch.num_rows, BLOCK_VECTORS):
            ids, lists = batch.slice(start, BLOCK_VECTORS).columns
            values = _matrix(lists, len(lists[0]))
            rows["ids"].append(ids.to_pylist())
            for name, value in (("vectors", values.ravel()), ("low", values.min(0)), ("high", values.max(0))):
                rows[name].append(value)
        types = [pa.list_(pa.int64()), *[pa.list_(pa.int32())] * 3]
        yield pa.RecordBatch.from_arrays(
            [pa.array(v, t) for v, t in zip(rows.values(), types, strict=True)], [*rows]
        )


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be the nearest to a vector in the box."""
    below, above = low - centroids, centroids - high
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each vector, the first of equals, and the squared distance to it."""
    largest = max(int(np.abs(vectors).max()), int(np.abs(centroids).max()))
    if 4 * largest**2 * vectors.shape[1] < 2**53:
        # All sums are exact in floating point too, which is faster.
        vectors, centroids = vectors.astype(float), centroids.astype(float)
    distances = (centroids**2).sum(1) - 2 * (vectors @ centroids.T)
    closest = distances.argmin(1)
    own = (vectors**2).sum(1) + distances[np.arange(len(vectors)), closest]
    return closest, own.astype(np.int64)


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Ids, vectors, clusters and distances of one block after the other."""
    for batch in batches:
        for ids, vectors, low, high in zip(*batch.columns, strict=True):
            low, high = (np.array(edge.values, np.int64) for edge in (low, high))
            rows = vectors.values.to_numpy().reshape(len(ids), -1).astype(np.int64)
            possible = candidates(low, high, centroids)
            cluster, distance = nearest(rows, centroids[possible])
            yield ids.values, rows, possible[cluster].astype(np.int32), distance


def _moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids moved to the mean of their vectors, rounded down; those without any stay."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for _, rows, cluster, _ in _assigned(batches, centroids):
            for k in np.unique(cluster):
                own = rows[cluster == k]
                totals[k] += [*own.sum(0), len(own)]
        for k in np.flatnonzero(totals[:, -1]):
            yield pa.RecordBatch.from_pydict(
                {"cluster": [k], "total": [totals[k]]},
                pa.schema({"cluster": pa.int32(), "total": pa.list_(pa.int64())}),
            )

    parts = blocks.mapInArrow(sums, "cluster int, total array<long>")
    parts = parts.select("cluster", F.posexplode("total").alias("place", "part"))
    found = parts.groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect()
    totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    for row in found:
        totals[row.cluster, row.place] = row.total
    counts = totals[:, -1:]
    return np.where(counts > 0, totals[:, :-1] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, start: Column, clusters: int = 8, rounds: int = 10, id_col: str = "vec_id"
) -> tuple[DataFrame, DataFrame]:
    """Clusters of ``vectors`` (``id_col`` and ``weights``, arrays of long of one length).

    The vectors with the smallest ``start`` begin as centroids 0, 1 and so on. Each round gives
    every vector to its nearest centroid and moves the centroids; a last one only assigns. Returns
    the assignments (``id_col``, cluster, distance) and the centroids (cluster, centroid).
    """
    spark = vectors.sparkSession
    within = F.transform("weights", lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), x)).cast("int"))
    vectors = vectors.where(F.col("weights").isNotNull()).select(id_col, within.alias("weights"), start.alias("start"))
    first = vectors.orderBy(F.asc_nulls_last("start"), "weights").limit(clusters).collect()
    centroids = np.array([row.weights for row in first], np.int64)
    schema = "cluster int, centroid array<long>"
    if not len(centroids):
        nothing = vectors.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
        return nothing.limit(0), spark.createDataFrame([], schema)
    steps = ScratchTables(spark, "clusters")
    try:
        placed = vectors.select(id_col, "weights", curve_position(vectors).alias("place"))
        ordered = placed.repartitionByRange("place", id_col).sortWithinPartitions("place", id_col)
        blocks = steps.cut(ordered.select(id_col, "weights").mapInArrow(_blocks, BLOCKS))
        for _ in range(rounds):
            centroids = _moved(blocks, centroids)

        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, _, cluster, distance in _assigned(batches, centroids):
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(distance)], [id_col, "cluster", "distance"])

        path = work_dir(spark, "clusters")
        blocks.mapInArrow(assign, f"`{id_col}` long, cluster int, distance long").write.parquet(path)
    finally:
        steps.close()
    return spark.read.parquet(path), spark.createDataFrame([*enumerate(centroids.tolist())], schema)


def embedding_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 8, rounds: int = 10, components: int = 64, seed: int = 3
) -> DataFrame:
    """The cluster of every usable embedding, its squared distance and how tight the clusters are.

    Vectors of another length than ``components``, or with a null or non-finite one, are left out.
    Where the clusters start follows from the ids and ``seed`` alone.
    """
    embeddings = read_table(spark, data_dir, "embeddings").where(F.size("embedding") == components)
    vectors = embeddings.select("vec_id", whole_numbers(F.col("embedding"), 1024).alias("weights"))
    start = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    assigned, centroids = cluster_vectors(vectors, start, clusters, rounds)
    tightness = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    # A window without partitions is fine here: it sees one row for each cluster.
    tightness = tightness.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    summary = tightness.join(centroids.select("cluster", digest.alias("centroid_sha256")), "cluster")
    return assigned.join(F.broadcast(summary), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

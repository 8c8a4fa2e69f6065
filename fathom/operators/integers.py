"""Primes over integer ranges: a segmented sieve spread over Spark tasks.

The range ``[2, limit]`` is cut into segments of ``segment_size`` integers. The base primes up
to ``sqrt(limit)`` (at most about ``2 * sqrt(limit) / ln(limit)`` numbers) are computed on the
driver and broadcast; every task sieves its own segments with NumPy, crossing out multiples of
each base prime from ``max(p * p, first multiple in the segment)``. Nothing else moves: the
range, the sieve arrays and the primes all stay on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def base_primes(limit: int) -> np.ndarray:
    """Primes up to and including ``limit`` by a plain sieve; meant for ``sqrt`` of the range."""
    if limit < 2:
        return np.array([], dtype=np.int64)
    mark = np.ones(limit + 1, dtype=bool)
    mark[:2] = False
    for p in range(2, math.isqrt(limit) + 1):
        if mark[p]:
            mark[p * p :: p] = False
    return np.flatnonzero(mark).astype(np.int64)


def _sieve_segments(limit: int, segment_size: int, small):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bases = small.value
        for pdf in batches:
            for seg in pdf["segment"].tolist():
                lo = max(2, seg * segment_size)
                hi = min(limit, (seg + 1) * segment_size - 1)
                if lo > hi:
                    continue
                alive = np.ones(hi - lo + 1, dtype=bool)
                for p in bases:
                    p = int(p)
                    if p * p > hi:
                        break
                    start = max(p * p, -(-lo // p) * p)
                    alive[start - lo :: p] = False
                yield pd.DataFrame({"prime": np.flatnonzero(alive).astype(np.int64) + lo})

    return run


def primes(spark: SparkSession, limit: int, segment_size: int = 1 << 20) -> DataFrame:
    """One row per prime ``p <= limit`` (column ``prime``); empty below 2."""
    limit = int(limit)
    if limit < 2:
        return spark.createDataFrame([], "prime long")
    small = spark.sparkContext.broadcast(base_primes(math.isqrt(limit)))
    n_segments = limit // segment_size + 1
    segments = spark.range(0, n_segments, numPartitions=max(1, min(n_segments, 4096)))
    return segments.withColumnRenamed("id", "segment").mapInPandas(
        _sieve_segments(limit, segment_size, small), "prime long"
    )


def count_primes(spark: SparkSession, limit: int, segment_size: int = 1 << 20) -> DataFrame:
    """Exactly one row: the number of primes up to and including ``limit``."""
    return primes(spark, limit, segment_size).agg(F.count("*").alias("n_primes"))

"""Prime counts over integer ranges sized by the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.operators import integers
from fathom.sources.tables import read_table


def prime_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primes up to the largest key named in the set-call log, and how many there are."""
    top = read_table(spark, data_dir, "set_ops").agg(F.max("key").alias("m")).collect()[0]["m"]
    limit = int(top) if top is not None else 0
    return integers.count_primes(spark, limit).select(
        F.lit(limit).cast("bigint").alias("limit"), "n_primes"
    )


PRIME_COUNT_SQL = """
WITH lim AS (SELECT coalesce(max(key), 0) AS m FROM set_ops)
SELECT (SELECT m FROM lim)::BIGINT AS limit, count(*)::BIGINT AS n_primes
FROM range(2, (SELECT m FROM lim) + 1) t(n)
WHERE NOT EXISTS (SELECT 1 FROM range(2, floor(sqrt(n))::BIGINT + 1) d(k) WHERE n % k = 0)
"""

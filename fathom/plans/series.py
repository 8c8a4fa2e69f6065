"""Numeric series jobs: validation, reciprocal sums, neighbour averaging.

Points sharing ``(series_id, idx)`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.functions.numeric import reciprocal
from fathom.operators import series
from fathom.session import broadcast_if_small, work_dir
from fathom.sources.tables import read_table


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "series_points").dropDuplicates(["series_id", "idx"])


def series_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: points, repeats, nulls, index range and whether it can be smoothed."""
    return series.series_stats(read_table(spark, data_dir, "series_points"))


def reciprocal_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of ``1 / value`` over every distinct point with a value; one row, 0.0 when empty."""
    # Copies of a point are identical, so the null filter can run before de-duplication.
    df = (
        read_table(spark, data_dir, "series_points")
        .where(F.col("value").isNotNull())
        .dropDuplicates(["series_id", "idx"])
    )
    return df.agg(F.coalesce(F.sum(reciprocal("value")), F.lit(0.0)).alias("reciprocal_sum"))


def reciprocal_sum_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: number of values and the sum of their reciprocals."""
    r = F.when(F.col("value").isNotNull(), reciprocal("value"))
    return _points(spark, data_dir).groupBy("series_id").agg(
        F.count("value").alias("n"),
        F.coalesce(F.sum(r), F.lit(0.0)).alias("reciprocal_sum"),
    )


def valid_points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct points of valid series, and the ids of the series set aside."""
    stats = series.series_stats(read_table(spark, data_dir, "series_points"))
    valid_ids = broadcast_if_small(stats.where("valid").select("series_id"))
    points = _points(spark, data_dir).join(valid_ids, "series_id", "left_semi")
    rejected = stats.where(~F.col("valid")).select(
        "series_id", "n_points", "n_null", "min_idx", "max_idx"
    )
    return points, rejected


def neighbor_average_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One averaging step over every valid series; ends keep their value."""
    points, _ = valid_points(spark, data_dir)
    return series.smooth(points, 1)


def iterative_average(
    spark: SparkSession, data_dir: str, steps: int = 8, out_dir: str | None = None
) -> DataFrame:
    """Whole smoothing job: set aside invalid series, smooth the rest, write both."""
    out = out_dir or work_dir(spark, "iterative_average")
    points, rejected = valid_points(spark, data_dir)
    rejected.write.mode("overwrite").parquet(f"{out}/rejected_series")
    series.smooth(points, steps).write.mode("overwrite").parquet(f"{out}/smoothed")
    return spark.read.parquet(f"{out}/smoothed")


def iterative_average_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """A thousand averaging steps over every valid series."""
    return iterative_average(spark, data_dir, steps=1000)


_DISTINCT = "(SELECT DISTINCT series_id, idx, value FROM series_points)"

SERIES_VALIDATION_SQL = """
WITH p AS (SELECT series_id, idx, count(*) AS copies, any_value(value) AS value
           FROM series_points GROUP BY series_id, idx),
s AS (SELECT series_id, count(*)::BIGINT AS n_points, sum(copies - 1)::BIGINT AS n_repeated,
             count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null,
             min(idx) AS min_idx, max(idx) AS max_idx FROM p GROUP BY series_id)
SELECT *, (n_null = 0 AND min_idx = 0 AND max_idx = n_points - 1 AND n_points >= 3) AS valid
FROM s
"""

_RECIP = "CASE WHEN value = 0 THEN (CASE WHEN signbit(value) THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END) ELSE 1.0 / value END"

RECIPROCAL_SUM_SQL = f"""
SELECT coalesce(sum({_RECIP}), 0.0)::DOUBLE AS reciprocal_sum FROM {_DISTINCT} WHERE value IS NOT NULL
"""

RECIPROCAL_SUM_BY_SERIES_SQL = f"""
SELECT series_id, count(value)::BIGINT AS n, coalesce(sum({_RECIP}), 0.0)::DOUBLE AS reciprocal_sum
FROM {_DISTINCT} GROUP BY series_id
"""


def smoothing_sql(steps: int) -> str:
    """Reference SQL: ``steps`` chained window steps over whole valid series."""
    ctes = [
        f"v0 AS (SELECT series_id, idx, value FROM {_DISTINCT} WHERE series_id IN "
        f"(SELECT series_id FROM ({SERIES_VALIDATION_SQL}) WHERE valid))"
    ]
    for s in range(1, steps + 1):
        p = f"v{s - 1}"
        ctes.append(
            f"v{s} AS (SELECT series_id, idx, CASE WHEN lag(value) OVER w IS NULL OR "
            f"lead(value) OVER w IS NULL THEN value ELSE (lag(value) OVER w + lead(value) OVER w)"
            f" / 2 END AS value FROM {p} WINDOW w AS (PARTITION BY series_id ORDER BY idx))"
        )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT series_id, idx, value FROM v{steps}"


NEIGHBOR_AVERAGE_STEP_SQL = smoothing_sql(1)
ITERATIVE_AVERAGE_SQL = smoothing_sql(8)

"""Record-table analytics: de-duplication, validity checks, filtered aggregates and modes.

Every aggregate here is a two-phase hash aggregate (partial per task, final after the
shuffle), so a hot group value costs one partial row per task, never a skewed task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key; rows sharing a key are copies, so any one of them is kept."""
    return df.dropDuplicates(list(keys))


def is_number(col: str) -> Column:
    """Non-null and not NaN."""
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def first_failing_field(checks: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first field whose check fails, or null when every check passes."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(list(checks)):
        out = F.when(~ok, F.lit(name)).otherwise(out)
    return out


def select_cohort(df: DataFrame, where: Column, cols: Sequence[str]) -> DataFrame:
    """Rows meeting ``where``, projected to ``cols``."""
    return df.where(where).select(*cols)


def filtered_mean(df: DataFrame, col: str, where: Column, name: str = "mean") -> DataFrame:
    """Exactly one row: the mean of ``col`` over rows meeting ``where`` (null when none)."""
    return df.where(where).agg(F.avg(col).alias(name))


def filtered_count(df: DataFrame, where: Column, name: str = "n") -> DataFrame:
    """Exactly one row: the number of rows meeting ``where``."""
    return df.agg(F.count_if(F.coalesce(where, F.lit(False))).alias(name))


def value_counts(df: DataFrame, col: str, where: Column, name: str = "n") -> DataFrame:
    """Frequency of each non-null value of ``col`` among rows meeting ``where``."""
    return df.where(where & F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias(name))


def most_common(counts: DataFrame, col: str, n: str = "n") -> DataFrame:
    """Exactly one row from a frequency table: the value with the highest count.

    Ties go to the smallest value in binary order. With no values the row holds null and 0.
    A global ``min`` over ``(-count, value)`` keeps this a partial aggregate: each task
    contributes one candidate, whatever the number of distinct values.
    """
    best = F.min(F.struct((-F.col(n)).alias("neg_n"), F.col(col).alias("value")))
    return counts.agg(best.alias("best")).select(
        F.col("best.value").alias(col),
        F.coalesce(-F.col("best.neg_n"), F.lit(0)).cast("bigint").alias(n),
    )


def most_common_value(df: DataFrame, col: str, where: Column, n: str = "n") -> DataFrame:
    """The most frequent non-null value of ``col`` among rows meeting ``where``."""
    return most_common(value_counts(df, col, where, n), col, n)

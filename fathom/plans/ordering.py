"""Late-row checks on append logs: rows stamped no later than the row before them.

Each log has a unique order column (``seq`` or ``request_id``) and a timestamp. Copies of a
row count once. The comparison runs over blocks of the order column (see
``fathom.operators.series.lagged_violations``), never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.operators.series import lagged_violations
from fathom.sources.tables import read_table


def late_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers issued no later than the transfer before them in ``seq`` order."""
    return lagged_violations(read_table(spark, data_dir, "transfers"), "seq", "issued_at")


def late_set_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set calls issued no later than the call before them in ``seq`` order."""
    return lagged_violations(read_table(spark, data_dir, "set_ops"), "seq", "issued_at")


def late_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests received no later than the request before them in id order."""
    return lagged_violations(
        read_table(spark, data_dir, "request_lines"), "request_id", "received_at"
    )


def lag_violation_sql(table: str, order_col: str, time_col: str) -> str:
    return f"""
WITH d AS (SELECT DISTINCT {order_col}, {time_col} FROM {table}),
l AS (SELECT {order_col}, {time_col}, lag({time_col}) OVER (ORDER BY {order_col}) AS prev_{time_col} FROM d)
SELECT * FROM l WHERE prev_{time_col} IS NOT NULL AND {time_col} <= prev_{time_col}
"""


LATE_TRANSFERS_SQL = lag_violation_sql("transfers", "seq", "issued_at")
LATE_SET_OPS_SQL = lag_violation_sql("set_ops", "seq", "issued_at")
LATE_REQUESTS_SQL = lag_violation_sql("request_lines", "request_id", "received_at")

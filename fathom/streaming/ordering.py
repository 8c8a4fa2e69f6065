"""Late-row checks over a log read as a stream.

Rows may arrive in any order. Each micro-batch checks all known rows from its lowest one on, with
the row before them in front, and so replaces what earlier batches found in that range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fathom.operators.series import lagged_violations
from fathom.streaming.common import BatchTable


class LateRowChecker:
    """``foreachBatch`` function adding to ``rows``, ``late`` and ``progress`` below ``out``.

    ``progress`` holds the lowest order value of each batch, and the last row known after it.
    """

    def __init__(self, order_col: str, time_col: str, out: str) -> None:
        self.order_col, self.time_col = order_col, time_col
        row = f"{order_col} long, {time_col} timestamp"
        self.rows = BatchTable(out, "rows", row)
        self.late = BatchTable(out, "late", f"{row}, prev_{time_col} timestamp")
        self.progress = BatchTable(out, "progress", f"lowest long, {row}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark, o, t = batch.sparkSession, self.order_col, self.time_col
        self.rows.write(batch.dropDuplicates([o]), batch_id)
        rows, log = self.rows.at(spark, batch_id), self.rows.before(spark, batch_id)
        lowest = F.lit(rows.agg(F.min(o)).first()[0]).cast("long")
        last = self.progress.at(spark, batch_id - 1).select(o, t)
        # The row in front is the last one known, unless this batch reaches further back.
        in_order = last.where(F.col(o) >= lowest).isEmpty()
        front = last if in_order else _last_row(log.where(F.col(o) < lowest), o, t)
        front = front.where(F.col(o).isNotNull())
        known = rows.unionByName(log.where(F.col(o) >= lowest).select(o, t)).unionByName(front)
        late = lagged_violations(known, o, t)
        self.late.write(late, batch_id)
        top = _last_row(rows.unionByName(last), o, t)
        self.progress.write(top.withColumn("lowest", lowest), batch_id)

    def late_rows(self, spark: SparkSession) -> DataFrame:
        """All late rows, each as the last batch that checked it found it."""
        later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
        # One row per micro-batch.
        checks = self.progress.read(spark).select("batch_id", F.min("lowest").over(later).alias("end"))
        found = self.late.read(spark).join(checks, "batch_id")
        found = found.where(F.col("end").isNull() | (F.col(self.order_col) < F.col("end")))
        return found.select(self.order_col, self.time_col, f"prev_{self.time_col}")


def _last_row(rows: DataFrame, order_col: str, time_col: str) -> DataFrame:
    """The row with the highest order value; one row of nulls when there is none."""
    return rows.agg(
        F.max(order_col).alias(order_col), F.max_by(time_col, order_col).alias(time_col)
    )

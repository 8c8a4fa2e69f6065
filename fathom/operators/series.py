"""Ordered numeric series: validation, neighbour averaging and lagged comparisons.

A series is ``(key, idx, value)`` with ``idx`` contiguous from 0. Windows never span a whole
series: points are cut into blocks of ``block_size`` positions, each block receives copies of
the ``halo`` nearest points of its neighbouring blocks, and a step only reads rows inside its
block. One hot series therefore spreads over many tasks, each holding at most
``block_size + 2 * halo`` rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fathom.session import ScratchTables, cut_lineage

# Up to this many steps run as stacked built-in window expressions (JVM side, one shuffle
# and one sort); more steps run in vectorised NumPy inside each block.
WINDOW_STEPS_MAX = 16


def series_stats(points: DataFrame, key: str = "series_id") -> DataFrame:
    """Per series: distinct points, repeated rows, null values, index range and validity.

    A series is valid when it has no null value, ``idx`` runs from 0 without gaps and it has
    at least three points. Copies of a point do not make a series invalid.
    """
    per_point = points.groupBy(key, "idx").agg(
        F.count("*").alias("copies"), F.first("value", ignorenulls=True).alias("value")
    )
    stats = per_point.groupBy(key).agg(
        F.count("*").alias("n_points"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeated"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.min("idx").alias("min_idx"),
        F.max("idx").alias("max_idx"),
    )
    valid = (
        (F.col("n_null") == 0)
        & (F.col("min_idx") == 0)
        & (F.col("max_idx") == F.col("n_points") - 1)
        & (F.col("n_points") >= 3)
    )
    return stats.withColumn("valid", valid)


def with_blocks(points: DataFrame, block_size: int, halo: int) -> DataFrame:
    """Copy each point to its own block (``own`` true) and, near an edge, to the adjacent one."""
    if halo > block_size:
        raise ValueError("halo must not exceed block_size")
    b = F.floor(F.col("idx") / F.lit(block_size)).cast("bigint")
    off = F.col("idx") - b * F.lit(block_size)
    copies = F.array(
        F.struct(b.alias("block"), F.lit(True).alias("own")),
        F.when((off < halo) & (b > 0), F.struct((b - 1).alias("block"), F.lit(False).alias("own"))),
        F.when(off >= block_size - halo, F.struct((b + 1).alias("block"), F.lit(False).alias("own"))),
    )
    return points.withColumn("_copy", F.explode(F.filter(copies, lambda c: c.isNotNull()))).select(
        *[c for c in points.columns], F.col("_copy.block").alias("block"), F.col("_copy.own").alias("own")
    )


def _average_once(value: str, window) -> Column:
    prev, nxt = F.lag(value).over(window), F.lead(value).over(window)
    return F.when(prev.isNull() | nxt.isNull(), F.col(value)).otherwise((prev + nxt) / F.lit(2.0))


def _smooth_windows(blocked: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    w = Window.partitionBy(*keys, "block").orderBy("idx")
    for _ in range(steps):
        blocked = blocked.withColumn("value", _average_once("value", w))
    return blocked


def _smooth_numpy(blocked: DataFrame, keys: Sequence[str], steps: int) -> DataFrame:
    schema = blocked.schema

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("idx", kind="stable")
        v = pdf["value"].to_numpy(dtype=np.float64, copy=True)
        if len(v) > 2:
            for _ in range(steps):
                v[1:-1] = (v[:-2] + v[2:]) / 2.0
        pdf = pdf.copy()
        pdf["value"] = v
        return pdf

    return blocked.groupBy(*keys, "block").applyInPandas(run, schema)


def smooth(
    points: DataFrame,
    steps: int,
    keys: Sequence[str] = ("series_id",),
    block_size: int = 1 << 16,
    steps_per_round: int = 1024,
) -> DataFrame:
    """Repeat neighbour averaging ``steps`` times with both ends of each series fixed.

    Every interior value becomes the mean of its two neighbours from the previous step; the
    point's own value is not used. ``points`` must hold valid series only, one row per point.
    Long runs proceed in rounds of at most ``steps_per_round`` steps, with a lineage cut
    between rounds. Results do not depend on ``block_size`` or partitioning.
    """
    keys = list(keys)
    cols = [*keys, "idx", "value"]
    out = points.select(*cols)
    done = 0
    while done < steps:
        r = min(steps - done, steps_per_round)
        size = max(block_size, 2 * r)
        blocked = with_blocks(out, size, r)
        if r <= WINDOW_STEPS_MAX:
            blocked = _smooth_windows(blocked, keys, r)
        else:
            blocked = _smooth_numpy(blocked, keys, r)
        out = blocked.where(F.col("own")).select(*cols)
        done += r
        if done < steps:
            out = cut_lineage(out)
    return out


def _scan_ranges(names: list[str]) -> Callable:
    """Compare neighbours in sorted (order, time) rows; columns of the result are called ``names``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            order = rows.column(0).to_numpy()
            rows = rows.filter(np.append(True, order[1:] != order[:-1])).combine_chunks()
            times = rows.column(1)
            late = pc.less_equal(times.slice(1), times.slice(0, len(times) - 1))
            at = np.flatnonzero(pc.fill_null(late, False).to_numpy())
            found = [rows.column(0).take(at + 1), times.take(at + 1), times.take(at), pa.repeat(False, len(at))]
            yield from pa.table(found, names).to_batches()
            first = first or rows.slice(0, 1).to_batches()[0]
            last = rows.slice(len(times) - 1).to_batches()[0]
        if first is not None:
            yield pa.RecordBatch.from_arrays([*first.columns, last.column(1), pa.array([True])], names)

    return scan


def lagged_violations(
    df: DataFrame, order_col: str, time_col: str, ranges: int | None = None
) -> DataFrame:
    """Rows whose ``time_col`` is not strictly above the previous row's in ``order_col`` order.

    Rows sharing ``order_col`` are copies and count once; those without one are left out. Spark
    samples the order to cut it into ranges of about equal numbers of rows, however sparse the
    values are. Each task scans its range in one pass, and leaves one row with the range's first
    row and last time; only these rows are compared across ranges.
    """
    moment, prev = df.schema[time_col].dataType.simpleString(), f"prev_{time_col}"
    rows = df.select(F.col(order_col).cast("long"), time_col).where(F.col(order_col).isNotNull())
    by = [order_col] if ranges is None else [ranges, order_col]
    scanned = rows.repartitionByRange(*by).sortWithinPartitions(order_col).mapInArrow(
        _scan_ranges([order_col, time_col, prev, "is_range"]),
        f"`{order_col}` long, `{time_col}` {moment}, `{prev}` {moment}, is_range boolean",
    )
    scanned = ScratchTables(df.sparkSession, "late-rows").cut(scanned)
    last = F.lag(prev).over(Window.orderBy(order_col))
    firsts = scanned.where("is_range").withColumn(prev, last).where(F.col(time_col) <= F.col(prev))
    return scanned.where("NOT is_range").unionByName(firsts).drop("is_range")

"""Matrices stored as cells ``(matrix_id, i, j, v)`` with declared shapes.

A matrix holds its distinct cells inside its declared shape; missing cells are 0. Products are
computed block by block: a task adds up one block of the result, reading the blocks of both
operands in the order of the shared index, so it never holds more than three blocks. A long shared
index is cut into bands that different tasks take, and a second step adds up what they found; so a
product with few result blocks, such as that of a tall matrix with itself, still uses many tasks.
Only stored cells are multiplied, so a missing cell adds nothing, even against an infinite one.
Row form (one dense array per row) is used where a result row must be complete.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fathom.session import fits

# Rows and columns of a block. A task of a product holds three blocks of doubles, 6 MB.
BLOCK = 512
# Blocks of the shared index that a task takes for one block of the result.
BAND_BLOCKS = 64
#: Most cells of right operands that are sent to all tasks, some 80 MB.
BROADCAST_CELLS = 1_000_000


def _inside(i: Column, j: Column, rows: Column, cols: Column) -> Column:
    return (i >= 0) & (i < rows) & (j >= 0) & (j < cols)


def clean_cells(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Distinct cells of declared matrices that lie inside the declared shape."""
    dims = shapes.select("matrix_id", "n_rows", "n_cols")
    return (
        cells.join(dims, "matrix_id")
        .where(_inside(F.col("i"), F.col("j"), F.col("n_rows"), F.col("n_cols")))
        .select("matrix_id", "i", "j", "v")
        .dropDuplicates(["matrix_id", "i", "j"])
    )


def validation(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per matrix in either table: declared flag, distinct and repeated cells, outside and zero cells."""
    per_cell = cells.groupBy("matrix_id", "i", "j").agg(
        F.count("*").alias("copies"), F.first("v").alias("v")
    )
    dims = shapes.select("matrix_id", "n_rows", "n_cols")
    marked = per_cell.join(dims, "matrix_id", "left").withColumn(
        "inside",
        F.coalesce(_inside(F.col("i"), F.col("j"), F.col("n_rows"), F.col("n_cols")), F.lit(False)),
    )
    stats = marked.groupBy("matrix_id").agg(
        F.count("*").alias("n_cells"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("n_repeated"),
        F.count_if(~F.col("inside")).alias("n_outside"),
        F.count_if(F.col("inside") & (F.col("v") == 0)).alias("n_zero"),
    )
    declared = shapes.select("matrix_id", F.lit(True).alias("declared"))
    return stats.join(declared, "matrix_id", "full").select(
        "matrix_id",
        F.coalesce("declared", F.lit(False)).alias("declared"),
        *[
            F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
            for c in ("n_cells", "n_repeated", "n_outside", "n_zero")
        ],
    )


def pairs(shapes: DataFrame, kind: str, left: str, right: str) -> DataFrame:
    """Declared pairs of ``kind``: ``matrix_id`` as ``left`` and ``pair_with`` as ``right``, with shapes."""
    a = shapes.where(F.col("pair_kind") == F.lit(kind)).select(
        F.col("matrix_id").alias(left),
        F.col("pair_with").alias(right),
        F.col("n_rows").alias("l_rows"),
        F.col("n_cols").alias("l_cols"),
    )
    b = shapes.select(
        F.col("matrix_id").alias(right), F.col("n_rows").alias("r_rows"), F.col("n_cols").alias("r_cols")
    )
    return a.join(b, right)


def multiply_pairs(shapes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Conformable multiply pairs, and pairs whose inner dimensions differ."""
    p = pairs(shapes, "multiply", "left_id", "right_id")
    ok = F.col("l_cols") == F.col("r_rows")
    return p.where(ok), p.where(~ok)


def _spread(cells: DataFrame, keys: Sequence[str], own: str, other: str, side: int, block: int) -> DataFrame:
    """One operand in blocks, each sent to every block of the result that needs it.

    ``cells`` is ``(*keys, o, k, v, across)``: ``k`` is the shared index, ``o`` the one that the
    result keeps, and ``across`` the length of the result's other side.
    """
    size = F.lit(block)
    blocks = cells.groupBy(
        *keys, "across", F.floor(F.col("o") / size).alias(own), F.floor(F.col("k") / size).alias("bk")
    ).agg(
        F.collect_list((F.col("o") % size).cast("int")).alias("o"),
        F.collect_list((F.col("k") % size).cast("int")).alias("k"),
        F.collect_list("v").alias("v"),
    )
    last = F.floor((F.col("across") - 1) / size)
    return blocks.select(
        *keys, own, F.explode(F.sequence(F.lit(0).cast("long"), last)).alias(other),
        "bk", F.lit(side).alias("side"), "o", "k", "v",
    )


def _add_product(total: np.ndarray, left: tuple, right: tuple) -> None:
    """Add the product of two blocks, given as offsets and values of their stored cells."""
    (i, ik, x), (j, jk, y) = left, right
    # Infinities and NaN would spread to missing cells in a plain product of arrays.
    odd = np.zeros(len(total), bool)
    odd[ik[~np.isfinite(x)]] = True
    odd[jk[~np.isfinite(y)]] = True
    rows, row = np.unique(i, return_inverse=True)
    cols, col = np.unique(j, return_inverse=True)
    a, b = np.zeros((len(rows), len(total))), np.zeros((len(total), len(cols)))
    a[row, ik] = np.where(odd[ik], 0, x)
    b[jk, col] = np.where(odd[jk], 0, y)
    total[np.ix_(rows, cols)] += a @ b
    for k in np.flatnonzero(odd):
        mine, theirs = ik == k, jk == k
        total[np.ix_(i[mine], j[theirs])] += np.outer(x[mine], y[theirs])


def _add_up(keys: Sequence[str], block: int) -> Callable:
    """Add up result blocks from operand blocks sorted by result block, band, shared index and side."""

    def cells(place: tuple, total: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero(total)
        out = {k: pa.array([v] * len(i), pa.string()) for k, v in zip(keys, place)}
        out |= {"i": pa.array(i + place[-3] * block), "j": pa.array(j + place[-2] * block)}
        return pa.RecordBatch.from_pydict(out | {"v": pa.array(total[i, j])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total, left, left_k = None, None, None, None
        for batch in batches:
            *places, ks, sides = (c.to_pylist() for c in batch.columns[:-3])
            for row, (*now, k, side) in enumerate(zip(*places, ks, sides, strict=True)):
                if now != place:
                    if place is not None:
                        yield cells(place, total)
                    place, total, left_k = now, np.zeros((block, block)), None
                operand = tuple(c[row].values.to_numpy() for c in batch.columns[-3:])
                if side == 0:
                    left, left_k = operand, k
                elif left_k == k:
                    with np.errstate(invalid="ignore", over="ignore"):
                        _add_product(total, left, operand)
        if place is not None:
            yield cells(place, total)

    return run


def _multiply(
    left: DataFrame, right: DataFrame, keys: Sequence[str], longest: int, block: int, band_blocks: int
) -> DataFrame:
    """Non-zero cells ``(*keys, i, j, v)`` of the products of operands in the form of ``_spread``.

    ``longest`` is the greatest length of a shared index.
    """
    place = [*keys, "bi", "bj", "band"]
    blocks = _spread(left.where("v IS NOT NULL"), keys, "bi", "bj", 0, block).unionByName(
        _spread(right.where("v IS NOT NULL"), keys, "bj", "bi", 1, block)
    )
    schema = ", ".join(f"{k} string" for k in keys) + ", i long, j long, v double"
    parts = (
        blocks.withColumn("band", F.floor(F.col("bk") / band_blocks))
        .select(*place, "bk", "side", "o", "k", "v")
        .repartition(*place)
        .sortWithinPartitions(*place, "bk", "side")
        .mapInArrow(_add_up(keys, block), schema)
    )
    if longest <= block * band_blocks:
        return parts
    return parts.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v")).where("v != 0")


def _longest(shapes: DataFrame, length: str) -> int:
    """Greatest declared length; reads the small table of shapes only."""
    return shapes.agg(F.max(length)).first()[0] or 0


def product_cells(
    cells: DataFrame, pair_table: DataFrame, block: int = BLOCK, band_blocks: int = BAND_BLOCKS
) -> DataFrame:
    """Cell-form products ``C = A B`` for every pair; zero results are left out."""
    keys = ["left_id", "right_id"]
    left = cells.withColumnRenamed("matrix_id", "left_id").join(pair_table, "left_id")
    right = cells.withColumnRenamed("matrix_id", "right_id").join(pair_table, "right_id")
    return _multiply(
        left.select(*keys, F.col("i").alias("o"), F.col("j").alias("k"), "v", F.col("r_cols").alias("across")),
        right.select(*keys, F.col("j").alias("o"), F.col("i").alias("k"), "v", F.col("l_rows").alias("across")),
        keys,
        _longest(pair_table, "l_cols"),
        block,
        band_blocks,
    )


def gram_cells(
    cells: DataFrame, shapes: DataFrame, block: int = BLOCK, band_blocks: int = BAND_BLOCKS
) -> DataFrame:
    """Cell-form ``G = transpose(A) A`` per matrix; zero results are left out."""
    sized = cells.join(shapes.select("matrix_id", F.col("n_cols").alias("across")), "matrix_id")
    operand = sized.select("matrix_id", F.col("j").alias("o"), F.col("i").alias("k"), "v", "across")
    return _multiply(operand, operand, ["matrix_id"], _longest(shapes, "n_rows"), block, band_blocks)


def dense_rows(cells: DataFrame, dims: DataFrame, keys: Sequence[str] = ("matrix_id",)) -> DataFrame:
    """Row form: one row per key and every ``i`` below ``n_rows``, with ``n_cols`` values.

    ``cells`` is ``(*keys, i, j, v)``; ``dims`` is ``(*keys, n_rows, n_cols)``. Missing cells and
    all-zero rows become zeros.
    """
    keys = list(keys)
    entries = cells.groupBy(*keys, "i").agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("m"))
    every_row = dims.select(
        *keys, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("n_rows") - 1)).alias("i"), "n_cols"
    ).where(F.col("n_rows") > 0)
    full = every_row.join(entries, [*keys, "i"], "left")

    def zeros_between(before: Column, after: Column) -> Column:
        before = F.coalesce(before, F.lit(-1))
        return F.array_repeat(F.lit(0.0), (after - before - 1).cast("int"))

    def with_gap(cell: Column, at: Column) -> Column:
        gap = zeros_between(F.get("m", at - 1)["j"], cell["j"])
        return F.concat(gap, F.array(F.coalesce(cell["v"], F.lit(0.0))))

    stored = F.coalesce(F.flatten(F.transform("m", with_gap)), F.array().cast("array<double>"))
    rest = zeros_between(F.get("m", F.size("m") - 1)["j"], F.col("n_cols"))
    return full.select(*keys, "i", F.concat(stored, rest).alias("values"))


def flat(rows: DataFrame, dims: DataFrame) -> DataFrame:
    """One row per matrix: its rows concatenated in row-major order."""
    ordered = rows.groupBy("matrix_id").agg(F.sort_array(F.collect_list(F.struct("i", "values"))).alias("r"))
    return dims.join(ordered, "matrix_id", "left").select(
        "matrix_id",
        "n_rows",
        "n_cols",
        F.coalesce(F.flatten(F.transform("r", lambda x: x["values"])), F.array().cast("array<double>")).alias("values"),
    )


def rows_to_cells(rows: DataFrame, keys: Sequence[str] = ("matrix_id",), keep_zeros: bool = False) -> DataFrame:
    """Row form back to cell form: ``(*keys, i, values)`` -> ``(*keys, i, j, v)``.

    Zeros are dropped unless ``keep_zeros`` (a missing cell reads as 0 in cell form).
    """
    cells = rows.select(*keys, "i", F.posexplode("values").alias("j", "v")).withColumn(
        "j", F.col("j").cast("bigint")
    )
    return cells if keep_zeros else cells.where(F.col("v") != 0)


def flat_to_cells(flat_rows: DataFrame, keep_zeros: bool = False) -> DataFrame:
    """Flat row-major form back to cell form: position ``p`` is cell ``(p div n_cols, p mod n_cols)``."""
    cells = flat_rows.select("matrix_id", "n_cols", F.posexplode("values").alias("p", "v")).select(
        "matrix_id",
        F.expr("p div n_cols").cast("bigint").alias("i"),
        F.expr("p % n_cols").cast("bigint").alias("j"),
        "v",
    )
    return cells if keep_zeros else cells.where(F.col("v") != 0)


def broadcast_product_cells(
    cells: DataFrame, pair_table: DataFrame, block: int = BLOCK, most_cells: int = BROADCAST_CELLS
) -> DataFrame:
    """``product_cells`` with the right operands sent to all tasks, so that the left ones stay in place.

    Only stored cells meet, and each task adds up its own products first. Right operands of more
    than ``most_cells`` cells in all go through the shuffled block product instead.
    """
    keys = ["left_id", "right_id"]
    right = cells.where("v IS NOT NULL").withColumnRenamed("matrix_id", "right_id").join(pair_table, "right_id")
    right = right.select(*keys, F.col("i").alias("k"), "j", F.col("v").alias("w"))
    if not fits(right, most_cells):
        return product_cells(cells, pair_table, block)
    left = cells.where("v IS NOT NULL").select(F.col("matrix_id").alias("left_id"), "i", F.col("j").alias("k"), "v")
    products = left.join(F.broadcast(right), ["left_id", "k"])
    return products.groupBy(*keys, "i", "j").agg(F.sum(F.col("v") * F.col("w")).alias("v")).where("v != 0")


def product_rows(
    cells: DataFrame, pair_table: DataFrame, block: int = BLOCK, most_cells: int = BROADCAST_CELLS
) -> DataFrame:
    """Row-form products: every row of every ``A B`` as a full array of ``B.n_cols`` values."""
    dims = pair_table.select(
        "left_id", "right_id", F.col("l_rows").alias("n_rows"), F.col("r_cols").alias("n_cols")
    )
    return dense_rows(broadcast_product_cells(cells, pair_table, block, most_cells), dims, ("left_id", "right_id"))


def apply_updates(cells: DataFrame, pair_table: DataFrame, mode: str) -> DataFrame:
    """Apply update matrices U to targets T cell by cell, over T's shape.

    ``mode`` is ``set`` (a stored cell of U replaces T's value, a stored 0 included) or
    ``increment`` (T + U). Cells of U outside T's shape are ignored; zero results are left out.
    """
    keys = pair_table.select("update_id", "target_id", "r_rows", "r_cols")
    t = cells.join(keys.withColumnRenamed("target_id", "matrix_id"), "matrix_id").select(
        F.col("matrix_id").alias("target_id"), "update_id", "i", "j", F.col("v").alias("t")
    )
    u = (
        cells.join(keys.withColumnRenamed("update_id", "matrix_id"), "matrix_id")
        .where(_inside(F.col("i"), F.col("j"), F.col("r_rows"), F.col("r_cols")))
        .select("target_id", F.col("matrix_id").alias("update_id"), "i", "j", F.col("v").alias("u"))
    )
    if mode == "set":
        joined = t.join(u, ["target_id", "update_id", "i", "j"], "full")
        v = F.when(F.col("u").isNotNull(), F.col("u")).otherwise(F.col("t"))
        out = joined.select("target_id", "update_id", "i", "j", v.alias("v"))
    elif mode == "increment":
        both = t.select("target_id", "update_id", "i", "j", F.col("t").alias("x")).unionByName(
            u.select("target_id", "update_id", "i", "j", F.col("u").alias("x"))
        )
        out = both.groupBy("target_id", "update_id", "i", "j").agg(F.sum("x").alias("v"))
    else:
        raise ValueError(f"unknown update mode {mode!r}")
    return out.where(F.col("v") != 0)

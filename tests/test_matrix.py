"""Matrix products, layouts and updates against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from fathom.operators import matrix

CELLS = "matrix_id string, i long, j long, v double"
SHAPES = "matrix_id string, n_rows long, n_cols long, pair_with string, pair_kind string"


def _cells(spark, named):
    rows = []
    for name, m in named.items():
        for (i, j), v in np.ndenumerate(m):
            if v != 0:
                rows.append((name, i, j, float(v)))
    return spark.createDataFrame(rows, CELLS)


def _shapes(spark, rows):
    return spark.createDataFrame(rows, SHAPES)


def _dense(rows, key, shape):
    out = np.zeros(shape)
    for r in rows:
        out[r["i"], r["j"]] = r["v"]
    return out


def test_two_by_two_product(spark):
    a = np.array([[1, 2], [3, 4]])
    b = np.array([[0, 1], [1, 0]])
    shapes = _shapes(spark, [("a", 2, 2, "b", "multiply"), ("b", 2, 2, None, None)])
    ok, _ = matrix.multiply_pairs(shapes)
    got = _dense(matrix.product_cells(_cells(spark, {"a": a, "b": b}), ok).collect(), None, (2, 2))
    assert (got == np.array([[2, 1], [4, 3]])).all()


@pytest.mark.parametrize("m,n,p,density", [(7, 5, 4, 1.0), (30, 20, 12, 0.1), (9, 9, 9, 0.5)])
def test_products_match_numpy(spark, m, n, p, density):
    rng = np.random.default_rng(m * n * p)
    a = rng.integers(0, 100, (m, n)) * (rng.random((m, n)) < density)
    b = rng.integers(0, 100, (n, p)) * (rng.random((n, p)) < density)
    cells = _cells(spark, {"a": a, "b": b, "c": np.ones((3, 3))})
    shapes = _shapes(
        spark,
        [("a", m, n, "b", "multiply"), ("b", n, p, None, None), ("c", 3, 3, "a", "multiply")],
    )
    ok, bad = matrix.multiply_pairs(shapes)
    assert [r["left_id"] for r in bad.collect()] == (["c"] if m != 3 else [])
    want = a @ b
    got = _dense(matrix.product_cells(cells, ok).where("left_id = 'a'").collect(), None, (m, p))
    assert (got == want).all()
    for most_cells in (1_000, 10):  # right operands sent to all tasks, or shuffled
        product = matrix.product_rows(cells, ok, most_cells=most_cells).where("left_id = 'a'")
        rows = {r["i"]: r["values"] for r in product.collect()}
        assert sorted(rows) == list(range(m))
        assert (np.array([rows[i] for i in range(m)]) == want).all()
    gram = _dense(matrix.gram_cells(cells.where("matrix_id = 'a'"), shapes).collect(), None, (n, n))
    assert (gram == a.T @ a).all()


def test_layouts_and_updates(spark):
    t = np.array([[1, 0, 2], [0, 0, 3]])
    u = np.array([[0, 5], [7, 0], [9, 9]])
    cells = _cells(spark, {"t": t, "u": u}).unionByName(
        spark.createDataFrame([("u", 0, 0, 0.0), ("t", 5, 5, 4.0)], CELLS)
    )
    shapes = _shapes(spark, [("t", 2, 3, None, None), ("u", 3, 2, "t", "set")])
    clean = matrix.clean_cells(cells, shapes)
    dims = shapes.select("matrix_id", "n_rows", "n_cols")
    rows = {(r["matrix_id"], r["i"]): r["values"] for r in matrix.dense_rows(clean, dims).collect()}
    assert rows[("t", 1)] == [0.0, 0.0, 3.0] and rows[("u", 2)] == [9.0, 9.0]
    flat = {r["matrix_id"]: r["values"] for r in matrix.flat(matrix.dense_rows(clean, dims), dims).collect()}
    assert flat["t"] == [1.0, 0.0, 2.0, 0.0, 0.0, 3.0]
    pairs = matrix.pairs(shapes, "set", "update_id", "target_id")
    set_cells = {(r["i"], r["j"]): r["v"] for r in matrix.apply_updates(clean, pairs, "set").collect()}
    # The stored zero at (0, 0) overwrites 1; cells of u outside t's shape are ignored.
    assert set_cells == {(0, 1): 5.0, (0, 2): 2.0, (1, 0): 7.0, (1, 2): 3.0}
    inc = {(r["i"], r["j"]): r["v"] for r in matrix.apply_updates(clean, pairs, "increment").collect()}
    assert inc == {(0, 0): 1.0, (0, 1): 5.0, (0, 2): 2.0, (1, 0): 7.0, (1, 2): 3.0}


def test_validation_counts(spark):
    cells = spark.createDataFrame(
        [("a", 0, 0, 0.0), ("a", 0, 0, 0.0), ("a", 2, 0, 1.0), ("z", 0, 0, 1.0), ("a", -1, 0, 1.0)], CELLS
    )
    shapes = _shapes(spark, [("a", 2, 2, None, None), ("e", 1, 1, None, None)])
    got = {r["matrix_id"]: tuple(r)[1:] for r in matrix.validation(cells, shapes).collect()}
    assert got == {"a": (True, 3, 1, 2, 1), "z": (False, 1, 0, 1, 0), "e": (True, 0, 0, 0, 0)}


@pytest.mark.parametrize("block, band", [(3, 64), (4, 1), (2, 2), (64, 64)])
def test_products_do_not_depend_on_blocks_and_bands(spark, block, band):
    rng = np.random.default_rng(block)
    a = rng.integers(0, 100, (10, 7)) * (rng.random((10, 7)) < 0.7)
    b = rng.integers(0, 100, (7, 5))
    cells = _cells(spark, {"a": a, "b": b})
    shapes = _shapes(spark, [("a", 10, 7, "b", "multiply"), ("b", 7, 5, None, None), ("b2", 7, 5, "b", "multiply")])
    ok, _ = matrix.multiply_pairs(shapes)
    got = _dense(matrix.product_cells(cells, ok, block, band).collect(), None, (10, 5))
    assert (got == a @ b).all()
    gram = matrix.gram_cells(cells.where("matrix_id = 'a'"), shapes, block, band).collect()
    assert (_dense(gram, None, (7, 7)) == a.T @ a).all()


def test_a_tall_matrix_times_itself_is_shared_out(spark):
    # One block of the result, which the rows of the matrix reach through many bands.
    rng = np.random.default_rng(12)
    tall = rng.integers(0, 10, (400, 3))
    cells = _cells(spark, {"a": tall})
    shapes = _shapes(spark, [("a", 400, 3, None, None)])
    seen = spark.sparkContext.accumulator(0)
    add_up = matrix._add_up

    def counted(keys, block):
        run = add_up(keys, block)

        def bands(batches):
            for part in run(batches):
                seen.add(1)
                yield part

        return bands

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(matrix, "_add_up", counted)
        gram = matrix.gram_cells(cells, shapes, 10, 4).collect()
    assert (_dense(gram, None, (3, 3)) == tall.T @ tall).all() and len(gram) == 9
    assert seen.value == 10


@pytest.mark.parametrize("block", [2, 3, 512])
def test_infinite_and_nan_cells_meet_stored_cells_only(spark, block):
    inf, nan = float("inf"), float("nan")
    a = [(0, 0, inf), (0, 1, 2.0), (1, 1, 3.0), (2, 4, nan), (3, 2, 0.0), (3, 3, 1.0)]
    b = [(0, 0, 1.0), (1, 0, 1.0), (1, 3, 5.0), (2, 1, inf), (3, 2, -inf), (4, 4, 2.0)]
    want: dict = {}
    for i, k, x in a:
        for k2, j, y in b:
            if k == k2:
                want[i, j] = want.get((i, j), 0.0) + x * y
    cells = spark.createDataFrame([("a", *c) for c in a] + [("b", *c) for c in b], CELLS)
    shapes = _shapes(spark, [("a", 4, 5, "b", "multiply"), ("b", 5, 5, None, None)])
    ok, _ = matrix.multiply_pairs(shapes)
    got = {(r["i"], r["j"]): r["v"] for r in matrix.product_cells(cells, ok, block).collect()}
    assert {k: repr(v) for k, v in got.items()} == {k: repr(v) for k, v in want.items()}
    row = matrix.product_rows(cells, ok, block).where("i = 1").first()
    assert row["values"] == [3.0, 0.0, 0.0, 15.0, 0.0]


def test_layout_round_trips(spark):
    rng = np.random.default_rng(3)
    m = rng.integers(0, 5, (4, 6)) * (rng.random((4, 6)) < 0.5)
    cells = _cells(spark, {"m": m})
    dims = spark.createDataFrame([("m", 4, 6)], "matrix_id string, n_rows long, n_cols long")
    rows = matrix.dense_rows(cells, dims)
    back = sorted(tuple(r) for r in matrix.rows_to_cells(rows).collect())
    assert back == sorted(tuple(r) for r in cells.collect())
    flat = matrix.flat(rows, dims)
    again = sorted(tuple(r) for r in matrix.flat_to_cells(flat).collect())
    assert again == back
    full = matrix.flat_to_cells(flat, keep_zeros=True).count()
    assert full == 24

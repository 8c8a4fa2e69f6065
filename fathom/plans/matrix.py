"""Matrix jobs over ``matrix_cells`` and ``matrix_shapes``: checks, products, layouts, updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fathom.operators import matrix
from fathom.session import work_dir
from fathom.sources.tables import read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "matrix_cells"), read_table(spark, data_dir, "matrix_shapes")


def _clean(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cells, shapes = _tables(spark, data_dir)
    return matrix.clean_cells(cells, shapes), shapes


def matrix_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, shapes = _tables(spark, data_dir)
    return matrix.validation(cells, shapes)


def matmul(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole product job: every declared product in cell form; mismatched pairs are reported."""
    out = out_dir or work_dir(spark, "matmul")
    cells, shapes = _clean(spark, data_dir)
    ok, mismatched = matrix.multiply_pairs(shapes)
    mismatched.write.mode("overwrite").parquet(f"{out}/mismatched")
    matrix.product_cells(cells, ok).write.mode("overwrite").parquet(f"{out}/products")
    return spark.read.parquet(f"{out}/products")


def matmul_broadcast(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, shapes = _clean(spark, data_dir)
    ok, _ = matrix.multiply_pairs(shapes)
    return matrix.product_rows(cells, ok)


def matrix_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, shapes = _clean(spark, data_dir)
    return matrix.dense_rows(cells, shapes.select("matrix_id", "n_rows", "n_cols"))


def matrix_to_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, shapes = _clean(spark, data_dir)
    dims = shapes.select("matrix_id", "n_rows", "n_cols")
    return matrix.flat(matrix.dense_rows(cells, dims), dims)


def _updates(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    cells, shapes = _clean(spark, data_dir)
    pair_table = matrix.pairs(shapes, mode, "update_id", "target_id")
    return matrix.apply_updates(cells, pair_table, mode).select(
        "target_id", "update_id", "i", "j", "v"
    )


def matrix_set_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _updates(spark, data_dir, "set")


def matrix_increment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _updates(spark, data_dir, "increment")


def gram_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, shapes = _clean(spark, data_dir)
    return matrix.gram_cells(cells, shapes)


_CLEAN = """
SELECT DISTINCT c.matrix_id, c.i, c.j, c.v FROM matrix_cells c JOIN matrix_shapes s USING (matrix_id)
WHERE c.i >= 0 AND c.i < s.n_rows AND c.j >= 0 AND c.j < s.n_cols
"""

MATRIX_VALIDATION_SQL = """
WITH p AS (SELECT matrix_id, i, j, count(*) AS copies, any_value(v) AS v FROM matrix_cells GROUP BY ALL),
m AS (SELECT p.*, coalesce(p.i >= 0 AND p.i < s.n_rows AND p.j >= 0 AND p.j < s.n_cols, false) AS inside
      FROM p LEFT JOIN matrix_shapes s USING (matrix_id)),
st AS (SELECT matrix_id, count(*) AS n_cells, sum(copies - 1) AS n_repeated,
              count(*) FILTER (WHERE NOT inside) AS n_outside,
              count(*) FILTER (WHERE inside AND v = 0) AS n_zero FROM m GROUP BY matrix_id)
SELECT coalesce(st.matrix_id, s.matrix_id) AS matrix_id, s.matrix_id IS NOT NULL AS declared,
       coalesce(n_cells, 0)::BIGINT AS n_cells, coalesce(n_repeated, 0)::BIGINT AS n_repeated,
       coalesce(n_outside, 0)::BIGINT AS n_outside, coalesce(n_zero, 0)::BIGINT AS n_zero
FROM st FULL JOIN matrix_shapes s USING (matrix_id)
"""

_PAIRS = """
SELECT a.matrix_id AS left_id, a.pair_with AS right_id, a.n_rows AS m, b.n_cols AS p
FROM matrix_shapes a JOIN matrix_shapes b ON b.matrix_id = a.pair_with
WHERE a.pair_kind = 'multiply' AND a.n_cols = b.n_rows
"""

_PRODUCTS = f"""
SELECT p.left_id, p.right_id, x.i, y.j, sum(x.v * y.v) AS v
FROM ({_PAIRS}) p JOIN ({_CLEAN}) x ON x.matrix_id = p.left_id
JOIN ({_CLEAN}) y ON y.matrix_id = p.right_id AND y.i = x.j
GROUP BY p.left_id, p.right_id, x.i, y.j
"""

MATMUL_SQL = f"SELECT * FROM ({_PRODUCTS}) WHERE v <> 0"

MATMUL_BROADCAST_SQL = f"""
WITH g AS (SELECT left_id, right_id, p, unnest(range(m)) AS i FROM ({_PAIRS})),
gj AS (SELECT left_id, right_id, i, unnest(range(p)) AS j FROM g)
SELECT gj.left_id, gj.right_id, gj.i, list(coalesce(x.v, 0.0)::DOUBLE ORDER BY gj.j) AS values
FROM gj LEFT JOIN ({_PRODUCTS}) x USING (left_id, right_id, i, j)
GROUP BY gj.left_id, gj.right_id, gj.i
"""

_GRID = """
WITH g AS (SELECT matrix_id, n_rows, n_cols, unnest(range(n_rows)) AS i FROM matrix_shapes),
gj AS (SELECT matrix_id, n_rows, n_cols, i, unnest(range(n_cols)) AS j FROM g)
"""

MATRIX_TO_ROWS_SQL = f"""
{_GRID}
SELECT gj.matrix_id, gj.i, list(coalesce(c.v, 0.0) ORDER BY gj.j) AS values
FROM gj LEFT JOIN ({_CLEAN}) c USING (matrix_id, i, j) GROUP BY gj.matrix_id, gj.i
"""

MATRIX_TO_FLAT_SQL = f"""
{_GRID}
SELECT gj.matrix_id, any_value(gj.n_rows) AS n_rows, any_value(gj.n_cols) AS n_cols,
       list(coalesce(c.v, 0.0) ORDER BY gj.i, gj.j) AS values
FROM gj LEFT JOIN ({_CLEAN}) c USING (matrix_id, i, j) GROUP BY gj.matrix_id
"""

_UPDATE_PAIRS = """
SELECT u.matrix_id AS update_id, u.pair_with AS target_id, t.n_rows AS tr, t.n_cols AS tc
FROM matrix_shapes u JOIN matrix_shapes t ON t.matrix_id = u.pair_with WHERE u.pair_kind = '{kind}'
"""

MATRIX_SET_UPDATES_SQL = f"""
WITH c AS ({_CLEAN}), p AS ({_UPDATE_PAIRS.format(kind="set")}),
t AS (SELECT p.target_id, p.update_id, c.i, c.j, c.v FROM p JOIN c ON c.matrix_id = p.target_id),
u AS (SELECT p.target_id, p.update_id, c.i, c.j, c.v FROM p JOIN c ON c.matrix_id = p.update_id
      WHERE c.i < p.tr AND c.j < p.tc)
SELECT * FROM (
  SELECT coalesce(u.target_id, t.target_id) AS target_id, coalesce(u.update_id, t.update_id) AS update_id,
         coalesce(u.i, t.i) AS i, coalesce(u.j, t.j) AS j, CASE WHEN u.v IS NOT NULL THEN u.v ELSE t.v END AS v
  FROM t FULL JOIN u USING (target_id, update_id, i, j)) WHERE v <> 0
"""

MATRIX_INCREMENT_UPDATES_SQL = f"""
WITH c AS ({_CLEAN}), p AS ({_UPDATE_PAIRS.format(kind="increment")}),
x AS (SELECT p.target_id, p.update_id, c.i, c.j, c.v FROM p JOIN c ON c.matrix_id = p.target_id
      UNION ALL
      SELECT p.target_id, p.update_id, c.i, c.j, c.v FROM p JOIN c ON c.matrix_id = p.update_id
      WHERE c.i < p.tr AND c.j < p.tc)
SELECT target_id, update_id, i, j, sum(v) AS v FROM x GROUP BY ALL HAVING sum(v) <> 0
"""

GRAM_MATRICES_SQL = f"""
WITH c AS ({_CLEAN})
SELECT a.matrix_id, a.j AS i, b.j AS j, sum(a.v * b.v) AS v
FROM c a JOIN c b ON a.matrix_id = b.matrix_id AND a.i = b.i
GROUP BY a.matrix_id, a.j, b.j HAVING sum(a.v * b.v) <> 0
"""

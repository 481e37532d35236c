"""Set difference, sparse encoding and sparse matrix products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmine.operators.matrix import dense_gram, labelled_product, to_sparse
from sparkmine.operators.relational import set_difference as set_diff
from sparkmine.sources.tables import read_table

SET_DIFFERENCE_SQL = """
SELECT element FROM set_members GROUP BY element
HAVING sum(CASE WHEN label = 'R' THEN 1 ELSE 0 END) = 1
   AND sum(CASE WHEN label <> 'R' THEN 1 ELSE 0 END) = 0"""


def set_difference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements occurring exactly once in set R and in no other set."""
    return set_diff(read_table(spark, tables_dir, "set_members"), unique_only=True)


SET_DIFFERENCE_DISTINCT_SQL = """
SELECT element FROM set_members GROUP BY element
HAVING sum(CASE WHEN label = 'R' THEN 1 ELSE 0 END) >= 1
   AND sum(CASE WHEN label <> 'R' THEN 1 ELSE 0 END) = 0"""


def set_difference_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct elements of set R occurring in no other set."""
    return set_diff(read_table(spark, tables_dir, "set_members"), unique_only=False)


DENSE_ENTRIES_SQL = """
WITH e AS (SELECT row_id AS i, pos - 1 AS j, v FROM (
    SELECT row_id, unnest(vals) AS v, unnest(generate_series(1, len(vals))) AS pos
    FROM dense_rows WHERE vals IS NOT NULL)
  WHERE v IS NOT NULL AND v <> 0)
"""

SPARSE_ENCODE_DENSE_ROWS_SQL = DENSE_ENTRIES_SQL + "SELECT 'X' AS label, i, j, v FROM e"


def sparse_encode_dense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-zero elements of the dense rows as labelled coordinates (label 'X')."""
    return to_sparse(read_table(spark, tables_dir, "dense_rows"), "row_id", "vals", "X")


SPARSE_MATMUL_SQL = """
SELECT a.i, b.j, sum(a.v * b.v) AS v
FROM (SELECT * FROM matrix_cells WHERE label = 'A' AND v <> 0) a
JOIN (SELECT * FROM matrix_cells WHERE label = 'B' AND v <> 0) b ON a.j = b.i
GROUP BY a.i, b.j"""


def sparse_matmul(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A x B from labelled coordinate entries."""
    return labelled_product(read_table(spark, tables_dir, "matrix_cells"), "A", "B")


DENSE_GRAM_MATRIX_SQL = DENSE_ENTRIES_SQL + """
SELECT x.j AS a, y.j AS b, sum(x.v * y.v) AS v FROM e x JOIN e y ON x.i = y.i GROUP BY 1, 2"""


def dense_gram_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gram matrix of the dense rows as sparse cells a, b, v."""
    return dense_gram(read_table(spark, tables_dir, "dense_rows"), "vals")

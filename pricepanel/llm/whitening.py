"""Whitening of embeddings with distributed block matrices.

Centred vectors become the rows of a block matrix. Its transpose times itself is
the scatter matrix, small enough to be decomposed on one machine; a second
product projects all rows onto the components and scales each to variance 1.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.positions import with_positions
from pricepanel.llm.texts import stored

STEPS, SHIFT = 64, 1_000_000  # a component c counts as the whole number floor(STEPS * c) + SHIFT
LARGEST = 2.0**40  # larger components don't fit these whole numbers
MOST_COMPONENTS = 32
BLOCK_ROWS = 1_024
NO_VARIANCE = 1e-12  # an eigenvalue below this share of the largest one is rounding


def block_matrix(rows: DataFrame, values: Column, width: int) -> BlockMatrix:
    """The array ``values`` of each row as a matrix row, placed by ``position``."""
    vectors = rows.select("position", array_to_vector(values).alias("vector"))
    vectors = MLUtils.convertVectorColumnsFromML(vectors, "vector")
    return IndexedRowMatrix(vectors).toBlockMatrix(BLOCK_ROWS, width)


def covariance(matrix: BlockMatrix, n: int) -> np.ndarray:
    """The covariance of a matrix with centred rows, divisor ``n``."""
    turned = matrix.transpose()
    # The product is a single block. Without the last argument, which Python's
    # ``multiply`` lacks, one task would receive all rows.
    splits = max(1, -(-n // (BLOCK_ROWS * 8)))
    product = turned._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    scatter = BlockMatrix(product, turned.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()
    return (scatter + scatter.T) / (2 * n)


def _rows(matrix: BlockMatrix) -> DataFrame:
    """``position`` and ``values`` of a matrix's rows, without passing them through Python."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("position"), vector_to_array("vector").alias("values"))


def _column_sums(rows: DataFrame, column: str, width: int, kind: str) -> list:
    return list(rows.agg(*[F.sum(F.col(column)[i].cast(kind)) for i in range(width)]).first())


def whiten(vectors: DataFrame, most: int = MOST_COMPONENTS) -> DataFrame:
    """Every vector in terms of the ``most`` components with the largest variance.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are rounded down to
    whole steps first. Returns one row per vector: ``vec_id``, ``n`` (vectors
    used), ``deviation`` (sum over dimensions of the squared distance of n times
    the component to the column's sum; null beyond a long), ``whitened`` and
    ``explained`` (each component's value for the vector and its share of the
    variance) and ``identity_error`` (how far the covariance of ``whitened`` is from
    the identity at most).

    Vectors that are null or empty, that hold null, non-finite or huge (beyond
    ``LARGEST``) components, or that have another length than most vectors are left
    out; repeated rows stay. A component without variance is 0 for all vectors and
    doesn't count for ``identity_error``.
    """
    good = (F.size("embedding") > 0) & F.forall("embedding", lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    usable = vectors.where(good).select("vec_id", steps.alias("x"))
    widths = usable.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    if widths is None:
        return vectors.sparkSession.createDataFrame([], schema)
    width, n = widths["width"], widths["count"]
    rows = stored(with_positions(usable.where(F.size("x") == width)), "whitening-steps")
    sums = [int(s) for s in _column_sums(rows, "x", width, "decimal(38,0)")]
    total = F.array(*[F.lit(s).cast("decimal(38,0)") for s in sums])
    # Exact whole numbers up to here; the division by n then rounds once.
    apart = F.transform(F.arrays_zip(F.col("x").alias("x"), total.alias("s")), lambda z: z["x"].cast("decimal(19,0)") * n - z["s"])
    rows = rows.withColumn("apart", F.transform(apart, lambda d: d.cast("decimal(38,0)")))
    squares = F.aggregate("apart", F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    rows = stored(
        rows.select(
            "vec_id", "position", squares.try_cast("long").alias("deviation"),
            F.transform("apart", lambda d: d.cast("double") / n).alias("centred"),
        ),
        "whitening-rows",
    )
    centred = block_matrix(rows, F.col("centred"), width)
    values, directions = np.linalg.eigh(covariance(centred, n))
    values, directions = np.maximum(values[::-1], 0), directions[:, ::-1]
    kept = min(most, width)
    varies = values[:kept] > NO_VARIANCE * max(values[0], np.finfo(float).tiny)
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values[:kept], 1)), 0)
    turn = Matrices.dense(width, kept, (directions[:, :kept] * scale).ravel(order="F"))
    spark = vectors.sparkSession
    turn = BlockMatrix(spark.sparkContext.parallelize([((0, 0), turn)], 1), width, kept)
    whitened = stored(_rows(centred.multiply(turn)), "whitened")

    means = np.array(_column_sums(whitened, "values", kept, "double")) / n
    offsets = F.array(*[F.lit(float(m)) for m in means])
    recentred = block_matrix(whitened, F.zip_with("values", offsets, lambda a, b: a - b), kept)
    error = np.abs(covariance(recentred, n) - np.eye(kept))[np.ix_(varies, varies)].max(initial=0)
    share = values[:kept] / (values.sum() or 1)
    return rows.join(whitened, "position").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", F.col("values").alias("whitened"),
        F.array(*[F.lit(float(s)) for s in share]).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )

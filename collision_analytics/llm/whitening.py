"""Whitening of vectors: along the directions in which they vary most, each with mean 0 and variance 1.

The centred vectors become a matrix in distributed blocks. Its transpose times itself is the scatter matrix,
one row and column a dimension, whose eigenvectors are found on the driver; the matrix times those gives the
whitened rows. Rows are never gathered: each task multiplies its own share and the shares are added up.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096


class Whitened(NamedTuple):
    """What `whiten` finds. All but `rows` is as small as one vector, or one for each component."""

    rows: DataFrame
    """The usable input rows with `vector` (array<double>) and `whitened`, one number a component."""
    count: int
    sums: np.ndarray
    """The sum of each dimension over all rows; exact for whole numbers while it is below 2 ** 53."""
    variances: np.ndarray
    """The variance along each component, largest first."""
    total_variance: float


def finite_vectors(rows: DataFrame, vector: str) -> DataFrame:
    """`rows` whose vector is neither null nor empty and has no null, infinite or NaN entry."""
    odd = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return rows.where((F.size(vector) > 0) & ~F.exists(vector, odd))


def _numbered(rows: DataFrame, number: str) -> DataFrame:
    """`rows`, which are checkpointed with `_place`, numbered from 0 without gaps."""
    sizes = rows.groupBy(F.shiftright("_place", 33).alias("_part")).agg(F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    numbered = rows.withColumn("_part", F.shiftright("_place", 33)).join(F.broadcast(starts), "_part")
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return numbered.withColumn(number, F.col("_start") + within).drop("_part", "_start", "_place")


def _blocks(rows: DataFrame, number: str, values: Column, count: int, width: int) -> BlockMatrix:
    indexed = rows.select(F.col(number), array_to_vector(values).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), count, width).toBlockMatrix(BLOCK_ROWS, width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of `matrix` times `matrix`, added up from as many parts as it has blocks of rows."""
    left, right = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    parts = -(-matrix.numRows() // BLOCK_ROWS)
    # The Python method has no argument for parts and would send all blocks to one task.
    product = BlockMatrix(left.call("multiply", right._java_model, parts), matrix.numCols(), matrix.numCols())
    return product.toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int, vector: str = "embedding") -> Whitened:
    """Project all usable rows of `vectors` on their `components` widest directions, scaled to variance 1.

    Rows with a null or empty vector, or one with a null or non-finite entry, are left out, and so are
    those of another than the commonest length. Directions in which the vectors don't vary are left out
    too, so there may be fewer components, or none; equal rows count each. Columns `vector` and
    `whitened` are replaced.
    """
    usable = finite_vectors(vectors, vector)
    width = usable.agg(F.mode(F.size(vector), True)).first()[0] or 0
    others = [c for c in vectors.columns if c.lower() not in ("vector", "whitened")]
    usable = usable.where(F.size(vector) == width).select(
        F.struct(*others).alias("_row"), F.col(vector).cast("array<double>").alias("vector"), F.monotonically_increasing_id().alias("_place")
    )
    usable = usable.checkpoint()
    first = usable.agg(F.count("*"), *(F.sum(F.get("vector", F.lit(k))) for k in range(width))).first()
    count, sums = first[0], np.array(first[1:], np.float64)
    if not count:
        nothing = usable.withColumn("whitened", F.array().cast("array<double>"))
        return Whitened(nothing.select("_row.*", "vector", "whitened"), 0, sums, np.empty(0), 0.0)
    numbered = _numbered(usable, "_number")
    centre = F.array(*map(F.lit, (sums / count).tolist()))
    centred = _blocks(numbered, "_number", F.zip_with("vector", centre, lambda x, mean: x - mean), count, width)
    variances, directions = np.linalg.eigh(_scatter(centred) / count)
    variances, directions = variances[::-1], directions[:, ::-1]
    total = float(variances.sum())
    wanted = int((variances[:components] > total * width * np.finfo(float).eps).sum())
    if not wanted:
        nothing = usable.withColumn("whitened", F.array().cast("array<double>"))
        return Whitened(nothing.select("_row.*", "vector", "whitened"), count, sums, np.empty(0), total)
    scaled = directions[:, :wanted] / np.sqrt(variances[:wanted])
    spark = vectors.sparkSession
    block = Matrices.dense(width, wanted, scaled.ravel(order="F"))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), width, wanted, width, wanted)
    projected = callMLlibFunc("getIndexedRows", centred.multiply(whitening).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = projected.select(F.col("index").alias("_number"), vector_to_array("vector").alias("whitened"))
    rows = numbered.join(whitened, "_number").select("_row.*", "vector", "whitened")
    return Whitened(rows, count, sums, variances[:wanted], total)


def identity_error(components: int, whitened: str = "whitened") -> Column:
    """An aggregate over whitened rows: the largest difference between their covariance and the identity."""
    at = lambda k: F.get(whitened, F.lit(k))
    pairs = [(a, b) for a in range(components) for b in range(a, components)]
    return F.greatest(F.lit(0.0), F.lit(0.0), *(F.abs(F.covar_pop(at(a), at(b)) - float(a == b)) for a, b in pairs))

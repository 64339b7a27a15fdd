"""PCA whitening of embeddings with MLlib's ``BlockMatrix``.

Mean-centred rows are indexed into distributed blocks. ``X.T @ X`` gives the scatter matrix, which is
eigendecomposed on the driver, and a second multiplication by the whitening matrix projects the rows.

``BlockMatrix.multiply`` assigns each region of the output block grid to one task, which holds all its operands.
For a tall matrix that grid is a single block or a single column. Both multiplications therefore distribute the row
blocks over a square grid, so that each task processes about one partition of data. The driver holds a d x d matrix
for d dimensions and, while MLlib plans each multiplication, the coordinates of every block.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from earshot.llm.batches import to_list_array, use_small_batches
from earshot.llm.columns import unwrap_rows, wrap_rows
from earshot.operators.joins import join_lookup
from earshot.operators.ordering import with_row_number
from earshot.sources.scratch import written

ROWS_PER_BLOCK = 2_048
MAX_DIMENSIONS = 4_096

# A variance below this fraction of the largest variance, or a standard deviation below this fraction of the
# mean's norm, is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-12


class Moments(NamedTuple):
    """Vector count, per-dimension ``sums`` (exact for integers) and population covariance (divided by ``n``)."""

    n: int
    sums: list
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return _mean(self.n, self.sums)


class Whitening(NamedTuple):
    """A fitted whitening transform, applied by multiplying a centred vector by ``matrix``.

    The columns of ``matrix`` are the components, in descending order of ``variances``.
    """

    moments: Moments
    matrix: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Return the explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def filter_finite_vectors(rows: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Keep rows whose vector is non-null, non-empty and has no null, infinite or NaN elements."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x.cast("double")) < math.inf)
    return rows.where((F.size(vector_col) > 0) & is_finite)


def moments(
    rows: DataFrame, vector_col: str = "embedding", block_rows: int = ROWS_PER_BLOCK
) -> Moments:
    """Compute the moments of the finite vectors with the most common length, breaking ties by greatest length.

    Vectors are centred before multiplication, so a large mean causes no loss of precision.
    """
    return _compute_moments_and_blocks(
        rows.select(vector_col), vector_col, block_rows, carry_rows=False
    )[0]


def fit(
    rows: DataFrame,
    vector_col: str = "embedding",
    components: int | None = None,
    block_rows: int = ROWS_PER_BLOCK,
) -> Whitening:
    """Fit a whitening transform onto the top ``components`` principal components, using the vectors in ``moments``.

    Rows are not deduplicated. Zero-variance directions cannot be scaled and are dropped, so an empty table or one
    of identical vectors has no components. Each component's largest-magnitude element is positive.
    """
    return _whitening_from_moments(moments(rows, vector_col, block_rows), components)


def project(
    rows: DataFrame,
    whitening: Whitening,
    vector_col: str = "embedding",
    block_rows: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Add a ``whitened`` vector column with one element per component. The rows may differ from those used to fit.

    Rows without a finite vector of the fitted length are dropped. All other rows, including duplicates, are kept
    with all their columns; an existing ``whitened`` column is replaced. Empty input produces empty output.
    """
    valid_df = _filter_by_length(rows, vector_col, len(whitening.matrix))
    blocks = None
    if whitening.matrix.size:
        blocks = _RowBlocks(
            wrap_rows(valid_df, F.col(vector_col).alias("vector")),
            whitening.moments.mean,
            block_rows,
        )
    return _project_blocks(valid_df, blocks, whitening)


def whiten(
    rows: DataFrame,
    vector_col: str = "embedding",
    components: int | None = None,
    block_rows: int = ROWS_PER_BLOCK,
) -> tuple[DataFrame, Whitening]:
    """Run ``fit`` and ``project`` on the same rows, returning the projected rows and the fitted transform.

    Both matrix multiplications reuse the same materialized blocks.
    """
    stats, blocks = _compute_moments_and_blocks(
        rows, vector_col, block_rows, carry_rows=True
    )
    whitening = _whitening_from_moments(stats, components)
    return (
        _project_blocks(
            _filter_by_length(rows, vector_col, len(stats.sums)), blocks, whitening
        ),
        whitening,
    )


def identity_error(rows: DataFrame, vector_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or 0 with no vectors.

    Uses the same vectors as ``moments``. Each task computes a partial scatter matrix, so this check shuffles no
    vectors and is independent of the block multiplications it validates.
    """
    n, sums = _sums(rows, vector_col)
    if not n:
        return 0.0
    mean = _mean(n, sums)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = (
                batch[0].flatten().to_numpy().reshape(len(batch), len(mean)) - mean
            )
            total += centred.T @ centred
        yield pa.record_batch({"cell": np.arange(total.size), "total": total.ravel()})

    use_small_batches(rows.sparkSession)
    vectors_df = _filter_by_length(rows, vector_col, len(mean)).select(
        F.col(vector_col).cast("array<double>")
    )
    error = F.expr(f"abs(sum(total) / {n} - int(cell % {len(mean) + 1} = 0)) AS error")
    errors_df = (
        vectors_df.mapInArrow(compute_partial_scatter, "cell long, total double")
        .groupBy("cell")
        .agg(error)
    )
    return errors_df.agg(F.max("error")).first()[0]


def _sums(rows: DataFrame, vector_col: str) -> tuple[int, list]:
    """Compute the count and per-dimension sums of the vectors used by ``moments`` in a single pass."""
    exploded_df = filter_finite_vectors(rows, vector_col).select(
        F.size(vector_col).alias("length"), F.posexplode(vector_col)
    )
    totals_df = exploded_df.groupBy("length", "pos").agg(
        F.count("*").alias("n"), F.sum("col").alias("total")
    )
    top_rows = totals_df.orderBy(F.desc("n"), F.desc("length"), "pos").take(
        MAX_DIMENSIONS
    )
    n, dimensions = (top_rows[0].n, top_rows[0].length) if top_rows else (0, 0)
    if dimensions > MAX_DIMENSIONS:
        raise ValueError(
            f"Vectors may have {MAX_DIMENSIONS} dimensions, not {dimensions}."
        )
    return n, [row.total for row in top_rows[:dimensions]]


def _compute_moments_and_blocks(
    rows: DataFrame, vector_col: str, block_rows: int, carry_rows: bool
) -> tuple[Moments, _RowBlocks | None]:
    """Return the moments and the row blocks they were computed from. Blocks are None if no vector is valid."""
    n, sums = _sums(rows, vector_col)
    if not n:
        return Moments(0, [], np.empty((0, 0))), None
    vectors_df = wrap_rows(
        _filter_by_length(rows, vector_col, len(sums)),
        F.col(vector_col).alias("vector"),
    )
    blocks = _RowBlocks(
        vectors_df if carry_rows else vectors_df.select("vector"),
        _mean(n, sums),
        block_rows,
    )
    return Moments(n, sums, blocks.scatter() / n), blocks


def _whitening_from_moments(found: Moments, components: int | None) -> Whitening:
    variances, eigenvectors = np.linalg.eigh(found.covariance)
    noise_floor = (
        ROUNDING_TOLERANCE * variances.max(initial=0)
        + (ROUNDING_TOLERANCE * np.linalg.norm(found.mean)) ** 2
    )
    top_indices = np.flatnonzero(variances > noise_floor)[::-1][:components]
    signs = [
        np.sign(max(eigenvector, key=abs))
        for eigenvector in eigenvectors.T[top_indices]
    ]
    return Whitening(
        found,
        eigenvectors[:, top_indices] * signs / np.sqrt(variances[top_indices]),
        variances[top_indices],
    )


def _project_blocks(
    valid_df: DataFrame, blocks: _RowBlocks | None, whitening: Whitening
) -> DataFrame:
    if whitening.matrix.size and blocks.count:
        return unwrap_rows(
            blocks.times(whitening.matrix).withColumnRenamed("product", "whitened"),
            "whitened",
        )
    return unwrap_rows(
        wrap_rows(valid_df, F.array().cast("array<double>").alias("whitened")),
        "whitened",
    )


def _filter_by_length(rows: DataFrame, vector_col: str, length: int) -> DataFrame:
    return filter_finite_vectors(rows, vector_col).where(F.size(vector_col) == length)


def _mean(n: int, sums: list) -> np.ndarray:
    return np.array([total / n for total in sums], np.float64)


class _RowBlocks:
    """The mean-centred ``vector`` column, materialized as a table of indexed blocks of ``block_rows`` rows.

    Partial blocks are zero-padded, which does not affect products. Blocks are converted between DataFrames and MLlib
    with the JVM calls that ``BlockMatrix`` uses internally, because a Python RDD would box and pickle every value.
    """

    def __init__(self, rows: DataFrame, mean: np.ndarray, block_rows: int):
        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _rebatch(batches, block_rows):
                centred = np.zeros((block_rows, len(mean)))
                centred[: len(block)] = (
                    block["vector"].flatten().to_numpy().reshape(len(block), -1) - mean
                )
                yield pa.record_batch(
                    {
                        "rows": to_list_array(block["row"], [len(block)]),
                        "matrix": _to_matrix_column(centred),
                    }
                )

        self._spark = rows.sparkSession
        self._height = block_rows
        self._width = len(mean)
        use_small_batches(self._spark)
        row_col = F.col("row") if "row" in rows.columns else F.lit(True).alias("row")
        rows = rows.select(row_col, F.col("vector").cast("array<double>"))
        schema = (
            StructType()
            .add("rows", ArrayType(rows.schema["row"].dataType))
            .add("matrix", MatrixUDT())
        )
        # Materialize the generated ids so that block indices stay stable when a failed task is retried.
        blocks_df = written(
            rows.mapInArrow(build_blocks, schema).withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        index_df = written(
            with_row_number(blocks_df.select("serial"), "nth", ["serial"]).selectExpr(
                "serial", "nth - 1 AS block"
            )
        )
        self._blocks = join_lookup(
            blocks_df, index_df, ["serial"], spread_by=["serial"]
        )
        self.count = index_df.count()
        self._partitions = blocks_df.rdd.getNumPartitions()

    def scatter(self) -> np.ndarray:
        """Compute ``X.T @ X``. Each output block is a partial sum over row blocks; ``treeReduce`` adds them up."""
        grid_size = math.isqrt(self._partitions - 1) + 1
        left = self._matrix(
            self.count, grid_size, f"block, block div {grid_size} % {grid_size}"
        )
        right = self._matrix(self.count, grid_size, f"block, block % {grid_size}")
        partial_sums = left.transpose().multiply(right).blocks
        return partial_sums.map(lambda block: block[1].toArray()).treeReduce(
            np.add, depth=3
        )

    def times(self, factor: np.ndarray) -> DataFrame:
        """Return each ``row`` with the ``product`` of its centred vector and ``factor``.

        ``factor`` is replicated along the diagonal of a block-diagonal matrix.
        """
        grid_size = math.isqrt(self.count - 1) + 1
        dense_factor = DenseMatrix(*factor.shape, factor.ravel(order="F"))
        diagonal_blocks = self._spark.sparkContext.range(
            grid_size, numSlices=1 + grid_size // 64
        ).map(lambda i: ((i, i), dense_factor))
        diagonal = BlockMatrix(
            diagonal_blocks,
            *factor.shape,
            *(grid_size * length for length in factor.shape),
        )
        product = self._matrix(
            grid_size, grid_size, f"block div {grid_size}, block % {grid_size}"
        ).multiply(diagonal)

        product_df = callMLlibFunc(
            "getMatrixBlocks", product._java_matrix_wrapper._java_model
        ).toDF("place", "matrix")
        product_df = product_df.select(
            F.expr(f"place._1 * {grid_size} + place._2 AS block"),
            F.unwrap_udt("matrix").alias("cell"),
        )
        vector_sql = f"transform(sequence(0, {factor.shape[1] - 1}), axis -> cell.values[axis * {self._height} + at])"
        explode_sql = f"inline(transform(rows, (row, at) -> struct(row, {vector_sql}))) AS (row, product)"
        return self._blocks.join(product_df, "block").selectExpr(explode_sql)

    def _matrix(
        self, grid_rows: int, grid_columns: int, coordinates_sql: str
    ) -> BlockMatrix:
        """Build a ``BlockMatrix``, with each block's row and column index given by ``coordinates_sql``."""
        blocks_df = self._blocks.selectExpr(f"struct({coordinates_sql})", "matrix")
        block_shape = (self._height, self._width)
        matrix_shape = grid_rows * self._height, grid_columns * self._width
        return BlockMatrix(
            callMLlibFunc("createBlockMatrix", blocks_df, *block_shape, *matrix_shape),
            *block_shape,
        )


def _to_matrix_column(values: np.ndarray) -> pa.Array:
    """Encode a dense matrix in row-major order as a single-element Arrow array with the ``MatrixUDT`` schema."""
    arrow_type = to_arrow_type(MatrixUDT.sqlType())
    metadata = {
        "type": 1,
        "numRows": len(values),
        "numCols": values.shape[1],
        "isTransposed": True,
    }
    return pa.array([{**metadata, "values": values.ravel()}], arrow_type)


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``size``. Only the last batch may be smaller."""
    remainder = []
    for batch in batches:
        combined = pa.concat_batches([*remainder, batch])
        cutoff = len(combined) - len(combined) % size
        yield from (combined.slice(start, size) for start in range(0, cutoff, size))
        remainder = [combined.slice(cutoff)]
    yield from filter(len, remainder)

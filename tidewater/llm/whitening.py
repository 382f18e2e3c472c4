"""Whitening of embeddings with distributed block matrices.

Vectors are held in fixed point, so that sums and means are exact and do not
depend on the order of the rows. Rows move as whole blocks, never one by one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from decimal import Decimal
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tidewater.sources.tables import read_table, written

#: An entry ``c`` is held as ``floor(SCALE * c) + OFFSET``.
SCALE, OFFSET = 1024, 100_000
#: Entries from this size on count as not finite.
TOO_LARGE = float(1 << 30)

COMPONENTS = 8
#: Dimensions and entries of a block: 8 MB as doubles.
BLOCK_COLUMNS, BLOCK_ENTRIES = 512, 1 << 20
#: Blocks that one task multiplies at once.
TASK_BLOCKS = 8
#: Directions with less than this share of the largest variance are flat, and can't be whitened.
FLAT = 1e-12

_STORED = "part int, local int, dims int, ids array<long>, entries array<long>, sums array<long>"
_MATRIX = (StructType().add("at", StructType().add("row", LongType()).add("column", LongType())).add("matrix", MatrixUDT()))


def _block_rows(dims: int) -> int:
    return BLOCK_ENTRIES // min(max(dims, 1), BLOCK_COLUMNS)


def vector_blocks(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """The usable vectors in fixed point, in blocks of vectors of one length, with the sums of each block.

    Vectors that are null, empty, or hold a null or non-finite entry are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, made = TaskContext.get().partitionId(), Counter()
        waiting: dict[int, tuple[pa.Array, np.ndarray]] = {}

        def block(dims: int, ids: pa.Array, entries: np.ndarray) -> pa.RecordBatch:
            made[dims] += 1
            columns = [[part], [made[dims] - 1], [dims], [ids], [entries.ravel()], [entries.sum(axis=0)]]
            kinds = [pa.int32()] * 3 + [pa.list_(pa.int64())] * 3
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["part", "local", "dims", "ids", "entries", "sums"])

        for batch in batches:
            lists = batch.column(1)
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # a null entry becomes NaN
            ends = np.cumsum(lengths)
            for dims in np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == dims)
                found = values[(ends[rows] - dims)[:, None] + np.arange(dims)]
                usable = (np.abs(found) < TOO_LARGE).all(axis=1)
                found = np.floor(found[usable] * SCALE).astype(np.int64) + OFFSET
                keys = batch.column(0).take(pa.array(rows[usable]))
                if dims in waiting:
                    old = waiting.pop(dims)
                    keys, found = pa.concat_arrays([old[0], keys]), np.concatenate([old[1], found])
                size = _block_rows(dims)
                whole = len(keys) // size * size
                for at in range(0, whole, size):
                    yield block(dims, keys.slice(at, size), found[at:at + size])
                if whole < len(keys):
                    waiting[dims] = keys.slice(whole), found[whole:]
        for dims, (keys, found) in waiting.items():
            yield block(dims, keys, found)

    return vectors.select(F.col(id_column).cast("long"), F.col(vector_column).cast("array<double>")).mapInArrow(run, _STORED)


def _numbered(blocks: DataFrame) -> DataFrame:
    """``blocks`` of one length of vectors with ``block``, counted from 0 without gaps."""
    sizes = blocks.groupBy("part").agg(F.count("*").alias("size"))
    # One row for each task that wrote blocks.
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return blocks.join(F.broadcast(before), "part").select((F.col("before") + F.col("local")).alias("block"), "ids", "entries")


def _matrix_rows(at: list[tuple[int, int]], matrices: list[np.ndarray]) -> pa.RecordBatch:
    """Matrices as rows that Spark's block matrices are made from."""
    n = len(at)
    places = pa.StructArray.from_arrays([pa.array([p[i] for p in at], pa.int64()) for i in (0, 1)], names=["row", "column"])
    none = pa.nulls(n, pa.list_(pa.int32()))
    sides = [pa.array([m.shape[i] for m in matrices], pa.int32()) for i in (0, 1)]
    values = pa.array([m.ravel() for m in matrices], pa.list_(pa.float64()))  # row by row, which Spark calls transposed
    dense = pa.StructArray.from_arrays([pa.array([1] * n, pa.int8()), *sides, none, none, values, pa.array([True] * n)],
                                       names=[f.name for f in MatrixUDT.sqlType()])
    return pa.RecordBatch.from_arrays([places, dense], names=["at", "matrix"])


class CentredVectors:
    """Stored vectors minus their mean, as block matrices."""

    def __init__(self, stored: DataFrame, dims: int):
        self.dims, self.width = dims, min(dims, BLOCK_COLUMNS)
        stored = stored.where(F.col("dims") == dims)
        sums = (stored.select(F.posexplode("sums").alias("i", "s")).groupBy("i").agg(F.sum(F.col("s").cast("decimal(38,0)")).alias("s")).collect())
        # One row per dimension.
        size = stored.agg(F.sum(F.size("ids")).alias("n"), F.count("*").alias("blocks"), F.max(F.size("ids")).alias("rows")).first()
        self.n, self.n_blocks, self.rows = size.n, size.blocks, size.rows
        self.sums = [int(r.s) for r in sorted(sums, key=lambda r: r.i)]
        self.blocks = written(_numbered(stored), "vector-blocks")

    def matrix(self, grid: int = 1) -> BlockMatrix:
        """All centred vectors; with ``grid``, that many blocks side by side in each row of blocks."""
        n, dims, width, rows = self.n, self.dims, self.width, self.rows
        whole = np.array([s // n for s in self.sums])
        rest = np.array([s % n / n for s in self.sums])
        per_row = ceil(dims / width)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, entries in zip(batch.column(0).to_pylist(), batch.column(1)):
                    found = entries.values.to_numpy().reshape(-1, dims)
                    centred = np.zeros((rows, per_row * width))  # rows of zeros fill up short blocks and change no product
                    centred[:len(found), :dims] = (found - whole) - rest
                    yield _matrix_rows([(block // grid, block % grid * per_row + j) for j in range(per_row)],
                                       [centred[:, j * width:(j + 1) * width] for j in range(per_row)])

        return _block_matrix(self.blocks.select("block", "entries").mapInArrow(run, _MATRIX), rows, width,
                             ceil(self.n_blocks / grid) * rows, grid * per_row * width)

    def covariance(self) -> np.ndarray:
        """The covariance matrix, from the transposed matrix times the matrix."""
        rows = self.matrix()
        splits = ceil(self.n_blocks / TASK_BLOCKS)
        product = _product(rows.transpose(), rows, splits)
        return product.toLocalMatrix().toArray()[:self.dims, :self.dims] / self.n

    def projected(self, directions: np.ndarray) -> DataFrame:
        """``block, values``: the centred vectors of each block times ``directions``, row by row.

        Spark deals a product to tasks by a grid of its blocks. A product that
        is one block wide would get few, large tasks; so blocks of vectors
        stand in a square, and ``directions`` repeat along a diagonal.
        """
        grid = isqrt(self.n_blocks - 1) + 1
        width, n_out = self.width, directions.shape[1]
        per_row = ceil(self.dims / width)
        padded = np.zeros((per_row * width, n_out))
        padded[:self.dims] = directions

        def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i in batch.column(0).to_pylist():
                    yield _matrix_rows([(i * per_row + j, i) for j in range(per_row)], [padded[j * width:(j + 1) * width] for j in range(per_row)])

        spark = self.blocks.sparkSession
        diagonal = spark.range(0, grid, 1, ceil(self.n_blocks / TASK_BLOCKS)).mapInArrow(repeat, _MATRIX)
        product = _product(self.matrix(grid), _block_matrix(diagonal, width, n_out, grid * per_row * width, grid * n_out))
        found = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model).toDF("at", "matrix")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, matrices = batch.column(0), batch.column(1)
                blocks = at.field(0).to_numpy().astype(np.int64) * grid + at.field(1).to_numpy()
                values = []
                for m, by_row in zip(matrices.field("values"), matrices.field("isTransposed").to_pylist()):
                    m = m.values.to_numpy()
                    values.append(m if by_row else m.reshape(n_out, -1).T.ravel())
                yield pa.RecordBatch.from_arrays([pa.array(blocks), pa.array(values, pa.list_(pa.float64()))], names=["block", "values"])

        return found.mapInArrow(run, "block long, values array<double>")

    def deviations(self) -> DataFrame:
        """``block, ids, deviations``: for each vector, the exact squared distance from the mean, times ``n`` squared."""
        n, dims = self.n, self.dims
        whole, rest = np.array([s // n for s in self.sums]), np.array([s % n for s in self.sums])
        constant = sum(r * r for r in rest.tolist())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, entries in enumerate(batch.column(2)):
                    away = entries.values.to_numpy().reshape(-1, dims) - whole
                    most = int(np.abs(away).max())
                    if max(most, n) * most * dims >= 1 << 62:
                        away = away.astype(object)  # integers without a limit
                    squares, mixed = (away * away).sum(axis=1).tolist(), (away * rest).sum(axis=1).tolist()
                    found = [Decimal(n * n * a - 2 * n * b + constant) for a, b in zip(squares, mixed)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), batch.column(1).slice(i, 1),
                                                      pa.array([found], pa.list_(pa.decimal128(38, 0)))], names=["block", "ids", "deviations"])

        return self.blocks.mapInArrow(run, "block long, ids array<long>, deviations array<decimal(38,0)>")


def _block_matrix(rows: DataFrame, rows_per_block: int, columns_per_block: int, n_rows: int, n_columns: int) -> BlockMatrix:
    return BlockMatrix(callMLlibFunc("createBlockMatrix", rows, rows_per_block, columns_per_block, n_rows, n_columns), rows_per_block, columns_per_block)


def _product(left: BlockMatrix, right: BlockMatrix, splits: int = 1) -> BlockMatrix:
    """``left`` times ``right``; the sum over their shared side is dealt to ``splits`` tasks."""
    found = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(found, left.rowsPerBlock, right.colsPerBlock)


def principal_directions(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest variances in falling order, and their unit directions as columns; flat ones are left out."""
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    kept = variances > FLAT * max(variances[0], 0.0)
    return variances[kept], directions[:, kept]


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Project vectors on their principal directions and scale each to variance one.

    Returns ``vec_id, component, n, deviation, whitened, explained,
    identity_error`` for each usable vector and component. ``deviation`` is the
    exact squared distance from the mean, times ``n`` squared; ``explained`` is
    the component's share of all variance; ``identity_error`` is the largest
    entry by which the covariance of the result, measured on all its rows,
    departs from the identity.

    Vectors that are null, empty, or hold null, non-finite or huge entries
    (2**30 or more) are left out. If vectors differ in length, those of the
    commonest length count (of two, the longer). Repeated rows count and stay
    repeated; a null id stays null. Directions without variance have no rows,
    so an empty table, a single vector or equal vectors give none.

    The covariance (one row and column per dimension) is decomposed on the
    driver, which also holds one entry for each block of about a million entries.
    """
    spark = vectors.sparkSession
    stored = written(vector_blocks(vectors, id_column, vector_column), "vectors")
    # One row per length of vectors; only the first comes to the driver.
    commonest = (stored.groupBy("dims").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("dims")).first())
    none = spark.createDataFrame([], "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")
    if commonest is None:
        return none
    centred = CentredVectors(stored, commonest.dims)
    covariance = centred.covariance()
    variances, directions = principal_directions(covariance, components)
    if not len(variances):
        return none
    explained = variances / np.trace(covariance)
    kept = len(variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, deviations, values in zip(*batch.columns):
                found = pa.FixedSizeListArray.from_arrays(values.values.slice(0, len(ids) * kept), kept).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([ids.values, deviations.values, found], names=["vec_id", "deviation", "whitened"])

    rows = (centred.deviations().join(centred.projected(directions / np.sqrt(variances)), "block").select("ids", "deviations", "values")
            .mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>"))
    rows = written(rows, "whitened")
    pairs = [(i, j) for i in range(kept) for j in range(i + 1)]
    errors = rows.agg(*[F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]).first()
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(centred.n).cast("long").alias("n"), "deviation", "whitened",
                    F.lit(explained.tolist())[F.col("i")].alias("explained"), F.lit(float(max(errors))).alias("identity_error")))


def corpus_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings; ``deviation`` is null where it exceeds a long."""
    found = whiten(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))

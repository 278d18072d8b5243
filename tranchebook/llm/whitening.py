"""Whitening of vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix that stays distributed. A
pass sums up its Gram matrix, whose Cholesky factor R makes the rows nearly
orthogonal: rows * inverse(R), a triangular solve in every task. A small
shift keeps the factorisation possible for any data. Further passes over the
solved rows remove what rounding and shift left over, and the product of
their factors is the R of the whole matrix. The singular values and vectors
of this small matrix are the principal components, without the loss of
precision that the covariance matrix itself would bring.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tranchebook.session import checkpointed

PASSES = 3
BLOCK = 4096
LARGEST = 2 ** 62


class Whitening(NamedTuple):
    """Components of a list of ``n`` integer vectors with these ``sums`` in each dimension."""

    n: int
    sums: tuple[int, ...]
    #: Unit vectors, one in each row, by falling variance; those without variance are left out.
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def from_mean(self, rows: np.ndarray) -> np.ndarray:
        """``n`` times the rows' difference from the mean, as exact integers."""
        largest = max(int(np.abs(rows).max(initial=0)), 1) * self.n + max(map(abs, self.sums), default=0)
        kind = np.int64 if -LARGEST < int(rows.min(initial=0)) and largest < LARGEST else object
        return rows.astype(kind) * self.n - np.array(self.sums, kind)

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return self.from_mean(rows).astype(float) / self.n

    def whitened(self, rows: np.ndarray, count: int | None = None) -> np.ndarray:
        """The rows' coordinates on the first ``count`` components, each with variance 1."""
        return self.centred(rows) @ (self.components[:count] / np.sqrt(self.variances[:count, None])).T


def vectors_of(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), size)


def _summed(vectors: DataFrame, size: int, values: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all vectors of the values that ``values`` gives for a block of them.

    Every task returns one list of sums; their entries are added up by Spark,
    so the driver receives one number for each entry however many tasks run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                found = values(vectors_of(batch.column(0).slice(start, BLOCK), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    sums = vectors.select("vector").mapInArrow(run, f"sums array<{kind}>")
    rows = (sums.select(F.posexplode("sums")).groupBy("pos")
            .agg(F.sum(F.col("col").cast("decimal(38,0)") if kind == "bigint" else F.col("col")).alias("sum")).collect())
    return [r.sum for r in sorted(rows)]


def _triangle(size: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(size)


def _gram(vectors: DataFrame, size: int, rows: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The Gram matrix of the rows made from all vectors."""
    def products(block: np.ndarray) -> np.ndarray:
        made = rows(block)
        return (made.T @ made)[_triangle(width)]

    gram = np.zeros((width, width))
    gram[_triangle(width)] = _summed(vectors, size, products, "double")
    return gram + np.triu(gram, 1).T


def _factor(gram: np.ndarray, shifted: bool) -> np.ndarray:
    """The upper Cholesky factor of a Gram matrix, shifted where it can't be factored as it is."""
    least = np.finfo(float).eps * len(gram) * max(float(np.trace(gram)), np.finfo(float).tiny)
    shift = least if shifted else 0.0
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, least)


def solve(factor: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    found = np.empty_like(rows)
    for i in range(len(factor)):
        found[:, i] = (rows[:, i] - found[:, :i] @ factor[:i, i]) / factor[i, i]
    return found


def fit_whitening(vectors: DataFrame, size: int) -> Whitening:
    """Principal components of all rows of ``vector``, integer lists of ``size`` entries each.

    Repeated vectors count each. The table is read once for the sums and three
    times for the factors, so it should be stored. Without rows, or where all
    are equal, there are no components.
    """
    def sums(block: np.ndarray) -> np.ndarray:
        # Both halves of a long are added apart, so that no sum overflows.
        high = block >> 32
        return np.concatenate([[len(block)], high.sum(axis=0), (block - (high << 32)).sum(axis=0)])

    found = [int(x) for x in _summed(vectors, size, sums, "bigint")]
    if not found:
        return Whitening(0, (0,) * size, np.zeros((0, size)), np.zeros(0), 0.0)
    totals = tuple(a * 2 ** 32 + b for a, b in zip(found[1:size + 1], found[size + 1:], strict=True))
    plain = Whitening(found[0], totals, np.zeros((0, size)), np.zeros(0), 0.0)
    factors: list[np.ndarray] = []
    for _ in range(PASSES):
        def solved(block: np.ndarray, factors: tuple[np.ndarray, ...] = tuple(factors)) -> np.ndarray:
            rows = plain.centred(block)
            for factor in factors:
                rows = solve(factor, rows)
            return rows
        factors.append(_factor(_gram(vectors, size, solved, size), shifted=not factors))
    whole = np.eye(size)
    for factor in factors:
        whole = factor @ whole
    _, spread, components = np.linalg.svd(whole)
    real = spread > spread[0] * max(plain.n, size) * np.finfo(float).eps if plain.n > 1 else np.zeros(size, bool)
    variances = spread ** 2 / plain.n
    return plain._replace(components=components[real], variances=variances[real], total_variance=float(variances[real].sum()))


def identity_error(vectors: DataFrame, size: int, model: Whitening, count: int | None = None) -> float:
    """How far the covariance of the whitened rows is from the identity, measured on all of them."""
    width = len(model.components[:count])
    if not width:
        return 0.0
    covariance = _gram(vectors, size, lambda block: model.whitened(block, count), width) / model.n
    return float(np.abs(covariance - np.eye(width)).max())


def usable(vector: Column) -> Column:
    """Whether a vector can be whitened: it has entries, none of them null or infinite or NaN."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def to_grid(vector: Column, steps: int) -> Column:
    """Every entry c as the integer floor(steps * c), limited to what a long can hold."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(steps))))


def whiten_vectors(embeddings: DataFrame, components: int = 4, steps: int = 256, id_column: str = "vec_id",
                   vector_column: str = "embedding") -> DataFrame:
    """Project vectors on the principal components of the distinct vectors, with variance 1 on each.

    Vectors are first moved to a grid of ``1 / steps``; those that are equal
    on it teach once. Vectors that are null or empty, or hold null or
    non-finite entries, are left out; vectors of different lengths are
    different spaces, each fitted by itself. Repeated rows and null ids are
    kept. Returns one row for each vector and each of the first
    ``components`` components that have any variance (a table of equal
    vectors gives no row):

    * ``vec_id``, ``component`` (from 1, by falling variance) and ``whitened``
    * ``n``, the number of distinct vectors
    * ``deviation``: n * n times the squared distance from the mean, exactly,
      in units of the grid; null where a long can't hold it
    * ``explained``: the component's share of the total variance
    * ``identity_error``: the largest difference between the covariance of
      the whitened vectors and the identity
    """
    placed = embeddings.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("raw")).where(
        usable(F.col("raw"))).select("vec_id", to_grid(F.col("raw"), steps).alias("vector"))
    distinct = checkpointed(placed.select("vector").distinct())
    kind = """vec_id long, component int, n long, deviation long, whitened double, explained double,
              identity_error double"""
    result = None
    for (size,) in sorted(distinct.select(F.size("vector")).distinct().collect()):
        own = distinct.where(F.size("vector") == size)
        model = fit_whitening(own, size)
        part = placed.where(F.size("vector") == size).mapInArrow(
            _project(model, size, components, identity_error(own, size, model, components)), kind)
        result = part if result is None else result.union(part)
    return result if result is not None else embeddings.sparkSession.createDataFrame([], kind)


def _project(model: Whitening, size: int, components: int, error: float) -> Callable:
    width = len(model.components[:components])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows if width else 0, BLOCK):
                rows = batch.slice(start, BLOCK)
                vectors = vectors_of(rows.column(1), size)
                away = model.from_mean(vectors)
                if away.dtype != object and int(np.abs(away).max(initial=0)) ** 2 * size >= LARGEST:
                    away = away.astype(object)
                squares = [int(x) if x < 2 ** 63 else None for x in (away * away).sum(axis=1)]
                each = np.repeat(np.arange(rows.num_rows), width)
                count = len(each)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), rows.num_rows)),
                    pa.array(np.full(count, model.n, np.int64)),
                    pa.array(squares, pa.int64()).take(pa.array(each)),
                    pa.array(model.whitened(vectors, components).ravel()),
                    pa.array(np.tile(model.variances[:width] / model.total_variance, rows.num_rows)),
                    pa.array(np.full(count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run

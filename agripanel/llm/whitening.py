"""Whiten vectors: project them on their leading principal components and give each unit variance.

Sums and cross-products are whole numbers added up exactly over all distinct vectors, so results do not depend on
how rows are dealt.  The components come from spectrum slicing: the signs of the pivots of an
LDL' factorisation of the shifted covariance count its eigenvalues above the shift, which isolates
each leading eigenvalue; Rayleigh quotient iteration then finds it, and two counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import read_table, store
from agripanel.llm.vector_search import quantised, usual_length

PIVOT_CHOICE = (1 + 17**0.5) / 8  # below this share of the largest entry, a diagonal entry is no safe pivot
EXACT = pa.decimal128(38, 0)
SCALE, SHIFT = 64, 1_000_000


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive pivots of an LDL' factorisation."""
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        diagonal, entries = np.abs(rest.diagonal()), np.abs(rest)
        i, (p, q) = int(diagonal.argmax()), np.unravel_index(entries.argmax(), rest.shape)
        if entries[p, q] == 0:
            break
        if diagonal[i] >= PIVOT_CHOICE * entries[p, q]:
            pivots = [i]
            positive += rest[i, i] > 0
        else:
            pivots = [p, q]  # such a block has one eigenvalue of each sign
            positive += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
        rest = (rest + rest.T) / 2
    return int(positive)


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Fewer are returned where fewer exceed what rounding leaves of zero.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-12)
    fine = 4 * np.finfo(float).eps * size * bound
    counts = {fine: eigenvalues_above(matrix, fine), bound + fine: 0}
    values, vectors = [], np.empty((size, 0))
    draw = np.random.default_rng(0)
    while len(values) < min(most, counts[fine]):
        number = len(values) + 1
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        middle = (low + high) / 2
        alone = counts[low] == number and counts[high] == number - 1
        if alone or high - low <= fine:
            value, vector = rayleigh_iteration(matrix, middle, vectors, draw.standard_normal(size))
            # Certified by counts close to it; equal eigenvalues are told apart by vectors only.
            if high - low <= fine or eigenvalues_above(matrix, value + fine) < number <= eigenvalues_above(matrix, value - fine):
                values.append(value)
                vectors = np.column_stack([vectors, vector])
                continue
        counts[middle] = eigenvalues_above(matrix, middle)
    return np.array(values), vectors


def rayleigh_iteration(matrix: np.ndarray, shift: float, known: np.ndarray, vector: np.ndarray, steps: int = 12) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the ``known`` ones."""
    size = len(matrix)
    tiny = np.finfo(float).eps * (np.abs(matrix).max() or 1)
    for step in range(steps):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + tiny) * np.eye(size), vector)
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 2 * tiny:
            break
        if step >= 2:  # the first steps keep the shift, so that the vector turns to the eigenvalue beside it
            shift = value
    return value, vector


def _whole(vectors: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Whole numbers minus a whole centre, as Python numbers where sums of their squares could leave 64 bits."""
    moved = vectors - centre
    return moved if int(np.abs(moved).max(initial=0)) ** 2 * max(moved.size, 1) < 1 << 62 else moved.astype(object)


def _matrices(batches: Iterator[pa.RecordBatch], column: str, rows: int = 10_000) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), rows):
            some = batch.slice(at, rows)
            yield some, some.column(column).flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)


def _totals(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, Decimal | float]:
    """Sums over all vectors of the arrays that ``part`` makes of some of them, by position; as many numbers as ``part`` returns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, rows in _matrices(batches, "vector"):
            new = part(rows).reshape(-1)
            new = new if kind == "double" else new.astype(object)
            total = new if total is None else total + new
        if total is not None:
            column = pa.array(total) if kind == "double" else pa.array([Decimal(int(t)) for t in total], EXACT)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), column], names=["at", "total"])

    sums = vectors.select("vector").mapInArrow(run, f"at long, total {kind}").groupBy("at").agg(F.sum("total").cast(kind))
    return dict(sums.collect())


def whiten(vectors: DataFrame, components: int = 16, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Whiten the integer vectors of all rows by the covariance of the distinct ones.

    Returns for every row: vec_id, n (distinct vectors), deviation (the exact squared length of n * vector minus
    the sum of all distinct ones), whitened and explained (arrays over the components, by falling variance), and
    identity_error (how far the covariance of ``whitened`` over the distinct vectors is from the identity).
    Only components with variance count, so there may be fewer than asked for, or none.  Rows with a null
    vector are left out, and so are vectors that do not have the most frequent length (the longer one on a tie).
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"))
    size = usual_length(rows, "vector")
    rows = rows.where((F.size("vector") == size) & (F.size("vector") > 0))
    fit = store(rows.select("vector").distinct(), "distinct_vectors")
    n = fit.count()
    sums = _totals(fit, lambda m: _whole(m, 0).sum(axis=0), "decimal(38,0)")
    total = np.array([int(sums[i]) for i in range(size)], object) if n else np.empty(0, object)
    centre = np.array([(2 * s + n) // (2 * n) for s in total], np.int64)  # the mean, rounded; what is left is taken off exactly
    rest = total - n * centre.astype(object)
    squares = _totals(fit, lambda m: _whole(m, centre).T @ _whole(m, centre), "decimal(38,0)")
    covariance = np.array([(n * int(squares[i * size + j]) - rest[i] * rest[j]) / n**2 for i in range(size) for j in range(size)], float).reshape(size, size)
    values, axes = leading_components(covariance, components)
    scaled = axes / np.sqrt(values)
    left = (rest / n).astype(float) if n else np.empty(0)

    def project(m: np.ndarray) -> np.ndarray:
        return (m - centre - left) @ scaled

    spread = _totals(fit, lambda m: project(m).T @ project(m), "double") if len(values) else {}
    error = max((abs(s / n - (at % (len(values) + 1) == 0)) for at, s in spread.items()), default=0.0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, m in _matrices(batches, "vector"):
            moved = _whole(m, centre)
            lengths, along = (moved * moved).sum(axis=1).astype(object), (moved.astype(object) @ rest)
            deviation = n * n * lengths - 2 * n * along + (rest * rest).sum()
            offsets = np.arange(len(m) + 1, dtype=np.int32) * len(values)
            whitened = pa.ListArray.from_arrays(offsets, pa.array(project(m).reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([Decimal(d) for d in deviation], EXACT), whitened], names=["vec_id", "deviation", "whitened"])

    explained = F.array(*[F.lit(float(v / covariance.trace())) for v in values]).cast("array<double>")
    return rows.mapInArrow(run, "vec_id long, deviation decimal(38,0), whitened array<double>").select(
        "vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first sixteen whitened components of every usable embedding, one row for each."""
    whole = quantised(read_table(spark, data_dir, "embeddings"), scale=SCALE)
    table = whiten(whole.select("vec_id", F.transform("vector", lambda v: v + SHIFT).alias("vector")))
    pairs = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "pair")
    return table.select("*", pairs).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("long").alias("deviation"),
        F.col("pair.whitened").alias("whitened"), F.col("pair.explained").alias("explained"), "identity_error",
    )

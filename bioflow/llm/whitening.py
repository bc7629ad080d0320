"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

Mean and covariance are summed where the vectors are.  Only sums, whose size
depends on the vectors' length and not on their number, reach the driver, which
finds the components; these then go to every task that projects vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bioflow.llm.scratch import written

COMPONENTS = 8
#: Entries become whole steps, so that their sums are exact and do not depend on the order of the rows.
STEPS, OFFSET = 1024, 100_000
#: A billion for an entry; embeddings are far smaller, and sums of such steps still fit a long.
FARTHEST = 2 ** 40
#: Variance below this share of the largest is rounding, not spread.
NO_SPREAD = 1e-12

_LONG = 2.0 ** 63


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of a tridiagonal matrix similar to the symmetric ``matrix``, and the mirrors used."""
    a, mirrors = matrix.astype(np.float64), []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        mirrors.append(mirror / length if length else mirror)
        v = mirrors[-1]
        a[k + 1:, k:] -= 2 * np.outer(v, v @ a[k + 1:, k:])
        a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, falling, each halved down to from the Sturm counts."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max())
    tiny = np.finfo(float).eps ** 2 * max(1.0, np.abs(diagonal).max(), reach.max())
    squares = np.append(0, beside ** 2)
    rank = np.arange(count)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above, pivot = np.zeros(count, dtype=int), np.ones(count)
        for d, square in zip(diagonal, squares):
            pivot = d - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, tiny, pivot)
            above += pivot > 0
        low, high = np.where(above > rank, middle, low), np.where(above > rank, high, middle)


def _solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchange; a vanishing pivot counts as ``tiny``."""
    n = len(diagonal)
    rows, x = np.zeros((n, 3)), right.copy()
    rows[:, 0], rows[:-1, 1] = diagonal, beside
    for i in range(n - 1):
        below = np.array([beside[i], rows[i + 1, 0], rows[i + 1, 1]])
        if abs(below[0]) > abs(rows[i, 0]):
            rows[i], below = below, rows[i].copy()
            x[i], x[i + 1] = x[i + 1], x[i]
        rows[i, 0] = rows[i, 0] or tiny
        factor = below[0] / rows[i, 0]
        rows[i + 1] = [below[1] - factor * rows[i, 1], below[2] - factor * rows[i, 2], 0]
        x[i + 1] -= factor * x[i]
    rows[-1, 0] = rows[-1, 0] or tiny
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1:n - i] @ x[i + 1:i + 3]) / rows[i, 0]
    return x


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector (column) of the tridiagonal matrix for each of ``values``, by inverse iteration.

    Vectors of values that lie close together are kept at right angles while they are sought.
    """
    n, rng = len(diagonal), np.random.default_rng(0)
    size = max(np.abs(diagonal).max(), np.abs(beside).max(initial=0))
    tiny, near = np.finfo(float).eps * size, 1e-3 * size
    found = np.zeros((n, len(values)))
    for k, value in enumerate(values):
        cluster = found[:, :k][:, np.abs(values[:k] - value) < near]
        x = rng.standard_normal(n)
        for _ in range(4):
            x = _solve(diagonal - value, beside, x / np.abs(x).max(), tiny)
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= cluster @ (cluster.T @ x)
            x /= np.linalg.norm(x)
        found[:, k] = x
    return found


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of ``covariance``, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out.  Each vector's largest entry is positive.
    """
    scale = np.abs(covariance).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((len(covariance), 0))
    diagonal, beside, mirrors = householder(covariance / scale)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    values = values[values > NO_SPREAD * values[0]]
    vectors = eigenvectors(diagonal, beside, values)
    for k in range(len(mirrors) - 1, -1, -1):
        vectors[k + 1:] -= 2 * np.outer(mirrors[k], mirrors[k] @ vectors[k + 1:])
    top = vectors[np.abs(vectors).argmax(axis=0), np.arange(vectors.shape[1])]
    return values * scale, vectors * np.sign(top)


def _by_length(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Per vector length, the places and entries of the vectors in ``column`` whose entries are all finite numbers."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    out = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        at = np.flatnonzero(lengths == length)
        vectors = entries[starts[at][:, None] + np.arange(length)]
        whole = np.isfinite(vectors).all(axis=1)
        if whole.any():
            out[length] = at[whole], vectors[whole]
    return out


def steps(vectors: np.ndarray) -> np.ndarray:
    """Entries as whole numbers of steps; those beyond ``FARTHEST`` count as that far out."""
    return np.clip(np.floor(vectors * STEPS) + OFFSET, -FARTHEST, FARTHEST).astype(np.int64)


def _summed(frame: DataFrame, part: Callable[[dict], dict[int, tuple[int, np.ndarray]]], kind: str) -> DataFrame:
    """Add up what ``part`` makes of the vectors (second column) of each task: length, n, and ``total`` by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for length, (n, total) in part(_by_length(batch.column(1))).items():
                before, sums = held.get(length, (0, 0))
                held[length] = before + n, sums + total
        if held:
            columns = [pa.array(list(held)), pa.array([n for n, _ in held.values()]),
                       pa.array([total.ravel().tolist() for _, total in held.values()])]
            yield pa.RecordBatch.from_arrays(columns, ["length", "n", "total"])

    parts = frame.mapInArrow(run, f"length long, n long, total array<{kind}>")
    return (parts.select("length", "n", F.posexplode("total").alias("place", "value")).groupBy("length", "place")
            .agg(F.sum("n").alias("n"), F.sum("value").alias("value")))


def _covariance(frame: DataFrame, length: int, number: int, totals: np.ndarray,
                form: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of the vectors of ``length``, as ``form`` gives them, from distances to their mean."""
    mean = totals / number

    def part(vectors: dict) -> dict:
        if length not in vectors:
            return {}
        centred = form(vectors[length][1]) - mean
        return {length: (len(centred), centred.T @ centred)}

    summed = _summed(frame, part, "double").select("place", "value").collect()
    out = np.zeros(length * length)
    for place, value in summed:
        out[place] = value / number
    return out.reshape(length, length)


@dataclass(frozen=True)
class Whitening:
    """What whitening needs: number of vectors, sums of their steps, variances along the components, and the components.

    ``explained`` is each component's share of all variance.
    """

    number: int
    totals: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (x - self.totals / self.number) @ self.components / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Squared distances of ``number`` times ``x`` to the sums; masked where a long does not hold them."""
        with np.errstate(over="ignore"):
            rough = ((self.number * x.astype(np.float64) - self.totals) ** 2).sum(axis=1)
            return np.ma.masked_array(((self.number * x - self.totals) ** 2).sum(axis=1), rough >= _LONG * (1 - 1e-9))


def fit(embeddings: DataFrame, count: int = COMPONENTS) -> Whitening | None:
    """Fit to all usable vectors of ``embeddings`` (vec_id, embedding), or None if there are none."""
    vectors = embeddings.select("vec_id", "embedding")
    sums = _summed(vectors, lambda found: {k: (len(v), steps(v).sum(axis=0)) for k, (_, v) in found.items()}, "long")
    most = sums.groupBy("length").agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("place", "value")))
                                      .alias("totals")).orderBy(F.desc("n"), F.desc("length")).first()
    if most is None:
        return None
    totals = np.array([total for _, total in most["totals"]], dtype=np.int64)
    covariance = _covariance(vectors, most["length"], most["n"], totals, steps)
    variances, components = principal_components(covariance, count)
    return Whitening(most["n"], totals, variances, components, variances / max(np.trace(covariance), 1e-300))


def whiten(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of each usable row of ``embeddings`` (vec_id, embedding).

    Returns vec_id, deviation (squared distance to the mean, times the squared
    number of vectors; null where a long does not hold it), whitened (array, one
    entry per component), and the same for all rows: n, explained (array) and
    identity_error, the largest gap between the covariance of the whitened
    vectors and the identity matrix.

    Not usable, and left out: null and empty vectors, those with null or
    non-finite entries, and those not as long as most (as many of two lengths:
    the longer).  There are as many components as ``count``, the vectors' length
    and their spread allow, so vectors that are all equal have none.  Repeated
    and null ids keep their rows; an empty table gives an empty one.
    """
    spark, kind = embeddings.sparkSession, embeddings.schema["vec_id"].dataType.simpleString()
    model = fit(embeddings, count)
    schema = f"vec_id {kind}, whitened array<double>, deviation long"
    if model is None:
        projected, error = spark.createDataFrame([], schema), None
    else:
        shared, length = spark.sparkContext.broadcast(model), len(model.totals)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at, vectors = _by_length(batch.column(1)).get(length, (None, None))
                if at is not None:
                    x = steps(vectors)
                    far = shared.value.deviations(x)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(shared.value.apply(x).tolist(), pa.list_(pa.float64())),
                         pa.array(far.data, mask=np.ma.getmaskarray(far))], ["vec_id", "whitened", "deviation"])

        projected = written(embeddings.select("vec_id", "embedding").mapInArrow(run, schema))
        size, error = len(model.variances), None
        if size:
            sums = _summed(projected, lambda found: {k: (len(v), v.sum(axis=0)) for k, (_, v) in found.items()}, "double")
            totals = np.array([r["value"] for r in sums.orderBy("place").collect()])
            spread = _covariance(projected, size, model.number, totals, lambda v: v)
            error = float(np.abs(spread - np.eye(size)).max())
    return projected.select(
        "vec_id", "deviation", "whitened", F.lit(model and model.number).cast("long").alias("n"),
        F.lit([] if model is None else model.explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding along each component, one row for both."""
    found = whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    each = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation",
                       F.col("value").alias("whitened"), F.element_at("explained", F.col("place") + 1).alias("explained"),
                       "identity_error")

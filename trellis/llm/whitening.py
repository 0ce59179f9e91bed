"""Whitening of embeddings by slicing the spectrum of their covariance.

The covariance is summed in Spark from integers, so it is exact before its one
rounding. Its leading eigenvalues are then found on the small matrix alone:

* how many eigenvalues lie above a number is how many positive entries D has in
  the factors LDL' of the covariance less that number (Sylvester's law of inertia);
  halving intervals by these counts isolates each leading eigenvalue;
* Rayleigh quotient iteration, started inside an interval, converges to the
  eigenvalue and its vector, cubically once it is close;
* the same counts, taken on both sides of every result, certify its number.

The counts use the covariance in tridiagonal form, where the factors are stable
without exchanges and cost one pass over the diagonal.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trellis.llm.vectors import dimensions, matrices, scaled, usable
from trellis.session import join_path
from trellis.sources.sinks import stage_table

_EPS = np.finfo(float).eps


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a``."""
    a = a.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = v @ v
        if size > 0:
            a[k + 1:] -= np.outer(2 * v / size, v @ a[k + 1:])
            a[:, k + 1:] -= np.outer(a[:, k + 1:] @ v, 2 * v / size)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """For each shift, how many eigenvalues of the tridiagonal matrix are greater."""
    tiny = _EPS * max(np.abs(diagonal).max(initial=0), np.abs(beside).max(initial=0), np.finfo(float).tiny)
    above = np.zeros(len(shifts), int)
    d = np.ones(len(shifts))
    for x, b in zip(diagonal, np.append(0.0, beside), strict=True):
        d = x - shifts - b * b / d
        d = np.where(np.abs(d) < tiny, -tiny, d)
        above += d > 0
    return above


def leading_eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit vectors as rows."""
    n, count = len(a), min(count, len(a))
    diagonal, beside = tridiagonal(a)
    reach = np.abs(diagonal) + np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    size = reach.max(initial=0)
    if count == 0 or size == 0:
        return np.zeros(count), np.eye(n)[:count]
    number = np.arange(1, count + 1)
    # low has at least `number` eigenvalues above it, high fewer.
    low, high = np.full(count, -1.01 * size), np.full(count, 1.01 * size)
    below, top = np.full(count, n), np.zeros(count, int)
    while True:
        alone = (below == number) & (top == number - 1) & (high - low < 1e-3 * size)
        active = ~alone & (high - low > 4 * _EPS * size)
        if not active.any():
            break
        middle = (low + high) / 2
        above = count_above(diagonal, beside, middle)
        up = active & (above >= number)
        down = active & ~up
        low[up], below[up] = middle[up], above[up]
        high[down], top[down] = middle[down], above[down]

    values, vectors = np.zeros(count), np.zeros((count, n))
    random = np.random.default_rng(0)
    for k in range(count):
        while True:
            values[k], vectors[k] = _refine(a, low[k], high[k], vectors[:k][values[:k] - high[k] < 1e-3 * size], random)
            if low[k] - 8 * _EPS * size <= values[k] <= high[k] + 8 * _EPS * size:
                break
            # It went to a neighbour: start again from a narrower interval.
            middle = (low[k] + high[k]) / 2
            if count_above(diagonal, beside, np.array([middle]))[0] >= k + 1:
                low[k] = middle
            else:
                high[k] = middle
    slack = 64 * _EPS * size * np.sqrt(n)
    if ((count_above(diagonal, beside, values + slack) >= number) | (count_above(diagonal, beside, values - slack) < number)).any():
        raise ArithmeticError("the eigenvalues found are not the leading ones")
    return values, vectors


def _refine(a: np.ndarray, low: float, high: float, found: np.ndarray, random: np.random.Generator) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from the middle of an interval, at right angles to vectors found near it."""
    size = np.abs(a).max()
    shift, x = (low + high) / 2, random.standard_normal(len(a))
    for step in range(40):
        try:
            y = np.linalg.solve(a - shift * np.eye(len(a)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            y = np.linalg.solve(a - (shift + 4 * _EPS * size) * np.eye(len(a)), x)
        for _ in range(2):
            y -= found.T @ (found @ y)
        x = y / np.linalg.norm(y)
        value = x @ a @ x
        if np.linalg.norm(a @ x - value * x) <= 8 * _EPS * size * np.sqrt(len(a)):
            break
        # The first steps only turn x towards the interval's own eigenvector.
        shift = value if step >= 2 and low <= value <= high else shift
    return value, x


@dataclass(frozen=True)
class Whitening:
    """What whitening learned from all vectors: their number, sums, covariance and leading components."""

    n: int
    sums: list[int]
    covariance: np.ndarray
    values: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the whole variance."""
        return self.values / np.trace(self.covariance)


def _moments(rows: DataFrame, width: int, centre: np.ndarray) -> tuple[list[int], list[list[int]]]:
    """Exact sums of ``x - centre`` and of its products, added up in tasks and then by Spark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(width, object), np.zeros((width, width), object)
        for _, x in matrices(batches, "x", width):
            x = x - centre
            most = int(np.abs(x).max(initial=0))
            exact = x.astype(float) if most * most * len(x) < 1 << 52 else x.astype(object)
            sums += x.sum(axis=0)
            products += (exact.T @ exact).astype(np.int64 if exact.dtype == float else object)
        if any(sums) or products.any():
            i, j = np.triu_indices(width)
            values = np.concatenate([sums, products[i, j]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(np.full(width, -1), i), pa.int32()), pa.array(np.append(np.arange(width), j), pa.int32()),
                 pa.array([str(v) for v in values])], ["i", "j", "v"])

    # A task sends one row per pair of dimensions, and so much reaches the driver in the end.
    parts = rows.select("x").mapInArrow(run, "i int, j int, v string")
    found = parts.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect()
    sums, products = [0] * width, [[0] * width for _ in range(width)]
    for row in found:
        if row["i"] < 0:
            sums[row["j"]] = int(row["v"])
        else:
            products[row["i"]][row["j"]] = products[row["j"]][row["i"]] = int(row["v"])
    return sums, products


def learn(rows: DataFrame, components: int) -> Whitening:
    """Learn from all vectors ``x`` (arrays of 64-bit integers), which are read twice."""
    width, n = dimensions(rows, "x"), rows.count()
    place = F.posexplode("x").alias("i", "v")
    sums = [0] * width
    for row in rows.select(place).groupBy("i").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("s")).collect():
        sums[row["i"]] = int(row["s"])
    # Whole numbers next to the means keep the sums of products exact and small.
    centre = np.array([round(Fraction(s, max(n, 1))) for s in sums], np.int64)
    moved, products = _moments(rows, width, centre)
    covariance = np.array([[float(Fraction(n * products[i][j] - moved[i] * moved[j], n * n)) for j in range(width)]
                           for i in range(width)]) if n else np.zeros((width, width))
    values, vectors = leading_eigenpairs(covariance.reshape(width, width), components)
    # Directions in which the vectors don't vary can't be brought to variance 1.
    real = values > 64 * _EPS * width * np.abs(covariance).max(initial=0)
    return Whitening(n, sums, covariance, values[real], vectors[real])


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``(id, deviation, whitened)`` for rows ``(id, x)``.

    ``whitened`` has one number per component; over all rows each has mean 0 and
    variance 1, and no two are correlated. ``deviation`` is the squared distance from
    the mean times the squared number of rows: an exact whole number, null beyond 64 bits.
    """
    width, n = len(model.sums), model.n
    means = [Fraction(s, n) for s in model.sums] if n else []
    near = np.array([round(m) for m in means], np.int64)
    rest = np.array([float(m - int(c)) for m, c in zip(means, near, strict=True)])
    turn = (model.components / np.sqrt(model.values)[:, None]).T
    left = [s - n * int(c) for s, c in zip(model.sums, near, strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in matrices(batches, "x", width):
            x = x - near
            small = n * int(np.abs(x).max(initial=0)) + max(map(abs, left), default=0)
            kind = np.int64 if small * small * max(width, 1) < 1 << 63 else object
            distance = ((x.astype(kind) * n - np.array(left, kind)) ** 2).sum(axis=1)
            values = ((x - rest) @ turn).ravel()
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array([d if d < 1 << 63 else None for d in distance.tolist()], pa.int64()),
                 pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * turn.shape[1], values)],
                ["id", "deviation", "whitened"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "x").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, width: int, n: int) -> float:
    """How far the covariance of stored whitened rows is from the identity: its largest absolute difference."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(width), np.zeros((width, width))
        for _, x in matrices(batches, "whitened", width):
            sums += x.sum(axis=0)
            products += x.T @ x
        values = np.concatenate([sums, products.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values)], ["i", "v"])

    total = np.zeros(width + width * width)
    for row in whitened.select("whitened").mapInArrow(run, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).collect():
        total[row["i"]] = row["v"]
    mean = total[:width] / max(n, 1)
    covariance = total[width:].reshape(width, width) / max(n, 1) - np.outer(mean, mean)
    return float(np.abs(covariance - np.eye(width)).max(initial=0))


def whiten_vectors(vectors: DataFrame, folder: str, components: int = 32, key: str = "vec_id", vector: str = "embedding",
                   factor: int = 64) -> tuple[DataFrame, Whitening, float]:
    """Whiten all usable vectors: stored rows as ``whiten`` gives them, what was learned, and the error left.

    Numbers are taken as multiples of 1 / ``factor``, rounded down, so that all sums are
    exact; a constant added to all of them would change nothing. Vectors that are or hold null, NaN or infinity are dropped; shorter ones count as filled up with zeros. There are fewer ``components`` where the vectors vary in fewer
    directions, and none for an empty table. Steps are stored under the new ``folder``.
    """
    rows = vectors.where(usable(vector)).select(F.col(key).alias("id"), scaled(vector, factor).alias("x"))
    rows = stage_table(rows, join_path(folder, "rows"))
    model = learn(rows, components)
    result = stage_table(whiten(rows, model), join_path(folder, "whitened"))
    return result, model, identity_error(result, len(model.values), model.n)

"""Whitening of embedding vectors along their leading principal components.

Entries are taken as whole numbers on a fine grid, so sums over all vectors are
exact in any order and reruns agree.  Spark adds up the covariance; the small
matrix is then solved by spectrum slicing.  The signs of D in an LDL' factorisation
of the shifted covariance tell how many eigenvalues lie above the shift (its
inertia).  Halving an interval by these counts isolates one eigenvalue at a time,
Rayleigh quotient iteration finds it and its vector in a few steps, and two more
counts certify that it has the right number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkcast.session import ship_package

#: Grid steps for one unit of an entry.
GRID = 1024
#: Rows of a matrix worked on at a time.
ROWS = 1000
#: Relative size of rounding errors that counts and residuals may show.
EXACT = 1e-13


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``.

    They are as many as D has positive ones, where LDL' is the shifted matrix.
    Pivots are single entries or, where these are too small, 2 x 2 blocks, which
    have one eigenvalue of each sign."""
    rest, above, enough = matrix - shift * np.eye(len(matrix)), 0, (1 + 17**0.5) / 8
    while len(rest):
        size, first = 1, np.abs(rest[0])
        first[0] = 0
        far = int(np.argmax(first))
        if abs(rest[0, 0]) < enough * first[far]:
            other = np.abs(rest[far])
            other[far] = 0
            if abs(rest[0, 0]) * other.max() < enough * first[far] ** 2:
                size = 1 if abs(rest[far, far]) >= enough * other.max() else 2
                for side in (rest, rest.T):  # move the pivot to the front
                    side[[size - 1, far]] = side[[far, size - 1]]
        if size == 2:
            above += 1
            rest[2:, 2:] -= rest[2:, :2] @ np.linalg.solve(rest[:2, :2], rest[:2, 2:])
        elif rest[0, 0]:
            above += rest[0, 0] > 0
            rest[1:, 1:] -= np.outer(rest[1:, 0] / rest[0, 0], rest[0, 1:])
        rest = rest[size:, size:]
    return int(above)


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    Equal eigenvalues get orthogonal vectors of their common space."""
    size = len(matrix)
    reach = float(np.abs(matrix).sum(1).max(initial=0)) or 1.0  # no eigenvalue lies beyond
    close, draw = EXACT * reach * max(size, 10), np.random.default_rng(5)
    values, vectors = np.zeros(0), np.zeros((size, 0))
    for number in range(1, min(most, size) + 1):
        low, high = -reach - close, (float(values[-1]) if number > 1 else reach) + close
        below, over = size, eigenvalues_above(matrix, high)
        while True:
            while (below, over) != (number, number - 1) and high - low > close:
                low, high, below, over = _halve(matrix, number, low, high, below, over)
            value, vector = _rayleigh(matrix, (low + high) / 2, draw.standard_normal(size), vectors, close)
            if (low - close <= value <= high + close and np.linalg.norm(matrix @ vector - value * vector) <= 10 * close
                    and eigenvalues_above(matrix, value + 2 * close) < number <= eigenvalues_above(matrix, value - 2 * close)):
                break
            if high - low <= close:
                raise ArithmeticError(f"component {number} can't be told from its neighbours")
            low, high, below, over = _halve(matrix, number, low, high, below, over)
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def _halve(matrix: np.ndarray, number: int, low: float, high: float, below: int, over: int) -> tuple[float, float, int, int]:
    """The half of an interval that holds the eigenvalue with this number, and the counts above its ends."""
    middle = (low + high) / 2
    count = eigenvalues_above(matrix, middle)
    return (middle, high, count, over) if count >= number else (low, middle, below, count)


def _rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, close: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to those ``found``."""
    eye = np.eye(len(matrix))
    for step in range(30):
        for _ in range(2):  # the second time removes what rounding left
            vector = vector - found @ (found.T @ vector)
            vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep to the middle of the interval
            shift = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - shift * vector) <= close / 100:
                break
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + close / 10) * eye, vector)
    return float(vector @ matrix @ vector), vector


@dataclass(frozen=True)
class Whitening:
    """What :func:`fit` learned: sums on the grid, and the components with their variances."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def _matrices(batches: Iterator[pa.RecordBatch], length: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Usable vectors of equal length: their batch, their places in it, and their entries as one matrix."""
    for whole in batches:
        for batch in (whole.slice(i, ROWS) for i in range(0, len(whole), ROWS)):
            lists = batch.column("vector")
            values = lists.values.to_numpy(zero_copy_only=False)  # null entries become NaN
            sizes = np.where(lists.is_valid().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy()), -1)
            for size in np.unique(sizes[sizes >= 0]).tolist() if length is None else [length]:
                at = np.flatnonzero(sizes == size)
                entries = values[lists.offsets.to_numpy()[at][:, None] + np.arange(size)]
                fine = np.isfinite(entries).all(1)
                yield batch, at[fine], entries[fine]


def _added(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], length: int | None = None) -> dict[int, np.ndarray]:
    """The sum of ``part(matrix)`` over all vectors, row by row.

    Each task adds up its own vectors first.  With no ``length`` given, vectors
    of each length have one row of their own, found under that length."""
    ship_package(vectors.sparkSession)
    schema = "row int, total array<double>"

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for _, _, entries in _matrices(batches, length):
            found = part(entries)
            for row, values in enumerate(found, entries.shape[1] if length is None else 0):
                totals[row] = totals.get(row, 0) + values
        if totals:
            yield pa.RecordBatch.from_pydict({"row": pa.array(list(totals), pa.int32()),
                                              "total": pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.array(values) for batch in batches for values in batch.column("total").to_pylist())
        yield pa.RecordBatch.from_pydict({"row": pa.array([key[0].as_py()], pa.int32()), "total": pa.array([total.tolist()], pa.list_(pa.float64()))})

    return {r.row: np.array(r.total) for r in vectors.mapInArrow(add, schema).groupBy("row").applyInArrow(merge, schema).collect()}


def covariance(vectors: DataFrame, centre: np.ndarray, grid: int | None = None) -> np.ndarray:
    """The covariance of the column ``vector``; entries are centred before they are multiplied.

    ``centre`` is a point near the mean; what it misses is put right."""
    def products(entries: np.ndarray) -> np.ndarray:
        off = np.column_stack([(np.floor(entries * grid) if grid else entries) - centre, np.ones(len(entries))])
        return off.T @ off

    rows = _added(vectors, products, len(centre))
    total = np.array([rows[i] for i in range(len(centre) + 1)])
    missed = total[-1, :-1] / total[-1, -1]
    return total[:-1, :-1] / total[-1, -1] - np.outer(missed, missed)


def _vectors(table: DataFrame, column: str) -> DataFrame:
    return table.select(F.col(column).cast("array<double>").alias("vector"))


def fit(table: DataFrame, column: str = "embedding", components: int = 8) -> Whitening | None:
    """Learn the leading components from all usable vectors of ``table``.

    A vector is usable if neither it nor an entry is null, all entries are finite,
    and it has the length that most such vectors have (of equally frequent ones,
    the longest).  There may be fewer components than asked for: no more than
    entries, and none without variance.  Without usable vectors there is nothing
    to learn: None."""
    def sums(entries: np.ndarray) -> np.ndarray:
        return np.append(np.floor(entries * GRID).sum(0), len(entries))[None]

    lengths = {length: total for length, total in _added(_vectors(table, column), sums).items() if length and total[-1]}
    if not lengths:
        return None
    length = max(lengths, key=lambda n: (lengths[n][-1], n))
    count, total = int(lengths[length][-1]), lengths[length][:-1]
    spread = covariance(_vectors(table, column), np.floor(total / count), GRID)
    values, vectors = leading_components(spread, components)
    real = values > EXACT * max(length, 10) * max(float(np.trace(spread)), 0.0)
    return Whitening(count, total, values[real], vectors[:, real], float(np.trace(spread)))


def whiten(table: DataFrame, model: Whitening, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key``, ``deviation`` and ``whitened`` of each usable vector of ``table``.

    ``whitened`` has the centred vector's place along each component in units of
    its standard deviation.  ``deviation`` is the squared distance from the mean
    on the grid, times the squared number of vectors: a whole number, null where
    a long can't hold it.  Rows that repeat each have their own result; other
    columns are ignored."""
    ship_package(table.sparkSession)
    count, sums = model.count, model.sums
    turn = model.components / np.sqrt(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, at, entries in _matrices(batches, len(sums)):
            steps = np.floor(entries * GRID)
            rough = ((count * steps - sums) ** 2).sum(1).max(initial=0)
            exact = np.int64 if rough < 2**62 else object  # Python's own whole numbers have no limit
            away = steps.astype(exact) * count - sums.astype(exact)
            deviation = [int(d) if d < 2**63 else None for d in (away * away).sum(1)]
            places = (steps - sums / count) @ turn
            offsets = np.arange(len(at) + 1, dtype=np.int32) * turn.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(at)), pa.array(deviation, pa.int64()), pa.ListArray.from_arrays(offsets, places.ravel())],
                names=[key, "deviation", "whitened"])

    return table.select(F.col(key).cast("long").alias("key"), F.col(column).cast("array<double>").alias("vector")).mapInArrow(
        apply, f"`{key}` long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the covariance of whitened vectors is from the identity: the largest difference of an entry."""
    size = len(model.variances)
    if not size:
        return 0.0
    return float(np.abs(covariance(_vectors(whitened, "whitened"), np.zeros(size)) - np.eye(size)).max())

"""Whitening of vectors by an incremental eigendecomposition of their covariance.

Each task keeps the mean and the eigendecomposition of the rows it has read. A further row
changes it by one centred rank-one update: the new eigenvalues are the roots of a secular
equation, and directions that the row doesn't touch are deflated. The spectra of tasks
are combined by updating one with each eigenvector of the other. The basis found so is
refined once by Rayleigh-Ritz over all rows, which removes what rounding has added up.

Vectors have integer entries, so their number, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.llm.arrow import arrow_schema, map_slices, slices
from placelens.llm.vectors import as_matrix
from placelens.sources.tables import publish

#: Rows that a task decomposes, and spectra that a task combines.
TASK_ROWS = 20_000
SPECTRA_AT_ONCE = 32
SPECTRUM = "n long, sums array<long>, mean array<double>, spread array<double>, basis array<double>"
#: Largest share of the first eigenvalue at which a later one counts as zero.
RANK_TOLERANCE = 1e-10
LONGEST = 2.0**63


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the rising ``poles``.

    Returns the roots and each pole's distance from each root (poles, roots). A root is kept
    as its distance from the nearer pole, so that close ones lose no digits. Each step
    replaces the equation by one with two poles that agrees in value and slope.
    """
    n = len(poles)
    above = np.append(poles[1:], poles[-1] + weights.sum())
    gap = above - poles
    below = np.tri(n)  # [root, pole]: poles up to the root's own
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    near = np.where((middle < 0) & (np.arange(n) < n - 1), above, poles)  # the pole that distances count from
    low, high = np.where(near == poles, 0.0, -gap), np.where(near == poles, gap, 0.0)
    low, high = np.where(middle < 0, (low + high) / 2, low), np.where(middle < 0, high, (low + high) / 2)
    shifted = poles - near[:, None]
    own, other = poles - near, above - near
    x = (low + high) / 2
    ones = np.ones(n)
    for _ in range(60):
        apart = shifted - x[:, None]
        terms = weights / apart
        value = 1 + terms @ ones
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / apart
        slope, slope_below = slopes @ ones, np.einsum("ij,ij->i", slopes, below)
        d, e = own - x, other - x
        c = value - d * slope_below - e * (slope - slope_below)
        a, b = (d + e) * value - d * e * slope, d * e * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            new = x + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
        step, x = np.abs(new - x), new
        if (step <= 1e-9 * np.abs(x)).all():  # convergence is quadratic: what is left is rounding
            break
    return near + x, (shifted - x[:, None]).T


class Spectrum:
    """Number, mean and scatter of rows; the scatter as rising eigenvalues and an orthonormal basis (columns)."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, basis: np.ndarray) -> None:
        self.n, self.mean, self.values, self.basis = n, mean, values, basis

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, row: np.ndarray) -> None:
        """Take in one more row."""
        step = row - self.mean
        self.n += 1
        self.mean = self.mean + step / self.n
        self.update(step, (self.n - 1) / self.n)

    def combine(self, other: Spectrum) -> None:
        """Take in all rows of another spectrum."""
        for value, direction in zip(other.values, other.basis.T, strict=True):
            self.update(direction, value)
        gap, n = other.mean - self.mean, self.n + other.n
        self.update(gap, self.n * other.n / n)
        self.n, self.mean = n, self.mean + gap * (other.n / n)

    def update(self, direction: np.ndarray, weight: float) -> None:
        """Add ``weight`` times the outer product of ``direction`` to the scatter."""
        z = self.basis.T @ direction
        tolerance = 4e-16 * len(z) * (self.values[-1] + weight * (z @ z))
        self._gather_equal(z, tolerance)
        weights = weight * z * z
        live = weights > tolerance  # the others are deflated: their eigenvalue and direction stay
        if not live.any():
            return
        poles = self.values[live]
        roots, distances = secular_roots(poles, weights[live])
        # The direction for which these roots are exact; with it the new basis stays orthonormal.
        apart = poles[:, None] - poles
        np.fill_diagonal(apart, -1.0)
        exact = np.copysign(np.sqrt(np.abs(np.prod(distances / apart, axis=1))), z[live])
        turn = exact[:, None] / distances
        turn /= np.sqrt((turn * turn).sum(axis=0))
        self.values[live] = roots
        self.basis[:, live] = self.basis[:, live] @ turn
        if not live.all():
            order = np.argsort(self.values, kind="stable")
            self.values, self.basis = self.values[order], self.basis[:, order]

    def _gather_equal(self, z: np.ndarray, tolerance: float) -> None:
        """Turn the directions of each run of equal eigenvalues so that only the last one meets ``z``."""
        close = np.diff(self.values) <= tolerance
        if not close.any():
            return
        edges = np.flatnonzero(np.diff(np.r_[False, close, False]))
        for start, end in zip(edges[::2], edges[1::2] + 1, strict=True):
            part = z[start:end]
            length = np.copysign(np.sqrt(part @ part), part[-1])
            if length:
                mirror = part.copy()
                mirror[-1] += length
                self.basis[:, start:end] -= np.outer(self.basis[:, start:end] @ mirror, mirror * (2 / (mirror @ mirror)))
                part[:-1], part[-1] = 0, -length


def _row(spectrum: Spectrum, sums: np.ndarray) -> pa.RecordBatch:
    columns = [spectrum.n], [sums], [spectrum.mean], [spectrum.values], [spectrum.basis.ravel()]
    schema = arrow_schema(SPECTRUM)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spectrum of a task's rows (vector)."""
    spectrum = sums = None
    for part in slices(batches):
        rows = as_matrix(part.column(0))
        if spectrum is None:
            spectrum, sums = Spectrum.empty(rows.shape[1]), 0
        sums = sums + rows.sum(axis=0)
        for row in rows.astype(np.float64):
            spectrum.add(row)
    if spectrum is not None:
        yield _row(spectrum, sums)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One spectrum from those of a task."""
    whole, total = None, 0
    for batch in batches:
        for n, sums, mean, values, basis in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            one = Spectrum(n, np.array(mean), np.array(values), np.array(basis).reshape(len(mean), -1))
            total = total + np.array(sums)
            if whole is None:
                whole = one
            else:
                whole.combine(one)
    if whole is not None:
        yield _row(whole, total)


@dataclass
class Whitening:
    """What is known of the distinct vectors: number, sums, leading eigenvalues and components (columns)."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    #: Sum of all eigenvalues, and the largest difference of the whitened covariance from the identity.
    total: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.values / self.total

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.values)


def _projected(rows: np.ndarray, n: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Centred rows in the columns of ``projection``; they are centred exactly and rounded once."""
    return ((n * rows - sums) / n) @ projection


def projected_covariance(vectors: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Covariance (divisor ``n``) of the centred and projected ``vectors``, summed by the executors."""
    size = projection.shape[1]
    upper = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for part in slices(batches):
            rows = _projected(as_matrix(part.column(0)), n, sums, projection)
            products += rows.T @ rows
        columns = [pa.array(np.arange(len(upper[0]))), pa.array(products[upper])]
        yield pa.record_batch(columns, schema=arrow_schema("cell long, product double"))

    cells = vectors.mapInArrow(run, "cell long, product double").groupBy("cell").agg(F.sum("product").alias("product"))
    found = np.zeros((size, size))
    for row in cells.collect():
        found[upper[0][row["cell"]], upper[1][row["cell"]]] = row["product"] / n
    return np.triu(found) + np.triu(found, 1).T


def learn_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors among ``vectors`` (vector: array<long>); None if there are none.

    At most ``components`` are kept, and none without variance, so a table of one distinct
    vector has no components. Vectors must be equally long; the basis, one row for each
    entry, is sent to the executors.
    """
    spark = vectors.sparkSession
    distinct = publish(vectors.select("vector").distinct(), spark, "distinct_vectors")
    # Decomposing takes far more time than its bytes suggest, so tasks are sized by rows.
    tasks = max(spark.sparkContext.defaultParallelism, -(-distinct.count() // TASK_ROWS))
    spectra = distinct.repartition(tasks).mapInArrow(_decompose, SPECTRUM)
    while tasks > 1:
        tasks = -(-tasks // SPECTRA_AT_ONCE)
        spectra = spectra.repartition(tasks).mapInArrow(_combine, SPECTRUM)
    if (found := spectra.first()) is None:
        return None
    n, sums = found["n"], np.array(found["sums"])
    basis, _ = np.linalg.qr(np.array(found["basis"]).reshape(len(sums), -1))
    values, turn = np.linalg.eigh(projected_covariance(distinct, n, sums, basis))
    leading = np.argsort(-values)[:components]
    leading = leading[values[leading] > RANK_TOLERANCE * max(values.max(), 0)]
    directions = basis @ turn[:, leading]
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(leading))])
    model = Whitening(n, sums, values[leading], directions, float(values.sum()), 0.0)
    if len(leading):
        covariance = projected_covariance(distinct, n, sums, model.projection)
        model.identity_error = float(np.abs(covariance - np.eye(len(leading))).max())
    return model


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row for each vector: vec_id, deviation and whitened (an array with one entry for each component).

    ``deviation`` is the exact sum of (n * entry - sum of this entry over all) ** 2; it is
    null where it doesn't fit in a long. Repeated rows are each returned; extra columns are
    left out. Without a model there are no rows.
    """
    schema = "vec_id long, deviation long, whitened array<double>"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def apply(batch: pa.RecordBatch):
        rows = as_matrix(batch.column(1))
        apart = model.n * rows - model.sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 0.999 * LONGEST
        deviations = pa.array((apart * apart).sum(axis=1), mask=~fits)
        return batch.column(0), deviations, list(_projected(rows, model.n, model.sums, model.projection))

    return map_slices(vectors.select("vec_id", "vector"), lambda: apply, schema)

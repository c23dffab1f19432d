"""Whiten embedding vectors: project them on their main directions, each with variance one.

Every task keeps the eigenvalues and eigenvectors of the covariance of its rows and
updates them row by row: a row adds a centred matrix of rank one, whose effect on the
eigenvalues is the roots of one secular equation. The results of the tasks are joined in
a tree, again by updates of rank one. A last pass over all rows takes their covariance
within the directions found and solves it exactly (Rayleigh-Ritz), which removes the
rounding errors of the many small steps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from skyfold.sources.tables import read_table, spread

COMPONENTS = 8
BRANCHES = 16
LARGEST = 2.0**40
SPECTRUM = "id long, n long, total array<long>, mean array<double>, variances array<double>, directions array<double>"


def _secular_roots(poles: np.ndarray, squares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(squares / (poles - root))`` for strictly rising poles.

    One root lies above each pole and below the next. Returns for each root the nearer
    pole and the distance from it, so that differences to poles stay exact.
    """
    count = len(poles)
    above = np.append(poles[1:], poles[-1] + squares.sum() * (1 + 1e-12))
    middle = (poles + above) / 2
    at_middle = 1 + (squares / (poles - middle[:, None])).sum(axis=1)
    near = np.where((at_middle < 0) & (np.arange(count) < count - 1), above, poles)
    low, high = np.where(at_middle < 0, middle, poles) - near, np.where(at_middle < 0, above, middle) - near
    gaps, up_to = poles - near[:, None], np.tri(count, dtype=bool)
    at = (low + high) / 2
    for _ in range(100):
        away = gaps - at[:, None]
        terms = squares / away
        value = 1 + terms.sum(axis=1)
        done = np.abs(value) <= 1e-15 * count * (1 + np.abs(terms).sum(axis=1))
        if done.all():
            break
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Stand in for all poles by the two around the root, and solve that equation.
        slopes = terms / away
        slope, below = slopes.sum(axis=1), np.where(up_to, slopes, 0).sum(axis=1)
        p, q = poles - near - at, above - near - at
        a, b, c = (p + q) * value - p * q * slope, p * q * value, value - p * below - q * (slope - below)
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            new = at + np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            new[-1] = at[-1] + p[-1] + p[-1] ** 2 * below[-1] / c[-1]  # no pole above the last root
        at = np.where(done, at, np.where((new > low) & (new < high), new, (low + high) / 2))
    return near, at


def add_rank_one(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of a matrix after ``z z'`` is added to it."""
    w = vectors.T @ z
    size = max(values[-1], w @ w)
    if size == 0:
        return values, vectors
    # Deflation: equal eigenvalues share one direction that moves, and directions that z hardly touches stay.
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= 1e-15 * size):
        r = np.hypot(w[i], w[i + 1])
        if r > 0:
            c, s = w[i + 1] / r, w[i] / r
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            w[i], w[i + 1] = 0, r
    moves = w * w * (w @ w) > (1e-15 * size) ** 2
    if not moves.any():
        return values, vectors
    poles, part = values[moves], w[moves]
    near, at = _secular_roots(poles, part * part)
    away = (poles[:, None] - near) - at
    # Weights that fit the computed roots exactly keep the new eigenvectors orthogonal.
    gaps = np.abs(poles[:, None] - poles)
    np.fill_diagonal(gaps, 1)
    weights = np.copysign(np.exp((np.log(np.abs(away)).sum(axis=1) - np.log(gaps).sum(axis=1)) / 2), part)
    turn = weights[:, None] / away
    turn /= np.linalg.norm(turn, axis=0)
    values = np.concatenate((values[~moves], near + at))
    order = np.argsort(values, kind="stable")
    return values[order], np.hstack((vectors[:, ~moves], vectors[:, moves] @ turn))[:, order]


class Spectrum:
    """Count, sum, mean, and eigenvalues and eigenvectors of the scatter matrix of the rows seen so far."""

    def __init__(self, size: int):
        self.n, self.total, self.mean = 0, np.zeros(size, np.int64), np.zeros(size)
        self.values, self.vectors = np.zeros(size), np.eye(size)

    def add(self, row: np.ndarray) -> None:
        apart = row - self.mean
        self.values, self.vectors = add_rank_one(self.values, self.vectors, apart * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.total += row
        self.mean += apart / self.n

    def join(self, other: Spectrum) -> None:
        """Take over the rows of another spectrum, one of its directions after the other."""
        if other.n == 0:
            return
        apart = other.mean - self.mean
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = add_rank_one(self.values, self.vectors, vector * np.sqrt(value))
        self.values, self.vectors = add_rank_one(self.values, self.vectors, apart * np.sqrt(self.n * other.n / (self.n + other.n)))
        self.n += other.n
        self.total += other.total
        self.mean += apart * other.n / self.n

    def row(self, number: int) -> dict:
        return {"id": number, "n": self.n, "total": self.total, "mean": self.mean, "variances": self.values, "directions": self.vectors.ravel()}

    @staticmethod
    def of(row) -> Spectrum:
        found = Spectrum(len(row.total))
        found.n, found.total, found.mean, found.values = int(row.n), np.array(row.total), np.array(row.mean), np.array(row.variances)
        found.vectors = np.array(row.directions).reshape(len(found.mean), -1)
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an Arrow list column, all of one length, as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _spectra(rows: DataFrame) -> DataFrame:
    """One spectrum per task that has rows."""

    def run(batches):
        found = None
        for batch in batches:
            for row in _matrix(batch.column("x")) if len(batch) else ():
                found = found or Spectrum(len(row))
                found.add(row)
        if found:
            yield pd.DataFrame([found.row(0)]).pipe(pa.RecordBatch.from_pandas, preserve_index=False)

    return rows.select("x").mapInArrow(run, SPECTRUM).withColumn("id", F.spark_partition_id().cast("long"))


def _join_spectra(group: pd.DataFrame) -> pd.DataFrame:
    first, *others = (Spectrum.of(row) for row in group.sort_values("id").itertuples())
    for other in others:
        first.join(other)
    return pd.DataFrame([first.row(int(group["id"].min()) // BRANCHES)])


def _moments(rows: DataFrame, centre: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The mean of the products of all pairs of coordinates, for all rows centred and taken in ``basis``; its last row has the coordinates' means."""
    size = basis.shape[1] + 1
    shared = rows.sparkSession.sparkContext.broadcast((centre, basis))

    def run(batches):
        (centre, basis), total = shared.value, np.zeros((size, size))
        for batch in batches:
            if len(batch):
                y = np.column_stack(((_matrix(batch.column("x")) - centre) @ basis, np.ones(len(batch))))
                total += y.T @ y
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "part": total.ravel()})

    sums = rows.select("x").mapInArrow(run, "place long, part double").groupBy("place").agg(F.sum("part").alias("total")).collect()
    out = np.zeros(size * size)
    for place, total in sums:
        out[place] = total
    out = out.reshape(size, size)
    return out / out[-1, -1]


def _covariance(moments: np.ndarray) -> np.ndarray:
    return moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])


@dataclass
class Whitening:
    """Number and sums of the fitted rows, the main directions with their variances, the total variance and the error of the identity."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    all_variance: float
    identity_error: float


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Add ``x``: the entries of a vector as whole numbers, 1024 to the unit and shifted by 100,000.

    Vectors that are null, or hold a null, infinite, NaN or absurdly large entry (2**40 or
    more), are left out; so are those of another length than most.
    """
    entry = lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False))
    good = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, entry))
    lengths = good.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return good.where(F.size(column) == (lengths["size"] if lengths else 0)).withColumn(
        "x", F.transform(column, lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000))


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Find the main directions of the whole-number vectors ``x``; None without rows.

    Directions without variance are left out. Only one spectrum, of the size of the
    covariance matrix, comes to the driver.
    """
    spectra, parts = _spectra(rows), rows.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // BRANCHES)
        spectra = spectra.groupBy(F.floor(F.col("id") / BRANCHES).alias("branch")).applyInPandas(_join_spectra, SPECTRUM)
    found = spectra.first()
    if found is None:
        return None
    fitted = Spectrum.of(found)
    centre = fitted.total / fitted.n
    basis = np.linalg.qr(fitted.vectors)[0]
    covariance = _covariance(_moments(rows, centre, basis))
    values, turn = np.linalg.eigh((covariance + covariance.T) / 2)
    chosen = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > 1e-13 * values.max()]
    directions, variances = (basis @ turn)[:, chosen], values[chosen]
    white = _covariance(_moments(rows, centre, directions / np.sqrt(variances))) if chosen else np.zeros((0, 0))
    return Whitening(fitted.n, fitted.total, directions, variances, float(np.trace(covariance)),
                     float(np.abs(white - np.eye(len(chosen))).max(initial=0.0)))


def whiten(rows: DataFrame, fitted: Whitening, key: str = "vec_id") -> DataFrame:
    """Each vector ``x`` on each main direction: key, component (from 1), n, deviation, whitened, explained, identity_error.

    ``deviation`` is the exact squared distance of n times the vector from the sum of all
    vectors; null if it exceeds 64 bits. ``explained`` is the direction's share of all variance.
    """
    out = [StructField("component", IntegerType()), StructField("n", LongType()), StructField("deviation", LongType()),
           StructField("whitened", DoubleType()), StructField("explained", DoubleType()), StructField("identity_error", DoubleType())]
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def run(batches):
        model = shared.value
        count = len(model.variances)
        scaled = model.directions / np.sqrt(model.variances)
        for batch in batches:
            if not len(batch) or not count:
                continue
            x = _matrix(batch.column("x"))
            apart = model.n * x - model.total
            exact = (apart * apart).sum(axis=1).tolist()
            for i in np.flatnonzero((apart.astype(float) ** 2).sum(axis=1) >= 2.0**62):
                whole = sum(v * v for v in apart[i].tolist())
                exact[i] = whole if whole < 2**63 else None
            times, each = np.repeat(np.arange(len(batch)), count), np.tile(np.arange(count), len(batch))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(times)), pa.array(each + 1, pa.int32()), pa.array(np.full(len(times), model.n), pa.int64()),
                pa.array(exact, pa.int64()).take(pa.array(times)), pa.array(((x - model.total / model.n) @ scaled).ravel()),
                pa.array((model.variances / model.all_variance)[each]), pa.array(np.full(len(times), model.identity_error)),
            ], names=[key, *[f.name for f in out]])

    return rows.select(key, "x").mapInArrow(run, StructType([rows.schema[key], *out]))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All usable embeddings on their first eight main directions, fitted on all of them.

    Repeated rows count as often as they stand in the table. A table without usable rows,
    or whose rows are all equal, gives no rows.
    """
    rows = whole_vectors(spread(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))).select("vec_id", "x")
    fitted = fit_whitening(rows)
    if fitted is None:
        fitted = Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    return whiten(rows, fitted)

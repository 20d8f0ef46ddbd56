"""Whitening of embeddings: components without correlation, each of variance one."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingstat.session import reliable_checkpoint

COMPONENTS = 8
# So many numbers of a partition are held in memory at once.
BLOCK_VALUES = 1 << 22
# So many partial results are merged by one task.
FAN_IN = 8
_EPS = np.finfo(float).eps
_STATE = "part long, state array<double>"


def _secular_roots(values: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Distances values[j] - root[i] for the eigenvalues of diag(values) + z z'.

    ``values`` rise strictly and ``z`` has no zero. One root lies right of each value. It is
    bisected as a distance from the nearer end of its interval, which keeps close roots exact.
    """
    squares = z * z
    gap = np.append(np.diff(values), squares.sum())
    away = values[None, :] - values[:, None]

    def secular(step: np.ndarray) -> np.ndarray:
        return 1 + (squares / (away - step[:, None])).sum(axis=1)

    right = secular(gap / 2) < 0
    right[-1] = False
    away = np.where(right[:, None], values[None, :] - np.append(values[1:], 0)[:, None], away)
    low, high = np.where(right, -gap / 2, 0), np.where(right, 0, gap)
    with np.errstate(divide="ignore"):
        for _ in range(110):
            middle = (low + high) / 2
            below = secular(middle) < 0
            low, high = np.where(below, middle, low), np.where(below, high, middle)
    step = np.where(right, low, high)
    return away - step[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, rising, and eigenvectors of ``vectors diag(values) vectors' + row row'``.

    Deflation: directions that the row hardly touches keep their eigenpair, and of two equal
    eigenvalues one is turned away from the row first. The others follow from the secular
    equation; their vectors use the row for which its roots are exact, so they stay orthogonal.
    """
    z = row @ vectors
    norm = np.sqrt(z @ z)
    tiny = 8 * _EPS * max(values[-1], norm * norm)
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= tiny):
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length
    active = np.flatnonzero(np.abs(z) * norm > tiny)
    if not len(active):
        return values, vectors
    old = values[active]
    distances = _secular_roots(old, z[active])
    between = old[:, None] - old[None, :]
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.abs(np.prod(distances / between, axis=0))) * np.sign(z[active])
    turned = exact[:, None] / distances.T
    values = values.copy()
    values[active] = old - np.diagonal(distances)
    vectors[:, active] = vectors[:, active] @ (turned / np.linalg.norm(turned, axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigenpairs of their scatter around that mean."""

    n: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    @classmethod
    def unpack(cls, state: np.ndarray) -> Spectrum:
        size = int(np.sqrt(len(state))) - 1
        return cls(state[0], *np.split(state[1:2 * size + 1], 2), state[2 * size + 1:].reshape(size, size))

    def pack(self) -> np.ndarray:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()])

    def add(self, n: float, mean: np.ndarray, rows: np.ndarray) -> None:
        """Take in n more vectors with this mean, whose scatter is rows' rows."""
        apart = np.sqrt(self.n * n / (self.n + n)) * (mean - self.mean)
        for row in [*rows, apart]:
            self.values, self.vectors = add_rank_one(self.values, self.vectors, row)
        self.mean = self.mean + (mean - self.mean) * (n / (self.n + n))
        self.n += n

    def merge(self, other: Spectrum) -> None:
        self.add(other.n, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """The vectors of a partition as matrices of bounded size."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size))
        rows += batch.num_rows
        if rows * size >= BLOCK_VALUES:
            yield np.concatenate(held)
            held, rows = [], 0
    if rows:
        yield np.concatenate(held)


def _partial(vectors: DataFrame, of_partition: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> DataFrame:
    """One packed result of each partition that has any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = of_partition(batches)
        if state is not None:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "state": [state]})

    return vectors.mapInArrow(run, _STATE)


def _merged(parts: DataFrame, merge: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Merge partial results in rounds of FAN_IN; only the last one reaches the driver."""
    def group(rows: pd.DataFrame) -> pd.DataFrame:
        states = iter(rows.sort_values("part").state)
        merged = np.asarray(next(states))
        for state in states:
            merged = merge(merged, np.asarray(state))
        return pd.DataFrame({"part": [rows.part.min() // FAN_IN], "state": [merged]})

    parts = reliable_checkpoint(parts)
    while parts.count() > 1:
        parts = reliable_checkpoint(parts.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(group, _STATE))
    last = parts.first()
    return None if last is None else np.array(last.state)


def incremental_spectrum(vectors: DataFrame, size: int) -> Spectrum | None:
    """The spectrum of all vectors (one array column), updated block by block in each partition.

    The centred rows of a block are first reduced to the rows of a triangular matrix with the
    same scatter. So the number of rank-one updates depends on blocks, not on rows.
    """
    def of_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        spectrum = Spectrum.empty(size)
        for block in _matrices(batches, size):
            mean = block.mean(axis=0)
            spectrum.add(len(block), mean, np.linalg.qr(block - mean, mode="r"))
        return spectrum.pack() if spectrum.n else None

    def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        spectrum = Spectrum.unpack(a)
        spectrum.merge(Spectrum.unpack(b))
        return spectrum.pack()

    state = _merged(_partial(vectors, of_partition), merge)
    return None if state is None else Spectrum.unpack(state)


def projected_covariance(vectors: DataFrame, mean: np.ndarray, basis: np.ndarray, n: float) -> np.ndarray:
    """Covariance of all vectors' projections on the columns of ``basis``, centred before multiplying."""
    def of_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for block in _matrices(batches, len(mean)):
            projected = (block - mean) @ basis
            total = projected.T @ projected + (0 if total is None else total)
        return None if total is None else total.ravel()

    total = _merged(_partial(vectors, of_partition), np.add)
    return total.reshape(basis.shape[1], -1) / n


@dataclass
class Whitening:
    """A fitted whitening: ``scaled`` maps a centred vector to its components.

    ``explained`` is each component's share of the total variance. ``identity_error`` is the
    largest entry by which the covariance of the whitened vectors differs from the identity.
    """

    n: int
    mean: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on one column of arrays of double, all of one length and without null; None if there are none.

    The incremental spectrum gives a basis in which the covariance is almost diagonal. One more
    pass measures the covariance in that basis, and its small rotation gives the final
    components. Components without any variance are left out: they cannot be scaled to one.
    """
    first = vectors.first()
    if first is None or not len(first[0]):
        return None
    spectrum = incremental_spectrum(vectors, len(first[0]))
    values, turn = np.linalg.eigh(projected_covariance(vectors, spectrum.mean, spectrum.vectors, spectrum.n))
    basis = spectrum.vectors @ turn
    kept = [i for i in np.argsort(-values)[:components] if values[i] > len(values) * _EPS * values.max()]
    scaled = basis[:, kept] / np.sqrt(values[kept])
    error = 0.0
    if kept:
        error = np.abs(projected_covariance(vectors, spectrum.mean, scaled, spectrum.n) - np.eye(len(kept))).max()
    return Whitening(int(spectrum.n), spectrum.mean, scaled, values[kept] / max(values.sum(), _EPS), float(error))


def whitened(vector: Column, model: Whitening) -> Column:
    """The whitened components of a column of vectors, the strongest first."""
    @F.pandas_udf("array<double>")
    def project(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return pd.Series([], dtype=object)
        return pd.Series(list((np.stack(vectors) - model.mean) @ model.scaled))

    return project(vector)


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most arrays of a column have, the greater of two equally common ones; 0 if there are none."""
    size = F.size(column)
    row = vectors.where(size > 0).groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return row["size"] if row else 0


def whiten_on_grid(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten ``embeddings`` (vec_id, embedding) after rounding every entry down to 1/1024.

    One row of (vec_id, component, n, deviation, whitened, explained, identity_error) for each
    vector and component. An entry c becomes the whole number floor(1024 c) + 100000, limited
    to 2^52 in size, so that sums are exact: ``deviation`` is the sum over all dimensions of
    (n x - S)^2 for n vectors with the sums S, or null if no long can hold it. Vectors are left
    out if they are null, hold null, NaN or infinity, or lack the length that most have.
    Repeated rows count each time. Without vectors, or without variance, the result is empty.
    """
    size = usual_length(embeddings, "embedding")
    bound = float(1 << 52)

    def broken(entry: Column) -> Column:
        entry = entry.cast("double")
        return entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))

    def on_grid(entry: Column) -> Column:
        scaled = F.floor(F.greatest(F.least(entry.cast("double") * 1024, F.lit(bound)), F.lit(-bound)))
        return scaled.cast("long") + 100_000

    rows = (embeddings.where((F.size("embedding") == size) & ~F.exists("embedding", broken))
            .select("vec_id", F.transform("embedding", on_grid).alias("x")))
    vectors = rows.select(F.transform("x", lambda x: x.cast("double")).alias("vector"))
    model = fit_whitening(vectors, components) if size else None
    if model is None:
        model = Whitening(0, np.zeros(size), np.zeros((size, 0)), np.zeros(0), 0.0)
    sums = {row.place: row.total for row in rows.select(F.posexplode("x").alias("place", "x"))
            .groupBy("place").agg(F.sum(F.col("x").cast("decimal(38,0)")).alias("total")).collect()}
    totals = F.array(*[F.lit(sums[place]).cast("decimal(38,0)") for place in sorted(sums)])
    exact = F.aggregate(
        F.zip_with("x", totals, lambda x, total: (x * F.lit(model.n)).cast("decimal(19,0)") - total),
        F.lit(0).cast("decimal(38,0)"), lambda sum_, d: (sum_ + (d.cast("decimal(19,0)") * d.cast("decimal(19,0)"))).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (rows.select("vec_id", exact.try_cast("long").alias("deviation"),
                        whitened(F.transform("x", lambda x: x.cast("double")), model).alias("parts"))
            .select("vec_id", "deviation", F.posexplode("parts").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", explained[F.col("place")].alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def embedding_components(spark: SparkSession, base: str) -> DataFrame:
    """The whitened components of the whole embeddings table."""
    return whiten_on_grid(spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding"))

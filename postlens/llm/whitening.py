"""Whitening of integer vectors by an incremental eigendecomposition of their covariance.

Every partition keeps the eigenvalues and eigenvectors of its vectors' centred scatter. A vector adds
``v v'`` to it, a matrix of rank one, and the new eigenvalues are the roots of a secular equation, one
between each two old ones. Directions that the update does not touch, and equal eigenvalues, are
deflated: set aside before the equation is solved. Vectors come in blocks of some thousand. A block's
centred scatter is that of as many rows as there are dimensions (its triangular factor), so only
these rows need updates, and one more for the shift of the mean.

Spectra of partitions are combined in the same way, some at a time: each eigenvector of one, scaled
by the root of its eigenvalue, updates the other. The combined eigenvectors then serve as a basis.
A second pass gathers the exact covariance in that basis, and rotating the basis by the eigenvectors
of this small, nearly diagonal matrix (Rayleigh-Ritz) takes it to full precision.

Repeated vectors count once in the covariance, so groups of copies do not bend it. Only matrices of
dimensions by dimensions reach the driver.

Defined results for odd rows: vectors that are null or empty, hold null or non-finite entries, or
have another length than most are left out; repeated rows and ids each get their components;
components without variance are left out, so a table of one vector gives no rows; a deviation beyond
64 bits is null; scaled entries are held within plus and minus 2^40.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.clusters import finite_vectors
from postlens.settings import fresh_dir

LARGEST = float(1 << 40)
BISECTIONS = 64
FAN_IN = 32
SPECTRUM = "part long, n long, sums array<long>, values array<double>, vectors array<double>"
MATRIX = "i int, row array<double>"
MEASURES = {"component": "int", "n": "long", "deviation": "long", "whitened": "double",
            "explained": "double", "identity_error": "double"}


def _deflated(values: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Positions that the update changes. Of equal eigenvalues, one takes the whole of ``z``."""
    tolerance = 8 * np.finfo(float).eps * max(np.abs(values).max(), z @ z)
    z[np.abs(z) * np.sqrt(z @ z) <= tolerance] = 0
    active: list[int] = []
    for i in np.flatnonzero(z):
        if active and values[i] - values[active[-1]] <= tolerance:
            last = active.pop()
            length = np.hypot(z[last], z[i])
            cos, sin = z[i] / length, z[last] / length
            vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[cos, sin], [-sin, cos]])
            z[last], z[i] = 0, length
        active.append(i)
    return np.array(active, dtype=np.int64)


def _secular_gaps(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(z^2 / (d - root)) = 0`` and the matrix of ``d[j] - root[i]``.

    Each root is sought as a distance from the nearer of the two poles beside it, which keeps its
    digits where it lies close to one.
    """
    upper = np.append(d[1:], d[-1] + z @ z)
    half = (upper - d) / 2
    side = lambda gaps: 1 + (z ** 2 / gaps).sum(axis=1)
    below = side(d - (d + half)[:, None]) >= 0
    below[-1] = True
    origin = np.where(below, d, upper)
    low = np.where(below, 0, -half)
    high = np.where(below, half, 0)
    high[-1] = 2 * half[-1]
    poles = d - origin[:, None]
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        left = side(poles - middle[:, None]) >= 0
        low, high = np.where(left, low, middle), np.where(left, middle, high)
    middle = (low + high) / 2
    return origin + middle, poles - middle[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray,
                    v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and eigenvectors of ``vectors diag(values) vectors' + v v'``."""
    z = vectors.T @ v
    if not z.any():
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    active = _deflated(values, vectors, z)
    if len(active):
        d = values[active]
        with np.errstate(divide="ignore", invalid="ignore"):
            roots, gaps = _secular_gaps(d, z[active])
            # the update whose exact eigenvalues these roots are; its eigenvectors are orthogonal
            apart = d - d[:, None]
            np.fill_diagonal(apart, 1)
            exact = np.sqrt(np.abs((gaps / apart).prod(axis=0))) * np.sign(z[active])
            turned = (exact / gaps).T
        turned[:, ~np.isfinite(turned).all(axis=0)] = 0
        lengths = np.linalg.norm(turned, axis=0)
        if (lengths > 0).all():
            values[active] = roots
            vectors[:, active] = vectors[:, active] @ (turned / lengths)
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Number, exact sums and scatter eigenpairs of the vectors met so far."""

    def __init__(self, n: int, sums: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.n, self.sums, self.values, self.vectors = n, sums, values, vectors

    @classmethod
    def empty(cls, dims: int) -> "Spectrum":
        return cls(0, np.zeros(dims, dtype=object), np.zeros(dims), np.eye(dims))

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Take in more vectors' sums, and the scatter between the two means."""
        if self.n and n:
            apart = (self.sums * n - sums * self.n).astype(float) / (self.n * n)
            self.update(apart * np.sqrt(self.n * n / (self.n + n)))
        self.n, self.sums = self.n + n, self.sums + sums

    def update(self, v: np.ndarray) -> None:
        self.values, self.vectors = rank_one_update(self.values, self.vectors, v)

    def add_block(self, x: np.ndarray) -> None:
        first = x[0]
        centred = (x - first).astype(float)
        centred -= centred.mean(axis=0)
        for row in np.linalg.qr(centred, mode="r"):
            self.update(row)
        self._shift(len(x), (x - first).sum(axis=0).astype(object) + first.astype(object) * len(x))

    def merge(self, other: "Spectrum") -> None:
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self.update(np.sqrt(max(value, 0)) * vector)
        self._shift(other.n, other.sums)

    def row(self, part: int) -> dict:
        return {"part": part, "n": self.n, "sums": self.sums.tolist(),
                "values": self.values.tolist(), "vectors": self.vectors.ravel().tolist()}

    @classmethod
    def from_row(cls, row) -> "Spectrum":
        dims = len(row.sums)
        return cls(int(row.n), np.array([int(s) for s in row.sums], dtype=object),
                   np.array(row.values), np.array(row.vectors).reshape(dims, dims))


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield _matrix(batch.column(0), dims)


def _matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def combined_spectrum(distinct: DataFrame, dims: int) -> Spectrum:
    """The spectrum of all vectors (column ``x``), from partitions combined some at a time."""
    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(dims)
        for x in _blocks(batches, dims):
            found.add_block(x)
        if found.n:
            yield pa.RecordBatch.from_pylist([found.row(TaskContext.get().partitionId())])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        found = Spectrum.empty(dims)
        for row in rows.itertuples():
            found.merge(Spectrum.from_row(row))
        return pd.DataFrame([found.row(int(rows["part"].iloc[0]) // FAN_IN)])

    spectra = distinct.select("x").mapInArrow(decompose, SPECTRUM)
    parts = distinct.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(merge, SPECTRUM)
    return Spectrum.from_row(spectra.first())


def _scatter(distinct: DataFrame, dims: int, n: int, sums: np.ndarray,
             basis: np.ndarray) -> np.ndarray:
    """Covariance of the vectors in the directions of ``basis``, from centred vectors."""
    whole = np.array([int(s) // n for s in sums], dtype=np.int64)
    rest = np.array([int(s) % n / n for s in sums])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1],) * 2)
        for x in _blocks(batches, dims):
            turned = (x - whole - rest) @ basis
            total += turned.T @ turned
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()),
                                          "row": pa.array(total.tolist(), pa.list_(pa.float64()))})

    sums_of_rows = [F.sum(F.get("row", F.lit(j))) for j in range(basis.shape[1])]
    rows = (distinct.select("x").mapInArrow(gather, MATRIX)
            .groupBy("i").agg(F.array(*sums_of_rows).alias("row")).orderBy("i").collect())
    return np.array([r.row for r in rows]) / n


@dataclass(frozen=True)
class Whitening:
    """Means, components (one per column) and their variances, largest first.

    ``total`` is the variance of all dimensions, ``identity_error`` the largest difference between
    the whitened vectors' covariance and the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def fit_whitening(distinct: DataFrame, dims: int, components: int = 16) -> Whitening:
    """Fit on integer vectors (column ``x``) that are each there once."""
    found = combined_spectrum(distinct, dims)
    basis, _ = np.linalg.qr(found.vectors)
    variances, turn = np.linalg.eigh(_scatter(distinct, dims, found.n, found.sums, basis))
    kept = np.argsort(-variances, kind="stable")[:components]
    kept = kept[variances[kept] > variances.max() * dims * np.finfo(float).eps]
    vectors = basis @ turn[:, kept]
    white = _scatter(distinct, dims, found.n, found.sums, vectors / np.sqrt(variances[kept]))
    return Whitening(found.n, found.sums, vectors, variances[kept], float(variances.sum()),
                     float(np.abs(white - np.eye(len(kept))).max(initial=0)))


def _projection(fitted: Whitening):
    """A column function: each vector's exact deviation from the mean and its whitened values."""
    dims = len(fitted.sums)
    whole = np.array([int(s) // fitted.n for s in fitted.sums], dtype=np.int64)
    over = np.array([int(s) % fitted.n for s in fitted.sums], dtype=np.int64)
    scaled = fitted.components / np.sqrt(fitted.variances)

    @F.arrow_udf("struct<deviation:long,whitened:array<double>>")
    def project(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors, dims) - whole
        white = (x - over / fitted.n) @ scaled
        rough = ((fitted.n * x.astype(float) - over) ** 2).sum(axis=1)
        fits = rough < 2.0 ** 62
        deviation = np.zeros(len(x), dtype=np.int64)
        deviation[fits] = ((fitted.n * x[fits] - over) ** 2).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(deviation, pa.int64(), mask=~fits),
             pa.array(white.tolist(), pa.list_(pa.float64()))], ["deviation", "whitened"])

    return project


def whiten_vectors(vectors: DataFrame, components: int = 16, scale: int = 64,
                   offset: int = 1_000_000, column: str = "embedding",
                   id_column: str = "vec_id") -> DataFrame:
    """One row per vector and component: id, component number, whitened value and the fit's figures.

    Entries are scaled, rounded down and moved by ``offset``; the covariance is that of the
    different integer vectors.
    """
    finite = finite_vectors(vectors, column).where(F.size(column) > 0)
    lengths = finite.groupBy(F.size(column).alias("dims")).count()
    common = lengths.orderBy(F.desc("count"), "dims").first()
    if common is None:
        return finite.select(id_column, *[F.lit(None).cast(t).alias(c) for c, t in MEASURES.items()])

    held = lambda c: F.greatest(F.least(c.cast("double") * scale, F.lit(LARGEST)), F.lit(-LARGEST))
    rows = finite.where(F.size(column) == common.dims).select(
        id_column, F.transform(column, lambda c: F.floor(held(c)) + offset).alias("x"))
    path = f"{fresh_dir(vectors.sparkSession, 'whitening')}/distinct"
    rows.select("x").distinct().write.parquet(path)
    fitted = fit_whitening(vectors.sparkSession.read.parquet(path), common.dims, components)

    explained = F.array(*[F.lit(float(v / fitted.total)) for v in fitted.variances])
    values = {"component": F.col("at") + 1, "n": F.lit(fitted.n), "deviation": F.col("deviation"),
              "whitened": F.col("whitened"), "explained": F.get(explained, "at"),
              "identity_error": F.lit(fitted.identity_error)}
    return (rows.select(id_column, _projection(fitted)("x").alias("p"))
            .select(id_column, "p.deviation", F.posexplode("p.whitened").alias("at", "whitened"))
            .select(id_column, *[values[c].cast(t).alias(c) for c, t in MEASURES.items()]))

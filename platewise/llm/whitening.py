"""Whitening of embedding vectors by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix A that no machine holds. Each pass over
them sums the Gram matrix of A, as far as it is orthogonalised by now, and takes its
Cholesky factor; the next pass divides by that factor. Where the Gram matrix is too close
to singular for a Cholesky factor, a small shift on its diagonal makes up for it. The
factors together are the R of A = QR, whose singular values and vectors give the
components. Only matrices of the vectors' own width reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import save
from platewise.llm.vectors import block, finite, usual_length

PASSES = 6
WHOLE = "decimal(38,0)"
OUTPUT = f"component int, n bigint, deviation {WHOLE}, whitened double, explained double, identity_error double"


def in_steps(vector: Column, steps: int) -> Column:
    """Entries as whole numbers of 1/steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * float(steps)))


def exact(x: np.ndarray, times: float) -> np.ndarray:
    """Whole numbers that stay exact when multiplied by up to ``times``: Python's own where
    64 bits could be too few."""
    return x if np.abs(x.astype(float)).max(initial=0) * times < 2**62 else x.astype(object)


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure(rows)``, an array, over all blocks of rows of the column ``x``."""
    arrow = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(block(batch.column(0)))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), arrow)], ["at", "total"])

    rows = vectors.select("x").mapInArrow(add, f"at int, total {kind}").groupBy("at").agg(F.sum("total")).orderBy("at").collect()
    return np.array([r[1] if kind == "double" else int(r[1]) for r in rows])


class Centred:
    """Vectors minus their mean, which is kept as whole and rest so that nothing is lost."""

    def __init__(self, sums: np.ndarray, n: int):
        self.n, self.whole = n, np.array([int(s) // n for s in sums])
        self.rest = np.array([int(s) % n for s in sums])

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (exact(x, 2) - self.whole).astype(float) - self.rest / self.n

    def deviation(self, x: np.ndarray) -> list[int | None]:
        """The sum over dimensions of (n * x - sum)^2, exactly; None beyond 38 digits."""
        apart = exact(x, 2) - self.whole
        apart = exact(apart, 2.0 * x.shape[1] * max(np.abs(apart.astype(float)).max(initial=0), self.n))
        squares, mixed = (apart * apart).sum(axis=1).astype(object), (apart * self.rest).sum(axis=1).astype(object)
        constant = sum(int(r) ** 2 for r in self.rest)
        return [v if v < 10**38 else None for v in self.n**2 * squares - 2 * self.n * mixed + constant]


def triangular_factor(vectors: DataFrame, centred: Centred, width: int) -> tuple[np.ndarray, int]:
    """R of the centred vectors' QR decomposition, and their rank."""
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = centred(x)
        for r in factors:
            rows = np.linalg.solve(r.T, rows.T).T
        return (rows.T @ rows).ravel()

    least = 11 * width * (width + 1) * np.finfo(float).eps
    together = np.eye(width)
    for _ in range(PASSES):
        g = summed(vectors, gram).reshape(width, width)
        g = (g + g.T) / 2
        values = np.linalg.eigvalsh(g)
        if values[-1] <= 0:
            return together, 0
        shift = max(0.0, least * values[-1] - values[0])
        factors.append(np.linalg.cholesky(g + shift * np.eye(width)).T)
        together = factors[-1] @ together
        if np.abs(g @ g - g).max() < 1e-10:
            return together, round(np.trace(g))
    raise ArithmeticError(f"the vectors are not orthogonal after {PASSES} passes")


def whitened(embeddings: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Project vectors on their principal components, each scaled to variance 1.

    Takes vec_id and embedding, and returns one row per input row and component: vec_id,
    component (from 1, by falling variance), n (distinct vectors), deviation (the squared
    distance from the mean times n squared, exact), whitened, explained (the component's
    share of all variance), identity_error (how far the components' covariance is from the
    identity). Entries count in whole steps of ``1/steps``. Mean and covariance are those
    of the distinct vectors, so repeated rows have no weight but get their result.

    Rows are left out if their vector is null, has a null or non-finite entry, or differs in
    length from most. A null vec_id is kept. A component without variance has null in
    ``whitened``; deviation is null beyond 38 digits; no rows give no rows.
    """
    rows = embeddings.where(finite(F.col("embedding"))).select("vec_id", in_steps(F.col("embedding"), steps).alias("x"))
    distinct = save(rows.select("x").distinct(), "distinct-vectors")
    width = usual_length(distinct, "x")
    output = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, {OUTPUT}"
    if not width:
        return embeddings.sparkSession.createDataFrame([], output)
    rows, distinct = rows.where(F.size("x") == width), distinct.where(F.size("x") == width)
    n = distinct.count()
    centred = Centred(summed(distinct, lambda x: exact(x, len(x)).sum(axis=0), WHOLE), n)
    factor, rank = triangular_factor(distinct, centred, width)
    _, sizes, axes = np.linalg.svd(factor)
    count, known = min(components, width), min(components, rank)
    scaled = axes[:known].T / (sizes[:known] / np.sqrt(n))
    explained = [*(sizes[:known] ** 2 / max((sizes[:rank] ** 2).sum(), 1e-300)), *[0.0] * (count - known)]

    def covariance(x: np.ndarray) -> np.ndarray:
        return ((centred(x) @ scaled).T @ (centred(x) @ scaled)).ravel() / n

    error = float(np.abs(summed(distinct, covariance).reshape(known, known) - np.eye(known)).max()) if known else None

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = block(batch.column(1))
            places = np.full((len(x), count), None, object)
            places[:, :known] = centred(x) @ scaled
            repeat = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(repeat)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))), pa.array(np.full(len(repeat), n)),
                 pa.array(centred.deviation(x), pa.decimal128(38, 0)).take(pa.array(repeat)), pa.array(places.ravel(), pa.float64()),
                 pa.array(np.tile(explained, len(x))), pa.array([error] * len(repeat), pa.float64())],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, output)

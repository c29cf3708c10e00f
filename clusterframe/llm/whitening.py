"""Whitening embeddings with a shifted Cholesky QR factorisation.

The centred vectors, one a row, form a tall matrix. Its triangular factor R
has the matrix's singular values and right singular vectors, which are the
standard deviations and directions that whitening needs. R is the product of
a few Cholesky factors: each pass over the vectors solves for rows that are
closer to orthogonal and sums their products, a table as wide as one vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType

from clusterframe.llm.shared import shared

#: Entries at or beyond this size on the grid count as not finite.
LARGEST = 1 << 40
#: A component with a smaller share of the largest variance is rounding error.
LEAST_SHARE = 1e-12
MAX_PASSES = 6


def grid_vectors(column: pa.Array, d: int, scale: float, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``d`` finite entries, and those vectors on a grid of whole numbers."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    good = pc.fill_null(pc.equal(pc.list_value_length(column), d), False).to_numpy(zero_copy_only=False)
    entries = column.filter(pa.array(good)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    placed = np.floor(entries.reshape(-1, d) * scale)
    with np.errstate(invalid="ignore"):
        finite = (np.abs(placed) < LARGEST).all(axis=1)
    good = good.copy()
    good[good] = finite
    return good, placed[finite].astype(np.int64) + offset


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular factor, column by column."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def shifted_cholesky(products: np.ndarray, n: int) -> np.ndarray:
    """Upper triangular R with R'R near ``products``, which may be singular.

    The diagonal is raised by a little more than rounding can have lowered it;
    a nearly orthogonal matrix needs no shift.
    """
    d = len(products)
    values = np.linalg.eigvalsh(products)
    shift = 0.0 if values[0] > 0.5 * values[-1] else 11 * d * (n + d + 1) * np.finfo(float).eps * values[-1]
    return np.linalg.cholesky(products + min(shift, 0.01 * values[-1]) * np.eye(d)).T


@dataclass
class Whitening:
    """Mean and whitening components of a table of vectors.

    ``sums`` are exact sums of the ``n`` vectors on their grid. Column j of
    ``axes`` maps a centred vector to component j + 1; ``explained`` is each
    component's share of all variance. ``identity_error`` is the largest
    difference between the whitened vectors' covariance and the identity.
    """

    scale: float
    offset: int
    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return grid_vectors(column, len(self.sums), self.scale, self.offset)

    def center(self, x: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        return (x - whole) - rest / max(self.n, 1)

    def deviation(self, x: np.ndarray) -> list[int]:
        """Exact squared distance of ``n`` times each vector to the sums."""
        whole, rest = np.divmod(self.sums, max(self.n, 1))
        away = x - whole
        largest = self.n * (int(np.abs(away).max(initial=0)) + 1)
        if largest * largest * len(self.sums) >= 1 << 63:
            away, rest = away.astype(object), rest.astype(object)
        return ((away * self.n - rest) ** 2).sum(axis=1).tolist()


def _added(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sums of equally long arrays ``values`` for each ``part``."""
    kind = parts.schema["values"].dataType.elementType.simpleString()

    def add(table: pa.Table) -> pa.Table:
        rows = table["values"].combine_chunks()
        total = rows.flatten().to_numpy().reshape(len(rows), -1).sum(axis=0)
        return pa.table({"part": table["part"][:1], "values": pa.array([total])})

    return {r["part"]: np.array(r["values"]) for r in parts.groupBy("part").applyInArrow(add, f"part long, values array<{kind}>").collect()}


def _products(vectors: DataFrame, model: Whitening, move: Callable[[np.ndarray], np.ndarray], d: int) -> np.ndarray:
    """Sum over all centred and moved vectors of their products with themselves."""
    sent = shared(vectors.sparkSession, model)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = sent(), np.zeros((d, d))
        for batch in batches:
            rows = move(known.center(known.read(batch.column(0))[1]))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"part": np.arange(d), "values": list(total)})

    found = _added(vectors.mapInArrow(multiply, "part long, values array<double>"))
    return np.array([found.get(i, np.zeros(d)) for i in range(d)]).reshape(d, d)


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = 8, scale: float = 1024, offset: int = 0) -> Whitening:
    """Find the components of the greatest variance over all usable vectors.

    Entries are put on a grid, ``floor(scale * entry) + offset``, so that
    means are exact and don't depend on the order of the rows. A vector is
    left out if it is null, has a null or non-finite entry, or another length
    than most vectors (on a tie, than the shorter ones). Repeated rows count
    each time. Components without variance are left out, so equal vectors, or
    none, give a model without components.
    """
    column = vectors.select(vector)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for d in pc.unique(pc.list_value_length(batch.column(0))).drop_null().to_pylist():
                if d:
                    x = grid_vectors(batch.column(0), d, scale, offset)[1]
                    seen[d] = seen.get(d, 0) + np.append(x.sum(axis=0), len(x))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.int64()), pa.array(list(seen.values()), pa.list_(pa.int64()))], ["part", "values"])

    totals = _added(column.mapInArrow(add, "part long, values array<long>"))
    d = min(totals, key=lambda d: (-totals[d][-1], d), default=0)
    n, sums = (int(totals[d][-1]), totals[d][:-1]) if d else (0, np.zeros(0, np.int64))
    model = Whitening(scale, offset, n, sums, np.zeros((d, 0)), np.zeros(0))
    if not n:
        return model

    factors: list[np.ndarray] = []

    def solved(rows: np.ndarray) -> np.ndarray:
        for factor in factors:
            rows = solve_triangular(rows, factor)
        return rows

    for _ in range(MAX_PASSES):
        products = _products(column, model, solved, d)
        if not products.any():
            return model
        factors.append(shifted_cholesky(products, n))
        if np.abs(products - np.eye(d)).max() < 1e-6:
            break  # this factor, the last, leaves only rounding errors
    whole = np.eye(d)
    for factor in factors:
        whole = factor @ whole
    _, spread, directions = np.linalg.svd(whole)
    variance = spread**2 / n
    kept = min(components, int((variance > LEAST_SHARE * variance[0]).sum()))
    axes = directions[:kept].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(kept)])
    model.axes, model.explained = axes / np.sqrt(variance[:kept]), variance[:kept] / variance.sum()
    axes = model.axes
    covariance = _products(column, model, lambda rows: rows @ axes, kept) / n
    model.identity_error = float(np.abs(covariance - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """Add ``whitened`` and ``deviation`` to every row with a usable vector.

    ``whitened`` has one number a component; over the fitted rows each has
    variance 1 and they are uncorrelated. ``deviation`` is the exact squared
    distance to the mean, on the grid, times the squared number of fitted
    rows. Rows that the fit would leave out are dropped, and all are when the
    model was fitted on none. Columns of these names are replaced.
    """
    rows = vectors.select(F.col(vector).alias("_vector"), *[c for c in vectors.columns if c not in ("whitened", "deviation")])
    sent = shared(vectors.sparkSession, model)

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent()
        for batch in batches:
            if not known.n:
                continue
            good, x = known.read(batch.column(0))
            kept = batch.filter(pa.array(good))
            new = [
                pa.array(list(known.center(x) @ known.axes), pa.list_(pa.float64())),
                pa.array(known.deviation(x), pa.decimal128(38, 0)),
            ]
            yield pa.RecordBatch.from_arrays([*kept.columns[1:], *new], [*kept.schema.names[1:], "whitened", "deviation"])

    schema = rows.drop("_vector").schema.add("whitened", ArrayType(DoubleType())).add("deviation", DecimalType(38, 0))
    return rows.mapInArrow(move, schema)

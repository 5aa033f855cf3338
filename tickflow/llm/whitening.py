"""Whitening of embeddings: uncorrelated components of variance one, strongest first.

The leading eigenvalues of the vectors' covariance are found by slicing its
spectrum: the signs in the LDL-transpose factors of the covariance minus a shift
say how many eigenvalues lie above the shift.  Such counts first isolate each
eigenvalue, then Rayleigh quotient iteration finds it, and two more counts certify
that it has the number it was looked for under.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import table

COMPONENTS = 32

#: Entries become whole numbers: so many steps to the unit, counted from an offset.
STEPS = 64
OFFSET = 1_000_000

#: Entries further from zero than this many steps count as this many.
FURTHEST = 2.0**60

_EPS = np.finfo(float).eps
#: Keeps the growth of the factors in check when a pivot of one row or two is chosen.
_PIVOT = (1 + 17**0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        column = np.abs(left[0])
        first, column[0] = column[0], 0
        far = int(column.argmax())
        if column[far] == 0:
            above += int(left[0, 0] > 0)
            left = left[1:, 1:]
            continue
        across = np.abs(left[far])
        own, across[far] = across[far], 0
        if first * max(across.max(), column[far]) >= _PIVOT * column[far] ** 2:
            pivot = [0]
        elif own >= _PIVOT * across.max():
            pivot = [far]
        else:
            pivot = [0, far]
        # A pivot of two rows stands for one eigenvalue on either side.
        above += 1 if len(pivot) == 2 else int(left[pivot[0], pivot[0]] > 0)
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(pivot, rest)]
        left = left[np.ix_(rest, rest)] - side.T @ np.linalg.solve(left[np.ix_(pivot, pivot)], side)
    return above


def _refined(matrix: np.ndarray, value: float, known: np.ndarray, rounds: int = 12) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``value`` and its unit vector, at right angles to the ``known`` vectors."""
    size, scale = len(matrix), np.abs(matrix).max()
    vector = np.random.default_rng(size).standard_normal(size)
    for at in range(rounds):
        vector -= known.T @ (known @ vector)
        vector /= np.linalg.norm(vector)
        if at > 2:
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 4 * _EPS * scale:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(size), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 4 * _EPS * scale) * np.eye(size), vector)
    vector -= known.T @ (known @ vector)
    vector /= np.linalg.norm(vector)
    return float(vector @ matrix @ vector), vector


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The greatest eigenvalues of a covariance in falling order, and their unit vectors as rows.

    Eigenvalues that are equal to double precision share a space; any vectors at
    right angles that span it are returned for them.  Each vector's largest entry is
    positive.
    """
    size, top = len(matrix), float(np.abs(matrix).sum(axis=1).max(initial=0))
    if top == 0:
        return np.zeros(min(most, size)), np.eye(size)[:most]
    closest = 64 * _EPS * top
    counted = {-top - closest: size, top + closest: 0}

    def above(shift: float) -> int:
        if shift not in counted:
            counted[shift] = count_above(matrix, shift)
        return counted[shift]

    values, vectors = np.zeros(0), np.zeros((0, size))
    for number in range(1, min(most, size) + 1):
        while True:
            # The closest shifts so far that have eigenvalue ``number`` between them.
            low = max(s for s, n in counted.items() if n >= number)
            high = min(s for s, n in counted.items() if n < number)
            alone = counted[low] == number and counted[high] == number - 1
            if alone or high - low <= closest:
                near = vectors[np.abs(values - (low + high) / 2) <= 1e-3 * top]
                value, vector = _refined(matrix, (low + high) / 2, near)
                certain = above(value - closest) >= number > above(value + closest)
                if certain or high - low <= closest:
                    break
            above((low + high) / 2)
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[order]
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    return values, vectors * np.sign(largest)


@dataclass(frozen=True)
class Whitening:
    """What the vectors of a table have in common: their number, sums, and leading components."""

    rows: int
    sums: tuple[int, ...]
    eigenvalues: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def middle(self) -> np.ndarray:
        """The whole numbers next to the means."""
        return np.array([(2 * s + self.rows) // (2 * self.rows) for s in self.sums], np.int64)

    @property
    def beyond_middle(self) -> np.ndarray:
        """The means minus ``middle``."""
        return np.array([(s - self.rows * int(m)) / self.rows for s, m in zip(self.sums, self.middle)])

    @property
    def varied(self) -> np.ndarray:
        """Which components have a variance that is more than rounding."""
        return self.eigenvalues > 16 * len(self.sums) * _EPS * self.total_variance

    def project(self, steps: np.ndarray) -> np.ndarray:
        """Whitened values of vectors in whole steps; components without variance give NaN."""
        scale = np.where(self.varied, self.eigenvalues, np.nan)
        return ((steps - self.middle) - self.beyond_middle) @ (self.components / np.sqrt(scale)[:, None]).T

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Sums of ``(rows * x - sum)`` squared, exactly; None where that exceeds 64 bits."""
        rest = np.array([s - self.rows * int(m) for s, m in zip(self.sums, self.middle)])
        apart = steps - self.middle
        size = ((apart.astype(float) * self.rows - rest) ** 2).sum(axis=1)
        # Whole numbers wrap around at 64 bits, so a sum that fits is right whatever happened on the way.
        exact = ((apart * np.int64(self.rows) - rest) ** 2).sum(axis=1)
        return [int(e) if s < 1.5 * 2.0**63 and e >= 0 else None for s, e in zip(size, exact)]


def _vectors(batches: Iterator[pa.RecordBatch], length: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """The usable rows of each batch, one length at a time, with their vectors in whole steps."""
    for batch in batches:
        column = batch.column("vector")
        lengths = np.where(column.is_null(), 0, np.diff(column.offsets))
        for size in np.unique(lengths) if length is None else [length]:
            rows = batch.filter(pa.array(lengths == size)) if size else batch.slice(0, 0)
            if rows.num_rows:
                flat = rows.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
                values = flat.reshape(-1, size)
                usable = np.isfinite(values).all(axis=1)
                steps = np.clip(np.floor(STEPS * values[usable]), -FURTHEST, FURTHEST).astype(np.int64) + OFFSET
                if len(steps):
                    yield rows.filter(pa.array(usable)), steps


def _length_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number and exact sums of a task's vectors, for each length."""
    found: dict[int, list[int]] = {}
    for _, steps in _vectors(batches):
        # Halves of 32 bits add up without overflow.
        sums = [(int(h) << 32) + int(low) for h, low in zip((steps >> 32).sum(axis=0), (steps & 0xFFFFFFFF).sum(axis=0))]
        held = found.setdefault(len(sums), [0] * (len(sums) + 1))
        found[len(sums)] = [a + b for a, b in zip(held, [len(steps), *sums])]
    rows = [(size, at, Decimal(total)) for size, totals in found.items() for at, total in enumerate(totals)]
    size, at, total = zip(*rows) if rows else ([], [], [])
    yield pa.RecordBatch.from_arrays(
        [pa.array(size, pa.int32()), pa.array(at, pa.int32()), pa.array(total, pa.decimal128(38, 0))], names=["size", "at", "total"]
    )


def _summed_rows(matrices: Iterator[np.ndarray], size: int) -> Iterator[pa.RecordBatch]:
    """The sum of square matrices, as one record a row."""
    total = np.zeros((size, size))
    for matrix in matrices:
        total += matrix
    values = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), size).cast(pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(size), pa.int32()), values], names=["at", "sums"])


def _summed_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, sums in zip(batch.column("at").to_pylist(), batch.column("sums")):
            totals[at] = totals.get(at, 0) + sums.values.to_numpy()
    sums = pa.array([v.tolist() for v in totals.values()], pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), sums], names=["at", "sums"])


def _products(vectors: DataFrame, length: int, size: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the products of each two ``values``; the driver gets one matrix."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _summed_rows((v.T @ v for v in (values(s) for _, s in _vectors(batches, length))), size)

    parts = vectors.mapInArrow(products, "at int, sums array<double>").repartition("at")
    rows = parts.mapInArrow(_summed_by_row, "at int, sums array<double>").collect()
    return np.array([r.sums for r in sorted(rows, key=lambda r: r.at)])


def fit(embeddings: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of all usable vectors; None if there are none.

    Vectors that are null or hold null or infinite entries or NaN are left out, and so
    are those of another length than most.
    """
    vectors = embeddings.select(F.col(f"`{column}`").alias("vector"))
    totals = vectors.mapInArrow(_length_sums, "size int, at int, total decimal(38,0)")
    found = totals.groupBy("size", "at").agg(F.sum("total").alias("total")).where("total is not null")
    # Only the commonest length's sums come to the driver: one number a dimension.
    most = found.where("at = 0").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return None
    length, rows = most.size, int(most.total)
    sums = tuple(int(r.total) for r in found.where((F.col("size") == length) & (F.col("at") > 0)).orderBy("at").collect())
    start = Whitening(rows, sums, np.zeros(0), np.zeros((0, length)), 0.0)
    middle, beyond = start.middle, start.beyond_middle
    # Whole numbers around the means have exact products; the rest of the means is taken off once.
    covariance = _products(vectors, length, length, lambda steps: (steps - middle).astype(float)) / rows - np.outer(beyond, beyond)
    eigenvalues, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    return Whitening(rows, sums, eigenvalues, axes, float(np.trace(covariance)))


def identity_error(model: Whitening, embeddings: DataFrame, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at the worst entry."""
    vectors, varied = embeddings.select(F.col(f"`{column}`").alias("vector")), np.flatnonzero(model.varied)
    if not len(varied):
        return 0.0
    products = _products(vectors, len(model.sums), len(varied), lambda steps: model.project(steps)[:, varied])
    return float(np.abs(products / model.rows - np.eye(len(varied))).max())


def whiten(model: Whitening, embeddings: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each usable vector's ``key``, ``deviation`` and array ``whitened``, one value a component.

    Rows that ``fit`` leaves out are left out here too; repeated rows stay.  A value is
    null where its component has no variance.  ``deviation`` is the sum over all
    dimensions of ``(rows * x - sum)`` squared, null if it does not fit a long.  Other
    columns of the table play no part.
    """

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, steps in _vectors(batches, len(model.sums)):
            values = model.project(steps)
            flat = pa.array(values.ravel(), from_pandas=True)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(model.deviations(steps), pa.int64()),
                 pa.FixedSizeListArray.from_arrays(flat, values.shape[1]).cast(pa.list_(pa.float64()))],
                names=[key, "deviation", "whitened"],
            )

    kind = embeddings.schema[key].dataType.simpleString()
    picked = embeddings.select(F.col(f"`{key}`").alias("key"), F.col(f"`{column}`").alias("vector"))
    return picked.mapInArrow(whitened, f"`{key}` {kind}, deviation long, whitened array<double>")


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row each.

    Beside the value stand the number of vectors, the vector's exact deviation from
    the mean, the component's share of the variance, and how far the whitened
    vectors' covariance is from the identity.
    """
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    if model is None:
        return spark.createDataFrame(
            [], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        )
    shares = (model.eigenvalues / model.total_variance if model.total_variance else model.eigenvalues).tolist()
    rows = whiten(model, vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, shares)), F.col("at") + 1).alias("explained"),
        F.lit(identity_error(model, vectors)).alias("identity_error"),
    )

"""Whitening of embeddings along the leading eigenvectors of their covariance.

Spark sums up the covariance over all rows, so only a square table as wide as the
vectors reaches the driver. Inertia counts then cut its spectrum into intervals that
hold a known number of eigenvalues. For each interval a task filters random vectors
through a contour integral of shifted solves and takes the eigenvectors from what is
left (the FEAST method). An interval that yields another number than was counted is an
error, so no component can be missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtide.session import ship_package
from flowtide.sources.tables import read_table

WIDEST = 8192  # the covariance of such vectors takes half a gigabyte
LARGEST = 2.0**31  # entries from here on count as infinite: their squares leave no exact sums
NO_VARIANCE = 1e-10  # a direction with less than this share of the largest variance has none
CELLS = 1_000_000  # numbers of a batch worked on at once
POINTS = 8  # of the contour, on the upper half of a circle


def whole_entries(rows: DataFrame, id_col: str, vector_col: str, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``id`` and ``v``: each entry times ``scale``, rounded down, plus ``offset``.

    Leaves out vectors that are null or hold a null or non-finite entry. Shorter
    vectors are filled up with zero entries to the length of the longest.
    """
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    kept = rows.where(v.isNotNull() & finite).select(F.col(id_col).alias("id"), v.alias("v"))
    width = kept.agg(F.max(F.size("v"))).first()[0] or 0
    filled = F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))
    return kept.select("id", F.transform(filled, lambda x: F.floor(x * scale) + offset).alias("v"))


class Moments(NamedTuple):
    """Number of rows, sum of each column, and the covariance with divisor ``n``."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch], column: str = "v") -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with a list column as a matrix, in pieces of bounded size."""
    for batch in batches:
        lists = batch.column(column)
        width = len(lists[0]) if len(lists) else 0
        step = max(1, CELLS // max(width, 1))
        for at in range(0, len(lists), step):
            piece = batch.slice(at, step)
            flat = piece.column(column).flatten().to_numpy(zero_copy_only=False)
            yield piece, flat.reshape(piece.num_rows, width)


def _centred(x: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """``x`` minus the mean; whole numbers first lose the whole part of it, which is exact."""
    near = np.floor_divide(sums, n)
    return (x - near).astype(np.float64) - (sums - near * n) / n


def moments(rows: DataFrame, column: str = "v") -> Moments:
    """Moments of the equally long vectors in ``column``, in two passes: the second is centred first."""
    ship_package(rows.sparkSession)
    rows = rows.select(F.col(column).alias("v"))
    kind = rows.schema["v"].dataType.elementType.simpleString()
    n, width = rows.agg(F.count("v"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    if width > WIDEST:
        raise ValueError(f"vectors of {width} entries are too wide: at most {WIDEST} can be whitened")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((x.sum(axis=0) for _, x in _blocks(batches)), np.zeros(width, np.int64 if kind == "bigint" else float))
        yield pa.RecordBatch.from_pydict({"i": np.arange(width), "s": total})

    sums = np.zeros(width, np.int64 if kind == "bigint" else np.float64)
    for i, s in rows.mapInArrow(add_up, f"i long, s {kind}").groupBy("i").agg(F.sum("s")).collect():
        sums[i] = s

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for _, x in _blocks(batches):
            x = _centred(x, sums, n)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(list(total), pa.list_(pa.float64()))], ["i", "v"])

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch, x in _blocks(batches):
            for i, line in zip(batch.column("i").to_pylist(), x):
                total[i] = total.get(i, 0) + line
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.list_(pa.float64()))], ["i", "v"])

    covariance = np.zeros((width, width))
    line = "i long, v array<double>"
    for i, v in rows.mapInArrow(products, line).repartition("i").mapInArrow(add_lines, line).collect():
        covariance[i] = v
    return Moments(n, sums, covariance / max(n, 1))


def eigenvalues_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are below ``shift``.

    By Sylvester's law these are the negative pivots of ``matrix - shift``. Pivots are the
    largest entries left (Bunch and Parlett): one on the diagonal, or else a block of two,
    which has one eigenvalue of each sign.
    """
    left, negative = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        i = int(np.argmax(np.abs(np.diag(left))))
        p, q = np.unravel_index(int(np.argmax(np.abs(left))), left.shape)
        if left[p, q] == 0:
            break
        pivot = [i] if abs(left[i, i]) >= 0.64 * abs(left[p, q]) else [int(p), int(q)]
        negative += int(left[i, i] < 0) if len(pivot) == 1 else 1
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivot, pivot)], side.T)
    return negative


def leading_intervals(matrix: np.ndarray, wanted: int, most: int = 8) -> list[tuple[float, float, int]]:
    """Intervals that hold the ``wanted`` largest eigenvalues, and how many each holds, highest first.

    They are halved until they hold ``most`` at most. Cuts keep clear of eigenvalues; where
    these lie too close together for that, they stay in one interval.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)  # no eigenvalue is larger
    above = lambda x: len(matrix) - eigenvalues_below(matrix, x)

    def cut(low: float, high: float) -> float | None:
        if high - low < 1e-9 * top:
            return None
        for share in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65, 0.3, 0.7):
            at, clear = low + share * (high - low), 1e-3 * (high - low)
            if above(at - clear) == above(at + clear):
                return at
        return None

    floor = NO_VARIANCE * top
    open_, found = [(floor, top, above(floor))] if top > 0 else [], []
    while open_ and sum(n for *_, n in found) < wanted:
        low, high, n = open_.pop()
        at = cut(low, high) if n > most else None
        if at is None:
            found += [(low, high, n)] if n else []
        else:
            upper = above(at) - sum(k for *_, k in found)
            open_ += [(low, at, n - upper), (at, high, upper)]
    return found


def eigenpairs_within(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, and their unit eigenvectors as columns.

    Raises an error if the interval turns out to hold another number.
    """
    size = len(matrix)
    basis = np.random.default_rng(1).standard_normal((size, min(size, 2 * count + 4)))
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    around = np.exp(0.5j * np.pi * (places + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    close = size * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max()
    for _ in range(50):
        filtered = np.zeros_like(basis)
        for turn, weight in zip(around, weights):
            solved = np.linalg.solve((middle + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
            filtered += weight / 4 * radius * (turn * solved).real * 2
        basis, _ = np.linalg.qr(filtered)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        inside = (values > low) & (values < high)
        off = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if inside.sum() == count and off.max(initial=0) <= close:
            return values[inside], basis[:, inside]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {inside.sum()} were found")


class Whitening(NamedTuple):
    """A fitted whitening: what ``whiten`` needs, with components by falling variance as columns."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total: float  # variance in all directions


def fit_whitening(rows: DataFrame, most: int = 32) -> Whitening:
    """The ``most`` leading components of the vectors ``v``, fewer if the rest has no variance.

    Equal rows count as often as they occur. An empty table, one row or equal rows give no components.
    """
    spark = rows.sparkSession
    n, sums, covariance = moments(rows)
    intervals = leading_intervals(covariance, most)
    shared = spark.sparkContext.broadcast(covariance)  # at most WIDEST squared numbers

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values, vectors = eigenpairs_within(shared.value, **row)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(list(vectors.T), pa.list_(pa.float64()))], ["e", "u"])

    tasks = spark.createDataFrame(intervals, "low double, high double, count long")
    pairs = tasks.repartition(max(len(intervals), 1)).mapInArrow(solve, "e double, u array<double>").collect()
    pairs = sorted(pairs, key=lambda p: -p.e)[:most]
    components = np.array([p.u for p in pairs]).reshape(len(pairs), len(sums)).T
    return Whitening(n, sums, np.array([p.e for p in pairs]), components, float(np.trace(covariance)))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` of vectors ``v`` like those of the fit.

    ``whitened`` has one value per component. ``deviation`` is the exact sum of
    (n * x - S)^2 over all entries x with column sums S, or null if a long can't hold it.
    """
    ship_package(rows.sparkSession)
    n, sums, variances, components, _ = model
    onto = components / np.sqrt(variances)
    near = np.floor_divide(sums, max(n, 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _blocks(batches):
            values = _centred(x, sums, n) @ onto
            off = (x - near) * n - (sums - near * n)
            too_large = ((x - near).astype(float) ** 2).sum(axis=1) * float(n) ** 2 > 2.0**62
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array((off * off).sum(axis=1), mask=too_large), pa.array(list(values), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"],
            )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "v").mapInArrow(run, f"id {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on up to 32 components, one row for each, and how well the whole is whitened."""
    rows = whole_entries(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    model = fit_whitening(rows)
    done = whiten(rows, model)
    error = np.abs(moments(done, "whitened").covariance - np.eye(len(model.variances))).max(initial=0)
    explained = F.array(*[F.lit(float(e / model.total)) for e in model.variances]).cast("array<double>")
    return done.select("id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        F.col("id").alias("vec_id"), (F.col("i") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("i")).alias("explained"), F.lit(float(error)).alias("identity_error"),
    )

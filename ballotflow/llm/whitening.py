"""Whitening of vectors by their principal components.

Components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X. Each pass over the data takes a block of directions w, forms u = Xw
row by row and sums Xᵀu; both sides are reorthogonalised against all earlier
blocks. Column u is as long as the table, but it is a combination of X's
columns, so only w and Xᵀu are kept, as long as a vector. The singular values
and right vectors of the small bidiagonal matrix UᵀXV are the rows' deviations
and components. Passes end when the wanted components no longer change, at the
latest when the blocks span all dimensions.

Entries are scaled and rounded down first. Sums and deviations of the whole
numbers are exact, and rows are centred before anything is multiplied.

Vectors that are null, empty or hold a null, non-finite or huge entry (2**40
after scaling) take no part, nor do those whose length isn't the most common
one. Repeated rows each count. Directions in which the rows don't differ have
no component, so equal rows, a single row and an empty table give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotflow.tables import read_table

COMPONENTS = 8
SCALE = 1024
#: Directions multiplied in one pass.
BLOCK = 16
#: Deviations below this share of the largest one are rounding errors.
NO_DEVIATION = 1e-9


class Fit(NamedTuple):
    """Exact sums of ``n`` rows and their components (as columns), with the variance along each and in total."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def _codes(batch: pa.RecordBatch, scale: int, length: int) -> tuple[pa.Array, np.ndarray]:
    """The ids and whole-number entries of the vectors of a length."""
    own = batch.filter(pa.array(batch.column("vector").value_lengths().to_numpy() == length))
    values = own.column("vector").flatten().to_numpy(zero_copy_only=False)
    return own.column("id"), np.floor(values * scale).astype(np.int64).reshape(-1, length)


def _sums(scale: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for length in np.unique(batch.column("vector").value_lengths().to_numpy()).tolist():
                codes = _codes(batch, scale, length)[1]
                total[length] = total.get(length, 0) + np.concatenate([[len(codes)], codes.sum(axis=0)])
        for length, x in total.items():
            yield pa.RecordBatch.from_pydict({"length": np.full(length, length), "dimension": np.arange(length), "n": np.full(length, x[0]), "total": x[1:]})

    return add


def _centre(n: int, sums: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The mean as a whole part and what is left of it times ``n``, so that subtracting it loses no digits."""
    whole = np.array([s // n for s in sums], np.int64)
    return whole, np.array([s % n for s in sums], np.int64)


def _product(rows: DataFrame, directions: np.ndarray, n: int, sums: list[int], scale: int) -> np.ndarray:
    """Xᵀ(X ``directions``) over all centred rows; one row of sums per dimension reaches the driver."""
    length, width = directions.shape
    whole, rest = _centre(n, sums)
    shared = rows.sparkSession.sparkContext.broadcast(directions)
    columns = [f"s{i}" for i in range(width)]

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length, width))
        for batch in batches:
            centred = (_codes(batch, scale, length)[1] - whole) - rest / n
            total += centred.T @ (centred @ shared.value)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length)), *map(pa.array, total.T.copy())], ["dimension", *columns])

    found = (rows.mapInArrow(multiply, "dimension long, " + ", ".join(f"{c} double" for c in columns))
             .groupBy("dimension").agg(*(F.sum(c).alias(c) for c in columns)).orderBy("dimension").toArrow())
    shared.unpersist()
    return np.column_stack([found.column(c).to_numpy() for c in columns])


def _orthonormal(block: np.ndarray, basis: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """As many directions as ``block`` has, orthonormal and at right angles to ``basis``; spent ones are drawn anew."""
    out = basis
    for column in block.T:
        size = np.linalg.norm(column)
        while True:
            for _ in range(2):
                column = column - out @ (out.T @ column)
            left = np.linalg.norm(column)
            if left > 1e-10 * size > 0:
                break
            column = draw.standard_normal(len(column))
            size = np.linalg.norm(column)
        out = np.column_stack([out, column / left])
    return out[:, basis.shape[1]:]


def bidiagonalise(product, length: int, count: int, block: int = BLOCK, tolerance: float = 1e-13) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of X and their right vectors; ``product(w)`` gives XᵀXw."""
    draw = np.random.default_rng(7)
    right = np.zeros((length, 0))  # V
    mixed, summed = np.zeros((length, 0)), np.zeros((length, 0))  # W and XᵀU, where U = XW
    following = draw.standard_normal((length, min(block, length)))
    while True:
        new = _orthonormal(following, right, draw)
        right = np.column_stack([right, new])
        for _ in range(2):  # U's new columns are at right angles to all earlier ones
            new = new - mixed @ (summed.T @ new)
        image = product(new)
        sizes, turn = np.linalg.eigh((new.T @ image + image.T @ new) / 2)
        largest = max(sizes.max(), np.linalg.norm(summed, axis=0).max(initial=0) ** 2)
        able = sizes > largest * NO_DEVIATION**2
        turn = turn[:, able] / np.sqrt(sizes[able])
        mixed, summed = np.column_stack([mixed, new @ turn]), np.column_stack([summed, image @ turn])
        if not summed.shape[1]:
            return np.zeros(0), np.zeros((length, 0))
        left, values, vectors = np.linalg.svd(summed.T @ right, full_matrices=False)
        beyond = summed - right @ (right.T @ summed)
        wanted = min(count, len(values))
        settled = np.linalg.norm(beyond @ left[:, :wanted], axis=0).max() <= tolerance * values[0]
        if right.shape[1] == length or (settled and len(values) > count):
            return values[:wanted], right @ vectors[:wanted].T
        following = beyond[:, -new.shape[1]:][:, :length - right.shape[1]]
        if following.shape[1] == 0:
            following = draw.standard_normal((length, 1))


def _usable(vectors: DataFrame, id: str, vector: str, scale: int) -> DataFrame:
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(f"size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < {2.0**40 / scale}D)")


def fit(vectors: DataFrame, *, id: str = "vec_id", vector: str = "embedding", count: int = COMPONENTS, scale: int = SCALE) -> Fit | None:
    """The ``count`` leading components of ``vectors``; None if no vector takes part."""
    rows = _usable(vectors, id, vector, scale)
    sums = (rows.mapInArrow(_sums(scale), "length long, dimension long, n long, total long")
            .groupBy("length", "dimension").agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    common = sums.where("dimension = 0").orderBy(F.desc("n"), F.desc("length")).first()
    if common is None:
        return None
    n, length = common.n, common.length
    totals = [r.total for r in sums.where(F.col("length") == length).orderBy("dimension").collect()]
    whole, rest = _centre(n, totals)

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += (((_codes(batch, scale, length)[1] - whole) - rest / n) ** 2).sum()
        yield pa.RecordBatch.from_pydict({"total": [total]})

    total = rows.mapInArrow(squares, "total double").agg(F.sum("total")).first()[0]
    deviations, components = bidiagonalise(lambda w: _product(rows, w, n, totals, scale), length, count)
    able = deviations > deviations.max(initial=0) * NO_DEVIATION
    return Fit(n, totals, components[:, able], deviations[able] ** 2 / n, total / n)


def whiten(
    vectors: DataFrame, fitted: Fit, *, id: str = "vec_id", vector: str = "embedding", scale: int = SCALE,
) -> DataFrame:
    """``id, exact_deviation, whitened``: each row's summed squares of ``n`` times its distance from the mean, and its whitened entries."""
    n, sums, components, variances, _ = fitted
    length, width = components.shape
    whole, rest = _centre(n, sums)
    turn = components / np.sqrt(variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, codes = _codes(batch, scale, length)
            codes = codes - whole
            if length * (n * (float(np.abs(codes).max(initial=0)) + 1)) ** 2 < 2**62:
                deviation = ((n * codes - rest) ** 2).sum(axis=1)
            else:  # beyond 64 bits
                deviation = ((n * codes.astype(object) - rest.astype(object)) ** 2).sum(axis=1)
            whitened = (codes - rest / n) @ turn
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([str(x) for x in deviation.tolist()], pa.string()),
                 pa.FixedSizeListArray.from_arrays(pa.array(whitened.reshape(-1)), width).cast(pa.list_(pa.float64()))], ["id", "deviation", "whitened"])

    rows = _usable(vectors, id, vector, scale)
    found = rows.mapInArrow(project, f"id {rows.schema['id'].dataType.simpleString()}, deviation string, whitened array<double>")
    return found.select(F.col("id").alias(id), F.col("deviation").cast("decimal(38,0)").alias("exact_deviation"), "whitened")


def identity_error(whitened: DataFrame, n: int, width: int) -> float:
    """The largest entry, in size, of the whitened rows' covariance minus the identity."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            x = batch.column("whitened").flatten().to_numpy().reshape(-1, width)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"place": np.arange(width * width), "value": total.reshape(-1)})

    sums = whitened.select("whitened").mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
    covariance = np.array([r.value for r in sums.orderBy("place").collect()]).reshape(width, width) / n
    return float(np.abs(covariance - np.eye(width)).max())


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's whitened entry for each of the eight leading components.

    ``deviation`` is null where the exact value needs more than 64 bits; ``exact_deviation`` always has it.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    fitted = fit(vectors)
    width = 0 if fitted is None else len(fitted.variances)
    if not width:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, "
                                         "identity_error double, exact_deviation decimal(38,0)")
    rows = whiten(vectors, fitted)
    error = identity_error(rows, fitted.n, width)
    explained = F.array(*(F.lit(float(x)) for x in fitted.variances / fitted.total))
    return rows.select("vec_id", "exact_deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("exact_deviation").try_cast("long").alias("deviation"), "whitened", explained[F.col("at")].alias("explained"),
        F.lit(error).alias("identity_error"), "exact_deviation")

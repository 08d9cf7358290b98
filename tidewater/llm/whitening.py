"""Whitening of vectors along their principal components, by Chebyshev-filtered subspace iteration.

The covariance of the vectors is never formed: a pass over the table multiplies it with a thin
block of directions.  A polynomial of the covariance, built up pass by pass, damps all directions below the
block and lifts those above; orthogonalising and a small eigenproblem then bring out the
components.  This repeats until the residual of each wanted component proves it exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored

COMPONENTS = 4
# Directions iterated for each wanted component; the spare ones widen the gap that the filter works on.
SPARE = 8
DEGREE = 12
# The filter lifts no direction further than this over the damped ones, so that rounding stays harmless.
MAX_LIFT = 1e12
# Length of the residual against the component's eigenvalue, and what rounding leaves against the largest one.
TOLERANCE, ROUNDING = 1e-12, 1e-14
MAX_ROUNDS = 200


@dataclass
class Whitening:
    """Components of ``n`` vectors with the given ``sums``; ``directions`` has a column for each, scaled to variance 1."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


def scaled(vector: Column, scale: int = 256) -> Column:
    """Each entry as the whole number below ``scale`` times its value; null if an entry is null or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(vectors: DataFrame, mean: np.ndarray, shape: tuple[int, int], part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all rows of ``part`` of the centred vectors; each task sends one matrix of ``shape`` into the sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(_matrix(batch.column(0), len(mean)) - mean)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(shape[0] * shape[1])
    out[cells["cell"]] = cells["value"]
    return out.reshape(shape)


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, top: float, degree: int) -> np.ndarray:
    """The Chebyshev polynomial of ``degree`` that stays small on eigenvalues from 0 to ``top``, applied to ``block``."""
    half = top / 2
    shifted = lambda q: (times(q) - half * q) / half
    before, now = block, shifted(block)
    for _ in range(degree - 1):
        before, now = now, 2 * shifted(now) - before
    return now


def _leading(times: Callable[[np.ndarray], np.ndarray], width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues and their unit eigenvectors of the symmetric matrix that ``times`` multiplies with."""
    block = np.linalg.qr(np.random.default_rng(0).normal(size=(width, min(width, SPARE * components))))[0]
    wanted = min(width, components)
    worst, shrink = np.inf, 1.0
    for _ in range(MAX_ROUNDS):
        product = times(block)
        values, turn = np.linalg.eigh(block.T @ product)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)
        exact = residuals <= TOLERANCE * np.abs(values) + ROUNDING * values[0]
        if exact[:wanted].all():
            return values[:wanted], block[:, :wanted]
        known = int(np.argmin(exact))  # leading components that are found already
        # equal eigenvalues at the lower end of the block leave nothing to damp: then look below them
        now = residuals[:wanted].max()
        shrink, worst = shrink if now < worst / 2 else 0.9 * shrink, now
        top = max(shrink * values[-1], ROUNDING * values[0])
        lift = np.arccosh(max(2 * values[known] / top - 1, 1 + 1e-9))
        degree = int(np.clip(np.log(2 * MAX_LIFT) / lift, 1, DEGREE))
        found, rest = block[:, :known], block[:, known:]
        apart = lambda q: q - found @ (found.T @ q)
        block = np.linalg.qr(np.hstack([found, _filtered(lambda q: apart(times(q)), rest, top, degree)]))[0]
    raise ArithmeticError(f"the components are not exact after {MAX_ROUNDS} rounds")


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Components of ``vectors``, a table with one column of arrays of whole numbers, all of one length.

    Components without variance are left out, so there may be fewer than asked for.
    """
    sums = vectors.select(F.posexplode(vectors.columns[0]).alias("entry", "x")).groupBy("entry").agg(
        F.sum("x").alias("total"), F.count("*").alias("n")).orderBy("entry").collect()
    n, width = (sums[0]["n"], len(sums)) if sums else (0, 0)
    totals = np.array([row["total"] for row in sums], np.int64)
    if not n:
        return Whitening(0, totals, np.zeros((0, 0)), np.zeros(0), 0.0)
    mean = totals / n
    times = lambda q: _total(vectors, mean, q.shape, lambda x: x.T @ (x @ q)) / n
    variance = _total(vectors, mean, (1, 1), lambda x: np.array([[np.einsum("ij,ij", x, x)]]))[0, 0] / n
    values, directions = _leading(times, width, components)
    varied = values > ROUNDING * width * max(values[0], 0)
    values, directions = values[varied], directions[:, varied] / np.sqrt(values[varied])
    error = np.abs(directions.T @ times(directions) - np.eye(len(values))).max(initial=0) if len(values) else 0.0
    return Whitening(n, totals, directions, values / variance if variance else values, float(error))


def project(vector: Column, model: Whitening) -> Column:
    """``whitened``, the vector's coordinates under ``model``, and ``deviation``, its exact squared distance from the mean times n squared."""
    n, sums, width = model.n, model.sums, len(model.sums)

    def to_struct(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors, width)
        whitened = (x - sums / max(n, 1)) @ model.directions
        largest = float(n) * np.abs(x).max(initial=0) + np.abs(sums).max(initial=0)
        kind = np.int64 if width * largest ** 2 < 2 ** 62 else object
        deviation = ((n * x.astype(kind) - sums.astype(kind)) ** 2).sum(axis=1)
        offsets = np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1]
        exact = pa.array(deviation.tolist(), pa.int64()).cast(pa.decimal128(38, 0)) if kind is np.int64 else pa.array(
            [int(d) for d in deviation], pa.decimal128(38, 0))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, whitened.ravel()), exact], ["whitened", "deviation"])

    return F.arrow_udf(to_struct, "struct<whitened:array<double>,deviation:decimal(38,0)>")(vector)


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Coordinates of each vector along the leading components of all distinct ones, with variance 1.

    One row for each vector and component: ``id_col``, component (from 1), n (distinct vectors), deviation, whitened,
    explained (the component's share of the variance) and identity_error (the largest entry in which the covariance
    of all coordinates differs from the identity).  Vectors that are null, empty or hold null or non-finite entries
    take no part, nor do those of another length than most.  Repeated rows return as often as
    they are given.  If all vectors are equal there are no components and so no rows.
    """
    rows = df.select(F.col(id_col).alias("id"), scaled(F.col(vector_col)).alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").head(1)
    rows = rows.where(F.size("x") == (lengths[0]["length"] if lengths else 0))
    model = fit(stored(rows.select("x").distinct(), "vectors"), components)
    shares = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return (rows.withColumn("p", project(F.col("x"), model))
            .select("id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
            .select(F.col("id").alias(id_col), (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error")))

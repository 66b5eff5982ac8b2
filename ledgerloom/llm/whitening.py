"""Whitens embeddings with components found by spectral divide and conquer.

Spark adds up the covariance; what is left is one small matrix, as wide as a
vector.  Shifted by a value inside its spectrum, its polar factor is +1 on the
components above that value and -1 on those below, which gives a projector onto
each side.  Both sides are smaller symmetric matrices, divided again until single
components are left.  The polar factor comes from the QDWH iteration, which needs
no inverse and few steps even if the shift lies close to an eigenvalue.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.session import checkpoint_root
from ledgerloom.sources.tables import read_table

EPS = np.finfo(float).eps
VALUES_A_TASK = 4_000_000   # so that the matrices that tasks add up are few beside the vectors
LEAST_SHARE = 1e-12         # a component with a smaller share of the variance is rounding error


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # below every singular value of a matrix that isn't singular; six or seven steps lift it to 1
    while abs(1 - low) > 10 * EPS:
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, np.eye(n)]))
        x = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        low = min(1.0, low * (u + v * low ** 2) / (1 + w * low ** 2))
    return x


def _divide(a: np.ndarray, shift: float, rng: np.random.Generator) -> tuple[np.ndarray, int] | None:
    """A basis whose first columns span the components above ``shift``, and their number; None if all are on one side."""
    n = len(a)
    moved = a - shift * np.eye(n)
    if np.linalg.norm(moved) == 0:
        return None
    upper = (polar_factor(moved) + np.eye(n)) / 2
    count = round(np.trace(upper))
    # At an eigenvalue the shifted matrix is singular, and this is no projector.
    if not 0 < count < n or np.linalg.norm(upper @ upper - upper) > 1e-10 * n:
        return None
    side = np.linalg.qr(upper @ rng.normal(size=(n, count)))[0]
    return np.linalg.qr(upper @ side, mode="complete")[0], count


def principal_components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    rng = np.random.default_rng(5)
    size = np.linalg.norm(a)
    done: list[tuple[float, np.ndarray]] = []
    open_parts = [(a, np.eye(len(a)))]
    while open_parts:
        part, axes = open_parts.pop()
        values = np.diag(part)
        if np.linalg.norm(part - np.diag(values)) <= EPS * size:
            done += zip(values.tolist(), axes.T, strict=True)
            continue
        # The median halves most spectra; the mean always lies inside one, and so do values near it.
        width = np.linalg.norm(part - values.mean() * np.eye(len(part))) / len(part)
        shifts = [np.median(values), values.mean(), *(values.mean() + width * rng.uniform(-0.5, 0.5, 30))]
        divided = next((d for d in (_divide(part, s, rng) for s in shifts) if d is not None), None)
        if divided is None:
            raise ArithmeticError("the matrix can't be divided; are all its entries finite?")
        basis, count = divided
        for side in (basis[:, :count], basis[:, count:]):
            inner = side.T @ part @ side
            open_parts.append(((inner + inner.T) / 2, axes @ side))
    done.sort(key=lambda found: -found[0])
    return np.array([v for v, _ in done]), np.array([x for _, x in done]).reshape(len(a), len(a)).T


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _summed(vectors: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all batches of vectors; tasks add up theirs before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                new = part(_matrix(batch.column(0), width)).reshape(-1)
                total = new if total is None else total + new
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = vectors.select("values").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toPandas()["value"].to_numpy()


@dataclass(frozen=True)
class Whitening:
    """What whitening needs to know of the vectors that it was fitted on."""

    count: int                # distinct vectors
    sums: np.ndarray          # their sum in each dimension
    axes: np.ndarray          # the components as columns, each over the root of its variance
    explained: np.ndarray     # each component's share of the variance
    identity_error: float     # the largest difference of the whitened vectors' covariance from the identity

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.count) @ self.axes


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening | None:
    """Fit on the distinct ``values`` (arrays of longs without nulls) of all vectors; None without any.

    Copies count once, so a vector that was stored a million times doesn't bend the
    result.  The most frequent width counts, the larger one in a tie.  ``components``
    limits how many are kept; those without variance never are.
    """
    checkpoint_root(vectors.sparkSession)
    distinct = vectors.select("values").where("values IS NOT NULL").distinct().checkpoint()
    usual = (distinct.groupBy(F.size("values").alias("width")).count().where("width > 0")
             .orderBy(F.desc("count"), F.desc("width")).first())
    if usual is None:
        return None
    width = usual["width"]
    distinct = distinct.where(F.size("values") == width).coalesce(-(-usual["count"] * width // VALUES_A_TASK))
    *sums, count = _summed(distinct, width, lambda m: np.append(m.sum(axis=0), len(m)), "long").tolist()
    sums = np.array(sums)

    def covariance(axes: np.ndarray) -> np.ndarray:
        def part(m: np.ndarray) -> np.ndarray:
            centred = (m - sums / count) @ axes
            return centred.T @ centred

        return _summed(distinct, width, part, "double").reshape(axes.shape[1], -1) / count

    spread = covariance(np.eye(width))
    variances, found = principal_components((spread + spread.T) / 2)
    share = variances / (np.trace(spread) or 1)
    kept = np.flatnonzero(share > LEAST_SHARE)[:components]
    axes = found[:, kept] / np.sqrt(variances[kept])
    error = float(np.abs(covariance(axes) - np.eye(len(kept))).max()) if len(kept) else 0.0
    return Whitening(count, sums, axes, share[kept], error)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, one number for each component; null where ``values`` is null or of another width.

    A column that is already called ``whitened`` is replaced.
    """
    kept = [c for c in vectors.columns if c != "whitened"]
    schema = T.StructType([*(vectors.schema[c] for c in kept), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    types, width = to_arrow_schema(schema), len(model.sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(kept.index("values"))
            fits = np.array([n == width for n in values.value_lengths().to_pylist()], bool)
            rows = model.apply(_matrix(values.filter(pa.array(fits)), width))
            ends = np.append(0, np.cumsum(fits * rows.shape[1]))
            whitened = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(rows.reshape(-1)), mask=pa.array(~fits))
            yield pa.RecordBatch.from_arrays([*batch.columns, whitened.cast(types.field("whitened").type)], schema=types)

    return vectors.select(*kept).mapInArrow(run, schema)


def squared_deviation(values: Column, model: Whitening) -> Column:
    """The squared distance from the mean, times the square of the count: a whole number, null beyond 64 bits."""
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    apart = F.zip_with(values, sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.count), x), s))
    return F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))


def whole_values(vector: Column, scale: int) -> Column:
    """A vector in whole units of 1/scale; null if it is null or holds null or non-finite entries."""
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4, scale: int = 256) -> DataFrame:
    """The leading whitened components of every sound embedding, in units of 1/256."""
    vectors = read_table(spark, tables_dir, "embeddings").select(
        "vec_id", whole_values(F.col("embedding"), scale).alias("values")).where("values IS NOT NULL")
    model = fit_whitening(vectors, components)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*[F.lit(float(s)) for s in model.explained])
    rows = whiten(vectors, model).select(
        "vec_id", squared_deviation(F.col("values"), model).alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))

"""Whitening of embeddings by a Jacobi-Davidson eigensolver.

Whitened vectors have uncorrelated coordinates of variance 1.  They are the
projections on the leading eigenvectors of the covariance, each divided by the
root of its eigenvalue.

The covariance matrix is never formed.  The solver only multiplies it with a
few vectors at a time, and each product is one pass over the centred table.
It finds the best eigenvectors inside a subspace (Rayleigh-Ritz), locks those
whose residual is at rounding level, and widens the subspace by an approximate
solution of the correction equation of each of the others, which MINRES finds
from further products.

Entries are first rounded to 64ths, shifted and kept as whole numbers, so the
mean is exact and centring loses nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import run_folder
from marquee.sources.sinks import write_and_read
from marquee.sources.tables import read_feed

COMPONENTS = 32
STEPS = 64              # whole numbers per unit of an entry
SHIFT = 1_000_000       # added to each, so that usual entries are positive
EXTRA = 8               # further vectors of the first subspace
INNER_STEPS = 8         # products that one correction may take
ROUNDS = 200            # more than any spectrum takes; ends a search that cannot settle
SEED = 13
_EPS = np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to orthonormal ``bases``; what adds nothing is left out."""
    new = new / np.maximum(np.linalg.norm(new, axis=0), np.finfo(float).tiny)
    for _ in range(3):      # repeated, as one projection leaves rounding remains
        for basis in bases:
            new = new - basis @ (basis.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-8]
    return new


def corrections(product: Product, held: np.ndarray, values: np.ndarray, residuals: np.ndarray,
                steps: int = INNER_STEPS) -> np.ndarray:
    """Solve ``P (A - value) P t = -residual`` for every column by MINRES, ``P`` projecting ``held`` out.

    The columns share each product.  A column stops changing once its own
    remainder has fallen a thousandfold.
    """
    outside = lambda x: x - held @ (held.T @ x)
    v = outside(-residuals)
    beta = np.linalg.norm(v, axis=0)
    goal, eta = 1e-3 * beta, beta.copy()
    v = v / np.maximum(beta, np.finfo(float).tiny)
    before, w, w_before = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    found, last = np.zeros_like(v), np.zeros_like(beta)
    c, c_before, s, s_before = (np.full_like(beta, x) for x in (1, 1, 0, 0))
    for _ in range(steps):
        active = np.abs(eta) > goal
        if not active.any():
            break
        av = outside(product(v) - v * values)
        alpha = (v * av).sum(axis=0)
        av = av - alpha * v - last * before
        following = np.linalg.norm(av, axis=0)
        # Two earlier rotations, then a new one that clears the entry below the diagonal.
        above = s_before * last
        beside = s * alpha + c * c_before * last
        diagonal = c * alpha - s * c_before * last
        length = np.hypot(diagonal, following)
        safe = np.maximum(length, np.finfo(float).tiny)
        c_before, s_before, c, s = c, s, diagonal / safe, following / safe
        w_before, w = w, (v - beside * w - above * w_before) / safe
        found += np.where(active & (length > 0), c * eta, 0) * w
        eta = -s * eta
        before, v, last = v, av / np.maximum(following, np.finfo(float).tiny), following
    return found


def leading_eigenvectors(product: Product, width: int, count: int, scale: float, seed: int = SEED,
                         inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and unit eigenvectors of a symmetric ``width`` square matrix.

    ``product`` multiplies the matrix with the columns of its argument, and
    ``scale`` is the trace, against which residuals are judged.
    """
    count = min(count, width)
    settled = 16 * _EPS * scale
    basis = _orthonormal(np.random.default_rng(seed).standard_normal((width, min(width, count + EXTRA))))
    image = product(basis)
    locked, locked_image = np.zeros((width, 0)), np.zeros((width, 0))
    for _ in range(ROUNDS):
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = min(count - locked.shape[1], basis.shape[1])
        # What is locked may still rotate within the subspace of all locked vectors, not outside it.
        residuals = image[:, :wanted] - basis[:, :wanted] * values[:wanted]
        residuals -= locked @ (locked.T @ residuals)
        open_ = np.flatnonzero(np.linalg.norm(residuals, axis=0) > settled)
        done = open_[0] if len(open_) else wanted
        whole = locked.shape[1] + basis.shape[1] == width      # then nothing is left to add
        if whole:
            done = wanted
        locked = np.hstack([locked, basis[:, :done]])
        locked_image = np.hstack([locked_image, image[:, :done]])
        if locked.shape[1] == count:
            inner = locked.T @ locked_image
            values, turn = np.linalg.eigh((inner + inner.T) / 2)
            return values[::-1], (locked @ turn)[:, ::-1]
        basis, image = basis[:, done:], image[:, done:]
        open_ -= done
        if basis.shape[1] > 4 * count:      # restart from the best vectors found
            basis, image = basis[:, :2 * count], image[:, :2 * count]
        new = corrections(product, np.hstack([locked, basis[:, :wanted - done]]), values[done:wanted][open_],
                          residuals[:, done:][:, open_], inner_steps)
        new = _orthonormal(new, locked, basis)
        if not new.shape[1]:                # an invariant subspace: look elsewhere
            new = _orthonormal(np.random.default_rng([seed, basis.shape[1]]).standard_normal((width, 1)), locked, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
    raise ArithmeticError("the eigenvectors did not settle")


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """``(vec_id, x)``: usable vectors as whole numbers.

    Null vectors and those with null or non-finite entries are left out, and
    so are vectors whose length is not the most frequent one (the longer, of
    equally frequent ones).
    """
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        "size(embedding) > 0").where(~F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf"))))
    widths = usable.groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    usual = widths.agg(F.max(F.struct("n", "width"))).first()[0]
    return usable.where(F.size("embedding") == (usual["width"] if usual else 0)).select(
        "vec_id", F.transform("embedding", lambda v: F.floor(v * STEPS) + SHIFT).alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The centred vectors of a batch, one per row."""
    return np.frombuffer(b"".join(batch.column("centred").to_pylist())).reshape(batch.num_rows, -1)


def _summed(table: DataFrame, part: Callable[[np.ndarray], np.ndarray], rows: int, columns: int) -> np.ndarray:
    """Sum ``part`` of the centred vectors, a small matrix, over the whole table.

    Every task adds up its own rows, and Spark adds the sums of the tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((rows, columns))
        for batch in batches:
            if batch.num_rows:
                total += part(_matrix(batch))
        yield pa.RecordBatch.from_pydict({"row": pa.array(range(rows), pa.int32()), "v": list(total)})

    sums = (table.select("centred").mapInArrow(run, "row int, v array<double>").groupBy("row")
            .agg(F.array(*[F.sum(F.col("v")[k]) for k in range(columns)]).alias("v")).collect())
    return np.array([r["v"] for r in sorted(sums)]).reshape(rows, columns)


def centre(numbers: DataFrame) -> tuple[DataFrame, int, int]:
    """``(vec_id, deviation, centred)`` with the number of vectors and their length.

    ``centred`` holds the entries minus their mean as doubles, ``deviation``
    the squared distance from the mean times the squared number of vectors, a
    whole number (null beyond 64 bits).
    """
    first = numbers.select(F.size("x").alias("width")).first()
    if first is None:
        return numbers.select("vec_id", F.lit(0).cast("bigint").alias("deviation"),
                              F.lit(b"").alias("centred")), 0, 0
    width = first["width"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n += batch.num_rows
            total += batch.column(0).flatten().to_numpy().reshape(-1, width).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(width), pa.int32()), "n": [n] * width, "total": total})

    found = (numbers.select("x").mapInArrow(sums, "at int, n bigint, total bigint").groupBy("at")
             .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("at").collect())
    n, total = found[0]["n"], np.array([r["total"] for r in found])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * batch.column(1).flatten().to_numpy().reshape(-1, width) - total
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0), "deviation": pa.array((apart ** 2).sum(axis=1), mask=~fits),
                "centred": pa.array([row.tobytes() for row in apart / n], pa.binary())})

    return numbers.select("vec_id", "x").mapInArrow(run, "vec_id bigint, deviation bigint, centred binary"), n, width


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` per usable vector and component.

    All usable rows of ``(vec_id, embedding)`` are fitted and returned (see
    :func:`whole_numbers`), repeated ones as often as they occur.  Components
    are numbered from 1 by falling variance; those without variance cannot be
    scaled and are left out, so equal vectors alone give no rows.
    ``explained`` is a component's share of all variance, ``identity_error``
    the largest difference between the covariance of the result and the
    identity.
    """
    spark = vectors.sparkSession
    table, n, width = centre(write_and_read(whole_numbers(vectors), run_folder(spark, "whole-numbers")))
    table = write_and_read(table, run_folder(spark, "centred-vectors"))
    trace = float(_summed(table, lambda x: np.array([[(x * x).sum()]]), 1, 1)[0, 0]) / n if n else 0.0
    values, basis = np.zeros(0), np.zeros((width, 0))
    if trace > 0:
        def product(columns: np.ndarray) -> np.ndarray:
            return _summed(table, lambda x: x.T @ (x @ columns), width, columns.shape[1]) / n

        values, basis = leading_eigenvectors(product, width, components, trace)
        varied = values > 64 * _EPS * trace
        values, basis = values[varied], basis[:, varied]
        # An eigenvector may point either way; its largest entry is made positive.
        basis = basis * np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(len(values))])
    kept, scaled = len(values), basis / np.sqrt(values)
    error = 0.0
    if kept:
        covariance = _summed(table, lambda x: (z := x @ scaled).T @ z, kept, kept) / n
        error = float(np.abs(covariance - np.eye(kept)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and kept:
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id"), "deviation": batch.column("deviation"),
                    "w": pa.FixedSizeListArray.from_arrays((_matrix(batch) @ scaled).ravel(), kept).cast(
                        pa.list_(pa.float64()))})

    shares = F.array(*[F.lit(float(v / trace)) for v in values]).cast("array<double>")
    return (table.mapInArrow(run, "vec_id bigint, deviation bigint, w array<double>")
            .select("vec_id", "deviation", F.posexplode("w").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def whitening_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 32 leading whitened components."""
    return whiten(read_feed(spark, folder, "embeddings"))

"""Whitening of embeddings by their leading principal components.

Components come from Golub-Kahan-Lanczos bidiagonalisation of the centred rows X:
products Xv and X'u alternate, and every new vector is made orthogonal to all
before it. One pass over the rows serves both products of a step. The long vectors
u are never stored: each row's part of them follows from the row itself and the
small matrices on the driver, so nothing is lost with an executor. The singular
value decomposition of the small matrix gives components and deviations.

Numbers are first put on a grid of 1/1024 as whole numbers, so sums and distances
from the mean are exact.

Defined results: vectors that are NULL, empty, or hold a NULL or non-finite number
take no part. Neither do those of another length than the most frequent one (the
longer of two equally frequent). Repeated rows count each time. Directions without
variance give no component, so equal vectors, or a single one, give no rows.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklens.session import run_folder, ship_package

GRID, OFFSET = 1024, 100_000
#: Share of the largest deviation below which a direction counts as constant.
FLAT = 1e-7
#: What may be missing of a component, as a share of the largest deviation.
TOLERANCE = 1e-14


def on_grid(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Valid vectors as whole numbers: id, x."""
    valid = "size(vector) > 0 AND forall(vector, c -> c IS NOT NULL AND NOT isnan(c) AND abs(c) < double('infinity'))"
    vectors = rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).where(valid)
    return vectors.select("id", F.expr(f"transform(vector, c -> floor({GRID} * c) + {OFFSET})").alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def column_sums(rows: DataFrame, width: int, function) -> np.ndarray:
    """Sums over all rows of ``function(x)``, an array of ``width`` numbers for a batch. Added up by Spark, place by place."""
    def partial(batches):
        total = np.zeros(width)
        for batch in batches:
            if batch.num_rows:
                total += function(_matrix(batch))
        yield pa.RecordBatch.from_pydict({"place": np.arange(width), "value": total})

    found = rows.mapInArrow(partial, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(width)
    for r in found:
        out[r["place"]] = r["value"]
    return out


class Centred:
    """The rows of X: distances from the mean over the root of the number of rows, so that X'X is the covariance."""

    def __init__(self, n: int, sums: np.ndarray):
        self.n, self.sums = n, sums

    def exact(self, x: np.ndarray) -> np.ndarray:
        return self.n * x - self.sums

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.exact(x) / (self.n * np.sqrt(self.n))


def bidiagonalise(rows: DataFrame, centred: Centred, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading right singular vectors of X (as columns) and its singular values."""
    size = len(centred.sums)
    rng = np.random.default_rng(7)
    # X V = U C, where C is upper bidiagonal up to rounding. Columns in ``base`` have a u of their own.
    V, C, W, base = np.zeros((size, 0)), np.zeros((0, 0)), np.zeros((size, 0)), []

    def away(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - V @ (V.T @ v)
        return v

    def products(v: np.ndarray, less: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """For u = Xv - U less: U'u, X'u and u'u."""
        k = len(base)
        to_u = V[:, base] @ np.linalg.inv(C[:, base]) if k else np.zeros((size, 0))

        def part(x: np.ndarray) -> np.ndarray:
            a = centred(x)
            before = a @ to_u
            u = a @ v - before @ less
            return np.concatenate([before.T @ u, a.T @ u, [u @ u]])

        total = column_sums(rows, k + size + 1, part)
        return total[:k], total[k:-1], float(total[-1])

    v = away(rng.normal(size=size))
    while True:
        v = v / np.linalg.norm(v)
        less = np.zeros(len(base))
        first = None
        for _ in range(3):
            along, back, square = products(v, less)
            first = first or square
            less = less + along
            left = max(square - float(along @ along), 0.0)
            # If u loses most of its length, what is left is measured again.
            if left > 0.01 * square or left <= (FLAT * FLAT * 1e-4) * first:
                break
        alpha = np.sqrt(left)
        top = max(np.linalg.norm(C, 2) if C.size else 0.0, np.sqrt(first))
        V = np.column_stack([V, v])
        C = np.column_stack([C, less])
        if alpha > FLAT * 1e-2 * top:
            base.append(V.shape[1] - 1)
            C = np.vstack([C, np.append(np.zeros(V.shape[1] - 1), alpha)])
            w = (back - W @ along) / alpha
            W = np.column_stack([W, w])
            after = away(w)
        else:
            after = np.zeros(size)
        beta = np.linalg.norm(after)
        left_side, values, right = np.linalg.svd(C, full_matrices=False) if C.size else (np.zeros((0, 0)), np.zeros(0), np.zeros((0, V.shape[1])))
        done = V.shape[1] == size
        if not done and beta > TOLERANCE * top:
            missing = beta * np.abs(left_side[-1, :wanted])
            done = len(values) > 2 * wanted and bool((missing <= TOLERANCE * top).all())
        elif not done:
            # V holds whole components; others may lie outside it.
            after = away(rng.normal(size=size))
        if done:
            keep = values[:wanted] > FLAT * (values[0] if len(values) else 0)
            return V @ right[:wanted][keep].T, values[:wanted][keep]
        v = after


def whiten(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Whitened coordinates of every vector, one row per component from the one with the largest variance on.

    Returns id_col, component, n (vectors), deviation (exact squared distance from the mean, times n squared), whitened,
    explained (the component's share of the variance) and identity_error (how far the covariance of the result is from
    the identity at most). Fails if a deviation exceeds 64 bits.
    """
    spark = rows.sparkSession
    ship_package(spark)
    schema = f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    path = os.path.join(run_folder(spark, "whitening"), "grid")
    on_grid(rows, id_col, vector_col).write.parquet(path)
    grid = spark.read.parquet(path)
    sizes = grid.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    size, n = sizes["size"], sizes["n"]
    grid = grid.where(F.size("x") == size).persist()
    by_place = grid.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.sum("value").alias("s")).collect()
    centred = Centred(n, np.array([r["s"] for r in sorted(by_place)], np.int64))
    vectors, values = bidiagonalise(grid, centred, components)
    k = len(values)
    if not k:
        return spark.createDataFrame([], schema)
    scale = vectors * np.sqrt(n) / values

    def moments(x: np.ndarray) -> np.ndarray:
        a = centred(x)
        w = a @ scale
        return np.concatenate([(w.T @ w).ravel(), w.sum(axis=0), [(a * a).sum()]])

    total = column_sums(grid, k * k + k + 1, moments)
    mean = total[k * k:-1] / n
    error = float(np.abs(total[:k * k].reshape(k, k) / n - np.outer(mean, mean) - np.eye(k)).max())
    explained = values ** 2 / total[-1]

    def project(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            exact = centred.exact(x)
            if (exact.astype(float) ** 2).sum(axis=1).max() >= 2.0 ** 63:
                raise OverflowError("a squared distance from the mean does not fit in 64 bits")
            rows_out = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows_out)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), pa.array(np.full(len(rows_out), n)),
                 pa.array((exact ** 2).sum(axis=1)[rows_out]), pa.array((centred(x) @ scale).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(rows_out), error))], [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    grid.unpersist()
    return spark.read.parquet(path).where(F.size("x") == size).mapInArrow(project, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``embeddings`` on its first eight whitened components."""
    return whiten(spark.read.parquet(os.path.join(data_dir, "embeddings.parquet")))

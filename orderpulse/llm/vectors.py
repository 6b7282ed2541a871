"""Vector columns: which rows can be compared, their numpy form, and codebooks fitted on a sample."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that codebooks are fitted on at most.
SAMPLE_VECTORS = 10_000


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared: finite, not all zero, of the most usual length."""
    rows = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("embedding") == (usual["length"] if usual else 0))


def matrix(column: pa.Array, kind=np.float64) -> np.ndarray:
    """The vectors of a list column as rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1), kind)


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def sample(vectors: DataFrame, count: int = SAMPLE_VECTORS) -> np.ndarray:
    """At most ``count`` vectors, chosen by a hash of their ids."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(count).select("embedding").toArrow()
    return matrix(rows.column("embedding"))


def codebook(rows: np.ndarray, size: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """Centres of k-means over ``rows``; fewer than ``size`` if there are fewer rows, and one at zero for none."""
    if not len(rows):
        return np.zeros((1, rows.shape[1]))
    random = np.random.default_rng(seed)
    centres = rows[random.permutation(len(rows))[:size]].copy()
    for _ in range(rounds):
        nearest = nearest_centres(rows, centres, 1)[:, 0]
        order = np.argsort(nearest, kind="stable")
        filled, starts = np.unique(nearest[order], return_index=True)
        if len(filled):
            centres[filled] = np.add.reduceat(rows[order], starts, axis=0) / np.diff(np.append(starts, len(rows)))[:, None]
    return centres


def nearest_centres(rows: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` nearest centres of every row, nearest first; distances of a few rows are held at a time."""
    found = [np.argsort(distances(rows[i:i + 1024], centres), 1, kind="stable")[:, :count] if count > 1 else
             distances(rows[i:i + 1024], centres).argmin(1)[:, None] for i in range(0, len(rows), 1024)]
    return np.concatenate([np.zeros((0, min(count, len(centres))), np.int64), *found])


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of every row from every centre."""
    return np.maximum(0, (rows ** 2).sum(1)[:, None] - 2 * rows @ centres.T + (centres ** 2).sum(1))

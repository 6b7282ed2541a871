"""Training on all rows of a DataFrame: every task trains a copy of the weights, and the copies are averaged."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words that a task keeps in memory to go over them several times (one longer text is kept alone).
KEPT_WORDS = 4_000_000

#: Gets the weights to change in place and a task's rows; returns how many rows it learned from.
Learner = Callable[[np.ndarray, Iterator[pa.RecordBatch]], int]


def averaged(rows: DataFrame, start: np.ndarray, learn: Learner, rounds: int = 1) -> np.ndarray:
    """The weights after ``learn`` went over all ``rows``, each task from ``start`` on, and again from the averages.

    ``start`` has one line per feature. A line becomes the mean over the tasks that changed it,
    by their numbers of rows, so features that few tasks met are learnt as fast as common ones.
    """
    shared = rows.sparkSession.sparkContext.broadcast(start)
    names = [f"weight_{i}" for i in range(start.shape[1])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.copy()
        count = learn(weights, batches)
        line = np.flatnonzero((weights != shared.value).any(1))
        columns = [pa.array(c) for c in weights[line].astype(np.float64).T]
        yield pa.RecordBatch.from_arrays([pa.array(line), pa.array(np.full(len(line), count)), *columns], ["line", "learned", *names])

    changed = rows.mapInArrow(run, ", ".join(["line bigint", "learned bigint", *(f"{n} double" for n in names)]))
    means = [(F.sum(F.col(n) * F.col("learned")) / F.sum("learned")).alias(n) for n in names]
    found = changed.groupBy("line").agg(*means).toArrow()  # at most the lines of ``start``
    weights = start.copy()
    weights[found.column("line").to_numpy()] = np.stack([found.column(n).to_numpy() for n in names], 1)
    return averaged(rows, weights, learn, rounds - 1) if rounds > 1 else weights


def chunks(texts: Iterator[tuple[np.ndarray, float]], kept: int = KEPT_WORDS) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Texts and their targets in groups of at most ``kept`` words."""
    held, targets, size = [], [], 0
    for text, target in texts:
        if held and size + len(text) > kept:
            yield held, np.array(targets, np.float32)
            held, targets, size = [], [], 0
        held.append(text)
        targets.append(target)
        size += len(text)
    if held:
        yield held, np.array(targets, np.float32)

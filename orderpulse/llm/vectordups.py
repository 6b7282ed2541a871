"""Near-duplicate vectors by cosine, found through an inverted multi-index.

Two codebooks, one per half of the vectors, span a product grid of cells. Every vector lives
in its nearest cell and visits further cells in order of distance, which a walk over both
halves' sorted distances gives. How many it visits is learnt from made-up partners: for each
vector of a sample one at exactly the least cosine in a random direction, as the hardest link
to find would be. This needs no links in the sample and so works at any density of them. A
visitor is verified against all residents of a cell by exact cosines.

With a recall of 1, vectors visit every cell that can hold a partner, so that no link is
missed; on vectors without clusters these are most cells.

Cells are worked through in blocks, and a block returns counts and a spanning set of
links, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.batches import lists, written
from orderpulse.llm.groups import components, stars
from orderpulse.llm.vectors import codebook, distances, matrix, sample, unit, usable

MIN_COSINE = 0.95
#: Share of all links that visits must find.
RECALL = 0.999
#: Centres per half: so many that a usual cell has about ``RESIDENTS`` vectors, within these bounds.
LEAST_CENTRES, MOST_CENTRES = 8, 256
RESIDENTS = 64
#: Residents or visitors of a cell compared in one block, and cosines computed at once.
BLOCK = 2048
COSINES = 1 << 22

Books = tuple[np.ndarray, np.ndarray]


def halves(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return rows[:, :rows.shape[1] // 2], rows[:, rows.shape[1] // 2:]


def nearest_cells(rows: np.ndarray, books: Books, count: int) -> np.ndarray:
    """The ``count`` nearest cells of each row, nearest first, by walking both halves' sorted distances together.

    The cell at places p and q of the two orders has (p + 1)(q + 1) - 1 cells before it, so
    only places with a product up to ``count`` can be among the first.
    """
    far = [distances(part, book) for part, book in zip(halves(rows), books)]
    order = [np.argsort(d, 1, kind="stable") for d in far]
    far = [np.take_along_axis(d, o, 1) for d, o in zip(far, order)]
    p, q = np.nonzero(np.outer(np.arange(len(books[0])) + 1, np.arange(len(books[1])) + 1) <= count)
    cells = order[0][:, p] * len(books[1]) + order[1][:, q]
    best = np.argsort(far[0][:, p] + far[1][:, q], 1, kind="stable")[:, :count]
    return np.take_along_axis(cells, best, 1)


def cells_in_reach(rows: np.ndarray, books: Books, least: float) -> np.ndarray:
    """For every cell, whether a unit vector at a cosine of ``least`` or more can live there.

    Whoever has another centre in a half is there beyond the plane halfway between the two
    centres; the distances to the planes of both halves add up to the least possible one.
    """
    short = []
    for part, book in zip(halves(rows), books):
        far = distances(part, book)
        apart = np.sqrt(distances(book, book))[far.argmin(1)]
        short.append(np.where(apart > 1e-6, (far - far.min(1)[:, None]) / (2 * np.maximum(apart, 1e-6)), 0) ** 2)
    return (short[0][:, :, None] + short[1][:, None, :]).reshape(len(rows), -1) <= 2 - 2 * least + 1e-6


def cells_to_visit(rows: np.ndarray, books: Books, least: float, recall: float, seed: int = 3) -> int:
    """The fewest cells by which, of made-up pairs at the cosine ``least``, one partner finds the other, up to ``recall``."""
    aside = np.random.default_rng(seed).normal(size=rows.shape)
    aside -= (aside * rows).sum(1)[:, None] * rows
    partners = least * rows + np.sqrt(1 - least ** 2) * aside / np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    every = len(books[0]) * len(books[1])
    count = min(64, every)
    while True:
        ranks = []
        for start in range(0, len(rows), 1024):
            both = [nearest_cells(x[start:start + 1024], books, count) for x in (rows, partners)]
            places = [np.where((hit := x == y[:, :1]).any(1), hit.argmax(1), count) for x, y in (both, both[::-1])]
            ranks.append(np.minimum(*places))
        needed = int(np.quantile(np.concatenate([np.zeros(1, int), *ranks]), recall, method="higher")) + 1
        if needed <= count or count == every:
            return min(needed, every)
        count = min(4 * count, every)


def linked(guests: np.ndarray, hosts: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (guest, host) of unit vectors at a cosine of ``least`` or more; single precision decides where it can."""
    slack = guests.shape[1] * 2.0 ** -22
    small, others = guests.astype(np.float32), hosts.astype(np.float32).T
    step = max(1, COSINES // max(1, len(hosts)))
    for start in range(0, len(guests), step):
        near = small[start:start + step] @ others
        x, y = np.nonzero(near >= np.float32(least - slack))
        unsure = np.flatnonzero(near[x, y] < least + slack)
        sure = np.ones(len(x), bool)
        for i in range(0, len(unsure), 50_000):
            at = unsure[i:i + 50_000]
            sure[at] = np.einsum("ij,ij->i", guests[x[at] + start], hosts[y[at]]) >= least
        yield x[sure] + start, y[sure]


def near_duplicate_vectors(vectors: DataFrame, least: float = MIN_COSINE, recall: float = RECALL) -> DataFrame:
    """Per row ``n_links`` (others at a cosine of ``least`` or more), ``component_id`` and ``kept``.

    ``component_id`` is the smallest ``vec_id`` that links lead to, and ``kept`` marks the row
    that bears it. ``recall`` is the share of links that must be found even if all were as weak as
    ``least`` allows; 1 finds every link, at a cost that may grow with the square of the table.

    Null, zero and non-finite vectors, and those of an unusual length, link with nothing. Equal
    vectors are compared once, for all their copies. Rows without ``vec_id`` are left out; rows that
    repeat one count as others. Further columns are dropped.
    """
    rows = vectors.select("vec_id", "embedding").where("vec_id IS NOT NULL")
    distinct = written(usable(rows).groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    known = unit(sample(distinct))
    centres = int(np.clip(np.sqrt(distinct.count() / RESIDENTS), LEAST_CENTRES, MOST_CENTRES))
    books = tuple(codebook(part, centres) for part in halves(known))
    count = cells_to_visit(known, books, least, recall) if recall < 1 else 0

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                every = unit(matrix(part.column("embedding")))
                if count:
                    cells = nearest_cells(every, books, count)
                    sizes = np.full(len(cells), cells.shape[1])
                    home = cells[:, 0]
                else:
                    near, home = cells_in_reach(every, books, least), nearest_cells(every, books, 1)[:, 0]
                    sizes, cells = near.sum(1), np.nonzero(near)[1]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(home, pa.int32()), lists(cells.ravel().astype(np.int32), sizes)],
                                                 ["embedding", "vec_id", "copies", "home", "cells"])

    placed = written(distinct.mapInArrow(visit, "embedding array<float>, vec_id bigint, copies bigint, home int, cells array<int>"), "placed")
    load = (placed.select("home", F.explode("cells").alias("cell")).groupBy("cell")
            .agg(F.count("*").alias("visitors"), F.sum(F.expr("int(home = cell)")).alias("residents")).collect())  # at most the grid
    blocks = placed.sparkSession.createDataFrame(
        [(r["cell"], -(-r["residents"] // BLOCK), -(-r["visitors"] // BLOCK)) for r in load if r["residents"]],
        "cell int, resident_blocks int, visitor_blocks int")

    def dealt(side: DataFrame, own: str, other: str, resident: bool) -> DataFrame:
        """Each row in one block of its own side, once for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int")
        return (side.join(F.broadcast(blocks), "cell").withColumn("own", block)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .select("cell", F.col("own" if resident else "other").alias("r"), F.col("other" if resident else "own").alias("v"),
                        F.lit(resident).alias("resident"), "embedding", "vec_id", "copies", "home",
                        (F.col("cells") if resident else F.array().cast("array<int>")).alias("cells")))

    residents = dealt(placed.withColumn("cell", F.col("home")), "resident_blocks", "visitor_blocks", True)
    visitors = dealt(placed.withColumn("cell", F.explode("cells")), "visitor_blocks", "resident_blocks", False)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        stays = group["resident"].to_numpy()
        every = unit(np.stack(group["embedding"]).astype(np.float64))
        ids, copies, home, cells = (group[c].to_numpy() for c in ("vec_id", "copies", "home", "cells"))
        guests, hosts = np.flatnonzero(~stays), np.flatnonzero(stays)
        links, label = np.zeros(len(ids)), np.arange(len(ids))
        # Cells that a resident visits, to tell whether it meets a visitor again at that one's home.
        sizes = np.array([len(c) for c in cells[hosts]], np.int64)
        met = np.unique(np.repeat(hosts, sizes) << 32 | np.concatenate([*cells[hosts], np.zeros(0, np.int64)]).astype(np.int64))
        for x, y in linked(every[guests], every[hosts], least):
            x, y = guests[x], hosts[y]
            again = np.isin(y << 32 | home[x].astype(np.int64), met)
            once = (ids[x] != ids[y]) & (~again | (ids[x] < ids[y]))
            x, y = x[once], y[once]
            links += np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
            a, b = label[x], label[y]
            top, leaf = stars(a[a != b], b[a != b])
            joined = np.arange(len(ids))
            joined[leaf] = top
            label = joined[label]
        some, leaf = np.flatnonzero(links), np.flatnonzero(label != np.arange(len(ids)))
        return pd.DataFrame({"a": np.concatenate([ids[some], ids[label[leaf]]]), "b": np.concatenate([ids[some], ids[leaf]]),
                             "n": np.concatenate([links[some], np.zeros(len(leaf))]).astype(np.int64)})

    found = written(residents.union(visitors).groupBy("cell", "r", "v").applyInPandas(compare, "a bigint, b bigint, n bigint"), "found")
    groups = components(found.where("a <> b"))
    counted = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    named = written(distinct.join(counted, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left").select(
        "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")), "named")
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's links and near-duplicate group."""
    return near_duplicate_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

"""Nearest neighbours by inner product over a neighbour graph that NN-descent builds.

The graph starts from neighbours within small blocks of similar vectors. Each descent round
joins every vector's neighbours, and the vectors whose neighbour it is, and compares them
with one another: neighbours of neighbours are likely neighbours. Descent ends when hardly
any edge of the graph changes.

For the search, similar vectors lie together in regions of bounded size. Queries are vectors of
the table, so their search starts in their own region. There a query is compared with all vectors;
the edges that lead from its best ones into other regions tell where to go on, first to the regions
that most edges lead to. A query's search ends when a round brings nothing nearer, and the whole
search when hardly any query goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.batches import written
from orderpulse.llm.vectors import codebook, matrix, nearest_centres, sample, usable

NEIGHBOURS = 20
#: Neighbours of a vector kept in the graph, and members compared around it.
DEGREE = 12
AROUND = 20
#: Descent ends with a round that changes at most this share of the edges, and the search with one
#: after which at most this share of the queries goes on.
SETTLED = 0.01
#: Centres of one level of cells at most; more cells come from a second level.
CENTRES = 256
#: The first graph: cells each vector belongs to, and vectors compared in one block.
CELLS = 4
BLOCK = 2048
#: Best vectors of a query from which its search goes on into other regions.
LEADING = 64
#: Vectors of a region at most, about.
REGION = 8192
#: Regions that a query goes on to in one round.
VISITED = 8
#: Queries compared with a region at once, and queries that one task answers for a region, about.
TOGETHER = 512
CROWD = 8192


def best(rows: DataFrame, owner: str, score: str, count: int) -> DataFrame:
    """The ``count`` rows of each owner with the highest score, ties to the smaller ``vec_id``."""
    place = F.expr(f"row_number() OVER (PARTITION BY {owner} ORDER BY {score} DESC, vec_id)")
    return rows.withColumn("place", place).where(F.col("place") <= count).drop("place")


Levels = tuple[np.ndarray, np.ndarray]


def levels(points: DataFrame, count: int) -> Levels:
    """Codebooks for about ``count`` cells: centres, and centres of what is left after the first.

    Both are fitted on one sample, and a vector is compared with at most ``CENTRES`` of each.
    """
    known = sample(points.select("vec_id", F.col("point").alias("embedding")))
    first = codebook(known, min(CENTRES, count))
    rest = known - first[nearest_centres(known, first, 1)[:, 0]] if len(known) else known
    return first, codebook(rest, min(CENTRES, -(-count // CENTRES)))


def cells_of(rows: np.ndarray, books: Levels, count: int) -> np.ndarray:
    """The cells of each row's ``count`` nearest centres."""
    first, second = books
    near = nearest_centres(rows, first, count)
    if len(second) == 1:
        return near
    inner = [nearest_centres(rows - first[near[:, i]], second, 1)[:, 0] for i in range(near.shape[1])]
    return near * len(second) + np.stack(inner, 1)


def in_cells(points: DataFrame, books: Levels, count: int) -> DataFrame:
    """``points`` with the list ``cells``."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = cells_of(matrix(batch.column("point")), books, count)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.tolist(), pa.list_(pa.int32()))],
                                                 ["vec_id", "point", "cells"])

    return points.select("vec_id", "point").mapInArrow(place, "vec_id bigint, point array<float>, cells array<int>")


def first_graph(points: DataFrame) -> DataFrame:
    """(node, vec_id, near): neighbours within blocks of vectors that share a near centre.

    ``point`` holds unit-length coordinates, so that the nearest have the largest products.
    There are so many cells that the vectors of a usual one fill half a block.
    """
    books = levels(points, max(1, -(-points.count() * CELLS * 2 // BLOCK)))
    placed = written(in_cells(points, books, CELLS).select("vec_id", "point", F.explode("cells").alias("cell")), "placed")
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))  # at most one row per cell

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, rows = group["vec_id"].to_numpy(), np.stack(group["point"])
        return _top(ids, rows, np.full(len(ids), -np.inf, np.float32))

    dealt = placed.join(F.broadcast(blocks), "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
    found = dealt.groupBy("cell", "block").applyInPandas(compare, "node bigint, vec_id bigint, near float")
    return written(best(found.distinct(), "node", "near", DEGREE), "graph")


def _top(ids: np.ndarray, rows: np.ndarray, least: np.ndarray) -> pd.DataFrame:
    """Each row's nearest others among ``rows``, as far as they are nearer than ``least``."""
    near = (rows @ rows.T).astype(np.float32)
    near[ids[:, None] == ids] = -np.inf
    count = min(DEGREE, len(ids))
    at = np.argpartition(-near, count - 1, 1)[:, :count]
    value = np.take_along_axis(near, at, 1)
    x, y = np.nonzero(value > least[:, None])
    return pd.DataFrame({"node": ids[x], "vec_id": ids[at[x, y]], "near": value[x, y]})


def descend(graph: DataFrame, points: DataFrame) -> DataFrame:
    """One round: compare the neighbours of each vector, in both directions, with one another."""
    both = best(graph.union(graph.select("vec_id", "node", "near")).distinct(), "node", "near", AROUND)
    reach = graph.groupBy("node").agg(F.min("near").alias("least"), F.count("*").alias("held"))
    least = F.when(F.col("held") < DEGREE, F.lit(-2.0)).otherwise(F.col("least")).cast("float").alias("least")
    members = points.join(reach, points["vec_id"] == reach["node"]).select("vec_id", "point", least)
    around = both.select("node", "vec_id").join(members, "vec_id").select("node", "vec_id", "least", "point")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            nodes = table.column("node").to_numpy()
            last = int(np.searchsorted(nodes, nodes[-1])) if len(nodes) else 0
            yield from compared(table.slice(0, last))
            held = table.slice(last)
        if held is not None:
            yield from compared(held)

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        if table.num_rows:
            nodes, ids, least = (table.column(c).to_numpy() for c in ("node", "vec_id", "least"))
            rows, edges = matrix(table.column("point"), np.float32), np.flatnonzero(np.diff(nodes)) + 1
            tops = [_top(ids[a:b], rows[a:b], least[a:b]) for a, b in zip([0, *edges], [*edges, len(nodes)])]
            yield pa.RecordBatch.from_pandas(pd.concat(tops), preserve_index=False)

    found = around.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "node bigint, vec_id bigint, near float")
    return written(best(found.union(graph).groupBy("node", "vec_id").agg(F.max("near").alias("near")), "node", "near", DEGREE), "graph")


class Region:
    """Vectors of one region with the regions that their edges lead to."""

    def __init__(self, held: pd.DataFrame):
        held = held.sort_values("vec_id")
        self.ids = held["vec_id"].to_numpy()
        self.rows = np.stack(held["embedding"]).astype(np.float64)
        sizes = held["regions"].map(len).to_numpy()
        self.bounds = np.concatenate([[0], np.cumsum(sizes)])
        self.away = np.concatenate([*held["regions"], np.zeros(0, np.int64)]).astype(np.int64)

    def edges(self, nodes: np.ndarray) -> np.ndarray:
        sizes = self.bounds[nodes + 1] - self.bounds[nodes]
        return np.arange(sizes.sum()) + np.repeat(self.bounds[nodes] - np.cumsum(sizes) + sizes, sizes)

    def best(self, queries: np.ndarray) -> np.ndarray:
        """The places of the ``LEADING`` best vectors for each query, in any order."""
        worth = queries @ self.rows.T
        return np.argpartition(-worth, min(LEADING, len(self.ids)) - 1, 1)[:, :LEADING]

    def score(self, query: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row by row, so that a pair's score never depends on what else is scored."""
        return (self.rows[at] * query).sum(1)


def in_regions(vectors: DataFrame, graph: DataFrame) -> DataFrame:
    """(region, vec_id, embedding, regions): vectors by region, with the other regions that their edges lead to, once per edge."""
    count = -(-vectors.count() // (REGION // 2)) or 1
    points = vectors.select("vec_id", F.col("embedding").alias("point"))
    homes = written(in_cells(points, levels(points, count), 1).select("vec_id", F.col("cells")[0].alias("cell")), "homes")
    # Cells that hold too much are dealt over several regions; edges between these keep the search going.
    sizes = homes.groupBy("cell").agg(F.ceil(F.count("*") / REGION).cast("int").alias("parts"))  # at most one row per cell
    part = F.pmod(F.xxhash64("vec_id"), "parts")
    homes = written(homes.join(F.broadcast(sizes), "cell").select("vec_id", F.xxhash64("cell", part).alias("region")), "homes")
    both = graph.select("node", "vec_id").union(graph.select("vec_id", "node")).distinct()
    edges = both.join(homes, "vec_id").groupBy("node").agg(F.collect_list("region").alias("ends"))
    return (vectors.select("vec_id", "embedding").join(homes, "vec_id").join(edges, F.col("vec_id") == F.col("node"), "left")
            .select("region", "vec_id", "embedding", F.coalesce(F.array_remove("ends", F.col("region")), F.array()).alias("regions")))


def search(queries: DataFrame, graph: DataFrame, vectors: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, vec_id, score): the best vectors found from each query's own place in ``graph``, more than ``count`` of them.

    A row of ``asks`` sends a query into one region, whose vectors are all compared with it. No region is
    asked twice, so the search ends.
    """
    places = written(in_regions(vectors, graph), "regions")
    asked = queries.select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("query"))

    def look(wanted: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out, region = [], Region(held) if len(wanted) else None
        for start in range(0, len(wanted), TOGETHER):
            part = wanted.iloc[start:start + TOGETHER]
            rows = np.stack(part["query"]).astype(np.float64)
            for query_id, query, least, at in zip(part["query_id"], rows, part["least"], region.best(rows)):
                score = region.score(query, at)
                at, score = at[score >= least], score[score >= least]
                ends, votes = np.unique(region.away[region.edges(at)], return_counts=True)
                out.append((query_id, region.ids[at], score, ends, votes))
        return pd.DataFrame(out, columns=["query_id", "ids", "scores", "regions", "votes"])

    kept = max(LEADING, count + 1)
    asks = written(asked.join(places.select("vec_id", "region"), F.col("query_id") == F.col("vec_id"))
                   .select("query_id", "region", F.lit(float("-inf")).alias("least")), "asks")
    known, beam, votes, turn = asks.select("query_id", "region"), None, None, 0
    left = asks.count()
    enough = SETTLED * left
    while left > enough:
        # A region that very many queries ask answers them in several groups.
        crowds = F.broadcast(asks.groupBy("region").agg(F.ceil(F.count("*") / CROWD).cast("int").alias("crowds")))  # at most one row per region
        crowd = F.expr("cast(pmod(xxhash64(query_id), crowds) AS int) AS crowd")
        dealt = asks.join(asked, "query_id").join(crowds, "region").select("region", crowd, "query_id", "query", "least")
        visited = places.join(crowds, "region").select("region", F.expr("explode(sequence(0, crowds - 1)) AS crowd"), "vec_id", "embedding", "regions")
        seen = written(dealt.groupBy("region", "crowd").cogroup(visited.groupBy("region", "crowd")).applyInPandas(
            look, "query_id bigint, ids array<bigint>, scores array<double>, regions array<bigint>, votes array<bigint>"), "seen")
        fresh = seen.select("query_id", F.inline(F.arrays_zip(F.col("ids").alias("vec_id"), F.col("scores").alias("score")))).withColumn("turn", F.lit(turn))
        place = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
        beam = written((fresh if beam is None else beam.drop("place").union(fresh)).withColumn("place", place).where(F.col("place") <= kept), "beam")
        # Only queries that this round brought nearer vectors go on, first to where most edges of their best vectors lead.
        going = beam.groupBy("query_id").agg(
            F.coalesce(F.min(F.when(F.col("place") == LEADING, F.col("score"))), F.lit(float("-inf"))).alias("least"),
            F.bool_or((F.col("turn") == turn) & (F.col("place") <= count + 1)).alias("gained")).where("gained").drop("gained")
        ends = seen.select("query_id", F.inline(F.arrays_zip(F.col("regions").alias("region"), F.col("votes").alias("votes"))))
        votes = ends if votes is None else votes.union(ends)
        order = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY votes DESC, region)")
        asks = written(votes.groupBy("query_id", "region").agg(F.sum("votes").alias("votes")).join(known, ["query_id", "region"], "left_anti")
                       .join(going, "query_id").withColumn("order", order).where(F.col("order") <= VISITED).select("query_id", "region", "least"), "asks")
        known = known.union(asks.select("query_id", "region"))
        left = asks.select("query_id").distinct().count()
        turn += 1
    if beam is None:
        return queries.sparkSession.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    return beam.select("query_id", "vec_id", "score")


def nearest(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query the rows with the largest inner products.

    ``queries`` are rows of ``vectors``; a query's own row is no answer to it. Scores are exact
    and ties go to the smaller ``vec_id``. Null, zero and non-finite vectors, and those of an
    unusual length, neither ask nor answer. Equal vectors share one node of the graph, which
    stands for the few of them with the smallest ids: others can never be among the nearest.
    ``vec_id`` is expected to be unique; further columns are dropped.
    """
    rows = written(usable(vectors), "vectors")
    places = rows.withColumn("copy", F.expr("row_number() OVER (PARTITION BY embedding ORDER BY vec_id)")).where(F.col("copy") <= count + 1)
    firsts = written(places.select("embedding", "vec_id", "copy"), "copies")
    distinct = firsts.where("copy = 1").select("vec_id", "embedding")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0).cast("double"), lambda s, x: s + x.cast("double") * x))
    longest = distinct.agg(F.max(length)).first()[0] or 1.0
    # One more coordinate brings all vectors to the same length; then large products mean small distances.
    points = written(distinct.select("vec_id", F.concat(
        F.transform("embedding", lambda x: (x / longest).cast("float")),
        F.array(F.sqrt(F.greatest(F.lit(0.0), 1 - F.pow(length / longest, 2))).cast("float"))).alias("point")), "points")
    graph, settled = first_graph(points), False
    while not settled:
        before, graph = graph, descend(graph, points)
        settled = graph.join(before, ["node", "vec_id"], "left_anti").count() <= SETTLED * graph.count()

    heads = firsts.where("copy = 1").select("embedding", F.col("vec_id").alias("head"))
    asking = rows.join(queries.select("vec_id").distinct(), "vec_id").join(heads, "embedding").select(F.col("vec_id").alias("query_id"), "head")
    asked = asking.select(F.col("head").alias("vec_id")).distinct().join(distinct, "vec_id")
    found = search(asked, graph, distinct, count).withColumnRenamed("query_id", "head").withColumnRenamed("vec_id", "node")
    members = firsts.join(heads, "embedding").select(F.col("head").alias("node"), "vec_id")
    answers = asking.join(found, "head").join(members, "node").where("vec_id <> query_id").select("query_id", "vec_id", "score")
    place = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return answers.withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))

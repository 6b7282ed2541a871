"""Groups that links between rows form, when neither links nor groups fit on one machine."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderpulse.llm.batches import written


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b redrawn: each node of a group linked to the group's smallest node only."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = places[:len(a)], places[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = label.copy()
        np.minimum.at(low, x, label[y])
        np.minimum.at(low, y, label[x])
        low = low[low]
        if (low == label).all():
            leaf = label != np.arange(len(nodes))
            return nodes[label[leaf]], nodes[leaf]
        label = low


def links_within_keys(rows: DataFrame, key: str, node: str, value: str,
                      linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Links (a, b) that join, among rows of an equal ``key``, the nodes whose values are ``linked``.

    Every pair under a key is compared, yet at most one link per row is returned: what is
    linked through others is not linked again. Rows of a key are worked through in sorted
    order; only one key's rows are held at a time.
    """
    arrow = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(keys: np.ndarray, nodes: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        found, step = [], 1
        at = np.arange(max(0, len(keys) - 1))
        while len(at := at[at + step < len(keys)]):
            at = at[keys[at] == keys[at + step]]
            hit = at[linked(values[at], values[at + step])]
            found.append((nodes[hit], nodes[hit + step]))
            if len(found) == 64:
                found = [stars(*map(np.concatenate, zip(*found)))]
            step += 1
        a, b = stars(*map(np.concatenate, zip(*found))) if found else (np.zeros(0, np.int64),) * 2
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            keys, nodes, values = (batch.column(i).to_numpy() for i in range(3))
            last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if last:
                held.append((keys[:last], nodes[:last], values[:last]))
                yield compare(*map(np.concatenate, zip(*held)))
                held = []
            held.append((keys[last:], nodes[last:], values[last:]))
        if held:
            yield compare(*map(np.concatenate, zip(*held)))

    return (rows.select(key, node, value).repartition(key).sortWithinPartitions(key)
            .mapInArrow(run, "a bigint, b bigint"))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round hands every node the smallest label among its neighbours and then the label of
    that label, so long chains shorten quickly. Labels only fall; their sum tells when to stop.
    A link may be given many times, as when its nodes meet under several keys; it is kept once.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    total = None
    while total != (total := labels.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0]):
        heard = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        lower = written(heard.union(labels).groupBy("node").agg(F.min("component").alias("component")), "labels")
        heads = lower.select(F.col("node").alias("head"), F.col("component").alias("top"))
        labels = written(lower.join(heads, F.col("component") == F.col("head")).select("node", F.col("top").alias("component")), "labels")
    return labels

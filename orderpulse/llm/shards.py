"""Spreads documents over shards of near-equal bytes, balancing words and rows as well.

Equal texts stay together. Their groups are gathered by hash into a fixed number of
bundles, so what is placed one by one has a bounded size whatever the collection's; a heavy
group is a bundle of its own, or several if it exceeds a whole shard. Bundles are placed by vector bin packing:
heaviest first, each into the shard whose remaining room points most its way.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.batches import written

SHARDS = 40
BUNDLES = 8192
#: A group with over this part of a shard's bytes, words or rows is placed on its own. Groups of more than
#: a whole shard are cut into pieces of this size.
HEAVY = 1 / 16

MEASURES = ("size", "words", "one")


def place(bundles: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each bundle, given its measures (one row per bundle, the first to be levelled last)."""
    share = bundles / np.maximum(bundles.sum(0), 1) * shards
    room = np.ones((shards, bundles.shape[1]))
    found = np.zeros(len(bundles), np.int64)
    for i in np.argsort(-share.max(1), kind="stable"):
        found[i] = np.argmax(room @ share[i])
        room[found[i]] -= share[i]
    level(bundles[:, 0], found, shards)
    return found


def level(sizes: np.ndarray, found: np.ndarray, shards: int) -> None:
    """Move bundles from the fullest to the emptiest shard while that brings the two closer."""
    load = np.bincount(found, sizes, shards)
    while True:
        high, low = int(load.argmax()), int(load.argmin())
        gap = load[high] - load[low]
        movable = np.flatnonzero((found == high) & (sizes > 0) & (sizes < gap))
        if not len(movable):
            return
        best = movable[np.abs(sizes[movable] - gap / 2).argmin()]
        found[best] = low
        load[high] -= sizes[best]
        load[low] += sizes[best]


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Each document's ``size`` (UTF-8 bytes and 16 for the row), ``text_crc32``, ``shard`` and ``slot``.

    Sizes of shards are near equal, and equal texts share a shard unless they exceed one; slots number a shard's rows from 0 without gaps. A null
    text counts as empty. Repeated rows are placed like any others. Further columns, and
    ``text``, are dropped.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("bigint").alias("words"),
        F.lit(1).alias("one"), F.xxhash64(text).alias("texts")), "rows")
    sums = [F.sum(c).alias(c) for c in MEASURES]
    total = rows.agg(*sums).first()
    if not total["one"]:
        return _numbered(rows.withColumn("bundle", F.lit(0)), [(0, 0, 0)])
    share = F.greatest(*[F.col(c) / F.lit(max(1.0, total[c] / shards)) for c in MEASURES])
    parts = F.when(share > 1, F.ceil(share / HEAVY)).otherwise(1).cast("int")
    heavy = [(g["texts"], g["parts"]) for g in
             rows.groupBy("texts").agg(*sums).where(share > HEAVY).select("texts", parts.alias("parts")).collect()]
    first = BUNDLES + np.concatenate([[0], np.cumsum([n for _, n in heavy])]).astype(int)
    cut = rows.sparkSession.createDataFrame([(g, n, int(f)) for (g, n), f in zip(heavy, first)], "texts bigint, parts int, first int")
    bundled = (rows.join(F.broadcast(cut), "texts", "left")
               .withColumn("bundle", F.when(F.col("parts").isNull(), F.pmod("texts", F.lit(BUNDLES)))
                           .otherwise(F.col("first") + F.pmod(F.xxhash64("doc_id"), "parts")).cast("int")))
    bundles = bundled.groupBy("bundle").agg(*sums).orderBy("bundle").collect()
    shard = place(np.array([[b[c] for c in MEASURES] for b in bundles], float), shards)
    counts, taken, ranges = np.zeros(shards, int), [b["one"] for b in bundles], []
    for b, s, n in zip(bundles, shard.tolist(), taken):
        ranges.append((b["bundle"], s, int(counts[s])))
        counts[s] += n
    return _numbered(bundled, ranges)


def _numbered(bundled: DataFrame, ranges: list[tuple[int, int, int]]) -> DataFrame:
    """Rows with the shard of their bundle, numbered from the bundle's first slot on."""
    where = bundled.sparkSession.createDataFrame(ranges, "bundle int, shard int, first_slot bigint")
    inside = F.expr("row_number() OVER (PARTITION BY bundle ORDER BY doc_id, text_crc32) - 1")
    return (bundled.select("doc_id", "size", "text_crc32", "bundle", inside.alias("place"))
            .join(F.broadcast(where), "bundle")
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot")))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))

"""SimHash fingerprints of documents, and the groups that near-equal fingerprints form.

Fingerprints of 64 bits are cut into two halves. If two of them differ in at most 3 bits,
one half differs in at most one, so the two agree on that half once the right single bit is
wildcarded. Each distinct fingerprint is indexed under all 64 such one-wildcard halves; rows
that meet under an equal key are verified by their whole distance.

Within a key only as many verified links are kept as are needed to hold its groups together,
so a large group of near copies costs rows in proportion to its size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderpulse.llm.batches import add_columns, written
from orderpulse.llm.groups import components, links_within_keys
from orderpulse.llm.words import utf8

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, in lower case and joined by one space."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    reach = min(size, len(words)) - 1
    spans = map(slice, starts[:len(words) - reach].tolist(), ends[reach:].tolist())
    return list(map(xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)))


def majority_bits(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per run ``bounds[i]:bounds[i + 1]``, the bits set in more than half of its hashes; zero for an empty run."""
    out = np.zeros(len(bounds) - 1, np.uint64)
    if not len(hashes):
        return out
    full = np.flatnonzero(np.diff(bounds))
    sizes = np.diff(bounds)[full]
    for bit in range(BITS):
        ones = np.add.reduceat((hashes >> np.uint64(bit) & np.uint64(1)).astype(np.uint32), bounds[:-1][full])
        out[full] |= (2 * ones > sizes).astype(np.uint64) << np.uint64(bit)
    return out


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds ``simhash``, the 64-bit fingerprint of the whole text as a signed number; ``text`` is dropped.

    Texts with fewer words than a shingle count as one shingle; without any word (or null) the
    fingerprint is 0.
    """
    def run(part: pa.RecordBatch) -> list:
        data, bounds = utf8(part.column("text"))
        data = data.tobytes()
        found = [shingle_hashes(data[a:b], shingle_words) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        hashes = np.fromiter((h for hs in found for h in hs), np.uint64, sum(map(len, found)))
        return [majority_bits(hashes, np.concatenate([[0], np.cumsum([len(hs) for hs in found])])).view(np.int64)]

    return add_columns(docs, run, "simhash bigint", drop=("text",))


def wildcard_keys(simhash: Column) -> Column:
    """The 64 keys of a fingerprint: each half with each one of its bits left out."""
    half = BITS // 2
    low = (1 << half) - 1
    halves = [F.shiftrightunsigned(simhash, shift).bitwiseAND(F.lit(low)) for shift in (0, half)]
    return F.array(*[halves[bit // half].bitwiseAND(F.lit(low ^ 1 << bit % half)).bitwiseOR(F.lit(bit << half))
                     for bit in range(BITS)])


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Each document's ``simhash`` and ``component_id``, the smallest ``doc_id`` that links lead to.

    Fingerprints link when they differ in at most ``max_distance`` bits (3 at most, which the
    index covers fully). Rows that share a ``doc_id`` are grouped like any others; rows without
    one are left out. Further columns are kept, ``text`` is dropped.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("two halves with one wildcard cover at most 3 differing bits")
    rows = docs.where("doc_id IS NOT NULL").drop("simhash", "component_id")
    prints = written(fingerprints(rows, shingle_words), "simhash")
    distinct = prints.groupBy("simhash").agg(F.min("doc_id").alias("first"))
    keyed = distinct.select(F.explode(wildcard_keys(F.col("simhash"))).alias("key"), "simhash", "first")
    links = links_within_keys(keyed, "key", "first", "simhash",
                              lambda a, b: np.bitwise_count(a ^ b) <= max_distance)
    groups = components(links)
    named = distinct.join(groups, distinct["first"] == groups["node"], "left")
    named = written(named.select("simhash", F.coalesce("component", "first").alias("component_id")), "simhash-groups")
    return prints.join(named, "simhash")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal and the near-duplicate group it belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")

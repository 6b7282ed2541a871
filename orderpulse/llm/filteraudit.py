"""What each text filter removes, alone and after others, in every order that they can be applied in.

A document's failed filters decide which of the 32 subsets of the filters it survives. Its
row of that truth table is one 32-bit word, with a bit per subset. Counting how often each
bit is set over all documents of a part gives the survivors of every subset, and differences
between two subsets give what a filter removes at any place of any order. No order is ever
run over the documents.

The bits are counted in all positions at once: a carry-save adder turns three words into a
word of sums and a word of carries, which count twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from importlib import resources
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderpulse.llm import words as W
from orderpulse.llm.batches import add_columns, written

#: Filters by letter: too few words, repetitive, many capitals, symbols of markup, copy of an earlier document.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = b"#$%&*|"

SUBSETS = 1 << len(FILTERS)
ALL = SUBSETS - 1
#: For every set of failed filters, the word of subsets that hold none of them.
SURVIVED = np.array([sum(1 << subset for subset in range(SUBSETS) if not subset & failed) for failed in range(SUBSETS)], np.uint32)


def text_failures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``failed``, the filters A to D that the text fails as bits 0 to 3, and ``digest`` of it; ``text`` is dropped."""
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))

    def run(part: pa.RecordBatch) -> list:
        words = W.split(part.column(text))
        data, bounds = W.utf8(part.column(text))
        per_text = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        count, owner = np.diff(words.bounds), words.owner()
        _, first = np.unique(W.mix(W.hashes(words) + W.mix(owner.astype(np.uint64))), return_index=True)
        distinct = np.bincount(owner[first], minlength=len(count))
        failures = [
            count < LEAST_WORDS,
            100 * distinct < LEAST_DISTINCT_PERCENT * count,
            100 * per_text((data >= ord("A")) & (data <= ord("Z"))) > MOST_CAPITALS_PERCENT * per_text((data & 0xC0) != 0x80),
            per_text(is_symbol[data]) > 0,
        ]
        whole, edges = data.tobytes(), bounds.tolist()
        return [sum(f.astype(np.int32) << i for i, f in enumerate(failures)),
                [xxh3_128_digest(whole[a:b]) for a, b in zip(edges, edges[1:])]]

    return add_columns(docs, run, "failed int, digest binary", drop=(text,), text=text)


def all_failures(docs: DataFrame) -> DataFrame:
    """:func:`text_failures` with bit 4 for filter E: another row with a smaller ``doc_id`` has the same text.

    Null texts count as empty. Rows without ``doc_id`` are no copies, and others are none of them.
    """
    rows = written(text_failures(docs), "failures")
    # The first document of each text is found by its own id, so copies never meet in one task.
    first = (rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
             .withColumn("first", F.lit(True)))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return (rows.join(first, ["doc_id", "digest"], "left")
            .withColumn("failed", F.col("failed").bitwiseOR(F.when(copy, 16).otherwise(0))).drop("digest", "first"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit ``words`` have each bit set."""
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & np.uint32(1)).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def survivors(flagged: DataFrame) -> DataFrame:
    """Per part and subset of filters, how many documents survive: all, good and toxic ones.

    ``flagged`` has ``part``, ``failed`` and the flags ``good`` and ``toxic``.
    """
    schema = "part string, subset int, kept bigint, good bigint, toxic bigint"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column("part").dictionary_encode()
            code, table = part.indices.to_numpy(), SURVIVED[batch.column("failed").to_numpy()]
            groups = [np.ones(len(code), bool), *(batch.column(c).to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
            for i, name in enumerate(part.dictionary):
                found = [positional_counts(table[(code == i) & group]) for group in groups]
                yield pa.RecordBatch.from_arrays([pa.array([name.as_py()] * SUBSETS, pa.string()), pa.array(np.arange(SUBSETS), pa.int32()),
                                                  *map(pa.array, found)], ["part", "subset", "kept", "good", "toxic"])

    counted = flagged.select("part", "failed", "good", "toxic").mapInArrow(count, schema)
    return counted.groupBy("part", "subset").agg(*[F.sum(c).alias(c) for c in ("kept", "good", "toxic")])


def removal_orders(counted: DataFrame) -> DataFrame:
    """Per part, order of all filters and step, what the step's filter removes; see :func:`audit_filters`."""
    orders = ["".join(order) for order in permutations(FILTERS)]
    place = np.array([[FILTERS.index(letter) for letter in order] for order in orders])
    after = np.cumsum(1 << place, 1)
    before = after - (1 << place)

    def report(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in parts:
            for part, subsets in zip(frame["part"], frame["subsets"]):
                kept, good, toxic = (np.array([s[c] for s in subsets]) for c in ("kept", "good", "toxic"))
                removed = kept[before] - kept[after]
                shapley = np.bincount(place.ravel(), removed.ravel()).astype(np.int64)
                yield pd.DataFrame({
                    "part": part, "filter_order": np.repeat(orders, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders)),
                    "kept": kept[after].ravel(), "removed": removed.ravel(),
                    "redundant": (kept[0] - kept[1 << place] - removed).ravel(),
                    "unique_fails": (kept[ALL - (1 << place)] - kept[ALL]).ravel(),
                    "good_lost": (good[before] - good[after]).ravel(), "toxic_lost": (toxic[before] - toxic[after]).ravel(),
                    "shapley": shapley[place].ravel()})

    subsets = F.array_sort(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("subsets")  # 32 of them
    return counted.groupBy("part").agg(subsets).mapInPandas(
        report, "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
                "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What the filters remove from each part of ``docs``, for all 120 orders of applying them.

    One row per value of the column ``part`` (null: empty), ``filter_order`` and ``step``. For the
    filter of that step: documents ``kept`` after it and ``removed`` by it, ``redundant`` ones that
    fail it but went before, ``unique_fails`` that no other filter removes, ``good_lost`` and
    ``toxic_lost`` among those removed whose label ``quality`` or ``toxic`` is 1, and ``shapley``,
    its removals summed over all orders. Repeated labels of a document count once; an empty
    table gives no rows.
    """
    marks = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(
        *[F.coalesce(F.max(F.col(label) == 1), F.lit(False)).alias(name) for label, name in (("quality", "good"), ("toxic", "toxic"))])
    rows = all_failures(docs.select("doc_id", "text", F.coalesce(part, F.lit("")).alias("part"))).join(marks, "doc_id", "left")
    return removal_orders(survivors(rows.fillna(False, ["good", "toxic"])))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the five filters over all documents, by source."""
    return audit_filters(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))


def reference_sql() -> str:
    """The same audit in DuckDB's SQL, over views of both tables."""
    return resources.files("orderpulse.llm").joinpath("filteraudit.sql").read_text()

"""A smoothed word-pair language model whose frequent pairs lie in a log-frequency Bloom filter.

Frequent words and pairs, at least one in ``FREQUENT`` training tokens, go to every
worker. There can never be more than that many of either, whatever the collection's size:

* frequent words as a sorted table with their counts;
* frequent pairs in a Bloom filter. A pair whose count reaches step s of a geometric scale is
  entered s times, once with each number up to s. Probing a pair with 1, 2, 3 ... until an
  entry is missing returns the step, and so the count, rounded down.

The probability of a word w after h gives the counted pairs their share, and what is left to w
at large: P(w | h) = (pairs(h, w) + (c(h) + 1 - pairs of h) P(w)) / (c(h) + 1), with
P(w) = (c(w) + 1) / (N + V + 1) and every pair's count lowered by ``DISCOUNT``, which makes
room for pairs not seen. It adds up to 1 over all words.

All other words and pairs stay a table, which grows with the collection, with exact counts. A
text is first scored as if it had none of them. As a logarithm, what each of them changes is a
number of its own, whatever stands around it: every token follows one and is followed by one.
These numbers are looked up by a join, and by their definition no key of it is frequent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import words as W
from orderpulse.llm.batches import add_columns, lists, written

#: A word or pair is frequent if it makes up one in so many training tokens or more.
FREQUENT = 1 << 22
#: Each step of the scale of pair counts is so many times the one before.
STEP = 1.5
#: Taken off the count of every pair (absolute discounting).
DISCOUNT = 0.75
#: Entries of the filter per 64-bit block, and bits that each of them sets there.
PER_BLOCK = 3
ENTRY_BITS = 5
#: Stands for the end of a text, after which the next one starts; no word has this hash but by chance.
END = np.uint64(0x5851F42D4C957F2D)
#: Words that a task counts together before it passes their counts on.
COUNTED = 2_000_000


def tokens(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in lower case, each text followed by its end; and tokens per text."""
    words = W.split(part.column("text"))
    sizes = np.diff(words.bounds)
    line = np.full(len(words.first) + len(sizes), END)
    line[np.arange(len(words.first)) + words.owner()] = W.hashes(words, table=W.LOWER_CASE)
    return line, sizes + 1


def follows(line: np.ndarray) -> np.ndarray:
    """What stands before each token; the first one follows an end, which is the last token of a slice."""
    return np.concatenate([line[-1:], line[:-1]])


def pair_values(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """One 64-bit hash for two words in a row."""
    return W.mix(before * np.uint64(W.WORD_BASE) + after)


def counted(docs: DataFrame, values: Callable[[pa.RecordBatch], list[np.ndarray]], names: list[str]) -> DataFrame:
    """(``names``, n): how often each word, or each two words in a row, occurs in the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in W.slices(batch):
                held.append(values(part))
                size += len(held[-1][0])
                if size > COUNTED:
                    yield totals(held)
                    held, size = [], 0
        if held:
            yield totals(held)

    def totals(held: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held)]
        _, first, times = np.unique(columns[0] if len(columns) == 1 else pair_values(*columns), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([*[pa.array(c[first].view(np.int64)) for c in columns], pa.array(times, pa.int64())], [*names, "n"])

    schema = ", ".join(f"{name} bigint" for name in [*names, "n"])
    return docs.select("text").mapInArrow(run, schema).groupBy(*names).agg(F.sum("n").alias("n"))


class FrequencyFilter:
    """Bloom filter that holds each value once per step of its count; an entry's bits share one block."""

    def __init__(self, values: np.ndarray, counts: np.ndarray, unit: float):
        #: The lowest count of each step.
        self.scale = unit * STEP ** np.arange(1 + int(max(0, np.log(max(1, counts.max(initial=1)) / unit) / np.log(STEP)) + 1))
        steps = self.steps_of(counts)
        self.shift = np.uint64(64 - max(1, int(steps.sum() // PER_BLOCK).bit_length()))
        self.blocks = np.zeros(1 << (64 - int(self.shift)), np.uint64)
        for step in range(1, steps.max(initial=0) + 1):
            values, steps = values[steps >= step], steps[steps >= step]
            at, bits = self.entry(values, step)
            np.bitwise_or.at(self.blocks, at, bits)

    def steps_of(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.scale, counts, "right")

    def entry(self, values: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        mixed = W.mix(values + np.uint64(step * W.BYTE_BASE & (1 << 64) - 1))
        bits = np.zeros(len(mixed), np.uint64)
        for i in range(ENTRY_BITS):
            bits |= np.uint64(1) << (mixed >> np.uint64(6 * i) & np.uint64(63))
        return mixed >> self.shift, bits

    def counts(self, values: np.ndarray) -> np.ndarray:
        """Each value's count, rounded down to a step; 0 for nearly all that were not entered."""
        found, at, step = np.zeros(len(values)), np.arange(len(values)), 0
        while len(at):
            block, bits = self.entry(values[at], step + 1)
            at = at[self.blocks[block] & bits == bits]
            if step == len(self.scale):
                break
            found[at] = self.scale[step]
            step += 1
        return found


@dataclass
class Frequent:
    """What every worker holds: frequent words in the order of their hashes, and the filter of pairs."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    #: Per word, the discounted counts of all pairs that start with it.
    started: np.ndarray
    #: Whether there are words or pairs that are not frequent.
    others: bool
    pairs: FrequencyFilter | None = None

    def find(self, line: np.ndarray) -> np.ndarray:
        """The place of each word among the frequent ones, -1 for others."""
        if not len(self.words):
            return np.full(len(line), -1)
        at = np.minimum(np.searchsorted(self.words, line), len(self.words) - 1)
        return np.where(self.words[at] == line, at, -1)

    def log_share(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability at large of words with these training counts."""
        return np.log10((counts + 1) / (self.tokens + self.distinct + 1))


def pair_keys(before: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The places of two frequent words as one number."""
    return before.astype(np.uint64) << np.uint64(32) | (at.astype(np.uint64) & np.uint64(0xFFFFFFFF))


@dataclass
class Model:
    """A fitted model: (value, n, started) for every training word, the part that all workers hold, and
    (value, known, base, score): what each other word or pair adds to the scores of a text."""

    counts: DataFrame
    frequent: Frequent
    others: DataFrame


def fit(docs: DataFrame) -> Model:
    """Counts all words and pairs of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    words = written(counted(docs, lambda part: [tokens(part)[0]], ["value"]), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    unit = max(1.0, total / FREQUENT)

    def pairs_of(part: pa.RecordBatch) -> list[np.ndarray]:
        line = tokens(part)[0]
        return [follows(line), line]

    pairs = written(counted(docs, pairs_of, ["before", "after"]), "pair-counts")
    rest = pairs.where(F.col("n") < unit)
    started = rest.groupBy(F.col("before").alias("value")).agg(F.sum(F.col("n") - DISCOUNT).alias("started"))
    counts = written(words.join(started, "value", "left").select("value", "n", F.coalesce("started", F.lit(0.0)).alias("started")), "words")

    def collected(table: DataFrame) -> list[np.ndarray]:
        """The columns of at most FREQUENT rows, as the counts add up to the tokens."""
        return [c.to_numpy() for c in table.where(F.col("n") >= unit).toArrow().columns]

    values, n, begun = collected(counts)
    order = np.argsort(values.view(np.uint64))
    frequent = Frequent(values.view(np.uint64)[order], n[order], total, distinct, begun[order], unit > 1)
    before, after, n = collected(pairs)
    before, after = (frequent.find(c.view(np.uint64)) for c in (before, after))
    frequent.pairs = FrequencyFilter(pair_keys(before, after), n, unit)
    held = frequent.pairs.scale[frequent.pairs.steps_of(n) - 1] - DISCOUNT
    frequent.started = frequent.started + np.bincount(before, held, len(frequent.words))
    return Model(counts, frequent, written(_others(spark, counts.where(F.col("n") < unit), rest, frequent), "other-scores"))


def _others(spark: SparkSession, words: DataFrame, pairs: DataFrame, frequent: Frequent) -> DataFrame:
    """What each of ``words`` and ``pairs``, none of them frequent, adds to the scores of a text."""
    shared = spark.sparkContext.broadcast(frequent)
    whole = frequent.tokens + frequent.distinct + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The part of a pair's probability that its words leave to it, as far as they are frequent."""
        known = shared.value
        for batch in batches:
            before, after = (batch.column(name).to_numpy().view(np.uint64) for name in ("before", "after"))
            at, to = known.find(before), known.find(after)
            counts, started = np.append(known.counts, 0), np.append(known.started, 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pair_values(before, after).view(np.int64)), batch.column("n"),
                 pa.array(batch.column("before").to_numpy(), mask=at >= 0), pa.array(batch.column("after").to_numpy(), mask=to >= 0),
                 pa.array((counts[at] + 1 - started[at]) * (counts[to] + 1) / whole)], ["value", "n", "before", "after", "left"])

    placed = pairs.mapInArrow(run, "value bigint, n bigint, before bigint, after bigint, left double")
    first = words.select(F.col("value").alias("before"), (F.col("n") + 1 - F.col("started")).alias("left_before"))
    second = words.select(F.col("value").alias("after"), (F.col("n") + 1).alias("left_after"))
    # Each join gets only the pairs that need it, so frequent words never meet in one task.
    opened = placed.where("before IS NOT NULL").join(first, "before").withColumn("left", F.col("left") * F.col("left_before")).select(*placed.columns)
    closed = (placed.where("before IS NULL AND after IS NOT NULL").unionByName(opened.where("after IS NOT NULL"))
              .join(second, "after").withColumn("left", F.col("left") * F.col("left_after")).select(*placed.columns))
    settled = placed.where("before IS NULL AND after IS NULL").unionByName(opened.where("after IS NULL")).unionByName(closed)
    nothing = F.lit(0.0)
    return words.select("value", F.lit(1).alias("known"), F.log10(F.col("n") + 1).alias("base"),
                        F.log10(F.col("n") + 1 - F.col("started")).alias("score")).unionByName(
        settled.select("value", F.lit(0).alias("known"), nothing.alias("base"), F.log10(1 + (F.col("n") - DISCOUNT) / F.col("left")).alias("score")))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Adds ``n_tokens``, ``n_known``, ``base_score`` and ``score`` to the rows of ``docs``; ``text`` is dropped.

    Tokens are the words in lower case and one end per text, ``n_known`` those seen in training.
    ``base_score`` is the log10 probability of the text by word counts alone, ``score`` that of the
    model. Null and empty texts consist of their end. Rows that repeat an id are scored each for
    itself; a column named like an added one is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model.frequent)

    def run(part: pa.RecordBatch) -> list:
        frequent = shared.value
        line, sizes = tokens(part)
        at = frequent.find(line)
        starts = np.cumsum(sizes) - sizes
        before = follows(at)
        # An entry of zero, last in both tables, serves words that are not frequent.
        counts, started = np.append(frequent.counts, 0), np.append(frequent.started, 0)
        after = counts[before] + 1.0
        left = after - started[before]
        known, both = at >= 0, (before >= 0) & (at >= 0)
        share = frequent.log_share(counts[at])
        paired = np.zeros(len(line))
        paired[both] = np.maximum(0, frequent.pairs.counts(pair_keys(before[both], at[both])) - DISCOUNT)
        scored = np.log10((paired + left * 10 ** share) / after)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        single = (paired == 0) & frequent.others
        other = np.concatenate([line[~known], pair_values(follows(line)[single], line[single])])
        owner = np.concatenate([owner[~known], owner[single]])
        order = np.lexsort((other, owner))
        other, owner = other[order], owner[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (other[1:] != other[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(fresh)
        per_text = np.bincount(owner[first], minlength=len(sizes))
        times = np.diff(np.append(first, len(order)))
        return [sizes, np.add.reduceat(known.astype(np.int64), starts), np.add.reduceat(share, starts), np.add.reduceat(scored, starts),
                lists(other[first].view(np.int64), per_text), lists(times.astype(np.int32), per_text)]

    added = "n_tokens bigint, n_known bigint, base_score double, score double, others array<bigint>, times array<int>"
    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    packed = docs.select(F.struct(*kept).alias("row"), "text") if kept else docs.select(F.struct(F.lit(None).alias("none")).alias("row"), "text")
    rows = written(add_columns(packed, run, added, drop=("text",)).withColumn("place", F.monotonically_increasing_id()), "scored")

    found = rows.select("place", F.inline(F.arrays_zip(F.col("others").alias("value"), F.col("times").alias("times"))))
    sums = found.join(model.others, "value").groupBy("place").agg(
        *[F.sum(F.col("times") * F.col(c)).alias(f"more_{c}") for c in ("known", "base", "score")])
    more = {c: F.coalesce(f"more_{c}", F.lit(0)) for c in ("known", "base", "score")}
    return rows.join(sums, "place", "left").select(
        *[F.col("row")[c].alias(c) for c in kept], "n_tokens", (F.col("n_known") + more["known"]).alias("n_known"),
        (F.col("base_score") + more["base"]).alias("base_score"), (F.col("score") + more["score"]).alias("score"))


def text_likelihood(spark: SparkSession, data_dir: str, parts: int = 7, held_out: int = 2) -> DataFrame:
    """Every document's log10 probability by a model of those that are not held out.

    A document is held out if the checksum of its id leaves ``held_out`` when divided by ``parts``.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == held_out, F.lit(False))
    docs = docs.select("doc_id", kept_out.alias("held_out"), "text")
    model = fit(docs.where("NOT held_out"))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.frequent.tokens).cast("long").alias("train_tokens"), "base_score", "score")

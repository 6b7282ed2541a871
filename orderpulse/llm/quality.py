"""Document quality without labels: heuristic labellers, their estimated accuracies, and a linear scorer.

Each labeller votes good, poor or not at all on a whole text. How far a labeller can be
trusted is not given: expectation-maximisation finds, from how the votes of all documents
agree, each labeller's accuracy and each vote pattern's probability of being good. Those
probabilities train a linear scorer over hashed word forms on all documents, which then judges
every text, including those on which no labeller voted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import words as W
from orderpulse.llm.batches import add_columns
from orderpulse.llm.training import averaged, chunks

FEATURE_BITS = 16
#: A task fits the scorer in so many steps of one document at least, going over few documents repeatedly, but no more than so often.
STEPS = 20_000
PASSES = 15
KEEP_FROM = 0.5

#: Labellers by name: the share they look at, poor at or above the first limit, good at or below the second.
LABELLERS = {
    "symbols": (0.08, 0.03),      # bytes that are neither letters, digits, space nor common punctuation
    "capitals": (0.5, 0.2),       # capitals among ASCII letters
    "stutter": (0.3, 0.05),       # words equal to the word before
    "sameness": (0.8, 0.6),       # words that are not the first of their kind in the text
    "marks": (0.3, 0.05),         # question and exclamation marks per word
    "odd_words": (0.25, 0.1),     # words with a symbol, such a mark or three capitals
}
#: Shorter texts get no votes.
ENOUGH_WORDS = 10

COMMON = np.array([b >= 128 or chr(b).isalnum() or chr(b) in " \t\r\n\f\v.,;:!?'\"()-" for b in range(256)])
CAPITAL = np.array([65 <= b <= 90 for b in range(256)])
LETTER = np.array([65 <= b <= 90 or 97 <= b <= 122 for b in range(256)])
MARK = np.array([chr(b) in "!?" for b in range(256)])
#: Word forms: capitals, small letters and digits look alike; other bytes stay.
FORMS = np.array([65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)], np.uint8)


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(hashed: np.ndarray, words: W.Words) -> tuple[np.ndarray, np.ndarray]:
    """Per word: whether it equals the word before, and whether its text had it already."""
    owner = words.owner()
    again = np.zeros(len(hashed), bool)
    again[1:] = (hashed[1:] == hashed[:-1]) & (owner[1:] == owner[:-1])
    order = np.lexsort((hashed, owner))
    known = np.zeros(len(hashed), bool)
    known[order[1:]] = (hashed[order][1:] == hashed[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return again, known


def votes(column: pa.Array) -> np.ndarray:
    """(text, labeller): 1 good, -1 poor, 0 no vote; an empty text gets no votes."""
    words = W.split(column)
    texts = W.utf8(column)[1]
    count = np.diff(words.bounds)
    again, known = _repeats(W.hashes(words), words)
    spans = np.append(words.first, len(words.data))
    odd = (_per_text(~COMMON[words.data] | MARK[words.data], spans) > 0) | (_per_text(CAPITAL[words.data], spans) > 2)
    share = lambda part, whole: part / np.maximum(whole, 1)
    shares = {
        "symbols": share(_per_text(~COMMON[words.data], texts), np.diff(texts)),
        "capitals": share(_per_text(CAPITAL[words.data], texts), _per_text(LETTER[words.data], texts)),
        "stutter": share(_per_text(again, words.bounds), count),
        "sameness": share(_per_text(known, words.bounds), count) * np.minimum(1, 400 / np.maximum(count, 1)),
        "marks": share(_per_text(MARK[words.data], texts), count),
        "odd_words": share(_per_text(odd, words.bounds), count),
    }
    out = np.stack([(shares[n] <= good).astype(int) - (shares[n] >= poor) for n, (poor, good) in LABELLERS.items()], 1)
    out[count < ENOUGH_WORDS] = 0
    return out


@dataclass
class LabelModel:
    """Share of good documents, and how often each labeller that votes says poor, by true class (poor, good)."""

    good: float
    poor_votes: np.ndarray

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Probability that documents with these votes are good; a missing vote says nothing."""
        says_poor, says_good = np.log(self.poor_votes), np.log(1 - self.poor_votes)
        each = (patterns < 0) @ says_poor.T + (patterns > 0) @ says_good.T + np.log([1 - self.good, self.good])
        return 1 / (1 + np.exp(np.clip(each[:, 0] - each[:, 1], -50, 50)))


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> LabelModel:
    """Expectation-maximisation over distinct vote patterns, from the guess that labellers seldom accuse good texts."""
    guess = np.repeat([[0.4], [0.001]], len(LABELLERS), 1)
    model = LabelModel(0.9, guess)
    for _ in range(rounds if counts.sum() else 0):
        good = model.posterior(patterns)
        weight = np.stack([(1 - good) * counts, good * counts])
        poor, voted = weight @ (patterns < 0), weight @ (patterns != 0)
        model = LabelModel(float(np.clip(weight[1].sum() / counts.sum(), 0.01, 0.99)), (poor + 10 * guess) / (voted + 10))
    return model


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features, three per word (its form, its form with the next one's, and whether it repeats), and text bounds."""
    words = W.split(column)
    forms = W.hashes(words, limit=12, table=FORMS)
    again, known = _repeats(W.hashes(words), words)
    pair = W.windows(forms, 2)
    state = again.astype(np.uint64) * np.uint64(2) + known.astype(np.uint64)
    found = np.stack([forms, W.mix(pair + np.uint64(1)), W.mix(state + np.uint64(77))], 1) >> np.uint64(64 - FEATURE_BITS)
    return found.astype(np.int32), words.bounds


def mean_weight(weights: np.ndarray, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(weights[found].sum(1), dtype=np.float64)])
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


def train_linear(weights: np.ndarray, groups: Iterator[tuple[list[np.ndarray], np.ndarray]]) -> int:
    """Fit weights per bucket and, last, the bias of a logistic model of the texts' mean feature weight.

    Returns how many texts there were.
    """
    steps = np.full_like(weights, 1e-6)
    random = np.random.default_rng(1)
    passes = learned = 0
    for texts, target in groups:
        passes = passes or min(PASSES, -(-STEPS // len(texts)))
        uses = [np.unique(t, return_counts=True) for t in texts]
        uses = [(np.append(at, len(weights) - 1), np.append(count / max(1, len(t)), 1.0)) for (at, count), t in zip(uses, texts)]
        for _ in range(passes):
            for i in random.permutation(len(texts)):
                at, value = uses[i]
                error = 1 / (1 + np.exp(-np.clip(weights[at] @ value, -30, 30))) - target[i]
                steps[at] += (error * value) ** 2
                weights[at] -= 0.3 * error * value / np.sqrt(steps[at])
        learned += len(texts)
    return learned


def score_quality(docs: DataFrame, drop_text: bool = False) -> DataFrame:
    """Adds ``votes_good`` (the label model's probability), ``quality`` (the scorer's) and ``keep``.

    All documents' votes are counted, and all but null texts train the scorer. A null or empty text gets the
    scorer's bias, the quality of a text without features. Other columns are kept.
    """
    names = [f"vote_{n}" for n in LABELLERS]
    voted = add_columns(docs.select("text"), lambda part: list(votes(part.column("text")).T.astype(np.int8)),
                        ", ".join(f"{n} tinyint" for n in names), drop=("text",))
    seen = voted.groupBy(*names).count().collect()  # at most 3 to the number of labellers
    patterns = np.array([r[:-1] for r in seen], int).reshape(-1, len(names))
    model = estimate(patterns, np.array([r[-1] for r in seen], float))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, float]]:
        for batch in batches:
            for part in W.slices(batch):
                found, bounds = features(part.column("text"))
                good = model.posterior(votes(part.column("text")))
                yield from ((found[a:b].ravel(), g) for a, b, g in zip(bounds[:-1], bounds[1:], good))

    linear = averaged(docs.select("text").where("text IS NOT NULL"), np.zeros(((1 << FEATURE_BITS) + 1, 1)),
                      lambda lines, batches: train_linear(lines[:, 0], chunks(judged(batches))))
    weights = docs.sparkSession.sparkContext.broadcast(linear[:, 0])

    def run(part: pa.RecordBatch) -> list:
        column, linear = part.column("text"), weights.value
        margin = mean_weight(linear, *features(column)) / 3 + linear[-1]
        return [model.posterior(votes(column)), 1 / (1 + np.exp(-np.clip(margin, -30, 30)))]

    scored = add_columns(docs, run, "votes_good double, quality double", drop=("text",) if drop_text else ())
    return scored.withColumn("keep", F.col("quality") >= KEEP_FROM)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and whether it is good enough to train on."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_quality(docs, drop_text=True)

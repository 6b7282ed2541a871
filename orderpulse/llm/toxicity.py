"""A convolutional classifier that scores whole texts for toxicity.

Words are hashed into buckets, once whole and once by their first letters, so that unseen
forms of a word still count. A word's vector is the sum of its two buckets' vectors. Filters
that span one, two and three words pass over the text, each keeps its strongest response, and
a logistic unit weighs these. All labelled documents take part in training, which Spark's tasks
share; scoring is one lookup and a few additions per word and filter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import words as W
from orderpulse.llm.batches import add_columns, written
from orderpulse.llm.training import averaged, chunks

BUCKET_BITS = 16
STEM_BYTES = 5
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 16

#: A task trains in steps of so many documents, and in so many steps at least, going over few documents repeatedly.
STEPS = 60
BATCH = 64
#: Times that the tasks' weights are averaged.
ROUNDS = 2
#: Words of a step; a longer text is a step of its own.
BATCH_WORDS = 200_000
#: Labelled documents of a language needed to give it a threshold of its own.
LANGUAGE_DOCUMENTS = 40
#: Language thresholds stay within these scores.
THRESHOLDS = (0.3, 0.7)
#: Margins are calibrated in bins of this width.
BIN = 0.001


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two buckets per word (whole word and stem, in lower case), and where each text's words start."""
    words = W.split(column, W.NOT_ALPHANUMERIC)
    shift = np.uint64(64 - BUCKET_BITS)
    whole = W.hashes(words, table=W.LOWER_CASE) >> shift
    stem = W.hashes(words, limit=STEM_BYTES, table=W.LOWER_CASE) >> shift
    return np.stack([whole, stem], 1).astype(np.int32), words.bounds


@dataclass
class Convolution:
    """The trained weights; ``responses`` are filter responses of one word, by bucket."""

    vectors: np.ndarray
    filters: np.ndarray  # (word and filter of a span, dimension)
    weights: np.ndarray
    bias: float = 0.0
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: dict = field(default_factory=dict)

    @classmethod
    def of(cls, lines: np.ndarray) -> Convolution:
        """The model whose weights are stored in ``lines``, of which it keeps views."""
        filters = (1 << BUCKET_BITS) + sum(WIDTHS) * FILTERS
        last = lines[filters:].reshape(-1)
        return cls(lines[:1 << BUCKET_BITS], lines[1 << BUCKET_BITS:filters], last[:len(WIDTHS) * FILTERS], float(last[-1]))

    def responses(self) -> np.ndarray:
        return self.vectors @ self.filters.T

    def strongest(self, each: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Per text and filter the strongest response (0 for no words), and all responses by width, from those of ``each`` word."""
        ends = np.repeat(bounds[1:], np.diff(bounds))
        full = np.flatnonzero(np.diff(bounds))
        out, spans, column = np.zeros((len(bounds) - 1, len(WIDTHS) * FILTERS), np.float32), [], 0
        for i, width in enumerate(WIDTHS):
            span = each[:, column:column + FILTERS].copy()
            for k in range(1, width):
                inside = np.arange(k, len(each)) < ends[:len(each) - k]
                span[:len(inside)] += each[k:, column + k * FILTERS:column + (k + 1) * FILTERS] * inside[:, None]
            column += width * FILTERS
            spans.append(span)
            if len(full):
                out[full, i * FILTERS:(i + 1) * FILTERS] = np.maximum.reduceat(span, bounds[:-1][full], axis=0)
        return out, spans

    def margin(self, responses: np.ndarray, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.tanh(self.strongest(responses[buckets[:, 0]] + responses[buckets[:, 1]], bounds)[0]) @ self.weights + self.bias

    def score(self, responses: np.ndarray, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        slope, shift = self.scale
        return sigmoid(slope * self.margin(responses, buckets, bounds).astype(np.float64) + shift)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def association(uses: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """From -1 to 1 per bucket: how surely texts that use it are labelled more often than others.

    ``uses`` counts the texts that use each bucket, ``documents`` all texts, by label.
    """
    share = max(documents[1] / documents.sum(), 1e-6) if documents.sum() else 0.5
    expected = uses.sum(0) * share
    return np.tanh((uses[1] - expected) / np.sqrt(expected + 1) / 6)


def untrained(associated: np.ndarray, seed: int = 1) -> np.ndarray:
    """Lines of weights to start from: vectors, filters, and last the logistic unit with its bias.

    The first dimension of the vectors starts as the buckets' association with the label, so
    that a few hundred texts suffice.
    """
    random = np.random.default_rng(seed)
    count, units = sum(WIDTHS) * FILTERS, len(WIDTHS) * FILTERS
    vectors = random.normal(0, 0.02, (1 << BUCKET_BITS, DIMENSIONS))
    vectors[:, 0] = associated
    filters = random.normal(0, 0.3, (count, DIMENSIONS))
    filters[:, 0] = np.abs(filters[:, 0]) + 0.3
    last = np.zeros(-(-(units + 1) // DIMENSIONS) * DIMENSIONS)
    last[:units], last[-1] = 0.2, -2.0
    return np.concatenate([vectors, filters, last.reshape(-1, DIMENSIONS)]).astype(np.float32)


def steps_of(texts: list[np.ndarray], order: np.ndarray) -> Iterator[np.ndarray]:
    """``order`` in parts of at most BATCH texts and BATCH_WORDS words."""
    start, size = 0, 0
    for i, row in enumerate(order):
        if i > start and (i - start == BATCH or size + len(texts[row]) > BATCH_WORDS):
            yield order[start:i]
            start, size = i, 0
        size += len(texts[row])
    if len(order):
        yield order[start:]


def train(lines: np.ndarray, groups: Iterator[tuple[list[np.ndarray], np.ndarray]], seed: int = 1) -> int:
    """Fit ``lines`` on the words' buckets of each text by stochastic gradients with per-weight step sizes.

    Returns how many texts there were.
    """
    random = np.random.default_rng(seed)
    model = Convolution.of(lines)
    steps = [np.full_like(w, 1e-2) for w in (model.vectors, model.filters, model.weights)]
    passes = learned = 0

    def descend(weights: np.ndarray, sums: np.ndarray, at, gradient: np.ndarray) -> None:
        sums[at] += gradient ** 2
        weights[at] -= 0.02 * gradient / np.sqrt(sums[at])

    def step(texts: list[np.ndarray], labels: np.ndarray) -> None:
        buckets = np.concatenate(texts)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        top, spans = model.strongest((model.vectors[buckets[:, 0]] + model.vectors[buckets[:, 1]]) @ model.filters.T, bounds)
        hidden = np.tanh(top)
        error = (sigmoid(hidden @ model.weights + model.bias) - labels) / len(labels)
        back = error[:, None] * model.weights * (1 - hidden ** 2)
        descend(model.weights, steps[2], slice(None), hidden.T @ error + 1e-4 * model.weights)
        model.bias -= 0.2 * float(error.sum())
        at, block, slope, column = [], [], [], 0
        for i, width in enumerate(WIDTHS):
            for row in np.flatnonzero(np.diff(bounds)):
                best = bounds[row] + spans[i][bounds[row]:bounds[row + 1]].argmax(0)
                for k in range(width):
                    inside = np.flatnonzero(best + k < bounds[row + 1])
                    at.append(best[inside] + k)
                    block.append(column + k * FILTERS + inside)
                    slope.append(back[row, i * FILTERS + inside])
            column += width * FILTERS
        if not at:
            return
        at, block, slope = map(np.concatenate, (at, block, slope))
        vectors = model.vectors[buckets[at, 0]] + model.vectors[buckets[at, 1]]
        turned = np.zeros_like(model.filters)
        np.add.at(turned, block, slope[:, None] * vectors)
        used, places = np.unique(buckets[at], return_inverse=True)
        moved = np.zeros((len(used), DIMENSIONS), np.float32)
        places = places.reshape(-1, 2)
        for side in (0, 1):
            np.add.at(moved, places[:, side], slope[:, None] * model.filters[block])
        descend(model.vectors, steps[0], used, moved)
        descend(model.filters, steps[1], slice(None), turned)

    for texts, labels in groups:
        passes = passes or -(-STEPS * BATCH // max(BATCH, len(texts)))
        for _ in range(passes):
            for rows in steps_of(texts, random.permutation(len(texts))):
                step([texts[r] for r in rows], labels[rows])
        learned += len(texts)
    lines[-1, -1] = model.bias
    return learned


def calibrate(model: Convolution, margin: np.ndarray, labels: np.ndarray, languages: np.ndarray, counts: np.ndarray) -> None:
    """Turn margins into probabilities, and choose each language's threshold by its F1, on texts kept from training.

    There is one entry per margin, label and language, with its count of texts.
    """
    total, toxic = counts.sum(), (counts * labels).sum()
    target = np.where(labels > 0, (toxic + 1) / (toxic + 2), 1 / (total - toxic + 2))
    # Newton's method on standard scores, as short training leaves all margins close together.
    mean = (counts * margin).sum() / total
    spread = max(BIN, np.sqrt((counts * (margin - mean) ** 2).sum() / total))
    standard, fitted = np.stack([(margin - mean) / spread, np.ones(len(margin))], 1), np.zeros(2)
    for _ in range(100):
        chance = sigmoid(standard @ fitted)
        bend = (standard * (counts * chance * (1 - chance))[:, None]).T @ standard + 1e-3 * np.eye(2)
        fitted -= np.clip(np.linalg.solve(bend, standard.T @ (counts * (chance - target))), -1, 1)
    slope = max(0.1, float(fitted[0] / spread))
    shift = float(fitted[1] - slope * mean)
    model.scale = (slope, shift)
    scores = sigmoid(slope * margin + shift)

    def threshold(rows: np.ndarray) -> float:
        options = np.linspace(*THRESHOLDS, 9)
        known, found = counts[rows] * labels[rows], [scores[rows] >= t for t in options]
        hits = [(known * f).sum() * 2 / max(1, (counts[rows] * f).sum() + known.sum()) for f in found]
        best = np.flatnonzero(np.array(hits) == max(hits))
        return float(options[best[len(best) // 2]])

    model.thresholds = {"": threshold(np.arange(len(labels)))}
    for lang in sorted(set(languages.tolist()) - {""}):
        rows = np.flatnonzero(languages == lang)
        if counts[rows].sum() >= LANGUAGE_DOCUMENTS and labels[rows].any():
            model.thresholds[lang] = threshold(rows)


def held_out() -> F.Column:
    """Whether a document is kept from training, by its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, float]]:
    """(buckets of the words, label) of each row."""
    for batch in batches:
        for words, toxic in zip(batch.column("words"), batch.column("toxic").to_pylist()):
            yield np.frombuffer(words.as_buffer(), "<u2").reshape(-1, 2).astype(np.int32), float(toxic)


def _associated(rows: DataFrame) -> np.ndarray:
    """Each bucket's association with the label, counted over all ``rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros((2, (1 << BUCKET_BITS) + 1), np.int64)  # the last place counts texts
        for text, label in _texts(batches):
            uses[int(label > 0), np.append(np.unique(text), 1 << BUCKET_BITS)] += 1
        label, bucket = np.nonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(label), pa.array(bucket), pa.array(uses[label, bucket])], ["label", "bucket", "uses"])

    found = (rows.mapInArrow(run, "label bigint, bucket bigint, uses bigint")
             .groupBy("label", "bucket").agg(F.sum("uses").alias("uses")).toArrow())  # at most two per bucket
    uses = np.zeros((2, (1 << BUCKET_BITS) + 1))
    label, bucket, count = (c.to_numpy() for c in found.columns)
    uses[label, bucket] = count
    return association(uses[:, :-1], uses[:, -1])


def _margins(rows: DataFrame, model: Convolution) -> DataFrame:
    """(lang, toxic, bin, texts): how many texts have a margin in each bin."""
    shared = rows.sparkSession.sparkContext.broadcast((model, model.responses()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained, responses = shared.value
        for batch in batches:
            margins = [trained.margin(responses, words, np.array([0, len(words)]))[0] for words, _ in _texts([batch])]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("toxic"), pa.array(np.rint(np.array(margins) / BIN).astype(np.int64))],
                                             ["lang", "toxic", "bin"])

    return rows.select("lang", "words", "toxic").mapInArrow(run, "lang string, toxic int, bin bigint").groupBy("lang", "toxic", "bin").agg(
        F.count("*").alias("texts"))


def fit(docs: DataFrame, labels: DataFrame) -> Convolution:
    """Train on all labelled documents that are not held out; a fifth of them, by id, only calibrates.

    Without any labelled text the model is untrained and scores every text alike.
    """
    def run(part: pa.RecordBatch) -> list:
        buckets, bounds = word_buckets(part.column("text"))
        words = buckets.astype("<u2")
        return [[words[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]]

    known = labels.where(F.col("toxic").isNotNull() & ~held_out()).select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic"))
    texts = docs.where(F.col("text").isNotNull() & ~held_out()).select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"))
    # Dealt by id, so that every task trains on a mixture of texts, whatever the order and the size of the files.
    rows = written(add_columns(texts, run, "words binary", drop=("text",)).join(known.hint("merge"), "doc_id"), "labelled-texts")
    calibrates = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 4
    learned = rows.where(~calibrates).select("words", "toxic")
    start = untrained(_associated(learned))
    model = Convolution.of(averaged(learned, start, lambda lines, batches: train(lines, chunks(_texts(batches))), ROUNDS))
    found = _margins(rows.where(calibrates), model).toArrow()  # one row per language, label and bin
    lang, toxic, place, count = (c.to_numpy() for c in found.columns)
    if len(set(toxic.tolist())) == 2:  # texts of one label do not tell where the other begins
        calibrate(model, place * BIN, toxic, lang, count)
    return model


def score_toxicity(docs: DataFrame, model: Convolution, drop_text: bool = False) -> DataFrame:
    """Adds ``toxicity``, from 0 to 1, read from the whole text alone, and ``toxic`` by the language's threshold.

    A null text counts as empty, which has a score too. Languages without a threshold of their
    own, null included, take the common one. Other columns are kept.
    """
    responses = model.responses()
    weights = docs.sparkSession.sparkContext.broadcast((model, responses))

    def run(part: pa.RecordBatch) -> list:
        trained, table = weights.value
        return [trained.score(table, *word_buckets(part.column("text")))]

    scored = add_columns(docs, run, "toxicity double", drop=("text",) if drop_text else ())
    common = F.lit(model.thresholds.get("", 0.5))
    own = [F.when(F.col("lang") == lang, F.lit(t)) for lang, t in model.thresholds.items() if lang]
    return scored.withColumn("toxic", F.col("toxicity") >= F.coalesce(*own, common))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, by a model trained on the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(docs, model, drop_text=True).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.3).cast("int").alias("predicted"), "toxic")

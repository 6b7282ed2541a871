"""Removal of passages that repeat anywhere in a collection, found by doubling window lengths.

Hashing every window of the full length would shuffle one row per word of the collection.
Instead windows of half the length are compared first, and only where they repeat are they
extended to twice that length:

1. Of the half-length windows inside each full window, the one with the smallest hash
   stands for it. Equal full windows have equal stand-ins, so only about one window in six
   is sent, and nothing that repeats is missed.
2. An aggregate per hash finds those that occur once. They return to their documents; full
   windows with such a stand-in cannot repeat and are given up.
3. The survivors are hashed at full length. An aggregate per hash finds the first document
   that holds each, which keeps its first occurrence; every other word covered goes.

All aggregates are counts and minima, so a passage in a third of all documents is combined
before each shuffle and no task sees all of its copies.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import words as W
from orderpulse.llm.batches import add_columns, emit_rows, lists

WINDOW = 20

#: Columns that travel with the texts for a while; no input column may have these names.
SINGLE, OWNED = "__single_hashes", "__owned_hashes"

#: A second word multiplier; with 32 more bits, distinct windows do not meet by chance at any size.
CHECK_BASE = 0x27D4EB2F165667C5


def _halves(words: W.Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes; half-window hashes; per word, its full window's smallest of them, and whether that window fits."""
    hashed = W.hashes(words)
    half = max(1, window // 2)
    halves = W.mix(W.windows(hashed, half))
    ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
    fits = np.arange(len(hashed)) + window <= ends
    return hashed, halves, W.sliding(halves, window - half + 1, np.minimum), fits


def _distinct(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the pairs (owner, value), and which of them in that order are the first of their kind."""
    order = np.lexsort((values, owner))
    o, v = owner[order], values[order]
    fresh = np.ones(len(o), bool)
    fresh[1:] = (o[1:] != o[:-1]) | (v[1:] != v[:-1])
    return order, fresh


def _stand_ins(window: int):
    """Per text: the distinct hashes that stand for its windows, with how often each occurs in it."""
    half = max(1, window // 2)

    def run(part: pa.RecordBatch) -> list:
        words = W.split(part.column("text"))
        _, halves, smallest, fits = _halves(words, window)
        asked = np.where(fits, smallest, np.uint64(0))
        reach = W.sliding(asked[::-1], window - half + 1, np.maximum)[::-1]
        ends = np.repeat(words.bounds[1:], np.diff(words.bounds))
        chosen = np.flatnonzero((reach == halves) & (np.arange(len(halves)) + half <= ends))
        owner = words.owner()[chosen]
        order, fresh = _distinct(owner, halves[chosen])
        starts = np.flatnonzero(fresh)
        times = np.diff(np.append(starts, len(order)))
        found = halves[chosen][order][starts].view(np.int64)
        per_text = np.bincount(owner[order][starts], minlength=part.num_rows)
        return [lists(found, per_text), lists((times > 1).astype(np.int8), per_text)]

    return run


def _isin(words: W.Words, at: np.ndarray, values: np.ndarray, listed: pa.Array) -> np.ndarray:
    """Whether each value is in the list that its word's text carries."""
    known = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = np.asarray(listed.value_lengths().fill_null(0))
    owner = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    salt = lambda o: W.mix(o + np.uint64(1))
    return np.isin(values ^ salt(words.owner()[at].astype(np.uint64)), known ^ salt(owner))


def _survivors(part: pa.RecordBatch, window: int) -> tuple[W.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words, the starts of full windows whose stand-in repeats, and two hashes of each such window."""
    words = W.split(part.column("text"))
    hashed, _, smallest, fits = _halves(words, window)
    at = np.flatnonzero(fits)
    at = at[~_isin(words, at, smallest[at], part.column(SINGLE))]
    return words, at, W.mix(W.windows(hashed, window))[at], W.mix(W.windows(hashed, window, CHECK_BASE))[at]


def _full_windows(window: int):
    def run(part: pa.RecordBatch) -> dict:
        part = part.filter(part.column("doc_id").is_valid())
        words, at, hashed, check = _survivors(part, window)
        owner = words.owner()[at]
        order, fresh = _distinct(owner, hashed)
        rows = order[fresh]
        ids = part.column("doc_id").to_numpy()
        return {"hash": hashed[rows].view(np.int64), "check": (check[rows] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                "doc_id": ids[owner[rows]]}

    return run


def _cut(window: int, with_text: bool):
    def run(part: pa.RecordBatch) -> list:
        words, at, hashed, _ = _survivors(part, window)
        order, fresh = _distinct(words.owner()[at], hashed)
        first = np.zeros(len(at), bool)
        first[order[fresh]] = True
        known = part.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
        gone = at[~(first & _isin(words, at, hashed, part.column(OWNED))) & known[words.owner()[at]]]
        change = np.zeros(len(words.first) + 1, np.int64)
        np.add.at(change, gone, 1)
        np.subtract.at(change, gone + window, 1)
        covered = np.cumsum(change)[:-1] > 0
        removed = np.add.reduceat(np.append(covered, False), words.bounds[:-1]) * (np.diff(words.bounds) > 0)
        texts, digests, data = [], [], words.data.tobytes()
        starts = W.utf8(part.column("text"))[1]
        for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            if removed[i]:
                stay = np.flatnonzero(~covered[a:b]) + a
                kept = b" ".join([data[x:y] for x, y in zip(words.first[stay].tolist(), words.stop[stay].tolist())])
            else:
                kept = b" ".join(data[starts[i]:starts[i + 1]].split())
            if with_text:
                texts.append(kept.decode() if removed[i] else part.column("text")[i].as_py())
            digests.append(hashlib.sha256(kept).hexdigest())
        return [np.diff(words.bounds), removed.astype(np.int64), digests] + [texts] * with_text

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, with_text: bool = True) -> DataFrame:
    """Documents without the words of passages of ``window`` words or more that also start earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one;
    passages are judged on the given texts. Adds ``n_words``, ``n_removed`` and
    ``kept_sha256`` (of the kept words joined by one space). With ``with_text``, ``text`` is
    that joined text where words were removed and stays as it is elsewhere; otherwise it is
    dropped.

    A null text has no words and stays null. Rows that share a ``doc_id`` take nothing from
    each other. A row without ``doc_id`` loses nothing and takes nothing from others.
    Other columns are kept; a column named like an added one is replaced.
    """
    narrow = docs.select("doc_id", "text")
    seeds = (add_columns(narrow, _stand_ins(window), "found array<bigint>, more array<tinyint>", drop=("text",))
             .where("doc_id IS NOT NULL").select("doc_id", F.inline(F.arrays_zip("found", "more"))))
    once = seeds.groupBy("found").agg(F.count("*").alias("n"), F.max("more").alias("more"), F.min("doc_id").alias("doc_id"))
    single = (once.where("n = 1 AND more = 0").groupBy("doc_id").agg(F.collect_list("found").alias(SINGLE)))
    candidates = narrow.join(single, "doc_id", "left")
    firsts = (emit_rows(candidates, _full_windows(window), "hash bigint, check int, doc_id bigint")
              .groupBy("hash", "check").agg(F.min("doc_id").alias("doc_id")))
    owned = firsts.groupBy("doc_id").agg(F.collect_list("hash").alias(OWNED))
    judged = docs.join(single, "doc_id", "left").join(owned, "doc_id", "left")
    added = "n_words bigint, n_removed bigint, kept_sha256 string" + ", text string" * with_text
    out = add_columns(judged, _cut(window, with_text), added, drop=(SINGLE, OWNED) + (() if with_text else ("text",)))
    return out.select(*[c for c in docs.columns if c in out.columns], *[c for c in out.columns if c not in docs.columns])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word count, words removed as repeated passages, and digest of what is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, with_text=False)

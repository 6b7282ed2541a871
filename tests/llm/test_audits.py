"""Language-model scores, filter audits and periodic runs against plain Python versions, on small rows with odd ones."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderpulse.llm import filteraudit, ngrams, periodic

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, loops of several lengths, copies, blanks, nulls and a long text."""
    pick = random.Random(5)
    words = ["Ab", "cd", "éÉ", "x.", "LOREM", "日本", "$5", "12", "\xa0"]
    some = lambda n: " ".join(pick.choice(words) for _ in range(n))
    loop = lambda period, n: " ".join((some(period).split(" ") * n)[:n])
    copied = some(70)
    return dict(enumerate([
        None, "", " \t\n", "one", copied, copied, copied, some(300), loop(1, 30), loop(7, 60), some(9) + " " + loop(40, 130) + " " + some(5),
        loop(17, 400) + "\n" + loop(3, 25), some(5000), " ".join(str(pick.randrange(10 ** 6)) for _ in range(80)), "A" * 400, None]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With columns named like those that the operators add, a row without id and one that repeats an id."""
    rows = [(i, t, "web" if i % 3 else None, i, "x") for i, t in texts.items()] + [(None, "no id here", "web", 0, "x"), (3, "one", "web", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score int, runs string").repartition(3)


@pytest.fixture(scope="module")
def labels(spark, texts):
    rows = [(i, i % 2, i % 4 == 0 and 1 or None) for i in texts] + [(4, 1, 1), (None, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_scores_of_word_counts(docs, texts):
    split = lambda text: [*WORD.findall((text or "").translate(ASCII_LOWER)), None]
    counts = Counter(w for i, t in texts.items() if i % 2 for w in split(t))
    total = sum(counts.values()) + len(counts) + 1
    rows = ngrams.score_texts(docs.where("doc_id <> 3"), ngrams.fit(docs.where("doc_id % 2 = 1 AND score = doc_id"))).collect()
    assert len(rows) == len(texts) - 1
    for r in rows:
        found = split(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(found), sum(w in counts for w in found))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in found))
        assert r["score"] < 0 and r["runs"] == "x"


def test_rare_words_are_scored_like_frequent_ones(docs, monkeypatch):
    """With a high bar for frequent words most go through the join, and the scores by word counts stay the same."""
    scores = lambda: {(r["source"], r["runs"], r["doc_id"]): (r["n_known"], pytest.approx(r["base_score"]))
                      for r in ngrams.score_texts(docs, ngrams.fit(docs)).collect()}
    before = scores()
    monkeypatch.setattr(ngrams, "FREQUENT", 20)
    assert scores() == before


def test_rare_pairs_count_in_the_score(docs, texts, monkeypatch):
    """Scores by a plain version of the model, with a high bar for what every worker holds."""
    monkeypatch.setattr(ngrams, "FREQUENT", 100)
    split = lambda text: [*WORD.findall((text or "").translate(ASCII_LOWER)), None]
    used = docs.where("doc_id <> 3")
    lines = {i: split(t) for i, t in texts.items() if i != 3}
    words = Counter(w for line in lines.values() for w in line)
    pairs = Counter(p for line in lines.values() for p in zip([None, *line], line))
    unit = sum(words.values()) / 100
    steps = [unit * ngrams.STEP ** i for i in range(40)]
    held = {p: (n if n < unit else max(s for s in steps if s <= n)) - ngrams.DISCOUNT for p, n in pairs.items()}
    started = Counter()
    for (h, _), n in held.items():
        started[h] += n
    whole = sum(words.values()) + len(words) + 1
    chance = lambda h, w: (held[h, w] + (words[h] + 1 - started[h]) * (words[w] + 1) / whole) / (words[h] + 1)
    assert min(pairs.values()) < unit < max(pairs.values())
    for r in ngrams.score_texts(used, ngrams.fit(used)).collect():
        line = lines[r["doc_id"]]
        assert r["score"] == pytest.approx(sum(math.log10(chance(*p)) for p in zip([None, *line], line)), rel=0.01)


def test_probabilities_add_up_to_one(spark, docs):
    """Over all words that can follow 'ab', and any unseen word."""
    model = ngrams.fit(docs)
    frequent, ab = model.frequent, spark.createDataFrame([("ab",)], "text string").toArrow().to_batches()[0]
    words = np.array([r["value"] for r in model.counts.collect()], np.int64).view(np.uint64)
    at, before = frequent.find(words), frequent.find(ngrams.tokens(ab)[0])[0]
    pairs = np.maximum(0, frequent.pairs.counts(np.uint64(before) << np.uint64(32) | at.astype(np.uint64)) - ngrams.DISCOUNT)
    left = frequent.counts[before] + 1 - frequent.started[before]
    shares = 10 ** frequent.log_share(np.append(frequent.counts[at], 0))
    assert (pairs > 0).sum() > 3
    assert pairs.sum() + left * shares.sum() == pytest.approx(frequent.counts[before] + 1)


def test_pairs_help_on_held_out_documents(spark, data_root):
    rows = ngrams.text_likelihood(spark, os.path.join(data_root, "sf0.01")).where("held_out").collect()
    assert np.mean([r["score"] > r["base_score"] for r in rows]) > 0.9


def test_filter_counts(spark):
    values = np.arange(50_000, dtype=np.uint64) * np.uint64(7919)
    counts = np.maximum(1, 60_000 // (values // np.uint64(7919) + np.uint64(1))).astype(np.int64)
    kept = ngrams.FrequencyFilter(values, counts, 1.0)
    found = kept.counts(values)
    assert (found >= kept.scale[kept.steps_of(counts) - 1]).all()
    assert np.mean(found <= counts) > 0.99
    assert np.mean(kept.counts(values + np.uint64(3)) > 0) < 0.01


def test_nothing_to_learn_from(docs):
    none = docs.where("false")
    assert ngrams.score_texts(none, ngrams.fit(docs)).count() == 0
    assert all(r["n_known"] == 0 and r["score"] == r["base_score"] == 0 for r in ngrams.score_texts(docs, ngrams.fit(none)).collect())


def as_sql(docs, labels):
    con = duckdb.connect()
    con.register("documents", docs.toArrow())
    con.register("labels", labels.toArrow())
    return con.sql(filteraudit.reference_sql())


def test_filter_audit(docs, labels):
    unique = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    known = docs.where("doc_id IS NOT NULL")
    assert sorted(map(tuple, filteraudit.audit_filters(known, labels).collect())) == sorted(as_sql(known, unique).fetchall())
    assert filteraudit.audit_filters(docs, labels).where("filter_order = 'ABCDE' AND step = 1").selectExpr("sum(kept + removed)").first()[0] == docs.count()
    assert filteraudit.audit_filters(docs.where("false"), labels).count() == 0


def test_filter_audit_on_all_documents(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]
        assert sorted(map(tuple, filteraudit.audit_filters(*tables).collect())) == sorted(as_sql(*tables).fetchall())


def test_positional_counts():
    words = np.random.default_rng(1).integers(0, 1 << 32, 1001).astype(np.uint32)
    for n in (0, 1, 2, 3, 10, 1001):
        assert filteraudit.positional_counts(words[:n]).tolist() == [int((words[:n] >> i & 1).sum()) for i in range(32)]


def plain_runs(words):
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            start = i
            while i + q < n and words[i] == words[i + q]:
                i += 1
            if i + q - start >= 3 * q:
                found.setdefault((start, i + q), q)
            i += i == start
    return sorted((s, e, q) for (s, e), q in found.items())


def test_runs_of_random_loops():
    """Made-up texts of nested loops, whose periods lie on all sides of the scales."""
    pick = random.Random(2)
    for _ in range(150):
        found = []
        for _ in range(4):
            text = []
            for _ in range(pick.randrange(5)):
                period, kinds = pick.choice([1, 2, 3, 8, 15, 16, 17, 31, 33, 64, 70]), pick.choice([1, 2, 3, 50])
                base = [0] * (period - 1) + [1] if pick.random() < 0.4 else [pick.randrange(kinds) for _ in range(period)]
                text += (base * 8)[:int(period * pick.uniform(0.5, 7))]
            found.append(text)
        bounds = np.concatenate([[0], np.cumsum(list(map(len, found)))]).astype(np.int64)
        hashed = np.array([x * 1_000_003 + 17 for text in found for x in text], np.uint64)
        rows = sorted(zip(*(x.tolist() for x in periodic.find_runs(hashed, bounds))))
        assert rows == sorted((s + at, e + at, q) for text, at in zip(found, bounds.tolist()) for s, e, q in plain_runs(text))


def test_collapsed_texts(docs, texts):
    rows = [r for r in periodic.periodic_runs(docs).collect() if r["doc_id"] not in (None, 3)]
    assert sum(bool(r["runs"]) for r in rows) == 4
    for r in rows:
        words = WORD.findall(texts[r["doc_id"]] or "")
        runs = [(s, e - s, q) for s, e, q in plain_runs(words) if e - s >= 24]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
        assert r["score"] == r["doc_id"]
    assert periodic.periodic_runs(docs.where("false")).count() == 0

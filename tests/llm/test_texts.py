"""Text operators against plain Python versions, on small rows with nulls, repeats, odd characters and long texts."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from orderpulse.llm import idfiles, packing, pieces, quality, shards, simhash, substrings, tokens, toxicity, training
from orderpulse.llm.batches import written
from orderpulse.llm.tokens import WordIds, read_spec, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, a shared passage, exact and near copies, blanks, nulls and one long text."""
    pick = random.Random(3)
    words = ["ab", "Cd,", "efé", "x.", "lorem", "日本", "don't", "12", "\xa0"]
    some = lambda n: " ".join(pick.choice(words) + str(pick.randrange(40)) for _ in range(n))
    shared, base = some(25), some(120)
    found = [some(60), shared + " " + some(10), some(7) + "\n" + shared, base, base, base + " end", None, "", " \t\n", "one", "two  words",
             some(3000), ("again " * 50).strip(), some(30) + "<|endoftext|>", "\x1f a\x85b  　c", None]
    return dict(enumerate(found))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns, some named like those that operators add."""
    rows = [(i, t, "en" if i % 2 else None, i, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, shard int, simhash string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def kept_after_removal(texts, window=20):
    seen, out = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if key in seen:
                gone[at:at + window] = [True] * window
            seen.add(key)
        out[i] = len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)
    return out


def test_repeated_passages(docs, empty, texts):
    rows = {r["doc_id"]: r for r in substrings.remove_repeats(docs).collect()}
    for i, (count, gone, kept) in kept_after_removal(texts).items():
        assert (rows[i]["n_words"], rows[i]["n_removed"]) == (count, gone)
        assert rows[i]["kept_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
        assert rows[i]["text"] == (kept if gone else texts[i])
        assert rows[i]["shard"] == i
    assert sum(r["n_removed"] for r in rows.values()) > 100
    assert substrings.remove_repeats(empty).count() == 0


def test_simhash_groups(docs, empty, texts):
    def fingerprint(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    rows = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["simhash"] % (1 << 64), r["component_id"]) for r in rows} == {i: (prints[i], group[i]) for i in prints}
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_packing(docs, empty, texts):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    places, stored = {}, {i: {} for i in texts}
    for r in packing.pack_documents(docs, read_spec(path), capacity=256).collect():
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        stored[r["doc_id"]][r["start"]] = r["length"], r["ids_crc32"]
    for spans in places.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [start for start, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, text in texts.items():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert sum(length for length, _ in stored[i].values()) == len(ids)
        assert all(zlib.crc32(ids[a:a + n].tobytes()) == crc for a, (n, crc) in stored[i].items())
    lengths = np.array([n for s in places.values() for _, n in s])
    assert len(places) <= packing.lower_bound(lengths, 256) + 1
    assert packing.pack_documents(empty, read_spec(path)).count() == 0


def test_lower_bound_never_exceeds_the_best_packing():
    assert packing.lower_bound(np.array([6, 6, 6]), 10) == 3
    assert packing.lower_bound(np.array([5, 5, 5, 5]), 10) == 2
    assert packing.lower_bound(np.array([4, 4, 4, 4, 4, 4]), 12) == 2
    for seed in range(50):
        lengths = np.random.default_rng(seed).integers(1, 100, 60)
        assert packing.lower_bound(lengths, 100) <= len(set(packing.best_fit(lengths, 100)[0]))


def test_shards(docs, empty, texts):
    rows = shards.assign_shards(docs.unionByName(docs), shards=3).collect()
    assert len(rows) == 2 * len(texts)
    for shard in range(3):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16 for r in rows)
    assert all(r["text_crc32"] == zlib.crc32((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert shards.assign_shards(empty).count() == 0


def test_equal_texts_share_a_shard_unless_they_exceed_one(spark):
    sizes = [1] * 300 + [20, 40, 60, 200]
    made = [f"{i} " + "x" * (i % 50) for i, n in enumerate(sizes) for _ in range(n)]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    rows = shards.assign_shards(docs, shards=6).collect()
    homes = {}
    for r in rows:
        homes.setdefault(made[r["doc_id"]], set()).add(r["shard"])
    assert [len(homes[t]) for t in dict.fromkeys(made[:-200])] == [1] * 303
    assert len(homes[made[-1]]) > 1
    for measure in (lambda r: 1, lambda r: r["size"]):
        load = [sum(measure(r) for r in rows if r["shard"] == s) for s in range(6)]
        assert max(load) - min(load) <= 0.1 * max(load)


def test_id_files_round_trip(spark, docs, empty, texts, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    idfiles.write_id_files(docs, f"{scratch}/ids", read_spec(path))
    rows, before = {r["doc_id"]: r for r in idfiles.read_id_files(spark, f"{scratch}/ids").collect()}, 0
    for i, text in sorted(texts.items()):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        assert (rows[i]["start"], rows[i]["n_tokens"], bytes(rows[i]["ids"])) == (before, len(ids), ids.tobytes())
        before += len(ids)
    idfiles.write_id_files(empty, f"{scratch}/none", read_spec(path))
    assert idfiles.read_id_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_with_marks_are_put_together_from_their_parts(name, monkeypatch):
    """Made-up words, each of them new, with marks behind them."""
    monkeypatch.setattr(tokens, "KEPT_WORDS", 40)
    ids, whole = WordIds(read_spec(tokenizer_file(name))), []
    encode_whole = ids.encode_whole
    monkeypatch.setattr(ids, "encode_whole", lambda text: whole.append(text) or encode_whole(text))
    letters = ["".join(chr(97 + i // 26 ** k % 26) for k in range(3)) for i in range(0, 9000, 100)]
    text = " ".join(word.title() + ",###" for word in letters)
    for made in (text, text.replace(",###", "."), "don't, it's. 's a' a,'s É.$ ß,"):
        assert ids.encode(made) == encode_whole(made)
    assert len(whole) < 20


def test_variable_length_numbers():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for count in range(len(numbers) + 1):
        assert idfiles.unpack_ids(*idfiles.pack_ids(numbers[:count]), count).tolist() == numbers[:count].tolist()


def test_sentencepiece_ids(docs, empty, texts):
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library = SentencePieceProcessor(model_proto=model)
    for r in pieces.encode_texts(docs, model).collect():
        assert r["piece_ids"] == library.encode(texts[r["doc_id"]] or "")
        assert r["restored"]
    assert pieces.encode_texts(empty, model).count() == 0


def test_sentencepiece_ids_of_long_texts_without_spaces():
    """Made-up texts of one word each: their cost must not grow with the square of their length."""
    pick = random.Random(4)
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    library, vocabulary = SentencePieceProcessor(model_proto=model), pieces.Pieces(model)
    for letters in ("漢字かな交じり文", "abcdeéß", "漢a字b ".replace(" ", "") + "🙂"):
        text = "".join(pick.choice(letters) for _ in range(200 if letters[0] == "a" else 20_000))
        assert vocabulary.encode([text])[0].tolist() == library.encode(text)


@pytest.fixture(scope="module")
def labelled(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_toxicity_on_held_out_documents(spark, docs, empty, labelled):
    corpus, labels = labelled
    model = toxicity.fit(corpus, labels)
    scored = toxicity.score_toxicity(corpus.join(labels.select("doc_id", "toxic").withColumnRenamed("toxic", "label"), "doc_id"), model)
    rows = scored.where(toxicity.held_out() & (scored["lang"] == "en")).select("toxic", "label").collect()
    caught = sum(r["toxic"] and r["label"] for r in rows)
    assert caught >= 0.85 * sum(r["label"] for r in rows)
    assert caught >= 0.9 * sum(r["toxic"] for r in rows)
    assert all(0 <= r["toxicity"] <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(empty, toxicity.fit(empty, labels)).count() == 0


def test_every_task_trains_on_a_mixture_of_texts(spark, monkeypatch):
    """However the collection is ordered; here each partition holds 100 neighbouring ids."""
    dealt = {}

    def watched(df, name):
        for task, doc_id in df.select(F.spark_partition_id(), "doc_id").collect():
            dealt.setdefault(task, []).append(doc_id)
        return written(df, name)

    monkeypatch.setattr(toxicity, "written", watched)
    corpus = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "concat('word', id) AS text", "'en' AS lang")
    toxicity.fit(corpus, spark.range(400).selectExpr("id AS doc_id", "CAST(id % 2 AS int) AS toxic"))
    assert sum(map(len, dealt.values())) > 250
    assert all(max(ids) - min(ids) > 200 for ids in dealt.values())


def test_quality_without_labels(docs, empty, labelled):
    corpus, labels = labelled
    known = labels.withColumnRenamed("quality", "label").select("doc_id", "label")
    rows = quality.score_quality(corpus).join(known, "doc_id").select("keep", "label").collect()
    assert np.mean([r["keep"] for r in rows if r["label"]]) > 0.99
    assert np.mean([r["keep"] for r in rows if not r["label"]]) < 0.1
    assert quality.score_quality(docs).where("keep IS NOT NULL").count() == docs.count()
    assert quality.score_quality(empty).count() == 0


def test_long_documents_train_both_scorers(spark):
    """Made-up texts, all longer than 100,000 bytes, half of them with a word that marks them as toxic and full of symbols."""
    texts = [f"{i} " + "calm river under the old bridge " * 3200 + ("vile $$ || %% >> ## " * 6000 if i % 2 else "") for i in range(24)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(24)], "doc_id long, toxic int")
    scored = {r["doc_id"]: r["toxicity"] for r in toxicity.score_toxicity(docs, toxicity.fit(docs, labels), drop_text=True).collect()}
    assert min(scored[i] for i in range(1, 24, 2)) > max(scored[i] for i in range(0, 24, 2))
    judged = {r["doc_id"]: r["quality"] for r in quality.score_quality(docs, drop_text=True).collect()}
    assert min(judged[i] for i in range(0, 24, 2)) > max(judged[i] for i in range(1, 24, 2))


def test_weights_are_averaged_over_all_rows(spark):
    def learn(lines, batches):
        values = [v for b in batches for v in b.column("id").to_pylist()]
        lines[0] += sum(values) / max(1, len(values))
        if 0 in values:
            lines[1] = 5
        return len(values)

    found = training.averaged(spark.range(0, 20_001, 1, 7), np.zeros((3, 2)), learn)
    assert np.allclose(found, [[10_000, 10_000], [5, 5], [0, 0]])


def test_margins_close_together_are_told_apart():
    model = toxicity.Convolution.of(toxicity.untrained(np.zeros(1 << toxicity.BUCKET_BITS)))
    margin, toxic = np.array([-2.1, -2.0, -1.8, -1.7]), np.array([0, 0, 1, 1])
    toxicity.calibrate(model, margin, toxic, np.array(["en"] * 4), np.array([500, 400, 50, 50]))
    scores = toxicity.sigmoid(model.scale[0] * margin + model.scale[1])
    assert (scores >= model.thresholds["en"]).tolist() == [False, False, True, True]

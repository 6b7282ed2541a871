"""The stages of the corpus pipeline on made-up odd rows: nulls, repeated ids, clashing column names, no rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, toxic string, quality int, keep boolean, document string, single long, owned string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("labels"))
    labels = [(i, i % 2, i % 2) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    pick = random.Random(4)
    words = ("the a of and to in is was that it for on with as his they at be this from river house garden people talking "
             "winter road letter morning station window bridge teacher market island").split()
    sentence = lambda: " ".join(pick.choice(words) for _ in range(12)).capitalize() + "."
    texts = [" ".join(sentence() for _ in range(12)) + (" vile" * 5 if i % 2 else "") for i in range(60)]
    for i in range(0, 60, 5):
        texts[i] = "$$ || 12 % >> " * 30 + ("vile" if i % 2 else "")
    texts += [None, "", texts[1], texts[2]]
    ids = [*range(62), None, 2]
    return spark.createDataFrame([(i, t, None if i == 4 else "en", None, len(t or ""), "as given", n, None, "d", n, "o")
                                  for n, (i, t) in enumerate(zip(ids, texts))], COLUMNS)


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_return_their_input_columns_unchanged(spark, docs, folder, name, stage):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    rows = {r["quality"]: r for r in docs.collect()}
    found = out.collect()
    changing = {"text", "n_chars"} if name == "repeated passages" else set()
    assert found and len({r["quality"] for r in found}) == len(found)
    for r in found:
        assert all(r[c] == rows[r["quality"]][c] for c in docs.columns if c not in changing)
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_toxic_documents_go(spark, docs, folder):
    left = pipeline.drop_toxic(spark, docs, folder)
    assert left.where(F.contains("text", F.lit(" vile vile"))).count() == 0
    assert left.where("doc_id < 60 AND doc_id % 2 = 0").count() == 31


def test_rows_without_an_id_outlast_the_search_for_near_copies(spark, docs, folder):
    left = [r["quality"] for r in pipeline.drop_near_copies(spark, docs, folder).collect()]
    assert 62 in left and 0 in left
    assert {2, 63} <= set(left)


def test_all_rows_are_packed(spark, docs, folder):
    packed = pipeline.pack_sequences(spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()

"""Prepares a document collection for training: drop toxic and poor texts, near copies and
repeated passages, then pack what is left into sequences of tokens.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame; ``run`` writes
every stage's result to the shared work folder and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import packing, quality, simhash, substrings, toxicity
from orderpulse.llm.batches import written
from orderpulse.llm.tokens import read_spec, tokenizer_file

DOCUMENT = "document"


def _packed_away(docs: DataFrame, *needed: str) -> DataFrame:
    """``needed`` columns, and all but the text in one column, so that added columns replace none of them."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
    return docs.select(*needed, F.struct(*rest).alias(DOCUMENT))


def _unpacked(judged: DataFrame, columns: list[str]) -> DataFrame:
    return judged.select(*[F.col("text") if c == "text" else F.col(DOCUMENT).getField(c).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject; it learns from the labels of ``data_dir``."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _unpacked(toxicity.score_toxicity(_packed_away(docs, "text", "lang"), model).where("NOT toxic"), docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality scorer keeps."""
    return _unpacked(quality.score_quality(_packed_away(docs, "text")).where("keep"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that share a ``doc_id`` are one document and stay or go together. Rows without one belong
    to no group and stay.
    """
    groups = simhash.near_duplicate_groups(docs.select("doc_id", "text"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that start earlier in the collection; ``n_chars`` follows the text."""
    cut = substrings.remove_repeats(docs)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.selectExpr("*", "CASE WHEN n_removed > 0 THEN length(text) ELSE n_chars END AS new_chars")
        cut = cut.withColumn("n_chars", cut["new_chars"].cast(kind))
    return cut.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each piece of a document with its place in sequences of 2048 tokens."""
    return packing.pack_documents(docs, read_spec(tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

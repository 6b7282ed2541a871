"""Token ids of documents in compact files, ordered by document.

Ids are renumbered by how often the whole collection uses them, so most take one byte. A
document's record holds ``control``, two bits per id that tell its length of 1 to 4 bytes,
and ``data``, the bytes themselves; both are decoded for all ids at once through tables.
Records are rows of Parquet files, in ascending order of ``doc_id`` within and across the
files; a second small table lists the ids by rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.batches import add_columns, written
from orderpulse.llm.tokens import read_spec, tokenizer_file, word_ids
from orderpulse.session import new_work_dir

END_ID = 2
#: Ids that a task counts together.
COUNTED = 1 << 20

#: Lengths in bytes of the four ids that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: Keeps the low 1 to 4 bytes of a 32-bit number.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)


def pack_ids(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit numbers."""
    ranks = ranks.astype("<u4")
    size = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = size - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    bytes_ = ranks.view(np.uint8).reshape(-1, 4)
    return control.tobytes(), bytes_[np.arange(4) < size[:, None]].tobytes()


def unpack_ids(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The numbers that ``pack_ids`` was given."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    at = np.cumsum(size) - size
    padded = np.frombuffer(data + bytes(3), np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 4)[at] if count else np.zeros((0, 4), np.uint8)
    return np.ascontiguousarray(words).view("<u4").ravel() & MASKS[size]


def _tokenized(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """(doc_id, ids): each text's ids and the end id, in 16 bits if they fit."""
    def run(part: pa.RecordBatch) -> list:
        encode, end = word_ids(spec).encode, end_id.to_bytes(4, "little")
        found = (np.frombuffer(encode(t or "") + end, "<u4") for t in part.column("text").to_pylist())
        return [[(ids.astype("<u2") if narrow else ids).tobytes() for ids in found]]

    narrow = max(word_ids(spec).library.get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16
    return add_columns(docs.select("doc_id", "text"), run, "ids binary", drop=("text",)).withColumn("wide", F.lit(not narrow))


def _ids(row_ids: bytes | pa.Buffer, wide: bool) -> np.ndarray:
    return np.frombuffer(row_ids, "<u4" if wide else "<u2")


def _uses(tokenized: DataFrame) -> DataFrame:
    """(id, uses) over all documents."""
    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        """The ids of several documents at a time, as counting takes long for each group."""
        held, size = [np.zeros(0, np.uint32)], 0
        for batch in batches:
            for ids, wide in zip(batch.column("ids"), batch.column("wide").to_pylist()):
                held.append(_ids(ids.as_buffer(), wide))
                size += len(held[-1])
                if size > COUNTED:
                    yield np.concatenate(held)
                    held, size = held[:1], 0
        yield np.concatenate(held)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses = np.zeros(0, np.int64)
        for ids in groups(batches):
            more = np.bincount(ids)
            if len(more) > len(uses):
                uses, more = more, uses
            uses[:len(more)] += more
        seen = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(uses[seen])], ["id", "uses"])

    return tokenized.mapInArrow(run, "id bigint, uses bigint").groupBy("id").agg(F.sum("uses").alias("uses"))


def write_id_files(docs: DataFrame, path: str, spec: str, end_id: int = END_ID) -> None:
    """Tokenize every text, null ones as empty, and write the ids in ascending ``doc_id`` order.

    Files go to ``path``/documents and ``path``/ranks. ``start`` counts the ids before a
    document in its ``part``; ``path``/parts has how many each part holds. Rows that share a
    ``doc_id`` follow each other; other columns than ``doc_id`` and ``text`` are not stored.
    """
    tokenized = written(_tokenized(docs, spec, end_id), "token-ids")
    ranked = _uses(tokenized).orderBy(F.desc("uses"), "id").collect()  # at most the vocabulary
    by_rank = np.array([r["id"] for r in ranked], np.int64)
    rank = np.zeros(by_rank.max(initial=0) + 1, np.uint32)
    rank[by_rank] = np.arange(len(by_rank))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in batches:
            for small in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                found = [_ids(i, w) for i, w in zip(small.column("ids").to_pylist(), small.column("wide").to_pylist())]
                packed = [pack_ids(rank[ids]) for ids in found]
                counts = np.array([len(ids) for ids in found], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [small.column("doc_id"), small.column("part"), pa.array(start + np.cumsum(counts) - counts), pa.array(counts),
                     pa.array([c for c, _ in packed], pa.binary()), pa.array([d for _, d in packed], pa.binary())],
                    ["doc_id", "part", "start", "n_tokens", "control", "data"])
                start += int(counts.sum())

    spark = docs.sparkSession
    ordered = tokenized.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    (ordered.mapInArrow(run, "doc_id bigint, part int, start bigint, n_tokens bigint, control binary, data binary")
     .write.option("compression", "zstd").parquet(f"{path}/documents"))
    parts = spark.read.parquet(f"{path}/documents").groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    parts.coalesce(1).write.parquet(f"{path}/parts")
    spark.createDataFrame([(i, int(t)) for i, t in enumerate(by_rank)], "rank int, id bigint").coalesce(1).write.parquet(f"{path}/ranks")


def read_id_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): the stored ids as little-endian 32-bit numbers; ``start`` counts all ids before."""
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()
    by_rank = np.array([r["id"] for r in ranks], "<u4")
    first, before = [], 0
    for part in spark.read.parquet(f"{path}/parts").orderBy("part").collect():
        first.append((part["part"], before))
        before += part["n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                ids = [by_rank[unpack_ids(c, d, n)].tobytes() for c, d, n in
                       zip(*(small.column(name).to_pylist() for name in ("control", "data", "n_tokens")))]
                yield pa.RecordBatch.from_arrays(
                    [small.column("doc_id"), small.column("start"), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    stored = (spark.read.parquet(f"{path}/documents")
              .join(F.broadcast(spark.createDataFrame(first, "part int, before bigint")), "part")
              .withColumn("start", F.col("start") + F.col("before")))
    return stored.select("doc_id", "start", "n_tokens", "control", "data").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write every document's ids to files, read them back, and describe what was read."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    path = new_work_dir(spark, "id-files")
    write_id_files(docs, path, read_spec(tokenizer_file("word_bpe_49k.json", tokenizer_dir)))
    return read_id_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

"""Packs documents into as few training sequences of fixed length as can be shown possible.

Documents are dealt at random into parts of a bounded size, and each part is packed on its
own by best-fit decreasing. A lower bound from dual feasible functions certifies a part whose
sequence count equals it. Parts with a gap give up the documents of their unfilled sequences;
these are dealt anew into fewer parts and packed again, as long as that saves sequences.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm.batches import add_columns, written
from orderpulse.llm.tokens import read_spec, tokenizer_file, word_ids

CAPACITY = 2048
END_ID = 0
#: Pieces packed together by one task.
PART_PIECES = 8192


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs, by the best of two families of dual feasible functions.

    One rounds lengths above ``capacity - cut`` up to a whole sequence and those below ``cut``
    down to nothing; the other maps lengths to the steps of 1/k that they exceed.
    """
    uses = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    volume, count = np.cumsum(uses * size), np.cumsum(uses)
    cut = np.arange(capacity // 2 + 1)
    whole = count[-1] - count[capacity - cut]
    below = np.where(cut > 0, volume[cut - 1], 0)
    best = (whole * capacity + volume[capacity - cut] - below).max()
    bound = -(-int(best) // capacity)
    for k in range(1, 33):
        exact = (k + 1) * size % capacity == 0
        steps = np.where(exact, size * k, (k + 1) * size // capacity * capacity)
        bound = max(bound, -(-int((steps * uses).sum()) // (k * capacity)))
    return bound


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each length: longest first, each into the fullest sequence with room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some sequence has exactly r tokens of room
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms ^= 1 << room
        else:
            number, room, made = made, capacity, made + 1
        sequence[i], offset[i] = number, capacity - room
        if room > length:
            open_by_room[room - length].append(number)
            rooms |= 1 << room - length
    return sequence, offset


def _packed(pieces: DataFrame, capacity: int, round_: int, count: int) -> DataFrame:
    """Pieces with their place after packing each part, and whether the part is shown optimal."""
    parts = max(1, -(-count // PART_PIECES))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        used = np.bincount(sequence, lengths)
        part = int(group["part"].iloc[0])
        return group.assign(
            sequence_id=(round_ * (1 << 48)) + part * (1 << 24) + sequence, offset=offset,
            open=(used[sequence] < capacity) & (len(used) > lower_bound(lengths, capacity))).drop(columns="part")

    dealt = pieces.drop("sequence_id", "offset", "open").withColumn("part", F.floor(F.rand(round_) * parts).cast("bigint"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in dealt.drop("part").schema)
    return written(dealt.groupBy("part").applyInPandas(run, f"{schema}, sequence_id bigint, offset bigint, open boolean"), "packed")


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces with ``sequence_id`` and ``offset``; each has a ``length`` from 1 to ``capacity``.

    Offsets within a sequence are gapless from 0. Repeated rows are packed like any others.
    """
    full = (pieces.where(F.col("length") == capacity)
            .withColumn("sequence_id", -1 - F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("bigint")))
    rest = pieces.where(F.col("length") < capacity)
    done, current = [full], _packed(rest, capacity, 0, rest.count())
    for round_ in itertools.count(1):
        released = current.where("open")
        before = released.agg(F.count("*").alias("pieces"), F.countDistinct("sequence_id").alias("sequences")).first()
        if before["pieces"] == 0:
            break
        again = _packed(released, capacity, round_, before["pieces"])
        if again.agg(F.countDistinct("sequence_id")).first()[0] >= before["sequences"]:
            break
        done.append(current.where("NOT open").drop("open"))
        current = again
    done.append(current.drop("open"))
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out


def token_pieces(docs: DataFrame, spec: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every text's ids and the end id, cut where they exceed ``capacity``.

    Only the first piece of a cut document is shorter than ``capacity``. A null text counts as empty.
    """
    def run(part: pa.RecordBatch) -> list:
        encode, end, out = word_ids(spec).encode, end_id.to_bytes(4, "little"), []
        for text in part.column("text").to_pylist():
            ids = encode(text or "") + end
            count = len(ids) // 4
            edges = [0, *range(count % capacity or capacity, count + 1, capacity)]
            out.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                        for i, (a, b) in enumerate(zip(edges, edges[1:] if count > capacity else [count]))])
        return [out]

    cut = add_columns(docs.select("doc_id", "text"), run,
                      "pieces array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>", drop=("text",))
    return cut.select("doc_id", F.inline("pieces"))


def pack_documents(docs: DataFrame, spec: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its sequence and its offset there; other columns are dropped."""
    return pack(written(token_pieces(docs, spec, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, read_spec(tokenizer_file("byte_bpe_50k.json", tokenizer_dir)))

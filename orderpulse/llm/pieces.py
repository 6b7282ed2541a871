"""SentencePiece ids of whole texts by a batched Viterbi search in numpy, and texts of ids.

Texts are cut where no piece holds the two characters. Distinct parts of equal length advance together, one character at a time. At each step the
hashes of all substrings that end there are looked up among the sorted hashes of the pieces,
and the best way to each position keeps a pointer back to where its last piece starts.

What makes a way good depends on the model. In a unigram model it is the sum of the pieces'
scores. In a merge (BPE) model each prefix of a part has one segmentation, and a piece may
follow another only if merging the two texts afresh leaves just these two; ways that break
this are worth nothing. Both give the ids that the sentencepiece library gives.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderpulse.llm.batches import add_columns, lists
from orderpulse.llm.tokens import tokenizer_file
from orderpulse.llm.words import mix, powers

SPACE = "▁"
HASH_BASE = 0x9E3779B97F4A7C15
#: Parts of texts and pairs of pieces remembered at most by a Python worker.
KEPT_PARTS = 1_000_000
KEPT_PAIRS = 1_000_000
#: Texts are encoded in slices of about this many bytes: the more new words at once, the fewer numpy calls.
SLICE_BYTES = 1 << 21
#: Ids from here on stand for single characters outside the vocabulary, until they become bytes.
UNKNOWN = 1 << 22


def hash_prefixes(points: np.ndarray) -> np.ndarray:
    """Hashes of each row's prefixes, of 0 to all characters."""
    out = np.zeros((len(points), points.shape[1] + 1), np.uint64)
    for i in range(points.shape[1]):
        out[:, i + 1] = out[:, i] * np.uint64(HASH_BASE) + points[:, i] + np.uint64(1)
    return out


def code_points(words: list[str]) -> np.ndarray:
    """Words of one length as rows of character numbers."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), -1).astype(np.uint64)


class Pieces:
    """A vocabulary for encoding and decoding; ``model`` is the content of a SentencePiece model file."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        count = library.vocab_size()
        self.text = [library.id_to_piece(i) for i in range(count)]
        plain = [i for i in range(count) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))]
        self.score = {self.text[i]: library.get_score(i) for i in plain}
        self.merges = all(s.is_integer() for s in self.score.values())
        self.ids = {self.text[i]: i for i in plain}
        self.byte_ids = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)] if any(map(library.is_byte, range(count))) else None
        self.unknown_id = library.unk_id()
        by_length: dict[int, list[int]] = {}
        for i in plain:
            by_length.setdefault(len(self.text[i]), []).append(i)
        self.keys = {}
        for length, ids in by_length.items():
            hashed = hash_prefixes(code_points([self.text[i] for i in ids]))[:, -1]
            order = np.argsort(hashed)
            self.keys[length] = hashed[order], np.array(ids)[order]
        self.scores = np.array([library.get_score(i) for i in range(count)])
        self.least = min(self.score.values()) - 10  # of a character without a piece, as the library sets it
        letters = sorted({c for piece in self.score for c in piece})
        #: Each character's number among those of the vocabulary, 0 for others.
        self.letter = np.zeros(0x110000, np.int32)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        #: Whether two characters follow each other within any piece; between others a text may be cut.
        self.beside = np.zeros((len(letters) + 1,) * 2, bool)
        for piece in self.score:
            numbers = self.letter[[ord(c) for c in piece]]
            self.beside[numbers[:-1], numbers[1:]] = True
        self.forget()
        self.pairs: dict[int, bool] = {}
        raw = [b"" if library.is_control(i) else bytes([int(t[3:5], 16)]) if library.is_byte(i) else
               " ⁇ ".encode() if library.is_unknown(i) else t.replace(SPACE, " ").encode() for i, t in enumerate(self.text)]
        self.sizes = np.array(list(map(len, raw)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(raw), np.uint8)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by merging the best-scored neighbours first, leftmost among equals."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            top = max(scores)
            if top == -np.inf:
                break
            i = scores.index(top)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def spelled(self, piece: int) -> str:
        return self.text[piece] if piece < UNKNOWN else chr(piece - UNKNOWN)

    def may_follow(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Whether merging keeps each two pieces apart and whole; ``before`` is -1 at the start of a part."""
        keys, places = np.unique((before + 1) << 32 | pieces, return_inverse=True)
        found = []
        for key in keys.tolist():
            known = self.pairs.get(key)
            if known is None:
                ends = [self.spelled(p) for p in ((key >> 32) - 1, key & 0xFFFFFFFF) if p >= 0]
                known = self.pairs[key] = self.merged("".join(ends)) == ends
            found.append(known)
        return np.array(found, bool)[places]

    def search(self, points: np.ndarray) -> np.ndarray:
        """The best pieces of texts of one length, given as rows of characters; rows are filled up with -1 in front."""
        count, length = points.shape
        prefix = hash_prefixes(points)
        value = np.full((length + 1, count), -np.inf)
        value[0] = 0
        last = np.full((length + 1, count), -1, np.int64)
        back = np.zeros((length + 1, count), np.int64)
        for end in range(1, length + 1):
            for size in range(min(end, max(self.keys)), 0, -1):
                if size not in self.keys and size > 1:
                    continue
                start = end - size
                # In a merge model a position has one way only; parts that have found it are done with it.
                rows = np.flatnonzero((value[end] == -np.inf) if self.merges else (value[start] > -np.inf))
                hashed = prefix[rows, end] - prefix[rows, start] * np.uint64(pow(HASH_BASE, size, 1 << 64))
                keys, ids = self.keys.get(size, (np.zeros(1, np.uint64), np.array([-1])))
                at = np.minimum(np.searchsorted(keys, hashed), len(keys) - 1)
                known = (keys[at] == hashed) & (ids[at] >= 0)
                piece = np.where(known, ids[at], UNKNOWN + points[rows, start].astype(np.int64))
                some = known | (size == 1)
                rows, known, piece = rows[some], known[some], piece[some]
                if self.merges:
                    fits = self.may_follow(last[start, rows], piece)
                    rows, piece = rows[fits], piece[fits]
                    worth = np.zeros(len(rows))
                else:
                    worth = value[start, rows] + np.where(known, self.scores[np.where(known, piece, 0)], self.least)
                better = worth > value[end, rows]
                rows = rows[better]
                value[end, rows], last[end, rows], back[end, rows] = worth[better], piece[better], start
        reached, out = np.full(count, length), []
        everyone = np.arange(count)
        while (reached > 0).any():
            out.append(np.where(reached > 0, last[reached, everyone], -1))
            reached = back[reached, everyone]
        return np.stack(out[::-1], 1)

    def forget(self) -> None:
        """Start anew with no parts remembered: their hashes in order, and where their ids lie in ``pool``."""
        self.known = np.zeros(0, np.uint64)
        self.first = self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def learn(self, points: np.ndarray, hashed: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
        """Search the ids of parts that are not remembered yet, those of one length together."""
        order = np.argsort(sizes, kind="stable")
        counts, ids = [], []
        for same in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
            found = self.search(points[starts[same][:, None] + np.arange(sizes[same[0]])].astype(np.uint64))
            if (found >= UNKNOWN).any():
                found = self.spell_out(found)
            counts.append((found >= 0).sum(1))
            ids.append(found[found >= 0].astype(np.int32))
        count = np.concatenate(counts)
        first = len(self.pool) + np.cumsum(count) - count
        known = np.concatenate([self.known, hashed[order]])
        order = np.argsort(known)
        self.known, self.pool = known[order], np.concatenate([self.pool, *ids])
        self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]

    def spell_out(self, found: np.ndarray) -> np.ndarray:
        """Rows of pieces with their unknown characters as bytes, or as the unknown piece where there are none."""
        rows = [[i for p in row if p >= 0 for i in (
            [p] if p < UNKNOWN else [self.byte_ids[b] for b in chr(p - UNKNOWN).encode()] if self.byte_ids else [self.unknown_id])]
            for row in found.tolist()]
        width = max(map(len, rows))
        return np.array([row + [-1] * (width - len(row)) for row in rows])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and how many each text has; an empty text has none."""
        marked = [SPACE + text.replace(" ", SPACE) if text else "" for text in texts]
        ends = np.cumsum(list(map(len, marked)), dtype=np.int64)
        points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(points):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        letters = self.letter[points]
        cut = np.append(~self.beside[letters[:-1], letters[1:]], True)
        cut[ends[ends > 0] - 1] = True
        stops = np.flatnonzero(cut) + 1
        starts = np.concatenate([[0], stops[:-1]])
        up, down = powers(HASH_BASE, 1 << max(16, int(len(points) - 1).bit_length()))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((points.astype(np.uint64) + np.uint64(1)) * up[:len(points)])])
        hashed = mix((sums[stops] - sums[starts]) * down[starts])
        kinds, at, places = np.unique(hashed, return_index=True, return_inverse=True)
        if len(self.known) > KEPT_PARTS:
            self.forget()
        if len(self.pairs) > KEPT_PAIRS:
            self.pairs.clear()
        if len(at := at[~np.isin(kinds, self.known, assume_unique=True)]):
            self.learn(points, hashed[at], starts[at], (stops - starts)[at])
        held = np.searchsorted(self.known, kinds)[places]
        count = self.count[held]
        before = np.cumsum(count) - count
        ids = self.pool[np.arange(count.sum()) + np.repeat(self.first[held] - before, count)]
        total = np.concatenate([[0], np.cumsum(count)])[np.searchsorted(stops, ends, "right")]
        return ids, np.diff(total, prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, without the space that encoding put first."""
        sizes = self.sizes[ids]
        offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self.bytes[np.repeat(self.starts[ids], sizes) + offset].tobytes().decode("utf-8", "replace").removeprefix(" ")


@lru_cache(2)
def pieces_of(model: bytes) -> Pieces:
    """One per Python worker and model, shared by its tasks."""
    return Pieces(model)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Adds ``piece_ids`` and ``restored``, whether decoding them gives the text again; ``text`` is dropped.

    A null text counts as empty and has no ids. Other columns are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(part: pa.RecordBatch) -> list:
        pieces, texts = pieces_of(shared.value), [t or "" for t in part.column("text").to_pylist()]
        ids, sizes = pieces.encode(texts)
        restored = [pieces.decode(own) == text for own, text in zip(np.split(ids, np.cumsum(sizes)), texts)]
        return [lists(ids, sizes), restored]

    return add_columns(docs, run, "piece_ids array<int>, restored boolean", drop=("text",), size=SLICE_BYTES)


def piece_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, checked by decoding them."""
    with open(tokenizer_file("piece_bpe_32k.model", tokenizer_dir), "rb") as f:
        model = f.read()
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, model).withColumn("n_pieces", F.size("piece_ids"))

"""Runs of words that repeat with a fixed period, as loops of generated or scraped text leave them.

Comparing a text with itself at every distance takes time in proportion to its square.
Instead, a few positions are selected at each scale of 8, 16, 32 and so on words, so that
equal contexts have equal selections (a string synchronising set):

1. Every position has a hash of the words from it on, as many as the scale says. It is
   selected if the smallest of these hashes within the next scale of words is its own or
   that of the last position of this reach. Whether it is selected depends on a context of
   twice the scale alone.
2. A run with a period of two to four scales holds at least one selected position, which
   returns one period later with an equal context. Selected positions of equal contexts at
   such a distance therefore propose all periods there are.
3. Only stretches that are highly periodic themselves hold no selected position. Their periods are
   shorter, so smaller scales have found them already, and the shortest periods come from
   comparing neighbouring words directly.

Each proposed period is compared word by word over its text, which also gives the exact ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderpulse.llm import words as W
from orderpulse.llm.batches import add_columns

#: A run repeats its period so many times and has so many words, at least.
REPEATS = 3
LEAST_WORDS = 24
#: The smallest scale; periods below two of it are compared directly.
SCALE = 8

Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def stretches(line: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of all longest stretches in which words a period apart are equal, of ``REPEATS`` periods or more."""
    if len(line) < REPEATS * period:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    same = np.zeros(len(line) - period + 2, np.int8)
    same[1:-1] = line[:-period] == line[period:]
    edges = np.flatnonzero(np.diff(same))
    first, last = edges[::2], edges[1::2]
    long = last - first >= (REPEATS - 1) * period
    return first[long], last[long] + period


def smallest_periods(runs: list[Runs]) -> Runs:
    """Runs by start and end, each with its smallest period: a multiple of it gives the same stretch."""
    start, stop, period = map(np.concatenate, zip(*runs))
    order = np.lexsort((period, stop, start))
    start, stop, period = start[order], stop[order], period[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return start[fresh], stop[fresh], period[fresh]


def highly_periodic(runs: Runs, scale: int, size: int) -> np.ndarray:
    """Positions from which on ``scale`` words lie in a run whose period is a third of them at most."""
    start, stop, period = runs
    at = (3 * period <= scale) & (stop - start >= scale)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, start[at], 1)
    np.subtract.at(change, stop[at] - scale + 1, 1)
    return np.cumsum(change)[:-1] > 0


def synchronised(names: np.ndarray, periodic: np.ndarray, room: np.ndarray, scale: int) -> np.ndarray:
    """The selected positions, given each position's hash of the next ``scale`` words and the words left in its text."""
    last = np.uint64(0xFFFFFFFFFFFFFFFF)
    names = np.where(periodic, last, names)
    least = W.sliding(names, scale + 1, np.minimum)
    ahead = np.full(len(names), last)
    ahead[:-scale] = names[scale:]
    return np.flatnonzero((room >= 2 * scale) & (least < last) & ((least == names) | (least == ahead)))


def equal_contexts(at: np.ndarray, context: np.ndarray, owner: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position, distance) of selected positions in one text with equal contexts, two to four scales apart."""
    order = np.argsort(context[at], kind="stable")
    at, kind = at[order], context[at][order]
    pairs, step, k = [], 1, np.arange(len(at))
    while len(k := k[k + step < len(at)]):
        # Contexts that return after less than a third of the scale are highly periodic, so this ends after 12 steps.
        k = k[(kind[k] == kind[k + step]) & (at[k + step] - at[k] < 4 * scale) & (owner[at[k]] == owner[at[k + step]])]
        apart = at[k + step] - at[k]
        pairs.append((at[k][apart >= 2 * scale], apart[apart >= 2 * scale]))
        step += 1
    return tuple(map(np.concatenate, zip(*pairs))) if pairs else (np.zeros(0, np.int64),) * 2


def repeats_beside(sums: np.ndarray, at: np.ndarray, period: np.ndarray, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Whether a whole period before or after each position equals the next one, by hashes; true within any run."""
    up = W.powers(W.WORD_BASE, 1 << max(10, int(len(sums)).bit_length()))[0]

    def equal(a: np.ndarray, fits: np.ndarray) -> np.ndarray:
        a = np.where(fits, a, 0)
        b, c = np.where(fits, a + period, 0), np.where(fits, a + 2 * period, 0)
        return fits & ((sums[b] - sums[a]) * up[period] == sums[c] - sums[b])

    return equal(at, at + 2 * period <= stop) | equal(at - period, (at - period >= first) & (at + period <= stop))


def find_runs(hashed: np.ndarray, bounds: np.ndarray) -> Runs:
    """Start, end and smallest period of every run of ``REPEATS`` periods or more in texts that lie end to end.

    ``hashed`` has one number per word, ``bounds`` the first word of each text and the end of the last.
    """
    sizes = np.diff(bounds)
    count = len(sizes)
    # One word of its own kind after each text keeps runs from crossing into the next one.
    starts = bounds[:-1] + np.arange(count)
    line = np.empty(len(hashed) + count, np.uint64)
    line[np.arange(len(hashed)) + np.repeat(np.arange(count), sizes)] = hashed
    line[starts + sizes] = W.mix(np.arange(1, count + 1, dtype=np.uint64))
    runs = smallest_periods([(*(found := stretches(line, q)), np.full(len(found[0]), q)) for q in range(1, 2 * SCALE)])

    up = W.powers(W.WORD_BASE, 1 << max(10, int(len(line) + 1).bit_length()))[0]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(line * up[:len(line)])])
    place, owner = np.arange(len(line)), np.repeat(np.arange(count), sizes + 1)
    raw, scale = W.windows(line, SCALE), SCALE
    while True:
        long = (sizes >= 2 * REPEATS * scale)[owner]
        place, owner, raw = place[long], owner[long], raw[long]
        if not len(place):
            break
        room = starts[owner] + sizes[owner] - place
        context = raw * np.uint64(pow(W.WORD_BASE, scale, 1 << 64))
        context[:-scale] += raw[scale:]
        at = synchronised(W.mix(raw), highly_periodic(runs, scale, len(line))[place], room, scale)
        at, period = equal_contexts(at, context, owner, scale)
        text, at = owner[at], place[at]
        likely = repeats_beside(sums, at, period, starts[text], starts[text] + sizes[text])
        proposed = np.unique(np.stack([text[likely], period[likely]]), axis=1)
        found = [runs]
        for i, q in proposed.T.tolist():
            a, b = stretches(line[starts[i]:starts[i] + sizes[i]], q)
            found.append((a + starts[i], b + starts[i], np.full(len(a), q)))
        runs = smallest_periods(found)
        raw, scale = context, 2 * scale
    start, stop, period = runs
    shift = np.searchsorted(starts, start, "right") - 1
    return start - shift, stop - shift, period


def _collapse(least: int):
    def run(part: pa.RecordBatch) -> list:
        words = W.split(part.column("text"))
        start, stop, period = find_runs(W.hashes(words), words.bounds)
        long = stop - start >= least
        start, stop, period = start[long], stop[long], period[long]
        order = np.lexsort((period, start))
        start, stop, period = start[order], stop[order], period[order]
        owner = np.searchsorted(words.bounds, start, "right") - 1
        change = np.zeros(len(words.first) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.subtract.at(change, stop, 1)
        gone = np.cumsum(change)[:-1] > 0
        per_text = np.bincount(owner, minlength=part.num_rows)
        found = pa.StructArray.from_arrays(
            [pa.array(start - words.bounds[owner]), pa.array(stop - start), pa.array(period)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(per_text)]), pa.int32()), found)
        kept, data, texts = [], words.data.tobytes(), W.utf8(part.column("text"))[1].tolist()
        for i, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
            if per_text[i]:
                stay = np.flatnonzero(~gone[a:b]) + a
                kept.append(b" ".join([data[x:y] for x, y in zip(words.first[stay].tolist(), words.stop[stay].tolist())]).decode())
            else:
                kept.append(b" ".join(data[texts[i]:texts[i + 1]].split()).decode())
        return [runs, kept]

    return run


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Adds ``runs`` and ``collapsed``, and drops ``text``.

    ``runs`` lists every longest stretch of ``least`` words or more in which words a period apart
    are equal and which holds its smallest period three times or more: first word (from 0), length
    and period, ordered by start and period. ``collapsed`` is the text with only the first period
    of each run, its words joined by one space. Null and empty texts have no runs and an empty
    ``collapsed``. Other columns are kept; those named like an added one are replaced.
    """
    return add_columns(docs, _collapse(least), "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string",
                       drop=("text",))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that repeats most often, and digests of all runs and of the collapsed text.

    The run with the greatest length in periods comes first, then the earliest, then the one with
    the smallest period; ``exponent_milli`` is its length in thousandths of a period.
    """
    # Lengths in periods are compared as fractions, so that no rounding decides.
    better = ("(a, b) -> CASE WHEN a.length * b.period <> b.length * a.period THEN IF(a.length * b.period > b.length * a.period, -1, 1) "
              "WHEN a.start <> b.start THEN IF(a.start < b.start, -1, 1) ELSE CAST(sign(a.period - b.period) AS int) END")
    top = F.expr(f"get(array_sort(runs, {better}), 0)")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(docs.select("doc_id", "text")).withColumn("top", top).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def document_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report of every document."""
    return run_report(spark.read.parquet(f"{data_dir}/documents.parquet"))

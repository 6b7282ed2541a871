"""Batch logs whose older batches are merged, so that a batch costs the same however long the table grows.

A :class:`~orderpulse.sinks.ledger.BatchLog` gains files with every micro-batch. Here, once
``MERGE_BATCHES`` of them have gathered, they are written again as one segment, and
``SEGMENTS`` segments of a size become one of the next size. A reader thus opens a number of
files that grows with the logarithm of the number of batches, and each row is rewritten as rarely.

* The list of live segments is one small file per version. Writing it switches all readers from
  the old files to the merged ones at once; a merge that stops before has no effect.
* Superseded files stay, for readers that still use them. They may be deleted once no
  reader is older than the newest version.
* Batches are merged only when the next one arrives, which tells that they were committed. The
  last batch can therefore be replayed as before. Rows of merged batches count as stored for good.

With ``keys``, a segment also lists the keys of its rows in files divided by hash. Whoever asks
for some keys reads only the files that can hold them, and these are as large in a large segment
as in a small one.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.sinks.ledger import BASE_RUN, BATCH, RUN, BatchLog

#: Batches that are merged together, and segments of a size that become one of the next.
MERGE_BATCHES = 16
SEGMENTS = 8
#: Keys per file of a segment's key list, about; the number of files is a power of two.
KEYS_PER_BUCKET = 100_000
#: Rows per merged file.
ROWS_PER_FILE = 1_000_000

KEY = "key"
PLACE = "place"
BUCKET = "bucket"
_VERSION = "last_run long, level int, rows long, path string, buckets int"


@dataclass(frozen=True)
class Segment:
    """Merged batches under ``path``; their keys, if listed, are divided into ``buckets``."""

    last_run: int
    level: int
    rows: int
    path: str
    buckets: int


class MergedLog(BatchLog):
    """A batch log that merges its own batches.

    ``shrink`` may drop merged rows that later ones replace; ``order`` names the columns that
    merged rows are sorted by. ``keys`` turns rows into (``key``, ``place``), where a key's place
    is a whole number that decides on its file, and ``before`` gives older rows, kept elsewhere,
    whose keys the first segment lists as well.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 shrink: Callable[[DataFrame], DataFrame] | None = None, order: list[str] | None = None,
                 keys: Callable[[DataFrame], DataFrame] | None = None, before: Callable[[], DataFrame | None] = lambda: None):
        super().__init__(spark, f"{root}/open-0", schema)
        self.home = root
        self.shrink = shrink
        self.order = order
        self.keys = keys
        self.before = before
        self.version = 0
        self.segments: list[Segment] = []

    def refresh(self) -> "MergedLog":
        """Take up the newest version, which another writer or reader may have made."""
        try:
            listed = (self.spark.read.schema(_VERSION).option("recursiveFileLookup", "true")
                      .json(f"{self.home}/versions").inputFiles())
        except AnalysisException:
            return self  # nothing was merged yet
        newest = max([int(re.search(r"/version-(\d+)/", name)[1]) for name in listed], default=0)
        if newest > self.version:
            rows = self.spark.read.schema(_VERSION).json(f"{self.home}/versions/version-{newest}").collect()
            self.segments = [Segment(**row.asDict()) for row in rows]
            self.version = newest
            self.root = f"{self.home}/open-{newest}"
        return self

    def ensure(self) -> "MergedLog":
        self.refresh()
        super().ensure()
        return self

    def read_open(self) -> DataFrame:
        """The rows of batches not merged yet."""
        return super().read()

    def read_merged(self, segments: list[Segment]) -> DataFrame:
        return self.spark.read.schema(self.stored_schema).parquet(*[f"{s.path}/rows" for s in segments])

    def read(self) -> DataFrame:
        self.refresh()
        return self.read_open().unionByName(self.read_merged(self.segments)) if self.segments else self.read_open()

    def read_excluding(self, run: int, batch: int) -> DataFrame:
        """All rows but those of one batch; a batch merged already counts as stored for good."""
        self.refresh()
        rows = self.open_excluding(run, batch)
        return rows.unionByName(self.read_merged(self.segments)) if self.segments else rows

    def open_excluding(self, run: int, batch: int) -> DataFrame:
        return self.read_open().where(~((F.col(RUN) == run) & (F.col(BATCH) == batch)))

    def last_run(self) -> int:
        row = self.refresh().read_open().agg(F.max(RUN)).first()
        return max([BASE_RUN if row[0] is None else row[0], *[s.last_run for s in self.segments]])

    def write(self, rows: DataFrame, run: int, batch: int) -> None:
        self.merge_before(run, batch)
        super().write(rows, run, batch)

    def merge_before(self, run: int, batch: int) -> None:
        """Merge all written batches if enough have gathered and (``run``, ``batch``) is a new one."""
        self.refresh()
        names = self.read_open().inputFiles()
        written = {tuple(map(int, re.search(rf"/{RUN}=(-?\d+)/{BATCH}=(-?\d+)/", name).groups()))
                   for name in names if f"/{RUN}=" in name}
        if len(written) >= MERGE_BATCHES and (run, batch) not in written:
            self._merge()

    def _merge(self) -> None:
        taken, level = [], 0
        while len(same := [s for s in self.segments if s.level == level]) >= SEGMENTS - 1:
            taken += same
            level += 1
        path = f"{self.home}/segments/{uuid.uuid4().hex}"
        fresh = self.read_open()
        rows = fresh.unionByName(self.read_merged(taken)) if taken else fresh
        if self.shrink:
            rows = self.shrink(rows)
        files = -(-(fresh.count() + sum(s.rows for s in taken)) // ROWS_PER_FILE) or 1
        rows = rows.repartitionByRange(files, *self.order).sortWithinPartitions(*self.order) if self.order else rows.coalesce(files)
        rows.write.parquet(f"{path}/rows")
        stored = self.spark.read.schema(self.stored_schema).parquet(f"{path}/rows").agg(F.count("*"), F.max(RUN)).first()
        buckets = self._list_keys(fresh, taken, f"{path}/keys") if self.keys else 0
        live = [s for s in self.segments if s not in taken]
        live.append(Segment(stored[1] if stored[1] is not None else BASE_RUN, level, stored[0], path, buckets))

        BatchLog(self.spark, f"{self.home}/open-{self.version + 1}", self.schema).ensure()
        described = [(s.last_run, s.level, s.rows, s.path, s.buckets) for s in live]
        self.spark.createDataFrame(described, _VERSION).coalesce(1).write.json(f"{self.home}/versions/version-{self.version + 1}")
        self.refresh()

    def _list_keys(self, fresh: DataFrame, taken: list[Segment], path: str) -> int:
        keys = self.keys(fresh)
        older = self.before() if not self.segments else None
        if older is not None:
            keys = keys.unionByName(self.keys(older))
        for segment in taken:
            keys = keys.unionByName(self.spark.read.parquet(f"{segment.path}/keys").select(KEY, PLACE))
        buckets = 1 << max(0, (keys.count() // KEYS_PER_BUCKET).bit_length())
        (keys.withColumn(BUCKET, F.col(PLACE).bitwiseAND(F.lit(buckets - 1))).repartition(BUCKET)
         .sortWithinPartitions(BUCKET, KEY).write.partitionBy(BUCKET).parquet(path))
        return buckets

    def merged_keys(self, wanted: DataFrame) -> DataFrame:
        """The rows of ``wanted`` (``key``, ``place`` and more) whose key a merged batch holds.

        ``wanted`` is broadcast: it must be a batch of bounded size. Only the files of its keys are read.
        """
        most = max([s.buckets for s in self.segments], default=0)
        hit = {0} if most <= 1 else {
            r[0] for r in wanted.select(F.col(PLACE).bitwiseAND(F.lit(most - 1))).distinct().collect()}
        found = None
        for segment in self.segments:
            buckets = sorted({place & (segment.buckets - 1) for place in hit})
            keys = self.spark.read.schema(f"{KEY} string, {PLACE} int, {BUCKET} int").parquet(f"{segment.path}/keys")
            keys = (keys if len(buckets) == segment.buckets else keys.where(F.col(BUCKET).isin(buckets))).select(KEY)
            found = keys if found is None else found.unionByName(keys)
        return wanted.where("false") if found is None else found.join(F.broadcast(wanted), KEY).select(*wanted.columns)

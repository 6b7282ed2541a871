"""Replay-safe Parquet tables: a base snapshot plus one partition per written batch.

Plain Parquet has no MERGE, so every table this package fills is stored as

* an optional **base**: a Parquet table left by earlier runs or another system, only
  read;
* a **batch log** under ``root``: one ``run=<r>/batch=<b>`` partition per written
  micro-batch, written with dynamic partition overwrite.

A replayed batch (same run, same batch id) overwrites exactly its own partition with
the same rows, so replay after a failure between the write and the checkpoint commit
changes nothing. A fresh checkpoint starts a new run number, so its batch ids, which
restart at 0, never overwrite an older run. Readers see the base plus every partition;
keyed tables take the latest row per key in (run, batch) order.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUN = "run"
BATCH = "batch"
BASE_RUN = -1


class BatchLog:
    """The batch-partitioned part of a table, under ``root``.

    ``divided_by`` names columns that divide its files before run and batch do.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, divided_by: tuple[str, ...] = ()):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.folders = [*divided_by, RUN, BATCH]
        self.stored_schema = T.StructType([
            *schema.fields,
            T.StructField(RUN, T.LongType()),
            T.StructField(BATCH, T.LongType()),
        ])

    def ensure(self) -> "BatchLog":
        """Create the log's folder if it does not exist, so it can always be read.

        Appending no rows leaves existing batches untouched."""
        (
            self.spark.createDataFrame([], self.stored_schema)
            .write.mode("append")
            .partitionBy(*self.folders)
            .parquet(self.root)
        )
        return self

    def read(self) -> DataFrame:
        """All written rows, with their ``run`` and ``batch``."""
        return self.spark.read.schema(self.stored_schema).parquet(self.root)

    def read_excluding(self, run: int, batch: int) -> DataFrame:
        """All rows but those of one batch, as the table stood before that batch."""
        return self.read().where(~((F.col(RUN) == run) & (F.col(BATCH) == batch)))

    def read_batch(self, run: int, batch: int) -> DataFrame:
        """The rows of one batch."""
        return self.read().where((F.col(RUN) == run) & (F.col(BATCH) == batch))

    def write(self, rows: DataFrame, run: int, batch: int) -> None:
        """Replace the partition of (run, batch) with ``rows``; other batches stay.

        The commit protocol publishes the partition at job commit, so readers see all
        of a batch or none of it.
        """
        (
            rows.select(*self.schema.fieldNames())
            .withColumn(RUN, F.lit(run).cast("long"))
            .withColumn(BATCH, F.lit(batch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.folders)
            .parquet(self.root)
        )

    def last_run(self) -> int:
        """Highest run number written so far, ``BASE_RUN`` when none."""
        row = self.read().agg(F.max(RUN).alias("r")).first()
        return BASE_RUN if row is None or row["r"] is None else int(row["r"])


class RunMarker:
    """The run number bound to one streaming checkpoint.

    Stored next to the checkpoint, so a restart from the same checkpoint continues the
    same run and a fresh checkpoint takes the next number.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark = spark
        self.path = checkpoint.rstrip("/") + "_run"

    def get_or_assign(self, targets: list) -> int:
        """The checkpoint's run, above the ``last_run()`` of all ``targets`` if it is a new one."""
        try:
            row = self.spark.read.schema("run long").json(self.path).first()
        except AnalysisException:
            row = None
        if row is not None and row["run"] is not None:
            return int(row["run"])
        run = max(target.last_run() for target in targets) + 1
        self.spark.createDataFrame([(run,)], "run long").coalesce(1).write.mode(
            "overwrite"
        ).json(self.path)
        return run


def with_base(spark: SparkSession, base_path: str | None, log: BatchLog) -> DataFrame:
    """Base rows (as run ``BASE_RUN``) followed by the batch log."""
    logged = log.read()
    if base_path is None:
        return logged
    base = (
        spark.read.parquet(base_path)
        .select(*log.schema.fieldNames())
        .withColumn(RUN, F.lit(BASE_RUN).cast("long"))
        .withColumn(BATCH, F.lit(BASE_RUN).cast("long"))
    )
    return base.unionByName(logged)


def written_after(rows: DataFrame, reached: BatchLog, run: int, batch: int) -> DataFrame:
    """Those of ``rows`` that were written after the last batch in ``reached``, not counting (``run``, ``batch``) there."""
    last = reached.read_excluding(run, batch).agg(F.max(F.struct(RUN, BATCH))).first()[0] or (BASE_RUN, BASE_RUN)
    return rows.where((F.col(RUN) > last[0]) | ((F.col(RUN) == last[0]) & (F.col(BATCH) > last[1])))


def latest_versions(rows: DataFrame, key: list[str]) -> DataFrame:
    """The last written row per key in (run, batch) order, with its run and batch."""
    return (
        rows.groupBy(*key)
        .agg(F.max_by(F.struct(*rows.columns), F.struct(F.col(RUN), F.col(BATCH))).alias("_row"))
        .select("_row.*")
    )


def latest_per_key(rows: DataFrame, key: list[str]) -> DataFrame:
    """The last written row per key in (run, batch) order."""
    return latest_versions(rows, key).drop(RUN, BATCH)

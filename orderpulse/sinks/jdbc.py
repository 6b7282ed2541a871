"""The event and sales tables in a PostgreSQL database, for the same readers as the Parquet tables.

Rows never pass through the Spark driver. Executors write a batch into a staging table; then
one transaction moves it into the target, where the database's own constraints decide:

* events are inserted in arrival order with ``ON CONFLICT DO NOTHING``, so the first row wins on
  either unique key, as if messages were stored one at a time;
* windows of the sales table replace their older versions, unless a later batch was written.

The transaction also notes the run and batch. A replayed batch therefore changes nothing, and
a fresh checkpoint finds the number of its run.

The transaction is the session's first statement of a JDBC read that returns one count, so
it runs in Spark's own connection handling and may be repeated when a task is.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.functions.events import event_key
from orderpulse.schemas import (
    EVENT_CHECKS,
    NULLABLE_COLUMNS,
    POSITION_COLUMNS,
    RAW_TABLE_NAME,
    RAW_TABLE_SCHEMA,
    SALES_FIGURES,
    SALES_TABLE_NAME,
    SALES_TABLE_SCHEMA,
    VALIDATED_TABLE_NAME,
    VALIDATED_TABLE_SCHEMA,
    WINDOW_KEY,
)
from orderpulse.sinks.ledger import BASE_RUN

SQL_TYPES = {T.LongType: "BIGINT", T.IntegerType: "INTEGER", T.TimestampType: "TIMESTAMPTZ", T.StringType: "TEXT"}
ARRIVAL = ["kafka_timestamp", *POSITION_COLUMNS]


def sql_type(column: T.StructField) -> str:
    if isinstance(column.dataType, T.DecimalType):
        return f"NUMERIC({column.dataType.precision}, {column.dataType.scale})"
    return SQL_TYPES[type(column.dataType)]


def create_statement(table: str, schema: T.StructType, keys: list[list[str]]) -> str:
    """The table with every rule that its rows keep: types, required columns, checks and unique keys."""
    parts = []
    for column in schema.fields:
        kind = "UUID" if column.name == "event_id" else sql_type(column)
        if column.name == "id":
            kind = "BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        elif column.name not in NULLABLE_COLUMNS:
            kind += " NOT NULL"
        parts.append(f"{column.name} {kind}")
    parts += [f"CONSTRAINT chk_{table}_{name} CHECK ({rule})" for name, rule in EVENT_CHECKS.items() if name in schema.names]
    parts += [f"UNIQUE ({', '.join(key)})" for key in keys]
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(parts)})"


@dataclass(frozen=True)
class Database:
    """Where the tables live; needs the PostgreSQL driver on the class path."""

    url: str
    driver: str = "org.postgresql.Driver"
    properties: dict[str, str] = field(default_factory=dict)

    def options(self) -> dict[str, str]:
        return {"url": self.url, "driver": self.driver, **self.properties}

    def query(self, spark: SparkSession, query: str, first: str | None = None) -> int | None:
        """The single number that ``query`` returns, after the statements ``first`` were run."""
        reader = spark.read.format("jdbc").options(**self.options()).option("query", query)
        if first:
            reader = reader.option("sessionInitStatement", first)
        return reader.load().first()[0]

    def run(self, spark: SparkSession, statement: str) -> None:
        self.query(spark, "SELECT 1 AS n", statement)

    def stage(self, rows: DataFrame, table: str) -> None:
        """Replace the content of a staging table with ``rows``, written by the executors."""
        (rows.write.format("jdbc").options(**self.options()).option("dbtable", table)
         .option("truncate", "true").mode("overwrite").save())

    def read(self, spark: SparkSession, table: str, by: str | None = None) -> DataFrame:
        """A table; with ``by``, a whole-number column, in parallel ranges of it."""
        reader = spark.read.format("jdbc").options(**self.options()).option("dbtable", table)
        if by is None or (highest := self.query(spark, f"SELECT MAX({by}) AS n FROM {table}")) is None:
            return reader.load()
        return (reader.option("partitionColumn", by).option("lowerBound", "0").option("upperBound", str(highest + 1))
                .option("numPartitions", str(spark.sparkContext.defaultParallelism)).load())


class JdbcTable:
    """A table with its staging table and its list of written batches."""

    def __init__(self, spark: SparkSession, db: Database, table: str, schema: T.StructType, staged: T.StructType, keys: list[list[str]]):
        self.spark = spark
        self.db = db
        self.table = table
        self.schema = schema
        self.staged = staged
        db.run(spark, create_statement(table, schema, keys))
        columns = ", ".join(f"{c.name} {sql_type(c)}" for c in staged.fields)
        db.run(spark, f"CREATE UNLOGGED TABLE IF NOT EXISTS {table}_stage ({columns})")
        db.run(spark, f"CREATE TABLE IF NOT EXISTS {table}_batches (run BIGINT, batch BIGINT, first_id BIGINT, PRIMARY KEY (run, batch))")

    def last_run(self) -> int:
        found = self.db.query(self.spark, f"SELECT MAX(run) AS n FROM {self.table}_batches")
        return BASE_RUN if found is None else int(found)

    def commit(self, rows: DataFrame, statements: list[str], count: str) -> int:
        """Stage ``rows``, run ``statements`` as one transaction, and return the number that ``count`` gives."""
        self.db.stage(rows.select(*[F.col(c.name).cast(c.dataType) for c in self.staged.fields]), f"{self.table}_stage")
        return int(self.db.query(self.spark, count, "; ".join(["BEGIN", *statements, "COMMIT"])))


class JdbcEventTable(JdbcTable):
    """An event table, unique by event id and by source position."""

    def __init__(self, spark: SparkSession, db: Database, table: str, schema: T.StructType):
        columns = [c for c in schema.fields if c.name != "id"]
        if "kafka_timestamp" not in schema.names:
            columns.append(T.StructField("kafka_timestamp", T.TimestampType()))
        super().__init__(spark, db, table, schema, T.StructType(columns), [["event_id"], POSITION_COLUMNS])

    def read(self) -> DataFrame:
        return self.db.read(self.spark, self.table, by="id")

    def insert_if_absent(self, candidates: DataFrame, run: int, batch: int, stamps: dict[str, Column],
                         ranges: list | None = None) -> int:
        """Add the rows that first-wins insertion accepts and return their number, also when a batch is replayed.

        ``ranges`` is taken for the sake of the other event tables; the database needs none.
        """
        columns = [c for c in self.schema.names if c != "id"]
        values = ["CAST(event_id AS UUID)" if c == "event_id" else c for c in columns]
        batches = f"{self.table}_batches"
        return self.commit(
            candidates.withColumns({"event_id": event_key(F.col("event_id")), **stamps}),
            [f"INSERT INTO {batches} SELECT {run}, {batch}, COALESCE(MAX(id), 0) + 1 FROM {self.table} ON CONFLICT DO NOTHING",
             f"INSERT INTO {self.table} ({', '.join(columns)}) SELECT {', '.join(values)} FROM {self.table}_stage "
             f"ORDER BY {', '.join(ARRIVAL)} ON CONFLICT DO NOTHING"],
            f"SELECT COUNT(*) AS n FROM {self.table} WHERE id >= (SELECT first_id FROM {batches} WHERE run = {run} AND batch = {batch})")


class JdbcSalesTable(JdbcTable):
    """The per-minute sales table, kept current by window."""

    def __init__(self, spark: SparkSession, db: Database, table: str = SALES_TABLE_NAME):
        super().__init__(spark, db, table, SALES_TABLE_SCHEMA, SALES_TABLE_SCHEMA, [WINDOW_KEY])

    def read(self) -> DataFrame:
        return self.db.read(self.spark, self.table)

    def upsert(self, figures: DataFrame, run: int, batch: int) -> None:
        """Replace or insert the windows of ``figures``; nothing happens if a later batch was written."""
        stamped = figures.select(*SALES_FIGURES, F.lit(batch).alias("spark_batch_id"), F.current_timestamp().alias("loaded_at"))
        columns = self.schema.names
        newer = ", ".join(f"{c} = EXCLUDED.{c}" for c in columns if c not in WINDOW_KEY)
        batches = f"{self.table}_batches"
        self.commit(
            stamped,
            [f"INSERT INTO {self.table} ({', '.join(columns)}) SELECT {', '.join(columns)} FROM {self.table}_stage "
             f"WHERE NOT EXISTS (SELECT 1 FROM {batches} WHERE (run, batch) > ({run}, {batch})) "
             f"ON CONFLICT ({', '.join(WINDOW_KEY)}) DO UPDATE SET {newer}",
             f"INSERT INTO {batches} VALUES ({run}, {batch}, NULL) ON CONFLICT DO NOTHING"],
            f"SELECT COUNT(*) AS n FROM {self.table}")


def jdbc_raw_table(spark: SparkSession, db: Database, table: str = RAW_TABLE_NAME) -> JdbcEventTable:
    return JdbcEventTable(spark, db, table, RAW_TABLE_SCHEMA)


def jdbc_validated_table(spark: SparkSession, db: Database, table: str = VALIDATED_TABLE_NAME) -> JdbcEventTable:
    return JdbcEventTable(spark, db, table, VALIDATED_TABLE_SCHEMA)

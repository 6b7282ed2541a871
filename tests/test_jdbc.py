"""Database tables through a stand-in that keeps statements and staged rows instead of running them."""

import json

import pytest

from orderpulse.plans.data import DataFolder
from orderpulse.schemas import RAW_TABLE_SCHEMA, VALIDATED_TABLE_SCHEMA
from orderpulse.sinks.jdbc import JdbcSalesTable, create_statement, jdbc_raw_table, jdbc_validated_table
from orderpulse.sinks.tables import GroupOffsets, RejectsTable
from orderpulse.sources.topic import starting_offsets_json, stream_topic_dump
from orderpulse.streaming.jobs import start_minute_sales, start_raw_ingest, start_validated_ingest

ONCE = {"availableNow": True}


class Recorded:
    """Answers every count with the number of rows staged last."""

    def __init__(self):
        self.statements, self.staged = [], {}

    def run(self, spark, statement):
        self.statements.append(statement)

    def query(self, spark, query, first=None):
        self.statements += [first] if first else []
        return None if "MAX(run)" in query else len(self.staged.get("last", []))

    def stage(self, rows, table):
        self.staged[table] = self.staged["last"] = rows.collect()


@pytest.fixture()
def stream(spark, odd_dir):
    return lambda: stream_topic_dump(spark, DataFolder(odd_dir).topic_path)


def test_created_tables_carry_all_rules():
    ddl = create_statement("t", VALIDATED_TABLE_SCHEMA, [["event_id"], ["kafka_topic", "kafka_partition", "kafka_offset"]])
    for part in ("id BIGINT GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY", "event_id UUID NOT NULL", "unit_price NUMERIC(12, 2) NOT NULL",
                 "event_time TIMESTAMPTZ NOT NULL", "CHECK (quantity > 0)", "CHECK (unit_price >= 0)", "CHECK (line_total >= 0)",
                 "UNIQUE (event_id)", "UNIQUE (kafka_topic, kafka_partition, kafka_offset)", "city TEXT,", "kafka_timestamp TIMESTAMPTZ,"):
        assert part in ddl
    assert "received_at TIMESTAMPTZ NOT NULL" in create_statement("t", RAW_TABLE_SCHEMA, [])


def test_readers_write_to_database_tables(spark, stream, scratch):
    raw, validated, sales = Recorded(), Recorded(), Recorded()
    rejects = RejectsTable(spark, f"{scratch}/rejects")
    start_raw_ingest(stream(), jdbc_raw_table(spark, raw), rejects, GroupOffsets(spark, f"{scratch}/offsets"),
                     f"{scratch}/c1", trigger=ONCE).awaitTermination()
    start_validated_ingest(stream(), jdbc_validated_table(spark, validated), rejects, f"{scratch}/c2", trigger=ONCE).awaitTermination()
    start_minute_sales(stream(), JdbcSalesTable(spark, sales), f"{scratch}/c3", trigger=ONCE).awaitTermination()

    inserted = raw.statements[-1].split("; ")
    assert inserted[0] == "BEGIN" and inserted[-1] == "COMMIT"
    assert inserted[1].startswith("INSERT INTO raw_order_events_batches SELECT 0, 0,")
    assert "ORDER BY kafka_timestamp, kafka_topic, kafka_partition, kafka_offset ON CONFLICT DO NOTHING" in inserted[2]
    assert all(r["event_id"] == r["event_id"].lower() and r["received_at"] for r in raw.staged["raw_order_events_stage"])
    assert len(validated.staged["spark_order_events_stage"]) > 100
    assert {r["spark_batch_id"] for r in validated.staged["spark_order_events_stage"]} == {0}
    upserts = [s for s in sales.statements if "DO UPDATE" in s]
    assert upserts and all("ON CONFLICT (window_start, window_end) DO UPDATE SET orders_count = EXCLUDED.orders_count" in s for s in upserts)
    assert "(run, batch) > (0, 0)" in upserts[0]


def test_a_fresh_checkpoint_takes_the_next_run_of_the_database(spark, stream, scratch):
    db = Recorded()
    db.query = lambda spark, query, first=None: db.statements.append(first) or (4 if "MAX(run)" in query else 0)
    start_minute_sales(stream(), JdbcSalesTable(spark, db), f"{scratch}/c", trigger=ONCE).awaitTermination()
    assert "(run, batch) > (5, 0)" in [s for s in db.statements if s and "DO UPDATE" in s][0]


def test_offsets_name_every_partition():
    found = json.loads(starting_offsets_json({("t", 1): 7, ("u", 0): 3}, {"t": 3}))
    assert found == {"t": {"0": -2, "1": 7, "2": -2}}
    assert starting_offsets_json({}, {}) == "earliest"

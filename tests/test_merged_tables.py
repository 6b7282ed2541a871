"""Tables that merge their older batches: same rows, few files, and lookups that read few keys."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderpulse.operators import quality
from orderpulse.operators.decode import decode_envelopes
from orderpulse.plans.data import DataFolder
from orderpulse.sinks import merged
from orderpulse.sinks.ledger import BATCH, RUN
from orderpulse.sinks.merged import MergedLog
from orderpulse.sinks.tables import OFFSETS_SCHEMA, GroupOffsets, raw_event_table

NUMBERS = T.StructType([T.StructField("n", T.LongType())])


@pytest.fixture()
def often(monkeypatch):
    """Merges after every third batch, three segments to the next size, and small key files."""
    monkeypatch.setattr(merged, "MERGE_BATCHES", 3)
    monkeypatch.setattr(merged, "SEGMENTS", 3)
    monkeypatch.setattr(merged, "KEYS_PER_BUCKET", 20)


@pytest.fixture(scope="module")
def messages(spark, odd_dir):
    """Valid messages, repeats included, dealt over 6 batches in an order that mixes offsets."""
    decoded = decode_envelopes(DataFolder(odd_dir).envelopes(spark), keep_payload=True)
    rows = quality.with_raw_reject_reason(decoded).where("reject_reason IS NULL AND kafka_offset < 400")
    return rows.withColumn("part", F.pmod(F.hash("kafka_offset"), F.lit(6))).persist()


def insert(table, rows, run, batch):
    return table.insert_if_absent(rows, run, batch, {"received_at": F.current_timestamp()})


def stored(table):
    return sorted((r["event_id"], r["kafka_partition"], r["kafka_offset"]) for r in table.read().collect())


def test_merged_batches_keep_first_wins_insertion(spark, messages, odd_dir, scratch, monkeypatch):
    monkeypatch.setattr(merged, "MERGE_BATCHES", 2)
    monkeypatch.setattr(merged, "SEGMENTS", 2)
    monkeypatch.setattr(merged, "KEYS_PER_BUCKET", 200)
    base = DataFolder(odd_dir).raw_path
    table = raw_event_table(spark, f"{scratch}/merged", base)
    for part in range(6):
        batch = messages.where(F.col("part") == part)
        insert(table, batch, 0, part)
        if part in (2, 5):  # the last batch is replayed, also right after a merge
            before = stored(table)
            insert(table, batch, 0, part)
            assert stored(table) == before
    assert [(s.level, s.buckets > 1) for s in table.rows.segments] == [(1, True)]

    monkeypatch.setattr(merged, "MERGE_BATCHES", 1000)
    plain = raw_event_table(spark, f"{scratch}/plain", base)
    for part in range(6):
        insert(plain, messages.where(F.col("part") == part), 0, part)
    assert stored(table) == stored(plain)
    assert table.read().select("id").distinct().count() == len(stored(table))
    assert insert(table, messages, 1, 0) == 0


def test_files_stay_few_over_fifty_batches(spark, scratch, often):
    log = MergedLog(spark, f"{scratch}/log", NUMBERS).ensure()
    files = []
    for batch in range(50):
        log.write(spark.range(batch, batch + 1).toDF("n").coalesce(1), 0, batch)
        files.append(len([name for name in log.read().inputFiles() if "part-" in name]))
    assert sorted(r["n"] for r in log.read().collect()) == list(range(50))
    assert max(files) <= 16 and max(files[25:]) <= max(files[:25]) + 3
    assert MergedLog(spark, f"{scratch}/log", NUMBERS).last_run() == 0


def test_lookups_read_only_the_files_of_their_keys(spark, scratch, often):
    keys = lambda rows: rows.select(F.col("n").cast("string").alias("key"), F.hash("n").alias("place"))
    log = MergedLog(spark, f"{scratch}/log", NUMBERS, keys=keys, order=["n"]).ensure()
    for batch in range(4):
        log.write(spark.range(batch * 1000, batch * 1000 + 1000).toDF("n"), 0, batch)
    wanted = keys(spark.createDataFrame([(5,), (2999,), (3500,), (9999,)], NUMBERS))
    found = log.merged_keys(wanted)
    assert sorted(r["key"] for r in found.collect()) == ["2999", "5"]  # the fourth batch is not merged yet
    assert log.segments[0].buckets >= 64
    filters = re.search(r"PartitionFilters: \[.*?bucket#\d+ IN \(([^)]*)\)", found._jdf.queryExecution().toString())
    assert filters and filters[1].count(",") <= 3


def test_a_stopped_merge_changes_nothing(spark, scratch, often, monkeypatch):
    log = MergedLog(spark, f"{scratch}/log", NUMBERS).ensure()
    for batch in range(3):
        log.write(spark.range(1).toDF("n"), 0, batch)
    with monkeypatch.context() as stopped:
        stopped.setattr(merged, "BatchLog", None)  # fails after the segment is written and before it counts
        with pytest.raises(TypeError):
            log.write(spark.range(1).toDF("n"), 0, 3)
    assert log.read().count() == 3
    log.write(spark.range(1).toDF("n"), 0, 3)
    assert MergedLog(spark, f"{scratch}/log", NUMBERS).read().select(RUN, BATCH).distinct().count() == 4


def test_merged_offsets_keep_the_latest_commit(spark, scratch, often):
    offsets = GroupOffsets(spark, f"{scratch}/offsets")
    for batch in range(8):
        read = spark.createDataFrame([("t", 0, batch * 10), ("t", 1, 5)], "kafka_topic string, kafka_partition int, kafka_offset long")
        offsets.commit("g", read, 0, batch)
    assert offsets.committed("g") == {("t", 0): 71, ("t", 1): 6}
    assert offsets.read().schema.names == OFFSETS_SCHEMA.names

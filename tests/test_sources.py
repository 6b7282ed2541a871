import json

from pyspark.sql import functions as F

from orderpulse.sources.topic import kafka_options, rebalanced, starting_offsets_json, watch_path
from orderpulse.streaming import runner


def test_starting_offsets_from_committed_progress():
    committed = {("order-events", 0): 316, ("order-events", 7): 351, ("other", 1): 5}
    assert json.loads(starting_offsets_json(committed, {"order-events": 8, "other": 2})) == {
        "order-events": {"0": 316, **{str(p): -2 for p in range(1, 7)}, "7": 351},
        "other": {"0": -2, "1": 5},
    }
    assert starting_offsets_json({}, {}) == "earliest"
    assert kafka_options("broker:9092") == {"kafka.bootstrap.servers": "broker:9092",
                                            "subscribe": "order-events"}


def test_watch_path_keeps_folders_and_globs():
    assert watch_path("/data/topic/") == "/data/topic/"
    assert watch_path("/data/topic/*/*.parquet") == "/data/topic/*/*.parquet"
    assert watch_path("/data/order_envelopes.parquet") == "/data/order_envelopes.parque[t]"


def test_one_large_partition_of_a_batch_is_dealt_over_tasks(spark):
    value = F.expr("concat(uuid(), uuid(), uuid(), uuid(), uuid(), uuid(), uuid(), uuid(), uuid(), uuid())")
    batch = spark.range(0, 20_000, 1, 1).union(spark.range(0, 8, 1, 8)).withColumn("value", value)
    sizes = [r["rows"] for r in rebalanced(batch).groupBy(F.spark_partition_id()).agg(F.count("*").alias("rows"), F.max("value")).collect()]
    assert sum(sizes) == 20_008 and max(sizes) < 10_000


def test_files_of_a_slice_follow_the_largest_slice(spark, scratch, monkeypatch):
    monkeypatch.setattr(runner, "ROWS_PER_FILE", 2000)
    second = F.when(F.col("id") < 1500, 0).otherwise(60)
    messages = spark.range(7500).select(
        F.lit(None).cast("binary").alias("key"), F.lit(None).cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.timestamp_seconds(second).alias("timestamp"))
    runner.slices_as_batches(spark, messages, f"{scratch}/topic", 60)
    stored = spark.read.parquet(f"{scratch}/topic")
    files = stored.groupBy("slice", F.input_file_name()).count().groupBy("slice").agg(F.count("*"), F.sum("count")).orderBy("slice").collect()
    assert [tuple(r) for r in files] == [(0, 2, 1500), (1, 2, 6000)]

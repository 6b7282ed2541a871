"""Publishing keyed order events to the topic.

The key is the order id, so all events of an order land in one partition; every write
waits for all in-sync replicas and retries five times. Needs the Spark Kafka connector
on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderpulse.functions.encode import encode_events
from orderpulse.schemas import DEFAULT_TOPIC

PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.delivery.timeout.ms": "120000",
}


def publish(events: DataFrame, servers: str, topic: str = DEFAULT_TOPIC) -> None:
    """Publish a bounded table of events (a backfill or a replay)."""
    (
        encode_events(events, topic)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .options(**PRODUCER_OPTIONS)
        .save()
    )


def publish_stream(events: DataFrame, servers: str, checkpoint: str,
                   topic: str = DEFAULT_TOPIC, trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of events continuously."""
    writer = (
        encode_events(events, topic)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .options(**PRODUCER_OPTIONS)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()

"""Run a reader or the feed until stopped: ``python -m orderpulse <job> [options]``.

Jobs: ``minute-sales``, ``validated-ingest``, ``raw-ingest`` (readers of the topic) and
``feed`` (synthetic events published to the topic). Readers take the topic from Kafka
(``--kafka``) or from a Parquet dump (``--topic-dump``); ``--once`` processes what is
available and stops instead of running on a trigger. Tables are folders of Parquet files
(``--tables``); with ``--database``, events and sales go to PostgreSQL tables instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from orderpulse.schemas import DEFAULT_GROUP, DEFAULT_TOPIC
from orderpulse.sinks.jdbc import Database, JdbcSalesTable, jdbc_raw_table, jdbc_validated_table
from orderpulse.sinks.kafka import publish_stream
from orderpulse.sinks.minutes import MinuteOrders
from orderpulse.sinks.tables import (
    GroupOffsets,
    HeldProgress,
    OutcomeLog,
    RejectsTable,
    SalesTable,
    raw_event_table,
    validated_event_table,
)
from orderpulse.sources.generate import stream_order_events
from orderpulse.sources.topic import starting_offsets_json, stream_kafka, stream_topic_dump
from orderpulse.streaming.jobs import start_minute_sales, start_raw_ingest, start_validated_ingest
from orderpulse.streaming.runner import AVAILABLE_NOW


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderpulse", description=__doc__)
    parser.add_argument("job", choices=["minute-sales", "validated-ingest", "raw-ingest", "feed"])
    parser.add_argument("--kafka", help="bootstrap servers of the topic")
    parser.add_argument("--topic", default=DEFAULT_TOPIC)
    parser.add_argument("--topic-dump", help="Parquet dump of the topic to read instead of Kafka")
    parser.add_argument("--tables", help="folder of the target tables")
    parser.add_argument("--base", help="existing Parquet table the target starts from")
    parser.add_argument("--database", help="JDBC address of a PostgreSQL database for the event and sales tables")
    parser.add_argument("--offsets-base", help="existing Parquet table of committed group offsets")
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder of this job")
    parser.add_argument("--group", default=DEFAULT_GROUP)
    parser.add_argument("--exact", action="store_true", help="exact distinct order counts")
    parser.add_argument("--rate", type=int, default=1, help="feed: events per second")
    parser.add_argument("--once", action="store_true", help="process available input, then stop")
    parser.add_argument("--interval", help="time between micro-batches, such as '5 seconds'")
    parser.add_argument("--partitions", type=int,
                        help="Kafka: partitions of the topic; lets raw-ingest start at the group's offsets")
    parser.add_argument("--max-offsets-per-trigger", type=int,
                        help="Kafka: most messages per micro-batch")
    parser.add_argument("--max-files-per-trigger", type=int,
                        help="topic dump: most files per micro-batch")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"orderpulse-{args.job}").getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    trigger = AVAILABLE_NOW if args.once else {"processingTime": args.interval} if args.interval else None
    db = Database(args.database) if args.database else None
    if args.job == "feed":
        query = publish_stream(stream_order_events(spark, args.rate), args.kafka, args.checkpoint,
                               args.topic)
        query.awaitTermination()
        return
    offsets = GroupOffsets(spark, f"{args.tables}/group_offsets", args.offsets_base) if args.job == "raw-ingest" else None
    if args.topic_dump:
        source = stream_topic_dump(spark, args.topic_dump, args.max_files_per_trigger)
    else:
        committed = offsets.committed(args.group) if offsets else {}
        partitions = {args.topic: args.partitions} if args.partitions else {}
        source = stream_kafka(spark, args.kafka, args.topic, starting_offsets_json(committed, partitions),
                              args.max_offsets_per_trigger)
    held = None
    if args.job == "minute-sales":
        table = JdbcSalesTable(spark, db) if db else SalesTable(spark, f"{args.tables}/minute_sales_agg", args.base)
        query = start_minute_sales(source, table, args.checkpoint,
                                   distinct="exact" if args.exact else "approx", trigger=trigger,
                                   orders=MinuteOrders(spark, f"{args.tables}/minute_orders") if args.exact else None)
    elif args.job == "validated-ingest":
        table = (jdbc_validated_table(spark, db) if db
                 else validated_event_table(spark, f"{args.tables}/spark_order_events", args.base))
        rejects = RejectsTable(spark, f"{args.tables}/validated_rejects")
        query = start_validated_ingest(source, table, rejects, args.checkpoint, trigger=trigger)
    else:
        table = (jdbc_raw_table(spark, db) if db
                 else raw_event_table(spark, f"{args.tables}/raw_order_events", args.base))
        rejects = RejectsTable(spark, f"{args.tables}/raw_rejects")
        # Files of a dump may hold offsets in any order, so none counts as read before the last file is.
        held = HeldProgress(offsets) if args.topic_dump else None
        outcomes = OutcomeLog(spark, f"{args.tables}/raw_outcomes")
        query = start_raw_ingest(source, table, rejects, offsets, args.checkpoint,
                                 group=args.group, trigger=trigger, outcomes=outcomes, progress=held)
    query.awaitTermination()
    if held and args.once:
        held.release()


if __name__ == "__main__":
    main()

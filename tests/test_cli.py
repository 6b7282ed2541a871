import os
import subprocess
import sys

from pyspark.sql import functions as F

from orderpulse.sinks.tables import OutcomeLog, raw_event_table

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_raw_ingest_from_the_command_line(spark, odd_dir, scratch):
    command = [
        sys.executable, "-m", "orderpulse", "raw-ingest",
        "--topic-dump", f"{odd_dir}/order_envelopes.parquet",
        "--tables", f"{scratch}/tables",
        "--base", f"{odd_dir}/received_order_events.parquet",
        "--offsets-base", f"{odd_dir}/consumer_offsets.parquet",
        "--checkpoint", f"{scratch}/checkpoint",
        "--once",
    ]
    env = {**os.environ, "PYTHONPATH": REPO}
    done = subprocess.run(command, env=env, cwd=scratch, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    logged = raw_event_table(spark, f"{scratch}/tables/raw_order_events").read()
    base = spark.read.parquet(f"{odd_dir}/received_order_events.parquet")
    assert logged.count() > 0
    assert logged.join(base, F.lower(logged.event_id) == F.lower(base.event_id), "left_semi").count() == 0
    outcomes = {r["outcome"]: r["rows"] for r in
                OutcomeLog(spark, f"{scratch}/tables/raw_outcomes").totals().collect()}
    assert outcomes["inserted"] == logged.count()

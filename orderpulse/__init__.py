"""orderpulse: Spark jobs for a topic of keyed JSON order events.

Decode and validate messages, keep each event once by event id and source position,
set invalid messages aside, and keep per-minute order, item and revenue totals current
with watermarks and replay-safe upserts, in batch or as Structured Streaming queries.
"""

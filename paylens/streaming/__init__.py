"""Incremental maintenance of the flat tables from the delivery log by
Structured Streaming."""

from paylens.streaming.jobs import (
    feed_stream,
    maintained_table,
    maintained_totals,
    resume_feed_ingest,
    run_feed_stream,
    stream_map_transaction,
    stream_quarterly_totals,
)

__all__ = [
    "feed_stream",
    "maintained_table",
    "maintained_totals",
    "resume_feed_ingest",
    "run_feed_stream",
    "stream_map_transaction",
    "stream_quarterly_totals",
]

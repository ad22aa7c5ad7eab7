"""Structured Streaming jobs: register upserts, link directory, section counts and
flow ingest, each restartable from its checkpoint without loss or repeats."""

from flowlens.streaming.ingest import stream_clean_flows, stream_section_counts
from flowlens.streaming.register import stream_link_directory, stream_register_upsert, upsert_latest
from flowlens.streaming.sources import run_until_caught_up, stream_table

__all__ = [
    "run_until_caught_up",
    "stream_clean_flows",
    "stream_link_directory",
    "stream_register_upsert",
    "stream_section_counts",
    "stream_table",
    "upsert_latest",
]

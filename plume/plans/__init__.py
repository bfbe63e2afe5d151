"""End-to-end plans built from the operators, sources and streams."""

from plume.plans.backfill import consume_batch
from plume.plans.ingest import (
    IngestRun,
    ingest_and_consume,
    ingest_feed,
    ingest_live,
    ingest_poll_stream,
    page_outcomes,
    report_from_saved,
    summarize_ingest,
    with_provenance,
)
from plume.plans.republish import loose_to_typed_messages, raw_to_typed_topic

__all__ = [
    "IngestRun",
    "consume_batch",
    "ingest_and_consume",
    "ingest_feed",
    "ingest_live",
    "ingest_poll_stream",
    "loose_to_typed_messages",
    "page_outcomes",
    "raw_to_typed_topic",
    "report_from_saved",
    "summarize_ingest",
    "with_provenance",
]

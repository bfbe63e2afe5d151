"""Structured Streaming consumers and sinks."""

from plume.streaming.consume import consume_stream, reading_stream, readings

__all__ = [
    "consume_stream",
    "reading_stream",
    "readings",
]

"""plume: a Spark engine for pollutant-reading ingest.

It fetches a paginated measurements API (live, or from saved responses),
publishes the readings as messages to a topic (Kafka or a folder of Parquet
files), and turns those messages into typed reading tables and streams. All
operators are DataFrame-to-DataFrame functions that work on batch and
Structured Streaming input alike.
"""

__version__ = "0.1.0"

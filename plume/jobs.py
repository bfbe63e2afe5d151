"""Ready-made jobs over a folder of the ingest's tables.

Each job takes a session and ``table_dir``, the folder that holds
``feed_polls``, ``api_responses``, ``reading_topic`` and ``raw_topic`` as
Parquet, and returns a DataFrame. Jobs that stream, publish or write tables do
so under a fresh folder below ``spark.checkpoint.dir``. They return the
written table read back, so the result is what a downstream reader sees.

Each table is a Parquet file or a folder of them. The topics are read as folder
topics either way, and a Kafka topic runs the same code.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, functions as F

from plume import operators as ops
from plume.functions.time import parse_instant
from plume.operators.pages import parsed_envelope
from plume.plans.backfill import consume_batch as write_batch_readings
from plume.plans.ingest import (
    default_parallelism,
    ingest_and_consume,
    ingest_feed,
    ingest_live,
    live_report_from_saved,
    report_from_saved,
    with_provenance,
)
from plume.plans.quarantine import unparsable_messages as quarantine
from plume.plans.republish import raw_to_typed_topic as republish_stream
from plume.schemas import LOOSE, READING_FIELDS, TYPED
from plume.session import run_folder, table_path
from plume.sources.api import SavedResponses, api_page_scan as scan_pages, requested_pages
from plume.sources.topics import TopicFolder, at_least
from plume.streaming.consume import consume_stream, reading_stream
from plume.streaming.sinks import append_to_table, console_sink as print_stream, run_to_end

# The moment the recency jobs look back from. It is fixed, not read from the
# clock, so reruns and restarted streams keep the same rows.
AS_OF = datetime(2025, 9, 15, 12, 0, 0, tzinfo=timezone.utc)

AVAILABLE_NOW = {"availableNow": True}


def _read(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(table_dir, name))


def _cores(spark: SparkSession) -> int:
    """Tasks to spread a parse over: the cluster's default parallelism."""
    return default_parallelism(spark)


def _responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved responses, spread over all cores: bodies are large and parsing
    them is the work, while one file may hold them in a single split."""
    return at_least(_read(spark, table_dir, "api_responses"), _cores(spark))


def reading_topic(table_dir: str, min_partitions: int | None = None) -> TopicFolder:
    """The typed topic stored as ``reading_topic.parquet``."""
    return TopicFolder(table_path(table_dir, "reading_topic"), name="readings", min_partitions=min_partitions)


def raw_topic(table_dir: str, min_partitions: int | None = None) -> TopicFolder:
    """The loose topic stored as ``raw_topic.parquet``."""
    return TopicFolder(table_path(table_dir, "raw_topic"), name="readings_raw", min_partitions=min_partitions)


def _typed(spark: SparkSession, table_dir: str) -> DataFrame:
    return ops.typed_readings(reading_topic(table_dir, _cores(spark)).read(spark))


def _stream_to_table(spark: SparkSession, label: str, stream: DataFrame) -> DataFrame:
    folder = run_folder(spark, label)
    run_to_end(append_to_table(stream, f"{folder}/table", f"{folder}/checkpoint", AVAILABLE_NOW))
    return spark.read.parquet(f"{folder}/table")


# Page API -------------------------------------------------------------------


# DuckDB text of the requested pages: 1 to max(1, ceil(found / page_limit)).
_REQUESTED_PAGES_CTE = """
polls AS (
  SELECT *, strftime(timezone('UTC', as_of) - to_minutes(lookback_minutes), '%Y-%m-%dT%H:%M:%S') AS date_from
  FROM feed_polls
),
pages AS (
  SELECT poll_id, profile, base_url, page_limit, found, date_from,
         unnest(range(1, greatest(1, CAST(ceil(coalesce(found, 0) / page_limit) AS BIGINT)) + 1)) AS page
  FROM polls
),
answers AS (
  SELECT poll_id, page, status, body, fetched_at
  FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY poll_id, page ORDER BY fetched_at DESC, status DESC NULLS LAST) = 1
)"""

# The answer of every requested page: its latest saved response, or nulls.
PAGE_ANSWERS_SQL = f"""
WITH {_REQUESTED_PAGES_CTE}
SELECT p.poll_id, CAST(p.page AS INTEGER) AS page, a.status, a.body, a.fetched_at
FROM pages p LEFT JOIN answers a ON a.poll_id = p.poll_id AND a.page = p.page
"""


def api_page_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every requested page of every poll, answered once from the saved
    responses; failed and unanswered pages included."""
    requests = requested_pages(_read(spark, table_dir, "feed_polls"))
    return scan_pages(requests, SavedResponses(_read(spark, table_dir, "api_responses")))


# Saved responses the typed profile accepts.
TWO_XX_RESPONSES_SQL = """
SELECT poll_id, page, status, body, fetched_at FROM api_responses WHERE status BETWEEN 200 AND 299
"""


def filter_ok_responses_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved responses with any 2xx status."""
    return ops.filter_ok_responses(_read(spark, table_dir, "api_responses"), TYPED)


# Saved responses the loose profile accepts.
STATUS_200_RESPONSES_SQL = """
SELECT poll_id, page, status, body, fetched_at FROM api_responses WHERE status = 200
"""


def filter_ok_responses_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """Saved responses with status 200."""
    return ops.filter_ok_responses(_read(spark, table_dir, "api_responses"), LOOSE)


# Each poll's cutoff: as_of less the lookback, UTC, to the second.
POLL_CUTOFFS_SQL = """
SELECT poll_id, strftime(timezone('UTC', as_of) - to_minutes(lookback_minutes), '%Y-%m-%dT%H:%M:%S') AS date_from
FROM feed_polls
"""


def lookback_cutoff(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each poll's request cutoff as UTC text."""
    return ops.lookback_cutoff(_read(spark, table_dir, "feed_polls")).select("poll_id", "date_from")


# The pages each poll requests.
REQUESTED_PAGES_SQL = f"""
WITH {_REQUESTED_PAGES_CTE}
SELECT poll_id, CAST(page AS INTEGER) AS page, found, page_limit FROM pages
"""


def expand_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pages each poll requests."""
    return ops.expand_pages(_read(spark, table_dir, "feed_polls")).select("poll_id", "page", "found", "page_limit")


# The request URL of every requested page.
REQUEST_URLS_SQL = f"""
WITH {_REQUESTED_PAGES_CTE}
SELECT poll_id, CAST(page AS INTEGER) AS page, profile,
       base_url || '?limit=' || page_limit || '&page=' || page
       || CASE WHEN profile = 'typed' THEN '&has_geo=true' ELSE '' END
       || '&date_from=' || replace(date_from, ':', '%3A') AS url
FROM pages
"""


def build_request_url(spark: SparkSession, table_dir: str) -> DataFrame:
    """The request URL of every requested page."""
    return requested_pages(_read(spark, table_dir, "feed_polls")).select("poll_id", "page", "profile", "url")


def parse_envelope(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every saved body parsed into metadata, count and raw records."""
    responses = _responses(spark, table_dir).select("poll_id", "page", "status", "fetched_at", "body")
    return ops.parse_envelope(responses)


def _explode(spark: SparkSession, table_dir: str) -> DataFrame:
    responses = _responses(spark, table_dir).select("poll_id", "page", "fetched_at", "body")
    return ops.explode_results(parsed_envelope(responses))


def explode_results(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per raw record of every saved body."""
    return _explode(spark, table_dir).select("poll_id", "page", "fetched_at", "pos", "record")


def conform_measurement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw record bound to the typed reading."""
    return ops.conform_measurement(_explode(spark, table_dir).select("poll_id", "page", "pos", "record"))


def encode_passthrough(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every raw record as one whole-record message."""
    records = _explode(spark, table_dir)
    return ops.encode_passthrough(records, keep=("poll_id", "page", "pos"))


# Ingest ---------------------------------------------------------------------


def _ingest(spark: SparkSession, table_dir: str, profile: str) -> DataFrame:
    folder = run_folder(spark, f"ingest-{profile}")
    topic = TopicFolder(f"{folder}/topic", name=f"readings-{profile}")
    fetcher = SavedResponses(_responses(spark, table_dir))
    ingest_feed(spark, _read(spark, table_dir, "feed_polls"), fetcher, topic, profile, f"{folder}/run")
    return with_provenance(topic.read(spark))


def ingest_feed_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed polls ingested into a fresh topic folder; the published messages."""
    return _ingest(spark, table_dir, TYPED)


def ingest_feed_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loose polls ingested into a fresh topic folder; the published messages."""
    return _ingest(spark, table_dir, LOOSE)


# Per poll: pages requested and failed, whether page 1 gave a count, and the
# records its accepted pages publish.
INGEST_REPORT_SQL = f"""
WITH {_REQUESTED_PAGES_CTE},
outcomes AS (
  SELECT p.poll_id, p.profile, p.found, p.page,
         coalesce(CASE WHEN p.profile = 'typed' THEN a.status BETWEEN 200 AND 299 ELSE a.status = 200 END, false)
         AND coalesce(CASE WHEN json_valid(a.body) THEN json_type(a.body) = 'OBJECT' END, false) AS accepted,
         CASE WHEN json_valid(a.body) THEN
           CASE WHEN json_type(a.body) = 'OBJECT' AND json_type(a.body, '$.results') = 'ARRAY'
                THEN json_array_length(a.body, '$.results') END
         END AS n_results
  FROM pages p LEFT JOIN answers a ON a.poll_id = p.poll_id AND a.page = p.page
),
per_poll AS (
  SELECT poll_id, profile, found,
         CAST(count(*) AS INTEGER) AS pages_requested,
         CAST(sum(CASE WHEN accepted THEN 0 ELSE 1 END) AS INTEGER) AS pages_failed,
         NOT bool_or(page = 1 AND accepted) OR found IS NULL AS count_missing,
         coalesce(sum(CASE WHEN accepted THEN coalesce(n_results, 0) END), 0) AS accepted_records
  FROM outcomes GROUP BY poll_id, profile, found
)
SELECT poll_id, profile, found, pages_requested, pages_failed, count_missing,
       CAST(CASE WHEN count_missing THEN 0 ELSE accepted_records END AS BIGINT) AS records_published
FROM per_poll
"""


def _ingest_live(spark: SparkSession, table_dir: str, profile: str) -> DataFrame:
    folder = run_folder(spark, f"live-{profile}")
    topic = TopicFolder(f"{folder}/topic", name=f"readings-{profile}")
    fetcher = SavedResponses(_responses(spark, table_dir))
    ingest_live(spark, _read(spark, table_dir, "feed_polls"), fetcher, topic, profile, f"{folder}/run")
    return with_provenance(topic.read(spark))


def ingest_live_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed polls run as live polls: each poll's page range comes from the
    count its page 1 reports, not from a stored count. The published
    messages."""
    return _ingest_live(spark, table_dir, TYPED)


def ingest_live_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loose polls run as live polls, page range from page 1's count. The
    published messages."""
    return _ingest_live(spark, table_dir, LOOSE)


# Per poll, run as a live poll: the page range and found come from the count
# page 1 reports when page 1 is accepted.
LIVE_INGEST_REPORT_SQL = r"""
WITH answers AS (
  SELECT poll_id, page, status, body
  FROM api_responses
  QUALIFY row_number() OVER (PARTITION BY poll_id, page ORDER BY fetched_at DESC, status DESC NULLS LAST) = 1
),
judged AS (
  SELECT poll_id, page, status,
         CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
         CASE WHEN json_valid(body) THEN
           CASE WHEN json_type(body) = 'OBJECT' AND json_type(body, '$.results') = 'ARRAY'
                THEN json_array_length(body, '$.results') END
         END AS n_results,
         CASE WHEN json_valid(body) THEN json_extract_string(body, '$.meta.found') END AS found_text
  FROM answers
),
page_one AS (
  SELECT f.poll_id, f.profile, f.page_limit,
         CASE WHEN coalesce(CASE WHEN f.profile = 'typed' THEN j.status BETWEEN 200 AND 299 ELSE j.status = 200 END, false)
                   AND coalesce(j.is_object, false)
                   AND regexp_matches(j.found_text, '^[+-]?[0-9]+(\.0*)?$')
              THEN TRY_CAST(regexp_extract(j.found_text, '^[+-]?[0-9]+') AS BIGINT) END AS found
  FROM feed_polls f LEFT JOIN judged j ON j.poll_id = f.poll_id AND j.page = 1
),
pages AS (
  SELECT poll_id, profile, found,
         unnest(range(1, greatest(1, CAST(ceil(coalesce(found, 0) / page_limit) AS BIGINT)) + 1)) AS page
  FROM page_one
),
outcomes AS (
  SELECT p.poll_id, p.profile, p.found, p.page,
         coalesce(CASE WHEN p.profile = 'typed' THEN j.status BETWEEN 200 AND 299 ELSE j.status = 200 END, false)
         AND coalesce(j.is_object, false) AS accepted,
         j.n_results
  FROM pages p LEFT JOIN judged j ON j.poll_id = p.poll_id AND j.page = p.page
),
per_poll AS (
  SELECT poll_id, profile, found,
         CAST(count(*) AS INTEGER) AS pages_requested,
         CAST(sum(CASE WHEN accepted THEN 0 ELSE 1 END) AS INTEGER) AS pages_failed,
         NOT bool_or(page = 1 AND accepted) OR found IS NULL AS count_missing,
         coalesce(sum(CASE WHEN accepted THEN coalesce(n_results, 0) END), 0) AS accepted_records
  FROM outcomes GROUP BY poll_id, profile, found
)
SELECT poll_id, profile, found, pages_requested, pages_failed, count_missing,
       CAST(CASE WHEN count_missing THEN 0 ELSE accepted_records END AS BIGINT) AS records_published
FROM per_poll
"""


def ingest_live_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per poll run as a live poll: pages requested from page 1's count,
    pages failed, whether page 1 gave a count, and messages published."""
    return live_report_from_saved(_read(spark, table_dir, "feed_polls"), _responses(spark, table_dir))


def ingest_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per poll: pages requested and failed, and messages published."""
    return report_from_saved(_read(spark, table_dir, "feed_polls"), _responses(spark, table_dir))


def _ingest_and_consume(spark: SparkSession, table_dir: str, profile: str) -> DataFrame:
    fetcher = SavedResponses(_responses(spark, table_dir))
    polls = _read(spark, table_dir, "feed_polls")
    table = ingest_and_consume(spark, polls, fetcher, profile, run_folder(spark, f"flow-{profile}"))
    return spark.read.parquet(table)


def ingest_and_consume_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed ingest into a fresh topic, streamed back into typed readings."""
    return _ingest_and_consume(spark, table_dir, TYPED)


def ingest_and_consume_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loose ingest into a fresh topic, streamed back into loose readings."""
    return _ingest_and_consume(spark, table_dir, LOOSE)


# Topics and consumers -------------------------------------------------------


def _consume(spark: SparkSession, topic: TopicFolder, profile: str, label: str, transform=None) -> DataFrame:
    folder = run_folder(spark, label)
    query = consume_stream(
        spark, topic, profile, f"{folder}/table", f"{folder}/checkpoint", AVAILABLE_NOW, transform
    )
    run_to_end(query)
    return spark.read.parquet(f"{folder}/table")


def consume_stream_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed topic streamed into flat typed readings."""
    return _consume(spark, reading_topic(table_dir, _cores(spark)), TYPED, "consume-typed")


def consume_stream_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loose topic streamed into nested loose readings."""
    return _consume(spark, raw_topic(table_dir, _cores(spark)), LOOSE, "consume-loose")


# Every stored typed-topic message with its position and time.
STORED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", "timestamp", value FROM reading_topic
"""


def topic_stream_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed topic read as a stream from its first message."""
    stream = reading_topic(table_dir).read_stream(spark).select("topic", "partition", "offset", "timestamp", "value")
    return _stream_to_table(spark, "topic-scan", stream)


# The values a publish must return: every stored value, byte for byte.
STORED_VALUES_SQL = """
SELECT value FROM reading_topic
"""


def topic_publish(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every typed-topic value published to a fresh topic folder and read back."""
    target = TopicFolder(f"{run_folder(spark, 'publish')}/topic", name="readings")
    target.publish(reading_topic(table_dir).read(spark).select("value"))
    return target.read(spark).select("value")


def console_sink(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed readings stream printed batch by batch; returns one row per
    printed batch with its row count."""
    folder = run_folder(spark, "console")
    stream = reading_stream(spark, reading_topic(table_dir), TYPED)
    printed: list[tuple[int, int]] = []
    print_stream(
        stream, f"{folder}/checkpoint", trigger=AVAILABLE_NOW, on_batch=lambda b, n: printed.append((b, n))
    )
    return spark.createDataFrame(printed, "batch_id long, rows long")


def consume_batch_typed(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole typed topic read once as a batch into a typed reading table."""
    table = f"{run_folder(spark, 'backfill-typed')}/table"
    return spark.read.parquet(write_batch_readings(spark, reading_topic(table_dir, _cores(spark)), TYPED, table))


def consume_batch_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole loose topic read once as a batch into a loose reading table."""
    table = f"{run_folder(spark, 'backfill-loose')}/table"
    return spark.read.parquet(write_batch_readings(spark, raw_topic(table_dir, _cores(spark)), LOOSE, table))


# Reading operators over the typed topic ------------------------------------


# The typed readings of every stored message whose bytes are valid UTF-8
# (how other bytes parse is left open), stated in DuckDB's JSON functions.
VALID_UTF8_TYPED_READINGS_SQL = r"""
WITH payloads AS (
  SELECT TRY(decode(value)) AS p FROM reading_topic
  WHERE value IS NULL OR TRY(decode(value)) IS NOT NULL
),
parsed AS (
  SELECT p, coalesce(CASE WHEN json_valid(p) THEN json_type(p) = 'OBJECT' END, false) AS obj FROM payloads
),
fields AS (
  SELECT obj,
         CASE WHEN obj THEN json_extract(p, '$.location') END AS location_j,
         CASE WHEN obj THEN json_extract(p, '$.parameter') END AS parameter_j,
         CASE WHEN obj THEN json_extract(p, '$.date') END AS date_j,
         CASE WHEN obj THEN json_extract(p, '$.coordinates') END AS coordinates_j,
         CASE WHEN obj THEN json_extract(p, '$.unit') END AS unit_j,
         CASE WHEN obj THEN json_extract(p, '$.country') END AS country_j,
         CASE WHEN obj THEN json_extract(p, '$.city') END AS city_j,
         CASE WHEN obj THEN json_extract(p, '$.value') END AS value_j
  FROM parsed
)
SELECT
  CASE WHEN json_type(location_j) <> 'NULL' THEN json_extract_string(location_j, '$') END AS location,
  CASE WHEN json_type(parameter_j) <> 'NULL' THEN json_extract_string(parameter_j, '$') END AS parameter,
  CASE WHEN json_type(date_j) = 'OBJECT' THEN map_from_entries(list_transform(json_keys(date_j),
       lambda k: {'key': k, 'value': json_extract_string(date_j, '$."' || k || '"')})) END AS date,
  CASE WHEN json_type(coordinates_j) = 'OBJECT'
        AND coalesce(list_bool_and(list_transform(json_keys(coordinates_j),
            lambda k: json_type(coordinates_j, '$."' || k || '"') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'))), true)
       THEN map_from_entries(list_transform(json_keys(coordinates_j),
            lambda k: {'key': k, 'value': CAST(json_extract(coordinates_j, '$."' || k || '"') AS DOUBLE)})) END AS coordinates,
  CASE WHEN json_type(unit_j) <> 'NULL' THEN json_extract_string(unit_j, '$') END AS unit,
  CASE WHEN json_type(country_j) <> 'NULL' THEN json_extract_string(country_j, '$') END AS country,
  CASE WHEN json_type(city_j) <> 'NULL' THEN json_extract_string(city_j, '$') END AS city,
  CASE WHEN json_type(value_j) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(value_j AS DOUBLE)
       WHEN json_type(value_j) = 'VARCHAR' AND json_extract_string(value_j, '$') = 'NaN' THEN CAST('NaN' AS DOUBLE)
  END AS value
FROM fields
"""


def decode_payload(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every typed-topic message as text."""
    return ops.decode_payload(reading_topic(table_dir, _cores(spark)).read(spark))


def parse_measurement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every typed-topic message parsed into a typed struct."""
    return ops.parse_measurement(ops.decode_payload(reading_topic(table_dir, _cores(spark)).read(spark)))


def parse_measurement_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every loose-topic message parsed into a loose struct."""
    return ops.loose_readings(raw_topic(table_dir, _cores(spark)).read(spark))


def flatten_measurement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every typed-topic message as eight flat typed columns."""
    return _typed(spark, table_dir)


def filter_lookback(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed readings from the hour before the fixed as-of time onward."""
    return ops.filter_lookback(_typed(spark, table_dir), AS_OF)


def filter_has_geo(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed readings that carry coordinates."""
    return ops.filter_has_geo(_typed(spark, table_dir))


def encode_measurement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every typed reading encoded as a typed message."""
    return ops.encode_measurement(_typed(spark, table_dir))


def describe_measurement(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every typed reading with its one-line description."""
    return ops.describe_measurement(_typed(spark, table_dir))


def unparsable_messages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed-topic messages that give no reading field, written to their own
    quarantine folder and read back."""
    folder = f"{run_folder(spark, 'quarantine')}/table"
    quarantine(reading_topic(table_dir, _cores(spark)).read(spark)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def late_readings(spark: SparkSession, table_dir: str, delay_seconds: int = 3600) -> DataFrame:
    """Typed readings stored more than ``delay_seconds`` after they were measured,
    once for each (partition, offset): how late a windowed consumer must expect
    readings to be. Readings without a readable date are left out."""
    keep = ("partition", "offset", "timestamp")
    readings = ops.typed_readings(reading_topic(table_dir, _cores(spark)).read(spark), keep=keep)
    timed = readings.withColumn("measured_at", parse_instant(F.col("date")["utc"]))
    delay = (F.unix_micros("timestamp") - F.unix_micros("measured_at")) / 1_000_000
    late = timed.withColumn("delay_seconds", delay).filter(F.col("delay_seconds") > delay_seconds)
    columns = [*keep, "measured_at", "delay_seconds", *READING_FIELDS]
    return ops.once_per_position(late).select(*columns)


# Streams with filters and projections --------------------------------------


def _recent_geo(readings: DataFrame) -> DataFrame:
    return ops.filter_has_geo(ops.filter_lookback(readings, AS_OF))


def _recent_loose(readings: DataFrame) -> DataFrame:
    return ops.filter_lookback(readings, AS_OF, date="measurement_data.date")


def recent_geo_readings_plan(spark: SparkSession, table_dir: str) -> DataFrame:
    """The rows of :func:`recent_geo_readings` as one batch read, without
    streaming: the same plan over the whole topic."""
    return _recent_geo(_typed(spark, table_dir))


def recent_geo_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed readings of the last hour before the as-of time with coordinates,
    streamed."""
    return _consume(spark, reading_topic(table_dir, _cores(spark)), TYPED, "recent-geo", _recent_geo)


def recent_readings_loose(spark: SparkSession, table_dir: str) -> DataFrame:
    """Loose readings of the last hour before the as-of time, streamed."""
    return _consume(spark, raw_topic(table_dir, _cores(spark)), LOOSE, "recent-loose", _recent_loose)


def described_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed readings streamed with their description attached."""
    return _consume(spark, reading_topic(table_dir, _cores(spark)), TYPED, "described", ops.describe_measurement)


def raw_to_typed_topic(spark: SparkSession, table_dir: str) -> DataFrame:
    """The loose topic republished, streaming, as a typed topic; the typed
    messages read back."""
    folder = run_folder(spark, "republish")
    target = TopicFolder(f"{folder}/topic", name="readings")
    source = raw_topic(table_dir, _cores(spark))
    run_to_end(republish_stream(spark, source, target, f"{folder}/checkpoint", AVAILABLE_NOW))
    return target.read(spark).select("value")


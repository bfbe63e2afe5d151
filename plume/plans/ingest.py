"""Ingest: one poll run from the page API to a message topic.

The plan of :func:`ingest_feed`:

1. ``requested_pages``: one request row per poll and page, each with its
   cutoff (fixed from the poll's ``as_of``) and URL. These rows are small.
2. The fetcher answers every request once. Saved responses are shuffled once
   on (poll_id, page) to pick each page's answer (top row per page kept in
   each map task first), narrowed to the requested pages and parsed. Live
   requests are spread round-robin over ``max_concurrency`` tasks and staged.
3. ``page_outcomes``: the profile's status rule plus "the body is one JSON
   object" decide whether a page is accepted. Each body is parsed once, and
   its records are kept as JSON text.
4. The outcomes are written to a staging table in the run folder. Both the
   report and the publish read it, so no page is fetched or parsed twice.
5. The report: one row per poll, an aggregation over small columns.
6. The publish: accepted pages of polls whose page 1 was accepted and whose
   count is known. They are exploded, encoded per profile and appended to
   the topic. Provenance (poll_id, page, pos) travels in the message headers.

Records are not filtered by time or coordinates: those are request
parameters. Nothing is deduplicated across pages or polls.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plume.operators.filters import status_accepted
from plume.operators.pages import explode_results, with_envelope
from plume.operators.records import conform_measurement, encode_measurement, encode_passthrough
from plume.schemas import LOOSE, POLL_SCHEMA, TYPED
from plume.session import run_folder as new_folder
from plume.sources.api import SavedResponses, requested_pages
from plume.sources.topics import TopicFolder, at_least
from plume.streaming.consume import consume_stream
from plume.streaming.sinks import run_to_end, with_trigger

PROVENANCE = ("poll_id", "page", "pos")

def parse_bodies(answers: DataFrame) -> DataFrame:
    """Answer rows with the body replaced by its parsed envelope:
    ``is_envelope``, ``n_results`` and ``results`` (records as JSON text)."""
    return with_envelope(answers, "body", ("is_envelope", "n_results", "results"))


def count_bodies(answers: DataFrame) -> DataFrame:
    """Answer rows with the body replaced by ``is_envelope`` and
    ``n_results`` only, for reports that publish nothing."""
    return with_envelope(answers, "body", ("is_envelope", "n_results"))


def page_outcomes(answered: DataFrame) -> DataFrame:
    """Answered page requests (bodies already parsed by :func:`parse_bodies`)
    to outcomes: ``accepted`` is the profile's status rule and a body that
    is one JSON object."""
    accepted = status_accepted(F.col("status"), F.col("profile")) & F.coalesce(F.col("is_envelope"), F.lit(False))
    columns = ["poll_id", "profile", "found", "page", "status", "fetched_at", "n_results"]
    if "results" in answered.columns:
        columns.append("results")
    return answered.select(*columns, accepted.alias("accepted"))


def summarize_ingest(outcomes: DataFrame) -> DataFrame:
    """One report row per poll from page outcomes (small columns only).

    ``pages_failed`` counts requested pages that were not accepted, missing
    ones included. ``count_missing`` marks a poll whose page 1 was not
    accepted or whose count is unknown. Such a poll publishes nothing.
    """
    per_poll = outcomes.groupBy("poll_id", "profile", "found").agg(
        F.count(F.lit(1)).cast("int").alias("pages_requested"),
        F.sum(F.when(~F.col("accepted"), 1).otherwise(0)).cast("int").alias("pages_failed"),
        F.max(F.when((F.col("page") == 1) & F.col("accepted"), True).otherwise(False)).alias("page_one_ok"),
        F.sum(F.when(F.col("accepted"), F.coalesce(F.col("n_results"), F.lit(0)))).alias("accepted_records"),
    )
    count_missing = ~F.col("page_one_ok") | F.col("found").isNull()
    return per_poll.select(
        "poll_id",
        "profile",
        "found",
        "pages_requested",
        "pages_failed",
        count_missing.alias("count_missing"),
        F.when(count_missing, F.lit(0))
        .otherwise(F.coalesce(F.col("accepted_records"), F.lit(0)))
        .cast("bigint")
        .alias("records_published"),
    )


def report_from_saved(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """The ingest report of ``polls`` answered from saved ``responses``,
    without publishing.

    Bodies are reduced to their counts where they are stored, before the
    shuffle that picks each page's answer, so only small columns cross the
    network.
    """
    requests = requested_pages(polls).select("poll_id", "profile", "found", "page")
    answered = SavedResponses(responses).fetch(requests, prepare=count_bodies, prepare_where_stored=True)
    return summarize_ingest(page_outcomes(answered))


def count_bodies_with_found(answers: DataFrame) -> DataFrame:
    """:func:`count_bodies` plus ``reported_found``, the count a body's meta
    reports."""
    parsed = with_envelope(answers, "body", ("is_envelope", "found", "n_results"))
    return parsed.withColumnRenamed("found", "reported_found")


def live_report_from_saved(polls: DataFrame, responses: DataFrame) -> DataFrame:
    """The ingest report of ``polls`` run as live polls, answered from saved
    ``responses``, without publishing: each poll's page range comes from the
    count its page 1 reports, and ``found`` is that count (null when page 1
    is not accepted). Bodies are reduced to counts where they are stored, once."""
    folder = new_folder(polls.sparkSession, "live-answers")
    saved = SavedResponses(responses).answers(count_bodies_with_found, prepare_where_stored=True)
    saved.write.parquet(folder)
    answers = polls.sparkSession.read.parquet(folder)
    polls = polls.drop("found")
    counts = reported_counts(polls.select("poll_id", "profile").join(answers.where("page = 1"), "poll_id"))
    requests = requested_pages(polls.join(counts, "poll_id", "left")).select("poll_id", "profile", "found", "page")
    return summarize_ingest(page_outcomes(requests.join(answers, ["poll_id", "page"], "left")))


def publishable_records(outcomes: DataFrame) -> DataFrame:
    """Records to publish: every results element of every accepted page of a
    poll whose page 1 was accepted and whose count is known.

    Small columns decide which pages these are. Records then meet the decision on
    their own page, so those of one large poll stay spread over many tasks."""
    accepted = outcomes.where("accepted").select("poll_id", "page", "found")
    counted = accepted.where((F.col("page") == 1) & F.col("found").isNotNull()).select("poll_id")
    chosen = accepted.select("poll_id", "page").join(counted, "poll_id", "left_semi")
    pages = outcomes.where("accepted").select("poll_id", "page", "results")
    return explode_results(pages.join(chosen, ["poll_id", "page"], "left_semi"))


def provenance_headers() -> Column:
    """Message headers naming the poll, page and position of a record."""
    return F.array(
        *[
            F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value"))
            for name in PROVENANCE
        ]
    )


def encode_records(records: DataFrame, profile: str) -> DataFrame:
    """Records to messages: conformed to the typed reading and encoded
    (typed), or passed through whole (loose). Each message keeps its
    provenance in ``headers``."""
    records = records.withColumn("headers", provenance_headers())
    if profile == TYPED:
        return encode_measurement(conform_measurement(records), keep=("headers",))
    if profile == LOOSE:
        return encode_passthrough(records, keep=("headers",))
    raise ValueError(f"unknown profile {profile!r}")


def with_provenance(messages: DataFrame) -> DataFrame:
    """Read poll_id, page and pos back from message headers."""
    headers = F.map_from_entries(F.col("headers"))

    def header(name: str, kind: str) -> Column:
        return F.element_at(headers, F.lit(name)).cast("string").cast(kind).alias(name)

    return messages.select(header("poll_id", "bigint"), header("page", "int"), header("pos", "int"), "value")


@dataclass(frozen=True)
class IngestRun:
    """Where one ingest left its results."""

    topic: object
    pages: str
    report: str


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's default parallelism, or the shuffle partition count where
    the session has no SparkContext."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def publish_outcomes(
    spark: SparkSession,
    answered: DataFrame,
    topic,
    profile: str,
    run_folder: str,
    min_partitions: int | None = None,
) -> IngestRun:
    """Stage the outcomes of answered pages, write the per-poll report and
    publish the accepted records of ``profile`` polls to ``topic``."""
    pages_path, report_path = f"{run_folder}/pages", f"{run_folder}/report"
    page_outcomes(answered).write.mode("errorifexists").parquet(pages_path)
    outcomes = spark.read.parquet(pages_path)
    summarize_ingest(outcomes).write.mode("errorifexists").parquet(report_path)
    records = publishable_records(at_least(outcomes, min_partitions or default_parallelism(spark)))
    topic.publish(encode_records(records, profile))
    return IngestRun(topic=topic, pages=pages_path, report=report_path)


def ingest_feed(
    spark: SparkSession,
    polls: DataFrame,
    fetcher,
    topic,
    profile: str,
    run_folder: str,
    min_partitions: int | None = None,
) -> IngestRun:
    """Run one poll of every ``profile`` poll in ``polls`` into ``topic``,
    with each poll's record count (``found``) known up front.

    Writes the page outcomes and the per-poll report under ``run_folder``
    and appends the messages to ``topic``. A failed write raises. Publishing
    runs over at least ``min_partitions`` tasks (default: the cluster's
    parallelism), since the staged outcomes may sit in few files.
    """
    polls = polls.where(F.col("profile") == profile)
    answered = fetcher.fetch(requested_pages(polls), stage=f"{run_folder}/answers", prepare=parse_bodies)
    return publish_outcomes(spark, answered, topic, profile, run_folder, min_partitions)


def reported_counts(answered_page_one: DataFrame) -> DataFrame:
    """Each poll's record count as its page 1 reports it, when the page is
    accepted under the poll's profile; null otherwise."""
    accepted = status_accepted(F.col("status"), F.col("profile")) & F.coalesce(F.col("is_envelope"), F.lit(False))
    return answered_page_one.select("poll_id", F.when(accepted, F.col("reported_found")).alias("found"))


def ingest_live(
    spark: SparkSession,
    polls: DataFrame,
    fetcher,
    topic,
    profile: str,
    run_folder: str,
    min_partitions: int | None = None,
) -> IngestRun:
    """Run one poll of every ``profile`` poll whose record count is not known
    yet, the way a live poll runs: page 1 first, then the pages its count
    calls for.

    Page 1 of every poll is fetched in one distributed pass and its reported
    ``found`` fixes the page range; the remaining pages are fetched in a
    second pass. Each page is fetched once and parsed once, and staged before
    anything reads it twice. A poll whose page 1 is not accepted keeps a
    null count, requests nothing more, publishes nothing and is reported as
    missing its count.
    """
    polls = polls.where(F.col("profile") == profile).drop("found")
    first = requested_pages(polls.withColumn("found", F.lit(None).cast("bigint")))

    def parse_with_count(answers: DataFrame) -> DataFrame:
        return with_envelope(answers.drop("found"), "body", ("is_envelope", "found", "n_results", "results")).withColumnRenamed(
            "found", "reported_found"
        )

    parsed = fetcher.fetch(first, stage=f"{run_folder}/answers-1", prepare=parse_with_count)
    parsed.write.parquet(f"{run_folder}/pages-1")
    page_one = spark.read.parquet(f"{run_folder}/pages-1")
    counts = reported_counts(page_one)
    counted = polls.join(counts, "poll_id", "left")
    rest = requested_pages(counted).where(F.col("page") > 1)
    later = fetcher.fetch(rest, stage=f"{run_folder}/answers-2", prepare=parse_bodies)
    first_pages = page_one.drop("found", "reported_found").join(counts, "poll_id", "left")
    answered = first_pages.unionByName(later, allowMissingColumns=True)
    return publish_outcomes(spark, answered, topic, profile, run_folder, min_partitions)


def ingest_and_consume(
    spark: SparkSession,
    polls: DataFrame,
    fetcher,
    profile: str,
    run_folder: str,
    trigger: dict | None = None,
) -> str:
    """Ingest ``profile`` polls into a fresh topic folder, then stream that
    topic into readings. Returns the path of the readings table."""
    topic = TopicFolder(f"{run_folder}/topic", name=f"readings-{profile}")
    ingest_feed(spark, polls, fetcher, topic, profile, f"{run_folder}/ingest")
    table = f"{run_folder}/readings"
    query = consume_stream(
        spark, topic, profile, table, f"{run_folder}/checkpoint", trigger or {"availableNow": True}
    )
    run_to_end(query)
    return table


def ingest_poll_stream(
    spark: SparkSession,
    poll_folder: str,
    fetcher,
    topic,
    profile: str,
    runs_folder: str,
    checkpoint: str,
    trigger: dict | None = None,
    live: bool = True,
) -> StreamingQuery:
    """Start a stream that runs every poll request appended to
    ``poll_folder`` (Parquet rows of the poll schema).

    Each micro-batch of polls is one ingest run (:func:`ingest_live`, or
    :func:`ingest_feed` when the polls carry their counts) into ``topic``,
    with its tables in a fresh folder below ``runs_folder``. The stream's
    checkpoint records which poll files have run. A batch replayed after a
    failure runs its polls again, and polls are never deduplicated, so a
    replay can publish a poll twice.
    """
    polls = spark.readStream.schema(POLL_SCHEMA).parquet(poll_folder)
    run = ingest_live if live else ingest_feed

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        run(batch.sparkSession, batch, fetcher, topic, profile, f"{runs_folder}/batch-{batch_id}-{uuid.uuid4().hex}")

    writer = polls.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()

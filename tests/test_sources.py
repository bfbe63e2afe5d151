"""Sources: the live page fetcher (with a stand-in for the network), Kafka
option maps and folder-topic layout."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from plume import jobs
from plume.sources.api import HttpPages, SavedResponses, api_page_scan, requested_pages
from plume.sources.topics import KafkaTopic, TopicFolder


def _served(spark, table_dir):
    """URL -> (status, body) for every requested page that has a saved
    answer; a stand-in for the remote API."""
    scanned = api_page_scan(requested_pages(jobs._read(spark, table_dir, "feed_polls")), SavedResponses(jobs._read(spark, table_dir, "api_responses")))
    urls = requested_pages(jobs._read(spark, table_dir, "feed_polls")).select("poll_id", "page", "url")
    rows = urls.join(scanned, ["poll_id", "page"]).where(F.col("fetched_at").isNotNull()).collect()
    return {r["url"]: (r["status"], r["body"]) for r in rows}


def test_http_pages_fetch_every_request_once(spark, data_root, scratch):
    table_dir = str(data_root / "odd")
    served = _served(spark, table_dir)

    def get(url, timeout):
        return served.get(url, (None, None))

    requests = requested_pages(jobs._read(spark, table_dir, "feed_polls"))
    live = HttpPages(max_concurrency=4, timeout=1.0, get=get).fetch(requests, stage=f"{scratch}/answers")
    saved = SavedResponses(jobs._read(spark, table_dir, "api_responses")).fetch(requests)
    pick = lambda df: Counter(tuple(r) for r in df.select("poll_id", "page", "status", "body").collect())
    assert pick(live) == pick(saved)
    staged = spark.read.parquet(f"{scratch}/answers")
    assert staged.count() == requests.count() == staged.select("poll_id", "page").distinct().count()
    assert staged.where(F.col("fetched_at").isNull()).count() == 0


def test_kafka_topic_options():
    # Made-up broker addresses; nothing connects to them.
    topic = KafkaTopic("broker-1:9092,broker-2:9092", "readings", min_partitions=64, max_offsets_per_trigger=100000)
    source = topic.source_options()
    assert source["kafka.bootstrap.servers"] == "broker-1:9092,broker-2:9092"
    assert source["subscribe"] == "readings" and source["startingOffsets"] == "earliest"
    assert source["minPartitions"] == "64" and source["maxOffsetsPerTrigger"] == "100000"
    assert source["includeHeaders"] == "true" and source["failOnDataLoss"] == "true"
    assert KafkaTopic("b:1", "t", fail_on_data_loss=False).source_options()["failOnDataLoss"] == "false"
    moment = datetime(2025, 9, 15, 12, tzinfo=timezone.utc)
    timed = KafkaTopic("b:1", "t", starting_time=moment).source_options()
    assert timed["startingTimestamp"] == "1757937600000"
    batch = topic.source_options(streaming=False)
    assert batch["endingOffsets"] == "latest" and "maxOffsetsPerTrigger" not in batch
    sink = topic.sink_options()
    assert sink["topic"] == "readings"
    assert sink["kafka.acks"] == "all" and sink["kafka.batch.size"] == "16384"
    assert sink["kafka.linger.ms"] == "1" and sink["kafka.buffer.memory"] == "33554432"


def test_topic_folder_spreads_single_file_reads(spark, data_root):
    table_dir = str(data_root / "odd")
    plain = jobs.reading_topic(table_dir).read(spark)
    spread = jobs.reading_topic(table_dir, min_partitions=6).read(spark)
    assert plain.rdd.getNumPartitions() == 1 and spread.rdd.getNumPartitions() == 6
    assert Counter(r["value"] for r in plain.collect()) == Counter(r["value"] for r in spread.collect())


def test_republished_messages_keep_their_source_position(spark, data_root, scratch):
    source = jobs.raw_topic(str(data_root / "odd")).read(spark).select("partition", "offset", "value").limit(50)
    target = TopicFolder(f"{scratch}/typed")
    target.publish(source)
    got = Counter((r["partition"], r["offset"], r["value"]) for r in target.read(spark).collect())
    assert got == Counter((r["partition"], r["offset"], r["value"]) for r in source.collect())


def test_live_poll_discovers_counts_from_page_one(spark, data_root, scratch):
    from plume.plans.ingest import ingest_feed, ingest_live, with_provenance

    table_dir = str(data_root / "odd")
    served = _served(spark, table_dir)

    def get(url, timeout):
        return served.get(url, (None, None))

    polls = jobs._read(spark, table_dir, "feed_polls")
    live_topic, saved_topic = TopicFolder(f"{scratch}/live"), TopicFolder(f"{scratch}/saved")
    live = ingest_live(spark, polls, HttpPages(4, get=get), live_topic, "typed", f"{scratch}/run-live")
    saved = ingest_feed(spark, polls, SavedResponses(jobs._read(spark, table_dir, "api_responses")), saved_topic, "typed", f"{scratch}/run-saved")
    messages = lambda t: Counter(tuple(r) for r in with_provenance(t.read(spark)).collect())
    assert messages(live_topic) == messages(saved_topic)
    def report(run):
        # A live poll learns its count from an accepted page 1 only, so the
        # count of a poll missing it is not compared.
        rows = spark.read.parquet(run.report).collect()
        return {r["poll_id"]: (r["profile"], None if r["count_missing"] else r["found"], *tuple(r)[3:]) for r in rows}

    assert report(live) == report(saved)
    first = spark.read.parquet(f"{scratch}/run-live/answers-1")
    assert first.count() == polls.where("profile = 'typed'").count()


def test_a_page_saved_thousands_of_times_answers_once(spark):
    # Made-up responses: one page saved 5,000 times (a third of the rows are
    # copies of one key), with one later retry that must win.
    from datetime import datetime

    early, late = datetime(2025, 9, 1, 0, 0, 0), datetime(2025, 9, 1, 0, 0, 5)
    rows = [(1, 1, 500, '{"error":"upstream"}', early)] * 5000
    rows += [(1, 1, 200, '{"meta":{"found":"1"},"results":[{}]}', late)]
    rows += [(2, p, 200, '{"meta":{},"results":[]}', early) for p in range(1, 10001)]
    responses = spark.createDataFrame(rows, "poll_id long, page int, status int, body string, fetched_at timestamp").repartition(8)
    requests = spark.createDataFrame([(1, 1), (2, 3), (3, 1)], "poll_id long, page int")
    got = {(r["poll_id"], r["page"]): r["status"] for r in api_page_scan(requests, SavedResponses(responses)).collect()}
    assert got == {(1, 1): 200, (2, 3): 200, (3, 1): None}


def test_http_pages_retry_busy_answers(spark, scratch):
    # Made-up endpoint: every URL answers 503 on its first try, then 200.
    def flaky(url, timeout, tried=set()):
        if url not in tried:
            tried.add(url)
            return 503, '{"error":"busy"}'
        return 200, '{"meta":{"found":"0"},"results":[]}'

    requests = spark.createDataFrame([(i, 1, f"https://made-up.example/m?page={i}") for i in range(20)], "poll_id long, page int, url string")
    once = HttpPages(2, get=flaky).fetch(requests, stage=f"{scratch}/once")
    assert {r["status"] for r in once.collect()} == {503}
    retried = HttpPages(2, get=flaky, retries=2, backoff=0.0).fetch(requests, stage=f"{scratch}/retried")
    assert {r["status"] for r in retried.collect()} == {200}


def test_missing_kafka_connector_names_the_package(spark):
    import pytest

    from plume.sources.topics import KafkaConnectorMissing

    # Made-up broker; the read fails before any connection is tried.
    topic = KafkaTopic("broker-1:9092", "readings")
    try:
        topic.read_stream(spark)
    except KafkaConnectorMissing as error:
        assert f"spark-sql-kafka-0-10_2.13:{spark.version}" in str(error)
    else:
        pytest.skip("the Kafka connector is on the classpath")

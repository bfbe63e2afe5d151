"""The command line: listing, running a job, consuming a topic, and a
produce run whose API never answers."""

from __future__ import annotations

from plume import jobs
from plume.__main__ import job_names, main
from plume.sources.topics import TopicFolder


def test_list_and_run(spark, sf001, capsys, scratch):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "ingest_report" in listed and listed == job_names()
    assert main(["run", "lookback_cutoff", sf001, "--output", f"{scratch}/cutoffs"]) == 0
    assert spark.read.parquet(f"{scratch}/cutoffs").count() == jobs.lookback_cutoff(spark, sf001).count()


def test_consume_once_into_a_table(spark, odd, scratch):
    messages = jobs.reading_topic(odd).read(spark).select("key", "value")
    topic = f"{scratch}/topic"
    TopicFolder(topic).publish(messages)
    args = ["consume", "--profile", "typed", "--topic-folder", topic, "--table", f"{scratch}/readings", "--checkpoint", f"{scratch}/ckpt", "--once"]
    assert main(args) == 0
    assert spark.read.parquet(f"{scratch}/readings").count() == messages.count()


def test_produce_reports_a_poll_whose_api_never_answers(spark, scratch, capsys):
    # A made-up endpoint that does not exist: page 1 gets no answer.
    args = ["produce", "--profile", "typed", "--base-url", f"file://{scratch}/no-such-api", "--topic-folder", f"{scratch}/topic", "--max-concurrency", "2", "--timeout", "1"]
    assert main(args) == 0
    out = capsys.readouterr().out
    assert "true" in out
    assert spark.read.parquet(f"{scratch}/topic").count() == 0

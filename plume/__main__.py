"""Command-line entry points.

    python -m plume list
    python -m plume run JOB TABLE_DIR [--output PATH] [--show N]
    python -m plume produce --profile typed --base-url URL (--kafka HOSTS --topic NAME | --topic-folder PATH)
    python -m plume consume --profile typed (--kafka HOSTS --topic NAME | --topic-folder PATH)
                            (--table PATH | --console) --checkpoint PATH [--once]

``run`` executes one job of ``plume.jobs`` or ``plume.station_jobs`` over a
folder of tables. ``produce`` runs one live poll of the measurements API into
a topic. ``consume`` streams a topic into a reading table, or prints it, until
stopped.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable
from datetime import datetime, timezone
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from plume import jobs, station_jobs
from plume.plans.ingest import ingest_live
from plume.schemas import PROFILES
from plume.session import run_folder
from plume.sources.api import HttpPages
from plume.sources.topics import KafkaTopic, TopicFolder
from plume.streaming import console_sink, consume_stream, reading_stream, run_to_end


def job_table() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made jobs that need no more than a session and a folder."""

    def is_job(module: ModuleType, name: str, fn: Callable) -> bool:
        needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
        return fn.__module__ == module.__name__ and not name.startswith("_") and needed == ["spark", "table_dir"]

    found = [(m, *pair) for m in (jobs, station_jobs) for pair in inspect.getmembers(m, inspect.isfunction)]
    return {name: fn for module, name, fn in found if is_job(module, name, fn)}


def job_names() -> list[str]:
    return sorted(job_table())


def poll_request(
    spark: SparkSession,
    profile: str,
    base_url: str,
    as_of: datetime,
    lookback_minutes: int = 60,
    page_limit: int = 10000,
    poll_id: int | None = None,
) -> DataFrame:
    """One poll to run now, as the one-row table the ingest plans take."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    poll_id = poll_id if poll_id is not None else int(as_of.timestamp() * 1000)
    return spark.createDataFrame(
        [(poll_id, profile, base_url, page_limit, lookback_minutes, as_of)],
        "poll_id bigint, profile string, base_url string, page_limit int, lookback_minutes int, as_of timestamp",
    )


def _topic(args):
    if args.topic_folder:
        return TopicFolder(args.topic_folder, name=args.topic or "readings")
    if not (args.kafka and args.topic):
        raise SystemExit("give --topic-folder, or --kafka and --topic")
    return KafkaTopic(args.kafka, args.topic)


def _session(args, name: str) -> SparkSession:
    builder = SparkSession.builder.appName(name)
    if args.master:
        builder = builder.master(args.master)
    return builder.getOrCreate()


def _add_topic_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--profile", choices=PROFILES, required=True)
    parser.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="topic name")
    parser.add_argument("--topic-folder", help="a folder topic instead of Kafka")
    parser.add_argument("--master", help="Spark master; the session default when omitted")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m plume", description=__doc__.split("\n\n")[0])
    commands = parser.add_subparsers(dest="command", required=True)

    commands.add_parser("list", help="list the jobs")

    run = commands.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=job_names(), metavar="JOB")
    run.add_argument("table_dir")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master; the session default when omitted")

    produce = commands.add_parser("produce", help="run one live poll into a topic")
    _add_topic_arguments(produce)
    produce.add_argument("--base-url", required=True, help="the measurements endpoint")
    produce.add_argument("--lookback-minutes", type=int, default=60)
    produce.add_argument("--page-limit", type=int, default=10000)
    produce.add_argument("--max-concurrency", type=int, default=4, help="parallel page requests")
    produce.add_argument("--timeout", type=float, default=30.0, help="seconds per request")
    produce.add_argument("--retries", type=int, default=0, help="tries again on no answer, 429 or 5xx")

    consume = commands.add_parser("consume", help="stream a topic into readings until stopped")
    _add_topic_arguments(consume)
    consume.add_argument("--table", help="append readings to this Parquet table")
    consume.add_argument("--console", action="store_true", help="print each micro-batch instead")
    consume.add_argument("--checkpoint", required=True, help="stream progress; reuse it to resume")
    consume.add_argument("--once", action="store_true", help="process what the topic holds now, then stop")

    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    if args.command == "run":
        spark = _session(args, f"plume-{args.job}")
        result = job_table()[args.job](spark, args.table_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0

    topic = _topic(args)
    if args.command == "produce":
        spark = _session(args, "plume-produce")
        polls = poll_request(
            spark, args.profile, args.base_url, datetime.now(timezone.utc), args.lookback_minutes, args.page_limit
        )
        fetcher = HttpPages(args.max_concurrency, timeout=args.timeout, retries=args.retries)
        result = ingest_live(spark, polls, fetcher, topic, args.profile, run_folder(spark, "produce"))
        spark.read.parquet(result.report).show(truncate=False)
        return 0

    if not (args.table or args.console):
        raise SystemExit("give --table or --console")
    spark = _session(args, "plume-consume")
    trigger = {"availableNow": True} if args.once else None
    if args.console:
        console_sink(reading_stream(spark, topic, args.profile), args.checkpoint, trigger=trigger)
    else:
        run_to_end(consume_stream(spark, topic, args.profile, args.table, args.checkpoint, trigger))
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Stretches of time that no complete poll covered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from plume.functions import parse_instant
from plume.operators.pages import lookback_cutoff

DAY = 86_400


def _day(moment: Column) -> Column:
    return F.floor(F.unix_seconds(moment) / DAY)


def _midnight(day: Column) -> Column:
    return F.timestamp_seconds(day * DAY)


def by_day(spans: DataFrame) -> DataFrame:
    """``spans`` (``start`` to ``end``) cut at midnight UTC, each piece with its ``day``."""
    days = spans.withColumn("day", F.explode(F.sequence(_day(F.col("start")), _day(F.col("end")))))
    pieces = {
        "start": F.greatest(F.col("start"), _midnight(F.col("day"))),
        "end": F.least(F.col("end"), _midnight(F.col("day") + 1)),
    }
    return days.withColumns(pieces)


def uncovered(span: DataFrame, windows: DataFrame) -> DataFrame:
    """What of each profile's ``span`` no window covers: ``profile``, ``start``, ``end``.

    Each day is searched on its own, so no task needs all windows of a profile. Only
    the stretches that reach midnight, two a day at most, are then joined."""
    day = Window.partitionBy("profile", "day")
    before = day.orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # The day's own ends count as windows without length.
    whole = by_day(span)
    edges = [whole.select("profile", "day", F.col(c).alias("start"), F.col(c).alias("end")) for c in ("start", "end")]
    covered = by_day(windows).select("profile", "day", "start", "end").unionByName(edges[0]).unionByName(edges[1])
    gaps = covered.select("profile", "day", F.max("end").over(before).alias("from"), F.col("start").alias("to"))
    gaps = gaps.filter(F.col("from") < F.col("to"))

    opens, closes = F.col("from") == _midnight(F.col("day")), F.col("to") == _midnight(F.col("day") + 1)
    chain = Window.partitionBy("profile").orderBy("from")
    goes_on = opens & F.coalesce(F.lag("to").over(chain) == F.col("from"), F.lit(False))
    at_midnight = gaps.filter(opens | closes).withColumn("first", F.when(goes_on, 0).otherwise(1))
    joined = at_midnight.withColumn("run", F.sum("first").over(chain)).groupBy("profile", "run")
    ends = [F.min("from").alias("start"), F.max("to").alias("end")]
    within = gaps.filter(~(opens | closes)).select("profile", F.col("from").alias("start"), F.col("to").alias("end"))
    return joined.agg(*ends).drop("run").unionByName(within)


def coverage_gaps(polls: DataFrame, report: DataFrame) -> DataFrame:
    """Unbroken stretches of time outside the windows of all complete polls.

    A poll covers the time from its cutoff to its run. It is complete when ``report``,
    the ingest's report on the polls, tells of a record count and no failed page. Each
    profile is judged by its own polls, from the earliest cutoff to the latest run.
    ``failed_polls`` counts the incomplete polls that asked for a part of the gap; 0
    means that nobody polled."""
    complete = (~F.col("count_missing") & (F.col("pages_failed") == 0)).alias("complete")
    start = parse_instant(F.col("date_from")).alias("start")
    windows = lookback_cutoff(polls).select("poll_id", "profile", start, F.col("as_of").alias("end"))
    windows = windows.join(report.select("poll_id", complete), "poll_id")
    span = windows.groupBy("profile").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    gaps = uncovered(span, windows.filter("complete"))

    asked = by_day(windows.filter("NOT complete")).select(
        "profile", "day", "poll_id", F.col("start").alias("asked_from"), F.col("end").alias("asked_to")
    )
    gap = ["profile", F.col("start").alias("gap_start"), F.col("end").alias("gap_end")]
    pieces = by_day(gaps.select("*", *gap[1:])).join(asked, ["profile", "day"])
    shared = pieces.filter(F.greatest("start", "asked_from") < F.least("end", "asked_to"))
    failed = shared.groupBy("profile", "gap_start").agg(F.count_distinct("poll_id").alias("failed_polls"))
    found = gaps.select(*gap).join(failed, ["profile", "gap_start"], "left")
    failed_polls = F.coalesce("failed_polls", F.lit(0)).cast("long").alias("failed_polls")
    return found.select("profile", "gap_start", "gap_end", failed_polls)

"""Ingest checked against a plain-Python model of a poll run."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from plume import jobs
from plume.schemas import READING_FIELDS
from tests import model

FOLDERS = ["odd", "sf0.01"]


def _answers(spark, table_dir):
    latest = {}
    for r in jobs._read(spark, table_dir, "api_responses").collect():
        key = (r["poll_id"], r["page"])
        rank = (r["fetched_at"], -1 if r["status"] is None else r["status"])
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, r)
    return {k: v[1] for k, v in latest.items()}


def expected_ingest(spark, table_dir, profile):
    """(report rows, published records) of the model run for ``profile``."""
    answers = _answers(spark, table_dir)
    report, records = {}, []
    for poll in jobs._read(spark, table_dir, "feed_polls").collect():
        found, limit = poll["found"], poll["page_limit"]
        n_pages = 1 if found is None else max(1, math.ceil(found / limit))
        outcomes = []
        for page in range(1, n_pages + 1):
            answer = answers.get((poll["poll_id"], page))
            status = None if answer is None else answer["status"]
            body = None if answer is None else model.load_object(answer["body"])
            assert body is not model.OPEN
            ok_status = status is not None and (
                200 <= status <= 299 if poll["profile"] == "typed" else status == 200
            )
            outcomes.append((page, ok_status and isinstance(body, dict), body))
        count_missing = not outcomes[0][1] or found is None
        published = 0
        for page, accepted, body in outcomes:
            if accepted and not count_missing and isinstance(body.get("results"), list):
                published += len(body["results"])
                if poll["profile"] == profile:
                    records += [(poll["poll_id"], page, pos, e) for pos, e in enumerate(body["results"])]
        report[poll["poll_id"]] = (
            poll["profile"],
            found,
            n_pages,
            sum(1 for o in outcomes if not o[1]),
            count_missing,
            published,
        )
    return report, records


def _reading_of_message(value: bytes):
    obj = json.loads(bytes(value))
    assert list(obj) == ["location", "parameter", "date", "value", "unit", "coordinates", "country", "city"]
    v = obj["value"]
    if isinstance(v, str):
        v = float(v)
    elif v is not None:
        v = float(v)
    obj["value"] = v
    return tuple(obj[n] for n in READING_FIELDS)


def _key(row):
    return repr(tuple(("NaN" if isinstance(v, float) and math.isnan(v) else v) for v in row))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_report_matches_model(spark, data_root, folder):
    table_dir = str(data_root / folder)
    report, _ = expected_ingest(spark, table_dir, "typed")
    got = {
        r["poll_id"]: (r["profile"], r["found"], r["pages_requested"], r["pages_failed"], r["count_missing"], r["records_published"])
        for r in jobs.ingest_report(spark, table_dir).collect()
    }
    assert got == report


@pytest.mark.parametrize("folder", FOLDERS)
def test_typed_ingest_publishes_conformed_records(spark, data_root, folder):
    table_dir = str(data_root / folder)
    _, records = expected_ingest(spark, table_dir, "typed")
    got = {(r["poll_id"], r["page"], r["pos"]): r["value"] for r in jobs.ingest_feed_typed(spark, table_dir).collect()}
    assert len(got) == len(records)
    for poll_id, page, pos, element in records:
        want = model.conformed_row(json.dumps(element))
        assert want is not model.OPEN
        assert model.same(want, _reading_of_message(got[(poll_id, page, pos)]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_loose_ingest_publishes_whole_records(spark, data_root, folder):
    table_dir = str(data_root / folder)
    _, records = expected_ingest(spark, table_dir, "loose")
    got = {(r["poll_id"], r["page"], r["pos"]): json.loads(bytes(r["value"])) for r in jobs.ingest_feed_loose(spark, table_dir).collect()}
    assert got == {(p, g, s): e for p, g, s, e in records}
    assert len(got) == len(records)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_and_consume_typed_returns_conformed_rows(spark, data_root, folder):
    table_dir = str(data_root / folder)
    _, records = expected_ingest(spark, table_dir, "typed")
    want = Counter(_key(model.conformed_row(json.dumps(e))) for *_, e in records)
    got = Counter(_key(tuple(r[n] for n in READING_FIELDS)) for r in jobs.ingest_and_consume_typed(spark, table_dir).collect())
    assert got == want


def _loose_key(row):
    """Loose rows compared with number text taken by value (the spelling of
    a number is open)."""
    *fields, value = row
    if isinstance(value, tuple):
        value = value[1]
    elif isinstance(value, str):
        try:
            value = float(value)
        except ValueError:
            pass
    return _key((*fields, value))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_and_consume_loose_returns_loose_rows(spark, data_root, folder):
    table_dir = str(data_root / folder)
    _, records = expected_ingest(spark, table_dir, "loose")
    want = Counter(_loose_key(model.loose_row(json.dumps(e))) for *_, e in records)
    rows = jobs.ingest_and_consume_loose(spark, table_dir).collect()
    got = Counter(_loose_key(tuple(r["measurement_data"][n] for n in READING_FIELDS)) for r in rows)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_live_polls_publish_what_stored_counts_publish(spark, data_root, folder):
    table_dir = str(data_root / folder)
    bag = lambda df: Counter((r["poll_id"], r["page"], r["pos"], bytes(r["value"])) for r in df.collect())
    for live, stored in ((jobs.ingest_live_typed, jobs.ingest_feed_typed), (jobs.ingest_live_loose, jobs.ingest_feed_loose)):
        assert bag(live(spark, table_dir)) == bag(stored(spark, table_dir))


@pytest.mark.parametrize("folder", FOLDERS)
def test_live_report_matches_the_reports_live_runs_write(spark, data_root, folder, scratch):
    from plume.plans.ingest import ingest_live
    from plume.sources.api import SavedResponses
    from plume.sources.topics import TopicFolder

    table_dir = str(data_root / folder)
    polls, fetcher = jobs._read(spark, table_dir, "feed_polls"), SavedResponses(jobs._read(spark, table_dir, "api_responses"))
    written = []
    for profile in ("typed", "loose"):
        run = ingest_live(spark, polls, fetcher, TopicFolder(f"{scratch}/{profile}"), profile, f"{scratch}/run-{profile}")
        written += [tuple(r) for r in spark.read.parquet(run.report).collect()]
    assert Counter(tuple(r) for r in jobs.ingest_live_report(spark, table_dir).collect()) == Counter(written)

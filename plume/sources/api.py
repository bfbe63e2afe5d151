"""The paginated measurements API as a Spark source.

A poll asks for the readings of the last ``lookback_minutes`` before its
``as_of``, ``page_limit`` records per page. ``requested_pages`` turns polls into
one request row per page with its URL; a fetcher turns request rows into
answer rows ``(poll_id, page, status, body, fetched_at)``:

* :class:`SavedResponses` answers from a table of saved responses. The answer
  to a page is its latest saved response; repeated saves count once.
* :class:`HttpPages` fetches live on the executors, one partition per
  concurrent connection. Its result is written to a table before anything
  reads it twice, so a retried task never publishes a page twice.

Failed pages are rows with their status (or a null status and body when no
answer came), never exceptions.
"""

from __future__ import annotations

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plume.operators.pages import build_request_url, expand_pages, lookback_cutoff
from plume.schemas import RESPONSE_SCHEMA

ANSWER_COLUMNS = ("status", "body", "fetched_at")

# Tie-break keys of a saved answer, computed from its body.
ANSWER_KEYS = ("_body_hash", "_body_length")


def requested_pages(polls: DataFrame) -> DataFrame:
    """One row per poll and requested page, with the poll's columns, its
    request cutoff ``date_from`` and the page ``url``."""
    return build_request_url(expand_pages(lookback_cutoff(polls)))


def with_answer_keys(responses: DataFrame) -> DataFrame:
    """Add the tie-break keys of :func:`latest_answers`, computed from the
    body before any shuffle so that callers may drop the body itself."""
    return responses.withColumns(
        {"_body_hash": F.xxhash64("body"), "_body_length": F.length("body")}
    )


def latest_answers(responses: DataFrame) -> DataFrame:
    """The answer of each saved (poll_id, page): one row per key.

    The latest ``fetched_at`` wins. Ties between differing rows go to the
    higher status, then by body hash and length, so every evaluation picks
    the same row; identical repeats collapse into one. One shuffle on
    (poll_id, page) brings the tries of a page together. ``responses`` may
    carry extra per-row columns (computed before the shuffle, such as parse
    results); they are kept.
    """
    if "_body_hash" not in responses.columns:
        responses = with_answer_keys(responses)
    by_page = Window.partitionBy("poll_id", "page").orderBy(
        F.col("fetched_at").desc_nulls_last(),
        F.col("status").desc_nulls_last(),
        F.col("_body_hash").desc_nulls_last(),
        F.col("_body_length").desc_nulls_last(),
    )
    return (
        responses.withColumn("_try", F.row_number().over(by_page))
        .where(F.col("_try") == 1)
        .drop("_try", *ANSWER_KEYS)
    )


Prepare = Callable[[DataFrame], DataFrame]


class SavedResponses:
    """Answers page requests from a table of saved responses."""

    def __init__(self, responses: DataFrame):
        self.responses = responses

    def answers(
        self, prepare: Prepare | None = None, requests: DataFrame | None = None, prepare_where_stored: bool = False
    ) -> DataFrame:
        """The latest saved answer of every stored page, or of the pages in
        ``requests`` only.

        Each page's answer is chosen first: Spark keeps the top row per page
        in every map task before the window's shuffle, so a page saved any
        number of times moves at most once per task. The answers are then
        narrowed to the requested pages. ``prepare`` maps rows (for example,
        parses bodies). By default it runs on the narrowed answers, so only
        requested pages are parsed. With ``prepare_where_stored`` it runs on
        the stored rows before any shuffle and must keep poll_id, page,
        status, fetched_at and the answer keys; that suits a ``prepare`` that
        drops the bodies, as then no body crosses the network.
        """
        stored = with_answer_keys(self.responses.select("poll_id", "page", *ANSWER_COLUMNS))
        if prepare is not None and prepare_where_stored:
            stored = prepare(stored)
        answers = latest_answers(stored)
        if requests is not None:
            answers = answers.join(requests.select("poll_id", "page"), ["poll_id", "page"], "left_semi")
        if prepare is not None and not prepare_where_stored:
            answers = prepare(answers)
        return answers

    def fetch(
        self,
        requests: DataFrame,
        stage: str | None = None,
        prepare: Prepare | None = None,
        prepare_where_stored: bool = False,
    ) -> DataFrame:
        """Left-join requests to answers, so a page with no saved response is a
        row with null status, body and fetch time.

        The answers are partitioned by (poll_id, page) from the window, which
        the narrowing and the final join reuse, so bodies move at most once.
        They are never broadcast on a file-size estimate: the merge hint keeps
        them in place and only the small request rows move; AQE may still
        broadcast them when the measured size is small. Saved answers are a
        table already, so ``stage`` is ignored.
        """
        answers = self.answers(prepare, requests, prepare_where_stored)
        return requests.join(answers.hint("merge"), ["poll_id", "page"], "left")


def urllib_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """GET ``url``; returns (status, body text) or (None, None) when no answer
    arrives. HTTP error statuses come back as rows, not exceptions."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        try:
            return error.code, error.read().decode("utf-8", errors="replace")
        except (http.client.HTTPException, OSError):
            return error.code, None
    except (http.client.HTTPException, OSError):  # URLError and timeouts are OSErrors
        return None, None


RETRIED_STATUSES = frozenset({429, 500, 502, 503, 504})


def get_with_retries(
    get: Callable[[str, float], tuple[int | None, str | None]],
    url: str,
    timeout: float,
    retries: int,
    backoff: float,
) -> tuple[int | None, str | None]:
    """``get(url)``, tried again up to ``retries`` times while it gets no
    answer, 429 or a 5xx, sleeping ``backoff`` seconds doubled per try."""
    status, body = get(url, timeout)
    for attempt in range(retries):
        if status is not None and status not in RETRIED_STATUSES:
            break
        time.sleep(backoff * 2**attempt)
        status, body = get(url, timeout)
    return status, body


class HttpPages:
    """Fetches page requests live, spread over ``max_concurrency`` partitions.

    ``get(url, timeout) -> (status, body)`` performs one request; it defaults
    to :func:`urllib_get` and can be replaced, for instance to add
    authentication. With ``retries``, a request that gets no answer, 429 or a
    5xx is tried again after ``backoff`` seconds, doubling each time; the
    last answer is kept either way. Requests are spread round-robin, so no poll's pages pile
    up in one task. Only the small request rows are shuffled; bodies are
    produced on the executors and never pass through the driver.
    """

    def __init__(
        self,
        max_concurrency: int,
        timeout: float = 30.0,
        get: Callable[[str, float], tuple[int | None, str | None]] = urllib_get,
        retries: int = 0,
        backoff: float = 1.0,
    ):
        if max_concurrency < 1:
            raise ValueError("max_concurrency must be at least 1")
        if retries < 0:
            raise ValueError("retries must not be negative")
        self.max_concurrency = max_concurrency
        self.timeout = timeout
        self.get = get
        self.retries = retries
        self.backoff = backoff

    def fetch(self, requests: DataFrame, stage: str | None = None, prepare: Prepare | None = None) -> DataFrame:
        """Fetch every request once and add its answer to the request's own columns, so
        that no body moves to find its request again. With ``stage``, the answers are
        written there first and read back, so later reads never refetch. ``prepare``
        then maps the answers."""
        get, timeout, retries, backoff = self.get, self.timeout, self.retries, self.backoff

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, url in enumerate(batch["url"].to_pylist()):
                    status, body = get_with_retries(get, url, timeout, retries, backoff)
                    now = datetime.now(timezone.utc)
                    answer = {
                        "status": pa.array([status], pa.int32()),
                        "body": pa.array([body], pa.string()),
                        "fetched_at": pa.array([now.replace(microsecond=now.microsecond // 1000 * 1000)]),
                    }
                    # One page at a time, so a task holds a single body.
                    request = dict(zip(batch.schema.names, batch.slice(i, 1).columns))
                    yield pa.RecordBatch.from_pydict(request | answer)

        answer_fields = [RESPONSE_SCHEMA[name] for name in ANSWER_COLUMNS]
        answered = StructType([*requests.schema.fields, *answer_fields])
        fetched = requests.repartition(self.max_concurrency).mapInArrow(fetch_pages, answered)
        if stage is not None:
            fetched.write.mode("errorifexists").parquet(stage)
            fetched = requests.sparkSession.read.schema(answered).parquet(stage)
        return fetched if prepare is None else prepare(fetched)


def api_page_scan(requests: DataFrame, fetcher) -> DataFrame:
    """Fetch every requested page once: ``(poll_id, page, status, body,
    fetched_at)``, failed and unanswered pages included."""
    return fetcher.fetch(requests).select("poll_id", "page", *ANSWER_COLUMNS)

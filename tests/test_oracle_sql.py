"""Jobs whose result SQL can state exactly, compared with DuckDB."""

from __future__ import annotations

import pytest

from plume import jobs
from tests.compare import assert_same_rows

CASES = [
    (jobs.api_page_scan, jobs.PAGE_ANSWERS_SQL),
    (jobs.filter_ok_responses_typed, jobs.TWO_XX_RESPONSES_SQL),
    (jobs.filter_ok_responses_loose, jobs.STATUS_200_RESPONSES_SQL),
    (jobs.lookback_cutoff, jobs.POLL_CUTOFFS_SQL),
    (jobs.expand_pages, jobs.REQUESTED_PAGES_SQL),
    (jobs.build_request_url, jobs.REQUEST_URLS_SQL),
    (jobs.ingest_report, jobs.INGEST_REPORT_SQL),
    (jobs.ingest_live_report, jobs.LIVE_INGEST_REPORT_SQL),
    (jobs.topic_stream_scan, jobs.STORED_MESSAGES_SQL),
    (jobs.topic_publish, jobs.STORED_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    table_dir = str(data_root / folder)
    assert_same_rows(job(spark, table_dir), table_dir, sql)

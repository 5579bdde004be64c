"""Jobs compared with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from hearth.plans import jobs, jobs_sql
from hearth.streaming import jobs as stream_jobs
from hearth.session import fresh_dir
from tests.helpers import diff, duck_rows, spark_rows


def _no_answer(_request):
    raise TimeoutError("no answer")


def _resume_unanswered(spark, data_dir):
    return jobs.resume_crawl(spark, data_dir, fresh_dir(spark, "resumed"),
                             transport=_no_answer, sleep=lambda s: None)


CASES = [
    ("load_markets", jobs.load_markets, jobs_sql.LOAD_MARKETS),
    ("pick_seeds", jobs.pick_seeds, jobs_sql.PICK_SEEDS),
    ("location_slugs", jobs.location_slugs, jobs_sql.LOCATION_SLUGS),
    ("expand_pages", jobs.expand_pages, jobs_sql.EXPAND_PAGES),
    ("build_frontier", jobs.build_frontier, jobs_sql.BUILD_FRONTIER),
    ("lookup_pages", jobs.lookup_pages, jobs_sql.LOOKUP_PAGES),
    ("dedupe_fetch_log", jobs.dedupe_fetch_log, jobs_sql.DEDUPE_FETCH_LOG),
    ("http_status_report", jobs.http_status_report, jobs_sql.HTTP_STATUS_REPORT),
    ("retry_outcomes", jobs.retry_outcomes, jobs_sql.RETRY_OUTCOMES),
    ("pacing_violations", jobs.pacing_violations, jobs_sql.PACING_VIOLATIONS),
    ("late_log_rows", jobs.late_log_rows, jobs_sql.LATE_LOG_ROWS),
    ("host_pacing_report", jobs.host_pacing_report, jobs_sql.HOST_PACING_REPORT),
    ("market_fetch_health", jobs.market_fetch_health, jobs_sql.MARKET_FETCH_HEALTH),
    ("fetch_latency_stats", jobs.fetch_latency_stats, jobs_sql.FETCH_LATENCY_STATS),
    ("reconcile_log_pages", jobs.reconcile_log_pages, jobs_sql.RECONCILE_LOG_PAGES),
    ("validate_markets", jobs.validate_markets, jobs_sql.VALIDATE_MARKETS),
    ("validate_crawl_runs", jobs.validate_crawl_runs, jobs_sql.VALIDATE_CRAWL_RUNS),
    ("latest_page_per_url", jobs.latest_page_per_url, jobs_sql.LATEST_PAGE_PER_URL),
    ("duplicate_content_pages", jobs.duplicate_content_pages, jobs_sql.DUPLICATE_CONTENT_PAGES),
    ("archive_upsert", jobs.archive_upsert, jobs_sql.ARCHIVE_UPSERT),
    ("resume_crawl", _resume_unanswered, jobs_sql.RESUME_CRAWL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    from tests.conftest import data_root
    data_dir = f"{data_root()}/{folder}"
    ours = job(spark, data_dir)
    cols = ours.columns
    expected = duck_rows(data_dir, sql, cols)
    got = spark_rows(ours, cols)
    assert got == expected, diff(got, expected)


STREAM_CASES = [
    ("stream_dedupe_fetch_log", stream_jobs.run_dedupe_fetch_log,
     jobs_sql.STREAM_DEDUPE_FETCH_LOG),
    ("stream_host_hourly_status", stream_jobs.run_host_hourly_status,
     jobs_sql.STREAM_HOST_HOURLY_STATUS),
    ("stream_crawl_progress", stream_jobs.run_crawl_progress, jobs_sql.STREAM_CRAWL_PROGRESS),
]


@pytest.mark.parametrize("name,run,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_matches_reference_sql(spark, odd, name, run, sql):
    from hearth.sources.tables import read_fetch_log
    landing = fresh_dir(spark, "landing")
    read_fetch_log(spark, odd).repartition(5).write.parquet(landing)
    ours = run(spark, landing, fresh_dir(spark, name), files_per_batch=2)
    cols = ours.columns
    assert spark_rows(ours, cols) == duck_rows(odd, sql, cols)

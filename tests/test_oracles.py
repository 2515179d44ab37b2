"""Each batch query against the DuckDB query stating its result, on sf0.01 and the odd tables."""

from __future__ import annotations

import os

import pytest
from compare import assert_same_rows, duck_for

from runledger import entrypoints as ep
from runledger.operators import figures, healing, metrics, quality, refine, reports, runlog, sales

CASES = {
    "daily_sales": (ep.daily_sales, refine.DAILY_SALES_SQL),
    "daily_sales_all_runs": (ep.daily_sales_all_runs, refine.DAILY_SALES_ALL_RUNS_SQL),
    "impacted_sales_days": (ep.impacted_sales_days, sales.IMPACTED_SALES_DAYS_SQL),
    "failure_causes": (ep.failure_causes, runlog.FAILURE_CAUSES_SQL),
    "sales_restatements": (ep.sales_restatements, figures.SALES_RESTATEMENTS_SQL),
    "mart_versions": (ep.mart_versions, figures.MART_VERSIONS_SQL),
    "dedup_orders": (ep.dedup_orders, refine.DEDUP_ORDERS_SQL),
    "positive_amounts": (ep.positive_amounts, refine.POSITIVE_AMOUNTS_SQL),
    "record_counts": (ep.record_counts, refine.RECORD_COUNTS_SQL),
    "enforce_schema": (ep.enforce_schema, refine.ENFORCE_SCHEMA_SQL),
    "reject_invalid_rows": (ep.reject_invalid_rows, refine.REJECT_INVALID_ROWS_SQL),
    "check_bronze_min_records": (ep.check_bronze_min_records, quality.CHECK_BRONZE_MIN_RECORDS_SQL),
    "custom_checks": (ep.custom_checks, quality.CUSTOM_CHECKS_SQL),
    "check_failure_rates": (ep.check_failure_rates, quality.CHECK_FAILURE_RATES_SQL),
    "latest_check_results": (ep.latest_check_results, quality.LATEST_CHECK_RESULTS_SQL),
    "check_failure_streaks": (ep.check_failure_streaks, quality.CHECK_FAILURE_STREAKS_SQL),
    "failed_checks": (ep.failed_checks, healing.FAILED_CHECKS_SQL),
    "pending_runs": (ep.pending_runs, healing.PENDING_RUNS_SQL),
    "pending_runs_batch": (ep.pending_runs_batch, healing.PENDING_RUNS_BATCH_SQL),
    "mapped_actions": (ep.mapped_actions, healing.MAPPED_ACTIONS_SQL),
    "manual_review_actions": (ep.manual_review_actions, healing.MANUAL_REVIEW_ACTIONS_SQL),
    "skipped_runs": (ep.skipped_runs, healing.SKIPPED_RUNS_SQL),
    "healing_latency": (ep.healing_latency, healing.HEALING_LATENCY_SQL),
    "duplicate_actions": (ep.duplicate_actions, healing.DUPLICATE_ACTIONS_SQL),
    "pending_run_age": (ep.pending_run_age, healing.PENDING_RUN_AGE_SQL),
    "runs_by_status": (ep.runs_by_status, metrics.RUNS_BY_STATUS_SQL),
    "healing_by_status": (ep.healing_by_status, metrics.HEALING_BY_STATUS_SQL),
    "quality_failures": (ep.quality_failures, metrics.QUALITY_FAILURES_SQL),
    "mart_row_count": (ep.mart_row_count, metrics.MART_ROW_COUNT_SQL),
    "latest_run_counts": (ep.latest_run_counts, metrics.LATEST_RUN_COUNTS_SQL),
    "metrics_snapshot": (ep.metrics_snapshot, metrics.METRICS_SNAPSHOT_SQL),
    "metric_history": (ep.metric_history, metrics.METRIC_HISTORY_HOURLY_SQL),
    "metric_time_range": (ep.metric_time_range, metrics.METRIC_TIME_RANGE_SQL),
    "metric_last_not_null": (ep.metric_last_not_null, metrics.METRIC_LAST_NOT_NULL_SQL),
    "metric_threshold_state": (ep.metric_threshold_state, metrics.METRIC_THRESHOLD_STATE_SQL),
    "health_signals": (ep.health_signals, metrics.HEALTH_SIGNALS_SQL),
    "scrape_gaps": (ep.scrape_gaps, metrics.SCRAPE_GAPS_SQL),
    "run_status_rows": (ep.run_status_rows, runlog.RUN_STATUS_ROWS_SQL),
    "attempt_durations": (ep.attempt_durations, runlog.ATTEMPT_DURATIONS_SQL),
    "run_attempts": (ep.run_attempts, runlog.RUN_ATTEMPTS_SQL),
    "stuck_runs": (ep.stuck_runs, runlog.STUCK_RUNS_SQL),
    "retry_outcomes": (ep.retry_outcomes, runlog.RETRY_OUTCOMES_SQL),
    "runs_per_day": (ep.runs_per_day, runlog.RUNS_PER_DAY_SQL),
    "dag_health_summary": (ep.dag_health_summary, runlog.DAG_HEALTH_SUMMARY_SQL),
    "run_health_report": (ep.run_health_report, runlog.RUN_HEALTH_REPORT_SQL),
    "conflicting_duplicates": (ep.conflicting_duplicates, sales.CONFLICTING_DUPLICATES_SQL),
    "cross_run_repeated_orders": (ep.cross_run_repeated_orders, sales.CROSS_RUN_REPEATED_ORDERS_SQL),
    "late_sale_rows": (ep.late_sale_rows, sales.LATE_SALE_ROWS_SQL),
    "rows_after_run_start": (ep.rows_after_run_start, sales.ROWS_AFTER_RUN_START_SQL),
    "report_daily_sales": (ep.report_daily_sales, reports.REPORT_DAILY_SALES_SQL),
    "report_runs": (ep.report_runs, reports.REPORT_RUNS_SQL),
    "report_quality": (ep.report_quality, reports.REPORT_QUALITY_SQL),
    "report_healing": (ep.report_healing, reports.REPORT_HEALING_SQL),
}

SCALES = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def ducks():
    return {s: duck_for(os.path.join(os.environ["TEST_DATA_DIR"], s)) for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, ducks, name, scale):
    run, sql = CASES[name]
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(run(spark, folder), ducks[scale], sql)

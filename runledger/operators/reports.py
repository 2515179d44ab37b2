"""Inspection reports: the mart and the three logs, newest first.

The order is part of each result. Sorting is a global range-partitioned sort,
so it scales with the table; ties are broken by id, which is unique in the logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def report_daily_sales(mart: DataFrame) -> DataFrame:
    """The whole daily sales mart, newest day first."""
    return mart.select("sale_date", "total_orders", "total_amount", "avg_amount", "updated_at").orderBy(
        F.col("sale_date").desc()
    )


def report_runs(run_log: DataFrame) -> DataFrame:
    """Run-log events with their counts, newest first."""
    return run_log.orderBy(F.col("started_at").desc(), F.col("id").desc()).select(
        "run_id", "status", "records_in", "records_out", "started_at", "finished_at"
    )


def report_quality(check_results: DataFrame) -> DataFrame:
    """Check results, newest first."""
    return check_results.orderBy(F.col("created_at").desc(), F.col("id").desc()).select(
        "run_id", "check_name", "status", "observed_value", "threshold_value", "created_at"
    )


def report_healing(healing_actions: DataFrame) -> DataFrame:
    """Recorded healing actions, newest first."""
    return healing_actions.orderBy(F.col("created_at").desc(), F.col("id").desc()).select(
        "run_id", "action_name", "status", "details", "created_at"
    )


# DuckDB queries stating the expected results, used by the tests (row order is compared separately).
REPORT_DAILY_SALES_SQL = "SELECT * FROM daily_sales_mart ORDER BY sale_date DESC"
REPORT_RUNS_SQL = """
SELECT run_id, status, records_in, records_out, started_at, finished_at FROM run_log
ORDER BY started_at DESC, id DESC
"""
REPORT_QUALITY_SQL = """
SELECT run_id, check_name, status, observed_value, threshold_value, created_at FROM check_results
ORDER BY created_at DESC, id DESC
"""
REPORT_HEALING_SQL = """
SELECT run_id, action_name, status, details, created_at FROM healing_actions
ORDER BY created_at DESC, id DESC
"""

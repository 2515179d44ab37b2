"""Turning failed quality checks into recorded repair actions, for all runs at once.

A run's failures are the distinct check names with a check row of status exactly
``fail``; a later ``pass`` cancels nothing. Known checks map to a repair action;
any other failed check asks for a manual review; a run without failures gets one
``quality_gate`` / ``skipped`` row. A run is *pending* while it has a failure and
no action in status ``success`` or ``skipped`` (a ``failed`` action leaves it pending).

Every operator is a join / anti join / aggregate over the whole logs; there is no
loop over runs. The check-to-action mapping is a configuration table of a few rows
and is broadcast; everything keyed by run is left to adaptive execution.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.columns import FAIL, FAILED, HANDLED_ACTION_STATES, SKIPPED, SUCCESS, seconds_between

# Checks with an automatic repair action: (check_name, action_name, details).
DEFAULT_ACTIONS = (
    ("gold_has_rows", "gold_table_refresh_required",
     "Zero sale days reached the mart. Refine this run again once its valid rows have arrived."),
    ("bronze_min_records", "source_volume_alert",
     "Fewer raw orders landed than the check expects. Ask for the rest of the delivery."),
)
BUILTIN_CHECKS = tuple(name for name, _, _ in DEFAULT_ACTIONS)
MANUAL_REVIEW_PREFIX = "manual_review_"
MANUAL_REVIEW_DETAILS = "Compare the observed value with its threshold in check_results and decide by hand."
QUALITY_GATE = "quality_gate"
QUALITY_GATE_DETAILS = "All recorded checks are clear."
RERUN = "rerun_refinement"
SWEEP_SIZE = 10

ACTION_COLUMNS = ("run_id", "action_name", "status", "details")


def action_mapping(spark: SparkSession, actions=DEFAULT_ACTIONS) -> DataFrame:
    """The check-to-action mapping as a small DataFrame (check_name, action_name, details)."""
    return spark.createDataFrame(list(actions), "check_name string, action_name string, details string")


def failed_checks(check_results: DataFrame) -> DataFrame:
    """Every failed check evaluation, repeats and all attempts kept."""
    return check_results.where(F.col("status") == FAIL).select("run_id", "check_name", "created_at")


def failed_names(check_results: DataFrame) -> DataFrame:
    """Distinct (run_id, check_name) pairs that failed at least once."""
    return check_results.where(F.col("status") == FAIL).select("run_id", "check_name").distinct()


def handled_runs(healing_actions: DataFrame) -> DataFrame:
    """Distinct run ids with an action in status success or skipped.

    Distinct so that, as the build side of an anti join, it is bounded by the number
    of runs rather than the number of log rows.
    """
    return healing_actions.where(F.col("status").isin(*HANDLED_ACTION_STATES)).select("run_id").distinct()


def pending_runs(check_results: DataFrame, healing_actions: DataFrame) -> DataFrame:
    """Runs with a failed check and no successful or skipped action: run_id, failures."""
    failures = (
        check_results.where(F.col("status") == FAIL)
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    return failures.join(handled_runs(healing_actions), "run_id", "left_anti")


def pending_runs_batch(pending: DataFrame, size: int = SWEEP_SIZE) -> DataFrame:
    """The ``size`` greatest pending run ids in binary string order, ranked from 1.

    A top-k (``TakeOrderedAndProject``): each partition keeps its own k best before
    a single task merges at most k rows per partition.
    """
    top = pending.select("run_id").orderBy(F.col("run_id").desc()).limit(size)
    return top.select("run_id", F.row_number().over(Window.orderBy(F.col("run_id").desc())).alias("rank"))


def mapped_actions(check_results: DataFrame, mapping: DataFrame) -> DataFrame:
    """One repair action per run and failed mapped check, however often it failed."""
    return (
        failed_names(check_results)
        .join(F.broadcast(mapping), "check_name")
        .select("run_id", "check_name", "action_name", F.lit(SUCCESS).alias("status"), "details")
    )


def manual_review_actions(check_results: DataFrame, mapping: DataFrame) -> DataFrame:
    """One manual review per run and distinct failed check that has no mapped repair."""
    return (
        failed_names(check_results)
        .join(F.broadcast(mapping.select("check_name")), "check_name", "left_anti")
        .select(
            "run_id",
            "check_name",
            F.concat(F.lit(MANUAL_REVIEW_PREFIX), F.col("check_name")).alias("action_name"),
            F.lit(SUCCESS).alias("status"),
            F.lit(MANUAL_REVIEW_DETAILS).alias("details"),
        )
    )


def skipped_runs(requested_runs: DataFrame, check_results: DataFrame) -> DataFrame:
    """A quality-gate skip for each requested run without any failed check."""
    failing = check_results.where(F.col("status") == FAIL).select("run_id").distinct()
    return (
        requested_runs.select("run_id")
        .distinct()
        .join(failing, "run_id", "left_anti")
        .select(
            "run_id",
            F.lit(QUALITY_GATE).alias("action_name"),
            F.lit(SKIPPED).alias("status"),
            F.lit(QUALITY_GATE_DETAILS).alias("details"),
        )
    )


def plan_actions(requested_runs: DataFrame, check_results: DataFrame, mapping: DataFrame) -> DataFrame:
    """All actions the healer records for the requested runs, with each run's outcome.

    Columns: run_id, action_name, status, details, outcome ('skipped' or 'success',
    the same on every row of a run).
    """
    runs = requested_runs.select("run_id").distinct()
    relevant = check_results.join(runs, "run_id", "left_semi")
    repairs = mapped_actions(relevant, mapping).drop("check_name").unionByName(
        manual_review_actions(relevant, mapping).drop("check_name")
    )
    skips = skipped_runs(runs, relevant)
    return repairs.unionByName(skips).withColumn("outcome", F.col("status"))


def plan_rule_actions(requested_runs: DataFrame, check_results: DataFrame, rules: DataFrame) -> DataFrame:
    """The actions that configured rules name for the failed checks of the requested runs.

    One row per run and action with the sorted names of the checks behind it. A failed check whose
    rule names no action, or that has no rule, asks for a manual review; a run without failures
    gets a quality-gate skip. Columns: run_id, action_name, status, details, checks.
    """
    runs = requested_runs.select("run_id").distinct()
    failed = failed_names(check_results).join(runs, "run_id", "left_semi")
    named = rules.where(F.col("action_name").isNotNull()).select("check_name", "action_name")
    review = F.concat(F.lit(MANUAL_REVIEW_PREFIX), F.col("check_name"))
    repairs = (
        failed.join(named, "check_name", "left")
        .groupBy("run_id", F.coalesce("action_name", review).alias("action_name"))
        .agg(F.sort_array(F.collect_set("check_name")).alias("checks"))
        .select(
            "run_id", "action_name", F.lit(SUCCESS).alias("status"),
            F.concat(F.lit("Failed checks: "), F.array_join("checks", ", ")).alias("details"), "checks",
        )
    )
    skips = skipped_runs(runs, check_results).withColumn("checks", F.array().cast("array<string>"))
    return repairs.unionByName(skips)


def runs_to_rerun(run_log: DataFrame, check_results: DataFrame, healing_actions: DataFrame) -> DataFrame:
    """Runs worth another refinement: run_id, once each.

    These are the runs that failed and never succeeded, and those with a failed built-in check that
    no successful or skipped action handled. Other failed checks would fail again on the same rows.
    """
    ends = run_log.groupBy("run_id").agg(
        F.bool_or(F.col("status") == FAILED).alias("failed"), F.bool_or(F.col("status") == SUCCESS).alias("succeeded")
    )
    broken = ends.where(F.col("failed") & ~F.col("succeeded")).select("run_id")
    builtin = failed_names(check_results).where(F.col("check_name").isin(*BUILTIN_CHECKS)).select("run_id")
    unhandled = builtin.join(handled_runs(healing_actions), "run_id", "left_anti")
    return broken.unionByName(unhandled).distinct()


def healing_latency(check_results: DataFrame, healing_actions: DataFrame) -> DataFrame:
    """Per handled run: first failure, first successful or skipped action, and the gap."""
    first_failure = (
        check_results.where(F.col("status") == FAIL)
        .groupBy("run_id")
        .agg(F.min("created_at").alias("first_failure_at"))
    )
    first_action = (
        healing_actions.where(F.col("status").isin(*HANDLED_ACTION_STATES))
        .groupBy("run_id")
        .agg(F.min("created_at").alias("first_action_at"))
    )
    return first_failure.join(first_action, "run_id").select(
        "run_id",
        "first_failure_at",
        "first_action_at",
        seconds_between("first_action_at", "first_failure_at").alias("latency_seconds"),
    )


def duplicate_actions(healing_actions: DataFrame) -> DataFrame:
    """Actions recorded more than once for the same run, name and status."""
    return (
        healing_actions.groupBy("run_id", "action_name", "status")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
        .where(F.col("copies") > 1)
    )


def pending_run_age(check_results: DataFrame, healing_actions: DataFrame, as_of: datetime) -> DataFrame:
    """Pending runs with their oldest failure, distinct failed checks and age in hours."""
    failures = (
        check_results.where(F.col("status") == FAIL)
        .groupBy("run_id")
        .agg(
            F.min("created_at").alias("oldest_failure_at"),
            F.count_distinct("check_name").alias("failed_checks"),
        )
    )
    return failures.join(handled_runs(healing_actions), "run_id", "left_anti").select(
        "run_id",
        "oldest_failure_at",
        "failed_checks",
        (seconds_between(F.lit(as_of).cast("timestamp"), "oldest_failure_at") / 3600.0).alias("age_hours"),
    )


# DuckDB queries stating the expected results over the logs, used by the tests.
PENDING_RUNS_SQL = """
SELECT run_id, count(*) AS failures FROM check_results
WHERE status = 'fail'
  AND run_id NOT IN (SELECT run_id FROM healing_actions WHERE status IN ('success', 'skipped'))
GROUP BY run_id
"""

PENDING_RUNS_BATCH_SQL = f"""
SELECT run_id, CAST(row_number() OVER (ORDER BY run_id DESC) AS INTEGER) AS rank
FROM ({PENDING_RUNS_SQL}) p ORDER BY run_id DESC LIMIT 10
"""

MAPPED_ACTIONS_SQL = """
SELECT DISTINCT run_id, check_name,
       CASE check_name WHEN 'gold_has_rows' THEN 'gold_table_refresh_required'
                       ELSE 'source_volume_alert' END AS action_name,
       'success' AS status
FROM check_results WHERE status = 'fail' AND check_name IN ('gold_has_rows', 'bronze_min_records')
"""

MANUAL_REVIEW_ACTIONS_SQL = """
SELECT DISTINCT run_id, check_name, 'manual_review_' || check_name AS action_name, 'success' AS status
FROM check_results WHERE status = 'fail' AND check_name NOT IN ('gold_has_rows', 'bronze_min_records')
"""

SKIPPED_RUNS_SQL = """
SELECT DISTINCT run_id, 'quality_gate' AS action_name, 'skipped' AS status FROM run_log
WHERE run_id NOT IN (SELECT run_id FROM check_results WHERE status = 'fail')
"""

FAILED_CHECKS_SQL = "SELECT run_id, check_name, created_at FROM check_results WHERE status = 'fail'"

HEALING_LATENCY_SQL = """
WITH f AS (SELECT run_id, min(created_at) AS a FROM check_results WHERE status = 'fail' GROUP BY run_id),
h AS (SELECT run_id, min(created_at) AS b FROM healing_actions
      WHERE status IN ('success', 'skipped') GROUP BY run_id)
SELECT run_id, a, b, (epoch_us(b) - epoch_us(a)) / 1e6 FROM f JOIN h USING (run_id)
"""

DUPLICATE_ACTIONS_SQL = """
SELECT run_id, action_name, status, count(*), min(created_at), max(created_at)
FROM healing_actions GROUP BY ALL HAVING count(*) > 1
"""

PENDING_RUN_AGE_SQL = """
SELECT run_id, min(created_at), count(DISTINCT check_name),
       (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(min(created_at))) / 3.6e9
FROM check_results
WHERE status = 'fail'
  AND run_id NOT IN (SELECT run_id FROM healing_actions WHERE status IN ('success', 'skipped'))
GROUP BY run_id
"""

HEAL_RUNS_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM run_log),
f AS (SELECT DISTINCT run_id, check_name FROM check_results WHERE status = 'fail'),
acts AS (
  SELECT f.run_id,
         CASE f.check_name WHEN 'gold_has_rows' THEN 'gold_table_refresh_required'
                           WHEN 'bronze_min_records' THEN 'source_volume_alert'
                           ELSE 'manual_review_' || f.check_name END AS action_name,
         'success' AS status
  FROM f JOIN runs USING (run_id)
  UNION ALL
  SELECT run_id, 'quality_gate', 'skipped' FROM runs WHERE run_id NOT IN (SELECT run_id FROM f))
SELECT run_id, action_name, status, status AS outcome FROM acts
"""

"""Analyses of the append-only run log.

The log holds one row per status event, not per run: every attempt writes
``running`` and then ``success`` or ``failed``, and a terminal row's started_at is
its write time. These operators rebuild attempts, durations, retries and per-job
health from those events with grouped aggregates; the only windows are per run,
whose rows are a handful of attempts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import (
    FAILED,
    RUNNING,
    SUCCESS,
    TERMINAL_STATES,
    count_where,
    seconds_between,
    utc_date,
)

TASK_ID = "run_spark_pipeline"
ERROR_LIMIT = 1000
JOB_TIME_LIMIT_SECONDS = 1800


def run_status_rows(events: DataFrame) -> DataFrame:
    """Normalised status events: fixed task, finish time only on terminal states,
    null counts as 0 and the error cut to 1,000 characters (code points)."""
    terminal = F.col("status").isin(*TERMINAL_STATES)
    return events.select(
        "id",
        "run_id",
        "dag_id",
        F.lit(TASK_ID).alias("task_id"),
        "status",
        "started_at",
        F.when(terminal, F.col("started_at")).alias("finished_at"),
        F.coalesce("records_in", F.lit(0)).cast("long").alias("records_in"),
        F.coalesce("records_out", F.lit(0)).cast("long").alias("records_out"),
        F.substring("error_message", 1, ERROR_LIMIT).alias("error_message"),
    )


def attempt_durations(run_log: DataFrame) -> DataFrame:
    """Each terminal event paired with the latest ``running`` event at or before it."""
    by_time = (
        Window.partitionBy("run_id")
        .orderBy("started_at")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    paired = run_log.withColumn(
        "running_at", F.max(F.when(F.col("status") == RUNNING, F.col("started_at"))).over(by_time)
    )
    return paired.where(F.col("status").isin(*TERMINAL_STATES)).select(
        "id",
        "run_id",
        "status",
        "running_at",
        F.coalesce("finished_at", "started_at").alias("ended_at"),
        seconds_between(F.coalesce("finished_at", "started_at"), "running_at").alias("duration_seconds"),
    )


def run_attempts(run_log: DataFrame) -> DataFrame:
    """One row per attempt: its ``running`` event and the terminal event that closes it.

    A run's events are ordered by (started_at, id); every ``running`` event opens an
    attempt, and the attempt's first ``success`` or ``failed`` event closes it. An
    attempt never closed (killed, or still going) has outcome ``unfinished``. Terminal
    events before a run's first ``running`` event form attempt 0, whose start is unknown (null). terminal_rows counts
    the terminal events of the attempt (a terminal row written twice gives 2).
    """
    running = F.col("status") == RUNNING
    terminal = F.col("status").isin(*TERMINAL_STATES)
    order = Window.partitionBy("run_id").orderBy("started_at", "id")
    numbered = run_log.withColumn(
        "attempt",
        F.sum(running.cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    position = F.struct("started_at", "id")
    closing = F.struct(
        "status", F.coalesce("finished_at", "started_at").alias("ended_at"), "records_in", "records_out"
    )
    attempts = numbered.groupBy("run_id", "attempt").agg(
        F.min_by("dag_id", position).alias("dag_id"),
        F.min_by(F.when(running, F.struct("started_at")), F.when(running, position)).alias("start"),
        F.min_by(F.when(terminal, closing), F.when(terminal, position)).alias("close"),
        count_where(terminal).alias("terminal_rows"),
    ).where((F.col("attempt") > 0) | (F.col("terminal_rows") > 0))
    return attempts.select(
        "run_id",
        F.col("attempt").cast("int").alias("attempt"),
        "dag_id",
        F.col("start.started_at").alias("started_at"),
        F.coalesce("close.status", F.lit("unfinished")).alias("outcome"),
        F.col("close.ended_at").alias("ended_at"),
        seconds_between("close.ended_at", "start.started_at").alias("duration_seconds"),
        F.col("close.records_in").alias("records_in"),
        F.col("close.records_out").alias("records_out"),
        "terminal_rows",
    )


def latest_events(run_log: DataFrame) -> DataFrame:
    """The greatest-id event of every run (run_id, id, status, dag_id, started_at)."""
    latest = run_log.groupBy("run_id").agg(
        F.max_by(F.struct("id", "status", "dag_id", "started_at"), "id").alias("e")
    )
    return latest.select("run_id", "e.id", "e.status", "e.dag_id", "e.started_at")


def stuck_runs(run_log: DataFrame, as_of: datetime, limit_seconds: int = JOB_TIME_LIMIT_SECONDS) -> DataFrame:
    """Runs whose latest event is ``running`` and older than the job time limit."""
    now = F.lit(as_of).cast("timestamp")
    age = seconds_between(now, "started_at")
    return (
        latest_events(run_log)
        .where((F.col("status") == RUNNING) & (age > limit_seconds))
        .select("run_id", "dag_id", "started_at", age.alias("age_seconds"))
    )


def retry_outcomes(run_log: DataFrame) -> DataFrame:
    """Runs with a failed attempt: failures, attempts, recovery and the last error."""
    failed = F.col("status") == FAILED
    per_run = run_log.groupBy("run_id").agg(
        count_where(failed).alias("failures"),
        count_where(F.col("status") == RUNNING).alias("attempts"),
        F.min(F.when(failed, F.col("id"))).alias("first_failed_id"),
        F.max(F.when(F.col("status") == SUCCESS, F.col("id"))).alias("last_success_id"),
        F.max(F.when(failed, F.struct("id", "error_message"))).alias("last_failed"),
    )
    return per_run.where(F.col("failures") > 0).select(
        "run_id",
        "failures",
        "attempts",
        F.coalesce(F.col("last_success_id") > F.col("first_failed_id"), F.lit(False)).alias("recovered"),
        F.col("last_failed.error_message").alias("last_error"),
    )


def runs_per_day(run_log: DataFrame) -> DataFrame:
    """Events per UTC day and scheduled job, split by state, with distinct runs."""
    status = F.col("status")
    return run_log.groupBy(utc_date("started_at").alias("day"), "dag_id").agg(
        F.count_distinct("run_id").alias("runs"),
        count_where(status == RUNNING).alias("running"),
        count_where(status == SUCCESS).alias("success"),
        count_where(status == FAILED).alias("failed"),
        count_where(~status.isin(RUNNING, SUCCESS, FAILED) | status.isNull()).alias("other"),
    )


def dag_health_summary(run_log: DataFrame) -> DataFrame:
    """Per scheduled job: runs that succeeded, failed, never finished; mean input."""
    ok = F.col("status") == SUCCESS
    per_run = run_log.groupBy("dag_id", "run_id").agg(
        F.max(ok.cast("int")).alias("s"),
        F.max((F.col("status") == FAILED).cast("int")).alias("f"),
        F.sum(F.when(ok, F.col("records_in"))).alias("in_sum"),
        F.count(F.when(ok, F.col("records_in"))).alias("in_n"),
    )
    return per_run.groupBy("dag_id").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("s").cast("long").alias("succeeded"),
        count_where((F.col("f") == 1) & (F.col("s") == 0)).alias("failed"),
        count_where((F.col("f") == 0) & (F.col("s") == 0)).alias("unfinished"),
        (F.sum("in_sum") / F.sum("in_n")).alias("avg_records_in"),
    )


def run_health_report(run_log: DataFrame, check_results: DataFrame, healing_actions: DataFrame) -> DataFrame:
    """One line per logged run: attempts, last state, counts, failures, actions, pending."""
    terminal = F.col("status").isin(*TERMINAL_STATES)
    runs = run_log.groupBy("run_id").agg(
        count_where(F.col("status") == RUNNING).alias("attempts"),
        F.max_by("status", "id").alias("last_status"),
        F.max(F.when(terminal, F.struct("id", "records_in", "records_out"))).alias("t"),
    )
    failures = (
        check_results.where(F.col("status") == "fail")
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_set("check_name")).alias("failed_checks"))
    )
    actions = (
        healing_actions.where(F.col("status").isin(SUCCESS, "skipped"))
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_set("action_name")).alias("actions"))
    )
    empty = F.array().cast("array<string>")
    report = runs.join(failures, "run_id", "left").join(actions, "run_id", "left")
    failed_checks = F.coalesce("failed_checks", empty)
    acted = F.coalesce("actions", empty)
    return report.select(
        "run_id",
        "attempts",
        "last_status",
        F.col("t.records_in").alias("records_in"),
        F.col("t.records_out").alias("records_out"),
        failed_checks.alias("failed_checks"),
        acted.alias("actions"),
        ((F.size(failed_checks) > 0) & (F.size(acted) == 0)).alias("pending"),
    )


def failure_causes(run_log: DataFrame) -> DataFrame:
    """Failed events grouped by cause: the first line of their message with numbers masked.

    A run counts once per cause however often it was retried; it is unrecovered while
    the log has no ``success`` event of it. Events without a message share the cause null.
    """
    recovered = run_log.where(F.col("status") == "success").select("run_id", F.lit(True).alias("recovered")).distinct()
    cause = F.regexp_replace(F.substring_index("error_message", "\n", 1), "[0-9]+", "#")
    return (
        run_log.where(F.col("status") == "failed")
        .join(recovered, "run_id", "left")
        .groupBy(cause.alias("cause"))
        .agg(
            F.count_distinct("run_id").alias("runs"),
            F.count_distinct("dag_id").alias("jobs"),
            F.count_distinct(F.when(F.col("recovered").isNull(), F.col("run_id"))).alias("unrecovered_runs"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


# DuckDB queries stating the expected results, used by the tests.
FAILURE_CAUSES_SQL = """
SELECT regexp_replace(split_part(error_message, chr(10), 1), '[0-9]+', '#', 'g') AS cause,
       count(DISTINCT run_id) AS runs, count(DISTINCT dag_id) AS jobs,
       count(DISTINCT run_id) FILTER (
           WHERE NOT EXISTS (SELECT 1 FROM run_log s WHERE s.run_id = f.run_id AND s.status = 'success')
       ) AS unrecovered_runs,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM run_log f WHERE status = 'failed' GROUP BY 1
"""

RUN_STATUS_ROWS_SQL = """
SELECT id, run_id, dag_id, 'run_spark_pipeline', status, started_at,
       CASE WHEN status IN ('success', 'failed') THEN started_at END,
       coalesce(records_in, 0), coalesce(records_out, 0), substring(error_message, 1, 1000)
FROM run_log
"""

ATTEMPT_DURATIONS_SQL = """
SELECT id, run_id, status, running_at, ended_at, (epoch_us(ended_at) - epoch_us(running_at)) / 1e6
FROM (
  SELECT t.id, t.run_id, t.status,
         (SELECT max(r.started_at) FROM run_log r
          WHERE r.run_id = t.run_id AND r.status = 'running' AND r.started_at <= t.started_at) AS running_at,
         coalesce(t.finished_at, t.started_at) AS ended_at
  FROM run_log t WHERE t.status IN ('success', 'failed'))
"""

STUCK_RUNS_SQL = """
WITH l AS (SELECT * FROM run_log QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY id DESC) = 1)
SELECT run_id, dag_id, started_at,
       (epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(started_at)) / 1e6
FROM l WHERE status = 'running' AND started_at < TIMESTAMPTZ '2026-07-01 00:00:00+00' - INTERVAL 1800 SECOND
"""

RETRY_OUTCOMES_SQL = """
SELECT run_id, count(*) FILTER (WHERE status = 'failed'), count(*) FILTER (WHERE status = 'running'),
       coalesce(max(id) FILTER (WHERE status = 'success') > min(id) FILTER (WHERE status = 'failed'), false),
       arg_max(error_message, id) FILTER (WHERE status = 'failed')
FROM run_log GROUP BY run_id HAVING count(*) FILTER (WHERE status = 'failed') > 0
"""

RUNS_PER_DAY_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE), dag_id, count(DISTINCT run_id),
       count(*) FILTER (WHERE status = 'running'), count(*) FILTER (WHERE status = 'success'),
       count(*) FILTER (WHERE status = 'failed'),
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('running', 'success', 'failed'))
FROM run_log GROUP BY ALL
"""

DAG_HEALTH_SUMMARY_SQL = """
WITH r AS (
  SELECT dag_id, run_id, bool_or(status = 'success') AS s, bool_or(status = 'failed') AS f
  FROM run_log GROUP BY ALL)
SELECT r.dag_id, count(*), count(*) FILTER (WHERE s), count(*) FILTER (WHERE f AND NOT s),
       count(*) FILTER (WHERE NOT f AND NOT s),
       (SELECT avg(records_in) FROM run_log l WHERE l.dag_id = r.dag_id AND l.status = 'success')
FROM r GROUP BY r.dag_id
"""

RUN_HEALTH_REPORT_SQL = """
WITH r AS (
  SELECT run_id, count(*) FILTER (WHERE status = 'running') AS attempts, arg_max(status, id) AS last_status,
         arg_max(records_in, id) FILTER (WHERE status IN ('success', 'failed')) AS ri,
         arg_max(records_out, id) FILTER (WHERE status IN ('success', 'failed')) AS ro
  FROM run_log GROUP BY run_id),
f AS (SELECT run_id, list_sort(list(DISTINCT check_name)) AS fc FROM check_results
      WHERE status = 'fail' GROUP BY run_id),
a AS (SELECT run_id, list_sort(list(DISTINCT action_name)) AS ac FROM healing_actions
      WHERE status IN ('success', 'skipped') GROUP BY run_id)
SELECT r.run_id, attempts, last_status, ri, ro, coalesce(fc, []), coalesce(ac, []),
       len(coalesce(fc, [])) > 0 AND len(coalesce(ac, [])) = 0
FROM r LEFT JOIN f USING (run_id) LEFT JOIN a USING (run_id)
"""

RUN_ATTEMPTS_SQL = """
WITH e AS (
  SELECT *, sum(CASE WHEN status = 'running' THEN 1 ELSE 0 END)
              OVER (PARTITION BY run_id ORDER BY started_at, id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS attempt
  FROM run_log),
g AS (
  SELECT run_id, attempt,
         first(dag_id ORDER BY started_at, id) AS dag_id,
         first(started_at ORDER BY started_at, id) FILTER (WHERE status = 'running') AS s,
         first(status ORDER BY started_at, id) FILTER (WHERE status IN ('success', 'failed')) AS outcome,
         first(coalesce(finished_at, started_at) ORDER BY started_at, id)
           FILTER (WHERE status IN ('success', 'failed')) AS ended_at,
         first(records_in ORDER BY started_at, id) FILTER (WHERE status IN ('success', 'failed')) AS ri,
         first(records_out ORDER BY started_at, id) FILTER (WHERE status IN ('success', 'failed')) AS ro,
         count(*) FILTER (WHERE status IN ('success', 'failed')) AS terminal_rows
  FROM e GROUP BY run_id, attempt
  HAVING attempt > 0 OR count(*) FILTER (WHERE status IN ('success', 'failed')) > 0)
SELECT run_id, CAST(attempt AS INTEGER), dag_id, s, coalesce(outcome, 'unfinished'), ended_at,
       (epoch_us(ended_at) - epoch_us(s)) / 1e6, ri, ro, terminal_rows
FROM g
"""

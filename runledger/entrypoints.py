"""Entry points that run one operator or job over a folder of standard tables.

Each function takes a Spark session and a folder holding ``<table>.parquet``
datasets (``bronze_sales``, ``run_log``, ``check_results``, ``healing_actions``,
``metric_samples``, ``daily_sales_mart``, ``check_rules``) and returns a DataFrame.
Jobs that write (refinement, healing, streams) write into a new warehouse folder under
the session's shared checkpoint folder and treat the folder's logs as earlier history.

Time-dependent reports take the snapshot's own clock: the latest metric scrape,
rounded up to the next UTC midnight, so a report over a snapshot is reproducible.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.functions.columns import RUNNING
from runledger.operators import figures, healing, metrics, quality, refine, reports, runlog, sales
from runledger.operators.refine import run_summary
from runledger.plans import healing as healing_jobs
from runledger.plans import gauges, refinement
from runledger.sources import constraints
from runledger.sources.store import LOGS, REPLACED, Warehouse
from runledger.sources.tables import read_table, table_path

HISTORY_STEP = timedelta(hours=1)


def snapshot_time(spark: SparkSession, folder: str) -> datetime:
    """The snapshot's clock: latest metric scrape rounded up to UTC midnight (now if none)."""
    latest = read_table(spark, folder, "metric_samples").agg(F.max(F.unix_micros("ts"))).first()[0]
    if latest is None:
        return datetime.now(timezone.utc)
    day_us = 86_400_000_000
    return datetime.fromtimestamp(math.ceil(latest / day_us) * day_us / 1e6, tz=timezone.utc)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


# ----- refinement -------------------------------------------------------------------


def enforce_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows of runs that meet the typed non-null sales contract; breaking runs are withheld whole."""
    return refine.enforce_schema(_t(spark, folder, "bronze_sales"))


def reject_invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table: raw rows breaking the contract, with the list of broken rules."""
    return refinement.quarantine_invalid_rows(Warehouse.in_shared_folder(spark), _t(spark, folder, "bronze_sales"))


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order within each run (highest amount, then the tie-break order)."""
    return refine.dedup_orders(_t(spark, folder, "bronze_sales")).select(*refine.SALES_OUTPUT)


def positive_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated rows kept only with a finite amount above zero (filter after the dedup)."""
    return refine.refined_sales(_t(spark, folder, "bronze_sales")).select(*refine.SALES_OUTPUT)


def audit_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Refined rows stamped with one ingestion time, the snapshot's clock."""
    rows = refine.refined_sales(_t(spark, folder, "bronze_sales")).select(*refine.SALES_OUTPUT)
    return refine.audit_timestamps(rows, snapshot_time(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Daily order count, exact total and half-up mean amount per run and sale date."""
    return refine.daily_sales(_t(spark, folder, "bronze_sales"))


def daily_sales_all_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals per sale date over all runs, so split or late deliveries are reported together."""
    return refine.daily_sales_all_runs(_t(spark, folder, "bronze_sales"))


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: raw rows read and daily gold rows produced, 0 for runs that produce none."""
    return refine.record_counts(_t(spark, folder, "bronze_sales"))


# ----- quality ----------------------------------------------------------------------


def check_bronze_min_records(spark: SparkSession, folder: str) -> DataFrame:
    """Volume check per raw run: pass at 100 raw rows or more."""
    counts = refine.record_counts(_t(spark, folder, "bronze_sales"))
    return quality.bronze_min_records(counts).select(*quality.CHECK_COLUMNS)


def check_gold_has_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Output check per raw run: pass when the run yields at least one daily total."""
    counts = refine.record_counts(_t(spark, folder, "bronze_sales"))
    return quality.gold_has_rows(counts).select(*quality.CHECK_COLUMNS)


def custom_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every configured rule evaluated on every raw run, with verdict and mapped action."""
    return quality.custom_checks(_t(spark, folder, "bronze_sales"), _t(spark, folder, "check_rules"))


def failed_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed check evaluation, repeats and all attempts kept."""
    return healing.failed_checks(_t(spark, folder, "check_results"))


def latest_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """The latest evaluation of every (run, check), with how often it was evaluated."""
    return quality.latest_check_results(_t(spark, folder, "check_results"))


def check_failure_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per check name: passes, failures, other outcomes, runs and failure share."""
    return quality.check_failure_rates(_t(spark, folder, "check_results"))


def check_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per check: longest and current streak of consecutive failing runs."""
    return quality.check_failure_streaks(_t(spark, folder, "check_results"))


# ----- healing ----------------------------------------------------------------------


def pending_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with a failed check and no successful or skipped healing action."""
    return healing.pending_runs(_t(spark, folder, "check_results"), _t(spark, folder, "healing_actions"))


def pending_runs_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The ten pending runs the next healing sweep takes (greatest ids first)."""
    return healing.pending_runs_batch(pending_runs(spark, folder))


def mapped_actions(spark: SparkSession, folder: str) -> DataFrame:
    """One repair action per run and failed check that has an automatic repair."""
    found = healing.mapped_actions(_t(spark, folder, "check_results"), healing.action_mapping(spark))
    return found.select("run_id", "check_name", "action_name", "status")


def manual_review_actions(spark: SparkSession, folder: str) -> DataFrame:
    """One manual review per run and failed check without an automatic repair."""
    found = healing.manual_review_actions(_t(spark, folder, "check_results"), healing.action_mapping(spark))
    return found.select("run_id", "check_name", "action_name", "status")


def skipped_runs(spark: SparkSession, folder: str) -> DataFrame:
    """A quality-gate skip for each logged run without any failed check."""
    runs = _t(spark, folder, "run_log").select("run_id")
    return healing.skipped_runs(runs, _t(spark, folder, "check_results")).select(
        "run_id", "action_name", "status"
    )


def healing_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per handled run, the time from its first failure to its first handling action."""
    return healing.healing_latency(_t(spark, folder, "check_results"), _t(spark, folder, "healing_actions"))


def duplicate_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Actions recorded more than once for the same run, name and state."""
    return healing.duplicate_actions(_t(spark, folder, "healing_actions"))


def pending_run_age(spark: SparkSession, folder: str) -> DataFrame:
    """Pending runs with how long their oldest failure has waited, at the snapshot's clock."""
    return healing.pending_run_age(
        _t(spark, folder, "check_results"), _t(spark, folder, "healing_actions"), snapshot_time(spark, folder)
    )


# ----- metrics ----------------------------------------------------------------------


def runs_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log events per state (running, success, failed), zero when absent."""
    return metrics.runs_by_status(_t(spark, folder, "run_log"))


def quality_failures(spark: SparkSession, folder: str) -> DataFrame:
    """All-time count of failed check rows."""
    return metrics.quality_failures(_t(spark, folder, "check_results"))


def healing_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Healing actions per state (success, skipped, failed), zero when absent."""
    return metrics.healing_by_status(_t(spark, folder, "healing_actions"))


def mart_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows currently in the daily sales mart."""
    return metrics.mart_row_count(_t(spark, folder, "daily_sales_mart"))


def latest_run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records in and out of the latest finished attempt, zeros when there is none."""
    return metrics.latest_run_counts(_t(spark, folder, "run_log"))


def metrics_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """All ten health gauges at once from the three logs and the mart."""
    return metrics.metrics_snapshot(
        _t(spark, folder, "run_log"),
        _t(spark, folder, "check_results"),
        _t(spark, folder, "healing_actions"),
        _t(spark, folder, "daily_sales_mart"),
    )


def metric_history(spark: SparkSession, folder: str) -> DataFrame:
    """The nine log-derived gauges on an hourly time grid, as the dashboard charts them."""
    return metrics.metric_history(
        spark,
        _t(spark, folder, "run_log"),
        _t(spark, folder, "check_results"),
        _t(spark, folder, "healing_actions"),
        HISTORY_STEP,
    )


def metric_last_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Latest non-null sample per series in the six hours before the snapshot's clock."""
    return metrics.metric_last_not_null(_t(spark, folder, "metric_samples"), snapshot_time(spark, folder))


def metric_threshold_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each quality-failure sample with its dashboard colour (green below 1, red from 1)."""
    return metrics.metric_threshold_state(_t(spark, folder, "metric_samples"))


def metric_time_range(spark: SparkSession, folder: str) -> DataFrame:
    """Metric samples inside the six hours before the snapshot's clock."""
    return metrics.metric_time_range(_t(spark, folder, "metric_samples"), snapshot_time(spark, folder))


def health_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Per scrape, the four documented health verdicts."""
    return metrics.health_signals(_t(spark, folder, "metric_samples"))


def gauge_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a gauge with the number of log rows behind it, and the latest of them."""
    logs = [_t(spark, folder, name) for name in ("run_log", "check_results", "healing_actions")]
    return gauges.gauge_change_causes(_t(spark, folder, "metric_samples"), *logs)


def scrape_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Missed scrapes per exporter, measured against its median scrape interval."""
    return metrics.scrape_gaps(_t(spark, folder, "metric_samples"))


# ----- run log ----------------------------------------------------------------------


def run_status_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised run status events (fixed task, terminal finish times, zero counts, cut errors)."""
    return runlog.run_status_rows(_t(spark, folder, "run_log"))


def attempt_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Each finished attempt paired with its start event, with its real duration."""
    return runlog.attempt_durations(_t(spark, folder, "run_log"))


def run_attempts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per attempt: its start, the terminal event closing it (or unfinished), duration."""
    return runlog.run_attempts(_t(spark, folder, "run_log"))


def stuck_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose latest event is still running past the job time limit."""
    return runlog.stuck_runs(_t(spark, folder, "run_log"), snapshot_time(spark, folder))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with a failed attempt: failures, attempts, recovery and the last error."""
    return runlog.retry_outcomes(_t(spark, folder, "run_log"))


def runs_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run events per UTC day and scheduled job, by state."""
    return runlog.runs_per_day(_t(spark, folder, "run_log"))


def dag_health_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled job: runs succeeded, failed or never finished, and mean input."""
    return runlog.dag_health_summary(_t(spark, folder, "run_log"))


def run_health_report(spark: SparkSession, folder: str) -> DataFrame:
    """One line per logged run: attempts, last state, counts, failures, actions, pending."""
    return runlog.run_health_report(
        _t(spark, folder, "run_log"), _t(spark, folder, "check_results"), _t(spark, folder, "healing_actions")
    )


# ----- raw sales diagnostics --------------------------------------------------------


def conflicting_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered more than once within a run with differing values."""
    return sales.conflicting_duplicates(_t(spark, folder, "bronze_sales"))


def cross_run_repeated_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders delivered under more than one run."""
    return sales.cross_run_repeated_orders(_t(spark, folder, "bronze_sales"))


def late_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows sold long before, or after, the day they were received."""
    return sales.late_sale_rows(_t(spark, folder, "bronze_sales"))


def rows_after_run_start(spark: SparkSession, folder: str) -> DataFrame:
    """Runs with raw rows that landed after the run had started."""
    return sales.rows_after_run_start(_t(spark, folder, "bronze_sales"), _t(spark, folder, "run_log"))


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct customers per sale date (exact for small dates)."""
    return sales.approx_distinct_customers_daily(_t(spark, folder, "bronze_sales"))


def approx_run_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of raw rows per run, to tune the volume threshold."""
    return sales.approx_run_size_quantiles(_t(spark, folder, "bronze_sales"))


def run_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose raw volume departs from their job's recent history."""
    return sales.run_volume_anomalies(_t(spark, folder, "run_log"), _t(spark, folder, "bronze_sales"))


def impacted_sales_days(spark: SparkSession, folder: str) -> DataFrame:
    """Sale dates whose totals rest on runs with failed checks, with the share, runs and checks."""
    return sales.impacted_sales_days(_t(spark, folder, "bronze_sales"), _t(spark, folder, "check_results"))


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Failed runs by the cause in their error message, and how many never recovered."""
    return runlog.failure_causes(_t(spark, folder, "run_log"))


# ----- reports ----------------------------------------------------------------------


def sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale date's totals on every day on which later deliveries changed them."""
    return figures.sales_restatements(_t(spark, folder, "bronze_sales"))


def mart_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily total that the mart ever showed, the run behind it and when it was visible."""
    return figures.mart_versions(_t(spark, folder, "run_log"), _t(spark, folder, "bronze_sales"))


def report_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The whole mart, newest day first."""
    return reports.report_daily_sales(_t(spark, folder, "daily_sales_mart"))


def report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Run-log events with counts, newest first."""
    return reports.report_runs(_t(spark, folder, "run_log"))


def report_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Check results, newest first."""
    return reports.report_quality(_t(spark, folder, "check_results"))


def report_healing(spark: SparkSession, folder: str) -> DataFrame:
    """Healing actions, newest first."""
    return reports.report_healing(_t(spark, folder, "healing_actions"))


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """The run log with its declared types (empty and typed if never written)."""
    return _t(spark, folder, "run_log")


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking the declared table constraints and the raw sales contract."""
    names = ("run_log", "check_results", "healing_actions", "daily_sales_mart", "bronze_sales")
    return constraints.check_constraints({name: _t(spark, folder, name) for name in names})


# ----- jobs that write a warehouse ----------------------------------------------------


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse under the shared folder whose logs and mart start as the folder's."""
    history = {name: [table_path(folder, name)] for name in (*LOGS, *REPLACED)}
    return Warehouse.in_shared_folder(spark, history)


def _now() -> datetime:
    return datetime.now(timezone.utc)


def refine_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Refine every raw run into bronze, silver and the mart, with checks and status events."""
    return refinement.refine_runs(warehouse(spark, folder), _t(spark, folder, "bronze_sales"), _now())


def resume_unprocessed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Refine only the raw runs the run log shows as never finished."""
    return refinement.resume_unprocessed_runs(warehouse(spark, folder), _t(spark, folder, "bronze_sales"), _now())


def run_and_heal(spark: SparkSession, folder: str) -> DataFrame:
    """Refine every raw run, then heal each one whether it succeeded or failed."""
    return healing_jobs.run_and_heal(warehouse(spark, folder), _t(spark, folder, "bronze_sales"), _now())


def refine_and_heal_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Refine every raw run with all configured checks, then record the actions that the rules name."""
    return healing_jobs.refine_and_heal_by_rules(
        warehouse(spark, folder), _t(spark, folder, "bronze_sales"), _t(spark, folder, "check_rules"), _now()
    )


def rerun_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Refine failed runs and runs with an unhandled built-in failure again; tell which are healed."""
    return healing_jobs.rerun_failed_runs(warehouse(spark, folder), _t(spark, folder, "bronze_sales"), _now())


def heal_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Record healing actions for every logged run from all its failed checks."""
    runs = _t(spark, folder, "run_log").select("run_id").distinct()
    return healing_jobs.heal_runs(warehouse(spark, folder), runs, _now()).select(
        "run_id", "action_name", "status", "details", "outcome"
    )


def heal_pending(spark: SparkSession, folder: str) -> DataFrame:
    """One healing sweep: the ten greatest pending runs get their actions recorded."""
    return healing_jobs.heal_pending(warehouse(spark, folder), _now())


def drain_pending_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Healing sweeps until nothing is pending; every recorded action with its sweep."""
    return healing_jobs.drain_pending_backlog(warehouse(spark, folder), _now())


def publish_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart with the daily totals of the last valid run, even if it has none."""
    return refinement.publish_mart(warehouse(spark, folder), _t(spark, folder, "bronze_sales"), _now())


def upsert_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each valid run's daily totals into a history keyed by sale date."""
    return refinement.upsert_daily_sales(warehouse(spark, folder), _t(spark, folder, "bronze_sales"), _now())


def write_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Store every valid run's raw rows in its own folder and read the layer back."""
    store = warehouse(spark, folder)
    bronze = _t(spark, folder, "bronze_sales")
    refinement.write_bronze(store, refinement.valid_rows(bronze, run_summary(bronze).checkpoint()))
    return store.read_layer("bronze").select(*refine.SALES_OUTPUT)


def write_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Store every valid run's silver rows (with ingestion time) and read the layer back."""
    store = warehouse(spark, folder)
    bronze = _t(spark, folder, "bronze_sales")
    summary = run_summary(bronze).checkpoint()
    refinement.write_silver(store, bronze, summary, _now())
    return store.read_layer("silver").select(*refine.SALES_OUTPUT, "ingested_at")


def read_run(spark: SparkSession, folder: str) -> DataFrame:
    """Land every raw run in the bronze layer, then scan the greatest run id by its folder."""
    store = warehouse(spark, folder)
    bronze = _t(spark, folder, "bronze_sales")
    store.write_runs("bronze", bronze)
    run_id = bronze.agg(F.max("run_id")).first()[0]
    if run_id is None:
        return store.read_layer("bronze").select(*refine.SALES_OUTPUT)
    return store.read_run("bronze", run_id).select(*refine.SALES_OUTPUT)


def append_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Append each raw run's terminal event (validity and gold rows) and read the log back."""
    store = warehouse(spark, folder)
    bronze = _t(spark, folder, "bronze_sales")
    outcome = refinement.contract_outcome(run_summary(bronze), refine.record_counts(bronze).drop("records_in"))
    events = refinement.status_events(refinement.in_run_order(outcome), refinement.DEFAULT_DAG_ID, _now())
    store.append_with_ids("run_log", events)
    return store.read("run_log")


def append_quality_results(spark: SparkSession, folder: str) -> DataFrame:
    """Append both built-in checks of every valid raw run and read the check log back."""
    store = warehouse(spark, folder)
    bronze = _t(spark, folder, "bronze_sales")
    valid = run_summary(bronze).where("valid").select("run_id")
    counts = refine.record_counts(bronze).join(valid, "run_id", "left_semi")
    checks = quality.builtin_checks(counts).withColumn("created_at", F.lit(_now()))
    store.append_with_ids("check_results", checks)
    return store.read("check_results")


def append_healing_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Append the planned actions of every run with check results and read the log back."""
    store = warehouse(spark, folder)
    runs = _t(spark, folder, "check_results").select("run_id").distinct()
    healing_jobs.heal_runs(store, runs, _now())
    return store.read("healing_actions")


def apply_table_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Stand-in insert of a ``running`` event per raw run, completed by the log's defaults."""
    rows = _t(spark, folder, "bronze_sales").select("run_id").distinct().select(
        "run_id", F.lit(refinement.DEFAULT_DAG_ID).alias("dag_id"), F.lit(RUNNING).alias("status")
    )
    return constraints.apply_table_defaults(rows, "run_log", _now())


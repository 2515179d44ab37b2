"""The refinement job: raw runs into bronze, silver and the mart, with checks and status events.

One call refines any number of runs with a single plan per step (no loop over runs):

1. a ``running`` event per run is appended to the run log;
2. runs breaking the sales contract are failed and write nothing;
3. valid runs' raw rows replace their bronze folders;
4. silver (per-order survivor with a positive amount, stamped ``ingested_at``) is built
   from the raw rows and replaces each valid run's silver folder;
5. daily totals are built from the same refined rows; the mart is replaced with the totals
   of the last run in arrival order, even when that run has none;
6. the two built-in checks of every valid run are appended in one write;
7. a terminal ``success`` or ``failed`` event per run is appended with its counts.

An unexpected error in steps 3-6 appends ``failed`` events (error cut to 1,000
characters) for every run of the call and re-raises. Re-running a run replaces its
layers and logs a further attempt, like a retry.

Per-run facts are checkpointed once to the shared folder, so later steps neither
recompute the raw aggregation nor grow the lineage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import FAILED, RUNNING, SUCCESS
from runledger.operators.quality import builtin_checks, rule_aggregates, rule_checks
from runledger.operators.refine import (
    daily_sales,
    daily_totals,
    dedup_orders,
    positive_amounts,
    refined_sales,
    reject_invalid_rows,
    run_summary,
)
from runledger.operators.runlog import ERROR_LIMIT, TASK_ID
from runledger.session import settings
from runledger.sources.store import Warehouse

DEFAULT_DAG_ID = "sales_backfill"
CONTRACT_ERROR = "Run rejected: %s of %s raw rows break the typed non-null sales contract."

#: A layer has a small file per run. Spark counts each as 4 MB more than it is, so a task would read only 32 of them.
SMALL_FILES = {"spark.sql.files.openCostInBytes": "512k"}

#: Up to so many broken runs are sent to every task; more are joined by moving the rows.
BROADCAST_RUNS = 1_000_000

RESULT_COLUMNS = ("run_id", "status", "records_in", "records_out", "error_message")


def _clock(now: datetime):
    return F.lit(now).cast("timestamp")


def status_events(runs: DataFrame, dag_id: str, now: datetime) -> DataFrame:
    """Run-log rows for (run_id, status, records_in, records_out, error_message)."""
    terminal = F.col("status").isin(SUCCESS, FAILED)
    return runs.select(
        "run_id",
        F.lit(dag_id).alias("dag_id"),
        F.lit(TASK_ID).alias("task_id"),
        "status",
        _clock(now).alias("started_at"),
        F.when(terminal, _clock(now)).alias("finished_at"),
        F.col("records_in").cast("long").alias("records_in"),
        F.col("records_out").cast("long").alias("records_out"),
        F.substring("error_message", 1, ERROR_LIMIT).alias("error_message"),
    )


def terminal_outcome(runs: DataFrame, *more: str) -> DataFrame:
    """Terminal status, counts and error message of runs from their validity, counts and violations."""
    valid = F.col("valid")
    return runs.select(
        "run_id",
        F.when(valid, F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("status"),
        F.when(valid, F.col("records_in")).otherwise(F.lit(0)).cast("long").alias("records_in"),
        F.when(valid, F.coalesce("records_out", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("records_out"),
        F.when(
            ~valid, F.format_string(CONTRACT_ERROR, F.col("violations"), F.col("records_in"))
        ).alias("error_message"),
        *more,
    )


def contract_outcome(summary: DataFrame, gold_counts: DataFrame) -> DataFrame:
    """Per run: terminal status, counts and error message from its validity and gold rows."""
    return terminal_outcome(summary.join(gold_counts, "run_id", "left"), "first_received_at")


def in_run_order(runs: DataFrame) -> DataFrame:
    """Runs sorted by earliest arrival, then run_id, so new log ids follow that order."""
    return runs.orderBy("first_received_at", "run_id")


def valid_rows(bronze: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows of the runs that meet the sales contract; ``summary`` has every run of the rows.

    The runs that break it are few, so each task gets their list and filters its rows in place. A list
    of all valid runs soon grows too large for that, and every row would be moved once more.
    """
    broken = summary.where("NOT valid").select("run_id")
    if broken.count() <= BROADCAST_RUNS:
        broken = F.broadcast(broken)
    return bronze.where(F.col("run_id").isNotNull()).join(broken, "run_id", "left_anti")


def quarantine_invalid_rows(store: Warehouse, bronze: DataFrame) -> DataFrame:
    """Write the raw rows that break the sales contract, with their reasons, to the quarantine table; return it."""
    rejected, path = reject_invalid_rows(bronze), store.path("quarantine/sales")
    rejected.write.mode("overwrite").parquet(path)
    return store.spark.read.schema(rejected.schema).parquet(path)


def write_bronze(store: Warehouse, rows: DataFrame) -> None:
    """Replace the bronze folder of every run in ``rows`` with its raw rows (never empty)."""
    store.write_runs("bronze", rows)


def write_silver(store: Warehouse, bronze: DataFrame, summary: DataFrame, now: datetime) -> None:
    """Refine raw rows and replace the silver folder of every valid run.

    Orders are deduplicated before the runs are chosen: a join by run first would leave
    the rows of a run together, and one task would deduplicate all of a large run.
    """
    replace_silver(store, valid_rows(refined_sales(bronze), summary), summary, now)


def replace_silver(store: Warehouse, refined: DataFrame, summary: DataFrame, now: datetime) -> None:
    """Replace the silver folder of every valid run with its refined rows.

    A valid run without any positive amount has no silver rows; its folder is cleared so
    no earlier rows survive.
    """
    store.write_runs("silver", refined.withColumn("ingested_at", _clock(now)))
    store.clear_runs("silver", summary.where("valid AND positive_rows = 0").select("run_id"))


def last_run(summary: DataFrame) -> DataFrame:
    """The last valid run in arrival order (earliest received_at, then run_id), as one row."""
    return (
        summary.where("valid")
        .orderBy(F.col("first_received_at").desc(), F.col("run_id").desc())
        .limit(1)
        .select("run_id")
    )


def publish_last_run(store: Warehouse, gold: DataFrame, summary: DataFrame, now: datetime) -> None:
    """Replace the whole mart with the last valid run's daily totals (possibly none).

    When no run of the call is valid, no run reached this step and the mart is kept.
    """
    latest = last_run(summary).first()
    if latest is None:
        return
    rows = gold.where(F.col("run_id") == latest.run_id).drop("run_id")
    store.replace("daily_sales_mart", rows.withColumn("updated_at", _clock(now)))


def refine_runs(
    store: Warehouse,
    bronze: DataFrame,
    now: datetime,
    dag_id: str = DEFAULT_DAG_ID,
    rules: DataFrame | None = None,
    publish: bool = True,
    batch: str | None = None,
) -> DataFrame:
    """Refine every run of ``bronze``; returns one row per run (see RESULT_COLUMNS).

    With ``rules``, every configured rule is checked in place of the two built-in checks; what they
    measure is part of the one aggregate over the raw rows. ``publish`` tells whether the mart is
    replaced. A caller that may repeat a call after a crash names it by ``batch``: its log rows
    then replace those of the broken call.
    """
    measured = rule_aggregates(rules) if rules is not None else {}
    summary = run_summary(bronze, *[c.cast("double").alias(name) for name, c in measured.items()]).checkpoint()
    running = in_run_order(summary).select(
        "run_id",
        F.lit(RUNNING).alias("status"),
        F.lit(0).alias("records_in"),
        F.lit(0).alias("records_out"),
        F.lit(None).cast("string").alias("error_message"),
    )
    started, ended = (f"{batch}-{step}" if batch else None for step in ("started", "ended"))
    store.append_with_ids("run_log", status_events(running, dag_id, now), started)
    try:
        write_bronze(store, valid_rows(bronze, summary))
        # Silver, the daily totals and the count of repeated orders share one deduplication.
        with store.kept_for_now(dedup_orders(bronze)) as orders:
            refined = valid_rows(positive_amounts(orders), summary)
            replace_silver(store, refined, summary, now)
            gold = daily_totals(refined).checkpoint()
            if publish:
                publish_last_run(store, gold, summary, now)
            gold_counts = gold.groupBy("run_id").agg(F.count(F.lit(1)).alias("records_out"))
            outcome = contract_outcome(summary, gold_counts).checkpoint()
            passed = outcome.where(F.col("status") == SUCCESS)
            if rules is None:
                checks = builtin_checks(passed)
            else:
                days = passed.select("run_id", F.col("records_out").cast("double").alias("gold_days"))
                different = orders.groupBy("run_id").agg(F.count("order_id").alias("orders"))
                repeated = (F.col("records_in") - F.col("orders")).cast("double").alias("repeated_order_rows")
                measures = summary.join(different, "run_id").select("run_id", *measured, repeated)
                checks = rule_checks(measures.join(days, "run_id"), rules)
            store.append_with_ids("check_results", checks.withColumn("created_at", _clock(now)), ended)
    except Exception as exc:
        crashed = summary.select(
            "run_id",
            "first_received_at",
            F.lit(FAILED).alias("status"),
            "records_in",
            F.lit(0).alias("records_out"),
            F.lit(str(exc)[:ERROR_LIMIT]).alias("error_message"),
        )
        store.append_with_ids("run_log", status_events(in_run_order(crashed), dag_id, now), ended)
        raise
    store.append_with_ids("run_log", status_events(in_run_order(outcome), dag_id, now), ended)
    return outcome.select(*RESULT_COLUMNS)


def clear_failed_runs(store: Warehouse, outcome: DataFrame) -> None:
    """Take runs that failed out of both layers, which may hold rows of an earlier, successful attempt."""
    failed = outcome.where(F.col("status") == FAILED).select("run_id")
    for layer in ("bronze", "silver"):
        store.clear_runs(layer, failed)


def erase_customers(store: Warehouse, customers: list[str], now: datetime) -> DataFrame:
    """Take the rows of the named customers out of both layers, as if they had never been delivered.

    Ids match whatever their case and the spaces around them. Only runs that hold such rows are
    rewritten. Their silver is refined anew from what is left, as another row of an order may count now;
    bronze changes last, so a call repeated after a crash finds the same runs again. Returns
    run_id, erased_rows, bronze_rows, silver_rows.
    """
    with settings(store.spark, SMALL_FILES):
        return _erase_customers(store, customers, now)


def _erase_customers(store: Warehouse, customers: list[str], now: datetime) -> DataFrame:
    same = lambda name: F.lower(F.trim(F.col(name)))
    named = store.spark.createDataFrame([(c,) for c in customers], "name string").select(same("name").alias("name")).distinct()
    rows = store.read_layer("bronze").withColumn("name", same("customer_id"))
    runs = rows.join(named, "name", "left_semi").groupBy("run_id").agg(F.count(F.lit(1)).alias("erased_rows")).checkpoint()
    left = rows.join(runs, "run_id", "left_semi").join(named, "name", "left_anti").drop("name").checkpoint()
    silver = refined_sales(left).withColumn("ingested_at", _clock(now)).checkpoint()
    for layer, kept in (("silver", silver), ("bronze", left)):
        store.write_runs(layer, kept, runs)
    counted = lambda kept, name: kept.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
    return runs.join(counted(left, "bronze_rows"), "run_id", "left").join(counted(silver, "silver_rows"), "run_id", "left").na.fill(0)


def unfinished_runs(store: Warehouse, bronze: DataFrame) -> DataFrame:
    """Raw rows of runs without a ``success`` or ``failed`` event in the run log."""
    finished = store.read("run_log").where(F.col("status").isin(SUCCESS, FAILED)).select("run_id")
    return bronze.join(finished, "run_id", "left_anti")


def resume_unprocessed_runs(
    store: Warehouse, bronze: DataFrame, now: datetime, dag_id: str = DEFAULT_DAG_ID
) -> DataFrame:
    """Refine only runs the log shows as never finished; finished runs are untouched."""
    return refine_runs(store, unfinished_runs(store, bronze), now, dag_id).select(
        "run_id", "status", "records_in", "records_out"
    )


def publish_mart(store: Warehouse, bronze: DataFrame, now: datetime) -> DataFrame:
    """Replace the mart with the daily totals of the last valid run; returns the mart."""
    summary = run_summary(bronze)
    latest = last_run(summary)
    rows = refined_sales(bronze.join(latest, "run_id", "left_semi"))
    gold = daily_totals(rows, keys=("sale_date",))
    store.replace("daily_sales_mart", gold.withColumn("updated_at", _clock(now)))
    return store.read("daily_sales_mart")


HISTORY_TABLE = "daily_sales_history"


def upsert_daily_sales(store: Warehouse, bronze: DataFrame, now: datetime) -> DataFrame:
    """Merge every valid run's daily totals into a history keyed by sale_date.

    Runs merge in arrival order, so for each date the last run having it wins; dates
    no run touched keep the current mart row (last_run_id null). The merge is one
    aggregate (``max_by`` on the run order) and one full outer join by sale_date,
    then the merged table is written as a whole and read back.
    """
    summary = run_summary(bronze)
    valid = summary.where("valid").select("run_id", "first_received_at")
    latest = (
        daily_sales(bronze)
        .join(valid, "run_id")
        .groupBy("sale_date")
        .agg(
            F.max_by(
                F.struct("total_orders", "total_amount", "avg_amount", "run_id"),
                F.struct("first_received_at", "run_id"),
            ).alias("n")
        )
    )
    current = store.read("daily_sales_mart").alias("m")
    merged = current.join(latest.alias("l"), "sale_date", "full_outer").select(
        "sale_date",
        F.coalesce("l.n.total_orders", "m.total_orders").alias("total_orders"),
        F.coalesce("l.n.total_amount", "m.total_amount").alias("total_amount"),
        F.coalesce("l.n.avg_amount", "m.avg_amount").alias("avg_amount"),
        F.when(F.col("l.n").isNotNull(), _clock(now)).otherwise(F.col("m.updated_at")).alias("updated_at"),
        F.col("l.n.run_id").alias("last_run_id"),
    )
    merged.write.mode("overwrite").parquet(store.path(HISTORY_TABLE))
    return store.spark.read.parquet(store.path(HISTORY_TABLE)).select(
        "sale_date", "total_orders", "total_amount", "avg_amount", "last_run_id"
    )


# DuckDB queries stating the expected results, used by the tests.
RUN_OUTCOME_CTE = """
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY run_id, order_id
      ORDER BY CASE WHEN amount IS NULL OR isnan(amount) THEN 1 ELSE 0 END, amount DESC,
               received_at, sale_date NULLS LAST, customer_id NULLS LAST,
               quantity NULLS LAST, country NULLS LAST) AS rn
  FROM bronze_sales),
days AS (SELECT run_id, count(DISTINCT sale_date) AS d FROM ranked
         WHERE rn = 1 AND isfinite(amount) AND amount > 0 GROUP BY run_id),
runs AS (
  SELECT run_id, count(*) AS n, min(received_at) AS first_at,
         count(*) FILTER (WHERE customer_id IS NULL OR sale_date IS NULL OR amount IS NULL
                          OR quantity IS NULL OR country IS NULL OR NOT isfinite(amount)) AS bad
  FROM bronze_sales GROUP BY run_id),
outcome AS (
  SELECT runs.run_id, CASE WHEN bad = 0 THEN 'success' ELSE 'failed' END AS status,
         CASE WHEN bad = 0 THEN n ELSE 0 END AS records_in,
         CASE WHEN bad = 0 THEN coalesce(days.d, 0) ELSE 0 END AS records_out, first_at
  FROM runs LEFT JOIN days USING (run_id))
"""

RESUME_UNPROCESSED_RUNS_SQL = f"""
WITH {RUN_OUTCOME_CTE}
SELECT run_id, status, records_in, records_out FROM outcome
WHERE run_id NOT IN (SELECT run_id FROM run_log WHERE status IN ('success', 'failed'))
"""

REFINE_RUNS_OUTCOME_SQL = f"""
WITH {RUN_OUTCOME_CTE}
SELECT run_id, status, records_in, records_out FROM outcome
"""

UPSERT_DAILY_SALES_SQL = f"""
WITH {RUN_OUTCOME_CTE},
gold AS (
  SELECT r.run_id, r.sale_date, count(*) AS n,
         sum(CAST(CAST(CAST(r.amount AS VARCHAR) AS DECIMAL(18,2)) * 100 AS BIGINT)) AS c
  FROM ranked r JOIN outcome o ON o.run_id = r.run_id AND o.status = 'success'
  WHERE r.rn = 1 AND isfinite(r.amount) AND r.amount > 0 AND r.sale_date IS NOT NULL
  GROUP BY ALL),
latest AS (
  SELECT g.*, row_number() OVER (PARTITION BY g.sale_date ORDER BY o.first_at DESC, g.run_id DESC) AS k
  FROM gold g JOIN outcome o USING (run_id)),
l AS (
  SELECT sale_date, n AS total_orders,
         CAST(CAST(c AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total_amount,
         CAST(CAST((2 * c + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
           AS avg_amount,
         run_id
  FROM latest WHERE k = 1)
SELECT coalesce(l.sale_date, m.sale_date), coalesce(l.total_orders, m.total_orders),
       coalesce(l.total_amount, m.total_amount), coalesce(l.avg_amount, m.avg_amount), l.run_id
FROM l FULL OUTER JOIN daily_sales_mart m ON l.sale_date = m.sale_date
"""

WRITE_BRONZE_SQL = """
SELECT run_id, order_id, customer_id, sale_date, amount, quantity, country FROM bronze_sales
WHERE run_id NOT IN (SELECT run_id FROM bronze_sales
                     WHERE customer_id IS NULL OR sale_date IS NULL OR amount IS NULL OR quantity IS NULL
                        OR country IS NULL OR NOT isfinite(amount))
"""

READ_RUN_SQL = """
SELECT run_id, order_id, customer_id, sale_date, amount, quantity, country FROM bronze_sales
WHERE run_id = (SELECT max(run_id) FROM bronze_sales)
"""

#: ``named``: the list of customers, in quotes.
ERASE_CUSTOMERS_SQL = """
WITH rows AS (SELECT *, lower(trim(customer_id)) IN ({named}) AS named FROM bronze_sales),
left_over AS (SELECT * FROM rows WHERE named IS NOT TRUE),
silver AS (
  SELECT run_id, count(*) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, order_id ORDER BY CASE WHEN amount IS NULL OR isnan(amount)
                                 THEN 1 ELSE 0 END, amount DESC) AS rn FROM left_over)
  WHERE rn = 1 AND isfinite(amount) AND amount > 0 GROUP BY run_id)
SELECT run_id, count(*) FILTER (WHERE named), count(*) FILTER (WHERE named IS NOT TRUE), coalesce(any_value(n), 0)
FROM rows LEFT JOIN silver USING (run_id) GROUP BY run_id HAVING count(*) FILTER (WHERE named) > 0
"""

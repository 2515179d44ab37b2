"""Refinement of raw sales: contract check, per-run dedup, positive filter, daily totals.

All operators treat ``run_id`` as a column, so one run and a backfill of thousands of
runs use the same plan. Orders are never merged across runs.

Scale notes
-----------
* The dedup is ``row_number() = 1`` per order: Spark runs a partial
  ``WindowGroupLimit`` before the shuffle, so an order (or run) repeated millions of
  times is collapsed map-side instead of landing whole in one task. (The streaming
  dedup uses a grouped ``min`` over the same sort key, which streams support.)
* Per-run facts (row counts, contract violations) are small grouped aggregates; the
  sales rows are joined to them on ``run_id`` and adaptive execution broadcasts the
  run list when its measured size is small, otherwise it uses a shuffle join with
  skew splitting.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import (
    SALES_COLUMNS,
    breaks_contract,
    cents,
    count_where,
    half_up_mean_cents,
    money_from_cents,
    positive_amount,
    survivor_order,
    violation_reasons,
)

SALES_OUTPUT = ("run_id", *SALES_COLUMNS)


def run_summary(bronze: DataFrame, *more: Column) -> DataFrame:
    """One row per run: raw rows, contract violations, first arrival, validity, and ``more`` aggregates.

    Columns: run_id, records_in, violations, positive_rows, first_received_at, those of ``more``, valid.
    A valid run has refined (silver) rows exactly when positive_rows > 0: the order
    holding a positive amount keeps a positive survivor, as valid amounts are finite.
    """
    return (
        bronze.groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("records_in"),
            count_where(breaks_contract()).alias("violations"),
            count_where(positive_amount("amount")).alias("positive_rows"),
            F.min("received_at").alias("first_received_at"),
            *more,
        )
        .withColumn("valid", F.col("violations") == 0)
    )


def enforce_schema(bronze: DataFrame) -> DataFrame:
    """Rows of runs whose every row meets the six-column typed, non-null contract.

    Values pass unchanged; zero or negative amounts and odd spellings meet the
    contract. Rows of a breaking run are all withheld (that run is reported as failed).
    """
    bad_runs = bronze.where(breaks_contract()).select("run_id").distinct()
    return bronze.join(bad_runs, "run_id", "left_anti").select(*SALES_OUTPUT)


def reject_invalid_rows(bronze: DataFrame) -> DataFrame:
    """Raw rows breaking the contract, each with the list of broken rules."""
    return bronze.where(breaks_contract()).select(
        "run_id", "order_id", "received_at", violation_reasons().alias("reasons")
    )


def dedup_orders(bronze: DataFrame) -> DataFrame:
    """One row per (run_id, order_id): highest amount, then the tie-break order.

    Null and NaN amounts rank below every number; equal amounts go to the earliest
    received_at, then the smallest sale_date, customer_id, quantity, country (nulls
    last). Exact repeats collapse to one row.

    Written as ``row_number() = 1`` over (run_id, order_id): Spark plans a partial
    ``WindowGroupLimit`` before the shuffle, so each map task keeps only its best row
    per order and a hot order or run is collapsed before it is shuffled.
    """
    best_first = Window.partitionBy("run_id", "order_id").orderBy(*survivor_order())
    return (
        bronze.withColumn("_rank", F.row_number().over(best_first))
        .where(F.col("_rank") == 1)
        .select("run_id", *SALES_COLUMNS, "received_at")
    )


def positive_amounts(deduped: DataFrame) -> DataFrame:
    """Keep deduplicated rows with a finite amount above zero (filter after the dedup)."""
    return deduped.where(positive_amount("amount"))


def refined_sales(bronze: DataFrame) -> DataFrame:
    """Dedup then positive filter: the silver rows of every run (received_at kept)."""
    return positive_amounts(dedup_orders(bronze))


def audit_timestamps(rows: DataFrame, now: datetime, column: str = "ingested_at") -> DataFrame:
    """Stamp every row with one injected clock value, the same on all rows of a call."""
    return rows.withColumn(column, F.lit(now).cast("timestamp"))


def daily_totals(refined: DataFrame, keys: tuple[str, ...] = ("run_id", "sale_date")) -> DataFrame:
    """Order count, exact total and half-up mean amount per key over refined rows.

    Each amount is rounded half up to cents and summed as whole cents (a long, so
    the aggregate stays a partial + final hash aggregate); the mean is rounded half
    up in integer arithmetic. Rows with a null sale_date are left out.
    """
    sums = (
        refined.where(F.col("sale_date").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("total_orders"), F.sum(cents("amount")).alias("total_cents"))
    )
    return sums.select(
        *keys,
        "total_orders",
        money_from_cents("total_cents").alias("total_amount"),
        money_from_cents(half_up_mean_cents("total_cents", "total_orders")).alias("avg_amount"),
    )


def daily_sales(bronze: DataFrame) -> DataFrame:
    """Daily totals per (run_id, sale_date) over the refined rows of every run."""
    return daily_totals(refined_sales(bronze))


def daily_sales_all_runs(bronze: DataFrame) -> DataFrame:
    """Daily totals per sale_date over all runs; an order delivered in two runs counts in both."""
    return daily_totals(refined_sales(bronze), keys=("sale_date",))


def gold_days(refined: DataFrame) -> DataFrame:
    """Number of daily gold rows (distinct non-null sale dates) per run with any."""
    return (
        refined.where(F.col("sale_date").isNotNull())
        .groupBy("run_id")
        .agg(F.count_distinct("sale_date").alias("records_out"))
    )


def record_counts(bronze: DataFrame) -> DataFrame:
    """Per run: raw rows read (records_in) and daily gold rows produced (records_out).

    Starts from the run list, so a run whose refinement yields nothing gets 0.
    """
    runs = bronze.groupBy("run_id").agg(F.count(F.lit(1)).alias("records_in"))
    return (
        runs.join(gold_days(refined_sales(bronze)), "run_id", "left")
        .select("run_id", "records_in", F.coalesce("records_out", F.lit(0)).cast("long").alias("records_out"))
    )


# DuckDB queries stating the expected results over the raw table, used by the tests.
REFINED_SALES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY run_id, order_id
      ORDER BY CASE WHEN amount IS NULL OR isnan(amount) THEN 1 ELSE 0 END, amount DESC,
               received_at NULLS LAST, sale_date NULLS LAST, customer_id NULLS LAST,
               quantity NULLS LAST, country NULLS LAST) AS rn
  FROM bronze_sales)
SELECT run_id, order_id, customer_id, sale_date, amount, quantity, country
FROM ranked WHERE rn = 1
"""

DEDUP_ORDERS_SQL = REFINED_SALES_SQL

POSITIVE_AMOUNTS_SQL = f"""
SELECT * FROM ({REFINED_SALES_SQL}) d WHERE isfinite(amount) AND amount > 0
"""

DAILY_SALES_SQL = f"""
WITH refined AS ({POSITIVE_AMOUNTS_SQL}),
sums AS (
  SELECT run_id, sale_date, count(*) AS n,
         sum(CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) * 100 AS BIGINT)) AS c
  FROM refined WHERE sale_date IS NOT NULL GROUP BY run_id, sale_date)
SELECT run_id, sale_date, n AS total_orders,
       CAST(CAST(c AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total_amount,
       CAST(CAST((2 * c + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
         AS avg_amount
FROM sums
"""

DAILY_SALES_ALL_RUNS_SQL = f"""
WITH refined AS ({POSITIVE_AMOUNTS_SQL}),
sums AS (
  SELECT sale_date, count(*) AS n,
         sum(CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) * 100 AS BIGINT)) AS c
  FROM refined WHERE sale_date IS NOT NULL GROUP BY sale_date)
SELECT sale_date, n AS total_orders,
       CAST(CAST(c AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) AS total_amount,
       CAST(CAST((2 * c + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
         AS avg_amount
FROM sums
"""

RECORD_COUNTS_SQL = f"""
WITH refined AS ({POSITIVE_AMOUNTS_SQL}),
days AS (SELECT run_id, count(DISTINCT sale_date) AS d FROM refined GROUP BY run_id)
SELECT b.run_id, count(*) AS records_in, CAST(coalesce(max(days.d), 0) AS BIGINT) AS records_out
FROM bronze_sales b LEFT JOIN days USING (run_id) GROUP BY b.run_id
"""

BREAKS_CONTRACT_SQL = (
    "(customer_id IS NULL OR sale_date IS NULL OR amount IS NULL OR quantity IS NULL "
    "OR country IS NULL OR NOT isfinite(amount))"
)

ENFORCE_SCHEMA_SQL = f"""
SELECT run_id, order_id, customer_id, sale_date, amount, quantity, country FROM bronze_sales
WHERE run_id NOT IN (SELECT run_id FROM bronze_sales WHERE {BREAKS_CONTRACT_SQL})
"""

REJECT_INVALID_ROWS_SQL = f"""
SELECT run_id, order_id, received_at,
       list_filter([
         CASE WHEN customer_id IS NULL THEN 'customer_id_null' END,
         CASE WHEN sale_date IS NULL THEN 'sale_date_null' END,
         CASE WHEN amount IS NULL THEN 'amount_null' END,
         CASE WHEN amount IS NOT NULL AND NOT isfinite(amount) THEN 'amount_not_finite' END,
         CASE WHEN quantity IS NULL THEN 'quantity_null' END,
         CASE WHEN country IS NULL THEN 'country_null' END], lambda x: x IS NOT NULL) AS reasons
FROM bronze_sales WHERE {BREAKS_CONTRACT_SQL}
"""

"""Diagnostics over the raw sales deliveries: duplicates, repeats, lateness, volumes.

All are grouped aggregates with partial aggregation before the shuffle, so a hot
customer, run or order is pre-combined map-side. The approximate operators keep a
fixed-size sketch per group (HyperLogLog++, quantile summaries) instead of the values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import count_where, is_number, utc_date
from runledger.operators.refine import DAILY_SALES_SQL, daily_sales

LATE_SALE_DAYS = 6
RUN_SIZE_QUANTILES = (0.01, 0.1, 0.5, 0.9, 0.99)


def conflicting_duplicates(bronze: DataFrame) -> DataFrame:
    """Orders delivered more than once within a run with differing values.

    Values are compared on customer_id, sale_date, amount, quantity and country
    (null equals null, NaN equals NaN). Two aggregation levels: first one row per
    distinct variant of an order, then per order.
    """
    variants = bronze.groupBy(
        "run_id", "order_id", "customer_id", "sale_date", "amount", "quantity", "country"
    ).agg(F.count(F.lit(1)).alias("n"))
    amount = F.col("amount")
    orders = variants.groupBy("run_id", "order_id").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
        (F.count_distinct(amount) + F.max(amount.isNull().cast("int"))).alias("distinct_amounts"),
        F.min(F.when(is_number(amount), amount)).alias("min_amount"),
        F.max(F.when(is_number(amount), amount)).alias("max_amount"),
    )
    return orders.where(F.col("variants") > 1).select(
        "run_id", "order_id", "rows", F.col("distinct_amounts").cast("long"), "min_amount", "max_amount"
    )


def cross_run_repeated_orders(bronze: DataFrame) -> DataFrame:
    """Orders delivered under two or more runs, with the runs and the first delivery.

    One aggregation per order: the set of its run ids (bounded by the runs an order
    appears in, merged map-side), its row count and its earliest delivery.
    """
    orders = bronze.groupBy("order_id").agg(
        F.array_sort(F.collect_set("run_id")).alias("run_ids"),
        F.min(F.struct("received_at", "run_id")).alias("first"),
        F.count(F.lit(1)).alias("total_rows"),
    )
    return orders.where(F.size("run_ids") >= 2).select(
        "order_id",
        F.size("run_ids").cast("long").alias("run_count"),
        "run_ids",
        F.col("first.run_id").alias("first_run_id"),
        "total_rows",
    )


def late_sale_rows(bronze: DataFrame, days: int = LATE_SALE_DAYS) -> DataFrame:
    """Per run: rows, rows sold more than ``days`` before their UTC receipt day, future rows."""
    day = utc_date("received_at")
    return bronze.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        count_where(F.col("sale_date") < F.date_sub(day, days)).alias("late_rows"),
        count_where(F.col("sale_date") > day).alias("future_rows"),
    )


def rows_after_run_start(bronze: DataFrame, run_log: DataFrame) -> DataFrame:
    """Runs with raw rows that landed after the run's first logged event."""
    starts = run_log.groupBy("run_id").agg(F.min("started_at").alias("first_start"))
    return (
        bronze.select("run_id", "received_at")
        .join(starts, "run_id")
        .groupBy("run_id", "first_start")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            count_where(F.col("received_at") > F.col("first_start")).alias("late_rows"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("late_rows") > 0)
    )


def approx_distinct_customers_daily(bronze: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct customers per sale date.

    One pass keeps a theta sketch per date, merged before the shuffle. The sketch holds up to
    2 ** ``log_entries`` customers exactly and estimates beyond that, in bounded memory.
    """
    return (
        bronze.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", log_entries)).cast("double").alias("customers_estimate"),
        )
    )


def run_sizes(bronze: DataFrame) -> DataFrame:
    """Raw rows per run (run_id, size), repeats and invalid rows included."""
    return bronze.groupBy("run_id").agg(F.count(F.lit(1)).alias("size"))


def approx_run_size_quantiles(
    bronze: DataFrame, quantiles=RUN_SIZE_QUANTILES, accuracy: int = 10_000, threshold: int = 100
) -> DataFrame:
    """Approximate quantiles of run sizes and the exact share of runs below ``threshold``."""
    sizes = run_sizes(bronze)
    summary = sizes.agg(
        F.percentile_approx("size", list(quantiles), accuracy).alias("values"),
        F.avg((F.col("size") < threshold).cast("double")).alias("below_100_share"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("values").alias("value"))
    return summary.select(F.explode(pairs).alias("p"), "below_100_share").select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("long").alias("value"), "below_100_share"
    )


def _array_median(values: Column) -> Column:
    """Median of a numeric array (mean of the two middle values when even); null if empty."""
    ordered = F.array_sort(values)
    n = F.size(ordered)
    middle = F.element_at(ordered, ((n + 1) / 2).cast("int")).cast("double")
    upper = F.element_at(ordered, (n / 2 + 1).cast("int")).cast("double")
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, middle).otherwise((middle + upper) / 2)


ANOMALY_BLOCK_SECONDS = 86_400


def _with_history(sized: DataFrame, history: int, block_seconds: int) -> DataFrame:
    """Add ``past``: the sizes of each run's previous ``history`` runs of the same job.

    Runs are ordered by (first_start, run_id) within a job. Instead of one window per
    job, runs are split into blocks by the day of their first start; each block also
    receives copies ("halo") of the last ``history`` runs before it, gathered from the
    tails of the previous ``history`` blocks (one row per block). A window per
    (job, block) then sees every run's full history, and the halo rows are dropped.
    """
    run = F.struct("first_start", "run_id", "size")
    blocked = sized.withColumn(
        "block", F.floor(F.unix_micros("first_start") / F.lit(block_seconds * 1_000_000)).cast("long")
    )
    newest = Window.partitionBy("dag_id", "block").orderBy(F.col("first_start").desc(), F.col("run_id").desc())
    tails = (
        blocked.withColumn("_k", F.row_number().over(newest))
        .where(F.col("_k") <= history)
        .groupBy("dag_id", "block")
        .agg(F.array_sort(F.collect_list(run)).alias("tail"))
    )
    previous_blocks = Window.partitionBy("dag_id").orderBy("block").rowsBetween(-history, -1)
    gathered = tails.select("dag_id", "block", F.flatten(F.collect_list("tail").over(previous_blocks)).alias("prev"))
    last_runs = F.slice("prev", F.greatest(F.size("prev") - history + 1, F.lit(1)), history)
    halo = gathered.select("dag_id", "block", F.explode(last_runs).alias("h")).select(
        "dag_id", "block", "h.first_start", "h.run_id", "h.size", F.lit(True).alias("_halo")
    )
    combined = blocked.select("dag_id", "block", "first_start", "run_id", "size", F.lit(False).alias("_halo"))
    combined = combined.unionByName(halo)
    past = Window.partitionBy("dag_id", "block").orderBy("first_start", "run_id").rowsBetween(-history, -1)
    return (
        combined.withColumn("past", F.collect_list("size").over(past))
        .where(~F.col("_halo"))
        .drop("_halo", "block")
    )


def run_volume_anomalies(
    run_log: DataFrame,
    bronze: DataFrame,
    history: int = 20,
    min_history: int = 5,
    z_limit: float = 3.5,
    block_seconds: int = ANOMALY_BLOCK_SECONDS,
) -> DataFrame:
    """Runs whose raw volume departs from their scheduled job's recent history.

    Each logged run's raw row count (from the sales table; 0 for a run that delivered nothing) is compared with the
    median and the median absolute deviation of the raw counts of the same job's
    previous ``history`` runs, ordered by first logged event (raw volume does not
    depend on how a run ended, so every earlier run counts). A robust z-score beyond
    ``z_limit`` flags the run ``high`` or ``low``; runs with fewer than
    ``min_history`` earlier runs are not judged. The history is gathered blockwise
    (see ``_with_history``) and the medians are taken on that small array per row.
    """
    runs = run_log.groupBy("run_id").agg(
        F.min_by("dag_id", "started_at").alias("dag_id"),
        F.min("started_at").alias("first_start"),
    )
    sized = runs.join(run_sizes(bronze), "run_id", "left").fillna({"size": 0})
    with_history = _with_history(sized, history, block_seconds).withColumn(
        "expected", _array_median(F.col("past"))
    )
    deviations = F.transform("past", lambda x: F.abs(x - F.col("expected")))
    scored = with_history.withColumn("mad", _array_median(deviations))
    spread = F.greatest(F.col("mad") * 1.4826, F.lit(1.0))
    z = (F.col("size") - F.col("expected")) / spread
    judged = F.size("past") >= min_history
    return scored.select(
        "run_id",
        "dag_id",
        "first_start",
        F.col("size").alias("records_in"),
        F.size("past").alias("history_runs"),
        F.col("expected").alias("expected_records_in"),
        F.when(judged, z).alias("z_score"),
        F.when(judged & (z > z_limit), "high").when(judged & (z < -z_limit), "low").alias("anomaly"),
    )


def impacted_sales_days(bronze: DataFrame, checks: DataFrame) -> DataFrame:
    """Sale dates whose totals rest on runs with a failed check, with those runs and checks.

    Orders are totalled per run and day before the join, so only totals meet the check log.
    """
    failures = (
        checks.where(F.col("status") == "fail")
        .groupBy("run_id")
        .agg(F.array_sort(F.collect_set("check_name")).alias("failures"))
    )
    suspect = F.col("failures").isNotNull()
    return (
        daily_sales(bronze)
        .join(failures, "run_id", "left")
        .groupBy("sale_date")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            F.sum(F.when(suspect, F.col("total_orders"))).alias("suspect_orders"),
            F.sum(F.when(suspect, F.col("total_amount"))).cast("decimal(18,2)").alias("suspect_amount"),
            F.array_sort(F.collect_set(F.when(suspect, F.col("run_id")))).alias("suspect_runs"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("failures")))).alias("failed_checks"),
        )
        .where("suspect_orders > 0")
    )


# DuckDB queries stating the expected results, used by the tests.
IMPACTED_SALES_DAYS_SQL = f"""
WITH daily AS ({DAILY_SALES_SQL}),
fails AS (SELECT DISTINCT run_id, check_name FROM check_results WHERE status = 'fail'),
marked AS (SELECT *, run_id IN (SELECT run_id FROM fails WHERE run_id IS NOT NULL) AS suspect FROM daily),
named AS (
  SELECT sale_date, list_sort(list(DISTINCT check_name)) AS failed_checks
  FROM daily JOIN fails USING (run_id) GROUP BY sale_date)
SELECT sale_date, CAST(sum(total_orders) AS BIGINT) AS total_orders,
       CAST(sum(total_orders) FILTER (WHERE suspect) AS BIGINT) AS suspect_orders,
       CAST(sum(total_amount) FILTER (WHERE suspect) AS DECIMAL(18,2)) AS suspect_amount,
       list_sort(list(DISTINCT run_id) FILTER (WHERE suspect)) AS suspect_runs, any_value(failed_checks) AS failed_checks
FROM marked JOIN named USING (sale_date) GROUP BY sale_date
"""

CONFLICTING_DUPLICATES_SQL = """
WITH v AS (SELECT run_id, order_id, customer_id, sale_date, amount, quantity, country, count(*) AS n
           FROM bronze_sales GROUP BY ALL)
SELECT run_id, order_id, sum(n), count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END),
       min(amount) FILTER (WHERE NOT isnan(amount)), max(amount) FILTER (WHERE NOT isnan(amount))
FROM v GROUP BY run_id, order_id HAVING count(*) > 1
"""

CROSS_RUN_REPEATED_ORDERS_SQL = """
WITH p AS (SELECT order_id, run_id, count(*) AS n, min(received_at) AS t FROM bronze_sales GROUP BY ALL)
SELECT order_id, count(*), list_sort(list(run_id)), arg_min(run_id, (t, run_id)), sum(n)
FROM p GROUP BY order_id HAVING count(*) >= 2
"""

LATE_SALE_ROWS_SQL = """
SELECT run_id, count(*),
       count(*) FILTER (WHERE sale_date < CAST(timezone('UTC', received_at) AS DATE) - INTERVAL 6 DAY),
       count(*) FILTER (WHERE sale_date > CAST(timezone('UTC', received_at) AS DATE))
FROM bronze_sales GROUP BY run_id
"""

ROWS_AFTER_RUN_START_SQL = """
WITH s AS (SELECT run_id, min(started_at) AS first_start FROM run_log GROUP BY run_id)
SELECT b.run_id, s.first_start, count(*), count(*) FILTER (WHERE b.received_at > s.first_start),
       max(b.received_at)
FROM bronze_sales b JOIN s USING (run_id) GROUP BY b.run_id, s.first_start
HAVING count(*) FILTER (WHERE b.received_at > s.first_start) > 0
"""

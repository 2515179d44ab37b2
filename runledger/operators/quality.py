"""Quality checks per run and analyses of the check log.

The two built-in checks guard every refinement run: ``bronze_min_records`` passes
when the raw batch has at least 100 rows (before any cleaning) and
``gold_has_rows`` when the run yields at least one daily total. Configured rules
(``check_rules``) add more measures, all computed in one pass over the raw rows
plus one pass over the deduplicated orders, then unpivoted to one row per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import FAIL, PASS, count_where, positive_amount, utc_date
from runledger.operators.refine import dedup_orders

BRONZE_MIN_RECORDS = "bronze_min_records"
GOLD_HAS_ROWS = "gold_has_rows"
MIN_RECORDS = 100
MIN_GOLD_ROWS = 1
BRONZE_DETAILS = "Raw batch row count against the minimum volume."
GOLD_DETAILS = "Daily totals produced for the batch."

# Measures a configured rule can name, computed per run by ``run_measures``.
MEASURES = (
    "row_count",
    "gold_days",
    "distinct_customers",
    "null_amount_share",
    "nonpositive_amount_rows",
    "max_quantity",
    "repeated_order_rows",
    "late_sale_rows",
)
LATE_SALE_DAYS = 6

CHECK_COLUMNS = ("run_id", "check_name", "status", "observed_value", "threshold_value")


def _verdict(passed: Column) -> Column:
    return F.when(passed, F.lit(PASS)).otherwise(F.lit(FAIL))


def bronze_min_records(counts: DataFrame, minimum: int = MIN_RECORDS) -> DataFrame:
    """Volume check from per-run counts (run_id, records_in): pass at >= ``minimum``."""
    return counts.select(
        "run_id",
        F.lit(BRONZE_MIN_RECORDS).alias("check_name"),
        _verdict(F.col("records_in") >= minimum).alias("status"),
        F.col("records_in").cast("double").alias("observed_value"),
        F.lit(float(minimum)).alias("threshold_value"),
        F.lit(BRONZE_DETAILS).alias("details"),
    )


def gold_has_rows(counts: DataFrame, minimum: int = MIN_GOLD_ROWS) -> DataFrame:
    """Output check from per-run counts (run_id, records_out): pass at >= ``minimum``."""
    return counts.select(
        "run_id",
        F.lit(GOLD_HAS_ROWS).alias("check_name"),
        _verdict(F.col("records_out") >= minimum).alias("status"),
        F.col("records_out").cast("double").alias("observed_value"),
        F.lit(float(minimum)).alias("threshold_value"),
        F.lit(GOLD_DETAILS).alias("details"),
    )


def builtin_checks(counts: DataFrame) -> DataFrame:
    """Both built-in check rows for every run of ``counts`` (run_id, records_in, records_out)."""
    return bronze_min_records(counts).unionByName(gold_has_rows(counts))


def measure_aggregates() -> dict[str, Column]:
    """The measures that come straight from a run's raw rows, as aggregates over them.

    The deduplicated orders give the repeated ones: a second distinct count would multiply the rows.
    """
    late = F.col("sale_date") < F.date_sub(utc_date("received_at"), LATE_SALE_DAYS)
    rows = F.count(F.lit(1))
    return {
        "row_count": rows,
        "distinct_customers": F.count_distinct("customer_id"),
        "null_amount_share": count_where(F.col("amount").isNull()) / rows,
        "nonpositive_amount_rows": count_where(F.col("amount") <= 0),
        "max_quantity": F.max("quantity"),
        "late_sale_rows": count_where(late),
    }


def rule_aggregates(rules: DataFrame) -> dict[str, Column]:
    """The aggregates over raw rows that ``rules`` (a few configuration rows) need, by measure."""
    named = {row.measure for row in rules.select("measure").distinct().collect()}
    return {name: column for name, column in measure_aggregates().items() if name in named}


def run_measures(bronze: DataFrame) -> DataFrame:
    """Every rule measure per run, one column each (doubles), from two aggregates."""
    direct = measure_aggregates()
    raw = bronze.groupBy("run_id").agg(*[c.alias(name) for name, c in direct.items()])
    orders = dedup_orders(bronze).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct(
            F.when(positive_amount("amount") & F.col("sale_date").isNotNull(), F.col("sale_date"))
        ).alias("gold_days"),
    )
    both = raw.join(orders, "run_id").withColumn("repeated_order_rows", F.col("row_count") - F.col("orders"))
    return both.select("run_id", *[F.col(name).cast("double").alias(name) for name in MEASURES])


def compare(observed: Column, comparator: Column, threshold: Column) -> Column:
    """True when ``observed comparator threshold`` holds; null observed never holds."""
    holds = (
        F.when(comparator == ">=", observed >= threshold)
        .when(comparator == ">", observed > threshold)
        .when(comparator == "<=", observed <= threshold)
        .when(comparator == "<", observed < threshold)
    )
    return F.coalesce(holds, F.lit(False))


def custom_checks(bronze: DataFrame, rules: DataFrame) -> DataFrame:
    """Every configured rule evaluated on every raw run, with the rule's mapped action."""
    return rule_checks(run_measures(bronze), rules).drop("details")


def rule_checks(measures: DataFrame, rules: DataFrame) -> DataFrame:
    """Every rule evaluated on every run of ``measures`` (run_id and some of MEASURES, as doubles).

    Measures are unpivoted to one row per (run, measure) and joined to the rules by
    measure. A rule naming a measure this module does not compute still gets one
    row per run, with a null observed value, so it fails visibly instead of vanishing;
    such rules are configuration rows, read to the driver and attached to each run
    with ``explode``.
    """
    given = [name for name in measures.columns if name in MEASURES]
    known = rules.sparkSession.createDataFrame([], "run_id string, observed_value double")
    if given:
        known = measures.unpivot("run_id", given, "measure", "observed_value")
    known = known.join(rules, "measure")
    unknown = rules.where(~F.col("measure").isin(*given) | F.col("measure").isNull()).collect()
    if unknown:
        attached = F.array(
            *[
                F.struct(
                    F.lit(r.check_name).alias("check_name"),
                    F.lit(r.comparator).alias("comparator"),
                    F.lit(r.threshold).cast("double").alias("threshold"),
                    F.lit(r.action_name).cast("string").alias("action_name"),
                    F.lit(r.details).cast("string").alias("details"),
                )
                for r in unknown
            ]
        )
        orphans = measures.select("run_id", F.explode(attached).alias("r")).select(
            "run_id", F.lit(None).cast("double").alias("observed_value"), "r.*"
        )
        known = known.unionByName(orphans, allowMissingColumns=True)
    return known.select(
        "run_id",
        "check_name",
        "observed_value",
        F.col("threshold").alias("threshold_value"),
        _verdict(compare(F.col("observed_value"), F.col("comparator"), F.col("threshold"))).alias("status"),
        "action_name",
        "details",
    )


def check_failure_rates(check_results: DataFrame) -> DataFrame:
    """Per check name: evaluations, passes, failures, other, runs, failing runs, share.

    Aggregates per (check, run) first, then per check, so no two distinct counts
    need to expand the rows.
    """
    per_run = check_results.groupBy("check_name", "run_id").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("status") == PASS).alias("p"),
        count_where(F.col("status") == FAIL).alias("f"),
    )
    return per_run.groupBy("check_name").agg(
        F.sum("n").alias("evaluations"),
        F.sum("p").alias("passes"),
        F.sum("f").alias("failures"),
        (F.sum("n") - F.sum("p") - F.sum("f")).alias("other"),
        F.count(F.lit(1)).alias("runs"),
        count_where(F.col("f") > 0).alias("failing_runs"),
        (F.sum("f") / F.sum("n")).alias("fail_share"),
    )


def latest_check_results(check_results: DataFrame) -> DataFrame:
    """The latest evaluation of each (run_id, check_name): its status, values and time.

    Latest is the greatest created_at, ties by greatest id; evaluations counts all rows
    of the pair, so a check that failed and later passed shows 'pass' with 2.
    """
    latest = check_results.groupBy("run_id", "check_name").agg(
        F.max_by(
            F.struct("status", "observed_value", "threshold_value", "created_at"), F.struct("created_at", "id")
        ).alias("l"),
        F.count(F.lit(1)).alias("evaluations"),
    )
    return latest.select(
        "run_id", "check_name", "l.status", "l.observed_value", "l.threshold_value", "l.created_at", "evaluations"
    )


STREAK_BLOCK_SECONDS = 86_400


def check_failure_streaks(check_results: DataFrame, block_seconds: int = STREAK_BLOCK_SECONDS) -> DataFrame:
    """Per check: longest and current streak of consecutive failing runs.

    Runs of a check are ordered by their earliest row for it, then run_id. A streak
    is identified by the number of non-failing runs before it (gaps and islands).
    That number is a prefix count, computed blockwise so no window holds all runs
    of a check: runs fall into blocks by the time of their first row (one day by
    default); a window inside each (check, block) counts locally, and a carry over
    one row per block adds the passes of all earlier blocks. Streak keys are global,
    so a streak spanning several blocks is still one streak.
    """
    per_run = check_results.groupBy("check_name", "run_id").agg(
        F.min("created_at").alias("first_at"),
        F.max((F.col("status") == FAIL).cast("int")).alias("failed"),
    ).withColumn("block", F.floor(F.unix_micros("first_at") / F.lit(block_seconds * 1_000_000)))
    passes = 1 - F.col("failed")
    per_block = per_run.groupBy("check_name", "block").agg(F.sum(passes).alias("block_passes"))
    earlier = Window.partitionBy("check_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_block.select(
        "check_name", "block", F.coalesce(F.sum("block_passes").over(earlier), F.lit(0)).alias("carry")
    )
    inside = (
        Window.partitionBy("check_name", "block")
        .orderBy("first_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = per_run.join(carries, ["check_name", "block"]).select(
        "check_name", "run_id", "first_at", "failed",
        (F.col("carry") + F.sum(passes).over(inside)).alias("passes_before"),
    )
    islands = marked.groupBy("check_name", "passes_before").agg(F.sum("failed").alias("length"))
    totals = per_run.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum(passes).alias("passes"),
        F.max(F.struct("first_at", "run_id")).alias("last"),
    )
    streaks = islands.join(totals, "check_name").groupBy("check_name").agg(
        F.max("length").alias("longest_streak"),
        F.max(F.when(F.col("passes_before") == F.col("passes"), F.col("length"))).alias("current_streak"),
    )
    return totals.join(streaks, "check_name").select(
        "check_name",
        F.col("runs").cast("long").alias("runs"),
        F.col("longest_streak").cast("long").alias("longest_streak"),
        F.coalesce("current_streak", F.lit(0)).cast("long").alias("current_streak"),
        F.col("last.run_id").alias("last_run_id"),
    )


# DuckDB queries stating the expected results, used by the tests.
CHECK_BRONZE_MIN_RECORDS_SQL = """
SELECT run_id, 'bronze_min_records', CASE WHEN count(*) >= 100 THEN 'pass' ELSE 'fail' END,
       CAST(count(*) AS DOUBLE), CAST(100 AS DOUBLE)
FROM bronze_sales GROUP BY run_id
"""

CHECK_FAILURE_RATES_SQL = """
SELECT check_name, count(*), count(*) FILTER (WHERE status = 'pass'),
       count(*) FILTER (WHERE status = 'fail'),
       count(*) FILTER (WHERE status IS DISTINCT FROM 'pass' AND status IS DISTINCT FROM 'fail'),
       count(DISTINCT run_id), count(DISTINCT run_id) FILTER (WHERE status = 'fail'),
       count(*) FILTER (WHERE status = 'fail') / count(*)
FROM check_results GROUP BY check_name
"""

CHECK_FAILURE_STREAKS_SQL = """
WITH r AS (
  SELECT check_name, run_id, min(created_at) AS t, max(CASE WHEN status = 'fail' THEN 1 ELSE 0 END) AS f
  FROM check_results GROUP BY ALL),
m AS (
  SELECT *, sum(1 - f) OVER (PARTITION BY check_name ORDER BY t, run_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS g,
         row_number() OVER (PARTITION BY check_name ORDER BY t DESC, run_id DESC) AS back
  FROM r),
s AS (SELECT check_name, g, count(*) AS len FROM m WHERE f = 1 GROUP BY ALL),
tot AS (SELECT check_name, count(*) AS runs, sum(1 - f) AS passes,
               max(CASE WHEN back = 1 THEN run_id END) AS last_run_id FROM m GROUP BY ALL)
SELECT tot.check_name, tot.runs,
       coalesce((SELECT max(len) FROM s WHERE s.check_name = tot.check_name), 0),
       coalesce((SELECT max(len) FROM s WHERE s.check_name = tot.check_name AND s.g = tot.passes), 0),
       tot.last_run_id
FROM tot
"""

CUSTOM_CHECKS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY run_id, order_id
      ORDER BY CASE WHEN amount IS NULL OR isnan(amount) THEN 1 ELSE 0 END, amount DESC,
               received_at, sale_date NULLS LAST, customer_id NULLS LAST,
               quantity NULLS LAST, country NULLS LAST) AS rn
  FROM bronze_sales),
o AS (
  SELECT run_id, count(*) AS orders,
         count(DISTINCT sale_date) FILTER (WHERE isfinite(amount) AND amount > 0) AS gold_days
  FROM ranked WHERE rn = 1 GROUP BY run_id),
r AS (
  SELECT run_id, count(*) AS rows, count(DISTINCT customer_id) AS dc,
         count(*) FILTER (WHERE amount IS NULL) AS na,
         count(*) FILTER (WHERE amount <= 0 AND NOT isnan(amount)) AS np,
         max(quantity) AS mq,
         count(*) FILTER (WHERE sale_date < CAST(timezone('UTC', received_at) AS DATE) - INTERVAL 6 DAY) AS late
  FROM bronze_sales GROUP BY run_id),
m AS (
  SELECT run_id, measure, v FROM (
    SELECT r.run_id, CAST(rows AS DOUBLE) AS row_count, CAST(gold_days AS DOUBLE) AS gold_days,
           CAST(dc AS DOUBLE) AS distinct_customers, na / rows AS null_amount_share,
           CAST(np AS DOUBLE) AS nonpositive_amount_rows, CAST(mq AS DOUBLE) AS max_quantity,
           CAST(rows - orders AS DOUBLE) AS repeated_order_rows, CAST(late AS DOUBLE) AS late_sale_rows
    FROM r JOIN o USING (run_id))
  UNPIVOT INCLUDE NULLS (v FOR measure IN (row_count, gold_days, distinct_customers, null_amount_share,
                               nonpositive_amount_rows, max_quantity, repeated_order_rows,
                               late_sale_rows)))
SELECT m.run_id, c.check_name, m.v, c.threshold,
       CASE WHEN m.v IS NOT NULL AND CASE c.comparator WHEN '>=' THEN m.v >= c.threshold
                                                      WHEN '>' THEN m.v > c.threshold
                                                      WHEN '<=' THEN m.v <= c.threshold
                                                      WHEN '<' THEN m.v < c.threshold END
            THEN 'pass' ELSE 'fail' END,
       c.action_name
FROM m JOIN check_rules c ON c.measure = m.measure
"""

LATEST_CHECK_RESULTS_SQL = """
SELECT run_id, check_name,
       arg_max(status, (created_at, id)), arg_max(observed_value, (created_at, id)),
       arg_max(threshold_value, (created_at, id)), max(created_at), count(*)
FROM check_results GROUP BY run_id, check_name
"""

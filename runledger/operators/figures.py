"""How published figures came about: restated daily totals, and every version of the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import (
    RUNNING,
    SUCCESS,
    cents,
    money_from_cents,
    positive_amount,
    survivor_order,
    survivor_rank,
    utc_date,
)
from runledger.operators.refine import daily_totals


def sales_restatements(bronze: DataFrame) -> DataFrame:
    """Each sale date's totals on every day on which later deliveries changed them.

    Per run and order only the arrival dates are compared on which a better row came in; such a change takes the
    old row out of its sale date and adds the new one to its own. Summed by day, these changes give the
    totals, so the work follows the rows and not the rows times the days. Rows without a sale date
    or a positive amount count for no date.
    """
    counts = positive_amount("amount") & F.col("sale_date").isNotNull()
    row = F.struct(F.when(counts, F.col("sale_date")).alias("day"), F.when(counts, cents("amount")).alias("cents"))
    best = bronze.groupBy("run_id", "order_id", utc_date("received_at").alias("known_on")).agg(
        F.min(F.struct(survivor_rank().alias("rank"), row.alias("row"))).alias("best")
    )
    so_far = Window.partitionBy("run_id", "order_id").orderBy("known_on")
    best = best.withColumn("best", F.min("best").over(so_far))
    best = best.withColumn("before", F.lag("best").over(so_far))
    moves = F.array(*[
        F.struct(F.col(f"{side}.row.day").alias("sale_date"), F.lit(sign).alias("n"), (F.col(f"{side}.row.cents") * sign).alias("c"))
        for side, sign in (("best", 1), ("before", -1))
    ])
    moved = best.select("known_on", F.explode(moves).alias("m")).select("known_on", "m.*").where(F.col("sale_date").isNotNull())
    days = moved.groupBy("sale_date", "known_on").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))
    known = Window.partitionBy("sale_date").orderBy("known_on")
    return days.where((F.col("n") != 0) | (F.col("c") != 0)).select(
        "sale_date", "known_on", F.sum("n").over(known).alias("total_orders"),
        money_from_cents(F.sum("c").over(known)).alias("total_amount"), money_from_cents("c").alias("added_amount"),
    )


def mart_versions(run_log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Every daily total that the mart ever showed, with the run behind it and the time it was visible.

    A successful attempt replaces the whole mart with the totals of its run, over the rows that had arrived
    when it began; a success without a ``running`` event began when it was logged. The next version
    is found within a day, or is the first one of the next day that has any. Successes logged
    twice at one time count once.
    """
    ends = run_log.where(F.col("status") == SUCCESS).groupBy("run_id", F.col("started_at").alias("visible_from")).agg(
        F.min("id").alias("id")
    )
    starts = run_log.where(F.col("status") == RUNNING).select("run_id", F.col("started_at").alias("began"))
    both = ends.unionByName(starts.withColumn("visible_from", F.col("began")), allowMissingColumns=True)
    up_to = Window.partitionBy("run_id").orderBy("visible_from").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    versions = both.withColumn("began", F.coalesce(F.max("began").over(up_to), F.col("visible_from"))).where(F.col("id").isNotNull())

    versions = versions.withColumn("day", utc_date("visible_from"))
    firsts = versions.groupBy("day").agg(F.min("visible_from").alias("first"))
    firsts = firsts.select("day", F.lead("first").over(Window.orderBy("day")).alias("next_day"))  # one row per day
    following = F.lead("visible_from").over(Window.partitionBy("day").orderBy("visible_from", "id"))
    versions = versions.withColumn("next", following).join(firsts, "day").select(
        "run_id", "visible_from", F.coalesce("next", "next_day").alias("visible_until"), "began"
    )

    version = ("run_id", "visible_from", "visible_until")
    seen = bronze.join(versions, "run_id").where(F.col("received_at") <= F.col("began"))
    best_first = Window.partitionBy("run_id", "visible_from", "order_id").orderBy(*survivor_order())
    best = seen.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") == 1)
    return daily_totals(best.where(positive_amount("amount")), (*version, "sale_date")).drop("avg_amount")


# DuckDB queries stating the expected results, used by the tests.
_BEST_FIRST = """
ORDER BY CASE WHEN amount IS NULL OR isnan(amount) THEN 1 ELSE 0 END, amount DESC, received_at, sale_date NULLS LAST"""
_CENTS = "CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) * 100 AS BIGINT)"
_MONEY = "CAST(CAST({} AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))"

SALES_RESTATEMENTS_SQL = f"""
WITH rows AS (SELECT *, CAST(timezone('UTC', received_at) AS DATE) AS arrived FROM bronze_sales),
days AS (SELECT DISTINCT arrived AS known_on FROM rows),
known AS (
  SELECT d.known_on, r.*, row_number() OVER (PARTITION BY d.known_on, r.run_id, r.order_id {_BEST_FIRST}) AS rn
  FROM days d JOIN rows r ON r.arrived <= d.known_on),
totals AS (
  SELECT known_on, sale_date, count(*) AS n, sum({_CENTS}) AS c FROM known
  WHERE rn = 1 AND isfinite(amount) AND amount > 0 AND sale_date IS NOT NULL GROUP BY ALL),
dense AS (
  SELECT d.known_on, s.sale_date, coalesce(n, 0) AS n, coalesce(c, 0) AS c
  FROM days d CROSS JOIN (SELECT DISTINCT sale_date FROM totals) s LEFT JOIN totals USING (known_on, sale_date)),
steps AS (SELECT *, coalesce(lag(n) OVER w, 0) AS pn, coalesce(lag(c) OVER w, 0) AS pc FROM dense
          WINDOW w AS (PARTITION BY sale_date ORDER BY known_on))
SELECT sale_date, known_on, n, {_MONEY.format("c")}, {_MONEY.format("(c - pc)")} FROM steps WHERE n <> pn OR c <> pc
"""

MART_VERSIONS_SQL = f"""
WITH ends AS (SELECT run_id, started_at AS t, min(id) AS id FROM run_log WHERE status = 'success' GROUP BY ALL),
versions AS (
  SELECT *, lead(t) OVER (ORDER BY t, id) AS until,
         coalesce((SELECT max(started_at) FROM run_log r
                   WHERE r.run_id = ends.run_id AND r.status = 'running' AND r.started_at <= ends.t), t) AS began
  FROM ends),
best AS (
  SELECT v.t, v.until, b.*, row_number() OVER (PARTITION BY b.run_id, v.t, order_id {_BEST_FIRST}) AS rn
  FROM versions v JOIN bronze_sales b ON b.run_id = v.run_id AND b.received_at <= v.began)
SELECT run_id, t, until, sale_date, count(*), {_MONEY.format(f"sum({_CENTS})")} FROM best
WHERE rn = 1 AND isfinite(amount) AND amount > 0 AND sale_date IS NOT NULL GROUP BY ALL
"""

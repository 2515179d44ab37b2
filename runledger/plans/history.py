"""A lasting daily sales history that grows with each delivery and counts every order once.

Each call brings new raw rows and stores only what they change (see ``runledger.sources.changes``):

* ``runs``: arrival and validity of the runs in the new rows;
* ``orders``: the best new row of every (order, run);
* ``days``: the new totals of the sale dates whose orders changed.

However the rows are split over calls, the result is that of one call. An order delivered in several valid runs
belongs to the latest. A call looks only at orders in its rows and in runs whose validity or first
arrival it changes, takes what they added to their days before out of the totals, and adds what they count now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import (
    breaks_contract,
    cents,
    count_where,
    half_up_mean_cents,
    money_from_cents,
    positive_amount,
)
from runledger.sources.changes import Changes, Point
from runledger.sources.store import Warehouse

PARTS = {
    "runs": "run_id string, first_at timestamp, broken boolean",
    "orders": "order_id string, run_id string, best struct<rank: double, at: timestamp, day: date, cents: bigint>",
    "days": "sale_date date, total_orders bigint, total_cents bigint",
}


class SalesHistory:
    """The history under ``name`` of a warehouse."""

    def __init__(self, store: Warehouse, name: str = "sales_history"):
        self.changes = Changes(store, name, PARTS)

    def _runs(self, at: Point) -> DataFrame:
        rows = self.changes.read("runs", at).groupBy("run_id")
        return rows.agg(F.min("first_at").alias("first_at"), F.max("broken").alias("broken"))

    def _days(self, at: Point) -> DataFrame:
        latest = F.max_by(F.struct("total_orders", "total_cents"), "call").alias("t")
        return self.changes.read("days", at).groupBy("sale_date").agg(latest).select("sale_date", "t.*")

    def totals(self) -> DataFrame:
        """The history: one row per sale date with orders, with exact totals."""
        return self._days(self.changes.last()).where(F.col("total_orders") > 0).select(
            "sale_date",
            "total_orders",
            money_from_cents("total_cents").alias("total_amount"),
            money_from_cents(half_up_mean_cents("total_cents", "total_orders")).alias("avg_amount"),
        )

    def extend(self, sales: DataFrame) -> DataFrame:
        """Count new raw sales rows in and return the history.

        Rows of a run with any broken row count for nothing, also those of earlier calls. Of an
        order's rows in its run the highest amount counts, ties the earliest arrival, then the
        earliest sale date.
        """
        last = self.changes.last()
        now = last.next
        self.changes.write("runs", now, sales.groupBy("run_id").agg(
            F.min("received_at").alias("first_at"), (count_where(breaks_contract()) > 0).alias("broken")
        ))
        self.changes.write("orders", now, sales.where(~breaks_contract()).groupBy("order_id", "run_id").agg(
            F.min(best_row()).alias("best")
        ))
        moved, before = self._changed_days(last, now).checkpoint(), self._days(last).alias("b")
        self.changes.write("days", now, moved.join(before, "sale_date", "left").select(
            "sale_date",
            (F.coalesce("b.total_orders", F.lit(0)) + F.col("orders")).alias("total_orders"),
            (F.coalesce("b.total_cents", F.lit(0)) + F.col("cents")).alias("total_cents"),
        ))
        orders = self.changes.read("orders", now).groupBy("order_id", "run_id").agg(F.min("best").alias("best"))
        merged = {"runs": self._runs(now), "orders": orders, "days": self._days(now)}
        self.changes.finish(now, merged if now.is_long else None)
        return self.totals()

    def _changed_days(self, last: Point, now: Point) -> DataFrame:
        """By how much the orders and cents of each sale date change from one call to the next."""
        earlier = self._runs(last).select(
            "run_id", F.col("first_at").alias("old_at"), F.col("broken").alias("old_broken")
        )
        runs = self._runs(now).join(earlier, "run_id", "left").checkpoint()
        moved = runs.where(~F.struct("first_at", "broken").eqNullSafe(F.struct("old_at", "old_broken")))
        rows = self.changes.read("orders", now)
        touched = rows.join(moved.select("run_id"), "run_id", "left_semi").select("order_id").unionByName(
            rows.where(F.col("call") == now.call).select("order_id")
        ).distinct()
        old = F.when(F.col("call") < now.call, F.col("best"))
        per_run = rows.join(touched, "order_id", "left_semi").groupBy("order_id", "run_id").agg(
            F.min("best").alias("new"), F.min(old).alias("old")
        ).join(runs, "run_id")
        owner_now = _latest("new", "broken", "first_at")
        owner_before = _latest("old", "old_broken", "old_at")
        owners = per_run.groupBy("order_id").agg(owner_now.alias("new"), owner_before.alias("old"))
        counted = F.array(*[
            F.struct(F.col(f"{side}.day").alias("sale_date"), F.lit(sign).alias("n"), (F.col(f"{side}.cents") * sign).alias("c"))
            for side, sign in (("new", 1), ("old", -1))
        ])
        deltas = owners.select(F.explode(counted).alias("d")).select("d.*").where(F.col("c").isNotNull())
        totals = deltas.groupBy("sale_date").agg(F.sum("n").alias("orders"), F.sum("c").alias("cents"))
        return totals.where((F.col("orders") != 0) | (F.col("cents") != 0))


def best_row() -> Column:
    """Sort key whose least value is the row that counts for an order; ``cents`` is null unless it adds to its day."""
    return F.struct(
        (-F.col("amount")).alias("rank"),
        F.col("received_at").alias("at"),
        F.col("sale_date").alias("day"),
        F.when(positive_amount("amount"), cents("amount")).alias("cents"),
    )


def _latest(row: str, broken: str, first_at: str) -> Column:
    """The order's row in the latest run that is valid and holds it."""
    valid = ~F.col(broken) & F.col(row).isNotNull()
    return F.max_by(F.col(row), F.when(valid, F.struct(first_at, "run_id")))


# DuckDB query stating the expected result over all deliveries, used by the tests.
EXTEND_SALES_HISTORY_SQL = """
WITH runs AS (
  SELECT run_id, min(received_at) AS first_at FROM bronze_sales GROUP BY run_id
  HAVING count(*) FILTER (WHERE customer_id IS NULL OR sale_date IS NULL OR amount IS NULL OR quantity IS NULL
                          OR country IS NULL OR NOT isfinite(amount)) = 0),
owned AS (
  SELECT b.*, row_number() OVER (PARTITION BY order_id
                                 ORDER BY first_at DESC, run_id DESC, amount DESC, received_at, sale_date) AS rn
  FROM bronze_sales b JOIN runs USING (run_id)),
days AS (
  SELECT sale_date, count(*) AS n,
         sum(CAST(CAST(CAST(amount AS VARCHAR) AS DECIMAL(18,2)) * 100 AS BIGINT)) AS c
  FROM owned WHERE rn = 1 AND amount > 0 GROUP BY sale_date)
SELECT sale_date, n, CAST(CAST(c AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)),
       CAST(CAST((2 * c + n) // (2 * n) AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2))
FROM days
"""

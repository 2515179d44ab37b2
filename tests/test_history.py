"""The lasting sales history: any split of the rows over calls gives the result of one call."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from compare import assert_same_rows, duck_for, spark_rows

from runledger.plans.history import EXTEND_SALES_HISTORY_SQL, SalesHistory
from runledger.sources.schemas import BRONZE_SALES
from runledger.sources.store import Warehouse
from runledger.sources.tables import read_table

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def made_up_rows(seed: int, n: int = 60) -> list[tuple]:
    """Few orders, runs and days, so that orders move between runs, runs break and days empty again."""
    pick = random.Random(seed)
    return [
        (f"o{pick.randrange(12)}", f"r{pick.randrange(6)}", None if pick.random() < 0.03 else "c",
         date(2026, 1, 1 + pick.randrange(4)), pick.choice([-1.0, 0.0, 0.004, 5.0, 12.345, 12.345, 80.0]), 1, "BR",
         START + timedelta(minutes=pick.randrange(40)))
        for _ in range(n)
    ]


def test_one_call_equals_sql_and_a_repeat_changes_no_day(spark, small_folder):
    bronze = read_table(spark, small_folder, "bronze_sales")
    sales = SalesHistory(Warehouse.in_shared_folder(spark))
    assert_same_rows(sales.extend(bronze), duck_for(small_folder), EXTEND_SALES_HISTORY_SQL)
    before = spark_rows(sales.totals())
    sales.extend(bronze.limit(100))
    assert sorted(spark_rows(sales.totals())) == sorted(before)
    assert spark.read.parquet(sales.changes.store.path("sales_history/days/call=2")).count() == 0


def test_a_call_that_broke_off_counts_for_nothing(spark, monkeypatch):
    sales = SalesHistory(Warehouse.in_shared_folder(spark))
    rows = [(f"o{i}", "r", "c", date(2026, 1, 1), 5.0, 1, "BR", START) for i in range(4)]
    sales.extend(spark.createDataFrame(rows[:1], BRONZE_SALES))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        write = sales.changes.write

        def stop_before_the_last_folder(part, at, rows):
            if part == "calls":
                raise RuntimeError("stopped")
            write(part, at, rows)

        patch.setattr(sales.changes, "write", stop_before_the_last_folder)
        sales.extend(spark.createDataFrame(rows, BRONZE_SALES))
    assert [r.total_orders for r in sales.totals().collect()] == [1]
    assert [r.total_orders for r in sales.extend(spark.createDataFrame(rows[:3], BRONZE_SALES)).collect()] == [3]

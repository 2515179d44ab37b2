"""Orders stored in buckets: deliveries are deduplicated without moving rows."""

from __future__ import annotations

from compare import assert_same_rows, duck_for

from runledger.operators import refine
from runledger.plans.buckets import OrderBuckets
from runledger.sources.schemas import BRONZE_SALES
from runledger.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_deliveries_are_deduplicated_without_a_shuffle(spark, small_folder, tmp_path):
    rows = read_table(spark, small_folder, "bronze_sales")
    duck = duck_for(small_folder)
    orders = OrderBuckets(spark, str(tmp_path / "it's here"), buckets=4)
    assert orders.orders().count() == 0
    early = "pmod(xxhash64(order_id, received_at, amount), 3) = 0"
    for part in (rows.where(early), rows.where(f"not {early}"), rows.where(early)):  # the first one twice
        orders.add(part)
    assert_same_rows(orders.orders().select(*refine.SALES_OUTPUT), duck, refine.DEDUP_ORDERS_SQL)
    assert "Exchange" in plan_of(refine.dedup_orders(rows))
    assert "Exchange" not in plan_of(orders.orders())

    # Another session knows nothing of the table but finds it by its folder.
    spark.sql(f"DROP TABLE {orders.table}")
    again = OrderBuckets(spark, str(tmp_path / "it's here"), buckets=4)
    assert_same_rows(again.orders().select(*refine.SALES_OUTPUT), duck, refine.DEDUP_ORDERS_SQL)


def test_each_delivery_adds_one_file_a_bucket(spark, tmp_path):
    orders = OrderBuckets(spark, str(tmp_path), buckets=3)
    # Made-up orders, one of them sent very often.
    rows = spark.range(600).selectExpr(
        "if(id < 300, 'o', concat('o', id)) order_id", "'007' run_id", "'c' customer_id", "date'2026-01-01' sale_date",
        "cast(id as double) amount", "1 quantity", "'DE' country", "timestamp_seconds(id) received_at",
    )
    for _ in range(2):
        orders.add(rows.select(*BRONZE_SALES.fieldNames()))
    assert len(orders.stored().inputFiles()) == 6
    assert orders.stored().count() == 2 * 301
    best = orders.orders().where("order_id = 'o'").collect()
    assert [(r.run_id, r.amount) for r in best] == [("007", 299.0)]

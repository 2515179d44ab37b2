"""A demo sales source: a date-seeded batch of orders, drawn on the executors.

Same shape and ranges as a day's demo batch: ``order-<yyyyMMdd>-<nnnn>`` ids,
customers ``customer-001`` to ``customer-090``, sale dates in the last 7 days,
amounts 10.00 to 500.00, quantities 1 to 8, country ``BR``. Every value is a hash
of (day, row number, field), so the same day always gives the same rows, any row
count is generated in parallel from ``spark.range``, and nothing runs on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _draw(seed: str, field: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high] from a hash of (seed, row id, field)."""
    key = F.concat_ws(":", F.lit(seed), F.col("id").cast("string"), F.lit(field))
    hashed = F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long")
    return F.lit(low) + F.pmod(hashed, F.lit(high - low + 1))


def generate_sales(spark: SparkSession, day: date, rows: int = 500, partitions: int | None = None) -> DataFrame:
    """``rows`` demo sales orders for ``day`` (order_id, customer_id, sale_date, amount, quantity, country)."""
    seed = day.isoformat()
    ids = spark.range(1, rows + 1, 1, partitions)
    return ids.select(
        F.format_string("order-%s-%04d", F.lit(day.strftime("%Y%m%d")), F.col("id")).alias("order_id"),
        F.format_string("customer-%03d", _draw(seed, "customer", 1, 90)).alias("customer_id"),
        F.date_sub(F.lit(day), _draw(seed, "day", 0, 6).cast("int")).alias("sale_date"),
        (_draw(seed, "amount", 1000, 50000) / F.lit(100.0)).alias("amount"),
        _draw(seed, "quantity", 1, 8).cast("int").alias("quantity"),
        F.lit("BR").alias("country"),
    )

"""Sales rows stored by order, so that later deliveries are deduplicated without a shuffle.

Rows are hashed by run and order into a fixed number of buckets when they are written. Every
delivery adds one file to each bucket, and all rows of an order share a bucket whichever
delivery brought them. Reads that group, rank or join by run and order then start from the buckets:
the shuffle is paid once per row, at the write, and never again for the rows already stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.functions.columns import SALES_COLUMNS
from runledger.operators.refine import dedup_orders
from runledger.sources.schemas import BRONZE_SALES

KEY = ("run_id", "order_id")
STORED = StructType([BRONZE_SALES[c] for c in ("run_id", *SALES_COLUMNS, "received_at")])


class OrderBuckets:
    """Best rows per order of all deliveries so far, in ``buckets`` buckets under ``root``.

    Choose ``buckets`` so that one bucket of the expected history fits in a task (some hundred
    MB): it holds for the life of the table. The number is part of the folder's name, so another
    number starts another table and never misreads this one.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64):
        self.spark = spark
        self.buckets = buckets
        self.path = f"{root.rstrip('/')}/orders_in_{buckets}_buckets"
        # The catalog only tells Spark how the folder is laid out; any session can register it anew.
        self.table = f"orders_{hashlib.sha256(self.path.encode()).hexdigest()[:16]}"
        keys = ", ".join(KEY)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in STORED.fields)
        location = self.path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({columns}) USING parquet "
            f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )

    def add(self, rows: DataFrame) -> None:
        """Store a delivery's best row of each order. Adding a delivery twice changes no result.

        Repeats are dropped before rows move, so an order that was sent very often is no hot bucket.
        """
        best = dedup_orders(rows).select(*STORED.fieldNames())
        best.repartition(self.buckets, *KEY).write.insertInto(self.table)

    def stored(self) -> DataFrame:
        """All stored rows: up to one per order and delivery."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def orders(self) -> DataFrame:
        """One row per run and order over all deliveries, as ``dedup_orders`` gives for all their rows."""
        return dedup_orders(self.stored())

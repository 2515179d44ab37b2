"""JDBC sinks for deployments that keep the mart and the logs in a relational database.

The mart is replaced with ``truncate`` so the table keeps its declared key and
``NUMERIC(18, 2)`` columns (a plain overwrite would drop and recreate it with
Spark's types); logs are appended in one write per job step. The JDBC driver for
the database must be on the Spark classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from runledger.sources.schemas import TABLES
from runledger.sources.store import conform


def replace_mart_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace every row of the mart table, keeping the table and its declared types."""
    (
        conform(rows, TABLES["daily_sales_mart"])
        .write.mode("overwrite")
        .option("truncate", "true")
        .jdbc(url, table, properties=properties)
    )


def append_log_jdbc(rows: DataFrame, log: str, url: str, table: str, properties: dict[str, str]) -> None:
    """Append rows to a log table; the database assigns ids and defaults it owns."""
    schema = TABLES[log]
    columns = [f.name for f in schema.fields if f.name != "id" and f.name in rows.columns]
    conform(rows, schema).select(*columns).write.mode("append").jdbc(url, table, properties=properties)


def read_table_jdbc(spark: SparkSession, log: str, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Read a log or the mart from the database with its declared types."""
    return conform(spark.read.jdbc(url, table, properties=properties), TABLES[log])

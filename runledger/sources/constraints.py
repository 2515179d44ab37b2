"""Table rules of the logs and the mart: column defaults and declared constraints.

Parquet keeps neither defaults nor NOT NULL / PRIMARY KEY constraints, so writers
fill omitted columns here and ``check_constraints`` counts what breaks the rules.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.columns import breaks_contract, count_where
from runledger.sources.schemas import TABLE_DEFAULTS, TABLES


def apply_table_defaults(rows: DataFrame, table: str, now: datetime, first_id: int = 0) -> DataFrame:
    """Fill the columns a writer omitted with the table's defaults.

    A fresh id is ``first_id`` plus ``monotonically_increasing_id()`` (unique, no
    shuffle); timestamps take the job's clock ``now``; counts take 0; every other
    omitted column is null. A column the writer supplied, even as null, is kept.
    """
    defaults = TABLE_DEFAULTS.get(table, {})
    present = set(rows.columns)
    columns: list[Column] = []
    for field in TABLES[table].fields:
        if field.name in present:
            value = F.col(field.name)
        elif defaults.get(field.name) == "new_id":
            value = F.monotonically_increasing_id() + F.lit(first_id)
        elif defaults.get(field.name) == "now":
            value = F.lit(now)
        elif field.name in defaults:
            value = F.lit(defaults[field.name])
        else:
            value = F.lit(None)
        columns.append(value.cast(field.dataType).alias(field.name))
    return rows.select(*columns)


# NOT NULL columns of each table, and its key columns.
NOT_NULL = {
    "run_log": ("id", "run_id", "dag_id", "status", "started_at"),
    "check_results": ("id", "run_id", "check_name", "status", "created_at"),
    "healing_actions": ("id", "run_id", "action_name", "status", "created_at"),
    "daily_sales_mart": ("sale_date", "total_orders", "total_amount", "avg_amount", "updated_at"),
    "bronze_sales": ("order_id", "customer_id", "sale_date", "amount", "quantity", "country"),
}
UNIQUE = {"run_log": "id", "check_results": "id", "healing_actions": "id", "daily_sales_mart": "sale_date"}


def _violations(table: str, counts: DataFrame, names: list[str]) -> DataFrame:
    long = counts.unpivot([], names, "constraint_name", "violations")
    return long.select(F.lit(table).alias("table_name"), "constraint_name", F.col("violations").cast("long"))


def _not_null_counts(df: DataFrame, table: str) -> list[Column]:
    return [count_where(F.col(c).isNull()).alias(f"{c}_not_null") for c in NOT_NULL[table]]


def _extra_rows(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows beyond the first per key value (a null key counts as one value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias(name)
    )


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations per (table_name, constraint_name); a clean table gives zeros.

    ``tables`` maps run_log, check_results, healing_actions, daily_sales_mart and
    bronze_sales to their DataFrames. Null counts are one conditional aggregate per
    table; each uniqueness rule is one grouped count of its key.
    """
    parts = []
    for table, df in tables.items():
        counts = df.agg(*_not_null_counts(df, table))
        names = [f"{c}_not_null" for c in NOT_NULL[table]]
        if table in UNIQUE:
            key = UNIQUE[table]
            parts.append(_violations(table, _extra_rows(df, [key], f"{key}_unique"), [f"{key}_unique"]))
        if table == "bronze_sales":
            parts.append(
                _violations(
                    table,
                    _extra_rows(df, ["run_id", "order_id"], "order_id_unique_per_run"),
                    ["order_id_unique_per_run"],
                )
            )
            counts = df.agg(
                *_not_null_counts(df, table),
                count_where(
                    F.col("amount").isNull() | F.isnan("amount") | (F.col("amount") <= 0)
                ).alias("amount_positive"),
            )
            names.append("amount_positive")
        parts.append(_violations(table, counts, names))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def contract_breaking_rows(bronze: DataFrame) -> DataFrame:
    """Raw rows that break the typed non-null sales contract."""
    return bronze.where(breaks_contract())


# DuckDB query stating the expected result, used by the tests.
CHECK_CONSTRAINTS_SQL = """
WITH n AS (
  SELECT 'run_log' AS t, 'id_not_null' AS c, count(*) FILTER (WHERE id IS NULL) AS v FROM run_log
  UNION ALL SELECT 'run_log', 'run_id_not_null', count(*) FILTER (WHERE run_id IS NULL) FROM run_log
  UNION ALL SELECT 'run_log', 'dag_id_not_null', count(*) FILTER (WHERE dag_id IS NULL) FROM run_log
  UNION ALL SELECT 'run_log', 'status_not_null', count(*) FILTER (WHERE status IS NULL) FROM run_log
  UNION ALL SELECT 'run_log', 'started_at_not_null', count(*) FILTER (WHERE started_at IS NULL) FROM run_log
  UNION ALL SELECT 'run_log', 'id_unique', count(*) - count(DISTINCT id) FROM run_log
  UNION ALL SELECT 'check_results', 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM check_results
  UNION ALL SELECT 'check_results', 'run_id_not_null', count(*) FILTER (WHERE run_id IS NULL) FROM check_results
  UNION ALL SELECT 'check_results', 'check_name_not_null', count(*) FILTER (WHERE check_name IS NULL)
            FROM check_results
  UNION ALL SELECT 'check_results', 'status_not_null', count(*) FILTER (WHERE status IS NULL) FROM check_results
  UNION ALL SELECT 'check_results', 'created_at_not_null', count(*) FILTER (WHERE created_at IS NULL)
            FROM check_results
  UNION ALL SELECT 'check_results', 'id_unique', count(*) - count(DISTINCT id) FROM check_results
  UNION ALL SELECT 'healing_actions', 'id_not_null', count(*) FILTER (WHERE id IS NULL) FROM healing_actions
  UNION ALL SELECT 'healing_actions', 'run_id_not_null', count(*) FILTER (WHERE run_id IS NULL)
            FROM healing_actions
  UNION ALL SELECT 'healing_actions', 'action_name_not_null', count(*) FILTER (WHERE action_name IS NULL)
            FROM healing_actions
  UNION ALL SELECT 'healing_actions', 'status_not_null', count(*) FILTER (WHERE status IS NULL)
            FROM healing_actions
  UNION ALL SELECT 'healing_actions', 'created_at_not_null', count(*) FILTER (WHERE created_at IS NULL)
            FROM healing_actions
  UNION ALL SELECT 'healing_actions', 'id_unique', count(*) - count(DISTINCT id) FROM healing_actions
  UNION ALL SELECT 'daily_sales_mart', 'sale_date_not_null', count(*) FILTER (WHERE sale_date IS NULL)
            FROM daily_sales_mart
  UNION ALL SELECT 'daily_sales_mart', 'total_orders_not_null', count(*) FILTER (WHERE total_orders IS NULL)
            FROM daily_sales_mart
  UNION ALL SELECT 'daily_sales_mart', 'total_amount_not_null', count(*) FILTER (WHERE total_amount IS NULL)
            FROM daily_sales_mart
  UNION ALL SELECT 'daily_sales_mart', 'avg_amount_not_null', count(*) FILTER (WHERE avg_amount IS NULL)
            FROM daily_sales_mart
  UNION ALL SELECT 'daily_sales_mart', 'updated_at_not_null', count(*) FILTER (WHERE updated_at IS NULL)
            FROM daily_sales_mart
  UNION ALL SELECT 'daily_sales_mart', 'sale_date_unique', count(*) - count(DISTINCT sale_date)
            FROM daily_sales_mart
  UNION ALL SELECT 'bronze_sales', 'order_id_not_null', count(*) FILTER (WHERE order_id IS NULL) FROM bronze_sales
  UNION ALL SELECT 'bronze_sales', 'customer_id_not_null', count(*) FILTER (WHERE customer_id IS NULL)
            FROM bronze_sales
  UNION ALL SELECT 'bronze_sales', 'sale_date_not_null', count(*) FILTER (WHERE sale_date IS NULL)
            FROM bronze_sales
  UNION ALL SELECT 'bronze_sales', 'amount_not_null', count(*) FILTER (WHERE amount IS NULL) FROM bronze_sales
  UNION ALL SELECT 'bronze_sales', 'quantity_not_null', count(*) FILTER (WHERE quantity IS NULL) FROM bronze_sales
  UNION ALL SELECT 'bronze_sales', 'country_not_null', count(*) FILTER (WHERE country IS NULL) FROM bronze_sales
  UNION ALL SELECT 'bronze_sales', 'order_id_unique_per_run',
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT run_id, order_id FROM bronze_sales)) FROM bronze_sales
  UNION ALL SELECT 'bronze_sales', 'amount_positive',
            count(*) FILTER (WHERE amount IS NULL OR isnan(amount) OR amount <= 0) FROM bronze_sales)
SELECT t, c, v FROM n
"""

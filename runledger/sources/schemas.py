"""Declared schemas of the raw sales table, the stored layers, the logs and the mart.

Logs and layers are always read with these schemas, never inferred, so that
types survive a round trip (run ids such as ``007`` stay strings) and a table
that does not exist yet can be given as an empty table of the right type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "decimal(18,2)": DecimalType(18, 2),
}


def _schema(columns: str) -> StructType:
    """Build a schema from ``"name type, name type, ..."`` with the types above."""
    fields = []
    for part in columns.split(", "):
        name, type_name = part.split(" ", 1)
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

BRONZE_SALES = _schema(
    "order_id string, run_id string, customer_id string, sale_date date, amount double, "
    "quantity int, country string, received_at timestamp"
)

# A stored bronze layer row: the six contract columns plus the landing time, with
# run_id as the folder.
BRONZE_LAYER = _schema(
    "order_id string, customer_id string, sale_date date, amount double, quantity int, "
    "country string, received_at timestamp, run_id string"
)

SILVER_LAYER = _schema(
    "order_id string, customer_id string, sale_date date, amount double, quantity int, "
    "country string, ingested_at timestamp, run_id string"
)

RUN_LOG = _schema(
    "id bigint, run_id string, dag_id string, task_id string, status string, "
    "started_at timestamp, finished_at timestamp, records_in bigint, records_out bigint, "
    "error_message string"
)

CHECK_RESULTS = _schema(
    "id bigint, run_id string, check_name string, status string, observed_value double, "
    "threshold_value double, details string, created_at timestamp"
)

HEALING_ACTIONS = _schema(
    "id bigint, run_id string, action_name string, status string, details string, "
    "created_at timestamp"
)

DAILY_SALES_MART = _schema(
    "sale_date date, total_orders bigint, total_amount decimal(18,2), "
    "avg_amount decimal(18,2), updated_at timestamp"
)

METRIC_SAMPLES = _schema(
    "ts timestamp, instance string, metric string, status string, value double"
)

CHECK_RULES = _schema(
    "check_name string, measure string, comparator string, threshold double, "
    "action_name string, details string"
)

QUALITY_ALERTS = _schema(
    "id bigint, run_id string, check_name string, created_at timestamp, action_name string"
)

# Schemas of the standard tables by name.
TABLES: dict[str, StructType] = {
    "bronze_sales": BRONZE_SALES,
    "run_log": RUN_LOG,
    "check_results": CHECK_RESULTS,
    "healing_actions": HEALING_ACTIONS,
    "daily_sales_mart": DAILY_SALES_MART,
    "metric_samples": METRIC_SAMPLES,
    "check_rules": CHECK_RULES,
}

# Columns the log tables fill in themselves when a writer omits them.
# "new_id" is a fresh unique id, "now" the job's clock, 0 a zero count.
TABLE_DEFAULTS: dict[str, dict[str, object]] = {
    "run_log": {"id": "new_id", "started_at": "now", "records_in": 0, "records_out": 0},
    "check_results": {"id": "new_id", "created_at": "now"},
    "healing_actions": {"id": "new_id", "created_at": "now"},
    "daily_sales_mart": {"updated_at": "now"},
}

"""Streaming jobs equal their batch counterparts, whatever the batch boundaries, also after a restart."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

import pytest
from compare import assert_same_rows, duck_for
from pyspark.sql.types import StructType

from runledger.operators import refine
from runledger.plans import refinement
from runledger.session import settings
from runledger.sources.schemas import BRONZE_SALES, TABLES
from runledger.sources.store import Warehouse, conform, shared_folder
from runledger.sources.tables import read_table
from runledger.streaming import jobs


def land(spark, df, time_col, files):
    """Write ``df`` as ``files`` Parquet files in time order into a new folder."""
    folder = f"{shared_folder(spark)}/landing-{uuid.uuid4().hex}"
    ranked = df.withColumn("_slot", (df[time_col].cast("long") % files))
    for i in range(files):
        ranked.where(ranked["_slot"] == i).drop("_slot").coalesce(1).write.mode("append").parquet(folder)
    return folder


@pytest.fixture(scope="module")
def sf001(small_folder):
    return small_folder, duck_for(small_folder)


def test_stream_dedup_equals_batch_and_survives_restart(spark, sf001):
    folder, duck = sf001
    bronze = read_table(spark, folder, "bronze_sales")
    path = land(spark, bronze, "received_at", 3)
    store = Warehouse.in_shared_folder(spark)
    first = jobs.stream_dedup_orders(store, jobs.read_stream(spark, path, TABLES["bronze_sales"], 1))
    assert_same_rows(first, duck, refine.DEDUP_ORDERS_SQL)
    # A restart from the same checkpoint with one more (repeated) file changes nothing.
    bronze.limit(50).coalesce(1).write.mode("append").parquet(path)
    again = jobs.stream_dedup_orders(store, jobs.read_stream(spark, path, TABLES["bronze_sales"], 1))
    assert_same_rows(again, duck, refine.DEDUP_ORDERS_SQL)


def test_stream_daily_sales_equals_batch(spark, sf001):
    folder, duck = sf001
    path = land(spark, read_table(spark, folder, "bronze_sales"), "received_at", 4)
    store = Warehouse.in_shared_folder(spark)
    totals = jobs.stream_daily_sales(store, jobs.read_stream(spark, path, TABLES["bronze_sales"], 1))
    assert_same_rows(totals, duck, refine.DAILY_SALES_SQL)


def test_stream_refine_runs_equals_batch(spark, sf001):
    folder, duck = sf001
    path = land(spark, read_table(spark, folder, "bronze_sales"), "received_at", 3)
    store = Warehouse.in_shared_folder(spark)
    result = jobs.stream_refine_runs(store, jobs.read_stream(spark, path, TABLES["bronze_sales"], 1))
    assert_same_rows(result.drop("attempts"), duck, refinement.REFINE_RUNS_OUTCOME_SQL)
    assert result.where("attempts < 1").count() == 0


def add_rows(spark, path, name, values):
    """Append one file with one made-up row to a landing folder."""
    conform(spark.sql(f"select {values}"), TABLES[name]).coalesce(1).write.mode("append").parquet(path)


SALE = (
    "'007' run_id, {order} order_id, 1 customer_id, date'2026-01-01' sale_date, {amount} amount, 1 quantity, "
    "'DE' country, timestamp_seconds({order}) received_at"
)


def test_late_row_makes_a_run_invalid(spark, tmp_path):
    path, store = str(tmp_path), Warehouse.in_shared_folder(spark)
    for order, amount, status, kept in ((1, "5.0", "success", 1), (2, "null", "failed", 0)):
        add_rows(spark, path, "bronze_sales", SALE.format(order=order, amount=amount))
        result = jobs.stream_refine_runs(store, jobs.read_stream(spark, path, TABLES["bronze_sales"], 1)).collect()
        assert [(r.run_id, r.status, r.attempts) for r in result] == [("007", status, order)]
        assert store.read_layer("bronze").count() == store.read_layer("silver").count() == kept


def test_daily_totals_keep_run_ids_and_survive_restarts(spark, tmp_path):
    path, store = str(tmp_path), Warehouse.in_shared_folder(spark)
    stream = lambda: jobs.read_stream(spark, path, TABLES["bronze_sales"], 1)
    assert jobs.stream_daily_sales(store, stream()).count() == 0
    for order in (1, 2):
        add_rows(spark, path, "bronze_sales", SALE.format(order=order, amount="5.0"))
        assert [(r.run_id, r.total_orders) for r in jobs.stream_daily_sales(store, stream()).collect()] == [("007", order)]


def test_healing_sees_checks_that_land_later(spark, tmp_path):
    path, store = str(tmp_path), Warehouse.in_shared_folder(spark)
    read_checks = lambda: spark.read.schema(TABLES["check_results"]).parquet(path)
    for n in (1, 2):
        add_rows(spark, path, "check_results", f"{n} id, 'r{n}' run_id, 'gold_has_rows' check_name, 'fail' status")
        stream = jobs.read_stream(spark, path, TABLES["check_results"], 1)
        healed = jobs.stream_healing(store, stream, read_checks).collect()
        assert sorted(r.run_id for r in healed) == ["r1", "r2"][:n]


def test_streams_without_any_file(spark, tmp_path):
    streams = [jobs.read_stream(spark, str(tmp_path), TABLES[n]) for n in ("run_log", "check_results", "healing_actions")]
    rows = jobs.stream_metrics(Warehouse.in_shared_folder(spark), *streams).collect()
    assert len(rows) == 10 and {r.value for r in rows} == {0.0}
    sales = jobs.read_stream(spark, str(tmp_path), TABLES["bronze_sales"])
    assert jobs.stream_dedup_orders(Warehouse.in_shared_folder(spark), sales).count() == 0


def test_order_state_is_kept_on_disk_whatever_the_session_says(spark, tmp_path):
    """One row per order is kept for good, so the stream may not rely on a store that fills the heap."""
    at, nan = datetime(2026, 1, 2, tzinfo=timezone.utc), float("nan")
    rows = [("r", "1", "c", None, nan, 1, None, at), ("r", "1", "c", None, None, 1, None, at), ("r", "2", None, None, nan, None, "DE", at),
            ("r", "3", "c", at.date(), -2.5, 3, "FR", at), ("r", "3", "d", at.date(), -2.0, 4, "DE", at)]  # made up for the test
    spark.createDataFrame(rows, StructType([BRONZE_SALES[c] for c in ("run_id", "order_id", *refine.SALES_OUTPUT[2:], "received_at")])).write.parquet(str(tmp_path / "in"))
    store = Warehouse(spark, str(tmp_path / "store"))
    heap = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    with settings(spark, {"spark.sql.streaming.stateStore.providerClass": heap}):
        found = jobs.stream_dedup_orders(store, jobs.read_stream(spark, str(tmp_path / "in"), BRONZE_SALES)).orderBy("order_id").collect()
    assert [str(tuple(r)) for r in found] == [
        "('r', '1', 'c', None, None, 1, None)", "('r', '2', None, None, nan, None, 'DE')",
        "('r', '3', 'd', datetime.date(2026, 1, 2), -2.0, 4, 'DE')",
    ]
    assert list((tmp_path / "store").rglob("*.changelog"))

"""Layer writes and streams make as many files and waits as the runs need, not more."""

from __future__ import annotations

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runledger.session import settings
from runledger.sources.schemas import BRONZE_SALES
from runledger.sources.store import LAYERS, Warehouse, conform
from runledger.streaming import jobs

RUNS = 100


def sales(spark, rows: int):
    """Made-up sales rows of RUNS runs, of which every task holds some."""
    return spark.range(0, rows, 1, 8).selectExpr(
        f"concat('run-', id % {RUNS}) AS run_id", "cast(id AS string) AS order_id", "'c1' AS customer_id",
        "date'2026-01-02' AS sale_date", "rand(1) + 1 AS amount", "1 AS quantity", "'DE' AS country",
        "timestamp'2026-01-02 03:04:05' AS received_at",
    )


def test_run_has_one_file_though_all_runs_together_are_large(spark):
    store = Warehouse.in_shared_folder(spark)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        store.write_runs("bronze", sales(spark, 200_000))
    layer = store.read_layer("bronze")
    assert layer.count() == 200_000 and len(layer.inputFiles()) == RUNS


def test_first_write_of_a_layer_makes_one_file_per_run_and_no_more(spark):
    """Spark's writer starts a process for each folder, file and checksum file; a new layer needs none of them."""
    store = Warehouse.in_shared_folder(spark)
    store.write_runs("bronze", sales(spark, 1000))
    assert sum(path.is_file() for path in Path(store.layer_path("bronze").removeprefix("file:")).rglob("*")) == RUNS


def test_new_layer_keeps_odd_run_ids_and_long_runs(spark, monkeypatch):
    monkeypatch.setattr("runledger.sources.run_files.ROW_GROUP", 15_000)
    odd = ["a:b+c", "007", "x=1/2", "100%", "A", "a", "tab\there", "{[^]}", "sp ace"]  # made up for the test
    ids = spark.createDataFrame([(i,) for i in odd], "run_id string")
    rows = sales(spark, 50_000).withColumn("run_id", F.lit("long")).unionByName(sales(spark, 3).drop("run_id").crossJoin(ids))
    store = Warehouse.in_shared_folder(spark)
    store.write_runs("bronze", rows)
    kept, given = store.read_layer("bronze"), conform(rows, LAYERS["bronze"])
    assert kept.exceptAll(given).isEmpty() and given.exceptAll(kept).isEmpty()
    assert all(store.read_run("bronze", run).count() == 3 for run in odd)
    store.write_runs("bronze", sales(spark, 2).withColumn("run_id", F.lit("long")))  # replaces this run only
    assert store.read_run("bronze", "long").count() == 2 and store.read_layer("bronze").count() == 2 + 3 * len(odd)


def test_failed_first_write_leaves_no_layer(spark):
    store = Warehouse.in_shared_folder(spark)
    broken = sales(spark, 1000).withColumn("quantity", F.expr("if(order_id = '999', int(raise_error('broken')), 1)"))
    with pytest.raises(Exception, match="broken"):
        store.write_runs("bronze", broken)
    assert not list(Path(store.path("bronze").removeprefix("file:")).iterdir())
    store.write_runs("bronze", sales(spark, 0))
    assert store.exists(store.layer_path("bronze")) and store.read_layer("bronze").isEmpty()


def test_runs_are_cleared_side_by_side(spark, monkeypatch):
    store = Warehouse.in_shared_folder(spark)
    store.write_runs("bronze", sales(spark, 400))
    exists, both = store.exists, threading.Barrier(2, timeout=30)
    monkeypatch.setattr(store, "exists", lambda path: ("/run_id=" not in path or both.wait() >= 0) and exists(path))
    store.clear_runs("bronze", spark.createDataFrame([("run-1",), ("run-2",)], "run_id string"))
    assert store.read_layer("bronze").select("run_id").distinct().count() == RUNS - 2


def test_stream_batch_of_many_runs_makes_few_files(spark, tmp_path):
    conform(sales(spark, 1000), BRONZE_SALES).coalesce(1).write.parquet(str(tmp_path / "in"))
    store = Warehouse(spark, str(tmp_path / "store"))
    totals = jobs.stream_daily_sales(store, jobs.read_stream(spark, str(tmp_path / "in"), BRONZE_SALES))
    assert totals.count() == RUNS
    assert len(list(Path(store.root).rglob("*.parquet"))) < RUNS


def test_landed_rows_of_many_runs_make_few_files(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path))
    store.keep_batch("landed_sales", sales(spark, 1000), 0)
    store.keep_batch("landed_sales", sales(spark, 1000), 0)  # the batch is repeated
    assert len(list(tmp_path.rglob("*.parquet"))) < RUNS
    one = spark.createDataFrame([("run-7",)], "run_id string")
    assert store.kept("landed_sales", BRONZE_SALES, one).count() == 10

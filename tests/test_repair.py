"""Reruns and rule-driven healing: expected results, logged actions, and layers of other runs left alone."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from runledger.plans import refinement
from runledger.sources.schemas import BRONZE_SALES, RUN_LOG
from runledger.sources.store import Warehouse, conform

NOW = datetime(2026, 7, 1, tzinfo=timezone.utc)


def sales(spark, run, orders, customer="c"):
    """Made-up sales rows of one run."""
    return spark.createDataFrame(
        [(f"o{i}", run, customer, date(2026, 1, 1), 5.0, 1, "BR", NOW) for i in range(orders)], BRONZE_SALES
    )


def log(spark, store, *events):
    rows = spark.createDataFrame([(i, run, status) for i, (run, status) in enumerate(events)],
                                 "id long, run_id string, status string")
    store.append("run_log", conform(rows, RUN_LOG))


def test_appends_under_one_key_replace_each_other(spark):
    store = Warehouse.in_shared_folder(spark)
    log(spark, store, ("a", "running"))
    for runs in (3, 2):
        rows = spark.range(runs).selectExpr("string(id) as run_id", "'running' as status")
        store.append_with_ids("run_log", rows, "batch-1")
    assert store.read("run_log").count() == 3


def test_erasing_customers_rewrites_only_their_runs(spark):
    store = Warehouse.in_shared_folder(spark)
    rows = sales(spark, "other", 2).union(sales(spark, "mixed", 3)).union(sales(spark, "mixed", 2, " C-1 ")).union(sales(spark, "only", 2, "c-1"))
    store.write_runs("bronze", rows)
    untouched = store.read_run("bronze", "other").inputFiles()
    result = refinement.erase_customers(store, ["c-1", "nobody"], NOW).collect()
    assert sorted(map(tuple, result)) == [("mixed", 2, 3, 3), ("only", 2, 0, 0)]
    assert store.read_run("bronze", "other").inputFiles() == untouched
    assert store.read_run("bronze", "only").count() == 0 and store.read_layer("silver").count() == 3
    assert refinement.erase_customers(store, ["c-1"], NOW).count() == 0

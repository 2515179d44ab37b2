"""The writing jobs against expected-result SQL and hand-sized edge cases."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pytest
from compare import assert_same_rows, duck_for, spark_rows

from runledger import entrypoints as ep
from runledger.operators import healing, quality, refine
from runledger.plans import refinement
from runledger.session import settings
from runledger.sources.schemas import BRONZE_SALES, TABLES
from runledger.sources.store import Warehouse
from runledger.sources.tables import read_table, table_path

NOW = datetime(2026, 7, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def sf001_duck(small_folder):
    return duck_for(small_folder)


def test_refine_runs_outcome_logs_layers_and_mart(spark, small_folder, sf001_duck):
    store = Warehouse.in_shared_folder(spark)
    bronze = read_table(spark, small_folder, "bronze_sales")
    result = refinement.refine_runs(store, bronze, NOW)
    assert_same_rows(result.drop("error_message"), sf001_duck, refinement.REFINE_RUNS_OUTCOME_SQL)
    failed = result.where("status = 'failed'")
    assert failed.where("error_message IS NULL").count() == 0
    assert result.where("status = 'success' AND error_message IS NOT NULL").count() == 0

    log = store.read("run_log")
    runs = bronze.select("run_id").distinct().count()
    assert log.where("status = 'running'").count() == runs
    assert log.where("status IN ('success', 'failed')").count() == runs
    assert log.select("id").distinct().count() == log.count()

    assert_same_rows(
        store.read_layer("bronze").select(*refine.SALES_OUTPUT), sf001_duck, refinement.WRITE_BRONZE_SQL
    )
    valid = result.where("status = 'success'").select("run_id")
    expected_silver = refine.refined_sales(bronze).join(valid, "run_id", "left_semi")
    assert sorted(spark_rows(store.read_layer("silver").select(*refine.SALES_OUTPUT))) == sorted(
        spark_rows(expected_silver.select(*refine.SALES_OUTPUT))
    )
    checks = store.read("check_results")
    assert checks.count() == 2 * valid.count()
    assert checks.select("threshold_value").distinct().count() == 2

    last = refinement.last_run(refine.run_summary(bronze)).first().run_id
    gold = refine.daily_sales(bronze).where(f"run_id = '{last}'").drop("run_id")
    mart = store.read("daily_sales_mart").select("sale_date", "total_orders", "total_amount", "avg_amount")
    assert sorted(spark_rows(mart)) == sorted(spark_rows(gold))


def test_resume_refines_only_unfinished_runs_once(spark, small_folder, sf001_duck):
    store = ep.warehouse(spark, small_folder)
    bronze = read_table(spark, small_folder, "bronze_sales")
    first = refinement.resume_unprocessed_runs(store, bronze, NOW)
    assert_same_rows(first, sf001_duck, refinement.RESUME_UNPROCESSED_RUNS_SQL)
    assert refinement.resume_unprocessed_runs(store, bronze, NOW).count() == 0


def test_upsert_daily_sales(spark, small_folder, sf001_duck):
    assert_same_rows(ep.upsert_daily_sales(spark, small_folder), sf001_duck, refinement.UPSERT_DAILY_SALES_SQL)


def test_heal_runs_matches_expected(spark, folder, duck):
    result = ep.heal_runs(spark, folder).select("run_id", "action_name", "status", "outcome")
    assert_same_rows(result, duck, healing.HEAL_RUNS_SQL)


def test_read_run_and_write_bronze(spark, folder, duck):
    assert_same_rows(ep.read_run(spark, folder), duck, refinement.READ_RUN_SQL)
    assert_same_rows(ep.write_bronze(spark, folder), duck, refinement.WRITE_BRONZE_SQL)


def _sales(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SALES)


def _row(order, run, amount, day=1, customer="customer-00000001", received=1):
    return (
        order, run, customer, datetime(2026, 1, day).date(), amount, 1, "BR",
        datetime(2026, 1, 2, 0, 0, received, tzinfo=timezone.utc),
    )


def test_run_ids_survive_round_trip_and_empty_overwrite_clears(spark):
    store = Warehouse.in_shared_folder(spark)
    odd_ids = ["007", "scheduled__2026-01-01T00:00:00+00:00", "a b/c"]
    rows = _sales(spark, [_row(f"o{i}", r, 10.0) for i, r in enumerate(odd_ids)])
    store.write_runs("bronze", rows)
    back = sorted(r.run_id for r in store.read_layer("bronze").collect())
    assert back == sorted(odd_ids)
    assert [r.run_id for r in store.read_run("bronze", "007").collect()] == ["007"]
    assert store.read_run("bronze", "7").count() == 0
    # Rewriting "007" with no rows must leave no old rows; other runs stay.
    store.write_runs("bronze", rows.limit(0), spark.createDataFrame([("007",)], "run_id string"))
    assert store.read_run("bronze", "007").count() == 0
    assert store.read_layer("bronze").count() == 2


def test_edge_cases_of_refinement(spark):
    store = Warehouse.in_shared_folder(spark)
    rows = (
        [_row(f"a{i}", "r99", 10.0) for i in range(99)]
        + [_row(f"b{i}", "r100", 10.0) for i in range(100)]
        + [_row("same", "copies", 10.0) for _ in range(100)]
        + [_row("neg", "nonpositive", -5.0), _row("zero", "nonpositive", 0.0)]
        + [_row("x", "conflict", 10.0, received=1), _row("x", "conflict", -5.0, received=2)]
        + [_row("p", "cents", 1.00), _row("q", "cents", 1.01)]
    )
    result = {r.run_id: r for r in refinement.refine_runs(store, _sales(spark, rows), NOW).collect()}
    checks = {
        (r.run_id, r.check_name): r.status for r in store.read("check_results").collect()
    }
    assert checks[("r99", "bronze_min_records")] == "fail"
    assert checks[("r100", "bronze_min_records")] == "pass"
    assert result["copies"].records_in == 100 and checks[("copies", "bronze_min_records")] == "pass"
    assert store.read_run("silver", "copies").count() == 1
    assert result["nonpositive"].status == "success" and result["nonpositive"].records_out == 0
    assert checks[("nonpositive", "gold_has_rows")] == "fail"
    kept = store.read_run("silver", "conflict").collect()
    assert [r.amount for r in kept] == [10.0]
    totals = refine.daily_sales(_sales(spark, rows)).where("run_id = 'cents'").first()
    assert totals.total_orders == 2 and str(totals.total_amount) == "2.01" and str(totals.avg_amount) == "1.01"


def test_invalid_run_fails_and_writes_nothing(spark):
    store = Warehouse.in_shared_folder(spark)
    rows = [_row("a", "good", 10.0), _row("b", "bad", float("nan")), _row("c", "bad", 12.0)]
    result = {r.run_id: r for r in refinement.refine_runs(store, _sales(spark, rows), NOW).collect()}
    assert result["bad"].status == "failed" and result["bad"].records_in == 0
    assert len(result["bad"].error_message) <= 1000
    assert store.read_run("bronze", "bad").count() == 0
    assert {r.run_id for r in store.read("check_results").collect()} == {"good"}


def test_publish_mart_with_empty_gold_empties_the_mart(spark, small_folder):
    store = ep.warehouse(spark, small_folder)
    assert store.read("daily_sales_mart").count() == 7
    rows = [_row("neg", "only", -1.0)]
    mart = refinement.publish_mart(store, _sales(spark, rows), NOW)
    assert mart.count() == 0
    assert mart.schema == TABLES["daily_sales_mart"]


def test_rerun_with_no_positive_amount_clears_old_silver(spark):
    store = Warehouse.in_shared_folder(spark)
    refinement.refine_runs(store, _sales(spark, [_row("a", "r", 10.0)]), NOW)
    assert store.read_run("silver", "r").count() == 1
    again = refinement.refine_runs(store, _sales(spark, [_row("a", "r", -10.0)]), NOW).first()
    assert again.status == "success" and again.records_out == 0
    assert store.read_run("silver", "r").count() == 0
    assert store.read("daily_sales_mart").count() == 0


def test_command_line_jobs(spark, small_folder, tmp_path):
    from runledger.__main__ import main

    warehouse = str(tmp_path / "warehouse")
    sales = table_path(small_folder, "bronze_sales")
    main(["refine", "--sales", sales, "--warehouse", warehouse])
    main(["resume", "--sales", sales, "--warehouse", warehouse])
    main(["heal", "--warehouse", warehouse])
    main(["drain", "--warehouse", warehouse])
    main(["metrics", "--warehouse", warehouse, "--out", str(tmp_path / "snapshots")])
    store = Warehouse(spark, warehouse)
    log = store.read("run_log")
    runs = read_table(spark, small_folder, "bronze_sales").select("run_id").distinct().count()
    # resume found nothing unfinished, so each run has exactly one attempt
    assert log.where("status = 'running'").count() == runs
    assert spark.read.parquet(str(tmp_path / "snapshots")).count() == 10


def test_metric_history_prefix_carries_across_blocks(spark, folder, duck, monkeypatch):
    from runledger.operators import metrics

    monkeypatch.setattr(metrics, "GRID_BLOCK", 97)
    assert_same_rows(ep.metric_history(spark, folder), duck, metrics.METRIC_HISTORY_HOURLY_SQL)


def test_crash_logs_failed_events_and_reraises(spark, monkeypatch):
    store = Warehouse.in_shared_folder(spark)

    def broken_write(self, layer, rows, run_ids=None):
        raise RuntimeError("disk full " + "x" * 5000)  # made-up failure for the test

    monkeypatch.setattr(Warehouse, "write_runs", broken_write)
    rows = _sales(spark, [_row(f"o{i}", "r", 10.0) for i in range(3)])
    with pytest.raises(RuntimeError, match="disk full"):
        refinement.refine_runs(store, rows, NOW)
    events = {r.status: r for r in store.read("run_log").collect()}
    assert set(events) == {"running", "failed"}
    assert len(events["failed"].error_message) == 1000
    assert events["failed"].records_in == 3
    assert store.read("check_results").count() == 0


def test_pending_depends_on_action_states(spark):
    checks = spark.createDataFrame(
        [(1, "only_failed", "gold_has_rows", "fail", 0.0, 1.0, None, NOW),
         (2, "skipped", "gold_has_rows", "fail", 0.0, 1.0, None, NOW),
         (3, "passing", "gold_has_rows", "pass", 1.0, 1.0, None, NOW)],
        TABLES["check_results"],
    )
    actions = spark.createDataFrame(
        [(1, "only_failed", "gold_table_refresh_required", "failed", None, NOW),
         (2, "skipped", "quality_gate", "skipped", None, NOW)],
        TABLES["healing_actions"],
    )
    assert [r.run_id for r in healing.pending_runs(checks, actions).collect()] == ["only_failed"]


def test_failure_streaks_blocks_of_any_size_agree(spark, folder, duck):
    from runledger.operators import quality

    checks = read_table(spark, folder, "check_results")
    for seconds in (600, 86_400, 10**9):
        assert_same_rows(quality.check_failure_streaks(checks, seconds), duck, quality.CHECK_FAILURE_STREAKS_SQL)


def test_sample_windows_agree_for_any_block_size(spark, folder, duck):
    from runledger.operators import metrics

    samples = read_table(spark, folder, "metric_samples")
    for seconds in (1800, 86_400, 10**9):
        assert_same_rows(metrics.health_signals(samples, seconds), duck, metrics.HEALTH_SIGNALS_SQL)
        assert_same_rows(metrics.scrape_gaps(samples, block_seconds=seconds), duck, metrics.SCRAPE_GAPS_SQL)


def test_refine_runs_on_odd_tables(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    result = ep.refine_runs(spark, odd)
    assert_same_rows(result.drop("error_message"), duck_for(odd), refinement.REFINE_RUNS_OUTCOME_SQL)
    assert result.where("(status = 'failed') = (error_message IS NULL)").count() == 0


def test_mart_kept_when_no_run_reaches_publishing(spark, small_folder):
    store = ep.warehouse(spark, small_folder)
    bronze = read_table(spark, small_folder, "bronze_sales")
    refinement.resume_unprocessed_runs(store, bronze, NOW)
    before = sorted(spark_rows(store.read("daily_sales_mart")))
    assert refinement.resume_unprocessed_runs(store, bronze, NOW).count() == 0
    assert sorted(spark_rows(store.read("daily_sales_mart"))) == before
    refinement.refine_runs(store, _sales(spark, [_row("a", "broken", float("nan"))]), NOW)
    assert sorted(spark_rows(store.read("daily_sales_mart"))) == before


def test_a_large_run_is_deduplicated_by_many_tasks(spark, small_folder):
    bronze = spark.read.parquet(f"{small_folder}/bronze_sales.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        summary = refine.run_summary(bronze)
        for rows in (refine.refined_sales(bronze), refine.daily_sales(bronze)):
            plan = refinement.valid_rows(rows, summary)._jdf.queryExecution().executedPlan().toString()
            assert re.search(r"hashpartitioning\(run_id#\d+, order_id#\d+", plan)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rows_of_valid_runs_stay_where_they_are(spark, small_folder):
    bronze = read_table(spark, small_folder, "bronze_sales")
    summary = refine.run_summary(bronze).checkpoint()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):  # as if the list of runs were long
        rows = refinement.valid_rows(bronze, summary)
        assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == bronze.join(summary.where("valid"), "run_id", "left_semi").count()


def test_refinement_reads_the_raw_rows_three_times(spark):
    """For the facts of the runs, for bronze, and to deduplicate the orders of silver and the daily totals."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = _sales(spark, [_row(f"o{i}", f"run-{i % 3}", 10.0) for i in range(30)])
    store = Warehouse.in_shared_folder(spark)
    refinement.refine_runs(store, rows.mapInArrow(counted, rows.schema), NOW)
    assert read.value == 3 * 30
    assert spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(store.path("unfinished")).isEmpty()


def test_rules_do_not_multiply_the_raw_rows(spark, small_folder):
    bronze, rules = (read_table(spark, small_folder, name) for name in ("bronze_sales", "check_rules"))
    assert rules.where("measure IN ('distinct_customers', 'repeated_order_rows')").count() == 2
    summary = refine.run_summary(bronze, *quality.rule_aggregates(rules).values())
    assert "Expand" not in summary._jdf.queryExecution().executedPlan().toString()

"""Properties: results do not depend on partitioning, a backfill equals per-run results,
empty tables give the documented shapes, and no data path runs Python per row."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone

from compare import spark_rows
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from runledger import entrypoints as ep
from runledger.operators import healing, metrics, refine
from runledger.sources.schemas import BRONZE_SALES, TABLES
from runledger.sources.tables import read_table

# Small made-up sales rows for the property tests, with odd values on purpose.
amounts = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.sampled_from([0.0, -5.0, 10.0, 10.0, 12.345, 1.005, 499.99]),
)
rows = st.lists(
    st.tuples(
        st.sampled_from(["o1", "o2", "o3"]),
        st.sampled_from(["r1", "r2"]),
        st.sampled_from(["c1", "C1 ", None]),
        st.sampled_from([date(2026, 1, 1), date(2026, 1, 2), None]),
        amounts,
        st.sampled_from([1, 2, None]),
        st.sampled_from(["BR", "br", None]),
        st.sampled_from([datetime(2026, 1, 3, 0, 0, s, tzinfo=timezone.utc) for s in (1, 2)]),
    ),
    max_size=25,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_dedup_and_totals_do_not_depend_on_partitioning(spark, data):
    df = spark.createDataFrame(data, BRONZE_SALES)
    for op in (refine.dedup_orders, refine.daily_sales, refine.record_counts):
        one = sorted(spark_rows(op(df.coalesce(1))))
        many = sorted(spark_rows(op(df.repartition(7))))
        assert one == many


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows)
def test_backfill_equals_each_run_alone(spark, data):
    df = spark.createDataFrame(data, BRONZE_SALES)
    together = sorted(spark_rows(refine.daily_sales(df)))
    alone = []
    for run in ("r1", "r2"):
        alone += spark_rows(refine.daily_sales(df.where(f"run_id = '{run}'")))
    assert together == sorted(alone)


def test_empty_tables(spark, tmp_path):
    missing = str(tmp_path / "nothing-here")
    snapshot = ep.metrics_snapshot(spark, missing)
    values = spark_rows(snapshot)
    assert len(values) == 10 and all(v[2] == 0 for v in values)
    assert spark_rows(ep.latest_run_counts(spark, missing)) == [(0, 0)]
    assert spark_rows(ep.runs_by_status(spark, missing)) == [("running", 0), ("success", 0), ("failed", 0)]
    for name, schema in TABLES.items():
        table = read_table(spark, missing, name)
        assert table.count() == 0 and table.schema == schema
    assert ep.pending_runs(spark, missing).count() == 0


def test_latest_run_counts_ignores_running_and_null_counts(spark):
    log = spark.createDataFrame(
        [
            (1, "a", "d", None, "success", datetime(2026, 1, 1, tzinfo=timezone.utc),
             datetime(2026, 1, 1, tzinfo=timezone.utc), None, None, None),
            (2, "a", "d", None, "running", datetime(2026, 1, 2, tzinfo=timezone.utc), None, 5, 5, None),
        ],
        TABLES["run_log"],
    )
    assert spark_rows(metrics.latest_run_counts(log)) == [(0, 0)]


def test_no_python_or_cartesian_on_data_paths(spark, folder):
    plans = [
        ep.daily_sales(spark, folder),
        ep.custom_checks(spark, folder),
        ep.metrics_snapshot(spark, folder),
        ep.run_health_report(spark, folder),
        ep.cross_run_repeated_orders(spark, folder),
        healing.plan_actions(
            read_table(spark, folder, "run_log").select("run_id"),
            read_table(spark, folder, "check_results"),
            healing.action_mapping(spark),
        ),
    ]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in text


def test_generated_sales_ranges_and_determinism(spark):
    from runledger.sources.generator import generate_sales

    day = date(2026, 3, 9)
    first = generate_sales(spark, day, rows=2000, partitions=4)
    again = generate_sales(spark, day, rows=2000, partitions=1)
    assert sorted(spark_rows(first)) == sorted(spark_rows(again))
    stats = first.selectExpr(
        "count(*) n", "count(DISTINCT order_id) ids", "min(amount) lo", "max(amount) hi",
        "min(quantity) qlo", "max(quantity) qhi", "min(sale_date) d0", "max(sale_date) d1",
        "count(DISTINCT customer_id) customers", "max(length(order_id)) len",
    ).first()
    assert stats.n == stats.ids == 2000
    assert 10.0 <= stats.lo and stats.hi <= 500.0 and stats.qlo >= 1 and stats.qhi <= 8
    assert stats.d0 >= date(2026, 3, 3) and stats.d1 <= day
    assert stats.customers <= 90 and stats.len == len("order-20260309-0001")


def test_run_volume_anomalies_flags_an_outlier(spark):
    from runledger.operators import sales

    # Made-up runs of one job: ten ordinary volumes, then one far larger batch.
    sizes = [100, 104, 98, 101, 99, 103, 97, 102, 100, 101, 5000]
    log = spark.createDataFrame(
        [(i, f"run-{i:02d}", "job", None, "success", datetime(2026, 1, 1, i, tzinfo=timezone.utc),
          None, None, None, None) for i in range(len(sizes))],
        TABLES["run_log"],
    )
    bronze = spark.createDataFrame(
        [(f"o{i}-{j}", f"run-{i:02d}", "c", date(2026, 1, 1), 10.0, 1, "BR",
          datetime(2026, 1, 1, tzinfo=timezone.utc)) for i, n in enumerate(sizes) for j in range(n)],
        BRONZE_SALES,
    )
    flagged = {r.run_id: r.anomaly for r in sales.run_volume_anomalies(log, bronze).collect()}
    assert flagged["run-10"] == "high"
    assert all(flagged[f"run-{i:02d}"] is None for i in range(10))


def test_run_volume_anomalies_blocks_do_not_change_the_result(spark, folder):
    from runledger.operators import sales

    log, bronze = read_table(spark, folder, "run_log"), read_table(spark, folder, "bronze_sales")
    whole = sorted(spark_rows(sales.run_volume_anomalies(log, bronze, block_seconds=10**10)))
    for seconds in (3600, 86_400):
        assert sorted(spark_rows(sales.run_volume_anomalies(log, bronze, block_seconds=seconds))) == whole


def test_custom_rule_with_unknown_measure_fails_visibly(spark, small_folder):
    from runledger.operators import quality

    bronze = read_table(spark, small_folder, "bronze_sales")
    rules = spark.createDataFrame(
        [("min_rows", "row_count", ">=", 1.0, None, "made up for the test"),
         ("mystery", "no_such_measure", ">=", 1.0, "page_someone", "made up for the test")],
        TABLES["check_rules"],
    )
    result = quality.custom_checks(bronze, rules)
    runs = bronze.select("run_id").distinct().count()
    assert result.count() == 2 * runs
    mystery = result.where("check_name = 'mystery'").collect()
    assert {(r.status, r.observed_value, r.action_name) for r in mystery} == {("fail", None, "page_someone")}


odd_amounts = st.one_of(
    st.none(),
    st.sampled_from([float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 5.0, 5.0, -5.0]),
)
odd_rows = st.lists(
    st.tuples(
        st.sampled_from(["o1", "o2"]),
        st.just("r1"),
        st.sampled_from(["c1", "c2", None]),
        st.sampled_from([date(2026, 1, 1), None]),
        odd_amounts,
        st.sampled_from([1, None]),
        st.sampled_from(["BR", None]),
        st.sampled_from([datetime(2026, 1, 3, 0, 0, s, tzinfo=timezone.utc) for s in (1, 2)]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(odd_rows)
def test_window_dedup_and_stateful_min_pick_the_same_survivor(spark, data):
    from runledger.streaming.jobs import survivors_stream

    df = spark.createDataFrame(data, BRONZE_SALES)
    window_form = refine.dedup_orders(df).select(*sorted(df.columns))
    min_form = survivors_stream(df).select(*sorted(df.columns))
    assert Counter(spark_rows(window_form)) == Counter(spark_rows(min_form))

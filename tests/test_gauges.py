"""The stored metric history for any split of the log rows, and the causes of gauge changes."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

from compare import assert_same_rows, duck_for

from runledger import entrypoints as ep
from runledger.plans.gauges import (
    EXTEND_METRIC_HISTORY_SQL,
    GAUGE_CHANGE_CAUSES_SQL,
    gauge_change_causes,
)
from runledger.sources.schemas import CHECK_RESULTS, HEALING_ACTIONS, METRIC_SAMPLES, RUN_LOG
from runledger.sources.store import conform

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def made_up_logs(spark, seed=2):
    """Few log rows over nine days, in no order, some of them at one moment."""
    pick = random.Random(seed)
    time = lambda: START + timedelta(seconds=pick.choice([15, 97, 3600]) * pick.randrange(216))
    runs = [(i, f"r{i % 5}", pick.choice(["running", "success", "failed", "queued", None]), time(), pick.choice([None, i])) for i in range(30)]
    others = lambda states: [(i, f"r{i % 5}", pick.choice(states), time()) for i in range(20)]
    runs.append((30, "r9", "success", START + timedelta(days=9, seconds=1), 7))
    return [
        conform(spark.createDataFrame(runs, "id long, run_id string, status string, started_at timestamp, records_in long"), RUN_LOG),
        conform(spark.createDataFrame(others(["pass", "fail"]), "id long, run_id string, status string, created_at timestamp"), CHECK_RESULTS),
        conform(spark.createDataFrame(others(["success", "odd"]), "id long, run_id string, status string, created_at timestamp"), HEALING_ACTIONS),
    ]


def duck_over(tmp_path, **tables):
    for name, table in tables.items():
        table.toPandas().to_parquet(tmp_path / f"{name}.parquet", coerce_timestamps="us")
    return duck_for(str(tmp_path))


def test_causes_of_changes(spark, folder, duck, tmp_path):
    assert_same_rows(ep.gauge_change_causes(spark, folder), duck, GAUGE_CHANGE_CAUSES_SQL)
    # Made-up samples days apart, with repeats, nulls and gauges that no log moves.
    pick = random.Random(1)
    names = ["pipeline_runs_total", "last_records_in", "mart_daily_sales_rows", "quality_failures_total", "other"]
    rows = [(START + timedelta(hours=7 * pick.randrange(30)), "a", pick.choice(names), pick.choice(["success", None])) for _ in range(90)]
    rows = [(*r, pick.choice([1.0, 2.0, None, float("nan")])) for r in sorted(set(rows), key=str)]
    samples = spark.createDataFrame(rows + rows[:9], METRIC_SAMPLES)
    samples.write.parquet(str(tmp_path / "samples"))
    logs = dict(zip(("run_log", "check_results", "healing_actions"), made_up_logs(spark)))
    duck = duck_over(tmp_path, **logs)
    duck.execute(f"CREATE VIEW metric_samples AS SELECT * FROM read_parquet('{tmp_path}/samples/*.parquet')")
    assert_same_rows(gauge_change_causes(samples, *logs.values()), duck, GAUGE_CHANGE_CAUSES_SQL)

"""Alerts on gauges: any batch boundaries and restarts give the alerts of one batch, each logged once."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from compare import assert_same_rows, duck_for
from pyspark import TaskContext
from pyspark.sql.functions import udf

from runledger.operators.metrics import LAST_RECORDS_IN, MART_ROWS, QUALITY_FAILURES
from runledger.sources.schemas import METRIC_SAMPLES
from runledger.sources.store import Warehouse
from runledger.streaming.alerts import GAUGE_ALERTS_SQL, GaugeAlerts
from runledger.streaming.jobs import read_stream

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def made_up_samples(seed: int, scrapes: int = 60) -> list[tuple]:
    """Few different values, so that alerts open and close often; some samples repeat or have no value."""
    pick, rows = random.Random(seed), []
    for i in range(scrapes):
        for metric, values in ((LAST_RECORDS_IN, [99.0, 100.0, 101.0]), (MART_ROWS, [0.0, 7.0]),
                               (QUALITY_FAILURES, [0.0, 3.0, 3.0, 4.0]), ("other_gauge", [0.0])):
            value = pick.choice([*values, *values, None, float("nan")])
            row = (START + timedelta(seconds=i, microseconds=pick.randrange(9)), "one", metric, None, value)
            rows += [row] * pick.choice([1, 1, 2])
    return [*rows, (START, "one", MART_ROWS, "labelled", 0.0)]


@pytest.mark.parametrize("cuts", [[], [1, 2, 40, 41, 150], [100, 101, 102, 103, 104]])
def test_batches_and_restarts_do_not_matter(spark, tmp_path, cuts):
    rows = sorted(made_up_samples(len(cuts)), key=lambda r: r[0])
    path, found = str(tmp_path / "metric_samples.parquet"), GaugeAlerts(Warehouse.in_shared_folder(spark))
    for low, high in zip([0, *cuts], [*cuts, len(rows)]):
        spark.createDataFrame(rows[low:high], METRIC_SAMPLES).coalesce(1).write.mode("append").parquet(path)
        if low % 2 == 0:  # the other files wait for the next start
            found.start(read_stream(spark, path, METRIC_SAMPLES, 1), {"availableNow": True}).awaitTermination()
    found.start(read_stream(spark, path, METRIC_SAMPLES, 1), {"availableNow": True}).awaitTermination()
    duck = duck_for(str(tmp_path / "none"))
    duck.execute(f"CREATE VIEW metric_samples AS SELECT * FROM read_parquet('{path}/*.parquet')")
    assert_same_rows(found.alerts(), duck, GAUGE_ALERTS_SQL)
    log = found.log()
    assert log.groupBy("instance", "metric", "opened_at", "event").count().where("count > 1").isEmpty()
    assert log.where("event = 'closed'").count() == found.alerts().where("closed_at is not null").count()


def test_it_runs_until_stopped(spark, tmp_path):
    path, found = str(tmp_path / "samples"), GaugeAlerts(Warehouse.in_shared_folder(spark))
    spark.createDataFrame([(START, "one", MART_ROWS, None, 0.0)], METRIC_SAMPLES).write.parquet(path)
    query = found.start(read_stream(spark, path, METRIC_SAMPLES))
    try:
        assert query.isActive
        query.processAllAvailable()
        assert query.isActive and found.alerts().where("closed_at is null").count() == 1
    finally:
        query.stop()


def test_gauges_of_a_batch_are_judged_by_several_tasks(spark):
    found = GaugeAlerts(Warehouse.in_shared_folder(spark))
    task = udf(lambda _: TaskContext.get().taskAttemptId(), "long")
    # Made-up events that tell which task made them.
    events = spark.range(0, 40, 1, 4).selectExpr(
        "concat('exporter-', id) AS instance", "'gauge' AS metric", "'opened' AS event", "id AS opened_at",
        "cast(null AS long) AS closed_at", "0.0D AS opening_value", "id",
    )
    found._write(events.withColumn("samples", task("id")).drop("id"), 0)
    assert found.log().count() == 40 and found.log().select("samples").distinct().count() == 4

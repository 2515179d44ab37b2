"""Runs whose log or delivery is incomplete still appear in the reports about them."""

from runledger import entrypoints as ep
from runledger.sources.tables import read_table


def test_terminal_event_without_start_is_an_attempt(spark, folder):
    log = read_table(spark, folder, "run_log").where("status in ('success', 'failed')")
    attempts = ep.run_attempts(spark, folder)
    assert attempts.agg({"terminal_rows": "sum"}).first()[0] == log.count()
    assert attempts.where("attempt = 0").where("started_at is not null or ended_at is null").count() == 0


def test_run_without_rows_is_judged(spark, folder):
    logged = read_table(spark, folder, "run_log").select("run_id").distinct()
    found = ep.run_volume_anomalies(spark, folder)
    assert found.count() == logged.count()
    empty = logged.join(read_table(spark, folder, "bronze_sales"), "run_id", "left_anti")
    assert found.join(empty, "run_id").where("records_in <> 0").count() == 0

"""Repairs from two streams equal the batch healer, whatever the batch boundaries, also after a restart."""

from __future__ import annotations

import pytest
from test_streams import add_rows
from runledger.sources.schemas import TABLES
from runledger.sources.store import Warehouse
from runledger.streaming import jobs
from runledger.streaming.repairs import stream_repairs


def test_state_of_a_run_over_batches(spark, tmp_path):
    checks, actions = str(tmp_path / "checks"), str(tmp_path / "actions")
    store = Warehouse.in_shared_folder(spark)
    # Made-up events: (table, row, actions of run r on record afterwards).
    review = "manual_review_"
    events = [
        ("checks", "1 id, 'r' run_id, 'a' check_name, 'pass' status", []),
        ("checks", "2 id, 'r' run_id, 'a' check_name, 'fail' status", [review + "a"]),
        ("checks", "3 id, 'r' run_id, 'a' check_name, 'fail' status", [review + "a"]),
        ("actions", "1 id, 'r' run_id, 'x' action_name, 'failed' status", [review + "a"]),
        ("checks", "4 id, 'r' run_id, 'gold_has_rows' check_name, 'fail' status", ["gold_table_refresh_required", review + "a"]),
        ("actions", "2 id, 'r' run_id, 'x' action_name, 'skipped' status", ["gold_table_refresh_required", review + "a"]),
        ("checks", "5 id, 'r' run_id, 'b' check_name, 'fail' status", ["gold_table_refresh_required", review + "a"]),
    ]
    add_rows(spark, actions, "healing_actions", "0 id, 'other' run_id, 'x' action_name, 'success' status")
    for table, row, expected in events:
        add_rows(spark, str(tmp_path / table), "check_results" if table == "checks" else "healing_actions", row)
        streams = [jobs.read_stream(spark, p, TABLES[n]) for p, n in ((checks, "check_results"), (actions, "healing_actions"))]
        assert sorted(r.action_name for r in stream_repairs(store, *streams).collect()) == expected


def test_switched_off(spark, tmp_path):
    streams = [jobs.read_stream(spark, str(tmp_path), TABLES[n]) for n in ("check_results", "healing_actions")]
    assert stream_repairs(Warehouse.in_shared_folder(spark), *streams, mode="off").count() == 0

"""Repairs from two streams, check results and healing actions, with the pending state kept per run.

``jobs.stream_healing`` reads both logs again for every batch. Here each run's state holds what the
logs said about it so far: the checks it failed, and whether anyone handled it. A batch only touches the runs
that it names, so its cost follows the new rows and not the length of the logs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from runledger.functions.columns import FAIL, HANDLED_ACTION_STATES, SUCCESS
from runledger.operators.healing import (
    ACTION_COLUMNS,
    MANUAL_REVIEW_DETAILS,
    MANUAL_REVIEW_PREFIX,
    action_mapping,
)
from runledger.plans.healing import HEALER_MODES_ON
from runledger.sources.store import Warehouse

UNREPAIRED = "run_id string, check_name string"
RUN_STATE = "checks array<string>, handled boolean"


def unrepaired_checks(checks: DataFrame, actions: DataFrame) -> DataFrame:
    """Stream of (run_id, check_name): each failed check of a pending run, once.

    ``actions`` are the actions of others; one with status success or skipped handles its run for good.
    """
    # Defined here, the function is sent to the executors whole; they need not have this package.
    def follow_run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Checks of one run that failed for the first time, unless someone else handled the run."""
        checks, handled = state.get if state.exists else ([], False)
        known, new = set(checks), set()
        for rows in parts:
            handled = handled or bool(rows["check_name"].isna().any())
            new.update(rows["check_name"].dropna())
        new -= known
        state.update(([] if handled else sorted(known | new), handled))
        if new and not handled:
            yield pd.DataFrame({"run_id": key[0], "check_name": sorted(new)})

    failed = checks.where((F.col("status") == FAIL) & F.col("check_name").isNotNull()).select("run_id", "check_name")
    handled = actions.where(F.col("status").isin(*HANDLED_ACTION_STATES)).select(
        "run_id", F.lit(None).cast("string").alias("check_name")
    )
    return failed.unionByName(handled).groupBy("run_id").applyInPandasWithState(
        follow_run, UNREPAIRED, RUN_STATE, "append", GroupStateTimeout.NoTimeout
    )


def stream_repairs(
    store: Warehouse,
    checks: DataFrame,
    actions: DataFrame,
    mode: str = "passive",
    trigger: dict | None = None,
    clock: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Record a repair for every failed check of a pending run as both logs arrive; returns the recorded actions.

    Every failed check is repaired once, also when it arrives after the run's first repair, so the
    result is the same however the check results are split over batches. ``actions`` must not hold the
    actions that this job appends to ``store``. A batch repeated after a crash replaces its own
    actions. Modes other than passive and active switch the job off.
    """
    log, spark = "healing_actions", store.spark
    if mode in HEALER_MODES_ON:
        clock = clock or (lambda: datetime.now(timezone.utc))
        mapping = F.broadcast(action_mapping(spark))  # a few rows of configuration
        next_id = store.next_id(log)

        def repair(batch: DataFrame, batch_id: int) -> None:
            nonlocal next_id
            planned = batch.join(mapping, "check_name", "left").select(
                "run_id",
                F.coalesce("action_name", F.concat(F.lit(MANUAL_REVIEW_PREFIX), "check_name")).alias("action_name"),
                F.lit(SUCCESS).alias("status"),
                F.coalesce("details", F.lit(MANUAL_REVIEW_DETAILS)).alias("details"),
            )
            key = f"repairs-{batch_id}"
            new = planned.select(*ACTION_COLUMNS, F.lit(clock()).cast("timestamp").alias("created_at"))
            store.append(log, new.withColumn("id", F.monotonically_increasing_id() + F.lit(next_id)), key)
            last = store.appended(log, key).agg(F.max("id")).first()[0]
            next_id = next_id if last is None else last + 1

        unrepaired_checks(checks, actions).writeStream.foreachBatch(repair).option(
            "checkpointLocation", store.path("_streams/repairs/checkpoint")
        ).trigger(**(trigger or {"availableNow": True})).start().awaitTermination()
    return store.appended(log).select("run_id", "action_name", "status")

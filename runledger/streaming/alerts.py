"""Alerts on the health gauges, kept current from the stream of their samples.

Streaming state holds one small row per gauge: its last sample and the alert that is open. A batch
writes the alerts it opens and closes to the alert log, and how far open ones have got to a table of its own, both
under its number, so a batch repeated after a crash replaces its rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from runledger.operators.metrics import LAST_RECORDS_IN, LAST_RECORDS_OUT, MART_ROWS, QUALITY_FAILURES
from runledger.sources.store import Warehouse
from runledger.sources.tables import read_parquet

#: A gauge is unhealthy at this value or below.
LIMITS = {LAST_RECORDS_IN: 100.0, LAST_RECORDS_OUT: 0.0, MART_ROWS: 0.0}
#: Last sample of the gauge; opening and unhealthy samples of its open alert (null and 0 if none is open).
STATE = "last_at long, last_value double, opened_at long, opening_value double, samples long"
OPENED, CLOSED, ONGOING = "opened", "closed", "ongoing"
#: Files that the events of a batch go to at most, dealt by gauge.
EVENT_FILES = 8
EVENTS = (
    "instance string, metric string, event string, opened_at long, closed_at long, opening_value double, samples long"
)


def unhealthy(metric: str, values: np.ndarray, before: float | None) -> np.ndarray:
    """Which of a gauge's consecutive values are unhealthy; ``before`` is the value ahead of them.

    Failures are healthy while there are none or no new ones, and at the first sample.
    """
    if metric != QUALITY_FAILURES:
        return values <= LIMITS[metric]
    previous = np.r_[values[:1] if before is None else before, values[:-1]]
    return (values != 0) & (values != previous)


def alert_events(key: tuple[str, str], chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What a batch's samples of one gauge do to its alerts."""
    samples = pd.concat(chunks).sort_values(["at", "value"])
    at, values = samples["at"].to_numpy(), samples["value"].to_numpy()
    last_at, last_value, opened_at, opening_value, count = state.get if state.exists else (None, None, None, None, 0)
    new = np.r_[True, at[1:] != at[:-1]] & (last_at is None or at > last_at)  # a repeated sample counts once
    at, values = at[new], values[new]
    if not len(at):
        return
    bad = unhealthy(key[1], values, last_value)
    turns = np.flatnonzero(bad != np.r_[opened_at is not None, bad[:-1]])
    events = []
    for turn, end in zip(turns, [*turns[1:], len(at)]):
        if bad[turn]:
            opened_at, opening_value, count = int(at[turn]), float(values[turn]), 0
            events.append((OPENED, opened_at, None, opening_value, 1))
            count = int(end - turn)
        else:
            if not events:  # open since an earlier batch
                count += int(turn)
            events.append((CLOSED, opened_at, int(at[turn]), opening_value, count))
            opened_at, opening_value, count = None, None, 0
    if opened_at is not None:
        count += 0 if events else len(at)
        events.append((ONGOING, opened_at, None, opening_value, count))
    state.update((int(at[-1]), float(values[-1]), opened_at, opening_value, count))
    if events:
        out = pd.DataFrame(events, columns=["event", "opened_at", "closed_at", "opening_value", "samples"])
        out.insert(0, "metric", key[1])
        out.insert(0, "instance", key[0])
        yield out.astype({"opened_at": "Int64", "closed_at": "Int64"})


class GaugeAlerts:
    """The alerts of one stream of gauge samples, with all it keeps in one warehouse."""

    def __init__(self, store: Warehouse):
        self.store = store
        self.log_path = store.path("gauge_alerts/log")
        self.ongoing_path = store.path("gauge_alerts/ongoing")

    def start(self, samples: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Watch a stream of samples that arrive in order of time; returns its query at once.

        Without a trigger it runs until stopped. Labelled series, other gauges, and null and NaN
        values are left out. A later start goes on where the last one stopped.
        """
        watched = samples.where(
            F.col("metric").isin(*LIMITS, QUALITY_FAILURES) & F.col("status").isNull()
            & F.col("value").isNotNull() & ~F.isnan("value")
        ).select("instance", "metric", F.unix_micros("ts").alias("at"), "value")
        events = watched.groupBy("instance", "metric").applyInPandasWithState(
            alert_events, EVENTS, STATE, "update", GroupStateTimeout.NoTimeout
        )
        writer = events.writeStream.outputMode("update").foreachBatch(self._write)
        writer = writer.option("checkpointLocation", self.store.path("_streams/gauge_alerts/checkpoint"))
        return (writer.trigger(**trigger) if trigger else writer).start()

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's events to a few files; they are shuffled for it, so that the gauges are judged side by side."""
        events = batch.select(
            "instance", "metric", "event", F.timestamp_micros("opened_at").alias("opened_at"),
            F.timestamp_micros("closed_at").alias("closed_at"), "opening_value", "samples",
        ).persist()
        try:
            for path, rows in (
                (self.log_path, events.where(F.col("event") != ONGOING)),
                (self.ongoing_path, events.where(F.col("event") == ONGOING)),
            ):
                few = rows.repartition(EVENT_FILES, "instance", "metric")
                few.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        finally:
            events.unpersist()

    def log(self) -> DataFrame:
        """The alert log: one row when an alert opens and one when it closes."""
        return self._read(self.log_path)

    def alerts(self) -> DataFrame:
        """One row per alert, with ``closed_at`` null while it is open."""
        rows = self.log().unionByName(self._read(self.ongoing_path))
        return rows.groupBy("instance", "metric", "opened_at").agg(
            F.max("closed_at").alias("closed_at"), F.min("opening_value").alias("opening_value"),
            F.max("samples").alias("samples"),
        )

    def _read(self, path: str) -> DataFrame:
        schema = EVENTS.replace("_at long", "_at timestamp")
        return read_parquet(self.store.spark, [path], StructType.fromDDL(schema)).select(
            *StructType.fromDDL(schema).names
        )


# DuckDB query stating the expected result, used by the tests.
GAUGE_ALERTS_SQL = """
WITH counted AS (
  SELECT DISTINCT instance, metric, ts, value FROM metric_samples
  WHERE status IS NULL AND value IS NOT NULL AND NOT isnan(value)
    AND metric IN ('last_records_in', 'last_records_out', 'mart_daily_sales_rows', 'quality_failures_total')),
judged AS (
  SELECT *, CASE metric WHEN 'last_records_in' THEN value <= 100
                        WHEN 'quality_failures_total' THEN value <> 0 AND value <> coalesce(lag(value) OVER w, value)
                        ELSE value <= 0 END AS bad
  FROM counted WINDOW w AS (PARTITION BY instance, metric ORDER BY ts)),
numbered AS (
  SELECT *, count(*) FILTER (NOT bad) OVER (PARTITION BY instance, metric ORDER BY ts) AS healthy FROM judged)
SELECT instance, metric, min(ts) FILTER (bad),
       (SELECT min(ts) FROM judged j WHERE j.instance = n.instance AND j.metric = n.metric AND NOT j.bad
                                       AND j.ts > max(n.ts)),
       arg_min(value, ts) FILTER (bad), count(*) FILTER (bad)
FROM numbered n GROUP BY instance, metric, healthy HAVING count(*) FILTER (bad) > 0
"""

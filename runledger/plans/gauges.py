"""The gauges' history kept for good, and the log rows behind each change of a gauge.

The history stores rollups of the logs at several steps: how many rows each series gained up to a grid
point, and the latest finished attempt among them. Rollups add up, so late log rows correct every later
point, and any split of the rows over calls gives the result of one. A stored history is as long as its
time range, whatever the size of the logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.columns import FAIL, FAILED, SUCCESS, TERMINAL_STATES
from runledger.operators.metrics import (
    ACTION_STATES,
    HEALING_ACTIONS,
    HISTORY_SERIES,
    LAST_RECORDS_IN,
    LAST_RECORDS_OUT,
    MART_ROWS,
    PIPELINE_RUNS,
    QUALITY_FAILURES,
    RETENTION,
    RUN_STATES,
    distinct_samples,
)
from runledger.sources.changes import Changes, Point
from runledger.sources.store import Warehouse

#: Seconds between the points of each stored history. Each step divides the next one; the finest keeps seven days.
STEPS = (15, 3600, 86400)
SECOND = 1_000_000
DAY = 86_400 * SECOND
ATTEMPT = "struct<at: timestamp, id: bigint, records_in: bigint, records_out: bigint>"
PARTS = {
    "rollups": f"step_seconds bigint, point bigint, metric string, status string, rows bigint, latest {ATTEMPT}",
    "times": "first_at bigint, last_at bigint",
}
#: The series of the latest finished attempt, shown as two gauges.
LATEST = "last_records"


def gauge_rows(run_log: DataFrame, check_results: DataFrame, healing_actions: DataFrame) -> DataFrame:
    """Every log row as (metric, status, at, latest); metric is null for rows that move no gauge."""
    terminal = F.col("status").isin(*TERMINAL_STATES)
    attempt = F.struct(
        F.coalesce("finished_at", "started_at").alias("at"), "id",
        F.coalesce("records_in", F.lit(0)).alias("records_in"), F.coalesce("records_out", F.lit(0)).alias("records_out"),
    )
    counted = lambda metric, states: F.when(F.col("status").isin(*states), F.lit(metric)).alias("metric")
    nothing = F.lit(None).cast(ATTEMPT).alias("latest")
    events = run_log.select(counted(PIPELINE_RUNS, RUN_STATES), "status", F.col("started_at").alias("at"), nothing)
    ended = run_log.where(terminal).select(
        F.lit(LATEST).alias("metric"), F.lit(None).cast("string").alias("status"), F.col("started_at").alias("at"),
        attempt.alias("latest"),
    )
    fails = check_results.select(
        counted(QUALITY_FAILURES, (FAIL,)), F.lit(None).cast("string").alias("status"), F.col("created_at").alias("at"), nothing
    )
    actions = healing_actions.select(
        counted(HEALING_ACTIONS, ACTION_STATES), "status", F.col("created_at").alias("at"), nothing
    )
    return events.unionByName(ended).unionByName(fails).unionByName(actions)


class MetricHistory:
    """The gauges' history under ``name`` of a warehouse."""

    def __init__(self, store: Warehouse, name: str = "metric_history"):
        self.changes = Changes(store, name, PARTS)

    def extend(self, run_log: DataFrame, check_results: DataFrame, healing_actions: DataFrame) -> DataFrame:
        """Count new log rows in and return the history."""
        now = self.changes.last().next
        rows = gauge_rows(run_log, check_results, healing_actions)
        micros = F.unix_micros("at")
        finest = (
            rows.where(F.col("metric").isNotNull())
            .groupBy("metric", "status", F.ceil(micros / F.lit(STEPS[0] * SECOND)).alias("point"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max("latest").alias("latest")).checkpoint()
        )
        rollups = [
            finest.groupBy(
                F.lit(step).cast("long").alias("step_seconds"), F.ceil(F.col("point") / F.lit(step // STEPS[0])).alias("point"),
                "metric", "status",
            ).agg(F.sum("rows").alias("rows"), F.max("latest").alias("latest"))
            for step in STEPS
        ]
        self.changes.write("rollups", now, rollups[0].unionByName(rollups[1]).unionByName(rollups[2]))
        self.changes.write("times", now, rows.agg(F.min(micros).alias("first_at"), F.max(micros).alias("last_at")))
        merged = {"rollups": self._rollups(now), "times": self._times(now)}
        self.changes.finish(now, merged if now.is_long else None)
        return self.values()

    def _times(self, at: Point) -> DataFrame:
        return self.changes.read("times", at).agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))

    def _rollups(self, at: Point) -> DataFrame:
        """Rollups of all steps; what the finest step gained before its last seven days stands at their first point."""
        last = self._times(at).select(F.ceil(F.col("last_at") / F.lit(STEPS[0] * SECOND)).alias("last"))
        oldest = F.col("last") - F.lit(int(RETENTION.total_seconds()) // STEPS[0])
        point = F.when(F.col("step_seconds") == STEPS[0], F.greatest("point", oldest)).otherwise(F.col("point"))
        rows = self.changes.read("rollups", at).join(F.broadcast(last))  # one row
        return rows.groupBy("step_seconds", point.alias("point"), "metric", "status").agg(
            F.sum("rows").alias("rows"), F.max("latest").alias("latest")
        )

    def values(self) -> DataFrame:
        """Every gauge at every grid point: step_seconds, ts, metric, status, value.

        A series changes only where it has a rollup, so its value there is repeated up to the next one.
        Windows run per step and series, over as many rows as the series has changes.
        """
        at = self.changes.last()
        times = self._times(at).where(F.col("first_at").isNotNull())
        series = F.array(*[F.struct(F.lit(m).alias("metric"), F.lit(s).cast("string").alias("status"))
                           for m, s in (*HISTORY_SERIES, (LATEST, None))])
        grids = times.select(F.explode(F.array(*[F.lit(s).cast("long") for s in STEPS])).alias("step_seconds"), "*")
        width = F.col("step_seconds") * SECOND
        first, last = F.floor(F.col("first_at") / width), F.ceil(F.col("last_at") / width)
        oldest = last - F.lit(int(RETENTION.total_seconds()) // STEPS[0])
        grids = grids.select(
            "step_seconds", F.when(F.col("step_seconds") == STEPS[0], F.greatest(first, oldest)).otherwise(first).alias("point"),
            last.alias("last"), F.explode(series).alias("s"),
        )
        starts = grids.select("step_seconds", "point", "s.metric", "s.status", F.lit(0).cast("long").alias("rows"),
                              F.lit(None).cast(ATTEMPT).alias("latest"))
        rows = self._rollups(at).unionByName(starts).groupBy("step_seconds", "point", "metric", "status").agg(
            F.sum("rows").alias("rows"), F.max("latest").alias("latest")
        ).join(F.broadcast(grids.select("step_seconds", "last").distinct()), "step_seconds")  # one row per step
        own = Window.partitionBy("step_seconds", "metric", "status").orderBy("point")
        until = F.coalesce(F.lead("point").over(own) - 1, F.col("last"))
        held = rows.withColumns({"until": until, "rows": F.sum("rows").over(own), "latest": F.max("latest").over(own)})
        gauge = lambda metric, value: F.struct(metric.alias("metric"), value.cast("double").alias("value"))
        records = F.array(*[
            gauge(F.lit(metric), F.coalesce(F.col(f"latest.{column}"), F.lit(0)))
            for metric, column in ((LAST_RECORDS_IN, "records_in"), (LAST_RECORDS_OUT, "records_out"))
        ])
        shown = F.when(F.col("metric") == LATEST, records).otherwise(F.array(gauge(F.col("metric"), F.col("rows"))))
        return held.select("step_seconds", "status", "point", "until", F.explode(shown).alias("g")).select(
            "step_seconds", "status", "g", F.explode(F.sequence("point", "until")).alias("point")
        ).select(
            "step_seconds", F.timestamp_micros(F.col("point") * F.col("step_seconds") * SECOND).alias("ts"),
            "g.metric", "status", "g.value",
        )


def _day(time: str | Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(DAY)).alias("day")


def gauge_changes(samples: DataFrame) -> DataFrame:
    """Samples whose value differs from the one before in their series, with its time and the difference.

    A series is an instance, metric and status. Null and NaN values are skipped. The sample before is found
    within a day; each day also gets a copy of the last sample before it, so no window spans a series.
    """
    series = ("instance", "metric", "status")
    known = distinct_samples(samples.where(F.col("value").isNotNull() & ~F.isnan("value")))
    known = known.select(*series, "ts", "value", _day(F.col("ts")))
    last = known.groupBy(*series, "day").agg(F.max_by(F.struct("ts", "value"), "ts").alias("s"))
    following = F.lead("day").over(Window.partitionBy(*series).orderBy("day"))
    copies = last.withColumn("next", following).where(F.col("next").isNotNull()).select(
        *series, "s.ts", "s.value", F.col("next").alias("day"), F.lit(True).alias("copy")
    )
    before = F.lag(F.struct("ts", "value")).over(Window.partitionBy(*series, "day").orderBy("ts"))
    both = known.withColumn("copy", F.lit(False)).unionByName(copies).withColumn("before", before)
    changed = ~F.col("copy") & (F.col("value") != F.col("before.value"))
    return both.where(changed).select(
        *series, "ts", "value", (F.col("value") - F.col("before.value")).alias("change"), F.col("before.ts").alias("previous_ts")
    )


def gauge_change_causes(
    samples: DataFrame, run_log: DataFrame, check_results: DataFrame, healing_actions: DataFrame
) -> DataFrame:
    """Each change of a gauge with the log rows that can have caused it.

    ``log_rows`` counts those between the two samples; ``last_run_id`` and ``last_logged_at`` belong to the
    latest one up to the change, however old. Changes and log rows are merged by time within a day,
    and each day starts from the totals of the days before it.
    """
    by_status = (PIPELINE_RUNS, HEALING_ACTIONS)
    name = lambda metric, status: F.concat(F.lit(metric), F.lit(":"), status)
    started, created, any_status = F.col("started_at"), F.col("created_at"), F.lit("")
    ended, succeeded = F.col("status").isin(SUCCESS, FAILED), F.col("status") == SUCCESS
    sources = [
        (run_log, started, [name(PIPELINE_RUNS, F.col("status")), F.when(ended, name(LAST_RECORDS_IN, any_status)),
                            F.when(ended, name(LAST_RECORDS_OUT, any_status)), F.when(succeeded, name(MART_ROWS, any_status))]),
        (check_results.where(F.col("status") == FAIL), created, [name(QUALITY_FAILURES, any_status)]),
        (healing_actions, created, [name(HEALING_ACTIONS, F.col("status"))]),
    ]
    logged = None
    for log, time, gauges in sources:
        rows = log.select(
            F.explode(F.array_compact(F.array(*gauges))).alias("gauge"), time.alias("at"),
            F.struct(time.alias("at"), "id", "run_id").alias("row"),
        )
        logged = rows if logged is None else logged.unionByName(rows)

    # A gauge without a status that it needs has no colon in its name, so no log row meets it.
    status = F.when(F.col("metric").isin(*by_status), F.col("status")).otherwise(any_status)
    gauge = F.coalesce(F.concat("metric", F.lit(":"), status), F.col("metric"))
    change = F.struct("instance", "metric", "status", "ts", "value", "change")
    ends = F.array(F.struct(F.col("ts").alias("at"), F.lit(True).alias("now")),
                   F.struct(F.col("previous_ts").alias("at"), F.lit(False).alias("now")))
    probes = gauge_changes(samples).select(gauge.alias("gauge"), change.alias("change"), F.explode(ends).alias("e"))
    probes = probes.select("gauge", "change", "e.*")

    merged = logged.unionByName(probes, allowMissingColumns=True).withColumn("day", _day(F.col("at")))
    days = merged.groupBy("gauge", "day").agg(F.count("row").alias("n"), F.max("row").alias("row"))
    earlier = Window.partitionBy("gauge").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select("gauge", "day", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"),
                          F.max("row").over(earlier).alias("row_before"))
    so_far = Window.partitionBy("gauge", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = merged.withColumns({"n": F.count("row").over(so_far), "last": F.max("row").over(so_far)})
    counted = counted.where(F.col("now").isNotNull()).join(carried, ["gauge", "day"]).select(
        "change", "now", (F.col("n") + F.col("n_before")).alias("n"), F.coalesce("last", "row_before").alias("last")
    )
    now = F.col("now")
    causes = counted.groupBy("change").agg(
        (F.max(F.when(now, F.col("n"))) - F.max(F.when(~now, F.col("n")))).alias("log_rows"),
        F.max(F.when(now, F.col("last"))).alias("last"),
    )
    return causes.select("change.*", "log_rows", F.col("last.run_id").alias("last_run_id"), F.col("last.at").alias("last_logged_at"))


# DuckDB queries stating the expected results, used by the tests.
EXTEND_METRIC_HISTORY_SQL = """
WITH times AS (
  SELECT epoch_us(started_at) AS t FROM run_log UNION ALL SELECT epoch_us(created_at) FROM check_results
  UNION ALL SELECT epoch_us(created_at) FROM healing_actions),
steps AS (SELECT CAST(unnest([15, 3600, 86400]) AS BIGINT) AS step),
bounds AS (SELECT step, min(t) // (step * 1000000) AS lo, (max(t) + step * 1000000 - 1) // (step * 1000000) AS hi
           FROM times, steps GROUP BY step),
grid AS (SELECT step, unnest(range(CASE WHEN step = 15 THEN greatest(lo, hi - 40320) ELSE lo END, hi + 1)) AS g FROM bounds),
events AS (
  SELECT 'pipeline_runs_total' AS metric, status, epoch_us(started_at) AS t FROM run_log
  UNION ALL SELECT 'quality_failures_total', '', epoch_us(created_at) FROM check_results WHERE status = 'fail'
  UNION ALL SELECT 'healing_actions_total', status, epoch_us(created_at) FROM healing_actions),
counts AS (SELECT metric, status, t, count(*) AS n FROM events GROUP BY ALL),
totals AS (SELECT metric, status, t, sum(n) OVER (PARTITION BY metric, status ORDER BY t) AS v FROM counts),
series(metric, status) AS (VALUES ('pipeline_runs_total', 'running'), ('pipeline_runs_total', 'success'),
  ('pipeline_runs_total', 'failed'), ('quality_failures_total', ''), ('healing_actions_total', 'success'),
  ('healing_actions_total', 'skipped'), ('healing_actions_total', 'failed')),
points AS (SELECT step, g * step * 1000000 AS p, metric, status FROM grid, series),
ended AS (
  SELECT epoch_us(started_at) AS t, max({'o': coalesce(finished_at, started_at), 'id': id,
         'i': coalesce(records_in, 0), 'u': coalesce(records_out, 0)}) OVER (ORDER BY started_at) AS r
  FROM run_log WHERE status IN ('success', 'failed')),
latest AS (SELECT DISTINCT t, r FROM ended),
records AS (SELECT step, g * step * 1000000 AS p, r FROM (SELECT *, g * step * 1000000 AS q FROM grid) x
            ASOF LEFT JOIN latest ON x.q >= latest.t)
SELECT step, make_timestamptz(p), points.metric, nullif(points.status, ''), CAST(coalesce(v, 0) AS DOUBLE)
FROM points ASOF LEFT JOIN totals ON points.metric = totals.metric AND points.status = totals.status AND points.p >= totals.t
UNION ALL SELECT step, make_timestamptz(p), 'last_records_in', NULL, CAST(coalesce(r.i, 0) AS DOUBLE) FROM records
UNION ALL SELECT step, make_timestamptz(p), 'last_records_out', NULL, CAST(coalesce(r.u, 0) AS DOUBLE) FROM records
"""

GAUGE_CHANGE_CAUSES_SQL = """
WITH s AS (SELECT DISTINCT instance, metric, status, ts, value FROM metric_samples WHERE value IS NOT NULL AND NOT isnan(value)),
c AS (SELECT *, lag(value) OVER w AS v, lag(ts) OVER w AS p FROM s
      WINDOW w AS (PARTITION BY instance, metric, status ORDER BY ts)),
changes AS (SELECT instance, metric, status, ts, value, value - v AS change, p FROM c WHERE value <> v),
rows AS (
  SELECT 'run' AS log, id, run_id, status, started_at AS t FROM run_log
  UNION ALL SELECT 'check', id, run_id, status, created_at FROM check_results
  UNION ALL SELECT 'action', id, run_id, status, created_at FROM healing_actions)
SELECT c.instance, c.metric, c.status, c.ts, any_value(c.value), any_value(c.change), count(r.id) FILTER (WHERE r.t > c.p),
       max({'t': r.t, 'id': r.id, 'run': r.run_id}).run, max(r.t)
FROM changes c LEFT JOIN rows r ON r.t <= c.ts AND CASE c.metric
  WHEN 'pipeline_runs_total' THEN r.log = 'run' AND r.status = c.status
  WHEN 'last_records_in' THEN r.log = 'run' AND r.status IN ('success', 'failed')
  WHEN 'last_records_out' THEN r.log = 'run' AND r.status IN ('success', 'failed')
  WHEN 'mart_daily_sales_rows' THEN r.log = 'run' AND r.status = 'success'
  WHEN 'quality_failures_total' THEN r.log = 'check' AND r.status = 'fail'
  WHEN 'healing_actions_total' THEN r.log = 'action' AND r.status = c.status ELSE false END
GROUP BY c.instance, c.metric, c.status, c.ts
"""

"""Health gauges from the logs and the mart, their history, and the dashboard reductions.

Ten series describe the platform: run-log events per state, the records of the latest
finished attempt, all-time failed checks, actions per state and the mart's size. The
snapshot is a handful of one-row aggregates (each log is scanned once with conditional
counts); the history buckets log rows onto a time grid before any window runs, so its
windows scale with the grid, not with the logs.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.functions.columns import (
    FAIL,
    FAILED,
    RUNNING,
    SKIPPED,
    SUCCESS,
    TERMINAL_STATES,
    count_where,
    seconds_between,
)

RUN_STATES = (RUNNING, SUCCESS, FAILED)
ACTION_STATES = (SUCCESS, SKIPPED, FAILED)

PIPELINE_RUNS = "pipeline_runs_total"
LAST_RECORDS_IN = "last_records_in"
LAST_RECORDS_OUT = "last_records_out"
QUALITY_FAILURES = "quality_failures_total"
HEALING_ACTIONS = "healing_actions_total"
MART_ROWS = "mart_daily_sales_rows"

VIEW_RANGE = timedelta(hours=6)
RETENTION = timedelta(days=7)
SCRAPE_STEP = timedelta(seconds=15)
# Grid points per block of the history's prefix sums; windows run per block.
GRID_BLOCK = 4096


def _ts(value: datetime) -> Column:
    return F.lit(value).cast("timestamp")


def count_by_status(df: DataFrame, states: tuple[str, ...], value: str) -> DataFrame:
    """Rows per state, exactly one row per listed state (0 when absent), others ignored."""
    counts = df.agg(*[count_where(F.col("status") == s).alias(s) for s in states])
    return counts.unpivot([], list(states), "status", value)


def runs_by_status(run_log: DataFrame) -> DataFrame:
    """Run-log events for each of running, success and failed."""
    return count_by_status(run_log, RUN_STATES, "runs")


def healing_by_status(healing_actions: DataFrame) -> DataFrame:
    """Healing actions for each of success, skipped and failed."""
    return count_by_status(healing_actions, ACTION_STATES, "actions")


def quality_failures(check_results: DataFrame) -> DataFrame:
    """All-time count of failed check rows, one row."""
    return check_results.agg(count_where(F.col("status") == FAIL).alias("failures"))


def mart_row_count(mart: DataFrame) -> DataFrame:
    """Rows currently in the daily sales mart, one row."""
    return mart.agg(F.count(F.lit(1)).alias("rows"))


def _latest_order() -> Column:
    return F.struct(F.coalesce("finished_at", "started_at").alias("at"), F.col("id"))


def latest_run_counts(run_log: DataFrame) -> DataFrame:
    """records_in / records_out of the latest finished attempt; zeros when there is none.

    A global ``max_by`` rather than a sort: one row comes back even on an empty log.
    """
    latest = run_log.where(F.col("status").isin(*TERMINAL_STATES)).agg(
        F.max_by(F.struct("records_in", "records_out"), _latest_order()).alias("r")
    )
    return latest.select(
        F.coalesce("r.records_in", F.lit(0)).cast("long").alias("records_in"),
        F.coalesce("r.records_out", F.lit(0)).cast("long").alias("records_out"),
    )


def _series(df: DataFrame, metric: str, status_col: str | None, value_col: str) -> DataFrame:
    status = F.col(status_col) if status_col else F.lit(None).cast("string")
    return df.select(
        F.lit(metric).alias("metric"), status.alias("status"), F.col(value_col).cast("double").alias("value")
    )


def metrics_snapshot(
    run_log: DataFrame, check_results: DataFrame, healing_actions: DataFrame, mart: DataFrame
) -> DataFrame:
    """All ten gauges as (metric, status, value); ten zeros on empty tables."""
    latest = latest_run_counts(run_log).select(
        F.explode(
            F.array(
                F.struct(F.lit(LAST_RECORDS_IN).alias("metric"), F.col("records_in").alias("value")),
                F.struct(F.lit(LAST_RECORDS_OUT).alias("metric"), F.col("records_out").alias("value")),
            )
        ).alias("x")
    ).select("x.metric", F.lit(None).cast("string").alias("status"), F.col("x.value").cast("double").alias("value"))
    return (
        _series(runs_by_status(run_log), PIPELINE_RUNS, "status", "runs")
        .unionByName(latest)
        .unionByName(_series(quality_failures(check_results), QUALITY_FAILURES, None, "failures"))
        .unionByName(_series(healing_by_status(healing_actions), HEALING_ACTIONS, "status", "actions"))
        .unionByName(_series(mart_row_count(mart), MART_ROWS, None, "rows"))
    )


HISTORY_SERIES = (
    *[(PIPELINE_RUNS, s) for s in RUN_STATES],
    (QUALITY_FAILURES, None),
    *[(HEALING_ACTIONS, s) for s in ACTION_STATES],
)


def metric_history(
    spark: SparkSession,
    run_log: DataFrame,
    check_results: DataFrame,
    healing_actions: DataFrame,
    step: timedelta = SCRAPE_STEP,
) -> DataFrame:
    """The nine log-derived gauges on a regular time grid (ts, metric, status, value).

    Each log row is assigned to the first grid point at or after its time and
    counted there; a running sum per series then gives "rows with time <= ts". The
    latest finished attempt at each point is a running ``max`` of a struct ordered by
    (finish time, id). The grid spans the earliest to the latest log time, floored
    and ceiled to the step, and is generated with ``spark.range`` across partitions.

    Running values are computed as a blocked prefix scan: inside blocks of
    ``GRID_BLOCK`` grid points (windows partitioned by series and block), plus a
    carry from all earlier blocks computed over one row per block. No window spans
    the whole grid, so a long history at a fine step spreads over many tasks.
    """
    step_us = int(step.total_seconds() * 1_000_000)
    point = F.ceil(F.unix_micros(F.col("t")) / F.lit(step_us)).cast("long")

    events = (
        run_log.where(F.col("status").isin(*RUN_STATES))
        .select(F.lit(PIPELINE_RUNS).alias("metric"), "status", F.col("started_at").alias("t"))
        .unionByName(
            check_results.where(F.col("status") == FAIL).select(
                F.lit(QUALITY_FAILURES).alias("metric"),
                F.lit(None).cast("string").alias("status"),
                F.col("created_at").alias("t"),
            )
        )
        .unionByName(
            healing_actions.where(F.col("status").isin(*ACTION_STATES)).select(
                F.lit(HEALING_ACTIONS).alias("metric"), "status", F.col("created_at").alias("t")
            )
        )
    )
    counts = events.groupBy("metric", "status", point.alias("g")).agg(F.count(F.lit(1)).alias("n"))

    finished = (
        run_log.where(F.col("status").isin(*TERMINAL_STATES))
        .select(
            F.ceil(F.unix_micros("started_at") / F.lit(step_us)).cast("long").alias("g"),
            F.struct(_latest_order().alias("order"), "records_in", "records_out").alias("r"),
        )
        .groupBy("g")
        .agg(F.max("r").alias("r"))
    )

    times = (
        run_log.select(F.col("started_at").alias("t"))
        .unionByName(check_results.select(F.col("created_at").alias("t")))
        .unionByName(healing_actions.select(F.col("created_at").alias("t")))
    )
    bounds = times.agg(
        F.floor(F.min(F.unix_micros("t")) / F.lit(step_us)).cast("long").alias("lo"),
        F.ceil(F.max(F.unix_micros("t")) / F.lit(step_us)).cast("long").alias("hi"),
    ).first()
    if bounds.lo is None:
        return spark.createDataFrame([], "ts timestamp, metric string, status string, value double")

    span = bounds.hi - bounds.lo + 1
    blocks = (span + GRID_BLOCK - 1) // GRID_BLOCK
    grid = spark.range(bounds.lo, bounds.hi + 1).withColumnRenamed("id", "g")
    block_of = ((F.col("g") - F.lit(bounds.lo)) / F.lit(GRID_BLOCK)).cast("long")
    block_ids = spark.range(0, blocks).withColumnRenamed("id", "block")
    series = F.array(
        *[
            F.struct(F.lit(m).alias("metric"), F.lit(s).cast("string").alias("status"))
            for m, s in HISTORY_SERIES
        ]
    )
    in_block = ["metric", "status", "block"]

    # Counts: running sum inside each block of grid points, plus the total of all
    # earlier blocks (a prefix over one row per block), so no window spans the grid.
    sparse = counts.withColumn("block", block_of)
    block_totals = block_ids.select("block", F.explode(series).alias("s")).select("block", "s.metric", "s.status")
    block_totals = block_totals.join(
        sparse.groupBy(*in_block).agg(F.sum("n").alias("bn")), in_block_keys(block_totals, sparse), "left"
    ).select(block_totals.block, block_totals.metric, block_totals.status, F.coalesce("bn", F.lit(0)).alias("bn"))
    before = Window.partitionBy("metric", "status").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carries = block_totals.select(*in_block, F.coalesce(F.sum("bn").over(before), F.lit(0)).alias("carry"))

    grid_series = (
        grid.select("g", F.explode(series).alias("s"))
        .select("g", "s.metric", "s.status")
        .withColumn("block", block_of)
    )
    joined = grid_series.join(
        sparse,
        (grid_series.g == sparse.g)
        & (grid_series.metric == sparse.metric)
        & grid_series.status.eqNullSafe(sparse.status),
        "left",
    ).select(
        grid_series.g, grid_series.metric, grid_series.status, grid_series.block,
        F.coalesce(sparse.n, F.lit(0)).alias("n"),
    )
    joined = joined.join(carries, in_block_keys(joined, carries)).select(
        joined.g, joined.metric, joined.status, joined.block, joined.n, carries.carry
    )
    running = Window.partitionBy(*in_block).orderBy("g").rowsBetween(Window.unboundedPreceding, 0)
    counted = joined.select(
        "g", "metric", "status", (F.col("carry") + F.sum("n").over(running)).cast("double").alias("value")
    )

    # Latest finished attempt: the same blocked prefix, with max instead of sum.
    finished_blocks = finished.withColumn("block", block_of)
    block_max = block_ids.join(
        finished_blocks.groupBy("block").agg(F.max("r").alias("br")), "block", "left"
    )
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    latest_carry = block_max.select("block", F.max("br").over(earlier).alias("carry"))
    within = Window.partitionBy("block").orderBy("g").rowsBetween(Window.unboundedPreceding, 0)
    latest = (
        grid.withColumn("block", block_of)
        .join(finished_blocks.select("g", "r"), "g", "left")
        .join(latest_carry, "block")
        .select("g", F.greatest(F.col("carry"), F.max("r").over(within)).alias("r"))
    )
    records = latest.select(
        "g",
        F.explode(
            F.array(
                F.struct(
                    F.lit(LAST_RECORDS_IN).alias("metric"),
                    F.coalesce("r.records_in", F.lit(0)).cast("double").alias("value"),
                ),
                F.struct(
                    F.lit(LAST_RECORDS_OUT).alias("metric"),
                    F.coalesce("r.records_out", F.lit(0)).cast("double").alias("value"),
                ),
            )
        ).alias("x"),
    ).select("g", "x.metric", F.lit(None).cast("string").alias("status"), "x.value")

    return counted.unionByName(records).select(
        F.timestamp_micros(F.col("g") * F.lit(step_us)).alias("ts"), "metric", "status", "value"
    )


def in_block_keys(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on (metric, status, block), with a null status matching null."""
    return (
        (left.metric == right.metric)
        & left.status.eqNullSafe(right.status)
        & (left.block == right.block)
    )


def distinct_samples(samples: DataFrame) -> DataFrame:
    """Drop exact repeated scrapes: one row per (instance, metric, status, ts)."""
    return samples.dropDuplicates(["instance", "metric", "status", "ts"])


def metric_time_range(samples: DataFrame, as_of: datetime, window: timedelta = VIEW_RANGE) -> DataFrame:
    """Samples with as_of - window <= ts <= as_of, unchanged (repeats and nulls kept)."""
    return samples.where(F.col("ts").between(_ts(as_of - window), _ts(as_of)))


def retained_samples(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Samples still inside the seven-day retention window at ``as_of``."""
    return metric_time_range(samples, as_of, RETENTION)


def metric_last_not_null(samples: DataFrame, as_of: datetime, window: timedelta = VIEW_RANGE) -> DataFrame:
    """Latest non-null sample per series (instance, metric, status) in the viewed range."""
    in_range = metric_time_range(samples, as_of, window).where(F.col("value").isNotNull())
    latest = in_range.groupBy("instance", "metric", "status").agg(
        F.max_by(F.struct("ts", "value"), "ts").alias("s")
    )
    return latest.select("instance", "metric", "status", "s.ts", "s.value")


def metric_threshold_state(samples: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Each quality-failure sample with its colour: green below 1, red from 1."""
    qf = distinct_samples(samples.where(F.col("metric") == QUALITY_FAILURES))
    state = F.when(F.col("value") < threshold, "green").when(F.col("value") >= threshold, "red")
    return qf.select("instance", "ts", "value", state.alias("state"))


SAMPLE_BLOCK_SECONDS = 86_400


def _sample_block(block_seconds: int) -> Column:
    return F.floor(F.unix_micros("ts") / F.lit(block_seconds * 1_000_000)).cast("long")


def health_signals(samples: DataFrame, block_seconds: int = SAMPLE_BLOCK_SECONDS) -> DataFrame:
    """Per scrape (instance, ts), the four documented health verdicts.

    failures_ok: quality failures are 0 or equal to the previous non-null value of
    that series; records_in_ok: last records in > 100; records_out_ok: last records
    out > 0; mart_ok: mart rows > 0. A missing or null sample gives a null verdict.

    The previous non-null value is looked up blockwise: inside each (instance, day)
    by a window, and across days from the last non-null value of earlier days (one
    row per block), so no window holds all samples of an exporter.
    """
    def value_of(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(metric)

    scrapes = (
        samples.groupBy("instance", "ts")
        .agg(value_of(QUALITY_FAILURES), value_of(LAST_RECORDS_IN), value_of(LAST_RECORDS_OUT), value_of(MART_ROWS))
        .withColumn("block", _sample_block(block_seconds))
    )
    qf = F.col(QUALITY_FAILURES)
    block_last = scrapes.where(qf.isNotNull()).groupBy("instance", "block").agg(
        F.max_by(qf, "ts").alias("block_last")
    )
    earlier = Window.partitionBy("instance").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Each block's carry: the last non-null value of the nearest earlier block having one.
    carried = (
        scrapes.select("instance", "block").distinct()
        .join(block_last, ["instance", "block"], "left")
        .select("instance", "block", F.last("block_last", ignorenulls=True).over(earlier).alias("carry"))
    )
    before = Window.partitionBy("instance", "block").orderBy("ts").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.coalesce(F.last(qf, ignorenulls=True).over(before), F.col("carry"))
    marked = scrapes.join(carried, ["instance", "block"]).withColumn("previous", prev)
    previous = F.col("previous")
    return marked.select(
        "instance",
        "ts",
        F.when(qf.isNull(), F.lit(None).cast("boolean"))
        .when(qf == 0, F.lit(True))
        .when(previous.isNull(), F.lit(None).cast("boolean"))
        .otherwise(qf == previous)
        .alias("failures_ok"),
        (F.col(LAST_RECORDS_IN) > 100).alias("records_in_ok"),
        (F.col(LAST_RECORDS_OUT) > 0).alias("records_out_ok"),
        (F.col(MART_ROWS) > 0).alias("mart_ok"),
    )


def scrape_gaps(samples: DataFrame, tolerance: float = 1.5, block_seconds: int = SAMPLE_BLOCK_SECONDS) -> DataFrame:
    """Missed scrapes per exporter: gaps longer than ``tolerance`` x its median gap.

    The previous scrape time is found blockwise (a window per exporter and day, and
    the last time of the nearest earlier day for a day's first scrape); the median
    gap per exporter is an exact ``percentile`` aggregate.
    """
    times = samples.select("instance", "ts").distinct().withColumn("block", _sample_block(block_seconds))
    block_last = times.groupBy("instance", "block").agg(F.max("ts").alias("block_last"))
    earlier = Window.partitionBy("instance").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carries = block_last.select("instance", "block", F.max("block_last").over(earlier).alias("carry"))
    inside = Window.partitionBy("instance", "block").orderBy("ts")
    gaps = (
        times.join(carries, ["instance", "block"])
        .withColumn("gap_start", F.coalesce(F.lag("ts").over(inside), F.col("carry")))
        .where(F.col("gap_start").isNotNull())
        .select("instance", "gap_start", F.col("ts").alias("gap_end"),
                seconds_between("ts", "gap_start").alias("gap"))
    )
    steps = gaps.groupBy("instance").agg(
        F.percentile("gap", 0.5).alias("step"), F.count(F.lit(1)).alias("n")
    ).where(F.col("n") >= 2)
    return (
        gaps.join(steps, "instance")
        .where(F.col("gap") > F.col("step") * tolerance)
        .select(
            "instance",
            "gap_start",
            "gap_end",
            (F.floor(F.col("gap") / F.col("step") + 0.5) - 1).cast("long").alias("missed"),
        )
    )


# DuckDB queries stating the expected results, used by the tests.
RUNS_BY_STATUS_SQL = """
SELECT s.status, (SELECT count(*) FROM run_log r WHERE r.status = s.status) AS runs
FROM (VALUES ('running'), ('success'), ('failed')) s(status)
"""

HEALING_BY_STATUS_SQL = """
SELECT s.status, (SELECT count(*) FROM healing_actions r WHERE r.status = s.status) AS actions
FROM (VALUES ('success'), ('skipped'), ('failed')) s(status)
"""

QUALITY_FAILURES_SQL = "SELECT count(*) FILTER (WHERE status = 'fail') FROM check_results"

MART_ROW_COUNT_SQL = "SELECT count(*) FROM daily_sales_mart"

LATEST_RUN_COUNTS_SQL = """
SELECT coalesce(max(records_in), 0), coalesce(max(records_out), 0) FROM (
  SELECT coalesce(records_in, 0) AS records_in, coalesce(records_out, 0) AS records_out
  FROM run_log WHERE status IN ('success', 'failed')
  ORDER BY coalesce(finished_at, started_at) DESC, id DESC LIMIT 1)
"""

METRICS_SNAPSHOT_SQL = f"""
SELECT 'pipeline_runs_total', status, CAST(runs AS DOUBLE) FROM ({RUNS_BY_STATUS_SQL})
UNION ALL SELECT 'last_records_in', NULL, CAST(a AS DOUBLE) FROM ({LATEST_RUN_COUNTS_SQL}) t(a, b)
UNION ALL SELECT 'last_records_out', NULL, CAST(b AS DOUBLE) FROM ({LATEST_RUN_COUNTS_SQL}) t(a, b)
UNION ALL SELECT 'quality_failures_total', NULL, CAST(n AS DOUBLE) FROM ({QUALITY_FAILURES_SQL}) t(n)
UNION ALL SELECT 'healing_actions_total', status, CAST(actions AS DOUBLE) FROM ({HEALING_BY_STATUS_SQL})
UNION ALL SELECT 'mart_daily_sales_rows', NULL, CAST(n AS DOUBLE) FROM ({MART_ROW_COUNT_SQL}) t(n)
"""

METRIC_HISTORY_HOURLY_SQL = """
WITH times AS (
  SELECT started_at AS t FROM run_log UNION ALL SELECT created_at FROM check_results
  UNION ALL SELECT created_at FROM healing_actions),
b AS (SELECT CAST(floor(min(epoch_us(t)) / 3600e6) AS BIGINT) AS lo,
             CAST(ceil(max(epoch_us(t)) / 3600e6) AS BIGINT) AS hi FROM times),
grid AS (SELECT r.g FROM b, range(b.lo, b.hi + 1) r(g)),
ev AS (
  SELECT 'pipeline_runs_total' AS metric, status, epoch_us(started_at) AS t FROM run_log
  WHERE status IN ('running', 'success', 'failed')
  UNION ALL SELECT 'quality_failures_total', NULL, epoch_us(created_at) FROM check_results
  WHERE status = 'fail'
  UNION ALL SELECT 'healing_actions_total', status, epoch_us(created_at) FROM healing_actions
  WHERE status IN ('success', 'skipped', 'failed')),
series AS (SELECT * FROM (VALUES ('pipeline_runs_total', 'running'), ('pipeline_runs_total', 'success'),
  ('pipeline_runs_total', 'failed'), ('quality_failures_total', NULL), ('healing_actions_total', 'success'),
  ('healing_actions_total', 'skipped'), ('healing_actions_total', 'failed')) s(metric, status)),
bucketed AS (SELECT metric, status, CAST(ceil(t / 3600e6) AS BIGINT) AS g, count(*) AS n FROM ev GROUP BY ALL),
counts AS (
  SELECT grid.g, series.metric, series.status,
         sum(coalesce(bucketed.n, 0)) OVER (PARTITION BY series.metric, series.status ORDER BY grid.g) AS v
  FROM grid CROSS JOIN series
  LEFT JOIN bucketed ON bucketed.g = grid.g AND bucketed.metric = series.metric
                     AND bucketed.status IS NOT DISTINCT FROM series.status),
fin AS (SELECT id, epoch_us(started_at) AS s, coalesce(finished_at, started_at) AS o,
               coalesce(records_in, 0) AS ri, coalesce(records_out, 0) AS ro
        FROM run_log WHERE status IN ('success', 'failed')),
rec AS (
  SELECT grid.g,
         coalesce((SELECT ri FROM fin WHERE fin.s <= grid.g * 3600e6 ORDER BY o DESC, id DESC LIMIT 1), 0) AS ri,
         coalesce((SELECT ro FROM fin WHERE fin.s <= grid.g * 3600e6 ORDER BY o DESC, id DESC LIMIT 1), 0) AS ro
  FROM grid)
SELECT make_timestamptz(g * 3600000000), metric, status, CAST(v AS DOUBLE) FROM counts
UNION ALL SELECT make_timestamptz(g * 3600000000), 'last_records_in', NULL, CAST(ri AS DOUBLE) FROM rec
UNION ALL SELECT make_timestamptz(g * 3600000000), 'last_records_out', NULL, CAST(ro AS DOUBLE) FROM rec
"""

METRIC_TIME_RANGE_SQL = """
SELECT ts, instance, metric, status, value FROM metric_samples
WHERE ts BETWEEN TIMESTAMPTZ '2026-06-30 18:00:00+00' AND TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

METRIC_LAST_NOT_NULL_SQL = f"""
SELECT instance, metric, status, max(ts), arg_max(value, ts)
FROM ({METRIC_TIME_RANGE_SQL}) r WHERE value IS NOT NULL GROUP BY instance, metric, status
"""

METRIC_THRESHOLD_STATE_SQL = """
SELECT DISTINCT instance, ts, value,
       CASE WHEN value < 1 THEN 'green' WHEN value >= 1 THEN 'red' END
FROM metric_samples WHERE metric = 'quality_failures_total'
"""

HEALTH_SIGNALS_SQL = """
WITH s AS (SELECT DISTINCT * FROM metric_samples),
p AS (
  SELECT instance, ts,
         max(value) FILTER (WHERE metric = 'quality_failures_total') AS qf,
         max(value) FILTER (WHERE metric = 'last_records_in') AS ri,
         max(value) FILTER (WHERE metric = 'last_records_out') AS ro,
         max(value) FILTER (WHERE metric = 'mart_daily_sales_rows') AS mr
  FROM s GROUP BY instance, ts),
w AS (SELECT *, last_value(qf IGNORE NULLS) OVER (PARTITION BY instance ORDER BY ts
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM p)
SELECT instance, ts,
       CASE WHEN qf IS NULL THEN NULL WHEN qf = 0 THEN true WHEN prev IS NULL THEN NULL ELSE qf = prev END,
       ri > 100, ro > 0, mr > 0
FROM w
"""

SCRAPE_GAPS_SQL = """
WITH t AS (SELECT DISTINCT instance, ts FROM metric_samples),
g AS (SELECT instance, lag(ts) OVER (PARTITION BY instance ORDER BY ts) AS a, ts AS b FROM t),
d AS (SELECT instance, a, b, (epoch_us(b) - epoch_us(a)) / 1e6 AS gap FROM g WHERE a IS NOT NULL),
m AS (SELECT instance, median(gap) AS step, count(*) AS n FROM d GROUP BY instance)
SELECT d.instance, a, b, CAST(floor(gap / step + 0.5) - 1 AS BIGINT)
FROM d JOIN m USING (instance) WHERE n >= 2 AND gap > 1.5 * step
"""

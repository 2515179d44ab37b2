"""Structured Streaming versions of the refinement, healing, alerting and metric jobs.

Inputs are folders of Parquet files read as file streams with a fixed schema. By
default each query runs with ``availableNow`` (process what has landed, in batches,
then stop), which is how a scheduled deployment drives it; pass another trigger for
a continuously running query. Every sink is keyed by batch id or by run, so a batch
replayed after a restart overwrites its own output instead of adding to it.

No watermark is used: every row counts however late it arrives, so per-order and
per-group state is kept for good (it is one small row per key).
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from runledger.functions.columns import FAIL, RUNNING, SUCCESS, TERMINAL_STATES, positive_amount, survivor_rank
from runledger.operators.healing import (
    DEFAULT_ACTIONS,
    MANUAL_REVIEW_PREFIX,
    action_mapping,
    handled_runs,
    plan_actions,
)
from runledger.operators.metrics import (
    ACTION_STATES,
    HEALING_ACTIONS,
    LAST_RECORDS_IN,
    LAST_RECORDS_OUT,
    MART_ROWS,
    PIPELINE_RUNS,
    QUALITY_FAILURES,
    RUN_STATES,
)
from runledger.operators.refine import daily_totals
from runledger.plans.healing import HEALER_MODES_ON, record_actions
from runledger.plans.refinement import DEFAULT_DAG_ID, clear_failed_runs, refine_runs
from runledger.session import STATE_ON_DISK, settings
from runledger.sources.schemas import BRONZE_SALES, QUALITY_ALERTS
from runledger.sources.store import Warehouse
from runledger.sources.tables import empty_table, read_parquet

DEFAULT_TRIGGER = {"availableNow": True}
#: One row per order is kept for good. Spark's default store would hold all of them on the heap of the executors;
#: this one keeps them on disk. Each shuffle partition has a store, which gathers at most two buffers of new rows.
ORDER_STATE = STATE_ON_DISK | {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.maxWriteBufferNumber": "2",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SURVIVOR_COLUMNS = ("customer_id", "sale_date", "amount", "quantity", "country", "received_at")
SURVIVORS = StructType(
    [BRONZE_SALES["run_id"], BRONZE_SALES["order_id"], *[BRONZE_SALES[c] for c in SURVIVOR_COLUMNS]]
)


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a folder of Parquet files, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(writer, trigger: dict | None) -> StreamingQuery:
    query = writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _checkpoint(store: Warehouse, name: str) -> str:
    return store.path(f"_streams/{name}/checkpoint")


# ----- per-order dedup with state -----------------------------------------------------


def survivors_stream(sales: DataFrame) -> DataFrame:
    """Streaming per-(run_id, order_id) survivor: a stateful ``min`` over the sort key.

    In update mode each batch emits the orders whose survivor changed; the state
    store holds one row per order, with no time bound.
    """
    payload = F.struct(*SURVIVOR_COLUMNS)
    best = sales.groupBy("run_id", "order_id").agg(
        F.min(F.struct(survivor_rank().alias("rank"), payload.alias("row"))).alias("best")
    )
    return best.select("run_id", "order_id", *[F.col(f"best.row.{c}").alias(c) for c in SURVIVOR_COLUMNS])


def _latest_changes(changes: DataFrame) -> DataFrame:
    """Latest version of each order from the changes of all batches (batch_id)."""
    latest = changes.groupBy("run_id", "order_id").agg(F.max_by(F.struct(*SURVIVOR_COLUMNS), "batch_id").alias("r"))
    return latest.select("run_id", "order_id", *[F.col(f"r.{c}").alias(c) for c in SURVIVOR_COLUMNS])


def stream_dedup_orders(store: Warehouse, sales: DataFrame, trigger: dict | None = None) -> DataFrame:
    """Deduplicate a sales stream per run and order; returns the final survivors.

    Each batch's changed survivors go to ``dedup_changes/batch_id=<n>`` (replaced on
    replay); the result is the latest version of every order.
    """
    out = store.path("dedup_changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    with settings(store.spark, ORDER_STATE):
        _run(
            survivors_stream(sales).writeStream.outputMode("update")
            .option("checkpointLocation", _checkpoint(store, "dedup"))
            .foreachBatch(write),
            trigger,
        )
    changes = read_parquet(store.spark, [out], StructType([*SURVIVORS.fields, StructField("batch_id", LongType())]))
    return _latest_changes(changes).select(
        "run_id", "order_id", "customer_id", "sale_date", "amount", "quantity", "country"
    )


def stream_daily_sales(store: Warehouse, sales: DataFrame, trigger: dict | None = None) -> DataFrame:
    """Keep per-run daily totals current as sales stream in; returns the final totals.

    Each batch keeps its changed survivors and then the totals of the runs they touch, recomputed from the
    latest survivors of these runs. A run's totals are those of the last batch that touched it. A batch adds a
    few files however many runs it touches, and replaying it reproduces the same survivors and totals.
    """
    totals_path = store.path("totals_by_batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.checkpoint()
        touched = changed.select("run_id").distinct().checkpoint()
        store.keep_batch("changed_survivors", changed, batch_id)
        survivors = _latest_changes(store.kept("changed_survivors", SURVIVORS, touched))
        totals = daily_totals(survivors.where(positive_amount("amount")))
        # A row without totals tells that the run was touched, also when it has no day left.
        totals.unionByName(touched, allowMissingColumns=True).write.mode("overwrite").parquet(
            f"{totals_path}/batch_id={batch_id}"
        )

    with settings(store.spark, ORDER_STATE):
        _run(
            survivors_stream(sales).writeStream.outputMode("update")
            .option("checkpointLocation", _checkpoint(store, "daily_sales"))
            .foreachBatch(write),
            trigger,
        )
    fields = daily_totals(empty_table(store.spark, SURVIVORS)).schema.fields
    totals = read_parquet(store.spark, [totals_path], StructType([*fields, StructField("batch_id", LongType())]))
    last = totals.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
    return totals.where(F.col("total_orders").isNotNull()).join(last, ["run_id", "batch_id"], "left_semi").select(
        "run_id", "sale_date", "total_orders", "total_amount", "avg_amount"
    )


# ----- refinement per arriving run --------------------------------------------------


def stream_refine_runs(
    store: Warehouse,
    sales: DataFrame,
    dag_id: str = DEFAULT_DAG_ID,
    trigger: dict | None = None,
    clock: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Refine each run as its rows arrive, and again when later rows for it arrive.

    Each batch keeps its rows in a few files (replaced on replay), then refines the
    touched runs on all their rows so far with the batch refinement job. A run that
    later rows make invalid loses its earlier bronze and silver rows. Rows are kept in
    folders by groups of runs, and a batch reads only those of the runs it touches. A batch repeated after a crash
    replaces its own log rows and layers, so no attempt is lost or counted twice.
    Returns one row per run with its latest outcome and attempts.
    """
    clock = clock or (lambda: datetime.now(timezone.utc))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.keep_batch("landed_sales", batch, batch_id)
        touched = batch.select("run_id").distinct().checkpoint()
        rows = store.kept("landed_sales", BRONZE_SALES, touched).drop("batch_id").checkpoint()
        clear_failed_runs(store, refine_runs(store, rows, clock(), dag_id, batch=f"refine-{batch_id}"))

    _run(
        sales.writeStream.option("checkpointLocation", _checkpoint(store, "refine")).foreachBatch(write),
        trigger,
    )
    log = store.read("run_log")
    per_run = log.groupBy("run_id").agg(
        F.count_if(F.col("status") == RUNNING).alias("attempts"),
        F.max_by(
            F.struct("status", "records_in", "records_out"),
            F.when(F.col("status").isin(*TERMINAL_STATES), F.col("id")),
        ).alias("t"),
    )
    return per_run.select(
        "run_id", "t.status", "t.records_in", "t.records_out", F.col("attempts").cast("long")
    )


# ----- alerts and healing from the check log -------------------------------------------


def alert_action(check_name: Column) -> Column:
    """The action the healer would record for a failed check."""
    expr = F.concat(F.lit(MANUAL_REVIEW_PREFIX), check_name)
    for name, action, _ in reversed(DEFAULT_ACTIONS):
        expr = F.when(check_name == name, F.lit(action)).otherwise(expr)
    return expr


def stream_quality_alerts(store: Warehouse, checks: DataFrame, trigger: dict | None = None) -> DataFrame:
    """One alert per failed check row as results arrive, appended to an alert table.

    A plain stateless stream into a file sink: the sink's commit log makes each
    alert appear exactly once across restarts.
    """
    out = store.path("quality_alerts")
    alerts = checks.where(F.col("status") == FAIL).select(
        "id", "run_id", "check_name", "created_at", alert_action(F.col("check_name")).alias("action_name")
    )
    _run(
        alerts.writeStream.format("parquet").option("path", out)
        .option("checkpointLocation", _checkpoint(store, "alerts")),
        trigger,
    )
    return read_parquet(store.spark, [out], QUALITY_ALERTS)


def stream_healing(
    store: Warehouse,
    checks: DataFrame,
    read_checks: Callable[[], DataFrame],
    mode: str = "passive",
    trigger: dict | None = None,
    clock: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Heal pending runs as check results arrive, unless the mode switches it off.

    Each batch names runs; those still pending (checked against a fresh read of the
    action log, which includes this job's own appends) are healed on all their
    failure rows in the check table, which ``read_checks`` opens anew for each batch. The pending test makes a replayed batch a no-op
    for runs it already healed. There is no ten-run limit: a run passed over would
    never be named again. Returns the actions this job appended.
    """
    if mode not in HEALER_MODES_ON:
        return store.spark.createDataFrame([], "run_id string, action_name string, status string")
    clock = clock or (lambda: datetime.now(timezone.utc))
    mapping = action_mapping(store.spark)

    def heal(batch: DataFrame, batch_id: int) -> None:
        named = batch.select("run_id").distinct()
        pending = named.join(handled_runs(store.read("healing_actions")), "run_id", "left_anti")
        planned = plan_actions(pending, read_checks(), mapping).where(F.col("status") == SUCCESS).checkpoint()
        record_actions(store, planned, clock())

    _run(
        checks.writeStream.option("checkpointLocation", _checkpoint(store, "healing")).foreachBatch(heal),
        trigger,
    )
    return store.appended("healing_actions").select("run_id", "action_name", "status")


# ----- gauges from the three logs -----------------------------------------------------


def metric_events(run_log: DataFrame, check_results: DataFrame, healing_actions: DataFrame) -> DataFrame:
    """Log rows as gauge events (metric, status, latest); unknown states are dropped."""
    finished = F.struct(
        F.coalesce("finished_at", "started_at").alias("at"), "id", "records_in", "records_out"
    )
    runs = run_log.where(F.col("status").isin(*RUN_STATES)).select(
        F.lit(PIPELINE_RUNS).alias("metric"),
        "status",
        F.when(F.col("status").isin(*TERMINAL_STATES), finished).alias("latest"),
    )
    fails = check_results.where(F.col("status") == FAIL).select(
        F.lit(QUALITY_FAILURES).alias("metric"), F.lit(None).cast("string").alias("status"),
        F.lit(None).cast(runs.schema["latest"].dataType).alias("latest"),
    )
    acts = healing_actions.where(F.col("status").isin(*ACTION_STATES)).select(
        F.lit(HEALING_ACTIONS).alias("metric"), "status",
        F.lit(None).cast(runs.schema["latest"].dataType).alias("latest"),
    )
    return runs.unionByName(fails).unionByName(acts)


SNAPSHOT_SERIES = (
    *[(PIPELINE_RUNS, s) for s in RUN_STATES],
    (QUALITY_FAILURES, None),
    *[(HEALING_ACTIONS, s) for s in ACTION_STATES],
)


def stream_metrics(
    store: Warehouse,
    run_log: DataFrame,
    check_results: DataFrame,
    healing_actions: DataFrame,
    trigger: dict | None = None,
    clock: Callable[[], datetime] | None = None,
) -> DataFrame:
    """Keep the ten gauges current from the three log streams; store a snapshot per batch.

    A streaming aggregation counts events per series and keeps the latest finished
    attempt; each batch zero-fills absent series, adds the mart's size (batch read)
    and writes ``snapshots/batch_id=<n>`` with its time, replaced on replay. Returns
    the last snapshot (metric, status, value).
    """
    spark = store.spark
    out = store.path("metric_snapshots")
    clock = clock or (lambda: datetime.now(timezone.utc))
    counts = metric_events(run_log, check_results, healing_actions).groupBy("metric", "status").agg(
        F.count(F.lit(1)).alias("n"), F.max("latest").alias("latest")
    )
    series = spark.createDataFrame(list(SNAPSHOT_SERIES), "metric string, status string")

    def snapshot(batch: DataFrame, batch_id: int) -> None:
        current = batch.checkpoint()
        filled = series.join(
            current, (series.metric == current.metric) & series.status.eqNullSafe(current.status), "left"
        ).select(series.metric, series.status, F.coalesce(current.n, F.lit(0)).cast("double").alias("value"))
        latest = current.agg(F.max("latest").alias("l"))
        records = latest.select(
            F.explode(F.array(
                F.struct(F.lit(LAST_RECORDS_IN).alias("metric"),
                         F.coalesce("l.records_in", F.lit(0)).cast("double").alias("value")),
                F.struct(F.lit(LAST_RECORDS_OUT).alias("metric"),
                         F.coalesce("l.records_out", F.lit(0)).cast("double").alias("value")),
            )).alias("x")
        ).select("x.metric", F.lit(None).cast("string").alias("status"), "x.value")
        mart = store.read("daily_sales_mart").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit(MART_ROWS).alias("metric"), F.lit(None).cast("string").alias("status"), "value"
        )
        rows = filled.unionByName(records).unionByName(mart).withColumn("ts", F.lit(clock()).cast("timestamp"))
        rows.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    _run(
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", _checkpoint(store, "metrics"))
        .foreachBatch(snapshot),
        trigger,
    )
    if not store.exists(out):  # no file has arrived yet: all series are 0
        snapshot(spark.createDataFrame([], counts.schema), 0)
    snapshots = spark.read.parquet(out)
    last = snapshots.agg(F.max("batch_id")).first()[0]
    return snapshots.where(F.col("batch_id") == last).select("metric", "status", "value")


def new_stream_store(spark: SparkSession, history: dict | None = None) -> Warehouse:
    """A fresh warehouse folder for a streaming job (state, checkpoints and outputs)."""
    return Warehouse.in_shared_folder(spark, history)



# DuckDB queries stating the expected results, used by the tests.
STREAM_QUALITY_ALERTS_SQL = """
SELECT id, run_id, check_name, created_at,
       CASE check_name WHEN 'gold_has_rows' THEN 'gold_table_refresh_required'
                       WHEN 'bronze_min_records' THEN 'source_volume_alert'
                       ELSE 'manual_review_' || check_name END
FROM check_results WHERE status = 'fail'
"""

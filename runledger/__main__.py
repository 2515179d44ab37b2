"""Command line for scheduled runs: ``spark-submit runledger/__main__.py <command> ...``.

Commands
  refine   --sales PATH --warehouse PATH [--dag-id ID]   refine every run of a sales folder
  resume   --sales PATH --warehouse PATH [--dag-id ID]   refine only runs never finished
  heal     --warehouse PATH [--mode passive|active|off]  one healing sweep of ten runs
  drain    --warehouse PATH                              sweep until nothing is pending
  metrics  --warehouse PATH --out PATH                   append a timestamped gauge snapshot

The shared checkpoint folder comes from the session (spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from runledger.operators.metrics import metrics_snapshot
from runledger.plans import healing, refinement
from runledger.session import configure
from runledger.sources.schemas import BRONZE_SALES
from runledger.sources.store import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="runledger")
    parser.add_argument("command", choices=["refine", "resume", "heal", "drain", "metrics"])
    parser.add_argument("--warehouse", required=True)
    parser.add_argument("--sales")
    parser.add_argument("--dag-id", default=refinement.DEFAULT_DAG_ID)
    parser.add_argument("--mode", default="passive")
    parser.add_argument("--out")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"runledger-{args.command}")).getOrCreate()
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    store = Warehouse(spark, args.warehouse)
    now = datetime.now(timezone.utc)

    if args.command in ("refine", "resume"):
        if not args.sales:
            parser.error("--sales is required")
        sales = spark.read.schema(BRONZE_SALES).parquet(args.sales)
        job = refinement.refine_runs if args.command == "refine" else refinement.resume_unprocessed_runs
        job(store, sales, now, args.dag_id).groupBy("status").count().show()
    elif args.command == "heal":
        result = healing.heal_if_enabled(store, args.mode, now)
        if result is not None:
            result.show(truncate=False)
    elif args.command == "drain":
        healing.drain_pending_backlog(store, now).groupBy("sweep").count().orderBy("sweep").show()
    elif args.command == "metrics":
        if not args.out:
            parser.error("--out is required")
        snapshot = metrics_snapshot(
            store.read("run_log"), store.read("check_results"),
            store.read("healing_actions"), store.read("daily_sales_mart"),
        )
        snapshot.withColumn("ts", F.lit(now).cast("timestamp")).write.mode("append").parquet(args.out)


if __name__ == "__main__":
    main()

"""The warehouse the jobs write to: per-run sales layers, append-only logs and the mart.

Layout under one root folder (any Hadoop URI, e.g. an object-store bucket):

* ``bronze/sales/run_id=<id>/`` and ``silver/sales/run_id=<id>/``: one folder per run,
  named exactly as ``partitionBy`` escapes partition values, so run ids holding
  ``:``, ``+`` or leading zeros survive. Writing a run replaces that run only.
* ``run_log/``, ``check_results/``, ``healing_actions/``: append-only logs, one folder
  per append, so an append repeated under the same key replaces itself. A log may
  also have earlier history stored elsewhere (for instance the tables of an older
  system); reads return the history and this warehouse's appends together.
* ``daily_sales_mart/``: replaced as a whole; once written here it supersedes any
  earlier location.

Nothing is partitioned by run_id in the logs, so appends stay a handful of files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from runledger.sources.run_files import mounted_folder, write_new_layer
from runledger.sources.schemas import (
    BRONZE_LAYER,
    CHECK_RESULTS,
    DAILY_SALES_MART,
    HEALING_ACTIONS,
    RUN_LOG,
    SILVER_LAYER,
)
from runledger.sources.tables import empty_table, path_exists, read_parquet, remove_folder

LOGS: dict[str, StructType] = {
    "run_log": RUN_LOG,
    "check_results": CHECK_RESULTS,
    "healing_actions": HEALING_ACTIONS,
}
REPLACED: dict[str, StructType] = {"daily_sales_mart": DAILY_SALES_MART}
LAYERS: dict[str, StructType] = {"bronze": BRONZE_LAYER, "silver": SILVER_LAYER}
#: Parts that rows are dealt into by run before a layer is written; adaptive execution joins small ones. Adaptive
#: execution splits a part that is too large, and then each of its runs gets a file per split, so there are many.
RUN_PARTS = 2000
#: Folders that the rows of a stream's batch are dealt over by run.
RUN_GROUPS = 16
#: Runs that are cleared at the same time.
CLEARED_AT_ONCE = 16


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach."
        )
    return folder.rstrip("/")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; a missing column becomes a typed null."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def run_group() -> Column:
    """The folder of a batch that holds a run's rows."""
    return F.pmod(F.xxhash64("run_id"), F.lit(RUN_GROUPS)).cast("int")


def escape_partition_value(spark: SparkSession, value: str) -> str:
    """Escape a partition value exactly as Spark names partition folders."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return utils.escapePathName(value)


class Warehouse:
    """Tables of one deployment under ``root``; see the module docstring for the layout."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: dict[str, Iterable[str]] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = {name: list(paths) for name, paths in (history or {}).items()}

    @classmethod
    def in_shared_folder(
        cls, spark: SparkSession, history: dict[str, Iterable[str]] | None = None
    ) -> Warehouse:
        """A fresh warehouse in its own new folder under the session's shared folder."""
        return cls(spark, f"{shared_folder(spark)}/runledger-{uuid.uuid4().hex}", history)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # ----- logs and mart -------------------------------------------------------------

    def read(self, name: str) -> DataFrame:
        """A log (history plus appends) or the mart, with its declared types."""
        if name in LOGS:
            earlier = [path for path in self.history.get(name, []) if self.exists(path)]
            own = self.appended(name)
            return read_parquet(self.spark, earlier, LOGS[name]).unionByName(own) if earlier else own
        schema = REPLACED[name]
        own = read_parquet(self.spark, [self.path(name)], schema)
        if self.exists(self.path(name)):
            return own
        return read_parquet(self.spark, self.history.get(name, []), schema)

    def appended(self, name: str, key: str | None = None) -> DataFrame:
        """The rows that this warehouse appended to a log (under ``key``), without its earlier history."""
        path = self._append_path(name, key) if key else self.path(name)
        if not self.exists(path):
            return empty_table(self.spark, LOGS[name])
        return self.spark.read.schema(LOGS[name]).option("recursiveFileLookup", "true").parquet(path)

    def _append_path(self, name: str, key: str) -> str:
        return f"{self.path(name)}/append={key}"

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Append rows to a log in one write; columns are conformed to the log's schema.

        Every append has its own folder. With a ``key``, rows appended under the same key before are
        replaced, so a job that names its appends by batch can repeat a batch after a crash.
        """
        folder = self._append_path(name, key or uuid.uuid4().hex)
        conform(rows, LOGS[name]).write.mode("overwrite").parquet(folder)

    def next_id(self, name: str) -> int:
        """One above the greatest id in a log (0 for an empty log)."""
        top = self.read(name).agg(F.max("id")).first()[0]
        return 0 if top is None else int(top) + 1

    def with_new_ids(self, name: str, rows: DataFrame) -> DataFrame:
        """Give rows ids that are unique and above every id already in the log.

        ``monotonically_increasing_id`` is unique across partitions without a shuffle
        or a single-partition step; adding the log's next id keeps new ids above old ones.
        """
        base = self.next_id(name)
        return rows.withColumn("id", F.monotonically_increasing_id() + F.lit(base))

    def append_with_ids(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """``append`` with new ids; rows replaced under the same ``key`` get new ids too."""
        self.append(name, self.with_new_ids(name, rows), key)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace a whole table (the mart); an empty ``rows`` leaves an empty table."""
        conform(rows, REPLACED[name]).write.mode("overwrite").parquet(self.path(name))

    # ----- per-run layers ------------------------------------------------------------

    def layer_path(self, layer: str) -> str:
        return self.path(f"{layer}/sales")

    def write_runs(self, layer: str, rows: DataFrame, run_ids: DataFrame | None = None) -> None:
        """Replace the given runs of a layer, leaving every other run alone.

        ``rows`` carries a ``run_id`` column; each run present replaces its folder
        (dynamic partition overwrite). Rows are gathered by run, so there are few files per
        run, and adaptive execution splits large runs over several tasks. The first write of a layer has
        nothing to replace and takes a faster way on a mounted file system (``run_files``). Runs listed in ``run_ids`` that have no rows
        are cleared too: dynamic overwrite alone would keep their old rows. Passing
        ``run_ids`` evaluates ``rows`` once more to find its runs; a caller that already
        knows its empty runs should call ``clear_runs`` instead.
        """
        schema = LAYERS[layer]
        path = self.layer_path(layer)
        gathered = conform(rows, schema).hint("rebalance", RUN_PARTS, "run_id")
        folder = None if self.exists(path) else mounted_folder(self.spark, path)
        if folder:
            escaped = {code: escape_partition_value(self.spark, chr(code)) for code in range(1, 128)}
            write_new_layer(gathered, folder, escaped)
        else:
            writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("run_id").parquet(path)
        if run_ids is not None:
            present = rows.select("run_id").distinct()
            self.clear_runs(layer, run_ids.select("run_id").join(present, "run_id", "left_anti"))

    def clear_runs(self, layer: str, run_ids: DataFrame) -> None:
        """Leave the given runs of a layer with no rows (their folders hold an empty file).

        Overwriting a run's folder with an empty DataFrame is how Spark replaces it
        with nothing. The run ids are brought to the driver to name the folders; they
        are the runs that produced no rows. Each folder is a small job that mostly waits, so several run at once.
        """
        path = self.layer_path(layer)
        empty_rows = empty_table(self.spark, LAYERS[layer]).drop("run_id")

        def clear(row) -> None:
            folder = f"{path}/run_id={escape_partition_value(self.spark, row.run_id)}"
            if self.exists(folder):
                empty_rows.write.mode("overwrite").parquet(folder)

        if self.exists(path):
            with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
                list(pool.map(clear, run_ids.distinct().toLocalIterator()))

    def read_layer(self, layer: str) -> DataFrame:
        """All runs of a layer; run_id comes back as the exact original string."""
        return read_parquet(self.spark, [self.layer_path(layer)], LAYERS[layer])

    def read_run(self, layer: str, run_id: str) -> DataFrame:
        """One run of a layer, reading only that run's folder (empty if it has none)."""
        path, schema = self.layer_path(layer), LAYERS[layer]
        folder = f"{path}/run_id={escape_partition_value(self.spark, run_id)}"
        if not self.exists(folder):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(folder).select(*schema.fieldNames())

    # ----- what a job keeps until it ends ----------------------------------------------

    @contextmanager
    def kept_for_now(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Store rows that several steps of a job read, and remove them when the steps are done."""
        path = self.path(f"unfinished/{uuid.uuid4().hex}")
        try:
            rows.write.parquet(path)
            yield self.spark.read.schema(rows.schema).parquet(path)
        finally:
            remove_folder(self.spark, path)

    # ----- what the batches of a stream keep for later ones ----------------------------

    def keep_batch(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Keep a batch's rows, dealt by run over a fixed number of folders; a repeated batch replaces its own.

        Batches of a stream run without adaptive execution, which would ignore a hint to rebalance.
        """
        grouped = rows.withColumn("run_group", run_group()).repartition("run_group")
        writer = grouped.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("run_group").parquet(f"{self.path(name)}/batch_id={batch_id}")

    def kept(self, name: str, schema: StructType, runs: DataFrame | None = None) -> DataFrame:
        """Rows of all batches with their ``batch_id``, or those of the given runs, reading only folders that may hold them."""
        dealt = [StructField("batch_id", LongType()), StructField("run_group", IntegerType())]
        rows = read_parquet(self.spark, [self.path(name)], StructType([*schema.fields, *dealt]))
        if runs is not None:
            groups = [row.run_group for row in runs.select(run_group().alias("run_group")).distinct().collect()]
            rows = rows.where(F.col("run_group").isin(groups)).join(runs.select("run_id").distinct(), "run_id", "left_semi")
        return rows.select(*schema.fieldNames(), "batch_id")

    def exists(self, path: str) -> bool:
        """Whether a file or folder exists (one file-system call)."""
        return path_exists(self.spark, path)

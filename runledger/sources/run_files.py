"""First write of a per-run layer on a file system that is mounted on every machine.

Spark's writer sets permissions on each folder, file and checksum file that it makes, and on such a file system each
of these starts a process. A layer of many small runs then takes many times as long as its data needs. Here the tasks
write the files of their runs with Arrow, and the whole layer appears at once when all tasks have ended.
"""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.session import settings

#: Rows of a run that are gathered before they are written as one row group.
ROW_GROUP = 250_000
#: Columns whose values repeat within a run. For others a dictionary costs more time than it saves space.
FEW_VALUES = ["sale_date", "country"]
#: Rows go to Python in batches of a fixed number. Spark would also measure the batch after every row to bound its
#: bytes, which takes as long as the rest of the hand-over; sales rows are short.
BY_ROWS_ONLY = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a mounted file system; None for any other store."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _run_writer(folder: str, escaped: dict[int, str], row_group: int, few_values: list[str]) -> Callable[[Iterator], Iterator]:
    """A task function that writes rows that lie together by run_id, one file per run; it returns no rows."""

    def write(batches: Iterator) -> Iterator:
        import os
        from itertools import groupby

        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq
        from pyspark import TaskContext

        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.parquet"

        def pieces():
            for batch in batches:
                runs, start = pc.run_end_encode(batch.column("run_id")), 0
                rows = batch.drop_columns(["run_id"])
                for run, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                    yield run, rows.slice(start, end - start)
                    start = end

        for run, found in groupby(pieces(), lambda piece: piece[0]):
            place = f"{folder}/run_id={run.translate(escaped) if run else '__HIVE_DEFAULT_PARTITION__'}"
            os.makedirs(place, exist_ok=True)
            # A repeated attempt of the task replaces the file of the one before.
            unfinished = f"{place}/.{name}-{task.taskAttemptId()}"
            file, waiting, n = None, [], 0
            for _, rows in found:
                file = file or pq.ParquetWriter(unfinished, rows.schema, store_schema=False, use_dictionary=few_values)
                waiting.append(rows)
                n += rows.num_rows
                if n >= row_group:
                    file.write_table(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
            if waiting:
                file.write_table(pa.Table.from_batches(waiting))
            file.close()
            os.replace(unfinished, f"{place}/{name}")
        return iter(())

    return write


def write_new_layer(rows: DataFrame, folder: str, escaped: dict[int, str]) -> None:
    """Write ``rows`` as ``run_id=<id>`` folders of a layer that does not exist yet.

    ``escaped`` maps the characters that partition folders may not hold to what stands for them. If a task fails for
    good, or another job has written the layer in the meantime, the call fails and leaves nothing behind.
    """
    parent, name = os.path.split(folder)
    unfinished = f"{parent}/_{name}-{uuid.uuid4().hex}"
    os.makedirs(unfinished)
    try:
        # Run ids often begin alike and are slow to compare. Rows only need to lie together by run, so a hash sorts them.
        by_run = rows.sortWithinPartitions(F.xxhash64("run_id"), "run_id")
        with settings(rows.sparkSession, BY_ROWS_ONLY):
            by_run.mapInArrow(_run_writer(unfinished, escaped, ROW_GROUP, FEW_VALUES), "run_id string").collect()
        os.rename(unfinished, folder)
    except BaseException:
        shutil.rmtree(unfinished, ignore_errors=True)
        raise

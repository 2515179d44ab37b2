"""Typed reads of the standard tables.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
Every read applies the declared schema; a table that does not exist yet reads as
an empty table with the same columns and types instead of failing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from runledger.session import settings
from runledger.sources.schemas import TABLES

#: Tasks that list the folders of a partitioned table. Spark's default is up to 10,000, one per folder, each of
#: which takes longer to start than to list its folder.
LISTING = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, with one call to the path's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has made; nothing happens if it does not exist."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def read_parquet(spark: SparkSession, paths: Iterable[str], schema: StructType) -> DataFrame:
    """Union of the Parquet datasets at ``paths`` that exist, read with ``schema``.

    Missing paths are skipped; if none exists the result is an empty typed table.
    """
    existing = [path for path in paths if path_exists(spark, path)]
    if not existing:
        return empty_table(spark, schema)
    with settings(spark, LISTING):
        return spark.read.schema(schema).parquet(*existing)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one standard table from a folder of tables with its declared schema."""
    return read_parquet(spark, [table_path(folder, name)], TABLES[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]

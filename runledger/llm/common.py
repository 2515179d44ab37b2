"""Helpers shared by the text operators: stored intermediate tables, row tags, words."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.sources.store import shared_folder

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bytes of a word: digits, ASCII letters (lower-cased) and all of non-ASCII UTF-8.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def byte_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


_shipped: set[str] = set()


def ship(spark: SparkSession) -> None:
    """Let Spark hand this package to the Python workers, once per application."""
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    archive = os.path.join(tempfile.mkdtemp(prefix="package-"), f"{os.path.basename(package)}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    Later steps then read one fixed version of it, and a lost executor costs a
    re-read of its part instead of a recomputation of everything before.
    """
    path = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the columns that an operator is about to add, in any letter case."""
    taken = {n.lower() for n in names}
    return df.drop(*[f"`{c}`" if "." in c else c for c in df.columns if c.lower() in taken])


def keeping_columns(docs: DataFrame, choose: Callable[[DataFrame], DataFrame], *used: str) -> DataFrame:
    """The rows of ``docs`` that ``choose`` returns, with all their own columns and values.

    ``choose`` sees the columns that it does not use under other names, so none is taken for one of its own.
    """
    names = [c if c in used else f"_own{i}" for i, c in enumerate(docs.columns)]
    return choose(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def by_bytes(batch: pa.RecordBatch, column: int, most: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``most`` bytes in a text or binary column; a longer value stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes.astype("i8")) // most
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(int(a), int(b - a))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Pure ASCII texts take the faster built-in function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )

"""Fixtures of the text operators' tests."""

import duckdb
import pytest
from text_rows import ODD_TEXTS, store


@pytest.fixture
def odd_docs(spark, tmp_path):
    """Odd texts under repeated and null ids, with extra columns named like operators' own results."""
    rows = [(i if i % 7 else None, t, None, "x", "y", "z") for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "same text here for all", "en", "x", "y", "z")] * 2
    return store(spark, tmp_path, rows)


@pytest.fixture
def no_docs(spark, tmp_path):
    return store(spark, tmp_path, [], name="no-documents")


@pytest.fixture
def duck_small(small_folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{small_folder}/documents.parquet')")
    return con

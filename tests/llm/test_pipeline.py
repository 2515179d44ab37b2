"""Every stage of the pipeline returns whole rows of its input, also for odd ones."""

import pytest
from pyspark.sql import functions as F
from text_rows import store

import corpus_pipeline
from runledger.llm.common import table

KEPT = [s for s in corpus_pipeline.STAGES if s[0] != "packing"]


@pytest.fixture
def noted_docs(spark, small_folder, tmp_path):
    """Documents with made-up columns that have the names of what the operators add."""
    docs = table(spark, small_folder, "documents").limit(60)
    docs = docs.unionByName(docs.limit(5)).unionByName(docs.limit(1).withColumn("text", F.lit(None).cast("string")))
    names = ("score", "hits", "n_links", "kept", "class_id", "held_out")
    return store(spark, tmp_path, [tuple(r) for r in docs.withColumns({n: F.concat(F.lit(n), "doc_id") for n in names}).collect()],
                 docs.withColumns({n: F.lit("") for n in names}).schema)


@pytest.mark.parametrize("name, stage", KEPT)
def test_stage_keeps_values(spark, small_folder, noted_docs, name, stage):
    out = stage(spark, noted_docs, small_folder)
    assert out.columns == noted_docs.columns
    rows, given = out.collect(), {tuple(r) for r in noted_docs.collect()}
    assert rows and all(tuple(r) in given for r in rows)
    if name == "exact_duplicates":
        assert len(rows) == len({r.text for r in rows}) <= 61


def test_stages_on_odd_and_no_rows(spark, small_folder, odd_docs, no_docs):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, no_docs, small_folder).count() == 0, name
        assert stage(spark, odd_docs, small_folder).count() <= odd_docs.count() * (10 if name == "packing" else 1), name


def test_packing_with_clashing_columns(spark):
    from runledger.llm.packing import pack

    pieces = spark.range(40).selectExpr("id as item", "id as shift", "'a' as to", "int(id) * 20 + 1 as length", "1 as bin", "2 as offset")
    packed = pack(pieces)
    assert packed.columns == ["item", "shift", "to", "length", "bin", "sequence_id", "offset"]
    assert {(r.item, r.length, r.bin) for r in packed.collect()} == {(i, i * 20 + 1, 1) for i in range(40)}

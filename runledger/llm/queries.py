"""The text operators applied to the stored tables of a folder.

Every function takes the session and a folder with `documents.parquet` and its
companion tables, works on all rows and whole texts, and returns one row per document,
piece or page with ids and compact digests of the operator's output.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.llm import (
    decontamination,
    exact_dedup,
    language_model,
    licences,
    near_dedup,
    nearest,
    packing,
    periodic,
    quality,
    repeats,
)
from runledger.llm.common import stored, table
from runledger.llm.conversations import repair_conversations
from runledger.llm.main_text import extract_text
from runledger.llm.token_counts import count_tokens


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer's vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of unigram tokens of each document."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")).select("doc_id", "n_tokens")


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of each document under a model of the others."""
    return language_model.score_texts(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    cut = repeats.remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("rest", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the copy of its text that stays."""
    marked = exact_dedup.mark_copies(table(spark, folder, "documents"), digest_all=True)
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1,024 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the benchmark items that it quotes."""
    found = decontamination.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["stop"] - h["start"])
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    scored = quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near-duplicates and its number of links to other texts."""
    return near_dedup.near_copies(table(spark, folder, "documents")).select("doc_id", "class_id", "n_links")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the licences that it names or grants."""
    return licences.find_licences(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """``docs`` as packed pieces with their token ids, the last step before training."""
    pieces = packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    return packing.pack(stored(pieces, "pieces"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of words of each document: their number, the longest one, and digests."""
    found = periodic.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", longest["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start", "top.length", "top.period",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repaired_conversations(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation of ``conversations`` (conv_id), also those without rows."""
    marked, plans, repaired = repair_conversations(rows)
    faults = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")],
    )
    lines = F.sort_array(F.collect_list(F.struct("seq", F.concat_ws(":", "role", "text").alias("line"))))
    texts = repaired.groupBy("conv_id").agg(F.array_join(lines["line"], "\n").alias("all"))
    result = conversations.select("conv_id").distinct()
    for part in (faults, plans.drop("edits"), texts):
        part = part.withColumnRenamed("conv_id", "_id")
        result = result.join(part, result["conv_id"].eqNullSafe(part["_id"]), "left").drop("_id")
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return result.select(
        "conv_id", *[count(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.sha2(F.coalesce("all", F.lit("")), 256).alias("repaired_sha256"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    vectors = table(spark, folder, "embeddings")
    return nearest.search(vectors.where(F.col("vec_id") % 20 == 0), vectors)

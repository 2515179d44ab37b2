"""Exact duplicate texts by progressive refinement: length, then prefix hash, then full hash.

Each step looks only at rows that still share a group after the cheaper step before
it: lengths first, then a hash of the first characters, and the whole content only
for rows that agree on both. Texts are equal when identical after lower-casing A-Z.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import ascii_lower, without

PREFIX_CHARS = 200
ADDED = ["keep_id", "group_size", "kept", "digest", "_row", "_group", "_bytes", "_head", "_shared", "_top"]


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """Every row of ``docs`` with the copy group it belongs to.

    Adds ``keep_id`` (id of the row that stays, the largest of the group), ``group_size``,
    ``kept`` and ``digest`` (SHA-256 of the normalised text; null for rows whose content
    never had to be read, unless ``digest_all``). A null text counts as empty, a null id
    as the smallest. Of rows that repeat id and text exactly one is kept. Input columns
    with the names of added ones are replaced. ``docs`` must be a stored table, or
    otherwise give the same rows in the same partitions each time it is read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = (
        without(docs, [c for c in ADDED if c not in (id_col, text_col)])
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_bytes", F.octet_length(text))
        .withColumn("_head", F.xxhash64(ascii_lower(F.substring(text, 1, PREFIX_CHARS))))
    )
    lengths = rows.groupBy("_bytes").count().where("count > 1").select("_bytes")
    heads = (
        rows.select("_bytes", "_head")
        .join(lengths, "_bytes", "left_semi")
        .groupBy("_bytes", "_head")
        .count()
        .where("count > 1")
        .select("_bytes", "_head", F.lit(True).alias("_shared"))
    )
    full = F.sha2(ascii_lower(text), 256)
    if digest_all:  # before the join, which then moves no texts
        rows = rows.withColumn("digest", full)
    hashed = rows.join(heads, ["_bytes", "_head"], "left")
    if not digest_all:
        hashed = hashed.withColumn("digest", F.when(F.col("_shared"), full))
    # Rows that share nothing have a key of their own, so that no task gets all of them.
    hashed = hashed.withColumn("_group", F.when(F.col("_shared"), F.col("digest")).otherwise(F.col("_row").cast("string")))
    groups = (
        hashed.where("_shared")
        .groupBy("_group")
        .agg(F.max(F.struct(F.col(id_col).alias("id"), "_row")).alias("_top"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    return (
        hashed.join(groups, "_group", "left")
        .withColumn("keep_id", F.when(F.col("_top").isNull(), F.col(id_col)).otherwise(F.col("_top.id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
        .withColumn("kept", F.coalesce(F.col("_row") == F.col("_top._row"), F.lit(True)))
        .drop("_row", "_group", "_bytes", "_head", "_shared", "_top")
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged.

    The copies are found without the other columns, so whole rows are shuffled once. ``docs``
    must be a stored table, as for ``mark_copies``.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    texts = rows.select("row", F.col(f"doc.`{id_col}`").alias("id"), F.col(f"doc.`{text_col}`").alias("text"))
    copies = mark_copies(texts, "id", "text").where("not kept").select("row")
    return rows.join(copies, "row", "left_anti").select("doc.*")


#: One row per document with the row that stays for its text.
EXACT_COPIES_SQL = """
with t as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as t
    from documents
)
select doc_id, max(doc_id) over w as keep_id, count(*) over w as group_size,
       doc_id = max(doc_id) over w as kept, sha256(t) as text_sha256
from t window w as (partition by t)
"""

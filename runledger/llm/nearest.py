"""Approximate nearest neighbours by inner product, with multi-index hashing of binary codes.

Every vector gets a code of 256 bits: the signs of its coordinates under learned rotations, each trained on a
bounded sample so that the signs lose as little as possible. Shards of codes are indexed by each of their 16-bit
substrings. Two codes that differ in at most 15 bits agree in one of the 16 substrings, so those buckets hold
every code within that radius; up to 31 bits, one substring differs in one bit at most. A query
takes the radius at which a shard yields enough codes, and ranks all of them by their vectors. Beyond 31 bits
there are more buckets to probe than codes in a shard, so the codes themselves are compared.

Queries meet every shard, in batches: the work is their number times that of the vectors, most of it on bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.common import ship

#: Vectors that the rotations are learned from; every vector is indexed.
SAMPLE_ROWS = 20_000
#: Vectors of one shard at most; a task holds one shard.
SHARD_ROWS = 200_000
#: Codes that each shard ranks by their vectors for a query, at least.
LEAST_CODES = 128
WORDS = 4
SUBSTRINGS = WORDS * 4
STEPS = 30


def learn_rotations(sample: np.ndarray, seed: int = 0) -> np.ndarray:
    """Rotations side by side (width x 256), each fitted to make the signs of the sample's coordinates fit them best."""
    random, width = np.random.default_rng(seed), sample.shape[1]
    parts = []
    for _ in range(math.ceil(64 * WORDS / width)):
        rotation = np.linalg.qr(random.normal(size=(width, width)))[0]
        for _ in range(STEPS):
            left, _, right = np.linalg.svd(sample.T @ np.where(sample @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        parts.append(rotation)
    return np.concatenate(parts, 1)[:, :64 * WORDS]


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """One row of 64-bit words for each vector."""
    return np.packbits(vectors @ rotations >= 0, axis=1).view(np.uint64)


class Shard:
    """Some vectors with their codes, indexed by every substring."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, rotations: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.codes = codes(points[order], rotations)
        parts = self.codes.view(np.uint16)
        self.order = np.argsort(parts, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(parts.T, self.order, 1)

    def _bucket(self, substring: int, values: np.ndarray) -> list[np.ndarray]:
        low = np.searchsorted(self.sorted[substring], values)
        high = np.searchsorted(self.sorted[substring], values, "right")
        return [self.order[substring, a:b] for a, b in zip(low, high) if b > a]

    def within_reach(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Enough codes, and all as near as the farthest of them: their rows, and distances in bits."""
        parts = code.view(np.uint16)
        flips = np.array([0], np.uint16)
        for changed in range(2):
            found = [rows for s in range(SUBSTRINGS) for rows in self._bucket(s, parts[s] ^ flips)]
            if found and sum(map(len, found)) >= LEAST_CODES:
                rows = np.unique(np.concatenate(found))
                bits = np.bitwise_count(self.codes[rows] ^ code).sum(1, dtype=np.int64)
                near = bits < (changed + 1) * SUBSTRINGS
                if near.sum() >= LEAST_CODES:
                    return rows[near], bits[near]
            flips = np.append(np.uint16(0), np.uint16(1) << np.arange(16, dtype=np.uint16))
        bits = np.bitwise_count(self.codes ^ code).sum(1, dtype=np.int64)
        if len(bits) > LEAST_CODES:
            radius = max(np.partition(bits, LEAST_CODES - 1)[LEAST_CODES - 1], SUBSTRINGS - 1)
            rows = np.flatnonzero(bits <= radius)
            return rows, bits[rows]
        return np.arange(len(bits)), bits

    def nearest(self, query: int, vector: np.ndarray, code: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and inner products of the best ``count`` vectors found, ties to smaller ids."""
        rows, _ = self.within_reach(code)
        rows = rows[self.ids[rows] != query]
        scores = self.vectors[rows] @ vector
        if len(rows) > count:
            kept = scores >= np.partition(scores, len(rows) - count)[len(rows) - count]
            rows, scores = rows[kept], scores[kept]
        best = np.lexsort((self.ids[rows], -scores))[:count]
        return self.ids[rows[best]], scores[best]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, v) of the vectors that can be compared: not null or zero, all components finite."""
    v = F.col(vector_col).cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))


def search(queries: DataFrame, vectors: DataFrame, count: int = 20, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """The ``count`` nearest of ``vectors`` for each of ``queries``: query_id, rank, the vector's id, score.

    Both have an id and a vector column; others are ignored. The score is the inner product in double precision,
    ties go to smaller ids, and a vector with the query's own id is no candidate. Vectors that are null, zero or hold a null
    or non-finite component, and those without an id, take no part, nor do vectors of another length than most.
    """
    spark = vectors.sparkSession
    ship(spark)
    given = usable(vectors, id_col, vector_col)
    facts = given.agg(
        F.count(F.lit(1)).alias("n"), F.mode(F.size("v")).alias("width"),
        F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)).alias("norm"),
    ).first()
    schema = f"query_id bigint, rank int, {id_col} bigint, score double"
    if not facts.n:
        return spark.createDataFrame([], schema)
    width, longest = facts.width, facts.norm
    given = given.where(F.size("v") == width)
    sample = given.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toPandas()["v"]

    def points(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Rows with one more coordinate that gives all vectors one length, so that angles go by inner products."""
        rest = np.sqrt(np.maximum(longest - (rows * rows).sum(1), 0.0))
        return np.column_stack([rows, np.where(queries, 0.0, rest)])

    matrix = np.stack(sample.to_list())
    rotations = learn_rotations(points(matrix, np.zeros(len(matrix), bool)))
    shards = max(math.ceil(facts.n / SHARD_ROWS), min(spark.sparkContext.defaultParallelism, facts.n // 1000), 1)
    asked = usable(queries, id_col, vector_col).where(F.size("v") == width)
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    both = given.select(F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), F.lit(False).alias("asks"), "id", "v")
    both = both.unionByName(asked.select(everywhere.alias("shard"), F.lit(True).alias("asks"), "id", "v"))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, parts, shard = None, [], None
        for batch in batches:
            for (current, asks), rows in batch.groupby(["shard", "asks"], sort=True):
                ids, rows = rows["id"].to_numpy(), np.stack(rows["v"].to_list())
                if current != number:
                    number, parts, shard = current, [], None
                if not asks:
                    parts.append((ids, rows))
                    continue
                if not parts and shard is None:
                    continue
                if shard is None:
                    own, held = (np.concatenate(p) for p in zip(*parts))
                    shard, parts = Shard(own, held, points(held, np.zeros(len(own), bool)), rotations), []
                found = [
                    shard.nearest(q, v, code, count)
                    for q, v, code in zip(ids, rows, codes(points(rows, np.ones(len(ids), bool)), rotations))
                ]
                yield pd.DataFrame({
                    "query_id": np.repeat(ids, [len(f) for f, _ in found]),
                    "id": np.concatenate([f for f, _ in found]), "score": np.concatenate([s for _, s in found]),
                })

    found = both.repartition(shards, "shard").sortWithinPartitions("shard", "asks").mapInPandas(
        answer, "query_id bigint, id bigint, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")

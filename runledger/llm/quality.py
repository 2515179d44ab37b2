"""Document quality from random-indexing word vectors and a small neural network.

Every word adds the fixed sparse random vectors of its neighbours to its own context
vector, over the whole corpus. Words are hashed into a fixed number of vectors, once by
spelling and once by shape (case, digits and punctuation), so the table has the same
size for any corpus and unseen words still have a vector by their shape. A document is
the pooled vectors of its words; a two-layer network turns that into a probability, which a
temperature fitted on rows left out of training calibrates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import keeping_columns, ship, without

VECTORS = 8192
DIMENSIONS = 24
BLOCKS = 32
SLICE_WORDS = 500_000
#: Most labelled documents that the network is fitted on.
TRAINING_ROWS = 20_000
CACHED_WORDS = 300_000

#: Closing punctuation, which is no part of a spelling.
MARKS = ".,;:!?"
#: Words of one step of the vector sums: bounds memory in very long texts, and keeps packed sums exact.
STEP_WORDS = 1 << 15
#: Sums of this many dimensions share one float; a step's sums stay below half of ``PACK_BASE``.
PACKED = 3
PACK_BASE = 1 << 18


def _case(letters: str) -> str:
    return "A" if letters.isupper() and len(letters) > 1 else "Aa" if letters[0].isupper() else "a"


@lru_cache(100_000)
def _shape_code(shape: str) -> int:
    return xxhash.xxh32_intdigest(shape.encode("utf-8", "surrogatepass"), 1) % VECTORS


def _code(word: str) -> int:
    """The word's vector by spelling and by shape, in one number."""
    letters = word.rstrip(MARKS)
    if letters.isalpha():  # most words need no search for runs
        shape = _case(letters) + word[len(letters) :]
    else:
        shape = re.sub(r"\d+", "0", re.sub(r"[^\W\d_]+", lambda m: _case(m[0]), word))
    spelling = word.lower().strip(MARKS)
    return (xxhash.xxh32_intdigest(spelling.encode("utf-8", "surrogatepass")) % VECTORS) * VECTORS + _shape_code(shape[:12])


class _Codes(dict):
    """Codes of the words a task has seen so far; freed with the task, as workers outlive it."""

    def __missing__(self, word: str) -> int:
        code = self[word] = _code(word)
        return code


def _slices(batch: pa.RecordBatch, at: int, known: _Codes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of some of the batch's texts at a time: their codes, and where each text begins."""
    texts, codes, first = batch.column(at).to_pylist(), [], [0]
    for i, text in enumerate(texts):
        words = (text or "").split()
        if len(known) > CACHED_WORDS:
            known.clear()
        codes.extend(map(known.__getitem__, words))
        first.append(len(codes))
        if len(codes) >= SLICE_WORDS or i == len(texts) - 1:
            yield np.array(codes, "i8"), np.array(first)
            codes, first = [], [0]


def index_vectors() -> np.ndarray:
    """The fixed sparse ternary vector of each spelling."""
    random = np.random.default_rng(7)
    return random.choice(np.array([-1, 0, 1], "f4"), (VECTORS, DIMENSIONS), p=[0.1, 0.8, 0.1])


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Unit context vectors, by spelling and then by shape, gathered from every text of ``docs``.

    Each task sends one table of fixed size, in blocks that are summed on the executors.
    """
    ship(docs.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros((2 * VECTORS, DIMENSIONS)), _Codes()
        # A last row of zeros stands for the missing neighbour at either end of a text.
        index = np.vstack([index_vectors(), np.zeros((1, DIMENSIONS))]).reshape(VECTORS + 1, -1, PACKED)
        packed = np.ascontiguousarray((index @ float(PACK_BASE) ** np.arange(PACKED)).T)
        for batch in batches:
            for codes, first in _slices(batch, 0, known):
                spelling, shape = codes // VECTORS, codes % VECTORS
                left, right = np.r_[VECTORS, spelling[:-1]], np.r_[spelling[1:], VECTORS]
                inside = first[(first > 0) & (first < len(codes))]
                left[inside], right[inside - 1] = VECTORS, VECTORS
                for at in range(0, len(codes), STEP_WORDS):
                    step = slice(at, at + STEP_WORDS)
                    for k, table in enumerate(packed):
                        near = table[left[step]] + table[right[step]]
                        for base, ids in ((0, spelling), (VECTORS, shape)):
                            sums = np.bincount(ids[step], near, VECTORS)
                            for d in range(PACKED):
                                above = np.rint(sums / PACK_BASE)
                                total[base : base + VECTORS, k * PACKED + d] += sums - above * PACK_BASE
                                sums = above
        parts = np.split(total, BLOCKS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BLOCKS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names=["block", "sums"]
        )

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(b.as_py()) for b in rows.column("sums"))
        return pa.table({"block": rows.column("block")[:1].cast(pa.int32()), "sums": pa.array([total.tobytes()], pa.binary())})

    sums = docs.select(text_col).mapInArrow(gather, "block int, sums binary").groupBy("block").applyInArrow(add, "block int, sums binary")
    found = {r.block: np.frombuffer(r.sums) for r in sums.collect()}
    size = 2 * VECTORS * DIMENSIONS // BLOCKS
    total = np.concatenate([found.get(b, np.zeros(size)) for b in range(BLOCKS)]).reshape(-1, DIMENSIONS)
    return (total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)).astype("f4")


def pooled(codes: np.ndarray, first: np.ndarray, squared: np.ndarray) -> np.ndarray:
    """One row per text: mean and spread of its word vectors, share of repeated words, length.

    ``squared`` holds each word vector followed by its squares.
    """
    n = np.diff(first)
    out = np.zeros((len(n), 4 * DIMENSIONS + 2), "f4")
    full = np.flatnonzero(n)
    if len(full):
        starts, size = first[:-1][full], n[full][:, None]
        for k, ids in enumerate((codes // VECTORS, codes % VECTORS + VECTORS)):
            sums = np.zeros((len(full), 2 * DIMENSIONS))
            for at in range(0, len(ids), STEP_WORDS):
                row, stop = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, at + STEP_WORDS)
                sums[row:stop] += np.add.reduceat(squared[ids[at : at + STEP_WORDS]], np.maximum(starts[row:stop] - at, 0))
            mean, spread = np.split(sums / size, 2, axis=1)
            out[full, 2 * k * DIMENSIONS : (2 * k + 1) * DIMENSIONS] = mean
            out[full, (2 * k + 1) * DIMENSIONS : (2 * k + 2) * DIMENSIONS] = np.sqrt(np.maximum(spread - mean**2, 0))
        same = np.r_[False, codes[1:] == codes[:-1]].astype("f4")
        out[full, -2] = np.add.reduceat(same, starts) / n[full]
    out[:, -1] = np.log1p(n)
    return out


@dataclass
class Network:
    """Two layers over standardised features, with a calibrated temperature."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        return np.tanh((x - self.mean) / self.scale @ a + b) @ c + d[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 1500) -> Network:
    """Fit on four fifths of the rows and set the temperature on the rest.

    With no rows, or rows of one label only, every score is that label's smoothed share.
    """
    random = np.random.default_rng(11)
    wide = x.shape[1]
    net = Network(np.zeros(wide), np.ones(wide), [np.zeros((wide, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)])
    share = (y.sum() + 1) / (len(y) + 2)
    net.layers[3][0] = np.log(share / (1 - share))
    if len(y) < 10 or y.min() == y.max():
        return net
    order = random.permutation(len(y))
    held, used = order[: len(y) // 5], order[len(y) // 5 :]
    net.mean, net.scale = x[used].mean(0), x[used].std(0) + 1e-3
    net.layers[0] = random.normal(0, wide**-0.5, (wide, hidden))
    net.layers[2] = random.normal(0, hidden**-0.5, hidden)
    z = (x - net.mean) / net.scale
    first, second = [np.zeros_like(p) for p in net.layers], [np.zeros_like(p) for p in net.layers]
    for step in range(1, steps + 1):
        rows = used[random.integers(0, len(used), min(512, len(used)))]
        a, b, c, d = net.layers
        h = np.tanh(z[rows] @ a + b)
        error = (1 / (1 + np.exp(-np.clip(h @ c + d[0], -30, 30))) - y[rows]) / len(rows)
        back = np.outer(error, c) * (1 - h * h)
        slopes = [z[rows].T @ back + 1e-4 * a, back.sum(0), h.T @ error + 1e-4 * c, np.array([error.sum()])]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope * slope
            net.layers[k] = net.layers[k] - 0.005 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])

        def loss(t: float) -> float:
            signed = np.where(y[held] == 1, 1, -1) * logits / t
            return float(np.logaddexp(0, -signed).mean())

        net.temperature = min(np.geomspace(0.5, 5, 40), key=loss)
    return net


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Every row of ``docs`` with ``held_out`` and ``score``, the probability of quality label 1.

    Word vectors come from all texts. The network learns from at most ``training_rows``
    labelled documents that are not held out, chosen by a hash of their id; where an id has
    several labels, the lowest counts. Null and empty texts have a score too. Input columns
    with the names of added ones are replaced. Scoring needs no shuffle.
    """
    spark = docs.sparkSession
    found = word_vectors(docs, text_col)
    vectors = spark.sparkContext.broadcast(np.hstack([found, found**2]))
    labelled = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Codes()
        for batch in batches:
            rows = np.concatenate([pooled(c, f, vectors.value) for c, f in _slices(batch, 1, known)]) if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary())], names=["quality", "x"])

    # The sample is bounded by ``training_rows``, so it can be sent to every task.
    sample = (
        docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("t")).join(F.broadcast(labelled), "doc_id")
        .select(F.col("quality").cast("int"), "t").mapInArrow(features, "quality int, x binary")
        .limit(2 * training_rows).collect()
    )
    wide = 4 * DIMENSIONS + 2
    sample = sorted((bytes(r.x), r.quality) for r in sample)
    x = np.frombuffer(b"".join(b for b, _ in sample), "f4").reshape(-1, wide).astype("f8")
    network = spark.sparkContext.broadcast(fit(x, np.array([q for _, q in sample], "f8")))

    rows = without(docs, [c for c in ("held_out", "score") if c not in (id_col, text_col)])
    at = rows.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Codes()
        for batch in batches:
            parts = [network.value.score(pooled(c, f, vectors.value).astype("f8")) for c, f in _slices(batch, at, known)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate(parts) if parts else [], pa.float64())], names=[*batch.schema.names, "score"]
            )

    out = rows.withColumn("held_out", held_out(id_col))
    return out.mapInArrow(score, out.select("*", F.lit(0.0).alias("score")).schema)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows scored below one half, columns unchanged."""
    return keeping_columns(docs, lambda rows: score_quality(rows, labels).where("score >= 0.5"), "doc_id", "text")

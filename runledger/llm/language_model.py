"""Probability of texts under a word model with a subword lattice behind it.

Word counts come from all training documents. A word that the corpus does not have gets
the marginal probability of its spelling: the log-space forward recursion sums over all
segmentations into pieces of an existing unigram vocabulary, whose scores are re-estimated once on the
words that occur a single time. Within a document, words it has used before become
likelier (a Dirichlet prior around the corpus model), which also adapts to its language.

Texts are read once. Each task numbers the distinct words of the documents it reads, so later
steps join one row per distinct word and chunk of documents, and never one per token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import ship, stored
from runledger.llm.lattice import SPACE, Lattice, WordLattices, unigram_pieces

CHUNK_WORDS = 2_000_000
#: Words of a document that weigh as much as the corpus model.
CONCENTRATION = 1000.0
LATTICE_WORDS = 20_000
BYTE_MASS = 0.001
END = b" "  # no word contains a space

_lattices: dict[str, tuple[Lattice, np.ndarray]] = {}


def held_out(id_col: str = "doc_id") -> Column:
    """Documents that the model never learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def _lattice(path: str) -> tuple[Lattice, np.ndarray]:
    """The vocabulary's pieces and scores; the last score is that of one byte of an unknown character."""
    if path not in _lattices:
        pieces = unigram_pieces(path)
        _lattices[path] = Lattice([p for p, _ in pieces]), np.array([s for _, s in pieces] + [math.log(BYTE_MASS / 256)])
    return _lattices[path]


def word_text(word: bytes) -> str:
    return SPACE + word.decode("utf-8", "surrogatepass")


def _numbered(id_col: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of documents (their distinct words by number, with counts) and of words, by chunk."""
    chunk = TaskContext.get().partitionId() << 32
    numbers: dict[bytes, int] = {}
    learned: list[np.ndarray] = []
    size = 0

    def words() -> pa.RecordBatch:
        total = np.zeros(len(numbers), "i8")
        for ids, n in learned:
            total[ids] += n
        nothing = pa.nulls(len(numbers), kind)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(numbers), chunk)), nothing, pa.nulls(len(numbers), pa.bool_()), pa.nulls(len(numbers), pa.binary()),
             pa.nulls(len(numbers), pa.binary()), pa.array(numbers, pa.binary()), pa.array(np.arange(len(numbers), dtype="i4")), pa.array(total)],
            names=names)

    names = ["chunk", id_col, "held_out", "ids", "counts", "word", "number", "n"]
    for batch in batches:
        kind = batch.schema.types[0]
        held, ids_out, counts_out, first = batch.column(1).to_pylist(), [], [], 0
        for i, text in enumerate(batch.column(2).to_pylist()):
            own = [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]
            for w in own:
                if w not in numbers:
                    numbers[w] = len(numbers)
            ids, n = np.unique(np.fromiter(map(numbers.__getitem__, own), "i4", len(own)), return_counts=True)
            ids_out.append(ids.tobytes())
            counts_out.append(n.astype("i4").tobytes())
            if not held[i]:
                learned.append((ids, n))
            size += len(own)
            if size >= CHUNK_WORDS or i == len(held) - 1:
                rows = i + 1 - first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(rows, chunk)), batch.column(0)[first : i + 1], batch.column(1)[first : i + 1],
                     pa.array(ids_out, pa.binary()), pa.array(counts_out, pa.binary()), pa.nulls(rows, pa.binary()),
                     pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.int64())], names=names)
                ids_out, counts_out, first = [], [], i + 1
            if size >= CHUNK_WORDS:
                yield words()
                numbers.clear()
                learned.clear()
                chunk, size = chunk + 1, 0
    if numbers:
        yield words()


def _slices(words: list[bytes]) -> Iterator[list[str]]:
    for at in range(0, len(words), LATTICE_WORDS):
        yield list(map(word_text, words[at : at + LATTICE_WORDS]))


def piece_scores(counts: DataFrame, vocabulary: str) -> np.ndarray:
    """The vocabulary's scores re-estimated on the words that occur once in training.

    Each word adds the posterior probability of every piece in its lattice; one table of the
    vocabulary's size comes back from each task, summed on the executors.
    """
    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, scores = _lattice(vocabulary)
        total = np.zeros(len(scores))
        for batch in batches:
            for words in _slices(batch.column(0).to_pylist()):
                own = WordLattices(lattice, words, scores).expected()
                total[: len(own)] += own
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype("i4")), pa.array(total[some])], names=["piece", "n"])

    once = counts.where((F.col("n") == 1) & (F.col("word") != F.lit(bytearray(END)))).select("word")
    found = once.mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n").alias("n")).collect()
    # The prior keeps every piece possible: the old scores count as a thousand pieces.
    total = np.exp(_lattice(vocabulary)[1]) * 1000
    total[-1] = 1000 * BYTE_MASS
    for row in found:
        total[row.piece] += row.n
    total /= total.sum()
    total[-1] /= 256
    return np.log(total)


def log_rising(a: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log(a (a+1) ... (a+n-1)), exact for small n and by Stirling's series beyond."""
    out = np.log(a)
    for k in range(1, 8):
        out += np.where(n > k, np.log(a + k), 0)
    far = n > 8
    if far.any():
        x, y = a[far] + 8, a[far] + n[far]
        stirling = lambda z: (z - 0.5) * np.log(z) - z + 1 / (12 * z) - 1 / (360 * z**3)
        out[far] += stirling(y) - stirling(x)
    return out


def score_texts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of every text, under a model of the documents that are not held out.

    Returns the id column, ``held_out``, ``n_tokens`` (white-space separated words and one end),
    ``n_known`` (those that occur in training), ``train_tokens``, ``base_score`` (add-one
    smoothed word counts) and ``score``. A null or empty text is only its end. Ids may be null
    or repeat; other columns are ignored.
    """
    ship(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    chosen = docs.select(F.col(id_col), held_out(id_col).alias("held"), F.col(text_col))
    numbered = stored(
        chosen.mapInArrow(
            lambda batches: _numbered(id_col, batches),
            f"chunk long, `{id_col}` {kind}, held_out boolean, ids binary, counts binary, word binary, number int, n long",
        ), "numbered")
    words = numbered.where("number is not null").select("chunk", "word", "number", "n")
    counts = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct, ones, twos = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)), *[F.count_if(c) for c in (F.col("n") > 0, F.col("n") == 1, F.col("n") == 2)]
    ).first()
    # What a seen word gives up to unseen ones, by the usual estimate from words seen once and twice.
    discount = (ones + 1) / (ones + 2 * twos + 2)
    scores = docs.sparkSession.sparkContext.broadcast(piece_scores(counts, vocabulary))
    new = discount * distinct / total if total else 1.0

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Log-probability of each distinct word in the corpus model."""
        lattice, own = _lattice(vocabulary)[0], scores.value
        for batch in batches:
            n = batch.column(1).to_numpy()
            slices = [WordLattices(lattice, w, own).marginal() for w in _slices(batch.column(0).to_pylist())]
            spelled = np.concatenate(slices) if slices else np.array([])
            seen = np.log(np.maximum(n - discount, 1e-300) / max(total, 1))
            p = np.logaddexp(np.where(n > 0, seen, -np.inf), math.log(new) + spelled)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(p)], names=["word", "n", "p"])

    lexicon = counts.mapInArrow(spell, "word binary, n long, p double").withColumnRenamed("n", "c")
    looked_up = words.select(F.col("chunk").alias("of"), "word", "number").join(lexicon, "word").select("of", "number", "c", "p")

    def score(texts: pa.Table, lookup: pa.Table) -> pa.Table:
        order = np.argsort(lookup.column("number").to_numpy())
        c, p = lookup.column("c").to_numpy()[order], lookup.column("p").to_numpy()[order]
        base = np.log10((c + 1) / (total + distinct + 1))
        out = []
        for ids, counts in zip(texts.column("ids"), texts.column("counts")):
            i, n = np.frombuffer(ids.as_py(), "i4"), np.frombuffer(counts.as_py(), "i4")
            size = n.sum()
            # Very long words can have probabilities below the range of a double.
            few = np.maximum(p[i], -600)
            likelihood = log_rising(CONCENTRATION * np.exp(few), n) + (p[i] - few)
            likelihood = likelihood.sum() - log_rising(np.array([CONCENTRATION]), np.array([size]))[0]
            out.append((size, n[c[i] > 0].sum(), (n * base[i]).sum(), likelihood / math.log(10)))
        size, known, base_score, own = zip(*out)
        return pa.table({
            id_col: texts.column(id_col), "held_out": texts.column("held_out"), "n_tokens": pa.array(size, pa.int64()),
            "n_known": pa.array(known, pa.int64()), "train_tokens": pa.array([total] * len(out), pa.int64()),
            "base_score": pa.array(base_score, pa.float64()), "score": pa.array(own, pa.float64()),
        })

    texts = numbered.where("number is null").select("chunk", id_col, "held_out", "ids", "counts")
    return texts.groupBy("chunk").cogroup(looked_up.groupBy("of")).applyInArrow(
        score, f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

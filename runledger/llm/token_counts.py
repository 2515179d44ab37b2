"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists every vocabulary piece in a word; dynamic programming
keeps the best score and its number of pieces for each prefix. Ties go to the
longer last piece, as in the unigram tokenizer, so counts equal its output lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import ship, without
from runledger.llm.lattice import SPACE, Lattice, unigram_pieces

CACHED_WORDS = 500_000
#: How far below the worst piece an unknown character scores.
UNKNOWN_PENALTY = 10.0

_counters: dict[str, "TokenCounter"] = {}


class TokenCounter:
    def __init__(self, pieces: list[tuple[str, float]]):
        self.lattice = Lattice([p for p, _ in pieces])
        self.scores = [s for _, s in pieces]
        self.scores.append(min(self.scores, default=0.0) - UNKNOWN_PENALTY)  # of an unknown character
        self.known: dict[str, int] = {}

    def word(self, word: str) -> int:
        """Pieces in the best segmentation; an unknown character counts its UTF-8 bytes."""
        text = SPACE + word
        best, count = [0.0] + [float("-inf")] * len(text), [0] * (len(text) + 1)
        scores = self.scores
        unknown = self.lattice.unknown
        for last, edge in self.lattice.edges(text):
            piece, start = edge >> 8, last + 1 - (edge & 255)
            score = best[start] + scores[piece]
            if score > best[last + 1]:
                best[last + 1] = score
                count[last + 1] = count[start] + (
                    1 if piece != unknown else len(text[last].encode("utf-8", "surrogatepass"))
                )
        return count[-1]

    def text(self, text: str | None) -> int:
        if not text:
            return 0
        words = (text[1:] if text[0] == " " else text).split(" ")
        new = {w for w in words if w not in self.known}
        if new:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
                new = set(words)
            self.known.update((w, self.word(w)) for w in new)
        return sum(map(self.known.__getitem__, words))


def _counter(path: str) -> TokenCounter:
    if path not in _counters:
        _counters[path] = TokenCounter(unigram_pieces(path))
    return _counters[path]


def count_tokens(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``n_tokens``, counted with the pieces of a vocabulary file.

    Words start at spaces and segment on their own. Null and empty texts have 0 tokens. An
    input column ``n_tokens`` is replaced. There is no shuffle.
    """
    ship(docs.sparkSession)
    rows = without(docs, ["n_tokens"] if text_col != "n_tokens" else [])
    at = rows.columns.index(text_col)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            counts = pa.array([counter.text(t) for t in batch.column(at).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=[*batch.schema.names, "n_tokens"])

    return rows.mapInArrow(count, rows.withColumn("n_tokens", F.lit(0).cast("long")).schema)

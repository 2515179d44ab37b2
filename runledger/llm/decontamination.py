"""Benchmark passages in training text, found by suffix arrays over the training words.

Each task indexes the documents it reads: word positions sorted by the words that
follow them, a suffix array cut at the window length. Every suffix of every benchmark
item is binary-searched in it, which gives all its verbatim places; places on one
diagonal join into the longest match. The benchmark is a stated query set: it is sent to the
tasks in blocks of bounded size, each applied to all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import byte_words, keeping_columns, ship, without

WINDOW = 10
BLOCK_BYTES = 8 << 20
SHARD_WORDS = 1_000_000
ADDED = ["n_words", "hits", "matches"]
HITS = "array<struct<start:int,stop:int>>"
MATCHES = "array<struct<item_id:{},words:int,start:int>>"


class TestSuffixes:
    """The suffixes of one block of benchmark items, ready to search in a training shard."""

    def __init__(self, items: list[tuple], window: int):
        self.window, self.ids = window, [i for i, _ in items]
        self.number: dict[bytes, int] = {}
        keys: dict[tuple, list[tuple[int, int]]] = {}
        for k, (_, text) in enumerate(items):
            words = [self.number.setdefault(w, len(self.number) + 1) for w in byte_words(text)]
            size = min(window, len(words))
            for j in range(len(words) - size + 1 if size else 0):
                keys.setdefault(tuple(words[j : j + size]), []).append((k, j))
        self.size = np.array([len(k) for k in keys], "i8")
        low, high = np.zeros((len(keys), window), ">u4"), np.full((len(keys), window), 2**32 - 1, ">u4")
        shortest = np.full(len(self.number) + 1, 2**31, "i8")
        for i, key in enumerate(keys):
            low[i, : len(key)] = high[i, : len(key)] = key
            shortest[key[0]] = min(shortest[key[0]], len(key))
        self.low, self.high, self.shortest = packed(low), packed(high), shortest
        uses = list(keys.values())
        self.first = np.cumsum([0, *map(len, uses)])
        self.item = np.array([k for u in uses for k, _ in u], "i8")
        self.at = np.array([j for u in uses for _, j in u], "i8")


def packed(rows: np.ndarray) -> np.ndarray:
    """Rows of big-endian numbers as byte strings, which sort in the same order."""
    return np.ascontiguousarray(rows).view(f"S{4 * rows.shape[1]}").ravel()


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [low, high), with the number of the range each is from."""
    n = high - low
    of = np.repeat(np.arange(len(n)), n)
    return of, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + low[of]


def search(shard: np.ndarray, tests: TestSuffixes) -> tuple[np.ndarray, ...]:
    """Places of test suffixes in a shard of word numbers, where 0 is a word no item has.

    Returns position, size, item and place in the item of each match of one window.
    """
    ends = np.flatnonzero(shard == 0)
    run = ends[np.searchsorted(ends, np.arange(len(shard)))] - np.arange(len(shard))
    starts = np.flatnonzero(run >= tests.shortest[shard])
    columns = np.arange(tests.window)
    inside = columns < run[starts, None]
    words = np.where(inside, shard[np.minimum(starts[:, None] + columns, len(shard) - 1)], 0).astype(">u4")
    keys = packed(words)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], starts[order]
    of, at = spread(np.searchsorted(keys, tests.low, "left"), np.searchsorted(keys, tests.high, "right"))
    position = suffixes[at]
    use, member = spread(tests.first[of], tests.first[of + 1])
    return position[use], tests.size[of][use], tests.item[member], tests.at[member]


def _joined_spans(start: np.ndarray, stop: np.ndarray) -> list[dict]:
    """Sorted union of half-open spans."""
    order = np.argsort(start, kind="stable")
    start, stop = start[order], np.maximum.accumulate(stop[order])
    new = np.flatnonzero(np.r_[True, start[1:] > stop[:-1]]) if len(start) else np.array([], int)
    ends = np.r_[new[1:] - 1, len(start) - 1] if len(start) else new
    return [{"start": int(a), "stop": int(b)} for a, b in zip(start[new], stop[ends])]


def _mark(numbers: list[np.ndarray], hits: list, matches: list, tests: TestSuffixes) -> None:
    """Add the matches of a shard, given as one array per text, to ``hits`` and ``matches``."""
    shard, first = np.concatenate(numbers), np.cumsum([0, *map(len, numbers)])
    position, size, item, at = search(shard, tests)
    if not len(position):
        return
    doc = np.searchsorted(first, position, "right") - 1
    order = np.lexsort((position, position - at, item, doc))
    position, size, item, at, doc = (x[order] for x in (position, size, item, at, doc))
    start = position - first[doc]
    new = np.r_[True, (np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(position - at) != 0) | (np.diff(position) != 1)]
    begin = np.flatnonzero(new)
    end = np.r_[begin[1:], len(new)] - 1
    length = start[end] + size[end] - start[begin]
    best = np.lexsort((start[begin], -length, item[begin], doc[begin]))
    chosen = best[np.r_[True, (np.diff(doc[begin][best]) != 0) | (np.diff(item[begin][best]) != 0)]]
    for k in chosen:
        b = begin[k]
        matches[doc[b]] = matches[doc[b]] + [
            {"item_id": tests.ids[item[b]], "words": int(length[k]), "start": int(start[b])}
        ]
    bounds = np.flatnonzero(np.r_[True, np.diff(doc[begin]) != 0, True])
    for a, b in zip(bounds[:-1], bounds[1:]):
        d, old = doc[begin[a]], hits[doc[begin[a]]]
        hits[d] = _joined_spans(
            np.r_[start[begin[a:b]], [h["start"] for h in old]].astype("i8"),
            np.r_[(start[begin] + length)[a:b], [h["stop"] for h in old]].astype("i8"),
        )


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Every row of ``docs`` with the benchmark passages it contains.

    Adds ``n_words``; ``hits``, the spans of words inside any occurrence of a window; and
    ``matches``, for each item found its longest verbatim match (``words``) and where that
    starts. A window is ``window`` consecutive words of an item, or a whole shorter item.
    Null and empty texts, on either side, have no words and match nothing. Input columns
    with the names of added ones are replaced. The rows need no shuffle.
    """
    spark, kind = docs.sparkSession, benchmark.schema[item_col].dataType.simpleString()
    ship(spark)
    items = benchmark.select(F.col(item_col).alias("id"), F.coalesce(F.col(item_text), F.lit("")).alias("t"))
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("t"))).first()[0] or 0) // block_bytes))
    rows = without(docs, [c for c in ADDED if c != text_col])
    names = rows.columns
    out = rows.withColumns({
        "n_words": F.lit(0), "hits": F.array().cast(HITS), "matches": F.array().cast(MATCHES.format(kind))
    })
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("t"), F.lit(blocks)) == block).collect()
        tests = spark.sparkContext.broadcast(TestSuffixes([tuple(r) for r in own], window))
        out = out.mapInArrow(_marker(tests, names.index(text_col)), out.schema)
    return out


def _marker(tests, text_at: int):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            hits, matches = (batch.column(batch.num_columns - k).to_pylist() for k in (2, 1))
            get, counts, shard, words = tests.value.number.get, [], [], 0
            for i, text in enumerate(texts):
                shard.append(np.array([get(w, 0) for w in byte_words(text)] + [0], "i4"))
                counts.append(len(shard[-1]) - 1)
                words += len(shard[-1])
                if words >= SHARD_WORDS or i == len(texts) - 1:
                    own = slice(i + 1 - len(shard), i + 1)
                    some_hits, some_matches = hits[own], matches[own]
                    _mark(shard, some_hits, some_matches, tests.value)
                    hits[own], matches[own] = some_hits, some_matches
                    shard, words = [], 0
            types = batch.schema.types
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-3], pa.array(counts, types[-3]), pa.array(hits, types[-2]), pa.array(matches, types[-1])],
                names=batch.schema.names,
            )
    return mark


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that contain a benchmark passage, columns unchanged."""
    return keeping_columns(docs, lambda rows: find_passages(rows, benchmark).where(F.size("hits") == 0), "doc_id", "text")

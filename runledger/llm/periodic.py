"""Periodic stretches of words, as stuck generators and broken scrapers leave them.

A dictionary of basic factors names every stretch of 4, 8, 16, ... words by a fingerprint. Where a
stretch of m words occurs again within 2m words, the distance is proposed as a period. Occurrences that
overlap form an arithmetic progression, so between two progressions only the pairs that involve
an end of one are needed to see every distance. Each proposal is then extended in both
directions with the same dictionary. Stretches without such a neighbour are dropped from one length to
the next, so ordinary text costs little more than its first level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import ship, without

LEAST_WORDS = 12
#: Words of several texts that are searched together.
CHUNK_WORDS = 400_000
#: Length of the shortest factor; runs of up to twice this period are found by comparing shifted factors.
BASE = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of the factors that two neighbouring factors make up."""
    name = (left ^ (right * MIX + np.uint64(1))) * np.uint64(0xD6E8FEB86659FD93)
    return name ^ (name >> np.uint64(32))


class Factors:
    """Fingerprints of all factors of 1, 2, 4, ... words of a sequence, built as far as needed."""

    def __init__(self, words: np.ndarray):
        first = words.astype(np.int64).view(np.uint64)
        self.levels = [_join(first, first)]

    def names(self, level: int) -> np.ndarray:
        while len(self.levels) <= level:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(_join(last[:-half], last[half:]) if len(last) > half else last[:0])
        return self.levels[level]

    def common(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words agree from ``a`` and ``b`` on: forward (step 1) or before them (step -1); a < b."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            names, size = self.levels[level], 1 << level
            active = np.arange(len(a))
            while len(active):
                shift = length[active] if step > 0 else -length[active] - size
                left, right = a[active] + shift, b[active] + shift
                inside = (left >= 0) & (right < len(names))
                active, left, right = active[inside], left[inside], right[inside]
                active = active[names[left] == names[right]]
                length[active] += size
        return length


def _chains(at: np.ndarray, period: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One proposal for each series of equal periods whose factors touch, as these lie in one run."""
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = np.ones(len(at), bool)
    new[1:] = (period[1:] != period[:-1]) | (at[1:] - at[:-1] > size)
    return at[new], period[new]


def _expand(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an index and a number in its range [low, high)."""
    count = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(low)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + low[owner]


def find_runs(words: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """All maximal periodic stretches of a sequence of word numbers, as rows (start, end, period).

    A stretch has at least ``least`` (12 or more) words and twice its smallest period. Rows are sorted.
    """
    n, factors = len(words), Factors(words)
    names = factors.names(2)
    found = []
    for shift in range(1, min(2 * BASE, len(names) - 1) + 1):
        at = np.flatnonzero(names[:-shift] == names[shift:])
        found.append(_chains(at, np.full(len(at), shift), BASE))
    at, level = np.arange(len(names)), 2
    while len(at) and 2 << level < n:
        size, names = 1 << level, factors.names(level)
        at = at[at < len(names)]
        order = np.argsort(names[at], kind="stable")
        at, name = at[order], names[at][order]
        group = np.zeros(len(at), np.int64)
        group[1:] = np.cumsum(name[1:] != name[:-1])
        twice = np.bincount(group)[group] > 1
        at, group = at[twice], group[twice]
        key = group * (4 * n) + at
        ends = np.flatnonzero(np.diff(key, append=np.int64(1 << 62)) > size // 2)  # last ones of their progressions
        for left, right in ((ends, np.arange(len(at))), (np.arange(len(at)), ends)):
            low = np.searchsorted(key[right], key[left] + size, "right")
            owner, other = _expand(low, np.searchsorted(key[right], key[left] + 2 * size, "right"))
            start = at[left][owner]
            found.append(_chains(start, at[right][other] - start, size))
        at, level = np.sort(at), level + 1
    if not found:
        return np.zeros((0, 3), np.int64)
    at, period = (np.concatenate(part) for part in zip(*found))
    start = at - factors.common(at, at + period, -1)
    end = at + period + factors.common(at, at + period, 1)
    keep = end - start >= np.maximum(least, 2 * period)
    runs = np.unique(np.stack([start, end, period], 1)[keep], axis=0)
    first = np.ones(len(runs), bool)  # of each stretch only the smallest period
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    # Fingerprints proposed them; the words themselves decide.
    return np.array([r for r in runs[first] if np.array_equal(words[r[0]:r[1] - r[2]], words[r[0] + r[2]:r[1]])],
                    np.int64).reshape(-1, 3)


def _search(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """Runs of each text and the text without their repetitions."""
    known: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes + 1)
    words = np.empty(ends[-1], np.int64)
    for i, text in enumerate(texts):
        # Each text has word numbers of its own, so that factors are compared within texts only.
        words[ends[i] - 1 - len(text):ends[i]] = [known.setdefault(w, len(known)) + (i << 32) for w in text] + [-1 - i]
    runs = find_runs(words)
    bounds = np.searchsorted(runs[:, 0], np.append(0, ends))
    for i, text in enumerate(texts):
        own = runs[bounds[i]:bounds[i + 1]] - [[ends[i] - 1 - len(text)] * 2 + [0]]
        if len(own):
            covered = np.zeros(len(text) + 1, np.int64)
            np.add.at(covered, own[:, 0] + own[:, 2], 1)
            np.add.at(covered, own[:, 1], -1)
            text = [text[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
        yield own, b" ".join(text)


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with ``runs`` and ``collapsed``; columns of these names are replaced.

    Words are separated by ASCII white space and numbered from 0. ``runs`` are the maximal stretches of
    at least 12 words and two periods, by start and then period; ``collapsed`` joins the words by one space and
    keeps only the first period of each run. Null and empty texts have no words. There is no shuffle.
    """
    ship(docs.sparkSession)
    rows = without(docs, [c for c in ("runs", "collapsed") if c != text_col])
    at, added = rows.columns.index(text_col), F.lit("").alias("collapsed")
    schema = rows.select("*", F.lit(None).cast(RUNS).alias("runs"), added).schema

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, count, texts = 0, 0, []
            for i in range(batch.num_rows):
                texts.append((batch.column(at)[i].as_py() or "").encode("utf-8", "surrogatepass").split())
                count += len(texts[-1])
                if count >= CHUNK_WORDS or i + 1 == batch.num_rows:
                    yield _with_runs(batch.slice(first, len(texts)), list(_search(texts)))
                    first, count, texts = i + 1, 0, []

    return rows.mapInArrow(search, schema)


def _with_runs(batch: pa.RecordBatch, results: list[tuple[np.ndarray, bytes]]) -> pa.RecordBatch:
    runs = np.concatenate([r for r, _ in results])
    offsets = np.cumsum([0] + [len(r) for r, _ in results])
    order = [runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]]
    entries = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in order], ["start", "length", "period"])
    found = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)
    collapsed = pa.array([text for _, text in results], pa.binary()).cast(pa.string())
    return pa.RecordBatch.from_arrays([*batch.columns, found, collapsed], [*batch.schema.names, "runs", "collapsed"])

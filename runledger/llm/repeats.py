"""Removal of long byte strings that already occur earlier in the corpus.

A string is judged where its least-hashed part (its anchor) lies, so equal strings meet under the
same key wherever they stand. Neighbouring strings with one anchor travel as a single stretch of
text. Stretches under a key that occurs once are done; equal stretches leave only the
first; what remains, different stretches with one anchor, is compared by suffix arrays, in which
equal strings stand next to each other. Where a common line brings more stretches under an
anchor than one comparison should hold, they are dealt out again by longer anchors, in the end by
whole strings. Hashes choose what is compared; apart from whole stretches, which agree
on 120 bits, bytes decide what is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.common import by_bytes, ship, stored, without
from runledger.llm.suffix_array import suffix_array

LENGTH = 100
#: Sizes of the anchors in hundredths of a string; each later one deals out what is too much under the one before.
ANCHORS = (40, 70, 100)
#: Bytes compared at once, and the most that different stretches under one anchor may have together.
BATCH_BYTES = 1 << 18
#: Bytes of text that a task turns into stretches, or cuts, at a time.
STEP_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15

_powers = [np.ones(1, "u8"), np.ones(1, "u8")]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _sums(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial sums of the bytes, and the factors that move a difference to position 0."""
    n = len(text)
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            _powers[k] = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, base, "u8")])
    return np.r_[np.uint64(0), np.cumsum((text + np.uint64(1)) * _powers[0][:n])], _powers[1]


def substring_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every substring of ``size`` bytes."""
    sums, back = _sums(text)
    return _mix((sums[size:] - sums[:-size]) * back[: len(text) - size + 1])


def stretches(text: np.ndarray, length: int, share: int = ANCHORS[0]) -> tuple[np.ndarray, ...]:
    """The stretches of a text for strings of ``length`` bytes and anchors of ``share`` hundredths of that.

    Returns anchor, content hash, start, number of strings, and whether the anchor occurs
    more than once in the stretch, which may then repeat a string itself. Where the anchor is
    the whole string, every string is a stretch.
    """
    if len(text) < length:
        return tuple(np.array([], t) for t in ("u8", "u8", "i8", "i8", "?"))
    anchor = max(1, length * share // 100)
    width = length - anchor + 1
    if width == 1:
        start, data = np.arange(len(text) - length + 1), text.tobytes()
        content = np.array([xxhash.xxh3_64_intdigest(data[i : i + length]) for i in start.tolist()], "u8")
        return substring_hashes(text, length) >> np.uint64(8), content, start, np.ones_like(start), np.zeros(len(start), "?")
    hashes = substring_hashes(text, anchor) & ~np.uint64(255)
    place = (np.arange(len(hashes)) & 255).astype("u8")
    # The last byte tells occurrences apart: the first in one order is the last in the other.
    one, other = _least(hashes | place, width), _least(hashes | (place ^ np.uint64(255)), width)
    key = one >> np.uint64(8)
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    strings = np.diff(np.r_[start, len(key)])
    twice = np.maximum.reduceat((one ^ other) != 255, start) | (strings > width)
    sums, back = _sums(text)
    content = _mix((sums[start + strings + length - 1] - sums[start]) * back[start] + strings.astype("u8"))
    return key[start], content, start, strings, twice


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = np.minimum(values[:-step], values[step:])
        reach += step
    return values


def _repeated_parts(texts: list[tuple], length: int) -> Iterator[tuple[bytes, tuple, int, int]]:
    """The parts of ``texts`` made of strings whose hash occurs more than once in them."""
    joined = np.frombuffer(b"".join(t[0] for t in texts), "u1")
    if len(joined) < length:
        return
    first = np.cumsum([0, *(len(t[0]) for t in texts)])
    of = np.repeat(np.arange(len(texts)), np.diff(first))[: len(joined) - length + 1]
    inside = np.flatnonzero(np.arange(len(of)) + length <= first[of + 1])
    _, same, count = np.unique(substring_hashes(joined, length)[inside], return_inverse=True, return_counts=True)
    again = inside[count[same] > 1]
    if not len(again):
        return
    cut = np.flatnonzero(np.r_[True, (np.diff(again) != 1) | (np.diff(of[again]) != 0), True])
    for a, b in zip(cut[:-1], cut[1:]):
        content, place, k, start = texts[of[again[a]]]
        skip = int(again[a] - first[of[again[a]]])
        stop = int(again[b - 1] - first[of[again[a]]]) + length
        yield content[skip:stop], (*place[:-1], place[-1] + skip), k, start + skip


def later_copies(texts: list[bytes], order: list[tuple], length: int) -> list[tuple[int, int, int]]:
    """Spans (text, start, stop) of ``texts`` covered by strings that some text has earlier.

    ``order`` holds each text's place in the corpus, the last part counting bytes.
    """
    out: list[tuple[int, int, int]] = []
    parts = [(t, o, k, 0) for k, (t, o) in enumerate(zip(texts, order))]
    alike = True
    while alike:  # equal parts leave the first, which may then have nothing left in common with others
        earliest_part: dict[bytes, tuple] = {}
        alike = False
        for content, place, k, start in _repeated_parts(parts, length):
            own, kept = (place, k, start), earliest_part.get(content)
            if kept is None or own < kept:
                earliest_part[content], own = own, kept
            if own is not None:
                alike = True
                out.append((own[1], own[2], own[2] + len(content)))
        parts = [(content, *own) for content, own in earliest_part.items()]
    if not parts:
        return out

    symbols = np.concatenate([x for p in parts for x in (np.frombuffer(p[0], "u1").astype("i4") + 1, [0])])
    sizes = np.array([len(p[0]) + 1 for p in parts])
    part = np.repeat(np.arange(len(parts)), sizes)
    at = np.arange(len(symbols)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    suffixes = np.array(suffix_array(symbols.tolist()))
    suffixes = suffixes[at[suffixes] + length < sizes[part[suffixes]]]
    views = np.lib.stride_tricks.sliding_window_view(symbols, length)
    differ = np.array([not np.array_equal(views[a], views[b]) for a, b in zip(suffixes[:-1], suffixes[1:])], bool)
    group = np.cumsum(np.r_[0, differ])
    earliest: dict[int, tuple] = {}
    ranked = [((*parts[part[s]][1][:-1], parts[part[s]][1][-1] + int(at[s])), s) for s in suffixes.tolist()]
    for g, own in zip(group.tolist(), ranked):
        earliest[g] = min(earliest.get(g, own), own)
    later = sorted(s for g, (_, s) in zip(group.tolist(), ranked) if earliest[g][1] != s)
    bounds = np.flatnonzero(np.r_[True, np.diff(later) != 1, True]) if later else []
    for a, b in zip(bounds[:-1], bounds[1:]):
        _, _, k, start = parts[part[later[a]]]
        out.append((k, start + int(at[later[a]]), start + int(at[later[b - 1]]) + length))
    return out


def _bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _deal(texts: DataFrame, length: int, share: int) -> tuple[DataFrame, DataFrame]:
    """The strings of ``texts`` (row, doc, base, text) by anchors of one size.

    A text is the part of its row from byte ``base`` on. Returns the spans (row, start, stop) of
    stretches that an equal one precedes, and the different stretches that share an anchor; those
    are ``many`` if they have too many bytes together and a longer anchor can part them.
    """
    kind = texts.schema["doc"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_bytes(whole, 3, STEP_BYTES)):
            found = [stretches(np.frombuffer(t, "u1"), length, share) for t in batch.column(3).to_pylist()]
            of = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
            key, content, start, strings, twice = map(np.concatenate, zip(*found)) if found else [np.array([], "u8")] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view("i8")), pa.array(content.view("i8")), *(batch.column(k).take(of) for k in range(3)),
                 pa.array(start.astype("i8") << 32 | strings.astype("i8") << 1 | twice.astype("i8"))],
                names=["key", "content", "row", "doc", "base", "place"])

    # Dealt out by key once: counting and choosing read the same exchange.
    parts = texts.mapInArrow(split, f"key long, content long, row long, doc {kind}, base int, place long").repartition("key")
    repeated = parts.groupBy("key").agg(F.count("*").alias("n"), F.max(F.col("place") % 2).alias("twice")).where("n > 1 or twice = 1").select("key")
    parts = stored(
        parts.join(repeated, "key", "left_semi").select(
            "key", "content", "row", "doc", (F.col("base") + F.shiftright("place", 32)).cast("int").alias("start"),
            F.shiftright("place", 1).bitwiseAND(2**31 - 1).cast("int").alias("strings"), "base", (F.col("place") % 2 == 1).alias("twice")),
        "stretches")
    first = stored(
        parts.groupBy("key", "content").agg(
            F.min(F.struct("doc", "row", "start", "strings", "base")).alias("first"), F.max("twice").alias("twice")), "first-stretches")
    copies = (
        parts.join(first, ["key", "content"]).where((F.col("row") != F.col("first.row")) | (F.col("start") != F.col("first.start")))
        .select("row", "start", (F.col("start") + F.col("strings") + length - 1).alias("stop"))
    )

    size = F.sum(F.col("first.strings") + length - 1)
    several = first.groupBy("key").agg(F.count("*").alias("n"), F.max("twice").alias("twice"), size.alias("size")).where("n > 1 or twice").select(
        "key", ((F.col("size") > BATCH_BYTES) & F.lit(share < ANCHORS[-1])).alias("many"))
    wanted = first.join(several, "key").groupBy(F.col("first.row").alias("row"), F.col("first.base").alias("base")).agg(
        F.collect_list(F.struct("key", "first.start", "first.strings", "many")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_bytes(whole, 3, STEP_BYTES)):
            of, key, start, content, many = [], [], [], [], []
            for i, (base, text, parts_) in enumerate(zip(*(batch.column(k).to_pylist() for k in (2, 3, 4)))):
                for p in parts_:
                    of.append(i)
                    key.append(p["key"])
                    start.append(p["start"])
                    content.append(text[p["start"] - base : p["start"] - base + p["strings"] + length - 1])
                    many.append(p["many"])
            of = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(key, pa.int64()), batch.column(0).take(of), batch.column(1).take(of), pa.array(start, pa.int32()),
                 pa.array(content, pa.binary()), pa.array(many, pa.bool_())],
                names=["key", "row", "doc", "start", "content", "many"])

    different = texts.join(wanted, ["row", "base"]).select("row", "doc", "base", "text", "parts").mapInArrow(
        cut, f"key long, row long, doc {kind}, start int, content binary, many boolean")
    return copies, stored(different, "different-stretches")


def compared_parts(texts: DataFrame, length: int) -> tuple[list[DataFrame], list[DataFrame]]:
    """Spans of later copies found by hash, and the stretches (key, row, doc, start, content) to compare under each key."""
    copies, compared = [], []
    for share in ANCHORS:
        found, different = _deal(texts, length, share)
        copies.append(found)
        compared.append(different.where("not many").drop("many"))
        texts = different.where("many").select("row", "doc", F.col("start").alias("base"), F.col("content").alias("text"))
        if texts.isEmpty():
            break
    return copies, compared


def joined_spans(spans: DataFrame) -> DataFrame:
    """Spans (row, start, stop) with those that touch or overlap made one, as strings may have come one by one."""
    before = Window.partitionBy("row").orderBy("start", "stop")
    new = F.col("start") > F.coalesce(F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    return (
        spans.withColumn("new", new.cast("int")).withColumn("part", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "part").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("part")
    )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Every row of ``docs`` without the bytes of strings that also start earlier in the corpus.

    Adds ``removed``, the maximal spans of UTF-8 bytes covered by a string of ``length`` bytes that
    starts earlier (in a row with a smaller id, or further up in the same text), and ``rest``, the other
    bytes. Strings never cross texts and are judged on the input. Rows that share an id, or have
    none, follow in stored order. Null and short texts lose nothing. Input columns with the
    names of added ones are replaced. ``docs`` must be a stored table, or otherwise give the
    same rows in the same partitions each time it is read.
    """
    ship(docs.sparkSession)
    rows = without(docs, [c for c in ("removed", "rest", "_row", "_spans") if c not in (id_col, text_col)])
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    copies, compared = compared_parts(
        rows.select(F.col("_row").alias("row"), F.col(id_col).alias("doc"), F.lit(0).alias("base"), text.alias("text")), length)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def spans() -> pa.RecordBatch:
            order = [((doc is not None, doc if doc is not None else 0), row, start) for _, row, doc, start, _ in held]
            found = later_copies([h[4] for h in held], order, length)
            return pa.RecordBatch.from_arrays(
                [pa.array([held[k][1] for k, _, _ in found], pa.int64()), pa.array([held[k][3] + a for k, a, _ in found], pa.int32()),
                 pa.array([held[k][3] + b for k, _, b in found], pa.int32())], names=["row", "start", "stop"])

        for batch in batches:
            for part in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= BATCH_BYTES and part[0] != held[-1][0]:
                    yield spans()
                    held.clear()
                    size = 0
                held.append(part)
                size += len(part[4])
        if held:
            yield spans()

    different = [c.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "row long, start int, stop int") for c in compared]
    spans = joined_spans(reduce(DataFrame.unionByName, copies + different)).groupBy(F.col("row").alias("_row")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_spans"))
    joined = rows.join(spans, "_row", "left").drop("_row")
    at = joined.columns.index(text_col)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in by_bytes(whole, at, STEP_BYTES)):
            removed, kept = [], []
            for text, own in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                text, spans, left, end = _bytes(text), sorted(own or [], key=lambda s: s["start"]), [], 0
                for span in spans:
                    left.append(text[end : span["start"]])
                    end = span["stop"]
                removed.append(spans)
                kept.append(b"".join([*left, text[end:]]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(removed, batch.schema.types[-1]), pa.array(kept, pa.binary())],
                names=[*batch.schema.names[:-1], "removed", "rest"])

    out = joined.withColumnRenamed("_spans", "removed").withColumn("rest", F.lit(None).cast("binary"))
    return joined.mapInArrow(rest, out.schema)

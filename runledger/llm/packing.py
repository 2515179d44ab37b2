"""Best-fit packing of tokenised documents into fixed-length training sequences.

Documents become pieces of at most ``capacity`` tokens. Packing is hierarchical: each
task packs the pieces it reads by best fit and emits the nearly full bins; the
underfull ones become items of the next round, which packs them the same way in fewer
and fewer groups. Only bin numbers and fill levels move between rounds.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import ship, stored

CAPACITY = 1024
NEARLY_FULL = 0.99
GROUP = 1 << 18
END_ID = 2
CACHED_UNITS = 600_000
#: How the tokenizer splits a text before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PUNCTUATION = ".,;:!?%*#$&"

_encoders: dict[str, "_Encoder"] = {}


class _Encoder:
    """Token ids of a text as little-endian 32-bit integers, with a cache by word.

    Reads the vocabulary of a byte-level BPE tokenizer file, whose ids follow the order of
    its merges. No token joins characters across a space that starts a word, so a text splits
    there and each distinct word is encoded once. Texts with other white space next to
    a space are encoded whole.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        # The file writes bytes as characters: printable ones as themselves, the others from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*shown}))}
        special = {t["content"] for t in data["added_tokens"]}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in data["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        encode = self.encoding.encode_ordinary
        return [array("I", encode(t)).tobytes() for t in texts]

    def learn(self, units: set[str]) -> None:
        """Encode new units. Closing punctuation never joins the letters before it, so words go without it."""
        tails = {}
        for unit in units:
            word = unit.rstrip(PUNCTUATION)
            if word != unit and word[-1:].isalpha():
                tails[unit] = word, unit[len(word):]
        parts = {p for pair in tails.values() for p in pair} | (units - tails.keys())
        new = [p for p in parts if p not in self.known]
        self.known.update(zip(new, self.encode(new)))
        for unit, (word, tail) in tails.items():
            self.known[unit] = self.known[word] + self.known[tail]

    def batch(self, texts: list[str]) -> Iterator[bytes]:
        for text in texts:
            if not text:
                yield b""
                continue
            first, *rest = text.split(" ")
            units = [first, *[" " + w for w in rest]]
            new = {u for u in units if u not in self.known}
            if any(len(u) < 2 or u[1].isspace() for u in new if u[:1] == " "):
                yield self.encode([text])[0]
                continue
            if new:
                if len(self.known) > CACHED_UNITS:
                    self.known.clear()
                    new = set(units)
                self.learn(new)
            yield b"".join(map(self.known.__getitem__, units))


def _encoder(path: str) -> _Encoder:
    if path not in _encoders:
        _encoders[path] = _Encoder(path)
    return _encoders[path]


def token_pieces(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = CAPACITY
) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each document ended by id 2.

    Returns the id column, ``piece`` (from 0), ``start`` (tokens of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Only a longer
    document is cut; its first piece takes the remainder, the others are full. A null or
    empty text gives one piece with the end id.
    """
    ship(docs.sparkSession)
    kind = docs.schema[id_col].dataType
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            row, piece, start, length, ids = [], [], [], [], []
            for i, tokens in enumerate(encoder.batch(batch.column(1).to_pylist())):
                tokens += end
                n = len(tokens) // 4
                at, stop, k = 0, n % capacity or capacity, 0
                while at < n:
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(stop - at)
                    ids.append(tokens[4 * at : 4 * stop])
                    at, stop, k = stop, stop + capacity, k + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
                names=[id_col, "piece", "start", "length", "ids"],
            )

    chosen = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")))
    return chosen.mapInArrow(cut, f"`{id_col}` {kind.simpleString()}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the bin and offset of each item, and the fill of each bin."""
    bins, offsets = np.zeros(len(lengths), "i8"), np.zeros(len(lengths), "i8")
    order = np.argsort(-lengths, kind="stable")
    whole = int((lengths >= capacity).sum())
    bins[order[:whole]] = np.arange(whole)
    fill = [capacity] * whole
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set while a bin with room r is open
    for i in order[whole:].tolist():
        size = int(lengths[i])
        rooms = open_rooms >> size
        if rooms:
            room = size + (rooms & -rooms).bit_length() - 1
            b = free[room].pop()
            if not free[room]:
                open_rooms &= ~(1 << room)
        else:
            room, b = capacity, len(fill)
            fill.append(0)
        bins[i], offsets[i] = b, capacity - room
        fill[b] += size
        if room > size:
            free[room - size].append(b)
            open_rooms |= 1 << (room - size)
    return bins, offsets, np.array(fill, "i8")


def _pack_round(items: DataFrame, size_col: str, number: int, capacity: int) -> DataFrame:
    """``items`` with ``bin``, ``offset`` in it and the bin's ``fill``, packed per task in groups of rows."""
    names = items.columns
    at = names.index(size_col)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = (number << 58) | (TaskContext.get().partitionId() << 32)
        held: list[pa.RecordBatch] = []

        def emit() -> pa.RecordBatch:
            nonlocal base
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            bins, offsets, fill = best_fit(rows.column(at).to_numpy(zero_copy_only=False), capacity)
            out = pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(bins + base), pa.array(offsets), pa.array(fill[bins])],
                names=[*names, "bin", "offset", "fill"],
            )
            base += len(fill)
            held.clear()
            return out

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= GROUP:
                yield emit()
        if held:
            yield emit()

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.mapInArrow(pack, f"{fields}, bin long, offset long, fill long")


def pack(pieces: DataFrame, capacity: int = CAPACITY, nearly_full: float = NEARLY_FULL) -> DataFrame:
    """``pieces`` (any rows with a ``length`` from 1 to ``capacity``) with their place in a sequence.

    Adds ``sequence_id`` and ``offset``; the offsets of a sequence run from 0 without
    gaps. An empty table gives an empty result. Rounds end when one group has seen every
    underfull bin or when a round saves less than one bin in a hundred.
    """
    ship(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    own = [c if c == "length" else f"_own{i}" for i, c in enumerate(pieces.columns)]  # apart from the columns added here
    placed = stored(_pack_round(pieces.toDF(*own), "length", 0, capacity), "packed")
    full = int(capacity * nearly_full)
    merged = None  # bin of the first round -> its bin and offset in the latest round
    left = placed.where((F.col("fill") < full) & (F.col("offset") == 0)).select(F.col("bin").alias("item"), "fill")
    count, number = left.count(), 1
    while count > 1:
        groups = -(-count // GROUP)
        items = left.withColumnRenamed("fill", "size").repartition(groups)
        round_ = stored(_pack_round(items, "size", number, capacity), "packed")
        step = round_.select("item", F.col("bin").alias("to"), F.col("offset").alias("shift"))
        merged = step if merged is None else (
            merged.join(step.select(F.col("item").alias("to"), F.col("to").alias("next"), F.col("shift").alias("more")),
                        "to", "left")
            .select("item", F.coalesce("next", "to").alias("to"),
                    (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        )
        left = round_.where((F.col("fill") < full) & (F.col("offset") == 0)).select(F.col("bin").alias("item"), "fill")
        before, count, number = count, left.count(), number + 1
        if groups == 1 or count > 0.99 * before:
            break
    if merged is not None:
        placed = placed.join(merged, F.col("bin") == F.col("item"), "left").withColumns(
            {"bin": F.coalesce("to", "bin"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))}
        )
    return placed.select(*own, "bin", "offset").toDF(*pieces.columns, "sequence_id", "offset")

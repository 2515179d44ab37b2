"""Near-duplicate texts: a Jaccard join on word 5-grams with Bayesian pruning.

Texts with the same set of 5-grams form one class, so copies cost one row. Classes that
share a MinHash band are candidates. They compare their MinHash values step by step and drop out
once the posterior probability of reaching the threshold is negligible, so classes that only
happen to share a band are never brought together. Those left form clusters, in which pairs are
pruned the same way and then verified on their exact 5-gram sets. Bands and clusters of any
size are compared in blocks, which return links that join their texts instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.common import byte_words, keeping_columns, ship, stored, without
from runledger.llm.components import components

WORDS = 5
THRESHOLD = 0.8
#: A pair at the threshold shares no band with probability (1 - 0.8**3)**20 = 6e-7.
BANDS, BAND_ROWS = 20, 3
STEP = 12
#: A pair is dropped once it reaches the threshold with a lower probability than this.
TOLERANCE = 1e-6
BLOCK_ROWS = 512
BLOCK_BYTES = 4 << 20
#: Rows of a block of one band's classes.
BAND_BLOCK_ROWS = 4096
CACHED_WORDS = 300_000
SLICE_WORDS = 300_000

NO_ROW = np.iinfo("i8").max

_random = np.random.default_rng(5)
FACTORS = _random.integers(1, 2**63, BANDS * BAND_ROWS, dtype="u8") * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, BANDS * BAND_ROWS, dtype="u8")


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_sets(texts: list[str | None], known: dict[bytes, int]) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word 5-grams; a shorter text is one gram.

    ``known`` keeps the hashes of words from call to call.
    """
    out = []
    for text in texts:
        words = byte_words(text)
        new = {w for w in words if w not in known}
        if new:
            if len(known) > CACHED_WORDS:
                known.clear()
                new = set(words)
            known.update((w, xxhash.xxh3_64_intdigest(w)) for w in new)
        h = np.fromiter(map(known.__getitem__, words), "u8", len(words))
        if len(h):
            size = min(WORDS, len(h))
            grams = np.full(len(h) - size + 1, len(h) if len(h) < WORDS else 0, "u8")
            for k in range(size):
                grams = grams * np.uint64(0x9E3779B97F4A7C15) + h[k : len(h) - size + 1 + k]
            h = np.unique(_mix(grams))
        out.append(h)
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    out = np.empty((len(sets), len(FACTORS)), "u4")
    at = 0
    while at < len(sets):
        stop, total = at, 0
        while stop < len(sets) and (stop == at or total < SLICE_WORDS):
            total += len(sets[stop])
            stop += 1
        grams = np.concatenate(sets[at:stop])
        first = np.cumsum([0, *map(len, sets[at : stop - 1])])
        for k, (a, b) in enumerate(zip(FACTORS, SHIFTS)):
            out[at:stop, k] = np.minimum.reduceat(((grams * a + b) >> np.uint64(32)).astype("u4"), first)
        at = stop
    return out


def fewest_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> dict[int, int]:
    """After n compared MinHash values, the fewest equal ones that keep a pair.

    With a uniform prior, the similarity given m of n equal values has a
    Beta(m + 1, n - m + 1) distribution.
    """
    s = np.linspace(0.0005, 0.9995, 1000)
    out = {}
    for n in range(STEP, len(FACTORS) + 1, STEP):
        for m in range(n + 1):
            log = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(s) + (n - m) * np.log1p(-s)
            if np.exp(log[s >= threshold]).sum() / 1000 >= tolerance:
                out[n] = m
                break
    return out


def similar(left: list[np.ndarray], right: list[np.ndarray], threshold: float = THRESHOLD) -> np.ndarray:
    """Which rows of ``left`` and ``right`` have Jaccard similarity of at least ``threshold``."""
    a, b = signatures(left), signatures(right)
    i, j = np.divmod(np.arange(len(a) * len(b)), max(len(b), 1))
    equal = np.zeros(len(i), "i4")
    for n, fewest in fewest_matches(threshold).items():
        for k in range(n - STEP, n):
            equal += a[i, k] == b[j, k]
        keep = equal >= fewest
        i, j, equal = i[keep], j[keep], equal[keep]
    out = np.zeros((len(a), len(b)), bool)
    if len(i):
        size_a, size_b = np.array(list(map(len, left))), np.array(list(map(len, right)))
        common = _common(left, right, i, j)
        # In whole numbers where the threshold has few decimals, so that ties count.
        part = round(threshold * 10_000)
        out[i, j] = common * 10_000 >= part * (size_a[i] + size_b[j] - common)
    return out


def _common(left: list[np.ndarray], right: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the given pairs."""
    if len(i) <= 4 * (len(left) + len(right)):
        return np.array([len(np.intersect1d(left[x], right[y], assume_unique=True)) for x, y in zip(i, j)], "i8")
    rows, cols = np.unique(i), np.unique(j)
    grams = np.concatenate([*(left[x] for x in rows), *(right[y] for y in cols)])
    owner = np.repeat(np.arange(len(rows) + len(cols)), [*(len(left[x]) for x in rows), *(len(right[y]) for y in cols)])
    _, number, count = np.unique(grams, return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    use = shared[number]
    number, owner = place[number[use]], owner[use]
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    total = np.zeros((len(rows), len(cols)), "f4")
    for at in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(number, [at, at + 4096])
        grid = np.zeros((len(rows) + len(cols), 4096), "f4")
        grid[owner[a:b], number[a:b] - at] = 1
        total += grid[: len(rows)] @ grid[len(rows) :].T
    return total[np.searchsorted(rows, i), np.searchsorted(cols, j)].astype("i8")


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Row, text size, keys of the 5-gram set and of its MinHash bands and of the text, and the low bytes of the MinHash values."""
    known: dict[bytes, int] = {}
    for batch in batches:
        texts = batch.column(2).to_pylist()
        sets = gram_sets(texts, known)
        full = [k for k, s in enumerate(sets) if len(s)]
        keys: list = [None] * len(sets)
        bands: list = [None] * len(sets)
        sketches: list = [None] * len(sets)
        if full:
            least = signatures([sets[k] for k in full])
            values = least.astype("u8").reshape(-1, BANDS, BAND_ROWS)
            band = np.arange(BANDS, dtype="u8")[None, :] * np.uint64(0xD6E8FEB86659FD93)
            for r in range(BAND_ROWS):
                band = _mix(band + values[:, :, r] + np.uint64(r + 1))
            for k, row, low in zip(full, band.view("i8"), least.astype("u1")):
                keys[k], bands[k], sketches[k] = xxhash.xxh3_128_digest(sets[k].tobytes()), row, low.tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
             pa.array([xxhash.xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in texts], pa.binary()),
             pa.array(sketches, pa.binary())],
            names=["row", "bytes", "grams", "bands", "text", "sketch"],
        )


def joining_links(sketches: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (two arrays of positions) that join all rows of a group which may be similar, directly or in a chain.

    ``sketches`` holds the low bytes of each row's MinHash values and ``first`` where each group
    begins, then the end. Low bytes are equal at least as often as whole values, so no
    pair is dropped that these would keep. One row at a time is compared with all others of its group; those
    that the first one is linked to need no turn of their own, as they are joined already.
    """
    group = np.repeat(np.arange(len(first) - 1), np.diff(first))
    cluster, into = np.arange(len(group)), np.arange(len(group))
    members, turn = np.arange(len(group)), np.arange(len(group))
    leader = np.full(len(first) - 1, -1)
    rules, found, opening = fewest_matches(), [], True
    while len(turn):
        groups, at = np.unique(group[turn], return_index=True)
        leader[:] = -1
        leader[groups] = turn[at]
        turn = np.delete(turn, at)
        members = members[leader[group[members]] >= 0]
        a, b = members, leader[group[members]]
        apart = cluster[a] != cluster[b]
        a, b = a[apart], b[apart]
        equal = np.zeros(len(a), "i4")
        for n, fewest in rules.items():
            step = slice(n - STEP, n)
            equal += (sketches[a, step] == sketches[b, step]).sum(1, dtype="i4")
            keep = equal >= fewest
            a, b, equal = a[keep], b[keep], equal[keep]
        old, at = np.unique(cluster[a], return_index=True)
        found.append((old, b[at]))
        into[old] = cluster[b[at]]
        cluster[members] = into[cluster[members]]
        if opening:
            turn, opening = np.setdiff1d(turn, a, assume_unique=True), False
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.array([], "i8"),) * 2


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between classes of one band's block, whose rows follow one another."""
    keys, rows, sketches = np.empty((0, 3), "i8"), np.empty(0, "i8"), np.empty((0, len(FACTORS)), "u1")
    for batch in chain(batches, [None]):
        if batch is not None:
            more = np.stack([batch.column(c).to_numpy().astype("i8") for c in range(3)], 1)
            keys, rows = np.concatenate([keys, more]), np.concatenate([rows, batch.column(3).to_numpy()])
            low = np.frombuffer(b"".join(batch.column(4).to_pylist()), "u1").reshape(-1, len(FACTORS))
            sketches = np.concatenate([sketches, low])
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(1)]) if len(keys) else np.array([], "i8")
        first = first if batch is not None else np.r_[first, len(keys)]  # the last group may go on in the next batch
        if len(first) > 1:
            end = first[-1]
            a, b = joining_links(sketches[:end], first)
            yield pa.RecordBatch.from_arrays([pa.array(rows[a]), pa.array(rows[b])], names=["a", "b"])
            keys, rows, sketches = keys[end:], rows[end:], sketches[end:]


def _links(rows: pa.Table) -> pa.Table:
    """Verified links between the two blocks of a group: a count per text, and the first text it is joined to."""
    side = rows.column("side").to_numpy()
    tags, texts = rows.column("row").to_numpy(), rows.column("t").to_pylist()
    sets = gram_sets(texts, {})
    a = np.flatnonzero(side <= 1)
    b = np.flatnonzero(side >= 1)
    alike = similar([sets[k] for k in a], [sets[k] for k in b])
    alike &= tags[a][:, None] != tags[b][None, :]
    one = bool(len(a)) and side[0] == 1  # the block against itself: every pair shows on both sides
    root_a, root_b, last = tags[a], tags[b], None
    while last is None or not np.array_equal(last, root_a):
        last = root_a
        root_a = np.minimum(root_a, np.where(alike, root_b, NO_ROW).min(1, initial=NO_ROW))
        root_b = root_a if one else np.minimum(root_b, np.where(alike, root_a[:, None], NO_ROW).min(0, initial=NO_ROW))
    texts_with = rows.column("texts").to_numpy()  # different texts that share a set
    out = [(tags[a], alike @ texts_with[b], root_a)] + ([] if one else [(tags[b], texts_with[a] @ alike, root_b)])
    node, links, root = (np.concatenate(x) for x in zip(*out))
    keep = links > 0
    return pa.table({"row": pa.array(node[keep], pa.int64()), "links": pa.array(links[keep], pa.int64()), "near": pa.array(root[keep], pa.int64())})


def _in_block_pairs(rows: DataFrame, row: str) -> DataFrame:
    """Each row once for every pair (``low``, ``high``) of blocks with its ``own``, where its group has ``blocks`` of them."""
    dealt = rows.withColumn("own", F.pmod(F.xxhash64(row), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return dealt.withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of near-duplicates.

    Adds ``class_id``, the id of the row that stands for the group; ``n_links``, the number of
    other texts (copies counted once) with Jaccard similarity of at least 0.8 on
    word 5-grams; and ``stays``, true for one row of each group. Groups are chains of such
    links. Texts without words, null ones included, link to nothing. Ids may be null or
    repeat. Input columns with the names of added ones are replaced. ``docs`` must be a
    stored table, or otherwise give the same rows in the same partitions each time it is read.
    """
    ship(docs.sparkSession)
    rows = without(docs, [c for c in ("class_id", "n_links", "stays", "_row") if c not in (id_col, text_col)]).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    text = F.coalesce(F.col(text_col), F.lit(""))
    prints = stored(
        rows.select(F.col("_row"), F.octet_length(text).cast("long"), text)
        .mapInArrow(_prints, "row long, bytes long, grams binary, bands array<long>, text binary, sketch binary"), "prints")
    classes = prints.where("grams is not null").groupBy("grams").agg(
        F.min("row").alias("row"), F.min_by("bytes", "row").alias("bytes"), F.min_by("bands", "row").alias("bands"),
        F.min_by("sketch", "row").alias("sketch"), F.count_distinct("text").alias("texts"),
    )
    classes = stored(classes, "classes")
    bands = classes.select("row", "sketch", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select(
        "band", F.ceil(F.col("n") / BAND_BLOCK_ROWS).cast("int").alias("blocks")
    )
    candidates = _in_block_pairs(bands.join(shared, "band"), "row").select("band", "low", "high", "row", "sketch")
    links = candidates.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high")
    clusters = components(links.mapInArrow(_candidates, "a long, b long"))

    members = clusters.join(classes.select(F.col("row").alias("node"), "bytes", "texts"), "node")
    blocks = members.groupBy("root").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    )
    placed = _in_block_pairs(members.join(blocks, "root"), "node").select(
        F.col("node").alias("_row"), "root", "texts", "low", "high",
        F.when(F.col("own") == F.col("other"), 1).when(F.col("own") < F.col("other"), 0).otherwise(2).alias("side"),
    )
    found = stored(
        rows.select("_row", text.alias("t")).join(placed, "_row")
        .select(F.col("_row").alias("row"), "root", "low", "high", "side", "texts", "t")
        .groupBy("root", "low", "high").applyInArrow(_links, "row long, links long, near long"), "near")
    groups = components(found.select(F.col("row").alias("a"), F.col("near").alias("b")))
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    linked = groups.join(counts, F.col("node") == F.col("row")).select("node", "root", "n_links")

    by_class = classes.select("grams", F.col("row").alias("node"), "texts").join(linked, "node", "left").select(
        "grams", F.coalesce("root", "node").alias("group"),
        (F.coalesce("n_links", F.lit(0)) + F.col("texts") - 1).alias("n_links"),
    )
    marked = prints.select(F.col("row").alias("_row"), "grams").join(by_class, "grams", "left").select(
        "_row", F.coalesce("group", "_row").alias("group"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
    marked = stored(marked, "marked")
    heads = marked.where("_row = group").select("group", "_row").join(rows.select("_row", F.col(id_col).alias("class_id")), "_row").drop("_row")
    return (
        rows.join(marked, "_row").join(heads, "group", "left")
        .withColumn("stays", F.col("_row") == F.col("group")).drop("_row", "group")
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, columns unchanged."""
    return keeping_columns(docs, lambda rows: near_copies(rows).where("stays"), "doc_id", "text")

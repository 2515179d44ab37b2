import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from runledger.llm import packing
from runledger.llm.common import stored, table

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(docs):
    pieces = stored(packing.token_pieces(docs.select(F.monotonically_increasing_id().alias("n"), "text"), FILE, "n"), "pieces")
    rows = packing.pack(pieces).collect()
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    texts = {r.n: r.text for r in docs.select(F.monotonically_increasing_id().alias("n"), "text").collect()}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.n].append(r)
        by_sequence[r.sequence_id].append(r)
    assert by_doc.keys() == texts.keys()
    for n, own in by_doc.items():
        own.sort(key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(texts[n] or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert all(r.length == 1024 for r in own[1:]) and (len(own) > 1 or own[0].length <= 1024)
    for own in by_sequence.values():
        own.sort(key=lambda r: r.offset)
        assert [r.offset for r in own] == np.cumsum([0, *(r.length for r in own[:-1])]).tolist()
        assert sum(r.length for r in own) <= 1024
    return len(by_sequence), sum(r.length for r in rows)


def test_round_trip_and_fill(spark, small_folder):
    used, tokens = check(table(spark, small_folder, "documents"))
    assert used <= 1.05 * tokens / 1024 + 1


def test_odd_rows(odd_docs):
    check(odd_docs)


def test_many_groups_merge(spark, monkeypatch, tmp_path):
    """Small groups leave many underfull bins, which later rounds combine."""
    monkeypatch.setattr(packing, "GROUP", 50)
    path = str(tmp_path / "pieces")
    spark.range(3000).select("id", (F.pmod(F.xxhash64("id"), F.lit(700)) + 1).alias("length")).repartition(20).write.parquet(path)
    rows = packing.pack(spark.read.parquet(path)).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(rows.id) == list(range(3000))
    group = rows.groupby("sequence_id")
    assert (rows.offset == group.length.cumsum() - rows.length).all()
    assert group.length.sum().max() <= 1024
    assert len(group) <= 1.05 * rows.length.sum() / 1024


def test_empty(no_docs):
    assert packing.pack(packing.token_pieces(no_docs, FILE)).count() == 0


@pytest.mark.parametrize("lengths", [[1024], [512, 512], [1, 1023, 600, 424, 700]])
def test_best_fit(lengths):
    bins, offsets, fill = packing.best_fit(np.array(lengths), 1024)
    assert fill.sum() == sum(lengths) and fill.max() <= 1024
    assert len(fill) == -(-sum(lengths) // 1024)

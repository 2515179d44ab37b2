import random
import re

import pytest
from text_rows import store
from pyspark.sql import types as T

from runledger.llm.common import table
from runledger.llm.decontamination import drop_contaminated, find_passages

ITEMS = T.StructType([T.StructField("item_id", T.LongType()), T.StructField("text", T.StringType())])


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        size = min(10, len(w))
        for j in range(len(w) - size + 1 if size else 0):
            for i in range(len(own) - size + 1):
                if own[i : i + size] == w[j : j + size]:
                    hit.update(range(i, i + size))
                    found.add(item)
    return len(own), hit, found


def check(docs, benchmark, **options):
    items = [tuple(r) for r in benchmark.collect()]
    rows = find_passages(docs, benchmark, **options).select("text", "n_words", "hits", "matches").collect()
    assert len(rows) == docs.count()
    for r in rows:
        n, hit, found = expected(r.text, items)
        assert r.n_words == n
        assert {i for h in r.hits for i in range(h.start, h.stop)} == hit
        assert {m.item_id for m in r.matches} == found
        for m in r.matches:
            passage = words(dict(items)[m.item_id]) if len(dict(items)) == len(items) else None
            text = words(r.text)[m.start : m.start + m.words]
            assert passage is None or any(passage[j : j + m.words] == text for j in range(len(passage)))
    return rows


def test_matches_brute_force(spark, tmp_path):
    rnd = random.Random(3)
    draw = lambda n: " ".join(rnd.choice("a b c dd É1".split()) for _ in range(n))
    items = [(k, draw(rnd.choice([1, 4, 9, 10, 11, 14]))) for k in range(2, 14)] + [(20, None), (21, ""), (22, "A b,C dd"), (22, "a B c dd")]
    docs = [(k, f"{draw(rnd.randrange(60))} zz {rnd.choice(items)[1] or ''}", None, "x", "y", "z") for k in range(40)]
    docs = store(spark, tmp_path, docs)
    benchmark = store(spark, tmp_path, items, ITEMS, "benchmark")
    check(docs, benchmark)
    check(docs, benchmark, block_bytes=40)  # several blocks give the same


def test_given_tables(spark, small_folder):
    rows = check(table(spark, small_folder, "documents"), table(spark, small_folder, "benchmark"))
    assert any(r.matches for r in rows)


def test_odd_and_empty(spark, odd_docs, tmp_path):
    none = store(spark, tmp_path, [], ITEMS, "none")
    assert drop_contaminated(odd_docs, none).count() == odd_docs.count()
    one = store(spark, tmp_path, [(None, "same text here for all"), (1, None)], ITEMS, "one")
    left = drop_contaminated(odd_docs, one)
    assert left.columns == odd_docs.columns
    assert left.count() == odd_docs.count() - 4


@pytest.mark.parametrize("window", [2, 3])
def test_other_windows(spark, tmp_path, window):
    docs = store(spark, tmp_path, [(1, "a b c d", None, None, None, None)])
    items = store(spark, tmp_path, [(5, "x b c y")], ITEMS, "items")
    assert find_passages(docs, items, window=window).first().hits == ([(1, 3)] if window == 2 else [])

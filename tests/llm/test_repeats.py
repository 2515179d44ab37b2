import hashlib
import random

from pyspark.sql import functions as F
from text_rows import store

from runledger.llm import queries, repeats
from runledger.llm.common import table
from runledger.llm.repeats import remove_repeats
from runledger.llm.suffix_array import suffix_array


def expected(rows, length):
    """Removed spans per row, with every string of the corpus looked up one by one."""
    seen, out = set(), []
    for text in rows:
        b, covered = (text or "").encode(), set()
        for i in range(len(b) - length + 1):
            if b[i : i + length] in seen:
                covered.update(range(i, i + length))
            seen.add(b[i : i + length])
        out.append(bytes(c for i, c in enumerate(b) if i not in covered))
    return out


def test_suffix_array():
    rnd = random.Random(4)
    for _ in range(500):
        text = [rnd.randrange(rnd.choice([1, 2, 3, 6])) for _ in range(rnd.randrange(40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_matches_brute_force(spark, tmp_path):
    rnd = random.Random(6)
    passages = ["".join(rnd.choice("abcdé ") for _ in range(rnd.choice([8, 11, 15, 40]))) for _ in range(8)]
    texts = ["".join(rnd.choice([*passages, "x", "yy"]) for _ in range(rnd.randrange(8))) for _ in range(60)] + ["z" * 50, None, "z" * 9]
    docs = store(spark, tmp_path, [(i, t, None, "x", "y", "z") for i, t in enumerate(texts)])
    rows = sorted(remove_repeats(docs, length=10).collect(), key=lambda r: r.doc_id)
    assert [bytes(r.rest) for r in rows] == expected(texts, 10)
    for r in rows:
        assert all(a.stop < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_common_line_in_bounded_groups(spark, tmp_path, monkeypatch):
    """Made-up texts around two common lines, one much shorter than a string and one nearly as long."""
    monkeypatch.setattr(repeats, "BATCH_BYTES", 4000)
    rnd = random.Random(8)
    word = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    lines, ends = [word(54), word(97)], [word(60) for _ in range(5)]
    texts = [word(70) + lines[i % 2] + (rnd.choice(ends) if i % 5 == 0 else word(70)) for i in range(300)] + ["-" * n for n in range(90, 180, 3)]
    docs = store(spark, tmp_path, [(i, t, None, "x", "y", "z") for i, t in enumerate(texts)])
    rows = sorted(remove_repeats(docs).collect(), key=lambda r: r.doc_id)
    assert [bytes(r.rest) for r in rows] == expected(texts, 100)
    source = docs.select(F.col("doc_id").alias("row"), F.col("doc_id").alias("doc"), F.lit(0).alias("base"), F.col("text").cast("binary").alias("text"))
    _, compared = repeats.compared_parts(source, 100)
    assert len(compared) == 3
    for parts in compared:
        assert all(r.size <= 4000 for r in parts.groupBy("key").agg(F.sum(F.length("content")).alias("size")).collect())


def test_given_documents(spark, small_folder):
    texts = [r.text for r in table(spark, small_folder, "documents").orderBy("doc_id").collect()]
    rows = queries.without_repeats(spark, small_folder).orderBy("doc_id").collect()
    want = expected(texts, 100)
    assert [r.kept_sha256 for r in rows] == [hashlib.sha256(b).hexdigest() for b in want]
    assert [r.n_bytes - r.n_removed for r in rows] == [len(b) for b in want]


def test_odd_and_empty(odd_docs, no_docs):
    out = remove_repeats(odd_docs)
    assert out.count() == odd_docs.count()
    assert [r for r in out.collect() if r.text == "x" * 5000][0].removed == [(1, 5000)]
    assert remove_repeats(no_docs).count() == 0

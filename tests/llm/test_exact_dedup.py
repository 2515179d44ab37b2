from collections import Counter

from compare import assert_same_rows

from runledger.llm import queries
from runledger.llm.exact_dedup import EXACT_COPIES_SQL, drop_copies, mark_copies


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_matches_sql(spark, small_folder, duck_small):
    assert_same_rows(queries.exact_copies(spark, small_folder), duck_small, EXACT_COPIES_SQL)


def test_odd_rows(odd_docs):
    rows = mark_copies(odd_docs).collect()
    sizes = Counter(lower(r.text) for r in rows)
    assert len(rows) == odd_docs.count()
    assert all(r.group_size == sizes[lower(r.text)] for r in rows)
    kept = [lower(r.text) for r in rows if r.kept]
    assert sorted(kept) == sorted(sizes)  # one of each text, repeated rows included
    for r in rows:
        ids = [x.doc_id for x in rows if lower(x.text) == lower(r.text) and x.doc_id is not None]
        assert r.keep_id == max(ids, default=None)


def test_dropping_keeps_columns(odd_docs):
    out = drop_copies(odd_docs)
    assert out.columns == odd_docs.columns
    assert out.count() == len({lower(r.text) for r in odd_docs.collect()})


def test_empty(no_docs):
    assert mark_copies(no_docs).count() == 0

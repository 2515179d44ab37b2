import random

import numpy as np

from runledger.llm.periodic import collapse_runs, find_runs


def all_runs(words, least=12):
    """Every maximal periodic stretch, by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start) + 1
    return sorted((s, e, p) for (s, e), p in found.items())


def made_up_words(pick):
    """Short alphabets and copied stretches give nested, touching and overlapping runs."""
    words = [pick.randrange(pick.choice([2, 3, 9])) for _ in range(pick.randrange(80))]
    for _ in range(pick.randrange(5)):
        at = pick.randrange(len(words) + 1)
        part = words[at:at + pick.randrange(1, 30)]
        words[at:at] = part * pick.randrange(1, 6)
    return words


def test_equals_brute_force():
    pick = random.Random(5)
    for _ in range(1500):
        words = made_up_words(pick)
        assert [tuple(r) for r in find_runs(np.array(words, np.int64)).tolist()] == all_runs(words), words


def test_texts_searched_together_stay_apart(spark):
    texts = ["a b " * 4, "a b " * 4, "x " + "a\tb\n " * 9 + "y", None, "", "é " * 12]
    out = collapse_runs(spark.createDataFrame([(i, t, "r") for i, t in enumerate(texts)], "id int, text string, Runs string"))
    rows = {r.id: ([tuple(x) for x in r.runs], r.collapsed) for r in out.coalesce(1).collect()}
    assert rows == {
        0: ([], "a b a b a b a b"), 1: ([], "a b a b a b a b"), 2: ([(1, 18, 2)], "x a b y"), 3: ([], ""), 4: ([], ""),
        5: ([(0, 12, 1)], "é"),
    }


def test_odd_rows(odd_docs, no_docs):
    assert collapse_runs(odd_docs).count() == odd_docs.count()
    assert collapse_runs(no_docs).count() == 0

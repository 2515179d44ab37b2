import random
from collections import defaultdict

import numpy as np
from text_rows import store

from runledger.llm import near_dedup
from runledger.llm.common import byte_words
from runledger.llm.components import components


def grams(text):
    w = byte_words(text)
    size = min(5, len(w))
    return {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size else set()


def expected(texts):
    """Links between different 5-gram sets and the groups that they join."""
    sets = sorted({frozenset(grams(t)) for t in texts} - {frozenset()}, key=sorted)
    links, root = defaultdict(set), {s: i for i, s in enumerate(sets)}
    for i, a in enumerate(sets):
        for b in sets[:i]:
            if len(a & b) * 10 >= 8 * len(a | b):
                links[a].add(b)
                links[b].add(a)
                old, new = root[a], root[b]
                root.update({s: new for s in sets if root[s] == old})
    return links, root


def check(docs):
    rows = near_dedup.near_copies(docs).collect()
    assert len(rows) == docs.count()
    links, root = expected([r.text for r in rows])
    classes, texts = defaultdict(set), defaultdict(set)
    for r in rows:
        texts[frozenset(grams(r.text))].add(r.text)
    for r in rows:
        own = frozenset(grams(r.text))
        alike = [t for s in (own, *links[own]) for t in texts[s]] if own else [r.text]
        assert r.n_links == len(alike) - 1
        classes[root.get(own, ("no words", r.doc_id, id(r)))].add(r.class_id)
    assert all(len(ids) == 1 for ids in classes.values())
    assert sum(r.stays for r in rows) == len(classes)
    return rows


def variants(seed=1):
    rnd = random.Random(seed)
    out = []
    for group in range(12):
        base = [f"w{rnd.randrange(400)}" for _ in range(rnd.choice([3, 30, 80, 200]))]
        for _ in range(rnd.choice([1, 2, 9])):
            text = list(base)
            for _ in range(rnd.choice([0, 1, 2, 4])):
                text[rnd.randrange(len(text))] = "new"
            out.append(" ".join(text))
    return out


def test_matches_brute_force(spark, tmp_path):
    texts = variants()
    texts += [t.upper() for t in texts[::3]] + [t + "!" for t in texts[::7]]  # other texts with equal 5-grams
    rows = check(store(spark, tmp_path, [(i, t, None, "x", "y", "z") for i, t in enumerate(texts)]))
    assert any(r.n_links > 2 for r in rows)


def test_large_group_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 7)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base[:k] + ["x"] + base[k + 1 :]) for k in range(0, 120, 3)]
    check(store(spark, tmp_path, [(i, t, None, "x", "y", "z") for i, t in enumerate(texts)]))


def test_common_bands_in_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_dedup, "BAND_BLOCK_ROWS", 3)
    check(store(spark, tmp_path, [(i, t, None, "x", "y", "z") for i, t in enumerate(variants(4))]))


def clusters_of(n, links):
    root = list(range(n))
    for a, b in links:
        old, new = root[a], root[b]
        root = [new if r == old else r for r in root]
    return {frozenset(i for i in range(n) if root[i] == r) for r in root}


def test_links_join_what_may_be_similar_and_nothing_else():
    random_ = np.random.default_rng(3)
    fewest = near_dedup.fewest_matches()
    for size in (1, 2, 9, 40):
        first = np.array([0, size, size + 5])
        bases = random_.integers(0, 256, (4, 60))
        rows = bases[random_.integers(0, 4, size + 5)]
        changed = random_.random(rows.shape) < random_.choice([0.1, 0.4, 0.6], (len(rows), 1))
        rows = np.where(changed, random_.integers(0, 256, rows.shape), rows).astype("u1")
        pairs = [(a, b) for a in range(size + 5) for b in range(a) if (a < size) == (b < size)
                 and all((rows[a, :n] == rows[b, :n]).sum() >= m for n, m in fewest.items())]
        found = list(zip(*near_dedup.joining_links(rows, first)))
        assert clusters_of(size + 5, found) == clusters_of(size + 5, pairs)
        assert len(found) < size + 5


def test_a_chain_of_weak_candidates_forms_no_cluster():
    """Each text shares a quarter of its values with the next, as when they happen to share a band."""
    random_ = np.random.default_rng(4)
    rows = random_.integers(0, 256, (200, 60)).astype("u1")
    for i in range(1, 200):
        same = slice(i % 4 * 15, i % 4 * 15 + 15)
        rows[i, same] = rows[i - 1, same]
    links, _ = near_dedup.joining_links(rows, np.array([0, 200]))
    assert not len(links)


def test_odd_rows(odd_docs):
    check(odd_docs)
    out = near_dedup.drop_near_copies(odd_docs)
    assert out.columns == odd_docs.columns


def test_empty(no_docs):
    assert near_dedup.near_copies(no_docs).count() == 0


def test_dense_and_single_intersections_agree():
    random_ = np.random.default_rng(2)
    sets = [np.unique(random_.integers(0, 300, 150).astype("u8")) for _ in range(20)]
    i, j = (x.ravel() for x in np.meshgrid(np.arange(20), np.arange(20)))
    want = [len(np.intersect1d(sets[a], sets[b])) for a, b in zip(i, j)]
    assert near_dedup._common(sets, sets, i, j).tolist() == want


def test_components(spark):
    pairs = [(k, k + 1) for k in range(1, 30)] + [(50, 40), (40, 45), (60, 60)]
    rows = components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert sorted((r.node, r.root) for r in rows) == [(k, 1) for k in range(1, 31)] + [(40, 40), (45, 40), (50, 40)]

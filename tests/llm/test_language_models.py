import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from runledger.llm import language_model, queries
from runledger.llm.common import table
from runledger.llm.lattice import SPACE, Lattice, WordLattices, unigram_pieces
from runledger.llm.token_counts import TokenCounter, count_tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenizer(pieces):
    """The reference unigram tokenizer with the same pieces and scores."""
    worst = min(s for _, s in pieces)
    vocabulary = [("<unk>", worst), *[(f"<0x{b:02X}>", worst) for b in range(256)], *pieces]
    out = Tokenizer(models.Unigram(vocabulary, 0, True))
    out.pre_tokenizer = pre_tokenizers.Metaspace()
    return out


def test_counts_match_tokenizer(spark, small_folder, odd_docs):
    exact = tokenizer(unigram_pieces(FILE))
    for docs in (table(spark, small_folder, "documents"), odd_docs):
        rows = count_tokens(docs, FILE).select("text", "n_tokens").collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert r.n_tokens == len(exact.encode(r.text or "", add_special_tokens=False).ids), r.text


@pytest.mark.parametrize("scores", [[-1.0] * 9, [-1, -2, -3, -2, -4, -1, -2, -3, -6]])
def test_ties_match_tokenizer(scores):
    pieces = list(zip([SPACE, "a", "b", "ab", "ba", SPACE + "a", "aba", "bb", SPACE + "ab"], map(float, scores)))
    exact, own = tokenizer(pieces), TokenCounter(pieces)
    rnd = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(rnd.choice(list("aabbé "), rnd.integers(0, 14)))
        assert own.text(text) == len(exact.encode(text).ids), text


def test_marginal_sums_all_segmentations():
    pieces, scores = [SPACE, "a", "b", "ab", "ba", "aba", SPACE + "a"], np.log([0.2, 0.2, 0.1, 0.1, 0.1, 0.1, 0.15, 0.05])
    p = dict(zip(pieces, np.exp(scores)))

    def total(text):
        return 1.0 if not text else sum(w * total(text[len(x):]) for x, w in p.items() if text.startswith(x)) + (
            0.05 ** len(text[0].encode()) * total(text[1:]) if text[0] not in p else 0)

    words = [SPACE + w for w in ("", "a", "abab", "bababa", "éa", "aéé", "b" * 300)]
    found = WordLattices(Lattice(pieces), words, scores)
    assert np.allclose(np.exp(found.marginal()[:-1]), [total(w) for w in words[:-1]])
    assert math.isclose(found.marginal()[-1], math.log(0.2) + 300 * math.log(0.1))
    counts = found.expected()
    lengths = [len(x) for x in pieces] + [0]
    characters = sum(len(w) - w.count("é") for w in words)
    assert math.isclose(sum(c * n for c, n in zip(counts, lengths)), characters)


def test_base_scores_and_held_out_gain(spark, folder):
    docs = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")) + [" "]
            for r in table(spark, folder, "documents").collect()}
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 7 == 2}
    seen = Counter(w for i, d in docs.items() if i not in held for w in d)
    total = sum(seen.values())
    rows = queries.text_likelihood(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(docs)
    for r in rows:
        own = docs[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(own), total)
        assert r.n_known == sum(w in seen for w in own)
        assert math.isclose(r.base_score, sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in own), rel_tol=1e-9)
        assert r.score < 0
    # Texts whose words the corpus has are likelier under the model than under add-one counts.
    known = [r for r in rows if r.held_out and r.n_known == r.n_tokens]
    assert sum(r.score for r in known) > sum(r.base_score for r in known)


def test_rising_factorials():
    a, n = np.array([0.3, 2.0, 1e-9]), np.array([1, 12, 40])
    want = [math.lgamma(x + k) - math.lgamma(x) for x, k in zip(a, n)]
    assert np.allclose(language_model.log_rising(a, n), want)


def test_odd_and_empty(odd_docs, no_docs):
    rows = language_model.score_texts(odd_docs, FILE).collect()
    assert len(rows) == odd_docs.count()
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)
    assert language_model.score_texts(no_docs, FILE).count() == 0
    assert count_tokens(no_docs, FILE).count() == 0

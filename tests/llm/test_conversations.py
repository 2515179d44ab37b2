import hashlib
import itertools
import re

import pytest

from runledger.llm import conversations
from runledger.llm.conversations import INSERTED, ENDS, combine, edits, row_cell, span_cell
from runledger.llm.queries import repaired_conversations

GOOD = re.compile(r"(s?(ua)+)?")


def cheapest(rows):
    """Least (cost, audit) by trying every series of edits; rows are (initial, fault)."""
    best = None
    gaps = [range(3)] * (len(rows) + 1)
    for choice in itertools.product("KRD", repeat=len(rows)):
        if any(c != "D" and fault in ("blank", "duplicate") for c, (_, fault) in zip(choice, rows)):
            continue
        for inserted in itertools.product(*gaps):
            cost, audit, roles = 3 * sum(inserted), "", [""]
            for n, c, (initial, fault) in itertools.zip_longest(inserted, choice, rows, fillvalue=(None, None)):
                audit += "I" * n
                new = ["ua"] * n
                if isinstance(c, str):
                    audit += c
                    cost += {"K": 0, "R": 3, "D": 4}[c] + (3 if c != "D" and fault == "truncated" else 0)
                    new += {"K": [initial], "R": ["ua"], "D": []}[c]
                for options in new:
                    roles = [r + o for r in roles for o in options]
            if (best is None or (cost, audit) < best) and any(GOOD.fullmatch(r) for r in roles):
                best = (cost, audit)
    return best


@pytest.mark.parametrize("size", range(4))
def test_parse_equals_trying_all_edits(size):
    kinds = [("s", None), ("u", None), ("a", None), ("u", "truncated"), ("a", "blank"), ("x", None)]
    for rows in itertools.product(kinds, repeat=size):
        total = combine(span_cell([row_cell(*r) for r in rows]), INSERTED)
        assert min(total[0, end] for end in ENDS if (0, end) in total) == cheapest(rows), rows


def test_edits_name_rows_and_roles():
    assert list(edits("KIRD", ["s", "x", "u"])) == [(0, "K", None), (-1, "I", "user"), (1, "R", "assistant"), (2, "D", None)]


def digest(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


@pytest.mark.parametrize("block", [512, 1])
def test_made_up_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK_TURNS", block)
    rows = spark.createDataFrame([
        (1, 1, "system", "Be kind.", 0), (1, 2, "user", "Hi!", 0), (1, 3, "assistant", "Hello.", 0),
        (2, 5, "user", "Why?", 0), (2, 5, "user", "Why?", 0), (2, 9, "assistant", "So \n", 0), (2, None, None, "", 0),
        (None, 1, "assistant", "Yes.", 0),
    ], "conv_id long, turn long, role string, text string, cost int")
    ids = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    result = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(rows, ids).collect()}
    assert result == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hi!", "assistant:Hello.")),
        2: (3, 1, 1, 1, 2, 11, "DKDK", digest("user:Why?", "assistant:So \n")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 3, "IK", digest("user:", "assistant:Yes.")),
    }
    assert repaired_conversations(rows.limit(0), ids.limit(0)).count() == 0

"""Repair of broken conversations: the cheapest edits after which the turns alternate properly.

A good conversation is an optional system turn followed by pairs of user and assistant, or nothing.
The repair grammar is in Chomsky normal form. Its symbol ``ij`` stands for turns that lead from state i
to state j (start, after system, after user, after assistant); the rules are ``ij -> ic cj``, and a row
derives what its edits make of it. The cell of a span holds, for every symbol, the least (cost, audit).
Cells are combined bottom-up by span length. Symbols are bound to states, so every split of a span gives
the same cell and one is enough; a long conversation is parsed in blocks of turns, each in its own task, before
the blocks are combined. Rows inserted between others come from the closure of the empty span.

An audit spells the edits in order: K keeps a row, R gives it another role, D deletes it, I inserts one.
Edits of equal cost are compared by their audits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.common import ship, stored

#: Turns of one block, counted by turn number.
BLOCK_TURNS = 512
START, USER, ASSISTANT = 0, 2, 3
#: What each role's turn leads to: pairs of states.
STEPS = {"s": ((0, 1),), "u": ((0, 2), (1, 2), (3, 2)), "a": ((2, 3),)}
ENDS = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
BLANK, DUPLICATE, CUT = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\f\r"

Cell = dict[tuple[int, int], tuple[int, str]]


def _least(cell: Cell, symbol: tuple[int, int], cost: int, audit: str) -> None:
    if symbol not in cell or (cost, audit) < cell[symbol]:
        cell[symbol] = (cost, audit)


def combine(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    cell: Cell = {}
    for (i, middle), (cost, audit) in left.items():
        for (start, j), (more, rest) in right.items():
            if start == middle:
                _least(cell, (i, j), cost + more, audit + rest)
    return cell


def _closure() -> Cell:
    """The cell of an empty span: nothing, or inserted rows."""
    cell: Cell = {(i, i): (0, "") for i in range(4)}
    one = {step: (INSERT, "I") for role in "ua" for step in STEPS[role]}
    for _ in range(3):
        for symbol, (cost, audit) in combine(cell, one).items():
            _least(cell, symbol, cost, audit)
    return cell


INSERTED = _closure()


@cache
def row_cell(initial: str, fault: str | None) -> Cell:
    """The cell of one row with what may be inserted before it."""
    cell: Cell = {(i, i): (DELETE, "D") for i in range(4)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        for step in (*STEPS["u"], *STEPS["a"]):
            _least(cell, step, REROLE + extra, "R")
        for step in STEPS.get(initial, ()):
            _least(cell, step, extra, "K")
    return combine(INSERTED, cell)


def span_cell(cells: list[Cell]) -> Cell:
    """The cell of a series of spans, combined bottom-up."""
    while len(cells) > 1:
        pairs = [combine(a, b) for a, b in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0] if cells else {(i, i): (0, "") for i in range(4)}


def edits(audit: str, initials: list[str]) -> Iterator[tuple[int, str, str | None]]:
    """The edits of an audit: number of the row (-1: an inserted one), edit, new role (null: its own, or none)."""
    row, turns, system = 0, 0, False
    for edit in audit:
        role = "assistant" if (turns - system) % 2 else "user"
        if edit == "I":
            yield -1, edit, role
        else:
            if edit == "K" and turns == 0 and initials[row] == "s":
                system = True
            yield row, edit, role if edit == "R" else None
            row += 1
        turns += edit != "D"


def mark_faults(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) in the order of their conversation (block, pos), with the first fault of each.

    A row is ``blank`` without a visible character, ``duplicate`` when its role and text came before in the
    conversation, ``truncated`` when its last visible character ends no sentence. Rows go by turn, nulls first;
    equal turns by role and text. Null roles and texts count as one space; other columns are dropped.
    """
    space = F.lit(" ")
    texts = rows.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    seen = texts.withColumn("copy", F.row_number().over(copies))
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62)))
    visible = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = (
        F.when(visible == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(visible, F.lit(1)).isin(".", "!", "?"), CUT)
    )
    place = Window.partitionBy("conv_id", "block").orderBy(*order, "copy")
    placed = seen.withColumn("block", block).withColumn("pos", F.row_number().over(place))
    return placed.select("conv_id", "block", "pos", "turn", "role", "text", fault.alias("fault"))


def plan_repairs(marked: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation of ``mark_faults``: conv_id, cost, audit, illegal, edits.

    ``illegal`` counts neighbouring rows whose roles may not follow each other. ``edits`` lists every
    edit with its row (block, pos; both null for an inserted one) and the new role, if it sets one.
    """
    ship(marked.sparkSession)
    entry = F.struct("pos", F.substring("role", 1, 1).alias("initial"), "fault")
    blocks = marked.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list(entry)).alias("rows"))

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = [span_cell([row_cell(r["initial"], r["fault"]) for r in rows]) for rows in batch["rows"]]
            initials = [[r["initial"] for r in rows] for rows in batch["rows"]]
            entries = [[(i, j, cost, audit) for (i, j), (cost, audit) in cell.items()] for cell in cells]
            yield batch[["conv_id", "block"]].assign(initials=initials, cell=entries)

    parsed = blocks.mapInPandas(parse, marked.select("conv_id", "block").withColumns({
        "initials": F.lit(None).cast("array<string>"),
        "cell": F.lit(None).cast("array<struct<i: int, j: int, cost: bigint, audit: string>>"),
    }).schema)
    whole = parsed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "initials", "cell"))).alias("blocks"))

    def repair(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["conv_id"]].join(pd.DataFrame(
                [_cheapest(blocks) for blocks in batch["blocks"]], batch.index, ["cost", "audit", "illegal", "edits"]
            ))

    return whole.mapInPandas(repair, marked.select("conv_id").withColumns({
        "cost": F.lit(None).cast("bigint"), "audit": F.lit(None).cast("string"), "illegal": F.lit(None).cast("bigint"),
        "edits": F.lit(None).cast("array<struct<block: bigint, pos: int, edit: string, role: string>>"),
    }).schema)


def _cheapest(blocks) -> tuple[int, str, int, list]:
    cells = [{(c["i"], c["j"]): (c["cost"], c["audit"]) for c in b["cell"]} for b in blocks]
    total = combine(span_cell(cells), INSERTED)
    cost, audit = min(total[START, end] for end in ENDS if (START, end) in total)
    initials = [i for b in blocks for i in b["initials"]]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    rows = [(b["block"], pos + 1) for b in blocks for pos in range(len(b["initials"]))]
    steps = [(*(rows[row] if row >= 0 else (None, None)), edit, role) for row, edit, role in edits(audit, initials)]
    return cost, audit, illegal, steps


def apply_repairs(marked: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, seq (from 0), edit, role, text. Inserted rows have an empty text."""
    steps = plans.select("conv_id", F.posexplode("edits").alias("seq", "e")).where(F.col("e.edit") != "D").alias("s")
    rows = marked.alias("r")
    same = F.col("s.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("s.e.block") == F.col("r.block")) & (
        F.col("s.e.pos") == F.col("r.pos"))
    return steps.join(rows, same, "left").select(
        "s.conv_id", "s.seq", "s.e.edit", F.coalesce("s.e.role", "r.role").alias("role"),
        F.coalesce("r.text", F.lit("")).alias("text"),
    )


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Marked rows, plans and repaired rows of all conversations; the first two are stored tables."""
    marked = stored(mark_faults(rows), "conversation-rows")
    plans = stored(plan_repairs(marked), "conversation-repairs")
    return marked, plans, apply_repairs(marked, plans)

"""Repair the turn structure of conversations with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of
user and assistant turns.  Each turn can be kept, given the role that fits, or
deleted, and empty turns can be inserted.  A dynamic program over four states
(nothing yet, after system, user, assistant) finds the cheapest edits, and of
those the ones whose letters come first in ASCII order.

Conversations are cut into blocks.  The costs from a block's end onwards, one
vector of four numbers, are kept at block ends only; all else is computed again
while walking forward.  Within a block the same is done every square root of its
length.  So a conversation of any length is worked on by many tasks, and only
vectors of its blocks meet.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate
from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hortiflux.llm.storage import written

BLOCK = 4096  # turns
_SPACE = " \t\n\x0b\f\r"
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_WANTED = (_USER, _USER, _ASSISTANT, _USER)  # the state that an inserted or renamed turn leads to
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_NEVER = 1 << 40
_END = (0, 4, 2, 0)  # cost of the turns missing at a conversation's end
KEEP, RENAME, DELETE, INSERT = "KRDI"
_RENAME, _DELETE, _INSERT, _TRUNCATED = 2, 3, 2, 1

Costs = tuple[int, int, int, int]


def _choices(code: str, state: int, after: Costs) -> list[tuple[str, int, int, int]]:
    """Edits of one turn in ``state`` other than insertions: (letter, next state, cost, cost to the end).

    A code is the role's initial and the fault: ``x`` must go, ``t`` is truncated, ``-`` is sound.
    """
    found = [(DELETE, state, _DELETE)]
    if code[1] != "x":
        more = _TRUNCATED * (code[1] == "t")
        if state in _NEXT.get(code[0], {}):
            found.append((KEEP, _NEXT[code[0]][state], more))
        found.append((RENAME, _WANTED[state], more + _RENAME))
    return [(letter, to, cost, cost + after[to]) for letter, to, cost in found]


@lru_cache(maxsize=1 << 16)
def before(code: str, after: Costs) -> tuple[int, Costs]:
    """Costs to the end before a turn, from those after it: their least, and each less that least."""
    direct = [min(choice[3] for choice in _choices(code, state, after)) for state in range(4)]
    for _ in range(2):
        direct = [min(cost, _INSERT + direct[_WANTED[state]]) for state, cost in enumerate(direct)]
    least = min(direct)
    return least, tuple(min(cost - least, _NEVER) if cost < _NEVER else _NEVER for cost in direct)


@lru_cache(maxsize=1 << 16)
def step(code: str, after: Costs, state: int) -> tuple[str, int, int]:
    """The ASCII-least cheapest edits up to and with one turn: letters, next state and cost."""
    least, costs = before(code, after)
    letters, spent = "", 0
    while True:
        tight = [c for c in _choices(code, state, after) if c[3] == least + costs[state]]
        if _INSERT + costs[_WANTED[state]] == costs[state]:
            tight.append((INSERT, _WANTED[state], _INSERT, 0))
        letter, state, cost, _ = min(tight)
        letters, spent = letters + letter, spent + cost
        if letter != INSERT:
            return letters, state, spent


def before_all(codes: list[str], after: Costs) -> tuple[int, Costs]:
    """As :func:`before`, for a run of turns."""
    total = 0
    for code in reversed(codes):
        least, after = before(code, after)
        total += least
    return total, after


def walk(codes: list[str], after: Costs, state: int) -> tuple[list[str], list[int], int]:
    """Edits of each turn, the state after it, and the cost of all, given the costs after the last one."""
    stride = isqrt(len(codes)) + 1
    parts = [codes[i:i + stride] for i in range(0, len(codes), stride)]
    checkpoints = list(accumulate(reversed(parts[1:]), lambda costs, part: before_all(part, costs)[1], initial=after))
    edits, states, total = [], [], 0
    for part in parts:
        costs = list(accumulate(reversed(part[1:]), lambda costs, code: before(code, costs)[1], initial=checkpoints.pop()))
        for code in part:
            letters, state, cost = step(code, costs.pop(), state)
            edits.append(letters)
            states.append(state)
            total += cost
    return edits, states, total


def _unit(state: int) -> Costs:
    return tuple(0 if s == state else _NEVER for s in range(4))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _crossing(codes: pd.Series) -> pd.Series:
    """A block's cheapest cost from each state at its end (outer) back to each at its start."""
    def costs(block: list[str]) -> list[list[int]]:
        ends = [before_all(list(block), _unit(state)) for state in range(4)]
        return [[min(total + cost, _NEVER) for cost in each] for total, each in ends]
    return codes.map(costs)


@F.pandas_udf(T.ArrayType(T.IntegerType()))
def _exits(codes: pd.Series, after: pd.Series) -> pd.Series:
    """The state in which a block ends, for each one in which it begins."""
    return pd.Series([[walk(list(c), tuple(a), state)[1][-1] for state in range(4)] for c, a in zip(codes, after)])


def _costs_after(blocks: pd.DataFrame) -> pd.DataFrame:
    """The costs after each block of one conversation, from its last block back to its first."""
    blocks = blocks.sort_values("block", ascending=False)
    after, out = _END, []
    for crossing in blocks["crossing"]:
        out.append(list(after))
        costs = [min(crossing[end][state] + after[end] for end in range(4)) for state in range(4)]
        after = tuple(cost - min(costs) for cost in costs)
    return blocks[["conv_id", "block"]].assign(after=out)


def _states_before(blocks: pd.DataFrame) -> pd.DataFrame:
    """The state in which each block of one conversation begins."""
    blocks = blocks.sort_values("block")
    states = list(accumulate(blocks["exits"], lambda state, exits: exits[state], initial=_START))
    return blocks[["conv_id", "block", "after"]].assign(state=states[:-1])


_TURN = T.StructType().add("at", T.IntegerType()).add("role", T.StringType())


@F.pandas_udf(T.StructType().add("cost", T.LongType()).add("audit", T.StringType()).add("turns", T.ArrayType(_TURN)))
def _solve(codes: pd.Series, copies: pd.Series, after: pd.Series, state: pd.Series, last: pd.Series) -> pd.DataFrame:
    """Each block's cost, letters, and turns that remain: number in the block (null if inserted) and new role (null if kept)."""
    rows = []
    for block, times, costs, begin, final in zip(codes, copies, after, state, last):
        edits, states, total = walk(list(block), tuple(costs), int(begin))
        letters, turns, now = [], [], int(begin)
        for at, (edit, reached, copy) in enumerate(zip(edits, states, times)):
            for _ in edit[:-1]:
                now = _WANTED[now]
                turns.append((None, _ROLES[now]))
            if edit[-1] != DELETE:
                turns.append((at, _ROLES[reached] if edit[-1] == RENAME else None))
            now = reached
            letters.append(edit + DELETE * (copy - 1))
            total += _DELETE * (int(copy) - 1)
        while final and now not in (_START, _ASSISTANT):
            now = _WANTED[now]
            turns.append((None, _ROLES[now]))
            letters.append(INSERT)
            total += _INSERT
        rows.append((total, "".join(letters), [{"at": at, "role": role} for at, role in turns]))
    return pd.DataFrame(rows, columns=["cost", "audit", "turns"])


def _digest() -> Column:
    return F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)


def _sound(turns: DataFrame) -> DataFrame:
    """The columns used, where a null role or text is one space."""
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in blocks of up to ``BLOCK`` different turns.

    ``turns`` has conv_id, turn, role and text; nulls in role and text count as
    one space.  Turns are taken by number, null first; those that share a number
    by role and a checksum of both.  The first fault of each turn counts: blank,
    duplicate (same role and text as an earlier one), truncated (no closing
    mark).  Blank and duplicate turns are deleted; a truncated one that stays
    costs 1.  Keeping costs 0, renaming 2, deleting 3 and inserting 2.

    Turns without a conv_id take no part.  Per block: conv_id, block, members (turns with their codes), cost, audit
    (initials of the edits in order) and turns (what remains).  Texts stay out:
    equal turns of one number are counted first, so copies meet in no single task.
    """
    text = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(text == "", "blank").when(~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("-")
    distinct = (_sound(turns).select("conv_id", "turn", "role", _digest().alias("digest"), fault.alias("fault"))
                .groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count("*").alias("copies")))
    distinct = written(distinct, "turns")
    order = F.struct(F.col("turn").isNotNull(), "turn")
    repeated = (distinct.groupBy("conv_id", "digest").agg(F.min(order).alias("first"), F.count("*").alias("turns"))
                .where("turns > 1").select("conv_id", "digest", "first"))
    by_turn = ("conv_id", "turn", "role", "digest")
    later = F.col("first").isNotNull() & (order != F.col("first"))
    placed = (distinct.join(repeated, ["conv_id", "digest"], "left")
              .withColumn("fault", F.when((F.col("fault") != "blank") & later, "duplicate").otherwise(F.col("fault")))
              .drop("first").repartitionByRange(*by_turn).sortWithinPartitions(*by_turn)
              .withColumn("place", F.monotonically_increasing_id()))
    placed = written(placed, "placed")
    initial = F.left("role", F.lit(1))
    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise("-")
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), mark)
    blocks = placed.groupBy("conv_id", F.floor(F.col("place") / BLOCK).alias("block")).agg(F.array_sort(F.collect_list(
        F.struct("place", "turn", "digest", "fault", "copies", code.alias("code")))).alias("members"))
    blocks = written(blocks, "blocks")

    # Conversations in one block begin at the start and end at the end; only the others need their blocks' costs.
    ends = blocks.groupBy("conv_id").agg(F.max("block").alias("last"), F.count("*").alias("blocks"))
    split = blocks.join(ends.where("blocks > 1"), "conv_id", "left_semi").select("conv_id", "block", F.col("members.code").alias("codes"))
    kind = dict(blocks.dtypes)
    keys = f"conv_id {kind['conv_id']}, block {kind['block']}, after array<bigint>"
    after = (split.select("conv_id", "block", _crossing("codes").alias("crossing"))
             .groupBy("conv_id").applyInPandas(_costs_after, keys))
    states = (split.join(after, ["conv_id", "block"]).select("conv_id", "block", "after", _exits("codes", "after").alias("exits"))
              .groupBy("conv_id").applyInPandas(_states_before, f"{keys}, state int"))
    known = (blocks.join(ends, "conv_id").join(states, ["conv_id", "block"], "left")
             .withColumns({"after": F.coalesce("after", F.array(*[F.lit(c).cast("long") for c in _END])),
                           "state": F.coalesce("state", F.lit(_START)), "final": F.col("block") == F.col("last")}))
    solved = known.select("conv_id", "block", "members", _solve("members.code", "members.copies", "after", "state", "final").alias("solved"))
    return written(solved.select("conv_id", "block", "members", "solved.*"), "repairs")


def summarize_repairs(plan: DataFrame) -> DataFrame:
    """Per conversation of a plan: gaps in its turn numbers, turns by first fault, illegal (neighbours
    whose roles may not follow each other), cost and audit."""
    turns = plan.select("conv_id", F.explode("members").alias("m")).select("conv_id", "m.*")
    copies = F.col("copies")
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("fault") == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") == "duplicate", copies).when(F.col("fault") != "blank", copies - 1).otherwise(0)).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"), F.sum(copies - 1).alias("copies"))
    last = F.lag(F.element_at("members.code", -1)).over(Window.partitionBy("conv_id").orderBy("block"))
    codes = F.array_compact(F.concat(F.array(last), "members.code"))
    follow = F.zip_with(codes, F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
                        lambda a, b: F.concat(F.left(a, F.lit(1)), F.left(b, F.lit(1))))
    illegal = F.size(F.filter(follow, lambda pair: ~pair.isin("su", "ua", "au")))
    edits = (plan.select("conv_id", "block", "cost", "audit", illegal.alias("illegal")).groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "audit")))["audit"], "").alias("audit")))
    return faults.join(edits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", (F.col("illegal") + F.col("copies")).alias("illegal"), "cost", "audit")


def repaired_turns(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """The turns of ``turns`` after the edits of ``plan``: conv_id, block, place (their order), role and text."""
    number = F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("number")
    texts = (_sound(turns).select("conv_id", number, _digest().alias("digest"), "role", "text")
             .groupBy("conv_id", "number", "digest").agg(F.any_value("role").alias("old_role"), F.any_value("text").alias("text")))
    left = (plan.select("conv_id", "block", "members", F.posexplode("turns").alias("place", "t"))
            .withColumn("member", F.get("members", F.col("t.at")))
            .select("conv_id", "block", "place", F.col("t.role").alias("role"), F.col("member.turn").alias("turn"),
                    F.col("member.digest").alias("digest")).withColumn("number", number).drop("turn"))
    return left.join(texts, ["conv_id", "number", "digest"], "left").select(
        "conv_id", "block", "place", F.coalesce("role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))

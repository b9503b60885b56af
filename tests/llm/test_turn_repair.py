"""Repaired conversations against a direct search over all edits. The turns are made up for the test."""

import random
import re

import pytest

from hortiflux.llm import turn_repair

FITS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(turns):
    """Least (cost, letters, result) that ends a sound conversation; ``turns`` are in order."""
    def offer(found, state, option):
        if state not in found or option[:2] < found[state][:2]:
            found[state] = option

    def insert(found):
        for _ in range(3):
            for state, (cost, letters, out) in list(found.items()):
                for initial, role in ROLES.items():
                    if (state, initial) in FITS:
                        offer(found, FITS[state, initial], (cost + 2, letters + "I", [*out, (role, "")]))
        return found

    found, seen, faults = insert({"": (0, "", [])}), set(), []
    for role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if not re.search(r"[.!?]\Z", words) else None
        faults.append(fault)
        seen.add((role, text))
        after = {}
        for state, (cost, letters, out) in found.items():
            offer(after, state, (cost + 3, letters + "D", out))
            if fault not in ("blank", "duplicate"):
                cost += fault == "truncated"
                if (state, role[:1]) in FITS:
                    offer(after, FITS[state, role[:1]], (cost, letters + "K", [*out, (role, text)]))
                for initial, name in ROLES.items():
                    if (state, initial) in FITS:
                        offer(after, FITS[state, initial], (cost + 2, letters + "R", [*out, (name, text)]))
        found = insert(after)
    cost, letters, out = min(found[state] for state in ("", "a") if state in found)
    return cost, letters, out, faults


@pytest.mark.parametrize("block", [4096, 3])
def test_repairs_equal_direct_search(spark, monkeypatch, block):
    monkeypatch.setattr(turn_repair, "BLOCK", block)
    rng = random.Random(block)
    conversations = {conv: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No!", "Why", " ", "Go on. ", "ok"]))
                            for _ in range(rng.randint(1, 14))] for conv in range(60)}
    rows = [(conv, turn, *message) for conv, turns in conversations.items() for turn, message in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = turn_repair.plan_repairs(table)
    summary = {r.conv_id: r for r in turn_repair.summarize_repairs(plan).collect()}
    repaired = {}
    for r in turn_repair.repaired_turns(table, plan).orderBy("conv_id", "block", "place").collect():
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, turns in conversations.items():
        cost, letters, out, faults = cheapest(turns)
        got = summary[conv]
        assert (got.cost, got.audit, repaired.get(conv, [])) == (cost, letters, out)
        assert [got.blank, got.duplicate, got.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_odd_turns(spark):
    same = [(1, 5, "user", "Hello.", 0)] * 3000
    rows = [*same, (2, None, None, None, 0), (2, None, "user", "Hi.", 0), (3, 9, "assistant", "x" * 100_000 + ".", 0), (3, 4, "user", "Now.", 0), (None, 1, "user", "So?", 0)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block int")
    plan = turn_repair.plan_repairs(table)
    got = {r.conv_id: tuple(r)[1:] for r in turn_repair.summarize_repairs(plan).collect()}
    assert got[1] == (0, 0, 2999, 0, 2999, 3 * 2999 + 2, "K" + "D" * 2999 + "I")
    assert got[2] == (0, 1, 0, 0, 1, 5, "DKI")
    assert got[3] == (4, 0, 0, 0, 0, 0, "KK")
    turns = turn_repair.repaired_turns(table, plan).orderBy("conv_id", "block", "place").collect()
    assert [(r.role, len(r.text)) for r in turns if r.conv_id == 3] == [("user", 4), ("assistant", 100_001)]
    assert turn_repair.summarize_repairs(turn_repair.plan_repairs(table.limit(0))).count() == 0

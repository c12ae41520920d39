"""Every conversation in these tests is made up."""

import re
from itertools import product

import pytest

from ledgerline.llm.conversation_repair import (NOTHING, apply_edits, derive_block, derive_repairs,
                                                join_blocks, message_fault, plan_repairs,
                                                repaired_messages)

FAULTS = (None, "truncated", "blank")


def ways(messages):
    return [{"start": s, "end": e, "cost": c, "edits": a}
            for s in range(4) for e, (c, a) in derive_block(messages, s).items()]


def cheapest(messages):
    """All strings of up to six edits tried."""
    best = None
    for size in range(7):
        for edits in map("".join, product("DIKR", repeat=size)):
            if sum(e != "I" for e in edits) != len(messages):
                continue
            cost, roles, rest = 0, "", iter(messages)
            for edit in edits:
                due = "a" if roles[-1:] == "u" else "u"
                role, fault = (due, None) if edit == "I" else next(rest)
                if edit in "KR" and fault == "blank":
                    break
                cost += {"D": 4, "I": 3, "K": 0, "R": 3}[edit] + (3 if fault == "truncated" and edit in "KR" else 0)
                roles += "" if edit == "D" else due if edit in "IR" else role
            else:
                if re.fullmatch("(s?(ua)+)?", roles):
                    best = min(best or (cost, edits), (cost, edits))
    return best


@pytest.mark.parametrize("size", [0, 1, 2, 3])
def test_repair_is_the_cheapest_of_all_edits(size):
    for messages in product(product("sua", FAULTS), repeat=size):
        messages = list(messages)
        cost, taken = join_blocks([ways(messages)])
        assert (cost, taken[0][1]) == cheapest(messages)


def test_blocks_join_to_the_repair_of_the_whole():
    messages = [("suax"[i * 7 % 5 % 4], FAULTS[i * i % 7 % 3]) for i in range(40)]
    whole = join_blocks([ways(messages)])
    for cut in (1, 7, 20):
        cost, taken = join_blocks([ways(messages[i:i + cut]) for i in range(0, 40, cut)])
        assert (cost, "".join(e for _, e in taken)) == (whole[0], whole[1][0][1])


def test_faults_and_edits():
    assert [message_fault(*m) for m in ((" \t", True), ("So. ", True), ("So.\n", False), ("So", False))] == [
        "blank", "duplicate", None, "truncated"]
    said = [{"role": "assistant", "text": "Hello."}, {"role": "user", "text": ""}]
    assert apply_edits(said, NOTHING, "DII") == [{"role": "user", "text": "", "edit": "I"},
                                                 {"role": "assistant", "text": "", "edit": "I"}]


def test_long_conversation_and_odd_rows(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "x") for i in range(300)]
    rows += [(2, None, None, None, "x"), (2, 5, "user", "Why?", "x"), (2, 5, "user", "Why?", "x"),
             (None, 1, "user", "Why?", "x"), (None, 4, "assistant", "So.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, block string")
    derived = derive_repairs(turns)
    plans = plan_repairs(derived)
    found = {r["conv_id"]: r for r in plans.collect()}
    assert found[1]["audit"] == "K" * 300 and found[1]["cost"] == 0 and len(found[1]["taken"]) == 5
    assert (found[2]["audit"], found[2]["cost"], found[2]["blank"], found[2]["duplicate"],
            found[2]["gaps"]) == ("DKDI", 11, 1, 1, 0)
    assert (found[None]["audit"], found[None]["gaps"]) == ("KK", 2)
    texts = {}
    for r in repaired_messages(derived, plans).orderBy("conv_id", "block").collect():
        texts.setdefault(r["conv_id"], []).extend(m["text"] for m in r["messages"])
    assert texts[1] == [f"Turn {i}." for i in range(300)] and texts[None] == ["Why?", "So."]
    assert plan_repairs(derive_repairs(turns.where("false"))).count() == 0

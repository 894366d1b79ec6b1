"""Repair of conversations against a plain search over all edits, on made-up turns."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

from daycast.llm.conversations import audit_conversations, conversation_digests, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, cost int"  # the last two clash with result names
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def plain_repair(turns: list[tuple]) -> dict:
    """Faults and cheapest repair of turns in order, by trying every edit at every place."""
    seen, faults = set(), []
    for _, role, text in turns:
        kept = re.sub(r"[\x20\x09-\x0D]+$", "", text or "")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)

    @cache
    def best(i: int, state: str, inserts: int) -> tuple[int, str, tuple]:
        ways = [(0, "", ())] if i == len(turns) and state in ("", "a") else []
        add = lambda cost, edit, made, rest: ways.append((cost + rest[0], edit + rest[1], (*made, *rest[2])))
        if inserts:
            for role in ("user", "assistant"):
                if role[0] in FOLLOWS[state]:
                    add(3, "I", [f"{role}:"], best(i, role[0], inserts - 1))
        if i < len(turns):
            add(4, "D", [], best(i + 1, state, inserts))
            _, role, text = turns[i]
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                if role[:1] and role[0] in FOLLOWS[state]:
                    add(extra, "K", [f"{role}:{text}"], best(i + 1, role[0], inserts))
                for other in ("user", "assistant"):
                    if other[0] in FOLLOWS[state]:
                        add(extra + 3, "R", [f"{other}:{text}"], best(i + 1, other[0], inserts))
        return min(ways, default=(10**6, "", ()))

    cost, audit, made = best(0, "", len(turns) + 2)
    numbers = {turn for turn, _, _ in turns if turn is not None}
    initials = [role[:1] for _, role, _ in turns]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{name: faults.count(name) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost, "audit": audit, "sha256": sha256("\n".join(made).encode()).hexdigest() if made else None,
    }


def checked(spark, rows: list[tuple]) -> dict:
    turns = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    audits = audit_conversations(turns)
    digests = {row["conv_id"]: row["sha256"] for row in conversation_digests(repaired_turns(turns, audits)).collect()}
    return {row["conv_id"]: {**row.asDict(), "sha256": digests.get(row["conv_id"])} for row in audits.collect()}


def test_repairs_equal_a_search_over_all_edits(spark):
    rng = random.Random(3)
    rows, conversations = [], {}
    for conv_id in range(300):
        turns, turn = [], rng.randint(0, 2)
        for _ in range(rng.randint(1, 45) if conv_id % 20 == 0 else rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "other", ""])
            text = rng.choice(["", " \t\n", "Cut off", f"Whole {turn}.", f"Really {turn}?  ", f"Yes {turn}!", "Same."])
            turns.append((turn, role, text))
            if rng.random() < 0.1:
                turns.append(turns[-1])
            turn += rng.choice([1, 1, 1, 3])
        conversations[conv_id] = turns
        rows += [(conv_id, *turn) for turn in turns]
    rng.shuffle(rows)
    found = checked(spark, rows)
    assert len(found) == 300
    for conv_id, turns in conversations.items():
        assert found[conv_id] == {"conv_id": conv_id, **plain_repair(turns)}


def test_odd_turns_have_a_defined_repair(spark):
    rows = [(None, 0, "user", "Who?"), (None, 1, "assistant", "Me."), (1, None, None, None), (2, None, "user", "First."), (2, 5, "assistant", "Last.")]
    rows += [(3, 0, "user", "word " * 200_000 + "."), (3, 1, "assistant", "Long.")]
    found = checked(spark, rows)
    assert [found[key]["audit"] for key in (None, 1, 2, 3)] == ["KK", "D", "KK", "KK"]
    assert found[1]["blank"] == 1 and found[1]["sha256"] is None and found[2]["gaps"] == 0
    assert checked(spark, []) == {}


def test_long_conversations_take_time_in_proportion(spark):
    rows = [(7, i, "assistant" if i % 3 == 1 else "user", "" if i % 3 == 2 else f"Turn {i}.") for i in range(6_000)]
    found = checked(spark, rows)[7]
    assert (found["cost"], found["audit"]) == (4 * 2_000, "KKD" * 2_000)

"""Repairs against a search over all edit sequences; the conversations are made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from starledger.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, head string, reading int"
FINAL = re.compile(r"(s?(ua)+)?")
UNFINISHED = re.compile(r"(s?(ua)*u?)?")


def cheapest(messages: list[tuple[str, str]], faults: list[str | None]) -> tuple[int, str, list[str]]:
    """Search by cost, then audit, over whole edit sequences."""
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(queue)
        if at == len(messages) and FINAL.fullmatch(roles):
            return cost, audit, list(lines)
        state = (at, roles[:1] == "s", roles[-1:])
        if state in done:
            continue
        done.add(state)

        def step(extra, letter, after, role=None, text=""):
            new = roles + role[:1] if role is not None else roles
            if UNFINISHED.fullmatch(new):
                kept = lines if role is None else (*lines, f"{role}:{text}")
                heapq.heappush(queue, (cost + extra, audit + letter, after, new, kept))

        for role in ("user", "assistant"):
            step(5, "I", at, role)
        if at < len(messages):
            (role, text), fault = messages[at], faults[at]
            step(2, "D", at + 1)
            if fault not in ("blank", "duplicate"):
                extra = 5 if fault == "truncated" else 0
                if role:
                    step(extra, "K", at + 1, role, text)
                for other in ("user", "assistant"):
                    step(extra + 1, "R", at + 1, other, text)


def expected(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    for conv_id, own in conversations.items():
        own.sort(key=lambda m: (m[0] is not None, m[0] or 0, m[1].encode(), m[2].encode()))
        faults, seen = [], set()
        for _, role, text in own:
            said = text.strip(" \t\n\v\f\r")
            faults.append(
                "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"
            )
            seen.add((role, text))
        turns = {t for t, *_ in own if t is not None}
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        initials = [role[:1] for _, role, _ in own]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        cost, audit, lines = cheapest([m[1:] for m in own], faults)
        digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
        counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        yield (conv_id, gaps, *counts, illegal, cost, audit, digest), lines


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \n", None, "A. ", "É…", "b\x00."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", "", None]
    rows = []
    for conv_id in range(400):
        for turn in range(draw.randint(1, 9)):
            turn = draw.choice([turn, turn, turn, turn + 2, None, 0])
            role = draw.choice(roles[: draw.choice([2, 5, 8])])
            rows.append((conv_id, turn, role, draw.choice(texts) if draw.random() < 0.5 else f"Text {draw.random()}.", "h", 1))
    return rows


def test_same_repairs_as_full_search(spark, rows):
    found = conversation_repair.audit_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted(map(tuple, found.collect())) == sorted(report for report, _ in expected(rows))


def test_repaired_messages(spark, rows):
    found = conversation_repair.repair_conversations(spark.createDataFrame(rows, SCHEMA))
    lines = {(r.conv_id, r.turn): f"{r.role}:{r.text}" for r in found.collect()}
    assert lines == {(report[0], turn): line for report, own in expected(rows) for turn, line in enumerate(own)}


def test_one_long_conversation_and_expected_ones_without_messages(spark):
    rows = [(7, turn, ("user", "assistant")[turn % 2], f"Message {turn}.", None, None) for turn in range(40_001)]
    ids = spark.createDataFrame([(7,), (8,), (8,)], "conv_id long")
    found = {r.conv_id: r for r in conversation_repair.audit_conversations(spark.createDataFrame(rows, SCHEMA), ids).collect()}
    # One message too many: deleting any costs the same, and deleting the first would cost more.
    assert found[7].cost == 2 and found[7].audit == "K" * 40_000 + "D"
    assert tuple(found[8]) == (8, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    assert conversation_repair.audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0

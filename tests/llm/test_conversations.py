"""Repairs against a search through all edits; the conversations are made up for these tests."""

from __future__ import annotations

import heapq
import random
import re

import pytest

from diceforge.llm.conversations import marked_messages, repair_conversations

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(messages):
    """Cost and edits of the best repair, by searching all edit sequences in order of cost, then of letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(messages) and SOUND.fullmatch(roles):
            return cost, edits, roles
        if (at, roles[-1:]) in seen:
            continue
        seen.add((at, roles[-1:]))
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[roles[-1:]]
        for role in follow.replace("s", ""):
            heapq.heappush(queue, (cost + 2, edits + "I", at, roles + role))
        if at < len(messages):
            role, fault = messages[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, roles))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                if role in follow:
                    heapq.heappush(queue, (cost + extra, edits + "K", at + 1, roles + role))
                for other in follow.replace("s", ""):
                    heapq.heappush(queue, (cost + 2 + extra, edits + "R", at + 1, roles + other))


def first_fault(row, earlier):
    text = row[3] if row[3] is not None else " "
    if not text.strip(" \t\n\v\f\r"):
        return "blank"
    if (row[2], text) in earlier:
        return "duplicate"
    return None if text.strip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"


def expected(rows):
    order = lambda row: (row[1] is not None, row[1] or 0, row[2] or " ", row[3] or " ")
    messages, earlier = [], set()
    for row in sorted(rows, key=order):
        messages.append(((row[2] or "-")[0], first_fault(row, earlier)))
        earlier.add((row[2], row[3]))
    return messages, cheapest(messages)


@pytest.mark.parametrize("block_messages", [1024, 3])
def test_repairs_equal_a_search_through_all_edits(spark, block_messages):
    rng = random.Random(7)
    texts = ["Fine.", "Why?  ", "Cut off", "", " \n", None, "Yes!", "é"]
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    rows = [
        (conv if conv else None, rng.choice([None, *range(40)]) if conv % 9 == 0 else turn, rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"Text {turn}.", 5, "own")
        for conv in range(60)
        for turn in range(rng.choice([1, 2, 5, 8, 20, 31]))
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, rank int, key string")
    marked = marked_messages(table.repartition(5)).persist()
    edits, pairs = repair_conversations(marked, block_messages)
    found, illegal = {}, {row.key: row.illegal for row in pairs.collect()}
    for row in sorted(edits.collect(), key=lambda r: (r.rank, r.nth)):
        found.setdefault((row.key, row.conv_id), []).append(row)
    assert len(found) == 60
    faults = {(r.conv_id, r.rank): r.fault for r in marked.collect()}
    for (key, conv), steps in found.items():
        messages, (cost, audit, written) = expected([r for r in rows if r[0] == conv])
        assert [faults[conv, i] for i in range(len(messages))] == [fault for _, fault in messages]
        assert "".join(s.edit[0].upper() for s in steps) == audit
        assert sum(s.cost for s in steps) == cost
        assert "".join(s.role[0] for s in steps if s.role is not None) == written
        assert all((s.text is None) == (s.edit == "delete") and (s.edit != "insert" or s.text == "") for s in steps)
        initials = [role for role, _ in messages]
        assert illegal[key] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))


def test_texts_stay_with_their_messages(spark):
    rows = [(1, 2, "assistant", "Hello."), (1, 1, "user", "Hi."), (1, 3, "assistant", "More. " * 100_000), (1, 3, "assistant", "More. " * 100_000)]
    edits, _ = repair_conversations(marked_messages(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")))
    found = [(r.edit, r.role, r.text) for r in edits.orderBy("rank", "nth").collect()]
    assert found == [
        ("keep", "user", "Hi."), ("keep", "assistant", "Hello."), ("insert", "user", ""),
        ("keep", "assistant", "More. " * 100_000), ("delete", None, None),
    ]


def test_empty_table(spark):
    edits, pairs = repair_conversations(marked_messages(spark.createDataFrame([], "conv_id long, turn long, role string, text string")))
    assert edits.collect() == [] and pairs.collect() == []

"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

from martflow.llm.conversations import LEADS, cheapest_repair, repaired_conversations


def plain_repair(turns):
    """The first of the cheapest sequences of edits, by trying them in order of cost and spelling."""
    open_, seen = [(0, "", 0, 0)], set()
    while True:
        cost, audit, at, state = heapq.heappop(open_)
        if at == len(turns) and state in (0, 3):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        steps = [(5, "I", at, LEADS[kind].get(state)) for kind in "ua"]
        if at < len(turns):
            extra = 5 * turns[at].isupper()
            steps.append((2, "D", at + 1, state))
            if turns[at] != "-":
                steps += [(1 + extra, "R", at + 1, LEADS[kind].get(state)) for kind in "ua"]
                steps.append((extra, "K", at + 1, LEADS.get(turns[at].lower(), {}).get(state)))
        for more, edit, after, leads in steps:
            if leads is not None:
                heapq.heappush(open_, (cost + more, audit + edit, after, leads))


def test_cheapest_edits():
    rnd = random.Random(4)
    cases = ["", "s", "-", "a", "U"] + ["".join(rnd.choices("suaxSUAX-uaua", k=rnd.randint(1, 40))) for _ in range(2000)]
    for turns in cases:
        assert cheapest_repair(turns) == plain_repair(turns), turns
    assert cheapest_repair("ua" * 50_000) == (0, "K" * 100_000)


def test_report_of_each_conversation(spark):
    # conversations made up for the test
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 3, "assistant", "Yes."),
        (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 1, "assistant", "Cut o"),
        (3, None, None, None),
        (4, 1, "user", "a."), (4, 2, "user", "b."),
        (None, 5, "user", "a. \n"),
    ]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, cost string")
    found = {r.conv_id: tuple(r)[1:] for r in repaired_conversations(rows).collect()}

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (1, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Yes.")),
        2: (0, 0, 1, 1, 1, 6, "DDD", digest("")),
        3: (0, 1, 0, 0, 0, 2, "D", digest("")),
        4: (0, 0, 0, 0, 1, 1, "KR", digest("user:a.\nassistant:b.")),
        None: (0, 0, 0, 0, 0, 2, "D", digest("")),
    }
    assert repaired_conversations(rows.limit(0)).collect() == []

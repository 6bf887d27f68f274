"""Order and faults of tool calls that refer to each other; all calls are made up for the tests."""

from __future__ import annotations

import json
import random

from martflow.llm.tool_calls import linked_tool_calls


def linked(spark, needs: dict[tuple[int, str], list[str]]) -> dict:
    rows = [
        (conv, i, "assistant", json.dumps({"tool_calls": [{"id": call, "name": "f", "arguments": {f"x{k}": {"$ref": n} for k, n in enumerate(needed)}}]}))
        for i, ((conv, call), needed) in enumerate(needs.items())
    ]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    tools = spark.createDataFrame([("f", f"x{k}", "string", False) for k in range(4)], "tool string, parameter string, type string, required boolean")
    return {(r.conv_id, r.call_id): (r.level, r.faults) for r in linked_tool_calls(messages, tools).collect()}


def test_long_chains_take_few_rounds(spark):
    chain = {(1, f"c{i}"): [f"c{i - 1}"] if i else [] for i in range(300)}
    found = linked(spark, chain)
    assert [found[1, f"c{i}"] for i in range(300)] == [(i, []) for i in range(300)]


def test_levels_equal_the_longest_way(spark):
    rnd = random.Random(6)
    needs = {(conv, f"c{i}"): [f"c{j}" for j in rnd.sample(range(12), rnd.randint(0, 2)) if j < i or conv == 3] for conv in range(5) for i in range(12)}
    needs[0, "c11"] = ["gone", "c0"]

    def level(conv: int, call: str, seen: tuple = ()) -> float:
        if call in seen:
            return float("inf")
        return max((1 + level(conv, n, (*seen, call)) for n in needs[conv, call] if n != "gone"), default=0)

    found = linked(spark, needs)
    for key in needs:
        depth = level(*key)
        assert found[key] == ((None, ["circle"]) if depth == float("inf") else (depth, ["no such call gone"] if key == (0, "c11") else [])), key

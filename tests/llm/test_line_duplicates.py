"""Repeated passages against a comparison of all runs of lines."""

from __future__ import annotations

import random

from martflow.llm.line_duplicates import delete_repeated_runs, repeated_runs


def plain_deletions(docs: dict[int, list[str]], least: int) -> set[tuple[int, int]]:
    """Lines in a run of at least ``least`` words that an earlier run equals and doesn't overlap."""
    gone, seen = set(), {}
    runs = [
        (doc, a, b, tuple(lines[a : b + 1]))
        for doc, lines in sorted(docs.items()) for a in range(len(lines)) for b in range(a, len(lines))
        if sum(len(line.split()) for line in lines[a : b + 1]) >= least
    ]
    for doc, a, b, text in runs:
        seen.setdefault(text, []).append((doc, b))
    for doc, a, b, text in runs:
        if any(other < doc or (other == doc and end < a) for other, end in seen[text]):
            gone |= {(doc, line) for line in range(a, b + 1)}
    return gone


def test_equals_comparing_all_runs(spark):
    # made-up lines that often recur
    rnd = random.Random(8)
    pool = [" ".join(rnd.choice("abcdefgh") + str(i) for _ in range(rnd.randint(1, 6))) for i in range(7)]
    docs = {i: [rnd.choice(pool) for _ in range(rnd.randint(1, 14))] for i in range(60)}
    docs |= {100 + i: docs[i][:6] + docs[i + 1][2:9] for i in range(20)}
    rows = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in docs.items()], "doc_id long, text string")
    found = {(r.doc_id, line) for r in repeated_runs(rows, 12).collect() for line in range(r.first_line, r.last_line + 1)}
    assert found == plain_deletions(docs, 12) and len(found) > 100


def test_a_line_repeated_many_times_keeps_one_passage(spark):
    line = "one two three four five"
    rows = spark.createDataFrame([(1, "\n".join([line] * 20)), (2, "\n".join([line] * 9)), (2, None)], "doc_id long, text string")
    found = {(r.doc_id, r.text) for r in delete_repeated_runs(rows).collect()}
    assert found == {(1, "\n".join([line] * 10)), (2, "\n".join([line] * 9)), (2, None)}


def test_a_passage_goes_whole_though_its_beginning_is_elsewhere_too(spark):
    # 11 lines of ten words, made up; the first document has only ten of them
    passage = ["\t" + " ".join(f"w{i}x{j}" for j in range(10)) for i in range(9)] + ["a b c d e", "f g h i j k", "l m n o p q r s t"]
    rows = [(1, [*passage[:10], "own"]), (2, ["mine", *passage]), (3, ["yours", *passage, "end"])]
    found = {r.doc_id: r.text for r in delete_repeated_runs(spark.createDataFrame([(i, "\n".join(x)) for i, x in rows], "doc_id long, text string")).collect()}
    assert found[1] == "\n".join(rows[0][1]) and found[3] == "yours\nend"
    assert found[2] == "mine\n" + "\n".join(passage[10:])

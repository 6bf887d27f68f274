"""Edited benchmark items against an alignment of every item with every document."""

from __future__ import annotations

import random

from martflow.llm.benchmark_leaks import benchmark_matches


def plain_score(item: list[str], text: list[str]) -> float:
    """Best local alignment: 2 for a match, -1 for a wrong or skipped word, as a share of all matches."""
    row, best = [0] * (len(text) + 1), 0
    for word in item:
        above, row = row, [0]
        for j, other in enumerate(text):
            row.append(max(0, above[j] + (2 if word == other else -1), above[j + 1] - 1, row[j] - 1))
        best = max(best, *row)
    return best / (2 * len(item))


def test_recall_against_aligning_everything(spark):
    # made-up items of common and rare words, and copies with words changed, inserted and left out
    rnd = random.Random(3)
    common, rare = [f"c{i}" for i in range(15)], [f"r{i}" for i in range(4000)]

    def prose(size: int) -> list[str]:
        return [rnd.choice(common if rnd.random() < 0.5 else rare) for _ in range(size)]

    def edited(words: list[str], rate: float) -> list[str]:
        out = []
        for word in words:
            edit = rnd.random() / rate
            out += [word] if edit > 1 else prose(1) if edit < 0.4 else [word, *prose(1)] if edit < 0.8 else []
        return out

    items = {i: prose(rnd.randint(15, 45)) for i in range(12)}
    copies = [(i, edited(items[i % 12], rnd.choice([0.1, 0.3, 0.5, 0.7]))) for i in range(240)]
    # every third word followed by another one, and every fourth changed
    copies += [(240, [w for i, x in enumerate(items[0]) for w in ([x, "new"] if i % 3 == 2 else [x])])]
    copies += [(241, ["new" if i % 4 == 3 else x for i, x in enumerate(items[1])])]
    texts = {i: prose(40) + words + prose(40) for i, words in copies} | {1000 + i: prose(150) for i in range(100)}
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_matches(docs, benchmark).collect()}
    alike = {(d, i): s for d, text in texts.items() for i, item in items.items() if (s := plain_score(item, text)) >= 0.5}
    assert (240, 0) in found and (241, 1) in found
    assert set(found) <= set(alike) and all(abs(found[pair] - alike[pair]) < 1e-9 for pair in found)
    assert len(found) >= 0.98 * len(alike) > 100


def test_an_item_that_fills_the_documents_is_found(spark):
    docs = spark.range(200).selectExpr("id AS doc_id", "concat('own', id, ' one two three four five six end', id) AS text")
    benchmark = spark.createDataFrame([(1, "One, two three four five six")], "item_id long, text string")
    assert benchmark_matches(docs, benchmark).where("score = 1").count() == 200

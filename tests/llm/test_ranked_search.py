"""Ranked search against plain scoring of all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from martflow.llm import ranked_search
from martflow.llm.ranked_search import pack, search, unpack

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({c: c + 32 for c in range(65, 91)})


def plain_search(docs, items, k):
    counts = [(d, Counter(WORD.findall((t or "").translate(SMALL)))) for d, t in docs]
    sizes = [c.total() for _, c in counts]
    n, total, held = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        found = []
        for (doc, c), size in zip(counts, sizes):
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * size * n // total)))
                for t in set(WORD.findall((text or "").translate(SMALL))) if c[t]
            )
            if score:
                found.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_equals_plain_scoring(spark, monkeypatch):
    # small blocks, so that some are skipped
    monkeypatch.setattr(ranked_search, "BLOCK", 4)
    rnd = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    docs = [(i, " ".join(rnd.choices(words, [1 / (j + 1) for j in range(60)], k=rnd.randint(0, 30)))) for i in range(400)]
    docs += [(900, None), (901, ""), (902, "Éa éA w1"), (903, "w3 " * 5000), (904, "w59 W59"), (905, "w59 W59")]
    items = [(f"i{j}", " ".join(rnd.sample(words, 7))) for j in range(12)] + [("none", None), ("unknown", "qqq"), ("one", "w59, w59!")]
    rows = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int")
    assert sorted(map(tuple, search(rows, asked, 5).collect())) == plain_search(docs, items, 5)


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert search(docs.limit(0), items).collect() == []
    assert search(docs, items.limit(0)).collect() == []


def test_packed_numbers_return():
    numbers = np.array([0, 1, 127, 128, 16383, 16384, 2**31, 5])
    data, begins = pack(numbers)
    assert unpack(data).tolist() == numbers.tolist()
    assert unpack(data[begins[3] :]).tolist() == numbers[3:].tolist()

"""Benchmark items in training documents: rare pairs of words as seeds, then local alignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import bounded_broadcast
from martflow.llm.text import grams, stored, word_hashes

# Two neighbouring words are a seed if one of them makes up less than this share of all words of the documents.
SEED_WORDS = 2
COMMON = 1 / 2000
# Shorter items match by chance.
LEAST_WORDS = 4
# A match, a wrong word and a skipped word count this much in the alignment.
MATCH, OTHER, SKIP = 2, -1, -1
# Share of an item's best possible score from which a document counts as holding the item.
LEAST_SCORE = 0.5
# Test items are looked for in blocks of about this many; the driver and the tasks hold one block at a time.
BLOCK = 20_000


def _align(item: np.ndarray, passage: np.ndarray) -> float:
    """Best local (Smith-Waterman) alignment as a share of the score of the whole item."""
    skips = np.arange(1, len(passage) + 1) * -SKIP
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        cells = np.maximum(row[:-1] + np.where(passage == word, MATCH, OTHER), row[1:] + SKIP)
        # words skipped in the passage: the best cell to the left, less its distance
        cells = np.maximum(np.maximum.accumulate(cells + skips) - skips, 0)
        best = max(best, int(cells.max()))
        row[1:] = cells
    return best / (MATCH * len(item))


def _word_counts(docs: DataFrame, words: np.ndarray) -> tuple[np.ndarray, int]:
    """How often each of some (sorted) words occurs in all documents, and the number of all words."""
    asked = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, total = np.zeros(len(asked.value), np.int64), 0
        for batch in batches:
            for _, hashed, _ in word_hashes(batch.column("text")):
                at = np.minimum(np.searchsorted(asked.value, hashed), len(counts) - 1)
                counts += np.bincount(at[asked.value[at] == hashed], minlength=len(counts))
                total += len(hashed)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(found, -1)), pa.array(np.append(counts[found], total))], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts, own = np.zeros(len(words), np.int64), rows[rows.word >= 0]
    counts[own.word.to_numpy()] = own.n.to_numpy()
    return counts, int(rows.n[rows.word < 0].sum())


def _seeds(docs: DataFrame, items: list[np.ndarray]) -> list[np.ndarray]:
    """Where the seeds of each item begin: pairs with an uncommon word, or all if these are less than half.

    The latter holds for an item that is itself a large part of the documents, and for one of common words.
    """
    words = np.unique(np.concatenate(items))
    counts, total = _word_counts(docs, words)
    uncommon = counts < COMMON * total
    found = []
    for item in items:
        rare = uncommon[np.searchsorted(words, item)]
        pairs = np.flatnonzero(rare[:-1] | rare[1:])
        found.append(pairs if 2 * len(pairs) >= len(item) - 1 else np.arange(len(item) - 1))
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Test items found in documents: ``(doc_id, item_id, score)``, one row per pair.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other columns
    are ignored. Words are compared without regard to signs and the case of A-Z. ``score`` is the
    best local alignment of the item's words with a passage, from 0 to 1 (every word in order);
    pairs below ``least_score`` are left out, so edited copies count and chance word runs do not.
    Repeated items or documents give the same result as single ones. NULL and empty texts match
    nothing, nor do items of fewer than four words. An empty table gives an empty result.

    Two neighbouring words that an item and a document share are a seed, unless both are among the most common words.
    The passage around it, as long as any copy that reaches the least score, is aligned unless it holds too few of the
    item's words. Copies are lost only if no two of an item's words are left side by side.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    blocks = items.count() // BLOCK + 1
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        hashed = [own for _, words, ends in word_hashes(rows.column("text").combine_chunks()) for own in np.split(words, ends[1:-1])]
        kept = [(i, own) for i, own in zip(rows.column("item_id").to_pylist(), hashed) if len(own) >= LEAST_WORDS]
        if kept:
            ids, own = zip(*kept)
            found = found.unionByName(stored(_matches(docs, list(ids), list(own), least_score), "benchmark-matches"))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def _matches(docs: DataFrame, ids: list[int], items: list[np.ndarray], least_score: float) -> DataFrame:
    spark = docs.sparkSession
    places = _seeds(docs, items)
    gram = np.concatenate([grams(item, SEED_WORDS)[at] for item, at in zip(items, places)])
    order = np.argsort(gram, kind="stable")
    owner = np.repeat(np.arange(len(items)), [len(at) for at in places])[order]
    place = np.concatenate(places)[order]
    index = spark.sparkContext.broadcast((gram[order], owner, place, items, ids))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, owners, places, items, ids = index.value
        lengths = [len(item) for item in items]
        for batch in batches:
            doc_ids = batch.column("doc_id")
            for first, hashed, offsets in word_hashes(batch.column("text")):
                out = []
                if len(hashed) >= SEED_WORDS:
                    own = grams(hashed, SEED_WORDS)
                    low = np.searchsorted(seeds, own)
                    at = np.flatnonzero(seeds[np.minimum(low, len(seeds) - 1)] == own)
                    doc = np.searchsorted(offsets, at, "right") - 1
                    inside = at + SEED_WORDS <= offsets[doc + 1]
                    for row, item, words in _passages(at[inside], doc[inside], low, own, seeds, owners, places, lengths, hashed, offsets):
                        # no alignment scores more than the share of the item's words that occur at all
                        if np.isin(items[item], words).mean() >= least_score:
                            found = _align(items[item], words)
                            if found >= least_score:
                                out.append((first + row, ids[item], found))
                if out:
                    rows, item, scores = zip(*out)
                    yield pa.RecordBatch.from_arrays(
                        [doc_ids.take(pa.array(rows)), pa.array(item, pa.int64()), pa.array(scores, pa.float64())], ["doc_id", "item_id", "score"]
                    )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, item_id long, score double")


def _passages(at, doc, low, own, seeds, owners, places, lengths, hashed, offsets) -> list[tuple]:
    """Passages around seeds as (row, item, words); near seeds of one item share a passage."""
    spans: dict[tuple[int, int], list] = {}
    for position, row in zip(at.tolist(), doc.tolist()):
        k = low[position]
        while k < len(seeds) and seeds[k] == own[position]:
            item, place = int(owners[k]), int(places[k])
            # a copy may have as many words inserted as the item has
            margin = lengths[item]
            start = max(int(offsets[row]), position - place - margin)
            end = min(int(offsets[row + 1]), position - place + lengths[item] + margin)
            known = spans.setdefault((row, item), [])
            if known and start <= known[-1][1]:
                known[-1][:] = min(start, known[-1][0]), max(end, known[-1][1])
            else:
                known.append([start, end])
            k += 1
    return [(row, item, hashed[a:b]) for (row, item), known in spans.items() for a, b in known]


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item."""
    leaked = stored(benchmark_matches(docs, benchmark).select("doc_id").distinct(), "leaked-documents")
    return docs.join(bounded_broadcast(leaked), "doc_id", "left_anti").select(docs.columns)

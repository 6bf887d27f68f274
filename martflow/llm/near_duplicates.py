"""Near-duplicate documents: weighted min-wise samples of word shingles, banded and verified."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.components import connected_components
from martflow.functions.joins import bounded_broadcast
from martflow.llm.text import grams, mix, stored, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 10, 3
# Document frequencies are counted in this many hashed cells, so the table has one size for any corpus.
CELLS = 1 << 18
# The rarest shingle weighs 1, one in every document this much. A large group of near copies makes
# its own shingles frequent; a wider range would let the few edited ones outweigh all the rest.
LEAST_WEIGHT = 0.75
# Texts, and words, that one side of a comparison of many texts with many holds at most on average.
BLOCK_TEXTS, BLOCK_WORDS = 256, 1_000_000
# Shingles compared at a time, which bounds the memory of a comparison.
BLOCK_SHINGLES = 4096
DRAW_BITS = 14


def _document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Documents per hashed shingle cell, and all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS + 1, np.int64)
        for batch in batches:
            for row in _rows(batch.column("text")):
                cells = np.sort((grams(row, SHINGLE) % np.uint64(CELLS)).astype(np.int32))
                total[cells[np.flatnonzero(np.diff(cells, prepend=-1))]] += 1
            total[CELLS] += batch.num_rows
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = sums.toPandas()
    table = np.zeros(CELLS + 1, np.int64)
    table[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return table[:CELLS], int(table[CELLS])


def _rows(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word hashes of each text."""
    for _, hashed, offsets in word_hashes(texts):
        for start, end in zip(offsets[:-1], offsets[1:]):
            yield hashed[start:end]


def _weigh(row: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a document, sorted, and their TF-IDF weights."""
    shingles, times = np.unique(grams(row, SHINGLE), return_counts=True)
    return shingles, (1 + np.log(times)) * idf[(shingles % np.uint64(CELLS)).astype(np.int64)]


def _counted(row: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A document's shingles, numbered where they repeat, and the weight that each occurrence adds.

    The weights of a shingle's first n occurrences sum up to its weight in ``_weigh``. So the smaller
    weight of two documents is the sum over the occurrences that both have.
    """
    shingles = np.sort(grams(row, SHINGLE))
    first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    times = np.arange(len(shingles)) - np.repeat(first, np.diff(np.append(first, len(shingles))))
    added = np.where(times > 0, np.log((times + 1) / np.maximum(times, 1)), 1.0)
    numbered = np.where(times > 0, mix(shingles + times.astype(np.uint64)), shingles)
    return numbered, added * idf[(shingles % np.uint64(CELLS)).astype(np.int64)]


def _signatures(found: list[tuple[np.ndarray, np.ndarray]], draws: tuple[np.ndarray, ...]) -> np.ndarray:
    """Band keys, one row per document, from consistent weighted samples.

    Every sample draws r and c from Gamma(2, 1) and b from U(0, 1) for each shingle, rounds the
    log weight down to t on the grid of r and b, and keeps the shingle with the smallest
    ln c - r (t - b + 1). Two documents keep the same (shingle, t) with the probability of
    their weighted Jaccard similarity. The draws come from fixed tables by shingle hash.
    """
    rate, log_c, shift = draws
    sizes = np.array([len(s) for s, _ in found])
    starts = np.cumsum(sizes) - sizes
    shingles = np.concatenate([s for s, _ in found])
    log_weight = np.log(np.concatenate([w for _, w in found])).astype(np.float32)
    keys = np.empty((len(found), BANDS), np.int64)
    for band in range(BANDS):
        key = np.full(len(found), band + 1, np.uint64)
        for k in range(ROWS):
            seed = np.uint64((2 * (band * ROWS + k) + 1) * 0xD6E8FEB86659FD93 % 2**64)
            at = ((shingles * seed) >> np.uint64(64 - DRAW_BITS)).astype(np.int32)
            r, b = rate[at], shift[at]
            t = np.floor(log_weight / r + b)
            cost = log_c[at] - r * (t - b + 1)
            least = np.flatnonzero(cost == np.repeat(np.minimum.reduceat(cost, starts), sizes))
            # of equal costs the first, which is the smallest shingle hash, counts
            i = least[np.searchsorted(least, starts)]
            key = mix(key + shingles[i] + t[i].astype(np.int64).astype(np.uint64))
        keys[:, band] = (key >> np.uint64(1)).astype(np.int64)
    return keys


def _draws() -> tuple[np.ndarray, ...]:
    """Tables of r, ln c and b."""
    rng = np.random.default_rng(7)
    n = 1 << DRAW_BITS
    return tuple(x.astype(np.float32) for x in (rng.gamma(2, 1, n), np.log(rng.gamma(2, 1, n)), rng.random(n)))


def _blocks(texts: DataFrame) -> DataFrame:
    """Members of the comparisons to make: ``(id, bands, band, key, left, right, part)``.

    The members of a bucket are dealt into parts, and every part is compared with itself and with
    every other one, so that all pairs meet and no task holds a whole large bucket. A bucket whose
    members also share an earlier band has no pair of its own and is left out.
    """
    spread = texts.select("id", "words", "bands", F.posexplode("bands").alias("band", "key"))
    ends = [f(F.col("bands")[j]).alias(f"{name}{j}") for j in range(BANDS) for name, f in (("low", F.min), ("high", F.max))]
    sizes = spread.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("words").alias("words"), *ends).where("n > 1")
    repeated = " or ".join(f"(band > {j} and low{j} = high{j})" for j in range(BANDS))
    parts = F.ceil(F.greatest(F.col("n") / BLOCK_TEXTS, F.col("words") / BLOCK_WORDS)).cast("int")
    buckets = stored(sizes.where(f"not ({repeated})").select("band", "key", F.least(parts, "n").cast("int").alias("parts")), "buckets")
    members = spread.drop("words").join(bounded_broadcast(buckets), ["band", "key"])
    members = members.withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return members.select("id", "bands", "band", "key", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right"), "part")


def _links(texts: DataFrame, docs: DataFrame, weights, similarity: float) -> DataFrame:
    """Verified links among texts with rows (id, words, bands), as ``(id, other, n)``.

    ``n`` links of the text were found in one comparison, where a chain of links joins it to ``other``.
    """
    blocks = stored(_blocks(texts), "comparisons")
    compared = (
        docs.withColumnRenamed("doc_id", "id")
        .join(bounded_broadcast(blocks.select("id").distinct()), "id")
        .dropDuplicates(["id"])
    )

    def compare(block: pa.Table) -> pa.Table:
        return _compare(block, weights.value, similarity)

    met = blocks.join(compared, "id").groupBy("band", "key", "left", "right")
    return stored(met.applyInArrow(compare, "id long, other long, n long"), "links")


def _compare(block: pa.Table, idf: np.ndarray, similarity: float) -> pa.Table:
    """Links between two parts of a bucket, or within one, without those found in an earlier band."""
    ids, part = block["id"].to_numpy(), block["part"].to_numpy()
    band, left, right = (block[c][0].as_py() for c in ("band", "left", "right"))
    keys = block["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    found = [_counted(row, idf) for chunk in block["text"].chunks for row in _rows(chunk)]
    total = np.array([w.sum() for _, w in found])
    a, b = np.flatnonzero(part == left), np.flatnonzero(part == right)
    low = np.zeros((len(a), len(b)))
    if low.size:
        owner = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
        _, first, column, times = np.unique(np.concatenate([s for s, _ in found]), return_index=True, return_inverse=True, return_counts=True)
        weight = np.concatenate([w for _, w in found])[first]
        # by shingle, without those of a single text
        order = np.argsort(column, kind="stable")
        order = order[times[column[order]] > 1]
        owner, weight = owner[order], weight[times > 1]
        column = (np.cumsum(times > 1) - 1)[column[order]]
        for start in range(0, len(weight), BLOCK_SHINGLES):
            some = slice(*np.searchsorted(column, (start, start + BLOCK_SHINGLES)))
            has = np.zeros((len(found), min(BLOCK_SHINGLES, len(weight) - start)))
            has[owner[some], column[some] - start] = 1
            low += (has[a] * weight[start : start + BLOCK_SHINGLES]) @ has[b].T
    linked = low >= similarity * (total[a][:, None] + total[b] - low)
    for earlier in range(band):
        linked &= keys[a, earlier][:, None] != keys[b, earlier]
    linked &= ids[a][:, None] != ids[b]
    count = np.zeros(len(ids), np.int64)
    count[a] = linked.sum(axis=1)
    if left != right:
        count[b] = linked.sum(axis=0)
    joined = np.flatnonzero(count)
    others = ids[_chained(len(ids), a, b, linked)]
    return pa.table({"id": ids[joined], "other": others[joined], "n": count[joined]})


def _chained(size: int, a: np.ndarray, b: np.ndarray, linked: np.ndarray) -> np.ndarray:
    """For each text one text, the same for all that chains of links between ``a`` and ``b`` join."""
    near = np.zeros((size, size), bool)
    near[np.ix_(a, b)] = linked
    near |= near.T
    head = np.full(size, -1)
    for start in range(size):
        if head[start] < 0:
            head[start], reached = start, np.array([start])
            while len(reached):
                reached = np.flatnonzero(near[reached].any(axis=0) & (head < 0))
                head[reached] = start
    return head


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Class of near-duplicate documents for every document: ``(doc_id, class_id, n_links)``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Documents belong together if a
    chain of pairs with a weighted Jaccard similarity of at least ``similarity`` over five-word
    shingles joins them. All pairs of texts that agree in a band of their samples are compared. ``class_id`` is the smallest doc_id of the class, ``n_links`` the number of
    verified links of the document's text to different texts. Texts of the same words are one text
    and are compared once. A text of fewer than five words is one shingle, so only equal ones
    match. Documents without any word (NULL, empty, only signs) are no duplicates of each other:
    each is its own class. An empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    frequency, documents = _document_frequencies(docs)
    rarity = np.log(max(documents, 1) / np.clip(frequency, 1, max(documents, 1))) / np.log(max(documents, 2))
    idf = LEAST_WEIGHT + (1 - LEAST_WEIGHT) * rarity
    weights = docs.sparkSession.sparkContext.broadcast(idf.astype(np.float32))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = _draws()
        for batch in batches:
            keys, bands, words = [None] * batch.num_rows, [[]] * batch.num_rows, [0] * batch.num_rows
            waiting, size = [], 0
            for i, row in enumerate(_rows(batch.column("text"))):
                if len(row):
                    words[i] = len(row)
                    keys[i] = int(mix(row + np.arange(len(row), dtype=np.uint64)).sum() >> np.uint64(1))
                    waiting.append((i, _weigh(row, weights.value)))
                    size += len(row)
                # few enough shingles at a time to stay in the processor's cache
                if waiting and (size > 20_000 or i == batch.num_rows - 1):
                    for (j, _), own in zip(waiting, _signatures([w for _, w in waiting], draws)):
                        bands[j] = own
                    waiting, size = [], 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(keys, pa.int64()), pa.array(words, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "text_key", "words", "bands"],
            )

    signed = stored(docs.mapInArrow(sign, "doc_id long, text_key long, words long, bands array<long>"), "signatures")
    texts = stored(
        signed.where(F.size("bands") > 0)
        .groupBy("text_key")
        .agg(F.min("doc_id").alias("id"), F.first("words").alias("words"), F.first("bands").alias("bands")),
        "distinct-texts",
    )
    links = _links(texts, docs, weights, similarity)
    classes = connected_components(links.where("id != other").select("id", "other").distinct(), "id", "other")
    degree = links.groupBy("id").agg(F.sum("n").alias("n_links"))
    named = texts.select("text_key", "id").join(classes.withColumnRenamed("node", "id"), "id", "left").join(degree, "id", "left")
    named = named.select("text_key", F.coalesce("component", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    alone = signed.where(F.size("bands") == 0).select("doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return signed.where(F.size("bands") > 0).join(named, "text_key").select("doc_id", "class_id", "n_links").unionByName(alone)


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each class the document with the smallest doc_id stays."""
    classes = near_duplicate_classes(docs)
    dropped = stored(classes.where("doc_id != class_id").select("doc_id").distinct(), "near-copies")
    return docs.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(docs.columns)

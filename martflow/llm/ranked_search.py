"""Ranked search over words: block-max MaxScore on shards of a compressed inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from martflow.llm.text import stored, text_slices, word_hashes

# A shard indexes about this many bytes of text, and a block this many documents of one term.
SHARD = 8 << 20
BLOCK = 128
# Items are searched together until they have about this many terms.
ITEM_TERMS = 1 << 20
# Stands for no word: its row lists the documents of a shard.
DOCUMENTS = 0
INDEX = """shard long, term long, n_docs long, n_terms long, doc_ids array<long>, lengths array<long>,
    first array<int>, most array<int>, least array<double>, at array<int>, postings binary"""


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes of seven bits, the last of each number below 128; and where each number begins."""
    sizes = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        sizes += values >= 1 << bits
    begins = np.cumsum(sizes) - sizes
    out = np.empty(int(sizes.sum()), np.uint8)
    for k in range(int(sizes.max(initial=0))):
        longer = sizes > k
        out[begins[longer] + k] = (values[longer] >> 7 * k & 127) | np.where(sizes[longer] > k + 1, 128, 0)
    return out, begins


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers in bytes made by :func:`pack`."""
    ends = np.flatnonzero(data < 128)
    begins = np.concatenate(([0], ends[:-1] + 1))
    place = np.arange(len(data)) - np.repeat(begins, ends - begins + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << 7 * place, begins) if len(ends) else ends


def _index_shard(shard: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows of the index for some documents: one for the documents, and one for each of their terms."""
    pieces = [(hashed, np.diff(offsets)) for _, hashed, offsets in word_hashes(rows.column("text"))]
    terms = np.concatenate([hashed for hashed, _ in pieces])
    lengths = np.concatenate([counts for _, counts in pieces])
    order = np.argsort(terms, kind="stable")
    terms, docs = terms[order], np.repeat(np.arange(len(lengths)), lengths)[order]
    posting = np.flatnonzero(np.concatenate(([True], (terms[1:] != terms[:-1]) | (docs[1:] != docs[:-1])))[: len(terms)])
    times = np.diff(np.append(posting, len(terms)))
    terms, docs = terms[posting], docs[posting]
    heads = np.flatnonzero(np.concatenate(([True], terms[1:] != terms[:-1]))[: len(terms)])
    counts = np.diff(np.append(heads, len(terms)))
    starts = (np.arange(len(terms)) - np.repeat(heads, counts)) % BLOCK == 0
    blocks = np.flatnonzero(starts)
    # a block's first document stands in its header, so blocks can be read alone
    steps = np.where(starts, 0, np.diff(docs, prepend=0))
    data, begins = pack(np.stack((steps, times), 1).ravel())
    begins = begins[::2]
    n_blocks = -(-counts // BLOCK)
    # a document's share of a term is largest where its length over the occurrences is least
    most = np.maximum.reduceat(times, blocks) if len(blocks) else blocks
    least = np.minimum.reduceat(lengths[docs] / times, blocks) if len(blocks) else blocks
    row_begins = np.append(begins[heads], len(data))
    at = begins[blocks] - np.repeat(row_begins[:-1], n_blocks)
    edges = np.concatenate(([0, 0], np.cumsum(n_blocks))).astype(np.int32)

    def blockwise(values: np.ndarray, kind: pa.DataType) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(edges), pa.array(values, kind))

    def documents(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.full(len(heads) + 1, len(lengths))).astype(np.int32)), values)

    n = len(heads) + 1
    postings = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(np.append(0, row_begins).astype(np.int32)), pa.py_buffer(data)])
    columns = {
        "shard": pa.array(np.full(n, shard, np.int64)),
        "term": pa.array(np.append(np.uint64(DOCUMENTS), terms[heads]).view(np.int64)),
        "n_docs": pa.array(np.append(np.count_nonzero(lengths), counts)),
        "n_terms": pa.array(np.append(lengths.sum(), np.add.reduceat(times, heads) if len(heads) else heads)),
        "doc_ids": documents(rows.column("doc_id")),
        "lengths": documents(pa.array(lengths.astype(np.int64))),
        "first": blockwise(docs[blocks], pa.int32()),
        "most": blockwise(most, pa.int32()),
        "least": blockwise(least, pa.float64()),
        "at": blockwise(at, pa.int32()),
        "postings": postings,
    }
    return pa.RecordBatch.from_pydict(columns)


def build_index(docs: DataFrame) -> DataFrame:
    """Index every word of every text, in shards of neighbouring documents; no text leaves its task.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A NULL or empty text has no terms. Repeated rows
    count as documents of their own. For each shard and term the index keeps the documents with their counts, packed in
    blocks, and for every block what bounds the scores in it.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in text_slices(batch, SHARD):
                yield _index_shard(shard, rows)
                shard += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def item_terms(items: DataFrame) -> DataFrame:
    """Distinct ``(item_id, term)`` of the items' texts; rows of one ``item_id`` are one item."""

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashed, offsets in word_hashes(batch.column("text")):
                owner = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(offsets))
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(hashed.view(np.int64))], ["item_id", "term"])

    schema = StructType([items.schema["item_id"], StructField("term", LongType())])
    return items.select("item_id", "text").mapInArrow(terms, schema).distinct()


class Shard:
    """The rows of one shard of the index for some terms, ready to be searched."""

    def __init__(self, rows: pa.Table, documents: int, words: int):
        rows = rows.combine_chunks().sort_by("term")
        terms = rows.column("term").to_numpy()
        own = int(np.searchsorted(terms, DOCUMENTS))
        self.doc_ids = rows.column("doc_ids")[own].values.to_numpy(zero_copy_only=False)
        lengths = rows.column("lengths")[own].values.to_numpy()
        self.damping = 8 * (10 + 90 * lengths * documents // max(words, 1))
        rows = rows.filter(pa.array(terms != DOCUMENTS))
        self.terms = terms[terms != DOCUMENTS]
        lists = {name: rows.column(name).combine_chunks() for name in ("first", "most", "least", "at")}
        self.edges = np.concatenate(([0], np.cumsum(lists["first"].value_lengths().to_numpy())))
        self.first, most, least, self.at = (lists[name].flatten().to_numpy() for name in lists)
        self.postings = rows.column("postings")
        # one more than the largest share of a term in the block, as the lengths are rounded down
        self.caps = np.floor(1e9 / (1000 + 8 * (9 / most + 90 * documents / max(words, 1) * least))).astype(np.int64) + 1
        self.tops = np.maximum.reduceat(self.caps, self.edges[:-1]) if len(self.terms) else self.caps
        self.read: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def shares(self, row: int, blocks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Documents of a term, of all or some of its blocks, and the term's share in each, before its weight."""
        if row in self.read:
            return self.read[row]
        a, b = self.edges[row : row + 2]
        data = np.frombuffer(self.postings[row].as_buffer(), np.uint8)
        first, at = self.first[a:b], np.append(self.at[a:b], len(data))
        if blocks is not None:
            data = np.concatenate([data[at[k] : at[k + 1]] for k in blocks])
            first = first[blocks]
        steps, times = unpack(data).reshape(-1, 2).T
        # a step of 0 begins a block, since documents of a term are distinct
        starts = np.flatnonzero(steps == 0)
        sums = np.cumsum(steps)
        docs = sums + np.repeat(first - sums[starts], np.diff(np.append(starts, len(steps))))
        found = docs, 10**9 * times // (1000 * times + self.damping[docs])
        if blocks is None:
            self.read[row] = found
        return found

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, or of all with a score above 0."""
        rows = np.searchsorted(self.terms, terms)
        here = np.flatnonzero(self.terms[np.minimum(rows, len(self.terms) - 1)] == terms) if len(self.terms) else []
        rows, weights = rows[here], weights[here]
        tops = weights * self.tops[rows]
        order = np.argsort(-tops, kind="stable")
        rows, weights = rows[order], weights[order]
        # what the terms from each on can add at most
        rest = np.append(np.cumsum(tops[order][::-1])[::-1], 0)
        scores, bar, i = np.zeros(len(self.doc_ids), np.int64), 1, 0

        def kth(found: np.ndarray) -> int:
            return max(1, int(np.partition(found, len(found) - k)[len(found) - k])) if len(found) >= k else 1

        # essential terms: a document with none of them cannot reach the kth best
        while i < len(rows) and rest[i] >= bar:
            docs, shares = self.shares(rows[i])
            scores[docs] += weights[i] * shares
            bar, i = kth(scores), i + 1
        docs = np.flatnonzero((scores > 0) & (scores + rest[i] >= bar))
        # the others only complete scores, and only in blocks that can still lift a document over the bar
        for i in range(i, len(rows)):
            a, b = self.edges[rows[i] : rows[i] + 2]
            block = np.searchsorted(self.first[a:b], docs, "right") - 1
            cap = np.where(block >= 0, weights[i] * self.caps[a + np.maximum(block, 0)], 0)
            able = scores[docs] + cap + rest[i + 1] >= bar
            docs, block = docs[able], np.unique(block[able & (block >= 0)])
            if len(block):
                found, shares = self.shares(rows[i], block)
                scores[found] += weights[i] * shares
                bar = max(bar, kth(scores[docs]))
                docs = docs[scores[docs] + rest[i + 1] >= bar]
        chosen = docs[np.lexsort((self.doc_ids[docs], -scores[docs]))[:k]]
        return self.doc_ids[chosen], scores[chosen]


def ranked(best_first: Column, item: str = "item_id") -> Column:
    """Rank within an item."""
    return F.row_number().over(Window.partitionBy(item).orderBy(best_first, "doc_id"))


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for every item: ``(item_id, rank, doc_id, score)``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored. Terms are
    runs of ASCII letters, digits and characters beyond ASCII, with A-Z as a-z. A term weighs the more, the fewer
    documents hold it; its share in a document grows with its occurrences and shrinks with the document's length. Equal
    scores are ranked by ascending ``doc_id``. Documents without any term of an item, and items without a term that some
    document holds, have no row. Rows of one ``item_id`` are one item; repeated documents each take a rank.

    The index is written once. Each shard keeps its own best documents of every item, and these are merged.
    """
    index = stored(build_index(docs), "search-index")
    totals = index.where(F.col("term") == DOCUMENTS).agg(F.sum("n_docs"), F.sum("n_terms")).first()
    documents, words = totals[0] or 0, totals[1] or 0
    terms = stored(item_terms(items), "item-terms")
    held = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"))
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2 * F.col("df") + 1)))
    n_groups = terms.count() // ITEM_TERMS + 1
    weighted = terms.join(held, "term").select("item_id", "term", weight.cast("long").alias("weight"), F.pmod(F.xxhash64("item_id"), F.lit(n_groups)).alias("items"))
    weighted = stored(weighted.where("weight > 0"), "item-weights")
    schema = StructType([items.schema["item_id"], StructField("doc_id", LongType()), StructField("score", LongType())])
    found = None
    for group in range(n_groups):
        asked = weighted.where(F.col("items") == group).drop("items")
        part = _search_shards(index, asked, schema, documents, words, k)
        found = part if found is None else found.unionByName(part)
    best = found.withColumn("rank", ranked(F.desc("score"))).where(F.col("rank") <= k)
    return best.select("item_id", "rank", "doc_id", "score")


def _search_shards(index: DataFrame, asked: DataFrame, schema: StructType, documents: int, words: int, k: int) -> DataFrame:
    """Best documents of each shard for a group of items of bounded size, which every task holds."""
    rows = asked.toArrow().sort_by("item_id")
    ids = rows.column("item_id").combine_chunks()
    starts = np.flatnonzero(np.append(True, ids.slice(1).to_numpy(zero_copy_only=False) != ids.slice(0, max(len(ids) - 1, 0)).to_numpy(zero_copy_only=False)))[: len(ids)]
    spark = index.sparkSession
    held = spark.sparkContext.broadcast((ids.take(pa.array(starts)), np.append(starts, len(ids)), rows.column("term").to_numpy(), rows.column("weight").to_numpy()))

    def best(table: pa.Table) -> pa.Table:
        ids, edges, terms, weights = held.value
        shard = Shard(table, documents, words)
        found = [shard.best(terms[a:b], weights[a:b], k) for a, b in zip(edges[:-1], edges[1:])]
        item = np.repeat(np.arange(len(found)), [len(docs) for docs, _ in found])
        docs, scores = (np.concatenate([np.empty(0, np.int64), *part]) for part in (zip(*found) if found else ((), ())))
        return pa.table([ids.take(pa.array(item, pa.int64())), docs, scores], schema=pa.schema([("item_id", ids.type), ("doc_id", pa.int64()), ("score", pa.int64())]))

    wanted = asked.select("term").distinct().unionByName(spark.range(1).select(F.lit(DOCUMENTS).cast("long").alias("term")))
    return index.join(F.broadcast(wanted), "term", "left_semi").groupBy("shard").applyInArrow(best, schema)

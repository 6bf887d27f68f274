"""Token ids of documents as Parquet files that can be read by document, by range or without the ids."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from tokenizers import Tokenizer

from martflow.llm.text import span_hashes, text_slices

# Words whose ids are remembered, per worker process.
REMEMBERED = 1 << 21
# Texts are encoded together up to this many bytes.
PIECE = 1 << 20
# Kinds of bytes. Accented Latin and Cyrillic letters count as letters, with the bytes that follow them.
SPACE, LETTER, DIGIT, SIGN, ODD = range(5)
_KINDS = np.array([
    SPACE if b in (32, *range(9, 14)) else DIGIT if 48 <= b < 58 else SIGN if b < 128 and not chr(b).isalpha()
    else LETTER if b < 192 or b in (0xC3, 0xC4, 0xC5, 0xD0, 0xD1) else ODD for b in range(256)
], np.uint8)
# An apostrophe may begin a word ending of its own.
_KINDS[ord("'")] = ODD
# Byte-level vocabularies write a byte as itself where it is a visible character, else as one from 256 on.
# Here a line break stays, as it divides the words.
_SEEN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_VISIBLE = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_SEEN))) if b != 10}
SCHEMA = "part int, doc_id long, start_in_part long, n_tokens long, ids array<int>"
# Row groups and pages are small enough to skip to a document. Ids repeat, so they go into a dictionary of
# two bytes each; the rising numbers beside them are stored as packed differences (second page format).
LAYOUT = {
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 256 << 10,
    "parquet.page.row.count.limit": 2000,
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
}


class WordEncoder:
    """Encodes texts with a tokenizer of lower-case words, remembering the ids of words.

    White space, letters, digits and signs must be kept apart by the tokenizer, and case must not matter.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        if self._plain("Ab1,c d") != [i for word in ("ab", "1", ",", "c", "d") for i in self._plain(word)]:
            raise ValueError("the tokenizer joins letters, digits, signs or white space, or heeds case")
        self.kinds = _KINDS.copy()
        marks = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.kinds[[b for b in marks.encode() if self.kinds[b] == SIGN]] = ODD
        self._forget()

    def _plain(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Start an empty memory: sorted hashes of words, where the ids of each begin, their number, and all ids."""
        self.known, self.begins, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)

    def _learn(self, hashed: np.ndarray, words: list[bytes], plain: np.ndarray) -> None:
        # words of plain letters need no pattern matching, only their own merges
        letters = b"\n".join(word for word, simple in zip(words, plain) if simple).decode().lower().encode().decode("latin-1")
        merged = iter(letters.translate(_VISIBLE).split("\n"))
        merge = self.tokenizer.model.tokenize
        found = [[t.id for t in merge(next(merged))] if simple else self._plain(word.decode()) for word, simple in zip(words, plain.tolist())]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        known = np.concatenate((self.known, hashed))
        order = np.argsort(known, kind="stable")
        self.known = known[order]
        self.begins = np.concatenate((self.begins, begins))[order]
        self.sizes = np.concatenate((self.sizes, sizes))[order]
        self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and the number of ids of each text."""
        texts = texts.cast(pa.large_string()).fill_null("")
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]
        edges = edges - edges[0]
        starts, ends, kinds = word_spans(data, edges, self.kinds)
        hashed, first, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        new = ~np.isin(hashed, self.known, assume_unique=True)
        first = first[new]
        raw = data.tobytes()
        self._learn(hashed[new], [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())], kinds[first] == LETTER)
        word = np.searchsorted(self.known, hashed)[number]
        sizes = self.sizes[word]
        closed = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.ids[np.repeat(self.begins[word] - closed[:-1], sizes) + np.arange(closed[-1])]
        closing = closed[np.searchsorted(starts, edges[1:])]
        return np.insert(ids, closing, end_id), np.diff(closing, prepend=0) + 1


def word_spans(data: np.ndarray, edges: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of UTF-8 texts begin and end, and their kinds: letters, single digits and signs between white space.

    A stretch without white space that holds an odd byte stays whole, as only the tokenizer can divide it.
    """
    kind = np.concatenate((kinds[data], [SPACE]))
    # among the Latin letters stand two signs, and a capital I whose dot comes off in lower case
    for pair in ("×", "÷", "İ"):
        kind[:-2][(data[:-1] == pair.encode()[0]) & (data[1:] == pair.encode()[1])] = ODD
    edge = np.zeros(len(kind), bool)
    edge[edges] = True
    gap = kind == SPACE
    odd = np.flatnonzero(kind == ODD)
    if len(odd):
        cuts = np.flatnonzero(edge | gap)
        after = np.searchsorted(cuts, odd, "right")
        change = np.zeros(len(kind) + 1, np.int32)
        # a stretch begins at a text's start or behind a gap; the gap itself is left out below
        np.add.at(change, cuts[after - 1], 1)
        np.add.at(change, cuts[after], -1)
        kind[(np.cumsum(change[:-1]) > 0) & ~gap] = ODD
    cut = edge.copy()
    cut[1:] |= (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)
    cut[0] = True
    starts = np.flatnonzero(cut)
    ends = np.append(starts[1:], len(data))[: len(starts)]
    words = ~gap[starts]
    return starts[words], ends[words], kind[starts[words]]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode all texts and write their ids to ``path`` in ascending order of ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The tokenizer in ``tokenizer_file`` (a path on the
    driver) must drop white space. No special tokens are added but ``end_id`` after each document. NULL counts as an
    empty text, which has the end id alone. Repeated rows stay, next to each other; a NULL ``doc_id`` comes first.

    Files hold ``part`` (their place in the order), ``doc_id``, ``start_in_part`` (ids of the part before the document),
    ``n_tokens`` and ``ids``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(tokenizer.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in text_slices(batch, PIECE):
                ids, sizes = encoder.encode(rows.column("text"), end_id)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
                columns = [pa.array(np.full(len(sizes), part, np.int32)), rows.column("doc_id"), pa.array(start + ends - sizes), pa.array(sizes), lists]
                yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start_in_part", "n_tokens", "ids"])
                start += int(ends[-1])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, SCHEMA).write.options(**{k: str(v) for k, v in LAYOUT.items()}).parquet(path)


def document_ids(spark: SparkSession, path: str, first: int | None = None, last: int | None = None) -> DataFrame:
    """Rows of the documents from ``first`` to ``last``. Other pages, and columns that are not asked for, are not read."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    rows = rows if first is None else rows.where(F.col("doc_id") >= first)
    return rows if last is None else rows.where(F.col("doc_id") <= last)


def with_starts(rows: DataFrame, path: str) -> DataFrame:
    """Add ``start``, the number of ids of all documents before each of these rows of the files in ``path``."""
    written = document_ids(rows.sparkSession, path)
    # one row for each written part, so one task can add them up and every task can hold them
    parts = written.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("before")


def id_checksums(rows: DataFrame) -> DataFrame:
    """The rows with ``ids_crc32``, the CRC-32 of their ids as little-endian 32-bit numbers, in place of the ids."""
    kept = [name for name in rows.columns if name != "ids"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = pa.array([zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), sums], [*kept, "ids_crc32"])

    return rows.mapInArrow(check, StructType([*rows.drop("ids").schema, StructField("ids_crc32", LongType())]))

"""Text probabilities from an n-gram model mixed by deleted interpolation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.text import SPACES, mix, stored, word_hashes

# Texts are counted in blocks of about this many bytes, and words and pairs summed in slices from about four times as many.
BLOCK_BYTES = 1 << 22
END = np.uint64(1)
# One training document in so many is held out to fit the mixture.
HELD = 10
# Rounded share of a word or pair that the main training part lacks.
UNSEEN = -(1 << 15)


def _tokens(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Word hashes with an end after each text: ``(first row, tokens, offsets)`` per piece."""
    for first, hashed, offsets in word_hashes(texts, SPACES):
        yield first, np.insert(hashed, offsets[1:], END).view(np.int64), offsets + np.arange(len(offsets))


def _before(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The value before each one; a text begins as if after the end of another one."""
    before = np.roll(tokens, 1)
    before[offsets[:-1]] = tokens[offsets[1:] - 1]
    return before


def _pairs(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One number for each pair of words."""
    return mix(mix(before.view(np.uint64)) + word.view(np.uint64)).view(np.int64)


def _block_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(keys, at, offsets)``: the distinct words and pairs in order, where those of each token are, and the texts' offsets.

    ``at`` has one row for the words and one for the pairs that they end.
    """
    pieces = list(_tokens(texts))
    words = np.concatenate([tokens for _, tokens, _ in pieces])
    pairs = np.concatenate([_pairs(_before(tokens, offsets), tokens) for _, tokens, offsets in pieces])
    keys, at = np.unique(np.concatenate((words, pairs)), return_inverse=True)
    return keys, at.reshape(2, -1), np.concatenate(([0], np.cumsum(np.concatenate([np.diff(offsets) for _, _, offsets in pieces]))))


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _packed(values: np.ndarray) -> bytes:
    """Compressed numbers: all lowest bytes, then all second ones and so on, as the high ones are mostly 0."""
    return pa.compress(np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpacked(table: pa.Table, column: str) -> list[np.ndarray]:
    """The numbers in each row of a packed column; ``n`` says how many they are."""
    rows = zip(table.column(column).to_pylist(), table.column("n").to_pylist())
    planes = (np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n) for data, n in rows)
    return [np.ascontiguousarray(x.T).view(np.int64).ravel() for x in planes]


def _packed_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text compressed, with its length as ``size``; NULL becomes an empty text."""
    for batch in batches:
        texts = [text or b"" for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
        packed = pa.array([pa.compress(text, "zstd", asbytes=True) for text in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("role"), pa.array(map(len, texts), pa.int64()), packed], ["doc_id", "role", "size", "text"])


def _unpacked_texts(table: pa.Table) -> pa.Array:
    rows = zip(table.column("text").to_pylist(), table.column("size").to_pylist())
    return pa.array([pa.decompress(data, size, "zstd", asbytes=True) if size else b"" for data, size in rows], pa.large_binary()).cast(pa.large_string())


def _token_counts(docs: DataFrame) -> DataFrame:
    """``(doc_id, role, types, word, pair, word_main, pair_main)``: how often training has each token and the pair it ends.

    The lists have one number for each token of a text. ``word`` and ``pair`` count both training parts, the other
    two only the main one; these are filled for held-out texts alone. ``types`` adds up to the number of distinct words.

    Each block of texts sends its distinct words and pairs once, packed for each slice of the hashes, and
    gets their totals back in the same order. So no word is hot, and an answer needs no keys.
    """
    size = docs.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    slices = (blocks + 3) // 4
    starts = np.array([(i << 64) // slices - (1 << 63) for i in range(slices)])

    def send(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        keys, at, offsets = _block_keys(_unpacked_texts(texts))
        role = np.repeat(texts.column("role").to_numpy(), np.diff(offsets))
        counts = [np.bincount(at[:, role == r].ravel(), minlength=len(keys)) for r in (0, 1)]
        edges = np.append(np.searchsorted(keys, starts), len(keys))
        rows = [(i, a, b) for i, (a, b) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if a < b]
        # keys go as the steps between them, which have fewer bytes
        packed = [[_packed(np.diff(keys[a:b], prepend=0)) for _, a, b in rows], *([_packed(x[a:b]) for _, a, b in rows] for x in counts)]
        return pa.table([[key[0].as_py()] * len(rows), [i for i, _, _ in rows], [b - a for _, a, b in rows], *packed], ["block", "slice", "n", "keys", "main", "held"])

    def add(sent: pa.Table) -> pa.Table:
        _, at = np.unique(np.concatenate([np.cumsum(x) for x in _unpacked(sent, "keys")]), return_inverse=True)
        ends = np.cumsum(sent.column("n").to_numpy())[:-1]
        totals = [np.bincount(at, np.concatenate(_unpacked(sent, c)))[at] for c in ("main", "held")]
        return pa.table([*(sent.column(c) for c in ("block", "slice", "n")), *([_packed(x) for x in np.split(t, ends)] for t in totals)], ["block", "slice", "n", "main", "held"])

    def look_up(texts: pa.Table, totals: pa.Table) -> pa.Table:
        _, at, offsets = _block_keys(_unpacked_texts(texts))
        totals = totals.sort_by("slice")
        main, held = (np.concatenate(_unpacked(totals, c)) for c in ("main", "held"))
        word, pair = (main + held)[at]
        role = texts.column("role").to_numpy()
        types = np.add.reduceat(1 / np.maximum(word, 1), offsets[:-1]) * (role < 2)
        fits = np.repeat(role == 1, np.diff(offsets))
        fitted = np.concatenate(([0], np.cumsum(np.diff(offsets) * (role == 1))))
        lists = [_lists(offsets, word), _lists(offsets, pair), *(_lists(fitted, main[x[fits]]) for x in at)]
        return pa.table([texts.column("doc_id"), texts.column("role"), pa.array(types), *lists], ["doc_id", "role", "types", "word", "pair", "word_main", "pair_main"])

    # both uses of the grouped texts share one exchange, which is the largest one but for packing
    id_type = docs.schema["doc_id"].dataType.simpleString()
    packed = docs.select("doc_id", "role", "text").mapInArrow(_packed_texts, f"doc_id {id_type}, role int, size long, text binary")
    texts = packed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks))).groupBy("block")
    sent = texts.applyInArrow(send, "block long, slice long, n long, keys binary, main binary, held binary")
    totals = sent.groupBy("slice").applyInArrow(add, "block long, slice long, n long, main binary, held binary")
    schema = f"doc_id {id_type}, role int, types double, word array<long>, pair array<long>, word_main array<long>, pair_main array<long>"
    return texts.cogroup(totals.groupBy("block")).applyInArrow(look_up, schema)


def _bucket(count: np.ndarray) -> np.ndarray:
    """Frequency bucket of a context: the number of binary digits of its count."""
    return np.ceil(np.log2(count + 1)).astype(np.int64)


def _mixture(buckets: np.ndarray, parts: np.ndarray, times: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Weights of the pair, word and uniform estimates per context bucket, by expectation-maximisation.

    ``parts`` has the three estimates of held-out pairs that occur ``times`` times. One more pair for
    each estimate keeps all weights above 0, but a context never seen has no estimate of pairs.
    """
    start = np.ones((64, 3))
    start[0, 0] = 0
    weights = start / start.sum(axis=1, keepdims=True)
    for _ in range(rounds):
        mixed = weights[buckets] * parts
        gained = start.copy()
        np.add.at(gained, buckets, mixed / mixed.sum(axis=1, keepdims=True) * times[:, None])
        weights = gained / gained.sum(axis=1, keepdims=True)
    return weights


def _fitted(counted: DataFrame, words: int, uniform: float) -> np.ndarray:
    """The mixture's weights, learned from the held-out texts; near-equal estimates are counted together."""

    def near(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        # eighths of a binary digit, so the rows are few for any corpus
        return np.where(part > 0, np.round(np.log2(np.maximum(part, 1) / np.maximum(whole, 1)) * 8), UNSEEN).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, pair, offsets = _columns(batch, "word_main", "pair_main")
            before = _before(word, offsets)
            rows, times = np.unique(np.stack((_bucket(before), near(pair, before), near(word, words))), axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*rows, times)], ["bucket", "pair", "word", "n"])

    found = counted.where("role = 1").select("word_main", "pair_main").mapInArrow(count, "bucket long, pair long, word long, n long")
    rows = found.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()
    shares = [np.where(rows[c] == UNSEEN, 0, 2 ** (rows[c].to_numpy(np.float64) / 8)) for c in ("pair", "word")]
    parts = np.stack([*shares, np.full(len(rows), uniform)], axis=1)
    return _mixture(rows["bucket"].to_numpy(np.int64), parts, rows["n"].to_numpy(np.float64))


def _columns(batch: pa.RecordBatch, *names: str) -> tuple[np.ndarray, ...]:
    """The elements of list columns with equal lengths, and the rows' offsets."""
    lists = [batch.column(n) for n in names]
    lengths = lists[0].value_lengths().to_numpy(zero_copy_only=False)
    return *(x.flatten().to_numpy(zero_copy_only=False) for x in lists), np.concatenate(([0], np.cumsum(lengths)))


def text_scores(docs: DataFrame, held_out: str = "pmod(crc32(cast(doc_id as string)), 7) = 2") -> DataFrame:
    """Log10 probability of every text under a model of the other documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. The model learns from the documents for
    which the SQL condition ``held_out`` is false. Tokens are words between ASCII white space, A-Z as
    a-z, and one end per text; NULL counts as an empty text, which is one end. Returns ``(doc_id,
    held_out, n_tokens, n_known, train_tokens, base_score, score)``: all tokens, those that occur in
    training, all training tokens, the probability under single words with one added to each count,
    and that of the interpolated model. One word stands for all unknown ones in both. An empty
    training part leaves every word unknown. ``doc_id`` must be unique.

    The model mixes how often a word follows the one before it, how often it occurs at all, and a
    uniform estimate. The weights depend on how often the word before was seen, and are learned on a
    held-out tenth of the training documents.
    """
    number = F.pmod(F.crc32(F.concat(F.lit("held"), F.col("doc_id").cast("string"))), F.lit(HELD))
    role = F.when(F.expr(held_out), 2).when(number == 0, 1).otherwise(0).alias("role")
    counted = stored(_token_counts(docs.select("doc_id", "text", role)), "token-counts", "zstd")
    tokens = lambda condition: F.sum(F.when(F.expr(condition), F.size("word")))
    total, main_total, types = (x or 0 for x in counted.agg(tokens("role < 2"), tokens("role = 0"), F.sum("types")).first())
    types = round(types)
    uniform = 1 / (types + 1)
    weights = _fitted(counted, main_total, uniform)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, pair, offsets = _columns(batch, "word", "pair")
            before = _before(word, offsets)
            of_pair, of_word, of_none = weights[_bucket(before)].T
            chance = of_pair * pair / np.maximum(before, 1) + of_word * word / max(total, 1) + of_none * uniform
            single = np.log10((word + 1) / (total + types + 1))
            known, base, model = (np.add.reduceat(x, offsets[:-1]) for x in ((word > 0).astype(np.int64), single, np.log10(chance)))
            held = batch.column("role").to_numpy() == 2
            columns = [pa.array(x) for x in (held, np.diff(offsets), known, np.full(len(held), total), base, model)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    types_of = ("boolean", "long", "long", "long", "double", "double")
    schema = ", ".join([f"doc_id {docs.schema['doc_id'].dataType.simpleString()}", *map(" ".join, zip(names[1:], types_of))])
    return counted.select("doc_id", "role", "word", "pair").mapInArrow(score, schema)

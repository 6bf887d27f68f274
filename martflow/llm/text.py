"""Word hashes of whole Arrow batches of texts, and tables cut off from their lineage."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martflow.session import fresh_dir

# Bytes between words: white space, or all of ASCII but letters and digits.
SPACES = bytes([*range(9, 14), 32])
SIGNS = bytes(b for b in range(128) if not chr(b).isalnum())
# Texts are hashed in pieces of about this many bytes, so the work arrays stay small.
PIECE = 1 << 16
BASE = 0x9E3779B97F4A7C15


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later stages start from files that outlive any executor, and nothing upstream runs twice.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def text_slices(batch: pa.RecordBatch, size: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of ``batch`` whose texts have about ``size`` bytes together, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + size, "right")))
        yield batch.slice(at, end - at)
        at = end


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a finalizer of shift and multiply steps)."""
    x = values ^ (values >> np.uint64(31))
    x *= np.uint64(BASE)
    return x ^ (x >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64."""
    out = []
    for factor in (BASE, pow(BASE, -1, 2**64)):
        steps = np.full(1 << bits, factor, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps))
    return out[0], out[1]


@lru_cache(maxsize=4)
def _codes(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A random code for each byte, equal for a letter's two cases, and whether it belongs to a word."""
    codes = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64)
    codes[65:91] = codes[97:123]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return codes, inside


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data``, with A-Z as a-z: the difference of two running sums over the bytes."""
    power, inverse = _powers(max(17, len(data).bit_length()))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_codes(SIGNS)[0][data] * power[: len(data)])))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_hashes(texts: pa.Array, separators: bytes = SIGNS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of the words of UTF-8 texts, as ``(first row, hashes, offsets of the rows)`` per piece.

    A-Z count as a-z. A NULL text has no words. Whole pieces are hashed by a few array operations.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    limits = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    inside = _codes(separators)[1]
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(limits, limits[row] + PIECE, "right")) - 1)
        part, edges = data[limits[row] : limits[end]], limits[row : end + 1] - limits[row]
        word = inside[part]
        before = np.concatenate(([False], word))
        after = np.concatenate((word, [False]))
        # a word ends with its text
        before[edges] = False
        starts = np.flatnonzero(after & ~before)
        after[edges] = False
        ends = np.flatnonzero(~after & np.concatenate(([False], word)))
        yield row, span_hashes(part, starts, ends), np.searchsorted(starts, edges)
        row = end


def grams(hashed: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive words; one hash of all words for shorter texts."""
    n = min(n, len(hashed))
    if not n:
        return np.empty(0, np.uint64)
    count = len(hashed) - n + 1
    out = np.full(count, n, np.uint64)
    for k in range(n):
        out = (out ^ hashed[k : k + count]) * np.uint64(BASE)
        out ^= out >> np.uint64(32)
    return out

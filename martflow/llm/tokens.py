"""SentencePiece encoding that keeps, for every piece, its bytes in the original text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"
# Words whose pieces are remembered, per worker process.
REMEMBERED = 1 << 19


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of the fields of a serialized protocol buffer."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


def character_map(compiled: bytes) -> dict[str, str]:
    """The replacements in a compiled character map: a double-array trie, then its target strings."""
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled[4 : 4 + size], np.uint32).tolist()
    targets = compiled[4 + size :]

    def base(at: int) -> int:
        return at ^ ((units[at] >> 10) << ((units[at] & 512) >> 6))

    found, open_ = {}, [(base(0), b"")]
    while open_:
        at, prefix = open_.pop()
        for byte in range(1, 256):
            child = at ^ byte
            if child < len(units) and units[child] & 0x800000FF == byte:
                key, below = prefix + bytes([byte]), base(child)
                if units[child] & 256:
                    start = units[below] & 0x7FFFFFFF
                    found[key.decode()] = targets[start : targets.index(b"\0", start)].decode()
                open_.append((below, key))
    return found


class OffsetEncoder:
    """Encodes texts as the SentencePiece model does and aligns the pieces with the original bytes."""

    def __init__(self, model: bytes):
        # what a model leaves out of its normalizer counts as true
        spec = {3: 1, 4: 1, 5: 1, 2: b""} | {k: v for n, m in _fields(model) if n == 3 for k, v in _fields(m)}
        self.prefix, self.squeeze, escape = (bool(spec[k]) for k in (3, 4, 5))
        self.space = SPACE if escape else " "
        self.replaced = character_map(spec[2])
        self.longest = max(map(len, self.replaced), default=0)
        # where a key of the map can begin: at a one-character key, or before the second character of a longer one
        single = "".join(map(re.escape, {k for k in self.replaced if len(k) == 1}))
        second = "".join(map(re.escape, {k[1] for k in self.replaced if len(k) > 1}))
        parts = [f"[{single}]"] * bool(single) + [f".(?=[{second}])"] * bool(second)
        self.candidate = re.compile("|".join(parts), re.S) if parts else None
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        # the same model on normalized text: no map, prefix, squeezing or escaping
        plain = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model + b"\x1a" + bytes([len(plain)]) + plain)
        pieces = [self.encoder.id_to_piece(i) for i in range(self.encoder.get_piece_size())]
        self.sizes = np.array([1 if self.encoder.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        self.unknown = self.encoder.unk_id()
        # pieces never reach over the start of a word, so words can be encoded one by one
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in pieces) and self.encoder.is_byte(self.encoder.piece_to_id("<0x00>"))
        self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self._forget()

    def normalize(self, text: str) -> tuple[str, np.ndarray]:
        """Normalized text, and for each of its bytes (and its end) the original byte it stems from.

        At each place the longest key of the character map is replaced. All bytes of a replacement
        stem from the first byte of its key; those of an inserted prefix from the next byte.
        """
        parts, sources, at, byte = [], [], 0, 0

        def copy(end: int) -> None:
            nonlocal byte
            size = len(text[at:end].encode())
            parts.append(text[at:end])
            sources.append(np.arange(byte, byte + size))
            byte += size

        for match in self.candidate.finditer(text) if self.candidate else ():
            start = match.start()
            if start < at:
                continue
            key = next((text[start : start + n] for n in range(self.longest, 0, -1) if text[start : start + n] in self.replaced), None)
            if key is None:
                continue
            copy(start)
            parts.append(self.replaced[key])
            sources.append(np.full(len(parts[-1].encode()), byte))
            byte, at = byte + len(key.encode()), start + len(key)
        copy(len(text))
        out, source = "".join(parts), np.concatenate([*sources, [byte]])
        if self.squeeze:
            kept = np.frombuffer(out.encode(), np.uint8) != 32
            # a space stays between two words only
            stay = kept | (np.concatenate(([False], kept[:-1])) & (np.cumsum(kept) < kept.sum()))
            out, source = " ".join(x for x in out.split(" ") if x), np.concatenate((source[:-1][stay], source[-1:]))
        if self.prefix and out:
            out, source = " " + out, np.concatenate((source[:1], source))
        if self.space != " ":
            repeats = np.where(np.frombuffer(out.encode(), np.uint8) == 32, len(SPACE.encode()), 1)
            out, source = out.replace(" ", SPACE), np.repeat(source, np.concatenate((repeats, [1])))
        return out, source

    def _forget(self) -> None:
        """Start an empty memory of words: their numbers, where the ids of each begin, and all ids."""
        self.known: dict[str, int] = {}
        self.begins, self.pieces = np.zeros(1, np.int64), np.empty(0, np.int32)

    def _remember(self, words: set[str]) -> None:
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > REMEMBERED:
            self._forget()
            new = list(words)
        if new:
            encoded = self.encoder.encode(new, num_threads=1)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            sizes = np.fromiter(map(len, encoded), np.int64, len(new))
            self.begins = np.concatenate((self.begins, self.begins[-1] + np.cumsum(sizes)))
            self.pieces = np.concatenate((self.pieces, np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ids of its pieces, and the bytes where they begin, followed by the end."""
        normal = [self.normalize(text) for text in texts]
        if self.by_word:
            words = [self.words.findall(plain) for plain, _ in normal]
            self._remember(set(chain.from_iterable(words)))
        found = []
        for i, (plain, source) in enumerate(normal):
            if self.by_word:
                word = np.fromiter(map(self.known.__getitem__, words[i]), np.int64, len(words[i]))
                first, count = self.begins[word], self.begins[word + 1] - self.begins[word]
                shift = np.repeat(first - np.cumsum(count) + count, count)
                ids = self.pieces[shift + np.arange(len(shift))]
            else:
                ids = np.array(self.encoder.encode(plain), np.int32)
            sizes = self.sizes[ids]
            if not self.by_word and self.unknown in ids:
                sizes = np.array([len(p.surface.encode()) for p in self.encoder.encode(plain, out_type="immutable_proto").pieces])
            ends = np.cumsum(sizes)
            found.append((ids, source[np.concatenate(([0], ends))]))
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, as the model's library gives it."""
        return self.decoder.decode(ids)


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> OffsetEncoder:
    return OffsetEncoder(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Pieces of every text: ``(doc_id, ids, bounds, decoded)``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``ids`` are those the
    SentencePiece model in ``model_file`` (a path on the driver) gives for the whole text, without
    begin and end marks. Piece i stems from the bytes ``bounds[i]`` to ``bounds[i + 1]`` (exclusive)
    of the UTF-8 text; of several pieces for one replaced character the last holds its bytes. ``decoded`` is the text that the
    ids stand for. NULL counts as an empty text, which has no pieces. Repeated rows stay.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "doc_id long, ids array<int>, bounds array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            # results are several times as large as texts, so they leave in small batches
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                ids, bounds = zip(*encoder.encode([text or "" for text in part.column("text").to_pylist()]))
                columns = [
                    pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, x)]), pa.int32()), np.concatenate(x).astype(np.int32))
                    for x in (ids, bounds)
                ]
                decoded = pa.array([encoder.decode(x.tolist()) if len(x) else "" for x in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns, decoded], ["doc_id", "ids", "bounds", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, schema)

"""Token files against the tokenizer's own library."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from martflow.llm.jobs import tokenizer_file
from martflow.llm.token_files import document_ids, id_checksums, with_starts, write_token_files
from tokenizers import Tokenizer

PARTS = ["a", "B", "é", "É", "1", "½", ".", "'", "'s", " ", "\n", "—", "×", "İ", "<|endoftext|>", "́", "Σ", " ", "日", "\x1f", "_", "Ж", "🙂"]


def test_equal_to_the_library(spark, tmp_path):
    file = tokenizer_file("word_bpe_49k.json")
    rnd = random.Random(2)
    texts = ["".join(rnd.choices(PARTS, k=rnd.randint(0, 14))) for _ in range(3000)] + [None, "", "word " * 30000, "x" * 5000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    rnd.shuffle(rows)
    path = str(tmp_path / "ids")
    write_token_files(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5), path, file, 2)
    own = Tokenizer.from_file(file)
    wanted, start = [], 0
    for i, text in enumerate(texts):
        ids = own.encode(text or "", add_special_tokens=False).ids + [2]
        wanted.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = with_starts(id_checksums(document_ids(spark, path)), path).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, found.collect())) == wanted
    assert [r.doc_id for r in document_ids(spark, path, 7, 9).select("doc_id").collect()] == [7, 8, 9]


def test_layout_allows_selective_reads(spark, tmp_path):
    docs = spark.range(3000).selectExpr("id as doc_id", "'some words of a text' as text")
    write_token_files(docs, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"), 2)
    files = sorted(Path(tmp_path / "ids").glob("part-*"), key=os.fspath)
    columns = [pq.ParquetFile(f).metadata.row_group(0).column(i) for f in files for i in range(5)]
    assert all(c.has_offset_index and c.has_column_index for c in columns)
    assert {"RLE_DICTIONARY"} <= set(columns[4].encodings) and "DELTA_BINARY_PACKED" in columns[1].encodings


def test_empty_table_and_repeated_rows(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (None, "c")], "doc_id long, text string")
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer_file("word_bpe_49k.json"), 2)
    assert with_starts(document_ids(spark, str(tmp_path / "none")), str(tmp_path / "none")).count() == 0
    write_token_files(docs, str(tmp_path / "some"), tokenizer_file("word_bpe_49k.json"), 2)
    rows = with_starts(document_ids(spark, str(tmp_path / "some")), str(tmp_path / "some")).orderBy("start").collect()
    assert [(r.doc_id, r.start, r.n_tokens) for r in rows] == [(None, 0, 2), (1, 2, 2), (1, 4, 2), (1, 6, 2)]


def test_other_tokenizers_are_refused(spark, tmp_path):
    docs = spark.createDataFrame([(1, "b")], "doc_id long, text string")
    with pytest.raises(Exception, match="joins letters"):
        write_token_files(docs, str(tmp_path / "ids"), tokenizer_file("byte_bpe_50k.json"), 2)

"""Readers and writers: delimited text, JSON records, JDBC, CSV export and clustered layout."""

from __future__ import annotations

import os
import zipfile
from martflow.sources import count_rows_per_file, scan_delimited, scan_jdbc, scan_json_records, sink_jdbc


def test_delimited_text_with_crlf_and_two_character_separator(spark, scratch_dir):
    os.makedirs(scratch_dir.removeprefix("file:"), exist_ok=True)
    base = scratch_dir.removeprefix("file:")
    # Names and cities are made up for the test.
    with open(f"{base}/a.txt", "wb") as f:
        f.write("Иванов Иван, 1990, Москва\r\nPetrov, 1985, Omsk\r\n".encode())
    with open(f"{base}/b.txt", "wb") as f:
        f.write("Sidorov, x, Tver".encode())  # no final newline
    df = scan_delimited(spark, base, ", ", "name string, year int, city string")
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [("Petrov", 1985, "Omsk"), ("Sidorov", None, "Tver"), ("Иванов Иван", 1990, "Москва")]
    per_file = {os.path.basename(r.file): r.line_count for r in count_rows_per_file(spark.read.text(base)).collect()}
    assert per_file == {"a.txt": 2, "b.txt": 1}


def test_json_records_missing_fields_are_null(spark, scratch_dir):
    base = scratch_dir.removeprefix("file:")
    os.makedirs(base, exist_ok=True)
    with open(f"{base}/r.json", "w") as f:
        f.write('{"capsule_id": "c1", "type": "Dragon 1.0"}\n{"capsule_id": "c2"}\n')
    df = scan_json_records(spark, base, "capsule_id string, type string")
    assert sorted(tuple(r) for r in df.collect()) == [("c1", "Dragon 1.0"), ("c2", None)]


def test_jdbc_round_trip_in_memory_database(spark):
    url = "jdbc:derby:memory:martflow_test;create=true"
    df = spark.createDataFrame([(i, f"n{i}") for i in range(20)], "id int, name string")
    sink_jdbc(df, url, "people", mode="overwrite")
    back = scan_jdbc(spark, url, "people", partition_column="id", lower=0, upper=20, partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert sorted(tuple(r) for r in back.collect()) == [(i, f"n{i}") for i in range(20)]


def test_insert_named_columns_fills_defaults(spark, scratch_dir):
    from martflow.sinks.tables import create_table_if_absent, insert_columns

    create_table_if_absent(spark, "promo_defaults", "promo_id BIGINT, code STRING, used_count INT DEFAULT 0, "
                           "is_active INT DEFAULT 1", scratch_dir)
    create_table_if_absent(spark, "promo_defaults", "promo_id BIGINT", scratch_dir)  # already there: no change
    insert_columns(spark.createDataFrame([(1, "SPRING")], "promo_id bigint, code string"), "promo_defaults")
    assert [tuple(r) for r in spark.table("promo_defaults").collect()] == [(1, "SPRING", 0, 1)]
    spark.sql("DROP TABLE promo_defaults")

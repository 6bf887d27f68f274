"""File inbox ingestion: every file once, restartable, archived after processing."""

from __future__ import annotations

import os

from martflow.streaming.inbox import ingest_kinds, inbox_stream, ingest_to_raw, raw_rows, read_raw

SCHEMA = "order_id string, product_name string, quantity string"


def _drop(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("order_id,product_name,quantity\n" + "\n".join(lines) + "\n")


def test_inbox_files_land_once_across_restarts(spark, scratch_dir):
    base = scratch_dir.removeprefix("file:")
    inbox, archive, raw, ckpt = (f"{base}/{d}" for d in ("inbox", "archive", "raw", "ckpt"))
    _drop(inbox, "orders_1.csv", ["O-1,Cap,1", "O-2,Hat,2"])
    _drop(inbox, "orders_2.csv", ["O-3,Cap,"])
    ingest_to_raw(inbox_stream(spark, inbox, SCHEMA, archive), raw, ckpt)
    assert read_raw(spark, raw, SCHEMA).count() == 3
    # A restart with nothing new adds nothing; a late file is picked up once.
    ingest_to_raw(inbox_stream(spark, inbox, SCHEMA, archive), raw, ckpt)
    _drop(inbox, "orders_0.csv", ["O-9,Zip,4"])
    ingest_to_raw(inbox_stream(spark, inbox, SCHEMA, archive), raw, ckpt)
    ingest_to_raw(inbox_stream(spark, inbox, SCHEMA, archive), raw, ckpt)
    rows = sorted((r.source_file, r.order_id, r.quantity) for r in read_raw(spark, raw, SCHEMA).collect())
    assert rows == [("orders_0.csv", "O-9", "4"), ("orders_1.csv", "O-1", "1"), ("orders_1.csv", "O-2", "2"),
                    ("orders_2.csv", "O-3", None)]
    archived = [f for _, _, files in os.walk(archive) for f in files]
    assert set(archived) <= {"orders_0.csv", "orders_1.csv", "orders_2.csv"} and archived


def test_empty_inbox_is_no_work(spark, scratch_dir):
    base = scratch_dir.removeprefix("file:")
    os.makedirs(f"{base}/inbox", exist_ok=True)
    ingest_to_raw(inbox_stream(spark, f"{base}/inbox", SCHEMA), f"{base}/raw", f"{base}/ckpt")
    assert not os.path.exists(f"{base}/raw") or not any(f.endswith(".parquet") for _, _, fs in os.walk(f"{base}/raw") for f in fs)


def test_batch_landing_by_file_name(spark, scratch_dir):
    from martflow.streaming.inbox import ingest_new_files, landed_lines

    base = scratch_dir.removeprefix("file:")
    inbox, raw, ledger = f"{base}/inbox", f"{base}/raw", f"{base}/ledger"
    _drop(inbox, "orders_1.csv", ["O-1,Cap,1", "O-2,Hat,2"])
    assert ingest_new_files(spark, inbox, raw, ledger, SCHEMA) is not None
    assert ingest_new_files(spark, inbox, raw, ledger, SCHEMA) is None  # nothing new
    _drop(inbox, "orders_1.csv", ["O-1,Cap,9"])  # changed under a known name: ignored
    _drop(inbox, "orders_2.csv", ["O-3,Zip,3"])
    ingest_new_files(spark, inbox, raw, ledger, SCHEMA)
    rows = sorted((r.source_file, r.order_id, r.quantity) for r in landed_lines(spark, raw, ledger).collect())
    assert rows == [("orders_1.csv", "O-1", "1"), ("orders_1.csv", "O-2", "2"), ("orders_2.csv", "O-3", "3")]


def test_each_kind_of_file_has_its_raw_table(spark, scratch_dir):
    base = scratch_dir.removeprefix("file:")
    inbox, root = f"{base}/inbox", f"{base}/work"
    kinds = {"orders": ["id", "note"], "users": ["id", "name", "city"]}
    os.makedirs(inbox)
    ingest_kinds(spark, inbox, root, kinds)
    assert raw_rows(spark, root, kinds).count() == 0
    # Fields are made up for the test: quotes, line breaks, backslashes and outer spaces must survive.
    with open(f"{inbox}/orders_1.csv", "w", newline="") as f:
        f.write('id,note\n1,"a ""b"", c\r\nd\\"\n 2 ,""\n1,\n')
    with open(f"{inbox}/users_1.csv", "w") as f:
        f.write("id,name,city\n7,Ann,\n")
    for _ in range(2):
        ingest_kinds(spark, inbox, root, kinds)
        rows = sorted(((r.raw_table, tuple(r.fields)) for r in raw_rows(spark, root, kinds).collect()), key=repr)
        assert rows == sorted(
            [("orders", ("1", 'a "b", c\r\nd\\')), ("orders", (" 2 ", None)), ("orders", ("1", None)), ("users", ("7", "Ann", None))], key=repr
        )
    assert not [f for f in os.listdir(inbox) if f.endswith(".csv")]
    # an old file arrives last
    _drop(inbox, "orders_0.csv", ["5,late"])
    os.utime(f"{inbox}/orders_0.csv", (1e9, 1e9))
    ingest_kinds(spark, inbox, root, kinds)
    assert raw_rows(spark, root, kinds).count() == 5

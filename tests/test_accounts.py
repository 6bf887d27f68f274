"""Ledgers, balances and statements on small hand-made rows, checked against a sequential replay."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

ENTRY_SCHEMA = "account bigint, seq bigint, ts timestamp_ntz, type string, amount decimal(18,2)"
ACCOUNT_SCHEMA = "account bigint, opening_balance decimal(18,2), client_id bigint"
T0 = dt.datetime(2026, 1, 1)


def replay(opening: dict, entries: list) -> dict:
    """Sequential replay: apply in (seq, ts) order, refuse the first overdraft, then halt."""
    out = {}
    by_account = {}
    for e in entries:
        by_account.setdefault(e[0], []).append(e)
    for acc, rows in by_account.items():
        bal, halted = opening[acc], False
        for a, seq, ts, typ, amt in sorted(rows, key=lambda r: (r[1], r[2])):
            if halted:
                out[(a, seq)] = ("unprocessed", None)
                continue
            if typ == "purchase" and amt > bal:
                out[(a, seq)] = ("refused", None)
                halted = True
                continue
            bal = bal + amt if typ == "signup" else bal - amt if typ == "purchase" else bal
            out[(a, seq)] = ("applied", bal)
    return out


def test_balances_from_files_of_records(spark, scratch_dir):
    from pathlib import Path

    from martflow.plans.accounts import account_files_to_balances

    base = Path(scratch_dir.removeprefix("file:"))
    # Lines made up for the test: mixed line ends, missing fields, amounts that can't be read.
    files = {"accounts/a.txt": "ann:100\r\n bob : 5 \r\ncid\r\n:7\neve:", "accounts/b.txt": "dan:-3", "accounts/none.txt": "",
             "changes/a.txt": "ann:+5\nann:+5\r\nann:2.0\nbob:1\nbob : 1\nzed:9\nann:two\n\ndan:1:2"}
    for name, text in files.items():
        (base / name).parent.mkdir(parents=True, exist_ok=True)
        (base / name).write_bytes(text.encode())
    found = account_files_to_balances(spark, f"{base}/accounts", f"{base}/changes", f"{base}/out")
    assert sorted(map(tuple, found.collect())) == [("", 7), ("ann", 110), ("bob ", 6), ("dan", -3)]
    assert sorted(r.value for r in spark.read.text(f"{base}/out/unreadable").collect()) == ["ann:2.0", "ann:two", "cid", "dan:1:2", "eve:"]
    assert sorted(r.value for r in spark.read.text(f"{base}/out/balances").collect()) == [":7", "ann:110", "bob :6", "dan:-3"]
    alone = account_files_to_balances(spark, f"{base}/accounts", f"{base}/missing")
    assert sorted(map(tuple, alone.collect())) == [("", 7), ("ann", 100), ("bob ", 5), ("dan", -3)]

"""Delivery loads and hourly sensor statistics on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from martflow.plans import deliveries
from martflow.plans.deliveries import delivery_files_to_warehouse
from martflow.sinks.append_log import AppendLog
from martflow.sinks.versioned import VersionedTable

SCHEMA = (
    "source_file string, line_no int, landed_at timestamp_ntz, delivery_id string, order_id string, product string, company string, "
    "cost string, courier_name string, courier_phone string, start_time string, end_time string, city string, warehouse string, address string"
)


def test_deliveries_load_once_with_stable_ids(spark, scratch_dir):
    def line(no, id_, company="Fast", cost="1.50", courier=("Ann", None), start="2026-03-01", end=None, place=("X", "1", "a")):
        return ("f", no, dt.datetime(2026, 3, 1), id_, "O", "p", company, cost, *courier, start, end, *place)

    rows = [
        line(1, "D1", cost="1,50"), line(2, "D1", cost=" -2.5 "), line(3, "D1", company="Late"), line(4, None), line(5, "D2", start="2026-02-30"),
        line(6, "D3", company=None, cost=None, courier=(None, None), end="2026-03-02"), line(7, "D4", end=""), line(8, "D5", courier=("Ann", "1")),
        line(8, "D5", courier=("Ann", "1")),
    ]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/in/deliveries.parquet")
    target = f"{scratch_dir}/out"
    first = {r.delivery_id: r for r in delivery_files_to_warehouse(spark, f"{scratch_dir}/in", target).collect()}
    assert set(first) == {"D1", "D3", "D5"}
    assert first["D1"].cost == Decimal("-2.50") and first["D1"].company == "Fast" and first["D3"].end_time == dt.date(2026, 3, 2)
    assert first["D3"].company_id is None and first["D3"].courier_id is None and first["D1"].courier_id != first["D5"].courier_id
    assert first["D1"].company_id == first["D5"].company_id and len({r.warehouse_id for r in first.values()}) == 1
    again = delivery_files_to_warehouse(spark, f"{scratch_dir}/in", target).collect()
    assert len(again) == 3 and {r.delivery_id: r for r in again} == first
    rejects = {r.line_no: r.reasons for r in VersionedTable(f"{target}/rejects").read(spark).collect()}
    assert rejects == {1: ["cost"], 4: ["delivery_id"], 5: ["start_time"], 7: ["end_time"]}


def test_later_deliveries_meet_known_members_and_choose_their_lines_once(spark, scratch_dir, monkeypatch):
    def write(folder, *rows):
        lines = [("f", no, dt.datetime(2026, 3, 1), id_, None, "p", company, None, *courier, None, None, *place) for no, id_, company, courier, place in rows]
        spark.createDataFrame(lines, SCHEMA).write.parquet(f"{scratch_dir}/{folder}/deliveries.parquet")

    write("a", (1, "D1", "Fast", ("Ann", None), ("X", None, "a")), (2, "D2", "", (None, "1"), (None, None, None)))
    write("b", (1, "D2", "Late", ("Bob", "2"), ("Y", "1", "b")), (2, "D3", "Fast", ("Ann", None), ("X", None, "a")),
          (3, "D4", None, (None, "1"), ("X", "", "a")), (4, "D5", "Adler", ("", "1"), (None, None, None)))
    target = f"{scratch_dir}/out"
    delivery_files_to_warehouse(spark, f"{scratch_dir}/a", target)

    plans = []

    def noted(step, place):
        def run(*args, **named):
            plans.append(args[place]._jdf.queryExecution().optimizedPlan().toString())
            return step(*args, **named)
        return run

    monkeypatch.setattr(deliveries, "assign_surrogate_keys", noted(deliveries.assign_surrogate_keys, 0))
    monkeypatch.setattr(AppendLog, "append", noted(AppendLog.append, 1))
    rows = {r.delivery_id: r for r in delivery_files_to_warehouse(spark, f"{scratch_dir}/b", target).collect()}
    assert len(plans) == 4 and all("InMemoryRelation" in plan for plan in plans)
    ids = {d: (r.company_id, r.courier_id, r.warehouse_id) for d, r in rows.items()}
    assert ids == {"D1": (2, 1, 1), "D2": (1, 2, None), "D3": (2, 1, 1), "D4": (None, 2, 2), "D5": (3, 3, None)}
    companies = VersionedTable(f"{target}/company").read(spark)
    assert companies.columns == ["member", "company_id", "company"] and companies.count() == 3

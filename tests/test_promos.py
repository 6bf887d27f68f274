"""Promo-code jobs against DuckDB statements of the same results."""

from __future__ import annotations

import datetime as dt

import pytest

from martflow.operators import promos as ops
from martflow.plans import promos as jobs
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

PROMO_SCHEMA = ("promo_id bigint, code string, discount_percent int, valid_from date, valid_to date, max_uses int, "
                "used_count int, is_active int, created_by bigint")

CASES = [
    (jobs.discount_band_stats, jobs.DISCOUNT_BAND_STATS_SQL,
     "band string, code_count bigint, min_discount int, max_discount int, limited_count bigint"),
    (jobs.promo_validity_stats, jobs.PROMO_VALIDITY_STATS_SQL,
     "state string, code_count bigint, avg_discount decimal(10,2), limited_count bigint"),
    (jobs.deactivate_expired_promocodes, jobs.DEACTIVATE_EXPIRED_PROMOCODES_SQL, PROMO_SCHEMA),
    (jobs.promocode_registration, jobs.PROMOCODE_REGISTRATION_SQL, PROMO_SCHEMA),
    (jobs.delete_exhausted_promocodes, jobs.DELETE_EXHAUSTED_PROMOCODES_SQL, PROMO_SCHEMA),
]


def _ddl(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("job,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql, schema):
    df = job(spark, sf_dir)
    assert _ddl(df) == schema
    expected = rows_of_duck(duck(sf_dir), sql)
    assert expected
    assert_same_rows(rows_of_spark(df), expected)


def test_discount_bands_small_table(spark):
    # Ten codes; those marked None have no use limit.
    rows = [(10, 5), (20, None), (30, 5), (15, 5), (25, 5), (5, None), (50, 5), (20, None), (10, 5), (40, 5)]
    df = spark.createDataFrame(rows, "discount_percent int, max_uses int")
    got = {r["band"]: tuple(r)[1:] for r in ops.discount_band_stats(df).collect()}
    assert got == {"1-20": (6, 5, 20, 3), "21-40": (3, 25, 40, 3), "41-60": (1, 50, 50, 1)}


def test_update_and_delete_keep_null_predicates(spark):
    df = spark.createDataFrame([(1, 27), (2, 30), (3, None)], "id int, age int")
    updated = ops.update_where(df, df.id == 1, {"age": df.age + 1})
    assert sorted(tuple(r) for r in updated.collect()) == [(1, 28), (2, 30), (3, None)]
    kept = ops.delete_where(updated, updated.age == 30)
    assert sorted(tuple(r) for r in kept.collect()) == [(1, 28), (3, None)]


def test_validity_states_use_strict_bounds(spark):
    day = dt.date(2026, 8, 20)
    rows = [(dt.date(2026, 8, 1), dt.date(2026, 9, 1)), (day, dt.date(2026, 9, 1)), (dt.date(2026, 1, 1), dt.date(2026, 2, 1)),
            (dt.date(2026, 9, 1), dt.date(2026, 10, 1)), (None, dt.date(2026, 9, 1)), (dt.date(2026, 8, 1), day)]
    df = spark.createDataFrame(rows, "valid_from date, valid_to date")
    states = [r[0] for r in df.select(ops.validity_state("2026-08-20")).collect()]
    assert states == ["active", "undefined", "expired", "not_started", "undefined", "undefined"]


def test_registration_fills_defaults_and_refuses(spark, scratch_dir):
    # Codes made up for the test: bad discounts and limits, and one code in three spellings.
    rows = [(9, "A", 10, None), (3, "A", 20, 5), (4, "a", None, None), (5, " A", 100, 1), (6, "B", 0, None), (7, "C", 101, None), (8, "D", 5, 0)]
    codes = spark.createDataFrame(rows, "promo_id bigint, code string, discount_percent int, max_uses int").selectExpr(
        "promo_id", "code", "discount_percent", "DATE '2026-01-01' AS valid_from", "CAST(NULL AS DATE) AS valid_to", "max_uses",
        "9 AS used_count", "0 AS is_active", "77L AS created_by")
    codes.write.parquet(f"{scratch_dir}/data/promocodes.parquet")
    first = sorted(map(tuple, jobs.promocode_registration(spark, f"{scratch_dir}/data", f"{scratch_dir}/table").collect()))
    day = dt.date(2026, 1, 1)
    assert [r[1:] for r in first] == [(" A", 100, day, None, 1, 0, 1, 77), ("A", 20, day, None, 5, 0, 1, 77), ("a", None, day, None, None, 0, 1, 77)]
    assert len({r[0] for r in first}) == 3 and min(r[0] for r in first) > 0
    again = jobs.promocode_registration(spark, f"{scratch_dir}/data", f"{scratch_dir}/table")
    assert sorted(map(tuple, again.collect())) == first

"""Plan checks: no Python evaluation or cartesian products in the jobs, and filters reach the scans."""

from __future__ import annotations

import pytest

from martflow.plans import airline, general, promos, retail, users

JOBS = [
    airline.flight_occupancy, airline.weekday_occupancy, airline.ticket_price_stats, airline.monthly_bookings,
    airline.route_average_price, airline.top_routes, airline.sales_cube, airline.airport_delay_stats,
    airline.delays_above_average, airline.flights_above_average_sales, airline.top_passengers,
    airline.boarding_lookup, airline.approx_route_passengers, airline.first_boarded_ticket,
    users.email_domain_counts, users.age_band_stats, users.latest_user_record, users.card_dimension_load,
    retail.validate_order_lines, retail.order_key_audit, retail.orders_with_customer,
    promos.promo_validity_stats, general.classify_quantities, general.order_key_parity,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_or_cartesian(spark, tiny_dir, job):
    plan = _plan(job(spark, tiny_dir))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "MapInPandas"):
        assert node not in plan, node


def test_seat_filter_is_pushed_to_the_scan(spark, tiny_dir):
    plan = _plan(airline.seat_lookup(spark, tiny_dir, "1A"))
    assert "PushedFilters: [IsNotNull(seat_no), EqualTo(seat_no,1A)]" in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    plan = _plan(airline.flights_per_status(spark, tiny_dir))
    assert "ReadSchema: struct<status:string>" in plan


def test_clustered_table_skips_files_for_a_seat(spark, tiny_dir, scratch_dir):
    airline.clustered_boarding_passes(spark, tiny_dir, scratch_dir)
    df = spark.read.parquet(scratch_dir).where("seat_no = '1A'")
    files_total = spark.read.parquet(scratch_dir).inputFiles()
    assert df.count() == airline.seat_lookup(spark, tiny_dir, "1A").count()
    # Every file covers one seat range, so the seat's rows sit in at most two files.
    touched = df.select("_metadata.file_path").distinct().count()
    assert touched <= 2 < len(files_total) or len(files_total) <= 2

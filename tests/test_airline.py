"""Airline jobs against DuckDB statements of the same results, plus their output schemas."""

from __future__ import annotations

import pytest

from martflow.operators.relational import temp_view
from martflow.plans import airline as jobs
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (jobs.flight_occupancy, jobs.FLIGHT_OCCUPANCY_SQL,
     "flight_id bigint, flight_no string, tickets bigint, aircraft_code string, seats bigint, occ_rate bigint"),
    (jobs.weekday_occupancy, jobs.WEEKDAY_OCCUPANCY_SQL, "weekday string, avg_occupancy decimal(10,2)"),
    (jobs.flights_by_occupancy, jobs.FLIGHTS_BY_OCCUPANCY_SQL,
     "flight_id bigint, tickets bigint, seats bigint, occ_rate bigint"),
    (jobs.occupancy_repricing, jobs.OCCUPANCY_REPRICING_SQL,
     "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)"),
    (jobs.aircraft_seat_counts, jobs.AIRCRAFT_SEAT_COUNTS_SQL, "flight_id bigint, aircraft_code string, seats bigint"),
    (jobs.aircraft_model_seats, jobs.AIRCRAFT_MODEL_SEATS_SQL, "aircraft_code string, model string, seats_amount bigint"),
    (jobs.seat_class_mix, jobs.SEAT_CLASS_MIX_SQL,
     "aircraft_code string, total_seats bigint, business_seats bigint, comfort_seats bigint, economy_seats bigint, "
     "business_pct decimal(5,2), comfort_pct decimal(5,2), economy_pct decimal(5,2), seat_list array<string>"),
    (jobs.aircraft_by_business_seats, jobs.AIRCRAFT_BY_BUSINESS_SEATS_SQL, "aircraft_code string, business_seats bigint"),
    (jobs.ticket_price_stats, jobs.TICKET_PRICE_STATS_SQL,
     "flight_id bigint, min_amount decimal(10,2), max_amount decimal(10,2), avg_amount decimal(12,2), "
     "amount_range decimal(10,2), median_amount double, amounts array<decimal(10,2)>"),
    (jobs.flight_median_amount, jobs.FLIGHT_MEDIAN_AMOUNT_SQL, "flight_id bigint, median_ticket_amount double"),
    (jobs.top_fare_class_per_flight, jobs.TOP_FARE_CLASS_PER_FLIGHT_SQL,
     "flight_id bigint, fare_conditions string, revenue decimal(22,2)"),
    (jobs.monthly_bookings, jobs.MONTHLY_BOOKINGS_SQL,
     "month int, booking_count bigint, total_sum decimal(22,2), avg_amount decimal(16,2), amounts array<decimal(12,2)>"),
    (jobs.best_booking_month, jobs.BEST_BOOKING_MONTH_SQL, "month_start timestamp_ntz, booking_sum decimal(22,2), rank int"),
    (jobs.bookings_between_dates, jobs.BOOKINGS_BETWEEN_DATES_SQL,
     "book_ref string, book_date timestamp_ntz, total_amount decimal(12,2)"),
    (jobs.airport_destinations, jobs.AIRPORT_DESTINATIONS_SQL,
     "departure_airport string, flight_count bigint, destination_count bigint, destinations array<string>"),
    (jobs.quiet_airports, jobs.QUIET_AIRPORTS_SQL, "airport_code string, airport_name string, flight_count bigint"),
    (jobs.route_average_price, jobs.ROUTE_AVERAGE_PRICE_SQL, "route string, avg_price decimal(12,2)"),
    (jobs.top_routes, jobs.TOP_ROUTES_SQL, "route string, ticket_count bigint"),
    (jobs.flight_schedule_csv_export, jobs.FLIGHT_SCHEDULE_CSV_EXPORT_SQL,
     "flight_id bigint, flight_no string, scheduled_departure timestamp_ntz, scheduled_arrival timestamp_ntz, "
     "model string, avg_price decimal(12,2)"),
    (jobs.departures_from_city, jobs.DEPARTURES_FROM_CITY_SQL,
     "flight_id bigint, flight_no string, scheduled_departure timestamp_ntz, scheduled_arrival timestamp_ntz, "
     "departure_airport string, arrival_airport string, status string, aircraft_code string, "
     "actual_departure timestamp_ntz, actual_arrival timestamp_ntz, airport_name string, city string, country string"),
    (jobs.sales_cube, jobs.SALES_CUBE_SQL,
     "fare_conditions string, month int, airport_name string, grouping_id int, ticket_count bigint, "
     "total_amount decimal(22,2), avg_amount decimal(16,2)"),
    (jobs.airport_delay_stats, jobs.AIRPORT_DELAY_STATS_SQL,
     "departure_airport string, min_delay double, max_delay double, avg_delay decimal(14,2), delay_count bigint"),
    (jobs.delays_above_average, jobs.DELAYS_ABOVE_AVERAGE_SQL,
     "flight_id bigint, flight_no string, delay_sec double, mean_delay decimal(14,2)"),
    (jobs.flights_above_average_sales, jobs.FLIGHTS_ABOVE_AVERAGE_SALES_SQL,
     "flight_id bigint, flight_no string, ticket_count bigint, mean_tickets decimal(14,2)"),
    (jobs.flight_durations, jobs.FLIGHT_DURATIONS_SQL,
     "flight_id bigint, flight_no string, duration interval day to second, duration_sec double"),
    (jobs.top_passengers, jobs.TOP_PASSENGERS_SQL, "passenger_name string, flights_cnt bigint"),
    (jobs.seat_lookup, jobs.SEAT_LOOKUP_SQL, "ticket_no string, flight_id bigint, boarding_no int, seat_no string"),
    (jobs.clustered_boarding_passes, jobs.CLUSTERED_BOARDING_PASSES_SQL,
     "ticket_no string, flight_id bigint, boarding_no int, seat_no string"),
    (jobs.boarding_lookup, jobs.BOARDING_LOOKUP_SQL, "boarding_no int, passenger_id string"),
    (jobs.first_boarded_ticket, jobs.FIRST_BOARDED_TICKET_SQL, "ticket_no string"),
    (jobs.booking_curve, jobs.BOOKING_CURVE_SQL,
     "departure_airport string, arrival_airport string, days_before int, legs_sold bigint, legs_so_far bigint, revenue_so_far decimal(18,2)"),
    (jobs.flights_per_status, jobs.FLIGHTS_PER_STATUS_SQL, "status string, flight_count bigint"),
]


def _ddl(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("job,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql, schema):
    df = job(spark, sf_dir)
    assert _ddl(df) == schema
    expected = rows_of_duck(duck(sf_dir), sql)
    assert expected, "the statement must return rows for the comparison to mean anything"
    assert_same_rows(rows_of_spark(df), expected)


def test_approx_route_passengers_within_five_percent(spark, sf_dir):
    from pyspark.sql import functions as F

    from martflow.operators import airline as ops
    from martflow.sources import read_table

    fl, ap, t, tf = (read_table(spark, sf_dir, n) for n in ("flights", "airports", "tickets", "ticket_flights"))
    exact = (
        tf.join(t, "ticket_no").join(ops.flight_routes(fl, ap), "flight_id")
        .groupBy("route").agg(F.count_distinct("passenger_id").alias("exact"))
    )
    approx = jobs.approx_route_passengers(spark, sf_dir)
    assert _ddl(approx) == "route string, approx_passengers bigint"
    both = approx.join(exact, "route", "full")
    worst = both.select(F.max(F.abs(F.col("approx_passengers") - F.col("exact")) / F.col("exact"))).first()[0]
    assert both.where("approx_passengers IS NULL OR exact IS NULL").count() == 0
    assert worst <= 0.05


def test_approx_median_rank_error_within_one_percent(spark, sf_dir):
    from martflow.sources import read_table

    approx = {r.flight_id: r.approx_median for r in jobs.approx_flight_price_median(spark, sf_dir).collect()}
    amounts = {}
    for r in read_table(spark, sf_dir, "ticket_flights").select("flight_id", "amount").collect():
        amounts.setdefault(r.flight_id, []).append(r.amount)
    assert approx.keys() == amounts.keys()
    for fid, values in amounts.items():
        values.sort()
        n = len(values)
        mid = (n - 1) / 2
        ranks = [i for i, v in enumerate(values) if v == approx[fid]]
        assert ranks, fid
        assert min(abs(i - mid) for i in ranks) <= max(0.01 * n, 0.5) + 1e-9, fid


def test_the_temporary_table_is_gone_after_use(spark, sf_dir):
    jobs.aircraft_model_seats(spark, sf_dir, name="few_seats")
    assert not spark.catalog.tableExists("few_seats")
    with pytest.raises(ZeroDivisionError), temp_view(spark.range(1), "few_seats"):
        assert spark.table("few_seats").count() == 1 / 0
    assert not spark.catalog.tableExists("few_seats")

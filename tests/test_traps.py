"""Semantic edge cases of the airline operators on small hand-made tables."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from martflow.operators import airline as ops

FLIGHT_SCHEMA = ("flight_id bigint, flight_no string, scheduled_departure timestamp_ntz, scheduled_arrival timestamp_ntz, "
                 "departure_airport string, arrival_airport string, status string, aircraft_code string, "
                 "actual_departure timestamp_ntz, actual_arrival timestamp_ntz")
LEG_SCHEMA = "ticket_no string, flight_id bigint, fare_conditions string, amount decimal(10,2)"
MON = dt.datetime(2026, 3, 2, 10, 0)  # a Monday


def _flight(fid, dep="AAA", arr="BBB", aircraft="A1", start=MON, actual=None, minutes=90):
    return (fid, f"PG{fid}", start, start + dt.timedelta(minutes=minutes), dep, arr, "Arrived", aircraft, actual, None)


def _seats(spark, aircraft, n, prefix=""):
    return [(aircraft, f"{prefix}{i}A", "Economy") for i in range(n)]


def test_occupancy_truncates_and_no_raise_at_80_9(spark):
    flights = spark.createDataFrame([_flight(1), _flight(2, start=MON + dt.timedelta(days=1))], FLIGHT_SCHEMA)
    seats = spark.createDataFrame(_seats(spark, "A1", 110), "aircraft_code string, seat_no string, fare_conditions string")
    legs = [(f"T{i}", 1, "Economy", Decimal("100.00")) for i in range(89)]  # 89 of 110 seats: 80.9%
    legs += [(f"U{i}", 2, "Economy", Decimal("100.00")) for i in range(90)] + [("B1", 2, "Business", Decimal("100.00"))]
    tf = spark.createDataFrame(legs, LEG_SCHEMA)
    occ = ops.flight_occupancy(tf, flights, seats)
    rates = {r.flight_id: r.occ_rate for r in occ.collect()}
    assert rates == {1: 80, 2: 82}
    prices = {(r.ticket_no, r.flight_id): r.amount for r in ops.reprice_by_occupancy(tf, occ).collect()}
    assert prices[("T0", 1)] == Decimal("100.00")
    assert prices[("U0", 2)] == Decimal("110.00")
    assert prices[("B1", 2)] == Decimal("100.00")  # Business never changes
    weekdays = {r.weekday: r.avg_occupancy for r in ops.weekday_occupancy(occ).collect()}
    assert weekdays == {"Monday": Decimal("80.00"), "Tuesday": Decimal("82.00")}


def test_month_number_merges_years_but_calendar_month_does_not(spark):
    rows = [("A", dt.datetime(2025, 3, 5), Decimal("10.00")), ("B", dt.datetime(2026, 3, 5), Decimal("20.00")),
            ("C", dt.datetime(2026, 4, 5), Decimal("25.00")), ("D", dt.datetime(2026, 3, 6), Decimal("10.00"))]
    bookings = spark.createDataFrame(rows, "book_ref string, book_date timestamp_ntz, total_amount decimal(12,2)")
    monthly = {r.month: (r.booking_count, r.total_sum, r.amounts) for r in ops.monthly_bookings(bookings).collect()}
    assert monthly[3] == (3, Decimal("40.00"), [Decimal("10.00"), Decimal("10.00"), Decimal("20.00")])
    best = ops.best_booking_month(bookings).first()
    assert (best.month_start, best.booking_sum, best.rank) == (dt.datetime(2026, 3, 1), Decimal("30.00"), 1)


def test_delay_stats_count_early_flights_and_unknown_airport(spark):
    flights = spark.createDataFrame(
        [_flight(1, actual=MON + dt.timedelta(minutes=10)), _flight(2, actual=MON - dt.timedelta(minutes=2)),
         _flight(3), _flight(4, dep="CCC")],
        FLIGHT_SCHEMA,
    )
    stats = {r.departure_airport: tuple(r)[1:] for r in ops.airport_delay_stats(flights).collect()}
    assert stats["AAA"] == (-120.0, 600.0, Decimal("240.00"), 2)
    assert stats["CCC"] == (None, None, None, 0)
    assert json.loads(ops.delay_stats_json(flights, "ZZZ").first().stats) == {
        "min_delay": None, "max_delay": None, "avg_delay": None, "delay_count": 0}


def test_boarding_lookup_repeats_per_aircraft_with_the_seat(spark):
    bp = spark.createDataFrame([("T1", 1, 5, "1A")], "ticket_no string, flight_id bigint, boarding_no int, seat_no string")
    tickets = spark.createDataFrame([("T1", "B1", "P 1", "ANNA")], "ticket_no string, book_ref string, passenger_id string, passenger_name string")
    seats = spark.createDataFrame([("A1", "1A", "Economy"), ("A2", "1A", "Business"), ("A2", "2A", "Economy")],
                                  "aircraft_code string, seat_no string, fare_conditions string")
    bookings = spark.createDataFrame([("B1",)], "book_ref string")
    rows = ops.boarding_lookup(bp, tickets, seats, bookings, ["P 1"]).collect()
    assert [tuple(r) for r in rows] == [(5, "P 1"), (5, "P 1")]


def test_durations_keep_fractions(spark):
    start = dt.datetime(2026, 3, 1, 10, 0, 0)
    flights = spark.createDataFrame([(1, "PG1", start, start + dt.timedelta(hours=2, microseconds=500000), "A", "B", "S", "X",
                                      None, None)], FLIGHT_SCHEMA)
    r = ops.flight_durations(flights).first()
    assert r.duration == dt.timedelta(hours=2, microseconds=500000) and r.duration_sec == 7200.5


def test_top_routes_break_ties_by_route(spark):
    airports = spark.createDataFrame([("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Gamma")], "airport_code string, city string")
    flights = spark.createDataFrame([_flight(1, "AAA", "BBB"), _flight(2, "BBB", "AAA"), _flight(3, "CCC", "AAA")],
                                    FLIGHT_SCHEMA)
    tf = spark.createDataFrame([("T1", 1, "Economy", Decimal(1)), ("T2", 2, "Economy", Decimal(1)),
                                ("T3", 3, "Economy", Decimal(1)), ("T4", 3, "Economy", Decimal(1))], LEG_SCHEMA)
    got = [tuple(r) for r in ops.top_routes(flights, airports, tf, k=2).collect()]
    assert got == [("Gamma - Alpha", 2), ("Alpha - Beta", 1)]


def test_cube_tells_null_fare_from_rollup(spark):
    airports = spark.createDataFrame([("AAA", "Alpha Intl")], "airport_code string, airport_name string")
    flights = spark.createDataFrame([_flight(1)], FLIGHT_SCHEMA)
    tf = spark.createDataFrame([("T1", 1, None, Decimal("10.00")), ("T2", 1, "Economy", Decimal("20.01"))], LEG_SCHEMA)
    rows = {(r.fare_conditions, r.month, r.airport_name, r.grouping_id): (r.ticket_count, r.avg_amount)
            for r in ops.sales_cube(flights, tf, airports).collect()}
    assert rows[(None, 3, "Alpha Intl", 0)] == (1, Decimal("10.00"))
    assert rows[(None, None, None, 7)] == (2, Decimal("15.01"))  # 15.005 rounds half away from zero
    assert len(rows) == 2 * 4 + 4


def test_median_is_interpolated(spark):
    tf = spark.createDataFrame([("T1", 1, "E", Decimal("1.00")), ("T2", 1, "E", Decimal("2.01")),
                                ("T3", 2, "E", Decimal("5.00")), ("T4", 2, "E", Decimal("5.00")), ("T5", 2, "E", Decimal("9.00"))],
                               LEG_SCHEMA)
    got = {r.flight_id: r.median_ticket_amount for r in ops.flight_median_amount(tf).collect()}
    assert got == {1: 1.505, 2: 5.0}


def test_repricing_with_hot_flight_split_matches_plain_join(spark, sf_dir):
    from martflow.sources import read_table

    tf, fl, se = (read_table(spark, sf_dir, n) for n in ("ticket_flights", "flights", "seats"))
    occ = ops.flight_occupancy(tf, fl, se)
    split = ops.reprice_by_occupancy(tf, occ, hot_legs=200)  # several flights count as hot here
    plain = ops.reprice_by_occupancy(tf, occ)
    assert occ.where("tickets > 200").count() > 0
    assert split.count() == tf.count()
    assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0

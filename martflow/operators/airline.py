"""Airline analytics: occupancy, prices, routes, delays, schedules and lookups.

Inputs are the booking tables (``flights``, ``ticket_flights``, ``tickets``, ``bookings``,
``boarding_passes``) and the fixed dimensions (``airports``, ``aircrafts``, ``seats``).

Scale notes that apply throughout:

* ``ticket_flights`` is the largest table and one flight may hold a tenth of it, so legs
  are always aggregated per flight (partial aggregation before the shuffle) before they
  meet ``flights`` or the dimensions. Raw legs of the hot flight never land in one task.
* The fixed dimensions do not grow with the data; they are broadcast only after a row
  count check (:func:`bounded_broadcast`).
* Lists of values per group are assembled from (value, count) pairs so the shuffle
  carries one row per distinct value, not per leg.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import (
    bounded_broadcast,
    elapsed_micros,
    elapsed_seconds,
    money_mean,
    rounded_ratio,
    route_label,
    sorted_with_repeats,
    to_cents,
)
from martflow.session import shared_dir

# ----------------------------------------------------------------------------- occupancy


def seats_per_aircraft(seats: DataFrame) -> DataFrame:
    """Seat count per aircraft code (rows of ``seats``)."""
    return seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("seats"))


def legs_per_flight(ticket_flights: DataFrame) -> DataFrame:
    """Ticket leg count per flight; partial aggregation absorbs the hot flight."""
    return ticket_flights.groupBy("flight_id").agg(F.count(F.lit(1)).alias("tickets"))


def flight_occupancy(ticket_flights: DataFrame, flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Per flight with legs: tickets, aircraft, seats and occupancy ``tickets*100 div seats``.

    The percentage is truncated (80.9 counts as 80) and may exceed 100. Flights without
    legs, or whose aircraft has no seats, are absent.
    """
    per_aircraft = bounded_broadcast(seats_per_aircraft(seats))
    return (
        legs_per_flight(ticket_flights)
        .join(flights.select("flight_id", "flight_no", "aircraft_code", "scheduled_departure"), "flight_id")
        .join(per_aircraft, "aircraft_code")
        .select(
            "flight_id",
            "flight_no",
            F.col("tickets").cast("bigint").alias("tickets"),
            "aircraft_code",
            F.col("seats").cast("bigint").alias("seats"),
            F.expr("tickets * 100 div seats").cast("bigint").alias("occ_rate"),
            "scheduled_departure",
        )
    )


def weekday_occupancy(occupancy: DataFrame) -> DataFrame:
    """Unweighted mean occupancy per English weekday of departure, fullest first."""
    return (
        occupancy.groupBy(F.date_format("scheduled_departure", "EEEE").alias("weekday"))
        .agg(rounded_ratio(F.sum("occ_rate"), F.count("occ_rate"), 2, "decimal(10,2)").alias("avg_occupancy"))
        .orderBy(F.desc("avg_occupancy"), F.asc("weekday"))
    )


def flights_by_occupancy(occupancy: DataFrame, min_rate: int = 80) -> DataFrame:
    """Flights whose occupancy is at least ``min_rate``."""
    return occupancy.where(F.col("occ_rate") >= min_rate).select("flight_id", "tickets", "seats", "occ_rate")


def reprice_by_occupancy(ticket_flights: DataFrame, occupancy: DataFrame, high: int = 80, low: int = 30,
                         raise_factor: str = "1.10", cut_factor: str = "0.95", hot_legs: int = 1_000_000) -> DataFrame:
    """New leg prices: ×1.10 on flights fuller than ``high``, ×0.95 below ``low``.

    Business and NULL fares never change, nor do flights without an occupancy (no seats).
    Rounding is half away from zero to cents. Apply once to the original prices: running
    it on its own output compounds the change.

    Every leg meets its flight's occupancy. Flights with more than ``hot_legs`` legs are
    split off: their few occupancy rows are broadcast (at most total legs / ``hot_legs`` of
    them), so the hot flight's legs are priced map-side instead of piling into one shuffle
    partition; the remaining legs join the other flights as usual.
    """
    occ = occupancy.select("flight_id", "occ_rate", "tickets")
    hot = F.broadcast(occ.where(F.col("tickets") > hot_legs).select("flight_id", "occ_rate"))
    hot_legs_rows = ticket_flights.join(hot, "flight_id")
    other_legs = ticket_flights.join(hot.select("flight_id"), "flight_id", "left_anti").join(
        occ.where(F.col("tickets") <= hot_legs).select("flight_id", "occ_rate"), "flight_id", "left"
    )
    factor = (
        F.when(F.col("fare_conditions").isNull() | (F.col("fare_conditions") == "Business"), None)
        .when(F.col("occ_rate") > high, F.lit(raise_factor).cast("decimal(4,2)"))
        .when(F.col("occ_rate") < low, F.lit(cut_factor).cast("decimal(4,2)"))
    )
    return (
        hot_legs_rows.unionByName(other_legs)
        .withColumn("factor", factor)
        .select(
            "ticket_no",
            "flight_id",
            "fare_conditions",
            F.when(F.col("factor").isNull(), F.col("amount"))
            .otherwise(F.round(F.col("amount") * F.col("factor"), 2))
            .cast("decimal(10,2)")
            .alias("amount"),
        )
    )


def aircraft_seat_counts(flights: DataFrame, seats: DataFrame) -> DataFrame:
    """Every flight with its aircraft's seat count, NULL when the aircraft has no seats rows."""
    per_aircraft = bounded_broadcast(seats_per_aircraft(seats))
    return flights.select("flight_id", "aircraft_code").join(per_aircraft, "aircraft_code", "left").select(
        "flight_id", "aircraft_code", F.col("seats").cast("bigint").alias("seats")
    )


# ----------------------------------------------------------------------------- seats


def seat_class_mix(seats: DataFrame) -> DataFrame:
    """Per aircraft: seat count, seats and share of each fare class, and the seat list."""
    total = F.count(F.lit(1))

    def share(n):
        return rounded_ratio(n * 100, total, 2, "decimal(5,2)")

    b = F.count_if(F.col("fare_conditions") == "Business")
    c = F.count_if(F.col("fare_conditions") == "Comfort")
    e = F.count_if(F.col("fare_conditions") == "Economy")
    return seats.groupBy("aircraft_code").agg(
        total.cast("bigint").alias("total_seats"),
        b.cast("bigint").alias("business_seats"),
        c.cast("bigint").alias("comfort_seats"),
        e.cast("bigint").alias("economy_seats"),
        share(b).alias("business_pct"),
        share(c).alias("comfort_pct"),
        share(e).alias("economy_pct"),
        F.sort_array(F.collect_list("seat_no")).alias("seat_list"),
    )


def aircraft_by_class_size(seats: DataFrame, fare: str = "Business", above: int = 25) -> DataFrame:
    """Aircraft with strictly more than ``above`` seats of class ``fare``."""
    return (
        seats.groupBy("aircraft_code")
        .agg(F.count_if(F.col("fare_conditions") == fare).cast("bigint").alias("business_seats"))
        .where(F.col("business_seats") > above)
    )


# ----------------------------------------------------------------------------- prices


def amount_frequencies(ticket_flights: DataFrame) -> DataFrame:
    """(flight_id, amount, n): one row per distinct price of a flight."""
    return ticket_flights.groupBy("flight_id", "amount").agg(F.count(F.lit(1)).alias("n"))


def ranked_frequencies(freq: DataFrame, key: str, value: str = "amount", count: str = "n") -> DataFrame:
    """Adds running counts over the sorted distinct values of each ``key``: ``before``, ``upto``, ``total``.

    The window holds one row per distinct value, never one per input row, even for a
    group with a tenth of the data.
    """
    w = Window.partitionBy(key).orderBy(value)
    return (
        freq.withColumn("upto", F.sum(count).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("total", F.sum(count).over(Window.partitionBy(key)))
        .withColumn("before", F.col("upto") - F.col(count))
    )


def median_of_ranked(value: str = "amount"):
    """Aggregate over :func:`ranked_frequencies` rows: the exact interpolated median, as a double.

    The middle 0-based positions are ``(total-1) div 2`` and ``total div 2``; the median is
    the mean of the values holding them.
    """
    lo = F.expr("(total - 1) div 2")
    hi = F.expr("total div 2")
    holds_lo = (F.col("before") <= lo) & (F.col("upto") > lo)
    holds_hi = (F.col("before") <= hi) & (F.col("upto") > hi)
    return (F.max(F.when(holds_lo, F.col(value))).cast("double") + F.max(F.when(holds_hi, F.col(value))).cast("double")) / F.lit(2.0)


def exact_median(freq: DataFrame, key: str, value: str = "amount", count: str = "n") -> DataFrame:
    """Exact interpolated median per ``key`` from (key, value, count) frequency rows."""
    return ranked_frequencies(freq, key, value, count).groupBy(key).agg(median_of_ranked(value).alias("median"))


def ticket_price_stats(ticket_flights: DataFrame, with_amounts: bool = True) -> DataFrame:
    """Per flight: min, max, rounded mean, range, exact median and (optionally) sorted amounts.

    One pass: distinct (flight, amount) counts, running counts per flight, then a single
    aggregate on the same partitioning computes every statistic (no join back).
    """
    ranked = ranked_frequencies(amount_frequencies(ticket_flights), "flight_id")
    aggs = [
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        rounded_ratio(F.sum(to_cents("amount") * F.col("n")), F.sum("n") * F.lit(100), 2, "decimal(12,2)").alias(
            "avg_amount"
        ),
        median_of_ranked("amount").alias("median_amount"),
    ]
    if with_amounts:
        aggs.append(sorted_with_repeats("amount", "n").alias("amounts"))
    cols = [
        "flight_id",
        "min_amount",
        "max_amount",
        "avg_amount",
        (F.col("max_amount") - F.col("min_amount")).cast("decimal(10,2)").alias("amount_range"),
        "median_amount",
    ]
    if with_amounts:
        cols.append("amounts")
    return ranked.groupBy("flight_id").agg(*aggs).select(*cols)


def flight_median_amount(ticket_flights: DataFrame) -> DataFrame:
    """Exact continuous median ticket amount per flight, as a double."""
    return exact_median(amount_frequencies(ticket_flights), "flight_id").withColumnRenamed(
        "median", "median_ticket_amount"
    )


def approx_flight_price_median(ticket_flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median per flight with a mergeable quantile sketch.

    Relative rank error is about ``1/accuracy``; the sketch is built map-side, so the
    hot flight costs no more memory than any other.
    """
    return ticket_flights.groupBy("flight_id").agg(
        F.percentile_approx("amount", 0.5, accuracy).cast("decimal(10,2)").alias("approx_median")
    )


def top_class_per_flight(ticket_flights: DataFrame) -> DataFrame:
    """Fare class with the highest revenue per flight; ties by class ascending, NULL last."""
    revenue = ticket_flights.groupBy("flight_id", "fare_conditions").agg(
        F.sum("amount").cast("decimal(22,2)").alias("revenue")
    )
    w = Window.partitionBy("flight_id").orderBy(F.desc("revenue"), F.asc_nulls_last("fare_conditions"))
    return revenue.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")


# ----------------------------------------------------------------------------- bookings


def monthly_bookings(bookings: DataFrame, with_amounts: bool = True) -> DataFrame:
    """Per month number (years merge): count, sum, rounded mean and sorted amounts."""
    freq = bookings.groupBy(F.month("book_date").alias("month"), "total_amount").agg(F.count(F.lit(1)).alias("n"))
    aggs = [
        F.sum("n").cast("bigint").alias("booking_count"),
        F.sum(F.col("total_amount") * F.col("n")).cast("decimal(22,2)").alias("total_sum"),
        rounded_ratio(F.sum(to_cents("total_amount") * F.col("n")), F.sum("n") * F.lit(100), 2, "decimal(16,2)").alias(
            "avg_amount"
        ),
    ]
    if with_amounts:
        aggs.append(sorted_with_repeats("total_amount", "n").cast("array<decimal(12,2)>").alias("amounts"))
    return freq.groupBy(F.col("month").cast("int").alias("month")).agg(*aggs).orderBy("month")


def best_booking_month(bookings: DataFrame) -> DataFrame:
    """Calendar month with the highest booking total (earlier month wins a tie), rank 1."""
    monthly = bookings.groupBy(F.date_trunc("month", "book_date").cast("timestamp_ntz").alias("month_start")).agg(
        F.sum("total_amount").cast("decimal(22,2)").alias("booking_sum")
    )
    # One row per calendar month; the top one is a take-ordered, not a global window.
    return (
        monthly.orderBy(F.desc("booking_sum"), F.asc("month_start"))
        .limit(1)
        .withColumn("rank", F.lit(1).cast("int"))
    )


def bookings_between(bookings: DataFrame, lo, hi) -> DataFrame:
    """Bookings with ``lo <= book_date <= hi``."""
    return bookings.where(F.col("book_date").between(F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")))


# ----------------------------------------------------------------------------- airports and routes


def airport_destinations(flights: DataFrame, with_list: bool = True) -> DataFrame:
    """Per departure airport: flights, distinct destinations and (optionally) all destinations sorted.

    The list repeats a destination once per flight, so for a hub it grows with the data;
    ``with_list=False`` keeps only the counts.
    """
    pairs = flights.groupBy("departure_airport", "arrival_airport").agg(F.count(F.lit(1)).alias("n"))
    aggs = [
        F.sum("n").cast("bigint").alias("flight_count"),
        F.count("arrival_airport").cast("bigint").alias("destination_count"),
    ]
    if with_list:
        aggs.append(sorted_with_repeats("arrival_airport", "n").alias("destinations"))
    return pairs.groupBy("departure_airport").agg(*aggs)


def quiet_airports(airports: DataFrame, flights: DataFrame, below: int = 50) -> DataFrame:
    """Airports with at least one and fewer than ``below`` departures."""
    counts = flights.groupBy(F.col("departure_airport").alias("airport_code")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flight_count")
    )
    return (
        counts.where(F.col("flight_count") < below)
        .join(airports.select("airport_code", "airport_name"), "airport_code")
        .select("airport_code", "airport_name", "flight_count")
        .orderBy("flight_count", "airport_code")
    )


def flight_routes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """flight_id with its 'departure city - arrival city' label."""
    cities = bounded_broadcast(airports.select("airport_code", "city"))
    dep = cities.select(F.col("airport_code").alias("departure_airport"), F.col("city").alias("dep_city"))
    arr = cities.select(F.col("airport_code").alias("arrival_airport"), F.col("city").alias("arr_city"))
    return (
        flights.select("flight_id", "departure_airport", "arrival_airport")
        .join(dep, "departure_airport")
        .join(arr, "arrival_airport")
        .select("flight_id", route_label("dep_city", "arr_city").alias("route"))
    )


def route_leg_totals(flights: DataFrame, airports: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Per route: leg count and amount sum in cents, aggregated per flight first."""
    per_flight = ticket_flights.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("legs"), F.sum(to_cents("amount")).alias("cents")
    )
    return (
        per_flight.join(flight_routes(flights, airports), "flight_id")
        .groupBy("route")
        .agg(F.sum("legs").alias("legs"), F.sum("cents").alias("cents"))
    )


def route_average_price(flights: DataFrame, airports: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Mean leg price per directed city pair, rounded half away from zero to cents."""
    return route_leg_totals(flights, airports, ticket_flights).select(
        "route", rounded_ratio("cents", F.col("legs") * 100, 2, "decimal(12,2)").alias("avg_price")
    )


def top_routes(flights: DataFrame, airports: DataFrame, ticket_flights: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` city pairs with the most ticket legs, ties by route ascending."""
    return (
        route_leg_totals(flights, airports, ticket_flights)
        .select("route", F.col("legs").cast("bigint").alias("ticket_count"))
        .orderBy(F.desc("ticket_count"), F.asc("route"))
        .limit(k)
    )


def departures_from_city(flights: DataFrame, airports: DataFrame, city: str) -> DataFrame:
    """All flight columns plus the departure airport's name, city and country, for one city."""
    ports = bounded_broadcast(
        airports.where(F.col("city") == city).select(
            F.col("airport_code").alias("departure_airport"), "airport_name", "city", "country"
        )
    )
    return flights.join(ports, "departure_airport").select(*flights.columns, "airport_name", "city", "country")


def sales_cube(flights: DataFrame, ticket_flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Leg count, sum and mean by fare, month and departure airport over all eight grouping sets.

    Legs are reduced per (flight, fare), then to the finest cell (fare, month, airport) —
    at most a few thousand rows — and only those cells are expanded into the eight
    grouping sets. ``grouping_id`` bits: 4 fare, 2 month, 1 airport (set when rolled up).
    """
    per_flight = ticket_flights.groupBy("flight_id", "fare_conditions").agg(
        F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("amount_sum")
    )
    names = bounded_broadcast(
        airports.select(F.col("airport_code").alias("departure_airport"), "airport_name")
    )
    cells = (
        per_flight.join(
            flights.select("flight_id", "departure_airport", F.month("scheduled_departure").cast("int").alias("month")),
            "flight_id",
        )
        .join(names, "departure_airport")
        .groupBy("fare_conditions", "month", "airport_name")
        .agg(F.sum("legs").alias("legs"), F.sum("amount_sum").alias("amount_sum"))
    )
    return (
        cells.cube("fare_conditions", "month", "airport_name")
        .agg(
            F.grouping_id().cast("int").alias("grouping_id"),
            F.sum("legs").cast("bigint").alias("ticket_count"),
            F.sum("amount_sum").cast("decimal(22,2)").alias("total_amount"),
            rounded_ratio(F.sum(to_cents("amount_sum")), F.sum("legs") * 100, 2, "decimal(16,2)").alias("avg_amount"),
        )
        .select("fare_conditions", "month", "airport_name", "grouping_id", "ticket_count", "total_amount", "avg_amount")
    )


# ----------------------------------------------------------------------------- delays and durations


def with_delay(flights: DataFrame) -> DataFrame:
    """Adds ``delay_us`` and ``delay_sec`` (actual minus scheduled departure; NULL if not departed)."""
    return flights.withColumn("delay_us", elapsed_micros("scheduled_departure", "actual_departure")).withColumn(
        "delay_sec", elapsed_seconds("scheduled_departure", "actual_departure")
    )


def _delay_aggs():
    return [
        F.min("delay_sec").alias("min_delay"),
        F.max("delay_sec").alias("max_delay"),
        rounded_ratio(F.sum("delay_us"), F.count("delay_us") * F.lit(1_000_000), 2, "decimal(14,2)").alias(
            "avg_delay"
        ),
        F.count("actual_departure").cast("bigint").alias("delay_count"),
    ]


def airport_delay_stats(flights: DataFrame) -> DataFrame:
    """Per departure airport: min, max and mean delay in seconds and departed-flight count."""
    return with_delay(flights).groupBy("departure_airport").agg(*_delay_aggs())


def delay_stats_json(flights: DataFrame, code: str) -> DataFrame:
    """One row: JSON of min/max/avg delay (2 dp) and count for one airport.

    A global aggregate always yields one row, so an unknown airport gives three nulls
    and ``delay_count`` 0.
    """
    stats = with_delay(flights.where(F.col("departure_airport") == code)).agg(*_delay_aggs())
    obj = F.struct(
        F.round("min_delay", 2).cast("decimal(14,2)").alias("min_delay"),
        F.round("max_delay", 2).cast("decimal(14,2)").alias("max_delay"),
        F.col("avg_delay"),
        F.col("delay_count"),
    )
    return stats.select(F.to_json(obj, {"ignoreNullFields": "false"}).alias("stats"))


def delays_above_average(flights: DataFrame) -> DataFrame:
    """Departed flights whose delay exceeds the rounded mean delay of all departed flights.

    The mean is a scalar subquery: computed once and inlined as a constant, no join.
    """
    delayed = with_delay(flights).where(F.col("actual_departure").isNotNull())
    mean = delayed.agg(
        rounded_ratio(F.sum("delay_us"), F.count("delay_us") * F.lit(1_000_000), 2, "decimal(14,2)")
    ).scalar()
    return delayed.select(
        "flight_id", "flight_no", "delay_sec", mean.alias("mean_delay")
    ).where(F.col("delay_sec") > F.col("mean_delay"))


def flights_above_average_sales(flights: DataFrame, ticket_flights: DataFrame) -> DataFrame:
    """Flights whose leg count exceeds the rounded mean leg count of flights with legs."""
    counts = legs_per_flight(ticket_flights)
    mean = counts.agg(rounded_ratio(F.sum("tickets"), F.count("tickets"), 2, "decimal(14,2)")).scalar()
    return (
        counts.select("flight_id", F.col("tickets").cast("bigint").alias("ticket_count"), mean.alias("mean_tickets"))
        .where(F.col("ticket_count") > F.col("mean_tickets"))
        .join(flights.select("flight_id", "flight_no"), "flight_id")
        .select("flight_id", "flight_no", "ticket_count", "mean_tickets")
    )


def flight_durations(flights: DataFrame) -> DataFrame:
    """Scheduled duration per flight as a day-time interval and in seconds (fractions kept)."""
    return flights.select(
        "flight_id",
        "flight_no",
        (F.col("scheduled_arrival") - F.col("scheduled_departure")).alias("duration"),
        elapsed_seconds("scheduled_departure", "scheduled_arrival").alias("duration_sec"),
    )


# ----------------------------------------------------------------------------- passengers and lookups


def top_passengers(tickets: DataFrame, ticket_flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` passenger names (exact text; namesakes merge) with the most legs."""
    per_ticket = ticket_flights.groupBy("ticket_no").agg(F.count(F.lit(1)).alias("legs"))
    return (
        per_ticket.join(tickets.select("ticket_no", "passenger_name"), "ticket_no")
        .groupBy("passenger_name")
        .agg(F.sum("legs").cast("bigint").alias("flights_cnt"))
        .orderBy(F.desc("flights_cnt"), F.asc("passenger_name"))
        .limit(k)
    )


def seat_lookup(boarding_passes: DataFrame, seat_no: str) -> DataFrame:
    """All boarding passes for one seat number (the filter reaches the Parquet scan)."""
    return boarding_passes.where(F.col("seat_no") == seat_no)


def boarding_lookup(boarding_passes: DataFrame, tickets: DataFrame, seats: DataFrame, bookings: DataFrame,
                    passenger_ids: list[str], below: int = 100) -> DataFrame:
    """Boarding number and passenger id over passes, tickets, seats (by seat number) and bookings.

    Seats join on the seat number alone, so a pass repeats once per aircraft that has
    such a seat; repeats are kept. The few chosen tickets travel to the large tables, so
    neither bookings nor passes are shuffled. They are stored first, so counting and sending them
    does not read the tables again.
    """
    shared_dir(tickets.sparkSession)
    t = tickets.where(F.col("passenger_id").isin(list(passenger_ids))).select("ticket_no", "book_ref", "passenger_id").checkpoint()
    booked = bookings.select("book_ref").join(bounded_broadcast(t), "book_ref").checkpoint()
    bp = boarding_passes.where(F.col("boarding_no") < below).select("ticket_no", "boarding_no", "seat_no")
    seat_numbers = bounded_broadcast(seats.select("seat_no"))
    return (
        bp.join(bounded_broadcast(booked), "ticket_no")
        .join(seat_numbers, "seat_no")
        .select("boarding_no", "passenger_id")
    )


def first_common_ticket(tickets: DataFrame, boarding_passes: DataFrame) -> DataFrame:
    """Smallest ticket number present in both tables; no row when there is none."""
    boarded = boarding_passes.select("ticket_no").distinct()
    return (
        tickets.select("ticket_no")
        .join(boarded, "ticket_no", "left_semi")
        .agg(F.min("ticket_no").alias("ticket_no"))
        .where(F.col("ticket_no").isNotNull())
    )


def flights_per_status(flights: DataFrame) -> DataFrame:
    """Number of flights per status, most frequent first."""
    return (
        flights.groupBy("status")
        .agg(F.count(F.lit(1)).cast("bigint").alias("flight_count"))
        .orderBy(F.desc("flight_count"), F.asc("status"))
    )


def route_schedule(flights: DataFrame, airports: DataFrame, aircrafts: DataFrame, ticket_flights: DataFrame,
                   dep_city: str, arr_city: str) -> DataFrame:
    """Flights between two cities with aircraft model and mean leg price; flights without legs drop out."""
    cities = bounded_broadcast(airports.select("airport_code", "city"))
    dep = cities.where(F.col("city") == dep_city).select(F.col("airport_code").alias("departure_airport"))
    arr = cities.where(F.col("city") == arr_city).select(F.col("airport_code").alias("arrival_airport"))
    chosen = flights.join(dep, "departure_airport", "left_semi").join(arr, "arrival_airport", "left_semi")
    prices = ticket_flights.join(chosen.select("flight_id"), "flight_id", "left_semi").groupBy("flight_id").agg(
        money_mean("amount", "decimal(12,2)").alias("avg_price")
    )
    models = bounded_broadcast(aircrafts.select("aircraft_code", "model"))
    return (
        chosen.join(prices, "flight_id")
        .join(models, "aircraft_code")
        .select("flight_id", "flight_no", "scheduled_departure", "scheduled_arrival", "model", "avg_price")
        .orderBy("flight_id")
    )


def approx_route_passengers(flights: DataFrame, airports: DataFrame, tickets: DataFrame,
                            ticket_flights: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Approximate distinct passenger ids per directed city pair from mergeable HLL sketches.

    One sketch per flight is built with partial aggregation (the hot flight is summarised
    map-side like any other), the per-flight sketches — one small row each — meet the
    route labels, and the sketches of a route are unioned. With ``lg_config_k`` 16 the
    relative standard error is about 0.4%.
    """
    legs = ticket_flights.select("ticket_no", "flight_id").join(tickets.select("ticket_no", "passenger_id"), "ticket_no")
    per_flight = legs.groupBy("flight_id").agg(F.hll_sketch_agg("passenger_id", lg_config_k).alias("sketch"))
    return (
        per_flight.join(flight_routes(flights, airports), "flight_id")
        .groupBy("route")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_passengers"))
    )


def booking_curve(ticket_flights: DataFrame, tickets: DataFrame, bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Legs and revenue of each directed route, added up from the earliest bookings to the departure day.

    ``days_before`` is the number of calendar days from booking to departure. Legs without a known ticket,
    booking or flight, or without one of the two days, are left out. Legs are counted per flight and booking day
    before they meet the flights, so the running sums see one row per route and day.
    """
    per_day = (
        ticket_flights.select("ticket_no", "flight_id", "amount")
        .join(tickets.select("ticket_no", "book_ref"), "ticket_no")
        .join(bookings.select("book_ref", F.to_date("book_date").alias("booked_on")), "book_ref")
        .groupBy("flight_id", "booked_on")
        .agg(F.count(F.lit(1)).alias("legs"), F.sum("amount").alias("revenue"))
    )
    days = F.date_diff(F.to_date("scheduled_departure"), "booked_on")
    route = ["departure_airport", "arrival_airport"]
    so_far = Window.partitionBy(*route).orderBy(F.desc("days_before"))
    return (
        per_day.join(flights.select("flight_id", *route, "scheduled_departure"), "flight_id")
        .groupBy(*route, days.alias("days_before"))
        .agg(F.sum("legs").alias("legs_sold"), F.sum("revenue").alias("revenue"))
        .where("days_before IS NOT NULL")
        .select(
            *route,
            "days_before",
            "legs_sold",
            F.sum("legs_sold").over(so_far).alias("legs_so_far"),
            F.coalesce(F.sum("revenue").over(so_far), F.lit(0)).cast("decimal(18,2)").alias("revenue_so_far"),
        )
    )

"""Airline jobs: each reads the booking tables below ``data_dir`` and returns a DataFrame.

Every job has a DuckDB statement of the same result (``*_SQL``) over views named like the
tables; the tests run both and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators import airline as ops
from martflow.operators.relational import temp_view
from martflow.session import fresh_dir
from martflow.sinks import write_clustered, write_csv
from martflow.sinks.versioned import VersionedTable
from martflow.sources import read_table, scan_csv

# Default lookup values used by the parameterised jobs.
DEFAULT_SEAT = "1A"
DEFAULT_BOOKING_RANGE = ("2026-05-01 00:00:00", "2026-05-07 23:59:59")


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    tf, fl, se = _t(spark, data_dir, "ticket_flights", "flights", "seats")
    return ops.flight_occupancy(tf, fl, se)


# ----------------------------------------------------------------------------- occupancy

OCCUPANCY_CTE = """
occ AS (
  SELECT f.flight_id, f.flight_no, t.tickets, f.aircraft_code, s.seats,
         (t.tickets * 100) // s.seats AS occ_rate, f.scheduled_departure
  FROM (SELECT flight_id, count(*) AS tickets FROM ticket_flights GROUP BY flight_id) t
  JOIN flights f USING (flight_id)
  JOIN (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY aircraft_code) s USING (aircraft_code)
)"""

# Exact half-away-from-zero rounding of s / n to two places, for integral s and n > 0.
ROUND2_SQL = "CAST(sign({s}) * ((abs({s}) * 200 + {n}) // (2 * {n})) / 100.0 AS DECIMAL({p},2))"


def _round2(s: str, n: str, p: int) -> str:
    return ROUND2_SQL.format(s=s, n=n, p=p)


def flight_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight with tickets: ticket count, aircraft, seat count and truncated occupancy percent."""
    return _occupancy(spark, data_dir).drop("scheduled_departure")


FLIGHT_OCCUPANCY_SQL = f"""WITH {OCCUPANCY_CTE}
SELECT flight_id, flight_no, tickets, aircraft_code, seats, occ_rate FROM occ"""


def weekday_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean flight occupancy per departure weekday, fullest first."""
    return ops.weekday_occupancy(_occupancy(spark, data_dir))


WEEKDAY_OCCUPANCY_SQL = f"""WITH {OCCUPANCY_CTE}
SELECT dayname(scheduled_departure) AS weekday,
       {_round2('sum(occ_rate)', 'count(*)', 10)} AS avg_occupancy
FROM occ GROUP BY 1 ORDER BY 2 DESC, 1"""


def flights_by_occupancy(spark: SparkSession, data_dir: str, min_rate: int = 80) -> DataFrame:
    """Flights whose occupancy is at least ``min_rate`` percent."""
    return ops.flights_by_occupancy(_occupancy(spark, data_dir), min_rate)


FLIGHTS_BY_OCCUPANCY_SQL = f"""WITH {OCCUPANCY_CTE}
SELECT flight_id, tickets, seats, occ_rate FROM occ WHERE occ_rate >= 80"""


def occupancy_repricing(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Reprice legs by flight occupancy and publish the result as a new version of the leg table."""
    tf = read_table(spark, data_dir, "ticket_flights")
    repriced = ops.reprice_by_occupancy(tf, _occupancy(spark, data_dir))
    table = VersionedTable(target_dir or fresh_dir(spark, "ticket_flights_repriced"))
    table.write(repriced)
    return table.read(spark)


OCCUPANCY_REPRICING_SQL = f"""WITH {OCCUPANCY_CTE}
SELECT tf.ticket_no, tf.flight_id, tf.fare_conditions,
  CAST(CASE WHEN tf.fare_conditions IS NULL OR tf.fare_conditions = 'Business' THEN tf.amount
            WHEN o.occ_rate > 80 THEN round(tf.amount * 1.10, 2)
            WHEN o.occ_rate < 30 THEN round(tf.amount * 0.95, 2)
            ELSE tf.amount END AS DECIMAL(10,2)) AS amount
FROM ticket_flights tf LEFT JOIN occ o USING (flight_id)"""


def aircraft_seat_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with the seat count of its aircraft, NULL when unknown."""
    fl, se = _t(spark, data_dir, "flights", "seats")
    return ops.aircraft_seat_counts(fl, se)


AIRCRAFT_SEAT_COUNTS_SQL = """SELECT f.flight_id, f.aircraft_code, s.seats
FROM flights f LEFT JOIN (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY 1) s USING (aircraft_code)"""


# ----------------------------------------------------------------------------- seats


def aircraft_model_seats(spark: SparkSession, data_dir: str, name: str = "seats_per_aircraft") -> DataFrame:
    """Aircraft models with their number of seats, by way of a temporary table ``name`` for SQL.

    The table holds only aircraft that have seats. Its name is dropped when the query stands, also after a failure.
    """
    aircrafts, seats = _t(spark, data_dir, "aircrafts", "seats")
    counts = seats.groupBy("aircraft_code").agg(F.count(F.lit(1)).alias("seats_amount"))
    with temp_view(aircrafts.select("aircraft_code", "model").join(counts, "aircraft_code"), name):
        query = f"SELECT a.aircraft_code, a.model, s.seats_amount FROM {{aircrafts}} a LEFT JOIN {name} s USING (aircraft_code)"
        return spark.sql(query, aircrafts=aircrafts)


AIRCRAFT_MODEL_SEATS_SQL = """SELECT a.aircraft_code, a.model, s.seats_amount
FROM aircrafts a LEFT JOIN (SELECT aircraft_code, count(*) AS seats_amount FROM seats GROUP BY 1) s USING (aircraft_code)"""


def seat_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft: seat count, count and share of each fare class, and the sorted seat list."""
    return ops.seat_class_mix(read_table(spark, data_dir, "seats"))


SEAT_CLASS_MIX_SQL = f"""SELECT aircraft_code, count(*) AS total_seats,
  count(*) FILTER (WHERE fare_conditions = 'Business') AS business_seats,
  count(*) FILTER (WHERE fare_conditions = 'Comfort') AS comfort_seats,
  count(*) FILTER (WHERE fare_conditions = 'Economy') AS economy_seats,
  {_round2("count(*) FILTER (WHERE fare_conditions = 'Business') * 100", 'count(*)', 5)} AS business_pct,
  {_round2("count(*) FILTER (WHERE fare_conditions = 'Comfort') * 100", 'count(*)', 5)} AS comfort_pct,
  {_round2("count(*) FILTER (WHERE fare_conditions = 'Economy') * 100", 'count(*)', 5)} AS economy_pct,
  list_sort(list(seat_no)) AS seat_list
FROM seats GROUP BY aircraft_code"""


def aircraft_by_business_seats(spark: SparkSession, data_dir: str, above: int = 25) -> DataFrame:
    """Aircraft with more than ``above`` Business seats."""
    return ops.aircraft_by_class_size(read_table(spark, data_dir, "seats"), "Business", above)


AIRCRAFT_BY_BUSINESS_SEATS_SQL = """SELECT aircraft_code, count(*) FILTER (WHERE fare_conditions = 'Business') AS business_seats
FROM seats GROUP BY 1 HAVING count(*) FILTER (WHERE fare_conditions = 'Business') > 25"""


# ----------------------------------------------------------------------------- prices


def ticket_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: min, max, mean, range and exact median amount, and all amounts sorted."""
    return ops.ticket_price_stats(read_table(spark, data_dir, "ticket_flights"))


TICKET_PRICE_STATS_SQL = f"""SELECT flight_id, min(amount) AS min_amount, max(amount) AS max_amount,
  {_round2('sum(CAST(amount * 100 AS HUGEINT))', 'count(*) * 100', 12)} AS avg_amount,
  max(amount) - min(amount) AS amount_range,
  CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DOUBLE) AS median_amount,
  list_sort(list(amount)) AS amounts
FROM ticket_flights GROUP BY flight_id"""


def flight_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interpolated median ticket amount per flight."""
    return ops.flight_median_amount(read_table(spark, data_dir, "ticket_flights"))


FLIGHT_MEDIAN_AMOUNT_SQL = """SELECT flight_id, CAST(quantile_cont(CAST(amount AS DOUBLE), 0.5) AS DOUBLE) AS median_ticket_amount
FROM ticket_flights GROUP BY flight_id"""


def approx_flight_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median ticket amount per flight from a mergeable sketch."""
    return ops.approx_flight_price_median(read_table(spark, data_dir, "ticket_flights"))


def top_fare_class_per_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fare class with the highest revenue on each flight."""
    return ops.top_class_per_flight(read_table(spark, data_dir, "ticket_flights"))


TOP_FARE_CLASS_PER_FLIGHT_SQL = """SELECT flight_id, fare_conditions, revenue FROM (
  SELECT flight_id, fare_conditions, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue,
         row_number() OVER (PARTITION BY flight_id ORDER BY sum(amount) DESC, fare_conditions ASC NULLS LAST) AS rn
  FROM ticket_flights GROUP BY flight_id, fare_conditions) WHERE rn = 1"""


# ----------------------------------------------------------------------------- bookings


def monthly_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month number: booking count, sum, mean and sorted amounts."""
    return ops.monthly_bookings(read_table(spark, data_dir, "bookings"))


MONTHLY_BOOKINGS_SQL = f"""SELECT CAST(month(book_date) AS INTEGER) AS month, count(*) AS booking_count,
  CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_sum,
  {_round2('sum(CAST(total_amount * 100 AS HUGEINT))', 'count(*) * 100', 16)} AS avg_amount,
  list_sort(list(total_amount)) AS amounts
FROM bookings GROUP BY 1 ORDER BY 1"""


def best_booking_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar month with the highest booking total."""
    return ops.best_booking_month(read_table(spark, data_dir, "bookings"))


BEST_BOOKING_MONTH_SQL = """SELECT month_start, booking_sum, CAST(1 AS INTEGER) AS rank FROM (
  SELECT date_trunc('month', book_date)::TIMESTAMP AS month_start, CAST(sum(total_amount) AS DECIMAL(22,2)) AS booking_sum
  FROM bookings GROUP BY 1) ORDER BY booking_sum DESC, month_start LIMIT 1"""


def bookings_between_dates(spark: SparkSession, data_dir: str, lo: str = DEFAULT_BOOKING_RANGE[0],
                           hi: str = DEFAULT_BOOKING_RANGE[1]) -> DataFrame:
    """Bookings whose booking time lies in ``[lo, hi]``."""
    return ops.bookings_between(read_table(spark, data_dir, "bookings"), lo, hi)


BOOKINGS_BETWEEN_DATES_SQL = f"""SELECT * FROM bookings
WHERE book_date BETWEEN TIMESTAMP '{DEFAULT_BOOKING_RANGE[0]}' AND TIMESTAMP '{DEFAULT_BOOKING_RANGE[1]}'"""


# ----------------------------------------------------------------------------- airports and routes


def airport_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure airport: flights, distinct destinations and all destinations sorted."""
    return ops.airport_destinations(read_table(spark, data_dir, "flights"))


AIRPORT_DESTINATIONS_SQL = """SELECT departure_airport, count(*) AS flight_count,
  count(DISTINCT arrival_airport) AS destination_count, list_sort(list(arrival_airport)) AS destinations
FROM flights GROUP BY 1"""


def quiet_airports(spark: SparkSession, data_dir: str, below: int = 50) -> DataFrame:
    """Airports with fewer than ``below`` departing flights (at least one)."""
    ap, fl = _t(spark, data_dir, "airports", "flights")
    return ops.quiet_airports(ap, fl, below)


QUIET_AIRPORTS_SQL = """SELECT a.airport_code, a.airport_name, count(*) AS flight_count
FROM flights f JOIN airports a ON f.departure_airport = a.airport_code
GROUP BY 1, 2 HAVING count(*) < 50"""

ROUTE_CTE = """
routes AS (
  SELECT f.flight_id, concat(coalesce(d.city, ''), ' - ', coalesce(a.city, '')) AS route
  FROM flights f JOIN airports d ON f.departure_airport = d.airport_code
  JOIN airports a ON f.arrival_airport = a.airport_code
)"""


def route_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ticket price per directed city pair."""
    fl, ap, tf = _t(spark, data_dir, "flights", "airports", "ticket_flights")
    return ops.route_average_price(fl, ap, tf)


ROUTE_AVERAGE_PRICE_SQL = f"""WITH {ROUTE_CTE}
SELECT route, {_round2('sum(CAST(tf.amount * 100 AS HUGEINT))', 'count(*) * 100', 12)} AS avg_price
FROM ticket_flights tf JOIN routes USING (flight_id) GROUP BY route"""


def top_routes(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` city pairs with the most ticket legs."""
    fl, ap, tf = _t(spark, data_dir, "flights", "airports", "ticket_flights")
    return ops.top_routes(fl, ap, tf, k)


TOP_ROUTES_SQL = f"""WITH {ROUTE_CTE}
SELECT route, count(*) AS ticket_count FROM ticket_flights JOIN routes USING (flight_id)
GROUP BY route ORDER BY ticket_count DESC, route LIMIT 5"""


def busiest_city_pair(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """(departure city, arrival city): the city with the most departures and its most frequent destination city.

    Used as the default pair of the schedule export. Both lookups aggregate first and
    bring back one row each.
    """
    fl, ap = _t(spark, data_dir, "flights", "airports")
    cities = ap.select("airport_code", "city")
    dep = cities.select(F.col("airport_code").alias("departure_airport"), F.col("city").alias("dep_city"))
    arr = cities.select(F.col("airport_code").alias("arrival_airport"), F.col("city").alias("arr_city"))
    legs = fl.join(dep, "departure_airport").join(arr, "arrival_airport")
    top_dep = legs.groupBy("dep_city").count().orderBy(F.desc("count"), "dep_city").first()["dep_city"]
    top_arr = (
        legs.where(F.col("dep_city") == top_dep)
        .groupBy("arr_city")
        .count()
        .orderBy(F.desc("count"), "arr_city")
        .first()["arr_city"]
    )
    return top_dep, top_arr


def flight_schedule_csv_export(spark: SparkSession, data_dir: str, dep_city: str | None = None,
                               arr_city: str | None = None, target_dir: str | None = None) -> DataFrame:
    """Export flights between two cities (model and mean price) to CSV with a header; return the file's rows.

    Without cities, the busiest departure city and its most frequent destination city are used.
    """
    if dep_city is None or arr_city is None:
        dep_city, arr_city = busiest_city_pair(spark, data_dir)
    fl, ap, ac, tf = _t(spark, data_dir, "flights", "airports", "aircrafts", "ticket_flights")
    result = ops.route_schedule(fl, ap, ac, tf, dep_city, arr_city)
    path = target_dir or fresh_dir(spark, "flight_schedule_csv")
    write_csv(result, path)
    return scan_csv(spark, path, result.schema)


FLIGHT_SCHEDULE_CSV_EXPORT_SQL = f"""WITH legs AS (
  SELECT f.*, d.city AS dep_city, a.city AS arr_city FROM flights f
  JOIN airports d ON f.departure_airport = d.airport_code JOIN airports a ON f.arrival_airport = a.airport_code),
top_dep AS (SELECT dep_city FROM legs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
top_arr AS (SELECT arr_city FROM legs WHERE dep_city = (SELECT dep_city FROM top_dep) GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT l.flight_id, l.flight_no, l.scheduled_departure, l.scheduled_arrival, ac.model,
       {_round2('sum(CAST(tf.amount * 100 AS HUGEINT))', 'count(*) * 100', 12)} AS avg_price
FROM legs l JOIN ticket_flights tf USING (flight_id) JOIN aircrafts ac USING (aircraft_code)
WHERE l.dep_city = (SELECT dep_city FROM top_dep) AND l.arr_city = (SELECT arr_city FROM top_arr)
GROUP BY 1, 2, 3, 4, 5 ORDER BY 1"""


def hub_city(spark: SparkSession, data_dir: str) -> str:
    """City with the most departing flights."""
    return busiest_city_pair(spark, data_dir)[0]


def departures_from_city(spark: SparkSession, data_dir: str, city: str | None = None) -> DataFrame:
    """All flight and airport columns for flights leaving any airport of ``city`` (default: the busiest city)."""
    fl, ap = _t(spark, data_dir, "flights", "airports")
    return ops.departures_from_city(fl, ap, city if city is not None else hub_city(spark, data_dir))


DEPARTURES_FROM_CITY_SQL = """WITH legs AS (
  SELECT d.city AS dep_city FROM flights f JOIN airports d ON f.departure_airport = d.airport_code
  JOIN airports a ON f.arrival_airport = a.airport_code),
top_dep AS (SELECT dep_city FROM legs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT f.*, a.airport_name, a.city, a.country FROM flights f JOIN airports a ON f.departure_airport = a.airport_code
WHERE a.city = (SELECT dep_city FROM top_dep)"""


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket count, sum and mean by fare, month and airport name over all eight grouping sets."""
    fl, tf, ap = _t(spark, data_dir, "flights", "ticket_flights", "airports")
    return ops.sales_cube(fl, tf, ap)


SALES_CUBE_SQL = f"""SELECT tf.fare_conditions, CAST(month(f.scheduled_departure) AS INTEGER) AS month, a.airport_name,
  CAST(grouping(tf.fare_conditions, month(f.scheduled_departure), a.airport_name) AS INTEGER) AS grouping_id,
  count(*) AS ticket_count, CAST(sum(tf.amount) AS DECIMAL(22,2)) AS total_amount,
  {_round2('sum(CAST(tf.amount * 100 AS HUGEINT))', 'count(*) * 100', 16)} AS avg_amount
FROM ticket_flights tf JOIN flights f USING (flight_id) JOIN airports a ON f.departure_airport = a.airport_code
GROUP BY CUBE (tf.fare_conditions, month(f.scheduled_departure), a.airport_name)"""


# ----------------------------------------------------------------------------- delays


DELAY_US = "(epoch_us(actual_departure) - epoch_us(scheduled_departure))"


def airport_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per departure airport: min, max and mean departure delay in seconds and departed count."""
    return ops.airport_delay_stats(read_table(spark, data_dir, "flights"))


AIRPORT_DELAY_STATS_SQL = f"""SELECT departure_airport, min({DELAY_US}) / 1e6 AS min_delay, max({DELAY_US}) / 1e6 AS max_delay,
  CASE WHEN count(actual_departure) > 0 THEN {_round2(f'sum({DELAY_US})', 'count(actual_departure) * 1000000', 14)} END AS avg_delay,
  count(actual_departure) AS delay_count
FROM flights GROUP BY 1"""


def hub_airport(spark: SparkSession, data_dir: str) -> str:
    """Airport code with the most departing flights (ties by code)."""
    fl = read_table(spark, data_dir, "flights")
    return fl.groupBy("departure_airport").count().orderBy(F.desc("count"), "departure_airport").first()[0]


def delay_stats_json(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """JSON object of delay statistics for one airport (default: the busiest airport)."""
    fl = read_table(spark, data_dir, "flights")
    return ops.delay_stats_json(fl, code if code is not None else hub_airport(spark, data_dir))


def delays_above_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose departure delay exceeds the mean delay of departed flights."""
    return ops.delays_above_average(read_table(spark, data_dir, "flights"))


DELAYS_ABOVE_AVERAGE_SQL = f"""WITH d AS (SELECT flight_id, flight_no, {DELAY_US} AS us FROM flights WHERE actual_departure IS NOT NULL),
m AS (SELECT {_round2('sum(us)', 'count(*) * 1000000', 14)} AS mean_delay FROM d)
SELECT flight_id, flight_no, us / 1e6 AS delay_sec, mean_delay FROM d, m WHERE us / 1e6 > mean_delay"""


def flights_above_average_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose ticket count exceeds the mean ticket count of flights with tickets."""
    fl, tf = _t(spark, data_dir, "flights", "ticket_flights")
    return ops.flights_above_average_sales(fl, tf)


FLIGHTS_ABOVE_AVERAGE_SALES_SQL = f"""WITH c AS (SELECT flight_id, count(*) AS ticket_count FROM ticket_flights GROUP BY 1),
m AS (SELECT {_round2('sum(ticket_count)', 'count(*)', 14)} AS mean_tickets FROM c)
SELECT c.flight_id, f.flight_no, c.ticket_count, m.mean_tickets FROM c JOIN flights f USING (flight_id), m
WHERE c.ticket_count > m.mean_tickets"""


def flight_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scheduled duration of every flight as an interval and in seconds."""
    return ops.flight_durations(read_table(spark, data_dir, "flights"))


FLIGHT_DURATIONS_SQL = """SELECT flight_id, flight_no, scheduled_arrival - scheduled_departure AS duration,
  (epoch_us(scheduled_arrival) - epoch_us(scheduled_departure)) / 1e6 AS duration_sec FROM flights"""


# ----------------------------------------------------------------------------- passengers and lookups


def top_passengers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` passenger names with the most flight legs; namesakes merge."""
    t, tf = _t(spark, data_dir, "tickets", "ticket_flights")
    return ops.top_passengers(t, tf, k)


TOP_PASSENGERS_SQL = """SELECT passenger_name, count(*) AS flights_cnt FROM ticket_flights JOIN tickets USING (ticket_no)
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def seat_lookup(spark: SparkSession, data_dir: str, seat_no: str = DEFAULT_SEAT) -> DataFrame:
    """All boarding passes for one seat number."""
    return ops.seat_lookup(read_table(spark, data_dir, "boarding_passes"), seat_no)


SEAT_LOOKUP_SQL = f"SELECT * FROM boarding_passes WHERE seat_no = '{DEFAULT_SEAT}'"


def clustered_boarding_passes(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rewrite boarding passes range-partitioned and sorted by seat and ticket number; return the table read back.

    Each output file then covers a narrow seat range and its row groups carry tight
    min/max statistics, so a seat lookup on the rewritten table skips most files and
    row groups.
    """
    path = target_dir or fresh_dir(spark, "boarding_passes_by_seat")
    write_clustered(read_table(spark, data_dir, "boarding_passes"), path, ["seat_no", "ticket_no"])
    return spark.read.parquet(path)


CLUSTERED_BOARDING_PASSES_SQL = "SELECT * FROM boarding_passes"


def sample_passenger_ids(spark: SparkSession, data_dir: str, n: int = 5) -> list[str]:
    """Passenger ids of the ``n`` smallest ticket numbers that have a boarding pass (a lookup list)."""
    t, bp = _t(spark, data_dir, "tickets", "boarding_passes")
    rows = (
        t.join(bp.select("ticket_no"), "ticket_no", "left_semi")
        .orderBy("ticket_no")
        .select("passenger_id")
        .limit(n)
        .collect()
    )
    return [r[0] for r in rows]


def boarding_lookup(spark: SparkSession, data_dir: str, passenger_ids: list[str] | None = None,
                    below: int = 100) -> DataFrame:
    """Boarding numbers and passenger ids for given passengers with boarding number below ``below``."""
    ids = passenger_ids if passenger_ids is not None else sample_passenger_ids(spark, data_dir)
    bp, t, se, bk = _t(spark, data_dir, "boarding_passes", "tickets", "seats", "bookings")
    return ops.boarding_lookup(bp, t, se, bk, ids, below)


BOARDING_LOOKUP_SQL = """WITH ids AS (
  SELECT passenger_id FROM tickets WHERE ticket_no IN (SELECT ticket_no FROM boarding_passes) ORDER BY ticket_no LIMIT 5)
SELECT bp.boarding_no, t.passenger_id FROM boarding_passes bp JOIN tickets t USING (ticket_no)
JOIN seats s ON bp.seat_no = s.seat_no JOIN bookings b ON t.book_ref = b.book_ref
WHERE t.passenger_id IN (SELECT passenger_id FROM ids) AND bp.boarding_no < 100"""


def first_boarded_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """The smallest ticket number that also has a boarding pass."""
    t, bp = _t(spark, data_dir, "tickets", "boarding_passes")
    return ops.first_common_ticket(t, bp)


FIRST_BOARDED_TICKET_SQL = """SELECT min(ticket_no) AS ticket_no FROM tickets WHERE ticket_no IN (SELECT ticket_no FROM boarding_passes)
HAVING min(ticket_no) IS NOT NULL"""


def flights_per_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of flights per status, most frequent first."""
    return ops.flights_per_status(read_table(spark, data_dir, "flights"))


FLIGHTS_PER_STATUS_SQL = "SELECT status, count(*) AS flight_count FROM flights GROUP BY 1 ORDER BY 2 DESC, 1"


def approx_route_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct passengers per directed city pair."""
    fl, ap, t, tf = _t(spark, data_dir, "flights", "airports", "tickets", "ticket_flights")
    return ops.approx_route_passengers(fl, ap, t, tf)


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How tickets and revenue of each route build up as departure comes closer."""
    return ops.booking_curve(*_t(spark, data_dir, "ticket_flights", "tickets", "bookings", "flights"))


BOOKING_CURVE_SQL = """WITH d AS (
  SELECT departure_airport, arrival_airport, date_diff('day', CAST(book_date AS DATE), CAST(scheduled_departure AS DATE)) AS days_before,
    count(*) AS legs_sold, sum(amount) AS revenue
  FROM ticket_flights JOIN tickets USING (ticket_no) JOIN bookings USING (book_ref) JOIN flights USING (flight_id)
  GROUP BY 1, 2, 3 HAVING days_before IS NOT NULL)
SELECT departure_airport, arrival_airport, days_before, legs_sold, sum(legs_sold) OVER w AS legs_so_far,
  coalesce(sum(revenue) OVER w, 0) AS revenue_so_far
FROM d WINDOW w AS (PARTITION BY departure_airport, arrival_airport ORDER BY days_before DESC)"""

"""SQL-callable airline functions for analysts working in Spark SQL.

:func:`register_airline_functions` names the airline tables of a data folder as temporary
views and defines two temporary SQL functions over them:

* ``delay_stats_json(code)`` – a scalar function returning the JSON delay statistics of one
  departure airport (three nulls and ``delay_count`` 0 for an airport without departures);
* ``flights_by_occupancy(min_rate)`` – a table function returning the flights whose
  truncated occupancy percentage is at least ``min_rate``.

Both are plain SQL bodies, so Catalyst plans them like any other query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martflow.sources import read_table

VIEWS = ["flights", "ticket_flights", "seats"]

DELAY_STATS_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION delay_stats_json(code STRING) RETURNS STRING RETURN (
  SELECT to_json(named_struct(
      'min_delay', CAST(round(min(d) / 1000000D, 2) AS DECIMAL(14,2)),
      'max_delay', CAST(round(max(d) / 1000000D, 2) AS DECIMAL(14,2)),
      'avg_delay', CASE WHEN count(d) > 0 THEN CAST(
          sign(sum(d)) * ((abs(CAST(sum(d) AS DECIMAL(38,0))) * 200 + count(d) * 1000000) div (2 * count(d) * 1000000))
          / 100 AS DECIMAL(14,2)) END,
      'delay_count', count(d)),
    map('ignoreNullFields', 'false'))
  FROM (SELECT timestampdiff(MICROSECOND, scheduled_departure, actual_departure) AS d
        FROM flights WHERE departure_airport = code AND actual_departure IS NOT NULL))
"""

OCCUPANCY_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION flights_by_occupancy(min_rate BIGINT)
RETURNS TABLE (flight_id BIGINT, tickets BIGINT, seats BIGINT, occ_rate BIGINT) RETURN
  SELECT t.flight_id, t.tickets, s.seats, t.tickets * 100 div s.seats AS occ_rate
  FROM (SELECT flight_id, count(*) AS tickets FROM ticket_flights GROUP BY flight_id) t
  JOIN flights f ON f.flight_id = t.flight_id
  JOIN (SELECT aircraft_code, count(*) AS seats FROM seats GROUP BY aircraft_code) s ON s.aircraft_code = f.aircraft_code
  WHERE t.tickets * 100 div s.seats >= min_rate
"""


def register_airline_functions(spark: SparkSession, data_dir: str) -> None:
    """Create the temporary views and SQL functions described above in this session."""
    for name in VIEWS:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    spark.sql(DELAY_STATS_FUNCTION)
    spark.sql(OCCUPANCY_FUNCTION)

"""Integrity audit of the airline tables: key, foreign-key and not-null rules in one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.quality import all_key_violations, check_row_constraints
from martflow.sources import read_table

PRIMARY_KEYS = [
    ("pk_flights", "flights", ["flight_id"]),
    ("pk_bookings", "bookings", ["book_ref"]),
    ("pk_tickets", "tickets", ["ticket_no"]),
    ("pk_ticket_flights", "ticket_flights", ["ticket_no", "flight_id"]),
    ("pk_boarding_passes", "boarding_passes", ["ticket_no", "flight_id"]),
    ("pk_seats", "seats", ["aircraft_code", "seat_no"]),
]

# (rule, child table, child key, parent table, parent key)
FOREIGN_KEYS = [
    ("fk_tickets_bookings", "tickets", ["book_ref"], "bookings", ["book_ref"]),
    ("fk_ticket_flights_tickets", "ticket_flights", ["ticket_no"], "tickets", ["ticket_no"]),
    ("fk_ticket_flights_flights", "ticket_flights", ["flight_id"], "flights", ["flight_id"]),
    ("fk_boarding_passes_ticket_flights", "boarding_passes", ["ticket_no", "flight_id"], "ticket_flights",
     ["ticket_no", "flight_id"]),
    ("fk_flights_aircrafts", "flights", ["aircraft_code"], "aircrafts", ["aircraft_code"]),
    ("fk_flights_departure_airport", "flights", ["departure_airport"], "airports", ["airport_code"]),
    ("fk_flights_arrival_airport", "flights", ["arrival_airport"], "airports", ["airport_code"]),
]


def airline_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows breaking each key, foreign-key and not-null rule: (rule, violations)."""
    names = dict.fromkeys([t for _, t, _ in PRIMARY_KEYS] + [t for _, child, _, parent, _ in FOREIGN_KEYS for t in (child, parent)])
    tables = {name: read_table(spark, data_dir, name) for name in names}
    fares = check_row_constraints(tables["ticket_flights"], {"nn_ticket_flights_fare": F.col("fare_conditions").isNotNull()})
    return all_key_violations(tables, PRIMARY_KEYS, FOREIGN_KEYS).unionByName(fares)


def _pk_sql(rule: str, table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    nulls = " OR ".join(f"{c} IS NULL" for c in keys)
    return (f"SELECT '{rule}' AS rule, coalesce(sum(CASE WHEN n > 1 OR has_null THEN n END), 0) AS violations FROM "
            f"(SELECT {k}, count(*) AS n, bool_or({nulls}) AS has_null FROM {table} GROUP BY {k})")


def _fk_sql(rule: str, child: str, ck: list[str], parent: str, pk: list[str]) -> str:
    on = " AND ".join(f"c.{a} = p.{b}" for a, b in zip(ck, pk))
    nn = " AND ".join(f"c.{a} IS NOT NULL" for a in ck)
    return (f"SELECT '{rule}', count(*) FROM {child} c WHERE {nn} AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE {on})")


AIRLINE_INTEGRITY_AUDIT_SQL = "\nUNION ALL\n".join(
    [_pk_sql(*r) for r in PRIMARY_KEYS]
    + [_fk_sql(*r) for r in FOREIGN_KEYS]
    + ["SELECT 'nn_ticket_flights_fare', count(*) FROM ticket_flights WHERE fare_conditions IS NULL"]
)

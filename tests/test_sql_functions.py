"""The SQL functions agree with the DataFrame jobs."""

from __future__ import annotations

import json

from martflow.plans import airline
from martflow.plans.sql_functions import register_airline_functions


def test_delay_stats_function_matches_job(spark, sf_dir):
    register_airline_functions(spark, sf_dir)
    hub = airline.hub_airport(spark, sf_dir)
    by_sql = spark.sql(f"SELECT delay_stats_json('{hub}') AS s").first().s
    by_job = airline.delay_stats_json(spark, sf_dir, hub).first().stats
    assert json.loads(by_sql) == json.loads(by_job)
    unknown = json.loads(spark.sql("SELECT delay_stats_json('???') AS s").first().s)
    assert unknown == {"min_delay": None, "max_delay": None, "avg_delay": None, "delay_count": 0}


def test_occupancy_table_function_matches_job(spark, sf_dir):
    register_airline_functions(spark, sf_dir)
    by_sql = sorted(tuple(r) for r in spark.sql("SELECT * FROM flights_by_occupancy(80)").collect())
    by_job = sorted(tuple(r) for r in airline.flights_by_occupancy(spark, sf_dir, 80).collect())
    assert by_sql == by_job and by_sql

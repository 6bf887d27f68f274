"""Promo-code jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import promos as ops
from martflow.operators.warehouse import assign_surrogate_keys, insert_ignore_conflicts
from martflow.session import fresh_dir
from martflow.sinks.tables import create_table_if_absent, insert_columns
from martflow.sinks.versioned import VersionedTable
from martflow.sources import read_table

# Day the validity reports and the expiry update are evaluated on by default: the
# snapshot day of the booking and promotion data.
DEFAULT_AS_OF = "2026-08-20"


def _promos(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "promocodes")


def discount_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, min and max discount, and limited codes per discount band."""
    return ops.discount_band_stats(_promos(spark, data_dir))


DISCOUNT_BAND_STATS_SQL = """SELECT CASE WHEN discount_percent BETWEEN 1 AND 20 THEN '1-20' WHEN discount_percent BETWEEN 21 AND 40 THEN '21-40'
  WHEN discount_percent BETWEEN 41 AND 60 THEN '41-60' ELSE 'other' END AS band,
  count(*) AS code_count, min(discount_percent) AS min_discount, max(discount_percent) AS max_discount,
  count(max_uses) AS limited_count
FROM promocodes GROUP BY 1"""


def promo_validity_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean discount and limited codes per validity state on ``as_of``."""
    return ops.promo_validity_stats(_promos(spark, data_dir), as_of)


PROMO_VALIDITY_STATS_SQL = f"""WITH s AS (SELECT *, CASE
    WHEN valid_from < DATE '{DEFAULT_AS_OF}' AND valid_to > DATE '{DEFAULT_AS_OF}' THEN 'active'
    WHEN valid_to < DATE '{DEFAULT_AS_OF}' THEN 'expired'
    WHEN valid_from > DATE '{DEFAULT_AS_OF}' THEN 'not_started' ELSE 'undefined' END AS state FROM promocodes)
SELECT state, count(*) AS code_count,
  CASE WHEN count(discount_percent) > 0 THEN CAST(sign(sum(discount_percent)) * ((abs(sum(discount_percent)) * 200
    + count(discount_percent)) // (2 * count(discount_percent))) / 100.0 AS DECIMAL(10,2)) END AS avg_discount,
  count(max_uses) AS limited_count
FROM s GROUP BY 1"""


def deactivate_expired_promocodes(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                                  target_dir: str | None = None) -> DataFrame:
    """Set is_active to 0 for codes that ended before ``as_of``; publish as a new table version."""
    table = VersionedTable(target_dir or fresh_dir(spark, "promocodes"))
    table.write(ops.deactivate_expired(_promos(spark, data_dir), as_of))
    return table.read(spark)


DEACTIVATE_EXPIRED_PROMOCODES_SQL = f"""SELECT promo_id, code, discount_percent, valid_from, valid_to, max_uses, used_count,
  CASE WHEN valid_to < DATE '{DEFAULT_AS_OF}' THEN 0 ELSE is_active END AS is_active, created_by FROM promocodes"""


def delete_exhausted_promocodes(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Remove codes whose uses reached their limit; publish as a new table version."""
    table = VersionedTable(target_dir or fresh_dir(spark, "promocodes"))
    table.write(ops.delete_exhausted(_promos(spark, data_dir)))
    return table.read(spark)


DELETE_EXHAUSTED_PROMOCODES_SQL = "SELECT * FROM promocodes WHERE NOT coalesce(used_count >= max_uses, false)"


# What the table itself fills in when a registration leaves it out.
REGISTRY = """promo_id BIGINT, code STRING, discount_percent INT, valid_from DATE, valid_to DATE, max_uses INT,
    used_count INT DEFAULT 0, is_active INT DEFAULT 1, created_by BIGINT"""
GIVEN = ["code", "discount_percent", "valid_from", "valid_to", "max_uses", "created_by"]


def promocode_registration(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Insert promo codes into a table that fills omitted columns; refuse those that break its rules.

    A discount must be 1 to 100 and a use limit above 0, if given. A code that is registered already, or a
    second time in the batch, is left out, so repeated runs change nothing. Codes start unused and active, with new ids.
    """
    path = target_dir or fresh_dir(spark, "promocode_registry")
    # the same folder is the same table in every session
    table = f"promocodes_{hashlib.md5(path.encode()).hexdigest()[:12]}"
    create_table_if_absent(spark, table, REGISTRY, path)
    registered = spark.table(table)
    new = insert_ignore_conflicts(ops.acceptable(_promos(spark, data_dir)), registered, ["code"], ["promo_id"]).select(GIVEN)
    ids = assign_surrogate_keys(new, "code", registered, "promo_id")
    insert_columns(ids.join(new, "code"), table)
    return spark.table(table)


PROMOCODE_REGISTRATION_SQL = """SELECT row_number() OVER (ORDER BY code) AS promo_id, code, discount_percent, valid_from, valid_to, max_uses,
  0 AS used_count, 1 AS is_active, created_by
FROM (SELECT *, row_number() OVER (PARTITION BY code ORDER BY promo_id) AS version FROM promocodes
  WHERE coalesce(discount_percent BETWEEN 1 AND 100, true) AND coalesce(max_uses > 0, true)) WHERE version = 1"""

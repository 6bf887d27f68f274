"""Shop-user jobs over the raw ``shop_users`` export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import users as ops
from martflow.operators.relational import global_stats
from martflow.session import fresh_dir
from martflow.sinks.append_log import AppendLog
from martflow.sinks.versioned import VersionedTable
from martflow.sources import read_table

# DuckDB: age text as an integer, NULL unless it is digits with an optional all-zero fraction.
AGE_SQL = (
    "CASE WHEN regexp_matches(trim(age), '^[+-]?[0-9]+(\\.0*)?$') "
    "THEN TRY_CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
)


def _users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_users")


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of user rows per e-mail domain, most frequent first."""
    return ops.email_domain_counts(_users(spark, data_dir))


EMAIL_DOMAIN_COUNTS_SQL = """SELECT CASE WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) END AS domain,
  count(*) AS user_count FROM shop_users GROUP BY 1"""


def users_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of user rows per country (NULL included)."""
    return ops.value_counts(_users(spark, data_dir), "country", "user_count")


USERS_PER_COUNTRY_SQL = "SELECT country, count(*) AS user_count FROM shop_users GROUP BY 1"


def user_column_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables for city, country and gender in one pass."""
    return ops.column_frequencies(_users(spark, data_dir), ["city", "country", "gender"])


USER_COLUMN_FREQUENCIES_SQL = """SELECT 'city' AS column_name, city AS value, count(*) AS count FROM shop_users GROUP BY 2
UNION ALL SELECT 'country', country, count(*) FROM shop_users GROUP BY 2
UNION ALL SELECT 'gender', gender, count(*) FROM shop_users GROUP BY 2"""


def age_band_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users and mean age per age band (all four bands)."""
    return ops.age_band_stats(_users(spark, data_dir))


AGE_BAND_STATS_SQL = f"""WITH a AS (SELECT user_id, {AGE_SQL} AS age FROM shop_users),
b AS (SELECT user_id, age, CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
  WHEN age BETWEEN 36 AND 50 THEN '36-50' WHEN age >= 51 THEN '51+' END AS band FROM a),
s AS (SELECT band, count(user_id) AS user_count, sum(age) AS age_sum, count(age) AS age_n FROM b WHERE band IS NOT NULL GROUP BY 1),
bands AS (SELECT * FROM (VALUES ('18-25'), ('26-35'), ('36-50'), ('51+')) t(band))
SELECT bands.band, coalesce(s.user_count, 0) AS user_count,
  CASE WHEN age_n > 0 THEN CAST(sign(age_sum) * ((abs(age_sum) * 200 + age_n) // (2 * age_n)) / 100.0 AS DECIMAL(10,2)) END AS avg_age
FROM bands LEFT JOIN s USING (band)"""


def mean_age_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean user age per city."""
    return ops.mean_age_per_city(_users(spark, data_dir))


MEAN_AGE_PER_CITY_SQL = f"""SELECT city, avg({AGE_SQL}) AS avg_age FROM shop_users GROUP BY 1 HAVING count({AGE_SQL}) > 0"""


def active_user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows flagged active."""
    return ops.active_user_count(_users(spark, data_dir))


ACTIVE_USER_COUNT_SQL = "SELECT count(*) FILTER (WHERE is_active) AS active_users FROM shop_users"


def users_in_age_range_sorted(spark: SparkSession, data_dir: str, gt: int = 30, lt: int = 40) -> DataFrame:
    """Users strictly inside an age range, youngest first."""
    return ops.users_in_age_range(_users(spark, data_dir), gt, lt)


USERS_IN_AGE_RANGE_SORTED_SQL = f"""SELECT user_id, name, {AGE_SQL} AS age, exported_at FROM shop_users
WHERE {AGE_SQL} > 30 AND {AGE_SQL} < 40"""


def oldest_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and age of the oldest user."""
    return ops.oldest_user(_users(spark, data_dir))


OLDEST_USER_SQL = f"""SELECT name, {AGE_SQL} AS age FROM shop_users
ORDER BY {AGE_SQL} DESC NULLS LAST, user_id ASC NULLS LAST, exported_at ASC NULLS LAST LIMIT 1"""


def users_by_gender_ip_prefix(spark: SparkSession, data_dir: str, gender: str = "F", prefix: str = "1") -> DataFrame:
    """Users of one gender whose IP address starts with a text prefix."""
    return ops.users_by_gender_ip_prefix(_users(spark, data_dir), gender, prefix)


USERS_BY_GENDER_IP_PREFIX_SQL = """SELECT user_id, email, ip_address FROM shop_users WHERE gender = 'F' AND starts_with(ip_address, '1')"""


def seeded_user_age(spark: SparkSession, data_dir: str, lo: int = 18, hi: int = 65, seed: int = 0) -> DataFrame:
    """A repeatable uniform random age per user row."""
    return ops.seeded_user_age(_users(spark, data_dir), lo, hi, seed)


def latest_user_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent exported row of each user id."""
    return ops.latest_user_record(_users(spark, data_dir))


# Among rows of one user exported at the same moment the greatest remaining values win.
LATEST_USER_RECORD_SQL = """SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, name DESC NULLS LAST,
    surname DESC NULLS LAST, age DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    card_number DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, gender DESC NULLS LAST,
    ip_address DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM shop_users WHERE user_id IS NOT NULL)
WHERE rn = 1"""


def user_dimension_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate raw users, store rejected rows with reasons, write one row per user id (the first exported)."""
    root = target_dir or fresh_dir(spark, "user_dimension")
    dim, rejected = ops.user_dimension(_users(spark, data_dir))
    AppendLog(f"{root}/rejects").append(rejected)
    table = VersionedTable(f"{root}/users")
    table.write(dim)
    return table.read(spark).select("user_id", "name", "surname", "age", "email", "phone")


USER_VALID_SQL = f"""user_id IS NOT NULL AND length(user_id) <= 20 AND name IS NOT NULL AND surname IS NOT NULL
  AND email IS NOT NULL AND phone IS NOT NULL AND {AGE_SQL} IS NOT NULL"""

# Among valid rows of one user exported at the same moment the smallest remaining values win.
USER_FIRST_ORDER_SQL = (f"exported_at, name, surname, {AGE_SQL}, email, phone, card_number NULLS FIRST")

USER_DIMENSION_LOAD_SQL = f"""SELECT user_id, name, surname, age, email, phone FROM (
  SELECT user_id, name, surname, {AGE_SQL} AS age, email, phone,
    row_number() OVER (PARTITION BY user_id ORDER BY {USER_FIRST_ORDER_SQL}) AS rn
  FROM shop_users WHERE {USER_VALID_SQL}) WHERE rn = 1"""


def card_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per card number with the user who first claimed it."""
    return ops.card_dimension(_users(spark, data_dir))


CARD_DIMENSION_LOAD_SQL = f"""SELECT card_number, user_id FROM (
  SELECT card_number, user_id, row_number() OVER (PARTITION BY card_number ORDER BY exported_at, user_id) AS rn
  FROM shop_users WHERE {USER_VALID_SQL} AND card_number IS NOT NULL) WHERE rn = 1"""


def user_age_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table minimum, maximum and mean of the parsed user age (rows without an age are skipped)."""
    aged = ops.with_age(_users(spark, data_dir))
    return global_stats(aged, "age_int").selectExpr("min AS min_age", "max AS max_age", "mean AS avg_age")


USER_AGE_STATS_SQL = f"SELECT min({AGE_SQL}) AS min_age, max({AGE_SQL}) AS max_age, avg({AGE_SQL}) AS avg_age FROM shop_users"


def user_history_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Add an export to the stored ones and replace the history of all users; return it.

    Below the target folder, ``exports`` keeps every different row ever exported, so a late export finds its place
    between earlier ones. Loading the same rows again changes nothing.
    """
    root = target_dir or fresh_dir(spark, "user_history")
    exports, history = AppendLog(f"{root}/exports"), VersionedTable(f"{root}/history")
    rows = _users(spark, data_dir)
    exports.append(rows.subtract(exports.read(spark)) if exports.runs(spark) else rows.distinct())
    history.write(ops.user_versions(exports.read(spark)))
    return history.read(spark)


_USER_FIELDS = ("name", "surname", "age", "email", "phone", "card_number", "city", "country", "gender", "ip_address", "is_active")
USER_HISTORY_LOAD_SQL = f"""WITH states AS (
  SELECT * FROM shop_users
  QUALIFY row_number() OVER (PARTITION BY user_id, exported_at ORDER BY {", ".join(f"{c} NULLS FIRST" for c in _USER_FIELDS)}) = 1),
begins AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY user_id ORDER BY exported_at NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in _USER_FIELDS)})
SELECT user_id, row_number() OVER w AS version, {", ".join(_USER_FIELDS)}, exported_at AS valid_from, lead(exported_at) OVER w AS valid_to
FROM begins WINDOW w AS (PARTITION BY user_id ORDER BY exported_at NULLS FIRST)"""

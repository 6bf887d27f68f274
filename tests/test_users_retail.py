"""Shop-user and order-line jobs against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from martflow.plans import retail, users
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    (users.email_domain_counts, users.EMAIL_DOMAIN_COUNTS_SQL, "domain string, user_count bigint"),
    (users.users_per_country, users.USERS_PER_COUNTRY_SQL, "country string, user_count bigint"),
    (users.user_column_frequencies, users.USER_COLUMN_FREQUENCIES_SQL, "column_name string, value string, count bigint"),
    (users.age_band_stats, users.AGE_BAND_STATS_SQL, "band string, user_count bigint, avg_age decimal(10,2)"),
    (users.mean_age_per_city, users.MEAN_AGE_PER_CITY_SQL, "city string, avg_age double"),
    (users.active_user_count, users.ACTIVE_USER_COUNT_SQL, "active_users bigint"),
    (users.users_in_age_range_sorted, users.USERS_IN_AGE_RANGE_SORTED_SQL,
     "user_id string, name string, age int, exported_at timestamp_ntz"),
    (users.oldest_user, users.OLDEST_USER_SQL, "name string, age int"),
    (users.users_by_gender_ip_prefix, users.USERS_BY_GENDER_IP_PREFIX_SQL, "user_id string, email string, ip_address string"),
    (users.latest_user_record, users.LATEST_USER_RECORD_SQL,
     "user_id string, name string, surname string, age string, email string, phone string, card_number string, "
     "city string, country string, gender string, ip_address string, is_active boolean, exported_at timestamp_ntz"),
    (users.user_dimension_load, users.USER_DIMENSION_LOAD_SQL,
     "user_id string, name string, surname string, age int, email string, phone string"),
    (users.card_dimension_load, users.CARD_DIMENSION_LOAD_SQL, "card_number string, user_id string"),
    (retail.validate_order_lines, retail.VALIDATE_ORDER_LINES_SQL,
     "source_file string, line_no int, is_valid boolean, reasons array<string>, quantity int, "
     "price_per_unit decimal(18,2), total_price decimal(18,2)"),
    (users.user_history_load, users.USER_HISTORY_LOAD_SQL,
     "user_id string, version bigint, name string, surname string, age string, email string, phone string, card_number string, "
     "city string, country string, gender string, ip_address string, is_active boolean, valid_from timestamp_ntz, valid_to timestamp_ntz"),
    (retail.rows_per_order_file, retail.ROWS_PER_ORDER_FILE_SQL, "source_file string, line_count bigint"),
    (retail.order_key_audit, retail.ORDER_KEY_AUDIT_SQL, "kind string, value string, count bigint"),
    (retail.product_dimension_load, retail.PRODUCT_DIMENSION_LOAD_SQL, "product_id bigint, product_name string"),
    (retail.order_fact_load, retail.ORDER_FACT_LOAD_SQL,
     "order_id string, product_name string, quantity int, price_per_unit decimal(18,2), total_price decimal(18,2), "
     "product_id bigint, source_file string, line_no int"),
    (retail.split_product_attributes, retail.SPLIT_PRODUCT_ATTRIBUTES_SQL, "product_id bigint, product_name string"),
    (retail.order_file_inbox_ingest, retail.ORDER_FILE_INBOX_INGEST_SQL,
     "source_file string, line_no int, order_id string, product_name string, quantity string, "
     "price_per_unit string, total_price string, card_number string, user_id string"),
    (retail.incremental_order_load, retail.INCREMENTAL_ORDER_LOAD_SQL,
     "order_id string, source_file string, line_no int, batch_no bigint"),
    (retail.retail_order_files_to_popularity_mart, retail.RETAIL_ORDER_FILES_TO_POPULARITY_MART_SQL,
     "product_id bigint, product_name string, total_quantity_sold bigint, total_revenue decimal(18,2), "
     "order_count bigint, avg_price decimal(18,2)"),
    (retail.customer_files_to_card_totals, retail.CUSTOMER_FILES_TO_CARD_TOTALS_SQL,
     "card_number string, user_id string, name string, surname string, total_amount decimal(18,2), order_count bigint"),
    (retail.orders_with_customer, retail.ORDERS_WITH_CUSTOMER_SQL,
     "source_file string, line_no int, order_id string, user_id string, name string, surname string, "
     "city string, country string"),
    (retail.products_bought_together, retail.PRODUCTS_BOUGHT_TOGETHER_SQL,
     "product_id bigint, position int, other_product_id bigint, order_count bigint"),
    (retail.sales_stats_refresh, retail.SALES_STATS_REFRESH_SQL, "period date, total_sales decimal(18,2), top_product_id bigint"),
]


def _ddl(df) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


@pytest.mark.parametrize("job,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf_dir, job, sql, schema):
    df = job(spark, sf_dir)
    assert _ddl(df) == schema
    expected = rows_of_duck(duck(sf_dir), sql)
    assert expected
    assert_same_rows(rows_of_spark(df), expected)


@pytest.mark.parametrize(
    "job,sql,schema",
    [
        (users.user_age_stats, users.USER_AGE_STATS_SQL, "min_age int, max_age int, avg_age double"),
        (retail.order_line_rejects_by_reason, retail.ORDER_LINE_REJECTS_BY_REASON_SQL, "reason string, line_count bigint"),
    ],
    ids=["user_age_stats", "order_line_rejects_by_reason"],
)
def test_added_reports(spark, sf_dir, job, sql, schema):
    df = job(spark, sf_dir)
    assert _ddl(df) == schema
    expected = rows_of_duck(duck(sf_dir), sql)
    assert expected
    assert_same_rows(rows_of_spark(df), expected)


def test_seeded_ages_are_repeatable_and_near_uniform(spark, sf_dir):
    from pyspark.sql import functions as F

    first = users.seeded_user_age(spark, sf_dir, seed=7)
    again = users.seeded_user_age(spark, sf_dir, seed=7)
    other = users.seeded_user_age(spark, sf_dir, seed=8)
    a = {(r.user_id, r.exported_at): r.random_age for r in first.collect()}
    assert a == {(r.user_id, r.exported_at): r.random_age for r in again.collect()}
    assert a != {(r.user_id, r.exported_at): r.random_age for r in other.collect()}
    per_user = first.groupBy("user_id").agg(F.count_distinct("random_age").alias("n"))
    assert per_user.where("n > 1").count() == 0  # same user id, same value
    stats = first.agg(F.min("random_age"), F.max("random_age"), F.count("*")).first()
    assert stats[0] >= 18 and stats[1] <= 65
    counts = [r[1] for r in first.groupBy("random_age").count().collect()]
    expected = stats[2] / 48
    chi2 = sum((c - expected) ** 2 / expected for c in counts) + (48 - len(counts)) * expected
    assert chi2 < 100  # 47 degrees of freedom: far below this for a uniform spread


def test_exports_loaded_late_give_the_same_history(spark, sf_dir, scratch_dir):
    export = spark.read.parquet(f"{sf_dir}/shop_users.parquet")
    middle = export.selectExpr("percentile_approx(unix_timestamp(exported_at), 0.5)").first()[0]
    for name, condition in (("late", f"unix_timestamp(exported_at) >= {middle}"), ("early", f"unix_timestamp(exported_at) < {middle}"), ("late", "true")):
        export.where(condition).write.mode("overwrite").parquet(f"{scratch_dir}/{name}/shop_users.parquet")
        history = users.user_history_load(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/history")
    once = users.user_history_load(spark, sf_dir)
    assert history.where("version > 1").count() > 0
    assert history.exceptAll(once).count() == once.exceptAll(history).count() == 0

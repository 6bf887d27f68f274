"""Cohort reports, graph aggregates, quality rules and relational helpers on small hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from martflow.operators import graph, quality, relational, users


def _movie_graph(spark):
    v = spark.createDataFrame(
        [("p1", "Person", "Keanu", None, None), ("p2", "Person", "Carrie", None, None),
         ("m1", "Movie", None, "Matrix", 1999), ("m2", "Movie", None, "Speed", 1994),
         ("m3", "Movie", None, "Alpha", 1994), ("m4", "Movie", None, "John Wick", 2014),
         ("m5", "Movie", None, "Speed", 1994), ("m6", "Movie", None, None, 2014)],
        "id string, label string, name string, title string, released int",
    )
    e = spark.createDataFrame(
        [("p1", "m1", "ACTED_IN"), ("p1", "m2", "ACTED_IN"), ("p1", "m4", "ACTED_IN"), ("p2", "m1", "ACTED_IN"),
         ("p2", "m4", "DIRECTED"), ("m1", "m2", "ACTED_IN")],
        "src string, dst string, type string",
    )
    return v, e


def test_graph_aggregates(spark):
    v, e = _movie_graph(spark)
    extremes = {r.which: (r.year, r.titles) for r in graph.extreme_titles(v).collect()}
    assert extremes == {"earliest": (1994, ["Alpha", "Speed", "Speed"]), "latest": (2014, ["John Wick"])}
    assert graph.average_in_degree(v, e).first().avg_actors == 4 / 3
    assert [tuple(r) for r in graph.nodes_per_year(v).collect()] == [(1994, 3), (1999, 1), (2014, 1)]
    assert tuple(graph.longest_span(v, e).first()) == ("p1", "Keanu", 20)
    grown = graph.append_nodes(v, spark.createDataFrame([("x", "Cap")], "id string, title string"), "Movie")
    assert grown.count() == v.count() + 1 and grown.where("id = 'x'").first().label == "Movie"


def test_key_and_foreign_key_audits(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k int, v string")
    assert quality.key_violations(df, ["k"]).first().violations == 3
    assert quality.key_violations(df, ["k"], primary=False).first().violations == 2
    parent = spark.createDataFrame([(1,)], "k int")
    assert quality.foreign_key_violations(df, parent, ["k"]).first().violations == 1
    rules = quality.check_row_constraints(df, {"k_positive": F.col("k") > 1, "v_short": F.length("v") < 2})
    assert {r.rule: r.violations for r in rules.collect()} == {"k_positive": 2, "v_short": 0}


def test_relational_helpers(spark):
    lines = spark.createDataFrame(
        [("1:ok:x",), ("2:ok:y",), ("3:ok:z",), ("4:ERROR:w",), ("5:ok:v",), ("6:ok:ERROR",)], "value string"
    )
    kept = relational.parse_delimited(relational.drop_lines_containing(lines), ":", ["n", "s", "t"])
    assert [r.n for r in kept.collect()] == ["1", "2", "3", "5"]
    nums = spark.createDataFrame([(-3,), (4,), (4,), (None,)], "k int")
    assert sorted(tuple(r) for r in relational.label_parity(nums, "k", distinct=True).collect() if r.k is not None) == [
        (-3, "odd"), (4, "even")]
    sizes = relational.classify_ranges(spark.createDataFrame([(9.9,), (10.0,), (50.0,), (50.5,), (None,)], "q double"), "q")
    assert [r.size for r in sizes.collect()] == ["small", "medium", "medium", "large", None]
    left = spark.createDataFrame([(5,), (3,), (8,)], "v int")
    right = spark.createDataFrame([(8,), (5,)], "v int")
    assert relational.first_common_value(left, right, "v").first().v == 5
    assert relational.first_common_value(left, spark.createDataFrame([(1,)], "v int"), "v").count() == 0


def test_email_domains_and_phone_lists(spark):
    # Addresses and phone numbers are made up for the test.
    df = spark.createDataFrame([("a@x.org",), ("B@X.ORG",), ("no-at",), (None,), ("c@d@e",)], "email string")
    got = {r.domain: r.user_count for r in users.email_domain_counts(df).collect()}
    assert got == {"x.org": 1, "X.ORG": 1, None: 2, "d@e": 1}
    phones = spark.createDataFrame([("u1", "+7 900, +7 901 ,"), ("u2", None)], "user_id string, phones string")
    rows = sorted((r.user_id, r.position, r.value) for r in users.explode_multivalued(phones, "phones", ",", ["user_id"]).collect()
                  if r.value is not None)
    assert rows == [("u1", 0, "+7 900"), ("u1", 1, "+7 901")]


def test_global_stats_defaults_and_temp_views(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "x int")
    assert tuple(relational.global_stats(df, "x").first()) == (1, 5, 3.0)
    assert tuple(relational.global_stats(df.where("x > 10"), "x").first()) == (None, None, None)
    shaped = relational.with_defaults(spark.createDataFrame([("BOOK1",)], "code string"),
                                      "id bigint, code string, used_count int, is_active int",
                                      {"used_count": 0, "is_active": 1})
    assert tuple(shaped.first()) == (None, "BOOK1", 0, 1)
    with relational.temp_view(df, "numbers") as name:
        assert spark.sql(f"SELECT count(x) AS n FROM {name}").first().n == 2
    assert not spark.catalog.tableExists("numbers")


def test_category_sales_use_item_price(spark):
    from decimal import Decimal

    from martflow.operators.retail import category_sales

    items = spark.createDataFrame([(1, 2, Decimal("5.00")), (1, 1, Decimal("6.00")), (2, 3, Decimal("1.50"))],
                                  "product_id bigint, quantity int, price decimal(10,2)")
    products = spark.createDataFrame([(1, "hats", Decimal("99.00")), (2, "hats", Decimal("1.00"))],
                                     "product_id bigint, category string, price decimal(10,2)")
    assert tuple(category_sales(items, products).first()) == ("hats", 6, Decimal("20.50"))


def test_null_keys_spread_and_match_nothing(spark):
    from martflow.functions import left_join_skip_null_keys

    left = spark.range(0, 2000).selectExpr("id", "CASE WHEN id % 10 = 0 THEN 'u1' END AS user_id")
    right = spark.createDataFrame([("u1", "Anna"), (None, "nobody")], "user_id string, name string")
    out = left_join_skip_null_keys(left, right, ["user_id"])
    assert out.count() == 2000
    assert out.where("user_id IS NULL AND name IS NOT NULL").count() == 0
    assert out.where("name = 'Anna'").count() == 200
    assert "_spread" in out._jdf.queryExecution().analyzed().toString()  # joined on key plus spread
    assert out.columns == ["id", "user_id", "name"]


def test_null_key_rows_use_many_partitions(spark):
    from martflow.functions import left_join_skip_null_keys

    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        left = spark.range(0, 4000).selectExpr("id", "CASE WHEN id % 10 = 0 THEN 'u1' END AS user_id")
        right = spark.createDataFrame([("u1", "Anna")], "user_id string, name string")
        out = left_join_skip_null_keys(left, right, ["user_id"]).withColumn("p", F.spark_partition_id())
        used = out.where("user_id IS NULL").groupBy("p").agg(F.max("name")).count()
        assert used > 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)

"""Load invariants: stable surrogate keys, insert-only facts, exactly-once landing and full refreshes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.operators import retail as ops
from martflow.operators.warehouse import assign_surrogate_keys, insert_ignore_conflicts, number_rows
from martflow.plans import retail as jobs
from martflow.sinks.append_log import AppendLog
from martflow.sinks.versioned import VersionedTable
from martflow.sources import read_table

LINE_SCHEMA = ("source_file string, line_no int, landed_at timestamp_ntz, order_id string, product_name string, "
               "quantity string, price_per_unit string, total_price string, card_number string, user_id string")
T1, T2 = dt.datetime(2026, 3, 1, 10), dt.datetime(2026, 3, 2, 10)


def _lines(spark, rows):
    return spark.createDataFrame(rows, LINE_SCHEMA)


def test_validation_rules_on_odd_values(spark):
    # Order lines made up for the test, with deliberately malformed values.
    rows = [
        ("f1", 1, T1, "O-1", "Cap", " 3", "10.50", "31.50", None, None),
        ("f1", 2, T1, "O-2", "Cap", "2.0", " 1.00 ", "2.00", None, None),
        ("f1", 3, T1, "O-3", "Cap", "2.5", "1,00", "2.00", None, None),
        ("f1", 4, T1, None, None, "two", None, "", None, None),
        ("f1", 5, T1, "O-5", "Cap", "-1", "1.00", "9.99", None, None),
        ("f1", 6, T1, "O-6", "Cap", "", "1.00", "1.00", None, None),
    ]
    got = {r.line_no: (r.is_valid, r.reasons, r.quantity) for r in ops.validation_report(_lines(spark, rows)).collect()}
    assert got[1] == (True, [], 3)
    assert got[2] == (True, [], 2)
    assert got[3] == (False, ["price_per_unit", "quantity"], None)
    assert got[4] == (False, ["order_id", "price_per_unit", "product_name", "quantity", "total_price"], None)
    assert got[5] == (True, [], -1)  # negative quantities and totals that disagree are still valid
    assert got[6] == (False, ["quantity"], None)


def test_valid_plus_rejected_is_input(spark, sf_dir):
    lines = read_table(spark, sf_dir, "order_feed")
    checked = ops.typed_order_lines(lines)
    assert checked.where("is_valid").count() + checked.where("NOT is_valid").count() == lines.count()


def test_first_version_wins_and_losers_are_reported(spark):
    rows = [
        ("b", 1, T2, "O-1", "Cap", "5", "1.00", "5.00", None, None),
        ("a", 2, T1, "O-1", "Cap", "1", "1.00", "1.00", None, None),
        ("a", 3, T1, "O-1", "Cap", "1", "1.00", "1.00", None, None),
        ("a", 4, T1, "O-2", "Hat", "1", "2.00", "2.00", None, None),
    ]
    winners, losers = ops.order_versions(_lines(spark, rows))
    assert sorted((r.order_id, r.source_file, r.line_no) for r in winners.collect()) == [("O-1", "a", 2), ("O-2", "a", 4)]
    assert sorted((r.source_file, r.line_no) for r in losers.collect()) == [("a", 3), ("b", 1)]


def test_surrogate_keys_survive_a_second_batch(spark):
    first = spark.createDataFrame([("Cap",), ("hat",), ("Cap",), (" Cap",)], "product_name string")
    dim = assign_surrogate_keys(first, "product_name", None, "product_id")
    ids = {r.product_name: r.product_id for r in dim.collect()}
    assert sorted(ids.values()) == [1, 2, 3]
    second = spark.createDataFrame([("Cap",), ("Zip",), ("Bag",)], "product_name string")
    new = assign_surrogate_keys(second, "product_name", dim, "product_id")
    assert sorted((r.product_name, r.product_id) for r in new.collect()) == [("Bag", 4), ("Zip", 5)]


def test_number_rows_is_dense_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("k"))
    got = [r.row_no for r in number_rows(df, ["k"], start=10).orderBy("k").collect()]
    assert got == list(range(10, 5010))


def test_insert_ignore_conflicts_keeps_first_and_skips_known(spark):
    batch = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "c", 1), (3, "d", 1)], "id int, v string, o int")
    target = spark.createDataFrame([(3, "x", 0)], "id int, v string, o int")
    got = sorted(tuple(r) for r in insert_ignore_conflicts(batch, target, ["id"], ["o"]).collect())
    assert got == [(1, "a", 1), (2, "c", 1)]


def test_landing_is_exactly_once_and_survives_a_stop(spark, sf_dir, scratch_dir):
    feed = read_table(spark, sf_dir, "order_feed")
    landing = jobs.FileLanding(scratch_dir)
    # A landing that stopped after writing lines but before recording them is invisible.
    landing.raw.append(feed.limit(10), "interrupted")
    assert landing.land(spark, feed.where(F.col("landed_at") < F.lit("2026-05-01").cast("timestamp_ntz"))) is not None
    assert landing.land(spark, feed) is not None
    assert landing.land(spark, feed) is None  # nothing new: no work, no error
    assert landing.lines(spark).count() == feed.count()
    batches = landing.batches(spark)
    assert batches.count() == feed.select("source_file").distinct().count()
    assert sorted(r.batch_no for r in batches.collect()) == list(range(1, batches.count() + 1))


def test_incremental_load_replay_adds_nothing(spark, sf_dir, scratch_dir):
    fact = jobs.incremental_order_load(spark, sf_dir, scratch_dir)
    n = fact.count()
    assert fact.select("order_id").distinct().count() == n
    landing = jobs.FileLanding(scratch_dir)
    load = jobs.IncrementalOrderLoad(scratch_dir)
    for run in landing.committed_runs(spark):
        load.apply(spark, landing.lines(spark, [run]), landing.batches(spark), run)
    assert load.fact.read(spark).count() == n


def test_retail_pipeline_rerun_changes_nothing(spark, sf_dir, scratch_dir):
    first = sorted(tuple(r) for r in jobs.retail_order_files_to_popularity_mart(spark, sf_dir, scratch_dir).collect())
    second = sorted(tuple(r) for r in jobs.retail_order_files_to_popularity_mart(spark, sf_dir, scratch_dir).collect())
    assert first == second
    wh = jobs.RetailWarehouse(scratch_dir)
    assert len(wh.mart.versions(spark)) == 1  # nothing landed on the rerun, so the mart was not replaced
    rejected = wh.rejects.read(spark)
    assert rejected.where(F.array_contains("reasons", "superseded")).count() > 0
    products = wh.products.read(spark)
    assert products.select("product_id").distinct().count() == products.count()


def test_popularity_known_product(spark):
    fact = spark.createDataFrame(
        [(1, "Cap", 3, "297.18"), (1, "Cap", 1, "219.96"), (1, "Cap", 3, "548.46"), (2, "Zip", 0, "0.00")],
        "product_id bigint, product_name string, quantity int, total_price string",
    ).withColumn("total_price", F.col("total_price").cast("decimal(18,2)"))
    got = {r.product_name: tuple(r)[2:] for r in ops.product_popularity(fact).collect()}
    assert [float(x) if x is not None else None for x in got["Cap"]] == [7, 1065.60, 3, 152.23]
    assert got["Zip"][3] is None


def test_versioned_table_readers_see_last_commit(spark, scratch_dir):
    t = VersionedTable(scratch_dir)
    t.write(spark.createDataFrame([(1,)], "x int"))
    t.write(spark.createDataFrame([(2,), (3,)], "x int"))
    # A version folder without a commit marker (a crashed write) is ignored.
    spark.createDataFrame([(9,)], "x int").write.parquet(t.version_path(3))
    import os

    os.remove(t.version_path(3).removeprefix("file:") + "/_SUCCESS")
    assert sorted(r.x for r in t.read(spark).collect()) == [2, 3]
    assert sorted(r.x for r in t.read(spark, 1).collect()) == [1]


def test_append_log_replaces_a_retried_run(spark, scratch_dir):
    log = AppendLog(scratch_dir)
    log.append(spark.createDataFrame([(1,)], "x int"), "r1")
    log.append(spark.createDataFrame([(2,)], "x int"), "r2")
    log.append(spark.createDataFrame([(3,)], "x int"), "r2")
    assert sorted(r.x for r in log.read(spark).collect()) == [1, 3]


def test_split_then_join_restores_the_fact(spark, sf_dir, scratch_dir):
    from martflow.operators.relational import denormalize

    fact = jobs.order_fact_load(spark, sf_dir, scratch_dir).select(
        "order_id", "product_id", "product_name", "quantity", "price_per_unit", "total_price"
    )
    orders, products = ops.split_dimension(fact, "product_id", ["product_name"])
    restored = denormalize(orders, [(products, ["product_id"])]).select(*fact.columns)
    assert restored.exceptAll(fact).count() == 0 and fact.exceptAll(restored).count() == 0
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "product_id int, product_name string")
    try:
        ops.split_dimension(bad, "product_id", ["product_name"])
        raise AssertionError("a name that does not depend on the id must refuse the split")
    except ValueError:
        pass


def test_customer_pipeline_second_run_changes_nothing(spark, sf_dir, scratch_dir):
    first = sorted(tuple(r) for r in jobs.customer_files_to_card_totals(spark, sf_dir, scratch_dir).collect())
    second = sorted(tuple(r) for r in jobs.customer_files_to_card_totals(spark, sf_dir, scratch_dir).collect())
    assert first == second and first
    wh = jobs.CustomerWarehouse(scratch_dir)
    users = wh.users.read(spark)
    assert users.select("user_id").distinct().count() == users.count()
    cards = wh.cards.read(spark)
    assert cards.select("card_number").distinct().count() == cards.count()


def test_load_makes_up_for_a_stop_after_landing(spark, sf_dir, scratch_dir):
    clean = jobs.retail_order_files_to_popularity_mart(spark, sf_dir, f"{scratch_dir}/clean")
    jobs.RetailWarehouse(f"{scratch_dir}/stopped").landing.land(spark, jobs._lines(spark, sf_dir))
    late = jobs.retail_order_files_to_popularity_mart(spark, sf_dir, f"{scratch_dir}/stopped")
    assert sorted(map(tuple, clean.collect())) == sorted(map(tuple, late.collect()))


def test_empty_inbox_is_no_work(spark, sf_dir, scratch_dir):
    warehouse = jobs.RetailWarehouse(scratch_dir)
    warehouse.run(spark, jobs._lines(spark, sf_dir).limit(0))
    assert warehouse.mart.read(spark).count() == 0


def test_merged_runs_are_read_once(spark, scratch_dir):
    log = AppendLog(scratch_dir)
    for i in range(12):
        log.append(spark.range(i, i + 1), f"r{i:02d}")
    before = log.read(spark)
    assert log.merge(spark) == 12 and log.merge(spark) == 0
    log.append(spark.range(12, 13), "r12")
    # a list without its merged rows is left by a merge that stopped
    spark.createDataFrame([("r12",)], "value string").write.text(f"{scratch_dir}/merged-runs=stopped")
    assert sorted(r.id for r in before.collect()) == list(range(12))
    assert sorted(r.id for r in log.read(spark).collect()) == list(range(13))
    assert sorted(tuple(r) for r in log.read(spark, with_run=True, runs=["r03", "r12"]).collect()) == [(3, "r03"), (12, "r12")]
    assert len(log.runs(spark)) == 13 and len(log.read(spark).inputFiles()) < 12
    with pytest.raises(ValueError, match="r03"):
        log.append(spark.range(1), "r03")


def test_a_second_landing_adds_up_to_a_full_recount(spark, sf_dir, scratch_dir):
    feed = jobs._lines(spark, sf_dir)
    warehouse = jobs.RetailWarehouse(scratch_dir)
    warehouse.run(spark, feed.where("landed_at < timestamp_ntz'2026-06-01'"))
    warehouse.run(spark, feed)
    assert len(warehouse.orders.runs(spark)) == 2
    recount, mart = ops.product_popularity(warehouse.orders.read(spark)), warehouse.mart.read(spark)
    assert mart.count() > 0 and recount.exceptAll(mart).count() == mart.exceptAll(recount).count() == 0


def test_users_landed_before_a_stop_are_loaded_by_the_next_run(spark, tiny_dir, scratch_dir):
    users, lines = read_table(spark, tiny_dir, "shop_users"), jobs._lines(spark, tiny_dir)
    clean = jobs.customer_files_to_card_totals(spark, tiny_dir, f"{scratch_dir}/clean")
    stopped = jobs.CustomerWarehouse(f"{scratch_dir}/stopped")
    stopped.raw_users.append(users, "000000001")
    stopped.run(spark, users.limit(0), lines)
    assert sorted(map(tuple, stopped.mart.read(spark).collect())) == sorted(map(tuple, clean.collect()))


def test_losing_versions_are_reported_once(spark, tiny_dir, scratch_dir):
    first = jobs.order_fact_load(spark, tiny_dir, scratch_dir).count()
    reported = AppendLog(f"{scratch_dir}/rejects").read(spark).count()
    assert jobs.order_fact_load(spark, tiny_dir, scratch_dir).count() == first and reported > 0
    assert AppendLog(f"{scratch_dir}/rejects").read(spark).count() == reported

"""Retail jobs: order-line checks and audits, dimension and fact loads, and the two warehouse pipelines.

Warehouse layout below a root folder (any Hadoop URI)::

    raw/order_lines     append log of landed lines, one run per landing
    raw/ledger          file keys of landed files, written after their lines (the commit)
    raw/users           append log of landed user exports
    dds/products        versioned product dimension (stable surrogate ids)
    dds/order_lines     append log of the landed lines with typed values and faults
    dds/orders          append log of the order fact (insert-only, first version wins)
    dds/users, dds/cards  versioned user and card dimensions
    rejects/...         append logs of rejected rows with reasons
    mart/...            versioned marts, replaced in full on each refresh
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martflow.functions import left_join_skip_null_keys
from martflow.operators import retail as ops
from martflow.operators import users as user_ops
from martflow.operators.warehouse import assign_surrogate_keys, insert_new_keys, number_rows
from martflow.session import fresh_dir, shared_dir
from martflow.sinks.append_log import AppendLog
from martflow.sinks.versioned import VersionedTable
from martflow.sources import read_table

LINE_TEXT_FIELDS = ["order_id", "product_name", "quantity", "price_per_unit", "total_price", "card_number", "user_id"]

# DuckDB: the validity rules of an order line, as in typed_order_lines.
QTY_SQL = ("CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+(\\.0*)?$') "
           "THEN TRY_CAST(regexp_extract(trim(quantity), '^([+-]?[0-9]+)', 1) AS INTEGER) END")


def _dec_sql(c: str) -> str:
    return f"CASE WHEN regexp_matches(trim({c}), '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN TRY_CAST(trim({c}) AS DECIMAL(18,2)) END"


TYPED_CTE = f"""typed AS (
  SELECT *, {QTY_SQL} AS q, {_dec_sql('price_per_unit')} AS p, {_dec_sql('total_price')} AS t FROM order_feed)"""

TYPED_LINES_SQL = TYPED_CTE + """,
valid AS (
  SELECT * FROM typed WHERE order_id IS NOT NULL AND product_name IS NOT NULL AND q IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL)"""

WINNERS_SQL = """winners AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, source_file, line_no) AS rn FROM valid)
  WHERE rn = 1)"""

PRODUCTS_SQL = """products AS (
  SELECT row_number() OVER (ORDER BY product_name) AS product_id, product_name FROM (SELECT DISTINCT product_name FROM valid))"""


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_feed")


# ----------------------------------------------------------------------------- checks and audits


def validate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order line with its validity, sorted failure reasons and typed values."""
    return ops.validation_report(_lines(spark, data_dir))


VALIDATE_ORDER_LINES_SQL = f"""WITH {TYPED_CTE}
SELECT source_file, line_no,
  (order_id IS NOT NULL AND product_name IS NOT NULL AND q IS NOT NULL AND p IS NOT NULL AND t IS NOT NULL) AS is_valid,
  list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN p IS NULL THEN 'price_per_unit' END,
               CASE WHEN product_name IS NULL THEN 'product_name' END, CASE WHEN q IS NULL THEN 'quantity' END,
               CASE WHEN t IS NULL THEN 'total_price' END], lambda x: x IS NOT NULL) AS reasons,
  q AS quantity, p AS price_per_unit, t AS total_price
FROM typed"""


def rows_per_order_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines in each order file."""
    return ops.rows_per_file(_lines(spark, data_dir))


ROWS_PER_ORDER_FILE_SQL = "SELECT source_file, count(*) AS line_count FROM order_feed GROUP BY 1"


def order_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order ids on several lines, and product names differing only by case or spaces."""
    return ops.order_key_audit(_lines(spark, data_dir))


ORDER_KEY_AUDIT_SQL = """SELECT 'repeated_order_id' AS kind, order_id AS value, count(*) AS count FROM order_feed
WHERE order_id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'name_variant', lower(trim(product_name)), count(DISTINCT product_name) FROM order_feed
WHERE product_name IS NOT NULL GROUP BY 2 HAVING count(DISTINCT product_name) > 1"""


# ----------------------------------------------------------------------------- dimension and fact


def product_dimension_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Give every distinct product name of valid lines a stable surrogate id; return the written dimension."""
    dim = VersionedTable(target_dir or fresh_dir(spark, "products"))
    load_products(spark, dim, ops.valid_typed_lines(_lines(spark, data_dir)))
    return dim.read(spark)


PRODUCT_DIMENSION_LOAD_SQL = f"""WITH {TYPED_LINES_SQL}, {PRODUCTS_SQL}
SELECT product_id, product_name FROM products"""


def load_products(spark: SparkSession, dim: VersionedTable, valid_lines: DataFrame) -> None:
    """Add unseen product names to the dimension with ids above the current maximum; never renumber."""
    existing = dim.read(spark) if dim.versions(spark) else None
    new = assign_surrogate_keys(valid_lines, "product_name", existing, "product_id")
    dim.write(new if existing is None else existing.unionByName(new))


def order_fact_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load each order once (first valid version by arrival) with its product id; return the fact."""
    root = target_dir or fresh_dir(spark, "order_fact")
    products = VersionedTable(f"{root}/products")
    valid = ops.valid_typed_lines(_lines(spark, data_dir))
    load_products(spark, products, valid)
    winners, _ = ops.first_version_per_key(valid, "order_id", ops.ARRIVAL_ORDER)
    log = AppendLog(f"{root}/orders")
    if log.runs(spark):
        winners = insert_new_keys(winners, log.read(spark), ["order_id"])
    fact = ops.attach_product_ids(winners, products.read(spark)).select(
        "order_id", "product_name", "quantity", "price_per_unit", "total_price", "product_id", "source_file", "line_no"
    )
    log.append(fact)
    # All valid lines that are neither loaded nor reported yet; a run that stops before this is made up for by the next.
    rejects, place = AppendLog(f"{root}/rejects"), ["source_file", "line_no"]
    losers = valid.join(log.read(spark).select(place), place, "left_anti")
    if rejects.runs(spark):
        losers = losers.join(rejects.read(spark).select(place), place, "left_anti")
    rejects.append(losers.withColumn("reasons", F.array(F.lit("superseded"))))
    return log.read(spark)


ORDER_FACT_LOAD_SQL = f"""WITH {TYPED_LINES_SQL}, {WINNERS_SQL}, {PRODUCTS_SQL}
SELECT w.order_id, w.product_name, w.q AS quantity, w.p AS price_per_unit, w.t AS total_price, pr.product_id,
  w.source_file, w.line_no
FROM winners w LEFT JOIN products pr USING (product_name)"""


def split_product_attributes(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Split the order fact into orders without product attributes and a product table; return the products."""
    root = target_dir or fresh_dir(spark, "order_split")
    fact = order_fact_load(spark, data_dir, f"{root}/fact")
    orders, products = ops.split_dimension(
        fact.select("order_id", "product_id", "product_name", "quantity", "price_per_unit", "total_price"),
        "product_id",
        ["product_name"],
    )
    orders.write.parquet(f"{root}/orders")
    products.write.parquet(f"{root}/products")
    return spark.read.parquet(f"{root}/products")


SPLIT_PRODUCT_ATTRIBUTES_SQL = f"""WITH {TYPED_LINES_SQL}, {WINNERS_SQL}, {PRODUCTS_SQL}
SELECT DISTINCT pr.product_id, w.product_name FROM winners w LEFT JOIN products pr USING (product_name)"""


# ----------------------------------------------------------------------------- landing and incremental loads


RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        *[T.StructField(name, T.StringType()) for name in LINE_TEXT_FIELDS],
    ]
)
LEDGER_SCHEMA = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("batch_no", T.LongType())])


class FileLanding:
    """Lands order files in the raw layer exactly once per file key.

    A landing writes the new files' lines as one append-log run and then records their
    keys in the ledger under the same run id. Only runs named in the ledger count as
    landed, so a landing that stops between the two writes leaves nothing visible and
    its files land again on the next run. Files already in the ledger are skipped, even
    when they are seen again or arrive late.
    """

    def __init__(self, root: str):
        self.raw = AppendLog(f"{root}/raw/order_lines", RAW_SCHEMA)
        self.ledger = AppendLog(f"{root}/raw/ledger", LEDGER_SCHEMA)

    def land(self, spark: SparkSession, lines: DataFrame) -> str | None:
        """Append the lines of files not yet in the ledger; return the run id (None when nothing is new)."""
        known = self.ledger.read(spark)
        new = lines.join(known.select("source_file"), "source_file", "left_anti")
        run = uuid.uuid4().hex
        # The inbox is scanned once: its new lines are written, and the written run tells
        # whether anything was new. A run that is never recorded in the ledger stays unread.
        self.raw.append(new, run)
        landed = self.raw.read(spark, runs=[run])
        if landed.limit(1).count() == 0:
            return None
        # Batch numbers continue after the highest one recorded, in arrival order.
        start = known.agg(F.coalesce(F.max("batch_no"), F.lit(0))).scalar() + F.lit(1)
        keys = number_rows(
            landed.groupBy("source_file").agg(F.min("landed_at").alias("landed_at")),
            ["landed_at", "source_file"],
            start=start,
            name="batch_no",
        ).select("source_file", "batch_no")
        self.ledger.append(keys, run)
        return run

    def committed_runs(self, spark: SparkSession) -> list[str]:
        return self.ledger.runs(spark)

    def lines(self, spark: SparkSession, runs: list[str] | None = None) -> DataFrame:
        """Landed lines of the committed runs (all of them by default), read by one scan."""
        return self.raw.read(spark, runs=self.committed_runs(spark) if runs is None else runs)

    def waiting_runs(self, spark: SparkSession, loaded: list[str]) -> list[str]:
        """Landed runs that are not among the ``loaded`` ones, in landing order.

        A load takes all of them, not only the run that just landed, so one that stopped after
        landing is made up for by the next.
        """
        first = self.ledger.read(spark, with_run=True).groupBy("run_id").agg(F.min("batch_no").alias("first"))
        return [r.run_id for r in first.orderBy("first").collect() if r.run_id not in loaded]

    def batches(self, spark: SparkSession) -> DataFrame:
        return self.ledger.read(spark)


def order_file_inbox_ingest(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Land every order file in the raw layer once, keyed by file; return the raw lines."""
    landing = FileLanding(target_dir or fresh_dir(spark, "order_inbox"))
    feed = _lines(spark, data_dir)
    landing.land(spark, feed)
    landing.land(spark, feed)  # a repeated run sees only known files and adds nothing
    return landing.lines(spark).select("source_file", "line_no", *LINE_TEXT_FIELDS)


ORDER_FILE_INBOX_INGEST_SQL = f"SELECT source_file, line_no, {', '.join(LINE_TEXT_FIELDS)} FROM order_feed"


class IncrementalOrderLoad:
    """Insert-only order fact fed batch by batch; an order id, once loaded, is never replaced."""

    SCHEMA = T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.IntegerType()),
            T.StructField("batch_no", T.LongType()),
        ]
    )

    def __init__(self, root: str):
        self.fact = AppendLog(f"{root}/dds/orders_incremental", self.SCHEMA)

    def apply(self, spark: SparkSession, lines: DataFrame, batches: DataFrame, run_id: str | None = None) -> None:
        """Insert valid lines whose order id is not loaded yet; within the batch the first arrival wins.

        Applying several files at once gives the same fact as applying them one by one
        in arrival order, since the earliest valid version of each new order id wins.
        Passing the landing's run id makes a retried batch overwrite its own output.
        """
        valid = ops.valid_typed_lines(lines).join(batches, "source_file")
        first, _ = ops.first_version_per_key(
            valid.select("order_id", "batch_no", "source_file", "line_no", "landed_at"),
            "order_id",
            ["batch_no", "line_no"],
        )
        loaded = self.fact.read(spark)
        if run_id is not None and run_id in self.fact.runs(spark):
            loaded = self.fact.read(spark, with_run=True).where(F.col("run_id") != run_id).drop("run_id")
        new = insert_new_keys(first, loaded, ["order_id"]).select("order_id", "source_file", "line_no", "batch_no")
        self.fact.append(new, run_id)


def incremental_order_load(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Apply order files in arrival order, inserting only unseen order ids; return the fact."""
    root = target_dir or fresh_dir(spark, "incremental_orders")
    landing = FileLanding(root)
    feed = _lines(spark, data_dir)
    # Files landed up to the middle of the period form the first batch, the rest the second.
    cut = feed.agg(F.percentile_approx("landed_at", 0.5)).scalar()
    load = IncrementalOrderLoad(root)
    for part in (feed.where(F.col("landed_at") <= cut), feed):
        landing.land(spark, part)
        for run in landing.waiting_runs(spark, load.fact.runs(spark)):
            load.apply(spark, landing.lines(spark, [run]), landing.batches(spark), run)
    return load.fact.read(spark)


INCREMENTAL_ORDER_LOAD_SQL = f"""WITH {TYPED_LINES_SQL},
files AS (SELECT source_file, row_number() OVER (ORDER BY landed_at, source_file) AS batch_no
          FROM (SELECT source_file, min(landed_at) AS landed_at FROM order_feed GROUP BY 1))
SELECT order_id, source_file, line_no, batch_no FROM (
  SELECT v.order_id, v.source_file, v.line_no, f.batch_no,
         row_number() OVER (PARTITION BY v.order_id ORDER BY f.batch_no, v.line_no) AS rn
  FROM valid v JOIN files f USING (source_file)) WHERE rn = 1"""


# ----------------------------------------------------------------------------- pipelines


def typed_run(spark: SparkSession, typed: AppendLog, rejects: AppendLog, lines: DataFrame, run: str) -> DataFrame:
    """Type the lines of a landing once, store them and the rejected ones with reasons; return the valid ones."""
    typed.append(ops.typed_order_lines(lines), run)
    checked = typed.read(spark, runs=[run])
    rejects.append(checked.where("NOT is_valid").select("source_file", "line_no", *LINE_TEXT_FIELDS, "reasons"), run)
    return ops.valid_lines(checked)


class RetailWarehouse:
    """Order files → raw → product dimension and order fact → product popularity mart."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.landing = FileLanding(self.root)
        self.products = VersionedTable(f"{self.root}/dds/products")
        self.orders = AppendLog(f"{self.root}/dds/orders")
        self.typed = AppendLog(f"{self.root}/dds/order_lines")
        self.rejects = AppendLog(f"{self.root}/rejects/order_lines")
        # sums of each loaded run, so that the mart never needs the orders of earlier runs
        self.sums = AppendLog(f"{self.root}/mart/product_sums")
        self.mart = VersionedTable(f"{self.root}/mart/product_popularity")
        # loaded runs that the mart covers
        self.shown = AppendLog(f"{self.root}/mart/product_popularity_runs")

    def run(self, spark: SparkSession, inbox: DataFrame) -> None:
        """Land the inbox, load every landed run that the fact lacks, and refresh an outdated mart."""
        self.landing.land(spark, inbox)
        for run in self.landing.waiting_runs(spark, self.orders.runs(spark)):
            self._load(spark, self.landing.lines(spark, [run]), run)
        if not self.orders.runs(spark):
            self._load(spark, self.landing.lines(spark, []), "empty")
        runs = self.orders.runs(spark)
        summed, shown = self.sums.runs(spark), self.shown.runs(spark)
        for run in runs:
            if run not in summed:
                self.sums.append(ops.product_sums(self.orders.read(spark, runs=[run])), run)
        if new := set(runs) - set(shown):
            self.mart.write(ops.popularity(self.sums.read(spark)))
            for run in new:
                self.shown.append(spark.createDataFrame([(run,)], "run string"), run)

    def _load(self, spark: SparkSession, lines: DataFrame, run: str) -> None:
        valid = typed_run(spark, self.typed, self.rejects, lines, run)
        load_products(spark, self.products, valid)
        winners, _ = ops.first_version_per_key(valid, "order_id", ops.ARRIVAL_ORDER)
        # The winners feed the loser report and the fact: aggregate the lines per order id once.
        shared_dir(spark)
        winners = winners.checkpoint()
        losers = valid.join(winners.select(*ops.ARRIVAL_ORDER), ops.ARRIVAL_ORDER, "left_anti")
        if self.orders.runs(spark):
            known = self.orders.read(spark).select("order_id")
            repeats = winners.join(known, "order_id", "left_semi")
            winners = winners.join(known, "order_id", "left_anti")
            losers = losers.unionByName(repeats)
        self.rejects.append(
            losers.select(
                "source_file", "line_no", "order_id", "product_name",
                *[F.col(c).cast("string") for c in ("quantity", "price_per_unit", "total_price")],
                "card_number", "user_id", F.array(F.lit("superseded")).alias("reasons"),
            ),
            run + "-superseded",
        )
        fact = ops.attach_product_ids(winners, self.products.read(spark))
        self.orders.append(fact, run)


def retail_order_files_to_popularity_mart(spark: SparkSession, data_dir: str,
                                          target_dir: str | None = None) -> DataFrame:
    """Land order files, load products and orders, and fully refresh the product popularity mart."""
    wh = RetailWarehouse(target_dir or fresh_dir(spark, "retail_warehouse"))
    wh.run(spark, _lines(spark, data_dir))
    return wh.mart.read(spark).select(
        "product_id", "product_name", "total_quantity_sold", "total_revenue", "order_count", "avg_price"
    )


RETAIL_ORDER_FILES_TO_POPULARITY_MART_SQL = f"""WITH {TYPED_LINES_SQL}, {WINNERS_SQL}, {PRODUCTS_SQL}
SELECT pr.product_id, w.product_name, sum(w.q) AS total_quantity_sold, CAST(sum(w.t) AS DECIMAL(18,2)) AS total_revenue,
  count(*) AS order_count,
  CASE WHEN sum(w.q) <> 0 THEN CAST(sign(sum(CAST(w.t * 100 AS HUGEINT)) * sign(sum(w.q))) *
    ((abs(sum(CAST(w.t * 100 AS HUGEINT))) * 200 + abs(sum(w.q)) * 100) // (2 * abs(sum(w.q)) * 100)) / 100.0 AS DECIMAL(18,2)) END AS avg_price
FROM winners w JOIN products pr USING (product_name) GROUP BY 1, 2"""


class CustomerWarehouse:
    """User and order files → raw → users, cards, products and orders → order totals per card."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.raw_users = AppendLog(f"{self.root}/raw/users")
        # names of the landed exports that the user dimension holds
        self.loaded_users = AppendLog(f"{self.root}/dds/user_runs")
        self.landing = FileLanding(self.root)
        self.users = VersionedTable(f"{self.root}/dds/users")
        self.cards = VersionedTable(f"{self.root}/dds/cards")
        self.products = VersionedTable(f"{self.root}/dds/products")
        self.orders = AppendLog(f"{self.root}/dds/orders")
        self.user_rejects = AppendLog(f"{self.root}/rejects/users")
        self.typed = AppendLog(f"{self.root}/dds/order_lines")
        self.line_rejects = AppendLog(f"{self.root}/rejects/order_lines")
        self.mart = VersionedTable(f"{self.root}/mart/card_totals")

    def run(self, spark: SparkSession, user_export: DataFrame, order_lines: DataFrame) -> None:
        """Land both inputs, load every landing that is not loaded yet, and refresh the mart."""
        self.raw_users.append(user_export, f"{len(self.raw_users.runs(spark)) + 1:09d}")
        loaded = self.loaded_users.runs(spark)
        for run in self.raw_users.runs(spark):
            if run not in loaded:
                self._load_users(spark, run)
        users = self.users.read(spark)
        self.cards.write(user_ops.card_dimension(users, from_dimension=True))

        self.landing.land(spark, order_lines)
        loaded = self.orders.runs(spark)
        # without any order yet, an empty load gives the fact its columns
        for run in self.landing.waiting_runs(spark, loaded) or ([] if loaded else ["empty"]):
            lines = self.landing.lines(spark, [run] if run != "empty" else [])
            valid = typed_run(spark, self.typed, self.line_rejects, lines, run)
            load_products(spark, self.products, valid)
            carried = valid.where(F.col("card_number").isNotNull() & F.col("user_id").isNotNull())
            winners, _ = ops.first_version_per_key(carried, "order_id", ops.ARRIVAL_ORDER)
            if self.orders.runs(spark):
                winners = insert_new_keys(winners, self.orders.read(spark), ["order_id"])
            self.orders.append(ops.attach_product_ids(winners, self.products.read(spark)), run)
        self.mart.write(ops.card_order_totals(self.orders.read(spark), self.cards.read(spark), users))

    def _load_users(self, spark: SparkSession, run: str) -> None:
        """Add the users of a landed export; users already loaded keep their first row, so a repeated load adds nothing."""
        dim, rejected = user_ops.user_dimension(self.raw_users.read(spark, runs=[run]))
        self.user_rejects.append(rejected, run)
        if self.users.versions(spark):
            old = self.users.read(spark)
            dim = old.unionByName(insert_new_keys(dim, old, ["user_id"]))
        self.users.write(dim)
        self.loaded_users.append(spark.createDataFrame([(run,)], "run string"), run)


def customer_files_to_card_totals(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load users and orders into the warehouse and fully refresh order totals per card."""
    wh = CustomerWarehouse(target_dir or fresh_dir(spark, "customer_warehouse"))
    wh.run(spark, read_table(spark, data_dir, "shop_users"), _lines(spark, data_dir))
    return wh.mart.read(spark)


CUSTOMER_FILES_TO_CARD_TOTALS_SQL = f"""WITH {TYPED_LINES_SQL},
au AS (SELECT *, CASE WHEN regexp_matches(trim(age), '^[+-]?[0-9]+(\\.0*)?$')
         THEN TRY_CAST(regexp_extract(trim(age), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS a FROM shop_users),
u AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id
        ORDER BY exported_at, name, surname, a, email, phone, card_number NULLS FIRST) AS rn FROM au
      WHERE user_id IS NOT NULL AND length(user_id) <= 20 AND name IS NOT NULL AND surname IS NOT NULL
        AND email IS NOT NULL AND phone IS NOT NULL AND a IS NOT NULL) WHERE rn = 1),
cards AS (SELECT card_number, user_id FROM (SELECT card_number, user_id,
      row_number() OVER (PARTITION BY card_number ORDER BY exported_at, user_id) AS rn FROM u WHERE card_number IS NOT NULL) WHERE rn = 1),
o AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at, source_file, line_no) AS rn
      FROM valid WHERE card_number IS NOT NULL AND user_id IS NOT NULL) WHERE rn = 1)
SELECT o.card_number, c.user_id, u.name, u.surname, CAST(sum(o.t) AS DECIMAL(18,2)) AS total_amount, count(*) AS order_count
FROM o JOIN cards c USING (card_number) LEFT JOIN u ON c.user_id = u.user_id GROUP BY 1, 2, 3, 4"""


def orders_with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines widened with the latest attributes of their user."""
    latest = user_ops.latest_user_record(read_table(spark, data_dir, "shop_users")).select(
        "user_id", "name", "surname", "city", "country"
    )
    lines = _lines(spark, data_dir).select("source_file", "line_no", "order_id", "user_id")
    return left_join_skip_null_keys(lines, latest, ["user_id"]).select(
        "source_file", "line_no", "order_id", "user_id", "name", "surname", "city", "country"
    )


ORDERS_WITH_CUSTOMER_SQL = """WITH latest AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY exported_at DESC, name DESC NULLS LAST,
    surname DESC NULLS LAST, age DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST,
    card_number DESC NULLS LAST, city DESC NULLS LAST, country DESC NULLS LAST, gender DESC NULLS LAST,
    ip_address DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
  FROM shop_users WHERE user_id IS NOT NULL) WHERE rn = 1)
SELECT o.source_file, o.line_no, o.order_id, o.user_id, l.name, l.surname, l.city, l.country
FROM order_feed o LEFT JOIN latest l USING (user_id)"""


def order_line_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order lines per failing field (a line failing two fields counts under both), most frequent first."""
    checked = ops.typed_order_lines(_lines(spark, data_dir)).where("NOT is_valid")
    return (
        checked.select(F.explode("reasons").alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))
        .orderBy(F.desc("line_count"), "reason")
    )


ORDER_LINE_REJECTS_BY_REASON_SQL = f"""WITH {TYPED_CTE}
SELECT reason, count(*) AS line_count FROM (
  SELECT unnest(list_filter([CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN p IS NULL THEN 'price_per_unit' END,
    CASE WHEN product_name IS NULL THEN 'product_name' END, CASE WHEN q IS NULL THEN 'quantity' END,
    CASE WHEN t IS NULL THEN 'total_price' END], lambda x: x IS NOT NULL)) AS reason FROM typed)
GROUP BY 1"""


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold and revenue per product category, at the price each item was sold for."""
    return ops.category_sales(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "products"))


CATEGORY_SALES_SQL = """SELECT p.category, CAST(sum(i.quantity) AS BIGINT) AS total_quantity,
  CAST(sum(i.quantity * i.price) AS DECIMAL(18,2)) AS total_sales
FROM order_items i JOIN products p USING (product_id) GROUP BY 1"""


def linked_card_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of users whom shared payment cards connect, over any number of steps."""
    held = [read_table(spark, data_dir, name).select("user_id", "card_number") for name in ("shop_users", "order_feed")]
    return user_ops.linked_by_card(held[0].unionByName(held[1]))


LINKED_CARD_USERS_SQL = """WITH RECURSIVE held AS (
  SELECT DISTINCT user_id, card_number FROM (SELECT user_id, card_number FROM shop_users UNION ALL SELECT user_id, card_number FROM order_feed)
  WHERE user_id <> '' AND card_number <> ''),
near AS (SELECT DISTINCT a.user_id AS u, b.user_id AS v FROM held a JOIN held b USING (card_number)),
reach AS (SELECT u, v FROM near UNION SELECT r.u, n.v FROM reach r JOIN near n ON r.v = n.u),
grouped AS (SELECT u AS user_id, min(v) AS group_id, count(*) AS user_count FROM reach GROUP BY 1 HAVING count(*) > 1)
SELECT user_id, group_id, user_count, card_count FROM grouped JOIN (
  SELECT group_id, count(DISTINCT card_number) AS card_count FROM grouped JOIN held USING (user_id) GROUP BY 1) USING (group_id)"""


def products_bought_together(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Recommendations: for every product, the others that most often share an order with it."""
    return ops.products_bought_together(read_table(spark, data_dir, "order_items"), k)


PRODUCTS_BOUGHT_TOGETHER_SQL = """WITH i AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE product_id IS NOT NULL),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS order_count
      FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY order_count DESC, other_product_id) AS position,
  other_product_id, order_count FROM p QUALIFY position <= 5"""


def sales_stats_refresh(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Replace the table of sales statistics: total sales and top product per month."""
    table = VersionedTable(target_dir or fresh_dir(spark, "sales_stats"))
    orders = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("order_id"), F.col("o_orderdate").alias("ordered_at"))
    lines = read_table(spark, data_dir, "lineitem").select(
        F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("product_id"), F.col("l_extendedprice").alias("amount")
    )
    table.write(ops.monthly_sales_stats(orders, lines))
    return table.read(spark)


SALES_STATS_REFRESH_SQL = """WITH o AS (SELECT o_orderkey, min(o_orderdate) AS d FROM orders GROUP BY 1 HAVING d IS NOT NULL),
s AS (SELECT CAST(date_trunc('month', d) AS DATE) AS period, l_partkey,
        sum(CASE WHEN isfinite(l_extendedprice) THEN CAST(l_extendedprice AS DECIMAL(18,2)) ELSE 0 END) AS sales
      FROM lineitem JOIN o ON l_orderkey = o_orderkey GROUP BY 1, 2)
SELECT period, CAST(sum(sales) AS DECIMAL(18,2)) AS total_sales,
  first(l_partkey ORDER BY sales DESC, l_partkey) FILTER (l_partkey IS NOT NULL) AS top_product_id FROM s GROUP BY 1"""

"""Retail order lines: typing and validation, first-version selection, dimensions and marts.

Order lines arrive as text exactly as landed (see ``order_feed``): ``source_file``,
``line_no``, ``landed_at`` and the file's fields ``order_id``, ``product_name``,
``quantity``, ``price_per_unit``, ``total_price``, ``card_number``, ``user_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martflow.functions import bounded_broadcast, parse_decimal_text, parse_int_text, rounded_ratio, to_cents
from martflow.operators.quality import validate

# Arrival order of lines: file landing time, then file key, then position in the file.
ARRIVAL_ORDER = ["landed_at", "source_file", "line_no"]


def typed_order_lines(lines: DataFrame) -> DataFrame:
    """Type the text fields and record why a line is invalid.

    Valid means: ``order_id`` and ``product_name`` present, ``quantity`` an integer
    ('2.0' is 2; zero and negatives allowed), prices decimals written with a point.
    There is deliberately no sign, e-mail or total-consistency check. Adds
    ``quantity_int``, ``price``, ``total``, ``reasons`` and ``is_valid``.
    """
    typed = (
        lines.withColumn("quantity_int", parse_int_text("quantity"))
        .withColumn("price", parse_decimal_text("price_per_unit"))
        .withColumn("total", parse_decimal_text("total_price"))
    )
    return validate(
        typed,
        {
            "order_id": F.col("order_id").isNotNull(),
            "product_name": F.col("product_name").isNotNull(),
            "quantity": F.col("quantity_int").isNotNull(),
            "price_per_unit": F.col("price").isNotNull(),
            "total_price": F.col("total").isNotNull(),
        },
    )


def validation_report(lines: DataFrame) -> DataFrame:
    """One row per line: key, validity, reasons and the typed values."""
    return typed_order_lines(lines).select(
        "source_file",
        "line_no",
        "is_valid",
        "reasons",
        F.col("quantity_int").alias("quantity"),
        F.col("price").alias("price_per_unit"),
        F.col("total").alias("total_price"),
    )


def valid_typed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines with typed columns replacing the text ones."""
    return valid_lines(typed_order_lines(lines))


def valid_lines(checked: DataFrame) -> DataFrame:
    """The valid ones of lines from :func:`typed_order_lines`, with typed columns replacing the text ones."""
    return (
        checked.where("is_valid")
        .select(
            *[c for c in ("source_file", "line_no", "landed_at") if c in checked.columns],
            "order_id",
            "product_name",
            F.col("quantity_int").alias("quantity"),
            F.col("price").alias("price_per_unit"),
            F.col("total").alias("total_price"),
            *[c for c in ("card_number", "user_id") if c in checked.columns],
        )
    )


def first_version_per_key(df: DataFrame, key: str, order_by: list[str]) -> tuple[DataFrame, DataFrame]:
    """(winners, losers): per ``key`` the row that comes first by ``order_by`` wins.

    The winner is found with a ``min`` over a struct led by the ordering columns: an
    aggregate whose partial results are combined map-side, so a key with many versions
    shuffles one row per map task rather than all its rows, and no window has to hold a
    whole key group. ``order_by`` must make rows unique within a key. Losers are the
    other rows of the key.
    """
    others = [c for c in df.columns if c != key and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by], *[F.col(c) for c in others])
    winners = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(packed).alias("w"))
        .select(key, *[F.col(f"w.{c}").alias(c) for c in order_by + others])
        .select(*df.columns)
    )
    losers = df.join(winners.select(*order_by), order_by, "left_anti")
    return winners, losers


def order_versions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(winning lines, later versions) of each order id among valid lines, by arrival order."""
    valid = valid_typed_lines(lines)
    return first_version_per_key(valid, "order_id", ARRIVAL_ORDER)


def attach_product_ids(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order rows with ``product_id`` from the product dimension (NULL when the name is unknown)."""
    # One product may carry a tenth of all lines: broadcasting the (size-checked) dimension
    # keeps that product's lines from meeting in one shuffle partition.
    return orders.join(bounded_broadcast(products.select("product_name", "product_id")), "product_name", "left")


def product_sums(fact: DataFrame) -> DataFrame:
    """Units, revenue and number of orders per product. Sums of several loads can be added up."""
    return fact.groupBy("product_id", "product_name").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_price").cast("decimal(28,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def popularity(sums: DataFrame) -> DataFrame:
    """Per product: units, revenue, order count and revenue per unit (2 dp; NULL for zero units), from :func:`product_sums`."""
    return sums.groupBy("product_id", "product_name").agg(
        F.sum("units").cast("bigint").alias("total_quantity_sold"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_revenue"),
        F.sum("orders").cast("bigint").alias("order_count"),
        rounded_ratio(F.sum(to_cents("revenue")), F.sum("units") * F.lit(100), 2, "decimal(18,2)").alias("avg_price"),
    )


def product_popularity(fact: DataFrame) -> DataFrame:
    """Popularity of every product over the whole order fact."""
    return popularity(product_sums(fact))


def rows_per_file(lines: DataFrame) -> DataFrame:
    """Number of lines per source file, repeats included."""
    return lines.groupBy("source_file").agg(F.count(F.lit(1)).cast("bigint").alias("line_count"))


def order_key_audit(lines: DataFrame) -> DataFrame:
    """Order ids on two or more lines, and product names that differ only by case or spaces."""
    repeated = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .where("count > 1")
        .select(F.lit("repeated_order_id").alias("kind"), F.col("order_id").alias("value"), "count")
    )
    variants = (
        lines.where(F.col("product_name").isNotNull())
        .select(F.lower(F.trim("product_name")).alias("value"), "product_name")
        .distinct()
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("count"))
        .where("count > 1")
        .select(F.lit("name_variant").alias("kind"), "value", "count")
    )
    return repeated.unionByName(variants).select("kind", "value", F.col("count").cast("bigint"))


def split_dimension(fact: DataFrame, key: str, attributes: list[str]) -> tuple[DataFrame, DataFrame]:
    """Move ``attributes`` that depend on ``key`` into their own table: (fact without them, dimension).

    Raises when an attribute is not a function of the key, since the split would then
    lose information.
    """
    dim = fact.select(key, *attributes).distinct()
    clash = dim.groupBy(key).count().where("count > 1").limit(1).count()
    if clash:
        raise ValueError(f"{attributes} do not depend on {key} alone")
    return fact.drop(*attributes), dim


def card_order_totals(orders: DataFrame, cards: DataFrame, users: DataFrame) -> DataFrame:
    """Per card with orders: its user, name, surname, order total and order count."""
    per_card = orders.groupBy("card_number").agg(
        F.sum("total_price").cast("decimal(18,2)").alias("total_amount"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    )
    return (
        per_card.join(cards.select("card_number", "user_id"), "card_number")
        .join(users.select("user_id", "name", "surname"), "user_id", "left")
        .select("card_number", "user_id", "name", "surname", "total_amount", "order_count")
    )


def category_sales(order_items: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per product category, priced at each item's own price (not the catalogue's)."""
    items = order_items.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("quantity") * F.col("price")).alias("revenue")
    )
    return (
        items.join(bounded_broadcast(products.select("product_id", "category")), "product_id")
        .groupBy("category")
        .agg(F.sum("units").cast("bigint").alias("total_quantity"), F.sum("revenue").cast("decimal(18,2)").alias("total_sales"))
    )


def products_bought_together(order_items: DataFrame, k: int = 5) -> DataFrame:
    """For every product, the ``k`` others that most often share an order with it (ties by smaller id).

    Quantities and repeats within an order don't matter. Each pair is counted once, map-side first,
    so a product in every tenth order shuffles one row per partner and task.
    """
    bought = order_items.select("order_id", "product_id").dropna().distinct()
    pairs = (
        bought.withColumnRenamed("product_id", "a")
        .join(bought.withColumnRenamed("product_id", "b"), "order_id")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("order_count"))
    )
    sides = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id")),
                    F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id")))
    both = pairs.select(F.explode(sides).alias("side"), "order_count").select("side.*", "order_count")
    rank = Window.partitionBy("product_id").orderBy(F.desc("order_count"), "other_product_id")
    return (
        both.withColumn("position", F.row_number().over(rank))
        .where(F.col("position") <= k)
        .select("product_id", "position", "other_product_id", "order_count")
    )


def monthly_sales_stats(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Total sales and best-selling product per month of order.

    ``orders`` has ``order_id`` (one date per order counts, the earliest) and ``ordered_at``; ``lines`` has
    ``order_id``, ``product_id`` and ``amount`` (double). Amounts are rounded to cents before summing; missing,
    NaN and infinite ones count as 0. Lines without a product count in the total only.
    """
    amount = F.when(F.abs("amount") < float("inf"), F.round("amount", 2)).otherwise(0.0).cast("decimal(18,2)")
    dated = orders.groupBy("order_id").agg(F.trunc(F.min("ordered_at"), "month").alias("period")).where("period is not null")
    per_product = (
        lines.select("order_id", "product_id", amount.alias("amount"))
        .join(dated, "order_id")
        .groupBy("period", "product_id")
        .agg(F.sum("amount").alias("sales"))
    )
    best = F.when(F.col("product_id").isNotNull(), F.struct("sales", -F.col("product_id")))
    return per_product.groupBy("period").agg(
        F.sum("sales").cast("decimal(18,2)").alias("total_sales"), F.max_by("product_id", best).alias("top_product_id")
    )

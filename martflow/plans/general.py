"""Small general-purpose jobs over the order tables: range tagging and parity tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.operators import relational as ops
from martflow.sources import read_table


def classify_quantities(spark: SparkSession, data_dir: str, lo: int = 10, hi: int = 50) -> DataFrame:
    """Tag each line item's quantity small, medium or large."""
    li = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    return ops.classify_ranges(li, "l_quantity", lo, hi)


CLASSIFY_QUANTITIES_SQL = """SELECT l_orderkey, l_linenumber, l_quantity,
  CASE WHEN l_quantity < 10 THEN 'small' WHEN l_quantity <= 50 THEN 'medium' WHEN l_quantity > 50 THEN 'large' END AS size
FROM lineitem"""


def order_key_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct order key tagged even or odd."""
    return ops.label_parity(read_table(spark, data_dir, "orders"), "o_orderkey", distinct=True)


ORDER_KEY_PARITY_SQL = """SELECT DISTINCT o_orderkey, CASE WHEN ((o_orderkey % 2) + 2) % 2 = 0 THEN 'even' ELSE 'odd' END AS parity
FROM orders"""

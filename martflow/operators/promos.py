"""Promo codes: discount bands, validity states and table mutations published as new versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions import rounded_ratio

# Discount bands by discount_percent: label, lowest and highest percent (inclusive).
DISCOUNT_BANDS = [("1-20", 1, 20), ("21-40", 21, 40), ("41-60", 41, 60)]
OTHER_BAND = "other"


def discount_band_stats(promocodes: DataFrame) -> DataFrame:
    """Per band that has codes: count, min and max discount, and codes with a use limit."""
    band = None
    for label, lo, hi in DISCOUNT_BANDS:
        cond = F.col("discount_percent").between(lo, hi)
        band = F.when(cond, F.lit(label)) if band is None else band.when(cond, F.lit(label))
    return promocodes.groupBy(band.otherwise(F.lit(OTHER_BAND)).alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("code_count"),
        F.min("discount_percent").alias("min_discount"),
        F.max("discount_percent").alias("max_discount"),
        F.count("max_uses").cast("bigint").alias("limited_count"),
    )


def validity_state(as_of) -> Column:
    """'active' strictly inside (valid_from, valid_to), 'expired', 'not_started', else 'undefined'."""
    d = F.lit(as_of).cast("date")
    return (
        F.when((F.col("valid_from") < d) & (F.col("valid_to") > d), "active")
        .when(F.col("valid_to") < d, "expired")
        .when(F.col("valid_from") > d, "not_started")
        .otherwise("undefined")
    )


def promo_validity_stats(promocodes: DataFrame, as_of) -> DataFrame:
    """Per validity state on ``as_of``: count, mean discount (2 dp) and codes with a use limit."""
    return promocodes.groupBy(validity_state(as_of).alias("state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("code_count"),
        rounded_ratio(F.sum("discount_percent"), F.count("discount_percent"), 2, "decimal(10,2)").alias("avg_discount"),
        F.count("max_uses").cast("bigint").alias("limited_count"),
    )


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Rows with ``assignments`` applied where ``predicate`` is true (NULL leaves the row as is)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.withColumns(
        {c: F.when(hit, v.cast(df.schema[c].dataType)).otherwise(F.col(c)) for c, v in assignments.items()}
    )


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is not true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def deactivate_expired(promocodes: DataFrame, as_of) -> DataFrame:
    """``is_active`` set to 0 where ``valid_to`` is before ``as_of``."""
    return update_where(promocodes, F.col("valid_to") < F.lit(as_of).cast("date"), {"is_active": F.lit(0)})


def delete_exhausted(promocodes: DataFrame) -> DataFrame:
    """Codes whose uses have not reached their limit (no limit or unknown use count: kept)."""
    return delete_where(promocodes, F.col("used_count") >= F.col("max_uses"))


def acceptable(codes: DataFrame) -> DataFrame:
    """Codes with a discount of 1 to 100 and a use limit above 0; as in SQL checks, NULL passes."""
    discount, uses = F.col("discount_percent").between(1, 100), F.col("max_uses") > 0
    return codes.where(F.coalesce(discount, F.lit(True)) & F.coalesce(uses, F.lit(True)))

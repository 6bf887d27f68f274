"""Warehouse load steps: insert-only loads, conflict handling and surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martflow.operators.retail import first_version_per_key
from martflow.session import shared_dir

# monotonically_increasing_id() keeps the partition index in the bits above this position.
_ROW_BITS = 33


def insert_new_keys(batch: DataFrame, target: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``target`` (never an update)."""
    return batch.join(target.select(*keys).distinct(), keys, "left_anti")


def insert_ignore_conflicts(batch: DataFrame, target: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: the first row per key in the batch, if the key is new."""
    if len(keys) != 1:
        w = Window.partitionBy(*keys).orderBy(*order_by)
        first = batch.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    else:
        first, _ = first_version_per_key(batch, keys[0], order_by)
    return insert_new_keys(first, target, keys)


def number_rows(df: DataFrame, order_by: list[str], start: int | Column = 1, name: str = "row_no") -> DataFrame:
    """Dense consecutive numbers ``start, start+1, ...`` in ``order_by`` order, without a single-task sort.

    Rows are range-partitioned and sorted by ``order_by``, which must be unique per row;
    each row's position inside its partition comes from ``monotonically_increasing_id``
    and each partition's offset from a running total over the per-partition counts (one
    small row per partition). The partitioned rows are checkpointed to the shared folder
    first, so that counts and positions come from one copy, however the rest is planned.
    """
    parts = df.sparkSession.sparkContext.defaultParallelism
    tagged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
    )
    shared_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_part")  # one row per partition
        .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_part", "_pos", "_offset")
    )


def assign_surrogate_keys(names: DataFrame, key: str, existing: DataFrame | None, id_col: str, carry: Sequence[str] = ()) -> DataFrame:
    """Give unseen natural keys consecutive ids above the current maximum; known ids never change.

    Returns the new members only: (``id_col``, ``key``) and the columns in ``carry``, which must be equal wherever the key is.
    """
    distinct = names.select(key, *carry).where(F.col(key).isNotNull()).distinct()
    if existing is None:
        new, base = distinct, F.lit(0).cast("bigint")
    else:
        new = distinct.join(existing.select(key), key, "left_anti")
        base = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint")).scalar()
    return number_rows(new, [key], start=base + F.lit(1), name=id_col).select(id_col, key, *carry)

"""Join helpers that keep plans safe when one side or one key is large."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows we are willing to ship to every executor as a broadcast side.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after checking that it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the (usually tiny, dimension-sized)
    input. Beyond the bound the frame is returned unmarked, so the planner falls back
    to a shuffle join and adaptive execution can still pick a broadcast at run time.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def left_join_skip_null_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join that spreads rows with a NULL key over many partitions instead of one.

    A NULL key never matches, but a shuffle join hashes every NULL-key row to the same
    partition. When many rows carry no key (for instance order lines without a customer)
    that one task would hold them all. Both sides get an extra join column: a hash of the
    key for keyed rows on either side, so matching rows still meet,
    and a hash of the whole row for left rows with a NULL key, so those rows scatter
    across partitions and still match nothing. (A constant on the right would be folded
    away by the optimizer and the rows would meet in one partition again.) One scan of
    each side, one join.
    """
    has_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    by_key = F.xxhash64(*[F.col(k) for k in keys])
    by_row = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn("_spread", F.when(has_null, by_row).otherwise(by_key))
    salted_right = right.withColumn("_spread", by_key)
    joined = salted_left.join(salted_right, [*keys, "_spread"], "left").drop("_spread")
    return joined.select(*left.columns, *[c for c in right.columns if c not in keys])

"""General relational building blocks: tagging, parsing, unions and default columns."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def drop_lines_containing(lines: DataFrame, marker: str = "ERROR", column: str = "value") -> DataFrame:
    """Lines without ``marker`` anywhere in them (case-sensitive), to be parsed afterwards."""
    return lines.where(~F.col(column).contains(marker) | F.col(column).isNull())


def classify_ranges(df: DataFrame, column: str, lo=10, hi=50, name: str = "size") -> DataFrame:
    """'small' below ``lo``, 'medium' from ``lo`` to ``hi`` inclusive, 'large' above; NULL stays NULL."""
    c = F.col(column)
    return df.withColumn(
        name, F.when(c < lo, "small").when(c <= hi, "medium").when(c > hi, "large")
    )


def label_parity(df: DataFrame, column: str, distinct: bool = False, name: str = "parity") -> DataFrame:
    """'even' or 'odd' by true remainder (negative numbers too); ``distinct`` collapses repeats."""
    src = df.select(column).distinct() if distinct else df
    return src.withColumn(name, F.when(F.pmod(F.col(column), F.lit(2)) == 0, "even").otherwise("odd"))


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Treat several batches (for instance monthly files) as one table, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def first_common_value(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """The smallest value of ``column`` present on both sides; no row when there is none."""
    return (
        left.select(column)
        .join(right.select(column).distinct(), column, "left_semi")
        .agg(F.min(column).alias(column))
        .where(F.col(column).isNotNull())
    )


def denormalize(fact: DataFrame, dimensions: list[tuple[DataFrame, list[str]]]) -> DataFrame:
    """Widen a fact with the attributes of several dimensions (left joins, one per dimension)."""
    out = fact
    for dim, keys in dimensions:
        out = out.join(dim, keys, "left")
    return out


def parse_delimited(lines: DataFrame, sep: str, names: list[str], column: str = "value") -> DataFrame:
    """Split text records on a literal separator into named, trimmed fields (missing fields are NULL)."""
    parts = F.split(F.col(column), re.escape(sep))
    return lines.select(*[F.trim(F.get(parts, i)).alias(n) for i, n in enumerate(names)])


def global_stats(df: DataFrame, column: str) -> DataFrame:
    """Whole-table minimum, maximum and mean of ``column`` (NULLs on empty input)."""
    return df.agg(F.min(column).alias("min"), F.max(column).alias("max"), F.avg(column).alias("mean"))


def with_defaults(rows: DataFrame, schema, defaults: dict | None = None) -> DataFrame:
    """Shape ``rows`` to a table schema: named columns are cast, missing ones get their default (or NULL).

    The result can be appended to a table created with ``schema``, like an ``INSERT`` that
    names only some columns of a table with column defaults.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    defaults = defaults or {}
    cols = []
    for f in st:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


class temp_view:
    """Name a DataFrame for SQL for the duration of a ``with`` block, then drop the name."""

    def __init__(self, df: DataFrame, name: str):
        self.df, self.name = df, name

    def __enter__(self) -> str:
        self.df.createOrReplaceTempView(self.name)
        return self.name

    def __exit__(self, *exc) -> None:
        self.df.sparkSession.catalog.dropTempView(self.name)

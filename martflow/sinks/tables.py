"""Catalog tables with column defaults: create once, insert named columns."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def create_table_if_absent(spark: SparkSession, name: str, columns_ddl: str, location: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` a Parquet table at ``location``; ``columns_ddl`` may carry ``DEFAULT``s."""
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) USING parquet LOCATION '{location}'")


def insert_columns(df: DataFrame, table: str) -> None:
    """Append ``df`` to ``table`` naming only its own columns; the table fills the rest with defaults."""
    if not _NAME.match(table):
        raise ValueError(f"not a plain table name: {table!r}")
    view = f"_incoming_{uuid.uuid4().hex[:8]}"
    df.createOrReplaceTempView(view)
    try:
        cols = ", ".join(f"`{c}`" for c in df.columns)
        df.sparkSession.sql(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {view}")
    finally:
        df.sparkSession.catalog.dropTempView(view)

"""File and database readers. Every reader takes an explicit schema; inference is opt-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def scan_csv(spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """CSV files with a header row, from a folder, a glob or any Hadoop URI."""
    reader = spark.read.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(paths)


def scan_delimited(spark: SparkSession, paths: str | list[str], sep: str, schema: StructType | str) -> DataFrame:
    """Headerless UTF-8 records split on a (possibly multi-character) separator, fields by position.

    Quotes carry no meaning in these files; CRLF line ends and a missing final newline
    are accepted. Fields are trimmed and cast to the schema's types (NULL when they do
    not fit).
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    raw = (
        spark.read.option("sep", sep)
        .option("quote", "\u0000")
        .option("header", False)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .schema(StructType([StructField(f.name, StringType()) for f in st]))
        .csv(paths)
    )
    return raw.select(*[F.trim(F.col(f.name)).try_cast(f.dataType).alias(f.name) for f in st])


def scan_json_records(spark: SparkSession, paths: str | list[str], schema: StructType | str | None = None,
                      multiline: bool = False) -> DataFrame:
    """One row per JSON object (JSON lines, or a top-level array with ``multiline``); missing fields are NULL."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def scan_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A database table or ``(query) alias``; a numeric ``partition_column`` splits the read over tasks."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def sink_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "append") -> None:
    """Insert rows into a database table; each task commits its own partition."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def count_rows_per_file(df: DataFrame, name: str = "line_count") -> DataFrame:
    """Rows per input file of a file-based DataFrame (from the hidden ``_metadata`` column)."""
    return df.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).cast("bigint").alias(name))

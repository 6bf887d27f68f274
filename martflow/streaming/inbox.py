"""Streaming ingestion of files dropped into an inbox folder.

Each arriving CSV file is appended to a raw table once, tagged with its file name, and then
moved to an archive folder. One inbox may take several kinds of files, each with its own raw
table. The file source's checkpoint remembers which files were taken
and the ``foreachBatch`` writer overwrites the run of its own batch id, so stopping and
restarting the query neither loses nor repeats files. Moving files away happens after the
batch commits; Spark may leave the newest file in the inbox until the next run, which is
harmless because the checkpoint already knows it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martflow.operators.relational import union_batches
from martflow.sinks.append_log import AppendLog
from martflow.sinks.folders import matching_files, move_files

# Kinds of files that a shop's inbox takes, with their fields in order.
RAW_FIELDS = {
    "users": ["user_id", "name", "surname", "age", "email", "phone", "card_number"],
    "orders": ["order_id", "product_name", "quantity", "price_per_unit", "total_price", "card_number", "user_id"],
    "deliveries": [
        "delivery_id", "order_id", "product", "company", "cost", "courier_name", "courier_phone",
        "start_time", "end_time", "city", "warehouse", "address",
    ],
}


def inbox_stream(spark: SparkSession, inbox: str, schema: StructType | str, archive: str | None = None,
                 file_glob: str = "*.csv", max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of CSV files (with a header) arriving in ``inbox``, plus ``source_file``.

    Quoted fields may hold line breaks, commas and doubled quotes. Empty text is NULL.
    """
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    reader = spark.readStream.schema(st).option("header", True).option("pathGlobFilter", file_glob)
    reader = reader.option("multiLine", True).option("escape", '"')
    # a file may arrive long after it was written
    reader = reader.option("maxFileAge", "36500d")
    if archive:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    texts = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == StringType() else F.col(f.name) for f in st]
    return reader.csv(inbox).select(*texts, F.col("_metadata.file_name").alias("source_file"))


def ingest_to_raw(rows: DataFrame, raw: str, checkpoint: str, until_idle: bool = True):
    """Append each micro-batch of inbox rows to ``raw`` (one run per batch id, replaced on replay)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        AppendLog(raw).append(batch, f"{batch_id:09d}")

    writer = rows.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    if until_idle:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


def read_raw(spark: SparkSession, raw: str, schema: StructType | str) -> DataFrame:
    """Everything ingested so far; an empty table if no file has arrived yet."""
    st = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    return AppendLog(raw, StructType([*st.fields, StructField("source_file", StringType())])).read(spark)


def _text_fields(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def ingest_kinds(spark: SparkSession, inbox: str, root: str, kinds: dict[str, list[str]] = RAW_FIELDS) -> None:
    """Append every new file of ``inbox`` to the raw table of its kind, then move it to ``<root>/archive``.

    A file's kind is the beginning of its name (``orders_2026-05.csv``), and ``kinds`` names the text
    fields of each. Files of other kinds stay where they are. After a stop the next call goes on:
    files that were appended but not moved yet are only moved.
    """
    for kind, names in kinds.items():
        waiting = matching_files(spark, inbox, f"{kind}_*")
        if waiting:
            rows = inbox_stream(spark, inbox, _text_fields(names), file_glob=f"{kind}_*")
            ingest_to_raw(rows, f"{root}/raw/{kind}", f"{root}/checkpoints/{kind}")
            move_files(spark, inbox, f"{root}/archive", waiting)


def raw_rows(spark: SparkSession, root: str, kinds: dict[str, list[str]] = RAW_FIELDS) -> DataFrame:
    """All raw tables as ``(raw_table, fields)``, with a row's values in the order of its file."""
    tables = [
        read_raw(spark, f"{root}/raw/{kind}", _text_fields(names)).select(F.lit(kind).alias("raw_table"), F.array(*names).alias("fields"))
        for kind, names in kinds.items()
    ]
    return union_batches(tables)


def ingest_new_files(spark: SparkSession, inbox: str, raw: str, ledger: str, schema: StructType | str,
                     file_glob: str = "*.csv") -> str | None:
    """Batch landing: append CSV files whose name is not in the ledger yet, then record their names.

    Listing reads only paths (``binaryFile`` without its content column), so the ledger
    check costs nothing per byte of data. Lines are appended as one committed run and the
    names recorded under the same run id afterwards; readers trust only runs named in the
    ledger, so a stop in between lands the files again next time. A changed file under a
    known name is ignored. Returns the run id, or None when nothing is new.
    """
    ledger_log = AppendLog(ledger, StructType.fromDDL("source_file string"))
    listed = (
        spark.read.format("binaryFile").option("pathGlobFilter", file_glob).load(inbox)
        .select(F.col("path"), F.element_at(F.split("path", "/"), -1).alias("source_file"))
    )
    new = listed.join(ledger_log.read(spark).select("source_file"), "source_file", "left_anti")
    paths = [r.path for r in new.select("path").collect()]
    if not paths:
        return None
    run = uuid.uuid4().hex
    lines = spark.read.schema(schema).option("header", True).csv(paths).withColumn("source_file", F.col("_metadata.file_name"))
    AppendLog(raw).append(lines, run)
    ledger_log.append(spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "source_file string"), run)
    return run


def landed_lines(spark: SparkSession, raw: str, ledger: str) -> DataFrame:
    """Lines of the landings recorded in the ledger."""
    runs = AppendLog(ledger).runs(spark)
    if not runs:
        raise FileNotFoundError("nothing has landed yet")
    return AppendLog(raw).read(spark, runs=runs)

"""Deliveries: raw delivery lines into company, courier, warehouse and delivery tables."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions import bounded_broadcast
from martflow.operators.quality import validate
from martflow.operators.retail import ARRIVAL_ORDER, first_version_per_key
from martflow.operators.warehouse import assign_surrogate_keys, insert_new_keys
from martflow.session import fresh_dir
from martflow.sinks.append_log import AppendLog
from martflow.sinks.versioned import VersionedTable
from martflow.sources import read_table

# The tables beside the deliveries, and the fields that make up a member of each.
DIMENSIONS = {"company": ["company"], "courier": ["courier_name", "courier_phone"], "warehouse": ["city", "warehouse", "address"]}
TYPES = {"cost": (r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z", "decimal(18,2)"), "start_time": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
         "end_time": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date")}


def typed_deliveries(lines: DataFrame) -> DataFrame:
    """Delivery lines with ``typed_*`` columns for cost and days, ``is_valid`` and ``reasons``.

    A line needs an id; cost and days may be missing, but not unreadable. Spaces around them don't matter.
    """
    checks = {"delivery_id": F.col("delivery_id").isNotNull()}
    for name, (pattern, kind) in TYPES.items():
        text = F.trim(name)
        lines = lines.withColumn(f"typed_{name}", F.when(text.rlike(pattern), text.try_cast(kind)))
        checks[name] = F.col(name).isNull() | F.col(f"typed_{name}").isNotNull()
    return validate(lines, checks)


def _member(fields: list[str]) -> Column:
    """One text per combination of fields, NULLs included; NULL if all are NULL."""
    return F.when(F.coalesce(*fields).isNotNull(), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def delivery_files_to_warehouse(spark: SparkSession, data_dir: str, target_dir: str | None = None) -> DataFrame:
    """Load each delivery once, by its first valid line, with stable ids of its company, courier and warehouse.

    Below the target folder lie the tables company, courier, warehouse and deliveries, and the rejected
    lines with their reasons. A second run over the same lines adds no row and changes no id.
    """
    root = target_dir or fresh_dir(spark, "delivery_warehouse")
    checked = typed_deliveries(read_table(spark, data_dir, "deliveries"))
    VersionedTable(f"{root}/rejects").write(checked.where("not is_valid").drop("is_valid", *[f"typed_{n}" for n in TYPES]))
    valid = checked.where("is_valid").drop("is_valid", "reasons", *TYPES)
    new, _ = first_version_per_key(valid.withColumnsRenamed({f"typed_{n}": n for n in TYPES}), "delivery_id", ARRIVAL_ORDER)
    fact = AppendLog(f"{root}/deliveries")
    if fact.runs(spark):
        new = insert_new_keys(new, fact.read(spark), ["delivery_id"])
    # all four tables are filled from these rows; on disk they take no memory from the joins
    new = new.persist(StorageLevel.DISK_ONLY)
    try:
        loaded = new
        for name, fields in DIMENSIONS.items():
            members = new.select(*fields).distinct().withColumn("member", _member(fields))
            table = VersionedTable(f"{root}/{name}")
            known = table.read(spark) if table.versions(spark) else None
            added = assign_surrogate_keys(members, "member", known, f"{name}_id", fields).select("member", f"{name}_id", *fields)
            table.write(added if known is None else known.unionByName(added))
            ids = table.read(spark).select(f"{name}_id", *[F.col(f).alias(f"_{f}") for f in fields])
            same = reduce(and_, [F.col(f).eqNullSafe(F.col(f"_{f}")) for f in fields])
            loaded = loaded.join(bounded_broadcast(ids), same, "left")
        fact.append(
            loaded.select(
                "delivery_id", "order_id", *TYPES, *[c for name, fields in DIMENSIONS.items() for c in (f"{name}_id", *fields)]
            )
        )
    finally:
        new.unpersist()
    return fact.read(spark)

"""Account jobs on files of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.session import fresh_dir
from martflow.sinks.folders import existing_folders

# A name as written, and a whole amount that may have white space around it.
RECORD = r"^\s*([^:]*):\s*([+-]?[0-9]+)\s*\z"


def amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of ``name:amount`` in text files: ``(line, name, amount)``, the amount NULL if it can't be read."""
    lines = spark.read.text(folder).withColumnRenamed("value", "line")
    amount = F.when(F.col("line").rlike(RECORD), F.regexp_extract("line", RECORD, 2).try_cast("bigint"))
    return lines.select("line", F.regexp_extract("line", RECORD, 1).alias("name"), amount.alias("amount"))


def account_files_to_balances(spark: SparkSession, accounts_dir: str, transactions_dir: str, target_dir: str | None = None) -> DataFrame:
    """Add all transactions to the opening amounts of their accounts: ``(account, balance)``.

    Both folders hold text files of ``name:amount`` lines with any line ends. Unknown accounts are ignored, and without
    a transactions folder the opening amounts stay. An account that is listed twice opens with the sum. Below the target
    folder, ``balances`` has the result in the same format and ``unreadable`` the lines without a whole amount.
    """
    root = target_dir or fresh_dir(spark, "balances")
    opening = amounts(spark, accounts_dir)
    changes = amounts(spark, transactions_dir) if existing_folders(spark, [transactions_dir]) else opening.limit(0)
    unreadable = opening.unionByName(changes).where("amount IS NULL AND trim(line) <> ''")
    unreadable.select("line").write.mode("overwrite").text(f"{root}/unreadable")
    # one row per account on both sides, so a busy account is no burden to the join
    start = opening.where("amount IS NOT NULL").groupBy("name").agg(F.sum("amount").alias("opening"))
    change = changes.where("amount IS NOT NULL").groupBy("name").agg(F.sum("amount").alias("change"))
    balances = start.join(change, "name", "left").select("name", (F.col("opening") + F.coalesce("change", F.lit(0))).alias("balance"))
    balances.select(F.concat_ws(":", "name", "balance")).write.mode("overwrite").text(f"{root}/balances")
    return amounts(spark, f"{root}/balances").select(F.col("name").alias("account"), F.col("amount").alias("balance"))

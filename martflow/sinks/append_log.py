"""Append-only tables whose appends become visible atomically.

Each append is written by one Spark job into its own ``run=<id>`` folder. Spark writes
the folder's ``_SUCCESS`` marker only after every task has committed, so a reader that
takes just the folders with a marker never sees a half-written append, and a crashed
append is simply ignored and can be redone. Appends may carry a caller-chosen run id:
writing the same run id again replaces that run, which makes retries idempotent.

Many small runs make slow reads. :meth:`AppendLog.merge` copies all runs that no merge holds yet
into one ``merged=<n>`` folder of few files. A list of its runs is written before it, so a reader takes
each run either from there or from its own folder, and never from both. The small folders stay for readers
that started earlier; nothing reads them afterwards.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martflow.sinks.folders import committed_subfolders


class AppendLog:
    PREFIX, MERGED, LISTS = "run=", "merged=", "merged-runs="

    def __init__(self, path: str, schema: StructType | None = None):
        self.path = path.rstrip("/")
        self.schema = schema

    def _merged_runs(self, spark: SparkSession) -> dict[str, str]:
        """The committed merge that holds a run, by run id."""
        merges = committed_subfolders(spark, self.path, self.MERGED)
        if not merges:
            return {}
        lists = spark.read.text([f"{self.path}/{self.LISTS}{n}" for n in merges])
        file = F.regexp_extract(F.col("_metadata.file_path"), f"/{self.LISTS}([^/]+)/", 1)
        return {r.value: r.merge for r in lists.select("value", file.alias("merge")).collect()}

    def runs(self, spark: SparkSession) -> list[str]:
        """Committed run ids, in name order."""
        return committed_subfolders(spark, self.path, self.PREFIX, known=set(self._merged_runs(spark)))

    def append(self, df: DataFrame, run_id: str | None = None) -> str:
        """Write ``df`` as one committed run and return its id. A merged run cannot be written again."""
        rid = run_id or uuid.uuid4().hex
        if run_id and run_id in self._merged_runs(df.sparkSession):
            raise ValueError(f"run {run_id} is merged with others and can't be replaced")
        df.write.mode("overwrite").parquet(f"{self.path}/{self.PREFIX}{rid}")
        return rid

    def merge(self, spark: SparkSession) -> int:
        """Copy the runs that no merge holds yet into a new one; return their number. One merger at a time is assumed."""
        merged = self._merged_runs(spark)
        loose = [r for r in self.runs(spark) if r not in merged]
        if len(loose) > 1:
            # the name of a merge that stopped half-way is not used again
            name = uuid.uuid4().hex
            spark.createDataFrame([(r,) for r in loose], "value string").coalesce(1).write.text(f"{self.path}/{self.LISTS}{name}")
            rows = self.read(spark, with_run=True, runs=loose).hint("rebalance").sortWithinPartitions("run_id")
            rows.write.parquet(f"{self.path}/{self.MERGED}{name}")
        return len(loose) if len(loose) > 1 else 0

    def read(self, spark: SparkSession, with_run: bool = False, runs: list[str] | None = None) -> DataFrame:
        """Committed runs (all, or the given ones) as one table; empty with the declared schema when none.

        All run folders are read by one scan, however many appends the log holds, and all merges by another.
        """
        merged = self._merged_runs(spark)
        runs = committed_subfolders(spark, self.path, self.PREFIX, known=set(merged)) if runs is None else runs
        if not runs:
            if self.schema is None:
                raise FileNotFoundError(f"no committed run under {self.path} and no schema given")
            empty = spark.createDataFrame([], self.schema)
            return empty.withColumn("run_id", F.lit(None).cast("string")) if with_run else empty
        parts = []
        if loose := [r for r in runs if r not in merged]:
            df = spark.read.parquet(*[f"{self.path}/{self.PREFIX}{r}" for r in loose])
            parts.append(df.withColumn("run_id", F.regexp_extract(F.col("_metadata.file_path"), r"/run=([^/]+)/", 1)) if with_run else df)
        if merges := {merged[r] for r in runs if r in merged}:
            df = spark.read.parquet(*[f"{self.path}/{self.MERGED}{n}" for n in sorted(merges)])
            wanted = [r for r in runs if r in merged]
            if len(wanted) < sum(n in merges for n in merged.values()):
                df = df.where(F.col("run_id").isin(wanted))
            parts.append(df if with_run else df.drop("run_id"))
        return reduce(DataFrame.unionByName, parts)

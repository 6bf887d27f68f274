"""Full-refresh tables published as numbered versions.

Parquet folders cannot be updated in place, and overwriting a folder that the same job
reads from deletes its input first. A full refresh therefore writes the new contents to
the next ``version=N`` folder; readers take the newest version whose ``_SUCCESS`` marker
exists, so they never see an empty or half-written table. Old versions stay readable
until an operator removes them. One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.sinks.folders import committed_subfolders


class VersionedTable:
    """A table folder holding ``version=000001``, ``version=000002``, ... sub-folders."""

    PREFIX = "version="

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def versions(self, spark: SparkSession) -> list[int]:
        """Committed version numbers, ascending."""
        return sorted(int(v) for v in committed_subfolders(spark, self.path, self.PREFIX))

    def version_path(self, version: int) -> str:
        return f"{self.path}/{self.PREFIX}{version:06d}"

    def write(self, df: DataFrame) -> int:
        """Publish ``df`` as the next version and return its number."""
        spark = df.sparkSession
        existing = self.versions(spark)
        nxt = (existing[-1] if existing else 0) + 1
        df.write.mode("overwrite").parquet(self.version_path(nxt))
        return nxt

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame:
        """Read the newest committed version (or a given one)."""
        if version is None:
            existing = self.versions(spark)
            if not existing:
                raise FileNotFoundError(f"no committed version under {self.path}")
            version = existing[-1]
        return spark.read.parquet(self.version_path(version))

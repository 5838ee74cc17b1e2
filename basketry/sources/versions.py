"""A Parquet table that write-backs update in place, one version after the other."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    """A table whose readers always see the last complete version.

    A new version is written beside the current one, and a row in the log of
    versions then makes it current.  A run that fails before that leaves the
    table as it was.  One writer at a time.  With ``keep``, a new version takes the
    folder of the one so many versions before, instead of a folder of its own.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark, self.root, self.keep = spark, root.rstrip("/"), keep

    def _latest(self):
        try:
            log = self.spark.read.parquet(f"{self.root}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return log.agg(F.max(F.struct("number", "folder")).alias("last")).first().last

    def read(self, initial: DataFrame) -> DataFrame:
        """The current version, or ``initial`` if nothing was written yet."""
        last = self._latest()
        return initial if last is None else self.spark.read.parquet(f"{self.root}/{last.folder}")

    def write(self, df: DataFrame) -> DataFrame:
        """Make ``df``, which may be derived from the current version, the new one."""
        last = self._latest()
        number = last.number + 1 if last else 1
        folder = f"version-{number % self.keep if self.keep else uuid.uuid4().hex}"
        df.write.mode("overwrite" if self.keep else "errorifexists").parquet(f"{self.root}/{folder}")
        row = self.spark.createDataFrame([(number, folder)], "number bigint, folder string")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return self.spark.read.parquet(f"{self.root}/{folder}")

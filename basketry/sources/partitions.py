"""A Parquet table in partitions, of which a write replaces only some."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.utils import AnalysisException

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A table whose partitions are replaced together or not at all.

    New files are written beside the current ones.  A row in the log of
    versions, which lists the folder of every partition, then makes them current, so readers
    see whole versions and a failed run changes nothing.  Partitions that a
    write doesn't name keep their files.  One writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, by: list[str]):
        self.spark, self.root, self.by = spark, root.rstrip("/"), by
        # Spark takes partition columns last, after those in the files.
        self.schema = T.StructType([f for f in schema if f.name not in by] + [schema[c] for c in by])

    def _current(self) -> tuple[int, dict[tuple, str]]:
        """Number of the last version, and the folder of each partition."""
        try:
            log = self.spark.read.parquet(f"{self.root}/versions")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        last = log.orderBy(F.desc("number")).first()
        return last.number, {tuple(p.partition): p.folder for p in last.partitions}

    def read(self, only: Iterable[tuple] | None = None) -> DataFrame:
        """The current version, or those of its partitions whose values are in ``only``."""
        _, folders = self._current()
        paths = [f"{self.root}/{f}" for p, f in folders.items() if only is None or p in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.root).parquet(*paths).select(*self.schema.names)

    def replace(self, df: DataFrame, partitions: Iterable[tuple]) -> None:
        """Make ``df``, which may be derived from the table, the only content of ``partitions``."""
        number, folders = self._current()
        new = f"written={uuid.uuid4().hex}"
        # Rebalancing gives each partition few files, and a large one several tasks.
        df.select(*self.schema.names).hint("rebalance", *self.by).write.partitionBy(*self.by).parquet(f"{self.root}/{new}")
        written = self.spark.read.schema(self.schema).parquet(f"{self.root}/{new}").select(*self.by).distinct().collect()
        folders = {p: f for p, f in folders.items() if p not in set(partitions)}
        for p in map(tuple, written):
            folders[p] = "/".join([new, *(f"{c}={NO_VALUE if v is None else v}" for c, v in zip(self.by, p))])
        values = T.StructType([self.schema[c] for c in self.by])
        entry = T.StructType().add("partition", values).add("folder", "string")
        log = self.spark.createDataFrame([(number + 1, list(folders.items()))],
                                         T.StructType().add("number", "long").add("partitions", T.ArrayType(entry)))
        log.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

"""A keyed table that streaming jobs upsert into, one micro-batch at a time.

Each micro-batch writes its changed rows to a slot of its own, replacing what
a first attempt left there, so a replay never double-counts.  After `SLOTS`
batches their rows and the last snapshot become a new snapshot, and the slots are
used again.  The current table is the newest row of every key, so what it
reads doesn't grow with the number of batches.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.utils import AnalysisException

from basketry.operators.keyed import latest_per_key
from basketry.sources.versions import VersionedTable

SLOTS = 16
BATCH, WRITTEN = "__batch", "__written"


class KeyedEpochTable:
    """A table at ``path`` with one current row for each ``key``.

    Batches of a new checkpoint start from number 0 again and still replace what
    earlier ones wrote.  A table that only ever sees one checkpoint, with ``one_stream``, can be
    read as it was before a batch.
    """

    def __init__(self, path: str, key, one_stream: bool = False):
        self.path, self.one_stream = path.rstrip("/"), one_stream
        self.key = [key] if isinstance(key, str) else list(key)

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: store this batch's rows (absolute values)."""
        spark, batch_id = batch.sparkSession, int(batch_id)
        if batch_id % SLOTS == 0:
            rows = self._newest(spark, batch_id if self.one_stream else None)
            if rows is not None:
                VersionedTable(spark, f"{self.path}/snapshot", keep=2).write(rows)
        stamped = batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).withColumn(WRITTEN, F.lit(time.time_ns()))
        stamped.write.mode("overwrite").parquet(f"{self.path}/batches/slot={batch_id % SLOTS}")

    def _newest(self, spark: SparkSession, before: int | None) -> DataFrame | None:
        found = VersionedTable(spark, f"{self.path}/snapshot", keep=2).read(None)
        try:
            batches = spark.read.parquet(f"{self.path}/batches").drop("slot")
            found = batches if found is None else found.unionByName(batches, allowMissingColumns=True)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
        if found is not None and before is not None:
            found = found.where(F.col(BATCH) < before)
        return found and latest_per_key(found, self.key, [WRITTEN])

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The newest row of every key, before batch ``before`` if given; None if nothing was ever written."""
        rows = self._newest(spark, before)
        return rows and rows.drop(BATCH, WRITTEN)


def start_query(writer, checkpoint: str, trigger: str | None):
    """Start ``writer`` with a checkpoint; ``trigger=None`` drains what is
    available now and stops, otherwise it runs every ``trigger`` interval."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


__all__ = ["KeyedEpochTable", "start_query"]

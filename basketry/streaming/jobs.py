"""Streaming jobs over arriving transaction and receipt files.

All read new files from a folder with a declared schema, keep their state in
the checkpoint, and can be stopped and restarted at any point: the source
offsets, the operator state and the sink commits are all recorded there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from basketry.functions.dates import as_date, epoch_seconds, utc_date, utc_month, utc_year
from basketry.functions.money import decimal_lit, money_mean
from basketry.schemas import PURCHASES, RECEIPTS
from basketry.sources.keyed_writer import update_items
from basketry.streaming.sink import KeyedEpochTable, start_query

FIVE_MINUTES = "5 minutes"


def _read_stream(spark: SparkSession, source_dir: str, schema: T.StructType, fmt: str,
                 max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


# -- lifetime totals per buyer ----------------------------------------------

def purchase_totals(stream: DataFrame) -> DataFrame:
    """Lifetime purchase count, spend and last purchase date per buyer.

    No watermark: a late row still counts.  The state holds one row per
    buyer, and each trigger emits the absolute totals of the buyers it
    touched, so writing a batch twice is harmless.
    """
    return (stream.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum("total_price").alias("total_spend"),
                 F.max("transaction_date").alias("last_purchase_date")))


def inactivity_from_totals(totals: DataFrame, days: int = 180, as_of=None) -> DataFrame:
    """Inactivity flags read off the streamed totals at query time.

    A buyer turns inactive when no purchase arrives, so the flag is derived
    from ``last_purchase_date`` when read (``as_of`` defaults to today's
    UTC date) instead of being kept in the stream's state.
    """
    ref = as_date(as_of) if as_of is not None else utc_date(F.current_timestamp())
    return totals.select("customer_id",
                         (F.datediff(ref, "last_purchase_date") > F.lit(int(days))).alias("inactive"))


def start_purchase_totals(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                          trigger: str | None = FIVE_MINUTES, fmt: str = "parquet",
                          max_files_per_trigger: int | None = None, profile_store=None):
    """Keep the totals in the keyed table at ``sink_dir`` current.

    With ``profile_store``, the client factory of a keyed store, every trigger also sets
    the totals of the buyers it touched on their profiles there.
    """
    stream = _read_stream(spark, source_dir, PURCHASES, fmt, max_files_per_trigger)
    sink = KeyedEpochTable(sink_dir, "customer_id")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        if profile_store is None:
            return sink.upsert(batch, batch_id)
        batch = batch.persist()
        try:
            sink.upsert(batch, batch_id)
            update_items(batch, profile_store, "customer_id")
        finally:
            batch.unpersist()

    writer = purchase_totals(stream).writeStream.outputMode("update").foreachBatch(upsert)
    return start_query(writer, checkpoint, trigger)


# -- store and month totals -------------------------------------------------

def store_monthly_sales(stream: DataFrame) -> DataFrame:
    """Sales and revenue per store and UTC month; late sales update their month."""
    return (stream.where(F.col("purchase_date").isNotNull())
            .groupBy("store_code", utc_year("purchase_date").alias("sale_year"),
                     utc_month("purchase_date").alias("sale_month"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("purchase_amount").alias("revenue")))


def start_store_monthly_sales(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint: str,
                              trigger: str | None = FIVE_MINUTES, fmt: str = "parquet",
                              max_files_per_trigger: int | None = None):
    stream = _read_stream(spark, source_dir, RECEIPTS, fmt, max_files_per_trigger)
    sink = KeyedEpochTable(sink_dir, ["store_code", "sale_year", "sale_month"])
    writer = store_monthly_sales(stream).writeStream.outputMode("update").foreachBatch(sink.upsert)
    return start_query(writer, checkpoint, trigger)


# -- first copy of each sale ------------------------------------------------

_COPY_ORDER = ["arrived_at", "purchase_date", "purchase_amount", "store_code", "customer_id"]


def first_copies(stream: DataFrame) -> DataFrame:
    """Per transaction id: its earliest-arriving copy and when it was seen.

    A streaming aggregate (state in the JVM state store, one row per id ever
    seen) keeps the earliest copy, and the first and latest trigger time in
    which the id arrived.  An id whose first and latest trigger are the
    current one is new; a copy redelivered arbitrarily late only moves the
    latest trigger time, so the id is never new again.  Copies arriving in
    the same trigger are resolved by arrival time.
    """
    copy = F.struct(*[F.col(c).alias(c) for c in _COPY_ORDER])
    stamped = stream.select("transaction_id", copy.alias("copy"), F.current_timestamp().alias("seen_at"))
    return stamped.groupBy("transaction_id").agg(
        F.min("copy").alias("first"), F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"))


class _NewCopies:
    """foreachBatch sink: append the ids first seen in this trigger, one
    folder per trigger so a replayed trigger replaces its own output."""

    def __init__(self, output_dir: str):
        self.output_dir = output_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        new = batch.where(F.col("first_seen") == F.col("last_seen"))
        out = new.select(*[F.col(f"first.{c}").alias(c) if c != "transaction_id" else F.col(c)
                           for c in [f.name for f in RECEIPTS.fields]])
        out.write.mode("overwrite").parquet(f"{self.output_dir}/epoch={int(batch_id)}")


def read_first_copies(spark: SparkSession, output_dir: str) -> DataFrame:
    """The emitted first copies, all triggers together."""
    return spark.read.parquet(output_dir).select(*[f.name for f in RECEIPTS.fields])


def start_first_copies(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                       trigger: str | None = None, fmt: str = "parquet",
                       max_files_per_trigger: int | None = None):
    stream = _read_stream(spark, source_dir, RECEIPTS, fmt, max_files_per_trigger)
    writer = first_copies(stream).writeStream.outputMode("update").foreachBatch(_NewCopies(output_dir))
    return start_query(writer, checkpoint, trigger)


# -- running-mean anomalies -------------------------------------------------

ANOMALY_FLAGS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("purchase_amount", T.DecimalType(18, 2)),
    T.StructField("running_avg", T.DoubleType()),
    T.StructField("arrived_at", T.TimestampType()),
])

def running_anomalies(sales: DataFrame, before: DataFrame | None = None, multiplier=1.5) -> tuple[DataFrame, DataFrame]:
    """Sales above ``multiplier`` times their buyer's running mean, and every buyer's new totals.

    The mean covers the buyer's sales up to and including this one in arrival
    order (arrived_at, transaction_id, purchase_amount), from the totals in ``before``
    on: ``customer_id``, number ``n`` and sum ``total``.  Sums run within a buyer's hour of
    arrivals; what came before that hour is added from sums of whole hours.  A
    buyer with a large share of the sales is so spread over many tasks.
    """
    hour = F.floor(epoch_seconds("arrived_at") / 3600)
    rows = sales.where("customer_id is not null and purchase_amount is not null").select(
        "transaction_id", "customer_id", "purchase_amount", "arrived_at", hour.alias("hour"))
    order = Window.partitionBy("customer_id", "hour").orderBy("arrived_at", "transaction_id", "purchase_amount")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("n", F.count("*").over(so_far)).withColumn("total", F.sum("purchase_amount").over(so_far))
    hours = rows.groupBy("customer_id", "hour").agg(F.count("*").alias("n"), F.sum("purchase_amount").alias("total"))
    if before is None:
        before = hours.select("customer_id", "n", "total").limit(0)
    before = before.select("customer_id", F.col("n").alias("old_n"), F.col("total").alias("old_total"))
    zero = F.lit(0).cast("decimal(28,2)")
    earlier = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.join(before, "customer_id", "left").select(
        "customer_id", "hour",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + F.coalesce("old_n", F.lit(0))).alias("earlier_n"),
        (F.coalesce(F.sum("total").over(earlier), zero) + F.coalesce("old_total", zero)).cast("decimal(28,2)").alias("earlier_total"))
    n, total = F.col("n") + F.col("earlier_n"), (F.col("total") + F.col("earlier_total")).cast("decimal(28,2)")
    flags = rows.join(carried, ["customer_id", "hour"]).where(F.col("purchase_amount") * n > decimal_lit(multiplier) * total)
    totals = hours.groupBy("customer_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(before, "customer_id", "left")
    return (flags.select("transaction_id", "customer_id", "purchase_amount", money_mean(total, n).alias("running_avg"), "arrived_at"),
            totals.select("customer_id", (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("n"),
                          (F.col("total") + F.coalesce("old_total", zero)).cast("decimal(28,2)").alias("total")))


class _RunningAnomalies:
    """foreachBatch sink: flags in one folder for each trigger, and the buyers' totals for the next one.

    A replayed trigger starts from the totals before it and replaces its own output.
    """

    def __init__(self, output_dir: str, checkpoint: str, multiplier):
        self.output_dir, self.checkpoint, self.multiplier = output_dir.rstrip("/"), checkpoint.rstrip("/"), multiplier

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        totals = KeyedEpochTable(f"{self.checkpoint}/buyer-totals", "customer_id", one_stream=True)
        flags, new = running_anomalies(batch, totals.current(batch.sparkSession, before=int(batch_id)), self.multiplier)
        flags.write.mode("overwrite").parquet(f"{self.output_dir}/epoch={int(batch_id)}")
        totals.upsert(new, batch_id)


def read_running_anomalies(spark: SparkSession, output_dir: str) -> DataFrame:
    """The flagged sales of all triggers together."""
    return spark.read.schema(ANOMALY_FLAGS).parquet(output_dir).select(*ANOMALY_FLAGS.names)


def start_running_anomalies(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                            trigger: str | None = None, fmt: str = "parquet",
                            max_files_per_trigger: int | None = None, multiplier=1.5):
    """Flag sales as they arrive.  The buyers' totals lie in the checkpoint; a new one needs a new ``output_dir``."""
    stream = _read_stream(spark, source_dir, RECEIPTS, fmt, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(_RunningAnomalies(output_dir, checkpoint, multiplier))
    return start_query(writer, checkpoint, trigger)

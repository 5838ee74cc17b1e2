"""Streaming jobs over files landing in a folder, stopped and restarted."""

import datetime as dt
import os
import random
import re
from decimal import Decimal

from pyspark.sql import Window, functions as F

from basketry.schemas import PURCHASES, RECEIPTS
from basketry.streaming import jobs
from basketry.streaming.sink import SLOTS, KeyedEpochTable

from tests.conftest import norm, rows_of

BASE = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def _receipts(n=600, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        arrived = BASE + dt.timedelta(minutes=7 * i)
        cust = None if i % 97 == 0 else (1 if rnd.random() < 0.3 else rnd.randint(2, 25))
        amount = None if i % 89 == 0 else Decimal(rnd.choice(["10.00", "20.00", "30.00", "95.50", "400.00"]))
        when = None if i % 83 == 0 else arrived - dt.timedelta(days=rnd.choice([0, 0, 0, 3, 40]))
        rows.append((1000 + i, cust, amount, when, f"ST-{rnd.randint(1, 4)}", arrived))
    # Redeliveries: same values, arriving later (some in the same file).
    for j in range(0, n, 13):
        t, c, a, w, s, arr = rows[j]
        rows.append((t, c, a, w, s, arr + dt.timedelta(minutes=rnd.choice([1, 3000]))))
    rows.sort(key=lambda r: r[5])
    return rows


def _land(spark, rows, schema, inbox, files):
    size = (len(rows) + files - 1) // files
    for k in range(files):
        chunk = rows[k * size:(k + 1) * size]
        spark.createDataFrame(chunk, schema).coalesce(1).write.mode("append").parquet(inbox)
        yield k


def _run_two_legs(spark, rows, schema, base, start, files=6):
    inbox, checkpoint = os.path.join(base, "inbox"), os.path.join(base, "ckpt")
    landing = _land(spark, rows, schema, inbox, files)
    for leg in (files // 2, files - files // 2):
        for _ in range(leg):
            next(landing)
        start(inbox, checkpoint).awaitTermination()


def test_purchase_totals_equal_batch_after_restart(spark, scratch):
    rnd = random.Random(2)
    rows = [(i, rnd.choice([None, 1, 2, 3, 4]), dt.date(2024, 1, 1 + i % 28) if i % 11 else None,
             None if i % 7 == 0 else Decimal(rnd.randint(-50, 500)), "Toys", "card", "ST-1", "web",
             BASE + dt.timedelta(hours=i)) for i in range(300)]
    rows += rows[:20]
    sink = os.path.join(scratch, "totals")

    def start(inbox, ckpt):
        return jobs.start_purchase_totals(spark, inbox, sink, ckpt, trigger=None, max_files_per_trigger=1)

    _run_two_legs(spark, rows, PURCHASES, scratch, start)
    got = KeyedEpochTable(sink, "customer_id").current(spark)
    batch = jobs.purchase_totals(spark.createDataFrame(rows, PURCHASES))
    assert rows_of(got) == rows_of(batch)
    flags = {r.customer_id: r.inactive for r in jobs.inactivity_from_totals(got, 180, "2024-07-28").collect()}
    last = {r.customer_id: r.last_purchase_date for r in got.collect()}
    assert flags == {c: (None if d is None else (dt.date(2024, 7, 28) - d).days > 180) for c, d in last.items()}


def test_store_monthly_sales_equal_batch(spark, scratch):
    rows = _receipts()
    sink = os.path.join(scratch, "monthly")

    def start(inbox, ckpt):
        return jobs.start_store_monthly_sales(spark, inbox, sink, ckpt, trigger=None, max_files_per_trigger=1)

    _run_two_legs(spark, rows, RECEIPTS, scratch, start)
    got = KeyedEpochTable(sink, ["store_code", "sale_year", "sale_month"]).current(spark)
    assert rows_of(got) == rows_of(jobs.store_monthly_sales(spark.createDataFrame(rows, RECEIPTS)))


def test_first_copies_emit_each_sale_once(spark, scratch):
    rows = _receipts()
    out = os.path.join(scratch, "first")

    def start(inbox, ckpt):
        return jobs.start_first_copies(spark, inbox, out, ckpt, trigger=None, max_files_per_trigger=1)

    _run_two_legs(spark, rows, RECEIPTS, scratch, start)
    got = jobs.read_first_copies(spark, out)
    first = {}
    for r in rows:
        if r[0] not in first or r[5] < first[r[0]][5]:
            first[r[0]] = r
    assert got.count() == len(first)
    assert {(r[0], norm(r[1])) for r in got.select("transaction_id", "arrived_at").collect()} == \
        {(t, norm(r[5])) for t, r in first.items()}


def test_running_anomalies_match_window(spark, scratch):
    rows = _receipts()
    out = os.path.join(scratch, "flags")

    def start(inbox, ckpt):
        return jobs.start_running_anomalies(spark, inbox, out, ckpt, trigger=None, max_files_per_trigger=1)

    _run_two_legs(spark, rows, RECEIPTS, scratch, start)
    got = jobs.read_running_anomalies(spark, out)
    df = spark.createDataFrame(rows, RECEIPTS).where("customer_id is not null and purchase_amount is not null")
    w = (Window.partitionBy("customer_id").orderBy("arrived_at", "transaction_id", "purchase_amount")
         .rowsBetween(Window.unboundedPreceding, 0))
    ref = (df.withColumn("s", F.sum("purchase_amount").over(w)).withColumn("n", F.count(F.lit(1)).over(w))
           .where(F.col("purchase_amount") * F.col("n") > F.col("s") * F.lit(Decimal("1.5")))
           .select("transaction_id", "customer_id", "purchase_amount",
                   (F.col("s").cast("double") / F.col("n")).alias("running_avg"), "arrived_at"))
    assert rows_of(got) == rows_of(ref)


def test_replayed_trigger_flags_the_same_sales(spark, scratch):
    """A trigger that runs again, with other totals already written by its first attempt, gives the same flags."""
    df = spark.createDataFrame(_receipts(), RECEIPTS)
    sink = jobs._RunningAnomalies(os.path.join(scratch, "flags"), os.path.join(scratch, "ckpt"), 1.5)
    first, second = df.where("transaction_id < 1300"), df.where("transaction_id >= 1300")
    for batch_id in range(SLOTS + 2):
        sink(first if batch_id == 0 else second if batch_id == SLOTS else df.limit(0), batch_id)
        if batch_id in (0, SLOTS):
            once = rows_of(jobs.read_running_anomalies(spark, sink.output_dir))
            sink(first if batch_id == 0 else second, batch_id)
            assert rows_of(jobs.read_running_anomalies(spark, sink.output_dir)) == once
    totals = KeyedEpochTable(f"{sink.checkpoint}/buyer-totals", "customer_id").current(spark)
    assert rows_of(totals) == rows_of(df.where("customer_id is not null and purchase_amount is not null").groupBy("customer_id").agg(
        F.count("*").alias("n"), F.sum("purchase_amount").alias("total")))


def test_hot_buyer_is_spread_over_tasks(spark):
    """Made-up sales, 40 % of them by one buyer: no step takes all of that buyer's rows together."""
    df = spark.range(4000).selectExpr("id AS transaction_id", "if(id % 5 < 2, 1, id) AS customer_id", "cast(id % 90 AS decimal(18,2)) AS purchase_amount",
                                      "timestamp_seconds(id * 600) AS arrived_at")
    flags, _ = jobs.running_anomalies(df)
    plan = flags._jdf.queryExecution().optimizedPlan().toString()
    # Windows over sales are by buyer and hour; the one by buyer alone is over sums of hours.
    specs = [line.split("windowspecdefinition(")[1] for line in plan.splitlines() if "windowspecdefinition(" in line]
    by_sale = [spec for spec in specs if "arrived_at" in spec]
    assert by_sale and all(re.match(r"customer_id#\d+L, hour#\d+L, arrived_at", spec) for spec in by_sale)
    assert "Python" not in plan and "Pandas" not in plan


def test_table_keeps_newest_rows_and_reads_few_batches(spark, scratch):
    table, rows = KeyedEpochTable(os.path.join(scratch, "kv"), ["k"]), lambda *r: spark.createDataFrame(r, "k int, v int")
    assert table.current(spark) is None
    for batch_id in range(2 * SLOTS + 3):
        for _ in range(1 + (batch_id % 7 == 0)):  # some are replayed
            table.upsert(rows((1, batch_id), (batch_id + 10, 0)), batch_id)
    want = {1: 2 * SLOTS + 2} | {i + 10: 0 for i in range(2 * SLOTS + 3)}
    assert {r.k: r.v for r in table.current(spark).collect()} == want
    assert len(os.listdir(os.path.join(scratch, "kv", "batches"))) == SLOTS
    # After a reset of the checkpoint, numbers start again and the new values count.
    table.upsert(rows((1, -1)), 0)
    table.upsert(rows((12, -1)), 1)
    assert {r.k: r.v for r in table.current(spark).collect()} == want | {1: -1, 12: -1}

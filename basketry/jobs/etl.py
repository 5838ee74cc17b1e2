"""Jobs that write their results: file ETL, report exports and profile
write-backs.

Outputs go to the given folder or, when none is given, to a fresh folder
under the session's shared checkpoint folder.  Each job returns what it
wrote, read back.  Keyed write-backs never overwrite the table they read:
the new table state goes to a new location.

Command line::

    python -m basketry.jobs.etl vehicles --input <export> --output <folder> --min-year 2018
    python -m basketry.jobs.etl run <job> --data <folder of tables> --output <folder> [--as-of ...]
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from basketry.operators.keyed import keyed_put, keyed_update, latest_per_key
from basketry.plans import categories, orders, profiles, purchases, receipts, staff
from basketry.plans.common import purchase_summary, resolve_as_of
from basketry.schemas import PURCHASES, RECEIPTS, SHOPPERS, VEHICLES
from basketry.session import cut_lineage, run_dir
from basketry.sources.connectors import connector_bounds, connector_read, connector_write
from basketry.sources.files import ingest_csv, parquet_overwrite, parquet_write_new, read_csv_with_quarantine
from basketry.sources.keyed_store import keyed_store_scan
from basketry.sources.keyed_writer import put_items, update_items
from basketry.sources.partitions import PartitionedTable
from basketry.sources.replication import ParquetStore, replicate_tables as _replicate
from basketry.sources.versions import VersionedTable
from basketry.sources.tables import Tables, read_table


def _out(spark: SparkSession, output: str | None, job: str) -> str:
    return output or run_dir(spark, job)


# -- file ETL -----------------------------------------------------------------

def filter_vehicle_export(spark: SparkSession, input_path: str, output: str, min_year: int = 2018,
                          fmt: str = "parquet", quarantine: str | None = None) -> DataFrame:
    """Read a vehicle export (Parquet or CSV with a header) with the declared
    schema, keep model years ``min_year`` and later, replace ``output``.

    Malformed CSV lines go to ``quarantine``."""
    if fmt == "csv":
        raw, bad = read_csv_with_quarantine(spark, input_path, VEHICLES)
        parquet_overwrite(bad, _out(spark, quarantine, "vehicle_quarantine"))
    else:
        raw = spark.read.schema(VEHICLES).parquet(input_path)
    parquet_overwrite(orders.recent_vehicles(raw, min_year), output)
    return spark.read.schema(VEHICLES).parquet(output)


def vehicle_filter_etl(spark: SparkSession, data_dir: str, output: str | None = None,
                       min_year: int = 2018) -> DataFrame:
    return filter_vehicle_export(spark, f"{data_dir.rstrip('/')}/vehicles.parquet",
                                 _out(spark, output, "vehicle_filter_etl"), min_year)


def high_value_order_etl(spark: SparkSession, data_dir: str, output: str | None = None,
                         rate=0, as_of=None, min_amount=1000) -> DataFrame:
    """Category totals of high-value lines, customer orders and employee
    experience, each written to a new folder under ``output``."""
    out = _out(spark, output, "high_value_order_etl")
    t = Tables(spark, data_dir)
    parquet_write_new(orders.sales_by_category(t.order_lines, min_amount), f"{out}/category_sales")
    parquet_write_new(orders.customer_orders(t.order_lines, t.shoppers, rate, min_amount),
                      f"{out}/customer_orders")
    parquet_write_new(staff.employee_experience(t.staff, as_of), f"{out}/employee_experience")
    return spark.read.parquet(f"{out}/category_sales")


def repeat_customer_report(spark: SparkSession, data_dir: str, output: str | None = None,
                           min_purchases: int = 2) -> DataFrame:
    """Rank known repeat customers by transactions; replace the report folder."""
    out = _out(spark, output, "repeat_customer_report")
    t = Tables(spark, data_dir)
    parquet_overwrite(purchases.repeat_customers(t.purchases, t.shoppers, min_purchases), out)
    return spark.read.parquet(out).orderBy(F.desc("purchase_count"), F.asc("customer_id"))


def staff_parquet_write_new(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write staff to a folder that must not exist yet."""
    out = _out(spark, output, "parquet_write_new")
    parquet_write_new(read_table(spark, data_dir, "staff"), out)
    return spark.read.parquet(out)


def vehicles_parquet_overwrite(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the vehicle listing, replacing an earlier run's output."""
    out = _out(spark, output, "parquet_overwrite")
    parquet_overwrite(read_table(spark, data_dir, "vehicles"), out)
    return spark.read.parquet(out)


def replicate_tables(spark: SparkSession, data_dir: str, target: str | None = None,
                     tables=("shoppers", "purchases", "order_lines", "receipts", "vehicles",
                             "staff", "anomaly_log")) -> DataFrame:
    """Copy the retail tables in full to ``target`` and report row counts."""
    source = ParquetStore(spark, data_dir)
    dest = ParquetStore(spark, _out(spark, target, "replicate_tables"))
    return _replicate(spark, source, dest, list(tables))


# -- profile and log write-backs ------------------------------------------------

def inactivity_status_refresh(spark: SparkSession, data_dir: str, output: str | None = None,
                              days: int = 180, as_of=None, clear_stale: bool = False) -> DataFrame:
    """Write inactivity flags onto the profiles in the versioned table at ``output``.

    The table starts as the profiles in ``data_dir``; later runs, of this and
    the other profile jobs, go on from its current version.
    """
    table = VersionedTable(spark, _out(spark, output, "inactivity_status_refresh"))
    t = Tables(spark, data_dir)
    current = table.read(t.shoppers)
    flags = purchases.customer_inactivity(t.purchases, current, days, as_of)
    return table.write(profiles.update_customer_status(current, flags, clear_stale))


def update_customer_status_clear_stale(spark: SparkSession, data_dir: str, output: str | None = None,
                                       days: int = 180, as_of=None) -> DataFrame:
    return inactivity_status_refresh(spark, data_dir, output, days, as_of, clear_stale=True)


def favorite_category_refresh(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Set each buyer's favorite category in the versioned table at ``output``, adding new buyers."""
    table = VersionedTable(spark, _out(spark, output, "favorite_category_refresh"))
    t = Tables(spark, data_dir)
    return table.write(profiles.update_favorite_category(table.read(t.shoppers), categories.favorite_category(t.purchases)))


def spending_anomaly_logging(spark: SparkSession, data_dir: str, output: str | None = None,
                             multiplier=1.5) -> DataFrame:
    """Put each spending anomaly into the keyed log in the versioned table at ``output``.

    The log starts as the one in ``data_dir``.  A later run on the same sales changes nothing.
    """
    table = VersionedTable(spark, _out(spark, output, "spending_anomaly_logging"))
    t = Tables(spark, data_dir)
    return table.write(profiles.log_anomalies(table.read(t.anomaly_log), receipts.spending_anomalies(t.receipts, multiplier)))


def put_sale_amounts(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Put every sale with a buyer into the keyed anomaly log as a bare
    amount item; the new log goes to a new folder, never over the log read."""
    out = _out(spark, output, "keyed_put")
    t = Tables(spark, data_dir)
    new_log = keyed_put(t.anomaly_log, profiles.sale_amount_items(t.receipts),
                        ["customer_id", "transaction_id"], order_by=["arrived_at"])
    parquet_write_new(new_log, out)
    return spark.read.parquet(out)


def update_last_sale(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Set ``last_sale_at`` on every buyer's profile in the versioned table at
    ``output``, creating missing ones."""
    table = VersionedTable(spark, _out(spark, output, "keyed_update"))
    t = Tables(spark, data_dir)
    updated = keyed_update(table.read(t.shoppers), profiles.latest_sale_changes(t.receipts), "customer_id",
                           assume_unique=True)
    return table.write(updated)


# -- purchase table by month -------------------------------------------------------

def purchase_table(spark: SparkSession, root: str) -> PartitionedTable:
    """The table that `merge_purchases` keeps at ``root``."""
    schema = T.StructType([*PURCHASES.fields, T.StructField("sale_year", T.IntegerType()), T.StructField("sale_month", T.IntegerType())])
    return PartitionedTable(spark, root, schema, ["sale_year", "sale_month"])


def merge_purchases(spark: SparkSession, load: DataFrame, output: str) -> DataFrame:
    """Merge newly loaded transactions into the table at ``output``, and report the months that change.

    The table has one row for each transaction_id, the last one loaded (then the
    one with the later date), in a partition for each calendar month of the sale.  Only
    months with new, replaced or moved rows are written again; merging a load
    twice changes nothing.
    """
    table = purchase_table(spark, output)
    month = lambda d: F.struct(F.year(d).alias("sale_year"), F.month(d).alias("sale_month"))
    new = latest_per_key(load.select(*PURCHASES.names), "transaction_id", ["ingested_at", "transaction_date"])
    old = table.read().select("transaction_id", F.struct("ingested_at", "transaction_date").alias("old"))
    later = F.col("old").isNull() | (F.struct("ingested_at", "transaction_date") > F.col("old"))
    # The report, the rows to replace and the new rows all come from these.
    changes = cut_lineage(new.join(old, "transaction_id", "left").where(later).select(
        *new.columns, month("transaction_date").alias("to"), F.when(F.col("old").isNotNull(), month("old.transaction_date")).alias("from")))
    stays = F.col("from").eqNullSafe(F.col("to"))
    into = changes.select("to.*", F.when(stays, "updated").otherwise("inserted").alias("what"))
    out_of = changes.where(F.col("from").isNotNull() & ~stays).select("from.*", F.lit("removed").alias("what"))
    counted = into.union(out_of).groupBy("sale_year", "sale_month").agg(
        *[F.count_if(F.col("what") == w).alias(w) for w in ("inserted", "updated", "removed")]).collect()
    changed = {(r.sale_year, r.sale_month) for r in counted}
    if changed:
        kept = table.read(changed).join(changes.select("transaction_id"), "transaction_id", "left_anti")
        table.replace(kept.unionByName(changes.select(*PURCHASES.names, "to.*")), changed)
    after = {(r.sale_year, r.sale_month): r["count"] for r in table.read(changed).groupBy("sale_year", "sale_month").count().collect()}
    return spark.createDataFrame([(*r, after.get((r.sale_year, r.sale_month), 0)) for r in counted],
                                 "sale_year int, sale_month int, inserted bigint, updated bigint, removed bigint, rows_after bigint")


# -- erasure ---------------------------------------------------------------------

def erase_customers(spark: SparkSession, data_dir: str, requests: DataFrame, output: str | None = None) -> DataFrame:
    """Write the retail tables without the customers in ``requests``, and report what changed in each.

    Profiles and log entries of a requested ``customer_id`` go.  Sales stay, so that
    totals don't change, but lose the id and notes that may name a person.
    """
    out, t = _out(spark, output, "erase_customers"), Tables(spark, data_dir)
    asked = requests.select("customer_id").where("customer_id is not null").distinct().withColumn("asked", F.lit(True))
    report = []
    for name, personal in (("shoppers", None), ("purchases", []), ("order_lines", ["line_note"]), ("receipts", []), ("anomaly_log", None)):
        table = getattr(t, name)
        if personal is None:
            kept = table.join(asked, "customer_id", "left_anti").select(*table.columns)
        else:
            blank = ["customer_id", *personal]
            kept = table.join(asked, "customer_id", "left").select(
                *[F.when(F.col("asked").isNull(), F.col(c)).alias(c) if c in blank else F.col(c) for c in table.columns])
        parquet_write_new(kept, f"{out}/{name}.parquet")
        rows, found = table.count(), table.join(asked, "customer_id", "left_semi").count()
        report.append((name, rows, found if personal is None else 0, 0 if personal is None else found))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_removed bigint, rows_blanked bigint")


# -- external profile store ------------------------------------------------------

def write_profiles_to_store(spark: SparkSession, data_dir: str, client_factory) -> None:
    """Put every profile into a keyed store, then set each buyer's last purchase date there."""
    t = Tables(spark, data_dir)
    put_items(t.shoppers, client_factory, "customer_id")
    update_items(purchases.last_purchase(t.purchases).where("customer_id is not null"), client_factory, "customer_id")


def refresh_profile_store(spark: SparkSession, feed: str, client_factory, days: int = 180, as_of=None, segments: int = 8,
                          quarantine: str | None = None) -> int:
    """Bring favorite category and activity status up to date in the keyed store of profiles.

    Transactions come as CSV files in ``feed``; malformed lines go to
    ``quarantine``.  Only attributes that differ from the store's are sent, so a second run
    sends nothing.  Returns the number of changed profiles.
    """
    out = _out(spark, None, "refresh_profile_store")
    txns = ingest_csv(spark, feed, PURCHASES, f"{out}/accepted", quarantine or f"{out}/quarantine")
    known = T.StructType([f for f in SHOPPERS.fields if f.name in ("customer_id", "inactive", "status", "favorite_category")])
    current = keyed_store_scan(spark, client_factory, known, segments=segments, name="profile_store")
    # The latest date of the feed is that of its buyers, so it needs no other pass over the transactions.
    last = purchases.last_purchase(txns).persist(StorageLevel.DISK_ONLY)
    try:
        as_of = resolve_as_of(as_of, last.select(F.col("last_purchase_date").alias("transaction_date")))
        # The store changes while changes are sent, so they are settled first.
        changes = cut_lineage(profiles.profile_changes(current, txns, days, as_of))
    finally:
        last.unpersist()
    return update_items(changes, client_factory, "customer_id", names="changed")


def run_customer_analyses(spark: SparkSession, transactions: str, sales: str, client_factory, output: str | None = None,
                          as_of=None, segments: int = 8) -> DataFrame:
    """Run the customer analyses on CSV files of transactions and sales and the keyed store of profiles.

    Each result replaces the Parquet table of its name under ``output``;
    malformed lines go to ``quarantine`` there.  Returns the number of rows of each result.
    """
    out = _out(spark, output, "run_customer_analyses")
    txns = ingest_csv(spark, transactions, PURCHASES, f"{out}/source/transactions", f"{out}/quarantine/transactions")
    sold = ingest_csv(spark, sales, RECEIPTS, f"{out}/source/sales", f"{out}/quarantine/sales")
    parquet_overwrite(keyed_store_scan(spark, client_factory, SHOPPERS, segments=segments, name="analysed_profiles"), f"{out}/source/profiles")
    customers = spark.read.schema(SHOPPERS).parquet(f"{out}/source/profiles")
    # Spark takes the figures of each buyer from these tables wherever an analysis asks for them.
    # They have one row for each buyer and stay on the executors' disks while the analyses run.
    figures = [purchase_summary(txns), receipts.buyer_spending(sold)]
    for table in figures:
        table.persist(StorageLevel.DISK_ONLY)
    try:
        as_of = resolve_as_of(as_of, figures[0].select(F.col("last_purchase_date").alias("transaction_date")))
        results = {
            "repeat_customer_report": purchases.repeat_customers(txns, customers),
            "customer_tier_export": purchases.customer_tiers(txns, customers),
            "engagement_report": receipts.engaged_customers(sold, customers),
            "customer_inactivity": purchases.customer_inactivity(txns, customers, as_of=as_of),
            "spending_anomalies": receipts.spending_anomalies(sold),
            "favorite_category": categories.favorite_category(txns),
            "monthly_churn_report": purchases.monthly_churn(txns, customers, as_of=as_of),
        }
        for name, result in results.items():
            parquet_overwrite(result, f"{out}/{name}")
    finally:
        for table in figures:
            table.unpersist()
    return spark.createDataFrame([(name, spark.read.parquet(f"{out}/{name}").count()) for name in results],
                                 "analysis string, result_rows bigint")


# -- connector exports ----------------------------------------------------------

def export_customer_tiers(spark: SparkSession, data_dir: str, url: str, table: str = "customer_tiers", **options) -> DataFrame:
    """Save customer tiers to a database table keyed by customer_id, which the first run creates.

    Rows with the same key are replaced, others stay.
    """
    t = Tables(spark, data_dir)
    connector_write(purchases.customer_tiers(t.purchases, t.shoppers), table, url, mode="upsert", key="customer_id", **options)
    first, last = connector_bounds(spark, table, url, "customer_id", **options)
    slices = {} if first is None else {"partition_column": "customer_id", "lower_bound": first, "upper_bound": last, "num_partitions": 8}
    return connector_read(spark, table, url, **slices, **options)


def write_staff_to_database(spark: SparkSession, data_dir: str, url: str, table: str = "staff",
                            mode: str = "overwrite", **options) -> DataFrame:
    """Save staff to a database table (overwrite or append) and read it back."""
    connector_write(read_table(spark, data_dir, "staff"), table, url, mode=mode, **options)
    return connector_read(spark, table, url, **options)


JOBS = {
    "vehicle_filter_etl": vehicle_filter_etl,
    "high_value_order_etl": high_value_order_etl,
    "repeat_customer_report": repeat_customer_report,
    "inactivity_status_refresh": inactivity_status_refresh,
    "update_customer_status_clear_stale": update_customer_status_clear_stale,
    "favorite_category_refresh": favorite_category_refresh,
    "spending_anomaly_logging": spending_anomaly_logging,
    "put_sale_amounts": put_sale_amounts,
    "update_last_sale": update_last_sale,
    "replicate_tables": replicate_tables,
}


def _main(argv=None) -> None:
    from basketry.session import build_session
    parser = argparse.ArgumentParser(prog="python -m basketry.jobs.etl")
    sub = parser.add_subparsers(dest="job", required=True)
    v = sub.add_parser("vehicles", help="keep recent vehicle listings, replacing the output")
    v.add_argument("--input", required=True)
    v.add_argument("--output", required=True)
    v.add_argument("--min-year", type=int, default=2018)
    v.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    r = sub.add_parser("run", help="run a writing job over a folder of retail tables")
    r.add_argument("name", choices=sorted(JOBS))
    r.add_argument("--data", required=True, help="folder holding <table>.parquet")
    r.add_argument("--output", required=True)
    r.add_argument("--as-of", default=None, help="reference date (yyyy-MM-dd) where the job takes one")
    r.add_argument("--rate", type=float, default=None, help="discount rate where the job takes one")
    r.add_argument("--min-amount", type=float, default=None, help="high-value threshold where the job takes one")
    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "vehicles":
        n = filter_vehicle_export(spark, args.input, args.output, args.min_year, args.format).count()
        print(f"wrote {n} listings to {args.output}")
    else:
        job = JOBS[args.name]
        given = {"as_of": args.as_of, "rate": args.rate, "min_amount": args.min_amount}
        kwargs = {k: v for k, v in given.items() if v is not None and k in job.__code__.co_varnames}
        if args.name == "replicate_tables":
            n = job(spark, args.data, args.output).count()
        else:
            n = job(spark, args.data, args.output, **kwargs).count()
        print(f"{args.name}: {n} rows at {args.output}")


if __name__ == "__main__":
    _main()

"""Order-line analyses: high-value lines, discounts, category sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketry.functions.dates import utc_month, utc_year
from basketry.functions.money import decimal_lit, discounted_price
from basketry.operators.membership import attach_known, known_only


def _amount_above(min_amount):
    # A literal of the column's own type keeps the comparison on the raw
    # column, so Parquet can skip row groups on the amount statistics.
    return F.col("amount") > decimal_lit(min_amount).cast("decimal(18,2)")


def high_value_orders(order_lines: DataFrame, min_amount=1000) -> DataFrame:
    """Lines with amount strictly above ``min_amount``; repeats kept."""
    return order_lines.where(_amount_above(min_amount))


def discounted_orders(order_lines: DataFrame, rate=0, min_amount=1000) -> DataFrame:
    """High-value lines plus ``discounted_price = amount * (1 - rate)`` in cents."""
    return high_value_orders(order_lines, min_amount).withColumn(
        "discounted_price", discounted_price(F.col("amount"), rate))


def customer_orders(order_lines: DataFrame, customers: DataFrame, rate=0,
                    min_amount=1000, key: str = "customer_id") -> DataFrame:
    """Discounted high-value lines joined to their buyer's profile.

    Lines of unknown or NULL buyers drop out; the key appears once and any
    other profile column whose name clashes with a line column is prefixed
    with ``customer_``.
    """
    lines = discounted_orders(order_lines, rate, min_amount)
    profile = customers.select(key, *[F.col(c).alias(f"customer_{c}" if c in lines.columns else c)
                                      for c in customers.columns if c != key])
    extra = [c for c in profile.columns if c != key]
    return attach_known(lines, profile, key, extra).select(*lines.columns, *extra)


def sales_by_category(order_lines: DataFrame, min_amount=1000) -> DataFrame:
    """Undiscounted sales of high-value lines per category, any buyer."""
    return (high_value_orders(order_lines, min_amount)
            .groupBy("product_category")
            .agg(F.sum("amount").alias("total_sales")))


def monthly_category_sales(order_lines: DataFrame) -> DataFrame:
    """Line count and sales per UTC calendar month and category."""
    return (order_lines
            .groupBy(utc_year("ordered_at").alias("order_year"),
                     utc_month("ordered_at").alias("order_month"),
                     "product_category")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.sum("amount").alias("total_amount")))


def high_value_spend_by_customer(order_lines: DataFrame, customers: DataFrame,
                                 min_amount=1000) -> DataFrame:
    """Count and total of high-value lines per known customer."""
    per_customer = (high_value_orders(order_lines, min_amount)
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("high_value_lines"),
                         F.sum("amount").alias("high_value_total")))
    return known_only(per_customer, customers)


def recent_vehicles(vehicles: DataFrame, min_year: int = 2018) -> DataFrame:
    """Listings of model year ``min_year`` or later; NULL years drop out."""
    return vehicles.where(F.col("Year") >= F.lit(int(min_year)))


def top_skus(order_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` SKUs on the most order lines, with their line counts.

    The counts are exact: a grouped count folds each task's lines map-side,
    which costs no more than a frequency sketch would, and the top ``k`` is
    taken from per-partition top lists without a global sort.
    """
    counts = (order_lines.where(F.col("sku").isNotNull()).groupBy("sku")
              .agg(F.count(F.lit(1)).cast("double").alias("est_lines")))
    return counts.orderBy(F.desc("est_lines"), F.asc("sku")).limit(k)


def vehicle_price_by_model_year(vehicles: DataFrame) -> DataFrame:
    """Listings and asking-price range per make and model year.

    Rows equal in vehicle_id are copies of one listing, so each listing
    counts once (a grouped aggregate keeps one copy per id).
    """
    listings = vehicles.groupBy("vehicle_id").agg(F.first("make").alias("make"),
                                                  F.first("Year").alias("Year"),
                                                  F.first("price").alias("price"))
    return listings.groupBy("make", "Year").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("price").alias("min_price"),
        (F.sum("price").cast("double") / F.count("price")).alias("mean_price"),
        F.max("price").alias("max_price"))

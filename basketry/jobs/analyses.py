"""Analyses bound to a folder of retail tables.

Each function reads what it needs from ``data_dir`` (Parquet tables named
shoppers, purchases, order_lines, receipts, vehicles, staff, anomaly_log)
and returns the result without running it.  ``as_of`` defaults to the
latest transaction date of the purchase feed (to today for staff).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from basketry.operators.keyed import keyed_put, keyed_update
from basketry.operators.user_code import map_reduce, split_words
from basketry.plans import baskets, categories, demand, history, models, orders, profiles, purchases, receipts, staff
from basketry.sources.tables import Tables


# -- order lines --------------------------------------------------------------

def high_value_orders(spark: SparkSession, data_dir: str, min_amount=1000) -> DataFrame:
    return orders.high_value_orders(Tables(spark, data_dir).order_lines, min_amount)


def discounted_orders(spark: SparkSession, data_dir: str, rate=0.1, min_amount=1000) -> DataFrame:
    """High-value lines with their price after a ``rate`` discount (10% unless
    given; ``plans.orders.discounted_orders`` itself defaults to no discount)."""
    return orders.discounted_orders(Tables(spark, data_dir).order_lines, rate, min_amount)


def customer_orders(spark: SparkSession, data_dir: str, rate=0, min_amount=1000) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.customer_orders(t.order_lines, t.shoppers, rate, min_amount)


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.monthly_category_sales(Tables(spark, data_dir).order_lines)


def high_value_spend_by_customer(spark: SparkSession, data_dir: str, min_amount=1000) -> DataFrame:
    t = Tables(spark, data_dir)
    return orders.high_value_spend_by_customer(t.order_lines, t.shoppers, min_amount)


def approx_top_skus(spark: SparkSession, data_dir: str, k=20) -> DataFrame:
    return orders.top_skus(Tables(spark, data_dir).order_lines, k)


def vehicle_price_by_model_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.vehicle_price_by_model_year(Tables(spark, data_dir).vehicles)


def line_note_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word of the order line notes (map, then reduce)."""
    lines = Tables(spark, data_dir).order_lines.select("line_note")
    return map_reduce(lines, lambda df: split_words(df, "line_note"), ["word"],
                      [F.count(F.lit(1)).alias("occurrences")])


# -- staff --------------------------------------------------------------------

def employee_experience(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return staff.employee_experience(Tables(spark, data_dir).staff, as_of)


def employee_tenure_by_department(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    return staff.employee_tenure_by_department(Tables(spark, data_dir).staff, as_of)


# -- purchases ----------------------------------------------------------------

def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.last_purchase(Tables(spark, data_dir).purchases)


def customer_inactivity(spark: SparkSession, data_dir: str, days=180, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.customer_inactivity(t.purchases, t.shoppers, days, as_of)


def churned_customers(spark: SparkSession, data_dir: str, days=365, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.churned_customers(t.purchases, t.shoppers, days, as_of)


def monthly_churn_report(spark: SparkSession, data_dir: str, days=365, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.monthly_churn(t.purchases, t.shoppers, days, as_of)


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.customer_tiers(t.purchases, t.shoppers)


def top_spenders(spark: SparkSession, data_dir: str, k=20) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.top_spenders(t.purchases, t.shoppers, k)


def tier_counts_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.tier_counts_by_segment(t.purchases, t.shoppers)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.spend_quantiles(t.purchases, t.shoppers)


def unknown_buyer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.unknown_buyer_activity(t.purchases, t.shoppers)


def gold_inactive_winback(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.gold_inactive_winback(t.purchases, t.shoppers, as_of=as_of)


def churn_by_tier(spark: SparkSession, data_dir: str, days=365, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.churn_by_tier(t.purchases, t.shoppers, days, as_of)


def churned_by_favorite_category(spark: SparkSession, data_dir: str, days=365, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    churned = purchases.churned_customers(t.purchases, t.shoppers, days, as_of).select("customer_id")
    fav = categories.favorite_category(t.purchases)
    joined = churned.join(fav, on="customer_id", how="inner")
    return (joined.groupBy(F.col("product_category").alias("favorite_category"))
            .agg(F.count(F.lit(1)).alias("churned_count")))


def churn_rate_by_signup_month(spark: SparkSession, data_dir: str, days=365, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.churn_rate_by_signup_month(t.purchases, t.shoppers, days, as_of)


def segment_activity_summary(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.segment_activity_summary(t.purchases, t.shoppers, as_of=as_of)


def monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.monthly_active_buyers(Tables(spark, data_dir).purchases)


def approx_monthly_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.approx_monthly_active_buyers(Tables(spark, data_dir).purchases)


def customer_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.customer_monthly_spend(Tables(spark, data_dir).purchases)


def first_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return purchases.first_purchase_cohorts(t.purchases, t.shoppers)


def latest_purchase_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases.latest_purchase_versions(Tables(spark, data_dir).purchases)


def category_purchase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_purchase_counts(Tables(spark, data_dir).purchases)


def favorite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.favorite_category(Tables(spark, data_dir).purchases)


def category_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_repeat_buyers(Tables(spark, data_dir).purchases)


# -- receipts -----------------------------------------------------------------

def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return receipts.purchase_intervals(t.receipts, t.shoppers)


def average_purchase_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return receipts.average_purchase_interval(t.receipts, t.shoppers)


def engagement_report(spark: SparkSession, data_dir: str, max_days=30) -> DataFrame:
    t = Tables(spark, data_dir)
    return receipts.engaged_customers(t.receipts, t.shoppers, max_days)


def approx_median_gap_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return receipts.median_gap_per_customer(t.receipts, t.shoppers)


def spending_anomalies(spark: SparkSession, data_dir: str, multiplier=1.5) -> DataFrame:
    return receipts.spending_anomalies(Tables(spark, data_dir).receipts, multiplier)


def anomalies_by_store_month(spark: SparkSession, data_dir: str, multiplier=1.5) -> DataFrame:
    return receipts.anomalies_by_store_month(Tables(spark, data_dir).receipts, multiplier)


def store_anomaly_rate(spark: SparkSession, data_dir: str, multiplier=1.5) -> DataFrame:
    return receipts.store_anomaly_rate(Tables(spark, data_dir).receipts, multiplier)


def engagement_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.engagement_by_tier(t.purchases, t.receipts, t.shoppers)


def customer_profile_snapshot(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return profiles.customer_profile_snapshot(t.shoppers, t.purchases, t.receipts, as_of=as_of)


# -- orders as a whole, and what was true when -----------------------------------

def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    return baskets.products_bought_together(Tables(spark, data_dir).order_lines, min_orders)


def product_recommendations(spark: SparkSession, data_dir: str, k: int = 10, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return baskets.product_recommendations(t.order_lines, t.shoppers, k, as_of=as_of)


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return baskets.order_reconciliation(t.purchases, t.order_lines)


def sku_demand_forecast(spark: SparkSession, data_dir: str, days: int = 28, as_of=None) -> DataFrame:
    return demand.sku_demand_forecast(Tables(spark, data_dir).order_lines, days, as_of)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.revenue_restatement(Tables(spark, data_dir).purchases)


def tier_history(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return history.tier_history(t.purchases, t.shoppers)


def repeat_purchase_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.repeat_purchase_latency(Tables(spark, data_dir).purchases)


def purchase_sequences(spark: SparkSession, data_dir: str, min_share=0.02) -> DataFrame:
    return categories.purchase_sequences(Tables(spark, data_dir).purchases, min_share)


# -- keyed writes (new table state, returned) -----------------------------------

def keyed_put_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put every sale with a buyer into the anomaly log as a bare amount item."""
    t = Tables(spark, data_dir)
    return keyed_put(t.anomaly_log, profiles.sale_amount_items(t.receipts),
                     ["customer_id", "transaction_id"], order_by=["arrived_at"])


def keyed_update_last_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``last_sale_at`` on every buyer's profile, creating missing ones."""
    t = Tables(spark, data_dir)
    return keyed_update(t.shoppers, profiles.latest_sale_changes(t.receipts), "customer_id",
                        assume_unique=True)


# -- models ---------------------------------------------------------------------

def rfm_kmeans_segments(spark: SparkSession, data_dir: str, k=5, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.rfm_kmeans_segments(t.purchases, t.shoppers, k=k, as_of=as_of)


def churn_propensity_model(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.churn_propensity(t.purchases, t.shoppers, as_of).drop("label")


def customer_value_forecast(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, data_dir)
    return models.customer_value_forecast(t.purchases, t.shoppers, as_of).drop("later_spend")

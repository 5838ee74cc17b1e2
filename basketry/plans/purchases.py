"""Analyses of the transaction feed: spending, tiers, recency, churn, cohorts.

Every per-customer figure comes from one grouped aggregate over the feed
(``purchase_summary``); a house account holding a large share of the rows
is folded by the map-side partial aggregate before any shuffle.  The
customer table is joined only after aggregating, on a unique key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketry.functions.dates import days_between, months_between_dates
from basketry.functions.money import (DEFAULT_TIER_BOUNDS, DEFAULT_TIER_LABELS,
                                      tier_label)
from basketry.operators.keyed import latest_per_key
from basketry.operators.membership import known_only, unknown_only
from basketry.operators.ranking import top_k
from basketry.plans.common import purchase_summary, resolve_as_of


# -- recency -----------------------------------------------------------------

def last_purchase(purchases: DataFrame) -> DataFrame:
    """Latest non-NULL transaction date of every buyer, NULL buyer included."""
    return purchase_summary(purchases).select("customer_id", "last_purchase_date")


def inactive_flag(last, as_of, days) -> F.Column:
    """More than ``days`` whole days from ``last`` to ``as_of``; NULL without a date."""
    return days_between(last, as_of) > F.lit(int(days))


def customer_inactivity(purchases: DataFrame, customers: DataFrame, days: int = 180,
                        as_of=None) -> DataFrame:
    """Known buyers flagged inactive when last seen more than ``days`` ago."""
    ref = resolve_as_of(as_of, purchases)
    last = known_only(last_purchase(purchases), customers)
    return last.select("customer_id", inactive_flag("last_purchase_date", ref, days).alias("inactive"))


def _churned(summary: DataFrame, ref, days: int) -> DataFrame:
    return summary.where(F.col("last_purchase_date") < F.date_sub(ref, int(days)))


def churned_customers(purchases: DataFrame, customers: DataFrame, days: int = 365,
                      as_of=None) -> DataFrame:
    """Known buyers whose last transaction is before ``as_of - days``."""
    ref = resolve_as_of(as_of, purchases)
    churned = _churned(last_purchase(purchases), ref, days)
    return (churned.join(customers.select("customer_id", "full_name", "email", "segment"),
                         on="customer_id", how="inner")
            .select("customer_id", "full_name", "email", "segment",
                    F.col("last_purchase_date").alias("last_transaction_date"),
                    F.lit(True).alias("inactive")))


def monthly_churn(purchases: DataFrame, customers: DataFrame, days: int = 365,
                  as_of=None) -> DataFrame:
    """Churned known customers counted by the month of their last purchase."""
    churned = churned_customers(purchases, customers, days, as_of)
    return (churned.groupBy(F.year("last_transaction_date").alias("churn_year"),
                            F.month("last_transaction_date").alias("churn_month"))
            .agg(F.count(F.lit(1)).alias("churn_count"))
            .orderBy("churn_year", "churn_month"))


# -- spending ----------------------------------------------------------------

def customer_spending(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Total spending of each known buyer; NULL when every price is NULL."""
    spend = purchase_summary(purchases).select("customer_id", "total_spending")
    return known_only(spend, customers)


def customer_tiers(purchases: DataFrame, customers: DataFrame, bounds=DEFAULT_TIER_BOUNDS,
                   labels=DEFAULT_TIER_LABELS, label_nulls: bool = True) -> DataFrame:
    """Known buyers by total spending: Bronze <= 500 < Silver <= 1000 < Gold."""
    return customer_spending(purchases, customers).withColumn(
        "tier", tier_label(F.col("total_spending"), bounds, labels, label_nulls))


def top_spenders(purchases: DataFrame, customers: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` known customers with the highest total spending."""
    spend = customer_spending(purchases, customers).where(F.col("total_spending").isNotNull())
    ranked = top_k(spend, k, [F.desc("total_spending"), F.asc("customer_id")], "spend_rank")
    return ranked.select("spend_rank", "customer_id", "total_spending").orderBy("spend_rank")


def tier_counts_by_segment(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers per profile segment and spending tier."""
    spend = purchase_summary(purchases).select("customer_id", "total_spending")
    joined = spend.join(customers.select("customer_id", "segment"), on="customer_id", how="inner")
    return (joined.groupBy("segment", tier_label(F.col("total_spending")).alias("tier"))
            .agg(F.count(F.lit(1)).alias("customers")))


SPEND_PROBABILITIES = (0.25, 0.5, 0.75, 0.9, 0.99)


def spend_quantiles(purchases: DataFrame, customers: DataFrame,
                    probabilities=SPEND_PROBABILITIES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of known customers' total spending.

    ``percentile_approx`` keeps a mergeable summary per partition, so the
    answer needs no sort of all customers; its rank error is at most
    ``1 / accuracy`` of the count.
    """
    spend = customer_spending(purchases, customers).where(F.col("total_spending").isNotNull())
    probs = [float(p) for p in probabilities]
    q = spend.agg(F.percentile_approx("total_spending", probs, accuracy).alias("v"))
    zipped = q.select(F.explode(F.arrays_zip(
        F.array(*[F.lit(p) for p in probs]).alias("probability"), F.col("v").alias("spend_value"))).alias("z"))
    return zipped.select(F.col("z.probability").alias("probability"),
                         F.col("z.spend_value").cast("decimal(28,2)").alias("spend_value"))


def repeat_customers(purchases: DataFrame, customers: DataFrame, min_purchases: int = 2) -> DataFrame:
    """Known customers with at least ``min_purchases`` transactions, most first."""
    counts = (purchase_summary(purchases)
              .where(F.col("transaction_count") >= F.lit(int(min_purchases)))
              .select("customer_id", F.col("transaction_count").alias("purchase_count")))
    return known_only(counts, customers).orderBy(F.desc("purchase_count"), F.asc("customer_id"))


# -- combined customer views -------------------------------------------------

def unknown_buyer_activity(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Activity of buyers with no customer profile."""
    summary = purchase_summary(purchases)
    return unknown_only(summary, customers).select(
        "customer_id", F.col("purchase_rows").alias("purchase_count"),
        F.col("total_spending").alias("total_spend"),
        "first_purchase_date", "last_purchase_date")


def gold_inactive_winback(purchases: DataFrame, customers: DataFrame, days: int = 180,
                          as_of=None) -> DataFrame:
    """Gold-tier known customers who are inactive, with e-mail and recency."""
    ref = resolve_as_of(as_of, purchases)
    summary = purchase_summary(purchases)
    flagged = summary.where((tier_label(F.col("total_spending")) == F.lit("Gold"))
                            & inactive_flag("last_purchase_date", ref, days))
    return (flagged.join(customers.select("customer_id", "email"), on="customer_id", how="inner")
            .select("customer_id", "email", "total_spending", "last_purchase_date"))


def churn_by_tier(purchases: DataFrame, customers: DataFrame, days: int = 365,
                  as_of=None) -> DataFrame:
    """Churned known customers per spending tier."""
    ref = resolve_as_of(as_of, purchases)
    churned = known_only(_churned(purchase_summary(purchases), ref, days), customers)
    return (churned.groupBy(tier_label(F.col("total_spending")).alias("tier"))
            .agg(F.count(F.lit(1)).alias("churned_count")))


def churn_rate_by_signup_month(purchases: DataFrame, customers: DataFrame, days: int = 365,
                               as_of=None) -> DataFrame:
    """Share of known buyers who churned, per month of profile signup."""
    ref = resolve_as_of(as_of, purchases)
    buyers = (purchase_summary(purchases).where(F.col("last_purchase_date").isNotNull())
              .join(customers.select("customer_id", "signup_date"), on="customer_id", how="inner"))
    churned = (F.col("last_purchase_date") < F.date_sub(ref, int(days))).cast("long")
    out = (buyers.groupBy(F.year("signup_date").alias("signup_year"),
                          F.month("signup_date").alias("signup_month"))
           .agg(F.count(F.lit(1)).alias("buyers"), F.sum(churned).alias("churned")))
    return out.withColumn("churn_rate", F.col("churned").cast("double") / F.col("buyers"))


def segment_activity_summary(purchases: DataFrame, customers: DataFrame, days: int = 180,
                             as_of=None) -> DataFrame:
    """Per profile segment: customers, buyers, repeat buyers and inactive buyers."""
    ref = resolve_as_of(as_of, purchases)
    summary = purchase_summary(purchases)
    joined = customers.select("customer_id", "segment").join(summary, on="customer_id", how="left")
    return joined.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("purchase_rows").alias("buyers"),
        F.count_if(F.col("transaction_count") >= 2).alias("repeat_buyers"),
        F.count_if(inactive_flag("last_purchase_date", ref, days)).alias("inactive_buyers"))


# -- calendar views ----------------------------------------------------------

def _dated_buyers(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())


def monthly_active_buyers(purchases: DataFrame) -> DataFrame:
    """Distinct buyers per calendar month of transaction date."""
    return (_dated_buyers(purchases)
            .groupBy(F.year("transaction_date").alias("activity_year"),
                     F.month("transaction_date").alias("activity_month"))
            .agg(F.count_distinct("customer_id").alias("buyers")))


def approx_monthly_active_buyers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per month (``rsd`` relative error)."""
    return (_dated_buyers(purchases)
            .groupBy(F.year("transaction_date").alias("activity_year"),
                     F.month("transaction_date").alias("activity_month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_buyers")))


def customer_monthly_spend(purchases: DataFrame) -> DataFrame:
    """Purchases and spend per buyer and calendar month."""
    return (_dated_buyers(purchases)
            .groupBy("customer_id",
                     F.year("transaction_date").alias("spend_year"),
                     F.month("transaction_date").alias("spend_month"))
            .agg(F.count(F.lit(1)).alias("purchase_count"),
                 F.sum("total_price").alias("spend")))


def first_purchase_cohorts(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Known customers by month of first purchase, counted active per later month.

    Each customer's set of active months comes from one grouped aggregate
    (combined map-side; its size is bounded by the months in the feed, not
    by the customer's rows), so a customer is one row from then on.  The
    cohort is the earliest month of the set, and a cohort's size is its
    count at offset 0, where every member is active by definition.
    """
    months = (_dated_buyers(purchases).groupBy("customer_id")
              .agg(F.collect_set(F.trunc("transaction_date", "month")).alias("months")))
    months = known_only(months, customers)
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    counts = (active.groupBy(F.year("cohort").alias("cohort_year"), F.month("cohort").alias("cohort_month"),
                             months_between_dates("cohort", "month").alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # One row per cohort and offset: a window over that small table gives
    # every row its cohort's size.
    cohort = Window.partitionBy("cohort_year", "cohort_month")
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(cohort)
    return counts.select("cohort_year", "cohort_month", "month_offset", size.alias("cohort_size"),
                         "active_customers")


# -- versions ----------------------------------------------------------------

def latest_purchase_versions(purchases: DataFrame) -> DataFrame:
    """The most recently loaded row of each transaction id.

    Ties on ``ingested_at`` go to the greatest remaining values, so a rerun
    on the output returns it unchanged.
    """
    return latest_per_key(purchases, "transaction_id", ["ingested_at"]).select(*purchases.columns)

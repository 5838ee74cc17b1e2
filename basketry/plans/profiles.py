"""Profile write-backs and the combined customer snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketry.functions.money import tier_label
from basketry.operators.keyed import keyed_put, keyed_update
from basketry.operators.membership import known_only
from basketry.plans.categories import favorite_category
from basketry.plans.common import purchase_summary, resolve_as_of
from basketry.plans.purchases import inactive_flag, last_purchase
from basketry.plans.receipts import mean_gaps

KEY = "customer_id"


def update_customer_status(customers: DataFrame, inactivity: DataFrame,
                           clear_stale: bool = False) -> DataFrame:
    """Write inactivity flags back onto the profiles, by key, in one join.

    By default an inactive profile gets ``inactive = true`` and an active one
    ``status = 'active'``, leaving the other attribute as it was.  With
    ``clear_stale`` both attributes are written on every flagged profile.
    A NULL flag writes nothing; no profile is added.  ``inactivity`` has one
    row per customer, as ``customer_inactivity`` returns it.
    """
    flag = F.col("__flag")
    if clear_stale:
        changes = inactivity.select(KEY, F.col("inactive").alias("__flag"))
        changes = changes.select(KEY, "__flag", flag.alias("inactive"),
                                 F.when(flag, F.lit("inactive")).otherwise(F.lit("active")).alias("status"))
        set_when = {"inactive": flag.isNotNull(), "status": flag.isNotNull()}
    else:
        changes = inactivity.select(KEY, F.col("inactive").alias("__flag"),
                                    F.lit(True).alias("inactive"), F.lit("active").alias("status"))
        set_when = {"inactive": flag == F.lit(True), "status": flag == F.lit(False)}
    return keyed_update(customers, changes, KEY, attributes=["inactive", "status"],
                        set_when=set_when, insert_missing=False, assume_unique=True)


def update_favorite_category(customers: DataFrame, favorites: DataFrame) -> DataFrame:
    """Set ``favorite_category`` on profiles, creating profiles for new buyers.

    ``favorites`` has one row per buyer (as ``favorite_category`` returns it).
    """
    changes = favorites.where(F.col(KEY).isNotNull()).select(
        KEY, F.col("product_category").alias("favorite_category"))
    return keyed_update(customers, changes, KEY, insert_missing=True, assume_unique=True)


def profile_changes(current: DataFrame, purchases: DataFrame, days: int = 180, as_of=None) -> DataFrame:
    """What to set on the profiles in ``current`` so that they follow the transaction feed.

    One row for each buyer whose profile differs or is missing, with the new
    values; ``changed`` names the attributes to set.  Every buyer gets the
    ``favorite_category``.  Buyers not seen for over ``days`` days become ``inactive``,
    others get ``status`` 'active'; without any date neither changes.
    """
    ref = resolve_as_of(as_of, purchases)
    gone = inactive_flag("last_purchase_date", ref, days)
    buyers = favorite_category(purchases).join(last_purchase(purchases).select(KEY, gone.alias("gone")), KEY)
    old = current.select(KEY, F.lit(True).alias("known"), *[F.col(c).alias(f"old_{c}") for c in ("favorite_category", "inactive", "status")])
    differs = {
        "favorite_category": F.col("known").isNull() | ~F.col("old_favorite_category").eqNullSafe(F.col("product_category")),
        "inactive": F.col("gone") & ~F.col("old_inactive").eqNullSafe(True),
        "status": ~F.col("gone") & ~F.col("old_status").eqNullSafe("active"),
    }
    changed = F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in differs.items()]))
    return buyers.join(old, KEY, "left").select(
        KEY, F.col("product_category").alias("favorite_category"), F.lit(True).alias("inactive"),
        F.lit("active").alias("status"), changed.alias("changed")).where(F.size("changed") > 0)


def log_anomalies(log: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Put each anomaly into the keyed log under (customer_id, transaction_id).

    A put replaces the whole entry, so ``logged_at`` becomes NULL; when a key
    gets several anomalies the latest arrival wins.
    """
    items = anomalies.select("customer_id", "transaction_id", "purchase_amount",
                             "avg_spending", "is_anomaly", "arrived_at")
    return keyed_put(log, items, ["customer_id", "transaction_id"], order_by=["arrived_at"])


def customer_profile_snapshot(customers: DataFrame, purchases: DataFrame, sales: DataFrame,
                              days: int = 180, as_of=None) -> DataFrame:
    """One row per profile with purchase count, spend, tier, recency,
    inactivity, favorite category and mean gap between sales.

    All inputs are reduced to one row per customer before the joins, which
    then all run on the same key and share one partitioning.
    """
    ref = resolve_as_of(as_of, purchases)
    summary = purchase_summary(purchases).select("customer_id", "purchase_rows", "total_spending",
                                                 "last_purchase_date")
    favorites = favorite_category(purchases).withColumnRenamed("product_category", "favorite_category")
    gaps = mean_gaps(sales).select("customer_id", "avg_purchase_interval_days")
    joined = (customers.select(KEY)
              .join(summary, on=KEY, how="left")
              .join(favorites, on=KEY, how="left")
              .join(gaps, on=KEY, how="left"))
    bought = F.col("purchase_rows").isNotNull()
    return joined.select(
        KEY,
        F.coalesce(F.col("purchase_rows"), F.lit(0)).alias("purchase_count"),
        "total_spending",
        F.when(bought, tier_label(F.col("total_spending"))).alias("tier"),
        "last_purchase_date",
        inactive_flag("last_purchase_date", ref, days).alias("inactive"),
        "favorite_category",
        "avg_purchase_interval_days")


def engagement_by_tier(purchases: DataFrame, sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Unweighted mean of customers' mean purchase gap (days) per tier."""
    tiers = known_only(purchase_summary(purchases).select("customer_id", "total_spending"), customers)
    gaps = mean_gaps(sales).where(F.col("avg_purchase_interval_days").isNotNull())
    joined = tiers.join(gaps, on=KEY, how="inner")
    return (joined.groupBy(tier_label(F.col("total_spending")).alias("tier"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.avg("avg_purchase_interval_days").alias("mean_interval_days")))


def latest_sale_changes(sales: DataFrame) -> DataFrame:
    """One change per buyer: ``last_sale_at`` = latest non-NULL sale time."""
    return (sales.where(F.col(KEY).isNotNull()).groupBy(KEY)
            .agg(F.max("purchase_date").alias("last_sale_at")))


def sale_amount_items(sales: DataFrame) -> DataFrame:
    """Put items {customer_id, transaction_id, purchase_amount} of every
    sale with a buyer, keeping ``arrived_at`` to order repeated keys."""
    return sales.where(F.col(KEY).isNotNull()).select(
        "customer_id", "transaction_id", "purchase_amount", "arrived_at")

"""What was true when: revenue as known at each load, and customers' tiers over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from basketry.functions.dates import utc_month, utc_year
from basketry.functions.money import DEFAULT_TIER_BOUNDS, DEFAULT_TIER_LABELS, tier_label
from basketry.operators.membership import known_only


def _month_number(year: Column, month: Column) -> Column:
    return year * 12 + month - 1


def revenue_restatement(purchases: DataFrame) -> DataFrame:
    """Transactions and revenue of each sales month as known at the end of every load month.

    A transaction counts in the version loaded last so far; ties go to the later
    date and then the higher price, NULL lowest.  Each version that replaces another takes
    the old one's amount out of its month and puts its own in, so a load month only
    adds up changes, and a transaction is never looked at once for every month.
    Load months without a change of a sales month repeat its figures.
    """
    loaded = _month_number(utc_year("ingested_at"), utc_month("ingested_at"))
    version = F.struct("ingested_at", "transaction_date", "total_price")
    versions = purchases.groupBy("transaction_id", loaded.alias("loaded")).agg(F.max(version).alias("v"))
    following = F.lead("loaded").over(Window.partitionBy("transaction_id").orderBy("loaded"))
    dated = versions.select("loaded", following.alias("replaced"), F.col("v.transaction_date").alias("day"), F.col("v.total_price").alias("price"))
    in_and_out = F.explode(F.array(F.struct(F.col("loaded").alias("at"), F.lit(1).alias("sign")),
                                   F.struct(F.col("replaced").alias("at"), F.lit(-1).alias("sign"))))
    changes = dated.where("day is not null").select(
        _month_number(F.year("day"), F.month("day")).alias("sold"), "price", in_and_out.alias("c")).where("c.at is not null")
    changes = changes.groupBy("sold", F.col("c.at").alias("loaded")).agg(
        F.sum("c.sign").alias("n"), F.sum(F.when(F.col("price").isNotNull(), F.col("c.sign"))).alias("priced"),
        F.sum(F.col("price") * F.col("c.sign")).alias("revenue"))
    # All load months: as many as the feed is months old.
    months = purchases.select(loaded.alias("m")).agg(F.collect_set("m")).scalar()
    known = changes.select("sold").distinct().select("sold", F.explode(months).alias("loaded")).join(changes, ["sold", "loaded"], "left")
    so_far = Window.partitionBy("sold").orderBy("loaded")
    totals = known.select("sold", "loaded", *[F.sum(c).over(so_far).alias(c) for c in ("n", "priced", "revenue")]).where("n > 0")
    part = lambda c, name: [F.floor(F.col(c) / 12).cast("int").alias(f"{name}_year"), (F.col(c) % 12 + 1).cast("int").alias(f"{name}_month")]
    return totals.select(*part("loaded", "load"), *part("sold", "sale"), F.col("n").alias("transactions"),
                         F.when(F.col("priced") > 0, F.col("revenue")).cast("decimal(28,2)").alias("revenue"))


def tier_history(purchases: DataFrame, customers: DataFrame, bounds=DEFAULT_TIER_BOUNDS, labels=DEFAULT_TIER_LABELS) -> DataFrame:
    """When each known customer entered and left the spending tiers.

    One row for each unbroken stretch of days in one tier, from ``valid_from`` until
    the day before ``valid_to``, which is NULL for the last one; ``total_spending`` is the
    running total on the first day.  Refunds can lower the tier.  Sums by day come
    first, so a buyer's history is never longer than the number of days.
    """
    priced = purchases.where("transaction_date is not null and total_price is not null")
    days = known_only(priced.groupBy("customer_id", "transaction_date").agg(F.sum("total_price").alias("spent")), customers)
    by_day = Window.partitionBy("customer_id").orderBy("transaction_date")
    totals = days.withColumn("total_spending", F.sum("spent").over(by_day).cast("decimal(28,2)"))
    tiers = totals.withColumn("tier", tier_label(F.col("total_spending"), bounds, labels))
    entered = tiers.withColumn("before", F.lag("tier").over(by_day)).where("before is null or before != tier")
    return entered.select("customer_id", F.col("transaction_date").alias("valid_from"),
                          F.lead("transaction_date").over(by_day).alias("valid_to"), "tier", "total_spending")

"""Analyses of whole orders: what sells together, what to recommend, and whether orders add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketry.functions.dates import as_date, utc_date
from basketry.operators.keyed import latest_per_key
from basketry.operators.membership import known_only
from basketry.operators.ranking import best_per_group


def products_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of SKUs in at least ``min_orders`` orders, and how much more often than by chance.

    SKUs in fewer orders can't be in such a pair and are left out before pairs are
    made.  Pairs are made within each order, without a join.
    """
    baskets = lines.where("sku is not null").select("order_id", "sku").distinct()
    orders = baskets.groupBy("sku").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    frequent = baskets.join(orders.select("sku"), "sku", "left_semi")
    each = frequent.groupBy("order_id").agg(F.sort_array(F.collect_list("sku")).alias("skus")).where(F.size("skus") > 1)
    first = each.select("skus", F.posexplode("skus").alias("at", "sku_a"))
    pairs = first.select("sku_a", F.explode(F.slice("skus", F.col("at") + 2, F.size("skus"))).alias("sku_b"))
    together = pairs.groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders_together")).where(F.col("orders_together") >= min_orders)
    side = lambda c: orders.select(F.col("sku").alias(f"sku_{c}"), F.col("orders").alias(f"orders_{c}"))
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return together.join(side("a"), "sku_a").join(side("b"), "sku_b").select(
        "sku_a", "sku_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# A group's own buyers weigh as much as this many buyers who are like all others.
PRIOR_BUYERS = 50


def product_recommendations(lines: DataFrame, customers: DataFrame, k: int = 10, days: int = 90, as_of=None) -> DataFrame:
    """The ``k`` SKUs that each known customer is most likely to buy next among those new to them.

    Uses lines up to ``days`` days before ``as_of``, by default the day of the last line.
    Customers with the same main category form a group, in which every SKU has a
    score: the share of buyers in the group, drawn towards the share among all.
    A customer with m SKUs finds ``k`` new ones among the first m + ``k`` of the group's
    ranking, so the work grows with what was bought, not with customers times SKUs.
    """
    day = utc_date("ordered_at")
    last = as_date(as_of) if as_of is not None else lines.agg(F.max(day)).scalar()
    used = known_only(lines.where(F.col("sku").isNotNull() & (day <= F.date_sub(last, days))), customers)
    counts = used.groupBy("customer_id", "product_category").agg(F.count("*").alias("n"))
    group = best_per_group(counts, ["customer_id"], ["product_category"], [-F.col("n"), "product_category"])
    owned = used.select("customer_id", "sku").distinct()
    members = group.select("customer_id", F.coalesce("product_category", F.lit("")).alias("group"))

    sizes = members.groupBy("group").agg(F.count("*").alias("members"))
    everyone = members.agg(F.count("*")).scalar()
    overall = owned.groupBy("sku").agg((F.count("*") / everyone).alias("share"))
    inside = owned.join(members, "customer_id").groupBy("group", "sku").agg(F.count("*").alias("buyers"))
    grid = overall.select("sku", "share", F.explode(sizes.agg(F.collect_list(F.struct("group", "members"))).scalar()).alias("g")).select("sku", "share", "g.*")
    score = (F.coalesce("buyers", F.lit(0)) + PRIOR_BUYERS * F.col("share")) / (F.col("members") + PRIOR_BUYERS)
    ranked = grid.join(inside, ["group", "sku"], "left").select("group", "sku", score.alias("score")).withColumn(
        "place", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "sku")))

    reach = owned.groupBy("customer_id").agg(F.count("*").alias("m")).join(members, "customer_id")
    seen = reach.select("customer_id", "group", F.explode(F.sequence(F.lit(1), (F.col("m") + k).cast("int"))).alias("place"))
    new = seen.join(ranked, ["group", "place"]).join(owned, ["customer_id", "sku"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy("place"))
    return new.withColumn("recommendation_rank", rank).where(F.col("recommendation_rank") <= k).select(
        "customer_id", "recommendation_rank", "sku", "score")


def order_reconciliation(purchases: DataFrame, lines: DataFrame) -> DataFrame:
    """Each transaction's current total against the sum of its order lines.

    The row loaded last is current; ties go to the later date and the higher price.
    Lines delivered again unchanged count once.  ``status`` says what is wrong, if anything.
    """
    current = latest_per_key(purchases.select("transaction_id", "ingested_at", "transaction_date", "total_price"), "transaction_id",
                             ["ingested_at", "transaction_date", "total_price"]).select(
        F.col("transaction_id").alias("order_id"), F.col("total_price").alias("transaction_total"), F.lit(True).alias("known"))
    summed = lines.distinct().groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum("amount").alias("lines_total"), F.count("amount").alias("amounts"))
    difference = (F.col("transaction_total") - F.col("lines_total")).cast("decimal(28,2)")
    status = (F.when(F.col("known").isNull(), "no_transaction").when(F.col("line_count").isNull(), "no_lines")
              .when(F.col("transaction_total").isNull() | (F.col("amounts") < F.col("line_count")), "no_amount")
              .when(difference == 0, "equal").otherwise("different"))
    return current.join(summed, "order_id", "full").select(
        "order_id", "transaction_total", F.coalesce("line_count", F.lit(0)).alias("line_count"), "lines_total",
        difference.alias("difference"), status.alias("status"))

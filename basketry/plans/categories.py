"""Category analyses: purchase counts, favorites, repeat buyers.

Categories are compared exactly as stored: no trimming or case folding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketry.functions.money import decimal_lit
from basketry.operators.ranking import best_per_group


def category_purchase_counts(purchases: DataFrame) -> DataFrame:
    """Purchases per (customer, category); a NULL category counts 0."""
    return (purchases.groupBy("customer_id", "product_category")
            .agg(F.count("product_category").alias("purchase_count")))


def favorite_category(purchases: DataFrame) -> DataFrame:
    """Each buyer's most frequent category.

    Ties go to the smallest category in binary order; NULL ranks after every
    category, so it wins only when it is the buyer's only value.  Both steps
    are grouped aggregates, so a buyer of any size is folded map-side.
    """
    counts = category_purchase_counts(purchases)
    return best_per_group(
        counts, ["customer_id"], ["product_category"],
        [-F.col("purchase_count"), F.col("product_category").isNull(), "product_category"])


def category_repeat_buyers(purchases: DataFrame) -> DataFrame:
    """Per category: buyers, buyers with two or more rows, and their share."""
    per_buyer = (purchases
                 .where(F.col("customer_id").isNotNull() & F.col("product_category").isNotNull())
                 .groupBy("product_category", "customer_id")
                 .agg(F.count(F.lit(1)).alias("n")))
    out = per_buyer.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("n") >= 2).alias("repeat_buyers"))
    return out.withColumn("repeat_share", F.col("repeat_buyers").cast("double") / F.col("buyers"))


def repeat_purchase_latency(purchases: DataFrame) -> DataFrame:
    """Per category: the exact median of days between a buyer's consecutive purchases in it.

    Purchases on one day have gaps of 0 days, so a buyer's days are enough to know
    all gaps.  The median is read off how often each number of days occurs.
    """
    used = purchases.where("customer_id is not null and product_category is not null and transaction_date is not null")
    days = used.groupBy("product_category", "customer_id", "transaction_date").agg(F.count("*").alias("n"))
    before = F.lag("transaction_date").over(Window.partitionBy("product_category", "customer_id").orderBy("transaction_date"))
    gaps = days.withColumn("since", F.datediff("transaction_date", before)).select(
        "product_category", F.explode(F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("n")),
                                              F.struct(F.col("since").alias("days"), F.lit(1).cast("bigint").alias("n")))).alias("g"))
    often = gaps.where("g.days is not null and g.n > 0").groupBy("product_category", F.col("g.days").alias("days")).agg(F.sum("g.n").alias("n"))
    category = Window.partitionBy("product_category")
    ranked = often.withColumn("upto", F.sum("n").over(category.orderBy("days"))).withColumn("gaps", F.sum("n").over(category))
    # The two middle places are the same one if the number of gaps is odd.
    middle = [F.min(F.when(F.col("upto") >= F.floor((F.col("gaps") + more) / 2), F.col("days"))) for more in (1, 2)]
    return ranked.groupBy("product_category").agg(F.max("gaps").alias("gaps"), ((middle[0] + middle[1]) / 2).alias("median_gap_days"))


def purchase_sequences(purchases: DataFrame, min_share=0.02) -> DataFrame:
    """Sequences of two or three categories that at least ``min_share`` of all buyers follow.

    A buyer follows one by buying each category on a later day than the one
    before.  Only sequences of two that are frequent enough are tried with a third.
    """
    used = purchases.where("customer_id is not null and product_category is not null and transaction_date is not null")
    days = used.select("customer_id", "product_category", F.col("transaction_date").alias("day")).distinct()
    spans = days.groupBy("customer_id", "product_category").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    least = decimal_lit(min_share) * spans.agg(F.count_distinct("customer_id")).scalar()
    first = spans.select("customer_id", F.col("product_category").alias("first_category"), "first_day")
    # The earliest day on which a buyer has completed both categories.
    both = first.join(days, "customer_id").where("day > first_day").groupBy(
        "customer_id", "first_category", F.col("product_category").alias("second_category")).agg(F.min("day").alias("day"))
    pair, triple = ["first_category", "second_category"], ["first_category", "second_category", "third_category"]
    followed = lambda rows, by: rows.groupBy(*by).agg(F.count("*").alias("customers")).where(F.col("customers") >= least)
    pairs = followed(both, pair)
    third = spans.select("customer_id", F.col("product_category").alias("third_category"), "last_day")
    triples = followed(both.join(pairs.select(*pair), pair, "left_semi").join(third, "customer_id").where("last_day > day"), triple)
    buyers = first.groupBy("first_category").agg(F.count("*").alias("before"))
    out = pairs.join(buyers, "first_category").withColumn("third_category", F.lit(None).cast("string")).unionByName(
        triples.join(pairs.withColumnRenamed("customers", "before"), pair))
    return out.select(*triple, "customers", (F.col("customers") / F.col("before")).alias("confidence"))

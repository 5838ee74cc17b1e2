"""Recommended SKUs are new to the customer and about as good as the most popular ones."""

from pyspark.sql import Window, functions as F

from basketry.functions.dates import utc_date
from basketry.jobs import analyses
from basketry.sources.tables import read_table

from tests.conftest import data_dir


def test_new_ranked_and_about_as_good_as_the_most_popular(spark):
    path = data_dir("sf0.1")
    found = analyses.product_recommendations(spark, path).persist()
    lines = read_table(spark, path, "order_lines").where("sku is not null").withColumn("day", utc_date("ordered_at"))
    last = lines.agg(F.max("day")).scalar()
    bought = lambda df: df.select("customer_id", "sku").distinct()
    old = bought(lines.where(F.col("day") <= F.date_sub(last, 90))).join(read_table(spark, path, "shoppers"), "customer_id", "left_semi").persist()
    later = bought(lines.where(F.col("day") > F.date_sub(last, 90))).join(old, ["customer_id", "sku"], "left_anti").join(
        old.select("customer_id").distinct(), "customer_id", "left_semi").persist()
    assert found.join(old, ["customer_id", "sku"], "left_semi").isEmpty()
    rows = found.groupBy("customer_id").agg(F.count_distinct("sku").alias("n"), F.max("recommendation_rank").alias("last"))
    assert rows.where("n != last").isEmpty() and rows.count() == old.select("customer_id").distinct().count()
    falling = Window.partitionBy("customer_id").orderBy("recommendation_rank")
    assert found.withColumn("before", F.lag("score").over(falling)).where("score > before").isEmpty()

    # The ten most popular SKUs that each customer doesn't have lie among the first ones by buyers.
    popular = bought(lines.where(F.col("day") <= F.date_sub(last, 90))).groupBy("sku").count()
    ranked = [r.sku for r in popular.orderBy(F.desc("count"), "sku").collect()]
    own = {r.customer_id: set(r.skus) for r in old.groupBy("customer_id").agg(F.collect_set("sku").alias("skus")).collect()}
    hits = later.join(found, ["customer_id", "sku"], "left_semi").select("customer_id").distinct().count()
    by_popularity = 0
    for r in later.groupBy("customer_id").agg(F.collect_set("sku").alias("skus")).collect():
        ten = [s for s in ranked if s not in own[r.customer_id]][:10]
        by_popularity += bool(set(ten) & set(r.skus))
    assert hits >= 0.75 * by_popularity > 0

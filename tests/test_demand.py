"""The demand forecast on orders it hasn't seen."""

from pyspark.sql import functions as F

from basketry.functions.dates import utc_date
from basketry.jobs import analyses
from basketry.sources.tables import read_table

from tests.conftest import data_dir


def test_closer_than_repeating_the_last_period(spark):
    path = data_dir("sf0.1")
    found = analyses.sku_demand_forecast(spark, path)
    lines = read_table(spark, path, "order_lines")
    last = lines.agg(F.max(utc_date("ordered_at"))).scalar()
    actual = lines.where(utc_date("ordered_at") > F.date_sub(last, 28)).groupBy("sku").agg(F.sum("quantity").alias("units"))
    both = found.join(actual, "sku", "left").withColumn("units", F.coalesce("units", F.lit(0)))
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("units")))
    ours, repeated, total, units = both.agg(off("forecast_units"), off("last_units"), F.sum("forecast_units"), F.sum("units")).first()
    assert units >= 2000 and ours < repeated and abs(total - units) < .3 * units
    assert found.where("forecast_units is null or forecast_units < 0").isEmpty() and found.count() == found.dropDuplicates(["sku"]).count()


def test_uses_no_later_lines_and_takes_an_empty_feed(spark):
    df = spark.sql("""SELECT * FROM VALUES ('a', 5, timestamp '2024-03-01 10:00:00'), ('a', NULL, timestamp '2024-03-02 10:00:00'),
        ('b', -4, timestamp '2024-02-28 23:00:00'), ('late', 9, timestamp '2024-03-04 00:00:00'), (NULL, 1, timestamp '2024-03-01 10:00:00')
        AS t(sku, quantity, ordered_at)""")
    from basketry.plans.demand import sku_demand_forecast
    rows = {r.sku: (r.last_units, r.forecast_units) for r in sku_demand_forecast(df, as_of="2024-03-31").collect()}
    assert set(rows) == {"a", "b"} and rows["a"][0] == 5 and rows["b"] == (-4, 0.0)
    assert sku_demand_forecast(df.limit(0)).count() == 0

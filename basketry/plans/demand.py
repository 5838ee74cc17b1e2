"""How much of each product will be ordered next."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketry.functions.dates import as_date, utc_date

# A product's share of demand is read off so many past periods, the level of all demand off the latest ones.
PERIODS, RECENT = 6, 2


def sku_demand_forecast(lines: DataFrame, days: int = 28, as_of=None) -> DataFrame:
    """Units of each SKU expected in the ``days`` days up to ``as_of``, from lines before them.

    ``as_of`` is by default the day of the last line.  Most SKUs sell a few units at
    irregular times, so their own mean over several periods says more than
    the last one.  All means are then scaled to the recent level of total demand.
    ``last_units`` are the units of the last period before the forecast.
    """
    day = utc_date("ordered_at")
    last = as_date(as_of) if as_of is not None else lines.agg(F.max(day)).scalar()
    age = F.floor(F.datediff(F.date_sub(last, days), day) / days)
    used = lines.where("sku is not null").select("sku", F.coalesce("quantity", F.lit(0)).alias("units"), age.alias("age")).where("age >= 0")
    within = lambda n: F.sum(F.when(F.col("age") < n, F.col("units")).otherwise(0))
    sums = used.groupBy("sku").agg(within(1).alias("last_units"), within(PERIODS).alias("past"))
    level = used.agg(within(RECENT) * PERIODS / (within(PERIODS) * RECENT)).scalar()
    # Returned goods can leave a SKU below zero.
    return sums.select("sku", "last_units", F.greatest(F.coalesce(F.col("past") / PERIODS * level, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))

"""Generated inputs: the sequence operator, tiers and keyed puts against plain Python."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import Window, functions as F

from basketry.functions.money import tier_label
from basketry.operators.keyed import keyed_put
from basketry.operators.sequence import with_previous_time

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

events = st.lists(st.tuples(st.integers(1, 4), st.integers(0, 200_000), st.integers(0, 3)),
                  min_size=1, max_size=60)


@SETTINGS
@given(events)
def test_previous_time_matches_lag(spark, rows):
    data = [(k, BASE + dt.timedelta(seconds=s * 37), i) for k, s, i in rows]
    df = spark.createDataFrame(data, "k int, t timestamp, i int")
    got = with_previous_time(df, "k", "t", ["i"], "p")
    want = df.withColumn("p", F.lag("t").over(Window.partitionBy("k").orderBy("t", "i")))
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.decimals(-2000, 3000, places=2, allow_nan=False)), min_size=1, max_size=30))
def test_tier_label(spark, totals):
    df = spark.createDataFrame([(t,) for t in totals], "t decimal(18,2)")
    got = [r.tier for r in df.select(tier_label(F.col("t")).alias("tier")).collect()]
    want = ["Gold" if t is None or t > Decimal(1000) else "Silver" if t > Decimal(500) else "Bronze"
            for t in totals]
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 6), st.text(max_size=2)), max_size=8),
       st.lists(st.tuples(st.integers(1, 9), st.integers(0, 3), st.text(max_size=2)), max_size=10))
def test_keyed_put_matches_dict(spark, target_rows, item_rows):
    target = {k: v for k, v in target_rows}
    tdf = spark.createDataFrame(list(target.items()), "id int, a string")
    idf = spark.createDataFrame(item_rows, "id int, t int, b string")
    got = {r.id: (r.a, r.b) for r in keyed_put(tdf, idf, "id", order_by=["t"]).collect()}
    want = {k: (v, None) for k, v in target.items()}
    best = {}
    for k, t, b in item_rows:
        if k not in best or (t, b) > best[k]:
            best[k] = (t, b)
    for k, (t, b) in best.items():
        want[k] = (None, b)
    assert got == want

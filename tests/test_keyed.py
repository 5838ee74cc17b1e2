"""Keyed put and update: the item examples and their laws."""

import pytest
from pyspark.sql import functions as F

from basketry.operators.keyed import keyed_put, keyed_update, latest_per_key


@pytest.fixture
def item(spark):
    return spark.createDataFrame([(1, "x", "y")], "id bigint, a string, b string")


def as_dicts(df):
    return sorted((r.asDict() for r in df.collect()), key=lambda d: d["id"])


def test_put_replaces_whole_item(spark, item):
    out = keyed_put(item, spark.createDataFrame([(1, "z")], "id bigint, a string"), "id")
    assert as_dicts(out) == [{"id": 1, "a": "z", "b": None}]


def test_update_keeps_other_attributes(spark, item):
    out = keyed_update(item, spark.createDataFrame([(1, "z")], "id bigint, a string"), "id")
    assert as_dicts(out) == [{"id": 1, "a": "z", "b": "y"}]


def test_update_can_set_null(spark, item):
    out = keyed_update(item, spark.createDataFrame([(1, None)], "id bigint, a string"), "id")
    assert as_dicts(out) == [{"id": 1, "a": None, "b": "y"}]


def test_update_adds_item_and_attribute(spark, item):
    out = keyed_update(item, spark.createDataFrame([(2, True)], "id bigint, c boolean"), "id")
    assert as_dicts(out) == [{"id": 1, "a": "x", "b": "y", "c": None},
                             {"id": 2, "a": None, "b": None, "c": True}]


def test_put_and_update_are_idempotent(spark, item):
    items = spark.createDataFrame([(1, "z", 5), (1, "w", 7), (3, "q", 1)], "id bigint, a string, t int")
    once = keyed_put(item, items, "id", order_by=["t"])
    twice = keyed_put(once, items, "id", order_by=["t"])
    assert as_dicts(once) == as_dicts(twice) == [{"id": 1, "a": "w", "b": None}, {"id": 3, "a": "q", "b": None}]
    changes = spark.createDataFrame([(1, "u"), (4, "v")], "id bigint, b string")
    u1 = keyed_update(item, changes, "id")
    assert as_dicts(keyed_update(u1, changes, "id")) == as_dicts(u1)


def test_null_keys_are_rejected(spark, item):
    with pytest.raises(Exception, match="NULL key"):
        keyed_put(item, spark.createDataFrame([(None, "z")], "id bigint, a string"), "id").collect()
    with pytest.raises(Exception, match="NULL key"):
        keyed_update(item, spark.createDataFrame([(None, "z")], "id bigint, a string"), "id").collect()


def test_shared_keys_without_order_are_rejected(spark, item):
    items = spark.createDataFrame([(1, "z"), (1, "w")], "id bigint, a string")
    with pytest.raises(Exception, match="share a key"):
        keyed_put(item, items, "id").collect()


def test_latest_per_key_is_deterministic(spark):
    df = spark.createDataFrame([(1, 5, "a"), (1, 5, "b"), (1, 4, "z"), (2, 1, None)], "k int, t int, v string")
    assert sorted(tuple(r) for r in latest_per_key(df, "k", ["t"]).collect()) == [(1, 5, "b"), (2, 1, None)]
    again = latest_per_key(df.repartition(3, F.col("v")), "k", ["t"])
    assert sorted(tuple(r) for r in again.collect()) == [(1, 5, "b"), (2, 1, None)]

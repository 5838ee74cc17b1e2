"""Operators against brute-force versions on rows built here."""

import datetime as dt
import re
import random
from collections import Counter

import pandas as pd
from pyspark.sql import Window, functions as F

from basketry.operators.ranking import best_per_group, top_k
from basketry.operators.sequence import with_previous_time
from tests.conftest import rows_of
from basketry.operators.user_code import invoke_function, map_reduce, split_words
from basketry.operators.messaging import publish_messages


def _events(spark, n=3000, hot_share=0.4, seed=3):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        key = 1 if rnd.random() < hot_share else rnd.randint(2, 60)
        # Coarse times so that ties (same second, same id) occur often.
        t = base + dt.timedelta(seconds=rnd.randint(0, 40) * 3600 * 7)
        rows.append((key, t, rnd.randint(1, 50)))
    rows += rows[:50]  # exact repeats
    return spark.createDataFrame(rows, "k bigint, t timestamp, id bigint")


def test_previous_time_equals_plain_lag(spark):
    df = _events(spark)
    got = with_previous_time(df, "k", "t", ["id"], "prev")
    want = df.withColumn("prev", F.lag("t").over(Window.partitionBy("k").orderBy("t", "id")))
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())


def test_previous_time_spreads_a_hot_key(spark):
    df = _events(spark, hot_share=0.9)
    plan = with_previous_time(df, "k", "t", ["id"], "prev")._jdf.queryExecution().executedPlan().toString()
    # The row-level window is partitioned by key and hour, never by key alone.
    assert re.search(r"hashpartitioning\(k#\d+L?, __bucket#", plan)


def test_best_per_group_matches_sort(spark):
    rnd = random.Random(1)
    rows = [(rnd.randint(1, 30), rnd.choice(["a", "b", "B", " a", None]), rnd.randint(0, 5)) for _ in range(500)]
    df = spark.createDataFrame(rows, "g int, c string, n int")
    got = {r.g: r.c for r in best_per_group(df, ["g"], ["c"], [-F.col("n"), F.col("c").isNull(), F.col("c")]).collect()}
    want = {}
    for g, c, n in rows:
        k = (-n, c is None, c or "")
        if g not in want or k < want[g][0]:
            want[g] = (k, c)
    assert got == {g: v[1] for g, v in want.items()}


def test_top_k_ranks_consecutively(spark):
    df = spark.createDataFrame([(i, i % 7) for i in range(100)], "id int, v int")
    rows = top_k(df, 5, [F.desc("v"), F.asc("id")], "r").collect()
    assert [r.r for r in rows] == [1, 2, 3, 4, 5]
    assert [r.id for r in rows] == [6, 13, 20, 27, 34]


# Notes below are made up for the test; they mix white space kinds and accents.
NOTES = ["größe  applied\tclerk", "  door door ", "", None, "ünïcödé note\nnote", "x,y x"]


def test_split_words_matches_python(spark):
    df = spark.createDataFrame([(n,) for n in NOTES * 3], "line_note string")
    got = Counter(r.word for r in split_words(df, "line_note").collect())
    want = Counter(w for n in NOTES * 3 if n for w in n.split())
    assert got == want


def test_map_reduce_with_pandas_mapper(spark):
    df = spark.createDataFrame([(n,) for n in NOTES * 5], "line_note string").repartition(3)

    def mapper(batches):
        for pdf in batches:
            words = [w for n in pdf["line_note"] if n for w in n.split()]
            yield pd.DataFrame({"word": words, "one": [1] * len(words)})

    out = map_reduce(df, mapper, ["word"], [F.sum("one").alias("occurrences")], "word string, one long")
    want = Counter(w for n in NOTES * 5 if n for w in n.split())
    assert {r.word: r.occurrences for r in out.collect()} == dict(want)


def test_invoke_function_records_errors(spark):
    df = spark.createDataFrame([(1, 10.0), (2, None), (3, 5.0)], "id int, v double")

    def factory():
        def handler(payload):
            import json
            v = json.loads(payload).get("v")
            if v is None:
                raise ValueError("no value")
            return {"double": v * 2}
        return handler

    rows = {r.id: r for r in invoke_function(df, factory, ["id", "v"], "double double").collect()}
    assert rows[1].response.double == 20.0 and rows[1].error is None
    assert rows[2].response is None and "no value" in rows[2].error
    assert rows[3].response.double == 10.0


def test_invoke_function_keeps_every_value_of_a_row(spark):
    """Ids beyond 2**53 beside NULLs, decimals and times come back as they were."""
    df = spark.sql("""SELECT * FROM VALUES (9007199254740993, 1.10, timestamp '2024-03-31 01:30:00', array(1, NULL)),
                      (NULL, NULL, NULL, NULL) AS t(id, price, at, tags)""")
    out = invoke_function(df, lambda: lambda payload: '{"n": 1}', ["id"], "n int")
    assert rows_of(out.select(*df.columns)) == rows_of(df) and out.where("response.n = 1").count() == 2


class _FlakyClient:
    def send(self, destination, body, key):
        if key.endswith(":2"):
            raise RuntimeError("refused")
        return f"{destination}/{key}"


def test_publish_messages_saves_receipts(spark, scratch):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 3, None), (None, 4, "x")],
                               "c int, t int, note string")
    out = {r.key: r for r in publish_messages(spark, df, _FlakyClient, "topic:x", ["c", "t"],
                                              f"{scratch}/receipts").collect()}
    assert out["1:1"].message_id == "topic:x/1:1" and out["1:1"].error is None
    assert out["1:2"].message_id is None and "refused" in out["1:2"].error
    assert len(out) == 4 and out[":4"].error is None


def test_previous_time_keep_keys_equals_filter_after(spark):
    df = _events(spark, hot_share=0.6)
    keep = spark.createDataFrame([(1,), (5,), (7,), (999,)], "k bigint")
    got = with_previous_time(df, "k", "t", ["id"], "prev", keep_keys=keep)
    want = with_previous_time(df, "k", "t", ["id"], "prev").join(keep, "k", "left_semi")
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in want.collect())

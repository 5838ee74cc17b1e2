"""Writes to a keyed store that refuses requests."""

import datetime as dt
import json
import os
import random
import uuid
from decimal import Decimal

import pytest

from basketry.plans import profiles
from basketry.schemas import PURCHASES, SHOPPERS
from basketry.sources.keyed_writer import Refused, put_items, send_all, update_items


def test_what_is_refused_is_sent_again():
    rng, taken = random.Random(3), []

    def send(left):
        if rng.random() < .5:
            raise Refused
        n = rng.randrange(len(left) + 1)
        taken.extend(left[:n])
        return left[n:]

    send_all(list(range(50)), send, wait=0)
    assert taken == list(range(50))


def test_fails_if_a_request_is_never_taken():
    with pytest.raises(RuntimeError, match="took none of 2 requests in 4 tries"):
        send_all([1, 2, 3], lambda left: [2, 3], attempts=4, wait=0)


def test_first_wait_is_short_and_later_ones_grow(monkeypatch):
    waits, answers = [], iter([[1]] * 7 + [[]])
    monkeypatch.setattr("time.sleep", waits.append)
    send_all([1], lambda left: next(answers), wait=1)
    assert waits[0] <= 0.25 and waits[-1] >= 100 and waits == sorted(waits)


def test_waits_only_for_a_store_that_keeps_refusing(monkeypatch):
    waits, answers = [], iter([[1, 2], [2], [2], [2], [2], []])
    monkeypatch.setattr("time.sleep", waits.append)
    send_all([1, 2], lambda left: next(answers))
    assert len(waits) == 2 and waits[0] < waits[1] * 2


class Journal:
    """A store that keeps every request as a file and refuses some."""

    def __init__(self, root):
        self.root = root

    def _write(self, request):
        with open(os.path.join(self.root, uuid.uuid4().hex), "w", encoding="utf-8") as fh:
            json.dump(request, fh, default=str)

    def put(self, items):
        if random.random() < .2:
            raise Refused
        taken = random.randrange(len(items) + 1)
        for item in items[:taken]:
            self._write(item)
        return items[taken:]

    def update(self, key, attributes):
        if random.random() < .2:
            raise Refused
        self._write([key, attributes])


def requests(root):
    return sorted((json.load(open(os.path.join(root, f), encoding="utf-8")) for f in os.listdir(root)), key=str)


def test_items_and_updates_arrive_whole(spark, scratch):
    at = dt.datetime(2024, 5, 1, 10, 0, 0, 7, tzinfo=dt.timezone.utc)
    rows = [(i, f"n{i}", Decimal("1.50") if i % 2 else None, at, ["a"] * (i % 3)) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, name string, price decimal(18,2), at timestamp, tags array<string>").repartition(5)
    puts, updates = os.path.join(scratch, "puts"), os.path.join(scratch, "updates")
    os.makedirs(puts), os.makedirs(updates)
    assert put_items(df, lambda: Journal(puts), "id", batch_size=7, attempts=50, wait=0) == 200
    stamp = "2024-05-01T10:00:00.000007Z"
    want = [{"id": i, "name": n, "at": stamp, "tags": t} | ({"price": "1.50"} if p else {}) for i, n, p, _, t in rows]
    assert requests(puts) == sorted(({k: w[k] for k in ("id", "name", "price", "at", "tags") if k in w} for w in want), key=str)
    chosen = df.selectExpr("id", "name", "price", "CASE WHEN id % 2 = 0 THEN array('price') ELSE array('name', 'price') END AS changed").where("id < 9")
    assert update_items(chosen, lambda: Journal(updates), "id", names="changed", attempts=50, wait=0) == 9
    assert requests(updates) == sorted(([{"id": i}, {"name": f"n{i}", "price": "1.50"} if i % 2 else {"price": None}] for i in range(9)), key=str)


def test_keys_are_unique_and_never_null(spark):
    for rows in ([(1, "a"), (1, "b")], [(None, "a")]):
        with pytest.raises(Exception, match="share a key|NULL key"):
            put_items(spark.createDataFrame(rows, "id bigint, v string"), lambda: Journal("nowhere"), "id")


def test_whole_items_are_shuffled_once(spark, scratch, monkeypatch):
    plans, mapped = [], type(spark.range(1)).mapInArrow

    def planned(df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return mapped(df, *args, **kwargs)

    monkeypatch.setattr(type(spark.range(1)), "mapInArrow", planned)
    assert put_items(spark.range(50).selectExpr("id", "'x' AS v"), lambda: Journal(scratch), "id", attempts=50, wait=0) == 50
    assert len(plans) == 1 and plans[0].count("Exchange") == 1 and "Aggregate" not in plans[0]


def test_nothing_is_sent_if_keys_are_shared_or_null(spark, scratch):
    for odd in (7, None):
        rows = spark.range(200).selectExpr("id", "'x' AS v").union(spark.createDataFrame([(odd, "x")], "id bigint, v string"))
        for send in (put_items, update_items):
            with pytest.raises(Exception, match="share a key|NULL key"):
                send(rows, lambda: Journal(scratch), "id", attempts=50, wait=0)
    assert requests(scratch) == []


def test_only_differing_attributes_change(spark):
    profile = lambda i, **k: tuple({"customer_id": i, **k}.get(f.name) for f in SHOPPERS.fields)
    bought = lambda i, day, category: (1, i, day, None, category, None, None, None, None)
    current = spark.createDataFrame([profile(1, favorite_category="Toys", status="active"), profile(2, favorite_category="Toys"),
                                     profile(3, inactive=True), profile(4, favorite_category="Books")], SHOPPERS)
    old, new = dt.date(2023, 1, 1), dt.date(2024, 1, 1)
    txns = spark.createDataFrame([bought(1, new, "Toys"), bought(2, old, "Toys"), bought(3, old, None), bought(4, None, None),
                                  bought(5, None, None), bought(None, new, "Toys")], PURCHASES)
    found = {r.customer_id: r.changed for r in profiles.profile_changes(current, txns, as_of="2024-01-01").collect()}
    assert found == {2: ["inactive"], 4: ["favorite_category"], 5: ["favorite_category"]}

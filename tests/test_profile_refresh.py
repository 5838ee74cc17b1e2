"""Keeping the profiles in a keyed store up to date from transaction files."""

import json
import os

from basketry.jobs import etl
from basketry.schemas import PURCHASES

# Made-up feed lines.  The latest date is that of a transaction without a buyer.
LINES = [
    "1,1,2024-01-02,12.50,Toys,card,S1,web,2024-01-03T10:00:00Z",
    "1,1,2024-01-02,12.50,Toys,card,S1,web,2024-01-03T10:00:00Z",
    "2,2,,,,card,S1,web,2024-01-03T10:00:00Z",
    "3,,2024-08-01,9.00,Toys,card,S1,web,2024-08-02T10:00:00Z",
    "4,3,2024-07-20,600.00,Books,card,S1,web,2024-07-21T10:00:00Z",
]


class Store:
    """Has the profiles 1 and 2, and keeps every update as a file."""

    def __init__(self, root):
        self.root = root

    def scan(self, segment, total_segments, start_key, limit):
        return [{"customer_id": i} for i in (1, 2) if i % total_segments == segment], None

    def update(self, key, attributes):
        with open(os.path.join(self.root, str(key["customer_id"])), "w", encoding="utf-8") as fh:
            json.dump(attributes, fh)


def test_refresh_reads_dates_of_buyers_once(spark, scratch, monkeypatch):
    feed, root, plans, settle = f"{scratch}/feed", f"{scratch}/store", [], etl.cut_lineage
    os.makedirs(feed), os.makedirs(root)
    with open(os.path.join(feed, "a.csv"), "w", encoding="utf-8") as fh:
        fh.writelines(f"{line}\n" for line in [",".join(PURCHASES.names), *LINES])

    def planned(df):
        plans.append(df._jdf.queryExecution().withCachedData().toString())
        return settle(df)

    monkeypatch.setattr(etl, "cut_lineage", planned)
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    assert etl.refresh_profile_store(spark, feed, lambda: Store(root), segments=2) == 2
    assert "InMemoryRelation" in plans[0]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
    assert {name: json.load(open(os.path.join(root, name), encoding="utf-8")) for name in os.listdir(root)} == {
        "1": {"favorite_category": "Toys", "inactive": True}, "3": {"favorite_category": "Books", "status": "active"}}

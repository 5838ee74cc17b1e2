"""Erasing customers leaves no trace of them and no other change."""

import os

from basketry.jobs import etl
from basketry.sources.tables import Tables

from tests.conftest import data_dir, rows_of


def test_no_requested_id_is_left_and_totals_stay(spark, scratch):
    source, out, again = data_dir("sf0.01"), os.path.join(scratch, "a"), os.path.join(scratch, "b")
    t = Tables(spark, source)
    # House account, a repeated request, a buyer without a profile, and no id at all.
    ids = [1000000001, 1000000001, -5, None] + [r.customer_id for r in t.shoppers.orderBy("customer_id").limit(40).collect()]
    requests = spark.createDataFrame([(i,) for i in ids], "customer_id bigint")
    report = {r.table_name: r for r in etl.erase_customers(spark, source, requests, out).collect()}
    new = Tables(spark, out)
    for name in ("shoppers", "purchases", "order_lines", "receipts", "anomaly_log"):
        before, after = getattr(t, name), getattr(new, name)
        asked = before.customer_id.isin([i for i in ids if i is not None])
        assert after.columns == before.columns and after.join(requests, "customer_id", "left_semi").isEmpty()
        assert after.count() == report[name].rows_before - report[name].rows_removed
        assert report[name].rows_removed + report[name].rows_blanked == before.where(asked).count() > 0
        assert rows_of(after.where("customer_id is not null")) == rows_of(before.where("customer_id is not null").where(~asked))
    drop = lambda df: df.drop("customer_id", "line_note")
    assert rows_of(drop(new.order_lines)) == rows_of(drop(t.order_lines))
    assert all(r.rows_removed == r.rows_blanked == 0 for r in etl.erase_customers(spark, out, requests, again).collect())

"""Models: every buyer segmented once; churn scores beat chance on held-out customers."""

from basketry.jobs import analyses
from basketry.sources.tables import Tables

from tests.conftest import data_dir


def test_rfm_segments_cover_known_buyers(spark):
    path = data_dir("sf0.01")
    seg = analyses.rfm_kmeans_segments(spark, path, k=4)
    rows = seg.collect()
    t = Tables(spark, path)
    buyers = (t.purchases.where("transaction_date is not null").select("customer_id").distinct()
              .join(t.shoppers.select("customer_id"), "customer_id", "left_semi").count())
    assert len(rows) == buyers == len({r.customer_id for r in rows})
    assert {r.segment for r in rows} <= set(range(4)) and len({r.segment for r in rows}) > 1

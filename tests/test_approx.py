"""Approximate analyses within their stated error of the exact answers."""

from collections import Counter


from basketry.jobs import analyses
from basketry.plans.purchases import customer_spending
from basketry.sources.tables import Tables

from tests.conftest import data_dir


def test_monthly_buyers_within_five_percent(spark):
    path = data_dir("sf0.1")
    approx = {(r[0], r[1]): r[2] for r in analyses.approx_monthly_active_buyers(spark, path).collect()}
    exact = {(r[0], r[1]): r[2] for r in analyses.monthly_active_buyers(spark, path).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_spend_quantiles_rank_error(spark):
    path = data_dir("sf0.1")
    t = Tables(spark, path)
    totals = sorted(float(r[0]) for r in customer_spending(t.purchases, t.shoppers)
                    .where("total_spending is not null").select("total_spending").collect())
    n = len(totals)
    rows = analyses.approx_spend_quantiles(spark, path).orderBy("probability").collect()
    assert [r.probability for r in rows] == [0.25, 0.5, 0.75, 0.9, 0.99]
    values = [float(r.spend_value) for r in rows]
    assert values == sorted(values)
    for r, v in zip(rows, values):
        ranks = [i + 1 for i, x in enumerate(totals) if x == v]
        assert ranks and min(abs(k - r.probability * n) for k in ranks) <= 0.01 * n


def test_top_skus(spark):
    path = data_dir("sf0.1")
    lines = Tables(spark, path).order_lines
    n = lines.count()
    exact = Counter({r.sku: r["count"] for r in lines.where("sku is not null").groupBy("sku").count().collect()})
    got = {r.sku: r.est_lines for r in analyses.approx_top_skus(spark, path).collect()}
    assert len(got) == 20
    kth = sorted(exact.values(), reverse=True)[19]
    assert all(abs(got[s] - exact[s]) <= 0.001 * n for s in got)
    assert all(s in got for s, c in exact.items() if c > kth + 0.002 * n)


def test_median_gap_rank_error(spark):
    path = data_dir("sf0.01")
    gaps = {}
    for r in analyses.purchase_intervals(spark, path).where("purchase_interval is not null").collect():
        gaps.setdefault(r.customer_id, []).append(r.purchase_interval)
    got = analyses.approx_median_gap_per_customer(spark, path).collect()
    assert {r.customer_id for r in got} == set(gaps)
    for r in got:
        g = sorted(gaps[r.customer_id])
        assert r.gaps == len(g)
        ranks = [i + 1 for i, x in enumerate(g) if x == r.median_gap_seconds]
        assert ranks and min(abs(k - 0.5 * len(g)) for k in ranks) <= 0.01 * len(g) + 1

"""Physical plans: pushdown, pruning, no Python or Cartesian steps in analyses."""

import pytest

from basketry.jobs import analyses

from tests.conftest import data_dir

PURE = [analyses.customer_tiers, analyses.customer_inactivity, analyses.churned_customers,
        analyses.favorite_category, analyses.spending_anomalies, analyses.purchase_intervals,
        analyses.average_purchase_interval, analyses.customer_profile_snapshot,
        analyses.first_purchase_cohorts, analyses.monthly_churn_report, analyses.top_spenders]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PURE, ids=[j.__name__ for j in PURE])
def test_no_python_or_cartesian(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
                "MapInPandas", "FlatMapGroupsInPandas"):
        assert bad not in plan


def test_amount_filter_reaches_the_scan(spark):
    plan = plan_of(analyses.high_value_orders(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,1000.00)]" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(analyses.last_purchase(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<customer_id:bigint,transaction_date:date>" in plan


def test_average_interval_needs_no_sort_by_customer(spark):
    plan = plan_of(analyses.average_purchase_interval(spark, data_dir("sf0.01")))
    assert "Window" not in plan

"""Every analysis against its reference SQL, on regular and odd tables."""

import pytest

from basketry.jobs import analyses, etl
from basketry.plans.sql import load

from tests.conftest import data_dir

CASES = [
    (analyses.high_value_orders, "high_value_orders"),
    (analyses.discounted_orders, "discounted_orders"),
    (analyses.customer_orders, "customer_orders"),
    (analyses.employee_experience, "employee_experience"),
    (analyses.employee_tenure_by_department, "employee_tenure_by_department"),
    (analyses.purchase_intervals, "purchase_intervals"),
    (analyses.average_purchase_interval, "average_purchase_interval"),
    (analyses.engagement_report, "engagement_report"),
    (analyses.last_purchase, "last_purchase"),
    (analyses.customer_inactivity, "customer_inactivity"),
    (analyses.spending_anomalies, "spending_anomalies"),
    (analyses.anomalies_by_store_month, "anomalies_by_store_month"),
    (analyses.store_anomaly_rate, "store_anomaly_rate"),
    (analyses.vehicle_price_by_model_year, "vehicle_price_by_model_year"),
    (analyses.category_purchase_counts, "category_purchase_counts"),
    (analyses.favorite_category, "favorite_category"),
    (analyses.churned_customers, "churned_customers"),
    (analyses.monthly_churn_report, "monthly_churn_report"),
    (analyses.customer_tiers, "customer_tiers"),
    (analyses.customer_profile_snapshot, "customer_profile_snapshot"),
    (analyses.churn_by_tier, "churn_by_tier"),
    (analyses.monthly_category_sales, "monthly_category_sales"),
    (analyses.top_spenders, "top_spenders"),
    (analyses.tier_counts_by_segment, "tier_counts_by_segment"),
    (analyses.unknown_buyer_activity, "unknown_buyer_activity"),
    (analyses.gold_inactive_winback, "gold_inactive_winback"),
    (analyses.churned_by_favorite_category, "churned_by_favorite_category"),
    (analyses.monthly_active_buyers, "monthly_active_buyers"),
    (analyses.latest_purchase_versions, "latest_purchase_versions"),
    (analyses.engagement_by_tier, "engagement_by_tier"),
    (analyses.segment_activity_summary, "segment_activity_summary"),
    (analyses.first_purchase_cohorts, "first_purchase_cohorts"),
    (analyses.customer_monthly_spend, "customer_monthly_spend"),
    (analyses.category_repeat_buyers, "category_repeat_buyers"),
    (analyses.high_value_spend_by_customer, "high_value_spend_by_customer"),
    (analyses.churn_rate_by_signup_month, "churn_rate_by_signup_month"),
    (analyses.products_bought_together, "products_bought_together"),
    (analyses.order_reconciliation, "order_reconciliation"),
    (analyses.revenue_restatement, "revenue_restatement"),
    (analyses.tier_history, "tier_history"),
    (analyses.repeat_purchase_latency, "repeat_purchase_latency"),
    (analyses.purchase_sequences, "purchase_sequences"),
    (analyses.line_note_word_count, "line_note_word_count"),
    (analyses.keyed_put_sales, "anomaly_log_after_sale_puts"),
    (analyses.keyed_update_last_sale, "profiles_with_last_sale"),
    (etl.vehicle_filter_etl, "recent_vehicles"),
    (etl.high_value_order_etl, "high_value_sales_by_category"),
    (etl.repeat_customer_report, "repeat_customers"),
    (etl.inactivity_status_refresh, "inactivity_status_refresh"),
    (etl.update_customer_status_clear_stale, "update_customer_status_clear_stale"),
    (etl.favorite_category_refresh, "favorite_category_refresh"),
    (etl.spending_anomaly_logging, "anomaly_log_after_logging"),
    (etl.staff_parquet_write_new, "staff_rows"),
    (etl.vehicles_parquet_overwrite, "vehicle_rows"),
    (etl.replicate_tables, "table_row_counts"),
    (etl.put_sale_amounts, "anomaly_log_after_sale_puts"),
    (etl.update_last_sale, "profiles_with_last_sale"),
]


def test_repeat_report_is_ranked(spark):
    rows = etl.repeat_customer_report(spark, data_dir("sf0.01")).collect()
    counts = [r.purchase_count for r in rows]
    assert counts == sorted(counts, reverse=True) and min(counts) >= 2

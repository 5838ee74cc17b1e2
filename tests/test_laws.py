"""Laws the analyses keep: sums that must agree, reruns that change nothing,
results that do not depend on partitioning."""

import os

import pytest
from pyspark.sql import functions as F

from basketry.jobs import analyses, etl
from basketry.operators.keyed import keyed_update
from basketry.plans import orders, profiles, purchases
from basketry.sources.tables import Tables

from tests.conftest import data_dir, rows_of

PATH = data_dir("sf0.01")


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_raising_the_threshold_never_adds_rows(spark):
    lines = Tables(spark, PATH).order_lines
    counts = [orders.high_value_orders(lines, m).count() for m in (500, 1000, 1500)]
    assert counts == sorted(counts, reverse=True)


def test_churn_breakdowns_sum_to_churned_customers(spark):
    churned = analyses.churned_customers(spark, PATH).count()
    assert churned > 0
    assert total(analyses.monthly_churn_report(spark, PATH), "churn_count") == churned
    assert total(analyses.churn_by_tier(spark, PATH), "churned_count") == churned
    assert total(analyses.churned_by_favorite_category(spark, PATH), "churned_count") == churned


def test_count_breakdowns_sum_to_their_tables(spark):
    t = Tables(spark, PATH)
    assert total(analyses.tier_counts_by_segment(spark, PATH), "customers") == \
        analyses.customer_tiers(spark, PATH).count()
    assert total(analyses.anomalies_by_store_month(spark, PATH), "anomalies") == \
        analyses.spending_anomalies(spark, PATH).count()
    assert total(analyses.monthly_category_sales(spark, PATH), "line_count") == t.order_lines.count()
    kept = t.purchases.where("customer_id is not null and transaction_date is not null").count()
    assert total(analyses.customer_monthly_spend(spark, PATH), "purchase_count") == kept


def test_cohort_offset_zero_is_the_whole_cohort(spark):
    zero = analyses.first_purchase_cohorts(spark, PATH).where("month_offset = 0")
    assert zero.where("active_customers <> cohort_size").count() == 0 and zero.count() > 0


def test_mean_gap_is_last_minus_first_over_gaps(spark):
    intervals = analyses.purchase_intervals(spark, PATH)
    per = (intervals.groupBy("customer_id")
           .agg(F.sum("purchase_interval").alias("s"), F.count("purchase_interval").alias("g"),
                (F.max(F.unix_seconds("purchase_date")) - F.min(F.unix_seconds("purchase_date"))).alias("span")))
    assert per.where("s <> span").count() == 0
    avg = analyses.average_purchase_interval(spark, PATH)
    joined = per.where("g > 0").join(avg, "customer_id")
    assert joined.where(F.abs(F.col("s") / F.col("g") - F.col("avg_purchase_interval_seconds")) > 1e-6).count() == 0


def test_latest_versions_are_a_fixed_point(spark):
    once = analyses.latest_purchase_versions(spark, PATH)
    from basketry.plans.purchases import latest_purchase_versions
    assert rows_of(latest_purchase_versions(once)) == rows_of(once)


def test_word_count_totals_and_partitioning(spark):
    t = Tables(spark, PATH)
    words = analyses.line_note_word_count(spark, PATH)
    notes = [r.line_note for r in t.order_lines.where("line_note is not null").collect()]
    assert total(words, "occurrences") == sum(len(n.split()) for n in notes)
    from basketry.operators.user_code import map_reduce, split_words
    again = map_reduce(t.order_lines.select("line_note").repartition(13), lambda df: split_words(df, "line_note"),
                       ["word"], [F.count(F.lit(1)).alias("occurrences")])
    assert rows_of(again) == rows_of(words)


def test_repartitioned_inputs_give_the_same_answers(spark):
    t = Tables(spark, PATH)
    shuffled = t.purchases.repartition(11, "transaction_id")
    assert rows_of(purchases.customer_tiers(shuffled, t.shoppers)) == \
        rows_of(purchases.customer_tiers(t.purchases, t.shoppers))
    from basketry.plans.categories import favorite_category
    assert rows_of(favorite_category(shuffled)) == rows_of(favorite_category(t.purchases))


def test_keyed_writes_are_idempotent_and_unique(spark):
    t = Tables(spark, PATH)
    changes = profiles.latest_sale_changes(t.receipts)
    once = keyed_update(t.shoppers, changes, "customer_id")
    twice = keyed_update(once, changes, "customer_id")
    assert rows_of(twice) == rows_of(once)
    assert once.count() == once.select("customer_id").distinct().count()
    put = analyses.keyed_put_sales(spark, PATH)
    assert put.count() == put.select("customer_id", "transaction_id").distinct().count()


def test_anomaly_logging_rerun_changes_nothing(spark, scratch):
    first, second = (etl.spending_anomaly_logging(spark, PATH, os.path.join(scratch, "log")) for _ in range(2))
    assert rows_of(second) == rows_of(first)
    assert first.count() == first.select("customer_id", "transaction_id").distinct().count()


def test_outputs_replaced_on_rerun(spark, scratch):
    out = os.path.join(scratch, "v")
    one = rows_of(etl.vehicle_filter_etl(spark, PATH, out))
    assert rows_of(etl.vehicle_filter_etl(spark, PATH, out)) == one
    vehicles = Tables(spark, PATH).vehicles
    assert len(one) == vehicles.where("Year >= 2018").count()
    rep = os.path.join(scratch, "r")
    assert rows_of(etl.repeat_customer_report(spark, PATH, rep)) == rows_of(etl.repeat_customer_report(spark, PATH, rep))


def test_write_new_refuses_an_existing_folder(spark, scratch):
    out = os.path.join(scratch, "staff")
    etl.staff_parquet_write_new(spark, PATH, out)
    with pytest.raises(Exception):
        etl.staff_parquet_write_new(spark, PATH, out)
    etl.high_value_order_etl(spark, PATH, os.path.join(scratch, "hv"))
    with pytest.raises(Exception):
        etl.high_value_order_etl(spark, PATH, os.path.join(scratch, "hv"))


def test_replication_counts_agree(spark, scratch):
    report = etl.replicate_tables(spark, PATH, os.path.join(scratch, "copy")).collect()
    assert len(report) == 7 and all(r.source_rows == r.target_rows for r in report)


@pytest.mark.parametrize("job,sql", [(analyses.monthly_category_sales, "monthly_category_sales"),
                                     (analyses.anomalies_by_store_month, "anomalies_by_store_month"),
                                     (analyses.purchase_intervals, "purchase_intervals")])
def test_results_do_not_depend_on_the_session_time_zone(spark, job, sql):
    from basketry.plans.sql import load
    from tests.conftest import duck, sql_rows
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = rows_of(job(spark, PATH))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == sql_rows(duck(PATH), load(sql))[1]

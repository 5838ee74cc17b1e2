"""Thresholds, ties and NULLs on a small table built here.

Known customers are 1 to 7; customer 7 never buys and buyer 99 has no
profile.  The one table stands in for order lines, transactions and sales.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from basketry.functions.money import discounted_price
from basketry.plans import categories, orders, profiles, purchases, staff
from basketry.schemas import ORDER_LINES, PURCHASES, RECEIPTS, SHOPPERS, STAFF, VEHICLES

AS_OF = "2024-12-31"

FIXTURE = [
    (1, 1, "2024-06-04", "125.00", "Books"),
    (2, 1, "2024-07-04", "375.00", "Toys"),
    (3, 2, "2024-06-13", "100.00", "Toys"),
    (4, 2, "2024-06-13", "100.00", "Toys"),
    (5, 2, "2024-07-03", "800.00", "Books"),
    (6, 3, "2024-01-01", "1000.01", "Garden"),
    (7, 4, "2023-12-31", "1000.00", "Books"),
    (8, 5, "2023-12-01", None, None),
    (9, 6, None, "500.01", "Toys"),
    (10, 99, "2023-05-05", "2000.00", "Garden"),
    (11, 99, "2023-05-06", "100.00", None),
]


def _d(s):
    return dt.date.fromisoformat(s) if s else None


def _m(s):
    return Decimal(s) if s else None


@pytest.fixture(scope="module")
def shoppers(spark):
    rows = [(i, f"Customer {i}", f"c{i}@example.com", dt.date(2020, 1, i), "consumer", None, [],
             None, None, None, None) for i in range(1, 8)]
    return spark.createDataFrame(rows, SHOPPERS)


@pytest.fixture(scope="module")
def txns(spark):
    rows = [(t, c, _d(d), _m(a), cat, "card", "ST-1", "store",
             dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)) for t, c, d, a, cat in FIXTURE]
    return spark.createDataFrame(rows, PURCHASES)


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(t, 1, c, cat, "SKU-1", 1, _m(a), _m(a), None, None,
             dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)) for t, c, d, a, cat in FIXTURE]
    return spark.createDataFrame(rows, ORDER_LINES)


@pytest.fixture(scope="module")
def sales(spark):
    def ts(d):
        return dt.datetime.fromisoformat(d + "T00:00:00+00:00") if d else None
    rows = [(t, c, _m(a), ts(d), "ST-1", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc))
            for t, c, d, a, cat in FIXTURE]
    return spark.createDataFrame(rows, RECEIPTS)


def ids(df, col="transaction_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_high_value_excludes_exactly_1000(lines):
    assert ids(orders.high_value_orders(lines), "order_id") == [6, 10]


def test_sales_by_category_counts_only_high_value_lines(lines):
    assert [tuple(r) for r in orders.sales_by_category(lines).collect()] == [("Garden", Decimal("3000.01"))]


def test_customer_orders_drop_unknown_buyers(lines, shoppers):
    out = orders.customer_orders(lines, shoppers, rate=0.1)
    assert ids(out, "order_id") == [6]
    assert out.first().discounted_price == Decimal("900.01")
    assert out.columns.count("customer_id") == 1


def test_discount_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1000.05"),), (Decimal("-1000.05"),)], "amount decimal(18,2)")
    got = [r.p for r in df.select(discounted_price(F.col("amount"), 0.5).alias("p")).collect()]
    assert got == [Decimal("500.03"), Decimal("-500.03")]


def test_repeat_customers_order_and_known_only(txns, shoppers):
    assert [tuple(r) for r in purchases.repeat_customers(txns, shoppers).collect()] == [(2, 3), (1, 2)]


def test_tiers_inclusive_bounds_and_null_is_gold(txns, shoppers):
    got = {r.customer_id: r.tier for r in purchases.customer_tiers(txns, shoppers).collect()}
    assert got == {1: "Bronze", 2: "Silver", 4: "Silver", 6: "Silver", 3: "Gold", 5: "Gold"}
    no_label = purchases.customer_tiers(txns, shoppers, label_nulls=False)
    assert {r.customer_id: r.tier for r in no_label.collect()}[5] is None


def test_inactivity_180_against_181_days(txns, shoppers):
    got = {r.customer_id: r.inactive for r in purchases.customer_inactivity(txns, shoppers, as_of=AS_OF).collect()}
    assert got == {1: False, 2: True, 3: True, 4: True, 5: True, 6: None}


def test_status_update_is_one_sided(txns, shoppers):
    flags = purchases.customer_inactivity(txns, shoppers, as_of=AS_OF)
    out = {r.customer_id: r for r in profiles.update_customer_status(shoppers, flags).collect()}
    assert len(out) == 7
    assert out[1].status == "active" and out[1].inactive is None
    assert all(out[c].inactive is True and out[c].status is None for c in (2, 3, 4, 5))
    assert out[6].inactive is None and out[6].status is None and out[7].status is None
    stale = {r.customer_id: r for r in profiles.update_customer_status(shoppers, flags, clear_stale=True).collect()}
    assert (stale[1].inactive, stale[1].status) == (False, "active")
    assert (stale[2].inactive, stale[2].status) == (True, "inactive")
    assert (stale[6].inactive, stale[6].status) == (None, None)


def test_favorite_category_ties_and_null(txns):
    got = {r.customer_id: r.product_category for r in categories.favorite_category(txns).collect()}
    assert got == {1: "Books", 4: "Books", 2: "Toys", 6: "Toys", 3: "Garden", 99: "Garden", 5: None}


def test_favorite_refresh_creates_missing_profile(txns, shoppers):
    out = {r.customer_id: r for r in
           profiles.update_favorite_category(shoppers, categories.favorite_category(txns)).collect()}
    assert len(out) == 8 and out[99].favorite_category == "Garden" and out[99].full_name is None
    assert out[7].favorite_category is None and out[7].full_name == "Customer 7"


def test_churn_365_against_366_days(txns, shoppers):
    assert ids(purchases.churned_customers(txns, shoppers, as_of=AS_OF), "customer_id") == [4, 5]
    assert [tuple(r) for r in purchases.monthly_churn(txns, shoppers, as_of=AS_OF).collect()] == [(2023, 12, 2)]


def test_vehicle_years(spark):
    rows = [(i, "V", "M", "X", y, None, None, None, None) for i, y in enumerate([2017, 2018, 2019, None])]
    df = spark.createDataFrame(rows, VEHICLES)
    assert sorted(r.Year for r in orders.recent_vehicles(df).collect()) == [2018, 2019]


def test_employee_experience(spark):
    rows = [(1, "a", "x", dt.date(2024, 1, 1), None, None), (2, "b", "x", dt.date(2024, 12, 31), None, None),
            (3, "c", "y", None, None, None)]
    df = spark.createDataFrame(rows, STAFF)
    got = {r.emp_id: r.years_of_experience for r in staff.employee_experience(df, AS_OF).collect()}
    assert got == {1: 365 / 365, 2: 0.0, 3: None}
    tenure = {r.department: tuple(r)[1:] for r in staff.employee_tenure_by_department(df, AS_OF).collect()}
    assert tenure == {"x": (2, 2, 0.5), "y": (1, 0, None)}


def test_decimal_literals_keep_their_value(spark):
    from basketry.functions.money import decimal_lit
    values = [1000, 1.5, 0.1, 1e16, "0.0000001", -2.25, 0]
    got = spark.range(1).select(*[decimal_lit(v).alias(f"v{i}") for i, v in enumerate(values)]).first()
    assert list(got) == [Decimal(str(v)) for v in values]

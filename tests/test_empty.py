"""Empty inputs give empty results, not errors."""

import pytest

from basketry.plans import  purchases, staff
from basketry.schemas import ORDER_LINES, PURCHASES, RECEIPTS, SHOPPERS, STAFF, VEHICLES


@pytest.fixture(scope="module")
def empty(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in [
        ("shoppers", SHOPPERS), ("purchases", PURCHASES), ("order_lines", ORDER_LINES),
        ("receipts", RECEIPTS), ("staff", STAFF), ("vehicles", VEHICLES)]}


def test_spend_quantiles_of_nobody(empty):
    rows = purchases.spend_quantiles(empty["purchases"], empty["shoppers"]).collect()
    assert all(r.spend_value is None for r in rows)

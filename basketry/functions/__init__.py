"""Column-level building blocks (dates, money, labels); all JVM built-ins."""

from basketry.functions.dates import (as_date, days_between, epoch_seconds,
                                      utc_date, utc_year, utc_month,
                                      months_between_dates)
from basketry.functions.money import (decimal_lit, round_cents, discounted_price,
                                      tier_label, money_mean)

__all__ = [
    "as_date", "days_between", "epoch_seconds", "utc_date", "utc_year", "utc_month",
    "months_between_dates", "decimal_lit", "round_cents", "discounted_price",
    "tier_label", "money_mean",
]

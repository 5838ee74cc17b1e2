"""Shared pieces of the analyses: the as-of date and per-customer summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from basketry.functions.dates import as_date, utc_date


def feed_end(purchases: DataFrame) -> Column:
    """The latest transaction date in the feed, as a scalar subquery."""
    return purchases.agg(F.max("transaction_date")).scalar()


def resolve_as_of(as_of, purchases: DataFrame | None = None) -> Column:
    """The reference date of an analysis.

    An explicit date (text, ``date`` or Column) wins.  Without one, analyses
    of the transaction feed use the feed's latest transaction date, so a
    rerun over the same data gives the same answer; others use today's UTC
    date, whatever the session time zone.
    """
    if as_of is not None:
        return as_date(as_of)
    if purchases is not None:
        return feed_end(purchases)
    return utc_date(F.current_timestamp())


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """One row per customer_id of the feed (NULL included).

    purchase_rows counts rows, transaction_count non-NULL transaction ids;
    total_spending sums non-NULL prices (NULL if none); first and last
    purchase dates skip NULL dates.  Columns a caller does not use are
    pruned from the aggregate by the optimizer.
    """
    return purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchase_rows"),
        F.count("transaction_id").alias("transaction_count"),
        F.sum("total_price").alias("total_spending"),
        F.min("transaction_date").alias("first_purchase_date"),
        F.max("transaction_date").alias("last_purchase_date"),
    )

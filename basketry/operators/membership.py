"""Known-customer tests.

The customer table only answers "is this buyer known?", so analyses
aggregate first and then keep or drop whole groups with a semi or anti join
on the key.  A NULL key never matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from basketry.operators.skew import join_key_figures


def known_only(df: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows whose key occurs in ``customers`` (left semi join)."""
    return df.join(customers.select(key), on=key, how="left_semi")


def unknown_only(df: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows with a non-NULL key that does not occur in ``customers``."""
    return df.where(F.col(key).isNotNull()).join(customers.select(key), on=key, how="left_anti")


def attach_known(rows: DataFrame, customers: DataFrame, key: str = "customer_id",
                 columns: list[str] | None = None) -> DataFrame:
    """Row-level rows of known keys, with ``columns`` of their customer row.

    Unlike a plain join, a key holding a large share of ``rows`` is spread
    over several tasks: the per-key row counts (one grouped aggregate) pick
    the hot keys for ``join_key_figures``.  Customers must be unique per key.
    """
    columns = list(columns or [])
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    joined = join_key_figures(rows, customers.select(key, *columns), key, counts, "__rows")
    return joined.select(*rows.columns, *columns)

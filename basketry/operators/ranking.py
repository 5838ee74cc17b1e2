"""Best row per group and global top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def best_per_group(df: DataFrame, group_cols: list[str], pick: list[str],
                   order: list[Column | str]) -> DataFrame:
    """One row per group: the ``pick`` columns of the row smallest in ``order``.

    ``order`` is compared field by field as a struct; it should end in a
    unique tie-break so the result is deterministic.  An entry given as a
    column name is carried once even when it is also picked.  This is one
    grouped aggregate with a map-side partial step, so a group of any size
    never has to sit in one task.
    """
    fields, named = [], set()
    for i, o in enumerate(order):
        if isinstance(o, str):
            fields.append(F.col(o).alias(o))
            named.add(o)
        else:
            fields.append(o.alias(f"__o{i}"))
    fields += [F.col(c).alias(c) for c in pick if c not in named]
    best = df.groupBy(*group_cols).agg(F.min(F.struct(*fields)).alias("__best"))
    return best.select(*group_cols, *[F.col(f"__best.{c}").alias(c) for c in pick])


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str) -> DataFrame:
    """The first ``k`` rows by ``order`` with a consecutive rank from 1.

    The limit is applied first (planned as a take-ordered over partial
    top-k lists), so the ranking window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

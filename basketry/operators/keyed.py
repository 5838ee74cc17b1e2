"""Keyed-table writes expressed as joins: put (replace item) and update.

A keyed table here is any DataFrame whose key columns are unique.  Both
operations return the new table state as a DataFrame; the caller writes it
to a new location (a Parquet table cannot be overwritten while it is being
read) or hands only the changed rows to a store that upserts by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def reject_null_keys(df: DataFrame, key, what: str = "item") -> DataFrame:
    """Fail the job if any key column is NULL (checked on executors)."""
    keys = _keys(key)
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    message = f"{what} with a NULL key ({', '.join(keys)})"
    return df.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit(message))))


def latest_per_key(df: DataFrame, key, order_by: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order_by``, remaining ties broken
    by the other column values, so the choice is deterministic."""
    keys = _keys(key)
    order_by = list(order_by)
    others = [c for c in df.columns if c not in keys and c not in order_by]
    fields = [F.col(c).alias(c) for c in order_by + others]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("__v"))
    return best.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in df.columns if c not in keys])


def unique_per_key(df: DataFrame, key, what: str = "item") -> DataFrame:
    """Fail the job if two rows share a key; otherwise return the rows."""
    keys = _keys(key)
    cols = [c for c in df.columns if c not in keys]
    message = f"two {what}s share a key ({', '.join(keys)}); give an order to choose one"
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"),
                                    *[F.first(c).alias(c) for c in cols])
    grouped = grouped.where(F.when(F.col("__n") == 1, F.lit(True))
                            .otherwise(F.raise_error(F.lit(message))))
    return grouped.select(*df.columns)


def _align(items: DataFrame, target: DataFrame) -> DataFrame:
    types = {f.name: f.dataType for f in target.schema.fields}
    return items.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                          for c in items.columns])


def keyed_put(target: DataFrame, items: DataFrame, key, order_by: Sequence[str] | None = None,
              assume_unique: bool = False) -> DataFrame:
    """Insert each item, or replace the whole item under its key.

    Attributes an item does not carry become NULL; an attribute the target
    lacks becomes a new column.  Among items sharing a key the greatest in
    ``order_by`` wins; without ``order_by`` shared keys fail the job, unless
    the caller knows the keys are unique (``assume_unique``, for items that
    come out of a grouped aggregate), which skips that check.  Putting the
    same items twice gives the same table.
    """
    keys = _keys(key)
    items = reject_null_keys(items, keys)
    if order_by:
        items = latest_per_key(items, keys, order_by).select(
            *[c for c in items.columns if c not in order_by or c in target.columns])
    elif not assume_unique:
        items = unique_per_key(items, keys)
    items = _align(items, target)
    fields = [c for c in items.columns if c not in keys]
    put = items.select(*keys, F.struct(F.lit(True).alias("__put"), *fields).alias("__item"))
    replaced = F.col("__item").isNotNull()
    kept = [F.col(c) if c in keys else
            F.when(~replaced, F.col(c)).otherwise(F.col(f"__item.{c}") if c in fields else F.lit(None)).alias(c) for c in target.columns]
    extra = [F.col(f"__item.{c}").alias(c) for c in fields if c not in target.columns]
    return target.join(put, on=keys, how="full").select(*kept, *extra)


def keyed_update(target: DataFrame, changes: DataFrame, key,
                 attributes: Sequence[str] | None = None,
                 set_when: dict[str, Column] | None = None,
                 insert_missing: bool = True, assume_unique: bool = False) -> DataFrame:
    """Set the attributes named by ``changes`` and keep all others.

    ``attributes`` (default: every non-key column of ``changes``) are set to
    the change's value, NULL included.  ``set_when`` limits an attribute to
    the change rows where a condition (over ``changes``) holds, so one pass
    can write different attributes for different keys.  A change for a missing key creates an
    item holding only the key and the set attributes, unless
    ``insert_missing`` is false; a new attribute becomes a column that is
    NULL for items not updated.  Two changes for one key fail the job unless
    ``assume_unique`` says the changes come out of a grouped aggregate.
    """
    keys = _keys(key)
    set_when = set_when or {}
    changes = reject_null_keys(changes, keys, "change")
    attrs = list(attributes) if attributes is not None else [c for c in changes.columns if c not in keys]
    flags = {a: F.coalesce(set_when[a], F.lit(False)) if a in set_when else F.lit(True) for a in attrs}
    staged = changes.select(*keys, *[F.col(a).alias(f"__new_{a}") for a in attrs],
                            *[flags[a].alias(f"__set_{a}") for a in attrs])
    if not assume_unique:
        staged = unique_per_key(staged, keys, "change")
    staged = staged.withColumn("__hit", F.lit(True))

    joined = target.join(staged, on=keys, how="full" if insert_missing else "left")
    types = {f.name: f.dataType for f in target.schema.fields}

    def chosen(a: str) -> Column:
        hit = F.coalesce(F.col("__hit"), F.lit(False)) & F.col(f"__set_{a}")
        new = F.col(f"__new_{a}")
        if a in types:
            return F.when(hit, new.cast(types[a])).otherwise(F.col(a)).alias(a)
        return F.when(hit, new).alias(a)

    out = [F.col(c) if c in keys else (chosen(c) if c in attrs else F.col(c)) for c in target.columns]
    out += [chosen(a) for a in attrs if a not in types]
    return joined.select(*out)

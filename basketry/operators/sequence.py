"""Previous event in a per-key sequence, safe for very hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a house account holding a third of a feed would then run in a
single task.  Here the window runs over (key, hour of the event), which
spreads a hot key over as many tasks as it has active hours.  The first row
of each hour then takes the latest event time of the key's previous active
hour, found from a per-(key, hour) aggregate: for a hot key that table has
one row per active hour, for any other key about one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from basketry.functions.dates import epoch_seconds


BUCKET_SECONDS = 3600


def with_previous_time(df: DataFrame, key: str, time_col: str, tiebreak: list[str],
                       out_col: str = "previous_time", keep_keys: DataFrame | None = None) -> DataFrame:
    """Add ``out_col``: the ``time_col`` of the row before, per ``key``.

    Rows are ordered by ``time_col`` and then ``tiebreak``; the first row of a
    key gets NULL.  ``key`` and ``time_col`` must be non-NULL.

    With ``keep_keys`` (a DataFrame holding ``key``), only rows of those keys
    are returned.  The test runs on the small per-bucket table, and the rows
    meet it in the join on (key, bucket) they take part in anyway, so the
    rows are still shuffled only once and a hot key stays spread.
    """
    bucket = "__bucket"
    rows = df.withColumn(bucket, F.floor(epoch_seconds(time_col) / F.lit(BUCKET_SECONDS)))
    inside = Window.partitionBy(key, bucket).orderBy(F.col(time_col), *[F.col(c) for c in tiebreak])
    rows = rows.withColumn("__prev_inside", F.lag(time_col).over(inside))

    bucket_last = rows.groupBy(key, bucket).agg(F.max(time_col).alias("__bucket_last"))
    across = Window.partitionBy(key).orderBy(bucket)
    bucket_prev = bucket_last.select(key, bucket,
                                     F.lag("__bucket_last").over(across).alias("__prev_bucket_last"))
    how = "left"
    if keep_keys is not None:
        bucket_prev = bucket_prev.join(keep_keys.select(key), on=key, how="left_semi")
        how = "inner"

    out = rows.join(bucket_prev, on=[key, bucket], how=how)
    return (out.withColumn(out_col, F.coalesce("__prev_inside", "__prev_bucket_last"))
               .drop(bucket, "__prev_inside", "__prev_bucket_last"))

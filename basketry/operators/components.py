"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from basketry.session import cut_lineage


def connected_components(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame] = lambda df, name: cut_lineage(df)) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for each end of a link.

    ``links`` has the columns ``a`` and ``b``.  Every pass takes the smallest
    component among a node's neighbours and then that component's own one, so
    long chains shorten quickly.  Only counts reach the driver.  ``keep`` stores
    the table of each pass, by default as a checkpoint.
    """
    links = keep(links.select("a", "b").where("a != b").distinct(), "links")
    both = links.union(links.select("b", "a"))
    now = keep(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "components")
    while True:
        near = both.join(now, F.col("b") == F.col("node")).groupBy(F.col("a").alias("near")).agg(F.min("component").alias("low"))
        spread = now.join(near, F.col("node") == F.col("near")).select("node", F.col("component").alias("old"),
                                                                       F.least("component", "low").alias("low"))
        own = now.select(F.col("node").alias("root"), F.col("component").alias("root_component"))
        following = keep(spread.join(own, F.col("low") == F.col("root")).select(
            "node", F.least("low", "root_component").alias("component"), "old"), "components")
        changed = following.where("component != old").limit(1).count()
        now = following.select("node", "component")
        if not changed:
            return now

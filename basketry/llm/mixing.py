"""Mixing sources to target weights, without sorting any documents.

Each document draws a fixed pseudo-random number.  A histogram of sizes by
source and leading bits of the draw shows between which two buckets a source's
budget ends; only that bucket is split again by the next bits.  The result is
one threshold for each source, and documents are taken by comparing their draw
with it.  Thresholds are nested: a larger budget takes the same documents and
more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored

BITS = 12
LEVELS = 4


def word_count(text: Column) -> Column:
    """Runs without white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size of each source, from one row of ``source`` and ``source_size`` each.

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` times the total by weight.  None gets over ``most`` times its own
    size; what it leaves is shared among the others in the same way.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    # By rising limit per weight, sources fill up one after the other; the level at which
    # the first one stays below its limit is the share per weight of all that follow.
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    limit = most * F.col("source_size")
    rest = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything)
              - (F.sum(limit).over(filling.rowsBetween(Window.unboundedPreceding, 0)) - limit))
             / F.sum("weight").over(rest))
    levels = weighed.withColumn("level", F.when(level * F.col("weight") < limit, level))
    reached = F.first("level", ignorenulls=True).over(
        filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return levels.select("source", "source_size", F.coalesce(F.least(reached * F.col("weight"), limit), limit).alias("target"))


def _leading(draw: Column, level: int) -> Column:
    return F.shiftrightunsigned(draw, 64 - BITS * level)


def budget_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source, the whole copies to take and the draw below which one more is taken."""
    state = targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).alias("copies"))
    state = state.withColumn("left", F.col("target") - F.col("copies") * F.col("source_size")).withColumn(
        "bucket", F.lit(0).cast("bigint"))
    carried = ["source", "source_size", "target", "copies"]
    running = Window.partitionBy("source").orderBy("bucket")
    for level in range(1, LEVELS + 1):
        inside = sized.withColumnRenamed("source", "its_source").join(
            state, F.col("its_source").eqNullSafe(F.col("source"))
            & ((_leading(F.col("draw"), level - 1) == F.col("bucket")) if level > 1 else F.lit(True)))
        histogram = (inside.groupBy(*carried, "left", _leading(F.col("draw"), level).alias("bucket"))
                     .agg(F.sum("size").alias("words")).withColumn("upto", F.sum("words").over(running)))
        # The budget ends in the first bucket that it can't take whole.
        state = (histogram.where("upto > left").groupBy(*carried).agg(
            F.min_by(F.struct("bucket", (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words"),
                     "bucket").alias("cut")).select(*carried, "cut.*"))
    # Documents of one last bucket share a draw; they come along if that ends nearer the target.
    return state.withColumn("threshold", F.col("bucket") + (F.col("words") <= 2 * F.col("left")).cast("bigint")).select(
        *carried, "threshold")


def mix_sources(docs: DataFrame, size: str, doc_id: str = "doc_id", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2) -> DataFrame:
    """``docs`` with source_size, target and taken: how much of each document the mix takes.

    ``size`` names a column of whole numbers.  ``taken`` is a multiple of it,
    from 0 to ``most`` times; each source's sum comes within about half a
    document of its target.  Documents of size 0 and NULL add nothing.  A NULL
    source is a source of its own.  The draw depends on id, source and size
    only, so reruns agree and equal rows are taken alike.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(source).alias("source"),
                         F.coalesce(F.col(size), F.lit(0)).cast("bigint").alias("size"),
                         F.xxhash64(F.lit("mix"), F.col(doc_id), F.col(source), F.col(size)).alias("draw"))
    sized = stored(packed.select("source", "size", "draw"), "source-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source.
    plan = stored(source_targets(totals, weights, share, most), "source-targets")
    cuts = budget_thresholds(sized, plan).select(F.col("source").alias("cut_source"), "copies", "threshold")
    plan = stored(plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").select(
        F.col("source").alias("its_source"), "source_size", "target", "copies", "threshold"), "source-thresholds")
    joined = packed.join(plan, F.col("source").eqNullSafe(F.col("its_source")), "left")
    copies = F.coalesce(F.col("copies") + (_leading(F.col("draw"), LEVELS) < F.col("threshold")).cast("bigint"), F.lit(0))
    added = {"source_size": F.col("source_size"), "target": F.col("target"), "taken": (copies * F.col("size")).cast("bigint")}
    kept = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in added]
    return joined.select(*kept, *(v.alias(k) for k, v in added.items()))

"""Approximate nearest neighbours by a permutation index.

A vector is described by the order in which it has a set of pivots near it:
neighbours see the same pivots first and last.  The index deals all vectors into
regions around further pivots and keeps, for each region, one inverted file for
each pivot, with the place that every member gives it.

A query visits the regions nearest to it and reads the files of the pivots that
are first and last for itself.  The sum of differences between its own places and
a member's is their footrule distance.  Members within a cutoff are ranked by the
true inner product.  How many regions to visit and the cutoff are fitted on a
sample, so that `RECALL` of the true neighbours are found.

Largest inner products become nearest points by one more coordinate, which
gives all vectors the length of the longest one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored

PIVOTS = 256
# A query reads the files of this many pivots, half of them its nearest ones.
FILES = 96
REGION_ROWS, MOST_REGIONS = 8_192, 4_096
QUERIES_AT_ONCE = 512
# The index is fitted on at most so many vectors and queries.
SAMPLE_ROWS, SAMPLE_QUERIES = 16_384, 256
RECALL = 0.96


def _matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows of doubles; all have the same length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products that are the same for equal vectors wherever they stand."""
    return (vectors * query).sum(axis=1)


class Index(NamedTuple):
    """Pivots of orders and of regions, with their further coordinate last, and what a query reads."""

    longest: float
    pivots: np.ndarray
    regions: np.ndarray
    visits: int = 0
    cutoff: int = 0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        return np.c_[vectors, np.sqrt(np.maximum(self.longest - (vectors ** 2).sum(axis=1), 0))]

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """The region of each vector."""
        return np.argmax(self.lifted(vectors) @ self.regions.T, axis=1)

    def region_order(self, queries: np.ndarray) -> np.ndarray:
        """All regions for each query, nearest first."""
        return np.argsort(-(queries @ self.regions[:, :-1].T), axis=1, kind="stable")

    def files(self, vectors: np.ndarray) -> np.ndarray:
        """For each pivot, the place that every vector gives it."""
        order = np.argsort(-(self.lifted(vectors) @ self.pivots.T), axis=1, kind="stable")
        places = np.empty(order.shape, np.int16)
        np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
        return np.ascontiguousarray(places.T)

    def footrule(self, files: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Distance of a query to all members, over the pivots that it reads."""
        order = np.argsort(-(self.pivots[:, :-1] @ query), kind="stable")
        places = np.arange(len(order), dtype=np.int16)
        if len(order) > FILES:
            places = np.r_[places[:FILES // 2], places[-FILES // 2:]]
        return np.abs(files[order[places]] - places[:, None]).sum(axis=0, dtype=np.int32)


def _fitted(index: Index, ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Index:
    """The index with the number of regions and the cutoff that true neighbours in a sample need."""
    files, home, order = index.files(rows), index.home(rows), index.region_order(queries)
    visits, apart = [], []
    for own, query, regions in zip(query_ids, queries, order, strict=True):
        score = np.where(ids == own, -np.inf, _products(rows, query))
        near = np.argsort(-score, kind="stable")[:min(k, int(np.isfinite(score).sum()))]
        visits.append(np.argsort(regions)[home[near]])
        apart.append(index.footrule(files, query)[near])
    if not sum(map(len, visits)):
        return index._replace(visits=len(index.regions), cutoff=np.iinfo(np.int32).max)
    # Either bound may lose half of what RECALL allows.
    enough = lambda found: int(np.quantile(np.concatenate(found), (1 + RECALL) / 2, method="higher"))
    return index._replace(visits=enough(visits) + 1, cutoff=enough(apart))


def _usable(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)


def _sample(rows: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    found = rows.orderBy(F.xxhash64("id"), "id", "vector").limit(most).toArrow()
    return found["id"].to_numpy(), _matrix(found["vector"])


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` vectors nearest to each query.

    Nearest is the largest inner product, in double precision; ties go to the
    smaller id.  A row with the query's own id is never its neighbour.  Both
    tables have the columns ``vec_id`` and ``vector``.  Vectors that are NULL,
    empty, zero or hold a NULL or a number that isn't finite take no part, nor do those
    of another length than most.  Rows that share an id count as one, with the
    larger product.
    """
    spark = vectors.sparkSession
    named = lambda df: df.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & _usable(F.col("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    kinds = named(vectors).groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(square).alias("longest"))
    most = kinds.orderBy(F.desc("n"), "size").first()
    if most is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    same_size = F.size("vector") == most.size
    # Of equal vectors only those with the smallest ids can be among the k nearest, beside the query itself.
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    rows = stored(named(vectors).where(same_size).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                  .select("id", "vector"), "distinct-vectors")
    queries = named(queries).where(same_size)

    ids, sample = _sample(rows, SAMPLE_ROWS)
    index = Index(most.longest, np.zeros(0), np.zeros(0))
    pivots = index.lifted(sample[:max(PIVOTS, MOST_REGIONS)])
    index = index._replace(pivots=pivots[:PIVOTS], regions=pivots[:min(MOST_REGIONS, rows.count() // REGION_ROWS + 1)])
    index = _fitted(index, ids, sample, *_sample(queries, SAMPLE_QUERIES), k)

    @F.arrow_udf("int")
    def home(vectors: pa.Array) -> pa.Array:
        return pa.array(index.home(_matrix(vectors)), pa.int32())

    @F.arrow_udf("array<int>")
    def visited(vectors: pa.Array) -> pa.Array:
        return pa.array(list(index.region_order(_matrix(vectors))[:, :index.visits]), pa.list_(pa.int32()))

    def search(members: pa.Table, asked: pa.Table) -> pa.Table:
        out = []
        if len(members) and len(asked):
            rows, ids = _matrix(members["vector"]), members["id"].to_numpy()
            files = index.files(rows)
            for own, query in zip(asked["id"].to_numpy(), _matrix(asked["vector"]), strict=True):
                apart = index.footrule(files, query)
                near = np.flatnonzero(apart <= index.cutoff)
                if len(near) <= k:
                    near = np.argsort(apart, kind="stable")[:k + 1]
                near = near[ids[near] != own]
                score = _products(rows[near], query)
                best = np.lexsort((ids[near], -score))[:k]
                out.append((np.full(len(best), own), ids[near[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0)] * 3
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                        ["query_id", "vec_id", "score"])

    members = rows.withColumn("region", home("vector"))
    asked = queries.withColumn("region", F.explode(visited("vector")))
    # Large regions are cut into parts, and so are their queries; every part meets every other.
    parts = lambda df, size, name: df.groupBy("region").agg((F.count("*") / size).cast("int").alias(name))
    plan = parts(members, 2 * REGION_ROWS, "row_parts").join(parts(asked, QUERIES_AT_ONCE, "query_parts"), "region")
    cut = lambda parts: F.pmod(F.xxhash64("id"), F.col(parts) + 1)
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.col(parts)))
    members = members.join(plan, "region").withColumn("row_part", cut("row_parts")).withColumn("query_part", every("query_parts"))
    asked = asked.join(plan, "region").withColumn("query_part", cut("query_parts")).withColumn("row_part", every("row_parts"))
    place = ["region", F.col("row_part").cast("int"), F.col("query_part").cast("int")]
    found = members.select("id", "vector", *place).groupBy("region", "row_part", "query_part").cogroup(
        asked.select("id", "vector", *place).groupBy("region", "row_part", "query_part")).applyInArrow(
        search, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", rank).where(
        F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Linking near-duplicate documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, but unrelated documents are all at distance 1
from each other, so documents alone can't serve as pivots for a whole corpus.
The join narrows down in steps:

- All shingles, in a random order, are pivots first: a document lies in the region
  of the first one that it holds.  Four such orders together name a region, and
  there are so many of these that linked documents share one.
- In every region documents become pivots.  Each takes in the members that are near
  it, and whoever is near none becomes a pivot itself.  Linked members then
  form components, and pairs within a component need no comparison.
- In regions with several components all other pairs are compared.

Large regions are split into Voronoi cells around some of their documents, again and
again while that makes them smaller.  By the triangle inequality a document near
a border is copied to the cells beyond it, so no link is lost.

Within a region the metric is the number of differing bits between outlines, small
parity bitmaps of the sets, which never exceeds the number of differing
shingles.  Pairs that may link by it are compared exactly, on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb
from basketry.llm.components import connected_components
from basketry.llm.shared_codes import shared_codes
from basketry.llm.storage import stored

ORDERS = 4
# Members of a region that one task compares, and from how many on it splits them into cells.
MOST_MEMBERS, CELL = 4_096, 512
CELL_PIVOTS = 16
# Outlines in a task's group of regions.
GROUP_BYTES = 4_000_000


def _shingle_sets(part: tb.Slice, size: int) -> Iterator[np.ndarray]:
    """Sorted codes of each text's distinct shingles; a text of fewer words has one of them all."""
    found = tb.words(part)
    codes = tb.span_codes(tb.prefix_codes(part.data, tb.FOLDED_CODES), found.starts, found.ends)
    shingles, _, bounds = tb.windows(codes, found.bounds, size)
    for i, own in enumerate(np.split(shingles, bounds[1:-1])):
        if not len(own) and (words := codes[found.bounds[i]:found.bounds[i + 1]]).size:
            own = tb.windows(words, np.array([0, len(words)]), len(words))[0] + np.uint64(len(words))
        yield np.unique(own)


def region_count(percent: int) -> int:
    """How many regions a document lies in: linked ones share none with a chance of one in a hundred million."""
    return math.ceil(math.log(1e-8) / math.log(1 - (percent / 100) ** ORDERS))


def region_codes(shingles: np.ndarray, count: int) -> np.ndarray:
    """Codes of the regions of a set: the first shingles it holds in `ORDERS` random orders each."""
    if not len(shingles):
        return np.zeros(0, np.uint64)
    orders = tb.mix(np.arange(1, count * ORDERS + 1, dtype=np.uint64)) | np.uint64(1)
    if len(shingles) < 64:
        first = (shingles[None] * orders[:, None]).min(axis=1)
    else:
        first = np.array([(shingles * order).min() for order in orders])
    code = np.arange(count, dtype=np.uint64)
    for own in first.reshape(count, ORDERS).T:
        code = tb.mix(code ^ own) + np.uint64(1)
    return code


def _digest(shingles: np.ndarray) -> bytes:
    """128 bits that stand for a set."""
    return np.array([tb.mix(shingles).sum(), tb.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64).tobytes()


def _summaries(text: Column, size: int, percent: int) -> Column:
    """Number of shingles, a digest of the set, and its region codes."""
    @F.arrow_udf("struct<n: bigint, digest: binary, codes: binary>")
    def summarise(texts: pa.Array) -> pa.Array:
        rows = [(len(own), _digest(own), region_codes(own, region_count(percent)).tobytes())
                for part in tb.slices(texts) for own in _shingle_sets(part, size)]
        n, digests, codes = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(codes, pa.binary())],
                                          ["n", "digest", "codes"])

    return summarise(text)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit of a bitmap, of two to four bits a shingle from 16 on.

    Each difference between two sets changes one bit, so their bitmaps differ
    in no more bits than the sets in shingles.
    """
    bits = 2 << max(len(shingles), 16).bit_length()
    at = (tb.mix(shingles) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=bits).astype(np.uint8) & 1, bitorder="little")


def _sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``node``, its ``shingles``, their number ``n`` and parity ``bits``, for each row of ``wanted``.

    ``docs`` has ``id`` and ``text``.  Of rows that share an id, the one with the node's digest counts.
    """
    @F.arrow_udf("struct<digest: binary, shingles: binary, n: bigint, bits: binary>")
    def whole(texts: pa.Array) -> pa.Array:
        rows = [(_digest(own), own.tobytes(), len(own), parity_bits(own).tobytes()) for part in tb.slices(texts) for own in _shingle_sets(part, size)]
        kinds = (pa.binary(), pa.binary(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else ((),) * 4
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["digest", "shingles", "n", "bits"])

    found = docs.join(wanted, "id").select("id", "node", whole(F.col("text")).alias("s")).where(F.xxhash64("s.digest") == F.col("node"))
    return found.groupBy("id", "node").agg(F.first("s").alias("s")).select("node", "s.shingles", "s.n", "s.bits")


def _distances(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``pairs`` of nodes ``a`` and ``b`` with their shared and united shingles counted."""
    @F.arrow_udf("bigint")
    def shared(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right, strict=True):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            small, large = (a, b) if len(a) < len(b) else (b, a)
            at = np.searchsorted(large, small)
            out.append(int(np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small)))
        return pa.array(out, pa.int64())

    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"{c}_set"))
    met = pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")
    both = (F.octet_length("a_set") + F.octet_length("b_set")) / 8
    counted = met.select("a", "b", both.cast("bigint").alias("both"), shared("a_set", "b_set").alias("shared"))
    return counted.select("a", "b", "shared", (F.col("both") - F.col("shared")).alias("united"))


def _apart(bits: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits ^ one).sum(axis=1, dtype=np.int64)


def cells(bits: np.ndarray, reach: float, rows: np.ndarray) -> list[np.ndarray]:
    """Groups of ``rows`` such that any two whose ``bits`` differ in at most ``reach`` places share one."""
    if len(rows) <= CELL:
        return [rows]
    pivots = rows[np.linspace(0, len(rows) - 1, CELL_PIVOTS).astype(int)]
    apart = np.stack([_apart(bits[rows], bits[p]) for p in pivots])
    near = apart <= apart.min(axis=0) + 2 * reach
    if (near.sum(axis=1) ** 2).sum() > len(rows) ** 2 / 2:
        return [rows]
    return [cell for own in near for cell in cells(bits, reach, rows[own])]


def likely_links(bits: np.ndarray, n: np.ndarray, percent: int, every: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of places whose outlines, all of one size, allow a link.

    If not ``every`` pair is wanted, a member near a pivot is paired with that and other pivots alone.
    """
    differing = (100 - percent) / (100 + percent)
    for left in cells(bits, 2 * n.max() * differing, np.arange(len(n))):
        while len(left) > 1:
            pivot, left = left[0], left[1:]
            near = _apart(bits[left], bits[pivot]) <= (n[left] + n[pivot]) * differing + 1e-9
            yield np.full(near.sum(), pivot), left[near]
            if not every:
                left = left[~near]


def _candidates(members: DataFrame, outlines: DataFrame, percent: int, every: bool) -> DataFrame:
    """Distinct pairs ``a`` and ``b`` of different components that share a region and may link.

    ``members`` has ``region``, ``node`` and ``component``.  A region with more
    than `MOST_MEMBERS` is cut into parts, and every two parts meet in a task.
    """
    parts = members.groupBy("region").agg((F.count("*") / MOST_MEMBERS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts") + 1)
    placed = members.join(parts, "region").select("region", "node", "component", own.alias("own"), F.explode(F.sequence(F.lit(0), "parts")).alias("other"))
    placed = placed.join(outlines, "node").select(
        F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("place"),
        "node", "component", F.when(F.col("own") != F.col("other"), F.col("own")).alias("part"), "n", "bits")
    placed = stored(placed, "region-outlines")
    groups = (placed.agg(F.sum(F.octet_length("bits"))).first()[0] or 0) // GROUP_BYTES + 1

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        place, node, component, n = (group[c].to_numpy() for c in ("place", "node", "component", "n"))
        part, bits = group["part"].fill_null(-1).to_numpy(), group["bits"].to_pylist()
        width = np.array([len(b) for b in bits])
        out = [(np.zeros(0, np.int64),) * 2]
        for own in np.split(np.arange(len(node)), np.flatnonzero(np.diff(place)) + 1):
            if (component[own] == component[own[0]]).all():
                continue
            for size in np.unique(width[own]):
                # Linked sets have outlines of one size, or one of the double size, which is folded.
                rows = own[(width[own] == size) | (width[own] == 2 * size)]
                halves = [np.frombuffer(bits[i], np.uint64).reshape(-1, size // 8) for i in rows]
                folded = np.stack([np.bitwise_xor.reduce(h, axis=0) for h in halves])
                for a, b in likely_links(folded, n[rows], percent, every):
                    a, b = rows[a], rows[b]
                    new = (component[a] != component[b]) & ((part[a] != part[b]) | (part[a] < 0)) & ((width[a] == size) | (width[b] == size))
                    out.append((node[a[new]], node[b[new]]))
        # Near copies meet in many regions, most of them in this group.
        pairs = np.unique(np.sort([np.concatenate(c) for c in zip(*out, strict=True)], axis=0), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    group = F.pmod("place", F.lit(groups)).alias("group")
    return placed.select(group, *placed.columns).groupBy("group").applyInArrow(compare, "a bigint, b bigint").distinct()


def _components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` for every node that links to another."""
    outlines = sets.select("node", "n", "bits")
    linked = F.col("shared") * 100 >= F.col("united") * percent
    links = lambda pairs: stored(_distances(pairs, sets).where(linked).select("a", "b"), "links")
    first = links(_candidates(members.withColumn("component", F.col("node")), outlines, percent, every=False))
    component = connected_components(first)
    placed = stored(members.join(component, "node", "left").select("region", "node", F.coalesce("component", "node").alias("component")), "placed-members")
    several = placed.groupBy("region").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    rest = links(_candidates(placed.join(several, "region", "left_semi"), outlines, percent, every=True))
    return component if rest.isEmpty() else connected_components(first.union(rest))


def _regions(shared: DataFrame) -> DataFrame:
    """``region`` and ``node`` for the regions that several nodes share, once for equal members."""
    alike = shared.groupBy("code").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("a"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("b"))
    chosen = alike.groupBy("n", "a", "b").agg(F.min("code").alias("code"))
    return shared.join(chosen.select("code"), "code", "left_semi").withColumnRenamed("code", "region")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    Two documents link if the distinct ``words``-word shingles they share make
    up at least ``percent`` % of those either has; A-Z count as a-z.  The
    component is the smallest id reachable by links.  A text of fewer words is
    one shingle; without words, or NULL, it has none and links with nothing.
    A row with a NULL id links with nothing and has a NULL component.
    ``percent`` is over 60.
    """
    docs = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    rows = stored(docs.select("id", _summaries(F.col("text"), words, percent).alias("s")).select(
        "id", "s.n", F.when(F.col("id").isNotNull() & (F.col("s.n") > 0), F.xxhash64("s.digest")).alias("node"), "s.codes"), "shingle-summaries")
    # Equal sets are one node.
    nodes = stored(rows.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("codes").alias("codes")), "distinct-sets")
    size = nodes.agg(F.sum(F.octet_length("codes"))).first()[0] or 0
    members = stored(_regions(stored(shared_codes(nodes.select("node", "codes"), size), "shared-regions")), "regions")
    wanted = nodes.select("id", "node").join(members, "node", "left_semi")
    component = _components(members, stored(_sets(docs, wanted, words), "shingle-sets"), percent)
    named = nodes.select("node", "id").join(component, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("id").alias("component_id"))
    ids = named.join(lowest, "component").select("node", "component_id")
    return rows.join(ids, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))

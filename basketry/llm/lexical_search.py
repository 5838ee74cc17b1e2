"""Ranked lexical search: the best documents of a whole corpus for each of many items.

Items and documents are vectors over the items' terms: a document has the
impact of each term, an item how often it holds the term, both scaled by the
square root of the term's weight.  Their inner product is the score.  Few
documents need scoring:

- Documents are taken in the order of their vectors' lengths.  No document of a
  bucket can score more than an item's length times the longest one there, so
  an item skips all buckets in which that is less than its k-th best score.
- Inside a bucket an item's heaviest terms are looked at first.  What they add
  up to and the length of the rest bound a document's score from above.
- Documents that pass are scored exactly, in 64-bit integers.

Items are taken in blocks of at most `MOST_TERMS` distinct terms, so what every
task gets of them is bounded; each block reads the documents once.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb
from basketry.llm.storage import stored

MOST_TERMS = 16_384
# Documents that give every item a first bar to pass.
FIRST_DOCUMENTS = 2_000
# Impacts held at once as a table of documents by terms.
MOST_CELLS = 1 << 22
HEAVY_TERMS = 8
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
IS_NOT_TERM = np.zeros(256, bool)
IS_NOT_TERM[:128] = [not chr(b).isalnum() for b in range(128)]

RESULT = "item bigint, item_id bigint, doc_id bigint, score bigint"


class Items(NamedTuple):
    """A block of items: their ids, the sorted codes of all their terms, and each one's terms and counts."""

    ids: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    counts: list[np.ndarray]


def _term_codes(part: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all terms of a slice, A-Z as a-z, and the bounds of each text's own."""
    found = tb.words(part, IS_NOT_TERM)
    return tb.span_codes(tb.prefix_codes(part.data, tb.FOLDED_CODES), found.starts, found.ends), found.bounds


def _blocks(items: DataFrame) -> Iterator[Items]:
    """The items with a term, in blocks of at most `MOST_TERMS` distinct terms and at least one item."""
    def block() -> Items:
        vocabulary = np.unique(np.concatenate([codes for _, codes, _ in held]))
        return Items([i for i, _, _ in held], vocabulary, [np.searchsorted(vocabulary, c) for _, c, _ in held], [n for _, _, n in held])

    held, known = [], set()
    for item, text in items.toLocalIterator():
        codes = np.concatenate([np.zeros(0, np.uint64), *(_term_codes(part)[0] for part in tb.slices(pa.array([text], pa.string())))])
        codes, counts = np.unique(codes, return_counts=True)
        if not len(codes):
            continue
        if held and len(known.union(codes.tolist())) > MOST_TERMS:
            yield block()
            held, known = [], set()
        held.append((item, codes, counts.astype(np.int64)))
        known.update(codes.tolist())
    if held:
        yield block()


def _vector(text: Column, vocabulary: np.ndarray) -> Column:
    """Number of all terms of a text, and which terms of the vocabulary it holds how often."""
    @F.arrow_udf("struct<n: bigint, terms: binary, counts: binary>")
    def vector(texts: pa.Array) -> pa.Array:
        n, terms, counts = [], [], []
        for part in tb.slices(texts):
            codes, bounds = _term_codes(part)
            at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
            known = vocabulary[at] == codes
            held, often = np.unique(tb.owner(bounds)[known] * len(vocabulary) + at[known], return_counts=True)
            cuts = np.searchsorted(held, np.arange(1, len(bounds) - 1) * len(vocabulary))
            n += np.diff(bounds).tolist()
            terms += [x.tobytes() for x in np.split((held % len(vocabulary)).astype(np.int32), cuts)]
            counts += [x.tobytes() for x in np.split(often.astype(np.int32), cuts)]
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                          ["n", "terms", "counts"])

    return vector(text)


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32).astype(np.int64)


def _holders(vectors: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(_joined(batch.column("terms")), minlength=terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "n"])

    out = np.zeros(terms, np.int64)
    for term, n in vectors.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


class _Best:
    """The k best documents found so far for each item of a block."""

    def __init__(self, items: Items, weights: np.ndarray, k: int, bars: np.ndarray):
        self.k, self.weights, self.bars = k, weights, bars.copy()
        self.gains = [counts * weights[terms] for terms, counts in zip(items.terms, items.counts, strict=True)]
        self.terms = items.terms
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in items.ids]
        self.lengths = np.array([math.sqrt(float((g * c).sum())) for g, c in zip(self.gains, items.counts, strict=True)])
        self.heavy = [np.argsort(-g, kind="stable")[:HEAVY_TERMS] for g in self.gains]
        self.light = [math.sqrt(max(0.0, float((g * c).sum() - (g[h] * c[h]).sum())))
                      for g, c, h in zip(self.gains, items.counts, self.heavy, strict=True)]

    def see(self, ids: np.ndarray, impacts: np.ndarray, lengths: np.ndarray) -> None:
        """Look at a bucket: documents, their impacts by term, and their vectors' lengths, longest first."""
        for item in np.flatnonzero(self.lengths * lengths[0] * (1 + 1e-9) >= self.bars):
            near = np.arange(np.searchsorted(-lengths, -self.bars[item] / (self.lengths[item] * (1 + 1e-9)), "right")
                             if self.lengths[item] else 0)
            terms, gains, heavy = self.terms[item], self.gains[item], self.heavy[item]
            first = impacts[near[:, None], terms[heavy]]
            rest = np.sqrt(np.maximum(lengths[near] ** 2 - (first.astype(float) ** 2) @ self.weights[terms[heavy]], 0))
            near = near[(first @ gains[heavy] + self.light[item] * rest) * (1 + 1e-9) + 1 >= self.bars[item]]
            scores = impacts[near[:, None], terms] @ gains
            good = scores >= max(self.bars[item], 1)
            if good.any():
                scores, own = np.r_[self.found[item][0], scores[good]], np.r_[self.found[item][1], ids[near[good]]]
                order = np.lexsort((own, -scores))[:self.k]
                self.found[item] = scores[order], own[order]
                if len(order) == self.k:
                    self.bars[item] = max(self.bars[item], scores[order[-1]])


def _search(vectors: DataFrame, items: Items, weights: np.ndarray, n_docs: int, n_terms: int, k: int, bars: np.ndarray) -> DataFrame:
    """For each task and item, the k best of the task's documents that score at least the item's bar."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, bucket = _Best(items, weights, k, bars), max(1, MOST_CELLS // len(weights))
        for batch in batches:
            terms, counts = _joined(batch.column("terms")), _joined(batch.column("counts"))
            held = np.array([len(t) // 4 for t in batch.column("terms").to_pylist()], np.int64)
            n, ids = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("n", "id"))
            m = 75 + 25 * n * n_docs // n_terms
            impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(m, held))
            ends = np.cumsum(held)
            lengths = np.sqrt(np.bincount(np.repeat(np.arange(len(n)), held), weights[terms] * impacts.astype(float) ** 2, len(n)))
            order = np.argsort(-lengths, kind="stable")
            for own in np.split(order, range(bucket, len(order), bucket)):
                table = np.zeros((len(own), len(weights)), np.int64)
                at = np.concatenate([np.arange(ends[i] - held[i], ends[i]) for i in own])
                table[np.repeat(np.arange(len(own)), held[own]), terms[at]] = impacts[at]
                best.see(ids[own], table, lengths[own])
        rows = [(np.full(len(s), i), [items.ids[i]] * len(s), own, s) for i, (s, own) in enumerate(best.found) if len(s)]
        for item, item_id, own, scores in rows:
            yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(item_id, pa.int64()), pa.array(own), pa.array(scores)],
                                             ["item", "item_id", "doc_id", "score"])

    return vectors.mapInArrow(search, RESULT)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text",
                   item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best documents for each item.

    A term weighs ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, with ``N``
    documents that have a term and ``df`` that have this one.  Its impact in a
    document grows with its count there, less so in long documents.  An item
    adds up weight times impact over its terms, repeats included.  Only scores
    above 0 count; equal ones are ranked by id.  Texts that are NULL or without
    a term match nothing.  Documents without an id count in ``N`` and ``df`` but
    aren't ranked.  Items that share an id are ranked each on its own.
    """
    out = docs.sparkSession.createDataFrame([], RESULT.removeprefix("item bigint, ") + ", rank int")
    for items_now in _blocks(items.select(F.col(item_id).cast("bigint"), F.col(item_text))):
        vectors = stored(docs.select(F.col(doc_id).cast("bigint").alias("id"), _vector(F.col(text), items_now.vocabulary).alias("v"))
                         .select("id", "v.*"), "term-vectors")
        n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = _holders(vectors, len(items_now.vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holders.tolist()], np.int64)
        search = functools.partial(_search, items=items_now, weights=weights, n_docs=n_docs, n_terms=n_terms, k=k)
        # Documents without any of the terms score 0.
        able = vectors.where("id is not null and octet_length(terms) > 0")
        best_first = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        top = lambda found: found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        bars = np.zeros(len(items_now.ids), np.int64)
        for row in top(search(able.limit(FIRST_DOCUMENTS), bars=bars)).where(F.col("rank") == k).collect():
            bars[row.item] = row.score
        out = out.unionByName(top(search(able, bars=bars)).drop("item"))
    return out.select("item_id", "rank", "doc_id", "score")

"""Finding benchmark passages inside documents, small edits included.

A document holds a passage if part of its text is within the edit budget of
the whole passage.  By the q-gram lemma such a part shares at least a certain
number of character q-grams with the passage, all on neighbouring diagonals
(place in the document minus place in the passage).  So shared q-grams are
counted in overlapping diagonal bands, bands below the bound are dropped, and
the few left are verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb

Q = 10
EDIT_SHARE = 0.07
BLOCK_BYTES = 4_000_000
MATCHES = "array<struct<passage: int, start: bigint, length: bigint, edits: int>>"

# A-Z count as a-z, and all white space as a blank.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[tb.IS_SPACE] = 32
_OUTSIDE = 255  # a byte that UTF-8 never has
_IS_LEAD = np.array([b & 0xC0 != 0x80 for b in range(256)])
_FILTER_BITS = 22


class Passages(NamedTuple):
    """Passages with an index of their q-grams."""

    texts: list[np.ndarray]
    edits: np.ndarray
    bounds: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    places: np.ndarray
    seen: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str], edit_share: float = EDIT_SHARE) -> Passages:
        folded = [FOLD[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        sizes = np.array([len(t) for t in folded], np.int64)
        # With more edits than this a part need not share a single q-gram.
        edits = np.maximum(np.minimum((edit_share * sizes).astype(np.int64), (sizes - Q) // Q), 0)
        grams = [tb.gram_codes(t, Q) for t in folded]
        codes = np.concatenate([*grams, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
        places = np.concatenate([*(np.arange(len(g)) for g in grams), np.zeros(0, np.int64)])
        order = np.argsort(codes, kind="stable")
        distinct, first = np.unique(codes[order], return_index=True)
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[distinct >> np.uint64(64 - _FILTER_BITS)] = True
        short = {}
        for size in set(sizes[(sizes > 0) & (sizes < Q)].tolist()):
            own = np.flatnonzero(sizes == size)
            grams = np.concatenate([tb.gram_codes(folded[i], size) for i in own])
            short[size] = np.sort(grams), own[np.argsort(grams)]
        return cls(folded, edits, sizes + 1 - Q - Q * edits, distinct, np.r_[first, len(codes)], owners[order], places[order], seen, short)


def _candidates(part: tb.Slice, data: np.ndarray, known: Passages) -> np.ndarray:
    """Rows of text, passage and band whose shared q-grams reach the passage's bound."""
    grams = tb.gram_codes(data, Q)
    at = np.flatnonzero(known.seen[grams >> np.uint64(64 - _FILTER_BITS)])
    entry = np.minimum(np.searchsorted(known.codes, grams[at]), len(known.codes) - 1)
    text = np.searchsorted(part.offsets, at, "right") - 1
    real = (known.codes[entry] == grams[at]) & (at + Q <= part.offsets[text + 1])
    at, entry, text = at[real], entry[real], text[real]
    times = known.first[entry + 1] - known.first[entry]
    index = np.repeat(known.first[entry] - np.r_[0, np.cumsum(times)[:-1]], times) + np.arange(times.sum())
    passage = known.owners[index]
    diagonal = np.repeat(at - part.offsets[text], times) - known.places[index]
    band = diagonal // (known.edits[passage] + 1)
    # Any run of neighbouring diagonals lies in one band of twice the width.
    rows = np.stack([np.tile(np.repeat(text, times), 2), np.tile(passage, 2), np.r_[band, band - 1]], axis=1)
    if not len(rows):
        return rows
    order = np.lexsort(rows.T[::-1])
    rows = rows[order]
    starts = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(1)])
    shared = np.diff(np.r_[starts, len(rows)])
    return rows[starts][shared >= known.bounds[rows[starts, 1]]]


def _short_matches(part: tb.Slice, data: np.ndarray, known: Passages) -> np.ndarray:
    """Rows of text, passage, start, end and 0 edits for the passages too short for a q-gram."""
    out = [np.zeros((0, 5), np.int64)]
    for size, (codes, owners) in known.short.items():
        grams = tb.gram_codes(data, size)
        low, high = (np.searchsorted(codes, grams, side) for side in ("left", "right"))
        at = np.flatnonzero(high > low)
        text = np.searchsorted(part.offsets, at, "right") - 1
        inside = at + size <= part.offsets[text + 1]
        at, text = at[inside], text[inside]
        # Equal passages of several items stand side by side.
        for more in range(int((high - low)[at].max(initial=0))):
            here = (high - low)[at] > more
            start = (at - part.offsets[text])[here]
            out.append(np.stack([text[here], owners[low[at[here]] + more], start, start + size, np.zeros_like(start)], axis=1))
    return np.concatenate(out)


def align(texts: np.ndarray, passages: np.ndarray, sizes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fewest edits that turn part of each text into its passage, with the part's start and end.

    Row i of ``texts`` has the bytes that diagonals 0 to D - 1 can reach; a
    passage of ``sizes[i]`` bytes may start and end on any of them.  All pairs
    advance together, one passage byte at a time, and stop once all need more
    than ``most`` edits.
    """
    width = texts.shape[1] - passages.shape[1]
    step = 1 << 32  # costs in the high half, the diagonal of the start in the low half
    diagonals = np.arange(width)
    insertions = diagonals * step
    row = np.tile(diagonals, (len(texts), 1))
    cost, starts, ends = (np.zeros(len(texts), np.int64) for _ in range(3))
    for i in range(passages.shape[1] + 1):
        for j in np.flatnonzero(sizes == i):
            d = int(np.argmin(row[j]))
            cost[j], starts[j], ends[j] = row[j, d] // step, row[j, d] % step, d + i
        if i == passages.shape[1]:
            break
        if i % 64 == 63 and (row.min(axis=1)[sizes > i] // step > most).all():
            cost[sizes > i] = most + 1  # no edits can come off again
            break
        following = row + step * (texts[:, i:i + width] != passages[:, i:i + 1])
        following[:, :-1] = np.minimum(following[:, :-1], row[:, 1:] + step)
        row = np.minimum.accumulate(following - insertions, axis=1) + insertions
    return cost, starts, ends


def _verified(part: tb.Slice, data: np.ndarray, found: np.ndarray, known: Passages) -> np.ndarray:
    """Rows of text, passage, start, end and edits for the candidates within their budget."""
    out = []
    for rows in np.array_split(found, len(found) // 256 + 1):
        text, passage, band = rows.T
        edits = known.edits[passage]
        sizes = np.array([len(known.texts[p]) for p in passage])
        # The band's diagonals, and as many on both sides as edits can lead away from them.
        origin = band * (edits + 1) - edits
        width = int(4 * edits.max() + 3)
        patterns = np.zeros((len(rows), sizes.max()), np.uint8)
        for i, p in enumerate(passage):
            patterns[i, :sizes[i]] = known.texts[p]
        at = (part.offsets[text] + origin)[:, None] + np.arange(width + sizes.max())
        inside = (at >= part.offsets[text][:, None]) & (at < part.offsets[text + 1][:, None])
        reach = np.where(inside, data[np.clip(at, 0, len(data) - 1)], _OUTSIDE)
        cost, start, end = align(reach, patterns, sizes, int(edits.max()))
        size = part.offsets[text + 1] - part.offsets[text]
        spans = np.stack([text, passage, np.clip(origin + start, 0, size), np.clip(origin + end, 0, size), cost], axis=1)
        out.append(spans[cost <= edits])
    rows = np.concatenate(out)
    # Neighbouring bands find the same place; the one with the fewest edits stays.
    rows = rows[np.lexsort((rows[:, 2], rows[:, 4], rows[:, 3], rows[:, 1], rows[:, 0]))]
    fresh = np.r_[True, (rows[1:, [0, 1, 3]] != rows[:-1, [0, 1, 3]]).any(1)][:len(rows)]
    return rows[fresh]


def passages_in(text: Column, known: Passages) -> Column:
    """Where each text holds which passage: characters from ``start`` on, and the edits between them."""
    @F.arrow_udf(MATCHES)
    def find(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = []
        for part in tb.slices(texts):
            data = FOLD[part.data]
            first = len(out)
            out += [[] for _ in range(len(part.offsets) - 1)]
            found = _candidates(part, data, known) if len(known.codes) else np.zeros((0, 3))
            rows = np.concatenate([_short_matches(part, data, known), *([_verified(part, data, found, known)] if len(found) else [])])
            for text, passage, start, end, edits in rows.tolist():
                begin = part.offsets[text]
                chars = lambda a, b: int(np.count_nonzero(_IS_LEAD[part.data[begin + a:begin + b]]))
                out[first + text].append({"passage": passage, "start": chars(0, start), "length": chars(start, end), "edits": edits})
        kind = pa.struct([("passage", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("edits", pa.int32())])
        return pa.array(out, pa.list_(kind))

    return find(text)


def _blocks(passages: DataFrame, item_id: str, text: str) -> Iterator[list]:
    """The passages in blocks that fit a task, one after the other."""
    block, size = [], 0
    rows = passages.select(F.col(item_id).alias("id"), F.col(text).alias("text")).where("text is not null").distinct()
    for row in rows.orderBy("id", "text").toLocalIterator():
        block.append(row)
        size += len(row.text)
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(docs: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """A row for each place where a document holds a passage: ids, start, length, edits.

    Letters A-Z match in either case, and white space matches white space.
    Up to `EDIT_SHARE` of a passage's bytes may be inserted, deleted or
    replaced; passages under 20 bytes must occur as they are.  Empty and NULL
    ones are never found.  Repeated rows of ``docs`` give
    repeated rows.  Passages are a query set: they are searched for in blocks
    of bounded size, each against all documents.
    """
    spark, kind = docs.sparkSession, passages.schema[item_id].dataType
    found = None
    for block in _blocks(passages, item_id, item_text):
        known = Passages.of([row.text for row in block])
        names = F.broadcast(spark.createDataFrame([(i, row.id) for i, row in enumerate(block)],  # one bounded block
                                                  "passage int, item_id " + kind.simpleString()))
        hits = docs.select(F.col(doc_id).alias("doc_id"), F.inline(passages_in(F.col(text), known)))
        hits = hits.join(names, "passage").select("doc_id", "item_id", "start", "length", "edits")
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select(F.col(doc_id).alias("doc_id"), F.lit(None).cast(kind).alias("item_id"), F.lit(0).cast("bigint").alias("start"),
                           F.lit(0).cast("bigint").alias("length"), F.lit(0).alias("edits")).where("false")
    return found


def drop_contaminated(docs: DataFrame, passages: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold none of the passages; see `find_passages`.

    Passages under `Q` bytes stand in many texts by chance and don't count here.
    """
    for block in _blocks(passages.where(F.octet_length(item_text) >= Q), item_id, item_text):
        docs = docs.where(F.size(passages_in(F.col(text), Passages.of([row.text for row in block]))) == 0)
    return docs

"""Removal of long strings that occur elsewhere in a corpus, byte by byte.

Sorting all suffixes of a corpus costs several times its size in space, so
only sampled suffixes take part at first.  In every window of `LENGTH` bytes
the position with the smallest code is its anchor, so equal windows have equal
anchors, and a run of windows shares one.  Codes meet in sorted blocks:

1. Runs meet by anchor.  One whose whole content occurs again is repeated
   throughout; one whose anchor occurs nowhere else is not repeated at all.
2. Where an anchor has different surroundings, which is where repeated passages
   begin and end, each window takes part on its own, once for equal runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb
from basketry.llm.shared_codes import BUCKET_BYTES, codes_by_node, shared_codes
from basketry.llm.storage import stored

LENGTH = 200
ANCHOR = 64
UNPACKED = 200


def _smallest(codes: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` consecutive codes."""
    low, reach = codes, 1
    while reach * 2 <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:len(codes) - span + 1], low[span - reach:]) if span > reach else low


class Runs(NamedTuple):
    """Consecutive windows with one anchor: first and last window, and codes of anchor and content.

    ``periodic`` has those in which the anchor may occur twice, so that their
    own windows may be equal.
    """

    first: np.ndarray
    last: np.ndarray
    anchors: np.ndarray
    contents: np.ndarray
    periodic: np.ndarray


def runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> Runs:
    """The runs of every text in ``data``; texts under ``length`` bytes have none."""
    if len(data) < length:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.view(np.uint64), none.view(np.uint64), none > 0)
    codes, span = tb.gram_codes(data, anchor), length - anchor + 1
    low = _smallest(codes, span)
    inside = np.zeros(len(low) + 1, np.int64)
    sizes = np.diff(offsets)
    whole = sizes >= length
    np.add.at(inside, offsets[:-1][whole], 1)
    np.add.at(inside, (offsets[1:] - length + 1)[whole], -1)
    inside = np.cumsum(inside[:-1]) > 0
    starts = np.r_[True, (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])]
    starts[offsets[:-1][whole]] = True
    first = np.flatnonzero(starts)
    last = np.r_[first[1:], len(low)] - 1
    first, last = first[inside[first]], last[inside[first]]
    # A position is an anchor if it is as small as the largest minimum around it.
    around = np.concatenate([np.zeros(span - 1, np.uint64), low, np.zeros(span - 1, np.uint64)])
    places = np.flatnonzero(codes == ~_smallest(~around, span))
    order = np.argsort(codes[places], kind="stable")
    places = places[order]
    close = (codes[places[1:]] == codes[places[:-1]]) & (places[1:] - places[:-1] < length)
    twice = np.sort(places[:-1][close])
    periodic = np.searchsorted(twice, last + span) > np.searchsorted(twice, first)
    contents = tb.span_codes(tb.prefix_codes(data), first, last + length)
    return Runs(first, last, tb.mix(low[first]), contents, periodic)


# What is known of a run goes by its content's code with one of these marks.
_WHOLE, _OPEN = map(np.uint64, (1, 3))


def _window_code(codes: np.ndarray) -> np.ndarray:
    """Codes of windows, apart from those of runs of the same content."""
    return tb.mix(codes) & ~np.uint64(1)


def _judged(anchors: np.ndarray, contents: np.ndarray, many: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flags over runs: repeated as a whole; to be looked at window by window; the one that stands for its anchor's.

    ``many`` has runs that stand for several equal ones, ``mixed`` those whose
    anchor is known to have different surroundings.
    """
    order = np.lexsort((contents, anchors))
    a, c = anchors[order], contents[order]
    new_anchor = np.r_[True, a[1:] != a[:-1]][:len(a)]
    new_content = new_anchor | np.r_[True, c[1:] != c[:-1]][:len(a)]
    by_anchor, by_content = np.cumsum(new_anchor) - 1, np.cumsum(new_content) - 1
    total = lambda group, x: np.bincount(group, x[order] if x is not None else None)[group] if len(a) else np.zeros(0)
    whole = (total(by_content, None) > 1) | (total(by_content, many.astype(float)) > 0)
    varied = (np.bincount(by_anchor, new_content)[by_anchor] > 1) | (total(by_anchor, mixed.astype(float)) > 0) if len(a) else whole
    out = np.zeros((3, len(a)), bool)
    out[:, order] = whole, varied & (new_content | ~whole), new_content
    return out[0], out[1], out[2]


def _shared_runs(rows: DataFrame, total: int) -> DataFrame:
    """``code`` and ``node`` of every run that is repeated or has to be looked at."""
    buckets = total // 3 // BUCKET_BYTES + 1
    schema = pa.schema([("bucket", pa.int64()), ("settled", pa.bool_()), ("runs", pa.binary()), ("nodes", pa.binary())])
    fields = np.dtype([("anchor", "u8"), ("content", "u8"), ("flags", "u1")])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, row = batch.column("node").to_numpy(), 0
            for part in tb.slices(batch.column("text")):
                own = runs(*part)
                node = nodes[row + np.searchsorted(part.offsets, own.first, "right") - 1]
                row += len(part.offsets) - 1
                none = np.zeros(len(node), bool)
                whole, opened, first = _judged(own.anchors, own.contents, none, none)
                opened |= own.periodic
                known = np.r_[(own.contents ^ _WHOLE)[whole], (own.contents ^ _OPEN)[opened]]
                owners = np.r_[node[whole], node[opened]]
                # Of an anchor's runs in this slice, one of each content goes on, or just one if they differ.
                varied = opened & ~own.periodic
                leader = np.zeros(len(node), bool)
                leader[np.unique(own.anchors, return_index=True)[1]] = True
                on = first & (~varied | leader)
                sent = np.zeros(on.sum(), fields)
                sent["anchor"], sent["content"], sent["flags"] = own.anchors[on], own.contents[on], whole[on] + 2 * varied[on]
                found = []
                for settled, bucket, content, owner in ((True, known, known, owners), (False, own.anchors[on], sent, node[on])):
                    bucket = (bucket >> np.uint64(11)) % np.uint64(buckets)
                    order = np.argsort(bucket, kind="stable")
                    ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                    found += [(b, settled, content[order[i:j]].tobytes(), owner[order[i:j]].tobytes())
                              for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*found), schema, strict=True)], schema=schema)

    def meet(table: pa.Table) -> pa.Table:
        def column(settled: bool, name: str, kind: np.dtype) -> np.ndarray:
            parts = [np.frombuffer(v.as_py(), kind) for v, s in zip(table[name], table["settled"], strict=True) if s.as_py() == settled]
            return np.concatenate([*parts, np.zeros(0, kind)])
        sent, nodes = column(False, "runs", fields), column(False, "nodes", np.int64)
        whole, opened, _ = _judged(sent["anchor"], sent["content"], sent["flags"] & 1 > 0, sent["flags"] & 2 > 0)
        codes = np.r_[column(True, "runs", np.uint64), (sent["content"] ^ _WHOLE)[whole], (sent["content"] ^ _OPEN)[opened]]
        return pa.table({"code": codes.view(np.int64), "node": np.r_[column(True, "nodes", np.int64), nodes[whole], nodes[opened]]})

    dealt = rows.select("node", "text").mapInArrow(deal, "bucket bigint, settled boolean, runs binary, nodes binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "code bigint, node bigint")


def _known(codes: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Which codes are among the sorted ones in ``found``."""
    return found[np.minimum(np.searchsorted(found, codes), len(found) - 1)] == codes if len(found) else np.zeros(len(codes), bool)


def _open_windows(part: tb.Slice, own: Runs, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flags of the runs repeated as a whole; start and code of each window to be looked at on its own."""
    whole, unclear = _known(own.contents ^ _WHOLE, found), _known(own.contents ^ _OPEN, found)
    sizes = (own.last - own.first + 1)[unclear]
    starts = np.repeat(own.first[unclear] - np.r_[0, np.cumsum(sizes)[:-1]][:len(sizes)], sizes) + np.arange(sizes.sum())
    return whole, starts, _window_code(tb.span_codes(tb.prefix_codes(part.data), starts, starts + LENGTH))


def _found_in(part: tb.Slice, found: pa.Array, first: int) -> np.ndarray:
    """Sorted codes known to be shared, of all texts in the slice that starts at row ``first``."""
    return np.unique(found.slice(first, len(part.offsets) - 1).flatten().to_numpy().view(np.uint64))


def _packed(text: Column) -> Column:
    """The text's bytes in compressed form, for a shuffle."""
    @F.arrow_udf("struct<size: bigint, bytes: binary>")
    def pack(texts: pa.Array) -> pa.Array:
        raw = [(t.as_py() or "").encode() for t in texts]
        return pa.StructArray.from_arrays([pa.array(map(len, raw), pa.int64()), pa.array([pa.compress(r, "zstd", asbytes=True) for r in raw], pa.binary())],
                                          ["size", "bytes"])

    return pack(text)


def _slices(packed: pa.Array) -> Iterator[tb.Slice]:
    """Slices of the packed texts, a few hundred of which are unpacked at a time."""
    for first in range(0, len(packed), UNPACKED):
        rows = packed.slice(first, UNPACKED).to_pylist()
        yield from tb.slices(pa.array([pa.decompress(p["bytes"], p["size"], "zstd", asbytes=True) for p in rows], pa.large_binary()))


def _window_codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Codes of each text's windows that have to be looked at on their own."""
    row = 0
    for part in _slices(batch.column("packed")):
        _, starts, own = _open_windows(part, runs(*part), _found_in(part, batch.column("codes"), row))
        row += len(part.offsets) - 1
        yield from np.split(own, np.searchsorted(starts, part.offsets[1:-1]))


REMAINS = "n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string"


def _remains(packed: Column, found: Column, with_kept: bool) -> Column:
    """What is left of each text once its repeated windows are gone."""
    @F.arrow_udf(f"struct<{REMAINS}{', kept: binary' * with_kept}>")
    def cut(packed: pa.Array, found: pa.Array) -> pa.Array:
        rows = []
        for part in _slices(packed):
            data, offsets = part
            own, shared = runs(*part), _found_in(part, found, len(rows))
            whole, starts, codes = _open_windows(part, own, shared)
            starts = starts[_known(codes, shared)]
            depth = np.zeros(len(data) + 1, np.int64)
            for first, end in ((own.first[whole], own.last[whole] + LENGTH), (starts, starts + LENGTH)):
                depth += np.bincount(first, minlength=len(depth)) - np.bincount(end, minlength=len(depth))
            gone = np.cumsum(depth[:-1]) > 0
            begins = gone & ~np.r_[False, gone[:-1]][:len(gone)]
            edges = offsets[:-1][offsets[:-1] < len(data)]
            begins[edges] = gone[edges]
            counts = zip(np.diff(offsets).tolist(), tb.totals(gone, offsets).tolist(), tb.totals(begins, offsets).tolist(), strict=True)
            for i, (size, removed, spans) in enumerate(counts):
                text = data[offsets[i]:offsets[i + 1]]
                kept = (text[~gone[offsets[i]:offsets[i + 1]]] if removed else text).tobytes()
                rows.append((size, removed, spans, hashlib.sha256(kept).hexdigest(), kept)[:4 + with_kept])
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept_sha256": pa.string(), "kept": pa.binary()}
        columns = [*zip(*rows)] or [()] * (4 + with_kept)
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds)[:len(columns)])

    return cut(packed, found)


def cut_repeated_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", with_kept: bool = False) -> DataFrame:
    """What remains of each document without the strings of `LENGTH` bytes that occur more than once.

    A byte goes if any string of `LENGTH` bytes that covers it also starts
    anywhere else, in the same text or another; all are judged on the texts as
    given, so no copy is spared.  Returns the id, n_bytes, n_removed, n_spans
    (maximal runs of removed bytes) and kept_sha256, the digest of the bytes
    left, for every row; ``with_kept`` adds those bytes as ``kept``.  NULL
    counts as empty, and repeated rows are copies of each other.  Strings are
    told apart by 64-bit codes.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("node"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    from_runs = stored(_shared_runs(rows, total), "shared-runs")
    packed = rows.select("doc_id", "node", _packed(F.col("text")).alias("packed"))
    unclear = packed.join(codes_by_node(from_runs), "node").select("node", "packed", "codes")
    from_windows = shared_codes(unclear, total // 2, _window_codes)
    found = codes_by_node(from_runs.union(from_windows)).withColumnRenamed("node", "its_node")
    left = packed.join(found, F.col("node") == F.col("its_node"), "left")
    return left.select("doc_id", _remains(F.col("packed"), F.coalesce("codes", F.array().cast("array<bigint>")), with_kept).alias("r")).select("doc_id", "r.*")

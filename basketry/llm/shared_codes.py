"""Finding which 64-bit codes occur more than once in a corpus.

Codes travel between tasks in packed blocks, a few bytes each, instead of as
rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKET_BYTES = 16_000_000
PORTION = 1_000_000
_BLOCKS = pa.schema([("bucket", pa.int64()), ("settled", pa.bool_()), ("codes", pa.binary()), ("nodes", pa.binary())])


def _repeated(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags over the codes: it occurs again; it is the one that stands for its equals."""
    order = np.argsort(codes)
    again = codes[order[1:]] == codes[order[:-1]]
    shared, first = np.zeros(len(codes), bool), np.ones(len(codes), bool)
    shared[order[1:]] = again
    shared[order[:-1]] |= again
    first[order[1:]] = ~again
    return shared, first


def _unpacked(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return (np.frombuffer(codes.as_py() or b"", np.uint64) for codes in batch.column("codes"))


def _portions(batches: Iterator[pa.RecordBatch], codes_of: Callable) -> Iterator[tuple[list[np.ndarray], list[int]]]:
    """Codes of consecutive nodes, about `PORTION` at a time."""
    own, owners, size = [], [], 0
    for batch in batches:
        for node, codes in zip(batch.column("node"), codes_of(batch), strict=True):
            own.append(codes)
            owners.append(node.as_py())
            size += len(own[-1])
            if size >= PORTION:
                yield own, owners
                own, owners, size = [], [], 0
    if own:
        yield own, owners


def shared_codes(members: DataFrame, codes_bytes: int, codes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]] = _unpacked) -> DataFrame:
    """``code`` and ``node`` for every code that occurs at least twice.

    ``members`` has ``node`` and ``codes``, the node's packed codes, in all
    about ``codes_bytes``; or ``codes_of`` makes each row's codes from other
    columns, in the task that sends them.  Codes that meet within a portion of
    a task are known to be shared; one of them stands for the others in the exchange, so a code that
    very many nodes have doesn't fill its bucket.  The lowest bit of a code
    doesn't count and is returned as 0.
    """
    buckets = 2 * codes_bytes // BUCKET_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own, owners in _portions(batches, codes_of):
            codes = np.concatenate(own) & ~np.uint64(1)
            nodes = np.repeat(owners, [len(c) for c in own])
            shared, first = _repeated(codes)
            rows = []
            for settled, chosen in ((True, shared & ~first), (False, first)):
                # Blocks stay in order of nodes, which compresses well.  The lowest bit says
                # that a code stands for others.
                c, v = codes[chosen] | (shared & first)[chosen], nodes[chosen]
                bucket = (v.view(np.uint64) >> np.uint64(7) if settled else c >> np.uint64(11)) % np.uint64(buckets)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
                rows += [(b, settled, c[order[i:j]].tobytes(), v[order[i:j]].tobytes())
                         for b, (i, j) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if j > i]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _BLOCKS, strict=True)], schema=_BLOCKS)

    def meet(table: pa.Table) -> pa.Table:
        def column(settled: bool, name: str) -> np.ndarray:
            parts = [np.frombuffer(v.as_py(), np.int64) for v, s in zip(table[name], table["settled"], strict=True) if s.as_py() == settled]
            return np.concatenate([*parts, np.zeros(0, np.int64)])
        codes, nodes = column(False, "codes"), column(False, "nodes")
        many, codes = codes & 1 > 0, codes & ~1
        shared = _repeated(codes)[0] | many
        return pa.table({"code": np.r_[column(True, "codes"), codes[shared]], "node": np.r_[column(True, "nodes"), nodes[shared]]})

    dealt = members.mapInArrow(deal, "bucket bigint, settled boolean, codes binary, nodes binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "code bigint, node bigint")


def codes_by_node(shared: DataFrame) -> DataFrame:
    """The codes of each node together."""
    return shared.groupBy("node").agg(F.collect_list("code").alias("codes"))

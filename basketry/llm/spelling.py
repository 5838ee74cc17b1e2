"""Grouping the spelling variants of words in a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  To find all such pairs, letters are first reduced to a few symbols.
Each word's neighbourhood, every string within one edit of its reduced word, is
then looked up among the reduced words, and what is found is compared letter by letter.

Near words agree on the first or the last half of their letters, so words meet
only with those that share a reduced half.  Neighbourhoods are made and looked up
there, inside a task, and never travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb
from basketry.llm.storage import stored

SYMBOLS = 6
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Rows in a task's group of words, and strings and pairs that it holds at once.
GROUP_ROWS, AT_ONCE = 50_000, 1_000_000


def letter_runs(text: Column) -> Column:
    """All runs of Latin letters in a text, with A-Z as a-z."""
    return F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, and where each word starts and ends in them."""
    lengths = [len(w) for w in words.to_pylist()]
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32), np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def _reduced(letters: np.ndarray) -> np.ndarray:
    """One of a few symbols, from 1, for each letter; common Latin letters spread evenly."""
    return (letters.astype(np.uint64) * np.uint64(1181) % np.uint64(65521) % np.uint64(SYMBOLS)) + np.uint64(1)


def _places(word: Column) -> Column:
    """Where a word meets others: by the longer word's length, and the first or the last half in symbols."""
    @F.arrow_udf("array<struct<longer: int, last: boolean, half: bigint>>")
    def places(words: pa.Array) -> pa.Array:
        letters, bounds = _letters(words)
        total = np.r_[np.uint64(0), np.cumsum(_reduced(letters) * _powers(len(letters)), dtype=np.uint64)]
        starts, ends = bounds[:-1], bounds[1:]
        found = []
        for more in (0, 1):
            longer = ends - starts + more
            half = longer // 2
            for last, a, b in ((False, starts, starts + half), (True, ends - half, ends)):
                # The same symbols have the same sum from the start on, wherever they stand.
                found.append((longer, np.full(len(longer), last), (total[b] - total[a]) * _inverse_powers(len(letters) + 1)[a]))
        columns = [np.stack(c, axis=1).ravel() for c in zip(*found, strict=True)]
        kinds = (("longer", pa.int32()), ("last", pa.bool_()), ("half", pa.int64()))
        columns[2] = tb.mix(columns[2]).view(np.int64)
        rows = pa.StructArray.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, kinds, strict=True)], [n for n, _ in kinds])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(words) + 1) * len(found), pa.int32()), rows)

    return places(word)


_BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int = _BASE) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(max(n - 1, 0), base, np.uint64)], dtype=np.uint64)[:n]


def _inverse_powers(n: int) -> np.ndarray:
    return _powers(n, pow(_BASE, -1, 1 << 64))


def _neighbourhoods(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of each reduced word with one symbol replaced or none, and with one deleted; a row for each word.

    What an insertion gives is found from the longer word, as a deletion.
    """
    n, length = symbols.shape
    power = _powers(length + 1)
    parts = symbols * power[:-1]
    whole = parts.sum(axis=1, dtype=np.uint64)
    others = (symbols[:, :, None] - np.uint64(1) + np.arange(1, SYMBOLS, dtype=np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
    replaced = (whole[:, None] - parts)[:, :, None] + others * power[:-1, None]
    before = np.cumsum(parts, axis=1, dtype=np.uint64)
    deleted = before - parts + (whole[:, None] - before) * np.uint64(pow(_BASE, -1, 1 << 64))
    # Deleting either of two equal symbols gives the same word; code 0 is no word's.
    deleted[:, :-1][symbols[:, :-1] == symbols[:, 1:]] = 0
    return np.c_[whole, replaced.reshape(n, -1)], deleted


def _found(codes: np.ndarray, among: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a row of ``codes`` and a place in ``among`` with an equal code, a bounded number at a time."""
    order = np.argsort(among)
    low, high = (np.searchsorted(among[order], codes.ravel(), side) for side in ("left", "right"))
    hit = np.flatnonzero(high > low)
    low, many, row = low[hit], (high - low)[hit], hit // codes.shape[1]
    ends = np.cumsum(many)
    for first in range(0, int(ends[-1]) if len(ends) else 0, AT_ONCE):
        at = np.arange(first, min(first + AT_ONCE, ends[-1]))
        own = np.searchsorted(ends, at, "right")
        yield row[own], order[low[own] + at - (ends - many)[own]]


def _near_pairs(long: np.ndarray, short: np.ndarray, last: bool) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Pairs that are one edit apart, as places in ``long`` and ``long`` or ``short``.

    Both are code points, a row for each word; words in ``short`` have one letter
    less.  Pairs count if they share the reduced half of letters by which they met:
    the first one, or else the last.
    """
    half = long.shape[1] // 2
    symbols, fewer = _reduced(long), _reduced(short)
    known, known_fewer = (s @ _powers(s.shape[1]) for s in (symbols, fewer))

    def met(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        first = (a[:, :half] == b[:, :half]).all(axis=1)
        return ~first & (a[:, a.shape[1] - half:] == b[:, b.shape[1] - half:]).all(axis=1) if last else first

    step = max(1, AT_ONCE // (long.shape[1] * SYMBOLS))
    for start in range(0, len(long), step):
        replaced, deleted = _neighbourhoods(symbols[start:start + step])
        for a, b in _found(replaced, known):
            a = a + start
            near = ((long[a] != long[b]).sum(axis=1) == 1) & met(symbols[a], symbols[b])
            yield "long", a[near], b[near]
        for a, b in _found(deleted, known_fewer) if len(short) else ():
            a = a + start
            # Letters that agree from the front and those from the back leave out one at most.
            front = np.logical_and.accumulate(long[a][:, :-1] == short[b], axis=1).sum(axis=1)
            back = np.logical_and.accumulate((long[a][:, 1:] == short[b])[:, ::-1], axis=1).sum(axis=1)
            near = (front + back >= short.shape[1]) & met(symbols[a], fewer[b])
            yield "short", a[near], b[near]


def _near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two near words, both ways."""
    groups = 4 * words.count() // GROUP_ROWS + 1

    def compare(group: pa.Table) -> pa.Table:
        words, n = group["word"].combine_chunks(), group["n"].to_numpy()
        letters, bounds = _letters(words)
        lengths, longer, last = np.diff(bounds), group["longer"].to_numpy(), group["last"].to_numpy()
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for size, side in np.unique(np.stack([longer, last]), axis=1).T.tolist():
            here = (longer == size) & (last == side)
            long, short = (np.flatnonzero(here & (lengths == s)) for s in (size, size - 1))
            points = lambda rows, width: letters[bounds[rows][:, None] + np.arange(width)]
            for kind, a, b in _near_pairs(points(long, size), points(short, size - 1), bool(side)) if len(long) else ():
                a, b = long[a], (long if kind == "long" else short)[b]
                # Two words of one length find each other; of two lengths, the longer one finds both ways.
                left += [a] if kind == "long" else [a, b]
                right += [b] if kind == "long" else [b, a]
        left, right = np.concatenate(left), np.concatenate(right)
        return pa.table({"word": words.take(pa.array(left)), "near": words.take(pa.array(right)), "near_n": n[right]})

    placed = words.select("word", "n", F.explode(_places(F.col("word"))).alias("place")).select("word", "n", "place.*")
    group = F.pmod(F.xxhash64("longer", "last", "half"), F.lit(groups)).alias("group")
    return placed.select(group, "word", "n", "longer", "last").groupBy("group").applyInArrow(
        compare, "word string, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where its forms lead, for every word with a form.

    Every pass doubles the steps taken.  Forms are ever more frequent, so they never turn back.
    """
    now = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("further"))
        following = stored(now.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"),
                           "spelling-roots")
        now = following.select("word", "root")
        if following.where("further is not null").isEmpty():
            return now


def spelling_variants(words: DataFrame, word: str = "word", least_letters: int = 5, least_n: int = 3, ratio: int = 2) -> DataFrame:
    """Every frequent word with the more common word that it is a variant of.

    ``words`` has a row for each occurrence.  Words of at least ``least_letters``
    letters that occur ``least_n`` times are returned once, with ``n``
    occurrences and ``n_near`` near words.  ``form`` is the most frequent near word
    (of equally frequent ones the first in code-point order) if it occurs at
    least ``ratio`` times as often, else NULL; ``form_n`` is its number.  ``root`` is the end of
    the chain of forms, the word itself if it has none.  NULL words are left out.
    ``ratio`` must be over 1.
    """
    named = words.select(F.col(word).alias("word")).where(F.char_length("word") >= least_letters)
    counted = stored(named.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_n), "words")
    best = _near_words(counted).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    likely = -F.col("best.less") >= ratio * F.col("n")
    judged = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(likely, F.col("best.near")).alias("form"), F.when(likely, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

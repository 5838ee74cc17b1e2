"""Statistics of each text, computed a slice of texts at a time.

`text_stats` is a column function; a NULL or empty text has zeros throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb

SYMBOLS = "#*$%&|<>"
# Words that insult a reader or a third person; matched whole, in any case.
INSULTS = ("clown", "disgusting", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
FIELDS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_capitals", "n_letters", "n_marks", "n_distinct_words", "n_lines", "n_insults")
SCHEMA = "struct<" + ", ".join(f"{f}: bigint" for f in FIELDS) + ">"


def _byte_flags(chars: str) -> np.ndarray:
    flags = np.zeros(256, bool)
    flags[list(chars.encode())] = True
    return flags


_IS_SYMBOL = _byte_flags(SYMBOLS)
_IS_CAPITAL = _byte_flags("".join(map(chr, range(65, 91))))
_IS_LETTER = _IS_CAPITAL | _byte_flags("".join(map(chr, range(97, 123))))
_IS_MARK = _byte_flags("!?")
_IS_CHARACTER = np.array([b & 0xC0 != 0x80 for b in range(256)]) & ~tb.IS_SPACE
_COUNTED = (_IS_CHARACTER, _IS_SYMBOL, _IS_CAPITAL, _IS_LETTER, _IS_MARK, np.zeros(256, bool))
# Two counters in each 64-bit number, so one running sum serves both.
_PAIRS = [a.astype(np.uint64) + (b.astype(np.uint64) << np.uint64(32))
          for a, b in zip(_COUNTED[::2], _COUNTED[1::2], strict=True)]


def word_codes(spellings: Sequence[str]) -> np.ndarray:
    """Sorted codes of the given words in lower case."""
    part = next(tb.slices(pa.array([" ".join(spellings)])), None)
    if part is None:
        return np.zeros(0, np.uint64)
    found = tb.words(part, tb.IS_NOT_LETTER)
    return np.unique(tb.span_codes(tb.prefix_codes(part.data, tb.FOLDED_CODES), found.starts, found.ends))


def _byte_counts(part: tb.Slice) -> list[np.ndarray]:
    """How many bytes of each text each set in `_COUNTED` holds, the empty last one left out."""
    out = []
    for pair in _PAIRS:
        running = np.zeros(len(part.data) + 1, np.uint64)
        np.cumsum(pair[part.data], out=running[1:])
        both = running[part.offsets[1:]] - running[part.offsets[:-1]]
        out += [both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)]
    return [x.astype(np.int64) for x in out[:-1]]


def _repeats(codes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags over the items: all but one of each set of equals in a text; equal to any other of its text."""
    keys = tb.mix(codes + tb.mix(owners.astype(np.uint64)))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    later, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def slice_stats(part: tb.Slice, insults: np.ndarray) -> np.ndarray:
    """An array with a row for each of `FIELDS` and a column for each text."""
    data, offsets = part
    n_texts = len(offsets) - 1
    if not len(data):
        return np.zeros((len(FIELDS), n_texts), np.int64)
    found = tb.words(part)
    prefix = tb.prefix_codes(data)
    codes = tb.span_codes(prefix, found.starts, found.ends)
    owners = tb.owner(found.bounds)
    later, _ = _repeats(codes, owners)
    characters, symbols, capitals, letters, marks = _byte_counts(part)

    shingles, first, _ = tb.windows(codes, found.bounds, 5)
    _, shared = _repeats(shingles, owners[first])
    covered = np.zeros(len(codes) + 5, bool)
    for j in range(5):
        covered[first[shared] + j] = True

    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.r_[offsets[:-1], breaks + 1])
    starts = starts[starts < len(data)]
    ends = np.r_[starts[1:], len(data)]
    ends = ends - (data[ends - 1] == 10)  # a line stops before its line feed
    worded = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[worded], ends[worded]
    line_owner = np.searchsorted(offsets, starts, "right") - 1
    repeated, _ = _repeats(tb.span_codes(prefix, starts, ends), line_owner)

    plain = tb.words(part, tb.IS_NOT_LETTER)
    folded = tb.span_codes(tb.prefix_codes(data, tb.FOLDED_CODES), plain.starts, plain.ends)
    return np.stack([
        np.diff(found.bounds),
        characters,
        symbols,
        np.bincount(line_owner[repeated], minlength=n_texts),
        tb.totals(covered[:len(codes)], found.bounds),
        capitals,
        letters,
        marks,
        np.diff(found.bounds) - tb.totals(later, found.bounds),
        np.bincount(line_owner, minlength=n_texts),
        tb.totals(np.isin(folded, insults), plain.bounds),
    ])


def text_stats(text: Column, insults: np.ndarray | None = None) -> Column:
    """A struct of `FIELDS` for each text.

    ``n_words`` counts runs without white space, ``word_chars`` their code
    points, ``n_symbols`` the characters of `SYMBOLS`, ``n_dup_lines`` the
    lines holding a word that equal an earlier line, ``n_repeat_words`` the
    words in five-word windows found at least twice in the text.  ``insults``
    has sorted word codes, by default those of `INSULTS`.
    """
    listed = word_codes(INSULTS) if insults is None else insults

    @F.arrow_udf(SCHEMA)
    def stats(texts: pa.Array) -> pa.Array:
        parts = [slice_stats(part, listed) for part in tb.slices(texts)]
        table = np.concatenate(parts, axis=1) if parts else np.zeros((len(FIELDS), 0), np.int64)
        return pa.StructArray.from_arrays([pa.array(row.astype(np.int64)) for row in table], list(FIELDS))

    return stats(text)

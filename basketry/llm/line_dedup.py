"""Removal of passages that stood elsewhere before, found by windows of lines and sentences.

Every three consecutive lines of a text form a window, and so do consecutive
sentences with enough words, wherever lines break; windows overlap.  A window
that occurs again anywhere in the corpus is repeated; its first occurrence
stays, and what a later one covers is removed.  Everything is built of Spark's
own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored

WINDOW = 3
# Sentences in a window and the least words they hold together: short phrases recur by chance.
SENTENCES = {1: 50, 2: 50, 3: 15}
# The place after the white space that follows a sentence's end; nothing is lost by splitting there.
_SENTENCE_END = r"(?<=[\x20\x09-\x0D])(?<=[.!?\u2026][\x22')\]\u00BB\u201D\u2019]{0,2}[\x20\x09-\x0D])(?!\z)"
_WORD = r"[^\x20\x09-\x0D]+"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of the value, which is computed once even if it is read in a loop."""
    return F.transform(F.array(value), use)[0]


def _pieces(lines: Column) -> Column:
    """The sentences of all lines in turn, each with its line's number; an empty line is one piece.

    A line holds no line break, so one can mark where its sentences end.
    """
    return F.flatten(F.transform(lines, lambda line, at: F.transform(
        F.split(F.regexp_replace(line, _SENTENCE_END, "\n"), "\n", -1),
        lambda part: F.struct(at.alias("line"), part.alias("text")))))


def _window(first: Column, last: Column, text: Column) -> Column:
    """A window's place and 80 bits of digest, enough to tell many billions of windows apart."""
    return F.struct(first.alias("first"), last.alias("last"), F.unhex(F.substring(F.md5(text), 1, 20)).alias("digest"))


def _words(pieces: Column, at: Column, n: int) -> Column:
    """Words of ``n`` pieces from position ``at``."""
    return sum(F.get(pieces, at + i)["words"] for i in range(n))


def _line_windows(lines: Column, pieces: Column) -> Column:
    """Windows of whole lines that have a word in them, unless windows of sentences cover all of theirs."""
    def of(starts: Column) -> Column:
        places = F.when(F.size(lines) >= WINDOW, F.sequence(F.lit(0), F.size(lines) - WINDOW))
        spans = F.transform(places, lambda at: F.struct(
            at.alias("at"), F.get(starts, at).alias("first"),
            (F.coalesce(F.get(starts, at + WINDOW), F.size(pieces)) - 1).alias("last")))
        left = F.filter(spans, lambda w: ~F.forall(
            F.sequence(w["first"], w["last"] - 2), lambda at: _words(pieces, at, 3) >= SENTENCES[3])
            | F.exists(F.slice(pieces, w["first"] + 1, w["last"] - w["first"] + 1), lambda piece: piece["words"] == 0))
        worded = F.filter(left, lambda w: F.exists(
            F.slice(pieces, w["first"] + 1, w["last"] - w["first"] + 1), lambda piece: piece["words"] > 0))
        return F.transform(worded, lambda w: _window(
            w["first"], w["last"], F.array_join(F.slice(lines, w["at"] + 1, WINDOW), "\n")))
    begun = F.filter(pieces, lambda piece, at: (at == 0) | (piece["line"] != F.get(pieces, at - 1)["line"]))
    return _once(begun["at"], of)


def _runs(sentences: Column, n: int, least: int) -> Column:
    """Windows of ``n`` sentences that hold at least ``least`` words."""
    places = F.when(F.size(sentences) >= n, F.sequence(F.lit(0), F.size(sentences) - n))
    enough = F.filter(places, lambda at: _words(sentences, at, n) >= least)
    trimmed = lambda part: F.btrim(part["text"], F.lit(" \t\n\v\f\r"))
    return F.coalesce(F.transform(enough, lambda at: _window(
        F.get(sentences, at)["at"], F.get(sentences, at + n - 1)["at"],
        F.concat_ws("\n", *(trimmed(F.get(sentences, at + i)) for i in range(n))))), F.array())


def _windows(text: Column) -> Column:
    """First and last piece and digest of each window; white space around sentences doesn't count."""
    def of(lines: Column) -> Column:
        counted = F.transform(_pieces(lines), lambda piece, at: F.struct(
            at.alias("at"), piece["line"].alias("line"), piece["text"].alias("text"),
            F.regexp_count(piece["text"], F.lit(_WORD)).alias("words")))
        return _once(counted, lambda pieces: F.concat(
            F.coalesce(_line_windows(lines, pieces), F.array()),
            _once(F.filter(pieces, lambda piece: piece["words"] > 0), lambda sentences: F.concat(
                *(_runs(sentences, n, least) for n, least in SENTENCES.items())))))
    return _once(F.split(text, "\n", -1), of)


def _without(text: Column, covered: Column) -> Column:
    """The text without the covered pieces, and how many lines lose something."""
    def of(pieces: Column) -> Column:
        line = lambda at: F.get(pieces, at)["line"]
        joined = lambda kept: F.array_join(F.transform(kept, lambda at, n: F.concat(
            F.when((n > 0) & (line(at) != line(F.get(kept, n - 1))), "\n").otherwise(""), F.get(pieces, at)["text"])), "")
        places = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), covered)
        return F.struct(_once(places, joined).alias("text"),
                        F.size(F.array_distinct(F.transform(covered, line))).alias("lines"))
    return _once(_pieces(F.split(text, "\n", -1)), of)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                        into: str | None = None) -> DataFrame:
    """``docs`` with each text cut down to lines and sentences that no earlier passage covers.

    Earlier means a smaller ``doc_id`` (NULL is last) or a higher place in the
    same text.  A passage is repeated if it fills three lines, three sentences
    of `SENTENCES` [3] words or more together, or one or two long ones.  Every
    row stays, with its other columns; a text that is repeated throughout
    becomes empty, and a NULL one is left as it is.  Windows of white space
    alone don't count.  Rows equal in id and text are one document: what one
    loses, all lose.  ``into`` names a column for the number of lines removed
    as a whole or in part.
    """
    packed = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("code"))
    content = F.col("row").getField(text)
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id", "code", "first", "last")
    windows = stored(packed.select("id", "code", F.explode(_windows(content)).alias("w"))
                     .select("id", "code", "w.*"), "line-windows")
    repeated = (windows.groupBy("digest").agg(F.min(place).alias("earliest"), F.count("*").alias("n"))
                .where("n > 1").select("digest", "earliest"))
    later = (windows.join(repeated, "digest").where(place != F.col("earliest"))
             .groupBy("id", "code").agg(F.collect_set(F.struct("first", "last")).alias("spans")))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda w: F.sequence(w["first"], w["last"]))))
    later = later.select(F.col("id").alias("later_id"), F.col("code").alias("later_code"), covered.alias("covered"))
    joined = packed.join(later, packed["code"].eqNullSafe(later["later_code"])
                         & packed["id"].eqNullSafe(later["later_id"]), "left")
    joined = joined.withColumn("cut", F.when(F.col("covered").isNotNull(), _without(content, F.col("covered"))))
    kept = F.when(F.col("cut").isNull(), content).otherwise(F.col("cut.text"))
    columns = [kept.alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns if c != into]
    if into:
        columns.append(F.coalesce("cut.lines", F.lit(0)).cast("bigint").alias(into))
    return joined.select(*columns)

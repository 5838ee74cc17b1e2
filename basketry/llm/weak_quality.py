"""A quality classifier trained on the votes of heuristics instead of labels.

Heuristic labellers each look for one fault, and overlap.  From how often they
fire together over the whole corpus, expectation-maximisation estimates how
accurate each of them is and how likely a document is bad given all its votes.
Those likelihoods are the training labels of a linear scorer over hashed words
and text statistics, which then judges every document.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm import textbytes as tb
from basketry.llm.boosted_rules import features
from basketry.llm.text_stats import FIELDS, INSULTS, slice_stats, text_stats, word_codes

# A labeller fires where its condition on the columns of `text_stats` holds.  Those of one
# aspect look for the same kind of fault and overlap; faults of form and tone are independent.
LABELLERS = {
    "form": {
        "symbols": "n_symbols > 0.2 * n_words",
        "symbols for letters": "n_symbols > 0.05 * word_chars",
        "capitals": "n_capitals > 0.4 * n_letters and n_letters > 20",
        "shouting": "n_marks > 0.2 * n_words",
        "repeated passages": "n_repeat_words > 0.9 * n_words",
        "few distinct words": "n_distinct_words < 0.3 * n_words and n_words < 2000",
        "repeated lines": "n_dup_lines > 0.5 * n_lines",
    },
    "tone": {
        "insult": "n_insults > 0",
        "several insults": "n_insults > 1",
        "dense insults": "n_insults > 0.003 * n_words",
    },
}
BUCKETS = 1 << 20
TRAINED_ON = 6000
MOST_FALSE_ALARMS = 0.02


def vote_likelihoods(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Chance of being bad for each vote pattern, and each labeller's firing rates.

    ``patterns`` has a row of 0 and 1 for each combination of votes that
    occurs, ``counts`` how many documents have it.  The rates, on good and on
    bad documents, are those that make the counts likeliest, with labellers
    taken to fire on at most `MOST_FALSE_ALARMS` of the good ones.
    """
    rates = np.stack([np.full(patterns.shape[1], 0.01), np.full(patterns.shape[1], 0.3)])
    bad = 0.1
    for _ in range(rounds):
        like = np.exp(patterns @ np.log(rates.T) + (1 - patterns) @ np.log(1 - rates.T)) * [1 - bad, bad]
        chance = like[:, 1] / like.sum(1)
        weight = np.stack([counts * (1 - chance), counts * chance])
        rates = (weight @ patterns + [[0.01], [0.3]]) / (weight.sum(1, keepdims=True) + 1)
        rates = np.clip(rates, 1e-6, [[MOST_FALSE_ALARMS], [0.99]])
        bad = np.clip(weight[1].sum() / max(counts.sum(), 1), 1e-4, 0.9)
    return chance, rates


class Scorer(NamedTuple):
    """A linear score: weights of hashed words that are present, and of the scaled statistics."""

    words: np.ndarray
    stats: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    start: float


def _present_words(part: tb.Slice) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of each distinct plain word, in any case."""
    found = tb.words(part, tb.IS_NOT_LETTER)
    codes = tb.span_codes(tb.prefix_codes(part.data, tb.FOLDED_CODES), found.starts, found.ends)
    keys = np.unique((tb.owner(found.bounds).astype(np.uint64) << np.uint64(20)) | (codes % np.uint64(BUCKETS)))
    return (keys >> np.uint64(20)).astype(np.int64), (keys % np.uint64(BUCKETS)).astype(np.int64)


def word_buckets(text: Column) -> Column:
    """Buckets of the words that each text contains."""
    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        ends, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for part in tb.slices(texts):
            owners, found = _present_words(part)
            ends.append(ends[-1][-1] + np.cumsum(np.bincount(owners, minlength=len(part.offsets) - 1)))
            values.append(found)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends), pa.int32()), pa.array(np.concatenate(values), pa.int32()))

    return buckets(text)


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_scorer(owners: np.ndarray, buckets: np.ndarray, x: np.ndarray, bad: np.ndarray, steps: int = 120) -> Scorer:
    """Logistic regression of the likelihoods ``bad`` by gradient descent with momentum."""
    centre, scale = x.mean(0), x.std(0) + 1e-6
    x = np.clip((x - centre) / scale, -5, 5)
    used, place = np.unique(buckets, return_inverse=True)
    # Rarer words say nothing reliable, and in long texts their weights would add up.
    common = np.bincount(place, minlength=len(used)) >= max(5, len(x) // 300)
    owners, used, place = owners[common[place]], used[common], (np.cumsum(common) - 1)[place[common[place]]]
    w, v, start = np.zeros(len(used)), np.zeros(x.shape[1]), 0.0
    squares = [np.full(len(used), 1e-8), np.full(x.shape[1], 1e-8), 1e-8]
    for _ in range(steps):
        margin = start + x @ v + np.bincount(owners, w[place], len(x))
        error = (_chance(margin) - bad) / len(x)
        grads = [np.bincount(place, error[owners], len(used)) + 1e-5 * w, error @ x + 1e-5 * v, error.sum()]
        squares = [s + g * g for s, g in zip(squares, grads, strict=True)]
        w, v, start = (p - 0.3 * g / np.sqrt(s) for p, g, s in zip((w, v, start), grads, squares, strict=True))
    words = np.zeros(BUCKETS, np.float32)
    words[used] = w
    return Scorer(words, v, centre, scale, float(start))


def train(docs: DataFrame, insults: np.ndarray, doc_id: str = "doc_id", text: str = "text",
          most: int = TRAINED_ON) -> Scorer | None:
    """A scorer for ``docs``: votes are counted over all of them, weights fitted to about ``most``.

    The fitted ones are chosen by a hash of id and text.  None if there is no text.
    """
    rules = [rule for aspect in LABELLERS.values() for rule in aspect.values()]
    pattern = F.concat(*(F.coalesce(F.expr(rule), F.lit(False)).cast("int").cast("string") for rule in rules)).alias("pattern")
    measured = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    counts = (measured.select(text_stats(F.col("text"), insults).alias("s")).select("s.*")
              .groupBy(pattern).count().toPandas().sort_values("pattern"))
    total = int(counts["count"].sum())
    if not total:
        return None
    votes = np.array([[int(v) for v in p] for p in counts["pattern"]], float)
    good, first = np.ones(len(votes)), 0
    for aspect in LABELLERS.values():
        own, place = np.unique(votes[:, first:first + len(aspect)], axis=0, return_inverse=True)
        bad, _ = vote_likelihoods(own, np.bincount(place, counts["count"].to_numpy(float)))
        good *= 1 - bad[place]
        first += len(aspect)
    likelihood = dict(zip(counts["pattern"], 1 - good, strict=True))
    limit = int(min(1.0, most / total) * (1 << 30))
    sample = (measured.where(F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) < limit)
              .select("id", text_stats(F.col("text"), insults).alias("s"), word_buckets(F.col("text")).alias("words"))
              .select("id", "s.*", "words").select("id", pattern, "words", *FIELDS).toPandas().sort_values(["id", "pattern"]))
    if not len(sample):
        return None
    owners = np.repeat(np.arange(len(sample)), sample["words"].map(len))
    return fit_scorer(owners, np.concatenate([*sample["words"]]).astype(np.int64), features({f: sample[f].to_numpy() for f in FIELDS}),
                      sample["pattern"].map(likelihood).to_numpy())


def badness(text: Column, scorer: Scorer, insults: np.ndarray) -> Column:
    """Chance that each text is bad."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in tb.slices(texts):
            x = features(dict(zip(FIELDS, slice_stats(part, insults), strict=True)))
            owners, found = _present_words(part)
            margin = scorer.start + np.clip((x - scorer.centre) / scorer.scale, -5, 5) @ scorer.stats
            out.append(_chance(margin + np.bincount(owners, scorer.words[found], len(x))))
        return pa.array(np.concatenate(out))

    return score(text)


def classify(docs: DataFrame, insults: np.ndarray | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the columns badness and kept.

    Every row stays; equal texts get equal verdicts.  A document is kept if it
    is at most as likely bad as good and has a word; NULL and empty texts never
    are.  Columns of those two names are replaced.  ``insults`` has sorted word
    codes for the labellers of tone, by default those of `INSULTS`.
    """
    insults = word_codes(INSULTS) if insults is None else insults
    scorer = train(docs, insults, doc_id, text)
    chance = F.lit(1.0) if scorer is None else badness(F.col(text), scorer, insults)
    worded = F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return docs.withColumn("badness", chance).withColumn("kept", worded & (F.col("badness") <= 0.5))

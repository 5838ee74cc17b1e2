"""Quality rules: gradient-boosted trees over document statistics.

The trees are trained here on labelled rows and flattened into parallel arrays
of nodes, so whole batches of documents walk down them together.  For chosen
statistics the verdict is monotonic: more symbols or more repetition never
makes a text better.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.flagged_terms import MOST_LABELLED, labelled_sample
from basketry.llm.text_stats import FIELDS

# What a tree may split on: how it follows from the statistics of `text_stats`, and whether
# the score may only rise (1), only fall (-1) or do either (0) as it grows.
FEATURES: dict[str, tuple[Callable[[dict], np.ndarray], int]] = {
    "words": (lambda s: np.log1p(s["n_words"]), 0),
    "word length": (lambda s: s["word_chars"] / np.maximum(s["n_words"], 1), 0),
    "symbols in a word": (lambda s: s["n_symbols"] / np.maximum(s["n_words"], 1), -1),
    "share of repeated lines": (lambda s: s["n_dup_lines"] / np.maximum(s["n_lines"], 1), -1),
    "share of repeated words": (lambda s: s["n_repeat_words"] / np.maximum(s["n_words"], 1), -1),
    "share of distinct words": (lambda s: s["n_distinct_words"] / np.maximum(s["n_words"], 1), 0),
    "share of capitals": (lambda s: s["n_capitals"] / np.maximum(s["n_letters"], 1), -1),
    "marks in a word": (lambda s: s["n_marks"] / np.maximum(s["n_words"], 1), -1),
    "insults": (lambda s: np.minimum(s["n_insults"], 3).astype(float), -1),
}


def features(stats: dict[str, np.ndarray]) -> np.ndarray:
    """A row for each document, a column for each of `FEATURES`."""
    return np.stack([np.asarray(of(stats), float) for of, _ in FEATURES.values()], axis=1)


class Trees(NamedTuple):
    """Nodes of all trees.  A leaf is its own child, so documents that arrive early wait there."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    start: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds of each row of ``x`` being good."""
        rows, total = np.arange(len(x)), np.full(len(x), self.start)
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.depth):
                node = np.where(x[rows, self.feature[node]] <= self.threshold[node], self.left[node], self.right[node])
            total += self.value[node]
        return total


def _best_split(g: np.ndarray, h: np.ndarray, signs: Sequence[int], low: float, high: float, least: float):
    """Feature, bin and the two leaf values of the best allowed split from gradients by feature and bin."""
    left_g, left_h = np.cumsum(g, 1)[:, :-1], np.cumsum(h, 1)[:, :-1]
    all_g, all_h = g.sum(1, keepdims=True), h.sum(1, keepdims=True)
    right_g, right_h = all_g - left_g, all_h - left_h
    a = np.clip(-left_g / (left_h + 1), low, high)
    b = np.clip(-right_g / (right_h + 1), low, high)
    whole = np.clip(-all_g / (all_h + 1), low, high)
    loss = lambda v, g, h: g * v + 0.5 * (h + 1) * v * v
    gain = loss(whole, all_g, all_h) - loss(a, left_g, left_h) - loss(b, right_g, right_h)
    allowed = (np.minimum(left_h, right_h) >= least) & ((b - a) * np.asarray(signs)[:, None] >= 0)
    gain = np.where(allowed, gain, -np.inf)
    f, cut = np.unravel_index(np.argmax(gain), gain.shape)
    return (f, cut, a[f, cut], b[f, cut]) if gain[f, cut] > 1e-6 else None


def fit_trees(x: np.ndarray, good: np.ndarray, signs: Sequence[int], trees: int = 40, depth: int = 4,
              rate: float = 0.3, bins: int = 64, least: float = 2.0) -> Trees:
    """Boosted trees for the log odds of ``good``.

    A split on a constrained feature must order its two values as the sign
    says, and their middle bounds everything below, which keeps the whole tree
    monotonic.
    """
    edges = [np.unique(np.quantile(col, np.linspace(0, 1, bins)[1:-1])) for col in x.T]
    binned = np.stack([np.searchsorted(e, col) for e, col in zip(edges, x.T, strict=True)])
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    score = np.full(len(x), start := float(np.log(share / (1 - share))))
    nodes: list[list[float]] = []
    roots = []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-score))
        grad, hess = chance - good, chance * (1 - chance)
        roots.append(len(nodes))
        nodes.append([0, 0, len(nodes), len(nodes), 0])
        level = [(roots[-1], np.arange(len(x)), -4.0, 4.0)]
        for _ in range(depth):
            following = []
            for node, rows, low, high in level:
                g, h = (np.stack([np.bincount(b[rows], w[rows], bins) for b in binned]) for w in (grad, hess))
                split = _best_split(g, h, signs, low, high, least)
                if split is None:
                    continue
                f, cut, a, b = split
                left, right = len(nodes), len(nodes) + 1
                nodes += [[0, 0, left, left, rate * a], [0, 0, right, right, rate * b]]
                nodes[node] = [f, edges[f][cut] if cut < len(edges[f]) else np.inf, left, right, 0]
                below, middle = binned[f, rows] <= cut, (a + b) / 2
                bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}
                following += [(left, rows[below], *bounds[signs[f]][0]), (right, rows[~below], *bounds[signs[f]][1])]
            level = following
        score += _flat(nodes, roots[-1:], depth, 0.0).score(x)
    return _flat(nodes, roots, depth, start)


def _flat(nodes: list[list[float]], roots: list[int], depth: int, start: float) -> Trees:
    f, t, left, right, value = np.array(nodes, float).T
    return Trees(f.astype(int), t, left.astype(int), right.astype(int), value, np.array(roots), depth, start)


def train(stats: DataFrame, labels: DataFrame, good: Column, doc_id: str = "doc_id",
          most: int = MOST_LABELLED) -> Trees | None:
    """Trees fitted to at most ``most`` labelled documents, chosen by a hash of their id.

    ``stats`` has the id and the columns of `text_stats`; ``good`` is a
    condition on ``labels``, and rows where it is NULL are left out.  None if
    the labels show fewer than two kinds.
    """
    chosen = F.broadcast(labelled_sample(labels, good, doc_id, most))  # bounded by ``most``
    rows = stats.join(chosen, F.col(doc_id) == F.col("labelled")).select(
        "labelled", "flag", *FIELDS).toPandas().sort_values(["labelled", "flag", *FIELDS])
    if rows["flag"].nunique() < 2:
        return None
    x = features({f: rows[f].to_numpy() for f in FIELDS})
    return fit_trees(x, rows["flag"].to_numpy(float), [sign for _, sign in FEATURES.values()])


def goodness(trees: Trees) -> Column:
    """Chance that a document is good, from its columns of `text_stats`."""
    @F.arrow_udf("double")
    def score(*columns: pa.Array) -> pa.Array:
        stats = {f: c.to_numpy(zero_copy_only=False) for f, c in zip(FIELDS, columns, strict=True)}
        return pa.array(1 / (1 + np.exp(-trees.score(features(stats)))))

    return score(*FIELDS)


def judge_documents(stats: DataFrame, trees: Trees | None) -> DataFrame:
    """``stats`` with base_failed, goodness and kept.

    A text fails the base rules with under 10 words or with over a fifth of
    its words in repeated passages.  The others are kept if the trees find
    them more likely good than not; without trees they all are.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    chance = F.lit(1.0) if trees is None else goodness(trees)
    return (stats.withColumn("base_failed", failed).withColumn("goodness", chance)
            .withColumn("kept", ~F.col("base_failed") & (F.col("goodness") >= 0.5)))

import random

import numpy as np
from pyspark.sql import functions as F

from basketry.llm import boosted_rules, flagged_terms, weak_quality
from basketry.llm.text_stats import text_stats
from tests.llm.common import docs_of, empty


def corpus(n, seed=1):
    """Made-up texts, a third of them with one fault, and whether each is good."""
    rng = random.Random(seed)
    texts, good = [], []
    for i in range(n):
        words = [f"{rng.choice('bcdfgh')}{rng.choice('aeiou')}{rng.choice('lmnrst')}{rng.choice('aeiou')}" for _ in range(rng.randrange(30, 90))]
        fault = i % 12
        if fault == 0:
            words = [w + "###" for w in words]
        elif fault == 1:
            words = [w.upper() + "!!" for w in words]
        elif fault == 2:
            words = words[:4] * 15
        elif fault == 3:
            words[7] = rng.choice(["idiot", "moron,", "Scum"])
        texts.append(" ".join(words))
        good.append(fault > 3)
    return texts, good


def test_classifier_on_unseen_faults(spark):
    texts, good = corpus(1500)
    rows = weak_quality.classify(docs_of(spark, [*texts, None, "", "  "])).orderBy("doc_id").collect()
    assert [r.kept for r in rows[-3:]] == [False] * 3
    right = np.mean([r.kept == g for r, g in zip(rows, good)])
    assert right > 0.97
    assert weak_quality.classify(empty(spark)).count() == 0


def test_likelihoods_equal_those_of_single_documents():
    rng = random.Random(3)
    docs = [[int(rng.random() < (0.5 if i % 5 == 0 else 0.01)) for _ in range(3)] for i in range(300)]
    patterns, counts = np.unique(docs, axis=0, return_counts=True)
    rates, bad = [[0.01] * 3, [0.3] * 3], 0.1
    for _ in range(20):
        chances = []
        for votes in docs:
            like = [1 - bad, bad]
            for kind in (0, 1):
                for vote, rate in zip(votes, rates[kind]):
                    like[kind] *= rate if vote else 1 - rate
            chances.append(like[1] / sum(like))
        weights = [[1 - c for c in chances], chances]
        for kind, start, most in ((0, 0.01, weak_quality.MOST_FALSE_ALARMS), (1, 0.3, 0.99)):
            rates[kind] = [min(most, (start + sum(w for w, d in zip(weights[kind], docs) if d[i])) / (1 + sum(weights[kind]))) for i in range(3)]
        bad = sum(chances) / len(docs)
    found, found_rates = weak_quality.vote_likelihoods(patterns.astype(float), counts.astype(float), rounds=20)
    by_pattern = {tuple(p): c for p, c in zip(patterns.tolist(), found)}
    assert np.allclose([by_pattern[tuple(d)] for d in docs], chances) and np.allclose(found_rates, rates)


def test_trees_on_held_out_rows_and_monotonic(spark):
    texts, good = corpus(1600)
    stats = docs_of(spark, texts).select("doc_id", text_stats(F.col("text")).alias("s")).select("doc_id", "s.*")
    labels = spark.createDataFrame([(i + 1, g) for i, g in enumerate(good[:800])] + [(None, True), (3, None)], "doc_id bigint, good boolean")
    trees = boosted_rules.train(stats, labels, F.col("good"))
    rows = boosted_rules.judge_documents(stats, trees).where("doc_id > 800").orderBy("doc_id").collect()
    assert np.mean([r.kept == g for r, g in zip(rows, good[800:])]) > 0.97
    x = np.random.default_rng(1).random((300, len(boosted_rules.FEATURES))) * 3
    for i, (_, sign) in enumerate(boosted_rules.FEATURES.values()):
        if sign:
            more = x.copy()
            more[:, i] += 0.7
            assert ((trees.score(more) - trees.score(x)) * sign >= -1e-9).all()
    assert boosted_rules.train(stats, labels.limit(0), F.col("good")) is None


def test_learns_words_of_flagged_texts(spark):
    texts, _ = corpus(400)
    texts = [t + (" blorptic" if i % 10 == 5 else "") for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i + 1, i % 10 == 5) for i in range(400)], "doc_id bigint, flag boolean")
    found = flagged_terms.flagged_terms(docs_of(spark, texts), labels, F.col("flag"))
    assert flagged_terms.word_codes(["blorptic"])[0] in found and len(found) == 11


def test_copies_of_a_flagged_text_hide_no_words(spark):
    texts, _ = corpus(400)
    texts = [t + (" blorptic" if i % 10 == 5 else "") for i, t in enumerate(texts)] + ["one flagged text"] * 4500
    labels = spark.createDataFrame([(i + 1, i % 10 == 5 or i >= 400) for i in range(len(texts))], "doc_id bigint, flag boolean")
    found = flagged_terms.flagged_terms(docs_of(spark, texts), labels, F.col("flag"))
    assert flagged_terms.word_codes(["blorptic"])[0] in found and len(found) == 11

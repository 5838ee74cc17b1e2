from collections import Counter, defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm.mixing import mix_sources, word_count
from tests.llm.common import WORD, docs_of, empty


def targets_by_hand(sizes, weights=(5, 2, 1), share=1.5, most=2):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target = {}
    open_names, budget = set(names), share * sum(sizes.values())
    while open_names:
        level = budget / sum(weight[s] for s in open_names)
        full = {s for s in open_names if level * weight[s] >= most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_names}
        target |= {s: most * sizes[s] for s in full}
        budget -= sum(target[s] for s in full)
        open_names -= full
    return target


def test_targets_and_taken_words(spark):
    texts = ["w " * (i * 7 % 40) for i in range(900)] + [None, "", " \t"]
    names = ["b", "a", None, "", "z", "é"]
    sources = [names[0 if i % 3 else i % 6] for i in range(len(texts))]
    docs = docs_of(spark, texts, sources).withColumn("size", word_count(F.col("text")))
    rows = mix_sources(docs, "size").collect()
    assert len(rows) == len(texts)
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len(WORD.findall(r.text or ""))
        assert r.taken in (0, r.size, 2 * r.size)
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    wanted = targets_by_hand(sizes)
    for s in sizes:
        assert abs(target[s] - wanted[s]) < 1e-6 * max(1, wanted[s])
        assert abs(taken[s] - wanted[s]) <= 40
    assert all(r.source_size == sizes[r.source] for r in rows)
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(5), "size").collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_empty_table(spark):
    assert mix_sources(empty(spark).withColumn("size", F.lit(1)), "size").count() == 0


def test_a_row_for_each_time_taken(spark):
    docs = docs_of(spark, ["one two three"] * 20 + ["four five"] * 400, ["a"] * 20 + ["b"] * 400)
    expected = {r.doc_id: r.taken for r in mix_sources(docs.withColumn("size", word_count(F.col("text"))), "size").collect() if r.taken}
    rows = corpus_pipeline.mixed(spark, docs, "").collect()
    assert all(r.taken == r.size for r in rows) and len(rows) > len(expected)
    assert Counter(r.doc_id for r in rows for _ in range(r.size)) == expected

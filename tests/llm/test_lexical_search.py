import math
import random
import re
from collections import Counter

import pytest

from basketry.llm import lexical_search
from tests.llm.common import docs_of, empty

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(texts, items, k):
    """Score every document for every item."""
    docs = {i + 1: Counter(terms(t)) for i, t in enumerate(texts) if terms(t)}
    total, df = sum(sum(c.values()) for c in docs.values()), Counter(t for c in docs.values() for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for doc, c in docs.items():
            m = 75 + 25 * sum(c.values()) * len(docs) // total
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=str)


def some_texts(seed, n):
    """Made-up texts of skewed words, some of them copies."""
    rng = random.Random(seed)
    word = lambda: f"W{int(rng.paretovariate(.6)) % 500}é"
    texts = [" ".join(word() for _ in range(int(rng.paretovariate(.8)) % 300 + 1)) for _ in range(n)]
    return texts + texts[:n // 5]


@pytest.mark.parametrize("most_terms, cells, first", [(16_384, 1 << 22, 2000), (40, 2000, 1), (1, 1, 50)])
def test_equals_scoring_all_documents(spark, monkeypatch, most_terms, cells, first):
    for name, value in (("MOST_TERMS", most_terms), ("MOST_CELLS", cells), ("FIRST_DOCUMENTS", first)):
        monkeypatch.setattr(lexical_search, name, value)
    texts = [*some_texts(1, 300), None, "", " .,", "w1é " * 50_000]
    n_items = 12 if most_terms > 1 else 2
    items = [*enumerate(some_texts(2, n_items)), (None, "w1é w2É unheard"), (90, None), (91, "!"), (92, "unheard")]
    found = lexical_search.best_documents(docs_of(spark, texts), spark.createDataFrame(items, "item_id bigint, text string"), k=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == by_hand(texts, items, 7)


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id bigint, text string")
    assert lexical_search.best_documents(empty(spark), items).count() == 0
    assert lexical_search.best_documents(docs_of(spark, [None, ""]), items).count() == 0
    assert lexical_search.best_documents(docs_of(spark, ["a"]), items.limit(0)).count() == 0

import random

import numpy as np

from basketry.llm import jaccard
from tests.llm.common import WORD, docs_of, empty


def by_hand(texts, words, percent):
    """Shingles and component of each text, comparing all pairs."""
    sets = []
    for t in texts:
        w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    component = list(range(1, len(texts) + 1))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return [(i + 1, len(s), c) for i, (s, c) in enumerate(zip(sets, component, strict=True))]


def corpus(seed):
    """Made-up families of near copies, a chain of small changes, and texts around one shared passage."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(4000)}"
    texts = []
    for length in (3, 9, 14, 30, 70, 150, 400):
        base = [word() for _ in range(length)]
        for edits in range(14):
            copy = list(base)
            for _ in range(edits % 7):
                copy[rng.randrange(length)] = word()
            texts.append(" ".join(copy))
    chain = [word() for _ in range(60)]
    for i in range(25):
        chain[(i * 13) % 60] = word()
        texts.append(" ".join(chain))
    passage = [word() for _ in range(60)]
    texts += [" ".join([word() for _ in range(rng.randrange(2, 40))] + passage) for _ in range(60)]
    rng.shuffle(texts)
    return texts + [None, "", " \n", "A b", "a B", "a", texts[0].upper(), texts[0], "x " * 30_000]


def rows(df):
    return sorted((r.doc_id, r.n_shingles, r.component_id) for r in df.collect())


def test_equals_comparing_all_pairs(spark):
    for seed, words, percent in ((1, 4, 85), (2, 5, 80)):
        texts = corpus(seed)
        assert rows(jaccard.near_duplicates(docs_of(spark, texts), words=words, percent=percent)) == by_hand(texts, words, percent)


def test_regions_in_cells_and_parts(spark, monkeypatch):
    for name, value in (("CELL", 4), ("CELL_PIVOTS", 3), ("MOST_MEMBERS", 7), ("GROUP_BYTES", 2000)):
        monkeypatch.setattr(jaccard, name, value)
    texts = corpus(3)
    assert rows(jaccard.near_duplicates(docs_of(spark, texts), words=4, percent=85)) == by_hand(texts, 4, 85)


def test_cells_keep_close_rows_together(monkeypatch):
    monkeypatch.setattr(jaccard, "CELL", 10)
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, (12, 4), dtype=np.uint64)
    bits = centres[rng.integers(0, 12, 400)] ^ (np.uint64(1) << rng.integers(0, 63, (400, 4), dtype=np.uint64))
    found = jaccard.cells(bits, 6, np.arange(400))
    assert max(map(len, found)) < 400
    together = {(a, b) for cell in found for a in cell.tolist() for b in cell.tolist()}
    assert all((a, b) in together for a in range(400) for b in range(400) if np.bitwise_count(bits[a] ^ bits[b]).sum() <= 6)


def test_unnamed_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (2, "A b c d")], "doc_id bigint, text string")
    out = [(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()]
    assert sorted(out, key=str) == [(2, 1, 2), (3, 1, 2), (3, 1, 2), (None, 1, None)]
    assert jaccard.near_duplicates(empty(spark)).count() == 0


def test_rows_that_share_an_id(spark):
    texts = ["a b c d e f g h", "other words under the same id", "a b c d e f g h i"]
    docs = spark.createDataFrame([(5, texts[0]), (5, texts[1]), (5, texts[0]), (7, texts[2]), (9, texts[1])], "doc_id bigint, text string")
    assert rows(jaccard.near_duplicates(docs, words=2)) == [(5, 5, 5), (5, 7, 5), (5, 7, 5), (7, 8, 5), (9, 5, 5)]

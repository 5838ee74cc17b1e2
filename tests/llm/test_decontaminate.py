import random

from basketry.llm.decontaminate import EDIT_SHARE, Q, drop_contaminated, find_passages
from tests.llm.common import docs_of, empty

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards brew a potent elixir of jade and quartz."
SHORT = "tiny but exact text"


def fewest_edits(part, text):
    """Edit distance of ``part`` to the best substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(part, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def edited(text, edits, seed):
    """``text`` after random edits, made up for the test."""
    rng, out = random.Random(seed), list(text)
    for _ in range(edits):
        i = rng.randrange(len(out))
        out[i:i + 1] = rng.choice([[], ["#"], [out[i], "#"]])
    return "".join(out)


def test_finds_what_exhaustive_alignment_finds(spark):
    texts = [f"before {edited(ITEM, k, seed)} after " * (1 + seed % 2) for k in range(0, 14) for seed in range(4)]
    texts += ["a #b# and a # #B#", "#b", "#", None, "", ITEM, ITEM.upper().replace(" ", "\n"), "é" * 50 + ITEM, ITEM[:50], SHORT, "tiny but exact tex", "pad " * 40_000 + ITEM]
    items = spark.createDataFrame([(7, ITEM), (8, SHORT), (9, None), (10, "#B#"), (11, "#b#"), (12, ""), (7, ITEM)], "item_id int, text string")
    docs = docs_of(spark, texts)
    rows = find_passages(docs, items).collect()
    fold = lambda t: "".join(" " if c.isspace() else c.lower() for c in t)
    budget = min(int(EDIT_SHARE * len(ITEM)), (len(ITEM) - Q) // Q)
    wanted = {(i + 1, 7) for i, t in enumerate(texts[:-1]) if t and fewest_edits(fold(ITEM), fold(t)) <= budget}
    wanted |= {(i + 1, 8) for i, t in enumerate(texts) if t and SHORT in t} | {(len(texts), 7)}
    tiny = [(r.item_id, r.start, r.length, r.edits) for r in rows if r.item_id > 9 and r.doc_id == texts.index("a #b# and a # #B#") + 1]
    assert sorted(tiny) == [(10, 2, 3, 0), (10, 14, 3, 0), (11, 2, 3, 0), (11, 14, 3, 0)]
    assert {r.doc_id for r in rows if r.item_id > 9} == {i + 1 for i, t in enumerate(texts) if t and "#b#" in t.lower()}
    assert {(r.doc_id, r.item_id) for r in rows if r.item_id < 10} == wanted
    exact = next(r for r in rows if r.doc_id == texts.index("é" * 50 + ITEM) + 1)
    assert (exact.start, exact.length, exact.edits) == (50, len(ITEM), 0)
    kept = {r.doc_id for r in drop_contaminated(docs, items).collect()}
    assert kept == set(range(1, len(texts) + 1)) - {d for d, _ in wanted}


def test_long_passage(spark):
    """A passage of 12 KB is found with its edits, and a text that shares only its start is turned down."""
    words = random.Random(4)
    long = " ".join(f"w{words.randrange(10 ** 6)}" for _ in range(1600))
    items = spark.createDataFrame([(1, long)], "item_id int, text string")
    docs = docs_of(spark, ["x " + edited(long, 30, 1), long[:len(long) // 2] + "y" * len(long), "y"])
    assert [r.doc_id for r in find_passages(docs, items).collect()] == [1]


def test_nothing_to_search(spark):
    items = empty(spark, "item_id int, text string")
    assert find_passages(docs_of(spark, [ITEM]), items).count() == 0
    assert drop_contaminated(docs_of(spark, [ITEM, None]), items).count() == 2
    assert drop_contaminated(empty(spark), items).count() == 0

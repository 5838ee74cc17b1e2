from collections import Counter

from pyspark.sql import functions as F

from basketry.llm.text_stats import FIELDS, INSULTS, text_stats
from tests.llm.common import WORD, docs_of, empty

TEXTS = ["", None, " ", "a", "\n\n", "a\na\n", "x x x x x x x x", "a\n\n a\n a", "\x0b\x1c é\x85 e", "a b c d e a b c d e",
         "a\r\na\r\n", "é\né", "You IDIOT, idiotic moron!", "| # * $ % & < >", "A b\nc A b\nA b", "word " * 90_000, "a b c d e f a b c d e g"]


def by_hand(text):
    text = text or ""
    words = WORD.findall(text)
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_equals_counting_by_hand(spark):
    out = docs_of(spark, TEXTS * 3).select("doc_id", text_stats(F.col("text")).alias("s")).orderBy("doc_id").collect()
    assert [tuple(r.s)[:5] for r in out] == [*map(by_hand, TEXTS * 3)]
    assert out[12].s.n_insults == 2 and len(INSULTS) == 10
    assert empty(spark).select(text_stats(F.col("text"))).count() == 0


def test_batch_without_any_text(spark):
    df = spark.createDataFrame([(None,), ("",)], "text string").coalesce(1)
    assert [tuple(r.s) for r in df.select(text_stats("text").alias("s")).collect()] == [(0,) * len(FIELDS)] * 2

import random
import re
from collections import Counter

import pytest

from basketry.llm import spelling


def near(a, b):
    """One inserted, deleted or replaced letter apart."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def by_hand(words, least_letters, least_n, ratio=2):
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least_letters and c >= least_n}
    out = {}
    for w in n:
        friends = [v for v in n if near(v, w)]
        best = min(friends, key=lambda v: (-n[v], v), default=None)
        out[w] = (best if best and n[best] >= ratio * n[w] else None, len(friends))
    rows = []
    for w, (form, friends) in out.items():
        root = w
        while out[root][0]:
            root = out[root][0]
        rows.append((w, form, root, n[w], friends, n.get(form)))
    return sorted(rows)


def rows(df):
    return sorted(tuple(r) for r in df.select("word", "form", "root", "n", "n_near", "form_n").collect())


def some_words(seed, letters):
    """Made-up words with made-up typing errors, some of them chains of errors."""
    rng = random.Random(seed)
    words = []
    for _ in range(120):
        word = "".join(rng.choice(letters) for _ in range(rng.choice([1, 2, 4, 5, 6, 7, 9, 14])))
        n = 64
        while n:
            words += [word] * n
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice([rng.choice(letters), ""]) + word[at + rng.randrange(2):] or "x"
            n //= rng.choice([1, 2, 3, 5])
            if rng.random() < .1:
                break
    rng.shuffle(words)
    return words


@pytest.mark.parametrize("letters, at_once, rows_in_group", [("ab", 1_000_000, 50_000), ("aeioußéñ漢😀", 200, 100), ("abcdefgh", 5_000, 700)])
def test_equals_comparing_all_words(spark, monkeypatch, letters, at_once, rows_in_group):
    monkeypatch.setattr(spelling, "AT_ONCE", at_once)
    monkeypatch.setattr(spelling, "GROUP_ROWS", rows_in_group)
    words = some_words(len(letters), letters)
    df = spark.createDataFrame([(w, 1) for w in [*words, None, ""]], "word string, n int")
    assert rows(spelling.spelling_variants(df, least_letters=1, least_n=2)) == by_hand([*words, None], 1, 2)
    assert rows(spelling.spelling_variants(df)) == by_hand(words, 5, 3)


def test_very_long_words_and_empty_table(spark):
    long = "lorem" * 4000
    words = [long] * 6 + [long[:-1]] * 3 + [long[:500] + "x" + long[501:]] * 3
    df = spark.createDataFrame([(w,) for w in words], "word string")
    assert rows(spelling.spelling_variants(df)) == by_hand(words, 5, 3)
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0


def test_letter_runs(spark):
    text = "Élan VITAL, naïve-ÉCOLE x2y ×÷ 漢字 Straße\n"
    df = spark.createDataFrame([(text,), ("",), (None,)], "text string").select(spelling.letter_runs("text").alias("runs"))
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    assert [r.runs for r in df.collect()] == [re.findall("[a-zÀ-ÿ]+", lower), [], None]

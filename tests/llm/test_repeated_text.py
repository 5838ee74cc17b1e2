import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from basketry.llm.repeated_text import LENGTH, _shared_runs, cut_repeated_text
from tests.llm.common import docs_of, empty


def by_hand(texts):
    """Bytes, removed bytes, spans and digest of each text, from every string of LENGTH bytes."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + LENGTH] for t in raw for i in range(len(t) - LENGTH + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if seen[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\x01" * LENGTH
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(t)))
        out.append((len(t), sum(gone), spans, hashlib.sha256(bytes(c for c, g in zip(t, gone) if not g)).hexdigest()))
    return out


def corpus():
    """Made-up texts with passages around the length limit, copies, edits and periodic stretches."""
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [noise(n) for n in (150, 190, 199, 200, 201, 260, 420, 900)]
    texts = [noise(rng.randrange(0, 300)) + rng.choice(passages) + noise(rng.randrange(0, 300)) for _ in range(60)]
    texts += [p[rng.randrange(50):] + noise(3) + rng.choice(passages) for p in passages for _ in range(3)]
    texts += [passages[-1] * 3, "ab" * 150, "ab" * 99 + "c", "x" * 199, "x" * 200, "y" * 200, "y" * 201, "z" * 5000, None, "", "é" * 100, "é" * 100]
    return texts + texts[:5]


def test_equals_comparing_every_string(spark):
    texts = corpus()
    rows = cut_repeated_text(docs_of(spark, texts), with_kept=True).orderBy("doc_id").collect()
    assert [tuple(r)[1:5] for r in rows] == by_hand(texts)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in rows)


def test_repeated_row_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "q" * 50 + "r" * 150)] * 2 + [(None, "short")], "doc_id bigint, text string")
    assert sorted(r.n_removed for r in cut_repeated_text(docs).collect()) == [0, 200, 200]
    assert cut_repeated_text(empty(spark)).count() == 0


def test_runs_found_do_not_multiply_with_buckets(spark):
    rows = docs_of(spark, corpus()).select(F.col("doc_id").alias("node"), "text")
    one, many = (sorted(map(tuple, _shared_runs(rows, total).collect())) for total in (0, 10 ** 9))
    assert one == many

import numpy as np
import pytest

from basketry.llm import vector_search

SCHEMA = "vec_id bigint, embedding array<float>, region int, rank int"


def by_hand(rows, queries, k):
    """The k best by computing every product."""
    usable = [(i, np.array(v, np.float64)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    out = {}
    for own, query in usable:
        if own in queries:
            scores = sorted((-float((v * query).sum()), i) for i, v in usable if i != own)[:k]
            out[own] = [(i, -s) for s, i in scores]
    return out


def found_by(spark, rows, queries, k):
    df = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], SCHEMA)
    out = {}
    for r in vector_search.nearest(df, df.where(df.vec_id.isin(queries)), k).orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def clusters(seed, n, size, lengths=False):
    """Made-up vectors around a few centres."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(8, size))[rng.integers(0, 8, n)] * .7 + rng.normal(size=(n, size))
    x /= np.linalg.norm(x, axis=1)[:, None]
    return (x * rng.uniform(.2, 3, n)[:, None] if lengths else x).astype(np.float32).tolist()


@pytest.mark.parametrize("lengths", [False, True])
def test_finds_nine_in_ten_true_neighbours(spark, monkeypatch, lengths):
    monkeypatch.setattr(vector_search, "REGION_ROWS", 500)
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 50)
    rows = list(enumerate(clusters(1, 4000, 24, lengths)))
    queries = list(range(0, 4000, 20))
    truth, found = by_hand(rows, queries, 10), found_by(spark, rows, queries, 10)
    assert all(len(found[q]) == 10 for q in queries)
    assert all(abs(dict(rows_at)[i] - s) < 1e-9 for q in queries for rows_at in [truth[q]] for i, s in found[q] if i in dict(rows_at))
    assert np.mean([len({i for i, _ in truth[q]} & {i for i, _ in found[q]}) / 10 for q in queries]) >= .9


def test_copies_and_unusable_vectors(spark):
    same = [.5, .5, 0.]
    rows = [(i, same) for i in range(100)] + [(200, [1., 0., 0.]), (201, None), (202, []), (203, [0., 0., 0.]), (204, [1., None, 1.]),
                                              (205, [float("nan"), 1., 1.]), (206, [float("inf"), 1., 1.]), (207, [1., 1.]), (208, [-1., 0., 1.])]
    queries = [0, 3, 99, 200, 201, 203, 204, 207, 208]
    usable = [r for r in rows if r[0] != 207]
    assert found_by(spark, rows, queries, 5) == by_hand(usable, queries, 5)


def test_few_rows_and_empty_table(spark):
    rows = [(1, [1., 0.]), (2, [0., 1.]), (3, [1., 1.])]
    assert found_by(spark, rows, [1, 3], 20) == by_hand(rows, [1, 3], 20)
    assert found_by(spark, rows[:1], [1], 20) == {}
    empty = spark.createDataFrame([], SCHEMA)
    assert vector_search.nearest(empty, empty).count() == 0

"""Exact top-k against all scores."""

import random

from cabflow.llm.top_k import top_k


def test_equals_all_scores(spark):
    random.seed(6)
    rows = [(i, [random.randint(-900, 900) for _ in range(8)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(60)] + [(900, [1]), (901, None), (902, [None, 3]), (5, rows[5][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5)
    queries = vectors.where("vec_id % 50 = 0")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, queries, 7).collect()}
    usable = {i: v for i, v in rows if v and None not in v}
    want = {}
    for q in (i for i in usable if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(v, usable[q])), i) for i, v in usable.items() if i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:7])}
    assert got == want


def test_repeated_queries(spark):
    random.seed(7)
    rows = [(i, [random.randint(-900, 900) for _ in range(16)]) for i in range(1000)]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(3)
    queries = spark.createDataFrame(rows[:20] * 8, "vec_id long, vector array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(vectors, queries, 10).collect()}
    want = {}
    for q, x in rows[:20]:
        scores = sorted((-sum(a * b for a, b in zip(v, x)), i) for i, v in rows if i != q)
        want |= {(q, n + 1): (i, -s) for n, (s, i) in enumerate(scores[:10])}
    assert got == want


def test_fewer_vectors_than_k(spark):
    vectors = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in top_k(vectors, vectors.where("vec_id = 1"), 5).collect()] == [(1, 1, 2, 11)]
    assert top_k(vectors, vectors.where("false"), 5).count() == 0
    assert top_k(vectors.where("false"), vectors, 5).count() == 0

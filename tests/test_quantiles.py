"""Exact distributed quantiles against a brute-force computation."""

import random

from cabflow.operators.profiling import exact_quantiles


def _brute(values, q):
    v = sorted(x for x in values if x is not None)
    p = q * (len(v) - 1)
    lo, hi = int(p // 1), int(-(-p // 1))
    return v[lo] + (p - lo) * (v[hi] - v[lo])


def test_many_buckets_and_repeated_values(spark):
    rng = random.Random(3)
    a = [rng.choice([None, 1.5, 2.0, 2.0, 3.25]) if i % 7 == 0 else rng.randrange(-500, 500) / 4
         for i in range(4000)]
    b = [float(rng.randrange(50)) for _ in range(4000)]
    df = spark.createDataFrame(list(zip(a, b)), "a double, b double")
    qs = [0.0, 0.01, 0.5, 0.99, 0.999, 1.0]
    got = exact_quantiles(df, {"a": qs, "b": qs[:3]}, target_bucket_values=16)
    assert got["a"] == [_brute(a, q) for q in qs]
    assert got["b"] == [_brute(b, q) for q in qs[:3]]


def test_all_null_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    got = exact_quantiles(df, {"a": [0.5], "b": [0.5]})
    assert got == {"a": [None], "b": [1.5]}

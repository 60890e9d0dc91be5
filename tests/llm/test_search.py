import numpy as np
import pytest
from pyspark.sql import functions as F

from buyagain.llm import posting_lists, vectors
from buyagain.llm.pivot_search import exact_top_k
from buyagain.llm.posting_lists import approximate_top_k


def clustered(n, size, seed=4):
    draw = np.random.default_rng(seed)
    middles = draw.normal(0, 1, (12, size))
    v = middles[draw.integers(0, 12, n)] + draw.normal(0, 0.4, (n, size))
    v[n // 2 : n // 2 + n // 4] = v[0]  # one vector makes up a quarter of all rows
    return v


def table(spark, v):
    return spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")


def brute_force(v, queries, k):
    out = []
    for q in queries:
        score = (v * v[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(len(v)), -score)) if i != q][:k]
        out += [(q, r, i, score[i]) for r, i in enumerate(order, 1)]
    return out


def test_exact_search_equals_brute_force(spark):
    v = np.floor(clustered(1200, 12) * 256)
    rows = vectors.usable(table(spark, v)).cache()
    got = exact_top_k(rows, rows.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_force(v, range(0, 1200, 50), 5)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_repeated_rows_count_once(spark, search):
    v = np.floor(clustered(300, 6) * 256)
    data = table(spark, v)
    rows = vectors.usable(data.union(data.where("vec_id % 50 = 0")).union(data.where("vec_id < 150"))).cache()
    got = search(rows, rows.where("vec_id % 50 = 0"), 5).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == brute_force(v, range(0, 300, 50), 5)


def test_approximate_search_finds_nine_of_ten(spark):
    v = clustered(4000, 16)
    rows = vectors.usable(table(spark, v)).cache()
    got = approximate_top_k(rows, rows.where("vec_id % 40 = 0"), 20).collect()
    want = brute_force(v, range(0, 4000, 40), 20)
    assert len(got) == len(want)
    assert len({(r["query_id"], r["vec_id"]) for r in got} & {(q, i) for q, _, i, _ in want}) >= 0.9 * len(want)


def test_approximate_search_among_many_lists(spark, monkeypatch):
    """Vectors without clusters have their neighbours in many lists, and lists here are shorter than k."""
    monkeypatch.setattr(posting_lists, "LIST_ROWS", 12)
    v = np.random.default_rng(3).normal(0, 1, (4000, 16))
    rows = vectors.usable(table(spark, v)).cache()
    got = approximate_top_k(rows, rows.where("vec_id % 40 = 0"), 20).collect()
    want = brute_force(v, range(0, 4000, 40), 20)
    assert len(got) == len(want)
    assert len({(r["query_id"], r["vec_id"]) for r in got} & {(q, i) for q, _, i, _ in want}) >= 0.9 * len(want)


@pytest.mark.parametrize("search", [exact_top_k, approximate_top_k])
def test_odd_vectors(spark, search):
    data = [(0, [1.0, 2.0]), (1, [1.0, None]), (2, None), (3, [float("nan"), 1.0]), (4, [float("inf"), 0.0]), (5, [2.0]), (5, [2.0]), (None, [1.0, 1.0])]
    rows = vectors.usable(spark.createDataFrame(data, "vec_id long, embedding array<double>").withColumn("v", F.lit("clash")))
    got = search(rows.where("vec_id is not null"), rows.where("vec_id = 0"), 5).collect()
    assert {(r["query_id"], r["vec_id"], r["score"]) for r in got} == {(0, 5, 2.0)}
    assert search(rows.where("false"), rows.where("false"), 5).count() == 0

"""The best inner products equal those of a comparison with every vector."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.llm import topk


def plain_top_k(rows, k):
    known = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
             if v is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = {}
    for q, a in known:
        if q % 5 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in known if i != q)
            out |= {(q, r + 1): (i, -s) for r, (s, i) in enumerate(scored[:k])}
    return out


def got(spark, rows, k):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("norm", F.lit("x"))
    found = topk.top_k(df, F.col("vec_id") % 5 == 0, k=k).collect()
    assert len({(r.query_id, r["rank"]) for r in found}) == len(found)
    return {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found}


def test_all_scores_and_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "GROUP_VECTORS", 60)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(12, 40))
    vectors = directions[rng.integers(0, 12, 300)] * rng.choice([0.2, 1, 3], (300, 1)) + rng.normal(size=(300, 40)) / 9
    vectors[50:90] = vectors[50]  # equal vectors tie
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (305, [None] * 40), (310, [float("nan")] * 40), (315, [float("inf")] * 40), (320, []),
             (325, [0.0] * 40)]
    assert got(spark, rows, 7) == plain_top_k(rows, 7)


def test_fewer_vectors_than_asked_for(spark):
    rows = [(0, [1.0, 2.0]), (1, [-1.0, 0.5]), (5, [1.0])]
    assert got(spark, rows, 20) == plain_top_k(rows, 20)
    assert got(spark, [(5, [1.0])], 3) == {}
    assert got(spark, [], 3) == {}


def test_ids_missing_repeated_and_large(spark):
    big = 1 << 60
    rows = [(big + i, [float(i % 3), 1.0]) for i in range(1, 12)]
    odd = [(None, [9.0, 9.0]), (None, None), rows[3], rows[3], (rows[5][0], [0.1, 0.1])]
    assert got(spark, rows + odd, 4) == plain_top_k(rows, 4)


def test_equal_vectors_leave_few_scores(spark, monkeypatch):
    monkeypatch.setattr(topk, "GROUP_VECTORS", 30)
    rows = [(i, [3.0, 4.0]) for i in range(300)] + [(i, [5.0, i / 400]) for i in range(300, 340)]
    assert got(spark, rows, 6) == plain_top_k(rows, 6)


def test_too_long_for_exact_scores(spark):
    with pytest.raises(Exception, match="too long for exact scores"):
        got(spark, [(1, [1e7, 1.0]), (5, [1.0, 1.0])], 3)

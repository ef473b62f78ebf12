"""Rankings equal those of scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np

from starling.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_ranking(docs, queries, k):
    held = [(i, Counter(terms(t))) for i, t in docs]
    lengths = [sum(c.values()) for _, c in held]
    n, total = sum(map(bool, lengths)), sum(lengths)
    in_docs = Counter(t for _, c in held for t in c)
    rows = []
    for query_id, text in set(queries):
        scored = []
        for (i, c), length in zip(held, lengths, strict=True):
            spread = 25 + 75 * length * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * in_docs[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * spread))
                        for t in terms(text) if c[t])
            if score > 0:
                scored.append((-score, i is None, i))
        rows += [(query_id, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def got(spark, docs, queries, k):
    docs = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, rank int")
    queries = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, doc_id int")
    return sorted(map(tuple, ranked_search.rank_documents(docs, queries, k).collect()))


def test_rankings_with_ties_and_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 10)
    rng = random.Random(6)
    vocabulary = ["The", "the", "ÉTÉ", "été", "x9", "a_b", "日本", "\x85"] + [f"w{i}" for i in range(60)]
    text = lambda n: " ".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(2**60 + i, text(rng.randint(1, 80))) for i in range(300)]
    docs += [(i, docs[0][1]) for i in range(40)] + [(500, None), (501, ""), (502, "..."), (None, "w1 w2"), (7, docs[7][1])]
    queries = [(i, text(rng.randint(1, 12))) for i in range(30)] + [(30, None), (31, "none"), (3, "w5 w5 w6"), (4, "w7"), (4, "w7")]
    assert got(spark, docs, queries, 6) == plain_ranking(docs, queries, 6)


def test_nothing_to_rank(spark):
    assert got(spark, [], [(1, "a")], 3) == []
    assert got(spark, [(1, "a"), (2, None)], [], 3) == []


def test_products_stay_exact_beyond_doubles():
    rng = np.random.default_rng(2)
    weights = rng.integers(0, 10**9, (4, 60)).astype(float)
    weights[1, 3] = weights[2, 59] = 9.2e9  # a single product of these exceeds 2^53
    impacts = rng.integers(0, 10**6, (7, 60)).astype(float)
    expected = [[sum(int(a) * int(b) for a, b in zip(w, i, strict=True)) for i in impacts] for w in weights]
    assert ranked_search.exact_product(weights, impacts, 10**6).tolist() == expected

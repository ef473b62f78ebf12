"""Products reviewed by the same customers, against a count over all pairs."""

import re
from collections import Counter
from itertools import permutations

from starling.plans import reports


class Reviewed:
    """Star tables of a few reviews, made up for the test."""

    def __init__(self, spark, seen):
        products = sorted({p for ps in seen.values() for p in ps})
        facts = [(c, products.index(p), True) for c, ps in seen.items() for p in ps]
        self.tables = {"dim_product": spark.createDataFrame(list(enumerate(products)), "product_key long, product_id string"),
                       "fact_review": spark.createDataFrame(facts, "customer_key long, product_key long, is_current boolean")}

    def table(self, name):
        return self.tables[name]


def test_pairs_of_very_active_customers_are_divided_among_tasks(spark, monkeypatch):
    monkeypatch.setattr(reports, "PRODUCTS_A_PIECE", 2)
    monkeypatch.setattr(reports, "PAIRS_A_TASK", 5)
    seen = {1: "abcdefg", 2: "abcdefg", 3: "ab", 4: "cf", 5: "g"}
    found = reports.also_reviewed(Reviewed(spark, seen), k=3)
    shared = Counter(pair for products in seen.values() for pair in permutations(products, 2))
    want = set()
    for p in "abcdefg":
        best = sorted((-n, other) for (one, other), n in shared.items() if one == p and n > 1)[:3]
        want |= {(p, rank, other, -n) for rank, (n, other) in enumerate(best, start=1)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(want) and set(rows) == want
    pairs = sum(len(products) ** 2 for products in seen.values())
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(rf"RepartitionByExpression \[customer_key#\w+, _piece#\w+\], {1 + pairs // 5}\b", plan)) == 2

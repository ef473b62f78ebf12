"""Recommendations against popularity, and over planted groups of taste."""

import random

from pyspark.sql import functions as F

from starling import jobs
from starling.operators.recommend import recommend
from starling.plans import reports


def test_groups_keep_to_their_own_items(spark):
    rng = random.Random(5)
    rows = [(f"u{g}-{u}", f"i{g}-{int(60 * rng.random() ** 2)}") for g in range(4) for u in range(250) for _ in range(5)]
    got = recommend(spark.createDataFrame(rows, "person string, thing string"), "person", "thing").collect()
    seen = set(rows)
    assert len(got) == 10 * len({u for u, _ in rows}) == len({(r.person, r.thing) for r in got})
    assert not any((r.person, r.thing) in seen for r in got)
    assert sum(r.person[1] == r.thing[1] for r in got) > 0.9 * len(got)


def test_few_items_nulls_repeats_and_no_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "b"), (2, None), (None, "d"), (3, "a"), (3, "b"), (3, "c")]
    pairs = spark.createDataFrame(rows, "person long, thing string").withColumn("rank", F.lit("of another kind"))
    got = sorted(map(tuple, recommend(pairs, "person", "thing").collect()))
    assert got == [(1, 1, "c"), (2, 1, "a"), (2, 2, "c")]
    assert recommend(pairs.where("false"), "person", "thing").count() == 0


def test_held_out_products_are_found_as_often_as_by_popularity(spark, tiny):
    star = jobs.star_from_landed(spark, tiny)
    history, held_out = reports.reviewed_before(star)
    got = jobs.product_recommendations(spark, tiny, star).toPandas()
    pairs, last = history.toPandas(), held_out.toPandas()
    own = pairs.groupby("customer_id")["product_id"].agg(set).to_dict()
    popular = list(pairs.groupby("product_id")["customer_id"].nunique().sort_values(ascending=False, kind="stable").index)
    given = got.groupby("customer_id")["product_id"].agg(set).to_dict()
    assert set(given) == set(own) and not any(given[c] & own[c] for c in own)
    assert all(len(given[c]) == min(10, len(popular) - len(own[c])) for c in own)
    found = sum(p in given[c] for c, p in zip(last["customer_id"], last["product_id"]))
    usual = sum(p in [q for q in popular if q not in own[c]][:10] for c, p in zip(last["customer_id"], last["product_id"]))
    assert found >= 0.9 * usual > 0

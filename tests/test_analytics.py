"""Households, approximate aggregates and the rating model against exact or brute-force answers."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starling import jobs
from starling.operators import classify


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _live(path):
    df = pd.read_parquet(path)
    df["_d"] = df["updated_at"].notna()
    df = df.sort_values(["id", "_d", "updated_at", "_ingested_at"], na_position="first")
    last = df.groupby("id").tail(1)
    return last[~last["_is_deleted"]]


def test_households_match_union_find(spark, folder):
    nodes = set(_live(f"{folder}/shoppers.parquet")["id"])
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for table, via in (("shopper_addresses", "location_id"), ("shopper_phones", "phone_id")):
        links = _live(f"{folder}/{table}.parquet")
        links = links[links[via].notna() & links["customer_id"].isin(nodes)]
        for _, group in links.groupby(via):
            members = list(group["customer_id"])
            for m in members[1:]:
                a, b = find(members[0]), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comps = {}
    for n in nodes:
        comps.setdefault(find(n), []).append(n)
    want = {n: (min(c), len(c)) for c in comps.values() for n in c}
    got = {r.customer_id: (r.household_id, r.household_size) for r in jobs.household_components(spark, folder).collect()}
    assert got == want


def test_approximate_distinct_within_bounds(spark, folder):
    r = spark.read.parquet(f"{folder}/reviews.parquet").where(
        F.col("product_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    exact = {(x.product_id, x.year): x.n for x in r.groupBy("product_id", F.year("updated_at").alias("year"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {(x.product_id, x.year): x.approx_customers for x in jobs.approx_distinct_reviewers(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters_threshold(spark, folder):
    r = pd.read_parquet(f"{folder}/reviews.parquet", columns=["product_id"]).dropna()
    counts = r["product_id"].value_counts()
    got = {x.product_id: x.approx_rows for x in jobs.approx_top_products(spark, folder).collect()}
    n = len(r)
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got)


def test_rating_model_beats_median(spark, tiny):
    rows = jobs.silver_review(spark, tiny).distinct()
    train, held = classify.holdout_split(rows)
    median = train.agg(F.percentile_approx("star_rating", 0.5, 100000)).first()[0]
    scored = classify.predict_ratings(classify.rating_model(train), held)
    r = scored.agg(F.avg(F.abs(F.col("star_rating") - F.col("predicted_rating"))).alias("mae"),
                   F.avg(F.abs(F.col("star_rating") - F.lit(median))).alias("base")).first()
    assert r["mae"] <= 0.8 * r["base"]
    preds = jobs.review_rating_classifier(spark, tiny)
    assert preds.where(~F.col("predicted_rating").between(1, 5)).count() == 0
    assert preds.count() == held.count()


def test_rating_model_reads_each_text_once(spark):
    # Reviews made up for the test.
    rows = spark.createDataFrame([(f"R{i}", i % 5 + 1, "ok", f"word{i % 5} again") for i in range(40)],
                                 "review_id string, star_rating int, review_headline string, review_body string")
    read = spark.sparkContext.accumulator(0)

    def count(text):
        read.add(1)
        return text

    classify.rating_model(rows.withColumn("review_body", F.udf(count)("review_body")), max_iter=3)
    assert read.value == 40

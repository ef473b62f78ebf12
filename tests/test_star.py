"""The set-based star-schema merges equal a plain load-by-load replay of every landed load."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starling import jobs
from starling.functions.calendar import CALENDAR_END, CALENDAR_START
from starling.plans import reports
from starling.plans.star import StarBuild, clean_batches, read_landed, repair_dropped_reviews, star_from_landed

import sequential


def _days():
    d, out = CALENDAR_START, set()
    while d <= CALENDAR_END:
        out.add(d)
        d += dt.timedelta(days=1)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def expected(folder):
    return sequential.replay(folder, _days())


@pytest.fixture(scope="module")
def star(spark, folder):
    return star_from_landed(spark, folder)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _repr(df):
    """Sorted rows as text, for rows with NULLs."""
    return sorted(map(repr, df.collect()))


def test_dim_customer_matches_replay(star, expected):
    assert _rows(star.table("dim_customer")) == sorted(expected[0])


def test_dim_product_matches_replay(star, expected):
    got = _rows(star.table("dim_product"))
    assert got == sorted(expected[1], key=lambda r: r[0])


def test_fact_review_matches_replay(star, expected):
    got = _rows(star.table("fact_review"))
    assert got == sorted(expected[2])


def test_one_current_version_per_product(star):
    dp = star.table("dim_product")
    per = dp.groupBy("product_id").agg(F.count_if("is_current").alias("n")).where("n != 1")
    assert per.count() == 0


def test_keys_unique(star):
    fact = star.table("fact_review")
    assert fact.select("review_key").distinct().count() == fact.count()


def test_lookup_counts_match_replay(star, expected):
    rows = star.lookup_counts("fact_review").select(
        F.unix_micros("_load"), "cleaned_rows", "missing_customer", "missing_product", "missing_date", "kept_rows")
    assert sorted(tuple(r)[1:] for r in rows.collect()) == sorted(tuple(r)[1:] for r in expected[3] if r[1])


def test_customer_history_shows_the_dimension_after_each_load(spark, folder, star):
    history = jobs.dim_customer_history(spark, folder, star)
    shoppers = read_landed(spark, folder, "shoppers")
    times = sorted(r[0] for r in shoppers.select("_ingested_at").distinct().collect())
    for load in (times[len(times) // 2], times[-1]):
        upto = clean_batches(shoppers.where(F.col("_ingested_at") <= F.lit(load)), "customer")
        after = StarBuild(spark, {"customer": upto}).table("dim_customer")
        assert _repr(history.where(F.col("ingested_at") == F.lit(load)).drop("ingested_at")) == _repr(after)


def test_category_drift_lists_links_to_superseded_versions(star):
    versions = {r.product_key: r for r in star.table("dim_product").collect()}
    want = []
    for b in star.table("bridge_product_category").collect():
        v = versions[b.product_key]
        if not v.is_current:
            same = [o for o in versions.values() if o.product_id == v.product_id]
            want.append((b.product_category_id, v.product_id, b.category_key, b.product_key,
                         next(o.product_key for o in same if o.is_current), v.valid_to,
                         sum(o.product_key > v.product_key for o in same)))
    assert _rows(reports.product_category_drift(star)) == sorted(want)


def test_repair_loads_dropped_reviews_whose_lookups_succeed_by_now(star):
    first = {}
    for table, bk in (("customer", "customer_id"), ("product", "product_id")):
        for r in star.batch(table).select(bk, "_load").collect():
            key = (bk, r[0])
            first[key] = min(first.get(key, r[1]), r[1])
    newest = {}
    for r in star.batch("review").collect():
        if r.review_id not in newest or r._load > newest[r.review_id]._load:
            newest[r.review_id] = r
    found = lambda r, by: all((k, r[k]) in first and (by is None or first[k, r[k]] <= by) for k in ("customer_id", "product_id"))
    late = sorted(r.review_id for r in newest.values()
                  if r.modified_date in _days() and found(r, None) and not found(r, r._load))

    fact = {r.review_key: r for r in star.table("fact_review").collect()}
    repaired = {r.review_key: r for r in repair_dropped_reviews(star).collect()}
    top = max(fact)
    assert [repaired.pop(top + 1 + i)[1] for i in range(len(late))] == late
    assert set(repaired) == set(fact)
    for key, r in repaired.items():
        assert r[:-1] == fact[key][:-1]
        assert r.is_current == (fact[key].is_current and r.review_id not in late)

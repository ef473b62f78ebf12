"""Scheduled loads: cursor landing, skipping, all-or-nothing publishing and recovery."""

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from starling import jobs, schemas
from starling.functions.calendar import build_calendar
from starling.plans import loads
from starling.plans.star import StarBuild, clean_batches
from starling.plans.warehouse import Warehouse
from starling.sources import files

LANDED = ("shoppers", "addresses", "shopper_addresses", "phones", "shopper_phones", "categories",
          "product_versions", "product_categories", "reviews")


def _expected_new_rows(folder, table):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    q = f"""
    WITH w AS (SELECT coalesce(max(updated_at), DATE '1999-01-01') AS w FROM read_parquet('{folder}/{table}.parquet')
               WHERE _ingested_at < TIMESTAMPTZ '2012-01-02 01:01:01+00')
    SELECT count(*) FROM read_parquet('{folder}/{table}.parquet'), w
    WHERE updated_at > w.w AND updated_at <= DATE '2012-01-02'"""
    return con.execute(q).fetchall()[0][0]


def test_skip_unchanged_counts_new_rows(spark, tiny):
    got = {r.table_name: (r.new_rows, r.skipped) for r in jobs.skip_unchanged(spark, tiny).collect()}
    assert set(got) == set(LANDED)
    for t in LANDED:
        n = _expected_new_rows(tiny, t)
        assert got[t] == (n, n == 0), t


def test_bronze_landing_lands_rows_above_watermark(spark, tiny):
    got = jobs.bronze_landing(spark, tiny)
    assert got.where(F.col("_ingested_at") != F.lit(jobs.RUN_TIME)).count() == 0
    assert got.count() == _expected_new_rows(tiny, "reviews")


def test_restart_equals_uninterrupted_fact(spark, tiny):
    restarted = jobs.restart_after_failure(spark, tiny)
    straight = jobs.fact_review(spark, tiny)
    assert sorted(map(tuple, restarted.collect())) == sorted(map(tuple, straight.collect()))


def test_failed_run_leaves_published_state(spark, tiny, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-fail"))
    landed = loads.landed_sources(spark, tiny, ["customer", "shadow_product", "review"])
    loads.run_load(wh, run_time=dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc), landed=landed)
    before = wh.catalog()
    with pytest.raises(jobs.Stopped):
        loads.run_load(wh, run_time=dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc), landed=landed,
                       after_stage=jobs.stop_after("gold"))
    assert wh.catalog() == before
    again = loads.run_load(wh, run_time=dt.datetime(2013, 1, 1, tzinfo=dt.timezone.utc), landed=landed)
    assert again.version == before["version"] + 1


def test_repeating_a_run_changes_nothing(spark, tiny, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-repeat"))
    landed = loads.landed_sources(spark, tiny, ["customer", "shadow_product", "review"])
    t = dt.datetime(2012, 6, 1, tzinfo=dt.timezone.utc)
    loads.run_load(wh, run_time=t, landed=landed)
    fact = sorted(map(tuple, wh.read("gold", "fact_review").collect()))
    loads.run_load(wh, run_time=t, landed=landed)
    assert sorted(map(tuple, wh.read("gold", "fact_review").collect())) == fact


@pytest.fixture(scope="module")
def straight(spark, tiny, scratch_dir):
    """Star tables after one catch-up run without failures."""
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-straight"))
    loads.run_load(wh, run_time=jobs.END_OF_HISTORY, landed=loads.landed_sources(spark, tiny))
    return {g: sorted(map(repr, wh.read("gold", g).collect())) for g in loads.GOLD_ORDER}


@pytest.mark.parametrize("stage", ["silver", "gold"])
def test_no_load_is_lost_when_a_layer_fails(spark, tiny, scratch_dir, straight, stage):
    wh = Warehouse(spark, os.path.join(scratch_dir, f"wh-layers-{stage}"))
    landed = loads.landed_sources(spark, tiny)
    with pytest.raises(jobs.Stopped):
        loads.run_load(wh, run_time=jobs.RUN_TIME, landed=landed, publish_each_layer=True, after_stage=jobs.stop_after(stage))
    loads.run_load(wh, run_time=jobs.END_OF_HISTORY, landed=landed, publish_each_layer=True)
    for g in loads.GOLD_ORDER:
        assert sorted(map(repr, wh.read("gold", g).collect())) == straight[g], g


def test_clean_tables_hold_the_latest_batch(spark, tiny, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-clean"))
    landed = loads.landed_sources(spark, tiny, ["customer"])
    loads.run_load(wh, run_time=jobs.END_OF_HISTORY, landed=landed, layers=("bronze", "silver"))
    last = landed["customer"].agg(F.max("_ingested_at")).first()[0]
    clean = wh.read("silver", "customer")
    assert clean.columns == schemas.SILVER["customer"].fieldNames()
    assert 0 < clean.count() <= landed["customer"].where(F.col("_ingested_at") == last).count()


def test_unreadable_files_are_named(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "formats")
    os.makedirs(folder)
    spark.range(3).toPandas().to_parquet(f"{folder}/a.parquet")
    schema = spark.range(3).schema
    assert files.land_formats(spark, folder, schema).count() == 3
    with open(f"{folder}/b.tsv", "w") as f:
        f.write("1\n")
    with pytest.raises(ValueError, match="b.tsv"):
        files.land_formats(spark, folder, schema)


def _publish_facts(wh, facts):
    """Publish a made-up fact table of (review_key, date_key, star_rating, is_current) rows for product 1."""
    df = wh.spark.createDataFrame(facts, "review_key bigint, date_key bigint, star_rating int, is_current boolean")
    _publish(wh, fact_review=df.withColumn("product_key", F.lit(1)))


def _publish(wh, **tables):
    run = wh.begin()
    for name, df in tables.items():
        schema = schemas.GOLD[name]
        missing = [F.lit(None).alias(c) for c in schema.fieldNames() if c not in df.columns]
        run.replace("gold", name, schemas.conform(df.select("*", *missing), schema))
    run.publish()


def test_summary_refresh_rewrites_changed_years_and_removes_empty_ones(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-summary"))
    _publish(wh, dim_date=build_calendar(spark),
             dim_product=spark.sql("SELECT 1 product_key, 'p' product_id, true is_current"),
             dim_category=spark.sql("SELECT 1 category_key, 1 category_id, 'Toys' category_name"),
             bridge_product_category=spark.sql("SELECT 1 product_category_key, 1 product_key, 1 category_key"))
    _publish_facts(wh, [(1, 20100105, 4, True), (2, 20110105, 2, True)])
    assert loads.refresh_monthly_summary(wh) == [2010, 2011]
    parts = wh.catalog()["tables"][".".join(loads.MONTHLY_SUMMARY)]["partitions"]

    # The review of 2011 moves to 2012; 2010 stays as it is, though a product load could have moved its facts.
    _publish_facts(wh, [(1, 20100105, 4, True), (2, 20110105, 2, False), (3, 20120105, 5, True)])
    assert loads.refresh_monthly_summary(wh) == [2011, 2012]
    after = wh.catalog()["tables"][".".join(loads.MONTHLY_SUMMARY)]["partitions"]
    assert set(after) == {"2010", "2012"} and after["2010"] == parts["2010"]
    assert sorted(map(tuple, wh.read(*loads.MONTHLY_SUMMARY).collect())) == [
        (2010, 1, "Toys", 1, 4.0), (2012, 1, "Toys", 1, 5.0)]

    # The product goes to another category: both reviews move with it.
    _publish(wh, dim_category=spark.sql("SELECT 1 category_key, 1 category_id, 'Baby' category_name"))
    assert loads.refresh_monthly_summary(wh) == [2010, 2012] and loads.refresh_monthly_summary(wh) == []
    assert sorted(map(tuple, wh.read(*loads.MONTHLY_SUMMARY).collect())) == [
        (2010, 1, "Baby", 1, 4.0), (2012, 1, "Baby", 1, 5.0)]


def test_one_review_load_rewrites_one_year_and_no_dimension(spark, tiny, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-one"))
    landed = loads.landed_sources(spark, tiny, ["customer", "shadow_product", "review"])
    loads.run_load(wh, run_time=jobs.END_OF_HISTORY, landed=landed)
    before = wh.catalog()["tables"]
    fact = wh.read("gold", "fact_review").where("is_current").orderBy("review_key").first()
    later = jobs.END_OF_HISTORY + dt.timedelta(days=1)
    again = (landed["review"].where(F.col("id") == fact.review_id).orderBy(F.col("_ingested_at").desc()).limit(1)
             .withColumn("_ingested_at", F.lit(later)))
    unknown = again.withColumn("id", F.lit("made-up")).withColumn("customer_id", F.lit(-1).cast("long"))
    result = loads.run_load(wh, run_time=later, landed={"review": again.unionByName(unknown)})
    after = wh.catalog()["tables"]
    assert len(result.fact_years) == 1 and result.dropped == {"fact_review": 1}
    assert {t for t in after if after[t] != before.get(t)} == {
        "bronze.review", "silver.review", "gold.fact_review", ".".join(loads.LOOKUP_LOG)}
    kept = wh.read("gold", "fact_review").where(F.col("review_id") == fact.review_id)
    assert kept.where("is_current").count() == 1


def test_business_rules_keep_every_row_when_none_passes(spark, tiny, scratch_dir):
    folder = os.path.join(scratch_dir, "no-marketplace")
    reviews = spark.read.parquet(f"{tiny}/reviews.parquet").withColumn("marketplace", F.lit("?"))
    reviews.write.parquet(f"{folder}/reviews.parquet")
    got = jobs.business_rules(spark, folder)
    assert got.count() == jobs.silver_review(spark, folder).count() > 0
    assert got.where("passed").count() == 0


def test_published_sql_agrees_with_the_monthly_report(spark, tiny):
    yearly = jobs.published_sql(spark, tiny).agg(F.sum("reviews")).first()[0]
    assert yearly == jobs.monthly_category_ratings(spark, tiny).agg(F.sum("review_count")).first()[0]


def test_withdrawn_load_leaves_no_trace(spark, tiny, scratch_dir):
    landed = loads.landed_sources(spark, tiny)
    busiest = landed["review"].groupBy("_ingested_at").count().orderBy(F.desc("count"), "_ingested_at").first()[0]
    busiest = busiest.astimezone(dt.timezone.utc)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-withdraw"))
    for upto in (busiest, jobs.END_OF_HISTORY):
        loads.run_load(wh, run_time=upto, landed=landed)
    before = wh.catalog()
    assert loads.withdraw_load(wh, busiest + dt.timedelta(seconds=1)).written == [] and wh.catalog() == before
    loads.withdraw_load(wh, busiest)
    without = StarBuild(spark, {clean: clean_batches(landed[raw].where(F.col("_ingested_at") != F.lit(busiest)), clean)
                                for clean, raw in loads.CLEAN_FROM_RAW.items()})
    for g in ("dim_product", "bridge_customer_location", "fact_review"):
        assert sorted(map(repr, wh.read("gold", g).collect())) == sorted(map(repr, without.table(g).collect())), g
    after = wh.catalog()["tables"]
    assert len(set(before["tables"]["bronze.review"]["paths"]) & set(after["bronze.review"]["paths"])) == 1


def test_append_refuses_batches_that_do_not_fit(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh-fit"))
    run = wh.begin()
    run.create_empty("silver", "category", schemas.SILVER["category"])
    run.append_conforming("silver", "category", spark.sql("SELECT 'Toys' category_name, 7.0D category_id"))
    for batch, message in (("SELECT 7.5D category_id", "category_id"), ("SELECT 'x' category_id", "category_id"),
                           ("SELECT 1 category_id, 2 other", "other"), ("SELECT 1e30D category_id", "category_id")):
        with pytest.raises(ValueError, match=message):
            run.append_conforming("silver", "category", spark.sql(batch))
    assert [tuple(r) for r in run.read("silver", "category").collect()] == [(7, "Toys")]


def test_failed_layer_can_be_repeated_in_its_run(spark, tiny):
    rows = {(r.stage, r.table_name): (r.run_rows, r.published_rows) for r in jobs.run_layer_staging(spark, tiny).collect()}
    tables = {t for _, t in rows}
    star = jobs.star_from_landed(spark, tiny)
    for t in tables:
        assert rows["star failed", t] == rows["clean", t]
        assert len({rows[s, t][1] for s in ("raw", "clean", "star failed", "star")}) == 1
        assert rows["published", t] == (rows["star", t][0],) * 2
    assert rows["published", "fact_review"][0] == star.table("fact_review").count() > rows["raw", "fact_review"][1]

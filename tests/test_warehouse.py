"""Loads that come late, out of order or again, changed and streamed sources, deletions and repairs."""

import datetime as dt
import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling import schemas
from starling.operators import history, keys
from starling.plans import loads, states
from starling.plans.star import StarBuild, clean_batches
from starling.plans.warehouse import PublishConflict, Warehouse
from starling.sources.landing import delta_bounds, even_ranges, stamp
from starling.sources.reconcile import differences
from starling.streaming.reviews import review_stream
from starling.streaming.warehouse import stream_into

UTC = dt.timezone.utc
MONDAY = dt.datetime(2012, 1, 2, 1, 1, 1, tzinfo=UTC)


def day(n):
    return MONDAY + dt.timedelta(days=n)


def rows_of(spark, raw, time, *given, **types):
    """Raw rows landed at `time`; columns that a row does not give are made up or NULL."""
    schema = schemas.SOURCE[raw]
    made_up = {"created_at": dt.date(2012, 1, 1), "updated_at": dt.date(2012, 1, 1), "star_rating": "4", "currency": "USD",
               "product_title": "thing", "price": 1}
    df = spark.createDataFrame([], schema)
    for row in given:
        values = {**made_up, **row}
        df = df.unionByName(spark.range(1).select(*(F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in schema)))
    return stamp(df, time, "made up").withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def warehouse(spark, scratch_dir, name):
    return Warehouse(spark, os.path.join(scratch_dir, f"warehouse-{name}"))


def test_no_customer_is_lost_when_loads_repeat_or_come_late(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir, "late")
    newest = []
    for i, time in enumerate((day(0), day(0), day(0) - dt.timedelta(hours=1), day(5)), 1):
        loads.run_load(wh, run_time=time, batches={"customer": rows_of(spark, "customer", time, {"id": i})})
        newest.append(sorted(r.customer_id for r in wh.read("silver", "customer").collect()))
    assert newest == [[1], [1, 2], [1, 2], [4]]
    # Keys follow the order of the loads' times, not of their arrival.
    assert {r.customer_id: r.customer_key for r in wh.read("gold", "dim_customer").collect()} == {3: 1, 1: 2, 2: 3, 4: 4}


def test_late_loads_give_the_facts_of_loads_in_order(spark, scratch_dir):
    def batches(n):
        time = day(7 * n)
        return {"customer": rows_of(spark, "customer", time, {"id": n}),
                "shadow_product": rows_of(spark, "shadow_product", time, {"id": "v", "product_id": "p", "price": n}),
                "review": rows_of(spark, "review", time, {"id": "r", "customer_id": 1, "product_id": "p"},
                                  {"id": f"r{n}", "customer_id": n, "product_id": "p"})}

    facts = []
    for name, order in (("straight", (1, 2, 3)), ("shuffled", (3, 1, 2))):
        wh = warehouse(spark, scratch_dir, name)
        for n in order:
            result = loads.run_load(wh, run_time=day(7 * n), batches=batches(n))
        assert result.fact_years == [2012]
        dated = loads.facts_with_load(wh)
        assert {(r.review_id, r.loaded_at.astimezone(UTC)) for r in dated.collect()} == {
            (i, day(7 * n)) for n in (1, 2, 3) for i in ("r", f"r{n}")}
        facts.append(sorted(map(repr, wh.read("gold", "fact_review").collect())))
    assert facts[0] == facts[1] and len(facts[0]) == 6
    loads.withdraw_load(wh, day(14))
    assert sorted(r.review_id for r in wh.read("gold", "fact_review").collect()) == ["r", "r", "r1", "r3"]


def test_a_load_is_cleaned_once_however_often_it_is_merged(spark, scratch_dir, monkeypatch):
    wh = warehouse(spark, scratch_dir, "cleaned-once")
    cleaned, cleanse = [], loads.cleanse

    def counted(rows, spec, carry=()):
        if carry:
            cleaned.append(rows.count())
        return cleanse(rows, spec, carry)

    def land(*loaded):
        parts = [rows_of(spark, "customer", day(n), {"id": n}) for n in loaded]
        loads.run_load(wh, run_time=day(loaded[-1]), batches={"customer": reduce(DataFrame.unionByName, parts)})

    monkeypatch.setattr(loads, "cleanse", counted)
    land(1)
    land(14, 15)
    land(7)
    loads.withdraw_load(wh, day(14))
    assert cleaned == [1, 2, 1]
    assert {r.customer_id: r.customer_key for r in wh.read("gold", "dim_customer").collect()} == {1: 1, 7: 2, 15: 3}


def test_raw_columns_may_change_type_and_back(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir, "types")
    product = {"id": "v", "product_id": "p"}
    review = {"customer_id": 1, "product_id": "p"}
    loads.run_load(wh, run_time=day(0), batches={"customer": rows_of(spark, "customer", day(0), {"id": 1}),
                                                 "shadow_product": rows_of(spark, "shadow_product", day(0), product)})
    for n, kind in enumerate(("int", "string", "int", "bigint"), 1):
        rows = rows_of(spark, "review", day(n), {**review, "id": f"r{n}", "total_votes": n}, {**review, "id": f"n{n}"}, total_votes=kind)
        loads.run_load(wh, run_time=day(n), batches={"review": rows})
        raw = wh.read("bronze", "review")
        assert raw.schema["total_votes"].dataType.simpleString() == kind and raw.count() == 2 * n
    held = {r.id: (r.total_votes, r.total_votes_int, r.total_votes_string) for r in raw.where("id LIKE 'r%'").collect()}
    assert held == {"r1": (None, 1, None), "r2": (None, None, "2"), "r3": (None, 3, None), "r4": (4, None, None)}
    votes = {r.review_id: r.total_votes for r in wh.read("gold", "fact_review").collect()}
    assert votes == {"r1": 1, "r2": 2, "r3": 3, "r4": 4, "n1": 0, "n2": 0, "n3": 0, "n4": 0}


def test_deleted_rows_stop_being_current(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir, "deletions")
    gone = lambda raw, n, row: rows_of(spark, raw, day(n), row).withColumn("_is_deleted", F.lit(True))
    reviews = [{"id": f"r{i}", "customer_id": 1, "product_id": p} for i, p in enumerate("ppqq")]
    loads.run_load(wh, run_time=day(0), deletions=["product", "review"], batches={
        "customer": rows_of(spark, "customer", day(0), {"id": 1}), "review": rows_of(spark, "review", day(0), *reviews),
        "shadow_product": rows_of(spark, "shadow_product", day(0), {"id": "1", "product_id": "p"}, {"id": "2", "product_id": "q"})})
    current = lambda: sorted(r.review_id for r in wh.read("gold", "fact_review").where("is_current").collect())
    loads.run_load(wh, run_time=day(1), batches={"review": gone("review", 1, {"id": "r2"}).unionByName(gone("review", 1, {"id": "unknown"}))})
    assert current() == ["r0", "r1", "r3"]
    loads.run_load(wh, run_time=day(2), batches={"shadow_product": gone("shadow_product", 2, {"product_id": "p", "updated_at": dt.date(2012, 3, 1)})})
    assert current() == ["r3"] and wh.read("gold", "fact_review").count() == 4
    versions = {r.product_id: (r.is_current, r.valid_to) for r in wh.read("gold", "dim_product").collect()}
    assert versions == {"p": (False, dt.date(2012, 3, 1)), "q": (True, None)}
    assert loads.repair_product_history(wh) == 0
    loads.run_load(wh, run_time=day(3), batches={"review": rows_of(spark, "review", day(3), reviews[2])})
    assert current() == ["r2", "r3"]


def test_streamed_rows_are_published_once(spark, scratch_dir):
    wh, root = warehouse(spark, scratch_dir, "stream"), os.path.join(scratch_dir, "stream")
    review = {"customer_id": 1, "product_id": "p"}

    def arrive(*rows):
        for n, row in rows:
            rows_of(spark, "review", day(n), {**review, **row}).coalesce(1).write.mode("append").parquet(f"{root}/arrivals")

    def run(stop=None):
        stream = review_stream(spark, f"{root}/arrivals", schemas.raw_schema("review"))
        stream_into(wh, stream, "review", "reviews", f"{root}/progress", before_publish=stop)

    def stop_at(batch):
        def stop(number):
            if number == batch:
                raise RuntimeError("stopped for the test")
        return stop

    start = {"customer": rows_of(spark, "customer", day(0), {"id": 1}),
             "shadow_product": rows_of(spark, "shadow_product", day(0), {"id": "v", "product_id": "p"})}
    arrive((0, {"id": "a", "star_rating": "1"}), (1, {"id": "a", "star_rating": "2"}), (2, {"id": "b"}))
    with pytest.raises(Exception, match="stopped for the test"):
        run(stop_at(1))
    arrive((3, {"id": "c"}))
    run()
    assert sorted(r.id for r in wh.read("bronze", "review").collect()) == ["a", "a", "b", "c"]
    loads.run_load(wh, run_time=day(3), batches=start, rounds={"review": [day(3)]})
    arrive((4, {"id": "a", "star_rating": "5"}))
    run()
    loads.run_load(wh, run_time=day(5), rounds={"review": [day(5)]})
    facts = wh.read("gold", "fact_review").orderBy("review_key").collect()
    assert [(r.review_id, r.star_rating, r.is_current) for r in facts] == [("a", 2, False), ("b", 4, True), ("c", 4, True), ("a", 5, True)]


def test_runs_that_write_different_tables_publish_side_by_side(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir, "side")
    first, second, third = wh.begin(), wh.begin(), wh.begin()
    for run, table in ((first, "a"), (second, "b"), (third, "a")):
        run.append("marts", table, spark.range(2))
        run.mark(table, run.run_id)
    first.publish()
    assert second.publish() == 2 and set(wh.catalog()["marks"]) == {"a", "b"}
    with pytest.raises(PublishConflict, match="marts.a"):
        third.publish()
    assert wh.read("marts", "a").count() == wh.read("marts", "b").count() == 2


def test_orphaned_facts_are_refused(spark, scratch_dir):
    wh = warehouse(spark, scratch_dir, "orphans")
    loads.create_layers(wh)
    run = wh.begin()
    fact = spark.range(1).select(*(F.lit(1).cast(f.dataType).alias(f.name) if f.name.endswith("_key") else
                                   F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.GOLD["fact_review"]))
    run.append("gold", "fact_review", fact)
    with pytest.raises(RuntimeError, match="fact_review holds values of customer_key"):
        run.publish(loads.AUDITS)
    assert wh.read("gold", "fact_review").isEmpty()


def test_dimensions_can_be_read_after_any_load(spark, tiny, scratch_dir):
    landed = loads.landed_sources(spark, tiny)
    clean = {c: landed[raw] for c, raw in loads.CLEAN_FROM_RAW.items()}
    star = StarBuild(spark, {c: clean_batches(rows, c) for c, rows in clean.items()})
    middle = MONDAY + dt.timedelta(days=1)
    for name, source in (("dim_customer", "customer"), ("dim_location", "location"), ("dim_category", "category"), ("dim_product", "product")):
        path = os.path.join(scratch_dir, f"states-{name}")
        states.store_changes(star, name, path)
        until = clean_batches(clean[source].where(F.col("_ingested_at") <= F.lit(middle)), source)
        for load, expected in ((None, star.table(name)), (middle, StarBuild(spark, {source: until}).table(name))):
            got = states.dimension_after(spark, name, path, load)
            assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect())), (name, load)


def test_late_versions_are_slotted_into_place(spark):
    rows = [(1, "a", "2012-01-05", "2012-01-01", False), (2, "a", "2012-01-01", None, True), (3, "b", "2012-01-01", "2012-01-01", False),
            (4, "b", "2012-01-01", None, True), (5, "c", "2012-01-03", "2012-02-01", False)]
    dim = spark.createDataFrame(rows, "k int, id string, valid_from string, valid_to string, is_current boolean")
    repaired = history.repair_intervals(dim, "id", "k")
    assert {r.k: (r.valid_to, r.is_current) for r in repaired.collect()} == {
        1: (None, True), 2: ("2012-01-05", False), 3: ("2012-01-01", False), 4: (None, True), 5: ("2012-02-01", False)}
    assert repaired.exceptAll(history.repair_intervals(repaired, "id", "k")).isEmpty()


def test_differences_between_source_and_raw_rows(spark):
    raw = spark.createDataFrame([(1, "a", 1, False), (2, "b", 1, False), (2, "c", 2, False), (3, None, 1, False), (4, "d", 1, False), (5, "e", 2, True)],
                                "id int, v string, updated_at int, _is_deleted boolean").withColumn("_ingested_at", F.col("updated_at"))
    source = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (5, "e"), (6, None)], "id int, v string")
    assert {tuple(r) for r in differences(source, raw, ["id", "v"]).collect()} == {
        ("outdated", 2, "b"), ("deleted", 4, "d"), ("missing", 5, "e"), ("missing", 6, None)}


def test_ranges_find_their_keys(spark):
    ranges = spark.createDataFrame([(1, 5, "a"), (6, 6, "b"), (9, 40, "c")], "first long, last long, name string")
    found = keys.in_ranges(spark.range(45), "id", ranges, width=8).collect()
    assert {r.id: r.name for r in found} == {i: "a" for i in range(1, 6)} | {6: "b"} | {i: "c" for i in range(9, 41)}


def test_database_ranges_hold_similar_numbers_of_rows():
    days = [(dt.date(2012, 1, 1) + dt.timedelta(days=i), 1000 if i % 50 == 7 else 1 + i % 5) for i in range(400)]
    spans = even_ranges(days, 8)
    held = [sum(n for day, n in days if first <= day <= last) for first, last in spans]
    assert len(spans) == 8 and sum(held) == sum(n for _, n in days) and max(held) < 2 * min(held)
    assert even_ranges([(days[0][0], 5)], 8) == [(days[0][0],) * 2] and even_ranges([], 8) == []


def test_bounds_of_pending_changes(spark):
    source = spark.sql("SELECT date_add(DATE'2012-01-01', CAST(id AS INT)) AS updated_at FROM range(9)")
    bounds = lambda low, high: tuple(delta_bounds(source, F.lit(low), high).first())
    assert bounds(dt.date(2012, 1, 2), dt.date(2012, 1, 5)) == (dt.date(2012, 1, 3), dt.date(2012, 1, 5))
    assert bounds(dt.date(2012, 2, 1), dt.date(2012, 3, 1)) == (None, None)

"""Hand-worked cases for cleaning, numbering, merges and the calendar, on rows the tests build."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starling import schemas
from starling.functions.calendar import build_calendar
from starling.operators import history
from starling.operators.cleanse import clean_table
from starling.operators.keys import number_rows, prefix_sum

D = dt.date
TS = dt.datetime


def _shoppers(spark, rows):
    return spark.createDataFrame(rows, schemas.SOURCE["customer"])


def test_customer_cleaning(spark):
    base = (None, None, D(1990, 1, 1), "u", "p", D(2010, 1, 1), D(2010, 1, 1))
    rows = [
        (1, "Al", " M ", "a@x", *base[2:]),
        (2, None, "FEMALE", None, None, "u", "p", D(2010, 1, 1), D(2010, 1, 1)),
        (3, "Al", "x", "m", *base[2:]),
        (4, "Al", None, "m", *base[2:]),
        (5, "  ", "male", "m", *base[2:]),
        (None, "Zed", "m", "m", *base[2:]),
        (6, "Al", "f", "m", *base[2:]),
        (6, "Al", "f", "m", *base[2:]),
        (6, " Al", "f", "m", *base[2:]),
    ]
    out = {r.customer_id: r for r in clean_table(_shoppers(spark, rows), "customer").collect() if r.customer_id != 6}
    assert out[1].sex == "1" and out[2].sex == "2" and out[3].sex == "3" and out[4].sex == "3"
    assert out[2].name == "Unknown" and out[2].mail == "unknown@gmail.com" and out[2].birthdate == D(1900, 1, 1)
    assert out[5].name == ""
    assert None not in out
    sixes = [r for r in clean_table(_shoppers(spark, rows), "customer").collect() if r.customer_id == 6]
    assert len(sixes) == 2 and sixes[0] == sixes[1]


def test_review_rating_and_flag(spark):
    spellings = ["Five", "***", "2*", "1 star", "1 stars", "5.0", "9", None, " FOUR ", "★★★★★"]
    flags = ["Y", "Confirmed", "not verified", "maybe", None, "t", "yes", "N", "purchased", "1"]
    rows = [(f"R{i}", 1, "P", s, 1, 2, "US", v, "h", "b", D(2010, 1, 1), D(2010, 1, 2))
            for i, (s, v) in enumerate(zip(spellings, flags))]
    df = spark.createDataFrame(rows, schemas.SOURCE["review"])
    got = {r.review_id: (r.star_rating, r.verified_purchase) for r in clean_table(df, "review").collect()}
    assert got == {"R0": (5, True), "R1": (3, True), "R2": (2, False), "R3": (1, False), "R8": (4, True)}


def test_zip_and_category(spark):
    loc = spark.createDataFrame(
        [("L1", "s", "c", "st", 501, "US", None, None), ("L2", "s", "c", "st", 90210, "US", None, None),
         ("L3", "s", "c", "st", 1234567, "US", None, None), ("L4", "s", "c", "st", None, "US", None, None)],
        schemas.SOURCE["location"])
    assert {r.location_id: r.zipcode for r in clean_table(loc, "location").collect()} == {
        "L1": "000501", "L2": "090210", "L3": "123456"}
    cat = spark.createDataFrame([(1, " Toys ", None, None), (2, "toys", None, None), (3, None, None, None),
                                 (4, "Toys\t", None, None)], schemas.SOURCE["category"])
    assert {r.category_id: r.category_name for r in clean_table(cat, "category").collect()} == {
        1: "Toys", 2: "Other", 4: "Other"}


def test_numbering_matches_row_number_under_any_partitioning(spark):
    # Skewed keys: one value holds a third of the rows.
    rows = [(i % 5, f"k{(i * 7919) % 1000:04d}" if i % 3 else "k0500", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, k string, v int")
    expect = df.withColumn("e", F.row_number().over(Window.partitionBy("g").orderBy("k", "v")))
    for parts, buckets in ((1, 1), (7, 4), (13, 16)):
        got = number_rows(df.repartition(parts), ["k", "v"], "n", group="g", ranges=buckets)
        assert got.join(expect, ["g", "k", "v"]).where("n != e").count() == 0
        assert got.count() == 3000


def test_prefix_sum_is_running_total(spark):
    df = spark.createDataFrame([(i, (i * 37) % 11) for i in range(500)], "k int, x int")
    got = prefix_sum(df, ["k"], "x", "c", ranges=6).collect()
    total = 0
    for r in sorted(got, key=lambda r: r.k):
        total += r.x
        assert r.c == total


def test_scd1_upsert(spark):
    target = spark.createDataFrame([(1, 10, "a"), (2, 20, "b")], "sk bigint, bk int, value string")
    batch = spark.createDataFrame([(TS(2000, 1, 1), 20, None), (TS(2000, 1, 1), 30, "c")],
                                  "_load timestamp, bk int, value string")
    got = sorted(tuple(r)[:3] for r in history.scd1_merge(target, batch, "bk", "sk", ["value"]).collect())
    assert got == [(1, 10, "a"), (2, 20, None), (4, 30, "c")]


def test_scd2_merge(spark):
    target = spark.createDataFrame(
        [(1, "A", Decimal("10.00"), D(2000, 1, 1), None, True), (2, "B", Decimal("20.00"), D(2000, 1, 1), None, True)],
        "sk bigint, bk string, price decimal(10,2), valid_from date, valid_to date, is_current boolean")
    batch = spark.createDataFrame(
        [(TS(2000, 4, 1), "A", Decimal("11.00"), D(2000, 2, 1)), (TS(2000, 4, 1), "A", Decimal("12.00"), D(2000, 3, 1)),
         (TS(2000, 4, 1), "C", Decimal("30.00"), D(2000, 2, 15))],
        "_load timestamp, bk string, price decimal(10,2), ts date")
    got = sorted(tuple(r)[:6] for r in history.scd2_merge(target, batch, "bk", "sk", "ts", ["price"]).collect())
    assert got == [
        (1, "A", Decimal("10.00"), D(2000, 1, 1), D(2000, 2, 1), False),
        (2, "B", Decimal("20.00"), D(2000, 1, 1), None, True),
        (3, "A", Decimal("11.00"), D(2000, 2, 1), D(2000, 3, 1), False),
        (4, "A", Decimal("12.00"), D(2000, 3, 1), None, True),
        (5, "C", Decimal("30.00"), D(2000, 2, 15), None, True),
    ]


def test_fact_versioned_append(spark):
    target = spark.createDataFrame([(1, "R1", 3, True), (2, "R2", 4, True)],
                                   "sk bigint, bk string, rating int, is_current boolean")
    batch = spark.createDataFrame([(TS(2000, 1, 1), "R1", 5), (TS(2000, 1, 1), "R3", 2)],
                                  "_load timestamp, bk string, rating int")
    got = sorted(tuple(r) for r in history.fact_merge(target, batch, "bk", "sk", ["rating"]).collect())
    assert got == [(1, "R1", 3, False), (2, "R2", 4, True), (3, "R1", 5, True), (4, "R3", 2, True)]


def test_fact_rejects_two_rows_for_one_key(spark):
    target = spark.createDataFrame([], "sk bigint, bk string, rating int, is_current boolean")
    batch = spark.createDataFrame([(TS(2000, 1, 1), "R1", 5), (TS(2000, 1, 1), "R1", 4)],
                                  "_load timestamp, bk string, rating int")
    try:
        history.fact_merge(target, batch, "bk", "sk", ["rating"]).collect()
    except Exception as e:
        assert "two rows for one bk" in str(e)
    else:
        raise AssertionError("duplicate keys were accepted")


def test_calendar_rows(spark):
    cal = {r.date_key: r for r in build_calendar(spark, D(2000, 1, 1), D(2000, 1, 3)).collect()}
    assert [(k, cal[k].day_name, cal[k].day_of_week, cal[k].week_of_year, cal[k].is_weekend) for k in sorted(cal)] == [
        (20000101, "Saturday", 6, 52, True), (20000102, "Sunday", 7, 52, True), (20000103, "Monday", 1, 1, False)]
    ref = {r.date_key: r.is_weekend for r in build_calendar(spark, D(2000, 1, 1), D(2000, 1, 3), (1, 7)).collect()}
    assert ref == {20000101: False, 20000102: True, 20000103: True}


def test_latest_per_key_and_repair(spark):
    rows = [("A", D(2010, 1, 5), TS(2010, 1, 11), False), ("A", D(2010, 1, 3), TS(2010, 1, 18), False),
            ("A", None, TS(2010, 1, 25), True), ("B", D(2010, 1, 1), TS(2010, 1, 4), True)]
    df = spark.createDataFrame(rows, "id string, updated_at date, _ingested_at timestamp, _is_deleted boolean")
    latest = {r.id: r.updated_at for r in history.latest_per_key(df).collect()}
    assert latest == {"A": D(2010, 1, 5), "B": D(2010, 1, 1)}
    rep = sorted((r.id, r.valid_from, r.valid_to, r.is_current) for r in history.late_arrival_repair(df).collect())
    assert rep == [("A", D(2010, 1, 3), D(2010, 1, 5), False), ("A", D(2010, 1, 5), None, True),
                   ("B", D(2010, 1, 1), None, True)]

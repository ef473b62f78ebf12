"""Calendar (date dimension) built from built-in date functions.

The calendar is generated from two dates, so its size is bounded by the range, never by data:
2000-01-01 .. 2015-01-01 is 5,480 rows. That bound is what makes it safe to broadcast in lookups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default range of the review warehouse's calendar (both ends included).
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2015, 1, 1)

# ISO weekday numbers counted as weekend: Saturday and Sunday.
WEEKEND_DAYS = (6, 7)


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, name: str = "full_date") -> DataFrame:
    """One row per day from start to end, both included. A reversed range is an error."""
    if end < start:
        raise ValueError(f"calendar end {end} is before start {start}")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("interval 1 day"))).alias(name))


def date_key(d: Column) -> Column:
    """Date -> BIGINT yyyyMMdd."""
    return F.date_format(d, "yyyyMMdd").cast("long")


def iso_weekday(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def week_start(d: Column) -> Column:
    """The Monday on or before the day."""
    return F.date_sub(d, F.weekday(d))


def calendar_columns(d: Column, weekend_days=WEEKEND_DAYS) -> list[Column]:
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.year(d).alias("year"),
        iso_weekday(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).alias("week_of_year"),
        iso_weekday(d).isin(*weekend_days).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    ]


def build_calendar(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
                   weekend_days=WEEKEND_DAYS) -> DataFrame:
    """The 13-column date dimension for an inclusive range."""
    return date_spine(spark, start, end).select(*calendar_columns(F.col("full_date"), weekend_days))


def add_missing_days(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Days of `new` not yet in `existing`, so appending a range twice never duplicates a day."""
    return new.join(existing.select("date_key"), "date_key", "left_anti")

"""Landing source rows in the raw layer: change-date cursors, audit columns and database scans.

A run lands the source rows changed since the newest change date already landed (the
watermark) up to the run date, stamped with the run time, one batch id and a deletion flag.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.schemas import AUDIT_COLUMNS

# Watermark used when nothing has been landed yet.
WATERMARK_FLOOR = dt.date(1999, 1, 1)
# Database reads: parallel ranges of the change date and rows per round trip.
JDBC_RANGES = 8
JDBC_FETCH_SIZE = 10000


def high_watermark(landed: DataFrame, column: str = "updated_at", floor: dt.date = WATERMARK_FLOOR) -> Column:
    """Greatest non-NULL change date already landed, or `floor` when none (a scalar subquery)."""
    return landed.agg(F.coalesce(F.max(column), F.lit(floor))).scalar()


def delta_bounds(source: DataFrame, low, high, column: str = "updated_at") -> DataFrame:
    """Least and greatest change date of the rows pending in (low, high]; NULLs mean nothing is new."""
    return (source.where((F.col(column) > low) & (F.col(column) <= F.lit(high)))
            .agg(F.min(column).alias("low"), F.max(column).alias("high")))


def changed_rows(source: DataFrame, watermark, run_date: dt.date, column: str = "updated_at") -> DataFrame:
    """Rows with watermark < change date <= run date (as days); NULL dates never qualify."""
    day = F.to_date(F.col(column))
    wm = watermark if isinstance(watermark, Column) else F.lit(watermark)
    return source.where((day > wm) & (day <= F.lit(run_date)))


def stamp(batch: DataFrame, run_time: dt.datetime, batch_id: str) -> DataFrame:
    """Append the audit columns: the run's time, its batch id and _is_deleted = false."""
    return batch.select(*[c for c in batch.columns if c not in AUDIT_COLUMNS],
                        F.lit(run_time).cast("timestamp").alias("_ingested_at"),
                        F.lit(batch_id).alias("_batch_id"), F.lit(False).alias("_is_deleted"))


def source_rows(landed: DataFrame) -> DataFrame:
    """A landed table's source columns (audit columns removed)."""
    return landed.select(*[c for c in landed.columns if c not in AUDIT_COLUMNS])


def incremental_extract(source: DataFrame, landed: DataFrame, run_date: dt.date, run_time: dt.datetime,
                        batch_id: str, column: str = "updated_at") -> DataFrame:
    """The stamped batch a run lands: source rows newer than the landed watermark, up to run_date."""
    return stamp(changed_rows(source, high_watermark(landed, column), run_date, column), run_time, batch_id)


def full_reload(source: DataFrame, run_time: dt.datetime, batch_id: str) -> DataFrame:
    """Every source row, no date filter, stamped for the run; it replaces the previous full copy."""
    return stamp(source, run_time, batch_id)


def even_ranges(counts: Sequence[tuple[dt.date, int]], ranges: int) -> list[tuple[dt.date, dt.date]]:
    """First and last day of up to `ranges` spans with about equally many rows, from (day, rows) in order of days."""
    total, done, spans = sum(n for _, n in counts), 0, []
    for day, n in counts:
        # A day belongs to the span in which the middle of its rows falls.
        span = (2 * done + n) * ranges // (2 * total)
        if spans and spans[-1][0] == span:
            spans[-1][2] = day
        else:
            spans.append([span, day, day])
        done += n
    return [(first, last) for _, first, last in spans]


def jdbc_changed_rows(spark: SparkSession, url: str, table: str, low: dt.date, high: dt.date,
                      column: str = "updated_at", ranges: int = JDBC_RANGES, fetch_size: int = JDBC_FETCH_SIZE,
                      properties: Mapping[str, str] | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with low < column (a date) <= high read from a database in parallel ranges of `column`.

    The database first counts the pending rows of each day, so that all ranges hold about as many rows, however
    unevenly the changes fall. Each range is a query of its own.
    """
    day = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier(column)
    pending = f"{day} > '{low}' AND {day} <= '{high}'"
    reader = spark.read.format("jdbc").options(**(properties or {})).option("url", url)
    counted = reader.option("query", f"SELECT {day}, COUNT(*) AS row_count FROM {table} WHERE {pending} GROUP BY {day}").load()
    spans = even_ranges(sorted(map(tuple, counted.collect())), ranges)  # one row per day
    predicates = [f"{day} >= '{first}' AND {day} <= '{last}'" for first, last in spans] or [pending]
    df = spark.read.jdbc(url, table, predicates=predicates, properties={**(properties or {}), "fetchsize": str(fetch_size)})
    return df.select(*columns) if columns else df

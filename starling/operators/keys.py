"""Surrogate keys and running totals without a global window.

A global `row_number()` moves every row to one task. Here rows are range-partitioned over the whole
sort order, sorted inside each range and stored once; a row's number is its place in its range plus
the row counts of earlier ranges. Rows that share leading values still spread over ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import store

# monotonically_increasing_id() holds the partition above this bit and the row's place below it.
_PLACE_BITS = 33


def _in_order(df: DataFrame, by: Sequence[str | Column], ranges: int | None) -> DataFrame:
    """`df` stored once, with `_place` increasing in the order `by` and `_range` naming its range."""
    ranged = df.repartitionByRange(ranges, *by) if ranges else df.repartitionByRange(*by)
    placed = ranged.sortWithinPartitions(*by).withColumn("_place", F.monotonically_increasing_id())
    return store(placed, "ordered").withColumn("_range", F.shiftright("_place", _PLACE_BITS))


def _with_earlier(placed: DataFrame, keys: Sequence[str], amount: Column) -> DataFrame:
    """Add `_earlier`, the `amount` of the group's earlier ranges, and `_start`, its first place in this range.

    A range holds neighbouring groups, so there are at most (groups + ranges) totals to broadcast.
    """
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*keys, "_range").agg(amount.alias("_total"), F.min("_place").alias("_start"))
    earlier = totals.select(*keys, "_range", "_start", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_earlier"))
    return placed.join(F.broadcast(earlier), [*keys, "_range"])


def number_rows(df: DataFrame, order: Sequence[str | Column], out: str, group: str | None = None,
                ranges: int | None = None) -> DataFrame:
    """Add `out` = 1..n in `order` within each `group` (or over all rows).

    Ties in `order` are numbered arbitrarily, once: the numbered rows are stored.
    """
    keys = [group] if group else []
    placed = _with_earlier(_in_order(df, [*keys, *order], ranges), keys, F.count(F.lit(1)))
    number = F.col("_earlier") + F.col("_place") - F.col("_start") + 1
    return placed.select(*df.columns, number.cast("long").alias(out))


def prefix_sum(df: DataFrame, order: Sequence[str | Column], value: str, out: str, group: str | None = None,
               ranges: int | None = None) -> DataFrame:
    """Add `out` = running total of the whole-number column `value` (inclusive) in `order`, within each `group`."""
    keys = [group] if group else []
    placed = _with_earlier(_in_order(df, [*keys, *order], ranges), keys, F.sum(value))
    inside = F.sum(value).over(Window.partitionBy(*keys, "_range").orderBy("_place"))
    return placed.select(*df.columns, (F.col("_earlier") + inside).cast("long").alias(out))


def running_offsets(per_group: DataFrame, group: str, amount: str, base: Column | int = 0,
                    out: str = "_offset") -> DataFrame:
    """For a small table of (group, amount), the base plus the sum of amounts of earlier groups.

    per_group has one row per load, so its size is bounded by the number of loads, not by data.
    """
    w = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    base_col = base if isinstance(base, Column) else F.lit(base)
    return per_group.select(group, (base_col + F.coalesce(F.sum(amount).over(w), F.lit(0))).cast("long").alias(out))


def max_key(target: DataFrame, sk: str) -> DataFrame:
    """One-row DataFrame with the largest key of the target, 0 when it is empty."""
    return target.agg(F.coalesce(F.max(sk), F.lit(0)).cast("long").alias("_max_sk"))


def raise_on_duplicates(df: DataFrame, keys: Sequence[str], message: str) -> DataFrame:
    """Fail the job (lazily, inside the plan) when two rows share `keys`."""
    w = Window.partitionBy(*keys)
    cnt = F.count(F.lit(1)).over(w)
    first_key = F.col(keys[-1]).cast("string")
    return (df.withColumn("_dup_n", cnt)
            .where(F.when(F.col("_dup_n") > 1,
                          F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(first_key, F.lit("NULL")))))
                   .otherwise(F.lit(True)))
            .drop("_dup_n"))


def in_ranges(df: DataFrame, key: str, ranges: DataFrame, width: int = 2**16) -> DataFrame:
    """Add the columns of the row of `ranges` whose whole numbers `first` to `last` include `key`; ranges don't overlap.

    Both sides are joined by blocks of `width` numbers, so no row is compared with all ranges.
    """
    blocks = F.sequence(F.floor(F.col("first") / width), F.floor(F.col("last") / width))
    cut = ranges.withColumn("_block", F.explode(blocks))
    found = df.withColumn("_block", F.floor(F.col(key) / width)).join(cut, "_block")
    return found.where(F.col(key).between(F.col("first"), F.col("last"))).drop("_block", "first", "last")

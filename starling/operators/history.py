"""Merges that maintain history: type 1 and type 2 dimensions, the versioned fact, and change logs.

Each merge takes the current target and a batch of one *or more* loads (a column holding the load
time) and returns the new target. The result equals applying the loads one at a time in load-time
order, which is what a weekly run does with a single load; a catch-up or backfill run passes many
loads and still needs only a few shuffles, never one pass per load.

Merged tables carry lineage columns used for point-in-time key lookups:
  _since              load that first inserted the business key or, in type 2, the row (NULL: before these loads)
  _cur_from, _cur_to  type 2: loads during which the row was the current version ([from, to));
                      _cur_from NULL means the row was never current after any of these loads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.keys import max_key, number_rows, raise_on_duplicates, running_offsets

LOAD = "_load"
SINCE = "_since"
CUR_FROM, CUR_TO = "_cur_from", "_cur_to"
# Lower bound used as "current since before any load" for rows of an existing target.
EARLIEST = "1900-01-01 00:00:00"


def _col_or_null(df: DataFrame, name: str, dtype: str = "timestamp") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype).alias(name)


def scd1_merge(target: DataFrame, batch: DataFrame, bk: str, sk: str, values: Sequence[str],
               load: str = LOAD) -> DataFrame:
    """Type 1 upsert of one or more loads.

    Per load, rows are numbered in bk order from one more than the largest key so far.
    A bk already present keeps its key and takes every batch value, NULLs included; its number is
    spent. New bks are inserted with their numbers. Nothing is deleted. Two rows for one bk in one
    load fail the job. Output: sk, bk, *values, _since.
    """
    values = list(values)
    w = Window.partitionBy(bk)
    b = batch.select(load, bk, *values, F.min(load).over(w).alias("_first"), F.max(load).over(w).alias("_last"))
    b = raise_on_duplicates(b, [bk, load], f"scd1_merge: two rows for one {bk} in one load")
    nb = number_rows(b, [bk], "_r", group=load)

    tkeys = target.select(bk, F.col(sk).alias("_tsk"), _col_or_null(target, SINCE).alias("_tsince"))
    inserts = nb.where(F.col(load) == F.col("_first")).join(tkeys.select(bk), bk, "left_anti")
    spent = inserts.groupBy(load).agg(F.max("_r").alias("_m"))
    per_load = nb.select(load).distinct().join(spent, load, "left").fillna(0, ["_m"])
    offsets = running_offsets(per_load, load, "_m", base=max_key(target, sk).scalar())
    # offsets: one row per load, bounded by the number of loads.
    new_keys = inserts.join(F.broadcast(offsets), load).select(
        bk, (F.col("_offset") + F.col("_r")).alias("_nsk"), F.col(load).alias("_nsince"))

    latest = nb.where(F.col(load) == F.col("_last")).select(bk, *values)
    changed = (latest.join(tkeys, bk, "left").join(new_keys, bk, "left")
               .select(F.coalesce("_tsk", "_nsk").cast("long").alias(sk), bk, *values,
                       F.when(F.col("_tsk").isNotNull(), F.col("_tsince")).otherwise(F.col("_nsince")).alias(SINCE)))
    kept = target.join(latest.select(bk), bk, "left_anti").select(
        F.col(sk).cast("long"), bk, *values, _col_or_null(target, SINCE))
    return kept.unionByName(changed)


def scd2_merge(target: DataFrame, batch: DataFrame, bk: str, sk: str, ts: str, values: Sequence[str],
               order_extra: Sequence[str] = (), load: str = LOAD, ended: DataFrame | None = None) -> DataFrame:
    """Type 2 merge of one or more loads.

    Per load, rows are numbered in (bk, ts, values, order_extra) order from one more than the
    largest key so far, and every row is appended with valid_from = ts. A row's valid_to is the ts
    of the next row of its bk in that order, which for a load's last row is the earliest ts of the
    next load holding the bk; the current target row of a bk is closed by the earliest ts of the
    first load holding it. Only rows with no next row are current. Late versions may close a row
    with valid_to before valid_from; that is kept. `ended` (load, bk, ts) holds deletions at the source: each
    closes the version that is current after its load at ts, without a successor. Output: sk, bk, *values, valid_from, valid_to,
    is_current, _since, _cur_from, _cur_to.
    """
    values, order_extra = list(values), list(order_extra)
    nb = number_rows(batch.select(load, bk, ts, *values, *order_extra), [bk, ts, *values, *order_extra], "_r",
                     group=load)
    per_load = nb.groupBy(load).agg(F.count(F.lit(1)).alias("_n"))
    offsets = running_offsets(per_load, load, "_n", base=max_key(target, sk).scalar())
    new = nb.join(F.broadcast(offsets), load).select(
        (F.col("_offset") + F.col("_r")).cast("long").alias(sk), bk, *values,
        F.col(ts).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"), F.col(load).alias("_ord_load"))

    current = target.where(F.col("is_current")).select(
        F.col(sk).cast("long"), bk, *values, "valid_from", "valid_to",
        F.lit(None).cast(batch.schema[load].dataType).alias("_ord_load"))
    closed = target.where(~F.col("is_current")).select(
        F.col(sk).cast("long"), bk, *values, "valid_from", "valid_to", F.lit(False).alias("is_current"),
        *(F.lit(None).cast("timestamp").alias(c) for c in (SINCE, CUR_FROM, CUR_TO)))

    if ended is not None:
        new = new.unionByName(ended.select(bk, F.col(ts).alias("valid_from"), F.col(load).alias("_ord_load")), allowMissingColumns=True)
    w = Window.partitionBy(bk).orderBy(F.col("_ord_load").asc_nulls_first(), F.col(sk).asc_nulls_last())
    has_next = F.lead(F.lit(1)).over(w).isNotNull()
    next_load = F.lead("_ord_load").over(w)
    moving = current.unionByName(new).select(
        "*", has_next.alias("_has_next"), F.lead("valid_from").over(w).alias("_next_ts"), next_load.alias("_next_load"))
    current_after_load = ~F.col("_has_next") | ~F.col("_next_load").eqNullSafe(F.col("_ord_load"))
    merged = moving.select(
        sk, bk, *values, "valid_from",
        F.when(F.col("_has_next"), F.col("_next_ts")).otherwise(F.col("valid_to")).alias("valid_to"),
        (~F.col("_has_next")).alias("is_current"), F.col("_ord_load").cast("timestamp").alias(SINCE),
        F.when(current_after_load, F.coalesce(F.col("_ord_load").cast("timestamp"), F.lit(EARLIEST).cast("timestamp"))).alias(CUR_FROM),
        F.when(current_after_load, F.col("_next_load").cast("timestamp")).alias(CUR_TO))
    return closed.unionByName(merged.where(F.col(sk).isNotNull()))


def fact_merge(target: DataFrame, batch: DataFrame, bk: str, sk: str, values: Sequence[str], load: str = LOAD,
               base_key: Column | None = None, ended: Sequence[DataFrame] = ()) -> DataFrame:
    """Versioned append of one or more loads.

    Per load, rows are numbered in bk order from one more than the largest key so far
    and appended; a row is current only if no later load holds its bk, and target rows whose bk is
    in the batch stop being current. Two rows for one bk in one load fail the job. `base_key`
    (default: the target's largest key) lets a caller merge into part of a larger table. Each table of `ended`
    (load, and bk or one of the values) holds deletions: rows loaded until then stop being current.
    Output: sk, bk, *values, is_current.
    """
    values = list(values)
    b = batch.select(load, bk, *values).withColumn("_last", F.max(load).over(Window.partitionBy(bk)))
    b = raise_on_duplicates(b, [bk, load], f"fact_merge: two rows for one {bk} in one load")
    nb = number_rows(b, [bk], "_r", group=load)
    per_load = nb.groupBy(load).agg(F.count(F.lit(1)).alias("_n"))
    base = base_key if base_key is not None else max_key(target, sk).scalar()
    offsets = running_offsets(per_load, load, "_n", base=base)
    new = nb.join(F.broadcast(offsets), load).select(
        (F.col("_offset") + F.col("_r")).cast("long").alias(sk), bk, *values,
        (F.col(load) == F.col("_last")).alias("is_current"), load)
    hits = batch.select(bk).distinct().withColumn("_hit", F.lit(True))
    old = target.join(hits, bk, "left").select(
        F.col(sk).cast("long"), bk, *values, (F.col("is_current") & F.col("_hit").isNull()).alias("is_current"),
        F.lit(None).cast(batch.schema[load].dataType).alias(load))
    merged = old.unionByName(new)
    for deletions in ended:
        key = next(c for c in deletions.columns if c != load)
        merged = merged.join(deletions.groupBy(key).agg(F.max(load).alias("_end")), key, "left")
        outlived = F.col("_end").isNull() | F.coalesce(F.col("_end") < F.col(load), F.lit(False))
        merged = merged.withColumn("is_current", F.col("is_current") & outlived).drop("_end")
    return merged.select(sk, bk, *values, "is_current")


def latest_per_key(df: DataFrame, key: str | list[str] = "id", ts: str = "updated_at",
                   tiebreak: Sequence[str] = ("_ingested_at",)) -> DataFrame:
    """The newest change per key: greatest ts (NULL lowest), then latest tiebreak columns.

    Spark plans the rank-1 filter as a group limit before the shuffle, so each task forwards at
    most one row per key.
    """
    w = Window.partitionBy(key).orderBy(F.col(ts).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in tiebreak])
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def live_state(df: DataFrame, key: str = "id") -> DataFrame:
    """Latest state of a landed table: the newest change per key, without deleted keys."""
    return latest_per_key(df, key).where(~F.col("_is_deleted"))


def late_arrival_repair(df: DataFrame, key: str = "id", ts: str = "updated_at",
                        arrival: str = "_ingested_at") -> DataFrame:
    """Version history ordered by change date whatever the arrival order.

    A version is one (key, ts); among rows sharing it, the one that arrived last wins. valid_to is
    the next version's ts, and only the last version is current, so intervals meet exactly.
    """
    dated = df.where(F.col(ts).isNotNull())
    w_pick = Window.partitionBy(key, ts).orderBy(F.col(arrival).desc())
    versions = dated.withColumn("_rk", F.row_number().over(w_pick)).where(F.col("_rk") == 1).drop("_rk")
    w = Window.partitionBy(key).orderBy(ts)
    nxt = F.lead(ts).over(w)
    return versions.withColumn("valid_to", nxt).withColumn("is_current", nxt.isNull()) \
        .withColumnRenamed(ts, "valid_from")


def repair_intervals(dimension: DataFrame, bk: str, sk: str) -> DataFrame:
    """A type 2 dimension whose versions follow each other by valid_from, whatever order they arrived in.

    Each version ends where the next begins, and the last is current; versions of one day follow by key. Of a
    deleted key, which has no current version, the last ends on the day of the deletion: that of its newest key.
    All other columns, keys included, stay.
    """
    versions = Window.partitionBy(bk)
    following = F.lead("valid_from").over(versions.orderBy("valid_from", sk))
    deleted_on = F.when(~F.bool_or("is_current").over(versions), F.max_by("valid_to", sk).over(versions))
    return dimension.withColumns({"valid_to": F.coalesce(following, deleted_on),
                                  "is_current": following.isNull() & F.bool_or("is_current").over(versions)}).select(dimension.columns)


def cdc_apply(target: DataFrame, log: DataFrame, key: str, columns: Sequence[str],
              deleted: str = "_is_deleted") -> DataFrame:
    """Apply a change log to a table keyed by `key`.

    The winning log row per key (latest_per_key) deletes the key when flagged deleted, otherwise
    replaces or inserts it, whatever its change date. Keys absent from the log keep their rows.
    """
    winners = latest_per_key(log, key)
    untouched = target.join(winners.select(key), key, "left_anti")
    upserts = winners.where(~F.col(deleted))
    return untouched.select(*columns).unionByName(upserts.select(*columns))

"""Streaming jobs over a small stream the test builds: one file per load, with late, repeated and
undated rows; results are compared with a plain model of the same rules."""

import datetime as dt
import os
from collections import defaultdict

import pytest

from starling.streaming import reviews as streams

D = dt.date
SCHEMA = "id string, updated_at date, _ingested_at timestamp, _is_deleted boolean"

# Loads in arrival order; each row is (id, updated_at).
LOADS = [
    [("a", D(2012, 1, 2)), ("b", D(2012, 1, 3)), ("b", D(2012, 1, 3))],
    [("c", D(2012, 2, 1)), ("a", D(2012, 1, 20)), ("d", None)],
    [("e", D(2012, 1, 16)), ("f", D(2012, 1, 17)), ("a", D(2012, 1, 2))],
    [("g", D(2012, 3, 5)), ("h", D(2012, 2, 13)), ("i", D(2012, 2, 20)), ("d", None)],
    [("b", D(2012, 1, 4)), ("j", D(2012, 2, 27)), ("k", D(2012, 2, 19))],
]


@pytest.fixture(scope="module")
def inbox(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "inbox")
    os.makedirs(folder)
    for i, rows in enumerate(LOADS):
        t = dt.datetime(2012, 3, 1) + dt.timedelta(days=7 * i)
        df = spark.createDataFrame([(k, u, t, False) for k, u in rows], SCHEMA).coalesce(1)
        tmp = os.path.join(scratch_dir, f"part-{i}")
        df.write.parquet(tmp)
        part = next(f for f in os.listdir(tmp) if f.endswith(".parquet"))
        target = os.path.join(folder, f"load-{i:03d}.parquet")
        os.replace(os.path.join(tmp, part), target)
        os.utime(target, (1_000_000 + i, 1_000_000 + i))
    return folder


def _stream(spark, inbox):
    return streams.review_stream(spark, inbox, spark.createDataFrame([], SCHEMA).schema)


def weekly_model():
    kept, mark = [], None
    for rows in LOADS:
        for k, u in rows:
            if u is None:
                continue
            week = u - dt.timedelta(days=u.weekday())
            if mark is None or week + dt.timedelta(days=7) > mark:
                kept.append((week, k))
        dated = [u for _, u in rows if u is not None]
        if dated:
            newest = max(dated) - dt.timedelta(days=14)
            mark = newest if mark is None else max(mark, newest)
    out = defaultdict(list)
    for week, k in kept:
        out[week].append(k)
    return {w: (len(ks), len(set(ks))) for w, ks in out.items()}


def test_weekly_counts_follow_lateness_rule(spark, inbox, scratch_dir):
    table, ckpt = os.path.join(scratch_dir, "weeks"), os.path.join(scratch_dir, "weeks-ckpt")
    streams.upsert_groups(streams.weekly_change_counts(_stream(spark, inbox)), table, ckpt)
    got = {r.week_start: (r.review_rows, r.distinct_reviews)
           for r in streams.weekly_totals(streams.latest_groups(spark, table)).collect()}
    assert got == weekly_model()


def test_ingest_keeps_every_row_once(spark, inbox, scratch_dir):
    table, ckpt = os.path.join(scratch_dir, "raw"), os.path.join(scratch_dir, "raw-ckpt")
    streams.ingest(_stream(spark, inbox), table, ckpt)
    streams.ingest(_stream(spark, inbox), table, ckpt)
    got = sorted(((r.id, r.updated_at) for r in spark.read.parquet(table).collect()), key=repr)
    assert got == sorted([(k, u) for rows in LOADS for k, u in rows], key=repr)


def test_upsert_keeps_newest_change(spark, inbox, scratch_dir):
    table, ckpt = os.path.join(scratch_dir, "latest"), os.path.join(scratch_dir, "latest-ckpt")
    streams.upsert_latest(_stream(spark, inbox), table, ckpt)
    got = {r.id: r.updated_at for r in streams.read_latest(spark, table).collect()}
    best = {}
    for rows in LOADS:
        for k, u in rows:
            if k not in best or (u is not None and (best[k] is None or u >= best[k])):
                best[k] = u
    assert got == best


def test_dedup_keeps_first_arrival(spark, inbox, scratch_dir):
    table, ckpt = os.path.join(scratch_dir, "kept"), os.path.join(scratch_dir, "kept-ckpt")
    streams.ingest(streams.drop_seen(_stream(spark, inbox)), table, ckpt)
    got = sorted(((r.id, r.updated_at) for r in spark.read.parquet(table).collect()), key=repr)
    seen, want = set(), []
    for rows in LOADS:
        for k, u in rows:
            if u is None:
                want.append((k, u))
            elif (k, u) not in seen:
                seen.add((k, u))
                want.append((k, u))
    assert got == sorted(want, key=repr)


def _state_partitions(checkpoint):
    return sum(name.isdigit() for name in os.listdir(os.path.join(checkpoint, "state", "0")))


def test_dedup_state_has_few_partitions_whatever_the_session_shuffles_by(spark, inbox, scratch_dir):
    ckpt, shuffled = os.path.join(scratch_dir, "few-ckpt"), spark.conf.get("spark.sql.shuffle.partitions")
    assert int(shuffled) > streams.STATE_PARTITIONS
    streams.ingest(streams.drop_seen(_stream(spark, inbox)), os.path.join(scratch_dir, "few"), ckpt)
    assert _state_partitions(ckpt) == streams.STATE_PARTITIONS
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffled


def test_weekly_state_has_few_partitions_on_disk(spark, inbox, scratch_dir):
    ckpt = os.path.join(scratch_dir, "few-weeks-ckpt")
    streams.upsert_groups(streams.weekly_change_counts(_stream(spark, inbox)), os.path.join(scratch_dir, "few-weeks"), ckpt)
    assert _state_partitions(ckpt) == streams.STATE_PARTITIONS
    with open(os.path.join(ckpt, "offsets", "0")) as offsets:
        assert streams.ROCKSDB in offsets.read()

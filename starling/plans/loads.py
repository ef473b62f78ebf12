"""Scheduled loads: land, clean, merge and publish, all or nothing.

A load has three stages over a `Warehouse`:

  land   - append the run's new source rows to the raw layer. Either by change-date cursor from a
           source (`extract`: rows with watermark < updated_at <= run date), or by replaying rows
           already landed elsewhere (`replay`: rows whose load time is after the published cursor
           and not after the run time).
  clean  - replace each clean table with the cleaned form of its new raw rows.
  merge  - merge the cleaned rows into the star schema (dimensions, bridges, then the fact).

Nothing is visible until `publish`; a failure discards the run's staged folders and leaves the
published tables and cursors as they were. A source with no new rows leaves its clean and star
tables untouched. Loads may come late, out of order or a second time: each layer records which raw
folders it has taken in, and loads count in the order of their times. A replay run may cover several loads at once (catch-up): the merges apply them
in load-time order, so the result equals running the loads one by one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling import schemas
from starling.functions.calendar import CALENDAR_END, CALENDAR_START, add_missing_days, build_calendar
from starling.operators.cleanse import SPECS, cleanse
from starling.operators import history
from starling.operators.history import LOAD
from starling.operators.keys import in_ranges, max_key, running_offsets
from starling.plans import reports
from starling.plans.star import FACT_VALUES, GOLD_INPUT, GOLD_ORDER, LOOKUPS, StarBuild
from starling.session import materialize
from starling.plans.warehouse import Run, Warehouse
from starling.sources.landing import WATERMARK_FLOOR, incremental_extract, jdbc_changed_rows, stamp
from starling.sources.reconcile import differences

# Clean table -> raw (source) table it is cleaned from.
CLEAN_FROM_RAW = {
    "customer": "customer", "location": "location", "customer_location": "customer_location",
    "product": "shadow_product", "category": "category", "product_category": "product_category",
    "review": "review",
}
# Layer and name of the stored monthly category summary.
MONTHLY_SUMMARY = ("marts", "monthly_category_ratings")
# Layer and name of the log of dimension keys looked up, one row per linking table and load.
LOOKUP_LOG = ("audit", "lookups")


@dataclass
class LoadResult:
    run_id: str
    new_rows: dict[str, int] = field(default_factory=dict)
    version: int | None = None
    written: list[str] = field(default_factory=list)
    fact_years: list[int] = field(default_factory=list)
    # Star table -> cleaned rows left out because a dimension key was missing.
    dropped: dict[str, int] = field(default_factory=dict)

    def skipped(self, raw_table: str) -> bool:
        return self.new_rows.get(raw_table, 0) == 0


def create_layers(wh: Warehouse) -> int:
    """Bootstrap: the raw, clean and star tables as empty typed tables, leaving existing ones alone."""
    run = wh.begin()
    for layer, tables in schemas.LAYERS.items():
        for name, schema in tables.items():
            run.create_empty(layer, name, schema)
    if not run.staged:
        return wh.version()
    return run.publish()


def _raw_batches_extract(run: Run, sources: Mapping[str, DataFrame], run_date: dt.date, run_time: dt.datetime,
                         batch_ids: Mapping[str, str]) -> dict[str, DataFrame]:
    out = {}
    for raw, src in sources.items():
        out[raw] = incremental_extract(src, run.read("bronze", raw), run_date, run_time, batch_ids[raw])
    return out


def raw_batches_replay(run: Run, landed: Mapping[str, DataFrame], upto: dt.datetime) -> dict[str, DataFrame]:
    """Rows landed elsewhere after the run's cursors and up to `upto`, to which the cursors move."""
    out = {}
    for raw, df in landed.items():
        cursor = run.marks.get(f"cursor.{raw}")
        cond = F.col("_ingested_at") <= F.lit(upto)
        if cursor is not None:
            cond = cond & (F.col("_ingested_at") > F.lit(dt.datetime.fromisoformat(str(cursor))))
        out[raw] = df.where(cond)
        run.mark(f"cursor.{raw}", upto.isoformat())
    return out


# The folders that runs added to a raw table, each with the first and last load time in it (microseconds).
Folders = dict[str, list[int]]


def _loads_of(run: Run, raw: str) -> Folders:
    return run.marks.get(f"loads.{raw}", {})


def _load_times(rows: DataFrame) -> DataFrame:
    return rows.agg(F.count("*").alias("rows"), F.unix_micros(F.min("_ingested_at")).alias("first"),
                    F.unix_micros(F.max("_ingested_at")).alias("last"))


def _raw_rows(run: Run, raw: str, folders: Iterable[str]) -> DataFrame:
    return schemas.in_declared_types(run.read("bronze", raw, folders=folders), schemas.raw_schema(raw))


def stage_raw(run: Run, batches: Mapping[str, DataFrame], result: LoadResult) -> None:
    """Append the new rows of every source to the raw layer; sources without any are left alone."""
    for table, batch in batches.items():
        if batch.isEmpty():
            result.new_rows[table] = 0
            continue
        path = run.append("bronze", table, batch)
        result.written.append(f"bronze.{table}")
        landed = _load_times(run.read("bronze", table, folders=[path])).first()
        result.new_rows[table] = landed.rows
        run.mark(f"loads.{table}", {**_loads_of(run, table), path: [landed.first, landed.last]})


def stage_clean(run: Run, result: LoadResult) -> None:
    """Replace each clean table by the cleaned rows of its newest load, if it does not hold them yet.

    A load that comes late but is older than others changes nothing here.
    """
    for clean, raw in CLEAN_FROM_RAW.items():
        loads = _loads_of(run, raw)
        newest = max((last for _, last in loads.values()), default=None)
        held = [newest, sorted(path for path, (_, last) in loads.items() if last == newest)]
        if held == run.marks.get(f"clean.{clean}", [None, []]):
            continue
        if newest is None:
            run.clear("silver", clean, schemas.SILVER[clean])
        else:
            rows = _raw_rows(run, raw, held[1]).where(F.col("_ingested_at") == F.timestamp_micros(F.lit(newest)))
            run.replace("silver", clean, schemas.conform(cleanse(rows, SPECS[clean]), schemas.SILVER[clean]))
        run.mark(f"clean.{clean}", held)
        result.written.append(f"silver.{clean}")


def _as_loads(run: Run, raw: str, rows: DataFrame) -> DataFrame:
    """Raw rows with the time of the load they count for.

    That is their own, unless the table is streamed: then rows that arrived between two scheduled runs form one
    load of the later run, with only the newest change of each id.
    """
    rounds = run.marks.get(f"rounds.{raw}")
    if not rounds:
        return rows.withColumn(LOAD, F.col("_ingested_at"))
    times = F.array(*(F.timestamp_micros(F.lit(t)) for t in rounds))  # one entry per scheduled run
    taken = rows.withColumn(LOAD, F.array_min(F.filter(times, lambda t: t >= F.col("_ingested_at"))))
    return history.latest_per_key(taken, ["id", LOAD])


def _cleaned_loads(run: Run, clean: str, raw: str, folders: Sequence[str]) -> DataFrame:
    """The cleaned rows of raw folders, each with the time of its load.

    What is cleaned here is kept, so that merging a load again, after a late or withdrawn one, does not clean it again.
    Copies are removed within a load, so a load whose rows lie in several folders is cleaned as a whole.
    """
    times, kept = _loads_of(run, raw), dict(run.marks.get(f"cleaned.{clean}", {}))
    left, used = set(folders), []
    for path, (held, _) in sorted(kept.items(), key=lambda entry: -len(entry[1][0])):
        others = set(folders) - set(held)
        if set(held) <= left and all(times[a][1] < times[b][0] or times[b][1] < times[a][0] for a in held for b in others):
            used.append(path)
            left -= set(held)
    if left:
        rows = _raw_rows(run, raw, left).withColumn(LOAD, F.col("_ingested_at"))
        used.append(run.keep(clean, cleanse(rows, SPECS[clean], carry=[LOAD])))
        kept[used[-1]] = [sorted(left), []]
        run.mark(f"cleaned.{clean}", kept)
    schema = T.StructType([T.StructField(LOAD, T.TimestampType()), *schemas.SILVER[clean]])
    alike: dict[tuple[int, ...], list[str]] = {}  # folders by the loads withdrawn since they were written
    for path in used:
        alike.setdefault(tuple(kept[path][1]), []).append(path)
    parts = [run.spark.read.schema(schema).parquet(*paths).where(~F.unix_micros(LOAD).isin(*gone) if gone else F.lit(True))
             for gone, paths in alike.items()]
    return reduce(DataFrame.unionByName, parts)


def _withdraw_cleaned(run: Run, raw: str, moved: Mapping[str, str | None], load_time: dt.datetime) -> None:
    """Let what was kept of raw folders stand for the folders written in their place, without the load withdrawn."""
    for clean in (c for c, source in CLEAN_FROM_RAW.items() if source == raw):
        kept = {}
        for path, (folders, gone) in run.marks.get(f"cleaned.{clean}", {}).items():
            if moved.keys() & set(folders):
                folders = sorted(new for folder in folders if (new := moved.get(folder, folder)))
                gone = sorted({*gone, int(load_time.timestamp()) * 10**6 + load_time.microsecond})
            if folders:
                kept[path] = [folders, gone]
        run.mark(f"cleaned.{clean}", kept)


def _deletions(rows: DataFrame, clean: str) -> DataFrame:
    """The deletions among raw rows of reviews or products, as the star schema takes them."""
    gone = rows.where("_is_deleted")
    if clean == "review":
        return gone.select(F.col("id").alias("review_id"), LOAD)
    return gone.groupBy("product_id", LOAD).agg(F.coalesce(F.max("updated_at"), F.to_date(LOAD)).alias("source_updated_at"))


def _star_to_extend(run: Run) -> tuple[dict, dict[str, list[str]]]:
    """The newest state whose star schema holds no load as late as one that it lacks, and the raw folders it lacks.

    Usually this is the current state. If a load comes late or once more, it is one from before that load; if
    raw rows were withdrawn, one from before they came.
    """
    landed = {raw: _loads_of(run, raw) for raw in CLEAN_FROM_RAW.values()}
    for state in run.history():
        merged, until = state["marks"].get("star.merged", {}), state["marks"].get("star.until")
        lacking = {raw: [path for path in folders if path not in merged.get(raw, [])] for raw, folders in landed.items()}
        intact = all(set(merged.get(raw, [])) <= folders.keys() for raw, folders in landed.items())
        if intact and all(until is None or landed[raw][path][0] > until for raw in lacking for path in lacking[raw]):
            return state, lacking
    raise AssertionError("an empty state can always be extended")


def stage_star(run: Run, result: LoadResult, after_table: Callable[[str], None] | None = None) -> None:
    """Merge the loads that the star schema has not taken in yet; `after_table` is called with each table merged.

    Loads count in the order of their times, not of their arrival: after a late load, the star schema goes back
    to its last state before it, and all later loads are merged again in the same pass.
    """
    published = run.state()["tables"]
    state, lacking = _star_to_extend(run)
    if state["marks"] is not run.marks:
        for g in GOLD_ORDER:
            run.restore("gold", g, state, schemas.GOLD[g])
        run.restore(*LOOKUP_LOG, state, schemas.LOOKUP_LOG)
    cleaned, deleted = {}, {}
    for clean, raw in CLEAN_FROM_RAW.items():
        if lacking[raw] and clean not in run.marks.get("deletions", []) and not run.marks.get(f"rounds.{raw}"):
            cleaned[clean] = _cleaned_loads(run, clean, raw, lacking[raw])
        elif lacking[raw]:
            rows = _as_loads(run, raw, _raw_rows(run, raw, lacking[raw]))
            if clean in run.marks.get("deletions", []):
                deleted[clean] = materialize(_deletions(rows, clean))
                rows = rows.where("not _is_deleted")
            cleaned[clean] = materialize(cleanse(rows, SPECS[clean], carry=[LOAD]))
    if cleaned:
        targets = {g: run.read("gold", g) for g in GOLD_ORDER}
        calendar = run.read("gold", "dim_date")
        if calendar.isEmpty():
            calendar = build_calendar(run.spark, CALENDAR_START, CALENDAR_END)
            run.replace("gold", "dim_date", calendar)
            calendar = run.read("gold", "dim_date")
        star = StarBuild(run.spark, cleaned, targets, calendar, deleted)
        for g in GOLD_ORDER:
            if GOLD_INPUT[g] not in cleaned and not (g == "fact_review" and deleted):
                continue
            if g == "fact_review":
                _merge_fact_by_year(run, star)
            else:
                run.replace("gold", g, star.table(g))
            if after_table is not None:
                after_table(g)
        _log_lookups(run, star, [g for g in LOOKUPS if GOLD_INPUT[g] in cleaned], result)
    merged = {raw: sorted(_loads_of(run, raw)) for raw in CLEAN_FROM_RAW.values()}
    run.mark("star.merged", merged)
    rounds = [t for raw in merged for t in run.marks.get(f"rounds.{raw}", [])]
    run.mark("star.until", max([_loads_of(run, raw)[path][1] for raw in merged for path in merged[raw]] + rounds, default=None))
    now = run.state()["tables"]
    result.written += [f"gold.{g}" for g in GOLD_ORDER if now.get(f"gold.{g}") != published.get(f"gold.{g}")]
    before, after = (tables.get("gold.fact_review", {}).get("partitions", {}) for tables in (published, now))
    result.fact_years = sorted(int(y) for y in before.keys() | after.keys() if before.get(y) != after.get(y))


def _log_lookups(run: Run, star: StarBuild, tables: Sequence[str], result: LoadResult) -> None:
    """Keep, per linking table and load, how many rows were kept and how many lacked which dimension key."""
    logs = []
    for g in tables:
        dimensions = [sk.removesuffix("_key") for _, _, sk in LOOKUPS[g]]
        missing = [column for d in dimensions for column in (F.lit(d), F.col(f"missing_{d}"))]
        logs.append(star.lookup_counts(g).select(F.lit(g).alias("table_name"), F.col(LOAD).alias("ingested_at"), "cleaned_rows",
                                                 "kept_rows", F.create_map(*missing).alias("missing")))
    if logs:
        path = run.append(*LOOKUP_LOG, schemas.conform(reduce(DataFrame.unionByName, logs), schemas.LOOKUP_LOG))
        lost = run.read(*LOOKUP_LOG, folders=[path]).groupBy("table_name").agg(F.sum(F.col("cleaned_rows") - F.col("kept_rows")))
        result.dropped |= {g: 0 for g in tables} | dict(map(tuple, lost.collect()))


def facts_with_load(wh: Warehouse) -> DataFrame:
    """The published review fact with `loaded_at`, the time of the load that brought each row.

    A load's facts have consecutive keys, so the numbers of rows that loads kept tell where each begins.
    """
    kept = wh.read(*LOOKUP_LOG).where("table_name = 'fact_review'").withColumnRenamed("ingested_at", "loaded_at")
    first = running_offsets(kept, "loaded_at", "kept_rows", base=1, out="first")  # one row per load
    ranges = kept.join(first, "loaded_at").select("loaded_at", "first", (F.col("first") + F.col("kept_rows") - 1).alias("last"))
    return in_ranges(wh.read("gold", "fact_review"), "review_key", ranges.where("first <= last"))


def publish_linked(wh: Warehouse, star: StarBuild, name: str) -> DataFrame:
    """Publish a bridge or the fact with the log of rows that its lookups dropped, and return it as published."""
    run, result = wh.begin(), LoadResult("")
    run.replace("gold", name, star.table(name))
    _log_lookups(run, star, [name], result)
    run.publish()
    return wh.read("gold", name)


def repair_product_history(wh: Warehouse) -> int:
    """Slot versions that came late into place in the published product dimension; returns how many rows changed.

    Keys stay, so facts and category links remain valid. Later loads build on the repaired dimension.
    """
    run = wh.begin()
    stored = run.read("gold", "dim_product")
    repaired = materialize(history.repair_intervals(stored, "product_id", "product_key"))
    changed = repaired.exceptAll(stored).count()
    if changed:
        run.replace("gold", "dim_product", repaired)
        run.publish(AUDITS)
    return changed


def reconcile(wh: Warehouse, sources: Mapping[str, DataFrame], run_time: dt.datetime, batch_ids: Mapping[str, str]) -> DataFrame:
    """Land what the raw layer lacks of whole sources, holds in an older state, or still holds after its deletion.

    Deletions land as rows with _is_deleted true. Returns raw_table, id (as text) and difference of all rows landed.
    """
    run, result, found = wh.begin(), LoadResult(""), []
    try:
        for raw, source in sources.items():
            columns = schemas.SOURCE[raw].fieldNames()
            rows = materialize(differences(source, run.read("bronze", raw), columns))
            stage_raw(run, {raw: stamp(rows.select(*columns, "difference"), run_time, batch_ids[raw]).withColumn(
                "_is_deleted", F.col("difference") == "deleted").drop("difference")}, result)
            found.append(rows.select(F.lit(raw).alias("raw_table"), F.col("id").cast("string").alias("id"), "difference"))
        if run.staged:
            run.publish()
    except BaseException:
        run.discard()
        raise
    return reduce(DataFrame.unionByName, found)


def withdraw_load(wh: Warehouse, load_time: dt.datetime) -> LoadResult:
    """Take out all raw rows that landed at `load_time` and restore the other layers as if they never had.

    Of the raw layer only folders that hold such rows are written again. The star schema goes back to its state
    before that load, and later ones are merged anew. All layers are published together, and the stored monthly
    summary follows if there is one; if nothing landed at that time, nothing changes.
    """
    run = wh.begin()
    result = LoadResult(run.run_id, version=run.base["version"])
    try:
        for raw in schemas.SOURCE:
            moved = run.remove_rows("bronze", raw, F.col("_ingested_at") == F.lit(load_time))
            if not moved:
                continue
            loads = {path: times for path, times in _loads_of(run, raw).items() if path not in moved}
            for path in filter(None, moved.values()):
                left = _load_times(run.read("bronze", raw, folders=[path])).first()
                loads[path] = [left.first, left.last]
            run.mark(f"loads.{raw}", loads)
            _withdraw_cleaned(run, raw, moved, load_time)
            result.written.append(f"bronze.{raw}")
        if not result.written:
            return result
        stage_clean(run, result)
        stage_star(run, result)
        result.version = run.publish(AUDITS)
    except BaseException:
        run.discard()
        raise
    if ".".join(MONTHLY_SUMMARY) in run.base["tables"]:
        refresh_monthly_summary(wh)
    return result


def run_load(wh: Warehouse, *, run_time: dt.datetime, run_date: dt.date | None = None,
             sources: Mapping[str, DataFrame] | None = None, landed: Mapping[str, DataFrame] | None = None,
             batches: Mapping[str, DataFrame] | None = None, rounds: Mapping[str, Sequence[dt.datetime]] | None = None,
             deletions: Sequence[str] | None = None,
             batch_ids: Mapping[str, str] | None = None, layers: Sequence[str] = ("bronze", "silver", "gold"),
             after_stage: Callable[[str], None] | None = None, publish_each_layer: bool = False,
             run_id: str | None = None) -> LoadResult:
    """Run one load and publish it, or discard everything it staged if any step fails.

    sources: raw table -> source rows (extract mode, needs run_date and batch_ids).
    landed:  raw table -> already-landed rows with audit columns (replay mode): those since the last replay.
    batches: raw table -> stamped rows to land as they are. Their load times may be older than, or the same as,
             those of earlier runs: the star schema ends as if all loads had run in the order of their times.
    rounds:  streamed raw table -> times of the scheduled runs that this run stands for (see `streaming.warehouse`).
             From then on, rows that arrived since the round before form one load with the newest change of each id.
    deletions: clean tables ("review", "product") whose raw rows with _is_deleted true are from now on taken as deletions
             at the source: what they name stops being current, and its history stays.
    after_stage: called with the layer's name once its tables are staged, before they are published;
             raise to discard them.
    publish_each_layer: publish after every stage, so each layer becomes visible as a unit.
    """
    run = wh.begin(run_id)
    result = LoadResult(run.run_id)
    try:
        if sources is not None:
            raw = _raw_batches_extract(run, sources, run_date or run_time.date(), run_time, batch_ids or {})
        else:
            raw = {**raw_batches_replay(run, landed or {}, run_time), **(batches or {})}
        for table, times in (rounds or {}).items():
            earlier = run.marks.get(f"rounds.{table}", [])
            run.mark(f"rounds.{table}", sorted({*earlier, *(int(t.timestamp()) * 10**6 + t.microsecond for t in times)}))
        if deletions is not None:
            run.mark("deletions", sorted(deletions))
        stage_raw(run, raw, result)
        _stage_done(run, "bronze", after_stage, publish_each_layer, result)
        if "silver" in layers:
            stage_clean(run, result)
            _stage_done(run, "silver", after_stage, publish_each_layer, result)
        if "gold" in layers:
            stage_star(run, result)
            _stage_done(run, "gold", after_stage, False, result)
        return _finish(run, result)
    except BaseException:
        run.discard()
        raise


def _fact_year(col: str = "date_key"):
    return (F.col(col) / 10000).cast("int")


def _merge_fact_by_year(run: Run, star: StarBuild) -> None:
    """Merge the run's reviews into the fact, rewriting only the years that gain facts or whose
    facts stop being current; the fact is stored as one folder per year of the review date."""
    target = run.read("gold", "fact_review")
    keyed, ended = star.matched("fact_review"), star.ended_facts()
    changed = keyed.select(_fact_year().alias("y"))
    for replaced in (keyed.select("review_id").distinct(), *ended):
        current = target.where("is_current").join(replaced, replaced.columns[0], "left_semi")
        changed = changed.unionByName(current.select(_fact_year().alias("y")))
    years = sorted(r.y for r in changed.distinct().collect())
    # `years` has at most one entry per calendar year.
    if not years:
        return
    merged = history.fact_merge(run.read("gold", "fact_review", years), keyed, "review_id", "review_key", FACT_VALUES,
                                base_key=max_key(target, "review_key").scalar(), ended=ended)
    rows = schemas.conform(merged, schemas.GOLD["fact_review"]).withColumn("year", _fact_year())
    run.replace_partitions("gold", "fact_review", rows, "year", years)


class PublishedStar:
    """The star schema as published (now, or in an earlier state of the catalog), readable by the reports."""

    def __init__(self, wh: Warehouse, state: dict | None = None, fact_years: Sequence[str] | None = None):
        self.wh, self.state, self.fact_years = wh, state or wh.catalog(), fact_years
        self.calendar = self.table("dim_date")

    def table(self, name: str) -> DataFrame:
        return self.wh.read("gold", name, self.state, self.fact_years if name == "fact_review" else None)


def refresh_monthly_summary(wh: Warehouse) -> list[int]:
    """Bring the stored monthly category summary up to date; returns the years rewritten.

    Counts and sums of what changed since the last refresh are added and subtracted: facts of the years that were
    rewritten, and facts of products whose categories are others now. Months without changes are not computed,
    years whose rows are the same keep their files, and years without facts are removed.
    """
    run = wh.begin()
    now, then = run.base, wh.catalog(run.marks.get("summary.state", 0))
    entry = lambda state, table: state["tables"].get(f"gold.{table}", {})
    old, new = (entry(state, "fact_review").get("partitions", {}) for state in (then, now))
    by_year = all(entry(state, "fact_review").get("paths", []) == [] or parts for state, parts in ((then, old), (now, new)))
    years = sorted(y for y in old.keys() | new.keys() if old.get(y) != new.get(y)) if by_year else None
    relinked = any(entry(then, t) != entry(now, t) for t in ("dim_product", "dim_category", "bridge_product_category"))
    states = [PublishedStar(wh, then), PublishedStar(wh, now)]
    for star in states:
        star.calendar = states[1].calendar
    changed = [PublishedStar(wh, state, years) for state in (then, now)]
    for star in changed:
        star.calendar = states[1].calendar
    changes = materialize(reports.monthly_changes(*states, changed, relinked))
    rewritten = sorted(r.year for r in changes.select("year").distinct().collect())  # at most one per calendar year
    run.create_empty(*MONTHLY_SUMMARY, schemas.MONTHLY_SUMMARY)
    if rewritten:
        stored = run.read(*MONTHLY_SUMMARY, rewritten).select(
            "year", "month", "category_name", F.col("review_count").alias("_n"),
            F.round(F.col("avg_rating") * F.col("review_count")).cast("long").alias("_s"))  # ratings are whole numbers
        rows = stored.unionByName(changes).groupBy("year", "month", "category_name").agg(
            F.sum("_n").alias("review_count"), F.sum("_s").alias("_s")).where("review_count <> 0")
        rows = schemas.conform(rows.withColumn("avg_rating", F.col("_s") / F.col("review_count")), schemas.MONTHLY_SUMMARY)
        run.replace_partitions(*MONTHLY_SUMMARY, rows.withColumn("_year", F.col("year")), "_year", rewritten)
    if run.staged:
        run.mark("summary.state", now["version"])
        run.publish()
    return rewritten


def _stage_done(run: Run, stage: str, after_stage: Callable[[str], None] | None, publish_each: bool,
                result: LoadResult) -> None:
    if after_stage is not None:
        after_stage(stage)
    if publish_each:
        result.version = run.publish(AUDITS)
        run.base = run.wh.catalog()
        run.staged.clear()
        run.forget_written()


def _finish(run: Run, result: LoadResult) -> LoadResult:
    if run.staged or not result.version:
        result.version = run.publish(AUDITS)
    return result


def audit_unique_keys(run: Run) -> None:
    """Staged star tables must have unique surrogate keys, and type 2 tables one current row per key."""
    keys = {"dim_customer": "customer_key", "dim_location": "location_key", "dim_category": "category_key",
            "dim_product": "product_key", "bridge_customer_location": "customer_location_key",
            "bridge_product_category": "product_category_key", "fact_review": "review_key"}
    for g, sk in keys.items():
        if f"gold.{g}" not in run.staged:
            continue
        df = run.read("gold", g)
        if not df.groupBy(sk).count().where("count > 1").isEmpty():
            raise RuntimeError(f"audit failed: duplicate {sk} in staged {g}")
    for g, bk in (("dim_product", "product_id"), ("bridge_customer_location", "customer_location_id")):
        if f"gold.{g}" in run.staged:
            bad = run.read("gold", g).groupBy(bk).agg(F.count_if("is_current").alias("n"))
            bad = bad.where("n > 1" if g == "dim_product" and "product" in run.marks.get("deletions", []) else "n != 1")
            if not bad.isEmpty():
                raise RuntimeError(f"audit failed: {g} needs exactly one current row per {bk}")


def audit_references(run: Run) -> None:
    """Keys that staged bridges and facts hold must be in their dimensions; only files written by this run are read."""
    for g, lookups in LOOKUPS.items():
        old = run.base["tables"].get(f"gold.{g}", {}).get("paths", [])
        new = [path for path in run.staged.get(f"gold.{g}", {}).get("paths", []) if path not in old]
        for dim, _, sk in lookups if new else ():
            orphans = run.read("gold", g, folders=new).join(run.read("gold", dim), sk, "left_anti")
            if not orphans.isEmpty():
                raise RuntimeError(f"audit failed: staged {g} holds values of {sk} that {dim} lacks")


AUDITS = (audit_unique_keys, audit_references)


def database_sources(wh: Warehouse, url: str, run_date: dt.date, properties: Mapping[str, str] | None = None,
                     tables: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """What a source database holds beyond the published raw tables, up to `run_date`, as `sources` of `run_load`.

    tables: raw table -> its name in the database (default: the same name).
    """
    found = {}
    for raw, schema in schemas.SOURCE.items():
        landed = wh.read("bronze", raw).agg(F.max("updated_at")).first()[0]
        rows = jdbc_changed_rows(wh.spark, url, (tables or {}).get(raw, raw), landed or WATERMARK_FLOOR, run_date,
                                 properties=properties)
        found[raw] = schemas.conform(rows, schema)
    return found


def landed_sources(spark: SparkSession, folder: str, raw_tables: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """The landed tables of a folder, keyed by raw-layer (source) table name."""
    names = raw_tables or list(schemas.LANDED_NAMES)
    return {r: spark.read.parquet(f"{folder}/{schemas.LANDED_NAMES[r]}.parquet") for r in names}


def add_calendar_days(wh: Warehouse, start: dt.date, end: dt.date) -> int:
    """Append calendar days not yet present (a repeated range never duplicates a day)."""
    run = wh.begin()
    existing = run.read("gold", "dim_date")
    run.append("gold", "dim_date", add_missing_days(existing, build_calendar(wh.spark, start, end)))
    return run.publish()

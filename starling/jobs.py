"""Ready-to-run jobs over a folder of landed tables (one Parquet file per table).

Each job takes (spark, folder) and returns a DataFrame; nothing is collected. The landed tables
are the raw layer: every row a source row plus `_ingested_at`, `_batch_id` and `_is_deleted`.
Star-schema jobs replay every landed load in one pass (see `starling.operators.history`).
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling import schemas
from starling.functions import vocab
from starling.functions.calendar import build_calendar
from starling.operators import approx, classify, graph, history, quality
from starling.operators.cleanse import CLEAN_SOURCES, STEPS, clean_table
from starling.operators.history import LOAD
from starling.plans import loads, reports, states
from starling.plans.warehouse import Warehouse
from starling.sources import files, landing
from starling.plans.star import (GOLD_INPUT, GOLD_ORDER, LOOKUPS, StarBuild, dimension_history, read_landed,
                                 repair_dropped_reviews, star_from_landed)
from starling.session import scratch_path


def _silver(table: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return clean_table(read_landed(spark, folder, CLEAN_SOURCES[table]), table)
    job.__name__ = f"silver_{table}"
    job.__doc__ = f"Clean every landed row of {CLEAN_SOURCES[table]} into the clean {table} table."
    return job


silver_customer = _silver("customer")
silver_location = _silver("location")
silver_customer_location = _silver("customer_location")
silver_product = _silver("product")
silver_category = _silver("category")
silver_product_category = _silver("product_category")
silver_review = _silver("review")


def _gold(name: str):
    def job(spark: SparkSession, folder: str, star: StarBuild | None = None) -> DataFrame:
        if star is not None:
            return star.table(name)
        star = star_from_landed(spark, folder)
        if name in LOOKUPS:
            return loads.publish_linked(_warehouse(spark, name), star, name)
        path = scratch_path(spark, name)
        states.store_changes(star, name, path)
        return states.dimension_after(spark, name, path)
    job.__name__ = name
    kept = "what its lookups dropped is logged beside it" if name in LOOKUPS else "its state after each load is stored"
    job.__doc__ = f"The {name} table after applying every landed load in load-time order; {kept}."
    return job


dim_customer = _gold("dim_customer")
dim_location = _gold("dim_location")
dim_category = _gold("dim_category")
dim_product = _gold("dim_product")
bridge_customer_location = _gold("bridge_customer_location")
bridge_product_category = _gold("bridge_product_category")
fact_review = _gold("fact_review")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar used by the fact load (2000-01-01 .. 2015-01-01)."""
    return build_calendar(spark)


def _report(fn):
    def job(spark: SparkSession, folder: str, star: StarBuild | None = None) -> DataFrame:
        return fn(star or star_from_landed(spark, folder))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


ratings_by_quarter_and_sex = _report(reports.ratings_by_quarter_and_sex)
weekly_review_summary = _report(reports.weekly_review_summary)
monthly_category_ratings = _report(reports.monthly_category_ratings)
marketplace_summary = _report(reports.marketplace_summary)
regional_ratings = _report(reports.regional_ratings)
complaint_words = _report(reports.complaint_words)
market_segments = _report(reports.market_segments)
rating_drill_down = _report(reports.rating_drill_down)
product_abc_class = _report(reports.product_abc_class)
customer_segments = _report(reports.customer_segments)
rating_histogram_per_product = _report(reports.rating_histogram_per_product)
verified_rating_gap = _report(reports.verified_rating_gap)
monthly_new_reviewers = _report(reports.monthly_new_reviewers)
signup_cohort_activity = _report(reports.signup_cohort_activity)
top_products_per_category = _report(reports.top_products_per_category)
also_reviewed = _report(reports.also_reviewed)
product_recommendations = _report(reports.product_recommendations)
customer_current_locations = _report(reports.customer_current_locations)
review_wide = _report(reports.review_wide)
review_product_as_of = _report(reports.review_product_as_of)
product_category_drift = _report(reports.product_category_drift)
dropped_review_repair = _report(repair_dropped_reviews)

SNAPSHOT_DAY = dt.date(2012, 6, 30)


def product_snapshot_as_of(spark: SparkSession, folder: str, star: StarBuild | None = None) -> DataFrame:
    """Product versions valid on 2012-06-30, one per product."""
    return reports.product_snapshot_as_of(dim_product(spark, folder, star), SNAPSHOT_DAY)


def product_price_changes(spark: SparkSession, folder: str, star: StarBuild | None = None) -> DataFrame:
    """Price movement between consecutive versions of each product."""
    return reports.product_price_changes(dim_product(spark, folder, star))


def dim_customer_history(spark: SparkSession, folder: str, star: StarBuild | None = None) -> DataFrame:
    """Every customer as the customer dimension held them after each load, to audit overwritten values."""
    loads = read_landed(spark, folder, "shoppers").select(F.col("_ingested_at").alias("ingested_at"))
    return dimension_history(star or star_from_landed(spark, folder), "dim_customer", loads, "customer_id",
                             "customer_key")


# ---------------------------------------------------------------- data quality
LANDED_TABLES = ("shoppers", "addresses", "shopper_addresses", "phones", "shopper_phones", "categories",
                 "product_versions", "product_categories", "reviews")
FOREIGN_KEYS = (
    ("reviews", "customer_id", "shoppers", "id"),
    ("reviews", "product_id", "product_versions", "product_id"),
    ("shopper_addresses", "customer_id", "shoppers", "id"),
    ("shopper_addresses", "location_id", "addresses", "id"),
    ("shopper_phones", "customer_id", "shoppers", "id"),
    ("shopper_phones", "phone_id", "phones", "id"),
    ("product_categories", "product_id", "product_versions", "product_id"),
    ("product_categories", "category_id", "categories", "id"),
)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Ids repeated within one landed batch (or NULL), for all nine landed tables."""
    return quality.primary_key_violations({t: read_landed(spark, folder, t) for t in LANDED_TABLES})


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key values pointing at rows never landed in the parent table."""
    return quality.foreign_key_violations([
        (child, read_landed(spark, folder, child), fk, read_landed(spark, folder, parent), pk)
        for child, fk, parent, pk in FOREIGN_KEYS])


def schema_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reviews against the clean contract: names, count, types and unconvertible values."""
    src = schemas.SOURCE["review"]
    expected = T.StructType([T.StructField(f.name, {"star_rating": T.IntegerType(),
                                                    "verified_purchase": T.BooleanType()}.get(f.name, f.dataType))
                             for f in src.fields])
    return quality.schema_report(read_landed(spark, folder, "reviews"), expected)


def business_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned reviews with the rules they fail; passing and failing rows are stored apart.

    The checked rows are written once, partitioned by `passed`: passed=true is the onward table,
    passed=false the quarantine. The result is read back from both.
    """
    checked = quality.apply_rules(silver_review(spark, folder), quality.review_rules())
    path = scratch_path(spark, "business-rules")
    checked.write.partitionBy("passed").parquet(path)
    stored = spark.read.schema(checked.schema).parquet(path)
    return stored.select(*schemas.SILVER["review"].fieldNames(), "failed_rules", "passed")


def quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness, validity, accuracy, consistency and timeliness rates of the landed reviews."""
    return quality.review_quality_profile(read_landed(spark, folder, "reviews"))


def late_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and load, landed rows a change-date cursor would have missed."""
    parts = [quality.late_rows(read_landed(spark, folder, t), t) for t in LANDED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows entering each cleaning job and surviving its NULL, duplicate and final steps.

    Counts are observed while the seven clean tables are written, in that same pass.
    """
    out_dir = scratch_path(spark, "silver")
    rows = []
    for table in CLEAN_SOURCES:
        obs: dict = {}
        clean_table(read_landed(spark, folder, CLEAN_SOURCES[table]), table, observations=obs) \
            .write.parquet(f"{out_dir}/{table}")
        rows += [(table, step, int(obs[step].get["rows"])) for step in STEPS]
    return spark.createDataFrame(rows, "table_name string, step string, row_count bigint")


def lookup_drop_report(spark: SparkSession, folder: str, star: StarBuild | None = None) -> DataFrame:
    """Per fact load, cleaned reviews dropped because a customer, product or calendar day is missing."""
    per = (star or star_from_landed(spark, folder)).lookup_counts("fact_review")
    loads = read_landed(spark, folder, "reviews").select(F.col("_ingested_at").alias(LOAD)).distinct()
    return loads.join(per, LOAD, "left").fillna(0).withColumnRenamed(LOAD, "ingested_at")


# ---------------------------------------------------------------- change history
CUTOVER = dt.datetime(2012, 1, 2, 0, 0, 0, tzinfo=dt.timezone.utc)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The newest landed change of each review."""
    return history.latest_per_key(read_landed(spark, folder, "reviews"))


def cdc_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews landed before 2012-01-02 as a table, then every later landed change applied as a log."""
    reviews = read_landed(spark, folder, "reviews")
    before = F.col("_ingested_at") < F.lit(CUTOVER)
    target = history.live_state(reviews.where(before))
    cols = schemas.SOURCE["review"].fieldNames()
    return history.cdc_apply(target, reviews.where(~before), "id", cols)


def late_arrival_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Each review's versions ordered by change date, late arrivals slotted into place."""
    v = history.late_arrival_repair(read_landed(spark, folder, "reviews"))
    cols = [c for c in schemas.SOURCE["review"].fieldNames() if c != "updated_at"]
    return v.select(*cols, "valid_from", "valid_to", "is_current")


def review_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per review: landings, versions, first landing, last change, ratings seen, final deletion."""
    r = read_landed(spark, folder, "reviews")
    rank = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("_ingested_at"))
    return r.groupBy("id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.count_distinct("updated_at").alias("versions"),
        F.min("_ingested_at").alias("first_landed"),
        F.max("updated_at").alias("last_change"),
        F.count_distinct(vocab.star_rating(F.trim(F.col("star_rating")))).alias("ratings_seen"),
        F.max_by("_is_deleted", rank).alias("deleted"))


def customer_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """Per live shopper: sorted distinct phone numbers and the number of linked locations."""
    shoppers = history.live_state(read_landed(spark, folder, "shoppers")).select(F.col("id").alias("customer_id"))
    links = history.live_state(read_landed(spark, folder, "shopper_phones")).select("customer_id", "phone_id")
    phones = history.live_state(read_landed(spark, folder, "phones")).select(
        F.col("id").alias("phone_id"), F.trim("phone_number").alias("phone_number"))
    numbers = (links.join(phones.where(F.col("phone_number").isNotNull()), "phone_id")
               .groupBy("customer_id").agg(F.sort_array(F.collect_set("phone_number")).alias("phone_numbers")))
    places = (history.live_state(read_landed(spark, folder, "shopper_addresses"))
              .groupBy("customer_id").agg(F.count_distinct("location_id").alias("location_count")))
    return shoppers.join(numbers, "customer_id", "left").join(places, "customer_id", "left").select(
        "customer_id", F.coalesce("phone_numbers", F.array().cast("array<string>")).alias("phone_numbers"),
        F.coalesce("location_count", F.lit(0)).cast("long").alias("location_count"))


def household_components(spark: SparkSession, folder: str) -> DataFrame:
    """Shoppers grouped into households connected through shared addresses or phones.

    Each shared address or phone links its shoppers to the smallest of them (a star, never all
    pairs); connected components of those links are the households.
    """
    nodes = history.live_state(read_landed(spark, folder, "shoppers")).select(F.col("id").alias("customer_id"))
    edges = None
    for table, via in (("shopper_addresses", "location_id"), ("shopper_phones", "phone_id")):
        links = (history.live_state(read_landed(spark, folder, table))
                 .where(F.col(via).isNotNull()).select("customer_id", via)
                 .join(nodes, "customer_id", "left_semi"))
        hubs = links.groupBy(via).agg(F.min("customer_id").alias("v"))
        e = links.join(hubs, via).select(F.col("customer_id").alias("u"), "v")
        edges = e if edges is None else edges.unionByName(e)
    roots = graph.components(edges)
    member = nodes.join(roots.withColumnRenamed("node", "customer_id"), "customer_id", "left").select(
        "customer_id", F.coalesce("root", "customer_id").alias("household_id"))
    sizes = member.groupBy("household_id").agg(F.count(F.lit(1)).alias("household_size"))
    return member.join(sizes, "household_id").select("customer_id", "household_id", "household_size")


def enrichment_join(spark: SparkSession, folder: str, star: StarBuild | None = None) -> DataFrame:
    """Cleaned reviews with their product's current title, currency and price (NULL when none)."""
    current = (dim_product(spark, folder, star).where(F.col("is_current"))
               .select("product_id", "product_title", "currency", "price"))
    return silver_review(spark, folder).join(current, "product_id", "left").select(
        *schemas.SILVER["review"].fieldNames(), "product_title", "currency", "price")


# ---------------------------------------------------------------- approximate aggregates
def approx_distinct_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reviewing customers per product and year of change."""
    r = read_landed(spark, folder, "reviews").where(
        F.col("product_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("updated_at").isNotNull())
    return approx.approx_distinct(r, ["product_id", F.year("updated_at").alias("year")], "customer_id",
                                  "approx_customers")


def approx_vote_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of total votes per marketplace of cleaned reviews."""
    q = approx.approx_quantiles(silver_review(spark, folder), "marketplace", "total_votes", [0.5, 0.9],
                                ["median_total_votes", "p90_total_votes"])
    return q.select("marketplace", F.col("_n").alias("reviews"), "median_total_votes", "p90_total_votes")


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least 1% of all landed review rows."""
    return approx.heavy_hitters(read_landed(spark, folder, "reviews"), "product_id", 0.01)


# ---------------------------------------------------------------- scheduled loads
RUN_DATE = dt.date(2012, 1, 2)
RUN_TIME = dt.datetime(2012, 1, 2, 1, 1, 1, tzinfo=dt.timezone.utc)
FULL_LOAD_TIME = dt.datetime(2015, 1, 5, 1, 1, 1, tzinfo=dt.timezone.utc)
END_OF_HISTORY = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
_JUST_BEFORE = dt.timedelta(microseconds=1)


def batch_id(table: str, run_time: dt.datetime) -> str:
    """One repeatable batch id per table per run."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"starling:{table}:{run_time.isoformat()}"))


class Stopped(RuntimeError):
    """A recovery drill stopped its load on purpose."""


def stop_after(stage: str):
    """A load's `after_stage` that fails once `stage` is staged, before it is published."""
    def check(done: str) -> None:
        if done == stage:
            raise Stopped(f"stopped after the {stage} stage")
    return check


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_path(spark, name))


def _bootstrap(spark: SparkSession, folder: str, upto: dt.datetime, layers=("bronze", "silver", "gold"),
               raw_tables=None) -> tuple[Warehouse, dict[str, DataFrame]]:
    """A warehouse holding every landed load before `upto`, published by one catch-up run."""
    wh = _warehouse(spark, "warehouse")
    landed = loads.landed_sources(spark, folder, raw_tables)
    loads.run_load(wh, run_time=upto - _JUST_BEFORE, landed=landed, layers=layers)
    return wh, landed


def _scheduled(wh: Warehouse, landed: Mapping[str, DataFrame], layers=("bronze", "silver", "gold"),
               after_stage=None) -> loads.LoadResult:
    """The 2012-01-02 run: extract changed rows from the sources by change-date cursor."""
    sources = {r: landing.source_rows(df) for r, df in landed.items()}
    return loads.run_load(wh, run_time=RUN_TIME, run_date=RUN_DATE, sources=sources,
                          batch_ids={r: batch_id(r, RUN_TIME) for r in sources}, layers=layers,
                          after_stage=after_stage)


def _summary(wh: Warehouse, layer_names: Sequence[str] = tuple(schemas.LAYERS)) -> DataFrame:
    """Published tables of these layers with their row counts (one lazy union of counts)."""
    parts = []
    cat = wh.catalog()
    for key in sorted(cat["tables"]):
        layer, table = key.split(".", 1)
        if layer not in layer_names:
            continue
        parts.append(wh.read(layer, table, cat).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bronze_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The reviews landed by the 2012-01-02 run: source rows newer than the published watermark.

    Every landed load before the run is published as the raw layer first; the run then lands all
    nine tables (skipping empty batches) and publishes them together.
    """
    wh, landed = _bootstrap(spark, folder, RUN_TIME, layers=("bronze",))
    _scheduled(wh, landed, layers=("bronze",))
    return wh.read("bronze", "review").where(F.col("_batch_id") == batch_id("review", RUN_TIME))


def skip_unchanged(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed table, new rows of the 2012-01-02 run and whether its downstream tables were left alone."""
    wh, landed = _bootstrap(spark, folder, RUN_TIME)
    before = wh.catalog()["tables"]
    result = _scheduled(wh, landed)
    after = wh.catalog()["tables"]
    rows = []
    for raw, name in schemas.LANDED_NAMES.items():
        skipped = result.skipped(raw)
        if skipped:
            downstream = [f"silver.{c}" for c, r in loads.CLEAN_FROM_RAW.items() if r == raw]
            downstream += [f"gold.{g}" for g, c in GOLD_INPUT.items() if f"silver.{c}" in downstream]
            changed = [t for t in downstream if before.get(t) != after.get(t)]
            if changed:
                raise RuntimeError(f"skipped source {name} changed {changed}")
        rows.append((name, result.new_rows.get(raw, 0), skipped))
    return spark.createDataFrame(rows, "table_name string, new_rows bigint, skipped boolean")


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """The scheduled 2012-01-02 load on top of every earlier load; returns the published tables' sizes."""
    wh, landed = _bootstrap(spark, folder, RUN_TIME)
    _scheduled(wh, landed)
    return _summary(wh)


def silver_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean tables replaced by the cleaned rows of the latest landed batch; returns their sizes."""
    wh, landed = _bootstrap(spark, folder, RUN_TIME, layers=("bronze", "silver"))
    _scheduled(wh, landed, layers=("bronze", "silver"))
    return _summary(wh, ["silver"])


def gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed load merged into the star schema by one catch-up run; returns the table sizes."""
    wh = _warehouse(spark, "warehouse")
    loads.run_load(wh, run_time=END_OF_HISTORY, landed=loads.landed_sources(spark, folder))
    return _summary(wh, ["gold"])


def create_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap the 24 typed tables; a second bootstrap over loaded data leaves every table alone."""
    wh = _warehouse(spark, "warehouse")
    loads.create_layers(wh)
    loads.run_load(wh, run_time=RUN_TIME, landed=loads.landed_sources(spark, folder, ["category"]))
    before = wh.catalog()["tables"]
    loads.create_layers(wh)
    if wh.catalog()["tables"] != before:
        raise RuntimeError("bootstrap changed existing tables")
    return _summary(wh)


def publish_or_discard(spark: SparkSession, folder: str) -> DataFrame:
    """A load that fails before publishing changes nothing; the retried load then publishes everything."""
    wh, landed = _bootstrap(spark, folder, RUN_TIME)
    v0, cat0 = wh.version(), wh.catalog()
    outcome = "published"
    try:
        _scheduled(wh, landed, after_stage=stop_after("gold"))
    except Stopped:
        outcome = "discarded"
    if wh.version() != v0 or wh.catalog() != cat0:
        raise RuntimeError("a failed load changed the published state")
    result = _scheduled(wh, landed)
    steps = [("attempt", outcome, v0), ("retry", "published", result.version)]
    fact_rows = wh.read("gold", "fact_review").agg(F.count(F.lit(1))).scalar()
    return spark.createDataFrame(steps, "step string, outcome string, version bigint").withColumn("fact_rows", fact_rows)


def restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """The review fact after a load that stopped midway (2012-01-02, after cleaning) was rerun.

    Earlier loads are published by one catch-up run, the failing load is retried, and the later
    loads follow; the final fact equals an uninterrupted run of the same loads.
    """
    wh = _warehouse(spark, "warehouse")
    landed = loads.landed_sources(spark, folder, ["customer", "shadow_product", "review"])
    loads.run_load(wh, run_time=RUN_TIME - _JUST_BEFORE, landed=landed)
    v = wh.version()
    try:
        loads.run_load(wh, run_time=RUN_TIME, landed=landed, after_stage=stop_after("silver"))
    except Stopped:
        pass
    if wh.version() != v:
        raise RuntimeError("the failed attempt published something")
    loads.run_load(wh, run_time=RUN_TIME, landed=landed)
    loads.run_load(wh, run_time=END_OF_HISTORY, landed=landed)
    return wh.read("gold", "fact_review")


def layer_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Each layer of a load published as a unit; a failure in a later layer keeps earlier layers."""
    wh = _warehouse(spark, "warehouse")
    landed = loads.landed_sources(spark, folder)
    steps = []
    try:
        loads.run_load(wh, run_time=RUN_TIME - _JUST_BEFORE, landed=landed, publish_each_layer=True,
                       after_stage=stop_after("gold"))
    except Stopped:
        steps.append(("first run", "raw and clean published, star discarded", wh.version()))
    result = loads.run_load(wh, run_time=END_OF_HISTORY, landed=landed, publish_each_layer=True)
    steps.append(("second run", "all layers published", result.version))
    if len(steps) != 2:
        raise RuntimeError("the first run was expected to stop after the clean layer")
    return _summary(wh).withColumn("version", F.lit(result.version).cast("long"))


def run_layer_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Table sizes, inside the newest load's run and published, while its star layer fails and is repeated."""
    landed = loads.landed_sources(spark, folder)
    last = max(t for df in landed.values() if (t := df.agg(F.max("_ingested_at")).first()[0]) is not None)
    last = last.astimezone(dt.timezone.utc)
    wh = _warehouse(spark, "warehouse")
    loads.run_load(wh, run_time=last - _JUST_BEFORE, landed=landed)
    tables = {("bronze", raw): name for raw, name in schemas.LANDED_NAMES.items()}
    tables |= {("silver", clean): f"silver_{clean}" for clean in loads.CLEAN_FROM_RAW}
    tables |= {("gold", g): g for g in GOLD_ORDER}
    run, result = wh.begin(), loads.LoadResult("")
    sizes: dict[str, int] = {}
    rows = []

    def size(entry: dict | None, df: DataFrame) -> int:
        version = str(entry)  # most tables stay the same from one stage to the next
        if version not in sizes:
            sizes[version] = df.count()
        return sizes[version]

    def note(stage: str) -> None:
        published = wh.catalog()
        for (layer, table), name in tables.items():
            key = f"{layer}.{table}"
            rows.append((stage, name, size(run.staged.get(key) or run.base["tables"].get(key), run.read(layer, table)),
                         size(published["tables"].get(key), wh.read(layer, table, published))))

    def stop(table: str) -> None:
        raise Stopped(f"stopped after {table}")

    try:
        with run.layer():
            loads.stage_raw(run, loads.raw_batches_replay(run, landed, last), result)
        note("raw")
        with run.layer():
            loads.stage_clean(run, result)
        note("clean")
        try:
            with run.layer():
                loads.stage_star(run, loads.LoadResult(""), after_table=stop)
                stop("star")
        except Stopped:
            note("star failed")
        with run.layer():
            loads.stage_star(run, result)
        note("star")
        run.publish(loads.AUDITS)
        note("published")
    except BaseException:
        run.discard()
        raise
    return spark.createDataFrame(rows, "stage string, table_name string, run_rows bigint, published_rows bigint")


def withdraw_load(spark: SparkSession, folder: str) -> DataFrame:
    """The review fact after the published load of 2012-01-02 was taken out of all layers."""
    wh = _warehouse(spark, "warehouse")
    loads.run_load(wh, run_time=END_OF_HISTORY, landed=loads.landed_sources(spark, folder))
    loads.withdraw_load(wh, RUN_TIME)
    return wh.read("gold", "fact_review")


def product_history_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The published product dimension after versions that came late were slotted into place."""
    wh = _warehouse(spark, "warehouse")
    loads.run_load(wh, run_time=END_OF_HISTORY, landed=loads.landed_sources(spark, folder, ["shadow_product"]))
    loads.repair_product_history(wh)
    return wh.read("gold", "dim_product")


DEFAULT_SQL = """
SELECT c.category_name, d.year, count(*) AS reviews, avg(f.star_rating) AS avg_rating
FROM fact_review f
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_product p ON f.product_key = p.product_key
JOIN (SELECT DISTINCT v.product_id, k.category_name  -- a link may name another version of the product
      FROM bridge_product_category b
      JOIN dim_product v ON b.product_key = v.product_key
      JOIN dim_category k ON b.category_key = k.category_key) c ON p.product_id = c.product_id
WHERE f.is_current
GROUP BY c.category_name, d.year
"""


def published_sql(spark: SparkSession, folder: str, sql: str = DEFAULT_SQL) -> DataFrame:
    """Ad-hoc SQL over the published star-schema tables, addressed by name."""
    wh = _warehouse(spark, "warehouse")
    loads.run_load(wh, run_time=END_OF_HISTORY,
                   landed=loads.landed_sources(spark, folder, ["customer", "shadow_product", "review", "category",
                                                               "product_category"]))
    wh.register_views("gold")
    return spark.sql(sql)


def materialized_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly category summary, stored by year and refreshed after each load, as read back.

    The first run catches up on the loads before 2012-01-02, the second on the later ones; its
    refresh rewrites only the years whose rows changed.
    """
    wh = _warehouse(spark, "warehouse")
    landed = loads.landed_sources(spark, folder)
    for upto in (RUN_TIME - _JUST_BEFORE, END_OF_HISTORY):
        loads.run_load(wh, run_time=upto, landed=landed)
        loads.refresh_monthly_summary(wh)
    return wh.read(*loads.MONTHLY_SUMMARY)


def full_load(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper row reloaded (no date filter) and stamped for the run, replacing the last copy."""
    wh = _warehouse(spark, "warehouse")
    source = landing.source_rows(read_landed(spark, folder, "shoppers"))
    for _ in range(2):
        run = wh.begin()
        run.replace("bronze_full", "customer", landing.full_reload(source, FULL_LOAD_TIME,
                                                                   batch_id("customer", FULL_LOAD_TIME)))
        run.publish()
    return wh.read("bronze_full", "customer")


def stringify_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed reviews with every column as text."""
    return files.stringify(landing.source_rows(read_landed(spark, folder, "reviews")))


# ---------------------------------------------------------------- rating model
def review_rating_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted star ratings of held-out cleaned reviews (ids ending A-F) from headline and body."""
    rows = silver_review(spark, folder).distinct()
    train, held = classify.holdout_split(rows)
    model = classify.rating_model(train)
    return classify.predict_ratings(model, held.drop("star_rating")).select("review_id", "predicted_rating")

"""The review star schema: dimensions, bridges and the versioned fact, built from landed loads.

Each builder takes cleaned batches carrying their load time in `_load` (one or many loads) and
the current target table, and returns the merged table with lineage columns. Point-in-time lookups
use those lineage columns, so a review landed at run L finds the customer and the product version
that were current right after run L, exactly as a run-by-run load would.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling import schemas
from starling.functions.calendar import build_calendar
from starling.operators import history
from starling.operators.cleanse import CLEAN_SOURCES, clean_table
from starling.operators.history import CUR_FROM, CUR_TO, LOAD, SINCE
from starling.session import materialize

FACT_VALUES = ("product_key", "customer_key", "date_key", "star_rating", "helpful_votes", "total_votes",
               "marketplace", "verified_purchase", "review_headline", "review_body")


def empty(spark: SparkSession, table: str) -> DataFrame:
    return schemas.no_rows(spark, schemas.GOLD[table])


def clean_batches(landed: DataFrame, table: str, observations: dict | None = None) -> DataFrame:
    """Clean every load of a landed table; `_load` holds each row's load time."""
    return clean_table(landed.withColumn(LOAD, F.col("_ingested_at")), table, carry=[LOAD],
                       observations=observations)


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def asof_lookup(rows: DataFrame, dim: DataFrame, bk: str, sk: str, how: str = "inner",
                load: str = LOAD) -> DataFrame:
    """Add the dimension key valid right after each row's load; drop `bk` only when `how` is inner.

    Type 1 dimensions match once their key was inserted; type 2 dimensions match the version that
    was current at that load. Each row matches at most one dimension row.
    """
    if CUR_FROM in dim.columns:
        d = dim.where(F.col(CUR_FROM).isNotNull()).select(
            F.col(bk).alias("_lk"), F.col(sk), F.col(CUR_FROM).alias("_lf"), F.col(CUR_TO).alias("_lt"))
        cond = ((F.col(bk) == F.col("_lk")) & (F.col("_lf") <= F.col(load))
                & (F.col("_lt").isNull() | (F.col(load) < F.col("_lt"))))
    else:
        since = F.col(SINCE) if SINCE in dim.columns else F.lit(None).cast("timestamp")
        d = dim.select(F.col(bk).alias("_lk"), F.col(sk), since.alias("_lf"))
        cond = (F.col(bk) == F.col("_lk")) & (F.col("_lf").isNull() | (F.col("_lf") <= F.col(load)))
    out = rows.join(d, cond, how).drop("_lk", "_lf", "_lt")
    return out.drop(bk) if how == "inner" else out


def dim_customer(batch: DataFrame, target: DataFrame) -> DataFrame:
    return history.scd1_merge(target, batch, "customer_id", "customer_key",
                              ["name", "sex", "mail", "birthdate", "signup_date"])


def dim_location(batch: DataFrame, target: DataFrame) -> DataFrame:
    return history.scd1_merge(target, batch, "location_id", "location_key",
                              ["street_address", "city", "state", "country", "zipcode"])


def dim_category(batch: DataFrame, target: DataFrame) -> DataFrame:
    return history.scd1_merge(target, batch, "category_id", "category_key", ["category_name"])


def dim_product(batch: DataFrame, target: DataFrame, ended: DataFrame | None = None) -> DataFrame:
    return history.scd2_merge(target, batch, "product_id", "product_key", "source_updated_at",
                              ["product_title", "currency", "price"], order_extra=["source_created_at"], ended=ended)


def bridge_customer_location(keyed: DataFrame, target: DataFrame) -> DataFrame:
    """Links keyed to customers and locations, versioned per link id (type 2)."""
    return history.scd2_merge(target, keyed, "customer_location_id", "customer_location_key",
                              "source_updated_at", ["location_key", "customer_key"],
                              order_extra=["source_created_at"])


def bridge_product_category(keyed: DataFrame, target: DataFrame) -> DataFrame:
    """Links from the current product version to categories, upserted as type 1."""
    return history.scd1_merge(target, keyed, "product_category_id", "product_category_key",
                              ["product_key", "category_key"])


def fact_review(keyed: DataFrame, target: DataFrame) -> DataFrame:
    return history.fact_merge(target, keyed, "review_id", "review_key", FACT_VALUES)


GOLD_ORDER = ("dim_customer", "dim_location", "dim_category", "dim_product",
              "bridge_customer_location", "bridge_product_category", "fact_review")
# Star table -> clean table whose new rows change it.
GOLD_INPUT = {
    "dim_customer": "customer", "dim_location": "location", "dim_category": "category", "dim_product": "product",
    "bridge_customer_location": "customer_location", "bridge_product_category": "product_category",
    "fact_review": "review",
}
# Linking table -> (dimension, its business key, its surrogate key) looked up for every row.
LOOKUPS = {
    "bridge_customer_location": (("dim_customer", "customer_id", "customer_key"),
                                 ("dim_location", "location_id", "location_key")),
    "bridge_product_category": (("dim_category", "category_id", "category_key"),
                                ("dim_product", "product_id", "product_key")),
    "fact_review": (("dim_customer", "customer_id", "customer_key"), ("dim_product", "product_id", "product_key"),
                    ("dim_date", "modified_date", "date_key")),
}


def _unchanged(target: DataFrame) -> DataFrame:
    """A published dimension as lookups see it when no load of the batch changes it."""
    if "is_current" not in target.columns:
        return target
    return (target.withColumn(CUR_FROM, F.when(F.col("is_current"), F.lit(history.EARLIEST).cast("timestamp")))
            .withColumn(CUR_TO, F.lit(None).cast("timestamp")))


class StarBuild:
    """Lazily merges cleaned batches into the star schema, building only what is asked for.

    batches: clean table name -> cleaned rows with `_load`.
    targets: gold table name -> current table (missing tables start empty).
    deleted: clean table name ("review" or "product") -> deletions at the source: its id, `_load` and, for products,
             source_updated_at, the day of the deletion. Deleted reviews, and reviews of deleted products, stop being current.
    """

    def __init__(self, spark: SparkSession, batches: Mapping[str, DataFrame],
                 targets: Mapping[str, DataFrame] | None = None, calendar: DataFrame | None = None,
                 deleted: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.batches = dict(batches)
        self.targets = dict(targets or {})
        self.calendar = calendar if calendar is not None else build_calendar(spark)
        self.deleted = dict(deleted or {})
        self._done: dict[str, DataFrame] = {}
        self._keyed: dict[str, DataFrame] = {}

    def target(self, name: str) -> DataFrame:
        return self.targets.get(name) if name in self.targets else empty(self.spark, name)

    def batch(self, name: str) -> DataFrame:
        if name in self.batches:
            return self.batches[name]
        return schemas.no_rows(self.spark, schemas.SILVER[name]).withColumn(LOAD, F.lit(None).cast("timestamp"))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._done:
            if name in self.targets and not {GOLD_INPUT[name]} & {*self.batches, *self.deleted}:
                self._done[name] = _unchanged(self.targets[name])
            else:
                self._done[name] = materialize(self._build(name))
        return self._done[name]

    def keyed(self, name: str) -> DataFrame:
        """The batch rows of a linking table with their dimension keys, NULL where a lookup fails; stored once."""
        if name not in self._keyed:
            rows = self.batch(GOLD_INPUT[name])
            for dim, bk, sk in LOOKUPS[name]:
                if dim == "dim_date":
                    # The calendar has one row per day of a fixed range: a few thousand rows.
                    days = F.broadcast(self.calendar.select(F.col("full_date").alias(bk), sk))
                    rows = rows.join(days, bk, "left")
                else:
                    rows = asof_lookup(rows, self[dim], bk, sk, "left")
            self._keyed[name] = materialize(rows)
        return self._keyed[name]

    def matched(self, name: str) -> DataFrame:
        """The keyed rows of a linking table whose lookups all succeeded: those that are merged."""
        return self.keyed(name).dropna(subset=[sk for _, _, sk in LOOKUPS[name]])

    def lookup_counts(self, name: str) -> DataFrame:
        """Per load: rows looked up, rows missing each key, and rows kept."""
        found = [F.col(sk).isNotNull() for _, _, sk in LOOKUPS[name]]
        kept = found[0]
        for f in found[1:]:
            kept = kept & f
        missing = [F.count_if(~f).alias(f"missing_{sk.removesuffix('_key')}")
                   for f, (_, _, sk) in zip(found, LOOKUPS[name])]
        return self.keyed(name).groupBy(LOAD).agg(F.count(F.lit(1)).alias("cleaned_rows"), *missing,
                                                  F.count_if(kept).alias("kept_rows"))

    def ended_facts(self) -> list[DataFrame]:
        """Deletions that end facts, by review_id and by the key of any version of a deleted product."""
        ended = [self.deleted["review"].select("review_id", LOAD)] if "review" in self.deleted else []
        if "product" in self.deleted:
            versions = self["dim_product"].select("product_id", "product_key")
            ended.append(materialize(self.deleted["product"].join(versions, "product_id").select("product_key", LOAD)))
        return ended

    def _build(self, name: str) -> DataFrame:
        t = self.target(name)
        if name == "fact_review":
            return history.fact_merge(t, self.matched(name), "review_id", "review_key", FACT_VALUES, ended=self.ended_facts())
        if name == "dim_product":
            return dim_product(self.batch("product"), t, self.deleted.get("product"))
        if name in LOOKUPS:
            link = {"bridge_customer_location": bridge_customer_location,
                    "bridge_product_category": bridge_product_category}[name]
            return link(self.matched(name), t)
        dimension = {"dim_customer": dim_customer, "dim_location": dim_location, "dim_category": dim_category}[name]
        return dimension(self.batch(GOLD_INPUT[name]), t)

    def table(self, name: str) -> DataFrame:
        """The gold table in its declared schema, lineage columns removed."""
        return schemas.conform(self[name], schemas.GOLD[name])


def repair_dropped_reviews(star: StarBuild) -> DataFrame:
    """The review fact after loading reviews it once dropped, whose customer and product are there by now.

    Only a review's newest row counts, so what a later load replaced stays out. The rows found are merged as
    one more load; a second repair finds none.
    """
    keys = [sk for _, _, sk in LOOKUPS["fact_review"]]
    keyed = star.keyed("fact_review")
    newest = keyed.groupBy("review_id").agg(F.max(LOAD).alias(LOAD))
    missing = keyed.where(" OR ".join(f"{k} IS NULL" for k in keys)).drop(*keys).join(newest, ["review_id", LOAD])
    products = star.table("dim_product").where("is_current").select("product_id", "product_key")
    days = F.broadcast(star.calendar.select(F.col("full_date").alias("modified_date"), "date_key"))
    found = (missing.join(star.table("dim_customer").select("customer_id", "customer_key"), "customer_id")
             .join(products, "product_id").join(days, "modified_date").withColumn(LOAD, F.lit(1)))
    return schemas.conform(fact_review(materialize(found), star.table("fact_review")), schemas.GOLD["fact_review"])


def star_from_landed(spark: SparkSession, folder: str) -> StarBuild:
    """A StarBuild over every load of the landed tables in `folder` (one Parquet file per table).

    Star tables are built on first use. Hold on to the build to run several reports on it.
    """
    return StarBuild(spark, {t: clean_batches(read_landed(spark, folder, CLEAN_SOURCES[t]), t) for t in CLEAN_SOURCES})


def dimension_history(star: StarBuild, name: str, loads: DataFrame, bk: str, sk: str) -> DataFrame:
    """A type 1 dimension as it stood after every load: one row per load and key present by then.

    loads: the load times, one `ingested_at` column. A change holds until the key's next change, so
    each changed row is repeated for the loads in between; the list of load times is the only thing
    every task receives.
    """
    values = [c for c in schemas.GOLD[name].fieldNames() if c not in (bk, sk)]
    following = F.lead(LOAD).over(Window.partitionBy(bk).orderBy(LOAD))
    changes = star.batch(GOLD_INPUT[name]).select(bk, *values, LOAD, following.alias("_next"))
    times = loads.agg(F.sort_array(F.collect_set("ingested_at"))).scalar()
    held = F.filter("_times", lambda t: (t >= F.col(LOAD)) & (F.col("_next").isNull() | (t < F.col("_next"))))
    rows = changes.withColumn("_times", times).join(star[name].select(bk, sk), bk)
    return rows.select(F.explode(held).alias("ingested_at"), *schemas.GOLD[name].fieldNames())


def current_facts(star: StarBuild) -> DataFrame:
    """Current fact rows with their calendar day (full_date, year, quarter, month)."""
    cal = F.broadcast(star.calendar.select("date_key", "full_date", "year", "quarter", "month"))
    return star.table("fact_review").where(F.col("is_current")).join(cal, "date_key")

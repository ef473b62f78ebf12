"""Reporting marts over the published star schema.

Every report starts from current fact rows dated through the calendar. Reports that reach
categories pre-aggregate facts per product first, so the many-to-many category bridge multiplies
small per-product sums, never raw facts, and a product holding a large share of reviews cannot
overload one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.calendar import week_start
from starling.operators.keys import prefix_sum
from starling.operators.recommend import recommend
from starling.plans.star import StarBuild, current_facts
from starling.session import materialize


def _avg(col: str = "star_rating"):
    return F.avg(F.col(col).cast("double"))


def facts_with_product(star: StarBuild) -> DataFrame:
    """Current facts with the product_id of their product version."""
    prod = star.table("dim_product").select("product_key", "product_id")
    return current_facts(star).join(prod, "product_key")


def product_categories(star: StarBuild) -> DataFrame:
    """Distinct (product_id, category_name) reached from any version of a product through the bridge."""
    bridge = star.table("bridge_product_category").select("product_key", "category_key")
    cats = star.table("dim_category").select("category_key", "category_name")
    prods = star.table("dim_product").select("product_key", "product_id")
    return bridge.join(cats, "category_key").join(prods, "product_key").select("product_id", "category_name").distinct()


def ratings_by_quarter_and_sex(star: StarBuild) -> DataFrame:
    cust = star.table("dim_customer").select("customer_key", "sex")
    return (current_facts(star).join(cust, "customer_key")
            .groupBy("year", "quarter", "sex")
            .agg(F.count(F.lit(1)).alias("review_count"), _avg().alias("avg_rating")))


def weekly_review_summary(star: StarBuild) -> DataFrame:
    return (current_facts(star).groupBy(week_start(F.col("full_date")).alias("week_start"))
            .agg(F.count(F.lit(1)).alias("review_count"), _avg().alias("avg_rating"),
                 F.sum(F.col("helpful_votes").cast("long")).alias("helpful_votes"),
                 F.count_if(F.col("verified_purchase")).alias("verified_reviews")))


def product_months(star: StarBuild, products: DataFrame | None = None) -> DataFrame:
    """Number (_n) and rating sum (_s) of current facts per product, year and month; of `products` (product_id) if given."""
    versions = star.table("dim_product").select("product_key", "product_id")
    if products is not None:
        versions = versions.join(products, "product_id", "left_semi")
    return (current_facts(star).join(versions, "product_key").groupBy("product_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("_n"), F.sum("star_rating").alias("_s")))


def monthly_category_ratings(star: StarBuild) -> DataFrame:
    return (product_months(star).join(product_categories(star), "product_id")
            .groupBy("year", "month", "category_name")
            .agg(F.sum("_n").alias("review_count"), (F.sum("_s") / F.sum("_n")).cast("double").alias("avg_rating")))


def monthly_changes(before: StarBuild, after: StarBuild, changed: tuple[StarBuild, StarBuild], relinked: bool) -> DataFrame:
    """What to add to the monthly category ratings of `before` to get those of `after`: number (_n) and rating sum (_s).

    changed: both again, with only those facts that may differ. relinked: whether products may have changed category.
    """
    less = lambda df: df.withColumns({"_n": -F.col("_n"), "_s": -F.col("_s")})
    total = [F.sum("_n").alias("_n"), F.sum("_s").alias("_s")]
    keys = ["year", "month", "category_name"]
    facts = (product_months(changed[1]).unionByName(less(product_months(changed[0]))).groupBy("product_id", "year", "month")
             .agg(*total).where("_n <> 0 OR _s <> 0"))
    found = facts.join(product_categories(after), "product_id").select(*keys, "_n", "_s")
    if relinked:
        sign = lambda star, n: product_categories(star).withColumn("_sign", F.lit(n))
        links = materialize(sign(after, 1).unionByName(sign(before, -1)).groupBy("product_id", "category_name")
                            .agg(F.sum("_sign").alias("_sign")).where("_sign <> 0"))
        moved = product_months(before, links.select("product_id")).join(links, "product_id")
        found = found.unionByName(moved.select(*keys, F.col("_sign") * F.col("_n"), F.col("_sign") * F.col("_s")).toDF(*keys, "_n", "_s"))
    return found.groupBy(*keys).agg(*total).where("_n <> 0 OR _s <> 0")


def regional_ratings(star: StarBuild) -> DataFrame:
    """Reviews and average rating per year and region (country and state) of the customer.

    A customer with current locations in n regions counts 1/n in each, so a year's weights add up to its reviews;
    customers without a location form a region of NULLs.
    """
    places = star.table("dim_location").select("location_key", "country", "state")
    regions = (star.table("bridge_customer_location").where("is_current").select("customer_key", "location_key")
               .join(places, "location_key").select("customer_key", "country", "state").distinct())
    shares = regions.join(regions.groupBy("customer_key").agg((1 / F.count("*")).alias("share")), "customer_key")
    yearly = current_facts(star).groupBy("year", "customer_key").agg(F.count("*").alias("_n"), F.sum("star_rating").alias("_s"))
    share = F.coalesce("share", F.lit(1.0))
    return yearly.join(shares, "customer_key", "left").groupBy("year", "country", "state").agg(
        F.sum(share * F.col("_n")).alias("weighted_reviews"),
        (F.sum(share * F.col("_s")) / F.sum(share * F.col("_n"))).alias("avg_rating"), F.count("*").alias("customers"))


def complaint_words(star: StarBuild, keep: int = 20) -> DataFrame:
    """Per category the words that low ratings (1, 2) hold more often than high ones (4, 5), by difference of shares."""
    rated = facts_with_product(star).where("star_rating <> 3").select(
        "product_id", (F.col("star_rating") < 3).cast("int").alias("low"), "review_headline", "review_body")
    text = F.lower(F.concat_ws("\n", *(F.replace(c, F.lit("<br />"), F.lit(" ")) for c in ("review_headline", "review_body"))))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{M}]+)"), 1))
    counts = [F.sum("low").alias("low_reviews"), F.sum(1 - F.col("low")).alias("high_reviews")]
    totals = [F.sum("low_reviews").alias("low_reviews"), F.sum("high_reviews").alias("high_reviews")]
    categories = materialize(product_categories(star))
    sizes = (rated.groupBy("product_id").agg(*counts).join(categories, "product_id").groupBy("category_name").agg(*totals)
             .toDF("category_name", "_low", "_high"))
    found = (rated.select("product_id", "low", F.explode(words).alias("word")).groupBy("product_id", "word").agg(*counts)
             .join(categories, "product_id").groupBy("category_name", "word").agg(*totals)).join(sizes, "category_name")
    # The shares' difference times both sizes, in whole numbers: the same order within a category, and exact.
    score = F.col("low_reviews") * F.col("_high") - F.col("high_reviews") * F.col("_low")
    rank = F.row_number().over(Window.partitionBy("category_name").orderBy(F.desc("_score"), "word"))
    return (found.withColumn("_score", score).where("_score > 0 AND _high > 0").withColumn("rank", rank).where(F.col("rank") <= keep)
            .select("category_name", "rank", "word", "low_reviews", "high_reviews"))


def market_segments(star: StarBuild, segments: int = 4, starts: int = 8) -> DataFrame:
    """Markets (a category in a marketplace) grouped by size, rating, verified share and growth with k-means.

    There are no more markets than marketplaces times allowed categories, so they fit one partition; in a fixed
    order there, the groups don't depend on how the facts were divided. The best of several starts counts.
    """
    yearly = (facts_with_product(star).groupBy("product_id", "marketplace", "year")
              .agg(F.count("*").alias("_n"), F.sum("star_rating").alias("_s"), F.count_if("verified_purchase").alias("_v")))
    totals = [F.sum(c).alias(c) for c in ("_n", "_s", "_v")]
    per_year = materialize(yearly.join(product_categories(star), "product_id")
                           .groupBy("marketplace", "category_name", "year").agg(*totals))
    recent = F.when(F.col("year") == per_year.agg(F.max("year")).scalar(), F.col("_n")).otherwise(0)
    markets = per_year.withColumn("_recent", recent).groupBy("marketplace", "category_name").agg(*totals, F.sum("_recent").alias("_recent"))
    markets = materialize(markets.select(
        "marketplace", "category_name", F.col("_n").alias("review_count"), (F.col("_s") / F.col("_n")).alias("avg_rating"),
        (F.col("_v") / F.col("_n")).alias("verified_share"), (F.col("_recent") / F.col("_n")).alias("recent_share")))
    profile = [F.log("review_count"), *map(F.col, ("avg_rating", "verified_share", "recent_share"))]
    profile = [F.round(p, 12) for p in profile]  # sums taken in another order differ in the last digits
    if markets.isEmpty():
        return markets.withColumn("segment", F.lit(None).cast("int"))
    spread = markets.agg(*(F.struct(F.avg(p).alias("mean"), F.stddev_pop(p).alias("deviation")).alias(f"p{i}")
                           for i, p in enumerate(profile))).first()
    scaled = [F.round((p - s.mean) / s.deviation, 9) if s.deviation else F.lit(0.0) for p, s in zip(profile, spread, strict=True)]
    ordered = materialize(markets.withColumn("profile", array_to_vector(F.array(*scaled))).repartition(1)
                          .sortWithinPartitions("marketplace", "category_name"))
    models = [KMeans(k=segments, seed=seed, featuresCol="profile", predictionCol="segment", maxIter=50).fit(ordered)
              for seed in range(starts)]
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(ordered).select(*markets.columns, (F.col("segment") + 1).alias("segment"))


def marketplace_summary(star: StarBuild) -> DataFrame:
    return (current_facts(star).groupBy("marketplace", "year")
            .agg(F.count(F.lit(1)).alias("review_count"), _avg().alias("avg_rating"),
                 F.count_if(F.col("verified_purchase")).alias("verified_reviews"),
                 F.count_distinct("customer_key").alias("customers")))


def rating_drill_down(star: StarBuild) -> DataFrame:
    """Counts at (year, quarter, month), (year, quarter), (year) and the grand total via one rollup."""
    g = (current_facts(star).rollup("year", "quarter", "month")
         .agg(F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("review_count"), _avg().alias("avg_rating")))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3))
    return g.select(level.cast("int").alias("level"), "year", "quarter", "month", "review_count", "avg_rating")


def product_abc_class(star: StarBuild, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """A/B/C classes by cumulative share of current reviews, most reviewed products first.

    The running total is a distributed prefix sum (range buckets plus bucket offsets), not a
    window over one partition.
    """
    counts = facts_with_product(star).groupBy("product_id").agg(F.count(F.lit(1)).alias("review_count"))
    total = counts.agg(F.sum("review_count")).scalar()
    ranked = prefix_sum(counts.withColumn("_neg", -F.col("review_count")), ["_neg", "product_id"],
                        "review_count", "_cum")
    prior = (F.col("_cum") - F.col("review_count")) / total
    return ranked.select(
        "product_id", "review_count", (F.col("_cum") / total).cast("double").alias("cumulative_share"),
        F.when(prior < a_share, "A").when(prior < b_share, "B").otherwise("C").alias("abc_class"))


def customer_segments(star: StarBuild, heavy: int = 20, regular: int = 5) -> DataFrame:
    cust = star.table("dim_customer").select("customer_key", "customer_id")
    per = (current_facts(star).groupBy("customer_key")
           .agg(F.count(F.lit(1)).alias("review_count"), F.sum("star_rating").alias("_s"),
                F.min("full_date").alias("first_review"), F.max("full_date").alias("last_review")))
    return per.join(cust, "customer_key").select(
        "customer_id", "review_count", (F.col("_s") / F.col("review_count")).cast("double").alias("avg_rating"),
        "first_review", "last_review",
        F.when(F.col("review_count") >= heavy, "heavy").when(F.col("review_count") >= regular, "regular")
        .otherwise("light").alias("segment"))


def rating_histogram_per_product(star: StarBuild) -> DataFrame:
    return (facts_with_product(star).groupBy("product_id")
            .agg(*[F.count_if(F.col("star_rating") == n).alias(f"stars_{n}") for n in range(1, 6)],
                 F.count(F.lit(1)).alias("review_count"), _avg().alias("avg_rating")))


def verified_rating_gap(star: StarBuild) -> DataFrame:
    v = F.col("verified_purchase")
    g = (facts_with_product(star).groupBy("product_id")
         .agg(F.count_if(v).alias("verified_reviews"), F.count_if(~v).alias("unverified_reviews"),
              F.avg(F.when(v, F.col("star_rating").cast("double"))).alias("verified_avg"),
              F.avg(F.when(~v, F.col("star_rating").cast("double"))).alias("unverified_avg")))
    return (g.where((F.col("verified_reviews") > 0) & (F.col("unverified_reviews") > 0))
            .withColumn("rating_gap", F.col("verified_avg") - F.col("unverified_avg")))


def monthly_new_reviewers(star: StarBuild) -> DataFrame:
    facts = current_facts(star)
    first = facts.groupBy("customer_key").agg(F.min("full_date").alias("_first"))
    x = facts.join(first, "customer_key").withColumn(
        "_is_new", (F.year("_first") == F.col("year")) & (F.month("_first") == F.col("month")))
    g = x.groupBy("year", "month").agg(
        F.count_distinct("customer_key").alias("active_customers"),
        F.count_distinct(F.when(F.col("_is_new"), F.col("customer_key"))).alias("new_customers"))
    return g.withColumn("returning_customers", F.col("active_customers") - F.col("new_customers"))


def _month_index(d):
    return F.year(d) * 12 + F.month(d)


def signup_cohort_activity(star: StarBuild) -> DataFrame:
    cust = (star.table("dim_customer").where(F.col("signup_date").isNotNull())
            .select("customer_key", F.trunc("signup_date", "month").alias("cohort_month")))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (current_facts(star).join(cust, "customer_key")
           .withColumn("months_since_signup", (_month_index(F.col("full_date")) - _month_index(F.col("cohort_month"))).cast("int"))
           .groupBy("cohort_month", "months_since_signup")
           .agg(F.count_distinct("customer_key").alias("active_customers")))
    return act.join(sizes, "cohort_month").select("cohort_month", "months_since_signup", "cohort_size",
                                                  "active_customers")


def top_products_per_category(star: StarBuild, k: int = 10) -> DataFrame:
    """The k most reviewed products per category; Spark keeps at most k rows per category per task."""
    per_product = (facts_with_product(star).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("review_count"), F.sum("star_rating").alias("_s")))
    x = per_product.join(product_categories(star), "product_id")
    w = Window.partitionBy("category_name").orderBy(F.col("review_count").desc(), "product_id")
    return (x.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("category_name", F.col("rank").cast("int"), "product_id", "review_count",
                    (F.col("_s") / F.col("review_count")).cast("double").alias("avg_rating")))


# How many pairs of products a task makes, and how many products of one customer meet the others in one task.
PAIRS_A_TASK = 2_000_000
PRODUCTS_A_PIECE = 1000


def also_reviewed(star: StarBuild, k: int = 10, least: int = 2) -> DataFrame:
    """For each product the `k` others that share most reviewers with it, `least` or more.

    Products with fewer reviewers can have no partner and are left out before products meet. Each pair is
    counted once and turned round afterwards. Pairs are made in as many tasks as their number asks for, and the
    products of a very active customer are divided among several.
    """
    products = star.table("dim_product").select("product_key", "product_id")
    seen = materialize(star.table("fact_review").where("is_current").select("customer_key", "product_key")
                       .join(products, "product_key").select("customer_key", "product_id").distinct())
    known = seen.groupBy("product_id").count().where(F.col("count") >= least).select("product_id")
    seen = materialize(seen.join(known, "product_id"))
    active = seen.groupBy("customer_key").agg(F.count(F.lit(1)).alias("_n"))
    tasks = 1 + (active.agg(F.sum(F.col("_n") * F.col("_n"))).first()[0] or 0) // PAIRS_A_TASK
    pieces = F.ceil(F.col("_n") / PRODUCTS_A_PIECE).cast("int")
    seen = seen.join(active.select("customer_key", pieces.alias("_pieces")), "customer_key")
    one = seen.select("customer_key", "product_id", F.pmod(F.xxhash64("product_id"), "_pieces").cast("int").alias("_piece"))
    other = seen.select("customer_key", F.col("product_id").alias("also_product_id"),
                        F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1)).alias("_piece"))
    meet = ["customer_key", "_piece"]
    pairs = (one.repartition(tasks, *meet).join(other.repartition(tasks, *meet), meet).where("product_id < also_product_id")
             .groupBy("product_id", "also_product_id").agg(F.count(F.lit(1)).alias("shared_customers"))
             .where(F.col("shared_customers") >= least))
    both = F.explode(F.array(F.struct("product_id", "also_product_id"),
                             F.struct(F.col("also_product_id").alias("product_id"),
                                      F.col("product_id").alias("also_product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("shared_customers"), "also_product_id")
    return (pairs.select(both.alias("p"), "shared_customers").select("p.*", "shared_customers")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("product_id", "rank", "also_product_id", "shared_customers"))


def reviewed_before(star: StarBuild) -> tuple[DataFrame, DataFrame]:
    """What customers reviewed, as (customer_id, product_id), without and only the product each reviewed last.

    The last product is set apart for customers with two or more, to judge recommendations by it.
    """
    cust = star.table("dim_customer").select("customer_key", "customer_id")
    facts = facts_with_product(star).join(cust, "customer_key")
    latest = F.max(F.struct("full_date", "review_key")).alias("_latest")
    pairs = materialize(facts.groupBy("customer_id", "product_id").agg(latest))
    last = (pairs.groupBy("customer_id").agg(F.count("*").alias("_n"), F.max_by("product_id", "_latest").alias("product_id"))
            .where("_n > 1").select("customer_id", "product_id"))
    last = materialize(last)
    return pairs.drop("_latest").join(last, ["customer_id", "product_id"], "left_anti"), last


def product_recommendations(star: StarBuild, k: int = 10) -> DataFrame:
    """For each customer `k` products they haven't reviewed, learned from all reviews but each customer's last product."""
    return recommend(reviewed_before(star)[0], "customer_id", "product_id", k)


def customer_current_locations(star: StarBuild) -> DataFrame:
    bridge = star.table("bridge_customer_location").where(F.col("is_current"))
    cust = star.table("dim_customer").select("customer_key", "customer_id")
    loc = star.table("dim_location").select("location_key", "location_id", "city", "state", "country", "zipcode")
    return bridge.join(cust, "customer_key").join(loc, "location_key").select(
        "customer_id", "location_id", "city", "state", "country", "zipcode", "valid_from")


def review_wide(star: StarBuild) -> DataFrame:
    """One row per current review; categories and cities are pre-collected per product / customer
    (distinct and sorted) so many-to-many links never repeat a fact."""
    cust = star.table("dim_customer").select("customer_key", "customer_id", F.col("name").alias("customer_name"), "sex")
    prod = star.table("dim_product").select("product_key", "product_id", "product_title", "price")
    cats = product_categories(star).groupBy("product_id").agg(
        F.sort_array(F.collect_set("category_name")).alias("categories"))
    bridge = star.table("bridge_customer_location").where(F.col("is_current")).select("customer_key", "location_key")
    cities = (bridge.join(star.table("dim_location").select("location_key", "city"), "location_key")
              .groupBy("customer_key").agg(F.sort_array(F.collect_set("city")).alias("cities")))
    empty = F.array().cast("array<string>")
    return (current_facts(star).join(cust.join(cities, "customer_key", "left"), "customer_key", "left")
            .join(prod.join(cats, "product_id", "left"), "product_key", "left")
            .select("review_key", "review_id", "full_date", "star_rating", "helpful_votes", "verified_purchase",
                    "customer_id", "customer_name", "sex", "product_id", "product_title", "price",
                    F.coalesce("categories", empty).alias("categories"), F.coalesce("cities", empty).alias("cities")))


def product_snapshot_as_of(dim_product: DataFrame, day: dt.date) -> DataFrame:
    d = F.lit(day)
    valid = dim_product.where((F.col("valid_from") <= d) & (F.col("valid_to").isNull() | (d < F.col("valid_to"))))
    w = Window.partitionBy("product_id").orderBy(F.col("valid_from").desc(), F.col("product_key").desc())
    return (valid.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
            .select("product_id", "product_key", "product_title", "currency", "price"))


def product_price_changes(dim_product: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("valid_from", "product_key")
    prev = F.lag("price").over(w)
    has_prev = F.lag(F.lit(1)).over(w).isNotNull()
    x = dim_product.select("product_key", "product_id", "valid_from", "price", prev.alias("previous_price"),
                           has_prev.alias("_has_prev")).where(F.col("_has_prev"))
    change = (F.col("price") - F.col("previous_price")).cast("decimal(11,2)")
    pct = F.when(F.col("previous_price") != 0,
                 change.cast("double") / F.col("previous_price").cast("double"))
    return x.select("product_key", "product_id", "valid_from", "previous_price", "price",
                    change.alias("price_change"), pct.alias("pct_change"))


def review_product_as_of(star: StarBuild) -> DataFrame:
    """Each current review with the product version valid on the review's day (not at load time)."""
    facts = facts_with_product(star).select("review_key", "review_id", "full_date", "product_id")
    versions = star.table("dim_product").select(
        F.col("product_id").alias("_pid"), F.col("product_key").alias("product_key_at_review"),
        F.col("price").alias("price_at_review"), F.col("valid_from").alias("_vf"), F.col("valid_to").alias("_vt"))
    cond = ((F.col("product_id") == F.col("_pid")) & (F.col("_vf") <= F.col("full_date"))
            & (F.col("_vt").isNull() | (F.col("full_date") < F.col("_vt"))))
    w = Window.partitionBy("review_key").orderBy(F.col("_vf").desc_nulls_last(),
                                                 F.col("product_key_at_review").desc_nulls_last())
    return (facts.join(versions, cond, "left").withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1)
            .select("review_key", "review_id", "full_date", "product_id", "product_key_at_review", "price_at_review"))


def product_category_drift(star: StarBuild) -> DataFrame:
    """Category links that point at a superseded product version, with how far behind they are."""
    newest_first = Window.partitionBy("product_id").orderBy(F.col("product_key").desc())
    versions = star.table("dim_product").select(
        "product_id", "product_key", "is_current", F.col("valid_to").alias("superseded_on"),
        F.max(F.when(F.col("is_current"), F.col("product_key"))).over(Window.partitionBy("product_id"))
        .alias("current_product_key"),
        (F.row_number().over(newest_first) - 1).cast("long").alias("versions_behind"))
    return (star.table("bridge_product_category").join(versions.where(~F.col("is_current")), "product_key")
            .select("product_category_id", "product_id", "category_key", "product_key", "current_product_key",
                    "superseded_on", "versions_behind"))

"""Recommendations from what all users have seen, by groups of users with like taste.

Scoring every user against every item grows with their product. Here users are divided into a few
groups, items are ranked once per group, and each user gets the first items of their group's list that are new
to them, so the work grows with the pairs given plus `k` rows a user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.keys import number_rows
from starling.session import materialize

SHARES = [step / 20 for step in range(20)]  # how much a group's own ranking can count beside everyone's
FIRST_PLACES = 1000  # of each group's list, sent to every task; few users need more


def _tastes(known: DataFrame, rank: int) -> DataFrame:
    """The direction (taste) of every user's (_user) latent factors, learned from `known`."""
    model = ALS(rank=rank, implicitPrefs=True, alpha=10.0, regParam=0.05, seed=1, userCol="_user", itemCol="_item",
                ratingCol="_one").fit(known.withColumn("_one", F.lit(1.0)))
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    unit = F.transform("features", lambda x: F.when(length > 0, x / length).otherwise(0.0))
    return materialize(model.userFactors.select(F.col("id").alias("_user"), array_to_vector(unit).alias("taste")))


def _grouped(tastes: DataFrame, groups: int) -> DataFrame:
    """A group number (_group) for every user."""
    found = KMeans(k=groups, seed=1, solver="row", featuresCol="taste", predictionCol="_group").fit(tastes)
    return materialize(found.transform(tastes).select("_user", "_group"))


def _shares(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Per group and item, the item's share of the group's pairs (_near) and of all pairs (_far)."""
    counts = materialize(pairs.join(members, "_user").groupBy("_group", "_item").agg(F.count("*").alias("_n")))
    sizes = counts.groupBy("_group").agg(F.sum("_n").alias("_size"))
    everywhere = counts.groupBy("_item").agg(F.sum("_n").alias("_all"))
    total = counts.agg(F.sum("_n")).scalar()
    listed = everywhere.join(F.broadcast(sizes))  # one row per group, of which there is a fixed number
    return listed.join(counts, ["_group", "_item"], "left").select(
        "_group", "_item", (F.coalesce("_n", F.lit(0)) / F.col("_size")).alias("_near"), (F.col("_all") / total).alias("_far"))


def _own_share(shares: DataFrame, members: DataFrame, unseen: DataFrame) -> tuple[float, float]:
    """The likelihood of pairs that the groups were not made from, and how much the group's ranking must count for it."""
    tried = unseen.join(members, "_user").join(shares, ["_group", "_item"])
    fits = tried.agg(*(F.sum(F.log(F.lit(w) * F.col("_near") + F.lit(1 - w) * F.col("_far"))).alias(str(i))
                       for i, w in enumerate(SHARES))).first()
    return max(zip(fits, SHARES, strict=True)) if fits[0] is not None else (0.0, 0.0)


def recommend(pairs: DataFrame, user: str, item: str, k: int = 10, groups: Sequence[int] = (8, 16, 32),
              rank: int = 16) -> DataFrame:
    """The `k` best items for every `user` among those that the user has no row with, as (user, rank, item).

    An item scores by its share of what the user's group has seen, mixed with its share of what everybody has seen.
    One pair of every user with several is set aside to learn the mix and which number of `groups` foretells most:
    where taste tells nothing, the most popular items win. Users get fewer than `k` items only if no others exist. Rows with a null count for nothing, repeated
    rows count once, and an empty table gives an empty result. Equal scores go by item.
    """
    seen = materialize(pairs.select(user, item).dropna().distinct())
    if seen.isEmpty():
        return seen.select(user, F.lit(1).alias("rank"), item)
    users = number_rows(seen.select(user).distinct(), [user], "_user")
    items = number_rows(seen.select(item).distinct(), [item], "_item")
    seen = materialize(seen.join(users, user).join(items, item).select("_user", "_item"))
    any_one = F.min_by("_item", F.xxhash64("_user", "_item")).alias("_item")
    own = seen.groupBy("_user").agg(F.count("*").alias("_own"), any_one)
    aside = materialize(own.where("_own > 1").select("_user", "_item"))
    known = materialize(seen.join(aside, ["_user", "_item"], "left_anti"))
    tastes = _tastes(known, rank)
    divided = [_grouped(tastes, n) for n in groups]
    tried = [(*_own_share(_shares(known, members), members, aside), members) for members in divided]
    _, weight, members = max(tried, key=lambda t: t[0])

    score = F.lit(weight) * F.col("_near") + F.lit(1 - weight) * F.col("_far")
    ranked = _shares(seen, members).select("_group", "_item", score.alias("_score"))
    places = number_rows(ranked, [F.desc("_score"), "_item"], "_place", group="_group")
    wanted = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_own") + k))
    asked = own.join(members, "_user").select("_user", "_group", wanted.alias("_place"))
    early = F.col("_place") <= FIRST_PLACES
    offered = (asked.where(early).join(F.broadcast(places.where(early)), ["_group", "_place"])
               .unionByName(asked.where(~early).join(places.where(~early), ["_group", "_place"])))
    new = offered.join(seen, ["_user", "_item"], "left_anti")
    best = new.withColumn("rank", F.row_number().over(Window.partitionBy("_user").orderBy("_place"))).where(F.col("rank") <= k)
    return best.join(users, "_user").join(items, "_item").select(user, "rank", item)

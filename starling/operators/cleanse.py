"""Declarative cleaning of landed rows into the clean layer.

One operator, `cleanse`, runs the same step order for every table:

    select and rename -> fill defaults -> drop NULLs -> distinct -> trim -> map -> filter -> cast

and seven specs describe the review warehouse's tables. Trimming runs after de-duplication, so rows
that only differ in outer spaces both survive and end up equal. The whole pipeline is narrow except
for the distinct, which Spark plans as a partial plus final hash aggregate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling import schemas
from starling.functions import vocab


@dataclass(frozen=True)
class CleanSpec:
    """How to clean one landed table.

    columns: (source column, clean column) pairs in output order; unlisted columns are dropped.
    defaults: clean column -> value used for NULL.
    required: clean columns that must be non-NULL; None means every column.
    maps: clean column -> function applied after trimming.
    keep: predicate (after mapping) a row must satisfy, or None.
    output: the clean schema; the final select casts to it.
    """

    name: str
    columns: Sequence[tuple[str, str]]
    output: T.StructType
    defaults: Mapping[str, object] = field(default_factory=dict)
    required: Sequence[str] | None = None
    maps: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)
    keep: Callable[[], Column] | None = None


STEPS = ("input", "after_nulls", "after_distinct", "output")


def _count_step(df: DataFrame, observations: dict | None, name: str, step: str) -> DataFrame:
    if observations is None:
        return df
    obs = Observation(f"{name}:{step}")
    observations[step] = obs
    return df.observe(obs, F.count(F.lit(1)).alias("rows"))


def cleanse(df: DataFrame, spec: CleanSpec, carry: Sequence[str] = (),
            observations: dict | None = None) -> DataFrame:
    """Clean `df` by `spec`.

    carry: extra columns (e.g. the load time) kept through every step; they take part in the
    de-duplication, so duplicates are only removed within equal carry values.
    observations: if a dict is given, row counts at the input, after NULL removal, after distinct
    and at the output are gathered in the same pass through `DataFrame.observe` and stored there.
    """
    carry = list(carry)
    df = _count_step(df, observations, spec.name, "input")
    out_names = [c for _, c in spec.columns]
    types = {f.name: f.dataType for f in spec.output.fields}

    x = df.select(*[F.col(c) for c in carry], *[F.col(s).alias(c) for s, c in spec.columns])
    if spec.defaults:
        x = x.select(*[F.col(c) for c in carry], *[
            F.coalesce(F.col(c), F.lit(spec.defaults[c]).cast(x.schema[c].dataType)).alias(c)
            if c in spec.defaults else F.col(c) for c in out_names])
    required = list(spec.required) if spec.required is not None else out_names
    x = x.dropna(how="any", subset=required)
    x = _count_step(x, observations, spec.name, "after_nulls")
    x = x.distinct()
    x = _count_step(x, observations, spec.name, "after_distinct")

    strings = {f.name for f in x.schema.fields if isinstance(f.dataType, T.StringType)}
    x = x.select(*[F.col(c) for c in carry], *[
        vocab.space_trim(F.col(c)).alias(c) if c in strings else F.col(c) for c in out_names])
    if spec.maps:
        x = x.select(*[F.col(c) for c in carry], *[
            spec.maps[c](F.col(c)).alias(c) if c in spec.maps else F.col(c) for c in out_names])
    if spec.keep is not None:
        x = x.where(spec.keep())
    x = x.select(*[F.col(c) for c in carry],
                 *[F.col(f.name).cast(types[f.name]).alias(f.name) for f in spec.output.fields])
    return _count_step(x, observations, spec.name, "output")


def _same(*names: str) -> list[tuple[str, str]]:
    return [(n, n) for n in names]


SPECS: dict[str, CleanSpec] = {
    # Shoppers: drop credentials and the change date, code sex.
    "customer": CleanSpec(
        name="customer",
        columns=[("id", "customer_id"), *_same("name", "sex", "mail", "birthdate"), ("created_at", "signup_date")],
        output=schemas.SILVER["customer"],
        defaults={"name": "Unknown", "sex": "Other", "mail": "unknown@gmail.com",
                  "birthdate": dt.date(1900, 1, 1)},
        required=["customer_id"],
        maps={"sex": vocab.sex_code},
    ),
    # Addresses: zip codes become six-character text.
    "location": CleanSpec(
        name="location",
        columns=[("id", "location_id"), *_same("street_address", "city", "state", "country", "zipcode")],
        output=schemas.SILVER["location"],
        maps={"zipcode": lambda c: F.lpad(c.cast("string"), 6, "0")},
    ),
    "customer_location": CleanSpec(
        name="customer_location",
        columns=[("id", "customer_location_id"), *_same("customer_id", "location_id"),
                 ("created_at", "source_created_at"), ("updated_at", "source_updated_at")],
        output=schemas.SILVER["customer_location"],
    ),
    # Product versions: the version id is dropped first, so equal versions collapse.
    "product": CleanSpec(
        name="product",
        columns=[*_same("product_id", "product_title", "currency", "price"),
                 ("created_at", "source_created_at"), ("updated_at", "source_updated_at")],
        output=schemas.SILVER["product"],
    ),
    "category": CleanSpec(
        name="category",
        columns=[("id", "category_id"), ("category_name", "category_name")],
        output=schemas.SILVER["category"],
        maps={"category_name": vocab.category_name},
    ),
    "product_category": CleanSpec(
        name="product_category",
        columns=[("id", "product_category_id"), *_same("product_id", "category_id")],
        output=schemas.SILVER["product_category"],
    ),
    # Reviews: fill defaults, code rating and verified flag, drop invalid ratings.
    "review": CleanSpec(
        name="review",
        columns=[("id", "review_id"), *_same("customer_id", "product_id", "star_rating", "helpful_votes",
                                              "total_votes", "marketplace", "verified_purchase",
                                              "review_headline", "review_body"),
                 ("updated_at", "modified_date")],
        output=schemas.SILVER["review"],
        defaults={"helpful_votes": 0, "total_votes": 0, "marketplace": "Unknown", "verified_purchase": "N",
                  "review_headline": "", "review_body": ""},
        required=["review_id", "customer_id", "product_id", "star_rating"],
        maps={"star_rating": vocab.star_rating, "verified_purchase": vocab.verified_flag},
        keep=lambda: F.col("star_rating").isNotNull(),
    ),
}

# Landed table feeding each clean table.
CLEAN_SOURCES = {
    "customer": "shoppers",
    "location": "addresses",
    "customer_location": "shopper_addresses",
    "product": "product_versions",
    "category": "categories",
    "product_category": "product_categories",
    "review": "reviews",
}


def clean_table(df: DataFrame, table: str, carry: Sequence[str] = (), observations: dict | None = None) -> DataFrame:
    """Clean a landed table (audit columns are ignored unless carried) into clean table `table`."""
    return cleanse(df, SPECS[table], carry=carry, observations=observations)

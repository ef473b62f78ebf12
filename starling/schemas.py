"""Declared schemas of the three warehouse layers.

Source tables are normalised review-shop tables; the raw layer adds three audit columns; the clean
layer and the star schema have fixed column lists. Surrogate keys and their foreign keys are all
BIGINT so that key arithmetic never overflows an INT column.
"""

from __future__ import annotations

import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
PRICE = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AUDIT_COLUMNS = ("_ingested_at", "_batch_id", "_is_deleted")
AUDIT_FIELDS = (("_ingested_at", T.TimestampType()), ("_batch_id", S), ("_is_deleted", B))

# Source tables, in table column order. Keys: `id` everywhere.
SOURCE = {
    "customer": _struct(("id", L), ("name", S), ("sex", S), ("mail", S), ("birthdate", D),
                        ("login_username", S), ("login_password", S), ("created_at", D), ("updated_at", D)),
    "location": _struct(("id", S), ("street_address", S), ("city", S), ("state", S), ("zipcode", I),
                        ("country", S), ("created_at", D), ("updated_at", D)),
    "customer_location": _struct(("id", L), ("customer_id", L), ("location_id", S), ("created_at", D),
                                 ("updated_at", D)),
    "phone_number": _struct(("id", S), ("phone_number", S), ("created_at", D), ("updated_at", D)),
    "customer_phone": _struct(("id", L), ("customer_id", L), ("phone_id", S), ("created_at", D),
                              ("updated_at", D)),
    "shadow_product": _struct(("id", S), ("product_id", S), ("product_title", S), ("currency", S),
                              ("price", PRICE), ("created_at", D), ("updated_at", D)),
    "category": _struct(("id", L), ("category_name", S), ("created_at", D), ("updated_at", D)),
    "product_category": _struct(("id", L), ("product_id", S), ("category_id", L), ("created_at", D),
                                ("updated_at", D)),
    "review": _struct(("id", S), ("customer_id", L), ("product_id", S), ("star_rating", S),
                      ("helpful_votes", I), ("total_votes", I), ("marketplace", S), ("verified_purchase", S),
                      ("review_headline", S), ("review_body", S), ("created_at", D), ("updated_at", D)),
}

# The landed tables as this warehouse receives them: source table -> landed table name.
LANDED_NAMES = {
    "customer": "shoppers",
    "location": "addresses",
    "customer_location": "shopper_addresses",
    "phone_number": "phones",
    "customer_phone": "shopper_phones",
    "category": "categories",
    "shadow_product": "product_versions",
    "product_category": "product_categories",
    "review": "reviews",
}
SOURCE_OF_LANDED = {v: k for k, v in LANDED_NAMES.items()}


def raw_schema(source: str) -> T.StructType:
    """Raw (bronze) schema: the source columns followed by the audit columns."""
    return T.StructType(list(SOURCE[source].fields) + [T.StructField(n, t, True) for n, t in AUDIT_FIELDS])


SILVER = {
    "customer": _struct(("customer_id", L), ("name", S), ("sex", S), ("mail", S), ("birthdate", D),
                        ("signup_date", D)),
    "location": _struct(("location_id", S), ("street_address", S), ("city", S), ("state", S), ("country", S),
                        ("zipcode", S)),
    "customer_location": _struct(("customer_location_id", L), ("customer_id", L), ("location_id", S),
                                 ("source_created_at", D), ("source_updated_at", D)),
    "product": _struct(("product_id", S), ("product_title", S), ("currency", S), ("price", PRICE),
                       ("source_created_at", D), ("source_updated_at", D)),
    "category": _struct(("category_id", L), ("category_name", S)),
    "product_category": _struct(("product_category_id", L), ("product_id", S), ("category_id", L)),
    "review": _struct(("review_id", S), ("customer_id", L), ("product_id", S), ("star_rating", I),
                      ("helpful_votes", I), ("total_votes", I), ("marketplace", S), ("verified_purchase", B),
                      ("review_headline", S), ("review_body", S), ("modified_date", D)),
}

GOLD = {
    "dim_customer": _struct(("customer_key", L), ("customer_id", L), ("name", S), ("sex", S), ("mail", S),
                            ("birthdate", D), ("signup_date", D)),
    "dim_date": _struct(("date_key", L), ("full_date", D), ("day", I), ("month", I), ("month_name", S),
                        ("quarter", I), ("quarter_name", S), ("year", I), ("day_of_week", I), ("day_name", S),
                        ("week_of_year", I), ("is_weekend", B), ("is_holiday", B)),
    "dim_location": _struct(("location_key", L), ("location_id", S), ("street_address", S), ("city", S),
                            ("state", S), ("country", S), ("zipcode", S)),
    "bridge_customer_location": _struct(("customer_location_key", L), ("customer_location_id", L),
                                        ("location_key", L), ("customer_key", L), ("valid_from", D),
                                        ("valid_to", D), ("is_current", B)),
    "dim_product": _struct(("product_key", L), ("product_id", S), ("product_title", S), ("currency", S),
                           ("price", PRICE), ("valid_from", D), ("valid_to", D), ("is_current", B)),
    "dim_category": _struct(("category_key", L), ("category_id", L), ("category_name", S)),
    "bridge_product_category": _struct(("product_category_key", L), ("product_category_id", L),
                                       ("product_key", L), ("category_key", L)),
    "fact_review": _struct(("review_key", L), ("review_id", S), ("product_key", L), ("customer_key", L),
                           ("date_key", L), ("star_rating", I), ("helpful_votes", I), ("total_votes", I),
                           ("marketplace", S), ("verified_purchase", B), ("review_headline", S),
                           ("review_body", S), ("is_current", B)),
}

# Rows that a load looked up for a bridge or the fact, rows kept, and rows that lacked each dimension's key.
LOOKUP_LOG = _struct(("table_name", S), ("ingested_at", T.TimestampType()), ("cleaned_rows", L), ("kept_rows", L),
                     ("missing", T.MapType(S, L)))

MONTHLY_SUMMARY = _struct(("year", I), ("month", I), ("category_name", S), ("review_count", L), ("avg_rating", T.DoubleType()))

LAYERS = {
    "bronze": {s: raw_schema(s) for s in SOURCE},
    "silver": SILVER,
    "gold": GOLD,
}


def kept_as(field: T.StructField) -> str:
    """The column that keeps a raw column's values once newer rows bring another type, e.g. price_decimal_10_2."""
    return f"{field.name}_{re.sub('[^a-z0-9]+', '_', field.dataType.simpleString()).strip('_')}"


def in_declared_types(raw, schema: T.StructType):
    """The schema's columns of raw rows in their declared types, whichever types the rows came with."""
    def value(field: T.StructField):
        columns = [c for c in raw.schema if c.name == field.name or c.name == kept_as(T.StructField(field.name, c.dataType))]
        if [c.dataType for c in columns] == [field.dataType]:
            return F.col(field.name)
        return F.coalesce(*(F.col(c.name).try_cast(field.dataType) for c in columns)).alias(field.name)

    return raw.select(*map(value, schema))


def no_rows(spark, schema: T.StructType):
    """An empty table, known as such to the optimizer: joins and merges with it take no steps of their own."""
    return spark.range(1).where(F.lit(False)).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))


def conform(df, schema: T.StructType):
    """Select the schema's columns by name and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def fit(df, schema: T.StructType):
    """`df` in the schema's columns and types, matched by name; columns it lacks are NULL.

    Raises ValueError if it has other columns, or values that their declared type cannot hold.
    """
    if unknown := [c for c in df.columns if c not in schema.fieldNames()]:
        raise ValueError(f"columns that the table lacks: {', '.join(unknown)}")
    given = [f for f in schema.fields if f.name in df.columns and df.schema[f.name].dataType != f.dataType]

    def misfit(field: T.StructField):
        value, kind = F.col(field.name), df.schema[field.name].dataType
        fitted = value.try_cast(field.dataType)
        lost = value.isNotNull() & fitted.isNull()
        # Numbers must also keep their value: 1.5 is no INT.
        return lost | (fitted.try_cast(kind) != value) if isinstance(kind, T.NumericType) else lost

    if given:
        counts = df.agg(*(F.count_if(misfit(f)).alias(f.name) for f in given)).first().asDict()
        if wrong := [f"{name} ({n} rows)" for name, n in counts.items() if n]:
            raise ValueError(f"values that do not fit the declared type: {', '.join(wrong)}")
    return conform(df.select("*", *(F.lit(None).alias(c) for c in schema.fieldNames() if c not in df.columns)), schema)

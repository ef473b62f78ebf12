"""Data-quality checks over landed and cleaned tables.

All checks are single-pass aggregates or anti joins; their outputs are small reports (one row per
violation group, metric or load) and nothing is collected on the way.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions.vocab import VERIFIED_FALSE, VERIFIED_TRUE, rating_spellings


def primary_key_violations(tables: Mapping[str, DataFrame], key: str = "id", batch: str = "_batch_id") -> DataFrame:
    """Ids held by more than one row within one landed batch, and NULL ids, per table.

    Ids repeated across batches are versions, not violations.
    """
    parts = []
    for name, df in tables.items():
        g = df.groupBy(batch, key).agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(g.where((F.col("row_count") > 1) | F.col(key).isNull()).select(
            F.lit(name).alias("table_name"), F.col(batch).alias("batch_id"), F.col(key).cast("string").alias("id"),
            "row_count"))
    return _union(parts)


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str, relation: str) -> DataFrame:
    """Non-NULL child key values with no parent row at all, with how many child rows use each.

    Children are counted per key first, so only one row per distinct key meets the anti join.
    """
    per_key = child.where(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("child_rows"))
    missing = per_key.join(parent.select(F.col(pk).alias(fk)), fk, "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col(fk).cast("string").alias("missing_key"), "child_rows")


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """relations: (child_table, child_df, fk, parent_df, pk); relation names read 'child_table.fk'."""
    return _union([orphan_keys(c, fk, p, pk, f"{name}.{fk}") for name, c, fk, p, pk in relations])


SQL_NAMES = {T.StringType: "STRING", T.LongType: "BIGINT", T.IntegerType: "INT", T.DateType: "DATE",
             T.BooleanType: "BOOLEAN", T.TimestampType: "TIMESTAMP", T.DoubleType: "DOUBLE"}


def sql_type_name(dtype: T.DataType) -> str:
    return SQL_NAMES.get(type(dtype), dtype.simpleString().upper())


def int_text_invalid(c: Column) -> Column:
    """Non-NULL text that, trimmed of spaces, is not an optional sign and digits within INT range."""
    t = F.trim(c)
    ok = t.rlike(r"^[+-]?[0-9]+\z") & t.try_cast("int").isNotNull()
    return c.isNotNull() & ~F.coalesce(ok, F.lit(False))


BOOLEAN_TEXT = ("t", "true", "y", "yes", "1", "f", "false", "n", "no", "0")


def bool_text_invalid(c: Column) -> Column:
    return c.isNotNull() & ~F.lower(F.trim(c)).isin(*BOOLEAN_TEXT)


def schema_report(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Compare a table's columns with an expected schema, counting values that cannot convert.

    One aggregate pass counts invalid values of every mismatched column; the report rows are laid
    out from that one row with `explode`, so the result stays a lazy DataFrame.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    rows, aggs = [], []
    for f in expected.fields:
        if f.name not in actual:
            rows.append((f.name, sql_type_name(f.dataType), None, "missing", None))
        elif type(actual[f.name]) is type(f.dataType):
            rows.append((f.name, sql_type_name(f.dataType), sql_type_name(actual[f.name]), "ok", 0))
        else:
            src = F.col(f.name).cast("string")
            bad = bool_text_invalid(src) if isinstance(f.dataType, T.BooleanType) else \
                int_text_invalid(src) if isinstance(f.dataType, (T.IntegerType, T.LongType)) else \
                (src.isNotNull() & src.try_cast(f.dataType).isNull())
            aggs.append(F.count_if(bad).alias(f"_bad_{len(aggs)}"))
            rows.append((f.name, sql_type_name(f.dataType), sql_type_name(actual[f.name]), "type_mismatch",
                         f"_bad_{len(aggs) - 1}"))
    names = {f.name for f in expected.fields}
    for f in df.schema.fields:
        if f.name not in names:
            rows.append((f.name, None, sql_type_name(f.dataType), "unexpected", None))
    counts = df.agg(*aggs) if aggs else df.sparkSession.range(1).select(F.lit(0).alias("_none"))

    def lit(v, t):
        return F.lit(v).cast(t)

    entries = []
    for name, exp, act, status, inv in rows:
        inv_col = F.col(inv).cast("long") if isinstance(inv, str) else lit(inv, "long")
        entries.append(F.struct(lit(name, "string").alias("column_name"), lit(exp, "string").alias("expected_type"),
                                lit(act, "string").alias("actual_type"), lit(status, "string").alias("status"),
                                inv_col.alias("invalid_values")))
    return counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def failed_rules(rules: Sequence[tuple[str, Column]]) -> Column:
    """Names of the rules whose failure condition holds, in rule order (empty when none)."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])).cast("array<string>")


def review_rules() -> list[tuple[str, Column]]:
    """Range, cross-field and conformance rules for cleaned reviews, as (name, fails-when) pairs."""
    return [
        ("votes_non_negative", F.coalesce((F.col("helpful_votes") < 0) | (F.col("total_votes") < 0), F.lit(False))),
        ("helpful_within_total", F.coalesce(F.col("helpful_votes") > F.col("total_votes"), F.lit(False))),
        ("marketplace_code", ~F.coalesce(F.col("marketplace").rlike(r"^[A-Z]{2}\z"), F.lit(False))),
    ]


def apply_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add failed_rules and passed; callers route passed rows onward and the rest to quarantine."""
    return df.withColumn("failed_rules", failed_rules(rules)).withColumn("passed", F.size("failed_rules") == 0)


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def review_quality_profile(df: DataFrame) -> DataFrame:
    """Completeness, validity, accuracy, consistency and timeliness rates in one aggregate pass."""
    rating_ok = F.lower(F.trim(F.col("star_rating"))).isin(*rating_spellings().keys())
    verified_ok = F.lower(F.trim(F.col("verified_purchase"))).isin(*VERIFIED_TRUE, *VERIFIED_FALSE)
    complete = (F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
                & F.col("star_rating").isNotNull() & F.col("updated_at").isNotNull())
    votes = F.col("helpful_votes").isNotNull() & F.col("total_votes").isNotNull()
    lag = F.datediff(_utc_date(F.col("_ingested_at")), F.col("updated_at"))
    a = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(complete).alias("complete"),
        F.count_if(F.coalesce(rating_ok, F.lit(False))).alias("valid"),
        F.count_if(F.coalesce(verified_ok, F.lit(False))).alias("accurate"),
        F.count_if(votes).alias("n_votes"),
        F.count_if(votes & (F.col("helpful_votes") <= F.col("total_votes"))).alias("consistent"),
        F.count_if(F.col("updated_at").isNotNull()).alias("n_dated"),
        F.count_if(F.col("updated_at").isNotNull() & lag.between(0, 7)).alias("timely"),
    )
    metrics = [("completeness", "complete", "n"), ("validity", "valid", "n"), ("accuracy", "accurate", "n"),
               ("consistency", "consistent", "n_votes"), ("timeliness", "timely", "n_dated")]
    entries = [F.struct(F.lit(m).alias("metric"),
                        F.when(F.col(d) > 0, F.col(p) / F.col(d)).cast("double").alias("rate"),
                        F.col(d).cast("long").alias("rows_checked")) for m, p, d in metrics]
    return a.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def late_rows(df: DataFrame, table_name: str, load: str = "_ingested_at", ts: str = "updated_at") -> DataFrame:
    """Per load, rows whose change date is not newer than the newest date of earlier loads.

    Rows are first counted per (load, change date) in one partial aggregate; everything after
    works on that small table (bounded by #loads x #days).
    """
    pa = df.groupBy(load, ts).agg(F.count(F.lit(1)).alias("_c"))
    per_load = pa.groupBy(load).agg(F.sum("_c").alias("rows"), F.max(ts).alias("_max"))
    w = Window.orderBy(load).rowsBetween(Window.unboundedPreceding, -1)
    marks = per_load.select(load, "rows", F.max("_max").over(w).alias("_w"))
    late = (pa.join(marks.select(load, "_w"), load).where(F.col(ts) <= F.col("_w"))
            .groupBy(load).agg(F.sum("_c").alias("late_rows")))
    return marks.join(late, load, "left").select(
        F.lit(table_name).alias("table_name"), F.col(load).alias("ingested_at"), F.col("rows").cast("long"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"))

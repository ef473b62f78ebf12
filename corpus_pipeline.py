"""From raw documents to packed training sequences: filter, de-duplicate, decontaminate, pack.

Each stage takes (spark, docs, folder), where `folder` holds the labels and the benchmark, and returns the
documents it keeps; the last returns their token pieces with places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import decontaminate, packing, quality, simhash, toxicity
from starling.llm.encoding import default_tokenizer
from starling.llm.joins import beside_texts
from starling.session import store


def _row(*columns: str) -> Column:
    """What tells a row from others, also if its doc_id is null or repeats: the doc_id and a digest of `columns`.

    Rows without a doc_id sort last.
    """
    content = F.concat_ws("\0", *(F.coalesce(c, F.lit("")) for c in columns))
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"),
                    F.unhex(F.md5(content)).alias("digest"))


def _listed(rows: DataFrame) -> DataFrame:
    """The only column of `rows`, which holds `_row(...)`, ready to be joined with documents."""
    return beside_texts(rows.toDF("row").select(F.col("row.id").alias("_id"), F.col("row.digest").alias("_digest"))
                        .distinct(), "listed")


def _those(docs: DataFrame, listed: DataFrame, how: str, *columns: str) -> DataFrame:
    """`docs` whose `_row(*columns)` is listed (left_semi) or is not (left_anti)."""
    row = _row(*columns)
    return docs.join(listed, row["digest"].eqNullSafe(listed["_digest"]) & row["id"].eqNullSafe(listed["_id"]), how)


def _without(docs: DataFrame, rejected: DataFrame, *columns: str) -> DataFrame:
    """`docs` without the rows whose `_row(*columns)` is the only column of `rejected`."""
    return _those(docs, _listed(rejected), "left_anti", *columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without significant toxic passages."""
    model = toxicity.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity.score_documents(docs.withColumn("doc_id", _row("text")), model)
    return _without(docs, scored.where("score >= 0.5").select("doc_id"), "text")


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of good quality."""
    seen = ("text", "source", "lang")
    scored = quality.score_quality(docs.withColumn("_row", _row(*seen)), spark.read.parquet(f"{folder}/labels.parquet"), "_row")
    return _without(docs, scored.where("not good").select("_row"), *seen)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group; a row delivered twice stays once.

    Of a group in which no document has a doc_id, the one with the smallest digest stays.
    """
    groups = store(simhash.near_duplicates(docs.withColumn("doc_id", _row("text"))), "groups")
    kept = _without(docs, groups.where("doc_id <> component_id").select("doc_id"), "text")
    repeated = _listed(groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    return _those(kept, repeated, "left_anti", "text").unionByName(
        _those(kept, repeated, "left_semi", "text").withColumn("_row", _row("text")).dropDuplicates(["_row"]).drop("_row"))


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontaminate.find_passages(docs.withColumn("doc_id", _row("text")), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return _without(docs, found.select("doc_id"), "text")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, packed into training sequences."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; what each stage returns is stored once."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name)
    return docs

"""Token counts of documents, kept in a cache by content and tokenizer version.

A text is encoded only if neither an earlier run nor another document of this run has the same
content. New counts are appended to the cache, so the next run encodes only what is new to it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.encoding import load_encoder, texts_of, tokenizer_version
from starling.llm.joins import texts_of_ids
from starling.session import store
from starling.sources.fs import exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every whole text.

    cache: a folder of Parquet files that grows with each run; it is created when missing. A null text
    counts as empty, and a doc_id may be null. Repeated rows are returned each, an empty table gives no rows, and columns other
    than doc_id and text are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    content = F.coalesce("text", F.lit(""))
    marked = docs.select("doc_id", content.alias("text"), F.unhex(F.sha2(content, 256)).alias("digest"))
    sizes = store(marked.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    cached = spark.read.schema(CACHE_SCHEMA).parquet(cache) if exists(spark, cache) else \
        spark.createDataFrame([], CACHE_SCHEMA)
    known = cached.where(F.col("tokenizer") == version).select("digest", "n_tokens")
    # One document stands for all with its content, so copies meet only as digests.
    misses = (sizes.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(known, "digest", "left_anti")
              .select("doc_id"))

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for part in parts:
            counts = [len(encoder.encode(text)) for text in texts_of(part.column(1))]
            yield pa.record_batch([part.column(0), pa.array([version] * len(counts), pa.string()),
                                   pa.array(counts, pa.int64())], names=["digest", "tokenizer", "n_tokens"])

    (texts_of_ids(marked, misses, sizes.select("doc_id")).select("digest", "text").mapInArrow(encode, CACHE_SCHEMA)
     .write.mode("append").parquet(cache))
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)
    # Two runs at the same time may both add a text; its counts are equal.
    counted = store(counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")), "counts")
    return sizes.join(counted, "digest").select("doc_id", "n_bytes", "n_tokens",
                                                (F.col("n_tokens") > limit).alias("over_limit"))

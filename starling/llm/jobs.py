"""Training-data jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm import (chat, decontaminate, licenses, packing, quality, ranked_search, repeats, simhash, token_counts, topk,
                          toxicity, warc)
from starling.llm.encoding import default_tokenizer, load_encoder
from starling.llm.labelled import held_out
from starling.session import scratch_path

SEQUENCE_TOKENS = 1024
TOKEN_CACHE = "spark.starling.tokenCache"  # setting that names the folder where token counts are kept between runs


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold benchmark items, exactly or with small edits."""
    return decontaminate.find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces packed into training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), default_tokenizer(), SEQUENCE_TOKENS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and read them back."""
    archives = scratch_path(spark, "archives")
    manifest = warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.read_archives(manifest, archives, payloads=False).drop("payload")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the highest inner product."""
    return topk.top_k(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents state."""
    return licenses.find_licenses(table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and which exceed a training sequence.

    Counts of earlier runs are reused if the session names a cache folder in TOKEN_CACHE.
    """
    cache = spark.conf.get(TOKEN_CACHE, None) or scratch_path(spark, "token-cache")
    return token_counts.count_tokens(table(spark, folder, "documents"), default_tokenizer(), cache, SEQUENCE_TOKENS)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from labels outside the fifth that is held out."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.learn(docs, labels.where(~held_out()))
    return toxicity.score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents."""
    return quality.score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back from their token ids, and return digests of what was read."""
    tokenizer = default_tokenizer()
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for part in parts:
            rows = []
            for conv_id, ids, spans in zip(part.column(0).to_pylist(), part.column(1), part.column(2).to_pylist(),
                                           strict=True):
                ids = ids.values.to_numpy().astype(np.uint32)
                text = chat.as_text(ids, encoder)
                found = chat.read_turns(text)
                learned = "".join(chat.unescape(encoder.decode(ids[s["start"]:s["stop"]])) for s in spans)
                rows.append((conv_id, len(found), digest("".join(f"{role}\n{said}\n" for role, said in found)),
                             len(learned), digest(learned), len(text)))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                  names=[c.split()[0] for c in schema.split(", ")])

    return chat.format_conversations(turns, tokenizer).mapInArrow(read, schema)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprint."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of all documents without the passages of 50 words and more that an earlier document holds."""
    return repeats.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

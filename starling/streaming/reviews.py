"""Structured Streaming jobs over arriving review rows.

Every job reads a folder of Parquet files as a stream (one file per landed load, taken in
arrival order) and writes with a checkpoint, so a stopped job resumes exactly where it stopped:
the file sink and the foreachBatch upsert are both idempotent per micro-batch.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators.history import latest_per_key

# Lateness allowance for weekly counts.
WEEKLY_LATENESS = "14 days"


# Every micro-batch loads and commits each partition of a stream's state, however few rows arrived. A partition is kept
# on disk and can hold many millions of keys, so a stream needs few of them.
STATE_PARTITIONS = 4
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]):
    """Give session settings other values while a stream runs."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _state_settings(partitions: int) -> dict[str, str]:
    """State on disk in `partitions` parts, of which a micro-batch saves only what it changed.

    A stream that resumes keeps the number of partitions it was started with.
    """
    return {"spark.sql.streaming.stateStore.providerClass": ROCKSDB,
            "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
            "spark.sql.shuffle.partitions": str(partitions)}


def review_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream the Parquet files of `folder`, `files_per_batch` files per micro-batch, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", False).parquet(folder))


def ingest(stream: DataFrame, table_dir: str, checkpoint: str, state_partitions: int = STATE_PARTITIONS) -> None:
    """Append every arriving row to the raw table once; rerunning resumes from the checkpoint.

    Keys that the stream remembers (see `drop_seen`) are kept on disk, so they may outgrow memory.
    """
    with _settings(stream.sparkSession, _state_settings(state_partitions)):
        q = (stream.writeStream.format("parquet").option("path", table_dir).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()


def upsert_latest(stream: DataFrame, table_dir: str, checkpoint: str, key: str = "id") -> None:
    """Keep per key the newest change seen so far (latest change date, then latest arrival).

    Each micro-batch adds its newest change per key in a folder of its own, written again whole if the
    micro-batch is replayed after a crash; `read_latest` picks the newest among them. So the cost of a
    micro-batch depends on its own rows, not on the table.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, key).write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")

    q = (stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_latest(spark: SparkSession, table_dir: str, key: str = "id") -> DataFrame:
    """The table kept by `upsert_latest`: one row per key."""
    return latest_per_key(spark.read.parquet(table_dir).drop("batch"), key)


def drop_seen(stream: DataFrame, key: str = "id", ts: str = "updated_at") -> DataFrame:
    """Drop rows whose (key, change date) was already kept; undated rows all pass."""
    dated = stream.where(F.col(ts).isNotNull()).dropDuplicates([key, ts])
    return dated.unionByName(stream.where(F.col(ts).isNull()))


def weekly_change_counts(stream: DataFrame, ts: str = "updated_at", key: str = "id",
                         lateness: str = WEEKLY_LATENESS) -> DataFrame:
    """Per Monday-started week of the change date: rows and distinct ids, dropping rows later than
    the lateness allowance behind the newest change date of earlier micro-batches.

    Counts are kept per (week, id) in Spark's state; a week's distinct ids are its groups.
    """
    event = F.timestamp_seconds(F.unix_date(F.col(ts)).cast("long") * 86400)
    return (stream.where(F.col(ts).isNotNull()).withColumn("_event", event)
            .withWatermark("_event", lateness)
            .groupBy(F.window("_event", "7 days", startTime="4 days").alias("w"), key)
            .agg(F.count(F.lit(1)).alias("rows")))


def upsert_groups(stream: DataFrame, table_dir: str, checkpoint: str, state_partitions: int = STATE_PARTITIONS) -> None:
    """Record an updating (week, id) aggregate: each micro-batch writes the groups it updated to its
    own folder (rewritten whole if the micro-batch is replayed); the newest update of a group is
    its value. Nothing stored is read back while the stream runs."""

    def write(batch: DataFrame, batch_id: int) -> None:
        start_day = F.floor(F.unix_seconds(F.col("w.start")) / 86400).cast("int")
        rows = batch.select(F.date_from_unix_date(start_day).alias("week_start"), "id", "rows")
        rows.write.mode("overwrite").parquet(f"{table_dir}/batch={batch_id:012d}")

    # Test late rows against the watermark of the current micro-batch (the greatest event time of
    # all earlier micro-batches minus the allowance), not the one of the micro-batch before it.
    settings = {**_state_settings(state_partitions), "spark.sql.streaming.statefulOperator.allowMultiple": "false"}
    with _settings(stream.sparkSession, settings):
        q = (stream.writeStream.foreachBatch(write).outputMode("update").option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
        q.awaitTermination()


def latest_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current value of every (week, id) group: its update from the newest micro-batch."""
    updates = spark.read.parquet(table_dir)
    return updates.groupBy("week_start", "id").agg(F.max_by("rows", "batch").alias("rows"))


def weekly_totals(groups: DataFrame) -> DataFrame:
    return groups.groupBy("week_start").agg(F.sum("rows").cast("long").alias("review_rows"),
                                            F.count(F.lit(1)).cast("long").alias("distinct_reviews"))


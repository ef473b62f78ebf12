"""Session settings the library relies on, read from the caller's SparkSession."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`, where jobs write intermediate tables.

    The library never invents a machine-local folder: on a cluster this must be a path every
    executor can read (HDFS, object storage, a shared mount).
    """
    path = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder before running jobs that write tables")
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for what one job writes; it goes when the application ends."""
    folder = f"{shared_dir(spark)}/starling/{name}-{uuid.uuid4().hex[:12]}"
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return f"{folder}/{name}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared folder and return the stored table.

    Later steps read only the columns they use, with filters pushed to the files, and a lost executor
    costs a re-read instead of a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and cut its lineage, between the steps of a merge."""
    return store(df, "step")

"""Dimensions stored so that they can be read as they stood after any load.

Only changes are stored, each once, partitioned by the day of their load: a row of the table as one load left it.
The table after a load is the newest change of each surrogate key until then.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling import schemas
from starling.operators.history import CUR_FROM, CUR_TO, EARLIEST, LOAD, SINCE, latest_per_key
from starling.plans.star import GOLD_INPUT, StarBuild

DAY = "load_day"


def dimension_changes(star: StarBuild, name: str) -> DataFrame:
    """Every row of a dimension as each load left it that changed it: `_load` and the table's columns."""
    columns, built = schemas.GOLD[name].fieldNames(), star[name]
    if CUR_FROM not in built.columns:
        sk, bk, *values = columns
        before = star.target(name).select(*columns, F.lit(EARLIEST).cast("timestamp").alias(LOAD))
        return before.unionByName(star.batch(GOLD_INPUT[name]).select(bk, *values, LOAD).join(built.select(sk, bk), bk))
    # A version is open from its own load, unless that load brought the next one too, until the load that closes it.
    opened = F.struct(F.coalesce(SINCE, F.lit(EARLIEST).cast("timestamp")).alias(LOAD),
                      F.when(F.col(CUR_FROM).isNull(), F.col("valid_to")).alias("valid_to"), F.col(CUR_FROM).isNotNull().alias("is_current"))
    closed = F.struct(F.col(CUR_TO).alias(LOAD), "valid_to", F.lit(False).alias("is_current"))
    changes = F.explode(F.filter(F.array(opened, closed), lambda change: change[LOAD].isNotNull())).alias("change")
    kept = [c for c in columns if c not in ("valid_to", "is_current")]
    return built.select(*kept, changes).select(*kept, "change.*")


def store_changes(star: StarBuild, name: str, path: str) -> None:
    """Write all changes of a dimension to `path`."""
    changes = schemas.conform(dimension_changes(star, name), _stored(name)).withColumn(DAY, F.to_date(LOAD))
    key = schemas.GOLD[name].fieldNames()[0]
    changes.repartitionByRange(DAY, key).write.partitionBy(DAY).parquet(path)


def _stored(name: str) -> T.StructType:
    return T.StructType([*schemas.GOLD[name].fields, T.StructField(LOAD, T.TimestampType())])


def dimension_after(spark: SparkSession, name: str, path: str, load: dt.datetime | None = None) -> DataFrame:
    """A dimension stored by `store_changes` as it stood after `load`, by default the last."""
    changes = spark.read.schema(_stored(name).add(DAY, T.DateType())).parquet(path)
    if load is not None:
        until = F.lit(load).cast("timestamp")
        changes = changes.where((F.col(DAY) <= F.to_date(until)) & (F.col(LOAD) <= until))
    columns = schemas.GOLD[name].fieldNames()
    return latest_per_key(changes, columns[0], LOAD, ()).select(*columns)

"""File sources: delimited text bound by position, several formats at once, and raw-table layouts
that survive source schema changes.

Delimited files are read as text first with a NULL marker no real field can equal, which keeps an
unquoted empty field (NULL) apart from a quoted empty one (''); columns are then cast to their
declared types. Every reader is a plain `spark.read` over a folder or glob, so files are split
across tasks and nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.functions import vocab
from starling.sources import fs

# Read-side marker for unquoted empty fields; a real field never contains this control character.
NULL_MARK = "\u0000"


def read_delimited(spark: SparkSession, path: str, file_columns: Sequence[str], schema: T.StructType,
                   sep: str = ",", escape: str = '"', empty_is_null: Sequence[str] = (),
                   header: bool = True) -> DataFrame:
    """Read delimited text whose fields bind by position to `file_columns`, typed by `schema`.

    Text columns keep '' apart from NULL; non-text columns (and those in empty_is_null) read ''
    as NULL. Lines with the wrong number of fields, or values that cannot be cast, fail the load.
    Returns the columns in `schema` order.
    """
    text_schema = T.StructType([T.StructField(c, T.StringType(), True) for c in file_columns])
    raw = (spark.read.schema(text_schema)
           .option("header", header).option("sep", sep).option("quote", '"').option("escape", escape)
           .option("multiLine", True).option("mode", "FAILFAST").option("nullValue", NULL_MARK)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    empties = set(empty_is_null)
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if not isinstance(f.dataType, T.StringType) or f.name in empties:
            c = F.nullif(c, F.lit(""))
        cols.append(c.cast(f.dataType).alias(f.name) if not isinstance(f.dataType, T.StringType) else c.alias(f.name))
    return raw.select(*cols)


def quoted_field(c: Column, dtype: T.DataType, escape: str = '"') -> Column:
    """One delimited field: text double-quoted with inner quotes escaped, other values bare, NULL empty."""
    if isinstance(dtype, T.StringType):
        if escape == '"':
            body = F.replace(c, F.lit('"'), F.lit('""'))
        else:
            body = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        return F.when(c.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), body, F.lit('"')))
    if isinstance(dtype, T.DateType):
        return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))
    return F.coalesce(c.cast("string"), F.lit(""))


def delimited_lines(df: DataFrame, columns: Sequence[str], sep: str = ",", escape: str = '"') -> DataFrame:
    """Render rows as delimited text lines (column `value`) in the given column order."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(F.concat_ws(sep, *[quoted_field(F.col(c), types[c], escape) for c in columns]).alias("value"))


def land_formats(spark: SparkSession, folder: str, schema: T.StructType,
                 formats: Sequence[str] = ("csv", "json", "parquet", "orc", "avro")) -> DataFrame:
    """Land every file of several formats under `folder` into one table, tagging each row's format.

    Files are grouped by extension (.csv, .json, .parquet, .orc, .avro); each format is read with
    the declared schema and the results are unioned. A file of any other kind, or of one that this
    Spark cannot read (Avro needs its module), raises an error; no file is left out silently.
    """
    parts = []
    present = [n for n in fs.list_names(spark, folder) if n[0] not in "._"]
    if unknown := [n for n in present if n.rsplit(".", 1)[-1] not in formats]:
        raise ValueError(f"files of unknown formats under {folder}: {', '.join(unknown)}")
    for fmt in formats:
        glob = f"{folder}/*.{fmt}"
        if not any(n.endswith(f".{fmt}") for n in present):
            continue
        if fmt == "csv":
            df = read_delimited(spark, glob, schema.fieldNames(), schema)
        elif fmt == "json":
            df = spark.read.schema(schema).json(glob)
        else:
            df = spark.read.schema(schema).format(fmt).load(glob)
        parts.append(df.select(*schema.fieldNames()).withColumn("source_format", F.lit(fmt)))
    if not parts:
        raise FileNotFoundError(f"no landable files under {folder}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the name (without folder) of the file each row was read from."""
    return df.withColumn(name, F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1))


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text: integers as digits, dates as yyyy-MM-dd, NULL kept."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        out.append(c.cast("string").alias(f.name))
    return df.select(*out)


def split_drifted_column(history: DataFrame, new: DataFrame, column: str, suffix: str = "_string") -> DataFrame:
    """Combine history whose `column` has its old type with new rows of the new type.

    History values move to `column + suffix` (last column); the original name holds only the new
    type's values, so neither side is ever cast.
    """
    old = history.withColumnRenamed(column, column + suffix)
    order = list(new.columns) + [column + suffix]
    return new.unionByName(old, allowMissingColumns=True).select(*order)


def verified_to_boolean(c: Column) -> Column:
    """New-type verified flag: true for the verified spellings, false otherwise, NULL stays NULL."""
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(vocab.verified_flag(c))


SCHEMA_FILE = "_schema.json"


def append_evolving(spark: SparkSession, table_dir: str, batch: DataFrame, batch_name: str) -> None:
    """Append a batch under `table_dir/batch=<name>`, widening the stored schema with new columns.

    The table's schema lives in `_schema.json` next to its batches; new columns go last, existing
    ones keep their position. A renamed column is a new column.
    """
    schema_path = f"{table_dir}/{SCHEMA_FILE}"
    current = T.StructType.fromJson(json.loads(fs.read_text(spark, schema_path))) \
        if fs.exists(spark, schema_path) else T.StructType([])
    names = set(current.fieldNames())
    widened = T.StructType(list(current.fields) + [f for f in batch.schema.fields if f.name not in names])
    batch.write.parquet(f"{table_dir}/batch={batch_name}")
    fs.write_text(spark, schema_path, widened.json())


def read_evolving(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read every batch with the stored (widened) schema; older batches read new columns as NULL."""
    schema = T.StructType.fromJson(json.loads(fs.read_text(spark, f"{table_dir}/{SCHEMA_FILE}")))
    batches = [n for n in fs.list_names(spark, table_dir) if n.startswith("batch=")]
    return spark.read.schema(schema).parquet(*[f"{table_dir}/{n}" for n in batches])

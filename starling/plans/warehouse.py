"""Write-audit-publish storage for the three layers.

Tables are folders of Parquet written by Spark. Which folders make up each table is recorded in
a small catalog file; a run writes its tables into folders of its own (staging), audits them, and
then publishes by adding the next catalog version with one atomic rename. Readers always see the
latest published version, so a run's tables become visible together, and a failed run changes
nothing. The catalog holds only folder lists and schemas: no statistics, no history rewriting.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling import schemas
from starling.sources import fs

CATALOG = "_catalog"


class PublishConflict(RuntimeError):
    """Another run changed the same table first; retry on the newer state."""


class Warehouse:
    """A warehouse rooted at `root` (any path Spark can write: local, HDFS, object storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ----------------------------------------------------------- published state
    def version(self) -> int:
        names = [n for n in fs.list_names(self.spark, f"{self.root}/{CATALOG}") if n.endswith(".json")]
        return max([int(n[2:-5]) for n in names if n.startswith("v=")], default=0)

    def catalog(self, version: int | None = None) -> dict:
        v = self.version() if version is None else version
        if v == 0:
            return {"version": 0, "tables": {}, "marks": {}}
        return json.loads(fs.read_text(self.spark, f"{self.root}/{CATALOG}/v={v:08d}.json"))

    def read(self, layer: str, table: str, catalog: dict | None = None, partitions: Iterable | None = None,
             folders: Iterable[str] | None = None) -> DataFrame:
        """A published table; an empty typed table when it was never written.

        With `partitions`, only those of a table stored by partition are read; with `folders`, only those of its folders.
        """
        entry = (catalog or self.catalog())["tables"].get(f"{layer}.{table}")
        if entry is not None and folders is not None:
            entry = {**entry, "paths": [path for path in entry["paths"] if path in set(folders)]}
        if entry is not None and partitions is not None:
            stored = entry.get("partitions", {})
            entry = {**entry, "paths": [stored[str(v)] for v in partitions if str(v) in stored]}
        if entry is None or not entry["paths"]:
            schema = schemas.LAYERS.get(layer, {}).get(table) if entry is None else \
                T.StructType.fromJson(json.loads(entry["schema"]))
            if schema is None:
                raise KeyError(f"{layer}.{table} is not a table of this warehouse")
            return schemas.no_rows(self.spark, schema)
        schema, renamed = T.StructType.fromJson(json.loads(entry["schema"])), entry.get("renamed", {})
        alike: dict[str, list[str]] = {}  # folders by the columns renamed since they were written
        for path in entry["paths"]:
            alike.setdefault(json.dumps(renamed.get(path, {}), sort_keys=True), []).append(path)
        parts = [self._read_renamed(paths, schema, json.loads(names)) for names, paths in alike.items()]
        return reduce(DataFrame.unionByName, parts)

    def _read_renamed(self, paths: list[str], schema: T.StructType, renamed: dict[str, str]) -> DataFrame:
        """Folders in the table's columns, though the files hold those of `renamed` under earlier names."""
        if not renamed:
            return self.spark.read.schema(schema).parquet(*paths)
        earlier = {new: old for old, new in renamed.items()}
        stored = T.StructType([T.StructField(earlier.get(f.name, f.name), f.dataType) for f in schema if f.name not in renamed])
        return self.spark.read.schema(stored).parquet(*paths).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) if f.name in renamed
              else F.col(earlier.get(f.name, f.name)).alias(f.name) for f in schema))

    def tables(self) -> list[str]:
        return sorted(self.catalog()["tables"])

    def register_views(self, layer: str = "gold") -> list[str]:
        """Expose the published tables of a layer as temporary views for ad-hoc SQL."""
        names = []
        cat = self.catalog()
        for key in cat["tables"]:
            lay, table = key.split(".", 1)
            if lay == layer:
                self.read(lay, table, cat).createOrReplaceTempView(table)
                names.append(table)
        return names

    def begin(self, run_id: str | None = None) -> Run:
        return Run(self, run_id or uuid.uuid4().hex[:16])


class Run:
    """One load's private view: its writes are staged until `publish`, and lost on `discard`."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.run_id = run_id
        self.base = warehouse.catalog()
        self.staged: dict[str, dict] = {}
        self.marks: dict[str, object] = dict(self.base.get("marks", {}))
        self._written: list[str] = []
        self._numbers = count()

    def _folder(self, layer: str, table: str) -> str:
        return f"{self.wh.root}/data/{layer}/{table}/run={self.run_id}-{next(self._numbers):03d}"

    def _entry(self, layer: str, table: str) -> dict | None:
        key = f"{layer}.{table}"
        return self.staged.get(key) or self.base["tables"].get(key)

    def state(self) -> dict:
        """Tables and marks as they would be published now."""
        return {"tables": {**self.base["tables"], **self.staged}, "marks": self.marks}

    def history(self) -> Iterator[dict]:
        """The run's own state, then all published ones, newest first, and an empty one."""
        yield self.state()
        for version in range(self.base["version"], -1, -1):
            yield self.wh.catalog(version)

    def read(self, layer: str, table: str, partitions: Iterable | None = None,
             folders: Iterable[str] | None = None) -> DataFrame:
        """The run's own version of a table when it wrote one, else the published one."""
        return self.wh.read(layer, table, self.state(), partitions, folders)

    def _write(self, layer: str, table: str, df: DataFrame) -> str:
        path = self._folder(layer, table)
        self._written.append(path)
        df.write.parquet(path)
        return path

    def keep(self, name: str, df: DataFrame) -> str:
        """Write rows that later runs may want again but that belong to no table; a mark should name the folder returned."""
        return self._write("kept", name, df)

    def replace(self, layer: str, table: str, df: DataFrame) -> None:
        """Stage a full new version of a table (written now, visible after publish)."""
        path = self._write(layer, table, df)
        self.staged[f"{layer}.{table}"] = {"paths": [path], "schema": df.schema.json()}

    def append(self, layer: str, table: str, df: DataFrame) -> str:
        """Stage rows appended to a table; new columns widen its schema, older rows read NULL.

        Where a column comes with another type, its name holds the new type from now on; the older values stay
        as they are in a column suffixed with their type. Returns the folder holding the appended rows.
        """
        prev = self._entry(layer, table)
        path = self._write(layer, table, df)
        if prev is None:
            self.staged[f"{layer}.{table}"] = {"paths": [path], "schema": df.schema.json()}
            return path
        old = T.StructType.fromJson(json.loads(prev["schema"]))
        given = {f.name: f for f in df.schema}
        changed = {f.name: schemas.kept_as(f) for f in old if f.name in given and given[f.name].dataType != f.dataType}
        fields = {f.name: given.get(f.name, f) for f in old}
        fields |= {changed[f.name]: T.StructField(changed[f.name], f.dataType) for f in old if f.name in changed}
        widened = T.StructType(list({**fields, **{n: f for n, f in given.items() if n not in fields}}.values()))
        renamed = dict(prev.get("renamed", {}))
        if changed:
            renamed |= {folder: {**changed, **renamed.get(folder, {})} for folder in prev["paths"]}
        self.staged[f"{layer}.{table}"] = {"paths": prev["paths"] + [path], "schema": widened.json(), "renamed": renamed}
        return path

    def append_conforming(self, layer: str, table: str, df: DataFrame) -> None:
        """Stage rows appended by column name in the table's declared types.

        Raises ValueError, and appends nothing, if a column is not declared or a value does not fit its type.
        """
        self.append(layer, table, schemas.fit(df, self.read(layer, table).schema))

    def remove_rows(self, layer: str, table: str, condition: Column) -> dict[str, str | None]:
        """Stage a table without the rows that meet `condition`.

        Only folders that hold such rows are written again. Returns their old and new paths, None for a folder
        of which nothing is left.
        """
        entry = self._entry(layer, table)
        if entry is None or not entry["paths"]:
            return {}
        folder = F.regexp_extract(F.input_file_name(), "/(run=[^/]+)/", 1).alias("folder")
        held = {r.folder for r in self.read(layer, table).where(condition).select(folder).distinct().toLocalIterator()}
        moved: dict[str, str | None] = {}
        for path in entry["paths"]:
            if path.rsplit("/", 1)[1] in held:
                kept = self.read(layer, table, folders=[path]).where(F.coalesce(~condition, F.lit(True)))
                moved[path] = None if kept.isEmpty() else self._write(layer, table, kept)
        if moved:
            paths = [new for path in entry["paths"] if (new := moved.get(path, path))]
            renamed = {path: names for path, names in entry.get("renamed", {}).items() if path in paths}
            self.staged[f"{layer}.{table}"] = {**entry, "paths": paths, "renamed": renamed}
        return moved

    def restore(self, layer: str, table: str, state: dict, schema: T.StructType) -> None:
        """Stage a table as it was in an earlier `state`; empty if it was not there."""
        entry = state["tables"].get(f"{layer}.{table}")
        if entry is None:
            self.clear(layer, table, schema)
        elif entry != self._entry(layer, table):
            self.staged[f"{layer}.{table}"] = entry

    def replace_partitions(self, layer: str, table: str, df: DataFrame, column: str, values) -> None:
        """Stage new contents for the partitions `values` of `column`; other partitions keep their
        published folders. `df` holds exactly the rows of those partitions (and the column)."""
        prev = self._entry(layer, table) or {}
        parts = dict(prev.get("partitions", {}))
        path = self._folder(layer, table)
        self._written.append(path)
        df.write.partitionBy(column).parquet(path)
        for v in values:
            parts.pop(str(v), None)
        for name in fs.list_names(self.spark, path):
            if name.startswith(f"{column}="):
                parts[name.split("=", 1)[1]] = f"{path}/{name}"
        schema = df.drop(column).schema
        self.staged[f"{layer}.{table}"] = {"paths": [parts[k] for k in sorted(parts)], "schema": schema.json(),
                                           "partitions": parts}

    def create_empty(self, layer: str, table: str, schema: T.StructType) -> None:
        """Stage an empty typed table unless one is already published."""
        if self._entry(layer, table) is None:
            self.clear(layer, table, schema)

    def clear(self, layer: str, table: str, schema: T.StructType) -> None:
        """Stage a table without rows in place of what it holds."""
        self.staged[f"{layer}.{table}"] = {"paths": [], "schema": schema.json()}

    @contextmanager
    def layer(self):
        """Stage a layer as a unit: if it fails, all it wrote is discarded, and the run can repeat it."""
        staged, marks, written = dict(self.staged), dict(self.marks), len(self._written)
        try:
            yield
        except BaseException:
            for path in self._written[written:]:
                fs.delete_own(self.spark, path)
            del self._written[written:]
            self.staged, self.marks = staged, marks
            raise

    def mark(self, key: str, value) -> None:
        """Record a value (e.g. a cursor) that becomes visible with the publish."""
        self.marks[key] = value

    def publish(self, audits: Iterable[Callable[[Run], None]] = ()) -> int:
        """Run the audits on the staged tables, then make every staged table visible at once.

        If other runs published since this one began, theirs stays as long as none changed a table that this
        one writes; otherwise PublishConflict is raised.
        """
        for audit in audits:
            audit(self)
        own_marks = {k: v for k, v in self.marks.items() if self.base["marks"].get(k, k) != v}
        gone_marks = self.base["marks"].keys() - self.marks.keys()
        cat = f"{self.wh.root}/{CATALOG}"
        tmp = f"{cat}/_tmp-{self.run_id}.json"
        while True:
            latest = self.wh.catalog()
            if clash := [t for t in self.staged if latest["tables"].get(t) != self.base["tables"].get(t)]:
                raise PublishConflict(f"another run changed {', '.join(clash)}")
            marks = {k: v for k, v in latest["marks"].items() if k not in gone_marks} | own_marks
            version = latest["version"] + 1
            body = json.dumps({"version": version, "run": self.run_id, "tables": latest["tables"] | self.staged, "marks": marks},
                              sort_keys=True, default=str)
            fs.write_text(self.spark, tmp, body)
            if not fs.exists(self.spark, f"{cat}/v={version:08d}.json") and \
                    fs.rename(self.spark, tmp, f"{cat}/v={version:08d}.json"):
                return version
            fs.delete_own(self.spark, tmp)

    def forget_written(self) -> None:
        """After a partial publish, the folders written so far belong to the published state."""
        self._written.clear()

    def discard(self) -> None:
        """Forget the staged tables and delete the folders this run wrote."""
        for path in self._written:
            fs.delete_own(self.spark, path)
        self.staged.clear()
        self._written.clear()

"""The stored fleet tables: versioned Parquet tables under one root folder
that the whole cluster shares.

A table is a list of folders.  Writers only ever add new folders; a small
numbered file in ``_versions`` then names the folders of all tables, and the
file with the highest number is the current version.  So several tables
change together in one step, readers see either the old version or the new
one, and a writer that fails half-way changes nothing.  Earlier versions and
their folders stay until an administrator removes them.
"""

from __future__ import annotations

import json
import os
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk import schema
from txnrisk.sources.tables import conform

STORED = {
    "vehicles": schema.VEHICLES,
    "merchants": schema.MERCHANTS,
    "transactions": schema.TRANSACTIONS,
}
VERSIONS = "_versions"


class StoreChanged(RuntimeError):
    """Another writer committed a version since this change began."""


@dataclass(frozen=True)
class Version:
    """What the store holds at one moment: the folders of each table and the
    marks that jobs left about their progress."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)


@dataclass(frozen=True)
class FleetStore:
    spark: SparkSession
    root: str
    namespace: str = "fleet"

    # -- versions

    def _fs(self):
        path = self._hadoop(self.root)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _hadoop(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))

    def version(self) -> Version:
        """The current version; number 0 is an empty store."""
        fs, folder = self._fs(), self._hadoop(self.root, VERSIONS)
        if not fs.exists(folder):
            return Version()
        names = [x.getPath().getName() for x in fs.listStatus(folder)]
        names = [x for x in names if x.endswith(".json") and not x.startswith(".")]
        if not names:
            return Version()
        stream = fs.open(self._hadoop(self.root, VERSIONS, max(names)))
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return Version(**json.loads(text))

    def begin(self) -> "Change":
        """Start a change of any number of tables."""
        return Change(self, self.version())

    # -- reading

    def read(self, table: str, struct: T.StructType | None = None, folders: list[str] | None = None) -> DataFrame:
        """A table as of the current version, or some of its ``folders``; an
        empty one when nothing was written yet.  ``struct`` may name columns
        that only some folders have; they are null elsewhere."""
        struct = struct or STORED[table]
        paths = self.version().tables.get(table, []) if folders is None else folders
        if not paths:
            return self.spark.createDataFrame([], struct)
        return self.spark.read.schema(struct).parquet(*[os.path.join(self.root, x) for x in paths])

    def current_model(self) -> DataFrame:
        """The coefficient table of the model in use; no rows without one."""
        rows = self.read("score_models", schema.SCORE_MODEL)
        return rows.where(rows["model_id"] == F.lit(self.version().marks.get("model_id")))

    # -- catalog

    def publish(self, folders: dict[str, list[str]], changed: set[str]) -> None:
        """Give changed typed tables their names in the catalog: views over
        the folders of a version."""
        if not changed:
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        for table in sorted(changed):
            struct = STORED[table]
            columns = ", ".join(f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in struct.fields)
            if folders.get(table):
                paths = ",".join(folders[table])
                source = f"parquet.`{self.root}/{{{paths}}}`"
            else:
                source = "(SELECT " + ", ".join(f"NULL AS `{f.name}`" for f in struct.fields) + ") WHERE false"
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.namespace}.{table} AS SELECT {columns} FROM {source}")


class Change:
    """Writes that become visible together, by :meth:`commit`."""

    def __init__(self, store: FleetStore, base: Version):
        self.store, self.base = store, base
        self.tables = {name: list(folders) for name, folders in base.tables.items()}
        self.marks = dict(base.marks)

    def write(self, table: str, df: DataFrame) -> str:
        """Write rows to a new folder, which no table has yet."""
        if table in STORED:
            extra = [T.StructField(f.name, f.dataType) for f in df.schema.fields if f.name not in STORED[table].fieldNames()]
            df = conform(df, T.StructType(STORED[table].fields + extra))
        folder = f"{table}/{self.base.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(os.path.join(self.store.root, folder))
        return folder

    def overwrite(self, table: str, df: DataFrame) -> str:
        """Replace a table's rows.  Typed tables are matched by column name."""
        self.tables[table] = [self.write(table, df)]
        return self.tables[table][0]

    def append(self, table: str, df: DataFrame) -> str:
        """Add rows to a table."""
        folder = self.write(table, df)
        self.tables[table] = [*self.tables.get(table, []), folder]
        return folder

    def read(self, table: str, struct: T.StructType | None = None) -> DataFrame:
        """A table as it will be after this change."""
        return self.store.read(table, struct, self.tables.get(table, []))

    def commit(self) -> Version:
        """Make all writes of this change the current version."""
        new = replace(self.base, number=self.base.number + 1, tables=self.tables, marks=self.marks)
        fs, store = self.store._fs(), self.store
        name = f"{new.number:010d}.json"
        final, draft = (store._hadoop(store.root, VERSIONS, x) for x in (name, f".{name}-{uuid.uuid4().hex}"))
        stream = fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps({"number": new.number, "tables": new.tables, "marks": new.marks}).encode()))
        finally:
            stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            fs.delete(draft, False)
            raise StoreChanged(f"version {new.number} of {store.root} was written by another job")
        old = self.base.tables if self.base.number else dict.fromkeys(STORED)
        store.publish(new.tables, {x for x in STORED if new.tables.get(x) != old.get(x, [])})
        return new

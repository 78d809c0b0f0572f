"""Tables that last from one run to the next: sets of immutable folders, named in one append-only log.

Each line of the log says which folders a finished step added to which tables and which ones it replaced, and
keeps the step's figures. Writers put data into new folders first and then append one line. So all tables that a step touches change together
or not at all, and a step that stopped half-way has changed nothing: it is run again.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from readerscope.sources.snapshots import path_exists

_LOG = ("seq BIGINT, step STRING, added MAP<STRING, ARRAY<STRING>>, removed ARRAY<STRING>, "
        "figures MAP<STRING, MAP<STRING, BIGINT>>, finished_at STRING")


class LastingTables:
    """The tables under ``path``, which one writer at a time may change."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._written: set[str] = set()
        self._schemas: dict[str, StructType] = {}  # known ones, so that reading a table of many folders doesn't open a file first
        self._folders: dict[str, list[str]] = {}
        #: Figures of each finished step, by table.
        self.steps: dict[str, dict[str, dict[str, int]]] = {}
        self._seq = 0
        if path_exists(spark, f"{self.path}/_log"):
            for line in spark.read.schema(_LOG).json(f"{self.path}/_log").orderBy("seq").collect():
                self._apply(**line.asDict(recursive=True))

    def _apply(self, seq: int, step: str, added: Mapping, removed: Iterable[str] | None, figures: Mapping | None, **_) -> None:
        gone = set(removed or ())
        self._folders = {name: [f for f in folders if f not in gone] for name, folders in self._folders.items()}
        for name, folders in (added or {}).items():
            self._folders.setdefault(name, []).extend(folders)
        self.steps[step] = {name: dict(found) for name, found in (figures or {}).items()}
        self._seq = seq

    def names(self) -> list[str]:
        return list(self._folders)

    def folders(self, name: str) -> list[str]:
        """The folders that make up a table now."""
        return list(self._folders.get(name, ()))

    def read(self, name: str) -> DataFrame | None:
        """The table's rows, or None before its first step."""
        folders = self.folders(name)
        if not folders:
            return None
        if name not in self._schemas:
            self._schemas[name] = self.spark.read.parquet(folders[-1]).schema
        return self.spark.read.schema(self._schemas[name]).parquet(*folders)

    def write(self, name: str, rows: DataFrame, partition_by: Iterable[str] = (), **figures: Column) -> tuple[str, dict[str, int]]:
        """Write rows to a new folder of a table; returns it with the asked figures about the rows.

        Readers don't see it before :meth:`finish`.
        """
        folder = f"{self.path}/{name}/{uuid.uuid4().hex}"
        seen = Observation()
        rows = rows.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(k) for k, c in figures.items()])
        rows.write.partitionBy(*partition_by).parquet(folder)
        self._written.add(folder)
        self._schemas[name] = rows.schema
        return folder, {k: int(v or 0) for k, v in seen.get.items()}

    def finish(self, step: str, added: Mapping[str, list[str]], removed: Iterable[str] = (),
               figures: Mapping[str, Mapping[str, int]] | None = None) -> None:
        """Make a step's folders visible, and those it replaces invisible, with one line of the log."""
        line = {"seq": self._seq + 1, "step": step, "added": dict(added), "removed": list(removed), "figures": dict(figures or {}),
                "finished_at": _dt.datetime.now(_dt.timezone.utc).isoformat()}
        self.spark.createDataFrame([line], _LOG).coalesce(1).write.mode("append").json(f"{self.path}/_log")
        self._apply(**line)

    def discard(self, folders: Iterable[str]) -> list[str]:
        """Delete folders that no table uses any more; returns those left because another run wrote them.

        Such older folders are for the store's own clean-up to delete.
        """
        used = {f for found in self._folders.values() for f in found}
        left = []
        for folder in folders:
            if folder in used:
                raise ValueError(f"{folder} is in use")
            if folder not in self._written:
                left.append(folder)
                continue
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(folder)
        return left


class BucketedTable:
    """A table split by a hash of its key, so that a change rewrites only the buckets whose keys it touches.

    More buckets mean smaller rewrites and more files; their number stays as it was when the table was begun. Keys must have the same type in each call.
    """

    def __init__(self, tables: LastingTables, name: str, key: str, buckets: int = 32):
        self.tables, self.name, self.key, self.buckets = tables, name, key, buckets
        others = {n.rpartition("/")[0] for n in tables.names() if n.startswith(f"{name}/")} - {f"{name}/{buckets}"}
        if others:
            raise ValueError(f"{name} was begun with another number of buckets than {buckets}: {sorted(others)}")

    def _part(self, bucket: int) -> str:
        return f"{self.name}/{self.buckets}/{bucket}"

    def bucket(self) -> Column:
        """The number of a row's bucket."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        return any(self.tables.folders(self._part(b)) for b in range(self.buckets))

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that hold or would hold the keys of ``rows``."""
        return sorted(r[0] for r in rows.select(self.bucket()).distinct().collect())

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame | None:
        """The rows of some or all buckets; None if they have none."""
        found = [f for b in (range(self.buckets) if buckets is None else buckets) for f in self.tables.folders(self._part(b))]
        if not found:
            return None
        return self.tables.spark.read.schema(self.schema()).parquet(*found)

    def schema(self) -> StructType:
        """The columns of the table's newest rows."""
        if self.name not in self.tables._schemas:
            newest = next(f[-1] for b in range(self.buckets) if (f := self.tables.folders(self._part(b))))
            self.tables._schemas[self.name] = self.tables.spark.read.parquet(newest).schema
        return self.tables._schemas[self.name]

    def stage(self, rows: DataFrame, buckets: Iterable[int] | None = None) -> tuple[dict[str, list[str]], list[str]]:
        """Write ``rows`` in place of the given buckets (all unless given); returns what :meth:`LastingTables.finish` is to add and remove."""
        buckets = list(range(self.buckets) if buckets is None else buckets)
        schema = rows.schema
        folder, _ = self.tables.write(self.name, rows.withColumn("key_bucket", self.bucket()).repartition("key_bucket"), ["key_bucket"])
        self.tables._schemas[self.name] = schema
        filled = {b for b in buckets if path_exists(self.tables.spark, f"{folder}/key_bucket={b}")}
        return ({self._part(b): [f"{folder}/key_bucket={b}"] for b in sorted(filled)},
                [f for b in buckets for f in self.tables.folders(self._part(b))])

"""Snapshot tables on plain Parquet: write a new version, then switch to it.

Parquet has no transactions, so a table here is a folder of immutable versions
plus an append-only log. Writers put the data under ``v=<version>`` and only then
append one JSON line naming it to ``_log``; readers take the newest logged
version. A reader never sees a half-written version, a failed job leaves only an
unreferenced folder, and nothing is ever overwritten in place.

The shared location comes from the session (``spark.checkpoint.dir``), so every
executor of a cluster sees the same files.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_LOG_SCHEMA = "version STRING, seq BIGINT, path STRING, rows BIGINT, published_at STRING, note STRING"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` as set on the session.

    Only a local session without the setting gets a fresh folder of its own,
    which is also registered as its checkpoint folder.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="readerscope-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one job run."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/readerscope/{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


class SnapshotTable:
    """A versioned table at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.path}/_log"

    def _log(self) -> DataFrame | None:
        if not path_exists(self.spark, self.log_path):
            return None
        return self.spark.read.schema(_LOG_SCHEMA).json(self.log_path)

    def current_entry(self):
        log = self._log()
        if log is None:
            return None
        rows = log.orderBy(F.desc("seq"), F.desc("published_at")).limit(1).collect()
        return rows[0] if rows else None

    def exists(self) -> bool:
        return self.current_entry() is not None

    def read(self, schema: str | None = None, seq: int | None = None) -> DataFrame:
        """The current version, or an earlier one by its number (the first is 1)."""
        if seq is None:
            entry = self.current_entry()
        else:
            log = self._log()
            entry = log.filter(F.col("seq") == seq).first() if log is not None else None
        if entry is None:
            raise FileNotFoundError(f"no published version under {self.path}" + (f" with number {seq}" if seq else ""))
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(entry["path"])

    def stage(self, df: DataFrame, partition_by: Iterable[str] | None = None,
              max_records_per_file: int | None = None) -> "StagedVersion":
        """Write ``df`` as a new, not yet visible version."""
        entry = self.current_entry()
        seq = (entry["seq"] + 1) if entry is not None else 1
        version = f"{seq:08d}-{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/v={version}"
        obs = Observation(f"stage-{version}")
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if max_records_per_file:
            writer = writer.option("maxRecordsPerFile", max_records_per_file)
        parts = list(partition_by or [])
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(target)
        return StagedVersion(self, version, seq, target, int(obs.get.get("rows", 0)))

    def commit(self, staged: "StagedVersion", note: str = "") -> None:
        """Make a staged version the current one (one appended log line)."""
        stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
        log_row = self.spark.createDataFrame([(staged.version, staged.seq, staged.path, staged.rows, stamp, note)],
                                             _LOG_SCHEMA)
        log_row.coalesce(1).write.mode("append").json(self.log_path)

    def publish(self, df: DataFrame, partition_by: Iterable[str] | None = None, note: str = "",
                max_records_per_file: int | None = None) -> "StagedVersion":
        """Write ``df`` as a new version and switch readers to it; returns the written version."""
        staged = self.stage(df, partition_by, max_records_per_file)
        self.commit(staged, note)
        return staged


class StagedVersion:
    """A written version that readers do not see until it is committed."""

    def __init__(self, table: SnapshotTable, version: str, seq: int, path: str, rows: int):
        self.table = table
        self.version = version
        self.seq = seq
        self.path = path
        self.rows = rows

    def read(self) -> DataFrame:
        return self.table.spark.read.parquet(self.path)


def checkpointed(df: DataFrame, eager: bool = True) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the session's shared folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=eager)


class Relay:
    """A table that a loop writes anew in each pass, in the session's shared folder.

    The version before is deleted as soon as the next one is written, so a loop takes the room of two
    versions however many passes it needs.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark, self._folder = spark, new_workspace(spark, label)
        self._passes = 0

    def hand_on(self, df: DataFrame) -> DataFrame:
        """Write the next version and return it as read back; data frames over the version before can't be used any more."""
        df.write.parquet(f"{self._folder}/{self._passes}")
        if self._passes:
            path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{self._passes - 1}")
            path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
        self._passes += 1
        return self._spark.read.schema(df.schema).parquet(f"{self._folder}/{self._passes - 1}")


_CATALOG_SCHEMA = "seq BIGINT, tables MAP<STRING, STRING>, published_at STRING, note STRING"


class SnapshotCatalog:
    """Several tables that switch versions together in one commit.

    Each commit appends one log line mapping every table name to the folder of
    its current version, so a multi-table change (a deletion across all tables)
    becomes visible all at once or not at all.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.path}/_catalog"

    def current(self) -> dict[str, str]:
        if not path_exists(self.spark, self.log_path):
            return {}
        log = self.spark.read.schema(_CATALOG_SCHEMA).json(self.log_path)
        rows = log.orderBy(F.desc("seq")).limit(1).collect()
        return dict(rows[0]["tables"]) if rows else {}

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.current()[name])

    def stage(self, name: str, df: DataFrame, partition_by: Iterable[str] | None = None) -> str:
        """Write one table's new version; returns its folder (not yet visible)."""
        target = f"{self.path}/{name}/v={uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        parts = list(partition_by or [])
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(target)
        return target

    def commit(self, changed: dict[str, str], note: str = "") -> None:
        """Switch the changed tables to their staged folders in one log line."""
        tables = self.current()
        tables.update(changed)
        seq = 0
        if path_exists(self.spark, self.log_path):
            seq = self.spark.read.schema(_CATALOG_SCHEMA).json(self.log_path).agg(F.max("seq")).collect()[0][0] or 0
        stamp = _dt.datetime.now(_dt.timezone.utc).isoformat()
        row = self.spark.createDataFrame([(seq + 1, tables, stamp, note)], _CATALOG_SCHEMA)
        row.coalesce(1).write.mode("append").json(self.log_path)

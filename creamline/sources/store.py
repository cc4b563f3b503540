"""The warehouse: derived tables as partitioned parquet under one root.

=====================  ==========================
table                  partitioned by
=====================  ==========================
raw                    proc_date
daily_centre           yr, mth
monthly_centre         yr, mth
monthly_farmer         yr, mth
quality_incidents      yr, mth
period_snapshot        snapshot_date
farmer_health          snapshot_date
farmer_rfm             snapshot_date
farmer_days            yr, mth
clean_deliveries       proc_date
quarantined_deliveries proc_date
manifest               -- (one row per landed day)
pending_months         -- (months with days not summarised yet)
contacts, targets      --
run_log                --
=====================  ==========================

Every write goes to a new version folder of its table. A table's *state*, a
small file with the schema and the list of current partition folders, then
makes it visible in one step: readers see the table before or after a write and
nothing in between, and a run that stops halfway has changed nothing. Partitions
are dropped by leaving them out of the next state. No file is ever deleted or
overwritten, so a warehouse can be reopened and maintained by any later session;
folders that no state names can be removed by the storage's own retention.

Partitions written at different times may have different columns. A table has one
schema for all of them: each write is reconciled with what stays stored, so that it
hides no column of other partitions. Columns that a partition lacks are null there,
types are widened where every value stays the same, and other writes are refused.

The root sits under the session's checkpoint folder (``spark.checkpoint.dir``)
unless given explicitly: on a cluster that folder is shared storage that
survives the loss of any executor.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTITIONS: dict[str, list[str]] = {
    "raw": ["proc_date"],
    "daily_centre": ["yr", "mth"],
    "monthly_centre": ["yr", "mth"],
    "monthly_farmer": ["yr", "mth"],
    "quality_incidents": ["yr", "mth"],
    "period_snapshot": ["snapshot_date"],
    "farmer_health": ["snapshot_date"],
    "farmer_rfm": ["snapshot_date"],
    "farmer_days": ["yr", "mth"],
    "clean_deliveries": ["proc_date"],
    "quarantined_deliveries": ["proc_date"],
}


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs: the session's checkpoint folder.

    When the session names none (a local test session), a fresh local folder
    is made and registered as the checkpoint folder; on a cluster the setting
    must be given, since a machine-local folder would not survive executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    local = tempfile.mkdtemp(prefix="creamline-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


class Warehouse:
    """Derived tables of the network under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def create(cls, spark: SparkSession, name: str, parent: str | None = None) -> "Warehouse":
        base = (parent or shared_work_dir(spark)).rstrip("/")
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return cls(spark, f"{base}/creamline/{name}-{stamp}-{uuid.uuid4().hex[:8]}")

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A warehouse of an earlier session, for reading, loading and maintenance."""
        return cls(spark, root)

    # ------------------------------------------------------------------ state
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, path: str) -> list[str]:
        hpath, fs = self._fs(path)
        return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []

    def _state(self, table: str) -> tuple[int, dict | None]:
        """Number and content of the newest state; None if the table was never written."""
        names = [n for n in self._names(f"{self.path(table)}/_state") if n.endswith(".json")]
        if not names:
            return 0, None
        hpath, fs = self._fs(f"{self.path(table)}/_state/{names[-1]}")
        stream = fs.open(hpath)
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return int(names[-1].split(".")[0]), json.loads(text)

    def _publish(self, table: str, number: int, schema: T.StructType, folders: list[str]) -> None:
        """Make ``folders`` the table, unless another writer has published since state ``number``."""
        draft, fs = self._fs(f"{self.path(table)}/_state/_{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(json.dumps({"schema": schema.jsonValue(), "folders": sorted(folders)}).encode())
        stream.close()
        final, _ = self._fs(f"{self.path(table)}/_state/{number + 1:010d}.json")
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"{table} was changed by another writer")

    def exists(self, table: str) -> bool:
        return self._state(table)[1] is not None

    # ------------------------------------------------------------------ reads
    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The table; empty with ``schema`` if it was never written."""
        state = self._state(table)[1]
        if state is None:
            if schema is None:
                raise FileNotFoundError(self.path(table))
            return self.spark.createDataFrame([], schema)
        return self._rows(table, T.StructType.fromJson(state["schema"]), state["folders"])

    def _rows(self, table: str, schema: T.StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path(table)}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).option("basePath", self.path(table)).parquet(*paths).select(schema.names)

    def partition_values(self, table: str) -> DataFrame:
        """Partition values present in the table, from its state alone."""
        parts = PARTITIONS[table]
        state = self._state(table)[1] or {"folders": []}
        rows = [tuple(level.split("=")[1] for level in folder.split("/")[1:]) for folder in state["folders"]]
        types = {"proc_date": "date", "snapshot_date": "date"}
        return (self.spark.createDataFrame(rows, ", ".join(f"{p} string" for p in parts))
                .select(*[F.col(p).cast(types.get(p, "int")).alias(p) for p in parts]))

    # ----------------------------------------------------------------- writes
    def _write(self, df: DataFrame, table: str, parts: list[str], beside: dict | None = None,
               gather: bool = True) -> tuple[T.StructType, list[str]]:
        """Write a new version; return the table's schema and the new folders.

        ``beside`` is the state of partitions that stay.
        """
        version = f"v={uuid.uuid4().hex}"
        schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
        if beside and beside["folders"]:
            schema = reconciled(T.StructType.fromJson(beside["schema"]), schema)
            df = align_schema(df, schema)
        if not parts:
            df.write.parquet(f"{self.path(table)}/{version}")
            return schema, [version]
        (df.hint("rebalance", *parts) if gather else df).write.partitionBy(*parts).parquet(f"{self.path(table)}/{version}")
        folders = [version]
        for _ in parts:
            folders = [f"{f}/{n}" for f in folders for n in self._names(f"{self.path(table)}/{f}") if "=" in n]
        return schema, folders

    def replace_partitions(self, df: DataFrame, table: str, covers: list[dict] | None = None,
                           gather: bool = True) -> DataFrame:
        """Replace the partitions that ``df`` holds rows for, and those in ``covers``; return what was written.

        ``covers`` names the partitions that ``df`` is all of; one without rows
        ends up empty. Large partitions are split over several tasks and files
        by Spark, whatever their number of rows. Without ``gather`` the tasks that
        read the rows write them, each a file per partition: for many rows, filtered
        from stored ones, and few partitions.
        """
        parts = PARTITIONS[table]
        number, state = self._state(table)
        schema, folders = self._write(df, table, parts, state, gather)
        gone = {f.split("/", 1)[1] for f in folders} | {_folder(parts, spec) for spec in covers or []}
        kept = [f for f in (state or {"folders": []})["folders"] if f.split("/", 1)[1] not in gone]
        self._publish(table, number, schema, kept + folders)
        return self._rows(table, schema, folders)

    def append(self, df: DataFrame, table: str) -> None:
        number, state = self._state(table)
        schema, folders = self._write(df, table, [], state)
        self._publish(table, number, schema, (state or {"folders": []})["folders"] + folders)

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Replace a whole unpartitioned table; ``df`` may be read from the table itself."""
        number, _ = self._state(table)
        self._publish(table, number, *self._write(df, table, []))

    def drop_partitions(self, table: str, drop: list[dict] | None = None) -> None:
        """Leave the partitions listed in ``drop`` out of the table."""
        number, state = self._state(table)
        gone = {_folder(PARTITIONS[table], spec) for spec in drop or []}
        if state is not None and gone:
            self._publish(table, number, T.StructType.fromJson(state["schema"]),
                          [f for f in state["folders"] if f.split("/", 1)[1] not in gone])

    def truncate(self, table: str) -> None:
        """Empty a whole table."""
        number, state = self._state(table)
        if state is not None:
            self._publish(table, number, T.StructType.fromJson(state["schema"]), [])

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Materialise ``df`` in the warehouse and read it back (cuts lineage)."""
        staged = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(staged)
        return self.spark.read.schema(df.schema).parquet(staged)


def _folder(parts: list[str], spec: dict) -> str:
    return "/".join(f"{p}={spec[p]}" for p in parts)


INTEGERS = [T.ByteType(), T.ShortType(), T.IntegerType(), T.LongType()]


def wider(a: T.DataType, b: T.DataType) -> T.DataType | None:
    """The type that holds every value of both unchanged, if there is one."""
    if a == b:
        return a
    if a in INTEGERS and b in INTEGERS:
        return max(a, b, key=INTEGERS.index)
    exact_in_double = [*INTEGERS[:3], T.FloatType(), T.DoubleType()]
    return T.DoubleType() if a in exact_in_double and b in exact_in_double else None


def reconciled(stored: T.StructType, new: T.StructType) -> T.StructType:
    """One schema for rows of both: all columns, the stored ones first."""
    fields = {f.name: f.dataType for f in stored}
    for f in new:
        fields[f.name] = wider(fields.get(f.name, f.dataType), f.dataType)
        if fields[f.name] is None:
            raise ValueError(f"column {f.name} is stored as {stored[f.name].dataType.simpleString()}, "
                             f"which can't be reconciled with {f.dataType.simpleString()}")
    return T.StructType([T.StructField(name, kind) for name, kind in fields.items()])


def align_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` in the column order and types of ``schema``; missing columns are null.

    New files then have the table's present layout. Older ones stay as they
    are and are read with the table's schema.
    """
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)

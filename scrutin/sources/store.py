"""Storage of the warehouse as published snapshots, and of versioned tables.

A load writes what it changes to a new snapshot folder, checks the key rules on
it, and only then appends the snapshot to the publication log. Facts are stored in
parts, one per election or year. A load rewrites only the parts that its batch
touches, and the log names the folder of every part of every table.
Readers take the latest logged snapshot, so a load that fails anywhere
publishes nothing and the previous warehouse stays current. Staging, the
quarantine and the marts are versioned tables kept the same way. Nothing is
deleted or overwritten; the store assumes one writer at a time.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType

from scrutin.operators.merge import count_changes, upsert
from scrutin.operators.quality import assert_clean, check_constraints
from scrutin.plans.warehouse import StoredWarehouse, Warehouse
from scrutin.schemas import DIMENSION_KEYS, FACT_KEYS, FACT_PARTITIONS, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from scrutin.session import run_concurrently, write_step

LOG_SCHEMA = StructType(
    [
        StructField("snapshot", LongType()),
        # table -> part -> folder, and the same for rows; a dimension has one part, named "all"
        StructField("folders", MapType(StringType(), MapType(StringType(), StringType()))),
        StructField("rows", MapType(StringType(), MapType(StringType(), LongType()))),
        StructField("published_at", StringType()),
    ]
)


def append_table(df: DataFrame, path: str, schema: StructType) -> None:
    """Append by column name into a typed table.

    Unknown columns are rejected, absent ones become NULL, and every column is
    cast to its declared type.
    """
    unknown = [c for c in df.columns if c not in schema.fieldNames()]
    if unknown:
        raise ValueError(f"columns not in the table: {unknown}")
    typed = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
    typed.write.mode("append").parquet(path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Replace a stored table whole: write a new version and return it as now stored."""
    table = VersionedTable(df.sparkSession, path)
    table.write(df)
    return table.read()


def write_counted(df: DataFrame, path: str, name: str, mode: str = "errorifexists") -> int:
    """Write a table and return its row count, observed during the write itself."""
    obs = Observation(name)
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A publication log, or None if there is none yet; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class VersionedTable:
    """A table replaced whole by each write, without deleting earlier versions.

    Every write goes to a new folder under ``path/versions`` and is then
    recorded in ``path/_log``; readers take the latest recorded version. A
    write that fails part way leaves the current version untouched.
    """

    LOG_SCHEMA = StructType([StructField("version", LongType()), StructField("folder", StringType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._written: str | None = None

    def _log(self) -> DataFrame | None:
        return read_log(self.spark, f"{self.path}/_log", self.LOG_SCHEMA)

    def current_folder(self) -> str | None:
        if self._written is not None:
            return self._written
        log = self._log()
        if log is None:
            return None
        row = log.orderBy(F.desc("version")).select("folder").first()
        return None if row is None else row[0]

    def write(self, df: DataFrame, name: str = "table") -> int:
        """Write a new version and make it current; returns the rows written.

        Versions are numbered by the write's start time in nanoseconds, so a
        write needs no read of the log (one writer at a time).
        """
        version = time.time_ns()
        folder = f"{self.path}/versions/{version}-{uuid.uuid4().hex[:8]}"
        rows = write_counted(df, folder, name, mode="errorifexists")
        entry = self.spark.createDataFrame([(version, folder)], self.LOG_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(f"{self.path}/_log")
        self._written = folder
        return rows

    def read(self) -> DataFrame:
        folder = self.current_folder()
        if folder is None:
            raise FileNotFoundError(f"no version of {self.path} has been written")
        return self.spark.read.parquet(folder)


class WarehouseStore:
    """A warehouse kept as snapshots under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/_published"

    def staging(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/staging/{table}")

    def quarantine(self, table: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/quarantine/{table}")

    def _log(self) -> DataFrame | None:
        return read_log(self.spark, self.log_path, LOG_SCHEMA)

    def current_snapshot(self) -> int | None:
        log = self._log()
        if log is None:
            return None
        row = log.agg(F.max("snapshot")).first()
        return None if row is None or row[0] is None else int(row[0])

    def entry(self, snapshot: int | None = None) -> tuple[dict[str, dict[str, str]], dict[str, dict[str, int]]]:
        """Folders and rows of each part of each table, of the latest or a given snapshot; empty for an empty store."""
        log = self._log()
        if log is not None and snapshot is not None:
            log = log.where(F.col("snapshot") == snapshot)
        row = None if log is None else log.orderBy(F.desc("snapshot")).select("folders", "rows").first()
        return ({}, {}) if row is None else (row.folders, row.rows)

    def current_folders(self) -> dict[str, dict[str, str]]:
        """The folder of each part of each table of the latest published warehouse."""
        return self.entry()[0]

    def read(self, table: str, folders: Sequence[str]) -> DataFrame:
        """The rows of some parts of a table."""
        if not folders:
            return self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[table])
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[table]).parquet(*folders)

    def version(self, snapshot: int | None = None) -> Warehouse | None:
        """The warehouse of a snapshot, by default of the latest, or None if there is none."""
        folders, _ = self.entry(snapshot)
        return Warehouse(**{t: self.read(t, list(folders.get(t, {}).values())) for t in WAREHOUSE_TABLES}) if folders else None

    def current(self) -> Warehouse | None:
        """The latest published warehouse, or None for an empty store."""
        return self.version()

    def stored(self) -> StoredWarehouse:
        wh = self.current()
        return StoredWarehouse() if wh is None else StoredWarehouse.of(wh)

    def _write_fact(self, table: str, batch: DataFrame, folder: str, stored: Mapping[str, str]) -> tuple[dict[str, str], dict[str, int]]:
        """Merge a batch into the parts that it touches and write these; returns their folders and rows."""
        column = FACT_PARTITIONS[table]
        if stored:
            batch = write_step(batch)
            touched = [str(r[0]) for r in batch.select(column).distinct().collect()]
            batch = upsert(self.read(table, [stored[p] for p in touched if p in stored]), batch, FACT_KEYS[table][0])
        # even shares of a part for each task, so that a large election is not one file
        batch.withColumn("_part", F.col(column)).hint("rebalance", "_part").write.partitionBy("_part").parquet(folder)
        if not self._has_files(folder):
            return {}, {}
        counts = {str(r[0]): r[1] for r in self.spark.read.parquet(folder).groupBy("_part").count().collect()}
        return {p: f"{folder}/_part={p}" for p in counts}, counts

    def _has_files(self, folder: str) -> bool:
        """Whether a partitioned write had any rows; without them it leaves no part to read."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_part=*")
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return found is not None and len(found) > 0

    def publish(self, dimensions: Mapping[str, DataFrame], batches: Mapping[str, DataFrame], workers: int = 4) -> tuple[int, dict[str, int]]:
        """Write whole dimensions and merge batches of facts, check the key rules, then log the snapshot.

        Tables that are not named, and parts of facts that no batch touches, keep their
        files. The rules are checked on what was written: a fact's key includes its part,
        and dimensions only grow, so older parts stay valid. Returns the snapshot id and
        the rows per table. Any failure, including a broken rule, raises before the log
        is touched; the folder of a failed attempt is never reused.
        """
        snap = (self.current_snapshot() or 0) + 1
        base = f"{self.root}/snapshots/{snap}-{uuid.uuid4().hex[:8]}"
        folders, rows = self.entry()
        writes = {t: (lambda t=t, df=df: ({"all": f"{base}/{t}"}, {"all": write_counted(df, f"{base}/{t}", t)})) for t, df in dimensions.items()}
        writes |= {t: (lambda t=t, df=df: self._write_fact(t, df, f"{base}/{t}", folders.get(t, {}))) for t, df in batches.items()}
        written = run_concurrently(writes, workers)
        folders = {t: folders.get(t, {}) | written.get(t, ({}, {}))[0] for t in WAREHOUSE_TABLES}
        rows = {t: rows.get(t, {}) | written.get(t, ({}, {}))[1] for t in WAREHOUSE_TABLES}
        new = {t: written.get(t, ({}, {}))[0] if t in FACT_PARTITIONS else folders[t] for t in WAREHOUSE_TABLES}
        assert_clean(check_constraints({t: self.read(t, list(parts.values())) for t, parts in new.items()}))
        stamp = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        entry = self.spark.createDataFrame([(snap, folders, rows, stamp)], LOG_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(self.log_path)
        return snap, {t: sum(parts.values()) for t, parts in rows.items()}

    def changes(self, before: int, after: int) -> dict[str, tuple[int, int]]:
        """Keys inserted and keys changed in each table between two snapshots; only rewritten parts are read."""
        (old, _), (new, _) = self.entry(before), self.entry(after)
        keys = {t: natural for t, (_, natural) in DIMENSION_KEYS.items()} | {t: key for t, (key, _) in FACT_KEYS.items()}

        def compare(table: str) -> tuple[int, int]:
            parts = [p for p, folder in new[table].items() if old[table].get(p) != folder]
            if not parts:
                return 0, 0
            first = self.read(table, [old[table][p] for p in parts if p in old[table]])
            return tuple(count_changes(first, self.read(table, [new[table][p] for p in parts]), keys[table]).first())

        return run_concurrently({t: (lambda t=t: compare(t)) for t in WAREHOUSE_TABLES})

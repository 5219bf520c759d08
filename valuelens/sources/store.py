"""A versioned table store on plain Parquet: publish complete versions, keep old ones.

Layout under ``root``::

    <table>/v=<N>/run=<attempt>/...     files of a table at version N, one folder per attempt
    _commits/v=<N>/run=<attempt>/...    the JSON commit record of that attempt

Every write attempt writes fresh folders, so nothing is ever overwritten. A version exists for readers only once an attempt's commit record is
written (after all its tables), so a crashed or unfinished write is never
resolved; when a version was committed more than once (a replayed batch), the
newest commit wins. Old versions stay readable (the backup) until ``retire``
deletes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("tables", T.ArrayType(T.StringType())),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("note", T.StringType()),
    T.StructField("attempt", T.StringType()),
])


class VersionedStore:
    """Publish and resolve versions of a group of tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.attempt = ""
        self._commits: dict[int, tuple[list[str], str]] | None = None
        self._made: dict[tuple[int, str], set[str]] = {}
        self.new_attempt()

    def new_attempt(self) -> str:
        """Start a new write attempt: later writes go to fresh folders of their own."""
        self.attempt = uuid.uuid4().hex[:16]
        return self.attempt

    def table_dir(self, table: str, version: int, attempt: str | None = None) -> str:
        return f"{self.root}/{table}/v={version}/run={attempt or self.attempt}"

    def versions(self) -> DataFrame:
        """Committed attempts: ``version, tables, committed_at, note, attempt`` (empty if none)."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits").select(
                "version", "tables", "committed_at", "note", "attempt")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def committed(self) -> dict[int, list[str]]:
        """Committed version numbers and their tables (one small metadata read)."""
        return {v: tables for v, (tables, _) in self._resolved().items()}

    def _resolved(self) -> dict[int, tuple[list[str], str]]:
        """Each committed version's tables and winning attempt. The listing is kept
        until this store commits again (one writer per store)."""
        if self._commits is not None:
            return self._commits
        best: dict[int, tuple] = {}
        for r in self.versions().collect():
            key = (r["committed_at"], r["attempt"])
            v = int(r["version"])
            if v not in best or key > best[v][0]:
                best[v] = (key, list(r["tables"]), r["attempt"])
        self._commits = {v: (tables, attempt) for v, (_, tables, attempt) in best.items()}
        return self._commits

    def _candidates(self, table: str | None, below: int | None) -> list[int]:
        return sorted(v for v, ts in self.committed().items()
                      if (table is None or table in ts) and (below is None or v < below))

    def latest_version(self, table: str | None = None, below: int | None = None) -> int | None:
        """The newest committed version (holding ``table``, older than ``below``), or None."""
        vs = self._candidates(table, below)
        return vs[-1] if vs else None

    def previous_version(self, table: str | None = None) -> int | None:
        """The committed version before the latest (holding ``table``), or None."""
        vs = self._candidates(table, None)
        return vs[-2] if len(vs) > 1 else None

    def read(self, table: str, version: int | None = None, fmt: str = "parquet",
             schema=None) -> DataFrame:
        """A committed version of ``table`` (the latest when ``version`` is None)."""
        resolved = self._resolved()
        v = self.latest_version(table) if version is None else version
        if v is None or v not in resolved:
            raise LookupError(f"no committed version {v} of {table} under {self.root}")
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.table_dir(table, v, resolved[v][1]))

    def write_files(self, tables: dict[str, DataFrame], version: int,
                    partition_by: dict[str, list[str]] | None = None,
                    fmt: str = "parquet") -> None:
        """Write the tables' files for ``version`` (this attempt) without committing it."""
        for name, df in tables.items():
            self._made.setdefault((version, self.attempt), set()).add(name)
            w = df.write.mode("errorifexists").format(fmt)
            cols = (partition_by or {}).get(name)
            if cols:
                w = w.partitionBy(*cols)
            w.save(self.table_dir(name, version))

    def commit(self, version: int, tables: list[str], note: str = "") -> None:
        """Write the commit record of ``version``; only now do readers see it."""
        rec = [(version, sorted(tables), dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                note, self.attempt)]
        (self.spark.createDataFrame(rec, COMMIT_SCHEMA).coalesce(1)
             .write.mode("errorifexists").json(f"{self.root}/_commits/v={version}/run={self.attempt}"))
        self._commits = None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 1 if latest is None else latest + 1

    def publish(self, tables: dict[str, DataFrame], version: int | None = None,
                partition_by: dict[str, list[str]] | None = None, note: str = "",
                fmt: str = "parquet") -> int:
        """Write every table, then commit them together as one version; returns it."""
        self.new_attempt()
        if version is None:
            version = self.next_version()
        self.write_files(tables, version, partition_by, fmt)
        self.commit(version, list(tables), note)
        return version

    def _delete(self, folder: str) -> None:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def retire(self, keep: int = 2) -> list[int]:
        """Delete what this store object wrote, except each table's ``keep`` newest versions.

        Unfinished writes go too. Only folders that this object made itself are
        touched; what other runs wrote is theirs to retire. A version's commit
        record is deleted first, so no reader finds a version that is half gone,
        and a clean-up that was cut short is finished by the next. Returns the
        retired versions.
        """
        tables = {t for names in self.committed().values() for t in names}
        kept = {(v, self._resolved()[v][1]) for t in tables for v in self._candidates(t, None)[-keep:]}
        gone = sorted(set(self._made) - kept)
        for version, attempt in gone:
            self._delete(f"{self.root}/_commits/v={version}/run={attempt}")
            self._commits = None
            for table in self._made[version, attempt]:
                self._delete(self.table_dir(table, version, attempt))
            del self._made[version, attempt]
        return sorted({version for version, _ in gone})

    def roles(self, table: str) -> DataFrame:
        """``role, version, rows`` for the latest and previous committed versions of ``table``."""
        out = []
        for role, v in (("latest", self.latest_version(table)),
                        ("previous", self.previous_version(table))):
            if v is not None:
                out.append(self.read(table, v).agg(F.count(F.lit(1)).alias("rows")).select(
                    F.lit(role).alias("role"), F.lit(v).cast("int").alias("version"), "rows"))
        if not out:
            return self.spark.createDataFrame([], "role string, version int, rows bigint")
        df = out[0]
        for o in out[1:]:
            df = df.unionByName(o)
        return df

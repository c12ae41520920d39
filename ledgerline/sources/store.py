"""The warehouse's table store: Parquet partitions written as immutable versions.

Every table is partitioned by a ``part`` column: a stable key range for the
large tables (so a batch rewrites only the ranges its staged keys fall in),
the month for summaries, and one partition for small dimensions.  A batch
attempt writes its new partitions under ``version=<batch>-<attempt>`` and
commits by creating one marker file; until then readers ignore the attempt.
A partition's current content is the version committed last.  A partition
that a batch empties gets an empty marker version.  Nothing is overwritten or
deleted, so a failed attempt leaves every table as it was, and a resumed
attempt continues with the versions it already wrote.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.upsert import empty_frame

EMPTY_MARKER = "_EMPTY"
_PART_DIR = re.compile(r"^part=(-?\d+)$")
_VERSION_DIR = re.compile(r"^version=(.+)$")


def version_name(batch_no: int, attempt: str) -> str:
    return f"{batch_no:08d}-{attempt}"


class WarehouseStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration())

    # -- listing -----------------------------------------------------------
    def _list(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p)]

    def table_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def committed(self) -> dict[str, int]:
        """Committed versions and their place in the order of commits."""
        names = (name.split("=", 1) for name in self._list(f"{self.root}/_commits"))
        return {version: int(place) for place, version in names}

    def current_leaves(self, table: str, pending: str | None = None,
                       parts: list[int] | None = None) -> list[str]:
        """Leaf folders holding each partition's current version (empty ones skipped),
        optionally only of the partitions in ``parts``."""
        ok = self.committed()
        if pending:   # the running attempt sees its own writes first
            ok[pending] = max(ok.values(), default=0) + 1
        leaves = []
        base = self.table_path(table)
        wanted = None if parts is None else {f"part={p}" for p in parts}
        for part_dir in self._list(base):
            if not _PART_DIR.match(part_dir) or (wanted is not None and part_dir not in wanted):
                continue
            versions = [m.group(1) for v in self._list(f"{base}/{part_dir}")
                        if (m := _VERSION_DIR.match(v)) and m.group(1) in ok]
            if not versions:
                continue
            leaf = f"{base}/{part_dir}/version={max(versions, key=ok.get)}"
            if EMPTY_MARKER not in self._list(leaf):
                leaves.append(leaf)
        return leaves

    def parts(self, table: str, pending: str | None = None) -> list[int]:
        """Partitions that currently hold rows."""
        return [int(_PART_DIR.match(leaf.rsplit("/", 2)[-2]).group(1))
                for leaf in self.current_leaves(table, pending)]

    # -- reading and writing ------------------------------------------------
    def read(self, table: str, schema: T.StructType, pending: str | None = None,
             parts: list[int] | None = None) -> DataFrame:
        """The table's current rows (with ``pending``'s uncommitted versions on top).

        With ``parts``, only those partitions' folders are read: a batch that
        rewrites a few key ranges never opens the others.
        """
        return self.read_folders(table, schema, self.current_leaves(table, pending, parts))

    def read_folders(self, table: str, schema: T.StructType, leaves: list[str]) -> DataFrame:
        """The rows in some of the table's leaf folders, current or not."""
        if not leaves:
            return empty_frame(self.spark, schema)
        df = (self.spark.read.option("basePath", self.table_path(table))
              .schema(T.StructType(schema.fields + [T.StructField("part", T.IntegerType()),
                                                    T.StructField("version", T.StringType())]))
              .parquet(*leaves))
        return df.select(*schema.fieldNames())

    def write_parts(self, table: str, df: DataFrame, part: Column, touched: list[int],
                    version: str, gathered: bool = False) -> None:
        """Write ``df`` (all rows of the touched partitions) as ``version`` of those
        partitions; touched partitions left without rows get an empty version.

        Rows are written to a fresh folder first and each partition folder is then
        renamed into place, so a partition version appears whole or not at all.
        A rerun of the same attempt skips partitions that already made it.

        Rows are gathered by partition before they are written, so a partition gets few
        files; adaptive execution splits the large ones over several tasks.  ``gathered`` says
        that they are already.
        """
        base = self.table_path(table)
        if self.written(table, version):
            return
        fresh = f"{self.root}/_writing/{table}-{uuid.uuid4().hex}"
        rows = df.withColumn("part", part.cast("int"))
        if not gathered:
            rows = rows.hint("rebalance", "part")
        rows.write.mode("errorifexists").partitionBy("part").parquet(fresh)
        for name in self._list(fresh):
            if not _PART_DIR.match(name):
                continue
            leaf = self._Path(f"{base}/{name}/version={version}")
            if self._fs.exists(leaf):
                continue
            self._fs.mkdirs(leaf.getParent())
            if not self._fs.rename(self._Path(f"{fresh}/{name}"), leaf):
                raise OSError(f"could not move {fresh}/{name} into {base}")
        self._fs.delete(self._Path(fresh), True)   # this run's own staging folder
        self._mark(table, touched, version)

    def write_empty(self, table: str, version: str) -> None:
        """Replace a table by an empty one as ``version``."""
        if not self.written(table, version):
            self._mark(table, self.parts(table), version)

    def _mark(self, table: str, touched: list[int], version: str) -> None:
        """Note that the version is written; touched partitions it left out are empty."""
        base = self.table_path(table)
        for p in touched:
            leaf = self._Path(f"{base}/part={p}/version={version}")
            if not self._fs.exists(leaf):
                self._fs.mkdirs(leaf)
                self._fs.create(self._Path(leaf, EMPTY_MARKER)).close()
        self._fs.create(self._Path(f"{self.root}/_attempts/{version}/{table}")).close()

    def written(self, table: str, version: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/_attempts/{version}/{table}"))

    def commit(self, version: str) -> None:
        done = self.committed()
        if version not in done:
            self._fs.mkdirs(self._Path(f"{self.root}/_commits"))
            place = max(done.values(), default=0) + 1
            self._fs.create(self._Path(f"{self.root}/_commits/{place:08d}={version}")).close()

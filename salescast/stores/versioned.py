"""A folder of versioned Parquet tables with atomic, multi-table commits.

Layout under the store root::

    <root>/v=<n>/<table>/        Parquet files written by version n
    <root>/_commits/v=<n>        empty marker, written last: version n is complete

A run takes the next version number, writes every table it changes under
that version, and publishes them together by writing the commit marker.
Readers only see committed versions, so a run that stopped half-way leaves
the store exactly as before and the next run simply takes a higher number.

Two kinds of tables are kept:

* append tables (models, scalers, transactions, logs): the table is the
  union of its base rows and the rows every committed version added. A
  version may also `replace` all rows so far, to take some of them back;
* upserted tables (the forecast store): a version adds only new and changed
  rows, and readers take the newest row of each key. `compact` writes all
  current rows once, so that later reads start from there;
* snapshot tables: each version holds the complete table, and the newest
  committed one is current.

Base rows come from existing Parquet tables named at construction (for
example the stores a previous system wrote); they are read, never changed.
Assume a single writer per store.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescast.sources.parts import parts

# Ending of the name under which a version keeps all rows of a table instead of added ones.
WHOLE = ".whole"

_VERSION = re.compile(r"^v=(\d+)$")


class VersionedStore:
    """Versioned tables under `root`; `bases` maps a table name to its base Parquet path."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bases: dict[str, str] | None = None,
        schemas: dict[str, StructType] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.bases = dict(bases or {})
        self.schemas = dict(schemas or {})
        self._written: set[str] = set()
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- file system -------------------------------------------------------------------------
    def _exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _names(self, path: str) -> list[str]:
        if not self._exists(path):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(self._Path(path))]

    def _numbers(self, path: str) -> list[int]:
        out = []
        for name in self._names(path):
            m = _VERSION.match(name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    # -- versions ----------------------------------------------------------------------------
    def committed(self) -> list[int]:
        """Committed version numbers, ascending."""
        return self._numbers(f"{self.root}/_commits")

    def next_version(self) -> int:
        """A number above every version ever started, committed or not."""
        seen = self._numbers(self.root) + self.committed()
        return (max(seen) + 1) if seen else 1

    def table_path(self, version: int, table: str) -> str:
        return f"{self.root}/v={version}/{table}"

    def _has(self, version: int, table: str) -> bool:
        # The commit marker vouches for every table of the version.
        return self._exists(self.table_path(version, table))

    def write(self, version: int, table: str, df: DataFrame) -> DataFrame:
        """Write `df` as `table` of the (uncommitted) `version` and return it read back.

        The version folder is new to this run, so overwriting it only
        replaces this run's own earlier attempt at the same table.
        """
        if version in self.committed():
            raise ValueError(f"version {version} is already committed")
        path = self.table_path(version, table)
        df.write.mode("overwrite").parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def discard(self, version: int, table: str) -> None:
        """Delete a work table that this store object wrote; others are left alone."""
        path = self.table_path(version, table)
        if path in self._written:
            self._written.remove(path)
            self._fs.delete(self._Path(path), True)

    def commit(self, version: int) -> None:
        """Publish every table written under `version` at once."""
        marker = self._Path(f"{self.root}/_commits/v={version}")
        self._fs.mkdirs(marker.getParent())
        if not self._fs.mkdirs(marker):
            raise IOError(f"could not commit version {version} of {self.root}")

    # -- reading -----------------------------------------------------------------------------
    def _read(self, paths: list[str], table: str) -> DataFrame | None:
        if not paths:
            return None
        reader = self.spark.read
        if table in self.schemas:
            reader = reader.schema(self.schemas[table])
        return reader.parquet(*paths)

    def append_table(self, table: str) -> DataFrame | None:
        """Base rows plus the rows every committed version appended, or None if none exist.

        All folders are read by one Parquet scan, so the plan stays one node
        however many versions the store has.
        """
        whole = [v for v in self.committed() if self._has(v, table + WHOLE)]
        if whole:
            return self._read([self.table_path(whole[-1], table + WHOLE), *self._added(table, whole[-1])], table)
        paths = [self.bases[table]] if table in self.bases else []
        return self._read(paths + self._added(table), table)

    def replace(self, version: int, table: str, df: DataFrame) -> DataFrame:
        """Write all rows that `table` has from `version` on; rows of earlier versions no longer count."""
        return self.write(version, table + WHOLE, df)

    def _added(self, table: str, after: int = 0) -> list[str]:
        return [self.table_path(v, table) for v in self.committed() if v > after and self._has(v, table)]

    def upserted_table(self, table: str, keys: list[str], newest: str) -> DataFrame | None:
        """The row with the greatest `newest` of each key, or None if there is no such table.

        Rows written later need a greater `newest`. Values of fixed width are compared by hash aggregation, in as many
        partitions as the table needs.
        """
        rows = self.append_table(table)
        if rows is None:
            return None
        values = [F.max_by(c, newest).alias(c) for c in rows.columns if c not in (*keys, newest)]
        return rows.repartition(parts(rows), *keys).groupBy(*keys).agg(*values, F.max(newest).alias(newest)).select(rows.columns)

    def compact(self, table: str, keys: list[str], newest: str) -> None:
        """Write the current rows of an upserted table as a version that later reads start from."""
        rows = self.upserted_table(table, keys, newest)
        if rows is not None:
            v = self.next_version()
            self.replace(v, table, rows)
            self.commit(v)

    def snapshot_table(self, table: str) -> DataFrame | None:
        """The newest committed full version of `table`, else its base, else None."""
        for v in reversed(self.committed()):
            if self._has(v, table):
                return self._read([self.table_path(v, table)], table)
        return self._read([self.bases[table]] if table in self.bases else [], table)

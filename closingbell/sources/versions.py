"""Versions of stored tables, and the manifest that says which one is current.

A store is a folder of tables that change together.  Jobs write each result to a new folder of
its own; a version lists, for every table, the folders that hold its rows.  One small file added
to ``manifest`` makes a version current, so readers see all of a job's results or none, and a job
that stops midway changes nothing.  Any number of jobs may read while one writes.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST_DDL = "number bigint, tables map<string, array<string>>"


class StaleVersion(RuntimeError):
    """Another job has published a version since this one began."""


@dataclass(frozen=True)
class Version:
    """Folders of each table: names within the store, or whole paths of data kept elsewhere.  Number 0 is the empty store."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)


class TableStore:
    """The tables under ``root``, a folder on storage that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def current(self) -> Version:
        """The latest version published."""
        try:
            rows = self.spark.read.schema(MANIFEST_DDL).json(f"{self.root}/manifest")
            last = rows.orderBy(rows["number"].desc()).first()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        return Version(last["number"], last["tables"]) if last else Version()

    def read(self, table: str, schema: str | T.StructType | None = None, version: Version | None = None) -> DataFrame:
        """A table as of ``version`` (default: the current one); without folders it has no rows, and ``schema`` is needed."""
        folders = (version or self.current()).tables.get(table, [])
        if not folders:
            if schema is None:
                raise LookupError(f"no version of {table} is published")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f if f.startswith("/") or ":" in f else f"{self.root}/{f}" for f in folders])

    def write(self, table: str, rows: DataFrame, partition_by: str | None = None) -> str:
        """Write rows to a new folder, which no version lists yet, and return its name."""
        folder = f"{table}/{uuid.uuid4().hex}"
        writer = rows.write.option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, base: Version, tables: dict[str, list[str]]) -> Version:
        """Make ``base`` with these ``tables`` replaced the current version; earlier folders stay readable."""
        if self.current().number != base.number:
            raise StaleVersion(f"version {base.number} of {self.root} is no longer the current one")
        new = Version(base.number + 1, base.tables | tables)
        row = self.spark.createDataFrame([(new.number, new.tables)], MANIFEST_DDL)
        row.coalesce(1).write.mode("append").json(f"{self.root}/manifest")
        return new

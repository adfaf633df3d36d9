"""Parquet tables that change in one step and keep their earlier versions.

A change writes new files beside the old ones and then adds one row to the
table's log; readers take the files that the last row names.  A run that stops
midway leaves no row, so the version before it stays in place.  The log also names
the run of each version: a run that is repeated after a failure changes nothing.

A table may be split into parts, each in a folder of its own, so that a change
rewrites only the parts it touches.  Nothing is deleted here: files that no version
of interest names are left to the storage's retention policy.  One job writes to a
table at a time.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Collection, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = (
    "version long, operation string, run string, layout string, written_at timestamp, row_count long, "
    "parts array<struct<part: string, folder: string, rows: long>>"
)
PART = "_part"


class VersionedTable:
    """The table at ``path``; it has no version before the first change."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def history(self) -> DataFrame:
        """One row for each version: what made it and when, and the rows it holds."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.path}/_log")
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def latest(self) -> Row | None:
        return self.history().orderBy(F.desc("version")).limit(1).first()

    def has_run(self, run: str) -> bool:
        return not self.history().where(F.col("run") == run).isEmpty()

    def read(self, version: int | None = None, parts: Iterable[str] | None = None, schema: StructType | None = None) -> DataFrame | None:
        """Rows of the last or a given version, of all or of some parts; None where it has no such files."""
        found = self.latest() if version is None else self.history().where(F.col("version") == version).first()
        wanted = None if parts is None else set(parts)
        folders = [p["folder"] for p in (found["parts"] if found else []) if wanted is None or p["part"] in wanted]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*folders) if folders else None

    def replace(self, rows: DataFrame, operation: str = "refresh", run: str | None = None) -> Row:
        """Make ``rows`` the table's contents; returns the new version's row of the log."""
        folder = self._new_folder()
        rows.write.parquet(folder)
        return self._add(operation, run, "whole", [("", folder, self.spark.read.schema(rows.schema).parquet(folder).count())])

    def replace_parts(
        self, rows: DataFrame, touched: Collection[str], layout: str, operation: str = "merge", run: str | None = None, dealt: bool = False,
    ) -> Row:
        """Replace the ``touched`` parts by ``rows``, which name theirs in the column PART.

        A touched part without rows goes.  Writers take about equal shares of the rows, however few parts there are;
        rows that are ``dealt`` out like that already are written by the tasks that have them.
        """
        folder, before = self._new_folder(), self.latest()
        (rows if dealt else rows.hint("rebalance", PART)).write.partitionBy(PART).parquet(folder)
        parts = {p["part"]: tuple(p) for p in (before["parts"] if before else []) if p["part"] not in touched}
        schema = StructType([f for f in rows.schema if f.name != PART]).add(PART, "string")
        for part, n in self.spark.read.schema(schema).parquet(folder).groupBy(PART).count().collect():  # one row per part
            parts[part] = (part, f"{folder}/{PART}={part}", n)
        return self._add(operation, run, layout, list(parts.values()))

    def restore(self, version: int) -> Row:
        """Put the table back to an earlier version, whose files are still there; restoring it again changes nothing."""
        old, now = self.history().where(F.col("version") == version).first(), self.latest()
        if old is None:
            raise ValueError(f"table {self.path} has no version {version}")
        return now if now["parts"] == old["parts"] else self._add("restore", None, old["layout"], old["parts"])

    def _new_folder(self) -> str:
        return os.path.join(self.path, "data", uuid.uuid4().hex)

    def _add(self, operation: str, run: str | None, layout: str, parts: list[tuple]) -> Row:
        before = self.latest()
        number = before["version"] + 1 if before else 1
        row = (number, operation, run, layout, dt.datetime.now(), sum(p[2] for p in parts), parts)
        self.spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/_log")
        return self.latest()

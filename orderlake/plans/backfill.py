"""Rebuilding a range of order dates of a curated zone that is kept in versions.

Each order date is a part of the zone, so a backfill writes only the dates of its range,
and their old rows stay readable until the new ones are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.curate import curate
from orderlake.plans.versions import PART, VersionedTable
from orderlake.schema import CURATED_SCHEMA

LAYOUT = "order date"


def backfill_order_dates(raw: DataFrame, zone: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Rebuild the order dates from ``first`` to ``last`` (yyyy-MM-dd, both included) from the whole raw zone.

    Without a bound the range is open on that side.  Returns one row per order date in
    the range: its rows before and after.
    """
    spark = raw.sparkSession
    table = VersionedTable(spark, zone)
    first, last = first or "", last or "~"
    rows = curate(raw).where(F.col("order_date").between(first, last)).withColumn(PART, F.col("order_date"))
    before = _rows_by_date(table, first, last)
    dates = {r[0] for r in rows.select("order_date").distinct().collect()} | set(before)
    table.replace_parts(rows, dates, LAYOUT, "backfill")
    after = _rows_by_date(table, first, last)
    report = [(d, before.get(d, 0), after.get(d, 0)) for d in sorted(dates)]
    return spark.createDataFrame(report, "order_date string, rows_before long, rows_after long")


def _rows_by_date(table: VersionedTable, first: str, last: str) -> dict[str, int]:
    latest = table.latest()
    return {p["part"]: p["rows"] for p in (latest["parts"] if latest else []) if first <= p["part"] <= last}


def read_zone(spark: SparkSession, zone: str) -> DataFrame:
    """The zone's curated rows; none before its first backfill."""
    rows = VersionedTable(spark, zone).read(schema=CURATED_SCHEMA)
    return spark.createDataFrame([], CURATED_SCHEMA) if rows is None else rows

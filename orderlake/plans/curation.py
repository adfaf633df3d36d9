"""Batch curation of the raw zone into the curated zone.

The whole curated zone is replaced on every run, so raw input that has been
withdrawn leaves no partition behind, and rejected rows go to a quarantine
table beside it.  The raw records are read with the explicit schema; the
schemas before and after curation are logged so a changed input shows up in
the job log.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.curate import curate, split_rejects
from orderlake.schema import describe_schema
from orderlake.sources.json_lines import json_records
from orderlake.sources.lake import read_curated, write_curated
from orderlake.sources.untyped import found_types, untyped_orders

log = logging.getLogger(__name__)


def curate_zone(
    spark: SparkSession,
    raw: DataFrame,
    curated_path: str,
    rejects_path: str | None = None,
    schema_report_path: str | None = None,
) -> DataFrame:
    """Curate ``raw`` into ``curated_path`` (and its rejects), return the zone read back.

    The raw and curated schemas are logged and, with ``schema_report_path``,
    written there as a small table (one row per column and stage).
    """
    log.info("raw schema: %s", raw.schema.simpleString())
    curated = curate(raw)
    log.info("curated schema: %s", curated.schema.simpleString())
    if schema_report_path:
        describe_schema(raw, "raw").unionByName(describe_schema(curated, "curated")).write.mode("overwrite").parquet(
            schema_report_path
        )
    write_curated(curated, curated_path)
    if rejects_path:
        split_rejects(raw).write.mode("overwrite").parquet(rejects_path)
    return read_curated(spark, curated_path)


def curate_untyped_zone(lines: DataFrame, root: str) -> DataFrame:
    """Curate raw JSON lines whose producers don't keep to the contract's types, into ``<root>/orders``.

    The types found (field, type, records) go to ``<root>/types``.  Returns the zone read
    back, in which quantities may have fractions.
    """
    records = json_records(lines)
    found_types(records).write.mode("overwrite").parquet(os.path.join(root, "types"))
    curated = curate(untyped_orders(records))
    write_curated(curated, os.path.join(root, "orders"))
    return read_curated(lines.sparkSession, os.path.join(root, "orders"), curated.schema)


def quarantine_rejects(spark: SparkSession, raw: DataFrame, zone_root: str) -> DataFrame:
    """Write the rows curation drops to ``<zone_root>/rejects`` and read them back."""
    path = os.path.join(zone_root, "rejects")
    split_rejects(raw).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def zone_file_sizes(spark: SparkSession, zone_path: str) -> DataFrame:
    """Per curated partition: Parquet files, total, smallest and largest bytes.

    Reads only file metadata (path and length), so it costs a listing, not a
    scan; it shows whether writes produce few right-sized files per hour.
    """
    from pyspark.sql import functions as F

    from orderlake.sources.lake import list_files

    files = list_files(spark, zone_path, "*.parquet")
    return (
        files.select(
            F.regexp_extract("path", r"order_date=([^/]*)", 1).alias("order_date"),
            F.regexp_extract("path", r"order_hour=([^/]*)", 1).alias("order_hour"),
            "length",
        )
        .groupBy("order_date", "order_hour")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("length").alias("total_bytes"),
            F.min("length").alias("smallest_bytes"),
            F.max("length").alias("largest_bytes"),
        )
    )

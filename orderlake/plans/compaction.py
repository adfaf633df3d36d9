"""Compaction of the raw JSON zone: many small objects per arrival hour into a few.

Streaming landers write one small object per micro-batch, so an arrival-hour
folder collects hundreds of tiny files that make every later scan slow.
Compaction rewrites each folder's records, unchanged, as JSON lines in at
most one file per ``target_bytes`` of input.

The compacted zone is written completely to a new location and checked
(row counts per folder must match) before it is returned; readers switch to
it afterwards.  Nothing is deleted here: the folders it replaces were
written by other jobs, so removing them is left to the zone's retention
policy once no reader uses them.  Running compaction on a compacted zone
gives the same records again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schema import ARRIVAL_COLUMNS, CONTRACT_FIELDS
from orderlake.sources.lake import RAW_FOLDERS, read_raw

TARGET_BYTES = 128 * 1024 * 1024


def land_raw_records(raw: DataFrame, path: str) -> None:
    """Write raw records as the raw zone: JSON lines under their arrival-hour folders.

    Rows are rebalanced by source object, so an object's records stay
    together in their folder (an object far larger than the rest is split
    across tasks rather than written by one).
    """
    folders = {
        "YEAR": F.format_string("%04d", "arrival_year"),
        "MONTH": F.format_string("%02d", "arrival_month"),
        "DAY": F.format_string("%02d", "arrival_day"),
        "HOUR": F.format_string("%02d", "arrival_hour"),
    }
    (
        raw.withColumns(folders)
        .select(*CONTRACT_FIELDS, "note", "source_file", *RAW_FOLDERS)
        .hint("rebalance", "source_file")
        .drop("source_file")
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .partitionBy(*RAW_FOLDERS)
        .json(path)
    )


def compact_records(records: DataFrame, out_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write a raw zone's records compacted into ``out_path``; verify and read it back.

    ``records`` are the zone's records with their arrival columns (as
    ``read_raw`` gives them).  A folder whose records make B bytes of JSON
    lines gets ceil(B / target_bytes) output slots; each record goes to a
    slot by a hash of its content, and rows are clustered by (folder, slot)
    so each slot is one file.
    """
    spark = records.sparkSession
    fields = (*CONTRACT_FIELDS, "note")
    line_bytes = F.octet_length(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})) + 1
    slots = records.groupBy(*ARRIVAL_COLUMNS).agg(
        F.greatest(F.lit(1), F.ceil(F.sum(line_bytes) / F.lit(target_bytes))).cast("int").alias("slots")
    )
    content = F.xxhash64(*[F.col(c) for c in fields])
    placed = records.join(slots, list(ARRIVAL_COLUMNS)).withColumn("slot", F.pmod(content, F.col("slots")))
    folders = {
        "YEAR": F.format_string("%04d", "arrival_year"),
        "MONTH": F.format_string("%02d", "arrival_month"),
        "DAY": F.format_string("%02d", "arrival_day"),
        "HOUR": F.format_string("%02d", "arrival_hour"),
    }
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        placed.withColumns(folders)
        .repartition(tasks, *RAW_FOLDERS, "slot")
        .select(*fields, *RAW_FOLDERS)
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .partitionBy(*RAW_FOLDERS)
        .json(out_path)
    )
    compacted = read_raw(spark, out_path)
    before = records.groupBy(*ARRIVAL_COLUMNS).agg(F.count(F.lit(1)).alias("n_before"))
    after = compacted.groupBy(*ARRIVAL_COLUMNS).agg(F.count(F.lit(1)).alias("n_after"))
    mismatched = before.join(after, list(ARRIVAL_COLUMNS), "full_outer").filter(
        ~F.col("n_before").eqNullSafe(F.col("n_after"))
    )
    if mismatched.limit(1).count():
        raise RuntimeError(f"compaction into {out_path} changed row counts; it must not be used")
    return compacted


def compact(spark: SparkSession, zone_path: str, out_path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact the raw zone at ``zone_path`` into ``out_path``; read it back."""
    return compact_records(read_raw(spark, zone_path), out_path, target_bytes)

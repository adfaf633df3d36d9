"""Reports over the lake bucket's object listing.

The listing has one row per object key.  These jobs tell data files from the
clutter object stores accumulate (folder markers, checksum files, job
leftovers), count what a raw-zone guard or a serving load would see, and find
stage partitions written by more than one run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_PREFIX = "raw/orders/"
STAGE_PREFIX = "stage/orders/"


def is_raw_data_file(key: Column | None = None, size: Column | None = None) -> Column:
    k = key if key is not None else F.col("object_key")
    s = size if size is not None else F.col("size_bytes")
    return k.startswith(RAW_PREFIX) & k.endswith(".json") & (s > 0)


def is_stage_file(key: Column | None = None) -> Column:
    k = key if key is not None else F.col("object_key")
    return k.startswith(STAGE_PREFIX) & k.endswith(".parquet") & ~k.contains("/_temporary/")


def raw_data_file_count(objects: DataFrame) -> DataFrame:
    """One row: the number of non-empty raw JSON data files."""
    return objects.filter(is_raw_data_file()).agg(F.count(F.lit(1)).alias("data_files"))


def require_raw_data(objects: DataFrame) -> DataFrame:
    """Count raw data files and raise ``ValueError`` when there are none.

    Runs one small aggregation eagerly so a pipeline stops before any write.
    """
    n = raw_data_file_count(objects).first()["data_files"]
    if not n:
        raise ValueError("the raw zone holds no non-empty data file; nothing to curate")
    return objects.sparkSession.createDataFrame([(int(n),)], "data_files bigint")


RAW_FOLDER_PATTERN = r"^raw/orders/YEAR=([^/]*)/MONTH=([^/]*)/DAY=([^/]*)/HOUR=([^/]*)/(.+)$"


def raw_zone_inventory(objects: DataFrame) -> DataFrame:
    """Per raw arrival-hour folder: data files, empty files, bytes, write times."""
    key = F.col("object_key")
    parts = [F.regexp_extract(key, RAW_FOLDER_PATTERN, i) for i in range(1, 6)]
    in_folder = objects.filter(key.rlike(RAW_FOLDER_PATTERN) & ~key.endswith("/"))
    return (
        in_folder.select(
            parts[0].try_cast("int").alias("arrival_year"),
            parts[1].try_cast("int").alias("arrival_month"),
            parts[2].try_cast("int").alias("arrival_day"),
            parts[3].try_cast("int").alias("arrival_hour"),
            parts[4].alias("name"),
            "size_bytes",
            "last_modified",
        )
        .groupBy("arrival_year", "arrival_month", "arrival_day", "arrival_hour")
        .agg(
            F.count(F.when(F.col("name").endswith(".json") & (F.col("size_bytes") > 0), 1)).alias("data_files"),
            F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.min("last_modified").alias("first_modified"),
            F.max("last_modified").alias("last_modified"),
        )
    )


def _segment(key: Column, name: str) -> Column:
    """Text after ``name=`` up to the next '/', or null when absent."""
    return F.when(key.contains(f"{name}="), F.regexp_extract(key, f"{name}=([^/]*)", 1))


def stage_file_listing(objects: DataFrame) -> DataFrame:
    """Parquet files a serving load would read from the stage, with partition values."""
    key = F.col("object_key")
    return objects.filter(key.startswith(STAGE_PREFIX) & key.endswith(".parquet")).select(
        "object_key",
        _segment(key, "order_date").alias("order_date"),
        _segment(key, "order_hour").alias("order_hour"),
        "size_bytes",
        "last_modified",
    )


def stray_objects(objects: DataFrame) -> DataFrame:
    """Objects that are neither raw data files nor stage files, with what they are."""
    key = F.col("object_key")
    kind = (
        F.when(key.endswith("/"), "folder_marker")
        .when(key.contains("/_temporary/"), "temporary")
        .when(key.endswith(".crc"), "checksum")
        .when(F.col("size_bytes") == 0, "empty_file")
        .otherwise("other")
    )
    return objects.filter(~(is_raw_data_file() | is_stage_file())).select(
        "object_key", kind.alias("kind"), "size_bytes", "last_modified"
    )


def stale_stage_partitions(objects: DataFrame) -> DataFrame:
    """Stage partitions holding files of more than one write (distinct write times)."""
    key = F.col("object_key")
    files = objects.filter(is_stage_file() & key.contains("order_date=") & key.contains("order_hour=")).select(
        _segment(key, "order_date").alias("order_date"),
        _segment(key, "order_hour").alias("order_hour"),
        "size_bytes",
        "last_modified",
    )
    return (
        files.groupBy("order_date", "order_hour")
        .agg(
            F.countDistinct("last_modified").alias("runs"),
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("last_modified").alias("latest_run"),
        )
        .filter(F.col("runs") > 1)
    )

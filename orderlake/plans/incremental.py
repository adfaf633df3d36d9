"""Incremental jobs driven by raw arrival hours.

Both jobs remember the raw files they finished, in a state table beside their
target, and on each run take only other files, by ascending arrival hour, at
most ``max_hours`` hours at a time.  Re-running after a stop continues where
the last run finished.  A file that lands late in an hour already processed is
taken by the next run, and no file is taken twice.

* ``curate_increment`` curates the new hours and rewrites only the curated
  (order_date, order_hour) partitions their rows fall into, each with its
  stored rows plus the new ones, so a late order reaches its own hour.
* ``upsert_increment`` merges the new hours' curated orders into the serving
  table by order id: a later arrival (then a later file) replaces the stored
  version of an order.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from orderlake.operators.curate import curate_with
from orderlake.plans.merge import merge_into, read_merged
from orderlake.plans.refresh import project_serving
from orderlake.schema import ARRIVAL_COLUMNS, CURATED_COLUMNS, CURATED_PARTITIONS, CURATED_SCHEMA
from orderlake.session import run_folder, shared_root
from orderlake.sources.lake import read_curated


# A raw file: its arrival hour and name.
FILE_SCHEMA = StructType([StructField("_arrival", LongType()), StructField("_file", StringType())])
FILE = tuple(FILE_SCHEMA.fieldNames())

# The incremental zone's files: the curated columns plus each row's raw file.
ZONE_SCHEMA = StructType(CURATED_SCHEMA.fields + FILE_SCHEMA.fields)

SERVING_SOURCE = ("order_id", "store_id", "system", "drink", "quantity", "price", "revenue", "customer_id")


def arrival_key(prefix: str = "") -> Column:
    """Arrival hour as one sortable number yyyymmddhh."""
    y, m, d, h = (F.col(f"{prefix}{c}").cast("bigint") for c in ARRIVAL_COLUMNS)
    return y * 1_000_000 + m * 10_000 + d * 100 + h


class ArrivalState:
    """The raw files a job has finished, each with its arrival hour, in a table beside its target."""

    def __init__(self, spark: SparkSession, target_path: str):
        self.spark = spark
        base = target_path.rstrip("/")
        self.path = os.path.join(os.path.dirname(base), f"_{os.path.basename(base)}_arrival_state")

    def files(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(FILE_SCHEMA).parquet(self.path)
        except AnalysisException:
            return None

    def record(self, files: DataFrame) -> None:
        files.write.mode("append").parquet(self.path)


def _next_files(raw: DataFrame, state: ArrivalState, max_hours: int | None) -> tuple[DataFrame, DataFrame, int | None]:
    """Raw rows of the next unfinished files, the list of these files, and their last arrival hour.

    The list is written down first, so what is recorded as finished is exactly
    what was read, even when more files land in the meantime.
    """
    spark = raw.sparkSession
    keyed = raw.withColumns({"_arrival": F.coalesce(arrival_key(), F.lit(0)), "_file": F.coalesce("source_file", F.lit(""))})
    new = keyed.select(*FILE).distinct()
    done = state.files()
    if done is not None:
        new = new.join(done, list(FILE), "left_anti")
    path = run_folder(spark, "arrival-files")
    new.write.parquet(path)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    hours = files.select("_arrival").distinct()
    if max_hours:
        hours = hours.orderBy("_arrival").limit(max_hours)
    cut = hours.agg(F.max("_arrival")).first()[0]
    files = files.filter(F.col("_arrival") <= F.lit(cut))
    return keyed.where(arrived_between(files.agg(F.min("_arrival")).first()[0], cut)).join(files, list(FILE), "left_semi"), files, cut


def arrived_between(first: int | None, last: int | None) -> Column:
    """A filter on the plain arrival columns, which the scan can use: all rows of these hours, and perhaps a few others."""
    wanted, place = F.lit(True), 1_000_000
    if not first:  # no new files, or some without an arrival hour
        return wanted
    for name in ARRIVAL_COLUMNS:
        low, high = (n // place % (10_000 if name == "arrival_year" else 100) for n in (first, last))
        wanted &= F.col(name).between(low, high)
        if low != high:
            break
        place //= 100
    return wanted


def curate_increment(spark: SparkSession, raw: DataFrame, zone_path: str, max_hours: int | None = None) -> int | None:
    """Curate the next new files into the zone; return their last arrival hour, or None.

    Each stored row keeps its file and arrival hour in hidden columns
    (readers using the curated schema do not see them).  A touched partition
    is rewritten as its stored rows from other files plus the new rows, so
    replaying files after a crash between the write and the state update
    replaces those rows instead of adding them twice.
    """
    shared_root(spark)
    state = ArrivalState(spark, zone_path)
    batch, files, cut = _next_files(raw, state, max_hours)
    if cut is None:
        return None
    new_rows = curate_with(batch, *FILE).select(*CURATED_COLUMNS, *FILE)
    touched = new_rows.select(*CURATED_PARTITIONS).distinct()
    try:
        stored = (
            read_curated(spark, zone_path, ZONE_SCHEMA)
            .join(touched, list(CURATED_PARTITIONS), "left_semi")
            .join(files, list(FILE), "left_anti")
        )
        rows = stored.select(*CURATED_COLUMNS, *FILE).unionByName(new_rows)
    except AnalysisException:
        rows = new_rows
    rows = rows.checkpoint()
    (
        rows.hint("rebalance", *CURATED_PARTITIONS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*CURATED_PARTITIONS)
        .parquet(zone_path)
    )
    state.record(files)
    return cut


def curate_incrementally(spark: SparkSession, raw: DataFrame, zone_path: str, max_hours: int | None = None) -> DataFrame:
    """Run increments until no new arrival hour is left; return the curated zone."""
    while curate_increment(spark, raw, zone_path, max_hours) is not None:
        pass
    return spark.read.schema(CURATED_SCHEMA).option("pathGlobFilter", "*.parquet").parquet(zone_path)


def upsert_increment(
    spark: SparkSession, raw: DataFrame, table_path: str, max_hours: int | None = None, buckets: int = 16
) -> int | None:
    """Merge the next new arrival hours' curated orders into the serving table."""
    shared_root(spark)
    state = ArrivalState(spark, table_path)
    batch, files, cut = _next_files(raw, state, max_hours)
    if cut is None:
        return None
    curated = curate_with(batch, *ARRIVAL_COLUMNS, "source_file")
    # The merge order travels with each stored row so a later batch can
    # compare; it is dropped when the table is read.
    rows = curated.select(
        *[F.col(c).alias(c) for c in SERVING_SOURCE],
        F.col("timestamp").alias("order_ts"),
        arrival_key().alias("_arrival"),
        F.col("source_file").alias("_source_file"),
    )
    merge_into(rows, table_path, key=("order_id",), order=("_arrival", "_source_file"), keep="max", buckets=buckets)
    state.record(files)
    return cut


def upsert_incrementally(
    spark: SparkSession, raw: DataFrame, table_path: str, max_hours: int | None = None, buckets: int = 16
) -> DataFrame:
    """Merge arrival hours until none is left; return the serving rows."""
    while upsert_increment(spark, raw, table_path, max_hours, buckets) is not None:
        pass
    return project_serving(read_merged(spark, table_path).withColumnRenamed("order_ts", "timestamp"))

"""Reading the lake's tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<folder>/<name>.parquet``.  Readers
pass the expected schema where one exists, so no inference pass runs and a
drifted file fails loudly instead of changing column types.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.schema import RAW_ORDER_SCHEMA
from orderlake.session import shared_root, use_order_settings
from orderlake.sources.lake import list_files


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one table; with ``schema``, columns are read by name with those types."""
    use_order_settings(spark)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Where a file stream finds a table: ``folder`` and ``file_glob``.

    A table that is a folder of part files is streamed from that folder.  Spark
    doesn't take a single file as a stream's path, so such a table is picked by
    name from the folder around it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return {"folder": table_path(data_dir, name), "file_glob": "*.parquet"}
    return {"folder": data_dir, "file_glob": f"{name}.parquet"}


def job_folder(spark: SparkSession, job: str, data_dir: str, name: str) -> str:
    """The folder in which a job keeps its tables and its position in a table: the same one in every run.

    A table is told by its oldest file, so it may grow; once it is replaced, the job
    starts anew.
    """
    oldest = list_files(spark, table_path(data_dir, name)).orderBy("modificationTime", "path").first()
    return os.path.join(shared_root(spark), f"{job}-{hashlib.sha256(str(oldest).encode()).hexdigest()[:12]}")


def read_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone's records, read with the explicit raw order schema."""
    return read_table(spark, data_dir, "raw_orders", RAW_ORDER_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order topic's messages as Kafka-style envelope rows."""
    return read_table(spark, data_dir, "order_messages")


def read_contract_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "contract_schemas")


def read_zone_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_objects")


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_order_lines")


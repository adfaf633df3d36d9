"""The hourly refresh: guard, curate, publish to the stage, reload the serving table.

One rerunnable function replaces the scheduler's task chain.  It stops at the
first failing step, and every step replaces its target rather than adding to
it, so running it twice leaves the same stage and the same table:

1. guard: the raw zone listing must hold a non-empty JSON data file;
2. curate the raw records and publish them to the stage as partitioned
   Parquet, replacing the stage's contents;
3. read the stage's ``*.parquet`` files only, cast to the nine serving
   columns (order time renamed ``order_ts``);
4. create the serving namespace if absent and replace the serving table's
   rows, matching columns by name;
5. count the table's rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.curate import curate
from orderlake.operators.zone import require_raw_data
from orderlake.plans.versions import VersionedTable
from orderlake.schema import SERVING_SCHEMA
from orderlake.sources.lake import read_stage, write_curated

SERVING_NAMESPACE = "orders_serving"
SERVING_TABLE = "orders"


def project_serving(df: DataFrame) -> DataFrame:
    """The nine serving columns from curated rows, matched by name.

    Prices and revenue stay 64-bit doubles; a 32-bit float would lose cents.
    """
    src = {f.name: f.name for f in SERVING_SCHEMA.fields}
    src["order_ts"] = "timestamp"
    return df.select([F.col(src[f.name]).cast(f.dataType).alias(f.name) for f in SERVING_SCHEMA.fields])


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the serving namespace if absent (one level: ``namespace.table``)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{loc}")


def replace_serving_table(df: DataFrame, namespace: str, table: str, location: str) -> None:
    """Replace every row of the serving table with ``df``'s serving columns.

    The rows are written as a new version under ``location``, to which the table is
    then pointed.  A reload that fails midway leaves the table with its old rows.
    """
    rows = project_serving(df) if "order_ts" not in df.columns else df.select(*SERVING_SCHEMA.fieldNames())
    show_version(df.sparkSession, VersionedTable(df.sparkSession, location).replace(rows), namespace, table)


def restore_serving_table(spark: SparkSession, version: int, namespace: str, table: str, location: str) -> None:
    """Put the serving table back to the rows of an earlier reload, which are still stored."""
    show_version(spark, VersionedTable(spark, location).restore(version), namespace, table)


def show_version(spark: SparkSession, version: Row, namespace: str, table: str) -> None:
    """Point the catalog's table to the files of one version."""
    full, folder = f"`{namespace}`.`{table}`", version["parts"][0]["folder"]
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        spark.sql(f"ALTER TABLE {full} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(full)
    else:
        spark.catalog.createTable(f"{namespace}.{table}", path=folder, source="parquet", schema=SERVING_SCHEMA)


def refresh(
    spark: SparkSession,
    raw: DataFrame,
    objects: DataFrame,
    stage_path: str,
    table_location: str,
    namespace: str = SERVING_NAMESPACE,
    table: str = SERVING_TABLE,
) -> DataFrame:
    """Run the refresh and return one row, ``row_count`` of the reloaded table."""
    require_raw_data(objects)
    write_curated(curate(raw), stage_path)
    staged = project_serving(read_stage(spark, stage_path))
    ensure_namespace(spark, namespace, os.path.dirname(table_location.rstrip("/")))
    replace_serving_table(staged, namespace, table, table_location)
    n = spark.table(f"`{namespace}`.`{table}`").count()
    return spark.createDataFrame([(n,)], "row_count bigint")


def read_serving(spark: SparkSession, namespace: str = SERVING_NAMESPACE, table: str = SERVING_TABLE) -> DataFrame:
    """Scan the serving table for reports."""
    return spark.table(f"`{namespace}`.`{table}`")

"""Small helpers for data frames of documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.session import run_folder

#: Bytes of a row group in stored tables, about.
ROW_GROUP_BYTES = 16 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def free_name(df: DataFrame, name: str) -> str:
    """A column name that the data frame doesn't have yet, in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty data frame that Spark knows to be empty when it plans.

    One made from an empty Python list is read by Python workers of a kind of its
    own, which then stay on every executor.
    """
    return spark.range(0).where("false").select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)))


def bounded_sample(df: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows at most, the same ones for the same rows: those whose hash of ``key`` is low."""
    share = min(1.0, most / max(1, df.count()))
    return df if share == 1 else df.where(F.xxhash64(key) < int(share * 2**64) - 2**63)


def reading_tasks(listing: DataFrame, task_bytes: int = 32 << 20) -> int:
    """Tasks that read the files in ``listing`` (with their ``size``), about ``task_bytes`` each.

    Adaptive execution sees only the few bytes of the listing itself and would give
    all files to one task, so readers deal their rows to a stated number of tasks.
    """
    total = listing.agg(F.sum("size")).first()[0] or 0
    return max(listing.sparkSession.sparkContext.defaultParallelism, total // task_bytes + 1)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a new shared folder and read back: computed once, kept when executors are lost, of known size.

    Each task holds a row group in memory until it is full, so they are small.  What
    was shuffled on the way is of no use afterwards and goes at once; otherwise it
    would stay until Spark's driver happens to collect its garbage.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)

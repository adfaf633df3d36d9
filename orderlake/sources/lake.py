"""Reading and writing the lake's zones.

* Raw zone: JSON lines under ``YEAR=/MONTH=/DAY=/HOUR=`` folders of UTC
  arrival time.  Read with the explicit order schema (no inference pass), and
  both line-per-object and one-line-array files load alike.
* Curated zone / stage: Snappy Parquet partitioned by ``order_date`` and
  ``order_hour`` (event time).  Written by replacing the whole zone, read back
  with the curated schema so partition values stay text, keeping only
  ``*.parquet`` files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from orderlake.schema import CONTRACT_FIELDS, CURATED_PARTITIONS, CURATED_SCHEMA, ORDER_SCHEMA

RAW_FOLDERS = ("YEAR", "MONTH", "DAY", "HOUR")

# Raw zone records as read back from JSON: the contract, the optional note and
# the arrival folder values, which the reader takes from the folder names.
RAW_JSON_SCHEMA = StructType(
    ORDER_SCHEMA.fields
    + [StructField("note", StringType())]
    + [StructField(f, IntegerType()) for f in RAW_FOLDERS]
)


def arrival_folders(at: Column | None = None) -> dict[str, Column]:
    """UTC year and zero-padded month, day and hour of ``at`` (default: now)."""
    t = at if at is not None else F.current_timestamp()
    return {
        "YEAR": F.date_format(t, "yyyy"),
        "MONTH": F.date_format(t, "MM"),
        "DAY": F.date_format(t, "dd"),
        "HOUR": F.date_format(t, "HH"),
    }


def order_json(df: DataFrame, fields: tuple[str, ...] = (*CONTRACT_FIELDS, "note")) -> Column:
    """One-line JSON object of the order fields, nulls written as ``null``."""
    present = [f for f in fields if f in df.columns]
    return F.to_json(F.struct(*present), {"ignoreNullFields": "false"})


def write_raw(df: DataFrame, path: str, *, mode: str = "append") -> None:
    """Write order records as JSON lines partitioned by arrival-hour folders.

    ``df`` must carry YEAR, MONTH, DAY and HOUR columns (see
    ``arrival_folders``).  Rows are rebalanced by folder, as for the curated
    zone, so files are few and a busy hour is split across tasks.
    """
    (
        df.hint("rebalance", *RAW_FOLDERS)
        .write.mode(mode)
        .option("ignoreNullFields", "false")
        .partitionBy(*RAW_FOLDERS)
        .json(path)
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw JSON zone with the explicit schema, arrival folders as ints.

    Spark's JSON reader accepts both one object per line and a one-line
    array of objects; malformed lines give null fields rather than failing.
    """
    df = spark.read.schema(RAW_JSON_SCHEMA).option("mode", "PERMISSIVE").json(path)
    return df.select(
        *[F.col(c) for c in (*CONTRACT_FIELDS, "note")],
        F.col("YEAR").alias("arrival_year"),
        F.col("MONTH").alias("arrival_month"),
        F.col("DAY").alias("arrival_day"),
        F.col("HOUR").alias("arrival_hour"),
        F.input_file_name().alias("source_file"),
    )


def write_curated(df: DataFrame, path: str, by: tuple[str, ...] = CURATED_PARTITIONS) -> None:
    """Replace the whole curated zone with Parquet partitioned by ``by``.

    Static overwrite removes every earlier partition, so raw input that has
    been withdrawn leaves nothing behind.  Rows are rebalanced on the
    partition columns: adaptive execution sizes each writer task to the
    advisory partition size and splits an hour holding far more rows than
    others across several tasks (several files), so neither a busy hour nor
    the many quiet ones produce a straggler or a flood of tiny files.
    """
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*by)
        .parquet(path)
    )


def read_curated(spark: SparkSession, path: str, schema: StructType = CURATED_SCHEMA) -> DataFrame:
    """Read a curated zone of Parquet files, ignoring other files."""
    return spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(path)


def read_stage(spark: SparkSession, path: str, schema: StructType = CURATED_SCHEMA) -> DataFrame:
    """Read a stage whose writers chose types of their own, such as quantities as 64-bit numbers or text.

    Files of one write share their name's run id and their types, so one file of each
    run tells how to read it.  Columns are matched by name and cast to ``schema``; a
    value that doesn't fit is an error.  Partition columns are read as text, so that
    hour ``08`` keeps its zero.
    """
    files = list_files(spark, path, "*.parquet").where("length > 0").select("path", F.regexp_extract("path", r"([^/]+)$", 1).alias("name"))
    run = F.regexp_extract("name", r"^part-\d+-([0-9a-f-]{36})", 1)
    names = F.when(run != "", F.concat(F.lit("part-*-"), run, F.lit("*.parquet"))).otherwise(F.col("name"))
    by_types: dict[str, tuple[StructType, list[str]]] = {}
    for row in files.groupBy(names.alias("names")).agg(F.min("path").alias("one")).collect():  # one row per run
        own = {f.name: f.dataType for f in spark.read.parquet(row["one"]).schema}
        types = StructType([StructField(f.name, own.get(f.name, f.dataType)) for f in schema])
        by_types.setdefault(types.json(), (types, []))[1].append(row["names"])
    parts = []
    for types, names in by_types.values():
        rows = spark.read.schema(types).option("pathGlobFilter", "{" + ",".join(names) + "}").parquet(path)
        parts.append(rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema]))
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)


def list_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Files under ``path`` (recursively): path, length, modification time.

    Only metadata columns are selected, so no file content is read.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path).select("path", "length", "modificationTime")


def zone_objects(spark: SparkSession, root: str) -> DataFrame:
    """The files under a lake's root folder as an object listing: keys relative to it, sizes and write times."""
    start = spark._jvm.org.apache.hadoop.fs.Path(root).toUri().getPath().rstrip("/") + "/"
    key = F.substring_index("path", start, -1)
    return list_files(spark, root).select(key.alias("object_key"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("last_modified"))


def require_files(spark: SparkSession, path: str, glob: str = "*.json") -> int:
    """Count non-empty files matching ``glob`` under ``path``; raise when there are none.

    A missing folder raises as well, so a run stops before any write when its
    input has not landed.  Only file metadata is read.
    """
    from pyspark.errors import AnalysisException

    try:
        n = list_files(spark, path, glob).filter(F.col("length") > 0).count()
    except AnalysisException as e:
        raise ValueError(f"input folder {path} is missing") from e
    if n == 0:
        raise ValueError(f"no non-empty {glob} file under {path}")
    return n

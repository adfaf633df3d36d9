"""Publishing device orders to the topic as they arrive.

Each incoming JSON record is checked against the message contract.  Valid records
become keyed messages of the topic; the others are set aside with their failing
fields.  Without a broker the topic is a folder of Parquet files, where each message
gets what a broker would give it: a partition by its key, the next offset of that
partition, and a time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from orderlake.functions.avro import Field
from orderlake.operators.messages import publish_messages
from orderlake.sources.json_lines import RECORD_KEY, checked_records
from orderlake.streaming.topic import ENVELOPE_SCHEMA

# Where a publisher keeps its files, under its root folder.
TOPIC, REJECTED, COUNTS = "topic", "rejected", "counts"
PARTITIONS = 8

COUNTS_SCHEMA = "batch long, records long, published long, rejected long, next_offsets map<int, long>"

MESSAGE_SCHEMA = StructType([*ENVELOPE_SCHEMA, *(StructField(n, StringType() if n == "file_key" else IntegerType()) for n in RECORD_KEY)])


def numbered_messages(messages: DataFrame, order: tuple[str, ...], first: dict[int, int] | None = None, partitions: int = PARTITIONS) -> DataFrame:
    """Add ``partition``, by the key, and ``offset``, without gaps, in the order of the columns ``order``.

    ``first`` gives each partition's next offset, 0 where it has none.  The messages
    are sorted across all tasks, so a partition may be larger than one task holds;
    only the counts per task and partition are summed up in one place.  ``order`` must
    tell messages apart.
    """
    partition = F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")
    placed = messages.withColumn("partition", partition).orderBy("partition", *order).withColumn("_place", F.monotonically_increasing_id())
    placed = placed.withColumn("_task", F.shiftright("_place", 33)).persist()
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("partition", "_task").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    given = F.create_map(*[F.lit(v).cast(t) for k, n in (first or {}).items() for v, t in ((k, "int"), (n, "long"))]) if first else None
    start = F.lit(0).cast("long") if given is None else F.coalesce(given[F.col("partition")], F.lit(0))
    starts = starts.select("partition", "_task", "_first", (F.coalesce(F.sum("_n").over(before), F.lit(0)) + start).alias("_start"))
    offset = F.col("_start") + F.col("_place") - F.col("_first")
    return placed.join(starts, ["partition", "_task"]).withColumn("offset", offset).drop("_place", "_task", "_first", "_start")


def publish_batch(lines: DataFrame, fields: tuple[Field, ...], schema_id: int, root: str, batch_id: int, topic: str = "store_orders") -> None:
    """Publish one batch of raw JSON lines under ``root``.

    A batch that was cut off is published again at the same offsets, and replaces what
    it wrote before.  Its row of counts, written last, marks it as finished: a finished
    batch is left as it is.  The counts are those of the stored rows.
    """
    spark = lines.sparkSession
    earlier = publishing_counts(spark, root)
    if not earlier.where(F.col("batch") == batch_id).isEmpty():
        return
    last = earlier.where(F.col("batch") < batch_id).orderBy(F.desc("batch")).first()
    offsets = dict(last["next_offsets"]) if last else {}
    records = checked_records(lines).persist()
    total = records.count()
    rejected = records.where("not valid").select(*RECORD_KEY, "bad_fields")
    messages = numbered_messages(publish_messages(records.where("valid"), fields, schema_id, *RECORD_KEY), RECORD_KEY, offsets)
    messages = messages.select("key", "value", F.lit(topic).alias("topic"), "partition", "offset", F.current_timestamp().alias("timestamp"), *RECORD_KEY)
    own = {name: f"{root}/{name}/batch={batch_id:09d}" for name in (TOPIC, REJECTED, COUNTS)}
    messages.write.mode("overwrite").parquet(own[TOPIC])
    rejected.write.mode("overwrite").parquet(own[REJECTED])
    records.unpersist()
    ends = spark.read.schema(messages.schema).parquet(own[TOPIC]).groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("last")).collect()
    offsets |= {r["partition"]: r["last"] + 1 for r in ends}
    counts = (batch_id, total, sum(r["n"] for r in ends), spark.read.schema(rejected.schema).parquet(own[REJECTED]).count(), offsets)
    spark.createDataFrame([counts], COUNTS_SCHEMA).drop("batch").coalesce(1).write.mode("overwrite").parquet(own[COUNTS])


def start_publishing(
    lines: DataFrame, fields: tuple[Field, ...], schema_id: int, root: str, checkpoint: str, *, available_now: bool = True, every: str = "10 seconds"
) -> StreamingQuery:
    """Start publishing a stream of raw JSON lines (file_key, line_no, line), batch by batch."""
    return (
        lines.writeStream.foreachBatch(lambda batch, batch_id: publish_batch(batch, fields, schema_id, root, batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**({"availableNow": True} if available_now else {"processingTime": every}))
        .start()
    )


def publishing_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row per finished batch: its records, how many were published and rejected, and where the next batch goes on."""
    try:
        return spark.read.schema(COUNTS_SCHEMA).parquet(f"{root}/{COUNTS}")
    except AnalysisException:
        return spark.createDataFrame([], COUNTS_SCHEMA)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The topic's messages of all finished batches, with the records they came from."""
    finished = publishing_counts(spark, root).select("batch")
    if finished.isEmpty():
        return spark.createDataFrame([], MESSAGE_SCHEMA)
    stored = spark.read.schema(StructType([*MESSAGE_SCHEMA, StructField("batch", LongType())])).parquet(f"{root}/{TOPIC}")
    return stored.join(finished, "batch", "left_semi").drop("batch")

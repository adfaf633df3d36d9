"""Streaming jobs over decoded order messages and over landed raw files.

* running revenue per store (stateful aggregation, totals republished after
  every micro-batch);
* hourly event-time windows per store, either keeping late messages (state
  per window, merged into a table by window) or closing windows after a
  watermark and dropping what comes later;
* the first or the latest delivery of every order id, merged into a keyed
  table each micro-batch;
* continuous curation of newly landed raw files into the curated zone.

Each query has its own checkpoint; restarts resume from it.  Merges into
tables name each batch by its checkpoint and id, so a micro-batch replayed
after a failure changes nothing.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.orders import MONEY_DECIMAL, line_revenue, parse_order_ts
from orderlake.operators.curate import curate
from orderlake.plans.merge import merge_into
from orderlake.plans.versions import VersionedTable
from orderlake.schema import CURATED_PARTITIONS

DELIVERY_ORDER = ("broker_ts", "partition", "offset")


def _trigger(available_now: bool, every: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": every}


def kept_orders(decoded: DataFrame) -> DataFrame:
    """Decoded orders with a price of at least 0 and an order time that parses."""
    ts = parse_order_ts("timestamp")
    return (
        decoded.withColumn("order_ts", ts)
        .filter((F.col("price") >= 0) & F.col("order_ts").isNotNull())
        .withColumn("revenue", line_revenue("quantity", "price"))
    )


def start_revenue_by_store(
    decoded: DataFrame, out_path: str, checkpoint: str, *, available_now: bool = True, every: str = "60 seconds"
) -> StreamingQuery:
    """Running orders and exact revenue per store, republished after every micro-batch.

    The state holds one row per store; the table of totals is replaced each
    batch (it is one row per store, so rewriting it is cheap).
    """
    totals = (
        kept_orders(decoded)
        .groupBy("store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("revenue").try_cast(MONEY_DECIMAL)).alias("revenue_dec"),
        )
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("store_id", "orders", F.col("revenue_dec").cast("double").alias("total_revenue"))
        VersionedTable(batch.sparkSession, out_path).replace(rows, run=f"{checkpoint} {batch_id}")

    return (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, every))
        .start()
    )


def start_windowed_revenue(
    decoded: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    every: str = "60 seconds",
) -> StreamingQuery:
    """Hourly event-time windows of orders and revenue per store, late messages included.

    Without a watermark every window stays open, so the state holds one row
    per (hour, store) seen: it grows with time and stores, not with orders.
    Each micro-batch emits only the windows it changed, which are merged into
    the table by (window_start, store_id); the table is partitioned by window
    date, so a batch rewrites only the dates it touched.
    """
    windows = (
        kept_orders(decoded)
        .groupBy(F.date_trunc("hour", "order_ts").alias("window_start"), "store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("revenue").try_cast(MONEY_DECIMAL)).alias("revenue_dec"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("window_start", "store_id", "orders", F.col("revenue_dec").cast("double").alias("revenue"))
        merge_into(
            rows,
            table_path,
            key=("window_start", "store_id"),
            keep="new",
            partition=F.date_format("window_start", "yyyy-MM-dd"),
            run=f"{checkpoint} {batch_id}",
        )

    return (
        windows.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, every))
        .start()
    )


def start_closing_windows(
    decoded: DataFrame,
    out_path: str,
    checkpoint: str,
    *,
    delay: str = "2 hours",
    available_now: bool = True,
    every: str = "60 seconds",
) -> StreamingQuery:
    """Hourly store windows that close once the watermark passes them.

    The watermark trails the latest order time seen by ``delay``; a window is
    written once, when it closes, and messages for closed windows are
    dropped.  State is bounded by the windows still open.
    """
    windows = (
        kept_orders(decoded)
        .withWatermark("order_ts", delay)
        .groupBy(F.window("order_ts", "1 hour"), "store_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("revenue").try_cast(MONEY_DECIMAL)).cast("double").alias("revenue"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "store_id",
            "orders",
            "revenue",
        )
    )
    return (
        windows.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, every))
        .start(out_path)
    )


def start_delivery_table(
    decoded: DataFrame,
    table_path: str,
    checkpoint: str,
    *,
    keep: str = "min",
    buckets: int = 16,
    available_now: bool = True,
    every: str = "60 seconds",
) -> StreamingQuery:
    """Keep one row per order id: the first (``keep='min'``) or latest (``'max'``) delivery.

    Deliveries are ordered by (broker time, partition, offset).  Each
    micro-batch is merged into the table by order id, comparing with the
    stored row, so whatever the batch split, a delivery never replaces a
    row it should not, and the table holds every order id once.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        run = f"{checkpoint} {batch_id}"
        merge_into(batch, table_path, key=("order_id",), order=DELIVERY_ORDER, keep=keep, buckets=buckets, run=run)

    return (
        decoded.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, every))
        .start()
    )


def start_stream_curation(
    raw: DataFrame,
    curated_path: str,
    checkpoint: str,
    *,
    available_now: bool = True,
    every: str = "60 seconds",
) -> StreamingQuery:
    """Curate newly landed raw files and append them to the partitioned curated zone.

    The file source remembers which files it has processed in the
    checkpoint, and the file sink commits each micro-batch once, so every
    landed file is curated exactly once across restarts.  Rows are clustered
    by partition first so each micro-batch writes one file per hour touched.
    """
    tasks = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return (
        curate(raw)
        .repartition(tasks, *CURATED_PARTITIONS)
        .writeStream.format("parquet")
        .partitionBy(*CURATED_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .trigger(**_trigger(available_now, every))
        .start(curated_path)
    )

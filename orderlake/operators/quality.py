"""Data quality of the raw zone: defects, repeats, late arrivals, deduplication.

Records reach the raw zone more than once (exact copies in one file and
redeliveries in later files), order ids get reused, and device clocks drift.
These jobs measure that and pick one version per order.  Per-order choices
use ``max_by`` inside a grouped aggregation, which Spark combines partially on
the map side, so a heavily repeated id never gathers all its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import arrival_date, arrival_hour_start, parse_order_ts
from orderlake.operators.curate import curate_with, keep_condition
from orderlake.schema import ARRIVAL_COLUMNS, CURATED_COLUMNS, RAW_ORDER_SCHEMA

VERSION_FIELDS = ("store_id", "system", "drink", "quantity", "price", "timestamp", "customer_id", "note")


def data_quality_scorecard(raw: DataFrame) -> DataFrame:
    """Per arrival date: rows and counts of each defect kind, for producer monitoring.

    Identical rows are grouped first (nulls equal), which gives the repeat
    count and lets each defect test run once per distinct row.
    """
    all_cols = [f.name for f in RAW_ORDER_SCHEMA.fields if f.name in raw.columns]
    distinct = raw.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))
    ts_ok = parse_order_ts("timestamp").isNotNull()

    def weighted(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(0))

    return (
        distinct.groupBy(arrival_date().alias("arrival_date"))
        .agg(
            F.sum("copies").alias("rows"),
            weighted(F.col("order_id").isNull()).alias("null_order_id"),
            weighted(F.col("store_id").isNull()).alias("null_store_id"),
            weighted((F.col("order_id") == "") | (F.col("store_id") == "")).alias("empty_ids"),
            weighted(F.col("price").isNull() | (F.col("price") < 0)).alias("bad_price"),
            weighted(~ts_ok).alias("bad_timestamp"),
            weighted(F.col("quantity").isNull() | (F.col("quantity") < 1) | (F.col("quantity") > 50)).alias(
                "bad_quantity"
            ),
            weighted(~keep_condition()).alias("rejected"),
            F.sum(F.col("copies") - 1).alias("repeated"),
        )
        .select(
            "arrival_date",
            *[
                F.col(c).cast("bigint").alias(c)
                for c in (
                    "rows",
                    "null_order_id",
                    "null_store_id",
                    "empty_ids",
                    "bad_price",
                    "bad_timestamp",
                    "bad_quantity",
                    "rejected",
                    "repeated",
                )
            ],
        )
    )


def duplicate_deliveries(raw: DataFrame) -> DataFrame:
    """Order ids landed more than once: copies, distinct versions, files, arrival span."""
    version = F.struct(*[F.col(c) for c in VERSION_FIELDS if c in raw.columns])
    arrived = arrival_hour_start()
    return (
        raw.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct(version).alias("versions"),
            F.countDistinct("source_file").alias("files"),
            F.min(arrived).alias("first_arrival"),
            F.max(arrived).alias("last_arrival"),
        )
        .filter(F.col("copies") > 1)
    )


def latest_by_arrival(curated_with_arrival: DataFrame, key: str = "order_id") -> DataFrame:
    """One row per ``key``: the row with the greatest (arrival hour, source file)."""
    order = F.struct(*[F.col(c) for c in (*ARRIVAL_COLUMNS, "source_file")])
    row = F.struct(*[F.col(c) for c in CURATED_COLUMNS])
    return (
        curated_with_arrival.groupBy(key)
        .agg(F.max_by(row, order).alias("row"))
        .select(*[F.col(f"row.{c}").alias(c) for c in CURATED_COLUMNS])
    )


def dedupe_curated_orders(raw: DataFrame) -> DataFrame:
    """Curated rows, one per order id, keeping the latest-arriving version."""
    return latest_by_arrival(curate_with(raw, *ARRIVAL_COLUMNS, "source_file"))


def late_arrival_report(raw: DataFrame, store_offset_minutes: int = 330) -> DataFrame:
    """Per order date: late, very late and early (clock ahead) orders, and the worst lag.

    The lag compares the end of the arrival hour, moved to store time
    (UTC+05:30 by default), with the order's own store time, in whole hours
    rounded down.
    """
    kept = curate_with(raw, *ARRIVAL_COLUMNS)
    arrival_end_store = F.unix_micros(arrival_hour_start()) + (3600 + store_offset_minutes * 60) * 1_000_000
    lag = F.floor((arrival_end_store - F.unix_micros("timestamp")) / F.lit(3600 * 1_000_000)).cast("bigint")
    return (
        kept.withColumn("lag_hours", lag)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(F.col("lag_hours") >= 2, 1)).alias("late_orders"),
            F.count(F.when(F.col("lag_hours") >= 72, 1)).alias("very_late_orders"),
            F.count(F.when(F.col("lag_hours") < 0, 1)).alias("early_orders"),
            F.max("lag_hours").alias("max_lag_hours"),
        )
    )

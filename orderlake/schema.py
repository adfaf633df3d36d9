"""Schemas of the order data at each stage of the lake.

An order travels as an eight-field record (the message contract), lands in
the raw zone with an optional free-text ``note`` and the UTC arrival hour of
its folder, is curated into typed Parquet partitioned by event date and hour,
and is finally loaded into a nine-column serving table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The eight fields of the order message contract, in wire order.
CONTRACT_FIELDS = (
    "order_id",
    "store_id",
    "system",
    "drink",
    "quantity",
    "price",
    "timestamp",
    "customer_id",
)

ARRIVAL_COLUMNS = ("arrival_year", "arrival_month", "arrival_day", "arrival_hour")

ORDER_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("store_id", StringType()),
        StructField("system", StringType()),
        StructField("drink", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("timestamp", StringType()),
        StructField("customer_id", StringType()),
    ]
)

# A record as the raw zone holds it: the contract, an optional note, the
# arrival folder and the object it was read from.
RAW_ORDER_SCHEMA = StructType(
    ORDER_SCHEMA.fields
    + [
        StructField("note", StringType()),
        StructField("arrival_year", IntegerType()),
        StructField("arrival_month", IntegerType()),
        StructField("arrival_day", IntegerType()),
        StructField("arrival_hour", IntegerType()),
        StructField("source_file", StringType()),
    ]
)

CURATED_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("store_id", StringType()),
        StructField("system", StringType()),
        StructField("drink", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("revenue", DoubleType()),
        StructField("customer_id", StringType()),
        StructField("timestamp", TimestampType()),
        StructField("order_date", StringType()),
        StructField("order_hour", StringType()),
    ]
)
CURATED_COLUMNS = tuple(f.name for f in CURATED_SCHEMA.fields)
CURATED_PARTITIONS = ("order_date", "order_hour")

SERVING_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("store_id", StringType()),
        StructField("system", StringType()),
        StructField("drink", StringType()),
        StructField("quantity", IntegerType()),
        StructField("price", DoubleType()),
        StructField("revenue", DoubleType()),
        StructField("customer_id", StringType()),
        StructField("order_ts", TimestampType()),
    ]
)

# A decoded topic message: where it sits on the topic, then the record.
DECODED_MESSAGE_COLUMNS = (
    "partition",
    "offset",
    "broker_ts",
    "message_key",
    "schema_id",
    *CONTRACT_FIELDS,
    "note",
)

VALUE_SUBJECT = "store_orders-value"


def describe_schema(df: DataFrame, stage: str) -> DataFrame:
    """One row per column of ``df``: stage, 1-based position, name, type, nullability.

    Built from the DataFrame's schema on the driver; the result has one row per
    column, so its size is bounded by the schema, not by the data.
    """
    spark = df.sparkSession
    rows = [
        (stage, i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(
        rows, "stage string, position int, column_name string, data_type string, nullable boolean"
    )

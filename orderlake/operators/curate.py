"""Curation: raw order records to typed, filtered, partition-labelled rows.

``curate`` is a narrow transform (no shuffle), so it fuses into the scan stage
and serves batch and streaming input alike.  Its filters are the raw zone's
validity rules: an order needs an id and a store (empty text counts as
present), a price of at least 0, and an order time that parses.  Nothing else
is checked, and repeated records are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.orders import line_revenue, order_date, order_hour, parse_order_ts
from orderlake.schema import CURATED_COLUMNS

# Curation rules, in the order rejects name them.
REJECT_RULES = ("missing_order_id", "missing_store_id", "bad_price", "bad_timestamp")


def derive_curated(df: DataFrame) -> DataFrame:
    """Add the parsed time, revenue and partition labels; keep every row."""
    ts = parse_order_ts("timestamp")
    return df.withColumn("parsed_ts", ts).withColumns(
        {
            "revenue": line_revenue("quantity", "price"),
            "order_date": order_date("parsed_ts"),
            "order_hour": order_hour("parsed_ts"),
        }
    )


def keep_condition(parsed_ts: Column | None = None) -> Column:
    """True for rows curation keeps."""
    ts = parsed_ts if parsed_ts is not None else parse_order_ts("timestamp")
    return (
        F.col("order_id").isNotNull()
        & F.col("store_id").isNotNull()
        & F.col("price").isNotNull()
        & (F.col("price") >= 0)
        & ts.isNotNull()
    )


def curate_with(df: DataFrame, *extra: str) -> DataFrame:
    """Curated rows plus the named extra input columns (for example arrival columns)."""
    d = derive_curated(df)
    d = d.filter(keep_condition(F.col("parsed_ts")))
    cols = [F.col("parsed_ts").alias("timestamp") if c == "timestamp" else F.col(c) for c in CURATED_COLUMNS]
    return d.select(*cols, *[F.col(c) for c in extra])


def curate(df: DataFrame) -> DataFrame:
    """The eleven curated columns of every kept raw row, repeats included."""
    return curate_with(df)


def reject_reasons() -> Column:
    """Array of the rules a raw row breaks, in rule order; empty if it is kept."""
    ts = parse_order_ts("timestamp")
    checks = [
        F.when(F.col("order_id").isNull(), F.lit(REJECT_RULES[0])),
        F.when(F.col("store_id").isNull(), F.lit(REJECT_RULES[1])),
        F.when(F.col("price").isNull() | (F.col("price") < 0), F.lit(REJECT_RULES[2])),
        F.when(ts.isNull(), F.lit(REJECT_RULES[3])),
    ]
    return F.array_compact(F.array(*checks))


def split_rejects(df: DataFrame) -> DataFrame:
    """Raw rows curation drops, with ``reasons`` first and all raw columns unchanged."""
    with_reasons = df.select(reject_reasons().alias("reasons"), *df.columns)
    return with_reasons.filter(F.size("reasons") > 0)

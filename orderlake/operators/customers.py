"""Customer analytics over curated orders.

``customer_0`` is the shared walk-in account: it stands for many people, so
retention, cohort, visit and segment analyses leave it out, while plain
per-customer totals keep it as one row.  It may hold a large share of all
rows; every aggregation here combines partial results on the map side, and
the per-customer windows run only after that account is removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.orders import exact_sum

WALK_IN = "customer_0"


def known_customers(df: DataFrame, *, keep_walk_in: bool = False) -> DataFrame:
    """Rows with a customer id, without the walk-in account unless asked."""
    out = df.filter(F.col("customer_id").isNotNull())
    if not keep_walk_in:
        out = out.filter(F.col("customer_id") != WALK_IN)
    return out


def customer_order_summary(df: DataFrame) -> DataFrame:
    """Per customer: orders, units, revenue, first and last order, stores visited."""
    return (
        known_customers(df, keep_walk_in=True)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("quantity").cast("bigint")).alias("units"),
            exact_sum("revenue").alias("revenue"),
            F.min("timestamp").alias("first_order"),
            F.max("timestamp").alias("last_order"),
            F.countDistinct("store_id").alias("stores"),
        )
    )


def new_vs_returning_daily(df: DataFrame) -> DataFrame:
    """Per order date: customers seen, first-time customers and returning ones."""
    visits = known_customers(df).select("customer_id", "order_date").distinct()
    first = visits.groupBy("customer_id").agg(F.min("order_date").alias("first_date"))
    return (
        visits.join(first, "customer_id")
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("order_date") == F.col("first_date"), 1)).alias("new_customers"),
        )
        .withColumn("returning_customers", F.col("customers") - F.col("new_customers"))
    )


def customer_weekly_cohorts(df: DataFrame) -> DataFrame:
    """Customers of each first-order week still active N weeks later.

    A week is the Monday on or before the order date.
    """
    week = F.date_trunc("week", F.to_date("order_date")).cast("date")
    active = known_customers(df).select("customer_id", week.alias("week")).distinct()
    cohort = active.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohort.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        active.join(cohort, "customer_id")
        .groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"))
        .agg(F.count(F.lit(1)).alias("active"))
        .join(sizes, "cohort_week")
        .select(
            F.date_format("cohort_week", "yyyy-MM-dd").alias("cohort_week"),
            "weeks_since",
            "active",
            "cohort_size",
        )
    )


def sessionize_customer_orders(df: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Group each customer's orders into visits split by more than ``gap_minutes`` idle.

    A visit starts at a customer's first order and at every order more than
    the gap after the previous one; equal times stay together.

    No step sorts all of one customer's orders in a single task.  Rows are
    ordered within (customer, hour) buckets, and visits are stitched across
    bucket boundaries from a table of one row per (customer, hour): the
    bucket's first and last order time and its last visit start.  That table
    is ordered per customer, so it grows with the hours a customer was
    active, not with the number of orders.
    """
    gap = gap_minutes * 60 * 1_000_000
    rows = known_customers(df).select(
        "customer_id", "timestamp", "revenue", "store_id", F.date_trunc("hour", "timestamp").alias("bucket")
    )
    in_bucket = Window.partitionBy("customer_id", "bucket").orderBy("timestamp")
    prev = F.lag("timestamp").over(in_bucket)
    marked = rows.withColumn(
        "starts_here",
        prev.isNotNull() & ((F.unix_micros("timestamp") - F.unix_micros(prev)) > gap),
    )
    buckets = marked.groupBy("customer_id", "bucket").agg(
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.max(F.when(F.col("starts_here"), F.col("timestamp"))).alias("last_inner_start"),
    )
    by_bucket = Window.partitionBy("customer_id").orderBy("bucket")
    prev_last = F.lag("last_ts").over(by_bucket)
    opens_new = prev_last.isNull() | ((F.unix_micros("first_ts") - F.unix_micros(prev_last)) > gap)
    stitched = (
        buckets.withColumn("opens_new", opens_new)
        .withColumn(
            "end_start",
            F.coalesce(F.col("last_inner_start"), F.when(F.col("opens_new"), F.col("first_ts"))),
        )
        .withColumn(
            "carried",
            F.last("end_start", ignorenulls=True).over(
                by_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn("carry_in", F.lag("carried").over(by_bucket))
        .select(
            "customer_id",
            "bucket",
            F.when(F.col("opens_new"), F.col("first_ts")).otherwise(F.col("carry_in")).alias("opening"),
        )
    )
    # A range frame includes rows with the same time, so equal times share a visit.
    running = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    with_start = marked.join(stitched, ["customer_id", "bucket"]).withColumn(
        "session_start",
        F.coalesce(F.max(F.when(F.col("starts_here"), F.col("timestamp"))).over(running), F.col("opening")),
    )
    return with_start.groupBy("customer_id", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("orders"),
        exact_sum("revenue").alias("revenue"),
        F.countDistinct("store_id").alias("stores"),
    ).select("customer_id", "session_start", "session_end", "orders", "revenue", "stores")


def customer_features(summary: DataFrame, as_of: str = "2025-12-01 00:00:00") -> DataFrame:
    """Standardised frequency, spend and recency features per customer.

    ln(1 + orders), ln(1 + max(revenue, 0)) and days from the last order to
    ``as_of``, each scaled to mean 0 and population deviation 1 (0 when the
    deviation is 0).  The means and deviations are one aggregated row.
    """
    base = summary.filter(F.col("customer_id") != WALK_IN).select(
        "customer_id",
        F.log1p(F.col("orders").cast("double")).alias("x_orders"),
        F.log1p(F.greatest(F.coalesce(F.col("revenue"), F.lit(0.0)), F.lit(0.0))).alias("x_revenue"),
        (
            (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("last_order")) / (86400.0 * 1e6)
        ).alias("x_recency"),
    )
    stats = base.agg(
        *[F.avg(c).alias(f"m_{c}") for c in ("x_orders", "x_revenue", "x_recency")],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in ("x_orders", "x_revenue", "x_recency")],
    ).first()
    out = [F.col("customer_id")]
    for c, name in (("x_orders", "f_orders"), ("x_revenue", "f_revenue"), ("x_recency", "f_recency")):
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        if m is None or not s:
            out.append(F.lit(0.0).alias(name))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(name))
    return base.select(*out)


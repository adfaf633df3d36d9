"""Approximate and sampled views of curated orders.

Each estimate uses a fixed-size mergeable summary per group (HyperLogLog++
for distinct counts, Greenwald-Khanna quantile summaries), built partially on
every task and merged after the shuffle, so memory per group does not grow
with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct_customers_by_store_day(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct customers per store and date (HyperLogLog++, ~``rsd`` error).

    At ``rsd=0.01`` each group's sketch is 2^14 six-bit registers; small
    counts use the sketch's linear-counting range and are nearly exact.
    """
    return df.groupBy("store_id", "order_date").agg(
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers")
    )


def approx_order_value_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per store.

    Rank error is at most 1/``accuracy`` of the store's orders.
    """
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return (
        df.filter(F.col("revenue").isNotNull())
        .groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "store_id",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def top_customers(df: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the most orders, ranked; the walk-in account included.

    Counting is a partial-then-final hash aggregation (exact counts, memory
    per task bounded by spilling), and the top ``k`` is taken with a bounded
    per-task heap (take-ordered), so no task holds more than ``k`` candidates
    of another task.  Exact counts satisfy any approximate-count bound.
    """
    counts = (
        df.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("est_orders"))
    )
    top = counts.orderBy(F.desc("est_orders"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("est_orders"), F.asc("customer_id"))
    return top.select("customer_id", "est_orders", F.row_number().over(w).cast("int").alias("rank"))


def sample_orders(df: DataFrame, place: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    Independent per-row draws keep every store's share in expectation, so
    the sample is stratified by store without listing the stores.  A draw is a
    hash of the seed and of the column ``place``, which tells rows apart and is
    dropped, so the same seed gives the same rows however the input is split.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(place)), F.lit(1_000_000))
    return df.filter(draw < round(fraction * 1_000_000)).drop(place)

"""Grouped order reports over curated (or serving) rows.

Every report is a plain hash aggregation: Spark combines partial aggregates on
the map side before the shuffle, so a store or drink holding a large share of
the rows never lands whole in one task.  Money is summed exactly as a decimal
(``exact_sum``) so totals do not depend on row order.  Ranked reports sort the
aggregated rows only, with explicit tie-breakers so their order is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.orders import MONEY_DECIMAL, exact_round_sum, exact_sum, hour_of_day

TS = "timestamp"


def _ts(df: DataFrame) -> str:
    """Serving rows call the order time ``order_ts``; curated rows ``timestamp``."""
    return "order_ts" if "order_ts" in df.columns else TS


# --- Totals by one dimension ------------------------------------------------


def revenue_by_store(df: DataFrame) -> DataFrame:
    """Total revenue per store (exact text key, null revenues ignored)."""
    return df.groupBy("store_id").agg(exact_sum("revenue").alias("total_revenue"))


def revenue_by_drink(df: DataFrame) -> DataFrame:
    """Total revenue per drink."""
    return df.groupBy("drink").agg(exact_sum("revenue").alias("total_revenue"))


def revenue_by_channel(df: DataFrame) -> DataFrame:
    """Total revenue per sales channel."""
    return df.groupBy("system").agg(exact_sum("revenue").alias("total_revenue"))


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


# --- Ranked reports -------------------------------------------------------------


def store_ranking(df: DataFrame) -> DataFrame:
    """Stores by total revenue, highest first, ties by store id."""
    return revenue_by_store(df).orderBy(F.desc_nulls_last("total_revenue"), F.asc("store_id"))


def drink_popularity(df: DataFrame) -> DataFrame:
    """Drinks by number of orders, with the sum of unit prices (not revenue)."""
    return (
        df.groupBy("drink")
        .agg(F.count("order_id").alias("no_of_orders"), exact_sum("price").alias("total_price"))
        .orderBy(F.desc("no_of_orders"), F.asc_nulls_last("drink"))
    )


def drink_store_revenue(df: DataFrame) -> DataFrame:
    """Orders and revenue of every (drink, store) pair, highest revenue first."""
    return (
        df.groupBy("drink", "store_id")
        .agg(F.count("store_id").alias("no_of_orders"), exact_sum("revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("drink"), F.asc("store_id"))
    )


def channel_mix(df: DataFrame) -> DataFrame:
    """Orders and revenue per sales channel, highest revenue first."""
    return (
        df.groupBy("system")
        .agg(F.count("order_id").alias("no_of_orders"), exact_sum("revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("system"))
    )


def hourly_distribution(df: DataFrame) -> DataFrame:
    """Orders (non-null ids) per hour of day across all dates, busiest first."""
    return (
        df.groupBy(hour_of_day(_ts(df)).alias("hour_of_day"))
        .agg(F.count("order_id").alias("no_of_orders"))
        .orderBy(F.desc("no_of_orders"), F.asc("hour_of_day"))
    )


def store_summary(df: DataFrame) -> DataFrame:
    """Row count and revenue rounded to cents per store, highest revenue first."""
    return (
        df.groupBy("store_id")
        .agg(F.count(F.lit(1)).alias("orders"), exact_round_sum("revenue").alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc("store_id"))
    )


def peak_hours(df: DataFrame) -> DataFrame:
    """All rows per hour of day, busiest first."""
    return (
        df.groupBy(hour_of_day(_ts(df)).alias("hour"))
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("orders"), F.asc("hour"))
    )


def drinks_by_store(df: DataFrame) -> DataFrame:
    """Rows (not units) per store and drink, most first."""
    return (
        df.groupBy("store_id", "drink")
        .agg(F.count(F.lit(1)).alias("times_ordered"))
        .orderBy(F.desc("times_ordered"), F.asc("store_id"), F.asc_nulls_last("drink"))
    )


def preview(df: DataFrame, n: int = 5, order_by: tuple[str, ...] = ()) -> DataFrame:
    """``n`` rows, values whole: the first by ``order_by``, or any, for which the limit is pushed into the scan."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


# --- Time series ----------------------------------------------------------------


def hourly_store_revenue(df: DataFrame) -> DataFrame:
    """Orders, units and revenue per store, order date and hour."""
    return df.groupBy("store_id", "order_date", "order_hour").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        exact_sum("revenue").alias("revenue"),
    )


def daily_store_revenue(df: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue per store and order date."""
    return df.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct("customer_id").alias("customers"),
        exact_sum("revenue").alias("revenue"),
    )


def store_daily_rolling_7d(df: DataFrame) -> DataFrame:
    """Trailing seven calendar days of orders and revenue per store and date.

    Rows are first reduced to one per (store, date), so the window sorts
    days, not orders: a store's window partition holds at most one row per
    day of history however many orders it has.
    """
    daily = df.groupBy("store_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("revenue").try_cast(MONEY_DECIMAL)).alias("revenue_dec"),
    )
    day = F.unix_date(F.to_date("order_date"))
    w = Window.partitionBy("store_id").orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "store_id",
        "order_date",
        F.sum("orders").over(w).alias("orders_7d"),
        F.sum("revenue_dec").over(w).cast("double").alias("revenue_7d"),
    )


def revenue_rollup_store_drink(df: DataFrame) -> DataFrame:
    """Revenue by store and drink with store subtotals and a grand total.

    ``level`` tells the rows apart: 2 for a (store, drink) pair, 1 for a store
    subtotal, 0 for the grand total, so a null drink in the data stays
    distinct from a subtotal.
    """
    return (
        df.rollup("store_id", "drink")
        .agg(
            (F.lit(2) - F.grouping("store_id") - F.grouping("drink")).cast("int").alias("level"),
            F.count(F.lit(1)).alias("orders"),
            exact_sum("revenue").alias("revenue"),
        )
        .select("level", "store_id", "drink", "orders", "revenue")
    )


def top_drinks_per_store(df: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue drinks of each store, ties kept (rank semantics)."""
    per_pair = (
        df.filter(F.col("drink").isNotNull())
        .groupBy("store_id", "drink")
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum("revenue").alias("revenue"))
    )
    w = Window.partitionBy("store_id").orderBy(F.desc_nulls_last("revenue"))
    return (
        per_pair.withColumn("rank", F.rank().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("store_id", "drink", "rank", "orders", "revenue")
    )


def store_revenue_share(df: DataFrame) -> DataFrame:
    """Each store's share of all revenue and of all orders.

    The grand totals are one aggregated row, fetched once and applied as
    constants, so no step gathers all stores into a single task.
    """
    per_store = df.groupBy("store_id").agg(
        F.sum(F.col("revenue").try_cast(MONEY_DECIMAL)).alias("revenue_dec"),
        F.count(F.lit(1)).alias("orders"),
    )
    totals = df.agg(
        F.sum(F.col("revenue").try_cast(MONEY_DECIMAL)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    ).first()
    total_rev = totals["revenue"]
    total_orders = totals["orders"]
    rev = F.col("revenue_dec").cast("double")
    return per_store.select(
        "store_id",
        rev.alias("revenue"),
        (rev / F.lit(total_rev)).alias("revenue_share") if total_rev else F.lit(None).cast("double").alias("revenue_share"),
        (F.col("orders") / F.lit(total_orders)).alias("order_share") if total_orders else F.lit(None).cast("double").alias("order_share"),
    )


def channel_share_by_store(df: DataFrame) -> DataFrame:
    """Each channel's share of its store's orders, with orders and revenue."""
    per_pair = df.groupBy("store_id", "system").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum("revenue").alias("revenue")
    )
    w = Window.partitionBy("store_id")
    return per_pair.select(
        "store_id", "system", "orders", "revenue", (F.col("orders") / F.sum("orders").over(w)).alias("order_share")
    )


def weekday_hour_profile(df: DataFrame) -> DataFrame:
    """Average orders per weekday (1 = Monday) and hour, over dates with that weekday."""
    ts = _ts(df)
    weekday = (F.weekday(ts) + 1).cast("int")
    counts = df.groupBy(weekday.alias("weekday"), hour_of_day(ts).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    days = (
        df.select(weekday.alias("weekday"), "order_date")
        .distinct()
        .groupBy("weekday")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    return counts.join(days, "weekday").select(
        "weekday", "hour", "orders", "days", (F.col("orders") / F.col("days")).alias("avg_orders")
    )


def drink_hour_mix(df: DataFrame) -> DataFrame:
    """Orders and units per drink and hour of day."""
    return df.groupBy("drink", hour_of_day(_ts(df)).alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("quantity").cast("bigint")).alias("units")
    )


def basket_size_distribution(df: DataFrame) -> DataFrame:
    """Orders per (drink, quantity) and each quantity's share of the drink's orders."""
    per_pair = df.groupBy("drink", "quantity").agg(F.count(F.lit(1)).alias("orders"))
    w = Window.partitionBy("drink")
    return per_pair.select(
        "drink", "quantity", "orders", (F.col("orders") / F.sum("orders").over(w)).alias("share")
    )


def distinct_customers_by_store_day(df: DataFrame) -> DataFrame:
    """Exact distinct non-null customers per store and order date."""
    return df.groupBy("store_id", "order_date").agg(F.countDistinct("customer_id").alias("customers"))


def store_drink_affinity(df: DataFrame) -> DataFrame:
    """How much more (or less) each drink sells at a store than across all stores.

    ``store_share`` is the drink's share of the store's orders, ``overall_share``
    its share of all orders, and ``lift`` their ratio: above 1 the store sells
    the drink more than the chain does.  Rows with a null drink are left out.
    The chain-wide counts per drink and the grand total are small aggregates
    joined back by drink; the store totals come from a window over the
    (store, drink) aggregate, one row per pair.
    """
    rows = df.filter(F.col("drink").isNotNull())
    pairs = rows.groupBy("store_id", "drink").agg(F.count(F.lit(1)).alias("orders"))
    per_drink = rows.groupBy("drink").agg(F.count(F.lit(1)).alias("drink_orders"))
    total = rows.count()
    w = Window.partitionBy("store_id")
    store_share = F.col("orders") / F.sum("orders").over(w)
    overall_share = F.col("drink_orders") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return pairs.join(per_drink, "drink").select(
        "store_id",
        "drink",
        "orders",
        store_share.alias("store_share"),
        overall_share.alias("overall_share"),
        (store_share / overall_share).alias("lift"),
    )


def daily_order_kpis(df: DataFrame) -> DataFrame:
    """Per order date: orders, units, revenue, average order value, active stores and customers.

    ``avg_order_value`` is revenue over orders with a revenue; distinct counts
    ignore nulls.  One grouped aggregation, combined partially per task.
    """
    return df.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.col("quantity").cast("bigint")).alias("units"),
        exact_sum("revenue").alias("revenue"),
        (
            F.sum(F.col("revenue").try_cast(MONEY_DECIMAL)).cast("double") / F.count("revenue")
        ).alias("avg_order_value"),
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("customer_id").alias("customers"),
    )

"""Outliers and anomaly scores over curated orders.

Medians come from exact percentile aggregation over the group's values in a
grouped aggregate, and the per-group tables (drinks, store-hours) are joined
back to the rows; they are one row per group, so Spark broadcasts them when
adaptive execution measures them small and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_median(c: str) -> Column:
    """The value at position ceil(n/2) of the group's sorted non-null values.

    ``percentile_disc(0.5)`` returns the smallest value whose cumulative
    share reaches one half, which is exactly that position.  Its buffer is a
    map of distinct values to counts, merged across tasks, so it grows with
    the number of distinct values, not with rows.
    """
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {c})")


def price_outliers(df: DataFrame, factor: float = 5.0) -> DataFrame:
    """Curated rows whose unit price is above ``factor`` times its drink's median price.

    Only drinks with such a row are joined back.  They are broadcast, so the rows of
    a popular drink stay spread over the tasks that read them.
    """
    rows = df.filter(F.col("drink").isNotNull())
    drinks = rows.groupBy("drink").agg(lower_median("price").alias("median_price"), F.max("price").alias("_highest"))
    medians = drinks.filter(F.col("_highest") > F.lit(factor) * F.col("median_price")).drop("_highest")
    return rows.join(F.broadcast(medians), "drink").filter(F.col("price") > F.lit(factor) * F.col("median_price")).select(
        "order_id", "store_id", "drink", "price", "median_price", "timestamp"
    )


def hourly_volume_anomalies(hourly: DataFrame, factor: int = 3, slack: int = 5) -> DataFrame:
    """Store hours whose orders exceed ``factor`` x the store's usual count for that hour + ``slack``.

    ``hourly`` has one row per (store, date, hour) with orders; the usual
    count is the lower median over the store's dates with orders in that hour.
    """
    baseline = hourly.groupBy("store_id", "order_hour").agg(
        lower_median("orders").cast("bigint").alias("baseline")
    )
    return (
        hourly.join(baseline, ["store_id", "order_hour"])
        .filter(F.col("orders") > F.col("baseline") * factor + slack)
        .select("store_id", "order_date", "order_hour", "orders", "baseline")
    )


def _surprise(count: Column, total: Column) -> Column:
    """-ln of a Laplace-smoothed frequency: rare values score high."""
    return -F.log((count + 1.0) / (total + 2.0))


def order_anomaly_scores(df: DataFrame) -> DataFrame:
    """Score every curated order for how unusual it is, for fraud and error review.

    Components (higher is stranger):

    * ``store_score``, ``drink_score``, ``channel_score``: surprise of the
      store, drink and channel values among all orders (a mistyped label or
      an unexpected channel is rare);
    * ``hour_score``: surprise of the order hour within its store;
    * ``quantity_score``: |ln(quantity / drink's median quantity)|, with
      zero, negative or missing quantities scored 5 (about a 150x error);
    * ``price_score``: |ln(price / drink's median price)|, so a price 100
      times too high scores about 4.6; a zero price scores 4.6 as well.

    ``anomaly_score`` is their sum.  Every table joined back is one row per
    store, drink, channel or store-hour.
    """
    total = df.count()
    t = F.lit(float(total))

    def freq(col: str) -> DataFrame:
        return df.groupBy(col).agg(F.count(F.lit(1)).alias(f"n_{col}"))

    hours = df.groupBy("store_id", "order_hour").agg(F.count(F.lit(1)).alias("n_store_hour"))
    store_n = df.groupBy("store_id").agg(F.count(F.lit(1)).alias("n_store_rows"))
    drink_stats = df.groupBy("drink").agg(
        lower_median("price").alias("median_price"),
        lower_median("quantity").alias("median_quantity"),
    )
    scored = (
        df.join(freq("store_id"), "store_id", "left")
        .join(freq("system").withColumnRenamed("system", "f_system"), F.col("system").eqNullSafe(F.col("f_system")), "left")
        .join(freq("drink").withColumnRenamed("drink", "f_drink"), F.col("drink").eqNullSafe(F.col("f_drink")), "left")
        .join(drink_stats.withColumnRenamed("drink", "s_drink"), F.col("drink").eqNullSafe(F.col("s_drink")), "left")
        .join(hours, ["store_id", "order_hour"], "left")
        .join(store_n, "store_id", "left")
    )
    price_score = F.when(
        (F.col("price") > 0) & (F.col("median_price") > 0), F.abs(F.log(F.col("price") / F.col("median_price")))
    ).otherwise(F.lit(4.6))
    qty_score = F.when(
        (F.col("quantity") > 0) & (F.col("median_quantity") > 0),
        F.abs(F.log(F.col("quantity") / F.col("median_quantity"))),
    ).otherwise(F.lit(5.0))
    return scored.select(
        "order_id",
        "store_id",
        "system",
        "drink",
        "quantity",
        "price",
        "timestamp",
        _surprise(F.col("n_store_id"), t).alias("store_score"),
        _surprise(F.col("n_drink"), t).alias("drink_score"),
        _surprise(F.col("n_system"), t).alias("channel_score"),
        _surprise(F.col("n_store_hour"), F.col("n_store_rows").cast("double")).alias("hour_score"),
        qty_score.alias("quantity_score"),
        price_score.alias("price_score"),
    ).withColumn(
        "anomaly_score",
        F.col("store_score")
        + F.col("drink_score")
        + F.col("channel_score")
        + F.col("hour_score")
        + F.col("quantity_score")
        + F.col("price_score"),
    )

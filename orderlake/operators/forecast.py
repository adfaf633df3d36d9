"""Hourly demand forecast per store.

The forecast for a (store, date, hour) is the median order count of that
store at that hour of day over the last ``days`` days of training history,
hours without orders counting zero.  Forecasts are judged on absolute
error, which the median minimises; hourly store counts are small and
noisy, so a median over four weeks beats repeating the same hour of the
previous week by a wide margin, and it ignores one-off spikes.

The zero-filled training grid (every store, day and hour from the store's
first order through the cutoff) is built per store with ``sequence`` and
``explode``, so it grows with stores x days, not with orders; the medians
are grouped aggregations over at most ``days`` values per (store, hour).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.anomalies import lower_median


def hourly_counts(curated: DataFrame) -> DataFrame:
    """Orders per (store_id, order_date, order_hour) present."""
    return curated.groupBy("store_id", "order_date", "order_hour").agg(F.count(F.lit(1)).alias("orders"))


def _hours() -> F.Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h")


def _label(h: str = "h") -> F.Column:
    return F.lpad(F.col(h).cast("string"), 2, "0").alias("order_hour")


def demand_forecast(curated: DataFrame, start: str = "2025-11-24", horizon_days: int = 7, days: int = 28) -> DataFrame:
    """Predicted orders per store and hour for ``horizon_days`` from ``start``.

    Training uses order dates before ``start`` only; every store with at
    least one training row is forecast.
    """
    start_d = dt.date.fromisoformat(start)
    first_day = (start_d - dt.timedelta(days=days)).isoformat()
    last_day = (start_d - dt.timedelta(days=1)).isoformat()
    counts = hourly_counts(curated).filter(F.col("order_date") < start)
    first = counts.groupBy("store_id").agg(F.min("order_date").alias("first_date"))
    window_start = F.greatest(F.to_date("first_date"), F.lit(first_day).cast("date"))
    grid = (
        first.select("store_id", F.explode(F.sequence(window_start, F.lit(last_day).cast("date"))).alias("day"))
        .select("store_id", F.date_format("day", "yyyy-MM-dd").alias("order_date"), _hours())
        .select("store_id", "order_date", _label())
    )
    train = grid.join(counts, ["store_id", "order_date", "order_hour"], "left").select(
        "store_id", "order_hour", F.coalesce("orders", F.lit(0)).alias("orders")
    )
    medians = train.groupBy("store_id", "order_hour").agg(lower_median("orders").cast("double").alias("median"))
    horizon = F.sequence(F.lit(start).cast("date"), F.date_add(F.lit(start).cast("date"), horizon_days - 1))
    targets = first.select("store_id", F.explode(horizon).alias("day")).select(
        "store_id", F.date_format("day", "yyyy-MM-dd").alias("order_date"), _hours()
    ).select("store_id", "order_date", _label())
    return targets.join(medians, ["store_id", "order_hour"], "left").select(
        "store_id",
        "order_date",
        "order_hour",
        F.greatest(F.coalesce("median", F.lit(0.0)), F.lit(0.0)).alias("predicted_orders"),
    )

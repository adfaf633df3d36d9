"""Column expressions for order fields: time parsing, partition labels, money.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order time as devices send it: ISO date and time, an optional fraction of
# one to six digits, and an optional zone (Z or a +HH:MM / -HH:MM offset).
ORDER_TS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"

# Decimal type used for exact money sums, as wide as Spark's decimals go.
MONEY_DECIMAL = "decimal(38,8)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_ts(text: Column | str) -> Column:
    """Parse order time text into a timestamp, null when it is not a real time.

    The text must match ``ORDER_TS_PATTERN``; Spark's cast then rejects
    impossible calendar values (30 February, hour 24, offsets past 18 hours).
    Zoned text is converted to UTC and zone-less text is read in the session
    time zone, which jobs pin to UTC.
    """
    t = _col(text)
    return F.when(t.rlike(ORDER_TS_PATTERN), t.try_cast("timestamp"))


def order_date(ts: Column | str) -> Column:
    """Event date label ``yyyy-MM-dd`` of a timestamp."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def order_hour(ts: Column | str) -> Column:
    """Zero-padded event hour label ``00``..``23`` of a timestamp."""
    return F.date_format(_col(ts), "HH")


def line_revenue(quantity: Column | str, price: Column | str) -> Column:
    """quantity x price rounded half-up to two places; null if either is null."""
    return F.round(_col(quantity) * _col(price), 2)


def exact_sum(c: Column | str) -> Column:
    """Sum money exactly as a decimal and return it as a double.

    Double sums depend on row order; a decimal sum does not, so totals are the
    same however Spark partitions the input.  Nulls are ignored and the sum of
    only nulls is null.  NaN or out-of-range values read as null.
    """
    return F.sum(_col(c).try_cast(MONEY_DECIMAL)).cast("double")


def exact_round_sum(c: Column | str, places: int = 2) -> Column:
    """Exact decimal sum rounded half-up to ``places`` and returned as a double."""
    return F.round(F.sum(_col(c).try_cast(MONEY_DECIMAL)), places).cast("double")


def arrival_hour_start(df_prefix: str = "") -> Column:
    """UTC start of the raw arrival-hour folder of a row, as a timestamp."""
    p = df_prefix
    return F.make_timestamp(
        F.col(f"{p}arrival_year"),
        F.col(f"{p}arrival_month"),
        F.col(f"{p}arrival_day"),
        F.col(f"{p}arrival_hour"),
        F.lit(0),
        F.lit(0),
        F.lit("UTC"),
    )


def arrival_date(prefix: str = "") -> Column:
    """``yyyy-MM-dd`` text of the arrival folder's date."""
    p = prefix
    return F.format_string(
        "%04d-%02d-%02d", F.col(f"{p}arrival_year"), F.col(f"{p}arrival_month"), F.col(f"{p}arrival_day")
    )


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0..23 of a timestamp."""
    return F.hour(_col(ts))

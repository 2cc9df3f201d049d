"""Bars of a longer period built from those of a shorter one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.series import CHUNK

MINUTE_BARS = "minute_bars"


def hour_start() -> Column:
    """Start of the clock hour of a bar, as wall-clock time."""
    return day_start() + F.make_dt_interval(F.lit(0), F.hour(L.DATETIME))


def day_start() -> Column:
    """Midnight of a bar's day, as wall-clock time."""
    return F.to_date(L.DATETIME).cast("timestamp_ntz")


def roll_up(bars: DataFrame, start: Column) -> DataFrame:
    """One bar per symbol and ``start``: first open, highest high, lowest low, last close, summed volume.

    NULLs are passed over. ``bars`` has one row per symbol and time; a calendar
    slice it was partitioned by is kept as a group key, so nothing is shuffled again.
    """
    keys = [c for c in (L.SYMBOL, CHUNK) if c in bars.columns]

    def time_of(price: str) -> Column:
        return F.when(F.col(price).isNotNull(), F.col(L.DATETIME))

    count = F.sum(MINUTE_BARS) if MINUTE_BARS in bars.columns else F.count(F.lit(1))
    return bars.groupBy(*keys, start.alias("_start")).agg(
        F.min_by("open_price", time_of("open_price")).alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max_by("close_price", time_of("close_price")).alias("close_price"),
        F.sum("volume").alias("volume"),
        count.alias(MINUTE_BARS),
    ).withColumnRenamed("_start", L.DATETIME)

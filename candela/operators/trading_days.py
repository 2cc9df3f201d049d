"""Trading calendars built from the bars themselves, missing stretches of bars, and bars outside listing periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candela.functions import labels as L

DAY = "trading_day"


def trading_days(series: DataFrame) -> DataFrame:
    """Each market's trading days, numbered in order, with the trading day before and after each.

    A day is a trading day if any symbol of the market has a bar on it. There is one row per market and day, whatever the number of symbols.
    """
    w = Window.partitionBy(L.MARKET).orderBy(DAY)
    return series.select(L.MARKET, F.to_date(L.DATETIME).alias(DAY)).distinct().select(
        L.MARKET, DAY, F.row_number().over(w).cast("long").alias("day_number"),
        F.lag(DAY).over(w).alias("previous_day"), F.lead(DAY).over(w).alias("next_day"))


def missing_stretches(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of trading days on which a symbol has no bar, between two days on which it has one.

    A symbol's days are compared with its own previous one, so at most one row per day of the
    calendar meets in a window.
    """
    days = series.select(L.MARKET, L.SYMBOL, F.to_date(L.DATETIME).alias(DAY)).distinct().join(calendar, [L.MARKET, DAY])
    w = Window.partitionBy(L.MARKET, L.SYMBOL).orderBy(DAY)
    before = F.lag(F.struct("day_number", "next_day")).over(w)
    return (
        days.withColumn("_before", before)
        .withColumn("missing_days", F.col("day_number") - F.col("_before.day_number") - 1)
        .where("missing_days > 0")
        .select(L.MARKET, L.SYMBOL, F.col("_before.next_day").alias("first_day"), F.col("previous_day").alias("last_day"), "missing_days")
    )


def outside_listing(series: DataFrame, instruments: DataFrame) -> DataFrame:
    """Bars that no listing period of their instrument covers, and whether the instrument is known at all.

    A missing start or end of a period is open. Bars meet only the periods of their own market and symbol.
    """
    key = [L.MARKET, L.SYMBOL]
    day = F.to_date(L.DATETIME)
    bars, periods = series.select(*key, L.DATETIME).alias("b"), instruments.select(*key, "listed_on", "delisted_on").alias("p")
    covered = (
        (F.col("b.market") == F.col("p.market")) & (F.col("b.symbol") == F.col("p.symbol"))
        & (F.col("listed_on").isNull() | (F.col("listed_on") <= day)) & (F.col("delisted_on").isNull() | (F.col("delisted_on") >= day))
    )
    known = instruments.select(*key).distinct().withColumn("known", F.lit(True))
    return bars.join(periods, covered, "left_anti").join(known, key, "left").select(
        *key, L.DATETIME, F.coalesce("known", F.lit(False)).alias("known"))

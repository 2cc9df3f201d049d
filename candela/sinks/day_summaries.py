"""Small stored summaries of trading days, from which reports over any range of days are put together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import labels as L
from candela.operators.reports import has_signal
from candela.sinks.storage import path_exists

DAY = "trade_date"
QUANTILES = {"p50": 0.5, "p99": 0.99}
SCORES = {"buy": L.BUY_SIGNALS, "sell": L.SELL_SIGNALS}


class DaySummaries:
    """One row per trading day: counts, and sketches of its signalling symbols and of its scores.

    Sketches have a fixed size and can be merged, so a report over years reads a few kilobytes per day. The quantile sketches rank
    a score wrongly by about 0.4% of the bars at most, the count of symbols is off by about 1.6%.
    Adding days writes only those; a day that is added again replaces its earlier summary in reports.
    """

    def __init__(self, spark: SparkSession, path: str, quantile_size: int = 800, symbol_bits: int = 12):
        self.spark = spark
        self.path = path
        self.quantile_size = quantile_size
        self.symbol_bits = symbol_bits

    def add(self, rows: DataFrame) -> None:
        """Summarise the days of ``rows``, which hold all scored bars of these days."""
        summary = rows.groupBy(F.to_date(L.DATETIME).alias(DAY)).agg(
            F.count(F.lit(1)).alias("bars"), F.count(F.when(has_signal(), 1)).alias("signal_bars"),
            F.hll_sketch_agg(F.when(has_signal(), F.col(L.SYMBOL)), self.symbol_bits).alias("symbols"),
            *[F.kll_sketch_agg_double(c, self.quantile_size).alias(name) for name, c in SCORES.items()])
        summary.withColumn("added_at", F.current_timestamp()).write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """The current summary of each day."""
        if not path_exists(self.spark, self.path):
            raise FileNotFoundError(f"no summaries have been added to {self.path}")
        stored = self.spark.read.parquet(self.path)
        columns = [c for c in stored.columns if c not in (DAY, "added_at")]
        return stored.groupBy(DAY).agg(F.max_by(F.struct(*columns), "added_at").alias("_s")).select(DAY, "_s.*")

    def report(self, ranges: DataFrame) -> DataFrame:
        """Counts and score quantiles for each row of ``ranges`` (first_day, last_day and columns that name the range).

        Reads summaries only. Ranges meet the days that they list, one row for each.
        """
        names = [c for c in ranges.columns if c not in ("first_day", "last_day")]
        days = ranges.select(*names, F.explode(F.sequence("first_day", "last_day")).alias(DAY))
        merged = days.join(self.read(), DAY).groupBy(*names).agg(
            F.sum("bars").alias("bars"), F.sum("signal_bars").alias("signal_bars"),
            F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("signal_symbols"),
            *[F.kll_merge_agg_double(name, self.quantile_size).alias(name) for name in SCORES])
        return merged.select(
            *names, "bars", "signal_bars", "signal_symbols",
            *[F.kll_sketch_get_quantile_double(name, F.lit(q)).alias(f"{name}_{label}")
              for name in SCORES for label, q in QUANTILES.items()])

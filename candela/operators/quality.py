"""Checks on the bar feed and on stored signal tables.

All checks are grouped aggregates and key joins: copies of a row are counted
by aggregating on the row's identifying columns (map-side combined, so even a
row delivered millions of times costs one hash-table entry per input split).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions import labels as L
from candela.functions.exprs import export_file_stem, strength_text
from candela.operators.series import windowed_over_chunks
from candela.sources.bars import BAR_TIME, delivery_order, with_bar_time

BAD_TIME = "bad_time"
SUPERSEDED = "superseded"
REPEATED = "repeated"


def _has_text_time(bars: DataFrame) -> bool:
    return isinstance(bars.schema[L.DATETIME].dataType, T.StringType)


def table_profile(bars: DataFrame) -> DataFrame:
    """Row count (all rows) and the first and last parsed bar time, one row."""
    return with_bar_time(bars).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(BAR_TIME).alias("first_time"),
        F.max(BAR_TIME).alias("last_time"),
    )


def rejected_deliveries(bars: DataFrame) -> DataFrame:
    """The rows the signal job must not use: symbol, time text, ingestion time and reason.

    First that applies: ``bad_time`` (no parsable bar time); ``superseded``
    (another delivery of the same bar is newer, or was ingested together under
    a smaller time text); ``repeated`` (all but one copy of the current
    delivery). What is not rejected is one row per (symbol, bar time): the
    current delivery (``current_deliveries``); accepted plus rejected rows are
    the input rows.
    """
    ordered = with_bar_time(bars).withColumn("_order", delivery_order(_has_text_time(bars)))
    deliveries = ordered.groupBy(L.SYMBOL, L.DATETIME, L.INGESTED_AT, BAR_TIME, "_order").agg(
        F.count(F.lit(1)).alias("_copies"))
    # Rows without a time compete with nothing, so they are spread by their ingestion time.
    bar = Window.partitionBy(L.SYMBOL, BAR_TIME, F.when(F.col(BAR_TIME).isNull(), F.col(L.INGESTED_AT)))
    current = F.col("_order") == F.max("_order").over(bar)
    reason = (
        F.when(F.col(BAR_TIME).isNull(), F.lit(BAD_TIME)).when(current, F.lit(REPEATED)).otherwise(F.lit(SUPERSEDED)))
    judged = deliveries.select(L.SYMBOL, L.DATETIME, L.INGESTED_AT, "_copies", reason.alias("reason"))
    rejected = judged.withColumn("_copies", F.col("_copies") - (F.col("reason") == REPEATED).cast("long"))
    return (
        rejected.where(F.col("_copies") > 0)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
        .select(L.SYMBOL, L.DATETIME, L.INGESTED_AT, "reason")
    )


def bar_quality_profile(bars: DataFrame) -> DataFrame:
    """Per symbol: rows, exact repeats, NULL times, superseded deliveries, NaN cells, NULL closes.

    Copies are counted per delivery, deliveries per bar and bars per symbol, so the table is read once.
    """
    nan_cells = sum((F.coalesce(F.isnan(F.col(c)), F.lit(False)).cast("long") for c in L.BAR_NUMERIC_COLUMNS),
                    F.lit(0).cast("long"))
    totals = ["rows", "nan_cells", "null_close_rows"]
    # Rows equal in symbol, time text and ingestion time are copies of one delivery.
    deliveries = with_bar_time(bars).groupBy(L.SYMBOL, L.DATETIME, L.INGESTED_AT, BAR_TIME).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(nan_cells).alias("nan_cells"),
        F.count(F.when(F.col("close_price").isNull(), 1)).alias("null_close_rows"),
    )
    per_bar = deliveries.groupBy(L.SYMBOL, BAR_TIME).agg(
        *[F.sum(c).alias(c) for c in totals], F.count(F.lit(1)).alias("_deliveries"))
    timed = F.col(BAR_TIME).isNotNull()
    return per_bar.groupBy(L.SYMBOL).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.col("rows") - F.col("_deliveries")).alias("repeated_rows"),
        F.sum(F.when(timed, 0).otherwise(F.col("rows"))).alias("null_time_rows"),
        F.sum(F.when(timed, F.col("_deliveries") - 1).otherwise(0)).alias("superseded_rows"),
        F.sum("nan_cells").alias("nan_cells"),
        F.sum("null_close_rows").alias("null_close_rows"),
    )


def instrument_coverage(instruments: DataFrame, bar_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per symbol in instruments or any bar table: instrument rows and rows per bar table."""
    out = instruments.groupBy(L.SYMBOL).agg(F.count(F.lit(1)).alias("instrument_rows"))
    names = ["instrument_rows"]
    for name, bars in bar_tables.items():
        counts = bars.groupBy(L.SYMBOL).agg(F.count(F.lit(1)).alias(name))
        out = out.join(counts, L.SYMBOL, "full_outer")
        names.append(name)
    return out.select(L.SYMBOL, *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def export_name_collisions(bars: DataFrame, table: str) -> DataFrame:
    """Per distinct symbol: its per-symbol export file name and whether another symbol shares it."""
    names = bars.select(L.SYMBOL).distinct().withColumn(
        "file_name", F.concat(export_file_stem(L.SYMBOL), F.lit(f"_{table}.csv")))
    shared = names.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    return names.join(shared, "file_name").select(
        L.SYMBOL, "file_name", (F.col("_n") > 1).alias("collides"))


def _recomputed_average(c: Column, n: int, w) -> Column:
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def indicator_check(series: DataFrame, rel_tol: float = 1e-4, abs_tol: float = 1e-8,
                    chunk_days: int | None = 3650) -> DataFrame:
    """Bars whose vendor ma5/ma20 disagree with the mean of their own last 5/20 closes.

    A recomputed average needs all its closes; a disagreement is exactly one
    side NULL, or a difference above ``rel_tol * |computed| + abs_tol``.
    """
    def compute(df, w):
        close = F.col("close_price")
        return df.withColumns({
            "_ma5_calc": _recomputed_average(close, 5, w),
            "_ma20_calc": _recomputed_average(close, 20, w),
        })

    calc = windowed_over_chunks(series.select(L.SYMBOL, L.DATETIME, "close_price", "ma5", "ma20"),
                                compute, chunk_days=chunk_days, halo=19)
    pairs = F.explode(F.array(
        F.struct(F.lit("ma5").alias("indicator"), F.col("ma5").alias("vendor_value"),
                 F.col("_ma5_calc").alias("computed_value")),
        F.struct(F.lit("ma20").alias("indicator"), F.col("ma20").alias("vendor_value"),
                 F.col("_ma20_calc").alias("computed_value")),
    )).alias("_p")
    out = calc.select(L.SYMBOL, L.DATETIME, pairs).select(L.SYMBOL, L.DATETIME, "_p.*")
    v, c = F.col("vendor_value"), F.col("computed_value")
    one_null = v.isNull() != c.isNull()
    off = F.abs(v - c) > F.lit(rel_tol) * F.abs(c) + F.lit(abs_tol)
    return out.where(one_null | (v.isNotNull() & c.isNotNull() & off))


def signal_history_audit(stored: DataFrame, series_keys: DataFrame) -> DataFrame:
    """Per symbol of a stored signal table: repeated keys, orphans, NULL times, bad strength text.

    ``series_keys`` holds the (symbol, datetime) keys of the bar series the
    table should describe.
    """
    keyed = stored.where(F.col(L.DATETIME).isNotNull())
    dups = (
        keyed.groupBy(L.SYMBOL, L.DATETIME).agg(F.count(F.lit(1)).alias("_c"))
        .groupBy(L.SYMBOL).agg(F.sum(F.col("_c") - 1).alias("duplicate_rows"))
    )
    known = series_keys.select(L.SYMBOL, L.DATETIME).distinct().withColumn("_known", F.lit(True))
    expected = strength_text(L.TRADE_SIGNAL, L.BUY_SIGNALS, L.SELL_SIGNALS)
    per = stored.join(known, [L.SYMBOL, L.DATETIME], "left").groupBy(L.SYMBOL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("orphan_rows"),
        F.count(F.when(F.col(L.DATETIME).isNull(), 1)).alias("null_time_rows"),
        F.count(F.when(~F.col(L.SIGNAL_STRENGTH).eqNullSafe(expected), 1)).alias("strength_mismatch"),
    )
    return per.join(dups, L.SYMBOL, "left").select(
        L.SYMBOL, "rows", F.coalesce("duplicate_rows", F.lit(0)).cast("long").alias("duplicate_rows"),
        "orphan_rows", "null_time_rows", "strength_mismatch")
